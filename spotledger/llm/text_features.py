"""Feature extraction for the quality classifier: hashed bag-of-words features and structural text statistics."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from spotledger.llm.batches import (
    sizes_to_offsets,
    split_into_chunks,
    flatten,
    find_run_offsets,
)
from spotledger.llm.words import (
    BLOCK_BYTES,
    build_normalization_table,
    iter_word_blocks,
)

# Byte classes whose relative frequencies are used as features.
BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\n",
    b".,;:",
    b"!?",
    b"\"'()-",
    b"#$%&*+=@^_`~",
    b"/<>[\\]{|}",
)
NUM_STATISTICS = len(BYTE_CLASSES) + 7
_NORMALIZATION_TABLE = build_normalization_table(string.whitespace.encode())


class TextFeatures(NamedTuple):
    """Sparse word features as (``doc``, ``bucket``, ``value``) triplets, plus a ``statistics`` row per document."""

    doc: np.ndarray
    bucket: np.ndarray
    value: np.ndarray
    statistics: np.ndarray


def extract_text_features(texts: pa.Array, buckets: int) -> TextFeatures:
    """Extract hashed word features and statistics. A bucket's value is the square root of its relative frequency.

    Words are lower-cased and split on ASCII whitespace. Texts are processed in blocks, and only counts and distinct
    bigram hashes are retained between blocks.
    """
    keys, counts, distinct_bigrams, adjacent_repeats = _count_words(texts, buckets)
    doc_idx = keys >> 32
    bucket_idx = keys & 0xFFFFFFFF
    n_words = np.bincount(doc_idx, counts, len(texts))
    max_counts = np.zeros(len(texts), np.int64)
    inv_n_words = 1 / np.maximum(n_words, 1)
    np.maximum.at(max_counts, doc_idx, counts)

    n_bytes, class_counts = _count_bytes(texts)
    statistics = (
        np.sqrt(class_counts / np.maximum(n_bytes, 1)[:, None]),
        np.log1p(n_words),
        np.sqrt(inv_n_words),
        np.log1p(n_bytes * inv_n_words),
        # Repetition ratios: most frequent word, duplicate words, duplicate bigrams and consecutive repeated words.
        max_counts * inv_n_words,
        np.bincount(doc_idx, counts - 1, len(texts)) * inv_n_words,
        (np.maximum(n_words - 1, 0) - distinct_bigrams) * inv_n_words,
        adjacent_repeats * inv_n_words,
    )
    values = np.sqrt(counts * inv_n_words[doc_idx], dtype=np.float32)
    return TextFeatures(
        doc_idx.astype(np.int32),
        bucket_idx.astype(np.int32),
        values,
        np.column_stack(statistics),
    )


def _count_words(texts: pa.Array, buckets: int) -> tuple[np.ndarray, ...]:
    """Return packed (text, bucket) keys, their counts, and per-text counts of distinct bigrams and adjacent repeats."""
    doc_idx = hashes = np.zeros(0, np.int64)
    block_counts = [_count_distinct_keys(doc_idx)]
    bigrams = [doc_idx]
    adjacent_repeats = np.zeros(len(texts))
    for block in iter_word_blocks(pc.utf8_lower(texts), _NORMALIZATION_TABLE):
        vocab = block.spellings.to_numpy(zero_copy_only=False)
        block_hashes = (
            np.fromiter(map(xxhash.xxh64_intdigest, vocab), np.uint64) >> 32
        ).view(np.int64)[block.number]
        block_counts.append(
            _count_distinct_keys(block.text << 32 | block_hashes % buckets)
        )
        # Carry over the previous block's last word so that bigrams can span block boundaries.
        doc_idx = np.r_[doc_idx[-1:], block.text]
        hashes = np.r_[hashes[-1:], block_hashes]
        bigram_starts = np.flatnonzero(doc_idx[1:] == doc_idx[:-1])
        first = hashes[bigram_starts]
        second = hashes[bigram_starts + 1]
        bigrams.append(
            _count_distinct_keys(
                doc_idx[bigram_starts] << 32 | (first * 1_000_003 + second) & 0xFFFFFFFF
            )[0]
        )
        adjacent_repeats += np.bincount(
            doc_idx[bigram_starts], first == second, len(texts)
        )

    (keys, counts), bigrams = map(np.concatenate, zip(*block_counts)), np.concatenate(
        bigrams
    )
    order = keys.argsort(kind="stable")
    runs = find_run_offsets(keys[order])
    bigrams.sort(kind="stable")
    duplicate_bigrams = np.bincount(
        bigrams[1:][bigrams[1:] == bigrams[:-1]] >> 32, minlength=len(texts)
    )
    distinct_bigrams = (
        np.diff(bigrams.searchsorted(np.arange(len(texts) + 1) << 32))
        - duplicate_bigrams
    )
    return (
        keys[order[runs[:-1]]],
        np.diff(sizes_to_offsets(counts[order])[runs]),
        distinct_bigrams,
        adjacent_repeats,
    )


def _count_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's bytes, in total and per byte class."""
    data, offsets = flatten(texts)
    histograms = np.zeros((len(texts), 256))
    for doc_idx, start, size in zip(*split_into_chunks(np.diff(offsets), BLOCK_BYTES)):
        histograms[doc_idx] += np.bincount(
            data[offsets[doc_idx] + start :][:size], minlength=256
        )
    return np.diff(offsets), histograms @ np.array(
        [[byte in byte_class for byte_class in BYTE_CLASSES] for byte in range(256)],
        float,
    )


def _count_distinct_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and their counts."""
    keys = np.sort(keys)
    runs = find_run_offsets(keys)
    return keys[runs[:-1]], np.diff(runs)
