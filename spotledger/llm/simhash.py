"""SimHash near-duplicate detection using meet-in-the-middle Hamming ball hashing.

Two fingerprints are within Hamming distance ``max_distance`` only if their Hamming balls of half that radius intersect.
Each distinct fingerprint therefore emits every variant in its ball, and fingerprints that share a variant become
candidate pairs, which are then verified.

A ball of radius 2 has 2,081 variants. They are bucketed by bit prefix, and all of a fingerprint's variants in one
bucket are shuffled as a single row that the receiving task expands. Skewed buckets are split by extending the prefix,
down to a single variant if necessary.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from spotledger.llm.batches import map_slices, find_run_offsets
from spotledger.llm.rows import ID_SALT, select_with_id, utf8_bytes
from spotledger.operators.components import (
    connected_components,
    local_connected_components,
)
from spotledger.operators.frames import extend, salted_lookup, total
from spotledger.workspace import stage

HASH_SEED = 42
# Target number of variants per bucket. Buckets with more than twice this many are split.
BUCKET_VARIANTS = 1_000_000
# Long texts are tokenised in blocks of about this many bytes, as words use far more memory than the raw text.
BLOCK_BYTES = 1 << 18
_WORD_END_PATTERN = re.compile(rb"\s|\Z")


def group_by_simhash(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each document's 64-bit ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``; no match is missed. Fingerprints
    are deduplicated before the search. A null text or one without words has fingerprint 0 and is matched like any
    other. Empty input returns no rows.
    """

    def fingerprint_batch(batch: pa.RecordBatch) -> dict:
        hashes = [
            fingerprint(text, shingle_words) for text in batch["text"].to_pylist()
        ]
        return {
            "id": batch["id"],
            "fingerprint": np.array(hashes, np.uint64).view(np.int64),
        }

    texts = select_with_id(docs, id_col, text=utf8_bytes(text_col))
    fingerprints = stage(
        map_slices(texts, fingerprint_batch, "id long, fingerprint long", "text"),
        "fingerprints",
    )
    return group_fingerprints(fingerprints, max_distance).withColumnRenamed(
        "id", id_col
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash: the bits set in over half of the word shingles' XXH64 hashes, duplicates included.

    Words are split on ASCII whitespace and A-Z are lower-cased. A text with too few words forms a single shingle.
    """
    bit_counts = np.zeros(64, np.uint32)
    num_shingles = 0
    for shingles in _iter_shingle_blocks(text, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        num_shingles += len(hashes)
    return int.from_bytes(np.packbits(bit_counts > num_shingles // 2).tobytes())


def group_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add ``component_id`` to a DataFrame with ``id`` and ``fingerprint`` columns."""
    distinct = stage(
        total(fingerprints, ["fingerprint"], holder="min(id)"), "distinct-fingerprints"
    )
    radius = -(-max_distance // 2)

    def find_edges(bucket: pa.Table) -> pa.Table:
        return _link_bucket(bucket, radius, max_distance)

    buckets = reduce(DataFrame.unionByName, _bucket_hamming_balls(distinct, radius))
    edges = buckets.groupBy("fixed", "bucket").applyInArrow(
        find_edges, "a long, b long"
    )
    labelled = distinct.join(
        connected_components(edges).withColumnRenamed("node", "holder"),
        "holder",
        "left",
    )
    components = labelled.selectExpr(
        "fingerprint", "coalesce(least, holder) AS component_id"
    )
    return salted_lookup(fingerprints, components, ["fingerprint"], ID_SALT)


def _iter_shingle_blocks(text: bytes, size: int) -> Iterator[Iterable[bytes]]:
    """Yield each shingle once, in blocks. Trailing words carry over so that shingles can span block boundaries."""
    words, start, is_short_text = [], 0, True
    while start < len(text):
        stop = _WORD_END_PATTERN.search(text, start + BLOCK_BYTES).start()
        words, start = words + text[start:stop].lower().split(), stop
        if len(words) >= size:
            yield map(b" ".join, zip(*(words[offset:] for offset in range(size))))
            words, is_short_text = words[len(words) - size + 1 :], False
    if words and is_short_text:
        yield [b" ".join(words)]


def _bucket_hamming_balls(fingerprints: DataFrame, radius: int) -> Iterator[DataFrame]:
    """Yield DataFrames with one row per fingerprint and ``bucket``, a ``fixed``-bit prefix of some of its variants."""
    df = extend(fingerprints, bucket="0L", flips="0")
    fixed, max_load = 0, fingerprints.count() * _hamming_ball_size(64, radius)
    while True:
        bits = min(max(max_load // BUCKET_VARIANTS, 1).bit_length(), 64 - fixed)
        fixed += bits
        df = _extend_bucket_prefix(df, fixed, bits, radius)
        variant_counts = ", ".join(
            f"{_hamming_ball_size(64 - fixed, radius - flips)}L"
            for flips in range(radius + 1)
        )
        bucket_loads = total(
            df, ["bucket"], load=f"sum(array({variant_counts})[flips])"
        )
        skewed_buckets = stage(
            bucket_loads.filter(f"load > {2 * BUCKET_VARIANTS} AND {fixed} < 64"),
            "heavy-buckets",
        )
        if (max_load := skewed_buckets.selectExpr("max(load)").first()[0]) is None:
            yield df
            return
        df = stage(
            salted_lookup(df, skewed_buckets, ["bucket"], "pmod(holder, 4096)"),
            "weighed-balls",
        )
        yield df.filter("load IS NULL").drop("load")
        df = df.filter("load IS NOT NULL")


def _extend_bucket_prefix(
    df: DataFrame, fixed: int, bits: int, radius: int
) -> DataFrame:
    """Extend each row's bucket prefix by ``bits`` bits, emitting one row per mask within its remaining flip budget."""
    masks = f"from_json('{_build_flip_masks(bits, radius).tolist()}', 'array<bigint>')"
    mask_counts = ", ".join(
        str(_hamming_ball_size(bits, radius - flips)) for flips in range(radius + 1)
    )
    next_bits = f"shiftrightunsigned(fingerprint, {64 - fixed}) & {(1 << bits) - 1}L"
    return df.selectExpr(
        "*", f"explode(slice({masks}, 1, array({mask_counts})[flips])) AS mask"
    ).selectExpr(
        "fingerprint",
        "holder",
        f"{fixed} AS fixed",
        f"shiftleft(bucket, {bits}) | (({next_bits}) ^ mask) AS bucket",
        "flips + bit_count(mask) AS flips",
    )


def _link_bucket(bucket: pa.Table, radius: int, max_distance: int) -> pa.Table:
    """Return edges spanning the bucket's connected components: at most one per fingerprint, rather than all pairs.

    The result is independent of input row order. After an executor loss, edges from the first attempt can be mixed
    with edges from the retry, and parts of two different trees might leave a component disconnected.
    """
    bucket = bucket.sort_by("holder")
    fingerprints = bucket["fingerprint"].to_numpy().view(np.uint64)
    flips = bucket["flips"].to_numpy()
    suffix_bits = 64 - bucket["fixed"][0].as_py()
    source_rows, variants = [], []
    for used_flips in np.unique(flips).tolist():
        rows = np.flatnonzero(flips == used_flips).astype(np.int32)
        masks = _build_flip_masks(suffix_bits, radius - used_flips)
        source_rows.append(np.repeat(rows, len(masks)))
        variants.append(
            ((fingerprints[rows] & (1 << suffix_bits) - 1)[:, None] ^ masks).ravel()
        )
    source_rows = np.concatenate(source_rows)
    variants = np.concatenate(variants)
    candidates = _find_duplicate_candidates(variants)
    source_rows = source_rows[candidates]
    variants = variants[candidates]

    # Comparing against each variant's nearest fingerprint is sufficient: any pair within max_distance shares a variant
    # whose nearest fingerprint is within max_distance of both.
    distances = flips[source_rows] + np.bitwise_count(
        (fingerprints[source_rows] ^ variants) & (1 << suffix_bits) - 1
    )
    order = np.lexsort((distances, variants))
    source_rows = source_rows[order]
    run_offsets = find_run_offsets(variants[order])
    nearest = np.repeat(source_rows[run_offsets[:-1]], np.diff(run_offsets))
    a, b = np.divmod(
        np.unique(nearest.astype(np.int64) * len(fingerprints) + source_rows),
        len(fingerprints),
    )
    is_match = np.bitwise_count(fingerprints[a] ^ fingerprints[b]) <= max_distance

    roots = local_connected_components(len(fingerprints), a[is_match], b[is_match])
    non_roots = np.flatnonzero(roots != np.arange(len(fingerprints)))
    return pa.table(
        {
            "a": bucket["holder"].take(non_roots),
            "b": bucket["holder"].take(roots[non_roots]),
        }
    )


def _find_duplicate_candidates(values: np.ndarray) -> np.ndarray:
    """Return the indices of all duplicates, plus a few false positives, by sorting packed (hash, index) keys."""
    bits = len(values).bit_length()
    keys = (values * np.uint64(0x9E3779B97F4A7C15) >> bits << bits) | np.arange(
        len(values), dtype=np.uint64
    )
    keys.sort()
    same_hash = np.concatenate([[False], (keys[1:] ^ keys[:-1]) >> bits == 0, [False]])
    return (keys[same_hash[1:] | same_hash[:-1]] & (1 << bits) - 1).astype(np.int64)


def _build_flip_masks(bits: int, radius: int) -> np.ndarray:
    """Build all XOR masks that flip up to ``radius`` of the lowest ``bits`` bits, in ascending popcount order."""
    combo_groups = map(
        partial(combinations, [1 << bit for bit in range(bits)]), range(radius + 1)
    )
    return np.array(
        [sum(combo) for group in combo_groups for combo in group], np.uint64
    )


def _hamming_ball_size(bits: int, radius: int) -> int:
    return sum(math.comb(bits, flips) for flips in range(radius + 1))
