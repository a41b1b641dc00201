"""Tokenize texts within a task, one block at a time, because words take far more memory than the source text."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spotledger.llm.batches import flatten

BLOCK_BYTES = 1 << 21


class WordBlock(NamedTuple):
    """Consecutive dictionary-encoded words: each has a source ``text`` index and a ``number`` indexing ``spellings``."""

    text: np.ndarray
    number: np.ndarray
    spellings: pa.Array


def build_normalization_table(separators: bytes) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps ``separators`` to spaces."""
    return bytes.maketrans(separators, b" " * len(separators)).lower()


def iter_word_blocks(
    texts: pa.Array, normalization_table: bytes
) -> Iterator[WordBlock]:
    """Normalize binary texts, split them on ASCII whitespace and yield the words in order. No word spans two blocks."""
    data, text_offsets = flatten(texts)
    normalized = data.tobytes().translate(normalization_table)
    start = 0
    while start < len(normalized):
        if (stop := normalized.find(b" ", start + BLOCK_BYTES)) < 0:
            stop = len(normalized)
        offsets = pa.py_buffer(text_offsets.clip(start, stop))
        lists = pc.ascii_split_whitespace(
            pa.LargeStringArray.from_buffers(
                len(texts), offsets, pa.py_buffer(normalized)
            )
        )
        words = lists.flatten().cast(pa.large_binary())
        non_empty = pc.binary_length(words).to_numpy() > 0
        encoded = words.filter(non_empty).dictionary_encode()
        yield WordBlock(
            pc.list_parent_indices(lists).to_numpy()[non_empty],
            encoded.indices.to_numpy(),
            encoded.dictionary,
        )
        start = stop
