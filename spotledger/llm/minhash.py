"""Document fingerprinting with one-permutation MinHash.

Each shingle is hashed once. The upper 32 bits select a bin, and each bin keeps its minimum hash (Li, Owen and Zhang,
2012). Empty bins are filled by optimal densification (Shrivastava, 2017): each follows its own fixed pseudo-random
probe sequence and copies from the first non-empty bin. The probability that two texts match in a bin therefore equals
the Jaccard similarity of their shingle sets. Only the lowest few bits of each bin are stored (b-bit MinHash), and the
similarity estimate corrects for the resulting random collisions (Li and König, 2010).
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotledger.llm.batches import to_binary_array, flatten, sliced_udf
from spotledger.llm.rows import select_with_id, utf8_bytes
from spotledger.llm.words import build_normalization_table, iter_word_blocks

MAX_BINS = 2048
EMPTY_BIN = np.uint64(2**64 - 1)
_NORMALIZATION_TABLE = build_normalization_table(string.whitespace.encode())
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST_FACTOR, _SECOND_FACTOR = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


@dataclass(frozen=True)
class MinHash:
    """A MinHash scheme. Fingerprints are only comparable within a scheme. The default uses 128 bytes per text."""

    shingle_words: int = 5
    bins: int = 256
    bits: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or self.bits not in (1, 2, 4, 8)
            or self.bins not in range(8, MAX_BINS + 1, 8)
        ):
            raise ValueError(
                f"Give at least 1 word, 1, 2, 4 or 8 bits, and a multiple of 8 up to {MAX_BINS} bins."
            )

    def fingerprint(self, text: str | Column) -> Column:
        """Compute the bit-packed binary fingerprint of the full text. Long texts are processed in blocks.

        Words are split on ASCII whitespace and A-Z are lowercased. A text shorter than ``shingle_words`` is a single
        shingle. All texts with no words, including null, share one fingerprint, distinct from that of any other text.
        """
        return sliced_udf(self._fingerprints, "binary")(utf8_bytes(text))

    def likeness(self, left: str | Column, right: str | Column) -> Column:
        """Estimate Jaccard similarity from two fingerprints, from 0 to 1. Identical fingerprints give exactly 1.

        Returns null if either fingerprint is null or has the wrong length for this scheme.
        """
        num_bytes = self.bins * self.bits // 8
        validated_cols = (
            F.when(F.octet_length(col) == num_bytes, F.coalesce(col))
            for col in (left, right)
        )
        return sliced_udf(self._likenesses, "double")(*validated_cols)

    def probe(self, bins: np.ndarray, attempts: np.ndarray) -> np.ndarray:
        """Return the bins that the empty ``bins`` probe at the given attempt numbers."""
        keys = attempts.astype(np.uint64) * np.uint64(self.bins) + bins.astype(
            np.uint64
        )
        return self._bin_of(
            mix_hash64((keys + np.uint64(1)) * _GOLDEN + np.uint64(self.seed))
        )

    def least_hashes(self, texts: pa.Array) -> np.ndarray:
        """Return the minimum shingle hash for each text and bin, or ``EMPTY_BIN`` if the bin has none."""
        mins = np.full(len(texts) * self.bins, EMPTY_BIN)
        for rows, hashes in self._shingle_hashes(texts):
            np.minimum.at(
                mins,
                rows * self.bins + self._bin_of(hashes),
                np.minimum(hashes, EMPTY_BIN - np.uint64(1)),
            )
        return mins.reshape(len(texts), self.bins)

    def donors(self, filled: np.ndarray) -> np.ndarray:
        """Return the first ``filled`` bin probed for each text and bin. A lookup table avoids iterative probing."""
        attempts = np.zeros(filled.shape, np.uint16)
        for row in np.flatnonzero(~filled.all(axis=1)):
            attempts[row] = self._first_attempts[filled[row]].min(axis=0)
        return self.probe(np.arange(self.bins), attempts)

    @cached_property
    def _first_attempts(self) -> np.ndarray:
        """Lookup table where ``[target, bin]`` is the first attempt at which ``bin`` probes ``target``."""
        unset = np.iinfo(np.uint16).max
        bins = np.arange(self.bins)
        table = np.full((self.bins, self.bins), unset, np.uint16)
        attempts = bins.astype(np.uint16)[:, None]
        while (table == unset).any():
            np.minimum.at(table, (self.probe(bins, attempts), bins), attempts)
            attempts = attempts + self.bins
        return table

    def _bin_of(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> np.uint64(32)) * np.uint64(self.bins) >> np.uint64(32)).view(
            np.int64
        )

    def _shingle_hashes(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield row indices and shingle hashes. Trailing words carry over so that shingles can span blocks."""
        size = self.shingle_words
        counts = np.zeros(len(texts), np.int64)
        short_hashes = np.zeros(len(texts), np.uint64)
        rows = np.zeros(0, np.int64)
        words = np.zeros(0, np.uint64)
        for block in iter_word_blocks(texts, _NORMALIZATION_TABLE):
            vocabulary = block.spellings.to_numpy(zero_copy_only=False)
            hashes = np.array(
                [xxhash.xxh64_intdigest(word, self.seed) for word in vocabulary],
                np.uint64,
            )
            overlap = slice(max(len(words) - size + 1, 0), None)
            rows = np.r_[rows[overlap], block.text]
            words = np.r_[words[overlap], hashes[block.number]]
            num_shingles = max(len(words) - size + 1, 0)
            shingles = words[:num_shingles]
            for position in range(1, size):
                shingles = (
                    shingles * _GOLDEN + words[position : position + num_shingles]
                )
            same_text = rows[:num_shingles] == rows[size - 1 : size - 1 + num_shingles]
            yield rows[:num_shingles][same_text], mix_hash64(shingles[same_text])

            block_counts = np.bincount(block.text, minlength=len(texts))
            offsets = np.cumsum(block_counts) - block_counts
            for position in range(size - 1):
                mask = block_counts > position
                short_hashes[mask] = (
                    short_hashes[mask] * _GOLDEN
                    + hashes[block.number[offsets[mask] + position]]
                )
            counts += block_counts
        yield np.flatnonzero(counts < size), mix_hash64(short_hashes[counts < size])

    def _fingerprints(self, texts: pa.Array) -> pa.Array:
        min_hashes = self.least_hashes(texts)
        filled = min_hashes != EMPTY_BIN
        # Rehash copied values with a per-bin salt. Otherwise a single random collision in the low bits of two
        # short texts would propagate to all their bins.
        densified = np.take_along_axis(min_hashes, self.donors(filled), axis=1)
        densified = mix_hash64(
            densified + np.arange(1, self.bins + 1, dtype=np.uint64) * _GOLDEN
        )
        low_bits = (
            np.where(filled, min_hashes, densified).astype(np.uint8)
            & (1 << self.bits) - 1
        )
        packed = np.bitwise_or.reduce(
            low_bits.reshape(-1, 8 // self.bits) << self._shifts, axis=1
        )
        return to_binary_array(
            packed, np.arange(len(texts) + 1) * (self.bins * self.bits // 8)
        )

    def _likenesses(self, left_col: pa.Array, right_col: pa.Array) -> pa.Array:
        size = self.bins * self.bits // 8
        left, right = (
            flatten(col.fill_null(bytes(size)))[0].reshape(-1, size, 1)
            for col in (left_col, right_col)
        )
        match_rate = ((left ^ right) >> self._shifts & (1 << self.bits) - 1 == 0).mean(
            axis=(1, 2)
        )
        collision_prob = 2.0**-self.bits
        null_mask = np.logical_or(
            *(
                col.is_null().to_numpy(zero_copy_only=False)
                for col in (left_col, right_col)
            )
        )
        return pa.array(
            ((match_rate - collision_prob) / (1 - collision_prob)).clip(0, 1),
            mask=null_mask,
        )

    @property
    def _shifts(self) -> np.ndarray:
        """Bit offsets of the bins packed into one byte."""
        return np.arange(0, 8, self.bits, dtype=np.uint8)


DEFAULT_SCHEME = MinHash()


def fingerprint_documents(
    docs: DataFrame,
    scheme: MinHash = DEFAULT_SCHEME,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Compute a ``fingerprint`` for each document without a shuffle.

    Identical texts have identical fingerprints, and null text is treated as empty. Every row with an id is
    fingerprinted independently, including duplicates. Empty input returns no rows.
    """
    return select_with_id(
        docs, id_col, fingerprint=scheme.fingerprint(text_col)
    ).withColumnRenamed("id", id_col)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every output bit depends on all input bits."""
    values = (values ^ values >> np.uint64(30)) * _FIRST_FACTOR
    values = (values ^ values >> np.uint64(27)) * _SECOND_FACTOR
    return values ^ values >> np.uint64(31)
