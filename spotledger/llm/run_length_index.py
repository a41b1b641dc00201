"""A run-length compressed Burrows-Wheeler transform (BWT) of one shard of passages, for computing matching statistics.

The BWT of a repetitive text has few runs of equal symbols. The index stores a constant number of values per run,
including the text position of the run's last row (Gagie, Navarro and Prezza, "Fully Functional Suffix Trees and
Optimal Text Searching in BWT-Runs Bounded Space", 2020). These suffix array samples are enough to track the position
and length of the current suffix's match while scanning a passage backwards (as in Boucher et al., "PHONI", 2021).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from spotledger.llm.batches import sizes_to_offsets, find_run_offsets

# Two ranks and a position are packed into one 64-bit sort key.
POSITION_BITS = 21


class RunLengthIndex:
    """An index of the passages delimited by ``bounds`` in ``data``. Match lengths are exact up to ``max_length``.

    Positions include one terminator after each passage. Terminators are distinct and sort before all bytes.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray, max_length: int) -> None:
        self.bounds = bounds + np.arange(len(bounds))
        text = np.insert(data.astype(np.uint16) + 1, bounds[1:], 0)
        suffix_array = build_suffix_array(text)
        bwt = text[suffix_array - 1]
        run_offsets = find_run_offsets(bwt)
        self.run_starts = run_offsets[:-1]
        symbols = bwt[run_offsets[:-1]]

        # LF mapping: a run's rows map to consecutive rows, following those of the runs that sort before it.
        order = np.argsort(symbols, kind="stable")
        self.shift = np.empty_like(order)
        self.shift[order] = (
            sizes_to_offsets(np.diff(run_offsets)[order])[:-1] - self.run_starts[order]
        )
        # A run's first row therefore maps to just after the sampled end of the preceding sorted run, or the last terminator.
        end_samples = (
            np.where(symbols == 0, len(text), suffix_array[run_offsets[1:] - 1]) - 1
        )
        self.sampled_end = np.empty_like(order)
        self.sampled_end[order] = np.roll(end_samples[order], 1)
        self.matched = _common_prefix_lengths(
            text, suffix_array[self.run_starts] - 1, self.sampled_end, max_length
        )

    def matching_statistics(
        self,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Scan all passages backwards in lockstep, yielding positions, match source positions and match lengths.

        A suffix trivially matches itself, so its source is the preceding suffix in sorted order instead.
        Within a run, the match extends by one symbol. At the start of a run, it resets to a sampled run end.
        """
        sizes = np.diff(self.bounds) - 1
        row = np.argsort(sizes, kind="stable")
        size_counts = np.bincount(sizes).tolist()
        # The first rows are the terminators, in passage order.
        position = self.bounds[row + 1] - 1
        source = self.bounds[row] - 1
        length = np.zeros_like(row)
        for num_done in size_counts[:-1]:
            row = row[num_done:]
            position = position[num_done:] - 1
            source = source[num_done:] - 1
            length = length[num_done:] + 1
            run = self.run_starts.searchsorted(row, "right") - 1
            reset_idx = np.flatnonzero(self.run_starts[run] == row)
            source[reset_idx], length[reset_idx] = (
                self.sampled_end[run[reset_idx]],
                self.matched[run[reset_idx]],
            )
            row = row + self.shift[run]
            yield position, source, length


def later_occurrences(
    data: np.ndarray, bounds: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the passage index and offset of every substring of ``length`` bytes that also occurs earlier."""
    index = RunLengthIndex(data, bounds, length)
    parent = np.arange(index.bounds[-1])
    for position, source, match_length in index.matching_statistics():
        parent[position] = np.where(match_length >= length, source, position)

    # Full-length matches link all occurrences of a substring. Find their root by pointer jumping, then the earliest per root.
    active = np.flatnonzero(parent != np.arange(len(parent)))
    while len(active):
        grandparent = parent[parent[active]]
        changed = grandparent != parent[active]
        parent[active] = grandparent
        active = active[changed]
    positions = np.arange(len(parent))
    earliest = positions.copy()
    np.minimum.at(earliest, parent, positions)
    duplicate_positions = np.flatnonzero(earliest[parent] < positions)
    passage_idx = np.repeat(np.arange(len(bounds) - 1), np.diff(index.bounds))[
        duplicate_positions
    ]
    return passage_idx, duplicate_positions - index.bounds[passage_idx]


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. ``text`` holds 9-bit symbols and must end with a terminator (0)."""
    keys = np.zeros(len(text), np.uint64)
    terminated = np.zeros(len(text), bool)
    for step in range(4):
        symbol = np.roll(text, -step)
        terminated |= symbol == 0
        keys = keys << 9 | symbol * ~terminated
    bits = max(len(text).bit_length(), POSITION_BITS)
    prefix_length = 4
    positions = np.arange(len(text), dtype=np.uint64)
    ranks = np.empty(len(text), np.uint64)
    while True:
        if bits == POSITION_BITS:
            keys = np.sort(keys << bits | positions)
            suffix_array = (keys & (1 << bits) - 1).view(np.int64)
            keys = keys >> bits
        else:
            suffix_array = np.argsort(keys, kind="stable")
            keys = keys[suffix_array]
        is_new_rank = np.concatenate([[True], keys[1:] != keys[:-1]])
        if prefix_length == 4:
            is_new_rank |= terminated[suffix_array]
        if is_new_rank.all():
            return suffix_array
        ranks[suffix_array] = np.cumsum(is_new_rank, dtype=np.uint64)
        keys = ranks << bits | np.roll(ranks, -prefix_length)
        prefix_length *= 2


def _common_prefix_lengths(
    text: np.ndarray, a: np.ndarray, b: np.ndarray, max_length: int
) -> np.ndarray:
    """Return the longest common prefix length for each pair of positions, stopping at a terminator or ``max_length``."""
    lengths = np.zeros(len(a), np.int64)
    active_pairs = np.arange(len(a))
    for _ in range(max_length):
        symbol = text[a]
        match_idx = np.flatnonzero((symbol == text[b]) & (symbol != 0))
        active_pairs = active_pairs[match_idx]
        a = a[match_idx] + 1
        b = b[match_idx] + 1
        lengths[active_pairs] += 1
    return lengths
