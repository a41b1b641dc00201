"""Winnowing anchors (fingerprints) for matching duplicate text windows without shuffling the text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from spotledger.llm.batches import (
    to_binary_array,
    split_into_chunks,
    flatten,
    find_run_offsets,
)

# A segment is ``windows`` consecutive windows sharing an anchor, starting ``skip`` bytes into chunk ``(id, offset)``.
SEGMENT_DTYPE = np.dtype(
    [
        ("anchor", "<u8"),
        ("id", "<i8"),
        ("offset", "<i4"),
        ("skip", "<u2"),
        ("windows", "<u1"),
        ("flags", "<u1"),
    ]
)
MAX_SEGMENT_WINDOWS = 255
# CROWDED: the anchor is a known hot key. PERIODIC: it may repeat within the segment, so windows may be duplicates.
CROWDED, PERIODIC = 1, 2

BUCKETED_SEGMENTS_SCHEMA = "bucket long, stretches binary"
SEGMENTS_SCHEMA = (
    "id long, offset int, skip int, windows int, home long, crowded boolean"
)

HASH_MULTIPLIER = 0x9E3779B97F4A7C15
HASH_BLOCK_SIZE = 1 << 14


def find_stretches(length: int, gram: int, pieces: pa.RecordBatch) -> np.ndarray:
    """Split a batch of text chunks into segments, using windows of ``length`` bytes and anchors of ``gram`` bytes."""
    data, offsets = flatten(pieces["content"])
    run_starts, anchors, is_periodic = _find_anchor_changes(data, length, gram)
    splits = np.sort(np.concatenate([run_starts, offsets, offsets[1:] - length + 1]))
    chunk_idx = np.searchsorted(offsets, splits[:-1], "right") - 1
    # Drop windows that extend past the end of their chunk.
    valid_idx = np.flatnonzero(
        splits[:-1] + length <= offsets[np.minimum(chunk_idx + 1, len(pieces))]
    )
    run_idx, skip, window_counts = split_into_chunks(
        np.diff(splits)[valid_idx], MAX_SEGMENT_WINDOWS
    )
    chunk_idx = chunk_idx[valid_idx[run_idx]]
    starts = splits[valid_idx[run_idx]] + skip
    anchor_idx = np.searchsorted(run_starts, starts, "right") - 1

    segments = np.empty(len(starts), SEGMENT_DTYPE)
    segments["anchor"], segments["flags"] = (
        _mix_hashes(anchors[anchor_idx]),
        is_periodic[anchor_idx] * PERIODIC,
    )
    segments["id"], segments["offset"] = (
        pieces["id"].to_numpy()[chunk_idx],
        pieces["offset"].to_numpy()[chunk_idx],
    )
    segments["skip"], segments["windows"] = starts - offsets[chunk_idx], window_counts
    return segments


def bucket_segments(segments: np.ndarray, buckets: int, hot_keys: np.ndarray) -> dict:
    """Hash-partition segments by anchor and pack them into one binary value per bucket.

    Anchors in ``hot_keys`` are flagged ``CROWDED`` without counting, so their segments do not need to be co-located and
    are partitioned by chunk instead.
    """
    is_hot = np.searchsorted(hot_keys, segments["anchor"], "right") > np.searchsorted(
        hot_keys, segments["anchor"]
    )
    segments["flags"][is_hot] |= CROWDED
    bucket_ids = (
        np.where(is_hot, _mix_hashes(_hash_chunk_keys(segments)), segments["anchor"])
        >> 32
    ) * buckets >> 32
    order = np.argsort(bucket_ids)
    offsets = find_run_offsets(bucket_ids[order])
    packed = to_binary_array(segments.take(order), offsets)
    return {
        "bucket": bucket_ids[order[offsets[:-1]]].view(np.int64),
        "stretches": packed,
    }


def find_candidate_segments(bucket: pa.Table, hot_threshold: int) -> pa.Table:
    """Return the bucket's segments that may contain a duplicate window, with each anchor's grouping key as ``home``."""
    segments = flatten(bucket["stretches"])[0].view(SEGMENT_DTYPE)
    segments = segments.take(np.argsort(segments["anchor"]))
    run_offsets = find_run_offsets(segments["anchor"])
    counts = np.diff(run_offsets)
    flags = np.bitwise_or.reduceat(segments["flags"], run_offsets[:-1])
    is_candidate = (counts > 1) | (flags > 0)
    segments = segments.compress(np.repeat(is_candidate, counts))
    segments = segments.take(
        np.lexsort((segments["offset"], segments["id"], segments["anchor"]))
    )

    first_segments = segments.take(find_run_offsets(segments["anchor"])[:-1])
    is_hot = ((counts > hot_threshold) | (flags & CROWDED > 0))[is_candidate]
    keys = np.where(
        is_hot, first_segments["anchor"], _hash_chunk_keys(first_segments)
    ).view(np.int64)
    position_cols = {
        name: segments[name].astype(np.int32) for name in ("offset", "skip", "windows")
    }
    anchor_cols = {
        "home": np.repeat(keys, counts[is_candidate]),
        "crowded": np.repeat(is_hot, counts[is_candidate]),
    }
    return pa.table({"id": segments["id"]} | position_cols | anchor_cols)


def _find_anchor_changes(
    data: np.ndarray, length: int, gram: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the window positions where the anchor changes, the new anchors, and whether each may repeat nearby."""
    powers = np.cumprod(np.full(HASH_BLOCK_SIZE + length, HASH_MULTIPLIER, np.uint64))
    inverse_powers = np.cumprod(
        np.full(HASH_BLOCK_SIZE + length, pow(HASH_MULTIPLIER, -1, 1 << 64), np.uint64)
    )
    hashes = np.empty(len(data) - gram + 1, np.uint64)
    grams_per_window = length - gram + 1
    anchors = np.empty(len(data) - length + 1, np.uint64)
    sums = np.zeros(HASH_BLOCK_SIZE + length, np.uint64)
    for start in range(0, len(anchors), HASH_BLOCK_SIZE):
        block = data[start : start + HASH_BLOCK_SIZE + length - 1]
        size = len(block) + 1
        np.cumsum(block * inverse_powers[: size - 1], out=sums[1:size])
        min_hashes = hashes[start : start + size - gram] = (
            sums[gram:size] - sums[: size - gram]
        ) * powers[gram:size]
        covered = 1
        while step := min(covered, grams_per_window - covered):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered = covered + step
        anchors[start : start + HASH_BLOCK_SIZE] = min_hashes

    run_offsets = find_run_offsets(anchors)
    # If windows w < v in a run are equal, the anchor's n-gram starts at a position in [w, v - 1] and again
    # v - w bytes later. Therefore some window in the run, other than the last, starts with the anchor.
    matches = np.flatnonzero(hashes[: len(anchors) - 1] == anchors[:-1])
    is_periodic = np.zeros(len(run_offsets) - 1, bool)
    is_periodic[
        np.searchsorted(
            run_offsets, matches[anchors[matches] == anchors[matches + 1]], "right"
        )
        - 1
    ] = True
    return run_offsets[:-1], anchors[run_offsets[:-1]], is_periodic


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer so that minimum hashes are uniformly distributed again."""
    return (values ^ values >> 32) * np.uint64(HASH_MULTIPLIER)


def _hash_chunk_keys(segments: np.ndarray) -> np.ndarray:
    return _mix_hashes(segments["id"].astype(np.uint64)) + segments["offset"].astype(
        np.uint64
    )
