"""Helpers for processing text with NumPy inside Spark tasks, in Arrow slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_SLICE_SIZE = 2 << 20


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    sizing_col: str,
    size: int = DEFAULT_SLICE_SIZE,
) -> DataFrame:
    """Apply ``func`` to slices of rows in which ``sizing_col`` totals about ``size`` bytes or elements.

    ``func`` returns a dict of output columns. Values are never split, so an oversized value produces a larger slice.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                pa.record_batch(func(batch[rows]))
                for rows in _iter_slices(batch[sizing_col], size)
            )

    return df.mapInArrow(process_batches, schema)


def sliced_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF of ``return_type`` that applies ``func`` to slices of rows, sized by its first argument."""

    def apply(*columns: pa.Array) -> pa.Array:
        slices = _iter_slices(columns[0], DEFAULT_SLICE_SIZE)
        return pa.concat_arrays(
            [func(*(column[rows] for column in columns)) for rows in slices]
        )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for every filter on its result.
    return F.arrow_udf(apply, return_type).asNondeterministic()


def flatten(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a binary array and the offsets that delimit each value."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` at ``offsets`` into an Arrow binary array without copying the data."""
    offset_buf = pa.array(offsets * data.itemsize).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, offset_buf, pa.py_buffer(data.view(np.uint8))],
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Split ``values`` at ``offsets`` into an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive ranges to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def split_into_chunks(
    sizes: np.ndarray, max_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split ranges into chunks of at most ``max_size``. Return each chunk's range index, relative start and size."""
    chunk_counts = -(-sizes // max_size)
    range_idx = np.repeat(np.arange(len(sizes)), chunk_counts)
    starts = concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * max_size
    return range_idx, starts, np.minimum(sizes[range_idx] - starts, max_size)


def _iter_slices(values: pa.Array, size: int) -> Iterator[slice]:
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    starts = sizes_to_offsets(length_func(values).fill_null(0).to_numpy())[:-1]
    return starmap(slice, pairwise(find_run_offsets(starts // size).tolist()))
