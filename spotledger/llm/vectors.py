"""Shared utilities for embedding operators."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from spotledger.llm.rows import select_with_id
from spotledger.operators.frames import extend, total

_LARGE_PRIME = 1_000_003


def validate_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Return ``id``, ``vector`` and a ``usable`` flag that is false for null, empty, zero or non-finite vectors."""
    vector = F.col(vector_col)
    if df.schema[vector_col].dataType.elementType != FloatType():
        vector = vector.cast("array<double>")
    is_nonzero = (F.array_max(vector) > 0) | (F.array_min(vector) < 0)
    return select_with_id(
        df,
        id_col,
        vector=vector,
        usable=(is_finite(vector) & is_nonzero).eqNullSafe(True),
    )


def is_finite(vector: Column) -> Column:
    """Check that a vector has no null, infinite or NaN elements. Returns null for a null vector."""
    # Spark orders NaN above infinity.
    in_range = (F.array_max(vector) < math.inf) & (F.array_min(vector) > -math.inf)
    return F.coalesce(in_range, F.lit(True)) & ~F.exists(vector, F.isnull)


def count_and_width(vectors: DataFrame) -> tuple[int, int]:
    """Return the number of vectors and their maximum dimension."""
    return tuple(
        vectors.selectExpr("count(*)", "coalesce(max(size(vector)), 0)").first()
    )


def map_tiles(
    members: DataFrame,
    queries: DataFrame,
    tile_size: int,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    member_side: int | None = None,
) -> DataFrame:
    """Cogroup index members and queries by ``part``, in tiles of up to roughly ``tile_size`` rows per side.

    ``func`` receives each tile's members and queries, both non-empty. A skewed index partition is split across many
    tiles. Set ``member_side`` to override the tile size for members when their rows are much larger than query rows.
    """
    combined = extend(members, is_member="true").unionByName(
        extend(queries, is_member="false"), allowMissingColumns=True
    )
    height = f"ceil(count_if(is_member) / {member_side or tile_size})"
    width = f"ceil(count_if(NOT is_member) / {tile_size})"
    grids = total(combined, ["part"], height=height, width=width).filter(
        "height * width > 0"
    )
    # Safe to broadcast: one row per index partition, and partitions can't outnumber the bounded training sample's rows.
    combined = extend(
        combined.join(F.broadcast(grids), "part"),
        other="explode(sequence(0, IF(is_member, width, height) - 1))",
    )
    tile_expr = "IF(is_member, pmod(xxhash64(id), height) * width + other, other * width + pmod(xxhash64(id), width))"
    tiles = extend(combined, tile=tile_expr).drop("height", "width", "other")

    def process_tile(tile: pa.Table) -> pa.Table:
        sides = [
            tile.filter(tile["is_member"].to_numpy() == is_member)
            for is_member in (True, False)
        ]
        return func(*sides) if all(sides) else pa.table({})

    # Tiles are small but compute-heavy, so assign them round-robin instead of hash partitioning and coalescing by size.
    num_tasks = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = extend(
        tiles, task=f"int((part + tile * {_LARGE_PRIME}) % {num_tasks})"
    ).repartitionById(num_tasks, "task")
    return partitioned.groupBy("task", "part", "tile").applyInArrow(
        process_tile, schema
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to the rows of a float64 matrix, zero-padding shorter ones to ``width``."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale rows to unit L2 norm. Prescaling by a power of two avoids overflow and underflow when squaring."""
    scaled = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
