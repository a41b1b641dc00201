"""Hilbert curve sharding, implemented with DataFrame functions only.

Each metadata dimension is quantised into ordered, approximately equal-frequency cells. Rows are sorted by the Hilbert
index of their cells and split into even, contiguous ranges. The curve preserves locality, so each range covers a
compact bounding box, and a reader that filters on any dimension can skip most shards using min/max statistics.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotledger.llm.rows import select_with_id
from spotledger.operators.frames import extend, total
from spotledger.operators.sequences import with_global_running_total
from spotledger.workspace import stage

MAX_DIMENSIONS, MAX_BITS = 6, 8


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    *,
    weight_col: str | None = None,
    bits: int = 6,
    id_col: str = "doc_id",
) -> DataFrame:
    """Assign each row a Hilbert index (``curve``), a zero-based ``shard`` and a contiguous zero-based ``slot`` in it.

    Shard row counts differ by at most one. With ``weight_col``, shards are balanced by weight instead, to within the
    largest row weight; null and negative weights count as 0. Each dimension is binned into at most ``2 ** bits`` cells
    using exact counts.

    Nulls sort first. Ties within a cell are broken by id, so rows with identical values don't skew shards or tasks.
    If there are fewer rows than shards, some shards stay empty. Empty input returns no rows.
    """
    if (
        num_shards < 1
        or not 1 <= len(dimensions) <= MAX_DIMENSIONS
        or not 1 <= bits <= MAX_BITS
    ):
        raise ValueError(
            f"Give at least 1 shard, 1 to {MAX_DIMENSIONS} dimensions and 1 to {MAX_BITS} bits."
        )
    axes = [f"axis_{i}" for i in range(len(dimensions))]
    weight = F.greatest(F.col(weight_col), F.lit(0)) if weight_col else F.lit(1)
    points = select_with_id(
        df,
        id_col,
        weight=weight.cast("long"),
        **dict(zip(axes, map(F.col, dimensions))),
    )
    points = stage(points.distinct(), "points")
    row_count, total_weight = points.selectExpr(
        "count(*)", "greatest(sum(weight), 1)"
    ).first()

    cells = points.withColumns(
        {
            axis: _find_cell_index(
                F.col(axis), _compute_cell_boundaries(points, axis, row_count, bits)
            )
            for axis in axes
        }
    )
    indexed = cells.select(
        "id",
        "weight",
        hilbert_index([F.col(axis) for axis in axes], bits).alias("curve"),
    )
    indexed = with_global_running_total(indexed, ["curve", "id"], "1", "position")
    if weight_col:
        indexed = with_global_running_total(indexed, ["position"], "weight", "before")
    midpoint_expr = f"CAST({'2 * before + weight' if weight_col else '2 * position + 1'} AS decimal(20))"
    indexed = extend(
        indexed,
        shard=f"int(least({midpoint_expr} * {num_shards} div {2 * total_weight}, {num_shards - 1}))",
    )
    # Small enough to broadcast: one row per shard.
    shard_starts = F.broadcast(total(indexed, ["shard"], first="min(position)"))
    assignments = indexed.join(shard_starts, "shard").selectExpr(
        "id", "curve", "shard", "position - first AS slot"
    )
    return assignments.withColumnRenamed("id", id_col)


def write_shards(
    df: DataFrame,
    assignments: DataFrame,
    dimensions: Sequence[str],
    path: str,
    *,
    id_col: str = "doc_id",
) -> DataFrame:
    """Write one Parquet file per shard to a new directory, sorted by slot, and return each shard's value ranges.

    The ranges are ``min_<dimension>`` and ``max_<dimension>``. The Parquet statistics hold the same ranges, so Spark
    applies data skipping automatically. Existing ``shard`` and ``slot`` columns in ``df`` are replaced.
    """
    sharded = df.drop("shard", "slot").join(
        assignments.select(id_col, "shard", "slot"), id_col
    )
    sharded.repartition("shard").sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)
    written = df.sparkSession.read.schema(sharded.schema).parquet(path)
    range_aggs = [
        agg(name).alias(f"{agg.__name__}_{name}")
        for name in dimensions
        for agg in (F.min, F.max)
    ]
    return written.groupBy("shard").agg(F.count("*").alias("n_rows"), *range_aggs)


def hilbert_index(coords: Sequence[Column], bits: int) -> Column:
    """Compute the Hilbert index of a point whose coordinates have ``bits`` bits each.

    Starting from the most significant bit, each bit level selects one corner of the current hypercube. A state table
    maps that corner to its step along the curve and to the curve's orientation at the next level.
    """
    num_dims = len(coords)
    state_table = F.from_json(
        F.lit(str(_build_hilbert_state_table(num_dims))), "array<int>"
    )
    corners = [
        sum(
            F.shiftleft(F.shiftright(coord, level).bitwiseAND(1), axis)
            for axis, coord in enumerate(coords)
        )
        for level in reversed(range(bits))
    ]

    def advance_state(acc: Column, corner: Column) -> Column:
        entry = F.get(state_table, acc["turn"] + corner.cast("int"))
        step = entry.bitwiseAND((1 << num_dims) - 1)
        return F.struct(
            (F.shiftleft(acc["index"], num_dims) + step).alias("index"),
            (entry - step).alias("turn"),
        )

    initial_state = F.struct(F.lit(0), F.lit(0)).cast("struct<index: long, turn: int>")
    return F.aggregate(
        F.array(*corners), initial_state, advance_state, lambda acc: acc["index"]
    )


def _build_hilbert_state_table(num_dims: int) -> list[int]:
    """Build the transition table that maps ``state + corner`` to the next state plus the step along the curve.

    A state encodes an entry corner and a direction axis. Follows Hamilton, "Compact Hilbert Indices", 2006.
    """
    num_corners = 1 << num_dims

    def rotated_gray_code(value: int, axis: int) -> int:
        shifted = (value ^ value >> 1) << axis + 1
        return (shifted | shifted >> num_dims) % num_corners

    table = [0] * (num_dims * num_corners * num_corners)
    for state in range(0, len(table), num_corners):
        axis, entry = divmod(state // num_corners, num_corners)
        for step in range(num_corners):
            next_entry = entry ^ rotated_gray_code(max(step - 1, 0) & ~1, axis)
            even_step = step + step % 2
            next_axis = (
                axis + max((even_step & -even_step).bit_length(), 1)
            ) % num_dims
            table[state + (entry ^ rotated_gray_code(step, axis))] = (
                next_axis * num_corners + next_entry
            ) * num_corners + step
    return table


def _compute_cell_boundaries(
    points: DataFrame, axis: str, row_count: int, bits: int
) -> list[tuple[int, object]]:
    """Collect the lower bound of each non-empty cell (at most ``2 ** bits`` rows). Values are binned by midrank."""
    value_counts = total(points, [f"{axis} AS value"], size="count(*)")
    value_counts = with_global_running_total(
        value_counts, ["value"], "size", "before"
    ).filter("value IS NOT NULL")
    cell_expr = (
        f"int((2 * before + size) * {1 << bits} div {2 * max(row_count, 1)}) AS cell"
    )
    return sorted(
        map(tuple, total(value_counts, [cell_expr], value="min(value)").collect())
    )


def _find_cell_index(value: Column, boundaries: list[tuple[int, object]]) -> Column:
    """Binary-search the cells' lower bounds. Null fails every comparison, so it maps to the first cell."""
    if len(boundaries) < 2:
        return F.lit(boundaries[0][0] if boundaries else 0)
    mid = len(boundaries) // 2
    upper_branch = F.when(
        value >= F.lit(boundaries[mid][1]), _find_cell_index(value, boundaries[mid:])
    )
    return upper_branch.otherwise(_find_cell_index(value, boundaries[:mid]))
