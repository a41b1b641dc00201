"""Running totals and previous or next values within groups that may be too large for one task.

A window function processes each group in a single task. To avoid that, a group can be split into *segments*:
contiguous ranges of its sort order, identified by a ``segment`` column that sorts consistently with the rows. The
window then runs per segment, and a second window, over one row per segment, carries the result across segments.
DataFrames without a ``segment`` column use a regular window.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotledger.operators.frames import extend, lookup, total
from spotledger.workspace import materialize

MAX_GROUP_ROWS = 100_000


def split_large_groups(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Materialize ``df`` and split it into evenly sized segments if any group exceeds ``MAX_GROUP_ROWS``.

    Use this when the sort order has no natural segment boundaries.
    """
    df = materialize(df)
    if (
        total(df, group_cols, size="count(*)")
        .filter(f"size > {MAX_GROUP_ROWS}")
        .isEmpty()
    ):
        return df
    return _split_into_even_segments(df, [*group_cols, *order])


def with_running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    weight: str,
    name: str,
) -> DataFrame:
    """Add column ``name`` with the sum of ``weight`` over the group's preceding rows, or 0 for the first row."""
    if "segment" not in df.columns:
        return extend(
            df,
            **{
                name: f"coalesce(sum({weight}) {_preceding_rows_window(group_cols, order)}, 0)"
            },
        )
    segment_keys = [*group_cols, "segment"]
    carry_df = total(df, segment_keys, _carry=f"sum({weight})")
    carry_df = extend(
        carry_df,
        _carry=f"sum(_carry) {_preceding_rows_window(group_cols, ['segment'])}",
    ).filter("_carry IS NOT NULL")
    df = lookup(
        extend(
            df, _local=f"sum({weight}) {_preceding_rows_window(segment_keys, order)}"
        ),
        carry_df,
        segment_keys,
    )
    return extend(df, **{name: "coalesce(_local, 0) + coalesce(_carry, 0)"}).drop(
        "_local", "_carry"
    )


def with_global_running_total(
    df: DataFrame, order: Sequence[str], weight: str, name: str
) -> DataFrame:
    """Add column ``name`` with the sum of the integer ``weight`` over all preceding rows of the DataFrame."""
    df = _split_into_even_segments(df, order)
    # Collects only one sum per shuffle partition.
    segment_sums = dict(total(df, ["segment"], weight=f"sum({weight})").collect())
    offsets = list(
        accumulate(
            (
                segment_sums.get(segment, 0)
                for segment in range(max(segment_sums, default=0))
            ),
            initial=0,
        )
    )
    local_sum = (
        f"coalesce(sum({weight}) {_preceding_rows_window(['segment'], order)}, 0)"
    )
    return extend(
        df, **{name: f"from_json('{offsets}', 'array<bigint>')[segment] + {local_sum}"}
    ).drop("segment")


def with_previous_value(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    value: str,
    name: str,
) -> DataFrame:
    """Add column ``name`` with the last non-null ``value`` in the group's preceding rows."""
    return _with_nearest_value(df, group_cols, order, value, name, "ASC", "max_by")


def with_next_value(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    value: str,
    name: str,
) -> DataFrame:
    """Add column ``name`` with the first non-null ``value`` in the group's following rows."""
    return _with_nearest_value(df, group_cols, order, value, name, "DESC", "min_by")


def _with_nearest_value(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    value: str,
    name: str,
    direction: str,
    agg_func: str,
) -> DataFrame:
    if "segment" not in df.columns:
        return extend(
            df,
            **{
                name: f"last({value}, true) {_preceding_rows_window(group_cols, order, direction)}"
            },
        )
    segment_keys = [*group_cols, "segment"]
    sort_key = f"IF({value} IS NULL, NULL, struct({', '.join(order)}))"
    carry_df = total(df, segment_keys, _carry=f"{agg_func}({value}, {sort_key})")
    carry_df = extend(
        carry_df,
        _carry=f"last(_carry, true) {_preceding_rows_window(group_cols, ['segment'], direction)}",
    )
    df = extend(
        df,
        _local=f"last({value}, true) {_preceding_rows_window(segment_keys, order, direction)}",
    )
    df = lookup(df, carry_df.filter("_carry IS NOT NULL"), segment_keys)
    return extend(df, **{name: "coalesce(_local, _carry)"}).drop("_local", "_carry")


def _split_into_even_segments(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition into segments. The boundaries are sampled, so a checkpoint must fix them before they are used."""
    return materialize(
        extend(
            df.repartitionByRange(*map(F.expr, order)), segment="spark_partition_id()"
        )
    )


def _preceding_rows_window(
    group_cols: Sequence[str], order: Sequence[str], direction: str = "ASC"
) -> str:
    ordering = ", ".join(f"{key} {direction}" for key in order)
    return f"OVER (PARTITION BY {', '.join(group_cols)} ORDER BY {ordering} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
