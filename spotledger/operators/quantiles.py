"""Exact quantiles for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from spotledger.functions.numbers import magnitude_bucket
from spotledger.operators.frames import extend, lookup, total
from spotledger.operators.sequences import with_running_total
from spotledger.workspace import materialize


def lower_percentiles(
    df: DataFrame, group_cols: Sequence[str], value_col: str, **percentiles: int
) -> DataFrame:
    """Return each group's ``size`` and named percentiles, taking the value at rank ``ceil(size * percent / 100)``.

    ``value_col`` must contain positive numbers. Percentiles are computed from a histogram segmented by magnitude, so
    no task has to hold a whole group and decimals keep full precision.
    """
    histogram_df = materialize(total(df, [*group_cols, value_col], copies="count(*)"))
    cumulative_df = with_running_total(
        extend(histogram_df, segment=magnitude_bucket(value_col)),
        group_cols,
        [value_col],
        "copies",
        "below",
    )
    cumulative_df = lookup(
        cumulative_df,
        total(histogram_df, group_cols, size="sum(copies)"),
        group_cols,
        "inner",
    )
    agg_exprs = {
        name: f"max(IF(below * 100 < size * {percent}, {value_col}, NULL))"
        for name, percent in percentiles.items()
    }
    return total(cumulative_df, [*group_cols, "size"], **agg_exprs)
