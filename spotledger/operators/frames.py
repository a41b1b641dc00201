"""Projection, aggregation and join helpers that take SQL expression strings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def extend(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns."""
    return rows.withColumns({name: F.expr(sql) for name, sql in columns.items()})


def extend_with_codegen_barrier(
    rows: DataFrame, barrier_col: str, /, **columns: str
) -> DataFrame:
    """Like ``extend``, but for many or long expressions. ``barrier_col`` must be a column that is used downstream.

    Whole-stage code generation would fuse the expressions into one method too large for the JVM to compile. Passing
    ``barrier_col`` through an identity lambda excludes the projection from it, regardless of the session config.
    """
    return extend(
        rows,
        **columns,
        **{barrier_col: f"transform(array({barrier_col}), same -> same)[0]"},
    )


def filter_without_pushdown(rows: DataFrame, condition: str) -> DataFrame:
    """Filter on columns that are expensive to compute, preventing predicate pushdown.

    Spark would push a ``where`` down towards the scan and recompute those columns there for every input row.
    """
    return rows.selectExpr(
        "*", f"explode(IF({condition}, array(true), NULL)) AS _kept"
    ).drop("_kept")


def total(rows: DataFrame, group_by: Sequence[str], /, **aggs: str) -> DataFrame:
    """Group by columns or by ``expression AS name``, and aggregate."""
    return rows.groupBy(*map(F.expr, group_by)).agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in aggs.items())
    )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    also: str = "true",
) -> DataFrame:
    """Join ``table`` to ``rows`` using null-safe equality on ``keys`` and the additional condition ``also``.

    Adaptive query execution can split a skewed key only when the join reads directly from its own two shuffles.
    Null-safe keys never match the partitioning of an upstream or downstream aggregation, so this join always gets its
    own shuffles, and the next aggregation runs a partial aggregation before shuffling. There is no broadcast hint:
    Spark broadcasts ``table`` automatically if it is small enough.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    condition = " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    return rows.join(
        table.withColumnsRenamed(aliases), F.expr(f"{condition} AND ({also})"), how
    ).drop(*aliases.values())


def salted_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], salt: str
) -> DataFrame:
    """Run a left ``lookup`` that spreads hot keys by the ``salt`` expression, without relying on Spark's skew handling.

    Each row of ``table`` is replicated only for the salt values that occur with its key.
    """
    salted = extend(rows, _salt=salt)
    replicated = lookup(salted.select(*keys, "_salt").distinct(), table, keys, "inner")
    return lookup(salted, replicated, [*keys, "_salt"]).drop("_salt")


def top_n_per_group(
    rows: DataFrame, partition_by: Sequence[str], order_by: Sequence[str], n: int = 1
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based row number as ``place``.

    Spark also applies the limit before the shuffle, so each task sends at most ``n`` rows even for a skewed group.
    """
    row_number = f"row_number() OVER (PARTITION BY {', '.join(partition_by)} ORDER BY {', '.join(order_by)})"
    return extend(rows, place=row_number).filter(f"place <= {n}")
