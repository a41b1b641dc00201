"""Compare the results of two sets of formulas on the same run sheet."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from spotledger.functions.numbers import coalesce_zero
from spotledger.operators.frames import extend, total
from spotledger.schemas import FEE_AMOUNT_TYPE, MONEY_COLUMNS, SHEET_LAYOUT

# A row-wise transform that populates a run sheet's cells and preserves any other columns.
SheetTransform = Callable[[DataFrame], DataFrame]

_SHEET_COLUMNS = [column.name for column in SHEET_LAYOUT]


def compare_sheet_transforms(
    sheet_df: DataFrame, current: SheetTransform, proposed: SheetTransform
) -> DataFrame:
    """Return one row per order and ``column_name`` where ``proposed`` and ``current`` differ for any spot.

    Both transforms run on the same row, so no join is needed and only aggregates by order and column are shuffled.
    """
    df = current(
        extend(sheet_df, **{f"_unfilled_{name}": name for name in _SHEET_COLUMNS})
    )
    df = extend(df, **{f"_was_{name}": name for name in _SHEET_COLUMNS})
    df = proposed(extend(df, **{name: f"_unfilled_{name}" for name in _SHEET_COLUMNS}))
    changes_expr = f"inline(array_compact(array({', '.join(map(_cell_change_expr, _SHEET_COLUMNS))})))"
    return total(
        df.selectExpr("source_file", "sheet_row", changes_expr),
        ["source_file", "column_name"],
        spots_changed="count(*)",
        spots_emptied="count_if(is_emptied)",
        first_sheet_row="min(sheet_row)",
        amount_change="sum(difference)",
    )


def _cell_change_expr(name: str) -> str:
    """Build SQL for a cell's change, null if unchanged. Amounts get a tolerance for 15-digit spreadsheet precision."""
    old_value = f"_was_{name}"
    is_same = f"{name} <=> _was_{name}"
    difference = f"CAST(NULL AS {FEE_AMOUNT_TYPE})"
    if name in MONEY_COLUMNS:
        tolerance = f"1e-12D * greatest(abs(double({old_value})), abs(double(_was_gross_rate)), 1000D)"
        is_same += f" OR abs(double({name} - {old_value})) <= {tolerance}"
        difference = f"{coalesce_zero(name)} - {coalesce_zero(old_value)}"
    return f"IF({is_same}, NULL, ('{name}' AS column_name, {name} IS NULL AS is_emptied, {difference} AS difference))"
