"""Compute run-sheet columns from user-defined formulas, like those in a workbook template."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from spotledger.functions.dates import weekday_name
from spotledger.functions.numbers import coalesce_zero
from spotledger.operators.frames import extend
from spotledger.schemas import MONEY_COLUMNS, RUN_SHEET_SCHEMA

# Pairs of a column name and a Spark SQL expression over the run sheet.
Formulas = Sequence[tuple[str, str]]

HOUSE_FORMULAS: Formulas = (
    ("day_name", weekday_name("air_date")),
    ("spot_value", "gross_rate"),
    ("station_net", "spot_value - broker_fees"),
)

# These columns are set by the conversion and can't be overridden by formulas.
PROTECTED_COLUMNS = (
    "time_in",
    "time_out",
    "length_s",
    "end_date",
    "broker_fees",
    "bill_month",
    "priority",
)
_ROW_KEY_COLUMNS = ("source_file", "row_no", "sheet_row")


def apply_formulas(run_sheet: DataFrame, formulas: Formulas) -> DataFrame:
    """Apply the formulas in order, so that each can reference the results of earlier ones.

    Formulas for protected columns are ignored. Run-sheet columns keep their schema types, and null amounts become 0.
    Any other name creates an intermediate column that later formulas can use but that isn't persisted.
    """
    for column, formula in formulas:
        name = column.lower()
        if name in PROTECTED_COLUMNS or name in _ROW_KEY_COLUMNS:
            continue
        expr = (
            coalesce_zero(f"({formula})") if name in MONEY_COLUMNS else f"({formula})"
        )
        run_sheet = extend(
            run_sheet,
            **{
                name: (
                    f"CAST({expr} AS {RUN_SHEET_SCHEMA[name]})"
                    if name in RUN_SHEET_SCHEMA
                    else expr
                )
            },
        )
    return run_sheet
