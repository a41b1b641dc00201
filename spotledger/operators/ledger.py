"""Combine finished, manually edited run sheets into a single ledger."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from spotledger.functions import clock, numbers
from spotledger.functions.file_names import sheet_name
from spotledger.operators import pages
from spotledger.operators.frames import extend, total
from spotledger.operators.sequences import with_global_running_total
from spotledger.schemas import LEDGER_SCHEMA, MONEY_COLUMNS, WORKBOOK_CELLS_SCHEMA
from spotledger.workspace import stage

# The input may include a previously combined workbook. Combining it again would double-count every spot.
COMBINED_FILE_NAME = "combined_output.xlsx"
IS_RUN_SHEET = f"((endswith(sheet_file, '.xlsx') OR endswith(sheet_file, '.xlsm')) AND sheet_file != '{COMBINED_FILE_NAME}')"


def with_missing_columns(df: DataFrame) -> DataFrame:
    """Add any missing ``WORKBOOK_CELLS_SCHEMA`` columns as typed nulls."""
    missing_cols = WORKBOOK_CELLS_SCHEMA.keys() - set(df.columns)
    return extend(
        df,
        **{
            name: f"CAST(NULL AS {WORKBOOK_CELLS_SCHEMA[name]})"
            for name in missing_cols
        },
    )


def with_amounts(df: DataFrame, columns: Sequence[str] = MONEY_COLUMNS) -> DataFrame:
    """Parse money columns into amounts, defaulting to 0, and count each row's parse failures in ``unreadable``.

    Blank cells, ``-`` and ``N/A`` are treated as 0 and don't count as failures.
    """
    stripped = extend(
        df, **{f"_{name}": numbers.strip_currency_formatting(name) for name in columns}
    )
    parsed = extend(stripped, **{name: numbers.amount(f"_{name}") for name in columns})
    failure_count = " + ".join(
        f"IF({name} IS NULL AND _{name} NOT IN ('', '-', 'N/A'), 1, 0)"
        for name in columns
    )
    filled = extend(
        parsed,
        unreadable=failure_count,
        **{name: numbers.coalesce_zero(name) for name in columns},
    )
    return filled.drop(*(f"_{name}" for name in columns))


def with_seconds(df: DataFrame) -> DataFrame:
    """Add ``in_s``, ``out_s`` and ``length_s`` (0 if missing) and the duration ``block_s``, which may span midnight."""
    decoded = extend(
        df,
        in_s=clock.from_day_fraction("time_in"),
        out_s=clock.from_day_fraction("time_out"),
    )
    return extend(
        decoded,
        block_s=f"out_s - in_s + IF(out_s < in_s, {clock.SECONDS_PER_DAY}, 0)",
        in_s=numbers.coalesce_zero("in_s"),
        out_s=numbers.coalesce_zero("out_s"),
        length_s=numbers.coalesce_zero(clock.from_day_fraction("spot_length")),
    )


def with_combined_row(df: DataFrame) -> DataFrame:
    """Add ``combined_row``, a 1-based global row number ordered by sheet name and ``row_no``, without a global sort."""
    df = pages.with_page(df)
    keys = ["sheet_file", "page"]
    offsets = with_global_running_total(
        total(df, keys, size="count(*)"), keys, "size", "rows_before"
    )
    numbered = pages.join_pages(
        pages.with_page_row(df, "sheet_file"), offsets, file="sheet_file"
    )
    return extend(numbered, combined_row="rows_before + page_row").drop(
        "page", "page_row", "size", "rows_before"
    )


def concatenate_run_sheets(sheets: DataFrame) -> DataFrame:
    """Add ``combined_row`` to newly built run sheets. ``sheet_row`` has no gaps, so one offset per order is enough."""
    row_counts = total(sheets, ["source_file"], size="count(*)")
    offsets = stage(
        with_global_running_total(row_counts, ["source_file"], "size", "rows_before"),
        "sheet-offsets",
    )
    num_tasks = pages.estimate_task_count(
        sheets.sparkSession, total(offsets, [], spots="sum(size)").first().spots or 0
    )
    page_expr = f"explode(sequence(0, shiftright(size, {pages.PAGE_BITS}))) AS page"
    page_offsets = pages.spread(
        offsets.selectExpr("source_file", page_expr, "rows_before"), num_tasks
    )
    partitioned = pages.spread(
        extend(sheets, page=f"shiftright(sheet_row, {pages.PAGE_BITS})"), num_tasks
    )
    numbered = extend(
        pages.join_pages(partitioned, page_offsets, "left"),
        combined_row="rows_before + sheet_row",
    )
    return numbered.select(*sheets.columns, "combined_row")


def summarize_sheet_rows(df: DataFrame) -> DataFrame:
    """Count the rows added and skipped per sheet, plus a grand total row with a null ``sheet_file``."""
    return summarize_sheet_sizes(
        total(df, ["sheet_file"], size="count(*)"), IS_RUN_SHEET
    )


def summarize_sheet_sizes(row_counts: DataFrame, is_included: str) -> DataFrame:
    """Build the same summary as ``summarize_sheet_rows`` from each sheet's precomputed ``size``."""
    per_sheet = row_counts.selectExpr(
        "sheet_file",
        f"IF({is_included}, 1L, 0L) AS sheets_combined",
        f"IF({is_included}, size, 0L) AS rows_added",
        f"IF({is_included}, 0L, size) AS rows_skipped",
    )
    grand_total = total(
        per_sheet,
        [],
        **{name: f"coalesce(sum({name}), 0)" for name in per_sheet.columns[1:]},
    )
    return per_sheet.unionByName(grand_total, allowMissingColumns=True)


def to_ledger_rows(run_sheet: DataFrame) -> DataFrame:
    """Convert a newly built run sheet to the ledger schema."""
    return extend(
        run_sheet,
        sheet_file=sheet_name("source_file"),
        row_no="sheet_row",
        time_in=clock.to_day_fraction(clock.time_to_seconds("time_in")),
        time_out=clock.to_day_fraction(clock.time_to_seconds("time_out")),
        spot_length=clock.to_day_fraction("length_s"),
    ).select(*LEDGER_SCHEMA)
