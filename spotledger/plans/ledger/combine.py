"""Combine finished run sheets into a single ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spotledger.functions.numbers import money_sum
from spotledger.operators import ledger
from spotledger.operators.frames import total
from spotledger.operators.run_sheet import DEFAULT_OPTIONS, SheetOptions
from spotledger.plans import views
from spotledger.plans.ledger.workbooks import write_issue_reports
from spotledger.schemas import MONEY_COLUMNS, WORKBOOK_CELLS_SCHEMA
from spotledger.sinks.output import OutDir, Output
from spotledger.sources.tables import Source, open_tables
from spotledger.sources.workbooks import Workbooks, read_workbooks


def combine_run_sheets(
    spark: SparkSession,
    source: Source,
    out_dir: OutDir = None,
    *,
    sheets_dir: str | None = None,
) -> DataFrame:
    """Concatenate all finished sheets, unchanged and ordered by file name, into the ``combined`` table.

    With ``sheets_dir``, reads the workbooks in that folder instead of ``sheet_rows`` and writes their row counts to
    ``combine_audit``. Unreadable workbooks are skipped and listed in ``unreadable_sheets``. Formulas without a
    cached value are evaluated where possible, and listed in ``unsaved_formulas``.
    """
    tables = open_tables(spark, source)
    output = Output(spark, out_dir)
    if sheets_dir:
        workbooks = read_workbooks(tables, sheets_dir, loose_headings=True).calculated()
        write_issue_reports(workbooks, output, "status", "number_value", "text_value")
        output.publish("combine_audit", _summarize_workbooks(workbooks), "json")
        rows = workbooks.ledger_values()
    else:
        rows = tables["sheet_rows"]
    combined = ledger.with_combined_row(
        ledger.with_missing_columns(rows).filter(ledger.IS_RUN_SHEET)
    )
    return output.publish(
        "combined",
        combined.select("sheet_file", "row_no", "combined_row", *WORKBOOK_CELLS_SCHEMA),
    )


def combine_audit(
    spark: SparkSession, source: Source, *, sheets_dir: str | None = None
) -> DataFrame:
    """Report the rows added and skipped for each sheet in the combine job, with the overall total.

    With ``sheets_dir``, every file in that folder is listed. No rows are counted for files that aren't combined.
    """
    tables = open_tables(spark, source)
    if sheets_dir:
        return _summarize_workbooks(
            read_workbooks(tables, sheets_dir, loose_headings=True)
        )
    return ledger.summarize_sheet_rows(tables["sheet_rows"])


def merge_into_ledger(
    spark: SparkSession,
    source: Source,
    out_dir: OutDir = None,
    *,
    options: SheetOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Upsert the run sheets of the landed orders into the ``ledger`` table, replacing their previous versions.

    A new ledger is initialized from the finished sheets. Returns the merge action and totals for every ledger sheet.
    """
    tables = open_tables(spark, source)
    store = Output(spark, out_dir).ledger
    tables.rules.require_complete()
    existing = (
        store.read()
        if store.live_versions()
        else store.overwrite(views.ledger_rows(tables))
    )
    upserted = store.upsert(
        ledger.to_ledger_rows(views.landed_run_sheet(tables, options))
    )

    sheets = total(
        store.read(),
        ["sheet_file"],
        rows_after="count(*)",
        total_gross=money_sum("gross_rate"),
    )
    sheets = sheets.join(
        total(existing, ["sheet_file"], old="count(*)"), "sheet_file", "left"
    )
    sheets = sheets.join(
        total(upserted, ["sheet_file"], new="count(*)"), "sheet_file", "left"
    )
    action_expr = "CASE WHEN new IS NULL THEN 'kept' WHEN old IS NULL THEN 'inserted' ELSE 'replaced' END AS action"
    return sheets.selectExpr(
        "sheet_file",
        action_expr,
        "coalesce(old, 0) AS rows_before",
        "rows_after",
        "total_gross",
    )


def standardize_money(spark: SparkSession, source: Source) -> DataFrame:
    """Parse the four manually edited money columns of each sheet row into amounts, and count unparseable values."""
    rows = ledger.with_amounts(open_tables(spark, source)["sheet_rows"])
    return rows.select("sheet_file", "row_no", *MONEY_COLUMNS, "unreadable")


def decode_sheet_times(spark: SparkSession, source: Source) -> DataFrame:
    """Convert the day fractions of each sheet row back to whole seconds."""
    rows = ledger.with_seconds(open_tables(spark, source)["sheet_rows"])
    return rows.select("sheet_file", "row_no", "in_s", "out_s", "length_s", "block_s")


def _summarize_workbooks(workbooks: Workbooks) -> DataFrame:
    row_counts = workbooks.files.join(
        total(workbooks.rows, ["sheet_file"], size="count(*)"), "sheet_file", "left"
    )
    return ledger.summarize_sheet_sizes(row_counts.fillna(0, "size"), "status = 'read'")
