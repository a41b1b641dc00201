"""End-to-end pipeline for the month-end close."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spotledger.functions.dates import month_start
from spotledger.functions.file_names import sheet_name
from spotledger.functions.numbers import money_difference, money_sum
from spotledger.operators import ledger, pages
from spotledger.operators.frames import extend, lookup, total
from spotledger.operators.run_sheet import DEFAULT_OPTIONS, SheetOptions
from spotledger.plans.conversion import batches
from spotledger.schemas import RAW_COLUMNS, RUN_SHEET_SCHEMA
from spotledger.sinks.output import OutDir, Output
from spotledger.sources.tables import Source, open_tables
from spotledger.workspace import stage


def month_end_close(
    spark: SparkSession,
    source: Source,
    out_dir: OutDir = None,
    *,
    exports_dir: str | None = None,
    options: SheetOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Convert all exports and landed orders, combine their sheets, and aggregate them for accounting.

    Writes ``run_sheets``, ``manifest``, the combined ``close_ledger``, and ``close_audit``, which summarizes the rows
    each sheet contributed. Returns the totals per billing month, revenue type and billing type.
    """
    tables = open_tables(spark, source, exports_dir)
    output = Output(spark, out_dir)
    tables.rules.require_complete()
    with batches.export_batch(tables, tables.exports) as exported:
        batch = _merge_exported_and_landed(
            exported, batches.build_landed_batch(tables, tables["raw_spots"])
        )
        sheets = batches.write_sheets(tables, batch, output, options)
    batches.record_outcomes(batch, sheets, output)

    combined = output.publish(
        "close_ledger", ledger.concatenate_run_sheets(sheets.select(*RUN_SHEET_SCHEMA))
    )
    with_sheet_file = extend(combined, sheet_file=sheet_name("source_file"))
    output.publish("close_audit", ledger.summarize_sheet_rows(with_sheet_file), "json")
    totals = total(
        combined,
        [
            f"{month_start('bill_month')} AS revenue_month",
            "revenue_type",
            "billing_type",
        ],
        sheets="count(DISTINCT source_file)",
        spots="count(*)",
        gross=money_sum("gross_rate"),
        commission=money_sum("broker_fees", 16),
    )
    return extend(totals, net=money_difference("gross", "commission", 16))


def _merge_exported_and_landed(
    exported: batches.Batch, landed: batches.Batch
) -> batches.Batch:
    """Merge the two batches. For orders present in both, the export takes precedence unless it fails validation."""
    export_statuses = exported.outcomes.select("source_file", "success")
    duplicate_orders = export_statuses.join(landed.outcomes, "source_file", "left_semi")

    def exclude_orders(batch: batches.Batch, orders: DataFrame) -> DataFrame:
        rows = pages.with_page(batch.rows.select("source_file", "row_no", *RAW_COLUMNS))
        excluded_pages = lookup(
            rows.select(*pages.PAGE_KEYS).distinct(),
            orders,
            ["source_file"],
            "left_semi",
        )
        # Staging gives Spark size statistics, so it can broadcast a small set of pages instead of shuffling the rows.
        return rows.join(
            stage(excluded_pages, "pages-sent-twice"), pages.PAGE_KEYS, "left_anti"
        ).drop("page")

    superseded_orders = duplicate_orders.filter("success")
    remaining_landed = landed.outcomes.join(
        superseded_orders, "source_file", "left_anti"
    )
    return batches.Batch(
        exclude_orders(exported, duplicate_orders.filter("NOT success")).union(
            exclude_orders(landed, superseded_orders)
        ),
        lambda: exported.outcomes.unionByName(
            remaining_landed, allowMissingColumns=True
        ),
    )
