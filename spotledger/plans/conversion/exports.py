"""Export conversion jobs. If ``exports_dir`` is set, files are read from it instead of the ``export_files`` table."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from spotledger.errors import ConfigurationError
from spotledger.functions.file_names import sheet_name
from spotledger.functions.numbers import coalesce_zero, safe_divide
from spotledger.operators import exports
from spotledger.operators.frames import extend, total
from spotledger.operators.run_sheet import DEFAULT_OPTIONS, SheetOptions
from spotledger.plans.conversion import batches
from spotledger.schemas import OUTCOME_SCHEMA, RUN_SHEET_SCHEMA
from spotledger.sinks.csv_files import write_csv_files
from spotledger.sinks.output import OutDir, Output
from spotledger.sinks.workbooks import write_workbooks
from spotledger.sources.tables import Source, Tables, open_tables
from spotledger.sources.workbooks import resolve_template


def convert_exports(
    spark: SparkSession,
    source: Source,
    out_dir: OutDir = None,
    *,
    exports_dir: str | None = None,
    names: Sequence[str] | None = None,
    deliver_as: str | None = None,
    template: str | None = None,
    options: SheetOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Convert all pending exports, or only those in ``names``, to run sheets. Returns the rows written.

    Sheets are upserted into ``run_sheets`` by order, and each file's outcome and summary are recorded in ``manifest``.
    If ``deliver_as`` is ``csv`` or ``xlsx``, each order is also written to its own file, which the manifest references.
    Workbooks are styled from ``template``, falling back to the one in ``workbook_templates``.
    """
    if deliver_as not in (None, "csv", "xlsx"):
        raise ConfigurationError(
            f"Run sheets are delivered as csv or xlsx, not as {deliver_as}."
        )
    tables = open_tables(spark, source, exports_dir)
    output = Output(spark, out_dir)
    files, requested_files = tables.exports, None
    if names is not None:
        requested_files = spark.createDataFrame(
            pa.table({"source_file": pa.array(sorted(set(names)), pa.string())})
        )
        files = files.join(requested_files, "source_file", "left_semi")
    return _convert_and_write(
        tables, files, requested_files, output, options, deliver_as, template
    )[0].select(*RUN_SHEET_SCHEMA)


def delivered_file_register(
    spark: SparkSession,
    source: Source,
    out_dir: OutDir = None,
    *,
    exports_dir: str | None = None,
    template: str | None = None,
    options: SheetOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Convert pending exports to workbooks and list each order's output path from the manifest.

    ``output_path`` is relative to ``out_dir``. Failed orders have an ``error_code`` and no file.
    """
    tables = open_tables(spark, source, exports_dir)
    output = Output(spark, out_dir)
    _, manifest = _convert_and_write(
        tables,
        tables.exports,
        _find_expected_exports(tables),
        output,
        options,
        "xlsx",
        template,
    )
    return manifest.selectExpr(
        "source_file",
        "error_code",
        f"IF(success, {sheet_name('source_file')}, NULL) AS file_name",
        f"substring(output_location, {len(output.folder) + 2}) AS output_path",
        "rows_written AS spots",
        f"{coalesce_zero('summary.totals.total_gross')} AS total_gross",
    )


def process_batch(
    spark: SparkSession,
    source: Source,
    out_dir: OutDir = None,
    *,
    exports_dir: str | None = None,
    options: SheetOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Convert all pending exports, isolating failures per order. Returns each file's outcome from the manifest.

    An order that has terms but no export file or landed rows is reported as ``file_not_found``.
    """
    tables = open_tables(spark, source, exports_dir)
    output = Output(spark, out_dir)
    return _convert_and_write(
        tables, tables.exports, _find_expected_exports(tables), output, options
    )[1].select(*OUTCOME_SCHEMA)


def batch_outcome(
    spark: SparkSession, source: Source, *, exports_dir: str | None = None
) -> DataFrame:
    """Count the files that would succeed or fail, per batch and overall, without converting them."""
    tables = open_tables(spark, source, exports_dir)
    files = batches.validate_exports(tables, _find_expected_exports(tables))
    files = files.selectExpr(
        "explode(array(false, true)) AS is_total", "batch_id", "success", "rows_written"
    )
    # Add placeholder rows with a null outcome so every batch and the grand total appear even without files.
    for placeholders in (
        tables["batch_settings"].selectExpr("false", "batch_id"),
        spark.range(1).selectExpr("true", "NULL"),
    ):
        files = files.unionByName(
            placeholders.toDF("is_total", "batch_id"), allowMissingColumns=True
        )
    counts = total(
        files,
        ["is_total", "IF(is_total, NULL, batch_id) AS batch_id"],
        files="count(success)",
        succeeded="count_if(success)",
        failed="count_if(NOT success)",
        rows_written=coalesce_zero("sum(rows_written)"),
    )
    return extend(
        counts, success_pct=coalesce_zero(safe_divide("100 * succeeded", "files"))
    )


def replace_corrected_exports(
    spark: SparkSession,
    source: Source,
    out_dir: OutDir = None,
    *,
    options: SheetOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Load each order's first export, then apply its re-exports. Returns the stored sheets.

    A valid re-export replaces all rows of its order. An invalid one is only recorded in ``delivery_log``. One that
    failed in an earlier run solely because of missing terms is converted once the order has them.
    """
    tables = open_tables(spark, source)
    output = Output(spark, out_dir)
    tables.rules.require_complete()
    batches.retry_deliveries(tables, output, options)
    for deferred_ids in (
        exports.find_superseded_deliveries(tables.deliveries, exports.ARRIVAL_ORDER),
        None,
    ):
        batches.apply_deliveries(tables, tables.exports, output, options, deferred_ids)
    output_cols = (
        "bill_code",
        "line",
        "air_date",
        "market",
        "lang",
        "gross_rate",
        "broker_fees",
    )
    return output.sheets.read().select(
        "source_file", "sheet_row", "delivery_id", *output_cols
    )


def _convert_and_write(
    tables: Tables,
    files: DataFrame,
    expected: DataFrame | None,
    output: Output,
    options: SheetOptions,
    deliver_as: str | None = None,
    template: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Convert ``files`` and return the run sheets and manifest records that were written."""
    tables.rules.require_complete()
    workbook_template = (
        resolve_template(tables, template or options.template)
        if deliver_as == "xlsx"
        else None
    )
    with batches.export_batch(tables, files, expected) as batch:
        sheets = batches.write_sheets(tables, batch, output, options)
    labels = tables.rules.output_labels
    receipts = None
    if deliver_as == "csv":
        receipts = write_csv_files(sheets, labels, output.path("csv"))
    elif deliver_as == "xlsx":
        folder = output.path("workbooks")
        receipts = write_workbooks(
            sheets,
            labels,
            folder,
            workbook_template,
            options.formulas,
            options.extended_formulas,
        )
    return sheets, batches.record_outcomes(batch, sheets, output, receipts=receipts)


def _find_expected_exports(tables: Tables) -> DataFrame:
    orders_with_terms, landed_orders = (
        tables[name].select("source_file").distinct()
        for name in ("order_terms", "raw_spots")
    )
    return orders_with_terms.join(landed_orders, "source_file", "left_anti")
