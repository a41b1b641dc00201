"""Jobs that process finished workbook files. If set, the ``sheets_dir`` directory replaces ``workbook_files``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotledger.functions.text import literal, to_sql_literals
from spotledger.operators import ledger, pages
from spotledger.operators.frames import extend, lookup, total
from spotledger.operators.looks import (
    collect_distinct_styles,
    build_style_lookup,
    remap_style_ids,
    with_style_attributes,
)
from spotledger.operators.sequences import with_global_running_total
from spotledger.schemas import WORKBOOK_CELLS_SCHEMA
from spotledger.sinks.combined_workbook import WORKSHEET_NAME, write_combined_workbook
from spotledger.sinks.output import OutDir, Output
from spotledger.sinks.workbook_template import build_styled_workbook
from spotledger.sources.tables import Source, open_tables
from spotledger.sources.workbooks import Workbooks, read_workbooks
from spotledger.sources.written_workbooks import (
    styles_of,
    written_formatting,
    written_rows,
)


def read_finished_workbooks(
    spark: SparkSession,
    source: Source,
    out_dir: OutDir = None,
    *,
    sheets_dir: str | None = None,
) -> DataFrame:
    """Read the saved values of finished workbooks into sheet rows, matching columns by header.

    A file that can't be read completely yields one row flagged ``unreadable``, and its error is written to
    ``unreadable_sheets``. Formulas without a cached value are returned as null and listed in ``unsaved_formulas``.
    """
    books = read_workbooks(open_tables(spark, source), sheets_dir)
    write_issue_reports(books, Output(spark, out_dir))
    failed = books.files.filter("status = 'unreadable'").selectExpr(
        "sheet_file", "0L AS row_no", "true AS unreadable"
    )
    return failed.unionByName(
        extend(books.saved_values(), unreadable="false"), allowMissingColumns=True
    )


def freeze_workbook_formulas(
    spark: SparkSession, source: Source, *, sheets_dir: str | None = None
) -> DataFrame:
    """Resolve formulas to values, so that sheets never opened in a spreadsheet app keep their commission and net.

    Cached values are kept with status ``saved``. Other formulas are ``calculated`` if they use only constants, numbers
    from the same row, arithmetic, comparisons, ``IF`` and weekday names. Unsupported, circular or failing formulas are
    ``unresolved``.
    """
    return (
        read_workbooks(open_tables(spark, source), sheets_dir).calculated().formulas()
    )


def combine_workbooks(
    spark: SparkSession,
    source: Source,
    out_dir: OutDir = None,
    *,
    sheets_dir: str | None = None,
) -> DataFrame:
    """Copy the values of all readable workbooks into ``combined_output.xlsx``, and account for every file.

    Formulas become their frozen values, and unresolved ones stay empty. The account, with the workbook's location and
    the reason for each unreadable file, goes to ``workbook_account``.
    """
    books = read_workbooks(open_tables(spark, source), sheets_dir).calculated()
    output = Output(spark, out_dir)
    location = "string(NULL)"
    if not books.files.filter("status != 'skipped'").isEmpty():
        write_combined_workbook(books.rows, output.folder)
        location = literal(output.path(ledger.COMBINED_FILE_NAME))

    indices = {
        name: list(WORKBOOK_CELLS_SCHEMA).index(name)
        for name in ("gross_rate", "broker_fees")
    }
    rows = extend(
        books.rows,
        **{
            name: f"coalesce(cells[{i}].number, cells[{i}].text)"
            for name, i in indices.items()
        },
    )
    totals = total(
        ledger.with_amounts(rows, list(indices)),
        ["sheet_file"],
        rows_added="count(*)",
        unresolved_cells="sum(size(filter(cells.status, status -> status = 'unresolved')))",
        gross="sum(gross_rate)",
        commission="sum(broker_fees)",
    )
    files = books.files.selectExpr(
        "sheet_file", "status", "error", "bigint(status = 'read') AS files_combined"
    )
    files = files.replace("read", "combined", "status")
    files = files.join(totals, "sheet_file", "left")
    metrics = ["files_combined", *totals.columns[1:]]
    grand_total = extend(
        total(files, [], **{name: f"sum({name})" for name in metrics}), status="'total'"
    )
    summary = extend(
        files.unionByName(grand_total, True),
        gross="double(gross)",
        commission="double(commission)",
    )
    summary = output.publish(
        "workbook_account",
        extend(summary.fillna(0, metrics), output_location=location),
        "json",
    )
    return summary.select("sheet_file", "status", *metrics)


def carry_workbook_formatting(
    spark: SparkSession,
    source: Source,
    out_dir: OutDir = None,
    *,
    sheets_dir: str | None = None,
) -> DataFrame:
    """Write ``combined_output.xlsx`` with every cell in the font, fill, borders, alignment and format of its source.

    The headings' look and the column widths come from the file whose rows are first. Returns, read back from the
    workbook, how many values each file brought to each column in each look.
    """
    books = read_workbooks(open_tables(spark, source), sheets_dir, with_looks=True)
    output = Output(spark, out_dir)
    files = books.files.filter("status = 'read'")
    styles, widths = [], []
    if not books.files.filter("status != 'skipped'").isEmpty():
        styles, first = (
            collect_distinct_styles(files),
            files.orderBy(files["rows_read"] == 0, "sheet_file").first(),
        )
        header_style_ids = first and [
            styles.index(tuple(first.looks[style_id])) for style_id in first.headings
        ]
        template = first and build_styled_workbook(
            WORKSHEET_NAME, styles, header_style_ids, first.widths, {}
        )
        write_combined_workbook(
            remap_style_ids(books.calculated().rows, files, styles),
            output.folder,
            template,
        )
        styles, widths = written_formatting(
            spark, output.folder, ledger.COMBINED_FILE_NAME, len(WORKBOOK_CELLS_SCHEMA)
        )

    style_attrs = with_style_attributes(build_style_lookup(spark, styles))
    counts = lookup(
        _count_styles_by_file(files, output), style_attrs, ["style"], "inner"
    )
    counts = counts.withColumn(
        "column_width", F.get(F.lit(widths).cast("array<double>"), "place")
    )
    keys = [
        "sheet_file",
        f"array({to_sql_literals(WORKBOOK_CELLS_SCHEMA)})[place] AS column_name",
        *style_attrs.columns[1:],
    ]
    return total(counts, keys, cells="sum(cells)", column_width="max(column_width)")


def write_issue_reports(books: Workbooks, output: Output, *extra_cols: str) -> None:
    """Write the ``unreadable_sheets`` and ``unsaved_formulas`` reports, including ``extra_cols`` in the latter."""
    unreadable = books.files.filter("status = 'unreadable'").select(
        "sheet_file", "error"
    )
    unsaved = (
        books.formulas()
        .filter("status != 'saved'")
        .select("sheet_file", "row_no", "column_name", *extra_cols)
    )
    output.publish("unreadable_sheets", unreadable, "json")
    output.publish("unsaved_formulas", unsaved, "json")


def _count_styles_by_file(files: DataFrame, output: Output) -> DataFrame:
    """Count the combined workbook's non-empty ``cells`` by source file, column index (``place``) and ``style``."""
    ranges = files.filter("rows_read > 0").select("sheet_file", "rows_read")
    combined = total(
        ranges,
        [],
        file_name=literal(ledger.COMBINED_FILE_NAME),
        spots="coalesce(sum(rows_read), 0)",
    )
    rows = written_rows(combined, output.folder).selectExpr(
        "first_row", "posexplode(rows) AS (later, xml)"
    )
    rows = pages.with_page(
        rows.selectExpr("first_row + later AS row_no", f"{styles_of('xml')} AS styles")
    )

    ranges = with_global_running_total(ranges, ["sheet_file"], "rows_read", "before")
    first_page, last_page = (
        f"shiftright(before + {row}, {pages.PAGE_BITS})" for row in ("1", "rows_read")
    )
    ranges = extend(ranges, page=f"explode(sequence({first_page}, {last_page}))").hint(
        "merge"
    )
    file_rows = lookup(
        rows, ranges, ["page"], "inner", also="row_no - before BETWEEN 1 AND rows_read"
    )
    # Each file has few distinct row styles, so pre-aggregate the rows before exploding them into cells.
    row_counts = total(file_rows, ["sheet_file", "styles"], size="count(*)")
    cells = row_counts.selectExpr(
        "sheet_file", "size", "posexplode(split(styles, ',')) AS (place, style)"
    )
    return total(
        cells.filter("style != ''"),
        ["sheet_file", "place", "int(style) AS style"],
        cells="sum(size)",
    )
