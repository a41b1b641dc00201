"""Read finished workbooks from a folder or a table of binary content into the ``sheet_rows`` schema.

A zipped worksheet isn't splittable, so a single task streams each file's run-sheet columns as raw literals.
Spark then drops the rows of partially read files, evaluates formulas, and casts the cells to their column types.
"""

from __future__ import annotations

import io
import posixpath
import zipfile
from collections.abc import Callable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from functools import partial
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spotledger.errors import ConfigurationError
from spotledger.files import Folder, list_files, open_folder, repartition_files_by_size
from spotledger.functions.cells import cast_cell_value
from spotledger.functions.file_names import resolve_ledger_name
from spotledger.functions.text import to_sql_literals
from spotledger.operators import pages
from spotledger.operators.frames import extend
from spotledger.operators.ledger import IS_RUN_SHEET
from spotledger.operators.unsaved_formulas import evaluate_unsaved_formulas
from spotledger.schemas import (
    CELL_STYLE_TYPE,
    WORKBOOK_CELLS_SCHEMA,
    WORKBOOK_LAYOUT,
    to_ddl,
)
from spotledger.sources import workbook_parts
from spotledger.sources.tables import Tables
from spotledger.sources.workbook_looks import (
    DEFAULT_STYLE,
    read_column_widths,
    read_cell_styles,
)
from spotledger.sources.workbook_parts import outline
from spotledger.sources.workbook_rows import EMPTY_CELL, Cell, SheetReader
from spotledger.workspace import register_pickle_by_value, stage

register_pickle_by_value(__name__)

DEFAULT_TEMPLATE_NAME = "house.xlsx"

_COLUMN_NAMES_BY_LABEL = {column.label: column.name for column in WORKBOOK_LAYOUT} | {
    "Number": "spot_no"
}
_CELLS_TYPE = "array<struct<number string, text string, status string, style int>>"
_ROW_SCHEMA = {
    "sheet_file": "string",
    "source_file": "string",
    "is_1904": "boolean",
    "row_no": "bigint",
    "cells": _CELLS_TYPE,
}
_FORMULA_INPUTS_SCHEMA = {
    "file_row": "int",
    "unsaved": "array<struct<column int, formula string, row int, shift int>>",
    "spare_cells": _CELLS_TYPE,
    "columns": "array<int>",
}
_TRAILER_SCHEMA = {
    "error": "string",
    "rows_read": "bigint",
    "looks": f"map<int, {CELL_STYLE_TYPE}>",
    "headings": "array<int>",
    "widths": "array<double>",
}


@dataclass(frozen=True)
class Workbooks:
    """The result of reading a set of workbook files.

    ``files`` lists every ``sheet_file`` with its ``status`` (``skipped``, ``unreadable`` or ``read``), ``error`` and
    ``rows_read``. ``rows`` holds the 29 ``cells`` of each row in the files that were read successfully.
    """

    files: DataFrame
    rows: DataFrame

    def calculated(self) -> Workbooks:
        """Return a copy in which formulas without a cached value are evaluated where possible."""
        return Workbooks(
            self.files,
            stage(
                evaluate_unsaved_formulas(self.rows).select(*_ROW_SCHEMA),
                "calculated-rows",
            ),
        )

    def saved_values(self) -> DataFrame:
        """Return the rows as stored. Formulas without a value and text in numeric columns become null."""
        return self._typed("sheet_file", lenient=False)

    def ledger_values(self) -> DataFrame:
        """Return the rows with their ledger file names, also parsing dates and times that were entered as text."""
        return self._typed(
            resolve_ledger_name("sheet_file", "source_file"), lenient=True
        )

    def formulas(self) -> DataFrame:
        """Return one row per formula cell, with its ``status`` and value."""
        cells = self.rows.selectExpr(
            "sheet_file", "row_no", "posexplode(cells) AS (place, cell)"
        )
        return cells.where("cell.status IS NOT NULL").selectExpr(
            "sheet_file",
            "row_no",
            f"array({to_sql_literals(WORKBOOK_CELLS_SCHEMA)})[place] AS column_name",
            "cell.status",
            "try_cast(cell.number AS double) AS number_value",
            "cell.text AS text_value",
        )

    def _typed(self, file_name_expr: str, lenient: bool) -> DataFrame:
        cells_df = extend(
            self.rows,
            **{
                column: f"cells[{index}]"
                for index, column in enumerate(WORKBOOK_CELLS_SCHEMA)
            },
        )
        cast_exprs = (
            f"{cast_cell_value(column, data_type, 'is_1904', lenient)} AS {column}"
            for column, data_type in WORKBOOK_CELLS_SCHEMA.items()
        )
        return cells_df.selectExpr(
            f"{file_name_expr} AS sheet_file", "row_no", *cast_exprs
        )


def read_workbooks(
    tables: Tables,
    sheets_dir: str | None = None,
    *,
    loose_headings: bool = False,
    with_looks: bool = False,
) -> Workbooks:
    """Read run sheets from ``sheets_dir``, or from ``workbook_files`` by default. A corrupt file never fails the job.

    Headers are matched by exact label, using the leftmost of any duplicates. ``loose_headings`` ignores surrounding
    whitespace and marks a worksheet with no recognised header as unreadable. ``with_looks`` adds each file's formatting:
    the cell styles it uses (``looks``), and the header styles (``headings``) and ``widths`` of its 29 columns.
    """
    folder = open_folder(tables.spark, sheets_dir) if sheets_dir else None
    if folder:
        files = list_files(tables.spark, folder).withColumnRenamed("name", "sheet_file")
        run_sheet_files = repartition_files_by_size(files.where(IS_RUN_SHEET)).select(
            "sheet_file"
        )
    else:
        files = tables["workbook_files"]
        # Decompression costs far more than shuffling the compressed bytes, so spread the files across all tasks.
        run_sheet_files = files.where(IS_RUN_SHEET).repartition(
            int(tables.spark.conf.get("spark.sql.shuffle.partitions"))
        )
    schema = StructType.fromDDL(
        to_ddl(_ROW_SCHEMA | _FORMULA_INPUTS_SCHEMA | _TRAILER_SCHEMA)
    )
    read = partial(
        _read_workbook_rows,
        folder,
        loose_headings,
        with_looks,
        workbook_parts.WORKSHEET_ROWS,
    )
    read = stage(
        run_sheet_files.mapInArrow(
            partial(_read_batches, read, to_arrow_schema(schema)), schema
        ),
        "workbooks",
    )

    trailers = read.where("row_no IS NULL").select("sheet_file", *_TRAILER_SCHEMA)
    failed_pages = trailers.where("error IS NOT NULL AND rows_read > 0")
    failed_pages = failed_pages.selectExpr(
        "sheet_file",
        f"explode(sequence(0, shiftright(rows_read, {pages.PAGE_BITS}))) AS page",
    )
    rows = pages.with_page(read.where("row_no > 0")).join(
        stage(failed_pages, "torn-pages"), ["sheet_file", "page"], "left_anti"
    )
    file_statuses = extend(trailers, status="IF(error IS NULL, 'read', 'unreadable')")
    skipped_files = files.where(f"NOT {IS_RUN_SHEET}").selectExpr(
        "sheet_file", "'skipped' AS status"
    )
    return Workbooks(
        file_statuses.unionByName(skipped_files, allowMissingColumns=True),
        rows.select(*_ROW_SCHEMA, *_FORMULA_INPUTS_SCHEMA),
    )


def resolve_template(
    tables: Tables, template: str | bytes | None = None
) -> bytes | None:
    """Return the content of ``template`` (a path or bytes), falling back to ``workbook_templates`` and then to None."""
    if template:
        return (
            template
            if isinstance(template, bytes)
            else read_template(tables.spark, template, tables.limits.template_bytes)
        )
    if "workbook_templates" not in tables:
        return None
    templates = tables["workbook_templates"]
    template_row = templates.orderBy(
        templates["template_file"] != DEFAULT_TEMPLATE_NAME, "template_file"
    ).first()
    return template_row and _enforce_size_limit(
        template_row.template_file,
        bytes(template_row.content),
        tables.limits.template_bytes,
    )


def require_template(tables: Tables, template: str | bytes | None = None) -> bytes:
    """Resolve the template, raising ``ConfigurationError`` if none is available."""
    if not (content := resolve_template(tables, template)):
        raise ConfigurationError(
            f"No template was given, and workbook_templates holds no {DEFAULT_TEMPLATE_NAME}."
        )
    return content


def read_template(spark: SparkSession, path: str, max_bytes: int = 20_000_000) -> bytes:
    """Read a template workbook of at most ``max_bytes``. Its content is sent to every task that writes workbooks."""
    folder, name = posixpath.split(path)
    try:
        with open_folder(spark, folder or ".").open(name) as file:
            return _enforce_size_limit(
                path, file.read(min(file.size(), max_bytes + 1)), max_bytes
            )
    except OSError as error:
        raise ConfigurationError(
            f"The template {path} can't be read: {error}"
        ) from error


def _enforce_size_limit(name: str, content: bytes, max_bytes: int) -> bytes:
    if not 0 < len(content) <= max_bytes:
        raise ConfigurationError(
            f"The template {name} is empty or larger than {max_bytes:,} bytes."
        )
    return content


def _read_batches(
    read: Callable[[dict], Iterator[dict]],
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    files = (
        batch.slice(index, 1).to_pylist()[0]
        for batch in batches
        for index in range(len(batch))
    )
    for rows in batched((row for file in files for row in read(file)), 2000):
        yield pa.RecordBatch.from_pylist(rows, schema)


def _read_workbook_rows(
    folder: Folder | None, loose: bool, with_looks: bool, full_at: int, file: dict
) -> Iterator[dict]:
    """Yield a file's rows, then a trailer record without a ``row_no`` that reports the row count and any error."""
    file_fields = {"sheet_file": file["sheet_file"]}
    row_no = 0
    style_ids = set()
    try:
        with (
            folder.open(file["sheet_file"]) if folder else io.BytesIO(file["content"])
        ) as stream:
            if stream.read(2) != b"PK":
                raise zipfile.BadZipFile("File is not a zip file")
            metadata = outline(archive := zipfile.ZipFile(stream))
            file_fields |= {
                "source_file": metadata.source_file,
                "is_1904": metadata.is_1904,
            }
            reader = SheetReader(
                archive, metadata, partial(_resolve_column_indexes, loose)
            )
            for row_no, row in enumerate(reader.rows(full_at), 1):
                style_ids.update(cell.style for cell in row["cells"])
                yield file_fields | row | {"row_no": row_no}
            trailer = _read_formatting(reader, style_ids) if with_looks else {}
    # Corrupt archives and XML raise too many exception types to list.
    except Exception as error:
        trailer = {"error": f"{type(error).__name__}: {error}"}
    yield file_fields | trailer | {"rows_read": row_no}


def _read_formatting(reader: SheetReader, style_ids: set[int]) -> dict:
    """Read cell styles and column widths. Corrupt formatting falls back to defaults, so the file's values are kept."""
    columns, styles, widths = (
        reader.columns or [None] * len(WORKBOOK_CELLS_SCHEMA),
        {},
        [None] * len(WORKBOOK_CELLS_SCHEMA),
    )
    with suppress(Exception):
        styles = dict(enumerate(read_cell_styles(reader.book)))
    with suppress(Exception):
        widths = read_column_widths(
            reader.book, reader.contents.paths[reader.contents.active], columns
        )
    header_style_ids = [
        reader.headings.get(column, EMPTY_CELL).style for column in columns
    ]
    used_styles = {
        style_id: styles.get(style_id, DEFAULT_STYLE)
        for style_id in style_ids.union(header_style_ids)
    }
    return {"looks": used_styles, "headings": header_style_ids, "widths": widths}


def _resolve_column_indexes(loose: bool, headings: dict[int, Cell]) -> list[int | None]:
    labels = {
        column: cell.text.strip() if loose else cell.text
        for column, cell in headings.items()
        if cell.text
    }
    indexes_by_name = {
        _COLUMN_NAMES_BY_LABEL[label]: column
        for column, label in sorted(labels.items(), reverse=True)
        if label in _COLUMN_NAMES_BY_LABEL
    }
    if loose and not indexes_by_name:
        raise ValueError("the first row holds no run-sheet heading")
    return [indexes_by_name.get(name) for name in WORKBOOK_CELLS_SCHEMA]
