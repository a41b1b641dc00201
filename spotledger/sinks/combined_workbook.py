"""Combine the rows of many workbooks into a single workbook, written in parallel.

Rows are rendered and compressed in pieces, and a running total of the piece sizes gives each one's byte offset. The
rest of the archive is built around a reserved byte range per worksheet, so each process handles only its own rows.
"""

from __future__ import annotations

import zipfile

import pyarrow as pa
from pyspark.sql import DataFrame

from spotledger.functions.dates import DAYS_1900_TO_1904
from spotledger.operators import ledger
from spotledger.operators.frames import extend
from spotledger.operators.sequences import with_running_total
from spotledger.schemas import SHEET_LAYOUT
from spotledger.sinks.assembly import SparseFile, assemble_file
from spotledger.sinks.order_files import cut_pieces
from spotledger.sinks.workbook_template import load_template, build_plain_workbook
from spotledger.sinks.workbooks import (
    NUMBER_FORMATS,
    empty_cell,
    number_cell,
    text_cell,
    xml_text,
)
from spotledger.sinks.zip_entries import Extent, deflate, combine_extents
from spotledger.workspace import register_pickle_by_value, staged

register_pickle_by_value(__name__)

WORKSHEET_NAME = "Combined Data"


def write_combined_workbook(
    df: DataFrame, path: str, template: bytes | None = None
) -> None:
    """Write the values of ``Workbooks.rows`` to ``combined_output.xlsx`` in a folder, file by file and in order.

    The cells' styles are those of ``template``. Without one, each column gets the usual format for its kind of value.
    """
    formats = {
        i: NUMBER_FORMATS[column.name]
        for i, column in enumerate(SHEET_LAYOUT)
        if column.name in NUMBER_FORMATS
    }
    labels = [column.label for column in SHEET_LAYOUT]
    if template:
        workbook, styles = load_template(template, {}, labels), {
            i: f"cells[{i}].style" for i in range(len(labels))
        }
    else:
        workbook = load_template(
            build_plain_workbook(len(labels), {}, WORKSHEET_NAME), formats, labels
        )
        styles = workbook.styles
    cell_exprs = ", ".join(
        _cell_xml_expr(i, column.type, styles[i])
        for i, column in enumerate(SHEET_LAYOUT)
    )
    numbered_df = ledger.with_combined_row(
        df.select("sheet_file", "row_no", "is_1904", "cells")
    )
    numbered_df = extend(numbered_df, source_file="''", sheet_row="combined_row")

    pieces = cut_pieces(
        numbered_df, f"concat('<row>', {cell_exprs}, '</row>')", deflate
    )
    with staged(
        extend(pieces, packed_size="bigint(length(data))"), "combined-pieces"
    ) as pieces:
        extents = pieces.select("worksheet", "first_row", *Extent._fields)
        worksheets = extents.groupBy("worksheet").applyInArrow(
            _merge_worksheet_extents, extents.drop("first_row").schema
        )
        sparse_file, worksheet_offsets = SparseFile(), []
        with zipfile.ZipFile(sparse_file, "w", zipfile.ZIP_DEFLATED) as archive:
            # Collects only one row per million output rows.
            for worksheet_index, *extent in sorted(worksheets.collect()) or [
                (0, 0, 0, 0)
            ]:
                with workbook.worksheet(archive, worksheet_index, Extent(*extent)):
                    worksheet_offsets.append(
                        sparse_file.leave(Extent(*extent).packed_size)
                    )
            workbook.finish(archive, len(worksheet_offsets))
        piece_offsets = with_running_total(
            extents, ["worksheet"], ["first_row"], "packed_size", "before"
        )
        row_segments = pieces.select("first_row", "data").join(
            piece_offsets, "first_row"
        )
        row_segments = row_segments.selectExpr(
            f"from_json('{worksheet_offsets}', 'array<long>')[int(worksheet)] + before AS position",
            "data",
        )
        archive_segments = df.sparkSession.createDataFrame(
            pa.table(list(zip(*sparse_file.segments)), row_segments.columns)
        )
        assemble_file(
            row_segments.union(archive_segments.coalesce(1)),
            path,
            ledger.COMBINED_FILE_NAME,
        )


def _cell_xml_expr(col_index: int, data_type: str, style: int | str) -> str:
    number_expr = f"cells[{col_index}].number"
    if data_type == "date":
        number_expr = f"IF(is_1904, string(double({number_expr}) + {DAYS_1900_TO_1904}), {number_expr})"
    text_expr = text_cell(style, xml_text(f"cells[{col_index}].text"))
    return (
        f"coalesce({number_cell(style, number_expr)}, {text_expr}, {empty_cell(style)})"
    )


def _merge_worksheet_extents(pieces: pa.Table) -> pa.Table:
    extents = (
        Extent(**piece)
        for piece in pieces.sort_by("first_row").select(Extent._fields).to_pylist()
    )
    return pa.Table.from_pylist(
        [
            {
                "worksheet": pieces["worksheet"][0].as_py(),
                **combine_extents(extents)._asdict(),
            }
        ]
    )
