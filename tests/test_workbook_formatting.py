"""Tests that the combined workbook preserves formatting on any storage backend. All test workbooks are synthetic."""

import zipfile
from collections import Counter
from dataclasses import replace
from decimal import Decimal
from xml.etree import ElementTree

import pytest
from pyarrow import fs

from spotledger.errors import ConfigurationError
from spotledger.files import open_folder
from spotledger.operators import looks
from spotledger.plans.ledger.workbooks import (
    carry_workbook_formatting,
    combine_workbooks,
    read_finished_workbooks,
)
from spotledger.schemas import WORKBOOK_CELLS_SCHEMA
from spotledger.sinks import assembly
from spotledger.sources import workbook_parts
from spotledger.sources.tables import Tables
from spotledger.sources.workbooks import read_workbooks
from spotledger.workspace import hadoop_path
from tests.comparing import sorted_rows
from tests.samples import write_tables
from tests.test_delivered_files import MAIN_XMLNS, SHEET_PATH, save_workbook
from tests.test_finished_workbooks import row

# The same two cell styles, defined twice with different IDs and equivalent XML.
STYLES_XML = f"""<styleSheet {MAIN_XMLNS}><numFmts><numFmt numFmtId="170" formatCode="0.0&quot;k&quot;"/></numFmts>
    <fonts><font><b val="0"/><sz val="9"/><name val="Arial"/></font>
    <font><b/><i/><sz val="10.5"/><name val="A &amp; B"/></font></fonts>
    <fills><fill><patternFill patternType="none"/></fill>
    <fill><patternFill patternType="solid"><fgColor rgb="ffaa00bb"/></patternFill></fill></fills>
    <borders><border/><border><left style="thin"/><top style="double"/></border></borders><cellXfs><xf numFmtId="14"/>
    <xf numFmtId="170" fontId="1" fillId="1" borderId="1"><alignment horizontal="right" wrapText="1"/></xf>
    </cellXfs></styleSheet>"""
RENUMBERED_STYLES_XML = STYLES_XML.replace("170", "199").replace(
    '<xf numFmtId="14"/>', '<xf fontId="0" numFmtId="14"/>' * 3
)
DATE_STYLE = ("mm-dd-yy", "Arial", 9, False, "", "none,none,none,none", "general")
CUSTOM_STYLE = (
    '0.0"k"',
    "A & B",
    Decimal("10.5"),
    True,
    "FFAA00BB",
    "thin,none,double,none",
    "right",
)
DEFAULT_STYLE = ("General", "Calibri", 11, False, "", "none,none,none,none", "general")


def make_styled_cell(style_id, value):
    return row(value)[5:-6].replace("<c", f'<c s="{style_id}"', 1)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    sheets_dir = tmp_path_factory.mktemp("sheets")
    rows_xml = (
        row(make_styled_cell(1, "Gross Rate"), "Air Date")
        + row(make_styled_cell(1, 5), 45723)
        + row(make_styled_cell(1, None))
    )
    rows_xml += row(make_styled_cell(1, "=1/0"), "") + row(
        make_styled_cell(1, "=2"), '<c t="e"><v>#REF!</v></c>'
    )
    widths_xml = '<cols><col min="1" max="1" width="21.5"/></cols>'
    sheet_xml = f"<worksheet {MAIN_XMLNS}>{widths_xml}<sheetData>{rows_xml}</sheetData></worksheet>"
    save_workbook(
        sheets_dir / "b.xlsx", "", styles=STYLES_XML, **{"worksheets/sheet1": sheet_xml}
    )
    rows_xml = (
        row("Air Date", "Media", "Gross Rate")
        + row(
            make_styled_cell(1, 45724), "a_x000D_b_x005F_x0041_", make_styled_cell(3, 6)
        )
        * 2
    )
    save_workbook(
        sheets_dir / "c.xlsx",
        rows_xml + row(make_styled_cell(2, 45725), make_styled_cell(99, "x")),
        styles=RENUMBERED_STYLES_XML,
    )
    save_workbook(sheets_dir / "a headings only.xlsx", row("Gross Rate"))
    # Intentionally corrupt: d.xlsx has malformed styles, and e.xlsx is not a workbook at all.
    save_workbook(
        sheets_dir / "d.xlsx",
        row("Line") + row(make_styled_cell(1, 7)),
        styles="<styleSheet",
    )
    (sheets_dir / "e.xlsx").write_text("no workbook")
    return sheets_dir


def test_cell_styles_are_preserved_across_reordered_columns_and_worksheets(
    spark, folder, tmp_path, monkeypatch
):
    monkeypatch.setattr(workbook_parts, "WORKSHEET_ROWS", 6)
    assert sorted_rows(
        carry_workbook_formatting(spark, folder, tmp_path, sheets_dir=str(folder))
    ) == [
        ("b.xlsx", "air_date", *DATE_STYLE, 2, None),
        ("b.xlsx", "gross_rate", *CUSTOM_STYLE, 2, 21.5),
        ("c.xlsx", "air_date", *DATE_STYLE, 3, None),
        ("c.xlsx", "gross_rate", *CUSTOM_STYLE, 2, 21.5),
        ("c.xlsx", "media", *DEFAULT_STYLE, 1, None),
        ("c.xlsx", "media", *DATE_STYLE, 2, None),
        ("d.xlsx", "line", *DEFAULT_STYLE, 1, None),
    ]
    with zipfile.ZipFile(tmp_path / "combined_output.xlsx") as archive:
        assert (
            archive.testzip() is None
            and len(workbook_parts.outline(archive).paths) == 2
        )
        sheet, styles = (
            ElementTree.fromstring(archive.read(part))
            for part in (SHEET_PATH, "xl/styles.xml")
        )
    # One style ID covers the header, a value, an empty cell in a blank row, an unresolved formula, a formula result
    # and the next file's value.
    [style_id] = {int(cells[15].get("s")) for cells in sheet.findall(".//{*}row")}
    style = styles.find("{*}cellXfs")[style_id]
    assert style[0].get("wrapText") == "1" and styles.find("{*}fonts")[
        int(style.get("fontId"))
    ].findall("{*}i")


def test_each_stored_workbook_value_is_counted_once(spark, data_dir):
    records = (
        read_workbooks(Tables(spark, data_dir / "sf0.001"))
        .calculated()
        .rows.toArrow()
        .to_pylist()
    )
    cells = (
        (record["sheet_file"], *named_cell)
        for record in records
        for named_cell in zip(WORKBOOK_CELLS_SCHEMA, record["cells"])
    )
    expected = Counter(
        (file, name) for file, name, cell in cells if cell["number"] or cell["text"]
    )
    actual_df = (
        carry_workbook_formatting(spark, data_dir / "sf0.001")
        .groupBy("sheet_file", "column_name")
        .sum("cells")
    )
    assert (
        expected
        and {(file, name): count for file, name, count in actual_df.collect()}
        == expected
    )


@pytest.mark.parametrize("names", [[], ["broken.xlsx"]])
def test_result_is_empty_without_readable_workbooks(spark, tmp_path, names):
    tables_dir = write_tables(
        tmp_path,
        workbook_files=[{"sheet_file": name, "content": b""} for name in names],
    )
    assert carry_workbook_formatting(spark, tables_dir, tmp_path).collect() == []
    assert len(list(tmp_path.glob("*.xlsx"))) == len(names)


def test_exceeding_cell_style_limit_raises(spark, folder, monkeypatch):
    monkeypatch.setattr(looks, "MAX_LOOKS", 2)
    with pytest.raises(ConfigurationError, match="cell styles"):
        carry_workbook_formatting(spark, folder, sheets_dir=str(folder))


@pytest.fixture
def unmounted(spark, monkeypatch):
    """Simulate storage that supports only sequential writes, using a small part size."""
    sequential_fs = fs.SubTreeFileSystem("/", fs.LocalFileSystem())
    monkeypatch.setattr(
        assembly,
        "open_folder",
        lambda *args, create: replace(open_folder(*args, create), files=sequential_fs),
    )
    monkeypatch.setattr(assembly, "_write_in_place", None)
    monkeypatch.setattr(assembly, "PART_BYTES", 500)


@pytest.mark.usefixtures("unmounted")
def test_workbooks_are_combined_on_non_seekable_storage(spark, folder, tmp_path):
    combine_workbooks(spark, folder, tmp_path, sheets_dir=str(folder))
    assert sorted(file.name for file in tmp_path.iterdir()) == [
        "combined_output.xlsx",
        "workbook_account",
    ]
    round_trip_files = [
        {
            "sheet_file": "again.xlsx",
            "content": (tmp_path / "combined_output.xlsx").read_bytes(),
        }
    ]
    rows = sorted_rows(
        read_finished_workbooks(
            spark, write_tables(tmp_path, workbook_files=round_trip_files)
        ),
        "row_no",
        "media",
    )
    assert [media for _, media in rows] == [
        *[None] * 4,
        "a\rb_x0041_",
        "a\rb_x0041_",
        "x",
        None,
    ]


@pytest.mark.usefixtures("unmounted")
def test_assemble_file_uses_native_concat_when_supported(spark, tmp_path, monkeypatch):
    def get_raw_hadoop_path(*args):
        hadoop_fs, path = hadoop_path(*args)
        return hadoop_fs.getRawFileSystem(), path

    monkeypatch.setattr(assembly, "hadoop_path", get_raw_hadoop_path)
    monkeypatch.setattr(assembly, "_copy_parts", None)
    segments_df = spark.range(999, -1, -1).selectExpr(
        "id * 3 AS position", "binary(lpad(id, 3, '0')) AS data"
    )
    assembly.assemble_file(segments_df, str(tmp_path), "numbers")
    assert [file.read_text() for file in tmp_path.iterdir()] == [
        "".join(f"{number:03d}" for number in range(1000))
    ]
