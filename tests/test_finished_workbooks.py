"""Tests for reading, freezing and combining workbooks. All workbooks, including the corrupt ones, are synthetic."""

import zipfile
import zlib
from datetime import date
from xml.etree import ElementTree
from xml.sax.saxutils import escape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spotledger.plans.ledger.combine import combine_audit, combine_run_sheets
from spotledger.plans.ledger.workbooks import (
    combine_workbooks,
    freeze_workbook_formulas,
    read_finished_workbooks,
)
from spotledger.sinks.output import Output
from spotledger.sinks.zip_entries import Extent, combine_extents
from spotledger.sources import workbook_parts
from tests.comparing import sorted_rows
from tests.samples import write_tables
from tests.test_delivered_files import save_workbook

HEADINGS = [
    "Air Date",
    "Gross Rate",
    "Broker Fees",
    "Day",
    "Number",
    " Market",
    "Gross Rate",
    "Estimate",
]


def row(*values, number=None):
    """Build a row's XML. Strings starting with ``=`` are formulas with no cached value; ``<`` marks raw cell XML."""

    def build_cell_xml(value):
        if not isinstance(value, str):
            return "<c/>" if value is None else f"<c><v>{value}</v></c>"
        if value.startswith("="):
            return f"<c><f>{escape(value[1:])}</f><v/></c>"
        return (
            value
            if value.startswith("<")
            else f'<c t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        )

    return (
        (f'<row r="{number}">' if number else "<row>")
        + "".join(map(build_cell_xml, values))
        + "</row>"
    )


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    sheets_dir = tmp_path_factory.mktemp("sheets")
    rows = [
        row(*HEADINGS),
        row(
            45723.75,
            40.0,
            '<c><f t="shared" si="0">B2*0.15</f></c>',
            '=TEXT(A2,"dddd")',
            1,
            "NYC",
            9,
            7,
        ),
        row(
            "TBD",
            "$1,000",
            '<c><f t="shared" si="0"/></c>',
            '<c t="str"><f>1</f><v>stale</v></c>',
            2.5,
            None,
            9,
            "",
        ),
        row(None, 5e-11, "=C5", '<c t="e"><f>X</f><v>#REF!</v></c>', number=5),
        row(None, ""),
    ]
    save_workbook(sheets_dir / "_a.xlsx", "".join(rows))
    date1904_path = save_workbook(sheets_dir / ".b.xlsm", "")
    with zipfile.ZipFile(date1904_path) as archive:
        workbook_xml = archive.read("xl/workbook.xml").replace(
            b"<sheets>", b'<workbookPr date1904="1"/><sheets>'
        )
    save_workbook(
        date1904_path,
        row(*HEADINGS) + row(44261, 10, "=$B2/10", '=TEXT(A2,"dddd")'),
        workbook=workbook_xml,
    )
    save_workbook(sheets_dir / "blank.xlsx", "")
    save_workbook(
        sheets_dir / "torn.xlsx", row(*HEADINGS) + row(45723, 1) * 3000 + "<row><c>"
    )
    (sheets_dir / "zero.xlsx").touch()
    (sheets_dir / "copy.XLSX").write_bytes(date1904_path.read_bytes())
    return sheets_dir


@pytest.fixture(scope="module", params=["table", "folder"])
def route(request, folder, tmp_path_factory):
    files = [
        {"sheet_file": file.name, "content": file.read_bytes()}
        for file in folder.iterdir()
    ]
    if request.param == "table":
        return {
            "source": write_tables(
                tmp_path_factory.mktemp("tables"), workbook_files=files
            )
        }
    return {"source": folder, "sheets_dir": str(folder)}


def test_rows_are_read_as_saved_and_corrupt_files_yield_no_data_rows(
    spark, route, tmp_path
):
    rows_df = read_finished_workbooks(spark, out_dir=tmp_path, **route)
    columns = (
        "air_date",
        "gross_rate",
        "broker_fees",
        "day_name",
        "spot_no",
        "market",
        "estimate",
    )
    assert sorted_rows(rows_df, "sheet_file", "row_no", "unreadable", *columns) == [
        (".b.xlsm", 1, False, date(2025, 3, 7), "10", None, None, None, None, None),
        ("_a.xlsx", 1, False, date(2025, 3, 7), "40", None, None, 1, None, "7"),
        ("_a.xlsx", 2, False, None, "$1,000", None, "stale", None, None, None),
        ("_a.xlsx", 3, False, *[None] * 7),
        ("_a.xlsx", 4, False, None, "0.0000000001", None, "#REF!", None, None, None),
        ("torn.xlsx", 0, True, *[None] * 7),
        ("zero.xlsx", 0, True, *[None] * 7),
    ]
    reasons = dict(sorted_rows(Output(spark, tmp_path).read("unreadable_sheets")))
    assert reasons["torn.xlsx"].startswith("ParseError") and reasons[
        "zero.xlsx"
    ].startswith("BadZipFile")
    assert Output(spark, tmp_path).read("unsaved_formulas").count() == 6


def test_formulas_are_saved_calculated_or_unresolved(spark, route):
    assert sorted_rows(freeze_workbook_formulas(spark, **route)) == [
        (".b.xlsm", 1, "broker_fees", "calculated", 1.0, None),
        (".b.xlsm", 1, "day_name", "calculated", None, "Friday"),
        ("_a.xlsx", 1, "broker_fees", "calculated", 6.0, None),
        ("_a.xlsx", 1, "day_name", "calculated", None, "Friday"),
        ("_a.xlsx", 2, "broker_fees", "unresolved", None, None),
        ("_a.xlsx", 2, "day_name", "saved", None, "stale"),
        ("_a.xlsx", 4, "broker_fees", "unresolved", None, None),
        ("_a.xlsx", 4, "day_name", "saved", None, "#REF!"),
    ]


def test_combined_workbook_contains_only_values_and_overflows_to_new_sheet(
    spark, route, tmp_path, monkeypatch
):
    for _ in range(2):
        assert sorted_rows(combine_workbooks(spark, out_dir=tmp_path, **route)) == [
            (None, "total", 3, 5, 2, pytest.approx(1050), 7.0),
            (".b.xlsm", "combined", 1, 1, 0, 10.0, 1.0),
            ("_a.xlsx", "combined", 1, 4, 2, pytest.approx(1040), 6.0),
            ("blank.xlsx", "combined", 1, 0, 0, 0.0, 0.0),
            ("copy.XLSX", "skipped", 0, 0, 0, 0.0, 0.0),
            ("torn.xlsx", "unreadable", 0, 0, 0, 0.0, 0.0),
            ("zero.xlsx", "unreadable", 0, 0, 0, 0.0, 0.0),
        ]
        monkeypatch.setattr(workbook_parts, "WORKSHEET_ROWS", 5)

    with zipfile.ZipFile(tmp_path / "combined_output.xlsx") as archive:
        assert list(workbook_parts.outline(archive).paths) == [
            "Combined Data",
            "Combined Data (2)",
        ]
        assert not any(
            ElementTree.fromstring(archive.read(part)).findall(".//{*}f")
            for part in archive.namelist()
        )
    round_trip_files = [
        {
            "sheet_file": "again.xlsx",
            "content": (tmp_path / "combined_output.xlsx").read_bytes(),
        }
    ]
    rows_df = read_finished_workbooks(
        spark, write_tables(tmp_path / "again", workbook_files=round_trip_files)
    )
    assert sorted_rows(
        rows_df, "row_no", "air_date", "gross_rate", "broker_fees", "day_name"
    ) == [
        (1, date(2025, 3, 7), "10", "1", "Friday"),
        (2, date(2025, 3, 7), "40", "6", "Friday"),
        (3, None, "$1,000", None, "stale"),
        (4, None, None, None, None),
        (5, None, "0.0000000001", None, "#REF!"),
    ]


def test_no_workbook_is_written_when_no_file_qualifies(spark, tmp_path):
    assert sorted_rows(combine_workbooks(spark, write_tables(tmp_path), tmp_path)) == [
        (None, "total", 0, 0, 0, 0.0, 0.0)
    ]
    assert not list(tmp_path.glob("*.xlsx"))


def test_ledger_has_calculated_values_and_audit_covers_every_file(
    spark, folder, tmp_path
):
    combined_df = combine_run_sheets(spark, folder, tmp_path, sheets_dir=str(folder))
    assert sorted_rows(
        combined_df.filter("row_no = 1"), "sheet_file", "broker_fees"
    ) == [(".b.xlsm", "1"), ("_a.xlsx", "6")]
    audit_rows = sorted_rows(combine_audit(spark, folder, sheets_dir=str(folder)))
    assert audit_rows == sorted_rows(Output(spark, tmp_path).read("combine_audit"))
    assert [audit_row[1:3] for audit_row in audit_rows] == [
        (3, 5),
        (1, 1),
        (1, 4),
        (1, 0),
        (0, 0),
        (0, 0),
        (0, 0),
    ]
    assert sorted_rows(
        Output(spark, tmp_path).read("unreadable_sheets"), "sheet_file"
    ) == [("torn.xlsx",), ("zero.xlsx",)]


@settings(max_examples=30, deadline=None, database=None)
@given(st.lists(st.binary(max_size=3000)))
def test_combined_crc_matches_crc_of_concatenated_chunks(chunks):
    assert combine_extents(
        Extent(zlib.crc32(chunk), len(chunk), 0) for chunk in chunks
    ).crc == zlib.crc32(b"".join(chunks))
