"""Tests for the CSV files and workbooks delivered to billing staff, and for reading workbooks back."""

import csv
import zipfile
from datetime import date

import pytest

from spotledger.errors import ConfigurationError
from spotledger.operators import ledger
from spotledger.plans.ledger.combine import combine_run_sheets
from spotledger.schemas import LEDGER_SCHEMA
from spotledger.sinks.output import Output
from spotledger.sinks.workbook_template import load_template, build_plain_workbook
from tests.comparing import sorted_rows
from tests.samples import entry, make_spot, template, write_tables

ORDER = "été 50%25+bonus.csv"
PROGRAM = ' Q&A <"live">, é\nlate '
SHEET_PATH = "xl/worksheets/sheet1.xml"
MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
HOUSE_TEMPLATE = template({3: 'IF(B2="","",TEXT(B2,"dddd"))', 17: "P2", 21: "R2-T2"})


def write_order_tables(folder, **extra_tables):
    raw_spots = [
        make_spot(ORDER, row, airtimep=PROGRAM, importo2="$1,234.505")
        for row in (5, 3, 1, 4, 2)
    ]
    raw_spots += [
        make_spot(
            "b.csv",
            1,
            dateschedule="TBD",
            timerange2="24:00",
            importo2="-5",
            airtimep=None,
        )
    ]
    terms = [entry(ORDER, 1), entry("b.csv", 2, agency_flag="Trade", estimate="")]
    return write_tables(
        folder,
        raw_spots=raw_spots,
        order_terms=terms,
        workbook_templates=HOUSE_TEMPLATE,
        **extra_tables,
    )


def read_csv(path):
    with path.open(newline="", encoding="utf-8") as file:
        return list(csv.reader(file))


def save_workbook(path, rows_xml, **parts):
    """Write a workbook whose worksheet contains the given XML rows and return its path."""
    path.write_bytes(build_plain_workbook(1, {}))
    with zipfile.ZipFile(path) as base_workbook:
        content = {name: base_workbook.read(name) for name in base_workbook.namelist()}
    content[SHEET_PATH] = (
        f'<worksheet {MAIN_XMLNS}><dimension ref="A1"/><sheetData>{rows_xml}</sheetData><pageSetup/></worksheet>'
    )
    with zipfile.ZipFile(path, "w") as workbook:
        for name, part in (
            content | {f"xl/{name}.xml": part for name, part in parts.items()}
        ).items():
            workbook.writestr(name, part)
    return path


def test_load_template_rejects_invalid_workbook():
    with pytest.raises(ConfigurationError):
        load_template(b"not a workbook", {})


def test_combine_run_sheets_matches_columns_by_header_and_reports_unreadable_files(
    spark, tmp_path
):
    sheets_dir = tmp_path / "sheets"
    sheets_dir.mkdir()
    string_items = [
        "<t>Market</t>",
        "<t>Air Date</t>",
        "<t>Remarks</t>",
        "<r><t>N</t></r><r><t>YC</t></r>",
        "<t>3/8/25</t>",
    ]
    shared_strings_xml = f"<sst {MAIN_XMLNS}>{''.join(f'<si>{text}</si>' for text in string_items)}</sst>"
    rows_xml = '<row><c t="s"><v>0</v></c><c t="s"><v>2</v></c><c r="AB1" t="s"><v>1</v></c></row>'
    rows_xml += '<row><c t="s"><v>3</v></c><c r="AB2"><v>45723</v></c></row><row/><row><c r="AB4" t="s"><v>4</v></c></row>'
    for name in ("moved.xlsm", "combined_output.xlsx"):
        save_workbook(sheets_dir / name, rows_xml, sharedStrings=shared_strings_xml)
    # Intentionally invalid inputs: a truncated file and a workbook that isn't a run sheet.
    (sheets_dir / "cut.xlsx").write_bytes(
        (sheets_dir / "moved.xlsm").read_bytes()[:900]
    )
    save_workbook(sheets_dir / "other.xlsx", "<row><c><v>1</v></c></row>")
    original_contents = {file: file.read_bytes() for file in sheets_dir.iterdir()}

    for _ in range(2):
        combined_df = combine_run_sheets(
            spark, tmp_path, tmp_path / "out", sheets_dir=str(sheets_dir)
        )
        assert sorted_rows(
            combined_df, "combined_row", "market", "air_date", "line"
        ) == [
            (1, "NYC", date(2025, 3, 7), None),
            (2, None, None, None),
            (3, None, date(2025, 3, 8), None),
        ]
    unreadable_df = Output(spark, tmp_path / "out").read("unreadable_sheets")
    assert sorted_rows(unreadable_df, "sheet_file") == [("cut.xlsx",), ("other.xlsx",)]
    assert {
        file: file.read_bytes() for file in sheets_dir.iterdir()
    } == original_contents
