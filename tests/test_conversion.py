"""End-to-end conversion tests covering an example export, malformed files, reruns and interruptions."""

import json
from datetime import date
from decimal import Decimal

import pytest

from spotledger.errors import NoExportsError
from spotledger.operators.run_sheet import DEFAULT_OPTIONS
from spotledger.plans.billing.prices import audit_sample, derived_columns
from spotledger.plans.conversion import batches
from spotledger.plans.conversion.close import month_end_close
from spotledger.plans.conversion.exports import delivered_file_register, process_batch
from spotledger.plans.conversion.reruns import convert_in_waves, resume_batch
from spotledger.plans.intake.exports import discover_exports
from spotledger.plans.ledger.combine import merge_into_ledger
from spotledger.sinks.output import Output
from spotledger.sinks.store import VersionedTable
from spotledger.sources.tables import Limits, Tables
from tests.comparing import assert_matches_sql, sorted_rows
from tests.samples import (
    make_delivery,
    entry,
    make_export_text,
    sheet_row,
    make_spot,
    write_tables,
)

# This export and its malformed variants are synthetic test data.
EXAMPLE_EXPORT = """\
Textbox180,COD_CONTRATTO,COD_CONTRATTO2,Textbox172,Textbox181,Textbox171,Textbox182,Detail
Acme Media,ORD 77,3/1/2025,Lakeside Inn Est 77,"1 Main St, Ste 2",Lakeside Inn,Springfield,

id_contrattirighe,Textbox14,duration3,IMPORTO2,nome2,dateschedule,timerange2,airtimep,bookingcode2,totale,rowdescription
"1,001.00",1,29,"$1,250.00",NEW YORK,3/18/2025,06:00-09:00,Morning,A30,,Cant News 7p
1002,2,37.5,29.41,SAN FRANCISCO,3/31/2025,7:00 PM - 11:30 PM,Prime,A30,,Mandarin/Cantonese
1003,x,14.9,0,Dallas,8/31/2025,23:00-24:00,,B15,,"Punjabi
Hour"
,,,,,,,,,,
1004,4,52.5,(5.00),HOUSTON,12/30/2024,10:00:30-11:00,Prime,B15,,N/A
,6,30,10,SEATTLE,3/19/2025,06:00-09:00,Morning,A30,,ROS
Textbox1,Textbox2,Textbox3,Textbox4,Textbox5,Textbox6,Textbox7,,,,
1008,8,30,10,SEATTLE,UNPLACED,06:00-09:00,Morning,A30,,ROS
"""
SPECIAL_CHARS_FILENAME = "été 50%25+bonus.csv"
DROP_FOLDER_FILES = {
    "worked.csv": EXAMPLE_EXPORT,
    SPECIAL_CHARS_FILENAME: "\ufeff" + EXAMPLE_EXPORT.replace("\n", "\r\n"),
    "zero bytes.csv": "",
    "header only.csv": "".join(EXAMPLE_EXPORT.splitlines(keepends=True)[:3]),
    "no market.csv": EXAMPLE_EXPORT.replace("nome2", "NOME2"),
    "unplaced.csv": make_export_text([make_spot(dateschedule="Unplaced")]),
    "cut off.csv": EXAMPLE_EXPORT[: EXAMPLE_EXPORT.index("250.00")],
    "blank contract.csv": EXAMPLE_EXPORT,
    "ignored.CSV": EXAMPLE_EXPORT,
    "old/ignored.csv": EXAMPLE_EXPORT,
}


@pytest.fixture(scope="module")
def converted(spark, tmp_path_factory):
    """Convert the drop folder files and return the directory containing the inputs and outputs."""
    folder = tmp_path_factory.mktemp("conversion")
    (folder / "drop" / "old").mkdir(parents=True)
    for name, text in DROP_FOLDER_FILES.items():
        (folder / "drop" / name).write_bytes(text.encode())
    names = [*list(DROP_FOLDER_FILES)[:-2], "absent.csv"]
    write_tables(
        folder / "tables",
        order_terms=[
            entry(name, i, contract=" " if "contract" in name else "C1")
            for i, name in enumerate(names)
        ],
        net_rates=[
            {
                "source_file": name,
                "rounded_gross": Decimal("29.41"),
                "net_rate": Decimal(25),
            }
            for name in names
        ],
    )
    process_batch(
        spark, folder / "tables", folder / "out", exports_dir=str(folder / "drop")
    )
    return folder


@pytest.mark.parametrize("name", ["worked.csv", SPECIAL_CHARS_FILENAME])
def test_example_export_produces_expected_run_sheet(spark, converted, name):
    sheet_df = Output(spark, converted / "out").sheets.read()
    sheet_df = sheet_df.filter(sheet_df.source_file == name)
    assert sorted_rows(
        sheet_df,
        "sheet_row",
        "row_no",
        "line",
        "spot_no",
        "time_in",
        "time_out",
        "length_s",
        "lang",
    ) == [
        (1, 1, 1001, 1, "06:00:00", "09:00:00", 30, "C"),
        (2, 2, 1002, 2, "19:00:00", "23:30:00", 30, "C"),
        (3, 3, 1003, 0, "23:00:00", "", 14, "SA"),
        (4, 5, 1004, 4, "10:00:30", "11:00:00", 60, "E"),
    ]
    assert sorted_rows(
        sheet_df,
        "sheet_row",
        "market",
        "gross_rate",
        "spot_type",
        "bill_month",
        "broker_fees",
    ) == [
        (1, "NYC", 1250, "COM", date(2025, 3, 1), Decimal("187.5")),
        (
            2,
            "SFO",
            Decimal("29.4117647059"),
            "COM",
            date(2025, 4, 1),
            Decimal("4.411764705885"),
        ),
        (3, "Dallas", 0, "BNS", date(2025, 8, 1), 0),
        (4, "HOU", 0, "BNS", date(2025, 1, 1), 0),
    ]
    constant_columns = ("bill_code", "estimate", "priority", "make_good")
    assert set(sorted_rows(sheet_df, *constant_columns)) == {
        ("Acme Media:Lakeside Inn", "007", 4, None)
    }


def test_invalid_files_fail_in_isolation_and_write_no_spots(spark, converted):
    output = Output(spark, converted / "out")
    assert dict(sorted_rows(output.manifest.read(), "source_file", "error_code")) == {
        "worked.csv": None,
        SPECIAL_CHARS_FILENAME: None,
        "absent.csv": "file_not_found",
        "zero bytes.csv": "empty_file",
        "header only.csv": "empty_file",
        "no market.csv": "missing_columns",
        "unplaced.csv": "no_valid_rows",
        "cut off.csv": "no_valid_rows",
        "blank contract.csv": "invalid_terms",
    }
    assert set(sorted_rows(output.sheets.read(), "source_file")) == {
        ("worked.csv",),
        (SPECIAL_CHARS_FILENAME,),
    }


def test_manifest_json_includes_warnings_and_summary(spark, converted):
    lines = [
        line
        for file in converted.glob("out/manifest/*/*.json")
        for line in file.read_bytes().splitlines()
    ]
    [record] = [
        record
        for record in map(json.loads, lines)
        if record["source_file"] == "worked.csv"
    ]
    assert record["recorded_at"] and record["output_location"].endswith("run_sheets")
    assert record["warnings"] == [
        *(
            f"{reason} rows dropped: 1"
            for reason in ("empty", "incomplete", "artifact", "unplaced")
        ),
        "unreadable rates billed as bonus spots: 1",
        "unreadable spot numbers set to 0: 1",
        "unreadable times left empty: 1",
    ]
    summary = record["summary"]
    expected_totals = {
        "total_spots": 4,
        "total_gross": 1279.4117647059,
        "average_gross": 319.852941,
        "unique_programs": 3,
    }
    assert summary["totals"] == pytest.approx(expected_totals)
    assert summary["date_range"] == {
        "earliest": "2024-12-30",
        "latest": "2025-08-31",
        "total_days": 245,
    }
    assert summary["languages"]["final"] == {"C": 2, "E": 1, "SA": 1}
    assert summary["spots_by"]["weekday"] == {"Monday": 2, "Sunday": 1, "Tuesday": 1}
    counts_df = VersionedTable.open(
        spark, summary["spots_by"]["media_and_program_in"]
    ).read()
    program_counts_df = counts_df.filter(
        "source_file = 'worked.csv' AND dimension = 'program'"
    )
    assert dict(sorted_rows(program_counts_df, "label", "spots")) == {
        "Morning": 1,
        "Prime": 2,
        None: 1,
    }
    assert summary["terms"]["contract"] == "C1"


def test_discover_exports_includes_empty_files(spark, converted):
    exports_df = discover_exports(
        spark, converted / "tables", exports_dir=str(converted / "drop")
    )
    expected_sizes = {
        name: len(text.encode())
        for name, text in DROP_FOLDER_FILES.items()
        if "ignored" not in name
    }
    assert dict(sorted_rows(exports_df, "source_file", "size_bytes")) == expected_sizes


def test_discover_exports_raises_when_no_exports_exist(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not an export")
    with pytest.raises(NoExportsError):
        discover_exports(spark, tmp_path, exports_dir=str(tmp_path))


def test_only_newer_valid_delivery_replaces_sheet(spark, tmp_path):
    files = [
        make_delivery(
            3, "a.csv", make_export_text([make_spot(importo2="1")] * 3), hour=1
        ),
        make_delivery(2, "a.csv", make_export_text([make_spot(importo2="2")]), hour=2),
        make_delivery(
            1,
            "a.csv",
            make_export_text([make_spot()]).replace("nome2", "market"),
            hour=3,
        ),
    ]
    tables = Tables(
        spark,
        write_tables(tmp_path / "tables", export_files=files, order_terms=[entry()]),
    )
    output = Output(spark, tmp_path / "out")
    for deliveries_df in (
        tables["export_files"].filter("delivery_id = 2"),
        tables["export_files"],
    ):
        batches.apply_deliveries(tables, deliveries_df, output, DEFAULT_OPTIONS)
        assert sorted_rows(output.sheets.read(), "delivery_id", "gross_rate") == [
            (2, 2)
        ]
    log_rows = sorted_rows(
        output.delivery_log.read(), "delivery_id", "error_code", "total_gross"
    )
    assert log_rows == [(1, "missing_columns", 0), (2, None, 2), (3, None, 3)]


def test_resume_replaces_unrecorded_sheets_and_skips_recorded_orders(
    spark, data_dir, tmp_path, monkeypatch
):
    def simulate_crash(*_):
        raise InterruptedError

    folder = data_dir / "sf0.001"
    output = Output(spark, tmp_path)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(batches, "record_outcomes", simulate_crash)
        convert_in_waves(spark, folder, tmp_path, waves=1)
    unrecorded_row_count = output.sheets.read().count()

    manifest_df = resume_batch(spark, folder, tmp_path)
    assert_matches_sql(manifest_df.drop("attempt"), folder, "landed_outcomes")
    assert set(sorted_rows(manifest_df, "attempt")) == {(1,), (2,)}
    assert spark.read.parquet(output.sheets.path).count() == 2 * unrecorded_row_count

    assert sorted_rows(resume_batch(spark, folder, tmp_path)) == sorted_rows(
        manifest_df
    )
    assert len(output.sheets.live_versions()) == 3


def test_month_end_close_prefers_valid_exports_and_includes_each_spot_once(
    spark, tmp_path
):
    tables = write_tables(
        tmp_path,
        raw_spots=[
            make_spot(f"{name}.csv", row, importo2="1")
            for name in "abc"
            for row in (7, 9)
        ],
        export_files=[
            make_delivery(1, "a.csv", make_export_text([make_spot(importo2="100")])),
            make_delivery(2, "b.csv", ""),
        ],
        order_terms=[entry(f"{name}.csv", i) for i, name in enumerate("abc")],
    )
    assert sorted_rows(
        month_end_close(spark, tables, tmp_path / "out"), "sheets", "spots", "gross"
    ) == [(3, 5, 104)]
    output = Output(spark, tmp_path / "out")
    ledger_rows = sorted_rows(
        output.read("close_ledger"), "combined_row", "source_file", "row_no"
    )
    assert ledger_rows == [
        (1, "a.csv", 1),
        (2, "b.csv", 7),
        (3, "b.csv", 9),
        (4, "c.csv", 7),
        (5, "c.csv", 9),
    ]
    audit_rows = sorted_rows(output.read("close_audit"), "sheet_file", "rows_added")
    assert audit_rows == [
        (None, 5),
        ("processed_a.xlsx", 1),
        ("processed_b.xlsx", 2),
        ("processed_c.xlsx", 2),
    ]


def test_merge_into_ledger_is_idempotent(spark, tmp_path):
    existing_rows = [
        sheet_row(f"processed_{name}.xlsx", row) for name in "ac" for row in (1, 2)
    ]
    raw_spots = [make_spot(f"{name}.csv") for name in "abc"]
    tables = write_tables(
        tmp_path,
        sheet_rows=existing_rows,
        raw_spots=raw_spots,
        order_terms=[entry("a.csv", 1), entry("b.csv", 2)],
    )
    ledger_table = Output(spark, tmp_path / "out").ledger
    merge_report_df = merge_into_ledger(spark, tables, tmp_path / "out")
    assert [row[1:4] for row in sorted_rows(merge_report_df)] == [
        ("replaced", 2, 1),
        ("inserted", 0, 1),
        ("kept", 2, 2),
    ]
    first_merge_rows = sorted_rows(ledger_table.read())
    merge_into_ledger(spark, tables, tmp_path / "out")
    assert sorted_rows(ledger_table.read()) == first_merge_rows
    assert set(
        sorted_rows(ledger_table.read(), "time_in", "time_out", "spot_length")
    ) == {(0.25, 0.375, 30 / 86400)}


def test_register_lists_workbook_or_error_code_for_every_file(spark, tmp_path):
    valid_csv = make_export_text([make_spot(importo2="10")] * 2)
    files = {
        "_rush.csv": valid_csv,
        ".b.csv": valid_csv,
        "a:b ~1.csv": valid_csv,
        "zero.csv": "",
        "huge.csv": valid_csv + "\n" * 5000,
    }
    (tmp_path / "drop").mkdir()
    for name, text in files.items():
        (tmp_path / "drop" / name).write_text(text)
    folder = write_tables(
        tmp_path,
        order_terms=[entry(name, i) for i, name in enumerate([*files, "absent.csv"])],
    )
    tables = Tables(spark, folder, Limits(range_bytes=2000))
    out_dir = tmp_path / "out"
    workbooks = {name: f"processed_{name[:-4]}.xlsx" for name in sorted(files)[:4]}
    failures = {"absent.csv": "file_not_found", "zero.csv": "empty_file"}

    expected = [
        (name, None, workbook, f"workbooks/{workbook}", 2, 20)
        for name, workbook in workbooks.items()
    ]
    expected += [(name, code, None, None, 0, 0) for name, code in failures.items()]
    assert sorted_rows(
        delivered_file_register(
            spark, tables, out_dir, exports_dir=str(tmp_path / "drop")
        )
    ) == sorted(expected)
    delivered_df = Output(spark, out_dir).manifest.read().filter("success")
    output_paths = sorted_rows(
        delivered_df, "output_location", "summary.processing.output_name"
    )
    assert output_paths == [
        (str(file), str(file)) for file in sorted((out_dir / "workbooks").iterdir())
    ]


def test_landed_batch_warns_on_unparseable_values(spark, tmp_path):
    tables = Tables(
        spark,
        write_tables(
            tmp_path, raw_spots=[make_spot(importo2="1 200")], order_terms=[entry()]
        ),
    )
    warnings = sorted_rows(
        batches.build_landed_batch(tables, tables["raw_spots"]).outcomes, "warnings"
    )
    assert warnings == [(["unreadable rates billed as bonus spots: 1"],)]


def test_formulas_use_earlier_results_and_cannot_overwrite_protected_columns(
    spark, tmp_path
):
    tables = write_tables(
        tmp_path, raw_spots=[make_spot(importo2="10")], order_terms=[entry()]
    )
    formulas = [
        ("spot_value", "gross_rate * 2"),
        ("Priority", "9"),
        ("station_net", "NULL"),
    ]
    formulas += [("note", "concat(lang, market, int(spot_value))")]
    assert sorted_rows(derived_columns(spark, tables, formulas=formulas)) == [
        ("a.csv", 1, 20, 4, 0, "CNYC20")
    ]


def test_audit_sample_is_uniform_and_independent_of_partitioning(
    spark, tmp_path, request
):
    names = [f"{number}.csv" for number in range(250)]
    raw_spots = [
        make_spot(name, row, importo2="0" if row >= 20 else "5")
        for name in names
        for row in range(22)
    ]
    terms = [entry(name, i) for i, name in enumerate(names)]
    tables = Tables(
        spark, write_tables(tmp_path, raw_spots=raw_spots, order_terms=terms)
    )
    columns = ("spot_type", "stratum_spots", "weight", "source_file", "row_no")
    sampled_rows = sorted_rows(audit_sample(spark, tables), *columns)
    assert [row[:3] for row in sampled_rows] == [("BNS", 2, 1.0)] * 500 + [
        ("COM", 20, 20 / 3)
    ] * 750
    assert 0.44 < sum(row[-1] < 10 for row in sampled_rows) / 750 < 0.56
    assert sorted_rows(audit_sample(spark, tables, seed=1), *columns) != sampled_rows

    request.getfixturevalue("as_if_large")
    repartitioned_tables = tables.replacing(
        raw_spots=tables["raw_spots"].repartition(7)
    )
    assert (
        sorted_rows(audit_sample(spark, repartitioned_tables), *columns) == sampled_rows
    )
