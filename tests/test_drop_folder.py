"""Tests for drop folder listing, byte-range reads and retries. All files are synthetic."""

import os
import random
from contextlib import contextmanager

import pytest

from spotledger.files import list_files, open_folder
from spotledger.operators import sequences
from spotledger.operators.retries import find_due_retries
from spotledger.operators.run_sheet import DEFAULT_OPTIONS
from spotledger.plans.conversion.batches import apply_deliveries, retry_deliveries
from spotledger.plans.conversion.exports import process_batch, replace_corrected_exports
from spotledger.plans.intake.exports import (
    list_export_languages,
    read_order_headers,
    read_spot_lines,
    validate_layouts,
)
from spotledger.sinks.output import Output
from spotledger.sinks.store import VersionedTable
from spotledger.sources import exports
from spotledger.sources.tables import Limits, Tables, open_tables
from spotledger.streaming.deliveries import ingest_new_exports, list_pending_retries
from tests.comparing import sorted_rows
from tests.samples import (
    append_rows,
    make_delivery,
    entry,
    make_export_text,
    make_spot,
    write_tables,
)

EXPORT_HEADER = make_export_text([])
SPOTS = [
    make_spot(
        row_no=row, rowdescription=f'Say "{row}",' + "\n1,2,3\r\n" * (row % 7 * 6)
    )
    for row in range(40)
]
# Combined at random so that quotes, commas and line endings exercise every parser state at a range boundary.
CSV_FRAGMENTS = [
    '"',
    '"',
    '""',
    ",",
    ',"',
    "\n",
    "\n",
    '\n"',
    "\r\n",
    "\r",
    " ",
    "é",
    "abc",
]
FILES = {
    "quoted.csv": make_export_text(SPOTS),
    "windows.csv": "\ufeff" + make_export_text(SPOTS, line_end="\r\n")[:-1],
    "long line.csv": make_export_text(
        [make_spot(), make_spot(airtimep="é" * 900), make_spot()]
    ),
    "never closed.csv": EXPORT_HEADER + '1,2\n3,"' + "4\n" * 300,
    "long names.csv": "a\nb\nc\n"
    + " \n" * 3000
    + '"x\n'
    + "y" * 5000
    + '",nome2\n'
    + "1,NYC\n" * 50,
    "names only.csv": "a\nb\nc\n" + "nome2," * 50,
    "no names.csv": "a" * 300,
    "zero.csv": "",
    **{
        f"scraps {seed}.csv": EXPORT_HEADER
        + "".join(random.Random(seed).choices(CSV_FRAGMENTS, k=2500))
        for seed in range(12)
    },
}


def drop_folder(folder, files):
    (folder / "drop").mkdir()
    for name, text in files.items():
        (folder / "drop" / name).write_bytes(text.encode())
    return str(folder / "drop")


@pytest.fixture(scope="module")
def both_routes(spark, tmp_path_factory):
    """Provide the same files from two sources: a table, and a drop folder read in 97-byte ranges."""
    folder = tmp_path_factory.mktemp("routes")
    write_tables(
        folder,
        export_files=[make_delivery(i, *file) for i, file in enumerate(FILES.items())],
    )
    return folder, open_tables(
        spark, Tables(spark, folder, Limits(range_bytes=97)), drop_folder(folder, FILES)
    )


@contextmanager
def failing(step, condition):
    """Patch a read step to raise PermissionError for rows that match the condition."""

    def read_or_fail(file, row, original_read=getattr(exports, step)):
        if condition(row):
            raise PermissionError("denied")
        return original_read(file, row)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(exports, step, read_or_fail)
        yield


def test_listing_is_balanced_across_tasks_and_includes_hidden_and_empty_files(
    spark, tmp_path
):
    files = {
        f"{prefix}{i}.csv": "x" * (i % 3)
        for prefix in ("", "_", ".", "é %20+")
        for i in range(100)
    }
    folder = drop_folder(tmp_path, files | {"other.CSV": ""})
    os.mkdir(f"{folder}/folder.csv")
    listing_df = list_files(spark, open_folder(spark, folder), ".csv")
    assert sorted_rows(listing_df, "name", "size") == sorted(
        (name, len(text)) for name, text in files.items()
    )
    shard_sizes = (
        listing_df.groupBy("_metadata.file_name").count().toArrow()["count"].to_pylist()
    )
    assert len(shard_sizes) == min(spark.sparkContext.defaultParallelism, 16) and max(
        shard_sizes
    ) < 2 * len(files) / len(shard_sizes)


@pytest.mark.parametrize("job", [read_spot_lines, read_order_headers, validate_layouts])
def test_range_reads_match_whole_file_reads(spark, both_routes, job):
    whole_file_rows, range_rows = (
        sorted_rows(job(spark, source)) for source in both_routes
    )
    assert range_rows == whole_file_rows and len(whole_file_rows) >= len(FILES)


def test_large_file_is_parsed_in_parallel_and_scanned_in_segments(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sequences, "MAX_GROUP_ROWS", 10)
    folder = drop_folder(tmp_path, {"large.csv": make_export_text(SPOTS * 50)})
    spots_df = read_spot_lines(
        spark, Tables(spark, tmp_path, Limits(range_bytes=1000)), exports_dir=folder
    )
    row_numbers, descriptions, partition_ids = zip(
        *sorted_rows(
            spots_df.selectExpr("row_no", "rowdescription", "spark_partition_id()")
        )
    )
    assert list(zip(row_numbers, descriptions)) == list(
        enumerate([row["rowdescription"] for row in SPOTS * 50], 1)
    )
    assert len(set(partition_ids)) == spark.sparkContext.defaultParallelism


@pytest.mark.parametrize("copies", [1, 500])
def test_header_takes_one_small_read_regardless_of_file_size(spark, tmp_path, copies):
    folder = open_folder(
        spark, drop_folder(tmp_path, {"a.csv": make_export_text(SPOTS * copies)})
    )
    with folder.open("a.csv") as file:
        assert (
            exports._head(file, {})[1].decode() == EXPORT_HEADER
            and file.tell() == exports.INITIAL_READ_BYTES
        )
    with failing("_section", bool), failing("_lines", bool):
        assert sorted_rows(
            validate_layouts(spark, tmp_path, exports_dir=folder.path), "layout_ok"
        ) == [(True,)]


def test_read_error_fails_whole_file_without_affecting_other_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(exports, "MAX_RECORD_BYTES", 9000)
    files = dict.fromkeys(
        ["good", "gone", "replaced", "head", "scan", "section"],
        make_export_text([make_spot()] * 60),
    )
    files = {
        f"{name}.csv": text
        for name, text in (
            files | {"endless": EXPORT_HEADER + '"' + "x\n" * 9000}
        ).items()
    }
    write_tables(tmp_path, order_terms=[entry(name, i) for i, name in enumerate(files)])
    tables = open_tables(
        spark,
        Tables(spark, tmp_path, Limits(range_bytes=1000)),
        drop_folder(tmp_path, files),
    )
    assert tables.exports.count() == len(files)
    (tmp_path / "drop" / "gone.csv").unlink()
    (tmp_path / "drop" / "replaced.csv").write_text(make_export_text([make_spot()]))

    def make_failure_condition(name):
        return lambda row: row["source_file"] == name and row.get("start", 9999) > 2000

    with (
        failing("_head", make_failure_condition("head.csv")),
        failing("_lines", make_failure_condition("scan.csv")),
        failing("_section", make_failure_condition("section.csv")),
    ):
        outcomes_df = process_batch(spark, tables, tmp_path / "out")
    expected = dict.fromkeys(files, ("unreadable_file", 0)) | {"good.csv": (None, 60)}
    expected |= dict.fromkeys(["gone.csv", "replaced.csv"], ("file_not_found", 0))
    assert sorted_rows(outcomes_df, "source_file", "error_code", "rows_read") == [
        (n, *expected[n]) for n in sorted(files)
    ]
    assert (
        sorted_rows(Output(spark, tmp_path / "out").sheets.read(), "source_file")
        == [("good.csv",)] * 60
    )


@pytest.mark.parametrize("job", [read_spot_lines, list_export_languages])
def test_records_from_partially_read_files_are_excluded(spark, tmp_path, job):
    folder = drop_folder(
        tmp_path,
        dict.fromkeys(["good.csv", "torn.csv"], make_export_text([make_spot()] * 60)),
    )
    with failing(
        "_section", lambda row: row["source_file"] == "torn.csv" and row["start"] > 2000
    ):
        records_df = job(
            spark, Tables(spark, tmp_path, Limits(range_bytes=1000)), exports_dir=folder
        )
    assert sorted_rows(records_df, "source_file", "row_no") == [
        ("good.csv", row) for row in range(1, 61)
    ]


def test_file_that_becomes_readable_is_converted_once_on_next_run(spark, tmp_path):
    def ingest():
        log_df = ingest_new_exports(spark, tmp_path, output.folder, exports_dir=folder)
        return sorted_rows(log_df, "source_file", "error_code", "spots", "in_force")

    write_tables(tmp_path, order_terms=[entry()])
    folder = drop_folder(
        tmp_path, {"a.csv": make_export_text([make_spot()] * 2), "zero.csv": ""}
    )
    output = Output(spark, tmp_path / "out")
    empty_file_row = ("zero.csv", "empty_file", 0, False)
    with failing("_section", lambda row: row["source_file"] == "a.csv"):
        assert ingest() == [("a.csv", "unreadable_file", 0, False), empty_file_row]
    pending_retries = sorted_rows(
        list_pending_retries(spark, tmp_path, output.folder).drop("delivery_id")
    )
    assert pending_retries == [("a.csv", "unreadable_file", "file", 1, 0, True)]

    assert ingest() == ingest() == [("a.csv", None, 2, True), empty_file_row]
    assert sorted_rows(output.read("delivery_log"), "source_file", "attempts") == [
        ("a.csv", 2),
        ("zero.csv", 1),
    ]
    assert (
        len(output.sheets.live_versions()) == 1
        and list_pending_retries(spark, tmp_path, output.folder).isEmpty()
    )


def test_deliveries_wait_for_order_terms_and_retry_recovers_from_crash(
    spark, tmp_path, monkeypatch
):
    def crash_before_logging(table, *args, original_upsert=VersionedTable.upsert):
        if table.path == output.delivery_log.path:
            raise InterruptedError
        return original_upsert(table, *args)

    deliveries = [
        make_delivery(i, name, make_export_text([make_spot()] * i), i)
        for i, name in enumerate(["a.csv", "a.csv", "b.csv"], 1)
    ]
    tables = write_tables(tmp_path, export_files=deliveries)
    output = Output(spark, tmp_path / "out")
    pending_retries = sorted_rows(
        list_pending_retries(spark, tables, output.folder),
        "delivery_id",
        "waits_for",
        "is_latest",
    )
    assert pending_retries == [
        (1, "terms", False),
        (2, "terms", True),
        (3, "terms", True),
    ]

    append_rows(tables, "order_terms", [entry("a.csv")])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedTable, "upsert", crash_before_logging)
        ingest_new_exports(spark, tables, output.folder)
    log_rows = sorted_rows(
        ingest_new_exports(spark, tables, output.folder),
        "delivery_id",
        "error_code",
        "spots",
        "in_force",
    )
    assert log_rows == [
        (1, None, 1, False),
        (2, None, 2, True),
        (3, "invalid_terms", 0, False),
    ]
    assert sorted_rows(output.delivery_log.read(), "delivery_id", "attempts") == [
        (1, 2),
        (2, 2),
        (3, 1),
    ]
    assert sorted_rows(output.sheets.read(), "delivery_id") == [(2,), (2,)]


def test_corrections_rerun_converts_delivery_after_terms_are_added(spark, tmp_path):
    tables = write_tables(
        tmp_path,
        export_files=[make_delivery(1, "a.csv", make_export_text([make_spot()]))],
    )
    assert replace_corrected_exports(spark, tables, tmp_path / "out").isEmpty()
    append_rows(tables, "order_terms", [entry()])
    assert sorted_rows(
        replace_corrected_exports(spark, tables, tmp_path / "out"), "delivery_id"
    ) == [(1,)]


def test_backlog_is_retried_in_batches_and_crash_affects_only_one_batch(
    spark, tmp_path, monkeypatch
):
    def crash_on_second_batch(table, *args, original_upsert=VersionedTable.upsert):
        if len(output.delivery_log.live_versions()) == 2:
            raise InterruptedError
        return original_upsert(table, *args)

    # Pick two delivery IDs that hash to different batches.
    min_ids_df = (
        spark.range(20)
        .selectExpr("id", "pmod(xxhash64(id), 2) AS lot")
        .groupBy("lot")
        .min("id")
    )
    (_, newer_id), (_, older_id) = sorted_rows(min_ids_df)
    deliveries = [
        make_delivery(newer_id, "a.csv", make_export_text([make_spot()]), 1),
        make_delivery(older_id, "a.csv", make_export_text([make_spot()] * 2)),
    ]
    tables = Tables(spark, write_tables(tmp_path, export_files=deliveries))
    output = Output(spark, tmp_path / "out")
    apply_deliveries(tables, tables.exports, output, DEFAULT_OPTIONS)

    append_rows(tmp_path, "order_terms", [entry()])
    tables = Tables(spark, tmp_path, Limits(retries_per_batch=1))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedTable, "upsert", crash_on_second_batch)
        retry_deliveries(tables, output, DEFAULT_OPTIONS)
    assert dict(sorted_rows(output.delivery_log.read(), "delivery_id", "success")) == {
        newer_id: True,
        older_id: False,
    }

    retry_deliveries(tables, output, DEFAULT_OPTIONS)
    assert (
        sorted_rows(output.delivery_log.read(), "success", "attempts")
        == [(True, 2)] * 2
    )
    assert sorted_rows(output.sheets.read(), "delivery_id") == [(newer_id,)]


def test_unreadable_file_retries_use_exponential_backoff_capped_at_one_day(spark):
    log_df = spark.sql(
        """SELECT *, 'a.csv' AS source_file, timestampadd(MINUTE, -minutes, current_timestamp()) AS recorded_at
        FROM VALUES (1, 'unreadable_file', 1, 9), (2, 'unreadable_file', 1, 10), (3, 'file_not_found', 3, 39),
                    (4, 'file_not_found', 3, 40), (5, 'unreadable_file', 5000, 1439),
                    (6, 'unreadable_file', 5000, 1440), (7, 'invalid_terms', 9, 0), (8, 'empty_file', 1, 9999)
        AS log(delivery_id, error_code, attempts, minutes)"""
    )
    billable_df = spark.sql("SELECT 'a.csv' AS source_file")
    assert sorted_rows(find_due_retries(log_df, billable_df, pause_minutes=10)) == [
        (2,),
        (4,),
        (6,),
        (7,),
    ]
    assert sorted_rows(find_due_retries(log_df, billable_df)) == [
        (delivery_id,) for delivery_id in range(1, 8)
    ]
