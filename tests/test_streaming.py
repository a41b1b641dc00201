"""Tests that streaming results match batch results regardless of arrival order, restarts and crashes."""

import os

import pytest
from pyspark.errors import StreamingQueryException

from spotledger.sinks.output import Output
from spotledger.sinks.store import VersionedTable
from spotledger.streaming import deliveries, incremental, landing
from tests.awkward import generate_edge_case_rows
from tests.comparing import assert_matches_sql, sorted_rows
from tests.samples import (
    append_rows,
    entry,
    make_export_text,
    hours_after_base,
    make_spot,
    write_tables,
)

STREAMS = {
    landing.stream_language_revenue: ["raw_spots"],
    landing.stream_intake_quality: ["raw_spots"],
    landing.stream_review_queue: ["raw_spots"],
    landing.stream_order_loads: ["raw_spots"],
    deliveries.stream_delivery_turnaround: ["export_files", "order_terms"],
    deliveries.ingest_new_exports: ["export_files"],
}


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_replayed_batch_and_late_rows_are_counted_exactly_once(
    spark, tmp_path, monkeypatch, job
):
    def crash(*_, **__):
        raise InterruptedError

    rows_by_table = generate_edge_case_rows()
    tables_dir = write_tables(
        tmp_path / "tables",
        **rows_by_table | {name: rows_by_table[name][::3] for name in STREAMS[job]}
    )
    # The first micro-batch is written, but the stream fails before committing it to the checkpoint.
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(VersionedTable, "limit_versions", crash)
        job(spark, tables_dir, tmp_path / "out")

    monkeypatch.setattr(incremental, "MAX_LIVE_VERSIONS", 2)
    for name in STREAMS[job]:
        append_rows(tables_dir, name, rows_by_table[name][1::3])
        append_rows(tables_dir, name, rows_by_table[name][2::3])
    assert_matches_sql(
        job(spark, tables_dir, tmp_path / "out", files_per_batch=1),
        tables_dir,
        job.__name__,
    )
    assert_matches_sql(
        job(spark, tables_dir, tmp_path / "out"), tables_dir, job.__name__
    )

    if job is deliveries.ingest_new_exports:
        columns = (
            "bill_code",
            "line",
            "air_date",
            "market",
            "lang",
            "gross_rate",
            "broker_fees",
        )
        stored_df = (
            Output(spark, tmp_path / "out")
            .sheets.read()
            .select("source_file", "sheet_row", "delivery_id", *columns)
        )
        assert_matches_sql(stored_df, tables_dir, "replace_corrected_exports")


def test_late_row_in_file_with_old_mtime_merges_two_loads(spark, tmp_path):
    tables_dir = write_tables(
        tmp_path,
        raw_spots=[
            make_spot(row_no=1, landed_at=hours_after_base(0)),
            make_spot(row_no=2, landed_at=hours_after_base(2)),
        ],
    )
    assert sorted_rows(
        landing.stream_order_loads(spark, tables_dir, tmp_path / "out"), "rows_read"
    ) == [(1,), (1,)]
    os.utime(
        append_rows(
            tables_dir,
            "raw_spots",
            [make_spot(row_no=3, landed_at=hours_after_base(1))],
        ),
        (0, 86400),
    )
    assert sorted_rows(
        landing.stream_order_loads(spark, tables_dir, tmp_path / "out"), "rows_read"
    ) == [(3,)]


def test_drop_folder_files_are_ingested_incrementally(spark, tmp_path):
    tables_dir = write_tables(tmp_path / "tables", order_terms=[entry("a é+%20.csv")])
    drop_dir = tmp_path / "drop"
    drop_dir.mkdir()
    for name in ("a é+%20.csv", "b.csv"):
        (drop_dir / name).write_text(
            make_export_text([make_spot(), make_spot()]), "utf-8"
        )
        log_df = deliveries.ingest_new_exports(
            spark, tables_dir, tmp_path / "out", exports_dir=str(drop_dir)
        )
    outcomes = sorted_rows(log_df, "source_file", "error_code", "spots")
    assert outcomes == [("a é+%20.csv", None, 2), ("b.csv", "invalid_terms", 0)]


def test_hidden_empty_and_modified_files_are_ingested(spark, tmp_path):
    def ingest():
        log_df = deliveries.ingest_new_exports(
            spark, tables_dir, tmp_path / "out", exports_dir=str(drop_dir)
        )
        return sorted_rows(log_df, "source_file", "error_code", "spots", "in_force")

    tables_dir = write_tables(
        tmp_path, order_terms=[entry("_rush.csv", 1), entry(".b.csv", 2)]
    )
    drop_dir = tmp_path / "drop"
    drop_dir.mkdir()
    for name, text in {
        "_rush.csv": make_export_text([make_spot()]),
        ".b.csv": make_export_text([make_spot()]),
        "zero.csv": "",
    }.items():
        (drop_dir / name).write_text(text)
    hidden_outcome = (".b.csv", None, 1, True)
    empty_outcome = ("zero.csv", "empty_file", 0, False)
    assert ingest() == [hidden_outcome, ("_rush.csv", None, 1, True), empty_outcome]
    (drop_dir / "_rush.csv").write_text(make_export_text([make_spot()] * 3))
    assert ingest() == [
        hidden_outcome,
        ("_rush.csv", None, 1, False),
        ("_rush.csv", None, 3, True),
        empty_outcome,
    ]


def test_stream_does_not_modify_shared_session_config(
    spark, tmp_path, monkeypatch, set_conf
):
    observed_values = []
    conf_key = "spark.sql.shuffle.partitions"
    set_conf({conf_key: "7"})
    monkeypatch.setattr(
        VersionedTable,
        "limit_versions",
        lambda *_: observed_values.append(spark.conf.get(conf_key)),
    )
    landing.stream_intake_quality(
        spark, write_tables(tmp_path, raw_spots=[make_spot()]), tmp_path / "out"
    )
    assert (
        observed_values == ["7"]
        and len(list(tmp_path.glob("out/daily_intake/_progress/state/0/[0-9]*"))) == 4
    )
