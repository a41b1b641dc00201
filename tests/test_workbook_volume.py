"""Tests for writing workbooks at high order volumes: balanced tasks and low per-file overhead."""

import io
import zipfile
import zlib

from spotledger import workspace
from spotledger.schemas import STORED_SHEET_SCHEMA
from spotledger.sinks.output import Output
from spotledger.sinks.workbook_template import load_template, build_plain_workbook
from spotledger.sinks.zip_entries import Extent


def test_stored_sheets_use_small_splits_regardless_of_session_config(
    spark, tmp_path, set_conf, monkeypatch
):
    set_conf(
        {
            "spark.sql.files.openCostInBytes": "1g",
            "spark.sql.files.maxPartitionBytes": "100g",
        }
    )
    monkeypatch.setattr(workspace, "SPOT_SPLIT_BYTES", 4096)
    column_exprs = {"source_file": "'a.csv'", "sheet_row": "id + 1"}
    sheet_df = spark.range(0, 100, 1, 2).selectExpr(
        *(f"{column_exprs.get(name, 'NULL')} AS {name}" for name in STORED_SHEET_SCHEMA)
    )
    table = Output(spark, tmp_path).sheets
    stored_df = table.upsert(sheet_df)
    assert stored_df.rdd.getNumPartitions() > 2 and stored_df.count() == 100
    assert (
        stored_df.sparkSession is spark
        and spark.conf.get("spark.sql.files.maxPartitionBytes") == "100g"
    )
    table.upsert(sheet_df.limit(3))
    assert table.read().count() == table.read(["a.csv"]).count() == 3


def test_shared_workbook_parts_are_compressed_once(monkeypatch):
    template = load_template(build_plain_workbook(1, {}), {})
    compress_calls = []
    original_compressobj = zlib.compressobj
    monkeypatch.setattr(
        zlib,
        "compressobj",
        lambda *args, **kwargs: compress_calls.append(1)
        or original_compressobj(*args, **kwargs),
    )
    for order in ("a.csv", "b.csv"):
        compress_calls.clear()
        with zipfile.ZipFile(
            buffer := io.BytesIO(), "w", zipfile.ZIP_DEFLATED
        ) as archive:
            with template.worksheet(archive, 0, Extent(0, 0, 0)):
                pass
            template.finish(archive, 1, order)
    last_archive = zipfile.ZipFile(buffer)
    assert (
        len(compress_calls) == 1
        and last_archive.testzip() is None
        and b"b.csv" in last_archive.read("xl/workbook.xml")
    )
