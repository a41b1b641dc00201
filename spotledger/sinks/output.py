"""The tables in a job's output directory."""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from spotledger import schemas
from spotledger.sinks.store import VersionedTable
from spotledger.workspace import new_scratch_path

OutDir = str | os.PathLike | None
# More buckets reduce the data scanned to look up one order, but increase the number of files each task writes.
SHEET_BUCKETS = 8


class Output:
    """The output tables under ``out_dir``, which defaults to a new directory in the cluster's shared storage."""

    def __init__(self, spark: SparkSession, out_dir: OutDir = None) -> None:
        self.spark = spark
        self.folder = (
            os.fspath(out_dir).rstrip("/")
            if out_dir
            else new_scratch_path(spark, "output")
        )
        num_buckets = int(
            spark.conf.get("spark.spotledger.sheetBuckets", str(SHEET_BUCKETS))
        )
        sheets = self.table("run_sheets", schemas.STORED_SHEET_SCHEMA, ["source_file"])
        self.sheets = replace(sheets, buckets=num_buckets, holds_spots=True)
        self.manifest = self.table(
            "manifest", schemas.MANIFEST_SCHEMA, ["source_file"], "json"
        )
        self.summaries = self.table(
            "summaries", schemas.SUMMARIES_SCHEMA, ["source_file"], "json"
        )
        self.spot_counts = self.table(
            "spot_counts", schemas.SPOT_COUNTS_SCHEMA, ["source_file"], "json"
        )
        self.delivery_log = self.table(
            "delivery_log", schemas.DELIVERY_LOG_SCHEMA, ["delivery_id"]
        )
        self.ledger = self.table("ledger", schemas.LEDGER_SCHEMA, ["sheet_file"])

    def path(self, name: str) -> str:
        """Return the path of ``name`` in the output directory."""
        return f"{self.folder}/{name}"

    def read(self, name: str, keys: Sequence | None = None) -> DataFrame:
        """Read the current snapshot of an output table, optionally filtered to ``keys``, such as specific orders."""
        return VersionedTable.open(self.spark, self.path(name)).read(keys)

    def table(
        self,
        name: str,
        columns: Mapping[str, str],
        key_cols: Sequence[str] = (),
        file_format: str = "parquet",
        sort_by: str | None = None,
    ) -> VersionedTable:
        """Define a versioned table in the output directory."""
        return VersionedTable(
            self.spark, self.path(name), columns, key_cols, file_format, sort_by
        )

    def publish(
        self, name: str, df: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Overwrite the named table with ``df`` and return the rows read back from storage."""
        return self.table(name, dict(df.dtypes), file_format=file_format).overwrite(df)
