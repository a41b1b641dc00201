"""Store ingested rows bucketed by page, so that conversions avoid a shuffle.

Rows are shuffled once, at ingestion. Spark tracks bucketing only in its catalog, so the table is registered there
temporarily on each access. The folder is self-contained, and any reader can load it as plain Parquet.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession

from spotledger.errors import ConfigurationError
from spotledger.functions.text import literal
from spotledger.operators.pages import PAGE_KEYS, with_page
from spotledger.schemas import TABLES, to_ddl
from spotledger.workspace import hadoop_path

_BUCKET_MARKER = "_buckets"


def append_bucketed_spots(spots_df: DataFrame, path: str, buckets: int) -> None:
    """Append ``raw_spots`` rows to the bucketed table at ``path``. ``buckets`` is fixed when the table is created.

    Each bucket is read by a single task, so use about one bucket per gigabyte of the table's eventual size.
    """
    spark = spots_df.sparkSession
    if not get_bucket_count(spark, path):
        fs, marker_path = hadoop_path(spark, f"{path}/{_BUCKET_MARKER}")
        if buckets < 1 or fs.exists(marker_path.getParent()):
            raise ConfigurationError(
                f"A bucketed table needs at least one bucket, and {path} must not exist yet."
            )
        with closing(fs.create(marker_path, False)) as file:
            file.write(str(buckets).encode())
    buckets = get_bucket_count(spark, path)
    with _temp_external_table(spark, path, buckets) as table_name:
        with_page(spots_df.select(*TABLES["raw_spots"])).repartition(
            buckets, *PAGE_KEYS
        ).write.insertInto(table_name)


def read_bucketed(spark: SparkSession, path: str, buckets: int) -> DataFrame:
    """Read the bucketed table, recording the bucket count in the ``page`` column's metadata."""
    with _temp_external_table(spark, path, buckets) as table_name:
        return spark.table(table_name).withMetadata("page", {"buckets": buckets})


def get_bucket_count(spark: SparkSession, path: str) -> int:
    """Return the bucket count of the table at ``path``, or 0 if it isn't bucketed."""
    fs, marker_path = hadoop_path(spark, f"{path}/{_BUCKET_MARKER}")
    if not (fs.isDirectory(marker_path.getParent()) and fs.exists(marker_path)):
        return 0
    with closing(fs.open(marker_path)) as file:
        return int(file.readAllBytes())


@contextmanager
def _temp_external_table(spark: SparkSession, path: str, buckets: int) -> Iterator[str]:
    """Register an external table and yield its name. Dropping it on exit leaves the data files intact."""
    table_name = f"spotledger_spots_{uuid.uuid4().hex}"
    keys = ", ".join(PAGE_KEYS)
    spark.sql(
        f"""CREATE TABLE {table_name} ({to_ddl(TABLES["raw_spots"])}, page bigint) USING parquet
        CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {buckets} BUCKETS LOCATION {literal(_qualify_path(spark, path))}"""
    )
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def _qualify_path(spark: SparkSession, path: str) -> str:
    """Fully qualify ``path``, since the catalog resolves relative paths against the warehouse directory."""
    fs, fs_path = hadoop_path(spark, path)
    return fs.makeQualified(fs_path).toString()
