"""Hash bucketing by table key, and removal of rows superseded by later versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotledger.operators.frames import extend, lookup, total


def bucket_id(key_col: Column, buckets: int) -> Column:
    """Return the bucket ID for a key, which is stable across versions.

    The hash matches the one used to shuffle an order's first page. If the shuffle partition count is a multiple of
    ``buckets``, each task therefore writes all of its small orders to a single file.
    """
    return F.pmod(F.hash(key_col, F.lit(0).cast("long")), F.lit(buckets))


def filter_by_keys(
    df: DataFrame, key_col: str, values: Sequence, buckets: int
) -> DataFrame:
    """Filter stored rows to the given keys. Spark constant-folds their bucket IDs and prunes all other buckets."""
    key_literals = [F.lit(value).cast(df.schema[key_col].dataType) for value in values]
    df = df.filter(F.col(key_col).isin(key_literals))
    return (
        df.filter(
            F.col("bucket").isin([bucket_id(value, buckets) for value in key_literals])
        )
        if buckets
        else df
    )


def get_latest_rows(
    df: DataFrame, updates_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return each key's rows from the latest ``version`` that contains it.

    ``updates_df`` holds all versions except the oldest. Buckets with no updates pass through without comparing keys.
    """
    if "bucket" not in df.columns:
        return _drop_superseded_rows(df, updates_df, key_cols)
    # Collects at most one row per bucket.
    in_updated_bucket = F.col("bucket").isin(
        [row.bucket for row in updates_df.select("bucket").distinct().collect()]
    )
    return df.filter(~in_updated_bucket).unionByName(
        _drop_superseded_rows(df.filter(in_updated_bucket), updates_df, key_cols)
    )


def _drop_superseded_rows(
    df: DataFrame, updates_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Drop superseded rows. The join key includes the file name, so a hot key stays distributed as it was written."""
    df = extend(df, _file="_metadata.file_name")
    join_keys = [*key_cols, "version", "_file"]
    latest_versions = total(updates_df, key_cols, _newest="max(version)")
    superseded_df = lookup(
        df.select(*join_keys).distinct(),
        latest_versions,
        key_cols,
        "inner",
        also="version < _newest",
    )
    return lookup(df, superseded_df, join_keys, "left_anti").drop("_file")
