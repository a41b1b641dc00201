"""Helpers for selecting an operator's input columns and drawing bounded training samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotledger.workspace import stage

MAX_BROADCAST_IDS = 2_000_000
# Salt that spreads the rows of a hot key across partitions in a lookup join.
ID_SALT = "pmod(xxhash64(id), 4096)"


def select_with_id(df: DataFrame, id_col: str, **columns: Column) -> DataFrame:
    """Select ``id_col`` as ``id`` along with the given columns, dropping rows with a null id."""
    aliased_columns = (column.alias(name) for name, column in columns.items())
    return df.select(F.col(id_col).cast("long").alias("id"), *aliased_columns).filter(
        "id IS NOT NULL"
    )


def deduplicate_by_id(df: DataFrame) -> DataFrame:
    """Keep the row that sorts last for each ``id``. Detecting duplicates reads only the id column."""
    duplicate_ids = df.groupBy("id").count().filter("count > 1").select("id")
    if not (count := duplicate_ids.count()):
        return df
    duplicate_ids = stage(duplicate_ids, "repeated-ids").hint(
        "broadcast" if count <= MAX_BROADCAST_IDS else "merge"
    )
    deduplicated = (
        df.join(duplicate_ids, "id", "left_semi")
        .groupBy("id")
        .agg(F.max(F.struct(*df.columns)).alias("row"))
    )
    return df.join(duplicate_ids, "id", "left_anti").unionByName(
        stage(deduplicated.select("row.*"), "chosen-rows")
    )


def utf8_bytes(text: str | Column) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(
        (F.col(text) if isinstance(text, str) else text).cast("binary"), F.lit(b"")
    )


def draw_sample(
    df: DataFrame, population: int | Column, max_rows: int, seed: int = 0
) -> DataFrame:
    """Sample up to ``max_rows`` rows with the lowest ``turn``, a pseudo-random sort key scaled to ``population``.

    With a per-group population, small groups are included in full. Rows with a high key are filtered out before the
    sort, so that little more than the sample itself is shuffled.
    """
    sort_key = (
        F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 << 52)) / (1 << 52) * population
    )
    return (
        df.withColumn("turn", sort_key)
        .filter(F.col("turn") < 1.2 * max_rows + 50)
        .orderBy("turn", "id")
        .limit(max_rows)
    )
