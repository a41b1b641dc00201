"""Write a stream to a table with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from spotledger.operators.frames import lookup, total
from spotledger.sinks.store import VersionedTable
from spotledger.workspace import materialize, scratch

# Maximum number of versions that a read of a streaming sink table has to merge.
MAX_LIVE_VERSIONS = 24


def process_available_batches(
    stream: DataFrame,
    table: VersionedTable,
    batch_handler: Callable[[DataFrame, str], object],
    mode: str = "append",
) -> DataFrame:
    """Call ``batch_handler(batch_df, label)`` for each available micro-batch, then read the ``table`` it maintains.

    The checkpoint is stored in the table's folder. A micro-batch replayed after a crash keeps the same label.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch():
            batch_handler(batch_df, f"batch_{batch_id}")
        table.limit_versions(MAX_LIVE_VERSIONS)

    writer = stream.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{table.path}/_progress"
    )
    writer.foreachBatch(process_batch).trigger(
        availableNow=True
    ).start().awaitTermination()
    return table.read()


def upsert_aggregates(
    stream: DataFrame,
    table: VersionedTable,
    aggregate_batch: Callable[[DataFrame], DataFrame],
    merge_aggs: Mapping[str, str],
) -> DataFrame:
    """Merge each micro-batch's aggregates into ``table``, upserting only the affected keys.

    ``aggregate_batch`` returns one row per key. ``merge_aggs`` maps each column to the aggregate that merges its values.
    """

    def merge_batch(batch_df: DataFrame, label: str) -> None:
        if table.has_label(label):
            return
        totals_df = aggregate_batch(batch_df)
        if table.live_versions():
            totals_df = materialize(totals_df)
            existing_df = table.read()
            if table.sort_by:
                sort_key_bounds = total(
                    totals_df,
                    [],
                    first=f"min({table.sort_by})",
                    last=f"max({table.sort_by})",
                ).first()
                existing_df = existing_df.filter(
                    existing_df[table.sort_by].between(*sort_key_bounds)
                )
            existing_df = lookup(
                existing_df, totals_df.select(*table.key), table.key, "left_semi"
            )
            totals_df = total(
                existing_df.unionByName(totals_df), table.key, **merge_aggs
            )
        table.upsert(totals_df, label)

    return process_available_batches(stream, table, merge_batch)
