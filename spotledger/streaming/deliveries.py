"""Incremental processing of export deliveries from the drop folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotledger.functions.clock import SECONDS_PER_DAY
from spotledger.operators.exports import (
    NEWEST_FIRST,
    filter_export_deliveries,
    get_first_delivery_per_file,
)
from spotledger.operators.frames import extend, lookup
from spotledger.operators.retries import filter_retryable_deliveries
from spotledger.operators.run_sheet import DEFAULT_OPTIONS, SheetOptions
from spotledger.operators.sequences import split_large_groups, with_next_value
from spotledger.plans.conversion.batches import (
    apply_deliveries,
    get_latest_successful_deliveries,
    retry_deliveries,
)
from spotledger.sinks.output import OutDir, Output
from spotledger.sources.exports import LISTING_SCHEMA
from spotledger.sources.streams import create_file_stream_reader
from spotledger.sources.tables import Source, open_tables
from spotledger.streaming.incremental import (
    MAX_LIVE_VERSIONS,
    process_available_batches,
)

_EVENT_SCHEMA = {
    "source_file": "string",
    "micros": "bigint",
    "is_entry": "boolean",
    "id": "bigint",
    "day": "bigint",
}
_TURNAROUND_SCHEMA = {
    "delivery_id": "bigint",
    "source_file": "string",
    "entry_id": "bigint",
    "wait_s": "bigint",
}
FILES_PER_BATCH = 500_000


def ingest_new_exports(
    spark: SparkSession,
    source: Source,
    out_dir: OutDir = None,
    *,
    exports_dir: str | None = None,
    files_per_batch: int | None = None,
    retry_pause_minutes: int = 0,
    options: SheetOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Convert new exports and update ``run_sheets`` with each order's latest successful delivery.

    Returns ``delivery_log``, which records every delivery exactly once, including late arrivals and across restarts.
    A file dropped into ``exports_dir`` again under the same name counts as a new delivery.

    Failures not caused by the file's content are retryable. Each run first retries unreadable files and those whose
    order has since received valid terms. ``retry_pause_minutes`` sets the initial backoff for an unreadable file,
    which doubles after each failure, up to one day.
    """
    tables = open_tables(spark, source, exports_dir)
    output = Output(spark, out_dir)
    tables.rules.require_complete()
    retry_deliveries(tables, output, options, retry_pause_minutes)
    if tables.drop_folder:
        delivery_stream = _stream_new_files(
            tables.exports, output, files_per_batch or FILES_PER_BATCH
        )
    else:
        delivery_stream = tables.stream("export_files", files_per_batch)

    def convert_batch(deliveries: DataFrame, _label: str) -> None:
        apply_deliveries(tables, deliveries, output, options)
        output.sheets.limit_versions(MAX_LIVE_VERSIONS)

    delivery_log = process_available_batches(
        delivery_stream, output.delivery_log, convert_batch
    )
    current_deliveries = extend(
        get_latest_successful_deliveries(delivery_log), in_force="true"
    )
    return delivery_log.join(current_deliveries, "delivery_id", "left").selectExpr(
        "delivery_id",
        "source_file",
        "error_code",
        "rows_written AS spots",
        "total_gross",
        "in_force IS TRUE AS in_force",
    )


def list_pending_retries(
    spark: SparkSession,
    source: Source,
    out_dir: OutDir = None,
    *,
    exports_dir: str | None = None,
) -> DataFrame:
    """List the deliveries that ``ingest_new_exports`` will retry, and whether each is blocked on its file or its terms.

    A delivery marked ``is_latest`` blocks its order's billing. For a new ``out_dir``, pending exports are ingested first.
    """
    output = Output(spark, out_dir)
    if not output.delivery_log.live_versions():
        ingest_new_exports(spark, source, output.folder, exports_dir=exports_dir)
    delivery_log = output.delivery_log.read()
    pending_retries = filter_retryable_deliveries(delivery_log).join(
        extend(get_first_delivery_per_file(delivery_log, NEWEST_FIRST), leads="true"),
        "delivery_id",
        "left",
    )
    return pending_retries.selectExpr(
        "delivery_id",
        "source_file",
        "error_code",
        "waits_for",
        "attempts",
        "rows_read",
        "leads IS TRUE AS is_latest",
    )


def stream_delivery_turnaround(
    spark: SparkSession,
    source: Source,
    out_dir: OutDir = None,
    *,
    within_hours: int = 48,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Match each delivery to its order's next terms entry within ``within_hours``. ``entry_id`` is null until matched.

    Deliveries and entries are stored as one event timeline per order, in which each delivery looks up the next entry.
    Unlike a stream-stream join, this generates no candidate pairs and lets a late entry correct an earlier result.
    Events are stored by day, so a micro-batch reads only the days within the matching window of its own events.
    """
    tables = open_tables(spark, source)
    output = Output(spark, out_dir)
    events_table = output.table("turnaround_events", _EVENT_SCHEMA, sort_by="day")
    turnaround_table = output.table("turnaround", _TURNAROUND_SCHEMA, ["delivery_id"])
    deliveries = filter_export_deliveries(
        tables.stream("export_files", files_per_batch)
    )
    deliveries = deliveries.selectExpr(
        "source_file", "unix_micros(arrived_at)", "false", "delivery_id"
    )
    entries = tables.stream("order_terms", files_per_batch)
    entries = entries.selectExpr(
        "source_file", "unix_micros(entered_at)", "true", "entry_id"
    )

    def upsert_turnaround(batch_df: DataFrame, label: str) -> None:
        if not events_table.has_label(label):
            events_table.upsert(batch_df, label)
            events_table.limit_versions(MAX_LIVE_VERSIONS)
        # Safe to collect: at most one value per calendar day.
        batch_days = [row.day for row in batch_df.select("day").distinct().collect()]
        day_offsets = range(-(-within_hours // 24) + 1)
        affected_days = {day - offset for day in batch_days for offset in day_offsets}
        candidate_events = events_table.read().filter(
            F.col("day").isin(
                {day + offset for day in affected_days for offset in day_offsets}
            )
        )
        candidate_events = candidate_events.filter(
            F.col("is_entry") | F.col("day").isin(affected_days)
        )
        order_events = lookup(
            candidate_events,
            batch_df.select("source_file").distinct(),
            ["source_file"],
            "left_semi",
        )
        turnaround_table.upsert(
            _match_deliveries_to_entries(order_events, within_hours), label
        )

    event_stream = deliveries.union(entries).toDF(*list(_EVENT_SCHEMA)[:-1])
    return process_available_batches(
        extend(event_stream, day=f"floor(micros / {SECONDS_PER_DAY * 10**6})"),
        turnaround_table,
        upsert_turnaround,
    )


def _stream_new_files(
    file_listing: DataFrame, output: Output, files_per_batch: int
) -> DataFrame:
    """Queue the files that aren't in the delivery log yet, and return a stream over that queue.

    A file stream over the folder itself would skip empty and hidden files, and process each file name only once.
    """
    spark = output.spark
    queue_path = f"{output.delivery_log.path}/queue"
    new_files = file_listing.join(
        output.delivery_log.read(), "delivery_id", "left_anti"
    )
    new_files.hint("rebalance").write.option(
        "maxRecordsPerFile", files_per_batch
    ).parquet(queue_path, mode="append")
    return (
        create_file_stream_reader(spark, 1).schema(LISTING_SCHEMA).parquet(queue_path)
    )


def _match_deliveries_to_entries(events: DataFrame, within_hours: int) -> DataFrame:
    sort_keys = ["micros", "is_entry", "id"]
    events = split_large_groups(events, ["source_file"], sort_keys)
    events = with_next_value(
        events,
        ["source_file"],
        sort_keys,
        "IF(is_entry, struct(micros, id), NULL)",
        "entry",
    )
    is_within_window = f"entry.micros - micros <= {within_hours * 3600 * 10**6:d}"
    return events.filter("NOT is_entry").selectExpr(
        "id AS delivery_id",
        "source_file",
        f"IF({is_within_window}, entry.id, NULL) AS entry_id",
        f"IF({is_within_window}, (entry.micros - micros) div 1000000, NULL) AS wait_s",
    )
