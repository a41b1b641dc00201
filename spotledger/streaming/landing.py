"""Streaming aggregations over the export rows that land in ``raw_spots``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spotledger.functions.clock import SECONDS_PER_DAY
from spotledger.functions.numbers import safe_divide
from spotledger.operators import cleaning
from spotledger.operators.frames import extend, filter_without_pushdown, total
from spotledger.operators.language import with_rule_hits
from spotledger.operators.overrides import with_final_language
from spotledger.operators.pricing import (
    MONTH_COLUMNS,
    REVENUE_MONTH,
    aggregate_and_price_spots,
)
from spotledger.plans import views
from spotledger.session import create_isolated_session
from spotledger.sinks.output import OutDir, Output
from spotledger.sources.tables import Source, Tables, open_tables
from spotledger.streaming.incremental import (
    process_available_batches,
    upsert_aggregates,
)

# A gap longer than this between an order's rows starts a new load.
LOAD_GAP_SECONDS = 3600


def stream_language_revenue(
    spark: SparkSession,
    source: Source,
    out_dir: OutDir = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain revenue per billing month and audience language in ``language_revenue``.

    Rows are priced and tagged using the terms and overrides in effect at processing time.
    """
    tables = open_tables(spark, source)
    key_schema = {"revenue_month": "date", "lang": "string"}
    metric_schema = dict.fromkeys(("spots", "bonus_spots", "aired_s"), "bigint")
    metric_schema |= {"gross": "decimal(38,10)", "commission": "decimal(38,16)"}
    sum_aggs = {name: f"sum({name})" for name in metric_schema}

    def aggregate_batch(spots: DataFrame) -> DataFrame:
        orders = views.valid_orders(tables)
        prices = views.net_prices(tables)
        priced_groups = aggregate_and_price_spots(
            spots,
            orders,
            prices,
            [*MONTH_COLUMNS, "description"],
            aired_s="sum(length_s)",
        )
        priced_groups = extend(
            priced_groups,
            revenue_month=REVENUE_MONTH,
            bonus_spots="IF(spot_type = 'BNS', spots, 0)",
        )
        description_totals = total(
            priced_groups, ["source_file", "description", "revenue_month"], **sum_aggs
        )
        return total(
            with_final_language(
                description_totals, views.language_edits(tables), tables.rules
            ),
            list(key_schema),
            **sum_aggs,
        )

    spots = cleaning.with_typed_values(
        cleaning.filter_spots(tables.stream("raw_spots", files_per_batch))
    )
    spots = spots.select(
        "source_file", "importo2", "air_date", "description", "length_s"
    )
    table = Output(spark, out_dir).table(
        "language_revenue", key_schema | metric_schema, list(key_schema)
    )
    return upsert_aggregates(spots, table, aggregate_batch, sum_aggs)


def stream_intake_quality(
    spark: SparkSession,
    source: Source,
    out_dir: OutDir = None,
    *,
    days: int = 7,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track the row rejection rate over sliding windows of ``days`` days, starting at each midnight UTC.

    The streaming state is one row per day, mirrored in ``daily_intake``. Each window sums those daily rows.
    """
    # Each state store partition writes files on every micro-batch, and this state is tiny at any scale, so use few.
    stream_session = create_isolated_session(
        spark, {"spark.sql.shuffle.partitions": "4"}
    )
    rows = Tables(stream_session, open_tables(spark, source).folder).stream(
        "raw_spots", files_per_batch
    )
    rows = cleaning.with_drop_reason(rows)
    day_expr = f"date_from_unix_date(int(floor(unix_seconds(landed_at) / {SECONDS_PER_DAY}))) AS day"
    schema = {"day": "date"} | dict.fromkeys(cleaning.ROW_COUNT_AGGS, "bigint")
    table = Output(spark, out_dir).table("daily_intake", schema, ["day"])
    daily_counts = process_available_batches(
        total(rows, [day_expr], **cleaning.ROW_COUNT_AGGS),
        table,
        table.upsert,
        mode="update",
    )

    window_counts = total(
        extend(daily_counts, age=f"explode(sequence(0, {days - 1:d}))"),
        ["date_sub(day, age) AS window_start"],
        **{name: f"sum({name})" for name in cleaning.ROW_COUNT_AGGS},
    )
    return extend(
        window_counts, drop_share=safe_divide("rows_read - rows_kept", "rows_read")
    ).drop("rows_kept")


def stream_review_queue(
    spark: SparkSession,
    source: Source,
    out_dir: OutDir = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain ``review_queue`` with one row per description that matches no language rule."""
    tables = open_tables(spark, source)
    schema = {
        "description": "string",
        "first_seen": "timestamp",
        "first_order": "string",
        "last_seen": "timestamp",
        "spots": "bigint",
    }
    merge_aggs = {
        "first_seen": "min(first_seen)",
        "first_order": "min(struct(first_seen, first_order)).first_order",
        "last_seen": "max(last_seen)",
        "spots": "sum(spots)",
    }

    def aggregate_batch(spots: DataFrame) -> DataFrame:
        group_keys = ["rowdescription AS description", "source_file AS first_order"]
        occurrences = total(
            spots,
            group_keys,
            first_seen="min(landed_at)",
            last_seen="max(landed_at)",
            spots="count(*)",
        )
        tagged_descriptions = with_rule_hits(
            total(occurrences, ["description"], **merge_aggs), tables.rules
        )
        return filter_without_pushdown(tagged_descriptions, "size(hits) = 0").drop(
            "hits"
        )

    spots = cleaning.filter_spots(tables.stream("raw_spots", files_per_batch)).filter(
        "rowdescription IS NOT NULL"
    )
    table = Output(spark, out_dir).table("review_queue", schema, ["description"])
    return upsert_aggregates(
        spots.select("source_file", "landed_at", "rowdescription"),
        table,
        aggregate_batch,
        merge_aggs,
    )


def stream_order_loads(
    spark: SparkSession,
    source: Source,
    out_dir: OutDir = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Sessionize each order's rows into loads, showing when an order is complete and when late rows arrive.

    The stream maintains ``order_activity``, with one row per order and clock hour. An hourly bucket can't span two
    loads, so each load is a sequence of buckets, and a late row that bridges two loads merges them without a retraction.
    """
    rows = open_tables(spark, source).stream("raw_spots", files_per_batch)
    rows = rows.selectExpr(
        "source_file",
        f"floor(unix_seconds(landed_at) / {LOAD_GAP_SECONDS}) AS hour",
        "landed_at AS first_landed",
        "landed_at AS last_landed",
        "1L AS rows_read",
        f"IF({cleaning.IS_SPOT}, 1L, 0L) AS spots",
    )
    merge_aggs = {
        "first_landed": "min(first_landed)",
        "last_landed": "max(last_landed)",
        "rows_read": "sum(rows_read)",
        "spots": "sum(spots)",
    }
    table = Output(spark, out_dir).table(
        "order_activity", dict(rows.dtypes), ["source_file", "hour"], sort_by="hour"
    )
    hourly_df = upsert_aggregates(
        rows,
        table,
        lambda batch_df: total(batch_df, table.key, **merge_aggs),
        merge_aggs,
    )

    window_spec = "OVER (PARTITION BY source_file ORDER BY hour)"
    hourly_df = extend(
        hourly_df,
        pause=f"unix_micros(first_landed) - lag(unix_micros(last_landed)) {window_spec}",
    )
    hourly_df = extend(
        hourly_df, load=f"count_if(pause > {LOAD_GAP_SECONDS * 10**6}) {window_spec}"
    )
    return total(hourly_df, ["source_file", "load"], **merge_aggs).drop("load")
