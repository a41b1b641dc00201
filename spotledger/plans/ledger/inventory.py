"""Inventory reports from the combined ledger: flights, hourly load and rate percentiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spotledger.functions.clock import SECONDS_PER_DAY
from spotledger.functions.numbers import money_sum
from spotledger.operators.frames import extend, total
from spotledger.operators.quantiles import lower_percentiles
from spotledger.plans import views
from spotledger.sources.tables import Source, open_tables


def flight_runs(
    spark: SparkSession, source: Source, *, max_gap_days: int = 7
) -> DataFrame:
    """Sessionize each advertiser's air dates into flights per market, across orders, with the gaps between them."""
    rows = views.ledger_rows(open_tables(spark, source), "bill_code", "air_date")
    # Pre-aggregate so that each window partition has one row per day, regardless of the advertiser's spot count.
    daily = total(
        rows,
        ["bill_code", "market", "air_date"],
        spots="count(*)",
        gross="sum(gross_rate)",
    )
    date_window = "OVER (PARTITION BY bill_code, market ORDER BY air_date)"
    daily = extend(daily, gap=f"datediff(air_date, lag(air_date) {date_window})")
    daily = extend(
        daily,
        first_air=f"max(IF(gap <= {max_gap_days:d}, NULL, air_date)) {date_window}",
    )
    return total(
        daily,
        ["bill_code", "market", "first_air"],
        last_air="max(air_date)",
        total_days="datediff(max(air_date), first_air) + 1",
        air_days="count(*)",
        spots="sum(spots)",
        gross=money_sum("gross"),
        days_off="min_by(gap, air_date) - 1",
    )


def hourly_load(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the seconds sold per market and clock hour, prorating each spot evenly over its airing block."""
    rows = views.ledger_rows(open_tables(spark, source)).filter(
        "air_date IS NOT NULL AND length_s > 0"
    )
    blocks = total(
        rows,
        ["market", "air_date", "in_s", "block_s"],
        spots="count(*)",
        sold_s="sum(length_s)",
    )
    blocks = blocks.filter(
        f"in_s >= 0 AND in_s < {SECONDS_PER_DAY} AND block_s BETWEEN 1 AND {SECONDS_PER_DAY}"
    )
    block_hours = extend(
        blocks,
        hour="explode(sequence(int(in_s div 3600), int((in_s + block_s - 1) div 3600)))",
    )
    overlap_expr = (
        "least(in_s + block_s, (hour + 1) * 3600) - greatest(in_s, hour * 3600)"
    )
    return total(
        block_hours,
        [
            "market",
            "date_add(air_date, int(hour div 24)) AS load_date",
            "hour % 24 AS load_hour",
        ],
        spots="sum(spots)",
        expected_s=f"sum(double(sold_s) * ({overlap_expr}) / block_s)",
    )


def approx_rate_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the p10, p50 and p90 paid rates per market, language and spot length, without interpolation."""
    paid_spots = views.paid_ledger_rows(open_tables(spark, source))
    percentiles = lower_percentiles(
        paid_spots, ["market", "lang", "length_s"], "gross_rate", p10=10, p50=50, p90=90
    )
    return percentiles.withColumnRenamed("size", "spots")
