"""Filtering, cleaning and data quality reports for landed export rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spotledger.functions.clock import to_day_fraction
from spotledger.functions.numbers import money_sum, safe_divide, multiply_rate_by_count
from spotledger.functions.text import unpivot_values, strip
from spotledger.operators import cleaning
from spotledger.operators.frames import extend, lookup, filter_without_pushdown, total
from spotledger.plans import views
from spotledger.sinks.output import OutDir, Output
from spotledger.sinks.output import OutDir, Output
from spotledger.sources.bucketed import get_bucket_count, append_bucketed_spots
from spotledger.sources.tables import Source, Tables, open_tables


def clean_spots(spark: SparkSession, source: Source) -> DataFrame:
    """Convert raw rows to typed spots with normalized identifiers, rates, lengths, dates and market codes."""
    tables = open_tables(spark, source)
    return cleaning.with_market(
        views.typed_spots(tables), tables.rules.market_map
    ).selectExpr(
        "source_file",
        "row_no",
        "line",
        "spot_no",
        f"{cleaning.EXPORTED_RATE} AS gross_rate",
        "length_s",
        "air_date",
        "market",
        "program",
        "media",
        "description",
    )


def normalize_times(spark: SparkSession, source: Source) -> DataFrame:
    """Return each spot's airing block as 24-hour times, and its times and length as fractions of a day."""
    return cleaning.with_times(
        views.typed_spots(open_tables(spark, source))
    ).selectExpr(
        "source_file",
        "row_no",
        "time_in",
        "time_out",
        f"{to_day_fraction('in_s')} AS in_fraction",
        f"{to_day_fraction('out_s')} AS out_fraction",
        f"{to_day_fraction('length_s')} AS length_fraction",
    )


def quarantine_rows(
    spark: SparkSession, source: Source, out_dir: OutDir = None
) -> DataFrame:
    """Write the rows that aren't aired spots to ``quarantine``, with all their raw values and the drop reason."""
    rejected = cleaning.with_drop_reason(
        open_tables(spark, source)["raw_spots"].filter(f"NOT {cleaning.IS_SPOT}")
    )
    quarantined = Output(spark, out_dir).publish("quarantine", rejected)
    return quarantined.select(
        "source_file",
        "row_no",
        "drop_reason",
        "id_contrattirighe",
        "importo2",
        "dateschedule",
        "timerange2",
    )


def drop_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile read, dropped and kept row counts per order, and flag orders with no valid rows."""
    rows = cleaning.with_drop_reason(open_tables(spark, source)["raw_spots"])
    return extend(
        total(rows, ["source_file"], **cleaning.ROW_COUNT_AGGS),
        no_valid_rows="rows_kept = 0",
    )


def unreadable_values(spark: SparkSession, source: Source) -> DataFrame:
    """List the raw values that cleaning silently coerces to zero, null or empty, such as a rate of ``1 200``."""
    spots = cleaning.with_invalid_values(
        cleaning.filter_spots(open_tables(spark, source)["raw_spots"])
    )
    check_columns = {name: f"bad_{name}" for name in cleaning.VALUE_CHECKS}
    invalid = filter_without_pushdown(
        spots, f"coalesce({', '.join(check_columns.values())}) IS NOT NULL"
    )
    invalid = invalid.selectExpr(
        "source_file",
        "row_no",
        f"{unpivot_values(check_columns)} AS (problem, raw_value)",
    )
    return total(
        invalid.filter("raw_value IS NOT NULL"),
        ["source_file", "problem", "raw_value"],
        spots="count(*)",
        first_row_no="min(row_no)",
    )


def unmapped_markets(spark: SparkSession, source: Source) -> DataFrame:
    """Find market names missing from the market map, with their revenue and a suggested market code."""
    tables = open_tables(spark, source)
    market_map = tables.rules.market_map
    known_markets = market_map.selectExpr(
        "explode(array(market_name, market_code)) AS nome2"
    )
    unmapped = total(
        lookup(views.typed_spots(tables), known_markets, ["nome2"], "left_anti"),
        ["nome2 AS market"],
        spots="count(*)",
        order_count="count(DISTINCT source_file)",
        total_gross=money_sum(cleaning.EXPORTED_RATE),
    )
    suggestions = total(
        market_map,
        [f"lower({strip('market_name')}) AS plain"],
        suggested_code="min(market_code)",
    )
    return lookup(
        extend(unmapped, plain=f"lower({strip('market')})"), suggestions, ["plain"]
    ).drop("plain")


def unplaced_value(spark: SparkSession, source: Source) -> DataFrame:
    """Report the booked spots that never aired and the resulting lost revenue per contract line."""
    booked = open_tables(spark, source)["raw_spots"].filter(cleaning.IS_BOOKED)
    keys = [
        "source_file",
        "id_contrattirighe",
        "importo2",
        f"{cleaning.IS_UNPLACED} AS lost",
    ]
    rate_totals = extend(
        total(booked, keys, spots="count(*)"),
        gross=multiply_rate_by_count(cleaning.EXPORTED_RATE, "spots"),
    )
    line_totals = total(
        rate_totals,
        ["source_file", f"{cleaning.LINE_NUMBER} AS line"],
        placed="sum(IF(lost, 0, spots))",
        unplaced="sum(IF(lost, spots, 0))",
        placed_gross=money_sum("IF(lost, NULL, gross)"),
        unplaced_gross=money_sum("IF(lost, gross, NULL)"),
    )
    return extend(
        line_totals.filter("unplaced > 0"),
        fill_rate=safe_divide("placed", "placed + unplaced"),
    )


def bucket_landed_spots(
    spark: SparkSession,
    source: Source,
    out_dir: OutDir = None,
    *,
    buckets: int | None = None,
) -> DataFrame:
    """Append the landed rows to a ``raw_spots`` table in ``out_dir``, bucketed by page. Returns row counts per order.

    Conversions that read a bucketed table never shuffle its rows. Rows already in the table are skipped. ``buckets``
    sets the bucket count of a new table and defaults to the number of shuffle partitions.
    """
    rows = open_tables(spark, source)["raw_spots"]
    folder = Output(spark, out_dir).folder
    if get_bucket_count(spark, path := f"{folder}/raw_spots.parquet"):
        rows = rows.join(
            Tables(spark, folder)["raw_spots"], ["source_file", "row_no"], "left_anti"
        )
    append_bucketed_spots(
        rows, path, buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    aggs = {
        "rows_landed": "count(*)",
        "first_row_no": "min(row_no)",
        "last_row_no": "max(row_no)",
    }
    return total(Tables(spark, folder)["raw_spots"], ["source_file"], **aggs)
