"""Summarize each converted order as one nested record of terms, totals, flight dates and spot counts.

Summaries are built from per-order spot counts, aggregated over several grouping sets in a single pass.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotledger.functions.dates import weekday_name
from spotledger.functions.numbers import money_sum, safe_divide, multiply_rate_by_count
from spotledger.functions.text import literal
from spotledger.operators.frames import total
from spotledger.schemas import SUMMARY_TYPE, TERMS_SCHEMA

BREAKDOWN_DIMENSIONS = {
    "market": "market",
    "media": "media",
    "weekday": weekday_name("air_date"),
    "program": "program",
}
# Contract line columns needed for a summary. They are correlated, so they share one grouping set.
LINE_COLUMNS = ("gross_rate", "market", "detected_lang", "lang")
_MAPPED_DIMENSIONS = ("market", "weekday", "detected", "final")


def count_by_dimension(sheet_df: DataFrame, dimensions: Mapping[str, str]) -> DataFrame:
    """Count ``spots`` by order, ``dimension`` and ``label`` in a single pass."""
    labels_df = sheet_df.selectExpr(
        "source_file", *(f"{expr} AS {name}" for name, expr in dimensions.items())
    )
    labels_df = labels_df.unpivot("source_file", list(dimensions), "dimension", "label")
    return total(labels_df, ["source_file", "dimension", "label"], spots="count(*)")


def aggregate_spot_counts(
    spots_df: DataFrame,
    line_cols: Sequence[str] = LINE_COLUMNS,
    date_col: str = "air_date",
) -> DataFrame:
    """Count each order's ``spots`` per ``dimension`` (line, date, media, program). Other dimensions' columns are null."""
    dimension_cols = {
        "line": list(line_cols),
        "date": [date_col],
        "media": ["media"],
        "program": ["program"],
    }
    dimension_cases = " ".join(
        f"WHEN grouping({columns[0]}) = 0 THEN '{name}'"
        for name, columns in dimension_cols.items()
    )
    grouping_sets = [["source_file", *columns] for columns in dimension_cols.values()]
    grouped = spots_df.groupingSets(
        grouping_sets, "source_file", *line_cols, date_col, "media", "program"
    )
    return grouped.agg(
        F.expr(f"CASE {dimension_cases} END AS dimension"), F.expr("count(*) AS spots")
    )


def count_by_media_and_program(spot_counts_df: DataFrame) -> DataFrame:
    """Return media and program counts as ``SPOT_COUNTS_SCHEMA`` rows. Missing values are counted under a null label."""
    counts_df = spot_counts_df.filter("dimension IN ('media', 'program')")
    return counts_df.selectExpr(
        "source_file", "dimension", "coalesce(media, program) AS label", "spots"
    )


def summarize_orders(
    spot_counts_df: DataFrame, orders_df: DataFrame, counts_path: str
) -> DataFrame:
    """Build one ``summary`` per order with spot counts. ``orders_df`` must include the terms and ``output_name``.

    A null program counts as a distinct program. ``counts_path`` is the location of the media and program counts.
    """
    labels_expr = f"""CASE dimension
        WHEN 'line' THEN map('market', market, 'detected', detected_lang, 'final', lang)
        WHEN 'date' THEN map('weekday', {weekday_name("air_date")})
        WHEN 'program' THEN map('program', NULL) END"""
    facet_counts_df = total(
        spot_counts_df.selectExpr("*", f"explode({labels_expr}) AS (facet, label)"),
        ["source_file", "facet", "label"],
        spots="sum(spots)",
        kinds="count(*)",
        gross=f"sum({multiply_rate_by_count('gross_rate', 'spots')}) FILTER (WHERE facet = 'market')",
        earliest="min(air_date)",
        latest="max(air_date)",
    )
    entries_expr = "collect_list(IF(facet = '{}' AND label IS NOT NULL, struct(label, spots), NULL))".format
    totals_df = total(
        facet_counts_df,
        ["source_file"],
        spots="sum(spots) FILTER (WHERE facet = 'market')",
        gross=money_sum("gross"),
        programs="sum(kinds) FILTER (WHERE facet = 'program')",
        earliest="min(earliest)",
        latest="max(latest)",
        **{
            facet: f"map_from_entries(sort_array({entries_expr(facet)}))"
            for facet in _MAPPED_DIMENSIONS
        },
    )
    summary_expr = f"""struct(
        struct(current_timestamp() AS processed_at, source_file AS input_file, output_name,
               is_preset, is_preset AS market_copied_to_make_good) AS processing,
        struct({", ".join(TERMS_SCHEMA)}) AS terms,
        struct(spots AS total_spots, gross AS total_gross, {safe_divide("gross", "spots")} AS average_gross,
               programs AS unique_programs) AS totals,
        struct(earliest, latest, datediff(latest, earliest) + 1 AS total_days) AS date_range,
        struct(detected, final) AS languages,
        struct(market, weekday, {literal(counts_path)} AS media_and_program_in) AS spots_by)"""
    totals_df = totals_df.join(
        orders_df.select("source_file", "output_name", "is_preset", *TERMS_SCHEMA),
        "source_file",
    )
    return totals_df.selectExpr(
        "source_file", f"CAST({summary_expr} AS {SUMMARY_TYPE}) AS summary"
    )
