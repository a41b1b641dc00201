"""Near-duplicate detection and campaign grouping for run sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spotledger.functions.numbers import money_sum
from spotledger.operators.components import with_component
from spotledger.operators.frames import lookup, total
from spotledger.operators.similarity import find_similar_sets
from spotledger.operators.terms import PLACEHOLDER_CONTRACT
from spotledger.plans import views
from spotledger.sources.tables import Source, open_tables
from spotledger.workspace import materialize


def near_duplicate_sheets(
    spark: SparkSession, source: Source, *, min_similarity_pct: int = 80
) -> DataFrame:
    """Find all pairs of duplicate or near-duplicate sheets, to prevent double billing.

    ``similarity`` is the Jaccard similarity of the two sheets' sets of distinct airings.
    """
    rows = views.ledger_rows(open_tables(spark, source), "line", "air_date")
    # Including the lengths makes the boundary between the two strings unambiguous and distinguishes null from empty.
    key_exprs = (
        "line",
        "spot_no",
        "unix_date(air_date)",
        "length(contract)",
        "length(market)",
        "contract",
        "market",
    )
    airing_key = (
        "concat_ws(':', "
        + ", ".join(f"coalesce(string({expr}), '')" for expr in key_exprs)
        + ")"
    )
    pairs = find_similar_sets(
        rows.selectExpr("sheet_file AS name", f"{airing_key} AS item"),
        min_similarity_pct,
    )
    return pairs.toDF("sheet_a", "sheet_b", "shared", "similarity")


def campaign_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group sheets that share a contract or media code into campaigns, and join the campaign totals to each sheet."""
    subtotals = total(
        views.ledger_rows(open_tables(spark, source)),
        ["sheet_file", "media", "contract"],
        first_air="min(air_date)",
        last_air="max(air_date)",
        gross="sum(gross_rate)",
    )
    subtotals = materialize(subtotals)
    media = "IF(media = '', NULL, concat('media:', media))"
    contract = f"IF(contract IN ('', '{PLACEHOLDER_CONTRACT}'), NULL, concat('contract:', contract))"
    edges = subtotals.selectExpr(
        "sheet_file", f"explode(array({media}, {contract})) AS link"
    ).filter("link IS NOT NULL")

    date_aggs = {"first_air": "min(first_air)", "last_air": "max(last_air)"}
    sheets = materialize(
        with_component(
            total(subtotals, ["sheet_file"], **date_aggs, gross="sum(gross)"),
            "sheet_file",
            edges,
        )
    )
    campaigns = total(
        sheets,
        ["component"],
        campaign="min(sheet_file)",
        sheets="count(*)",
        **date_aggs,
        campaign_gross=money_sum("gross"),
    )
    return lookup(
        sheets.select("sheet_file", "component"), campaigns, ["component"]
    ).drop("component")
