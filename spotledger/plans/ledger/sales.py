"""Sales and advertiser reports from the combined ledger. Advertisers are identified by bill code."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotledger.functions.dates import month_index, month_start
from spotledger.functions.numbers import money_sum, safe_divide
from spotledger.operators.frames import extend, lookup, top_n_per_group, total
from spotledger.plans import views
from spotledger.sources.tables import Source, open_tables

_REVENUE_MONTH_COLUMN = f"{month_start('bill_month')} AS revenue_month"
_GROSS_SUM = money_sum("gross_rate")

# HyperLogLog (HLL) sketches use 2^14 registers, for a standard error under 1%.
SKETCH_BITS = 14


def revenue_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate the ledger by every combination of month, market, language and revenue type.

    ``rolled_up`` is the ``grouping_id()`` bitmask: 8, 4, 2 and 1 mark these dimensions, respectively, as rolled up.
    """
    dimensions = ["revenue_month", "market", "lang", "revenue_type"]
    # The cube expands each input row 16 times, so pre-aggregate to one row per advertiser and dimension combination.
    advertiser_totals = total(
        views.ledger_rows(open_tables(spark, source)),
        [_REVENUE_MONTH_COLUMN, *dimensions[1:], "bill_code"],
        spots="count(*)",
        paid_spots="count_if(gross_rate != 0)",
        gross="sum(gross_rate)",
        commission="sum(broker_fees)",
    )
    measures = {
        "spots": "sum(spots)",
        "paid_spots": "sum(paid_spots)",
        "gross": money_sum("gross"),
        "commission": money_sum("commission"),
        "advertisers": "count(DISTINCT bill_code)",
    }
    aggs = (
        F.expr(f"{sql} AS {name}")
        for name, sql in {"rolled_up": "int(grouping_id())", **measures}.items()
    )
    return (
        advertiser_totals.cube(*dimensions)
        .agg(*aggs)
        .select("rolled_up", *dimensions, *measures)
    )


def sales_pacing(spark: SparkSession, source: Source) -> DataFrame:
    """Report each salesperson's monthly revenue with its year-to-date total, year-over-year pace and monthly rank."""
    rows = views.ledger_rows(open_tables(spark, source), "sales_person", "bill_month")
    # Pre-aggregate so that the window functions process one row per salesperson and month.
    window_spec = f"PARTITION BY sales_person ORDER BY {month_index('revenue_month')}"
    monthly = extend(
        total(rows, ["sales_person", _REVENUE_MONTH_COLUMN], gross=_GROSS_SUM),
        prior_year_gross=f"coalesce(sum(gross) OVER ({window_spec} RANGE BETWEEN 12 PRECEDING AND 12 PRECEDING), 0)",
    )
    return monthly.selectExpr(
        "sales_person",
        "revenue_month",
        "gross",
        "sum(gross) OVER (PARTITION BY sales_person, year(revenue_month) ORDER BY revenue_month) AS gross_ytd",
        "prior_year_gross",
        f"{safe_divide('gross', 'prior_year_gross')} AS pace",
        "bigint(rank() OVER (PARTITION BY revenue_month ORDER BY gross DESC)) AS month_rank",
    )


def top_advertisers(
    spark: SparkSession, source: Source, *, places: int = 10
) -> DataFrame:
    """Rank the top advertisers by revenue per year, market and language, with their share of the group total."""
    rows = views.ledger_rows(open_tables(spark, source), "bill_code", "bill_month")
    group_keys = ["revenue_year", "market", "lang"]
    spend = total(
        extend(rows, revenue_year="year(bill_month)"),
        [*group_keys, "bill_code"],
        gross=_GROSS_SUM,
    )
    top_spenders = top_n_per_group(
        spend, group_keys, ["gross DESC", "bill_code"], places
    )
    return lookup(
        top_spenders, total(spend, group_keys, everyone="sum(gross)"), group_keys
    ).selectExpr(
        *group_keys,
        "place",
        "bill_code",
        "gross",
        f"{safe_divide('gross', 'everyone')} AS share",
    )


def advertiser_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly retention and revenue for advertiser cohorts, defined by their first month with paid spots."""
    rows = views.paid_ledger_rows(open_tables(spark, source), "bill_code", "bill_month")
    monthly = total(rows, ["bill_code", _REVENUE_MONTH_COLUMN], gross="sum(gross_rate)")
    monthly = extend(
        monthly, cohort_month="min(revenue_month) OVER (PARTITION BY bill_code)"
    )
    cohort_age_expr = f"{month_index('revenue_month')} - {month_index('cohort_month')} AS months_since"
    cohorts = total(
        monthly,
        ["cohort_month", cohort_age_expr],
        active="count(*)",
        gross=money_sum("gross"),
    )
    cohorts = extend(
        cohorts,
        cohort_size="first(active) OVER (PARTITION BY cohort_month ORDER BY months_since)",
    )
    return cohorts.selectExpr(
        "cohort_month",
        "months_since",
        "active",
        "cohort_size",
        "active / cohort_size AS retention",
        "gross",
    )


def approx_active_advertisers(
    spark: SparkSession, source: Source, *, months: int = 12
) -> DataFrame:
    """Estimate the distinct advertisers and media codes on air per market over a rolling window of ``months``.

    An HLL sketch is built once per month, and each window is the union of its monthly sketches.
    """
    rows = views.ledger_rows(open_tables(spark, source), "air_date")
    metrics = {"advertisers": "bill_code", "media_codes": "media"}
    # Prefix the values so that empty strings are counted; hll_sketch_agg would otherwise skip them.
    sketch_aggs = {
        name: f"hll_sketch_agg(concat('=', {column}), {SKETCH_BITS})"
        for name, column in metrics.items()
    }
    monthly = total(
        rows,
        ["market", f"{month_start('air_date')} AS aired"],
        spots="count(*)",
        **sketch_aggs,
    )
    rolling_totals = total(
        extend(monthly, age=f"explode(sequence(0, {months - 1:d}))"),
        ["market", "add_months(aired, age) AS air_month"],
        on_air="bool_or(age = 0)",
        spots="sum(spots)",
        **{name: f"hll_sketch_estimate(hll_union_agg({name}))" for name in metrics},
    )
    return rolling_totals.filter("on_air").drop("on_air")
