"""Monthly revenue and commission reports. Amounts are not rounded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotledger.functions.numbers import money_difference, money_sum, safe_divide
from spotledger.operators import terms
from spotledger.operators.cleaning import with_market
from spotledger.operators.frames import extend, total
from spotledger.operators.pricing import (
    MONTH_COLUMNS,
    REVENUE_MONTH,
    aggregate_and_price_spots,
)
from spotledger.plans import views
from spotledger.sources.tables import Source, open_tables

_REVENUE_MONTH_COLUMN = f"{REVENUE_MONTH} AS revenue_month"
_MONEY_AGGS = {"gross": money_sum("gross"), "commission": money_sum("commission", 16)}
_NET = money_difference("gross", "commission", 16)
_BONUS_SPOTS = "sum(IF(spot_type = 'BNS', spots, 0))"


def monthly_market_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Report gross revenue, agency commission and bonus spots per billing month and market."""
    tables = open_tables(spark, source)
    groups = with_market(
        views.priced_groups(tables, [*MONTH_COLUMNS, "nome2"]), tables.rules.market_map
    )
    monthly = total(
        groups,
        [_REVENUE_MONTH_COLUMN, "market"],
        spots="sum(spots)",
        bonus_spots=_BONUS_SPOTS,
        order_count="count(DISTINCT source_file)",
        **_MONEY_AGGS,
    )
    return extend(monthly, net=_NET)


def agency_commissions(spark: SparkSession, source: Source) -> DataFrame:
    """Build each agency's monthly commission statement, including the year-to-date total."""
    tables = open_tables(spark, source)
    orders = views.landed_orders(tables).filter("agency_flag = 'Agency'")
    monthly = total(
        aggregate_and_price_spots(
            views.typed_spots(tables), orders, views.net_prices(tables), MONTH_COLUMNS
        ),
        ["agency", _REVENUE_MONTH_COLUMN],
        order_count="count(DISTINCT source_file)",
        client_count="count(DISTINCT IF(client = '', NULL, client))",
        **_MONEY_AGGS,
    )
    return extend(
        monthly.filter("revenue_month IS NOT NULL"),
        effective_fee=safe_divide("commission", "gross"),
        commission_ytd="sum(commission) OVER (PARTITION BY agency, year(revenue_month) ORDER BY revenue_month)",
    )


def partner_settlement(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the sales partner's settlement per broadcast month, contract and make-good market, with subtotals."""
    tables = open_tables(spark, source)
    groups = views.priced_groups(tables, [*MONTH_COLUMNS, "nome2"]).filter("is_preset")
    groups = extend(
        with_market(groups, tables.rules.market_map),
        bill_month=REVENUE_MONTH,
        make_good="market",
    )
    aggs = {
        "tier": "CASE grouping_id() WHEN 0 THEN 'market' WHEN 1 THEN 'contract' WHEN 3 THEN 'month' END",
        "paid_spots": "sum(IF(spot_type = 'COM', spots, 0))",
        "bonus_spots": _BONUS_SPOTS,
        **_MONEY_AGGS,
    }
    keys = ["bill_month", "contract", "make_good"]
    rollup = groups.groupingSets([keys, keys[:2], keys[:1]], *keys)
    rollup = rollup.agg(*(F.expr(f"{sql} AS {name}") for name, sql in aggs.items()))
    return rollup.selectExpr(
        "tier", *keys, "paid_spots", "bonus_spots", *_MONEY_AGGS, f"{_NET} AS net"
    )


def calendar_broadcast_bridge(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile each market's revenue by air month with its revenue by billing month."""
    tables = open_tables(spark, source)
    groups = with_market(
        views.priced_groups(tables, [*MONTH_COLUMNS, "nome2"]), tables.rules.market_map
    )
    flows = total(
        groups,
        ["market", "aired_month", f"{REVENUE_MONTH} AS billed_month"],
        gross="sum(gross)",
    )
    flows = extend(
        flows,
        revenue_month="explode(array_compact(array_distinct(array(aired_month, billed_month))))",
    )
    aired = "aired_month = revenue_month"
    billed = "billed_month = revenue_month"
    filters = {
        "aired_gross": aired,
        "moved_in": f"NOT {aired}",
        "moved_out": f"NOT {billed}",
        "billed_gross": billed,
    }
    aggs = {
        name: money_sum(f"IF({condition}, gross, NULL)")
        for name, condition in filters.items()
    }
    return total(flows, ["market", "revenue_month"], **aggs)


def restate_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Report revenue changes from reruns by month and salesperson, comparing each order's earliest and latest terms."""
    tables = open_tables(spark, source)
    entries = views.term_entries(tables)
    prices = views.net_prices(tables)
    snapshots = {
        "before": terms.get_earliest_terms(entries),
        "after": terms.get_latest_terms(entries),
    }
    before, after = (
        extend(snapshot, side=f"'{side}'") for side, snapshot in snapshots.items()
    )
    orders = terms.validate_terms(
        before.unionByName(after), prices, tables.rules.options("sales_person")
    )
    groups = aggregate_and_price_spots(
        views.typed_spots(tables), orders.filter("is_valid"), prices, MONTH_COLUMNS
    )

    agg_templates = {
        "spots": "sum(IF(side = '{}', spots, 0))",
        "gross": money_sum("IF(side = '{}', gross, NULL)"),
        "fees": money_sum("IF(side = '{}', commission, NULL)", 16),
    }
    aggs = {
        f"{name}_{side}": sql.format(side)
        for name, sql in agg_templates.items()
        for side in snapshots
    }
    has_changed = " OR ".join(
        f"{name}_before != {name}_after" for name in agg_templates
    )
    return total(groups, [_REVENUE_MONTH_COLUMN, "sales_person"], **aggs).filter(
        has_changed
    )
