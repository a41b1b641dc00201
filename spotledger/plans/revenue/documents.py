"""Per-order documents: invoice lines, proof of airing and spot counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spotledger.functions import dates
from spotledger.functions.billing import bill_code
from spotledger.functions.numbers import money_difference, money_sum
from spotledger.operators.cleaning import with_market
from spotledger.operators.frames import extend, lookup, total
from spotledger.operators.pricing import (
    MONTH_COLUMNS,
    REVENUE_MONTH,
    aggregate_and_price_spots,
)
from spotledger.operators.sequences import split_large_groups, with_running_total
from spotledger.operators.summaries import BREAKDOWN_DIMENSIONS, count_by_dimension
from spotledger.plans import views
from spotledger.sources.tables import Source, open_tables
from spotledger.workspace import materialize


def invoice_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate spots into monthly invoice lines.

    Amounts are rounded to cents only after summing at full precision, so grossed-up rates yield the agreed net amount.
    """
    tables = open_tables(spark, source)
    orders = extend(
        views.landed_orders(tables),
        bill_code=bill_code("agency", "client", "agency_flag"),
    )
    groups = aggregate_and_price_spots(
        views.typed_spots(tables),
        orders,
        views.net_prices(tables),
        [*MONTH_COLUMNS, "line", "nome2", "length_s"],
        first_air="min(air_date)",
        last_air="max(air_date)",
    )
    groups = extend(
        with_market(groups, tables.rules.market_map), invoice_month=REVENUE_MONTH
    )
    invoice_keys = ["source_file", "invoice_month"]
    lines = total(
        groups,
        [
            *invoice_keys,
            "line",
            "market",
            "length_s",
            "gross_rate",
            "bill_code",
            "contract",
        ],
        spots="sum(spots)",
        first_air="min(first_air)",
        last_air="max(last_air)",
        amount=money_sum("gross", 2),
        commission=money_sum("commission", 2),
    )
    lines = materialize(
        extend(lines, amount_due=money_difference("amount", "commission", 2))
    )
    return lookup(
        lines,
        total(lines, invoice_keys, invoice_due=money_sum("amount_due", 2)),
        invoice_keys,
    )


def affidavit_grid(spark: SparkSession, source: Source) -> DataFrame:
    """Pivot weekly spot counts by weekday, as proof of airing for orders that require an affidavit."""
    tables = open_tables(spark, source)
    day_cols = [name[:3].lower() for name in dates.WEEKDAYS]
    groups = views.priced_groups(
        tables,
        ["line", "nome2", "media", f"{dates.week_start('air_date')} AS week_start"],
        aired_s="sum(length_s)",
        **{
            day: f"count_if(weekday(air_date) = {index})"
            for index, day in enumerate(day_cols)
        },
    )
    return total(
        with_market(
            groups.filter(f"affidavit = 'Y' AND {' + '.join(day_cols)} > 0"),
            tables.rules.market_map,
        ),
        ["source_file", "line", "market", "week_start"],
        **{name: f"sum({name})" for name in (*day_cols, "spots", "aired_s")},
        gross=money_sum("gross"),
        media_codes="concat_ws(',', sort_array(collect_set(media)))",
    )


def order_breakdowns(spark: SparkSession, source: Source) -> DataFrame:
    """Rank the markets, media codes, weekdays and programs of each converted order by spot count."""
    tables = open_tables(spark, source)
    counts = count_by_dimension(
        with_market(views.typed_spots(tables), tables.rules.market_map),
        BREAKDOWN_DIMENSIONS,
    )
    valid_orders = views.valid_orders(tables).select("source_file")
    counts = lookup(
        counts.filter("label IS NOT NULL"), valid_orders, ["source_file"], "inner"
    )
    partition_by = ["source_file", "dimension"]
    order_by = ["-spots", "label"]
    ranked = with_running_total(
        split_large_groups(counts, partition_by, order_by),
        partition_by,
        order_by,
        "1",
        "ahead",
    )
    return ranked.selectExpr(*partition_by, "label", "spots", "ahead + 1 AS label_rank")
