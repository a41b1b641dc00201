"""Gross rates, bonus spots and agency commission.

The traffic system rounds rates to cents. When staff have entered the net price for a rounded rate, the gross rate is
recomputed at full precision so that the invoice nets exactly that price.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from spotledger.functions import billing, dates
from spotledger.functions.numbers import multiply_rate_by_count
from spotledger.operators.cleaning import EXPORTED_RATE
from spotledger.operators.frames import extend, lookup, total
from spotledger.operators.terms import CAN_GROSS_UP

# Group spots by both calendar and broadcast month, because the billing type is only joined after aggregation.
MONTH_COLUMNS = (
    f"{dates.month_start('air_date')} AS aired_month",
    f"{dates.broadcast_month('air_date')} AS broadcast_month",
)
REVENUE_MONTH = dates.select_by_billing_type(
    "billing_type", "aired_month", "broadcast_month"
)


def with_rates(df: DataFrame, prices_df: DataFrame) -> DataFrame:
    """Parse ``exported_rate`` from ``importo2`` and join the order's undisputed ``net_rate`` for it, if any."""
    undisputed_df = prices_df.filter("NOT disputed").drop("disputed")
    return lookup(
        extend(df, exported_rate=EXPORTED_RATE),
        undisputed_df,
        ["source_file", "exported_rate"],
    )


def with_prices(df: DataFrame) -> DataFrame:
    """Add ``gross_rate``, ``spot_type`` and ``broker_fees`` to rows with terms, an exported rate and a net rate."""
    grossed_up_rate = f"IF({CAN_GROSS_UP} AND net_rate IS NOT NULL, {billing.gross_up('net_rate', 'agency_fee')}, NULL)"
    return extend(
        extend(df, gross_rate=f"coalesce({grossed_up_rate}, exported_rate)"),
        spot_type=billing.spot_type("gross_rate"),
        broker_fees=billing.commission("gross_rate", "agency_fee"),
    )


def aggregate_and_price_spots(
    spots: DataFrame,
    orders_df: DataFrame,
    prices_df: DataFrame,
    group_cols: Sequence[str],
    **measures: str,
) -> DataFrame:
    """Count spots by order, raw rate string and ``group_cols``, then price each group.

    Pre-aggregating gives reports exact totals without shuffling individual spots. Each group has the columns from
    ``orders_df`` and ``with_prices``, the ``measures``, and its ``spots``, ``gross`` and ``commission``.
    """
    grouped_df = with_rates(
        total(
            spots,
            ["source_file", "importo2", *group_cols],
            spots="count(*)",
            **measures,
        ),
        prices_df,
    )
    grouped_df = with_prices(lookup(grouped_df, orders_df, ["source_file"], "inner"))
    grouped_df = extend(grouped_df, gross=multiply_rate_by_count("gross_rate", "spots"))
    return extend(grouped_df, commission=billing.commission("gross", "agency_fee"))
