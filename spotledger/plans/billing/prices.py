"""Billing months and prices for each spot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spotledger.functions import dates, numbers
from spotledger.operators import cleaning, pages
from spotledger.operators.formulas import Formulas
from spotledger.operators.frames import extend, lookup, top_n_per_group, total
from spotledger.operators.run_sheet import SheetOptions
from spotledger.operators.sequences import split_large_groups, with_running_total
from spotledger.operators.terms import CAN_GROSS_UP
from spotledger.plans import views
from spotledger.sources.tables import Source, open_tables
from spotledger.workspace import materialize

# Default formulas for derived_columns. The two that target protected columns have no effect.
TEMPLATE_FORMULAS: Formulas = (
    ("day_name", dates.weekday_name("air_date")),
    ("spot_format", "IF(length_s > 120, 'LONG', 'SPOT')"),
    ("spot_value", "gross_rate"),
    ("broker_fees", "0"),
    ("priority", "1"),
    ("station_net", "spot_value - broker_fees"),
)


def billing_months(spark: SparkSession, source: Source) -> DataFrame:
    """Derive each spot's weekday, broadcast month and billing month. Orders without terms use calendar billing."""
    tables = open_tables(spark, source)
    raw = pages.with_page(tables["raw_spots"])
    terms = lookup(
        raw.select(*pages.PAGE_KEYS).distinct(),
        views.current_terms(tables),
        ["source_file"],
    )
    terms = terms.selectExpr(
        *pages.PAGE_KEYS,
        "IF(entry_id IS NULL, 'Calendar', billing_type) AS billing_type",
    )
    return cleaning.with_typed_values(
        pages.join_pages(cleaning.filter_spots(raw), terms)
    ).selectExpr(
        "source_file",
        "row_no",
        "air_date",
        "billing_type",
        f"{dates.weekday_name('air_date')} AS day_name",
        f"{dates.broadcast_month('air_date')} AS broadcast_month",
        f"{dates.bill_month('air_date', 'billing_type')} AS bill_month",
    )


def price_spots(spark: SparkSession, source: Source) -> DataFrame:
    """Gross up rounded agency rates to full precision, mark bonus spots and compute agency commission."""
    spots = views.priced_spots(open_tables(spark, source))
    return spots.select(
        "source_file",
        "row_no",
        "exported_rate",
        "gross_rate",
        "spot_type",
        "broker_fees",
    )


def gross_up_worklist(spark: SparkSession, source: Source) -> DataFrame:
    """List each agency order's paid rates, showing missing net rates and the billing impact of grossing up."""
    groups = views.priced_groups(open_tables(spark, source), []).filter(
        f"{CAN_GROSS_UP} AND exported_rate > 0"
    )
    rates = total(
        groups,
        ["source_file", "exported_rate", "net_rate", "gross_rate"],
        spots="sum(spots)",
    )
    rates = split_large_groups(rates, ["source_file"], ["exported_rate"])
    billing_change = numbers.multiply_rate_by_count(
        "CAST(gross_rate - exported_rate AS decimal(24,10))", "spots"
    )
    return with_running_total(
        rates, ["source_file"], ["exported_rate"], "1", "cheaper"
    ).selectExpr(
        "source_file",
        "exported_rate",
        "cheaper + 1 AS rate_rank",
        "spots",
        "net_rate",
        "IF(net_rate IS NULL, NULL, gross_rate) AS full_gross",
        f"CAST({billing_change} AS decimal(38,10)) AS billing_change",
    )


def derived_columns(
    spark: SparkSession, source: Source, *, formulas: Formulas = TEMPLATE_FORMULAS
) -> DataFrame:
    """Return the columns computed by ``formulas`` as they would appear in the run sheet."""
    sheet = views.landed_run_sheet(
        open_tables(spark, source), SheetOptions(formulas=formulas)
    )
    return sheet.select(
        *dict.fromkeys(
            ["source_file", "row_no", *(name.lower() for name, _ in formulas)]
        )
    )


def audit_sample(
    spark: SparkSession, source: Source, *, per_stratum: int = 3, seed: int = 0
) -> DataFrame:
    """Take a stratified sample of paid and bonus spots from each converted order for manual review.

    The spots with the lowest seeded hashes are selected, so the sample depends on the seed and not on input order or
    partitioning. ``weight`` is the number of spots that each sampled spot represents.
    """
    stratum_keys = ["source_file", "spot_type"]
    spots = extend(
        views.priced_spots(open_tables(spark, source)),
        lot=f"xxhash64({seed:d}L, source_file, row_no)",
    )
    # Compute each page's lowest hashes and row count in one pass, so the spots are priced only once.
    page_window = "PARTITION BY source_file, page, spot_type"
    spots = spots.selectExpr(
        *stratum_keys,
        "row_no",
        "air_date",
        "gross_rate",
        "lot",
        f"row_number() OVER ({page_window} ORDER BY lot, row_no) AS page_place",
        f"count(*) OVER ({page_window}) AS page_spots",
    )
    candidates = materialize(spots.filter(f"page_place <= {per_stratum:d}"))
    stratum_sizes = total(
        candidates.filter("page_place = 1"),
        stratum_keys,
        stratum_spots="sum(page_spots)",
    )
    return lookup(
        top_n_per_group(candidates, stratum_keys, ["lot", "row_no"], per_stratum),
        stratum_sizes,
        stratum_keys,
    ).selectExpr(
        "source_file",
        "row_no",
        "spot_type",
        "air_date",
        "gross_rate",
        "stratum_spots",
        f"stratum_spots / least(stratum_spots, {per_stratum}) AS weight",
    )
