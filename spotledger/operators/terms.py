"""Resolve and validate order billing terms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from spotledger.functions.billing import resolve_client_name, normalize_party_name
from spotledger.functions.text import join_matching_names, is_one_of, strip
from spotledger.operators.frames import extend, lookup, top_n_per_group, total
from spotledger.schemas import TERMS_SCHEMA

# Fixed terms for the sales partner's orders, as SQL literals.
PARTNER_PRESET = {
    "sales_person": "'House'",
    "billing_type": "'Broadcast'",
    "revenue_type": "'Direct Response Sales'",
    "agency_flag": "'Agency'",
    "agency_fee": "0.15",
    "affidavit": "'Y'",
}
# Default contract for partner orders entered without one.
PLACEHOLDER_CONTRACT = "DEFAULT"

# Allowed values for each term.
BILLING_TYPES = ("Calendar", "Broadcast")
REVENUE_TYPES = (
    "Branded Content",
    "Direct Response Sales",
    "Internal Ad Sales",
    "Paid Programming",
    "Trade",
)
AGENCY_FLAGS = ("Agency", "Non-Agency", "Trade")
AFFIDAVITS = ("Y", "N")

# Orders whose rounded rates may be grossed up. Only agency orders have a fee once terms are resolved.
CAN_GROSS_UP = "(NOT is_preset AND agency_fee > 0)"

ENTRY_ORDER = ["entered_at", "entry_id"]


def resolve_term_entries(
    order_terms: DataFrame, batch_settings: DataFrame
) -> DataFrame:
    """Resolve each entry's eight billing terms according to its batch mode.

    ``preset`` uses the partner's terms, ``shared`` and ``mixed`` use the batch's, and other modes use the entry's own.
    Estimate and contract come from the entry unless the mode is ``shared``. Nulls never fall back to another source.
    """
    batches = batch_settings.selectExpr(
        "batch_id", "batch_mode", *(f"{term} AS batch_{term}" for term in TERMS_SCHEMA)
    )

    def build_term_expr(term: str) -> str:
        if term in PARTNER_PRESET:
            return f"""CASE WHEN batch_mode = 'preset' THEN {PARTNER_PRESET[term]}
                WHEN batch_mode IN ('shared', 'mixed') THEN batch_{term} ELSE {term} END"""
        return f"IF(batch_mode = 'shared', batch_{term}, {term})"

    entries = lookup(order_terms, batches, ["batch_id"]).selectExpr(
        "source_file",
        *ENTRY_ORDER,
        "batch_id",
        "batch_mode <=> 'preset' AS is_preset",
        *(f"{build_term_expr(term)} AS {term}" for term in TERMS_SCHEMA),
    )
    return extend(
        entries,
        agency_fee="IF(agency_flag = 'Agency', agency_fee, NULL)",
        estimate=strip("coalesce(estimate, '')"),
        contract=strip(
            f"coalesce(contract, IF(is_preset, '{PLACEHOLDER_CONTRACT}', NULL))"
        ),
    )


def get_latest_terms(entries: DataFrame) -> DataFrame:
    """Return the latest entry for each order, which holds its current terms."""
    return top_n_per_group(
        entries, ["source_file"], [f"{key} DESC" for key in ENTRY_ORDER]
    ).drop("place")


def get_earliest_terms(entries: DataFrame) -> DataFrame:
    """Return the earliest entry for each order."""
    return top_n_per_group(entries, ["source_file"], ENTRY_ORDER).drop("place")


def net_prices(net_rates: DataFrame) -> DataFrame:
    """Return one ``net_rate`` per order and positive ``exported_rate``, flagging conflicts as ``disputed``."""
    return total(
        net_rates.filter(
            "source_file IS NOT NULL AND rounded_gross > 0 AND net_rate IS NOT NULL"
        ),
        ["source_file", "rounded_gross AS exported_rate"],
        net_rate="min(net_rate)",
        disputed="min(net_rate) != max(net_rate)",
    )


def validate_terms(
    terms: DataFrame, prices: DataFrame, sales_people: Sequence[str]
) -> DataFrame:
    """Add ``errors``, a comma-separated list of failed checks, and an ``is_valid`` flag."""
    # After the left join, disputed is null for orders without net prices.
    rate_conflicts = total(prices, ["source_file"], disputed="bool_or(disputed)")
    errors = join_matching_names(
        {
            "sales_person": f"NOT is_preset AND NOT {is_one_of('sales_person', sales_people)}",
            "billing_type": f"NOT {is_one_of('billing_type', BILLING_TYPES)}",
            "revenue_type": f"NOT {is_one_of('revenue_type', REVENUE_TYPES)}",
            "agency_flag": f"NOT {is_one_of('agency_flag', AGENCY_FLAGS)}",
            "agency_fee": "agency_flag = 'Agency' AND (agency_fee BETWEEN 0 AND 1) IS NOT TRUE",
            "affidavit": f"NOT {is_one_of('affidavit', AFFIDAVITS)}",
            "contract": "coalesce(contract, '') = ''",
            "net_rates": f"{CAN_GROSS_UP} AND (disputed OR agency_fee = 1 AND disputed IS NOT NULL)",
        }
    )
    validated = extend(
        terms.join(rate_conflicts, "source_file", "left"), errors=errors
    ).drop("disputed")
    return extend(validated, is_valid="errors = ''")


def with_agency_and_client(orders: DataFrame, order_headers: DataFrame) -> DataFrame:
    """Add ``agency`` and ``client`` to landed orders. Both are empty for an order without a header."""
    header_cols = ["textbox180", "textbox171", "textbox172"]
    with_headers = orders.join(
        order_headers.select("source_file", *header_cols), "source_file", "left"
    )
    return extend(
        with_headers,
        agency=normalize_party_name("textbox180"),
        client=resolve_client_name("textbox171", "textbox172"),
    ).drop(*header_cols)
