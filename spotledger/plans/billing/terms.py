"""Billing terms and bill-to party for each order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spotledger.functions.billing import bill_code
from spotledger.functions.numbers import money_sum, multiply_rate_by_count
from spotledger.operators import sequences
from spotledger.operators.cleaning import EXPORTED_RATE, filter_spots
from spotledger.operators.frames import total
from spotledger.operators.terms import ENTRY_ORDER, with_agency_and_client
from spotledger.plans import views
from spotledger.schemas import TERMS_SCHEMA
from spotledger.sources.tables import Source, open_tables
from spotledger.workspace import materialize


def resolve_order_terms(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each order's terms from the partner preset, its batch's shared settings or its own entry."""
    terms = views.current_terms(open_tables(spark, source))
    return terms.select(
        "source_file", "entry_id", "batch_id", "is_preset", *TERMS_SCHEMA
    )


def validate_order_terms(spark: SparkSession, source: Source) -> DataFrame:
    """Validate each order's terms and net rates against the allowed values, and list the failed checks."""
    return views.validated_terms(open_tables(spark, source)).select(
        "source_file", "is_valid", "errors"
    )


def terms_worklist(spark: SparkSession, source: Source) -> DataFrame:
    """List landed orders blocked from billing by missing or invalid terms, with the gross amount affected."""
    tables = open_tables(spark, source)
    spots = filter_spots(tables["raw_spots"])
    rates = total(
        spots, ["source_file", "importo2"], spots="count(*)", since="min(landed_at)"
    )
    orders = total(
        rates,
        ["source_file"],
        waiting_since="min(since)",
        spots="sum(spots)",
        exported_gross=money_sum(multiply_rate_by_count(EXPORTED_RATE, "spots")),
    )
    blocked_orders = orders.join(
        views.validated_terms(tables), "source_file", "left"
    ).filter("is_valid IS NOT TRUE")
    return blocked_orders.selectExpr(
        "source_file", "coalesce(errors, 'no_terms') AS problems", *orders.columns[1:]
    )


def terms_history(spark: SparkSession, source: Source) -> DataFrame:
    """Build an SCD Type 2 history of each order's terms across reruns. Unchanged entries don't create a version."""
    partition_keys = ["source_file"]
    terms_struct = f"struct(is_preset, {', '.join(TERMS_SCHEMA)})"
    entries = sequences.split_large_groups(
        views.term_entries(open_tables(spark, source)), partition_keys, ENTRY_ORDER
    )
    changes = sequences.with_previous_value(
        entries, partition_keys, ENTRY_ORDER, terms_struct, "previous"
    ).filter(f"NOT previous <=> {terms_struct}")
    changes = sequences.with_running_total(
        materialize(changes.drop("previous")),
        partition_keys,
        ENTRY_ORDER,
        "1",
        "earlier",
    )
    changes = sequences.with_next_value(
        changes, partition_keys, ENTRY_ORDER, "entered_at", "valid_to"
    )
    return changes.selectExpr(
        "source_file",
        "earlier + 1 AS version_no",
        "entry_id",
        "entered_at AS valid_from",
        "valid_to",
        "is_preset",
        *TERMS_SCHEMA,
    )


def bill_codes(spark: SparkSession, source: Source) -> DataFrame:
    """Derive the bill-to party for each landed order. Orders without terms are treated as agency orders."""
    tables = open_tables(spark, source)
    orders = with_agency_and_client(
        tables["raw_spots"].select("source_file").distinct(), tables["order_headers"]
    )
    bill_code_expr = bill_code(
        "agency", "client", "IF(entry_id IS NULL, 'Agency', agency_flag)"
    )
    orders = orders.join(views.current_terms(tables), "source_file", "left")
    return orders.selectExpr(
        "source_file", "agency", "client", f"{bill_code_expr} AS bill_code"
    )
