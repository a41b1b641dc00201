"""Derived views shared by multiple jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from spotledger.functions.dates import parse_date
from spotledger.operators import (
    cleaning,
    exports,
    ledger,
    pages,
    pricing,
    summaries,
    terms,
)
from spotledger.operators.frames import extend, lookup, filter_without_pushdown, total
from spotledger.operators.overrides import (
    OverrideIndex,
    build_override_index,
    parse_overrides,
    with_final_language,
)
from spotledger.operators.run_sheet import (
    DEFAULT_OPTIONS,
    SheetOptions,
    assemble_run_sheet,
)
from spotledger.operators.template_formulas import RowFormulas
from spotledger.sinks.workbook_template import load_template
from spotledger.sources.tables import Tables
from spotledger.sources.workbooks import require_template
from spotledger.workspace import run_concurrently, materialize, stage


def parsed_exports(
    tables: Tables,
    files: DataFrame | None = None,
    excluded_ids: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame | None]:
    """Return the parsed headers of ``files`` (default: ``tables.exports``) and the delivery IDs still to exclude.

    ``excluded_ids`` defaults to superseded deliveries. In a drop folder, excluded files are never opened.
    """
    files = exports.filter_export_deliveries(tables.exports if files is None else files)
    if tables.drop_folder:
        included_files = (
            files
            if excluded_ids is None
            else files.join(excluded_ids, "delivery_id", "left_anti")
        )
        return (
            exports.parse_export_headers(tables.drop_folder.sections(included_files)),
            None,
        )
    excluded_ids = (
        exports.find_superseded_deliveries(tables.deliveries)
        if excluded_ids is None
        else excluded_ids
    )
    return exports.parse_export_headers(files), excluded_ids


def typed_spots(tables: Tables) -> DataFrame:
    """Return the landed spots with both raw and typed columns."""
    return cleaning.with_typed_values(cleaning.filter_spots(tables["raw_spots"]))


def description_counts(tables: Tables, *group_cols: str) -> DataFrame:
    """Aggregate ``spots`` and ``first_row_no`` by ``group_cols`` and ``description``, including null descriptions."""
    spots = cleaning.filter_spots(tables["raw_spots"])
    return total(
        spots,
        [*group_cols, "rowdescription AS description"],
        spots="count(*)",
        first_row_no="min(row_no)",
    )


def term_entries(tables: Tables) -> DataFrame:
    """Return all billing term entries, resolved against their batch settings."""
    return terms.resolve_term_entries(tables["order_terms"], tables["batch_settings"])


def current_terms(tables: Tables) -> DataFrame:
    """Return the latest billing terms for each order, without validating them."""
    return terms.get_latest_terms(term_entries(tables))


def net_prices(tables: Tables) -> DataFrame:
    """Return one net price per order and rounded rate."""
    return terms.net_prices(tables["net_rates"])


def language_edits(tables: Tables) -> OverrideIndex:
    """Build the index used to match language overrides to descriptions."""
    return build_override_index(
        parse_overrides(tables["language_overrides"], tables.rules.options("language"))
    )


def validated_terms(tables: Tables) -> DataFrame:
    """Return the latest billing terms with their validation results."""
    return terms.validate_terms(
        current_terms(tables), net_prices(tables), tables.rules.options("sales_person")
    )


def valid_orders(tables: Tables) -> DataFrame:
    """Return the billable orders with their terms."""
    return validated_terms(tables).filter("is_valid")


def priced_groups(
    tables: Tables, group_cols: Sequence[str], **measures: str
) -> DataFrame:
    """Count the spots of billable orders by order, rate and ``group_cols``, then price each group."""
    return pricing.aggregate_and_price_spots(
        typed_spots(tables),
        valid_orders(tables),
        net_prices(tables),
        group_cols,
        **measures,
    )


def build_run_sheet(
    tables: Tables,
    raw_df: DataFrame,
    resolve_orders: Callable[[], DataFrame],
    options: SheetOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Build the run sheet for the given rows and orders, applying the rules and overrides in ``tables``."""
    formulas = (
        template_formulas(tables, options.template, options.extended_formulas)
        if options.template
        else None
    )
    sheet = assemble_run_sheet(
        raw_df,
        resolve_orders,
        net_prices(tables),
        language_edits(tables),
        tables.rules,
        options,
    )
    return formulas.fill(sheet) if formulas else sheet


def template_formulas(
    tables: Tables, template: str | bytes | None, extended: bool = False
) -> RowFormulas:
    """Load a template's formulas for the configured output columns."""
    workbook = load_template(require_template(tables, template), {})
    return RowFormulas(tables.rules.output_labels, workbook.formulas, extended)


def landed_orders(tables: Tables) -> DataFrame:
    """Return the billable orders with the agency and client from their landed headers."""
    return extend(
        terms.with_agency_and_client(valid_orders(tables), tables["order_headers"]),
        delivery_id="bigint(NULL)",
    )


def landed_run_sheet(
    tables: Tables, options: SheetOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Build the run sheet for all billable landed orders."""
    return build_run_sheet(
        tables,
        tables["raw_spots"],
        lambda: stage(landed_orders(tables), "orders"),
        options,
    )


def landed_spot_counts(
    tables: Tables, options: SheetOptions = DEFAULT_OPTIONS
) -> tuple[DataFrame, DataFrame]:
    """Return the landed run sheet's spot counts and orders. Raw values are aggregated before conversion."""
    summary_cols = {*summaries.LINE_COLUMNS, "air_date", "media", "program"}
    if options.template or any(
        name.lower() in summary_cols for name, _ in options.formulas
    ):
        return materialize(
            summaries.aggregate_spot_counts(landed_run_sheet(tables, options))
        ), valid_orders(tables)
    line_cols = ["importo2", "nome2", "description"]
    raw_counts, orders = run_concurrently(
        tables.spark,
        lambda: materialize(
            summaries.aggregate_spot_counts(
                typed_spots(tables), line_cols, "dateschedule"
            )
        ),
        lambda: stage(valid_orders(tables), "orders"),
    )
    raw_counts = lookup(
        raw_counts,
        orders.select("source_file", "is_preset", "agency_fee"),
        ["source_file"],
        "inner",
    )
    line_counts = with_final_language(
        raw_counts.filter("dimension = 'line'"),
        language_edits(tables),
        tables.rules,
        options.points,
    )
    line_counts = pricing.with_prices(
        pricing.with_rates(line_counts, net_prices(tables))
    )
    line_counts = extend(
        cleaning.with_market(line_counts, tables.rules.market_map), dimension="'line'"
    )
    other_counts = extend(
        raw_counts.filter("dimension != 'line'"), air_date=parse_date("dateschedule")
    )
    return other_counts.unionByName(line_counts, allowMissingColumns=True), orders


def priced_spots(tables: Tables) -> DataFrame:
    """Return the spots of billable orders, enriched with only their terms and prices."""
    spots = pages.with_page(cleaning.filter_spots(tables["raw_spots"]))
    rates = pricing.with_rates(
        pages.count_page_values(spots, "importo2"), net_prices(tables)
    )
    prices = pricing.with_prices(
        lookup(rates, valid_orders(tables), ["source_file"], "inner")
    ).drop("spots")
    return cleaning.with_typed_values(
        lookup(spots, prices, [*pages.PAGE_KEYS, "importo2"], "inner")
    )


def ledger_rows(tables: Tables, *required_cols: str) -> DataFrame:
    """Return finished-sheet rows with non-null ``required_cols``, converting money to amounts and times to seconds."""
    df = tables["sheet_rows"].filter(
        " AND ".join(
            [ledger.IS_RUN_SHEET, *(f"{name} IS NOT NULL" for name in required_cols)]
        )
    )
    return ledger.with_seconds(ledger.with_amounts(df))


def paid_ledger_rows(tables: Tables, *required_cols: str) -> DataFrame:
    """Return the ledger rows with non-null ``required_cols`` and a positive gross rate."""
    return filter_without_pushdown(
        ledger_rows(tables, *required_cols), "gross_rate > 0"
    )
