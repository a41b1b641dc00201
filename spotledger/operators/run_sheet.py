"""Build the run sheet from raw rows for all orders at once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from spotledger.functions import billing
from spotledger.functions.dates import bill_month
from spotledger.functions.numbers import LENGTH_STEP_SECONDS
from spotledger.operators import cleaning, pages, pricing
from spotledger.operators.formulas import HOUSE_FORMULAS, Formulas, apply_formulas
from spotledger.operators.frames import lookup, total
from spotledger.operators.language import RULE_WEIGHTS, RULE_WEIGHTS_WITH_KEYWORDS
from spotledger.operators.overrides import OverrideIndex, with_final_language
from spotledger.schemas import STORED_SHEET_SCHEMA, TERMS_SCHEMA
from spotledger.sources.rules import RuleLoader
from spotledger.workspace import run_concurrently, materialize, stage


@dataclass(frozen=True)
class SheetOptions:
    """Per-station configuration for run sheets.

    If ``template`` is set to a workbook's path or content, its row-2 formulas replace ``formulas``.
    ``extended_formulas`` also lets those formulas use text values, rounding, range sums and dates.
    """

    formulas: Formulas = HOUSE_FORMULAS
    use_keyword_rules: bool = False
    length_step: int = LENGTH_STEP_SECONDS
    template: str | bytes | None = None
    extended_formulas: bool = False

    @property
    def points(self) -> dict[str, int]:
        """The scoring weight for each type of language rule."""
        return RULE_WEIGHTS_WITH_KEYWORDS if self.use_keyword_rules else RULE_WEIGHTS


DEFAULT_OPTIONS = SheetOptions()

# Raw columns whose values are looked up or parsed once per page rather than once per spot.
_LOOKUP_COLUMNS = ("importo2", "timerange2", "description")


def assemble_run_sheet(
    raw_df: DataFrame,
    resolve_orders: Callable[[], DataFrame],
    prices: DataFrame,
    edits: OverrideIndex,
    rules: RuleLoader,
    options: SheetOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Build one ``STORED_SHEET_SCHEMA`` row per spot for the orders returned by ``resolve_orders``.

    ``resolve_orders`` must return one materialized row per order, with valid terms, ``agency``, ``client`` and
    ``delivery_id``. Orders and corrections are each resolved once, concurrently with the scan for per-page values.
    """
    spots_df = cleaning.with_typed_values(
        pages.with_page(cleaning.filter_spots(raw_df)), options.length_step
    )
    build_lookups = partial(
        _build_page_lookups, spots_df, prices, edits, rules, options
    )
    (offsets_df, packed_df, num_tasks), orders_df = run_concurrently(
        raw_df.sparkSession, build_lookups, resolve_orders
    )
    bill_code = billing.bill_code("agency", "client", "agency_flag")
    orders_df = orders_df.selectExpr(
        "source_file",
        "delivery_id",
        "is_preset",
        *TERMS_SCHEMA,
        f"{bill_code} AS bill_code",
    )
    per_page_df = pages.join_pages(
        lookup(offsets_df, orders_df, ["source_file"], "inner"), packed_df, "left"
    )
    sheet_df = pages.join_packed(spots_df, per_page_df, _LOOKUP_COLUMNS, num_tasks)
    sheet_df = pricing.with_prices(cleaning.with_market(sheet_df, rules.market_map))

    column_exprs = {
        "sheet_row": "rows_before + page_row",
        "end_date": "air_date",
        "bill_month": bill_month("air_date", "billing_type"),
        "make_good": "IF(is_preset, market, NULL)",
        "priority": str(billing.DEFAULT_PRIORITY),
        "day_name": "NULL",
        "spot_format": "NULL",
        "spot_value": "0",
        "station_net": "0",
        "unresolved": "NULL",
    }
    columns = [
        f"CAST({column_exprs.get(name, name)} AS {dtype}) AS {name}"
        for name, dtype in STORED_SHEET_SCHEMA.items()
    ]
    return apply_formulas(
        sheet_df.selectExpr(*columns), () if options.template else options.formulas
    )


def _build_page_lookups(
    spots: DataFrame,
    prices: DataFrame,
    edits: OverrideIndex,
    rules: RuleLoader,
    options: SheetOptions,
) -> list:
    """Return the per-page row offsets, the per-page ``packed`` rates, times and languages, and the total task count."""
    page_values_df, prices, *index_dfs = run_concurrently(
        spots.sparkSession,
        partial(materialize, pages.count_page_values(spots, *_LOOKUP_COLUMNS)),
        partial(stage, prices, "net-prices"),
        *(partial(stage, index_df, "language-edits") for index_df in edits),
    )

    def build_packed_values() -> DataFrame:
        priced_df = pricing.with_rates(page_values_df, prices)
        enriched_df = with_final_language(
            priced_df, OverrideIndex(*index_dfs), rules, options.points, pages.PAGE_KEYS
        )
        packed_expr = pages.pack_page_values(
            _LOOKUP_COLUMNS,
            "exported_rate",
            "net_rate",
            "time_in",
            "time_out",
            "detected_lang",
            "lang",
        )
        return total(
            cleaning.with_times(enriched_df), pages.PAGE_KEYS, packed=packed_expr
        )

    def estimate_num_tasks() -> int:
        return pages.estimate_task_count(
            spots.sparkSession,
            total(page_values_df, [], spots="sum(spots)").first().spots or 0,
        )

    return run_concurrently(
        spots.sparkSession,
        partial(pages.page_offsets, page_values_df),
        build_packed_values,
        estimate_num_tasks,
    )
