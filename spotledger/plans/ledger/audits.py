"""Audits that detect billing errors in finished run sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spotledger.functions.billing import DEFAULT_PRIORITY, spot_type
from spotledger.functions.dates import bill_month
from spotledger.functions.numbers import money_difference, safe_divide
from spotledger.functions.text import unpivot_values
from spotledger.operators.frames import extend, lookup, filter_without_pushdown, total
from spotledger.operators.quantiles import lower_percentiles
from spotledger.plans import views
from spotledger.schemas import WORKBOOK_CELLS_SCHEMA
from spotledger.sources.tables import Source, open_tables
from spotledger.workspace import stage

# Composite key that identifies an airing.
AIRING_KEYS = ["contract", "line", "spot_no", "air_date", "market"]

# Maps each audited column to (expected value from conversion, predicate for the rows the check applies to).
CELL_RULES = {
    "end_date": ("air_date", "true"),
    "spot_type": (spot_type("gross_rate"), "true"),
    "bill_month": (bill_month("air_date", "billing_type"), "true"),
    "priority": (str(DEFAULT_PRIORITY), "true"),
    "broker_fees": ("0", "NOT agency_flag <=> 'Agency'"),
}


def audit_sheet_values(spark: SparkSession, source: Source) -> DataFrame:
    """Find manually edited cells that violate the conversion rules, with the expected value for each."""
    tables = open_tables(spark, source)
    non_empty_rows = tables["sheet_rows"].dropna(
        how="all", subset=list(WORKBOOK_CELLS_SCHEMA)
    )
    violation_exprs = {
        f"wrong_{column}": f"IF({condition} AND NOT {column} <=> {expected}, struct(string({expected}) AS expected), NULL)"
        for column, (expected, condition) in CELL_RULES.items()
    }
    rows = extend(
        views.ledger_rows(tables.replacing(sheet_rows=non_empty_rows)),
        **violation_exprs,
    )
    unpivot_expr = unpivot_values(dict(zip(CELL_RULES, violation_exprs, strict=True)))
    violations = filter_without_pushdown(
        rows, f"coalesce({', '.join(violation_exprs)}) IS NOT NULL"
    )
    violations = violations.selectExpr(
        "sheet_file", "row_no", f"{unpivot_expr} AS (check_name, fault)"
    )
    return violations.filter("fault IS NOT NULL").select(
        "sheet_file", "row_no", "check_name", "fault.expected"
    )


def double_billed_spots(spark: SparkSession, source: Source) -> DataFrame:
    """Find airings duplicated across sheets, with the excess revenue billed outside the first sheet."""
    rows = views.ledger_rows(
        open_tables(spark, source), "contract", "line", "spot_no", "air_date"
    )
    airings = total(
        total(
            rows,
            [*AIRING_KEYS, "sheet_file"],
            copies="count(*)",
            gross="sum(gross_rate)",
        ),
        AIRING_KEYS,
        sheets="count(*)",
        copies="sum(copies)",
        first_sheet="min(sheet_file)",
        excess_gross=money_difference("sum(gross)", "min_by(gross, sheet_file)"),
    )
    return airings.filter("sheets > 1")


def rate_outliers(
    spark: SparkSession, source: Source, *, factor: int = 5, min_peers: int = 20
) -> DataFrame:
    """Flag paid spots whose rate is far from the median for their market and length, e.g. because of a typo."""
    paid_spots = views.paid_ledger_rows(open_tables(spark, source))
    peer_keys = ["market", "length_s"]
    medians = lower_percentiles(
        paid_spots, peer_keys, "gross_rate", median_rate=50
    ).filter(f"size >= {min_peers:d}")
    is_outlier = f"gross_rate > median_rate * {factor:d} OR gross_rate * {factor:d} < median_rate"
    # Stage the medians so that Spark knows their size and can broadcast them without first shuffling the ledger.
    return lookup(
        paid_spots, stage(medians, "medians"), peer_keys, "inner", also=is_outlier
    ).selectExpr(
        "sheet_file",
        "row_no",
        *peer_keys,
        "gross_rate",
        "median_rate",
        "size AS peers",
        f"{safe_divide('gross_rate', 'median_rate')} AS ratio",
    )
