"""Filter raw export rows down to spots and parse their values into typed columns."""

from __future__ import annotations

from pyspark.sql import DataFrame

from spotledger.functions import clock, numbers
from spotledger.functions.dates import parse_date
from spotledger.functions.text import first_matching_name, matches_regex
from spotledger.operators.frames import extend, lookup
from spotledger.schemas import RAW_COLUMNS

_IS_INCOMPLETE = (
    "(id_contrattirighe IS NULL OR timerange2 IS NULL OR dateschedule IS NULL)"
)
# The report repeats its own captions, such as Textbox29, in the data rows.
_IS_ARTIFACT = "coalesce(contains(importo2, 'Textbox'), false)"

IS_UNPLACED = matches_regex("dateschedule", "(?i)unplaced")
IS_BOOKED = f"(NOT {_IS_INCOMPLETE} AND NOT {_IS_ARTIFACT})"
IS_SPOT = f"({IS_BOOKED} AND NOT {IS_UNPLACED})"

DROP_REASONS = ("empty", "incomplete", "artifact", "unplaced")
# Row count aggregations over the drop_reason column. The last five sum to rows_read.
ROW_COUNT_AGGS = {
    "rows_read": "count(*)",
    **{
        f"{reason}_rows": f"count_if(drop_reason = '{reason}')"
        for reason in DROP_REASONS
    },
    "rows_kept": "count_if(drop_reason IS NULL)",
}

LINE_NUMBER = numbers.coalesce_zero(numbers.parse_identifier("id_contrattirighe"))
EXPORTED_RATE = numbers.coalesce_zero(numbers.exported_rate("importo2"))

_TIME_BLOCK_BOUNDS = clock.time_range_start("timerange2"), clock.time_range_end(
    "timerange2"
)
# Checks for invalid values that cleaning masks with 0, null or an empty string, as (raw column, failure condition).
VALUE_CHECKS = {
    "rate": ("importo2", f"{numbers.exported_rate('importo2')} IS NULL"),
    "length": ("duration3", f"{numbers.number('duration3')} IS NULL"),
    "line": (
        "id_contrattirighe",
        f"{numbers.parse_identifier('id_contrattirighe')} IS NULL",
    ),
    "spot_no": ("textbox14", f"{numbers.parse_identifier('textbox14')} IS NULL"),
    "date": ("dateschedule", f"{parse_date('dateschedule')} IS NULL"),
    "time": (
        "timerange2",
        f"NOT ({clock.is_time(_TIME_BLOCK_BOUNDS[0])} AND {clock.is_time(_TIME_BLOCK_BOUNDS[1])})",
    ),
    "extra_hyphen": ("timerange2", "substring_index(timerange2, '-', 2) != timerange2"),
}


def with_drop_reason(raw_df: DataFrame) -> DataFrame:
    """Add ``drop_reason``: the first of ``DROP_REASONS`` that applies, or null for a spot."""
    value_cols = [
        name for name in raw_df.columns if name in (*RAW_COLUMNS, "textbox97", "totale")
    ]
    is_empty = " AND ".join(f"{name} IS NULL" for name in value_cols)
    conditions = dict(
        zip(
            DROP_REASONS,
            (is_empty, _IS_INCOMPLETE, _IS_ARTIFACT, IS_UNPLACED),
            strict=True,
        )
    )
    return extend(raw_df, drop_reason=first_matching_name(conditions))


def with_invalid_values(raw_df: DataFrame) -> DataFrame:
    """Add ``bad_<check>`` for each of ``VALUE_CHECKS``: the raw value if it fails the check, otherwise null."""
    return extend(
        raw_df,
        **{
            f"bad_{name}": f"IF({invalid}, {col}, NULL)"
            for name, (col, invalid) in VALUE_CHECKS.items()
        },
    )


def filter_spots(raw_df: DataFrame) -> DataFrame:
    """Return the raw rows that are aired spots, without deduplicating them."""
    return raw_df.filter(IS_SPOT)


def with_typed_values(
    raw_df: DataFrame, length_step: int = numbers.LENGTH_STEP_SECONDS
) -> DataFrame:
    """Add the typed spot columns, except for rate and times. Unparseable numbers become 0 and unparseable dates null."""
    return extend(
        extend(
            raw_df,
            _seconds=numbers.coalesce_zero(numbers.parse_measured_length("duration3")),
        ),
        line=LINE_NUMBER,
        spot_no=numbers.coalesce_zero(numbers.parse_identifier("textbox14")),
        length_s=numbers.round_to_sold_length("_seconds", length_step),
        air_date=parse_date("dateschedule"),
        program="airtimep",
        media="bookingcode2",
        description="rowdescription",
    ).drop("_seconds")


def with_times(raw_df: DataFrame) -> DataFrame:
    """Add the airing block's bounds in seconds (``in_s``, ``out_s``) and as strings (``time_in``, ``time_out``)."""
    parsed = extend(
        raw_df,
        in_s=clock.parse_time(_TIME_BLOCK_BOUNDS[0]),
        out_s=clock.parse_time(_TIME_BLOCK_BOUNDS[1]),
    )
    return extend(
        parsed, time_in=clock.format_time("in_s"), time_out=clock.format_time("out_s")
    )


def with_market(df: DataFrame, market_map: DataFrame) -> DataFrame:
    """Add ``market``: the code for the market name in ``nome2``. Unmapped names pass through unchanged."""
    codes = market_map.selectExpr("market_name AS nome2", "market_code")
    return extend(
        lookup(df, codes, ["nome2"]), market="coalesce(market_code, nome2)"
    ).drop("market_code")
