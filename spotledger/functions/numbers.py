"""SQL expressions that parse numbers and monetary amounts from dirty text. Non-numeric text parses to null."""

from __future__ import annotations

from spotledger.functions.text import matches_regex
from spotledger.schemas import RATE_TYPE

_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)"
_PLAIN_NUMBER_PATTERN = rf" *+{_DECIMAL_PATTERN} *+"
_SCIENTIFIC_NUMBER_PATTERN = rf" *+{_DECIMAL_PATTERN}(?:[eE][+-]?[0-9]++)? *+"

# Spots are sold in multiples of this many seconds.
LENGTH_STEP_SECONDS = 15


def number(text: str) -> str:
    """Parse an ASCII decimal with magnitude below 10^14 as a double. A plain cast would accept ``30d`` and ``NaN``."""
    value = f"try_cast({text} AS double)"
    return f"CASE WHEN {matches_regex(text, _SCIENTIFIC_NUMBER_PATTERN)} AND abs({value}) < 1e14 THEN {value} END"


def amount(text: str) -> str:
    """Parse an ASCII numeric literal as an exact decimal, rounded half up to 10 places.

    Scientific notation is range-checked as a double first: rescaling ``1e-99999999`` would stall a task for minutes.
    """
    exact = f"try_cast({text} AS {RATE_TYPE})"
    magnitude = f"abs(try_cast({text} AS double))"
    return f"""CASE WHEN {matches_regex(text, _PLAIN_NUMBER_PATTERN)} THEN {exact}
        WHEN {matches_regex(text, _SCIENTIFIC_NUMBER_PATTERN)} THEN CASE WHEN {magnitude} < 1e-11 THEN 0 WHEN {magnitude} < 1e15 THEN {exact} END END"""


def coalesce_zero(value: str) -> str:
    """Replace null with 0."""
    return f"coalesce({value}, 0)"


def parse_identifier(text: str) -> str:
    """Parse a line or spot number, which the traffic system may format like ``1,001.00``."""
    digits = f"replace(substring_index({text}, '.', 1), ',', '')"
    return f"CAST({number(digits)} AS bigint)"


def exported_rate(text: str) -> str:
    """Parse an exported rate such as ``$1,250.00``. Values like ``1 200`` and ``(5.00)`` return null."""
    return amount(f"replace(replace({text}, '$', ''), ',', '')")


def strip_currency_formatting(cell: str) -> str:
    """Remove dollar signs, commas and all Unicode whitespace from a manually edited currency cell."""
    return rf"regexp_replace({cell}, r'[$,\p{{IsWhite_Space}}]', '')"


def format_decimal(value: str) -> str:
    """Format a decimal of scale 10 without an exponent or trailing zeros, e.g. ``40`` or ``12.5``."""
    return f"format_number({value}, '0.##########')"


def parse_measured_length(text: str) -> str:
    """Parse a spot length as a double that stays on the same side of every half-second boundary as the literal.

    A literal that exceeds double precision may round onto a boundary, in which case it is shifted back to its side.
    """
    value = f"try_cast({text} AS double)"
    truncated = rf"regexp_replace({text}, r'(\.[0-9]{{20}})0*+[1-9][0-9]*', '$11')"
    error_sign = f"signum(try_cast({truncated} AS decimal(36,21)) - try_cast({value} AS decimal(16,1)))"
    on_boundary = f"octet_length({text}) > 15 AND abs({value}) BETWEEN 1 AND 1e14 AND {value} % 0.5D = 0"
    return f"({number(text)} + IF({on_boundary}, coalesce({error_sign}, 0) / 8, 0))"


def round_to_sold_length(seconds: str, step: int = LENGTH_STEP_SECONDS) -> str:
    """Round a length to the nearest multiple of ``step``, ties to even. Below ``step``, truncate to whole seconds."""
    return f"CAST(IF({seconds} < {step}, {seconds}, rint({seconds} / {step}) * {step}) AS bigint)"


def multiply_rate_by_count(rate: str, count: str) -> str:
    """Multiply a rate by a spot count. The casts prevent precision loss, even when later multiplied by a fee."""
    return f"CAST({rate} * CAST({count} AS decimal(13,0)) AS decimal(30,10))"


def money_sum(value: str, scale: int = 10) -> str:
    """Return the exact sum as a maximum-precision decimal, or 0 if there are no values."""
    return f"CAST(coalesce(sum({value}), 0) AS decimal(38,{scale}))"


def money_difference(left: str, right: str, scale: int = 10) -> str:
    """Subtract two amounts exactly. Spark would reduce the scale if the operands had maximum precision."""
    operand_type = f"decimal(37,{scale})"
    return f"(CAST({left} AS {operand_type}) - CAST({right} AS {operand_type}))"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide as doubles, returning null when the denominator is 0."""
    return f"try_divide(CAST({numerator} AS double), CAST({denominator} AS double))"


def magnitude_bucket(positive_value: str) -> str:
    """Assign a log-scale bucket about 0.1% wide. Buckets preserve sort order, and there are fewer than 60,000."""
    return f"floor(ln(CAST({positive_value} AS double)) * 1000)"
