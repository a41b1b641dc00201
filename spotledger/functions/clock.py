"""Convert times of day between strings, seconds since midnight and spreadsheet day fractions."""

from __future__ import annotations

from spotledger.functions.text import literal

SECONDS_PER_DAY = 86400

_WHITESPACE_PATTERN = r"\p{IsWhite_Space}"
_MINUTES_SECONDS_PATTERN = "(?::[0-5]?[0-9]){1,2}"
_24_HOUR_PATTERN = (
    rf"(?:[01]?[0-9]|2[0-3]){_MINUTES_SECONDS_PATTERN}(?={_WHITESPACE_PATTERN}*+\z)"
)
_12_HOUR_PATTERN = rf"(?:0?[1-9]|1[0-2]){_MINUTES_SECONDS_PATTERN}(?={_WHITESPACE_PATTERN}++[AaPp][Mm]{_WHITESPACE_PATTERN}*+\z)"
_TIME_PATTERN_SQL = literal(
    f"^{_WHITESPACE_PATTERN}*+({_24_HOUR_PATTERN}|{_12_HOUR_PATTERN})"
)


def time_range_start(time_range: str) -> str:
    """Extract the text before the first hyphen of a ``start-end`` range."""
    return f"substring_index({time_range}, '-', 1)"


def time_range_end(time_range: str) -> str:
    """Extract the second hyphen-delimited field of a range, or an empty string if there is no hyphen."""
    return _split_part(f"concat({time_range}, '-')", "-", 2)


def is_time(text: str) -> str:
    """Check for a valid time such as ``6:5``, ``22:30:15`` or ``7:30 pm``. ``24:00`` and ``7:30PM`` are invalid."""
    return f"({text} RLIKE {_TIME_PATTERN_SQL})"


def parse_time(text: str) -> str:
    """Parse a time accepted by ``is_time`` into seconds since midnight. Return null for any other input."""
    time_digits = (
        f"nullif(concat(regexp_extract({text}, {_TIME_PATTERN_SQL}, 1), ':0'), ':0')"
    )
    hour, minute, second = (
        f"CAST({_split_part(time_digits, ':', position)} AS int)"
        for position in (1, 2, 3)
    )
    hour_modulus = f"IF(contains({text}, 'M') OR contains({text}, 'm'), 12, 24)"
    pm_offset = f"IF(contains({text}, 'P') OR contains({text}, 'p'), 12, 0)"
    return (
        f"(({hour} % {hour_modulus} + {pm_offset}) * 3600 + {minute} * 60 + {second})"
    )


def format_duration(seconds: str) -> str:
    """Format non-negative seconds as ``H:MM:SS``, with no upper limit on the hours."""
    return f"concat({seconds} div 3600, ':', lpad({seconds} div 60 % 60, 2, '0'), ':', lpad({seconds} % 60, 2, '0'))"


def format_time(seconds: str) -> str:
    """Format seconds since midnight as ``HH:MM:SS``. Return an empty string for null."""
    return f"coalesce(lpad({format_duration(seconds)}, 8, '0'), '')"


def time_to_seconds(time: str) -> str:
    """Convert ``HH:MM:SS`` to seconds since midnight; the inverse of ``format_time``."""
    hour, minute, second = (
        f"CAST(substring({time}, {start}, 2) AS int)" for start in (1, 4, 7)
    )
    return f"IF({time} = '', NULL, {hour} * 3600 + {minute} * 60 + {second})"


def to_day_fraction(seconds: str) -> str:
    """Convert seconds to a fraction of a day."""
    return f"(CAST({seconds} AS double) / {SECONDS_PER_DAY})"


def from_day_fraction(fraction: str) -> str:
    """Convert a day fraction to the nearest whole second. Return null for NaN and for 10,000 days or more.

    Truncating would lose a second for about one in six times of day.
    """
    seconds = f"({fraction} * {SECONDS_PER_DAY})"
    return f"IF(abs({fraction}) < 10000, CAST({seconds} AS bigint) + CAST({seconds} % 1 * 2 AS bigint), NULL)"


def _split_part(text: str, separator: str, position: int) -> str:
    """Extract a field like ``split_part``, at half the cost. The string must have at least ``position`` fields."""
    return f"substring_index(substring_index({text}, '{separator}', {position}), '{separator}', -1)"
