"""SQL expressions for air dates and the broadcast calendar, independent of time zone and locale."""

from __future__ import annotations

from spotledger.functions.text import to_sql_literals, matches_regex

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# Epoch for spreadsheet date serials, and the offset in days of the 1904 date system.
SPREADSHEET_EPOCH = "DATE'1899-12-30'"
DAYS_1900_TO_1904 = 1462
# Date serial of 31 December 9999.
MAX_DATE_SERIAL = 2_958_465

_YEAR_PATTERN = "(?!0000)[0-9]{4}"
_US_DATE_PATTERN = f"[0-9][0-9]?/[0-9][0-9]?/(?:{_YEAR_PATTERN}|[0-9][0-9])"
_ISO_DATE_PATTERN = f"{_YEAR_PATTERN}-[0-9][0-9]-[0-9][0-9]"


def parse_date(text: str) -> str:
    """Parse a date like ``3/7/2025``, ``03/07/25`` or ``2025-03-07``. Other formats and invalid dates return null."""
    year = f"lpad(substring_index({text}, '/', -1), 4, '20')"
    month_day = f"replace(substring_index({text}, '/', 2), '/', '-')"
    return f"""try_cast(CASE WHEN {matches_regex(text, _US_DATE_PATTERN)} THEN concat({year}, '-', {month_day})
        WHEN {matches_regex(text, _ISO_DATE_PATTERN)} THEN {text} END AS date)"""


def from_date_serial(serial: str, is_1904: str) -> str:
    """Convert a spreadsheet date serial to a date, dropping the time. The 1900 system treats 1900 as a leap year."""
    epoch_days = (
        f"({serial} + IF({is_1904}, {DAYS_1900_TO_1904}, IF({serial} < 60, 1, 0)))"
    )
    is_valid = (
        f"{serial} >= 0 AND {epoch_days} >= 2 AND {epoch_days} < {MAX_DATE_SERIAL + 1}"
    )
    return f"IF({is_valid}, date_add({SPREADSHEET_EPOCH}, int({epoch_days})), NULL)"


def weekday_name(date: str) -> str:
    """Return the full English name of the weekday."""
    return f"get(array({to_sql_literals(WEEKDAYS)}), weekday({date}))"


def week_start(date: str) -> str:
    """Return the Monday on or before the date."""
    return f"next_day(date_sub({date}, 7), 'MON')"


def month_start(date: str) -> str:
    """Return the first day of the calendar month."""
    return f"trunc({date}, 'MM')"


def month_index(date: str) -> str:
    """Return the number of months since January of year 0, for month arithmetic."""
    return f"(year({date}) * 12 + month({date}) - 1)"


def broadcast_month(date: str) -> str:
    """Return the first day of the month in which the date's Monday-to-Sunday week ends."""
    return month_start(f"next_day(date_sub({date}, 1), 'SUN')")


def select_by_billing_type(
    billing_type: str, calendar_value: str, broadcast_value: str
) -> str:
    """Return ``calendar_value`` for Calendar billing and ``broadcast_value`` for any other type, including null."""
    return f"IF({billing_type} = 'Calendar', {calendar_value}, {broadcast_value})"


def bill_month(date: str, billing_type: str) -> str:
    """Return a run sheet's Month value: the air date for Calendar billing, otherwise its broadcast month."""
    return select_by_billing_type(billing_type, date, broadcast_month(date))
