"""Convert between run-sheet values and workbook cells."""

from __future__ import annotations

import re
from xml.sax.saxutils import escape

from spotledger.functions import clock, numbers
from spotledger.functions.dates import SPREADSHEET_EPOCH, from_date_serial, parse_date
from spotledger.functions.text import literal
from spotledger.schemas import MONEY_COLUMNS, SheetColumn
from spotledger.sources.workbook_parts import column_number

# Captures cell references outside quoted strings and sheet names (groups: column $, column letters, row $, row).
_CELL_REF_PATTERN = re.compile(
    r""""[^"]*"|'[^']*'|(?<![\w.$])(\$?)([A-Za-z]{1,3})(\$?)(\d+)(?![\w(!])"""
)


def to_cell_number(column: SheetColumn) -> str | None:
    """Convert a column to its numeric cell value, in days for dates and times. Return None for text columns."""
    name = column.name
    if column.type == "date":
        return f"datediff({name}, {SPREADSHEET_EPOCH})"
    if name in ("time_in", "time_out"):
        return clock.to_day_fraction(clock.time_to_seconds(name))
    if name == "length_s":
        return clock.to_day_fraction(name)
    if name in MONEY_COLUMNS:
        return numbers.coalesce_zero(name)
    return None if column.type == "string" else name


def cast_cell_value(
    cell: str, data_type: str, is_1904: str = "false", lenient: bool = False
) -> str:
    """Cast a cell's ``number`` or ``text`` to ``data_type``. Text is parsed into other types only if ``lenient``."""
    number = f"try_cast({cell}.number AS double)"
    text = f"{cell}.text" if lenient else f"nullif({cell}.text, '')"
    decimal_value = f"try_cast({cell}.number AS decimal(38,10))"
    if data_type == "string":
        return f"coalesce({text}, {numbers.format_decimal(decimal_value)}, string({cell}.number))"
    if data_type == "date":
        value = from_date_serial(number, is_1904)
        fallback = parse_date(text)
    elif data_type == "double":
        value = number
        fallback = f"coalesce({numbers.number(text)}, {clock.to_day_fraction(clock.parse_time(text))})"
    else:
        value = f"IF({number} % 1 = 0, try_cast({decimal_value} AS {data_type}), NULL)"
        fallback = (
            f"try_cast(coalesce({number}, {numbers.number(text)}) AS {data_type})"
        )
    return f"coalesce({value}, {fallback})" if lenient else value


def to_display_decimal(number: str, data_type: str) -> str:
    """Round a double to the 15 significant digits a spreadsheet uses, so that both round to the same cent.

    String formatting is slow, so a fast path skips it for values very close to a multiple of 1e-6. Half a unit in the
    15th digit is a relative error of at least 5e-16, of which scaling and formatting each use up to 1.2e-16.
    """
    scaled = f"(({number}) * 1e6)"
    rounded = f"rint({scaled})"
    use_fast_path = f"abs({scaled}) < 1e15 AND abs({scaled} - {rounded}) <= abs({rounded}) * 2.3e-16"
    fast_path = (
        f"{rounded} / 1e6"
        if data_type == "double"
        else f"try_cast(bigint({rounded}) * 0.000001BD AS {data_type})"
    )
    slow_path = f"coalesce(try_cast(format_string('%.14e', {number}) AS {data_type}), try_cast({number} AS {data_type}))"
    return f"CASE WHEN {use_fast_path} THEN {fast_path} WHEN ({number}) IS NOT NULL THEN {slow_path} END"


def fill_formula_down(formula: str, row: str) -> str:
    """Build SQL for the XML-escaped text of a row-2 formula copied to ``row``. Only relative row references shift."""
    parts, last_end = [], 0
    for match in _CELL_REF_PATTERN.finditer(formula):
        if match[4] and not match[3]:
            parts += [
                literal(escape(formula[last_end : match.start(4)])),
                f"{row} + {int(match[4]) - 2}",
            ]
            last_end = match.end()
    return f"concat({', '.join([*parts, literal(escape(formula[last_end:]))])})"


def fill_formula_right(formula: str, offset: int) -> str:
    """Shift a formula's relative column references right by ``offset`` columns."""

    def shift_reference(match: re.Match) -> str:
        if not (offset and match[2]) or match[1]:
            return match[0]
        return (
            column_index_to_letters(column_number(match[2].upper()) + offset)
            + match[3]
            + match[4]
        )

    return _CELL_REF_PATTERN.sub(shift_reference, formula)


def column_index_to_letters(index: int) -> str:
    """Convert a zero-based column index to spreadsheet column letters, e.g. 0 to ``A``."""
    quotient, remainder = divmod(index, 26)
    return (column_index_to_letters(quotient - 1) if quotient else "") + chr(
        ord("A") + remainder
    )
