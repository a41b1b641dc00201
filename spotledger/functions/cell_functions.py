"""Translate common spreadsheet functions beyond arithmetic and ``IF`` into Spark SQL expressions.

Also supports ``&``, ``%`` and single-row ranges. As with basic formulas, an operation returns null where a spreadsheet
would return an error code. A string is coerced to a number only if it is a decimal literal, and date serials below 1
are invalid.
"""

from __future__ import annotations

import ast
import re
from typing import NamedTuple

from spotledger.functions.cell_formulas import (
    MAX_EXPRESSION_DEPTH,
    FormulaTranslator,
    TypedExpression,
    is_resolved,
)
from spotledger.functions.cells import column_index_to_letters, to_display_decimal
from spotledger.functions.clock import SECONDS_PER_DAY
from spotledger.functions.dates import (
    MAX_DATE_SERIAL,
    SPREADSHEET_EPOCH,
    from_date_serial,
)
from spotledger.sources.workbook_parts import column_number


class FunctionSpec(NamedTuple):
    """A function's return type (``gives``), argument types (``takes``), ``sql`` template and last-argument ``default``.

    An argument type is a ``TypedExpression`` kind, ``whole`` (integer) or ``date``. Template placeholders are numbered.
    """

    gives: str
    takes: str
    sql: str
    default: str | None = None


def _to_date_serial(date: str, offset_days: str = "0D") -> str:
    """Convert a date plus an offset to a date serial. Serials are only valid from 1 March 1900 (serial 61)."""
    serial = f"datediff({date}, {SPREADSHEET_EPOCH}) + {offset_days}"
    return (
        f"get(filter(array({serial}), day -> day BETWEEN 61 AND {MAX_DATE_SERIAL}), 0)"
    )


_BOUNDED_MONTHS_SQL = "IF({1} BETWEEN -120000 AND 120000, {1}, NULL)"
_YEAR_START_SQL = "make_date(CASE WHEN {0} BETWEEN 0 AND 1899 THEN {0} + 1900 WHEN {0} BETWEEN 0 AND 9999 THEN {0} END, 1, 1)"
_MONTH_START_SQL = f"add_months({_YEAR_START_SQL}, {_BOUNDED_MONTHS_SQL} - 1)"
_VALID_SERIAL_SQL = f"IF({{0}} >= 0 AND {{0}} < {MAX_DATE_SERIAL + 1}, {{0}}, NULL)"
_SERIAL_SECONDS_SQL = f"bigint(round({_VALID_SERIAL_SQL} * {SECONDS_PER_DAY}))"
_WEEKDAY_OFFSET_SQL = "CASE WHEN {1} = 1 THEN 6 WHEN {1} IN (2, 3) THEN 5 WHEN {1} BETWEEN 11 AND 17 THEN 23 - {1} END"

FUNCTIONS = {
    "ABS": FunctionSpec("number", "number", "abs({0})"),
    "INT": FunctionSpec("number", "number", "rint({0} - pmod({0}, 1D))"),
    "MOD": FunctionSpec(
        "number", "number number", "try_mod(try_mod({0}, {1}) + {1}, {1})"
    ),
    "POWER": FunctionSpec(
        "number",
        "number number",
        "IF({0} = 0 AND {1} <= 0, NULL, nanvl(power({0}, {1}), NULL))",
    ),
    "VALUE": FunctionSpec("number", "number", "{0}"),
    "NOT": FunctionSpec("truth", "number", "{0} = 0"),
    "IFERROR": FunctionSpec(
        "any",
        "any any",
        "IF({0}.text IS NOT NULL OR abs({0}.number) < double('inf'), {0}, {1})",
    ),
    "ISBLANK": FunctionSpec(
        "truth", "any", "{0}.rank IS NULL AND {0}.number IS NOT NULL"
    ),
    "ISNUMBER": FunctionSpec(
        "truth", "any", "{0}.rank <=> 0 AND {0}.number IS NOT NULL"
    ),
    "ISTEXT": FunctionSpec("truth", "any", "{0}.text IS NOT NULL"),
    "LEN": FunctionSpec("number", "text", "double(length({0}))"),
    "LEFT": FunctionSpec(
        "text", "text whole", "IF({1} >= 0, left({0}, {1}), NULL)", "1"
    ),
    "RIGHT": FunctionSpec(
        "text", "text whole", "IF({1} >= 0, right({0}, {1}), NULL)", "1"
    ),
    "MID": FunctionSpec(
        "text",
        "text whole whole",
        "IF({1} >= 1 AND {2} >= 0, substring({0}, {1}, {2}), NULL)",
    ),
    "UPPER": FunctionSpec("text", "text", "upper({0})"),
    "LOWER": FunctionSpec("text", "text", "lower({0})"),
    "TRIM": FunctionSpec("text", "text", "regexp_replace(trim({0}), ' ++', ' ')"),
    "SUBSTITUTE": FunctionSpec("text", "text text text", "replace({0}, {1}, {2})"),
    "FIND": FunctionSpec(
        "number", "text text whole", "double(nullif(locate({0}, {1}, {2}), 0))", "1"
    ),
    "SEARCH": FunctionSpec(
        "number",
        "text text whole",
        "double(nullif(locate(lower({0}), lower({1}), {2}), 0))",
        "1",
    ),
    "YEAR": FunctionSpec("number", "date", "double(year({0}))"),
    "MONTH": FunctionSpec("number", "date", "double(month({0}))"),
    "DAY": FunctionSpec("number", "date", "double(day({0}))"),
    "WEEKDAY": FunctionSpec(
        "number",
        "number whole",
        f"(int({_VALID_SERIAL_SQL}) + {_WEEKDAY_OFFSET_SQL}) % 7 + double({{1}} != 3)",
        "1",
    ),
    "HOUR": FunctionSpec(
        "number", "number", f"double({_SERIAL_SECONDS_SQL} div 3600 % 24)"
    ),
    "MINUTE": FunctionSpec(
        "number", "number", f"double({_SERIAL_SECONDS_SQL} div 60 % 60)"
    ),
    "DATE": FunctionSpec(
        "number", "whole whole whole", _to_date_serial(_MONTH_START_SQL, "({2} - 1D)")
    ),
    "EDATE": FunctionSpec(
        "number",
        "date whole",
        _to_date_serial(f"add_months({{0}}, {_BOUNDED_MONTHS_SQL})"),
    ),
    "EOMONTH": FunctionSpec(
        "number",
        "date whole",
        _to_date_serial(f"last_day(add_months({{0}}, {_BOUNDED_MONTHS_SQL}))"),
    ),
}

# SQL templates that round to an integer, one per rounding mode.
ROUNDING_FUNCTIONS = {
    "ROUND": "round({0})",
    "ROUNDDOWN": "{0} - {0} % 1",
    "ROUNDUP": "{0} - {0} % 1 + signum({0} % 1)",
}

_ARRAY_SUM_SQL = "aggregate({0}, 0D, (so_far, more) -> so_far + more)"
# Variadic functions over cells, ranges and values, as (return type, SQL template over an array of doubles).
AGGREGATE_FUNCTIONS = {
    "SUM": ("number", _ARRAY_SUM_SQL),
    "AVERAGE": ("number", f"try_divide({_ARRAY_SUM_SQL}, size({{0}}))"),
    "MIN": ("number", "coalesce(array_min({0}), 0D)"),
    "MAX": ("number", "coalesce(array_max({0}), 0D)"),
    "AND": ("truth", "array_min(transform({0}, given -> given != 0))"),
    "OR": ("truth", "array_max(transform({0}, given -> given != 0))"),
}

# Maps spreadsheet date format tokens to Spark datetime patterns.
_DATE_FORMAT_TOKENS = {
    "d": "d",
    "dd": "dd",
    "ddd": "EEE",
    "dddd": "EEEE",
    "yy": "yy",
    "yyyy": "yyyy",
}
_DATE_FORMAT_TOKENS |= {"m" * length: "M" * length for length in range(1, 5)}
_DECIMAL_TYPE = "decimal(38,18)"
# Matches a quoted string or a single-row range (groups: start column, row, end column).
_RANGE_PATTERN = re.compile(
    r'"[^"]*+"|(?<![\w.$])\$?([A-Za-z]{1,3})(\$?[0-9]{1,7}):\$?([A-Za-z]{1,3})\2(?![\w(!])',
    re.ASCII,
)


def expand_ranges(formula: str, width: int) -> str:
    """Expand each single-row range into a list of cell references, clamping column indices to ``width``."""

    def expand_match(match: re.Match) -> str:
        if not match[1]:
            return match[0]
        first, last = sorted(
            min(column_number(letters.upper()), width) for letters in match.group(1, 3)
        )
        return f"[{','.join(column_index_to_letters(index) + match[2] for index in range(first, last + 1))}]"

    return _RANGE_PATTERN.sub(expand_match, formula)


def text_cell(text: str) -> TypedExpression:
    """Build an operand for a text cell, treating null or an empty string as an empty cell."""
    text_value = TypedExpression("text", text)
    empty_value = TypedExpression("cell", "double(NULL)")
    return TypedExpression(
        "any", f"IF({text} != '', {text_value.as_any()}, {empty_value.as_any()})"
    )


def formula_cell(value: str) -> TypedExpression:
    """Build an operand from a formula cell's variant ``value``. It is never empty, and overflow counts as an error."""
    number = f"IF(abs({value}.number) < double('inf'), {value}.number, NULL)"
    return TypedExpression(
        "any",
        f"struct(coalesce({value}.rank, 0) AS rank, {number} AS number, {value}.text AS text)",
    )


class ExtendedFormulaTranslator(FormulaTranslator):
    """Adds support for ``FUNCTIONS``, ``ROUNDING_FUNCTIONS``, ``AGGREGATE_FUNCTIONS`` and more ``TEXT`` formats.

    Assumes the 1900 date system. Ranges must first be expanded with ``expand_ranges``.
    """

    signs = rf"[A-Z]++\(|[&%\[\]]|{FormulaTranslator.signs}"

    def _as_python(self, template: str) -> str:
        return super()._as_python(template).replace("%", ".PERCENT")

    def _value(self, node: ast.expr) -> TypedExpression:
        match node:
            case ast.UnaryOp(ast.UAdd(), operand):
                return self._value(operand)
            case ast.Attribute(operand, "PERCENT"):
                return self._apply("number", "({} / 100)", self._number(operand))
            case ast.BinOp(_, ast.BitAnd(), _):
                right_operands = []
                while isinstance(node, ast.BinOp) and isinstance(node.op, ast.BitAnd):
                    right_operands.append(node.right)
                    node = node.left
                return self._joined([node, *reversed(right_operands)])
            case ast.Call(ast.Name("CONCATENATE"), [_, *_] as parts, []):
                return self._joined(parts)
            case ast.Call(ast.Name("TEXT"), [number, format_code], []) if (
                self._quoted(format_code).lower() != "dddd"
            ):
                return self._called(
                    _build_text_format_spec(self._quoted(format_code).lower()), [number]
                )
            case ast.Call(ast.Name("SEARCH"), [search_text, *_], []) if re.search(
                "[*?~]", self._quoted(search_text)
            ):
                raise SyntaxError
            case ast.Call(ast.Name(name), [_, *_] as arguments, []) if (
                name in FUNCTIONS
            ):
                return self._called(FUNCTIONS[name], arguments)
            case ast.Call(ast.Name(name), [number, digits], []) if (
                name in ROUNDING_FUNCTIONS
            ):
                return self._rounded(ROUNDING_FUNCTIONS[name], number, digits)
            case ast.Call(ast.Name(name), [_, *_] as arguments, []) if (
                name in AGGREGATE_FUNCTIONS
            ):
                return self._aggregated(*AGGREGATE_FUNCTIONS[name], arguments)
        return super()._value(node)

    def _quoted(self, node: ast.expr) -> str:
        """Return the contents of a string argument, which must be a literal because the translation depends on it."""
        if (
            not isinstance(node, ast.Name)
            or (value := self._value(node)).kind != "text"
        ):
            raise SyntaxError
        return value.sql[1:-1]

    def _text(self, node: ast.expr) -> TypedExpression:
        if (value := self._value(node)).kind == "text":
            return value
        variant = self._flat(value).as_any()
        number_text = f"format_number({to_display_decimal(f'{variant}.number', _DECIMAL_TYPE)}, '0.{'#' * 18}')"
        cases = f"WHEN 0 THEN {number_text} WHEN 1 THEN {variant}.text WHEN 2 THEN upper(string({variant}.number != 0))"
        return TypedExpression(
            "text",
            f"CASE {variant}.rank {cases} ELSE IF({variant}.number = 0, '', NULL) END",
            1,
        )

    def _joined(self, parts: list[ast.expr]) -> TypedExpression:
        return self._apply(
            "text", f"concat({', '.join('{}' for _ in parts)})", *map(self._text, parts)
        )

    def _called(self, spec: FunctionSpec, nodes: list[ast.expr]) -> TypedExpression:
        arg_types = spec.takes.split()
        if not len(arg_types) - bool(spec.default) <= len(nodes) <= len(arg_types):
            raise SyntaxError
        arguments = [
            self._argument(
                node, arg_types[index], is_reused=spec.sql.count(f"{{{index}}}") > 1
            )
            for index, node in enumerate(nodes)
        ]
        sql = spec.sql.format(*(argument.sql for argument in arguments), spec.default)
        return TypedExpression(
            spec.gives, f"({sql})", 1 + max(argument.height for argument in arguments)
        )

    def _argument(
        self, node: ast.expr, arg_type: str, is_reused: bool
    ) -> TypedExpression:
        value = {"text": self._text, "any": self._value}.get(arg_type, self._number)(
            node
        )
        if is_reused or arg_type == "date" or value.height >= MAX_EXPRESSION_DEPTH:
            value = self._flat(value)
        conversions = {
            "whole": f"try_cast({value.sql} AS int)",
            "date": from_date_serial(value.sql, self.is_1904),
            "any": value.as_any(),
        }
        return TypedExpression(
            arg_type, conversions.get(arg_type, value.sql), value.height
        )

    def _rounded(
        self, template: str, number: ast.expr, digits: ast.expr
    ) -> TypedExpression:
        """Round from 15 significant digits like a spreadsheet, so 1.005 rounds up though its double is slightly less."""

        def add_step(sql: str) -> str:
            return self._flat(TypedExpression("number", sql, 1)).sql

        scale = f"power(10, {self._argument(digits, 'whole', is_reused=True).sql})"
        scaled = add_step(
            f"({self._argument(number, 'number', is_reused=False).sql} * {scale})"
        )
        rounded = template.format(add_step(to_display_decimal(scaled, "double")))
        return TypedExpression(
            "number",
            to_display_decimal(add_step(f"try_divide({rounded}, {scale})"), "double"),
            1,
        )

    def _aggregated(
        self, return_type: str, template: str, nodes: list[ast.expr]
    ) -> TypedExpression:
        """Translate an aggregate call, skipping empty and text cells. Numeric aggregates also skip boolean cells."""
        operands = []
        for node in (
            element
            for node in nodes
            for element in (node.elts if isinstance(node, ast.List) else [node])
        ):
            is_cell = isinstance(node, ast.Name) and self._value(node).kind in (
                "cell",
                "any",
            )
            value = self._value(node) if is_cell else self._number(node)
            operands.append(TypedExpression("any", value.as_any(), value.height))
        filtered_values = f"filter(parts, part -> part.rank IN ({'0, 2' if return_type == 'truth' else '0'})).number"
        aggregate_sql = f"IF(forall(parts, part -> {is_resolved('part')}), {template.format(filtered_values)}, NULL)"
        placeholders = ", ".join("{}" for _ in operands)
        return self._apply(
            return_type,
            f"transform(array(array({placeholders})), parts -> {aggregate_sql})[0]",
            *operands,
        )


def _build_text_format_spec(format_code: str) -> FunctionSpec:
    """Build the ``FunctionSpec`` for ``TEXT`` with a format code such as ``$#,##0.00`` or ``mmm-yy``."""
    if decimal_match := re.fullmatch(r"\$?(?:#,##)?0+(?:\.(0{1,15}))?", format_code):
        rounded = f"round({to_display_decimal('{0}', _DECIMAL_TYPE)}, {len(decimal_match[1] or '')})"
        return FunctionSpec(
            "text", "number", f"format_number({rounded}, '{format_code}')"
        )
    if not re.fullmatch("[-dmy/ .,]+", format_code):
        raise SyntaxError
    pattern = re.sub(
        "d+|m+|y+", lambda match: _DATE_FORMAT_TOKENS[match[0]], format_code
    )
    return FunctionSpec("text", "date", f"date_format({{0}}, '{pattern}')")
