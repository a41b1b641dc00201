"""Translate spreadsheet formulas into Spark SQL expressions.

Supports literals, single-cell references, the four arithmetic operators, comparisons, ``IF`` and
``TEXT(date, "dddd")``. A failed operation, such as division by zero, returns null instead of raising, so it affects
only the results that depend on it.
"""

from __future__ import annotations

import ast
import re
from collections.abc import Sequence
from itertools import count
from typing import NamedTuple

from spotledger.functions import numbers
from spotledger.functions.dates import DAYS_1900_TO_1904, MAX_DATE_SERIAL, WEEKDAYS
from spotledger.functions.text import literal, to_sql_literals, matches_regex

# Maximum formula length that spreadsheets accept.
MAX_FORMULA_LENGTH = 8192
# A formula result is a number or text; both are null if it is unresolved. Booleans are the strings TRUE and FALSE.
RESULT_SCHEMA = "struct<number double, text string>"

_STRING_PATTERN = r'"(?:[^"]++|"")*+"'
_CELL_REF_PATTERN = r"(?<![\w.])(\$?)([A-Za-z]{1,3})(\$?)([0-9]{1,7})(?![\w(!])"
_NUMBER_PATTERN = r"(?<![\w.$])(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[Ee][+-]?[0-9]++)?"
_SYNTAX_TOKEN_PATTERN = r"(?i:IF\(|TEXT\(|TRUE|FALSE|[-+*/(),<>=\s])"
# Matches a literal or a cell reference (groups: column $, column letters, row $, row). Behaves the same in Java.
OPERAND_PATTERN = re.compile(
    f"{_STRING_PATTERN}|{_NUMBER_PATTERN}|{_CELL_REF_PATTERN}", re.ASCII
)

_ARITHMETIC_TEMPLATES = {
    ast.Add: "({} + {})",
    ast.Sub: "({} - {})",
    ast.Mult: "({} * {})",
    ast.Div: "try_divide({}, {})",
}
_COMPARISON_OPERATORS = {
    ast.Eq: "=",
    ast.NotEq: "!=",
    ast.Lt: "<",
    ast.LtE: "<=",
    ast.Gt: ">",
    ast.GtE: ">=",
}
_VARIANT_SCHEMA = "struct<rank int, number double, text string>"
# The time that Spark takes to analyse an expression can double with each level of nesting.
MAX_EXPRESSION_DEPTH = 4
# Adding more intermediate columns than this would make the query plan too deep.
MAX_STEP_COLUMNS = 12


class TypedExpression(NamedTuple):
    """A SQL expression and its ``kind``: ``number``, ``text``, ``truth`` (boolean), ``cell`` (null if empty) or ``any``."""

    kind: str
    sql: str
    height: int = 0

    def as_any(self) -> str:
        """Convert to a variant struct whose ``rank`` sorts numbers < text < booleans and is null for an empty cell."""
        if self.kind == "any":
            return self.sql
        if self.kind == "text":
            return f"struct(1 AS rank, double(NULL) AS number, {self.sql} AS text)"
        rank = {
            "number": "0",
            "cell": f"IF({self.sql} IS NULL, NULL, 0)",
            "truth": "2",
        }[self.kind]
        return f"struct({rank} AS rank, {self.as_number()} AS number, string(NULL) AS text)"

    def as_number(self) -> str:
        """Coerce to a double, treating an empty cell as 0 and parsing numeric strings."""
        if self.kind in ("text", "any"):
            return f"coalesce({self.as_any()}.number, {numbers.number(f'{self.as_any()}.text')})"
        return {"number": "{}", "cell": "coalesce({}, 0D)", "truth": "double({})"}[
            self.kind
        ].format(self.sql)


ERROR_VALUE = TypedExpression("number", "double(NULL)")


def translate(
    formula: str, operands: Sequence[TypedExpression], is_1904: str = "false"
) -> TypedExpression:
    """Translate a formula, given one operand per ``OPERAND_PATTERN`` match. Return ``ERROR_VALUE`` if unsupported."""
    return FormulaTranslator(operands, is_1904).of(formula)


def parse_literal(token: str) -> TypedExpression:
    """Parse a quoted string or numeric literal."""
    if token.startswith('"'):
        return TypedExpression("text", literal(token[1:-1].replace('""', '"')))
    return TypedExpression("number", f"double('{token}')")


def result(value: str) -> str:
    """Convert a variant struct to a ``RESULT_SCHEMA`` struct."""
    is_number = f"coalesce({value}.rank, 0) = 0 AND abs({value}.number) < double('inf')"
    text = f"IF({value}.rank = 2, upper(string({value}.number != 0)), {value}.text)"
    return (
        f"struct(IF({is_number}, {value}.number + 0D, NULL) AS number, {text} AS text)"
    )


def is_resolved(formula_result: str) -> str:
    """Check whether a ``RESULT_SCHEMA`` struct contains a number or text."""
    return f"({formula_result}.number IS NOT NULL OR {formula_result}.text IS NOT NULL)"


def is_referenceable(formula_result: str) -> str:
    """Check whether other formulas can reference a ``RESULT_SCHEMA`` value: it must be a number or an empty string."""
    return f"({formula_result}.number IS NOT NULL OR {formula_result}.text <=> '')"


def shape(formula: str) -> str:
    """Normalize a formula column by replacing operands with placeholders. Unsupported formulas become empty strings."""
    normalized = formula
    for pattern, placeholder in (
        (_STRING_PATTERN, ' "" '),
        (_CELL_REF_PATTERN, " A1 "),
        (_NUMBER_PATTERN, " 0 "),
    ):
        normalized = (
            f"regexp_replace({normalized}, {literal(pattern)}, '{placeholder}')"
        )
    is_supported = matches_regex("plain", f'(?:""|A1|0|{_SYNTAX_TOKEN_PATTERN})++')
    return f"IF(length({formula}) > {MAX_FORMULA_LENGTH}, '', array_join(filter(array({normalized}), plain -> {is_supported}), ''))"


class FormulaTranslator:
    """Translates a formula to SQL, extracting deeply nested or reused subexpressions into precomputed ``steps``.

    This keeps the expression shallow and its size linear in the formula length. Typical formulas need no steps.
    """

    signs = _SYNTAX_TOKEN_PATTERN

    def __init__(
        self, operands: Sequence[TypedExpression], is_1904: str = "false"
    ) -> None:
        self.operands, self.is_1904 = operands, is_1904
        self.steps: list[str] = []
        self.step_name: str | None = None

    def of(self, formula: str) -> TypedExpression:
        """Translate ``formula`` using this translator's operands. Return ``ERROR_VALUE`` on failure."""
        operand_indices = count()
        template = OPERAND_PATTERN.sub(
            lambda _: f" _{next(operand_indices)} ", formula.replace("_", "?")
        ).upper()
        if not re.fullmatch(rf"(?:_[0-9]++|{self.signs})++", template):
            return ERROR_VALUE
        try:
            return self._whole(ast.parse(self._as_python(template), mode="eval").body)
        except (SyntaxError, LookupError, RecursionError, MemoryError):
            return ERROR_VALUE

    def in_columns(
        self, formula: str, prefix: str
    ) -> tuple[TypedExpression, dict[str, str]]:
        """Return the translated formula and the intermediate columns to add first, in order, named with ``prefix``.

        Spark generates code for columns but interprets inline steps, so only long formulas keep their steps inline.
        """
        translator = type(self)(self.operands, self.is_1904)
        translator.step_name = f"{prefix}{{}}"
        value = translator.of(formula)
        if value is ERROR_VALUE or len(translator.steps) > MAX_STEP_COLUMNS:
            return self.of(formula), {}
        return value, {
            translator.step_name.format(index): sql
            for index, sql in enumerate(translator.steps)
        }

    def _as_python(self, template: str) -> str:
        """Convert a formula template to Python syntax by rewriting ``=``, ``<>`` and empty arguments."""
        template = re.sub("(?<![<>])=", "==", " ".join(template.split())).replace(
            "<>", "!="
        )
        return re.sub(r",(?= ?[,)])", ",None", template)

    def _whole(self, node: ast.expr) -> TypedExpression:
        value = self._value(node)
        if self.step_name or not self.steps:
            return value
        cases = " ".join(
            f"WHEN {index} THEN {sql}"
            for index, sql in enumerate([*self.steps, value.as_any()])
        )
        merge_sql = f"(taken, step) -> concat(taken, array(CASE step {cases} END))"
        last_index = len(self.steps)
        return TypedExpression(
            "any",
            f"aggregate(sequence(0, {last_index}), CAST(array() AS array<{_VARIANT_SCHEMA}>), {merge_sql})[{last_index}]",
        )

    def _value(self, node: ast.expr) -> TypedExpression:
        match node:
            case ast.Name("TRUE" | "FALSE" as bool_literal):
                return TypedExpression("truth", bool_literal)
            case ast.Name(name) if name.startswith("_"):
                return self.operands[int(name[1:])]
            case ast.Constant(None):
                return parse_literal("0")
            case ast.UnaryOp(operator, operand):
                return self._apply(
                    "number",
                    "(- {})" if isinstance(operator, ast.USub) else "{}",
                    self._number(operand),
                )
            case ast.BinOp() if type(node.op) in _ARITHMETIC_TEMPLATES:
                operations = []
                while (
                    isinstance(node, ast.BinOp)
                    and type(node.op) in _ARITHMETIC_TEMPLATES
                ):
                    operations.append(
                        (_ARITHMETIC_TEMPLATES[type(node.op)], node.right)
                    )
                    node = node.left
                acc = self._number(node)
                for template, right in reversed(operations):
                    acc = self._apply("number", template, acc, self._number(right))
                return acc
            case ast.Compare(left, operators, comparators):
                acc = self._value(left)
                for operator, comparator in zip(operators, comparators):
                    acc = self._compared(
                        acc,
                        _COMPARISON_OPERATORS[type(operator)],
                        self._value(comparator),
                    )
                return acc
            case ast.Call(ast.Name("IF"), [condition, then, *otherwise], []) if (
                len(otherwise) <= 1
            ):
                return self._chosen(
                    self._number(condition),
                    *map(self._value, [then, *(otherwise or [ast.Name("FALSE")])]),
                )
            case ast.Call(ast.Name("TEXT"), [serial, date_format], []):
                return self._weekday(
                    self._flat(self._number(serial)).sql,
                    self._flat(self._value(date_format)).as_any(),
                )
        raise SyntaxError

    def _number(self, node: ast.expr) -> TypedExpression:
        if (value := self._value(node)).kind in ("text", "any"):
            return TypedExpression("number", self._flat(value).as_number(), 1)
        return value._replace(kind="number", sql=value.as_number())

    def _compared(
        self, left: TypedExpression, operator: str, right: TypedExpression
    ) -> TypedExpression:
        """Compare two values, ignoring case. An empty cell is coerced to the other operand's type: 0, "" or FALSE."""
        if {left.kind, right.kind} <= {"number", "cell"}:
            operands = (
                operand._replace(sql=operand.as_number()) for operand in (left, right)
            )
            return self._apply("truth", f"({{}} {operator} {{}})", *operands)
        lhs = self._flat(left).as_any()
        rhs = self._flat(right).as_any()
        sort_key = "struct(coalesce({0}.rank, {1}.rank, 0), coalesce({0}.number, 0D), lower(coalesce({0}.text, '')))".format
        both_resolved = f"{is_resolved(lhs)} AND {is_resolved(rhs)}"
        return TypedExpression(
            "truth",
            f"IF({both_resolved}, {sort_key(lhs, rhs)} {operator} {sort_key(rhs, lhs)}, NULL)",
            2,
        )

    def _chosen(
        self,
        condition: TypedExpression,
        then: TypedExpression,
        otherwise: TypedExpression,
    ) -> TypedExpression:
        if then.kind != otherwise.kind or then.kind == "cell":
            then, otherwise = (
                TypedExpression("any", branch.as_any(), branch.height)
                for branch in (then, otherwise)
            )
        return self._apply(
            then.kind, "array({}, {})[int({} != 0)]", otherwise, then, condition
        )

    def _weekday(self, serial: str, date_format: str) -> TypedExpression:
        day_name = f"array({to_sql_literals(WEEKDAYS)})[(int({serial}) + IF({self.is_1904}, {DAYS_1900_TO_1904}, 0) + 5) % 7]"
        is_valid = f"lower({date_format}.text) = 'dddd' AND {serial} >= 0 AND {serial} < {MAX_DATE_SERIAL + 1}"
        return TypedExpression("text", f"IF({is_valid}, {day_name}, NULL)", 2)

    def _apply(
        self, kind: str, template: str, *args: TypedExpression
    ) -> TypedExpression:
        args = [
            self._flat(arg) if arg.height >= MAX_EXPRESSION_DEPTH else arg
            for arg in args
        ]
        return TypedExpression(
            kind,
            template.format(*(arg.sql for arg in args)),
            1 + max(arg.height for arg in args),
        )

    def _flat(self, value: TypedExpression) -> TypedExpression:
        if not value.height:
            return value
        if self.step_name:
            self.steps.append(value.sql)
            return TypedExpression(
                value.kind, self.step_name.format(len(self.steps) - 1)
            )
        self.steps.append(value.as_any())
        accessor = {
            "number": "{}.number",
            "text": "{}.text",
            "truth": "({}.number != 0)",
            "any": "{}",
        }[value.kind]
        return TypedExpression(
            value.kind, accessor.format(f"taken[{len(self.steps) - 1}]")
        )
