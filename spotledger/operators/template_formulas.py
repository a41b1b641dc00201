"""Evaluate workbook template formulas for all spots as run sheet columns.

Each formula is translated once into a few column expressions. These are added in dependency order, one projection
per level, so a formula may reference any column. Formulas left over at the end depend on a circular reference.
No shuffle is required.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotledger.functions import cell_formulas
from spotledger.functions.cell_formulas import (
    ERROR_VALUE,
    OPERAND_PATTERN,
    RESULT_SCHEMA,
    FormulaTranslator,
    TypedExpression,
)
from spotledger.functions.cell_functions import (
    ExtendedFormulaTranslator,
    formula_cell,
    expand_ranges,
    text_cell,
)
from spotledger.functions.cells import (
    column_index_to_letters,
    to_display_decimal,
    to_cell_number,
    cast_cell_value,
)
from spotledger.functions.text import literal
from spotledger.operators.formulas import PROTECTED_COLUMNS
from spotledger.operators.frames import extend, extend_with_codegen_barrier
from spotledger.schemas import MONEY_COLUMNS, SHEET_LAYOUT, STORED_SHEET_SCHEMA
from spotledger.sources import workbook_parts

_TEMP_COLUMN_PATTERN = re.compile(r"\b(?:step_\d+|value|result)_\d+\b")


class RowFormulas:
    """The row-2 formulas of a ``template``, for a workbook with the given column ``labels``. Indexes are zero-based.

    ``own`` holds the template's formulas outside the protected columns. ``formulas`` adds two built-in ones: End Date
    copies Air Date, and Broker Fees references the gross rate, which is later multiplied by the order's agency fee.

    If ``extended`` is set, formulas may also read text cells and use the functions in ``cell_functions``.
    """

    def __init__(
        self, labels: Sequence[str], template: Mapping[int, str], extended: bool = False
    ) -> None:
        by_label = {column.label: column for column in SHEET_LAYOUT}
        self.labels, self.extended = labels, extended
        self.columns = {
            index: by_label[label]
            for index, label in enumerate(labels)
            if label in by_label
        }
        self.names = {index: column.name for index, column in self.columns.items()}
        self.places = {name: index for index, name in reversed(self.names.items())}
        self.addresses = {
            name: f"{column_index_to_letters(index)}2"
            for name, index in self.places.items()
        }
        self.own = {
            index: formula
            for index, formula in sorted(template.items())
            if index < len(labels) and self.names.get(index) not in PROTECTED_COLUMNS
        }
        built_in = {
            "end_date": self.addresses.get("air_date"),
            "broker_fees": self.addresses.get("gross_rate"),
        }
        self.formulas = self.own | {
            index: built_in[name]
            for index, name in self.names.items()
            if built_in.get(name)
        }

    def with_results(self, sheet: DataFrame) -> DataFrame:
        """Add each spot's worksheet row number as ``file_row``, and a ``result_<index>`` column per formula."""
        sheet = extend(
            sheet, file_row=f"(sheet_row - 1) % {workbook_parts.WORKSHEET_ROWS - 1} + 2"
        )
        pending = {
            index: set(
                map(
                    _operand_column_index,
                    OPERAND_PATTERN.finditer(self._spelt_out(index)),
                )
            )
            for index in self.formulas
        }
        columns = {}
        while ready := [
            index
            for index, dependencies in pending.items()
            if dependencies.isdisjoint(pending)
        ]:
            for index in ready:
                value, steps = self._value(index)
                columns |= steps | {
                    f"value_{index}": value,
                    f"result_{index}": cell_formulas.result(f"value_{index}"),
                }
            pending = {
                index: dependencies
                for index, dependencies in pending.items()
                if index not in ready
            }
        for projection in _group_into_projections(columns):
            sheet = extend_with_codegen_barrier(sheet, "sheet_row", **projection)
        return extend(
            sheet,
            **{
                f"result_{index}": f"CAST(NULL AS {RESULT_SCHEMA})" for index in pending
            },
        )

    def fill(self, sheet: DataFrame) -> DataFrame:
        """Populate a stored sheet's formula columns with their results, cast to each column's type.

        A formula that can't be evaluated yields null and is listed in the row's ``unresolved`` column.
        """
        values = {}
        for index in self.formulas.keys() & self.places.values():
            (_, name, data_type), result_col = self.columns[index], f"result_{index}"
            value = (
                to_display_decimal(f"{result_col}.number", data_type)
                if name in MONEY_COLUMNS
                else cast_cell_value(result_col, data_type)
            )
            values[name] = value
        values["end_date"] = values.get("air_date", "air_date")
        resolved_checks = {
            index: cell_formulas.is_resolved(f"result_{index}")
            for index in sorted(self.formulas)
        }
        failures = ", ".join(
            f"IF({check}, NULL, {self._description(index)})"
            for index, check in resolved_checks.items()
        )
        unresolved_expr = f"IF(array_min(array({', '.join(resolved_checks.values())})), array(), array_compact(array({failures})))"
        values["unresolved"] = (
            f"CAST({unresolved_expr if resolved_checks else 'array()'} AS {STORED_SHEET_SCHEMA['unresolved']})"
        )
        # Pack the passthrough columns into a struct so each projection copies them as a single value.
        passthrough_cols = [
            name for name in sheet.columns if name not in (*values, "sheet_row")
        ]
        evaluated = self.with_results(
            sheet.withColumn("_kept", F.struct(*passthrough_cols))
        )
        filled = extend_with_codegen_barrier(evaluated, "sheet_row", **values)
        return filled.withColumns(
            {name: F.col("_kept")[name] for name in passthrough_cols}
        ).select(sheet.columns)

    def is_commission(self, index: int) -> bool:
        """Return whether the column is Broker Fees, whose formula applies only to agency orders."""
        return self.names.get(index) == "broker_fees"

    def _description(self, index: int) -> str:
        formula = literal(self.formulas[index])
        formula = (
            f"concat({formula}, '*', agency_fee)"
            if self.is_commission(index)
            else formula
        )
        return f"struct({literal(self.labels[index])} AS label, {formula} AS formula)"

    def _spelt_out(self, index: int) -> str:
        return (
            expand_ranges(self.formulas[index], len(self.labels))
            if self.extended
            else self.formulas[index]
        )

    def _value(self, index: int) -> tuple[str, dict[str, str]]:
        """Return a formula's SQL expression and its intermediate columns.

        The value is null where a spreadsheet might produce a result that can't be determined here. ``IFERROR`` never
        replaces that null.
        """
        formula = self._spelt_out(index)
        operands = [self._operand(match) for match in OPERAND_PATTERN.finditer(formula)]
        translator = (
            ExtendedFormulaTranslator if self.extended else FormulaTranslator
        )([operand for operand, _ in operands])
        value, steps = translator.in_columns(formula, f"step_{index}_")
        conditions = dict.fromkeys(
            [str(value is not ERROR_VALUE), *(condition for _, condition in operands)]
        )
        can_evaluate = f"least(true, {', '.join(conditions)})"
        if self.is_commission(index):
            commission = (
                f"IF({can_evaluate}, {value.as_number()} * double(agency_fee), NULL)"
            )
            return (
                TypedExpression(
                    "number", f"IF(agency_fee IS NULL, 0D, {commission})"
                ).as_any(),
                steps,
            )
        return f"IF({can_evaluate}, {value.as_any()}, NULL)", steps

    def _operand(self, match: re.Match) -> tuple[TypedExpression, str]:
        """Return an operand's expression and a predicate that it is readable and references no other row."""
        if (index := _operand_column_index(match)) is None:
            return cell_formulas.parse_literal(match[0]), "true"
        is_same_row = f"{'file_row' if match[3] else 2} = {int(match[4])}"
        if index in self.formulas and self.extended:
            return (
                formula_cell(f"value_{index}"),
                f"{is_same_row} AND value_{index} IS NOT NULL",
            )
        if index in self.formulas:
            return (
                TypedExpression("cell", f"result_{index}.number"),
                f"{is_same_row} AND {cell_formulas.is_referenceable(f'result_{index}')}",
            )
        if index in self.columns and (number := to_cell_number(self.columns[index])):
            return TypedExpression("cell", f"double({number})"), is_same_row
        if index in self.names and self.extended:
            return text_cell(self.names[index]), is_same_row
        return (
            TypedExpression("cell", "double(NULL)"),
            f"{is_same_row} AND coalesce({self.names.get(index, 'NULL')}, '') = ''",
        )


def _group_into_projections(columns: Mapping[str, str]) -> list[dict[str, str]]:
    """Group topologically sorted columns into the fewest projections their dependencies allow."""
    depths, projections = {}, {}
    for name, sql in columns.items():
        depths[name] = 1 + max(
            (
                depths.get(dependency, 0)
                for dependency in _TEMP_COLUMN_PATTERN.findall(sql)
            ),
            default=0,
        )
        projections.setdefault(depths[name], {})[name] = sql
    return list(projections.values())


def _operand_column_index(operand: re.Match) -> int | None:
    return workbook_parts.column_number(operand[2].upper()) if operand[2] else None
