"""Evaluate formulas in finished workbooks that have no cached result from a spreadsheet application.

Every cell may hold a different formula, but with operands normalized, most reduce to a few patterns (``shapes``).
Spark tokenizes the formulas, each distinct pattern is translated once, and one projection evaluates all rows without
a shuffle. Dependencies within a row are resolved by iterating to a fixed point.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from spotledger.functions import cell_formulas
from spotledger.functions.cell_formulas import (
    ERROR_VALUE,
    OPERAND_PATTERN,
    RESULT_SCHEMA,
    TypedExpression,
)
from spotledger.functions.text import literal, to_sql_literals
from spotledger.operators.frames import extend, filter_without_pushdown, total
from spotledger.workspace import stage

SHAPES_PER_PASS = 200


def evaluate_unsaved_formulas(rows: DataFrame) -> DataFrame:
    """Evaluate each row's ``unsaved`` formulas and store the results in ``cells`` with status ``calculated``.

    If there are too many patterns for one query plan, rows are processed in several passes, most common patterns first.
    """
    shapes_expr = f"transform(unsaved, cell -> {cell_formulas.shape('cell.formula')})"
    pending = extend(rows, shapes=shapes_expr)
    evaluated_dfs = []
    while True:
        selected_shapes, is_last_pass = _most_common_formula_patterns(pending)
        if is_last_pass:
            return reduce(
                DataFrame.union,
                evaluated_dfs,
                _evaluate_formula_patterns(pending, selected_shapes).select(
                    rows.columns
                ),
            )
        is_covered = f"forall(shapes, shape -> shape IN ({to_sql_literals(selected_shapes)})) IS NOT FALSE"
        evaluated_dfs.append(
            stage(
                _evaluate_formula_patterns(
                    filter_without_pushdown(pending, is_covered), selected_shapes
                ).select(rows.columns),
                "calculated",
            )
        )
        pending = stage(
            filter_without_pushdown(pending, f"NOT ({is_covered})"), "rarer-formulas"
        )


def _most_common_formula_patterns(rows: DataFrame) -> tuple[list[str], bool]:
    """Return the patterns in the most frequent per-row pattern sets, and whether every set was included."""
    shape_set_counts = total(
        rows.filter("unsaved IS NOT NULL"),
        ["array_sort(array_distinct(shapes)) AS shapes"],
        size="count(*)",
    )
    top_shape_sets = shape_set_counts.orderBy(
        shape_set_counts["size"].desc(), "shapes"
    ).take(SHAPES_PER_PASS + 1)
    selected_shapes = {}
    for shape_set in top_shape_sets:
        if len(selected_shapes) >= SHAPES_PER_PASS:
            return list(selected_shapes), False
        selected_shapes |= dict.fromkeys(shape_set.shapes)
    return list(selected_shapes), len(top_shape_sets) <= SHAPES_PER_PASS


def _evaluate_formula_patterns(rows: DataFrame, shapes: list[str]) -> DataFrame:
    if not shapes:
        return rows
    rows = extend(
        rows, all_cells="concat(cells, spare_cells)", open_columns="unsaved.column"
    )
    formula = f"(shape, {_operands_expr('cell')} AS operands)"
    rows = extend(
        rows, formulas=f"zip_with(unsaved, shapes, (cell, shape) -> {formula})"
    )

    next_results = f"zip_with(state.known, formulas, (known, cell) -> coalesce(known, {_formula_result_expr('cell', shapes)}))"
    initial_results = f"array_repeat(CAST(NULL AS {RESULT_SCHEMA}), size(formulas))"
    results = f"""aggregate(formulas, ({initial_results} AS known, CAST(NULL AS array<{RESULT_SCHEMA}>) AS before),
        (state, turn) -> IF(state.known <=> state.before, state, ({next_results} AS known, state.known AS before))).known"""
    cell_results = "transform(slice(columns, 1, size(cells)), own -> get(results, int(array_position(open_columns, own)) - 1))"
    calculated_cell = "(string(found.number) AS number, nullif(found.text, '') AS text, 'calculated' AS status, cell.style)"
    cells = f"zip_with(cells, {cell_results}, (cell, found) -> IF({cell_formulas.is_resolved('found')}, {calculated_cell}, cell))"
    # Reference results twice, or the optimizer would inline it into the lambda and recompute it for every cell.
    return extend(
        extend(rows, results=results),
        cells=f"IF(results IS NULL, cells, coalesce({cells}, cells))",
    )


def _operands_expr(cell: str) -> str:
    """Build SQL that resolves each operand to a ``number``, ``text`` or the ``source`` index of an unsaved formula.

    ``is_blocked`` is true if the operand references a text cell or another row.
    """
    letters = "regexp_extract_all(upper(token), '[A-Z]', 0)"
    column_index = f"aggregate({letters}, 0, (so_far, letter) -> so_far * 26 + ascii(letter) - ascii('A') + 1) - 1"
    is_address = "token RLIKE '^[$A-Za-z]'"
    expected_row = f"IF(token RLIKE '[$][0-9]', file_row, {cell}.row)"
    parsed = f"""transform(regexp_extract_all({cell}.formula, {literal(OPERAND_PATTERN.pattern)}, 0), token -> (
        IF(token RLIKE '^[0-9.]', double(token), NULL) AS number,
        IF(startswith(token, '"'), replace(substring(token, 2, length(token) - 2), '""', '"'), NULL) AS text,
        IF({is_address}, {column_index} + IF(startswith(token, '$'), 0, {cell}.shift), NULL) AS column,
        IF({is_address}, int(regexp_extract(token, '[0-9]+', 0)) != {expected_row}, false) AS is_elsewhere))"""
    referenced_cell = "get(all_cells, int(array_position(columns, operand.column)) - 1)"
    return f"""transform({parsed}, operand -> (
        coalesce(operand.number, try_cast({referenced_cell}.number AS double)) AS number,
        operand.text,
        int(array_position(open_columns, operand.column)) - 1 AS source,
        operand.is_elsewhere OR coalesce({referenced_cell}.text, '') != '' AS is_blocked))"""


def _formula_result_expr(cell: str, shapes: list[str]) -> str:
    """Build SQL for a formula's result, which is null while any operand is unavailable."""
    source_result = "state.known[operand.source]"
    is_unavailable = f"operand.is_blocked OR IF(operand.source >= 0, NOT {cell_formulas.is_referenceable(source_result)}, false)"
    numbers = f"transform({cell}.operands, operand -> IF(operand.source >= 0, {source_result}.number, operand.number))"
    cases = " ".join(
        f"WHEN {literal(shape)} THEN {_translate_formula(shape, cell).as_any()}"
        for shape in shapes
    )
    values = f"transform(array({numbers}), numbers -> CASE {cell}.shape {cases} ELSE {ERROR_VALUE.as_any()} END)"
    result = f"transform({values}, value -> {cell_formulas.result('value')})[0]"
    return f"IF(exists({cell}.operands, operand -> {is_unavailable}), NULL, {result})"


def _translate_formula(shape: str, cell: str) -> TypedExpression:
    operands = [
        (
            TypedExpression("text", f"get({cell}.operands, {index}).text")
            if match[0].startswith('"')
            else TypedExpression(
                "cell" if match[2] else "number", f"get(numbers, {index})"
            )
        )
        for index, match in enumerate(OPERAND_PATTERN.finditer(shape))
    ]
    return cell_formulas.translate(shape, operands, "is_1904")
