"""Tests for the per-row work in combining workbooks: evaluating formulas and reading back styles."""

from spotledger.operators.unsaved_formulas import evaluate_unsaved_formulas
from tests.test_scale import get_query_plan


def test_formulas_are_evaluated_once_per_row_not_per_cell(spark, capsys):
    rows_df = spark.range(1).selectExpr(
        "transform(array(string(id + 4), NULL), number -> (number, '' AS text, '' AS status, 0 AS style)) AS cells",
        "array((1 AS column, concat('A2*', id + 2) AS formula, 2 AS row, 0 AS shift)) AS unsaved",
        "slice(cells, 1, 0) AS spare_cells",
        "array(0, 1) AS columns",
        "2 AS file_row",
        "false AS is_1904",
    )
    evaluated_df = evaluate_unsaved_formulas(rows_df.localCheckpoint())
    assert " AS results#" in get_query_plan(evaluated_df, capsys)
    assert [cell.number for cell in evaluated_df.first().cells] == ["4", "8.0"]
