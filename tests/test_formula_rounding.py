"""Tests that rounding in template formulas evaluates each intermediate value only once."""

from spotledger.functions.cell_formulas import TypedExpression, parse_literal
from spotledger.functions.cell_functions import ExtendedFormulaTranslator


def test_roundup_applies_display_precision_once_before_and_once_after(spark):
    roundup_expr = ExtendedFormulaTranslator(
        [TypedExpression("number", "x"), parse_literal("2")]
    ).of("ROUNDUP(A2,2)")
    assert roundup_expr.sql.count("format_string") == 2
    numbers_df = spark.sql("SELECT explode(array(1.1D, -1.101D, 1D / 3, NULL)) AS x")
    assert [
        row[0] for row in numbers_df.selectExpr(f"{roundup_expr.sql}.number").collect()
    ] == [1.1, -1.11, 0.34, None]
