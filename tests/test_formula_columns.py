"""Tests for compiling template formulas to Spark columns and for rounding amounts without string formatting."""

import math
import random
from decimal import ROUND_HALF_UP, Context, Decimal

import pyarrow as pa

from spotledger.functions.cells import to_display_decimal
from spotledger.operators.template_formulas import RowFormulas
from tests.comparing import sorted_rows
from tests.test_scale import get_query_plan


def test_nested_formulas_avoid_interpreted_evaluation_and_whole_stage_codegen(
    spark, capsys
):
    sheet_df = spark.range(1, 3).selectExpr("id AS sheet_row", "id AS gross_rate")
    formulas = RowFormulas(
        ["Gross Rate", "One", "Two"], {1: "((((A2+1)*2+1)*2+1)*2+1)*2", 2: "B2-A2"}
    )
    results_df = formulas.with_results(sheet_df).selectExpr(
        "sheet_row", "result_1.number AS one", "result_2.number AS two"
    )
    plan = get_query_plan(results_df, capsys, "simple")
    assert "aggregate(" not in plan and not any(
        "*(" in line and "rank" in line for line in plan.splitlines()
    )
    assert sorted_rows(results_df) == [(1, 46, 45), (2, 62, 60)]


def test_amounts_near_short_decimals_round_to_15_significant_digits(spark):
    rng = random.Random(1)
    short_decimals = [
        rng.randrange(-(10**digits), 10**digits) / 10**6
        for digits in range(1, 17)
        for _ in range(30)
    ]
    short_decimals += [1.0, 9.999999, 999999999.999999]
    numbers = [
        x + ulps * math.ulp(x) for x in short_decimals if x for ulps in range(-6, 7)
    ]
    amount_exprs = (
        f"{to_display_decimal('x', sql_type)} AS {sql_type[:3]}"
        for sql_type in ("double", "decimal(38,24)")
    )
    for number, as_double, as_decimal in (
        spark.createDataFrame(pa.table({"x": numbers}))
        .selectExpr("x", *amount_exprs)
        .collect()
    ):
        expected = Context(15, ROUND_HALF_UP).plus(Decimal(repr(number)))
        assert (as_double, as_decimal) == (float(expected), expected)
