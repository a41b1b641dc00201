"""Tests for evaluating spreadsheet formulas in Spark. All workbooks are synthetic test data."""

import csv
import operator
import random
from decimal import Decimal

import pytest
from spotledger.operators import unsaved_formulas
from spotledger.operators.run_sheet import SheetOptions
from spotledger.plans import views
from spotledger.plans.conversion.exports import convert_exports
from spotledger.plans.ledger.workbooks import freeze_workbook_formulas
from spotledger.sinks.workbook_template import load_template, build_plain_workbook
from spotledger.sources.tables import Tables
from tests.comparing import sorted_rows
from tests.samples import (
    make_delivery,
    entry,
    make_export_text,
    make_spot,
    template,
    write_tables,
)
from tests.test_delivered_files import save_workbook
from tests.test_finished_workbooks import row

# @ is a placeholder for the formula's row number. Column A holds 3, B is empty and C holds a string.
FORMULAS = {
    "(20+5)/0.5": 50,
    "-A@+B@*2": -3,
    "B@": 0,
    "a$@*1e1+007": 37,
    'IF(A@*2>=6,"L""","S")': 'L"',
    "A@<>3": False,
}
FORMULAS |= {
    'IF(B@="","none",1/B@)': "none",
    "IF(A@=4,1)": False,
    'TEXT(61.9,"DDDD")': "Thursday",
    '"a"="A"': True,
}
FORMULAS |= {
    "IF(A@=4,1,)": 0,
    '"2"*$A@': 6,
    "1<2=TRUE": True,
    '9<"1"': True,
    'TEXT(B@,"dddd")': "Saturday",
}
FORMULAS |= {
    '"${x} _0 \\ A1 \'"': "${x} _0 \\ A1 '",
    "1-2-3-4-5*6/4-7": -22.5,
    "+".join(["A@"] * 400): 1200,
}
FORMULAS |= {"TRUE+1": 2, "ZZ@+1": 1, "-" * 999 + "1": None}
FORMULAS |= {
    "IF(A@=0,0," * 64 + '"deep"' + ")" * 64: "deep",
    "IF(" * 64 + "A@" + ',1,"no")' * 64: 1,
}
FORMULAS |= dict.fromkeys(
    [
        "A1",
        "1/B@",
        "SUM(A@)",
        "A@:B@",
        "X!A@",
        "#REF!-A@",
        "2^3",
        "2**3",
        '"a"&"b"',
        "1+",
        "",
    ]
)
FORMULAS |= dict.fromkeys(
    [
        'TEXT(A@,"ddd")',
        '"a"*2',
        "1e308*10",
        "__import__('os')",
        "(" * 500 + "1" + ")" * 500,
    ]
)
FORMULAS |= dict.fromkeys(
    ["C@", "A$1", "D@", "1.2.3", "1 2", "(1,2)", "IF(1/0,1,2)", 'TEXT(-1,"dddd")']
)


def run_freeze_formulas(spark, folder, rows):
    """Return each formula's (status, value), keyed by (row number, column name)."""
    content = save_workbook(folder / "a.xlsx", "".join(rows)).read_bytes()
    tables = write_tables(
        folder, workbook_files=[{"sheet_file": "a.xlsx", "content": content}]
    )
    results = freeze_workbook_formulas(spark, tables).collect()
    return {
        (row_no, column): (status, text if value is None else value)
        for _, row_no, column, status, value, text in results
    }


def calculated(spark, folder, formulas):
    rows = (
        row(3, None, "text", "=" + formula.replace("@", str(i)))
        for i, formula in enumerate(formulas, 2)
    )
    results = run_freeze_formulas(
        spark, folder, [row("Other", "Line", "Media", "Format"), *rows]
    )
    return {
        formula: results[row_no, "spot_format"]
        for row_no, formula in enumerate(formulas, 1)
    }


def outcome(value):
    return "unresolved" if value is None else "calculated", (
        str(value).upper() if isinstance(value, bool) else value
    )


def generate_random_formula(rng, depth):
    """Return a random formula and its expected value, which is None if it cannot be evaluated."""
    if not depth:
        return rng.choice(
            [("A@", 3.0), ("B@", 0.0), ("2.5", 2.5), ("-1", -1.0), ("7", 7.0)]
        )
    (a, x), (b, y), (c, z) = (
        generate_random_formula(rng, rng.randrange(depth)) for _ in range(3)
    )
    arithmetic_ops = {
        "+": operator.add,
        "-": operator.sub,
        "*": operator.mul,
        "/": lambda x, y: x / y if y else None,
    }
    comparison_ops = {
        "<": operator.lt,
        ">=": operator.ge,
        "=": operator.eq,
        "<>": operator.ne,
    }
    if (op := rng.choice([*arithmetic_ops, *comparison_ops])) in arithmetic_ops:
        return f"({a}{op}{b})", None if None in (x, y) else arithmetic_ops[op](x, y)
    return f"IF({a}{op}{b},{c},9)", (
        None if None in (x, y) else z if comparison_ops[op](x, y) else 9.0
    )


def test_formulas_match_spreadsheet_results_or_stay_unresolved(spark, tmp_path):
    assert calculated(spark, tmp_path, FORMULAS) == {
        formula: outcome(value) for formula, value in FORMULAS.items()
    }


def test_many_formula_shapes_are_evaluated_in_multiple_passes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(unsaved_formulas, "SHAPES_PER_PASS", 60)
    formulas = dict(
        generate_random_formula(random.Random(seed), 4) for seed in range(150)
    )
    assert calculated(spark, tmp_path, formulas) == {
        formula: outcome(value) for formula, value in formulas.items()
    }


def test_formula_dependencies_resolve_regardless_of_column_order(spark, tmp_path):
    shared_cells = (
        '<c><f t="shared" si="0">B4+$D4</f></c>',
        '<c><f t="shared" si="0"/></c>',
    )
    rows = [
        row("Gross Rate", "Spot Value", "Notes", "Line"),
        row("=B2*2", "=C2*2", "=D2*2", "<c><f>0</f><v>1</v></c>"),
    ]
    rows += [
        row("=B3", "=C3", "=A3", "=1"),
        row(*shared_cells, 10, 100),
        row("=B5", '="text"', None, "=A5"),
    ]
    assert {
        cell_key: value
        for cell_key, (_, value) in run_freeze_formulas(spark, tmp_path, rows).items()
    } == {
        **{(1, "gross_rate"): 8, (1, "spot_value"): 4, (1, "line"): 1},
        **{(2, "gross_rate"): None, (2, "spot_value"): None, (2, "line"): 1},
        **{(3, "gross_rate"): 210, (3, "spot_value"): 110},
        **{(4, "gross_rate"): None, (4, "spot_value"): "text", (4, "line"): None},
    }


def test_conversion_evaluates_template_formulas_without_python_udfs(
    spark, tmp_path, capsys
):
    files = [make_delivery(1, "a.csv", make_export_text([make_spot(importo2="10")]))]
    tables = write_tables(
        tmp_path, export_files=files, raw_spots=[make_spot()], order_terms=[entry()]
    )
    options = SheetOptions(template=build_plain_workbook(29, {17: "P2/4"}))
    assert sorted_rows(
        convert_exports(spark, tables, options=options), "spot_value"
    ) == [(Decimal("2.5"),)]
    views.landed_run_sheet(Tables(spark, tables), options).explain()
    assert "Python" not in (plan := capsys.readouterr().out) and "Arrow" not in plan


def test_load_template_expands_shared_formulas(tmp_path):
    row_xml = row(
        '<c><f t="shared" si="0">Z2+$C2+"A2"</f></c>',
        '<c><f t="shared" si="0"/></c>',
        number=2,
    )
    formulas = load_template(
        save_workbook(tmp_path / "a.xlsx", row_xml).read_bytes(), {}
    ).formulas
    assert formulas == {0: 'Z2+$C2+"A2"', 1: 'AA2+$C2+"A2"'}
