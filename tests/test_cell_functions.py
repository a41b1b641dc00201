"""Tests for extended template formulas and new template previews. All templates and spots are synthetic test data."""

import csv
import random
from datetime import date, timedelta
from decimal import ROUND_DOWN, ROUND_HALF_UP, ROUND_UP, Decimal

import pyarrow as pa
import pytest
from spotledger.operators.template_formulas import RowFormulas
from spotledger.workspace import stage
from tests.samples import template

LABELS = ["Gross Rate", "Air Date", "Program", "Media", "Line"]
# Values for cells A2:E2. The date is a Friday, with Excel serial number 45,723.
INPUT_ROW_SQL = "SELECT 12.5D AS gross_rate, DATE'2025-03-07' AS air_date, 'Late News' AS program, '' AS media, 3L AS line"

NUMERIC_CASES = {
    "ROUND(1.005,2)": 1.01,
    "ROUND(-A2,0)": -13,
    "ROUND(1250,-2)": 1300,
    "ROUNDUP(0.1+0.2,1)": 0.3,
}
NUMERIC_CASES |= {
    "A2*20%": 2.5,
    "-(1+1)%": -0.02,
    "INT(-0.3)": -1,
    "MOD(-7,E2)": 2,
    "MOD(7,-3)": -2,
    "ABS(-E2)": 3,
}
NUMERIC_CASES |= {
    "POWER(2,E2)": 8,
    'VALUE("4")': 4,
    "SUM(A2:E2)": 45738.5,
    'sum($E2:c2,"2",TRUE)': 6,
    "MIN(C2:D2)": 0,
}
NUMERIC_CASES |= {
    "AVERAGE(A2,C2:E2)": 7.75,
    "MAX(A2*2,E2,SUM(A2,1))": 25,
    "SUM(ZY2:ZZ2)": 0,
    '("1"&"2")+1': 13,
}

TEXT_CASES = {
    "+C2": "Late News",
    'C2&D2&"/"&A2&(1<2)': "Late News/12.5TRUE",
    '0.1+0.2&""': "0.3",
    "LEN(C2)": 9,
}
TEXT_CASES |= {
    "LEFT(C2)": "L",
    "RIGHT(C2,E2+1)": "News",
    "MID(C2,2,99)": "ate News",
    "UPPER(LEFT(C2,4))": "LATE",
}
TEXT_CASES |= {
    'TRIM("  a   b ")': "a b",
    'SUBSTITUTE(LOWER(C2),"e","{0}")': "lat{0} n{0}ws",
    'FIND("e",C2,5)': 7,
}
TEXT_CASES |= {
    'CONCATENATE("A2:B2 5%",E2)': "A2:B2 5%3",
    'TEXT(1234.565,"$#,##0.00")': "$1,234.57",
    'TEXT(E2,"000")': "003",
}

LOGICAL_CASES = {
    'IF(C2="late news",0,A2)': 0,
    "AND(A2>1,C2,D2)": "TRUE",
    "OR(A2<1,FALSE)": "FALSE",
    "NOT(D2)": "TRUE",
}
LOGICAL_CASES |= {
    "ISBLANK(D2)": "TRUE",
    "ISBLANK(1/0)": "FALSE",
    "ISTEXT(C2)": "TRUE",
    'ISNUMBER(SEARCH("NEWS",C2))': "TRUE",
}
LOGICAL_CASES |= {
    'ISNUMBER(FIND("NEWS",C2))': "FALSE",
    'IFERROR(A2/D2,"none")': "none",
    "IFERROR(C2*2,E2)": 3,
}
LOGICAL_CASES |= {"IFERROR(A2,0)": 12.5, 'E2&"x"="3X"': "TRUE"}

DATE_CASES = {
    "DATE(2025,15,-358)": 45723,
    "EDATE(B2-35,1)": 45716,
    'TEXT(B2,"ddd, d MMMM yy")': "Fri, 7 March 25",
}
DATE_CASES |= {
    'TEXT(D2,"dddd")': "Saturday",
    "WEEKDAY(B2)": 6,
    "WEEKDAY(B2,3)": 4,
    "WEEKDAY(B2,15)": 1,
}
DATE_CASES |= {"HOUR(1.75)": 18, "MINUTE(0.3)": 12}

# These return an error value in a spreadsheet and must not raise an exception in Spark.
ERROR_CASES = dict.fromkeys(
    [
        "MOD(A2,D2)",
        "POWER(-E2,0.5)",
        "LEFT(C2,-E2)",
        "MID(C2,0,1)",
        "SUM(A2,1/D2)",
        "AND(C2)",
    ]
)
ERROR_CASES |= dict.fromkeys(
    [
        "AVERAGE(C2:D2)",
        "YEAR(A2*1e30)",
        "DATE(E2,E2*7e8,1)",
        "DATE(2025,1,E2*7.158e8)",
        "C2+1",
    ]
)
ERROR_CASES |= dict.fromkeys(
    [
        "EOMONTH(B2,A2*1e8)",
        "WEEKDAY(B2,4)",
        "HOUR(-A2)",
        "ROUND(A2,-E2*400)",
        "RIGHT(C2,A2*1e99)",
    ]
)

# These are unsupported here but may be valid in a spreadsheet, so IFERROR must not return its fallback value.
UNSUPPORTED_CASES = [
    "A1",
    "SUM(A2:A3)",
    "SUM(A:A)",
    "A2:B2",
    "VLOOKUP(A2,X!A2:B2,2)",
    "2^2",
    "ROUND(A2)",
    "LEN()",
    "TODAY()",
]
UNSUPPORTED_CASES += [
    'TEXT(A2,"h:mm")',
    "TEXT(B2,C2)",
    'SEARCH("L*s",C2)',
    'SUBSTITUTE(C2,"e","",2)',
    "SUM(A2:ZZ2)",
]
UNSUPPORTED_CASES = dict.fromkeys(
    f"IFERROR({formula},0)" for formula in UNSUPPORTED_CASES
)


def evaluate_formulas(df, formulas, extended=True):
    """Evaluate the formulas in columns F onward and return one list of results per row, in input order."""
    formulas_by_index = dict(enumerate(formulas, len(LABELS)))
    evaluator = RowFormulas(
        [*LABELS, *("Own" for _ in formulas_by_index)], formulas_by_index, extended
    )
    result_df = evaluator.with_results(df.selectExpr("*", "1L AS sheet_row")).select(
        *(f"result_{i}" for i in formulas_by_index)
    )
    return [
        [cell and (cell.text if cell.number is None else cell.number) for cell in row]
        for row in result_df.collect()
    ]


@pytest.fixture(scope="module")
def cells(spark):
    """Materialize the input row to prevent constant folding by Spark."""
    return stage(spark.sql(INPUT_ROW_SQL), "cells")


@pytest.mark.parametrize(
    "expected",
    [
        NUMERIC_CASES,
        TEXT_CASES,
        LOGICAL_CASES,
        DATE_CASES,
        ERROR_CASES,
        UNSUPPORTED_CASES,
    ],
    ids=min,
)
def test_functions_match_spreadsheet_results_or_return_null(cells, expected):
    assert dict(zip(expected, evaluate_formulas(cells, expected)[0])) == expected


def test_references_propagate_strings_booleans_errors_and_unsupported_results(cells):
    precedents = ["LEFT(C2,4)", "A2>1", "1/D2", "NOW()", "D2"]
    dependents = {
        'F2&"!"': "Late!",
        "IF(G2,1,2)": 1,
        "SUM(F2:G2)": 0,
        "IFERROR(H2,7)": 7,
        "IFERROR(I2,7)": None,
    }
    dependents |= {"IF(G2,5,H2)": 5, 'J2&""': "0"}
    assert evaluate_formulas(cells, [*precedents, *dependents])[0][
        len(precedents) :
    ] == list(dependents.values())


def test_extended_formulas_return_null_when_disabled(cells):
    assert evaluate_formulas(
        cells, ["ROUND(A2,0)", "C2", '1&"a"', "A2*2"], extended=False
    ) == [[None, None, None, 25]]


def test_rounding_and_date_functions_match_python(spark):
    rng, epoch = random.Random(0), date(1899, 12, 30)
    amounts = [
        Decimal(rng.randrange(-(10**7), 10**7) * 5).scaleb(-3) for _ in range(3000)
    ]
    dates = [epoch + timedelta(rng.randrange(100, 80_000)) for _ in amounts]
    df = spark.createDataFrame(
        pa.table({"gross_rate": list(map(float, amounts)), "air_date": dates})
    )
    formulas = [
        "ROUND(A2,2)",
        "ROUNDUP(A2,2)",
        "ROUNDDOWN(A2,2)",
        "WEEKDAY(B2,2)",
        "EOMONTH(B2,-1)+1",
    ]
    formulas += ["DATE(YEAR(B2),MONTH(B2),DAY(B2))", 'TEXT(B2,"yyyy-mm-dd")']

    def compute_expected(amount, day):
        rounded = [
            float(amount.quantize(Decimal("0.01"), mode))
            for mode in (ROUND_HALF_UP, ROUND_UP, ROUND_DOWN)
        ]
        return [
            *rounded,
            day.isoweekday(),
            (day.replace(day=1) - epoch).days,
            (day - epoch).days,
            day.isoformat(),
        ]

    assert evaluate_formulas(df, formulas) == list(
        map(compute_expected, amounts, dates)
    )
