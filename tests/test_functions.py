"""Unit tests for the scalar SQL expression helpers."""

import csv
import io
from datetime import date, timedelta
from decimal import Decimal

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spotledger.functions import (
    billing,
    clock,
    csv_text,
    dates,
    file_names,
    search,
    text,
)


def evaluate(spark, expression, values):
    return [
        row[0]
        for row in spark.createDataFrame(pa.table({"x": list(values)}))
        .selectExpr(expression)
        .collect()
    ]


def test_every_second_of_day_round_trips_through_day_fraction_and_text(spark):
    seconds_df = spark.range(clock.SECONDS_PER_DAY).selectExpr(
        "id", f"{clock.format_time('id')} AS text"
    )
    round_trips = [
        clock.from_day_fraction(clock.to_day_fraction("id")),
        clock.parse_time("text"),
        clock.time_to_seconds("text"),
    ]
    assert (
        seconds_df.filter(" AND ".join(f"{expr} = id" for expr in round_trips)).count()
        == clock.SECONDS_PER_DAY
    )


def test_broadcast_month_is_month_of_week_ending_sunday(spark):
    days = [date(2023, 12, 1) + timedelta(offset) for offset in range(500)]
    expected = [(day + timedelta(6 - day.weekday())).replace(day=1) for day in days]
    assert evaluate(spark, dates.broadcast_month("x"), days) == expected


def test_gross_up_rounds_once(spark):
    # With this fee, some quotients lie within 10^-16 of a rounding boundary.
    net_share_ppm = 999_983
    boundary_micros = (
        (net_share_ppm // 2) * pow(10**10, -1, net_share_ppm) % net_share_ppm
    )
    net_amounts = [
        Decimal(micros).scaleb(-6)
        for micros in (boundary_micros, net_share_ppm - boundary_micros, 25_000_000)
    ]
    gross_expr = billing.gross_up(
        "CAST(x AS decimal(18,6))", "CAST(0.000017 AS decimal(7,6))"
    )
    assert evaluate(spark, gross_expr, net_amounts) == [
        round(net / Decimal(net_share_ppm).scaleb(-6), 10) for net in net_amounts
    ]


def test_file_stems_are_safe_and_distinct(spark):
    names = [
        "a b+é%25.csv",
        "../a.csv",
        ".._a.csv",
        "a",
        "a.csv",
        "a~2.csv",
        "é" * 300 + ".csv",
        "é" * 301 + ".csv",
    ]
    stems = evaluate(spark, file_names.safe_file_stem("x"), names)
    assert stems[0] == "processed_a b+é%25"
    assert len(set(stems)) == len(names) and stems[5] == "processed_a~2"
    assert all("/" not in stem and len(stem.encode()) < 230 for stem in stems)


def test_sql_literals_preserve_special_characters(spark):
    value = "it's \\n ${env:HOME} \\u0041 100\\% é\n"
    assert evaluate(spark, text.literal(value), [1]) == [value]


def reference_csv_records(content):
    lines = io.StringIO(content, newline="").readlines()
    reader, start = csv.reader(lines), 0
    for record in reader:
        if lines[start].strip():
            yield record
        start = reader.line_num


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(["a", "é", " ", ",", '"', "\n", "\r\n"])).map("".join),
        min_size=40,
    )
)
def test_csv_parsing_matches_standard_library(spark, texts):
    expected = [list(reference_csv_records(content)) for content in texts]
    parse_expr = (
        f"transform({csv_text.records('x')}, line -> {csv_text.fields('line')})"
    )
    assert evaluate(spark, parse_expr, texts) == expected


def test_very_wide_and_very_long_records_are_not_truncated(spark):
    record = ",".join(["a"] * 20_000) + ',"' + '""x\n' * 50_000 + '"'
    [fields] = evaluate(
        spark, csv_text.fields(csv_text.extract_first_record("x")), [record + "\nnext"]
    )
    assert len(fields) == 20_001 and fields[-1] == '"x\n' * 50_000


def test_candidate_buckets_include_bucket_of_every_substring(spark):
    haystack = "m-f 6a-9p été (am) 😀 harbor cooking show, mandarin"
    needles = [
        haystack[start:end]
        for start in range(len(haystack))
        for end in range(start, len(haystack) + 1)
    ]
    prefix_lengths = search.ALL_PREFIX_LENGTHS
    is_candidate = f"array_contains({search.candidate_buckets(text.literal(haystack), prefix_lengths)}, {search.needle_bucket('x', prefix_lengths)})"
    assert all(evaluate(spark, is_candidate, needles))
    assert not any(evaluate(spark, is_candidate, ["cantonese", "harbor news", "z"]))
