"""Tests for reports on a small ledger, with hand-calculated expected results."""

from datetime import date
from decimal import Decimal

import pytest

from spotledger.plans.ledger import audits, combine, inventory, sales
from spotledger.plans.matching.sheets import campaign_groups, near_duplicate_sheets
from tests.comparing import sorted_rows
from tests.samples import sheet_row, write_tables

JANUARY, FEBRUARY, MARCH = (date(2025, month, 1) for month in (1, 2, 3))


@pytest.fixture
def run(spark, tmp_path):
    """Return a job runner that builds input rows from overrides of the default row, plus a stale combined workbook."""

    def run_job(job, *row_overrides):
        rows = [
            sheet_row(**{"sheet_file": "a.xlsx", "row_no": i} | overrides)
            for i, overrides in enumerate(row_overrides, 1)
        ]
        return sorted_rows(
            job(
                spark,
                write_tables(
                    tmp_path, sheet_rows=[*rows, sheet_row("combined_output.xlsx")]
                ),
            )
        )

    return run_job


def test_combine_audit_counts_skipped_sheets(run):
    assert run(
        combine.combine_audit,
        {},
        {},
        {"sheet_file": "b.xlsm"},
        {"sheet_file": "c.XLSX"},
    ) == [
        (None, 2, 3, 2),
        ("a.xlsx", 1, 2, 0),
        ("b.xlsm", 1, 1, 0),
        ("c.XLSX", 0, 0, 1),
        ("combined_output.xlsx", 0, 0, 1),
    ]


def test_standardize_money_parses_manually_entered_amounts(run):
    raw_amounts = {
        "gross_rate": "$1\xa0200.50 ",
        "spot_value": "(5.00)",
        "broker_fees": "-",
        "station_net": "#REF!",
    }
    assert run(combine.standardize_money, raw_amounts)[0] == (
        "a.xlsx",
        1,
        Decimal("1200.5"),
        0,
        0,
        0,
        2,
    )


def test_time_block_can_span_midnight(run):
    decoded = run(
        combine.decode_sheet_times,
        {"time_in": 23 / 24, "time_out": 1 / 24},
        {"time_in": None},
    )
    assert decoded[:2] == [
        ("a.xlsx", 1, 82800, 3600, 30, 7200),
        ("a.xlsx", 2, 0, 32400, 30, None),
    ]


def test_audit_flags_manual_edits_that_violate_rules(run):
    edits = {
        "end_date": None,
        "gross_rate": "0",
        "priority": 1,
        "agency_flag": "Trade",
        "billing_type": "Broadcast",
    }
    assert [row[1:] for row in run(audits.audit_sheet_values, {}, edits)] == [
        (2, "bill_month", "2025-03-01"),
        (2, "broker_fees", "0"),
        (2, "end_date", "2025-03-07"),
        (2, "priority", "4"),
        (2, "spot_type", "BNS"),
    ]


def test_double_billing_is_flagged_only_across_sheets(run):
    first_spot = {"contract": "C1", "spot_no": 1}
    second_spot = {"contract": "C1", "spot_no": 2}
    cross_sheet_duplicate = first_spot | {"sheet_file": "b.xlsx", "gross_rate": "7"}
    actual = run(
        audits.double_billed_spots,
        first_spot,
        first_spot,
        second_spot,
        second_spot,
        cross_sheet_duplicate,
    )
    assert actual == [("C1", 1001, 1, date(2025, 3, 7), "NYC", 2, 3, "a.xlsx", 7)]


def test_rate_outliers_differ_from_median_by_more_than_factor_of_five(run):
    rates = [{"gross_rate": rate} for rate in ("501", "500", "20", "19", *["100"] * 16)]
    assert run(
        audits.rate_outliers, *rates, {"gross_rate": "9000", "market": "SFO"}
    ) == [
        ("a.xlsx", 1, "NYC", 30, 501, 100, 20, 5.01),
        ("a.xlsx", 4, "NYC", 30, 19, 100, 20, 0.19),
    ]


def test_flight_ends_after_more_than_seven_days_off_air(run):
    flights = run(
        inventory.flight_runs,
        *({"air_date": date(2025, 3, day)} for day in (1, 1, 8, 16)),
    )
    assert [row[2:] for row in flights] == [
        (MARCH, date(2025, 3, 8), 8, 2, 3, 300, None),
        (date(2025, 3, 16), date(2025, 3, 16), 1, 1, 1, 100, 7),
    ]


def test_hourly_load_prorates_spot_across_its_time_block(run):
    assert run(inventory.hourly_load, {"time_in": 23.5 / 24, "time_out": 1 / 24}) == [
        ("NYC", date(2025, 3, 7), 23, 1, pytest.approx(10)),
        ("NYC", date(2025, 3, 8), 0, 1, pytest.approx(20)),
    ]


def test_rate_quantiles_exclude_bonus_spots(run):
    assert run(
        inventory.approx_rate_quantiles,
        *({"gross_rate": str(rate)} for rate in range(21)),
    ) == [("NYC", "C", 30, 20, 2, 10, 18)]


def test_revenue_cube_includes_all_grouping_sets(run):
    cube = run(
        sales.revenue_cube,
        {},
        {"lang": "M", "gross_rate": "0", "broker_fees": "0", "bill_code": "Other"},
    )
    assert len(cube) == 8 * 2 + 8 and cube[0] == (
        0,
        MARCH,
        "NYC",
        "C",
        None,
        1,
        1,
        100,
        15,
        1,
    )
    assert cube[-1] == (15, None, None, None, None, 2, 1, 100, 15, 2)


def test_sales_pacing_reports_ytd_year_over_year_and_rank(run):
    prior_year_sale = {"bill_month": date(2024, 3, 9), "gross_rate": "80"}
    other_rep_sale = {"sales_person": "House", "gross_rate": "150"}
    assert run(
        sales.sales_pacing, prior_year_sale, {"bill_month": JANUARY}, {}, other_rep_sale
    ) == [
        ("House", MARCH, 150, 150, 0, None, 1),
        ("Rep A", date(2024, 3, 1), 80, 80, 0, None, 1),
        ("Rep A", JANUARY, 100, 100, 0, None, 1),
        ("Rep A", MARCH, 100, 200, 80, 1.25, 2),
    ]


def test_top_ten_advertiser_shares_are_relative_to_total_revenue(run):
    small_advertisers = (
        {"bill_code": code, "gross_rate": "10"} for code in "KJIHGFEDCB"
    )
    top_ten = run(sales.top_advertisers, *small_advertisers, {"bill_code": "Z"})
    expected_others = [
        (rank, code, 10, 0.05) for rank, code in enumerate("BCDEFGHIJ", 2)
    ]
    assert [row[3:] for row in top_ten] == [(1, "Z", 100, 0.5), *expected_others]


def test_returning_advertiser_stays_in_original_cohort(run):
    purchases = [
        ("A", JANUARY, "100"),
        ("A", FEBRUARY, "0"),
        ("A", MARCH, "30"),
        ("B", JANUARY, "50"),
        ("C", MARCH, "5"),
    ]
    rows = (
        {"bill_code": code, "bill_month": month, "gross_rate": rate}
        for code, month, rate in purchases
    )
    expected = [
        (JANUARY, 0, 2, 2, 1.0, 150),
        (JANUARY, 2, 1, 2, 0.5, 30),
        (MARCH, 0, 1, 1, 1.0, 5),
    ]
    assert run(sales.advertiser_retention, *rows) == expected


def test_sheets_with_80_percent_similarity_are_near_duplicates(run):
    sizes = {"a.xlsx": 5, "b.xlsx": 4, "c.xlsx": 3}
    rows = (
        {"sheet_file": name, "spot_no": spot_no}
        for name, size in sizes.items()
        for spot_no in range(size)
    )
    assert run(near_duplicate_sheets, *rows) == [("a.xlsx", "b.xlsx", 4, 0.8)]


def test_campaigns_link_by_contract_or_media_ignoring_default_contract(run):
    links = [
        ("a", "C1", None),
        ("b", "C1", "M1"),
        ("c", "DEFAULT", "M1"),
        ("d", "DEFAULT", "C1"),
    ]
    rows = (
        {"sheet_file": f"{name}.xlsx", "contract": contract, "media": media}
        for name, contract, media in links
    )
    campaigns = [(row[1], row[2], row[5]) for row in run(campaign_groups, *rows)]
    assert campaigns == [("a.xlsx", 3, 300)] * 3 + [("d.xlsx", 1, 100)]
