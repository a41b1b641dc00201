"""Tests for reports on five landed orders and a few exports, with hand-calculated expected results."""

from datetime import date
from decimal import Decimal as D

import pytest

from spotledger.plans.billing.prices import gross_up_worklist
from spotledger.plans.billing.terms import (
    bill_codes,
    resolve_order_terms,
    terms_history,
    terms_worklist,
    validate_order_terms,
)
from spotledger.plans.conversion.exports import batch_outcome
from spotledger.plans.conversion.reruns import review_and_rerun
from spotledger.plans.intake import exports, spots
from spotledger.plans.language import rule_quality, tagging
from spotledger.plans.matching.clients import client_name_groups
from spotledger.plans.revenue import documents, monthly
from spotledger.schemas import EXPORT_COLUMNS, RAW_COLUMNS
from tests.comparing import sorted_rows
from tests.samples import (
    make_delivery,
    entry,
    make_export_text,
    hours_after_base,
    make_spot,
    write_tables,
)

MARCH = date(2025, 3, 1)
APRIL = date(2025, 4, 1)
SUNDAY = date(2025, 3, 30)
MONDAY = date(2025, 3, 31)
# The gross rate and commission for a net rate of 25 grossed up at 15%.
FULL = D("29.4117647059")
FEE = D("4.411764705885")
EDITS = [("pattern", " NEWS ", "v"), ("pattern", "ros", "E"), ("exact", "ROS", "?")]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    """Return a job runner over five sample orders.

    Order a has its own terms, p uses the partner preset, s uses shared batch terms,
    x has invalid terms from a mixed batch, and n has no terms.
    """
    initial_terms = {
        "sales_person": "House",
        "billing_type": "Calendar",
        "agency_fee": D("0.1"),
    }
    shared_terms = initial_terms | {
        "revenue_type": "Trade",
        "agency_flag": "Non-Agency",
        "affidavit": "N",
        "estimate": " E2 ",
    }
    bonus_fields = {
        "importo2": "(5.00)",
        "dateschedule": "3/30/25",
        "nome2": " new york",
        "timerange2": "7:30 PM-24:00",
    }
    bonus_fields |= {
        "id_contrattirighe": "7",
        "duration3": "52.5",
        "bookingcode2": None,
        "rowdescription": "ROS",
    }
    revised_spots = [
        make_spot(rowdescription="Vietnamese and Chinese"),
        make_spot(importo2="5", rowdescription="chinese"),
    ]
    labels = [("Harbor Cooking", "T")] * 3 + [("Punjabi Hour", "P"), ("Cant News", "C")]
    tables_dir = write_tables(
        tmp_path_factory.mktemp("orders"),
        raw_spots=[
            *(make_spot("a.csv", row_no) for row_no in (1, 2, 3)),
            make_spot("a.csv", 4, **bonus_fields),
            make_spot("a.csv", 5, dateschedule="UNPLACED", importo2="10"),
            make_spot("a.csv", 6, **dict.fromkeys(RAW_COLUMNS)),
            make_spot("a.csv", 7, importo2="Textbox29"),
            make_spot("a.csv", 8, timerange2=None, importo2="Textbox29"),
            make_spot(
                "p.csv",
                1,
                importo2="100",
                nome2="HOUSTON",
                rowdescription="Mandarin/Cantonese",
            ),
            make_spot("p.csv", 2, importo2="0", rowdescription="Punjabi Hour"),
            *(
                make_spot(name, importo2=rate)
                for name, rate in [
                    ("s.csv", "$1,000.50"),
                    ("x.csv", "7"),
                    ("n.csv", "9"),
                ]
            ),
        ],
        order_headers=[
            {
                "source_file": "a.csv",
                "textbox180": " Acme ",
                "textbox171": "Lakeside Inn",
            },
            {
                "source_file": "p.csv",
                "textbox180": "Partner",
                "textbox172": "Real Estate",
            },
            {"source_file": "s.csv", "textbox180": "Acme", "textbox172": "Lakesde Inn"},
            {"source_file": "x.csv", "textbox171": "Lakeside Inn"},
            {"source_file": "old.csv", "textbox171": "Harbor Cafe"},
        ],
        batch_settings=[
            entry(batch_id=1, batch_mode="preset", started_at=hours_after_base(0)),
            entry(
                batch_id=2,
                batch_mode="shared",
                started_at=hours_after_base(0),
                contract="S2",
                **shared_terms,
            ),
            entry(
                batch_id=3,
                batch_mode="mixed",
                started_at=hours_after_base(0),
                sales_person="Nobody",
            ),
        ],
        order_terms=[
            entry("a.csv", 9, entered_at=hours_after_base(0), **initial_terms),
            entry("a.csv", 2, entered_at=hours_after_base(1), **initial_terms),
            entry("a.csv", 3, entered_at=hours_after_base(2)),
            entry("p.csv", 4, batch_id=1, contract=None, estimate=None),
            entry("s.csv", 5, batch_id=2),
            entry("x.csv", 6, batch_id=3, contract=" ", estimate="own"),
        ],
        net_rates=[
            {
                "source_file": f"{name}.csv",
                "rounded_gross": D("29.41"),
                "net_rate": D(25),
            }
            for name in "ap"
        ],
        language_overrides=[
            {
                "source_file": "a.csv",
                "seq": seq,
                "kind": kind,
                "match_text": text,
                "lang": lang,
            }
            for seq, (kind, text, lang) in enumerate(EDITS, 1)
        ],
        language_labels=[
            {
                "label_id": i,
                "description": text,
                "lang": lang,
                "reviewed_at": hours_after_base(0),
            }
            for i, (text, lang) in enumerate(labels)
        ],
        export_files=[
            make_delivery(
                8,
                "s.csv",
                make_export_text([make_spot(), make_spot(), make_spot(importo2="1")]),
                hour=0,
            ),
            make_delivery(
                2,
                "s.csv",
                make_export_text(revised_spots, agency='A, "B"', client=" ")
                + " \t\r\n",
                hour=1,
            ),
            make_delivery(
                3,
                "x.csv",
                make_export_text(
                    [make_spot()],
                    [*EXPORT_COLUMNS[:4], "totale", "NOME2", *EXPORT_COLUMNS[5:8]],
                ),
            ),
            make_delivery(4, "old/z.csv", ""),
        ],
    )
    return lambda job, *columns: sorted_rows(job(spark, tables_dir), *columns)


def test_order_terms_are_resolved_by_batch_mode(run):
    assert run(resolve_order_terms) == [
        (
            "a.csv",
            3,
            None,
            False,
            "Rep A",
            "Broadcast",
            "Internal Ad Sales",
            "Agency",
            D("0.15"),
            "Y",
            "007",
            "C1",
        ),
        (
            "p.csv",
            4,
            1,
            True,
            "House",
            "Broadcast",
            "Direct Response Sales",
            "Agency",
            D("0.15"),
            "Y",
            "",
            "DEFAULT",
        ),
        (
            "s.csv",
            5,
            2,
            False,
            "House",
            "Calendar",
            "Trade",
            "Non-Agency",
            None,
            "N",
            "E2",
            "S2",
        ),
        (
            "x.csv",
            6,
            3,
            False,
            "Nobody",
            "Broadcast",
            "Internal Ad Sales",
            "Agency",
            D("0.15"),
            "Y",
            "own",
            "",
        ),
    ]


def test_terms_validation_reports_invalid_fields(run):
    valid_rows = [(name, True, "") for name in ("a.csv", "p.csv", "s.csv")]
    assert run(validate_order_terms) == [
        *valid_rows,
        ("x.csv", False, "sales_person,contract"),
    ]


def test_worklist_contains_orders_with_missing_or_invalid_terms(run):
    assert run(terms_worklist, "source_file", "spots", "exported_gross") == [
        ("n.csv", 1, 9),
        ("x.csv", 1, 7),
    ]


def test_terms_history_adds_version_only_on_change(run):
    versions = run(
        terms_history,
        "source_file",
        "version_no",
        "entry_id",
        "agency_fee",
        "valid_from",
        "valid_to",
    )
    assert [row[:4] for row in versions[:2]] == [
        ("a.csv", 1, 9, D("0.1")),
        ("a.csv", 2, 3, D("0.15")),
    ]
    assert [row[5] for row in versions] == [versions[1][4], None, None, None, None]


def test_bill_code_includes_agency_only_for_agency_orders(run):
    assert run(bill_codes) == [
        ("a.csv", "Acme", "Lakeside Inn", "Acme:Lakeside Inn"),
        ("n.csv", "", "", ""),
        ("p.csv", "Partner", "", "Partner"),
        ("s.csv", "Acme", "Lakesde Inn", "Lakesde Inn"),
        ("x.csv", "", "Lakeside Inn", "Lakeside Inn"),
    ]


def test_gross_up_applies_only_to_non_partner_agency_orders(run):
    assert run(gross_up_worklist) == [
        ("a.csv", D("29.41"), 1, 3, 25, FULL, D("0.0052941177"))
    ]


def test_rerun_lists_spots_changed_by_corrections(run):
    assert run(review_and_rerun) == [
        ("a.csv", row_no, "C", "V", D("29.41"), FULL, D("4.4115"), FEE)
        for row_no in (1, 2, 3)
    ]


def test_invoices_round_after_summing(run):
    columns = (
        "source_file",
        "invoice_month",
        "line",
        "spots",
        "amount",
        "commission",
        "amount_due",
        "invoice_due",
    )
    assert run(documents.invoice_lines, *columns) == [
        ("a.csv", MARCH, 7, 1, 0, 0, 0, 0),
        ("a.csv", APRIL, 1001, 3, D("88.24"), D("13.24"), 75, 75),
        ("p.csv", APRIL, 1001, 1, 0, 0, 0, 85),
        ("p.csv", APRIL, 1001, 1, 100, 15, 85, 85),
        ("s.csv", MARCH, 1001, 1, D("1000.50"), 0, D("1000.50"), D("1000.50")),
    ]


def test_affidavits_count_spots_by_week_and_day(run):
    assert run(documents.affidavit_grid) == [
        ("a.csv", 7, " new york", date(2025, 3, 24), 0, 0, 0, 0, 0, 0, 1, 1, 60, 0, ""),
        ("a.csv", 1001, "NYC", MONDAY, 3, 0, 0, 0, 0, 0, 0, 3, 90, 3 * FULL, "A30"),
        ("p.csv", 1001, "HOU", MONDAY, 1, 0, 0, 0, 0, 0, 0, 1, 30, 100, "A30"),
        ("p.csv", 1001, "NYC", MONDAY, 1, 0, 0, 0, 0, 0, 0, 1, 30, 0, "A30"),
    ]


def test_breakdowns_rank_by_spot_count_then_label(run):
    breakdowns = run(documents.order_breakdowns)
    assert {row[0] for row in breakdowns} == {"a.csv", "p.csv", "s.csv"}
    assert [row[1:] for row in breakdowns[:8]] == [
        ("market", " new york", 1, 2),
        ("market", "NYC", 3, 1),
        ("media", "A30", 3, 1),
        ("program", "Morning", 4, 1),
        ("weekday", "Monday", 3, 1),
        ("weekday", "Sunday", 1, 2),
        ("market", "HOU", 1, 1),
        ("market", "NYC", 1, 2),
    ]


def test_agency_commissions_accumulate_year_to_date(run):
    assert run(monthly.agency_commissions) == [
        ("Acme", MARCH, 1, 1, 0, 0, None, 0),
        ("Acme", APRIL, 1, 1, 3 * FULL, 3 * FEE, pytest.approx(0.15), 3 * FEE),
        ("Partner", APRIL, 1, 0, 100, 15, pytest.approx(0.15), 15),
    ]


def test_partner_settlement_rolls_up_by_market_contract_and_month(run):
    assert run(monthly.partner_settlement) == [
        ("contract", APRIL, "DEFAULT", None, 1, 1, 100, 15, 85),
        ("market", APRIL, "DEFAULT", "HOU", 1, 0, 100, 15, 85),
        ("market", APRIL, "DEFAULT", "NYC", 0, 1, 0, 0, 0),
        ("month", APRIL, None, None, 1, 1, 100, 15, 85),
    ]


def test_broadcast_billing_assigns_last_monday_of_march_to_april(run):
    assert run(monthly.calendar_broadcast_bridge) == [
        (" new york", MARCH, 0, 0, 0, 0),
        ("HOU", MARCH, 100, 0, 100, 0),
        ("HOU", APRIL, 0, 100, 0, 100),
        ("NYC", MARCH, D("1000.5") + 3 * FULL, 0, 3 * FULL, D("1000.5")),
        ("NYC", APRIL, 0, 3 * FULL, 0, 3 * FULL),
    ]


def test_changed_terms_restate_revenue_across_months_and_salespeople(run):
    # Under the initial terms, the net rate of 25 was grossed up at 10% to 27.7777777778.
    assert run(monthly.restate_revenue) == [
        (
            MARCH,
            "House",
            5,
            1,
            D("1083.8333333334"),
            D("1000.5"),
            D("8.33333333334"),
            0,
        ),
        (MARCH, "Rep A", 0, 1, 0, 0, 0, 0),
        (APRIL, "Rep A", 0, 3, 0, 3 * FULL, 0, 3 * FEE),
    ]


def test_rows_are_cleaned_or_quarantined_with_first_drop_reason(run):
    expected_reasons = [
        (5, "unplaced"),
        (6, "empty"),
        (7, "artifact"),
        (8, "incomplete"),
    ]
    assert run(spots.quarantine_rows, "row_no", "drop_reason") == expected_reasons
    cleaned_rows = run(spots.clean_spots)
    assert len(cleaned_rows) == 9 and cleaned_rows[2:4] == [
        (
            "a.csv",
            3,
            1001,
            3,
            D("29.41"),
            30,
            MONDAY,
            "NYC",
            "Morning",
            "A30",
            "Cant News 7p",
        ),
        ("a.csv", 4, 7, 4, 0, 60, SUNDAY, " new york", "Morning", None, "ROS"),
    ]


def test_times_are_normalized_to_24_hour_strings_and_day_fractions(run):
    assert run(spots.normalize_times)[2:4] == [
        ("a.csv", 3, "06:00:00", "09:00:00", 0.25, 0.375, 30 / 86400),
        ("a.csv", 4, "19:30:00", "", 0.8125, None, 60 / 86400),
    ]


def test_unparseable_values_unmapped_markets_and_unplaced_spots_are_reported(run):
    assert run(spots.unreadable_values) == [
        ("a.csv", "rate", "(5.00)", 1, 4),
        ("a.csv", "time", "7:30 PM-24:00", 1, 4),
    ]
    assert run(spots.unmapped_markets) == [(" new york", 1, 1, 0, "NY")]
    assert run(spots.unplaced_value) == [("a.csv", 1001, 3, 1, D("88.23"), 10, 0.75)]


def test_title_matches_score_ten_and_word_matches_score_three(run):
    assert [
        row for row in run(tagging.language_scores) if row[1:] != ("E", 1, 0, 0)
    ] == [
        ("Cant News 7p", "C", 10, 1, 0),
        ("Mandarin/Cantonese", "C", 3, 0, 1),
        ("Mandarin/Cantonese", "M", 3, 0, 1),
        ("Punjabi Hour", "SA", 3, 0, 1),
    ]


def test_descriptions_are_listed_before_overrides_and_counted_after(run):
    expected = [
        ("a.csv", 1, "Cant News 7p", "C", 3, 1, 3),
        ("a.csv", 2, "ROS", "E", 1, 4, 1),
    ]
    assert run(tagging.description_review)[:2] == expected
    assert run(tagging.language_counts)[:3] == [
        ("a.csv", "C", 3, 0),
        ("a.csv", "E", 1, 1),
        ("a.csv", "V", 0, 3),
    ]


def test_override_impact_reports_effective_no_op_and_invalid_overrides(run):
    expected = [(1, True, 1, 3, 3, 3), (2, True, 1, 1, 1, 0), (3, False, 1, 1, 0, 0)]
    assert [row[1:] for row in run(tagging.override_impact)] == expected


def test_rule_coverage_counts_outscored_and_overridden_matches(run):
    # The rules for Cant News, mandarin, cantonese and punjabi.
    matched_rules = [
        (0, 6, 1, 4, 0, 3),
        (17, 1, 1, 1, 1, 0),
        (18, 1, 1, 1, 0, 0),
        (20, 1, 1, 1, 0, 0),
    ]
    coverage = run(rule_quality.rule_coverage)
    assert (
        len(coverage) == 19
        and [row for row in coverage if any(row[1:])] == matched_rules
    )


def test_taggers_are_evaluated_against_labels(run):
    assert [row for row in run(rule_quality.tagger_accuracy) if row[3]] == [
        ("first_keyword", "E", 0, 5, 0, 0.0, None),
        ("weighted", "C", 1, 1, 1, 1.0, 1.0),
        ("weighted", "E", 0, 3, 0, 0.0, None),
        ("weighted", "SA", 0, 1, 0, 0.0, None),
        ("with_keywords", "C", 1, 1, 1, 1.0, 1.0),
        ("with_keywords", "E", 0, 3, 0, 0.0, None),
        ("with_keywords", "P", 1, 1, 1, 1.0, 1.0),
    ]


def test_rules_are_suggested_for_unmatched_titles(run):
    phrases = ("cooking", "harbor", "harbor cooking")
    assert run(rule_quality.suggest_title_rules) == [
        (phrase, "T", 3, 3, 3) for phrase in phrases
    ]


def test_misspelled_client_name_maps_to_most_frequent_spelling(run):
    canonical_name = "Lakeside Inn"
    cafe_row = ("Harbor Cafe", 1, "Harbor Cafe", 1)
    assert run(client_name_groups) == [
        cafe_row,
        ("Lakesde Inn", 1, canonical_name, 2),
        (canonical_name, 2, canonical_name, 2),
    ]


def test_header_and_layout_come_from_latest_delivery(run):
    assert run(exports.read_order_headers) == [
        ("s.csv", 'A, "B"', ""),
        ("x.csv", "Acme Media", "Lakeside Inn"),
    ]
    assert run(exports.validate_layouts) == [
        ("s.csv", True, 10, "", "", "", ""),
        ("x.csv", False, 9, "nome2", "bookingcode2,rowdescription", "totale", "NOME2"),
    ]


def test_whitespace_only_lines_are_skipped(run):
    assert run(exports.read_spot_lines, "source_file", "row_no") == [
        ("s.csv", 1),
        ("s.csv", 2),
        ("x.csv", 1),
    ]


def test_export_language_listing_uses_column_position_and_keyword_order(run):
    assert run(exports.list_export_languages, "row_no", "description", "lang") == [
        (1, "Vietnamese and Chinese", "M"),
        (2, "chinese", "E"),
    ]


def test_revision_diff_matches_duplicate_spots_one_to_one(run):
    assert run(exports.export_revision_diff) == [
        (2, "s.csv", 8, False, 1, 1, 2, D("-25.41"))
    ]


def test_batch_outcome_includes_every_batch(run):
    assert run(batch_outcome) == [
        (False, 1, 0, 0, 0, 0, 0.0),
        (False, 2, 1, 1, 0, 2, 100.0),
        (False, 3, 1, 0, 1, 0, 0.0),
        (True, None, 2, 1, 1, 2, 50.0),
    ]
