"""Example-based tests for language tagging."""

import pytest

from spotledger.plans.language.rule_quality import keyword_tier_changes
from spotledger.plans.language.tagging import apply_language_overrides, detect_language
from spotledger.sources import rules
from tests.comparing import sorted_rows
from tests.samples import make_spot, write_tables

EXPECTED_LANGUAGES = {
    "Cant News 7p": "C",
    "VIET block": "V",
    "Vietnam travel": "E",
    "Soviet history": "E",
    "Soviet viet": "V",
    "viet_30": "E",
    "éviet": "E",
    "100% K+Pop": "K",
    "kkpop": "E",
    "Punjabi Hour": "SA",
    "Bengali music": "E",
    "Mandarin/Cantonese": "C",
    "Chinese Mandarin Cantonese": "M",
    "TV Patrol Korean": "T",
    "Multimillionaires": "M",
    "ÉTÉ (am)": "V",
    "Sunrise": "Kh",
    "ROS": "E",
    None: "E",
}


@pytest.fixture
def described(tmp_path):
    return write_tables(
        tmp_path,
        raw_spots=[
            make_spot(row_no=i, rowdescription=text)
            for i, text in enumerate(EXPECTED_LANGUAGES)
        ],
    )


@pytest.mark.parametrize(
    "inline_limit",
    [rules.MAX_INLINE_RULES, 0],
    ids=["rules in the plan", "rules joined"],
)
def test_selects_highest_score_and_breaks_ties_by_language_order(
    spark, described, monkeypatch, inline_limit
):
    monkeypatch.setattr(rules, "MAX_INLINE_RULES", inline_limit)
    assert (
        dict(sorted_rows(detect_language(spark, described), "description", "lang"))
        == EXPECTED_LANGUAGES
    )


def test_keyword_rules_apply_only_when_enabled(spark, described):
    changes = sorted_rows(
        keyword_tier_changes(spark, described), "description", "lang_on"
    )
    assert changes == [("Bengali music", "SA"), ("Punjabi Hour", "P")]


def test_applies_latest_valid_override_from_same_order(spark, tmp_path):
    overrides = [
        ("pattern", "news", "k"),
        ("pattern", " CANT ", " hm "),
        ("pattern", "7p", "zz"),
        ("exact", None, "L"),
    ]
    tables = write_tables(
        tmp_path,
        raw_spots=[
            make_spot("a.csv", 1),
            make_spot("a.csv", 2, rowdescription=None),
            make_spot("b.csv", 1),
        ],
        language_overrides=[
            {
                "source_file": "a.csv",
                "seq": seq,
                "kind": kind,
                "match_text": text,
                "lang": lang,
            }
            for seq, (kind, text, lang) in enumerate(overrides, 1)
        ],
    )
    assert sorted_rows(apply_language_overrides(spark, tables)) == [
        ("a.csv", 1, "C", "Hm", 2),
        ("a.csv", 2, "E", "L", 4),
        ("b.csv", 1, "C", "C", None),
    ]
