"""Manual language overrides, which take precedence over the detected language.

Each override applies to one order. An ``exact`` override matches the full description, and a ``pattern`` override
matches a case-insensitive substring. The latest matching override with a code in the language list is applied.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from spotledger.functions import search
from spotledger.functions.text import to_sql_literals, strip
from spotledger.operators.frames import extend, lookup, total
from spotledger.operators.language import RULE_WEIGHTS, with_detected_language
from spotledger.sources.rules import RuleLoader

# Overrides with equal values in these columns match the same descriptions.
TARGET_KEYS = ["source_file", "kind", "needle"]


def parse_overrides(overrides_df: DataFrame, languages: Sequence[str]) -> DataFrame:
    """Normalize overrides to a search string, ``needle``, and a canonical ``code`` (null if not in ``languages``)."""
    valid_codes = f"CAST(array({to_sql_literals(languages)}) AS array<string>)"
    return overrides_df.selectExpr(
        "source_file",
        "seq",
        "kind",
        f"IF(kind = 'pattern', lower({strip('match_text')}), match_text) AS needle",
        f"get(filter({valid_codes}, code -> lower(code) = lower({strip('lang')})), 0) AS code",
    )


class OverrideIndex(NamedTuple):
    """Override ``targets`` keyed by bucket (``slot``), and each order's pattern prefix lengths (``openings.sizes``)."""

    targets: DataFrame
    openings: DataFrame


def build_override_index(overrides_df: DataFrame) -> OverrideIndex:
    """Index exact targets by hash and patterns by prefix bucket to avoid an all-pairs comparison within an order."""
    is_pattern = "kind = 'pattern' AND needle != ''"
    targets_df = overrides_df.filter(f"kind = 'exact' OR {is_pattern}")
    targets_df = total(
        targets_df, TARGET_KEYS, edit="max(IF(code IS NULL, NULL, struct(seq, code)))"
    )
    prefix_lengths_df = total(
        overrides_df.filter(is_pattern),
        ["source_file"],
        sizes=search.collect_prefix_lengths("needle"),
    )
    bucket_expr = f"IF(kind = 'exact', {_exact_match_key('needle')}, {search.needle_bucket('needle', 'sizes')})"
    targets_df = lookup(targets_df, prefix_lengths_df, ["source_file"]).selectExpr(
        *TARGET_KEYS, "edit", f"{bucket_expr} AS slot"
    )
    return OverrideIndex(targets_df, prefix_lengths_df)


def match_overrides(
    descriptions_df: DataFrame, override_index: OverrideIndex
) -> DataFrame:
    """Join each order's descriptions to the matching override targets, keeping at least one row per description.

    Adds ``kind``, ``needle`` and ``edit``, the ``(seq, code)`` of the target's latest valid override.
    """
    pattern_buckets = (
        f"IF(lowered IS NULL, array(), {search.candidate_buckets('lowered', 'sizes')})"
    )
    probes_df = lookup(descriptions_df, override_index.openings, ["source_file"])
    probes_df = probes_df.selectExpr(
        "*", "IF(sizes IS NULL, NULL, lower(description)) AS lowered"
    )
    probes_df = probes_df.selectExpr(
        "*",
        f"explode(array_prepend({pattern_buckets}, {_exact_match_key('description')})) AS slot",
    )

    is_match = "IF(kind = 'exact', description <=> needle, contains(lowered, needle))"
    matched_df = lookup(
        probes_df, override_index.targets, ["source_file", "slot"], also=is_match
    )
    return matched_df.filter("slot < 0 OR kind IS NOT NULL").drop(
        "sizes", "slot", "lowered"
    )


def with_final_language(
    descriptions_df: DataFrame,
    override_index: OverrideIndex,
    rules: RuleLoader,
    rule_weights: Mapping[str, int] = RULE_WEIGHTS,
    spread_by: Sequence[str] = ("source_file", "description"),
) -> DataFrame:
    """Return the distinct input rows with ``detected_lang``, ``lang`` and ``override_seq`` added.

    The input must have ``source_file`` and ``description``. Each distinct description is scored only once. The result
    is partitioned by the ``spread_by`` columns so that the next step can avoid a shuffle.
    """
    detected_df = with_detected_language(
        descriptions_df.select("description").distinct(), rules, rule_weights
    )
    tagged_df = lookup(
        descriptions_df,
        detected_df.select("description", "detected_lang"),
        ["description"],
    )
    matched_df = match_overrides(tagged_df, override_index)
    resolved_df = total(
        matched_df.repartition(*spread_by), tagged_df.columns, edit="max(edit)"
    )
    return extend(
        resolved_df, lang="coalesce(edit.code, detected_lang)", override_seq="edit.seq"
    ).drop("edit")


def _exact_match_key(text: str) -> str:
    """Build a hash key expression that is always negative, so it cannot collide with a pattern bucket."""
    return f"(-1 - shiftrightunsigned(xxhash64({text}), 1))"
