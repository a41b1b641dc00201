"""Tag line descriptions with the language of their target audience.

Tagging uses rules that match program titles and language names. It does not detect the language that the text itself
is written in. Call these operators on distinct descriptions: there are far fewer of them than spots.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from spotledger.functions import search
from spotledger.functions.text import literal, to_sql_literals, is_one_of
from spotledger.operators.frames import extend, lookup, total
from spotledger.sources.rules import RuleLoader

# English has a base score of 1, so it is selected when no rule matches.
DEFAULT_LANG = "E"

# Score added per matching rule, by rule kind. Keyword rules are opt-in for each job.
RULE_WEIGHTS = {"title": 10, "word": 3}
RULE_WEIGHTS_WITH_KEYWORDS = {**RULE_WEIGHTS, "keyword": 5}

# Keywords and language codes for first_keyword_language, in order of precedence.
KEYWORD_LANGUAGES = {
    "Chinese": "M",
    "Filipino": "T",
    "Hmong": "Hm",
    "South Asian": "SA",
    "Vietnamese": "V",
}

_HITS_TYPE = (
    "array<struct<rule_id: bigint, kind: string, needle: string, lang: string>>"
)


def first_keyword_language(description: str) -> str:
    """Return an expression for the language code of the first matching keyword (case-sensitive), or the default."""
    cases = " ".join(
        f"WHEN contains({description}, '{word}') THEN '{lang}'"
        for word, lang in KEYWORD_LANGUAGES.items()
    )
    return f"CASE {cases} ELSE '{DEFAULT_LANG}' END"


def with_rule_hits(
    df: DataFrame, rules: RuleLoader, weights: Mapping[str, int] = RULE_WEIGHTS
) -> DataFrame:
    """Add ``hits``: a non-null array of the rules that match ``description``, limited to the kinds in ``weights``."""
    if rules.inline_language_rules is None:
        return _join_rule_hits(
            df, rules.language_rules.filter(is_one_of("kind", weights))
        )
    rules_json = json.dumps(
        [rule for rule in rules.inline_language_rules if rule["kind"] in weights]
    )
    hits = f"filter(from_json({literal(rules_json)}, '{_HITS_TYPE}'), rule -> {_rule_matches('_lowered', 'rule')})"
    lowercased = extend(df, _lowered="lower(description)")
    # Referencing _lowered twice prevents Spark from inlining it, which would evaluate lower() once per rule.
    return extend(lowercased, hits=f"IF(_lowered IS NULL, array(), {hits})").drop(
        "_lowered"
    )


def scores_by_language(weights: Mapping[str, int] = RULE_WEIGHTS) -> str:
    """Return an expression for the ``(lang, score)`` array of the default language and every language in ``hits``."""
    weight = (
        "CASE hit.kind "
        + " ".join(f"WHEN '{kind}' THEN {value}" for kind, value in weights.items())
        + " ELSE 0 END"
    )
    score = f"aggregate(hits, IF(code = '{DEFAULT_LANG}', 1L, 0L), (sum, hit) -> sum + IF(hit.lang = code, {weight}, 0))"
    languages = f"array_distinct(array_append(hits.lang, '{DEFAULT_LANG}'))"
    return (
        f"transform({languages}, code -> named_struct('lang', code, 'score', {score}))"
    )


def ranked_languages(
    tie_order: Sequence[str], weights: Mapping[str, int] = RULE_WEIGHTS
) -> str:
    """Return an expression ranking languages by descending score. Ties follow ``tie_order``, with unlisted codes last."""
    priority = f"array_append(CAST(array({to_sql_literals(tie_order)}) AS array<string>), entry.lang)"
    sort_key = f"struct(-entry.score AS deficit, array_position({priority}, entry.lang) AS place, entry.lang, entry.score)"
    return f"sort_array(transform({scores_by_language(weights)}, entry -> {sort_key}))"


def with_detected_language(
    df: DataFrame, rules: RuleLoader, weights: Mapping[str, int] = RULE_WEIGHTS
) -> DataFrame:
    """Add ``hits``, the top-ranked ``detected_lang``, its ``score``, and whether another language ``tied`` with it."""
    ranked = extend(
        with_rule_hits(df, rules, weights),
        _ranked=ranked_languages(rules.options("language"), weights),
    )
    return extend(
        ranked,
        detected_lang="_ranked[0].lang",
        score="_ranked[0].score",
        tied="_ranked[0].score <=> get(_ranked, 1).score",
    ).drop("_ranked")


def _rule_matches(lowercase_text: str, rule: str) -> str:
    """Return a rule's match predicate: a whole-word match for word rules and a substring match for all others."""
    is_whole_word = f"contains({_mark_word_boundaries(lowercase_text)}, {_mark_word_boundaries(f'{rule}.needle')})"
    return f"contains({lowercase_text}, {rule}.needle) AND ({rule}.kind != 'word' OR {is_whole_word})"


def _mark_word_boundaries(lowercase_text: str) -> str:
    """Mark possible word starts with ``A`` and word ends with ``Z``. Neither marker can occur in lowercase text."""
    return rf"concat('A', regexp_replace({lowercase_text}, r'[^\p{{L}}\p{{N}}_]', 'Z$0A'), 'Z')"


def _join_rule_hits(df: DataFrame, rules: DataFrame) -> DataFrame:
    rule_index = rules.selectExpr(
        "struct(*) AS rule",
        f"{search.needle_bucket('needle', search.ALL_PREFIX_LENGTHS)} AS slot",
    )
    probes = extend(df.select("description").distinct(), lowered="lower(description)")
    probes = extend(
        probes,
        slot=f"explode({search.candidate_buckets('lowered', search.ALL_PREFIX_LENGTHS)})",
    )
    matches = lookup(
        probes, rule_index, ["slot"], "inner", also=_rule_matches("lowered", "rule")
    )
    matches = total(matches, ["description"], hits="collect_list(rule)")
    return extend(lookup(df, matches, ["description"]), hits="coalesce(hits, array())")
