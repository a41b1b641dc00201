"""Quality metrics and suggestions for maintaining the language rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spotledger.functions.numbers import (
    money_sum,
    coalesce_zero,
    safe_divide,
    multiply_rate_by_count,
)
from spotledger.functions.text import (
    is_one_of,
    unigrams_and_bigrams,
    unpivot_values,
    words,
)
from spotledger.operators import language
from spotledger.operators.cleaning import EXPORTED_RATE
from spotledger.operators.frames import extend, filter_without_pushdown, total
from spotledger.operators.overrides import with_final_language
from spotledger.plans import views
from spotledger.sources.rules import RuleLoader
from spotledger.sources.tables import Source, open_tables


def keyword_tier_changes(spark: SparkSession, source: Source) -> DataFrame:
    """List the descriptions whose language would change if keyword rules were enabled, with the affected revenue."""
    tables = open_tables(spark, source)
    rate_counts = total(
        views.typed_spots(tables), ["description", "importo2"], spots="count(*)"
    )
    gross_expr = money_sum(multiply_rate_by_count(EXPORTED_RATE, "spots"))
    descriptions = total(
        rate_counts, ["description"], spots="sum(spots)", total_gross=gross_expr
    )
    return filter_without_pushdown(
        _tag_with_and_without_keywords(descriptions, tables.rules),
        "lang_off != lang_on",
    ).select("description", "lang_off", "lang_on", "score_on", "spots", "total_gross")


def tagger_accuracy(spark: SparkSession, source: Source) -> DataFrame:
    """Measure precision and recall of the three rule-based taggers against the confirmed labels."""
    tables = open_tables(spark, source)
    labels = tables["language_labels"].filter("lang IS NOT NULL")
    tagged = _tag_with_and_without_keywords(
        total(labels, ["description", "lang AS label"], copies="count(*)"), tables.rules
    )
    keyword_expr = language.first_keyword_language("description")
    unpivot_expr = unpivot_values(
        {
            "weighted": "lang_off",
            "with_keywords": "lang_on",
            "first_keyword": keyword_expr,
        }
    )
    predictions = tagged.selectExpr(
        "label", "copies", f"{unpivot_expr} AS (tagger, answer)"
    )
    counts = total(
        extend(predictions, lang="explode(array_distinct(array(label, answer)))"),
        ["tagger", "lang"],
        labelled="sum(IF(label = lang, copies, 0))",
        predicted="sum(IF(answer = lang, copies, 0))",
        correct="sum(IF(answer = label, copies, 0))",
    )
    return extend(
        counts,
        precision_rate=safe_divide("correct", "predicted"),
        recall_rate=safe_divide("correct", "labelled"),
    )


def rule_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Count each rule's matches, and how often it is outscored by other rules or manually overridden."""
    tables = open_tables(spark, source)
    descriptions = views.description_counts(tables, "source_file").drop("first_row_no")
    tagged = with_final_language(
        descriptions, views.language_edits(tables), tables.rules
    )
    usage = total(
        extend(
            language.with_rule_hits(tagged, tables.rules), rule="explode_outer(hits)"
        ),
        ["rule.rule_id AS rule_id"],
        spots="sum(spots)",
        descriptions="count(DISTINCT description)",
        order_count="count(DISTINCT source_file)",
        outscored="sum(IF(detected_lang != rule.lang, spots, 0))",
        overruled="sum(IF(detected_lang = rule.lang AND lang != rule.lang, spots, 0))",
    )
    rules = tables.rules.language_rules.filter(
        is_one_of("kind", language.RULE_WEIGHTS)
    ).select("rule_id")
    return extend(
        rules.join(usage, "rule_id", "left"),
        **{name: coalesce_zero(name) for name in usage.columns[1:]},
    )


def suggest_title_rules(
    spark: SparkSession,
    source: Source,
    *,
    min_agreement_pct: int = 90,
    min_uncovered: int = 3,
) -> DataFrame:
    """Suggest title rules: unigrams and bigrams that predict a language for labelled descriptions no rule matches."""
    tables = open_tables(spark, source)
    labels = tables["language_labels"].filter(
        "description IS NOT NULL AND lang IS NOT NULL"
    )
    labels = language.with_rule_hits(
        total(labels, ["description", "lang"], copies="count(*)"), tables.rules
    )
    labels = labels.selectExpr(
        "lang",
        "copies",
        "size(hits) = 0 AS unknown",
        f"{words('description')} AS words",
    )
    ngram_counts = total(
        extend(labels, phrase=f"explode({unigrams_and_bigrams('words')})"),
        ["phrase", "lang"],
        agreeing="sum(copies)",
        uncovered="sum(IF(unknown, copies, 0))",
    )
    candidates = total(
        ngram_counts,
        ["phrase"],
        support="sum(agreeing)",
        best="max(struct(agreeing, lang, uncovered))",
    )
    return candidates.select(
        "phrase", "best.lang", "support", "best.agreeing", "best.uncovered"
    ).filter(
        f"lang != '{language.DEFAULT_LANG}'"
        f" AND agreeing * 100 >= support * {min_agreement_pct:d} AND uncovered >= {min_uncovered:d}"
    )


def _tag_with_and_without_keywords(
    descriptions: DataFrame, rules: RuleLoader
) -> DataFrame:
    """Add the top-scoring language with keyword rules disabled and enabled, and the top score with them enabled."""
    tie_break_order = rules.options("language")
    tagged = extend(
        language.with_rule_hits(
            descriptions, rules, language.RULE_WEIGHTS_WITH_KEYWORDS
        ),
        lang_off=f"{language.ranked_languages(tie_break_order)}[0].lang",
        best=f"{language.ranked_languages(tie_break_order, language.RULE_WEIGHTS_WITH_KEYWORDS)}[0]",
    )
    return extend(tagged, lang_on="best.lang", score_on="best.score")
