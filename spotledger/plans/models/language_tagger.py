"""A language classifier trained on reviewed descriptions, for programs that the rules don't cover.

The model is a decision list (Yarowsky, "Decision Lists for Lexical Ambiguity Resolution", 1994). Each feature predicts
its most frequent label, and a text gets the label of its highest-confidence feature. Training only aggregates counts
and the model is a table, so it has no size limit, is deterministic, and can be inspected by the rule maintainers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spotledger.functions.numbers import safe_divide
from spotledger.functions.text import literal, unigrams_and_bigrams, words
from spotledger.operators.frames import extend, lookup, total
from spotledger.operators.language import DEFAULT_LANG, with_detected_language
from spotledger.sinks.output import OutDir, Output
from spotledger.sources.rules import RuleLoader
from spotledger.sources.tables import Source, open_tables

# Added to each feature's total count, so that rare features get lower confidence than frequent ones.
SMOOTHING = 0.5


def learn_language_tagger(
    spark: SparkSession,
    source: Source,
    out_dir: OutDir = None,
    *,
    test_from: str = "2025-07-01",
) -> DataFrame:
    """Train on the labels reviewed before ``test_from`` (UTC), and tag every labelled or landed description.

    Writes the model to ``tagger_model``, and the accuracy of both the model and the rules on the held-out labels to
    ``tagger_report``.
    """
    tables = open_tables(spark, source)
    output = Output(spark, out_dir)
    labels = tables["language_labels"].filter(
        "description IS NOT NULL AND lang IS NOT NULL"
    )
    is_test = f"reviewed_at >= timestamp({literal(f'{test_from} 00:00:00Z')})"
    model = output.publish(
        "tagger_model", train_tagger(labels.filter(f"NOT {is_test}"), tables.rules)
    )

    texts = (
        tables["language_labels"]
        .select("description")
        .union(tables["raw_spots"].select("rowdescription"))
    )
    tagged = output.publish(
        "tagged_descriptions",
        apply_tagger(texts.dropna().distinct(), model, tables.rules),
    )
    report = total(
        lookup(
            labels.filter(is_test).selectExpr("description", "lang AS label"),
            tagged,
            ["description"],
        ),
        [],
        test_rows="count(*)",
        accuracy=safe_divide("count_if(lang = label)", "count(*)"),
        rule_accuracy=safe_divide("count_if(detected_lang = label)", "count(*)"),
    )
    output.publish("tagger_report", report, "json")
    return tagged.select("description", "lang", "confidence")


def train_tagger(labels: DataFrame, rules: RuleLoader) -> DataFrame:
    """Train on ``description`` and ``lang`` pairs, returning a ``lang`` and ``confidence`` per feature (``clue``)."""
    features = _explode_features(
        total(labels, ["description", "lang"], copies="count(*)"), rules
    )
    label_counts = total(features, ["clue", "lang"], votes="sum(copies)")
    confidence = safe_divide("max(votes)", f"sum(votes) + {SMOOTHING}")
    return total(
        label_counts,
        ["clue"],
        lang="max(struct(votes, lang)).lang",
        confidence=confidence,
    )


def apply_tagger(texts: DataFrame, model: DataFrame, rules: RuleLoader) -> DataFrame:
    """Predict ``lang`` and ``confidence`` per distinct ``description``, and add the rule-based ``detected_lang``."""
    candidates = lookup(_explode_features(texts, rules), model, ["clue"])
    return total(
        candidates,
        ["description", "detected_lang"],
        best="max(struct(confidence, lang))",
    ).selectExpr(
        "description",
        f"coalesce(best.lang, '{DEFAULT_LANG}') AS lang",
        "coalesce(best.confidence, 0D) AS confidence",
        "detected_lang",
    )


def _explode_features(texts: DataFrame, rules: RuleLoader) -> DataFrame:
    """Return one row per feature: unigrams, bigrams, any rule-based label, and an empty-string bias feature.

    Short tokens are kept. Those from codes such as ``M-F 6a-9p`` occur with every label, so they carry no signal.
    """
    texts = with_detected_language(texts, rules)
    texts = extend(texts, words=words("description"))
    rule_label = (
        f"IF(detected_lang = '{DEFAULT_LANG}', '', concat('rules:', detected_lang))"
    )
    return extend(
        texts,
        clue=f"explode_outer(array_union({unigrams_and_bigrams('words')}, array({rule_label}, '')))",
    )
