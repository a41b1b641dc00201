"""Language tagging for descriptions and spots, before and after manual overrides."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spotledger.functions.numbers import coalesce_zero
from spotledger.operators import language, overrides, pages
from spotledger.operators.frames import lookup, total
from spotledger.operators.sequences import split_large_groups, with_running_total
from spotledger.plans import views
from spotledger.sources.tables import Source, open_tables
from spotledger.workspace import materialize


def language_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Return each description's positive language scores, with hit counts per rule kind."""
    tables = open_tables(spark, source)
    descriptions = views.description_counts(tables).filter("description IS NOT NULL")
    scores = language.with_rule_hits(descriptions, tables.rules).selectExpr(
        "*", f"inline({language.scores_by_language()})"
    )
    hit_count_template = "bigint(size(filter(hits, hit -> hit.lang = lang AND hit.kind = '{0}'))) AS {0}_hits"
    return scores.selectExpr(
        "description",
        "lang",
        "score",
        *map(hit_count_template.format, language.RULE_WEIGHTS),
    )


def detect_language(spark: SparkSession, source: Source) -> DataFrame:
    """Tag every distinct description with the audience language that scores highest."""
    tables = open_tables(spark, source)
    tagged = language.with_detected_language(
        views.description_counts(tables), tables.rules
    )
    return tagged.selectExpr(
        "description", "detected_lang AS lang", "score", "tied", "spots"
    )


def apply_language_overrides(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each spot's language from its order's last matching override, falling back to the detected language."""
    tables = open_tables(spark, source)
    spots = pages.with_page(views.typed_spots(tables))
    descriptions = pages.count_page_values(spots, "description").drop("spots")
    lang_overrides = views.language_edits(tables)
    resolved = overrides.with_final_language(
        descriptions, lang_overrides, tables.rules, spread_by=pages.PAGE_KEYS
    )
    tagged = lookup(spots, resolved, descriptions.columns, "inner")
    return tagged.select(
        "source_file", "row_no", "detected_lang", "lang", "override_seq"
    )


def language_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count each order's spots per language with and without overrides, to verify the overrides before converting."""
    tables = open_tables(spark, source)
    descriptions = views.description_counts(tables, "source_file").drop("first_row_no")
    tagged = overrides.with_final_language(
        descriptions, views.language_edits(tables), tables.rules
    )
    return total(
        tagged.selectExpr(
            "*", "explode(array_distinct(array(detected_lang, lang))) AS code"
        ),
        ["source_file", "code"],
        detected_spots="sum(IF(detected_lang = code, spots, 0))",
        final_spots="sum(IF(lang = code, spots, 0))",
    ).withColumnRenamed("code", "lang")


def description_review(spark: SparkSession, source: Source) -> DataFrame:
    """Build the override review list: each order's distinct descriptions, sorted by detected language and numbered."""
    tables = open_tables(spark, source)
    tagged = language.with_detected_language(
        views.description_counts(tables, "source_file"), tables.rules
    )
    tagged = tagged.selectExpr(
        "source_file", "description", "detected_lang AS lang", "spots", "first_row_no"
    )
    sort_keys = ["lang", "first_row_no"]
    tagged = split_large_groups(tagged, ["source_file"], sort_keys)
    lang_totals = total(tagged, ["source_file", "lang"], lang_spots="sum(spots)")
    numbered = with_running_total(tagged, ["source_file"], sort_keys, "1", "earlier")
    return lookup(numbered, lang_totals, ["source_file", "lang"]).selectExpr(
        "source_file",
        "earlier + 1 AS review_no",
        "description",
        "lang",
        "spots",
        "first_row_no",
        "lang_spots",
    )


def override_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Count the spots that each override matches, takes precedence on and changes, including no-op overrides."""
    tables = open_tables(spark, source)
    lang_overrides = overrides.parse_overrides(
        tables["language_overrides"], tables.rules.options("language")
    )
    descriptions = views.description_counts(tables, "source_file").drop("first_row_no")
    matches = materialize(
        overrides.match_overrides(
            descriptions, overrides.build_override_index(lang_overrides)
        ).filter("kind IS NOT NULL")
    )

    match_counts = total(
        matches,
        overrides.TARGET_KEYS,
        descriptions="count(*)",
        spots_matched="sum(spots)",
    )
    latest_overrides = total(
        matches.filter("edit IS NOT NULL"), descriptions.columns, edit="max(edit)"
    )
    applied_counts = total(
        language.with_detected_language(latest_overrides, tables.rules),
        ["source_file", "edit.seq AS seq"],
        spots_won="sum(spots)",
        spots_changed="sum(IF(edit.code = detected_lang, 0, spots))",
    )
    impact = lookup(
        lookup(lang_overrides.distinct(), match_counts, overrides.TARGET_KEYS),
        applied_counts,
        ["source_file", "seq"],
    )
    count_exprs = (
        f"{coalesce_zero(name)} AS {name}"
        for name in ("descriptions", "spots_matched", "spots_won", "spots_changed")
    )
    return impact.selectExpr(
        "source_file", "seq", "code IS NOT NULL AS usable", *count_exprs
    )
