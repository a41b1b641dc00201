"""Exact set similarity join: find all pairs that meet a Jaccard threshold without comparing every pair.

Identical sets are deduplicated first, so each distinct set is compared only once. Candidate pairs are generated by
prefix filtering (Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection", 2008): with items
sorted by ascending frequency, two similar sets must share an item in their prefixes. An item that appears in nearly
every set sorts last and generates no candidates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from spotledger.functions.numbers import safe_divide
from spotledger.operators.frames import extend, lookup, total
from spotledger.workspace import materialize

# Join keys with more right-side rows than this are salted across multiple tasks.
PARTNERS_PER_BLOCK = 256


def find_similar_sets(members: DataFrame, threshold_pct: int) -> DataFrame:
    """Given ``name`` and ``item`` rows, return similar pairs ``name_a < name_b`` with ``shared`` and ``similarity``."""
    members = materialize(members.select("name", "item").distinct())
    hash_sums = (
        f"sum(CAST(xxhash64({seed}, item) AS decimal(20,0)))" for seed in (1, 2)
    )
    sets_df = total(
        members,
        ["name"],
        size="count(*)",
        content=f"concat_ws(':', count(*), {', '.join(hash_sums)})",
    )
    sets_df = materialize(sets_df)
    distinct_sets_df = total(
        sets_df, ["content", "size"], name="min(name)", copies="count(*)"
    )

    items_df = lookup(members, distinct_sets_df, ["name"], "inner").select(
        "content", "size", "item"
    )
    shared_items_df = total(items_df, ["item"], holders="count(*)").filter(
        "holders > 1"
    )
    # Sort items by frequency band rather than individually, to bound the rows per set in the window.
    band_expr = "floor(log2(holders)) * 256 + pmod(xxhash64(item), 256)"
    items_df = materialize(
        extend(
            lookup(items_df, shared_items_df, ["item"], "inner"), band=band_expr
        ).drop("holders")
    )

    identical_df = distinct_sets_df.filter("copies > 1").selectExpr(
        "content AS small", "content AS large", "size AS shared", "1D AS similarity"
    )
    matches_df = _verify_candidate_pairs(
        _generate_candidate_pairs(items_df, threshold_pct), items_df, threshold_pct
    ).unionByName(identical_df)
    named_df = lookup(
        matches_df,
        sets_df.selectExpr("content AS small", "name AS one"),
        ["small"],
        "inner",
    )
    pairs_df = _blocked_join(
        named_df,
        sets_df.selectExpr("content AS large", "name AS other"),
        "large",
        "other",
    )
    return pairs_df.filter("small != large OR one < other").selectExpr(
        "least(one, other) AS name_a",
        "greatest(one, other) AS name_b",
        "shared",
        "similarity",
    )


def _generate_candidate_pairs(items: DataFrame, threshold_pct: int) -> DataFrame:
    """Return pairs where both sets have enough items, from their rarest shared item onward, to meet the threshold."""
    bands_df = total(items, ["content", "band"], items="count(*)")
    bands_df = extend(
        bands_df, remaining="sum(items) OVER (PARTITION BY content ORDER BY band DESC)"
    ).drop("items")
    prefix_df = materialize(
        lookup(
            items,
            bands_df,
            ["content", "band"],
            "inner",
            f"remaining * 100 >= size * {threshold_pct}",
        )
    )
    # The smaller set in a pair must share a larger fraction of its items, so its prefix is shorter.
    short_prefix_df = prefix_df.filter(
        f"remaining * {100 + threshold_pct} >= size * {2 * threshold_pct}"
    )
    pairs_df = _blocked_join(
        short_prefix_df.selectExpr("item", "content AS small", "size AS small_size"),
        prefix_df.selectExpr("item", "content AS large", "size AS large_size"),
        "item",
        "large",
    )
    is_ordered = (
        "(small_size < large_size OR small_size = large_size AND small < large)"
    )
    return (
        pairs_df.filter(
            f"{is_ordered} AND small_size * 100 >= large_size * {threshold_pct}"
        )
        .drop("item")
        .distinct()
    )


def _verify_candidate_pairs(
    candidates_df: DataFrame, items: DataFrame, threshold_pct: int
) -> DataFrame:
    shared_df = _blocked_join(
        items.selectExpr("content AS small", "item"),
        materialize(candidates_df),
        "small",
        "large",
    )
    shared_df = lookup(
        shared_df,
        items.selectExpr("content AS large", "item"),
        ["large", "item"],
        "left_semi",
    )
    overlap_df = total(
        shared_df,
        ["small", "large", "small_size + large_size AS sizes"],
        shared="count(*)",
    )
    return overlap_df.filter(
        f"shared * 100 >= (sizes - shared) * {threshold_pct}"
    ).selectExpr(
        "small",
        "large",
        "shared",
        f"{safe_divide('shared', 'sizes - shared')} AS similarity",
    )


def _blocked_join(
    df: DataFrame, partners: DataFrame, key: str, salt_col: str
) -> DataFrame:
    """Inner join on ``key``, salting hot keys to handle skew on both sides."""
    hot_keys_df = total(
        partners, [key], blocks=f"ceil(count(*) / {PARTNERS_PER_BLOCK})"
    ).filter("blocks > 1")
    partners = extend(
        lookup(partners, hot_keys_df, [key]),
        block=f"pmod(xxhash64({salt_col}), coalesce(blocks, 1))",
    )
    df = extend(
        lookup(df, hot_keys_df, [key]),
        block="explode(sequence(0L, coalesce(blocks, 1) - 1))",
    )
    # Fix the partition count, because Spark sizes tasks by input and this join's output can be far larger.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.drop("blocks")
        .repartition(num_partitions, key, "block")
        .join(partners, [key, "block"])
        .drop("block", "blocks")
    )
