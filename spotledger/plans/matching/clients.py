"""Fuzzy matching of manually entered client names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spotledger.functions.billing import resolve_client_name
from spotledger.operators.components import with_component
from spotledger.operators.frames import extend, lookup, total
from spotledger.sources.tables import Source, open_tables
from spotledger.workspace import materialize


def client_name_groups(
    spark: SparkSession, source: Source, *, min_length: int = 8
) -> DataFrame:
    """Map each client name to its most frequent variant, so that no client is billed under several names.

    Names match if they are equal ignoring case, whitespace and punctuation, or if their normalized forms have at least
    ``min_length`` characters and an edit distance of 1. Groups are connected components, so matching is transitive.
    """
    headers = open_tables(spark, source)["order_headers"]
    clients = total(
        headers,
        [f"{resolve_client_name('textbox171', 'textbox172')} AS client"],
        order_count="count(*)",
    )
    clients = extend(
        clients.filter("client != ''"),
        plain=r"regexp_replace(lower(client), r'[^\p{L}\p{N}]', '')",
    )
    # A name without letters or digits is its own match key, which can't collide with any normalized name.
    clients = materialize(extend(clients, form="IF(plain = '', client, plain)"))

    # Two keys are one edit apart if and only if substituting or inserting one wildcard gives them a common pattern.
    match_keys = (
        clients.filter(f"length(plain) >= {min_length:d}").select("form").distinct()
    )
    match_keys = extend(match_keys, kept="explode(sequence(0, length(form)))")
    patterns = ", ".join(
        f"concat(left(form, kept), '*', substring(form, kept + {offset}))"
        for offset in (1, 2)
    )
    edges = extend(
        extend(match_keys, pattern=f"explode(array_distinct(array({patterns})))"),
        link="unhex(md5(pattern))",
    )

    clients = materialize(with_component(clients, "form", edges))
    canonical = "min(struct(-order_count, client)).client"
    groups = total(clients, ["component"], canonical=canonical, spellings="count(*)")
    return lookup(clients, groups, ["component"]).select(
        "client", "order_count", "canonical", "spellings"
    )
