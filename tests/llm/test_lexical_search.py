"""Test blocked index search against brute-force BM25 scoring. All texts are synthetic."""

import math
import re
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from spotledger.llm import blocked_index, lexical_search, words
from spotledger.llm.blocked_index import BlockedIndex
from spotledger.llm.lexical_search import (
    Bm25,
    count_terms,
    index_documents,
    ranked_search,
)
from spotledger.llm.queries import RANKED_DOCUMENTS_SQL, benchmark_matches
from tests.comparing import describe_differences
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    make_df,
    generate_text,
)

TEXTS = [
    generate_text(seed, 5 + seed, ("en", "de", "el")[seed % 3]) for seed in range(150)
]
TEXTS += [
    *EDGE_CASE_TEXTS,
    *[generate_text(3, 40)] * 25,
    "ÉTÉ été Été a_b A-B",
    "the " * 3000,
]
QUERY_TEXTS = [apply_random_edits(text[:90], 1, 2) for text in TEXTS[:150:7]] + [
    *EDGE_CASE_TEXTS,
    generate_text(3, 40),
    "ÉtÉ b b b",
    "unheard",
    "THE",
]


def terms_of(text):
    return Counter(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def reference_bm25_ranking(texts, query_texts, k=10, k1=8, b=75):
    docs = {
        doc_id: terms for doc_id, text in enumerate(texts) if (terms := terms_of(text))
    }
    doc_freqs = Counter(term for terms in docs.values() for term in terms)
    total_length = sum(map(Counter.total, docs.values()))

    def score(query, doc):
        length_norm = k1 * (100 - b + b * doc.total() * len(docs) // total_length)
        idfs = {
            t: math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * doc_freqs[t] + 1)))
            for t in query & doc
        }
        return sum(
            query[t] * idf * (10**9 * doc[t] // (1000 * doc[t] + length_norm))
            for t, idf in idfs.items()
        )

    rankings = (
        sorted((-score(query, doc), doc_id) for doc_id, doc in docs.items())
        for query in map(terms_of, query_texts)
    )
    return [
        (item_id, rank, doc_id, -neg_score)
        for item_id, ranking in enumerate(rankings)
        for rank, (neg_score, doc_id) in enumerate(ranking[:k], 1)
        if neg_score
    ]


def make_items_df(spark, texts):
    return make_df(
        spark,
        {
            "item_id": pa.array(range(len(texts)), pa.int64()),
            "text": pa.array(texts, pa.string()),
        },
    )


def search(spark, texts, query_texts, **options):
    return sorted(
        ranked_search(
            index_documents(documents(spark, texts)),
            make_items_df(spark, query_texts),
            **options,
        ).collect()
    )


def test_ranking_matches_brute_force(spark):
    assert search(spark, TEXTS, QUERY_TEXTS) == reference_bm25_ranking(
        TEXTS, QUERY_TEXTS
    )


@pytest.mark.usefixtures("as_if_large")
def test_ranking_matches_brute_force_with_small_limits_and_no_broadcast(
    spark, monkeypatch
):
    small_limits = {
        "SHARD_BYTES": 4000,
        "GROUP_TERMS": 150,
        "PART_CELLS": 600,
        "MAX_BROADCAST_BYTES": 0,
        "WAVE_GROWTH": 8,
    }
    for name, value in small_limits.items():
        monkeypatch.setattr(lexical_search, name, value)
    monkeypatch.setattr(blocked_index, "BLOCK_DOCS", 2)
    monkeypatch.setattr(blocked_index, "SUMMARY_WIDTH", 3)
    assert search(
        spark, TEXTS, QUERY_TEXTS, k=3, scoring=Bm25(12, 100)
    ) == reference_bm25_ranking(TEXTS, QUERY_TEXTS, 3, 12, 100)


def test_searches_across_incrementally_appended_indexes(spark, tmp_path):
    docs_df = documents(spark, TEXTS)
    for batch_df in (docs_df.filter("doc_id < 90"), docs_df.filter("doc_id >= 90")):
        index_documents(batch_df).write.parquet(str(tmp_path), mode="append")
    result_df = ranked_search(
        spark.read.parquet(str(tmp_path)), make_items_df(spark, QUERY_TEXTS)
    )
    assert sorted(result_df.collect()) == reference_bm25_ranking(TEXTS, QUERY_TEXTS)


def test_recomputed_postings_are_consistent_and_duplicate_shards_are_ignored(
    spark, tmp_path
):
    documents(spark, TEXTS).write.parquet(str(tmp_path / "docs"))
    index_df = index_documents(spark.read.parquet(str(tmp_path / "docs")))
    # Each write recomputes the index, like tasks that rerun after an executor is lost partway through a shuffle read.
    for predicate in ("crc32(term) % 2 = 0", "crc32(term) % 2 = 1", "true"):
        index_df.filter(predicate).write.parquet(str(tmp_path / "index"), mode="append")
    result_df = ranked_search(
        spark.read.parquet(str(tmp_path / "index")), make_items_df(spark, QUERY_TEXTS)
    )
    assert sorted(result_df.collect()) == reference_bm25_ranking(TEXTS, QUERY_TEXTS)


def test_long_documents_and_queries_are_not_truncated(spark):
    long_text = " ".join(f"w{i % 9000}" for i in range(900_000)) + " needle"
    texts = [long_text, "w1 w2", "hay"]
    query_texts = ["needle", long_text]
    assert search(spark, texts, query_texts) == reference_bm25_ranking(
        texts, query_texts
    )


def test_deduplicates_by_id_and_drops_null_ids(spark):
    docs_df = documents(spark, ["a b", "b c", "c"]).union(
        documents(spark, ["a b", "a"])
    )
    items_df = make_items_df(spark, ["b"]).union(make_items_df(spark, ["a"]))
    index_df = index_documents(
        docs_df.unionByName(docs_df.drop("doc_id"), allowMissingColumns=True)
    )
    result_df = ranked_search(
        index_df,
        items_df.unionByName(items_df.drop("item_id"), allowMissingColumns=True),
    )
    assert sorted(result_df.collect()) == reference_bm25_ranking(
        ["a b", "b c", "c"], ["b"]
    )


def test_term_in_every_document_scores_zero(spark):
    assert search(spark, ["the"] * 600, ["the"]) == []


@pytest.mark.parametrize(
    ("texts", "items"), [([], ["a"]), (["a"], []), ([None, " !"], ["a", None])]
)
def test_inputs_without_terms_return_no_matches(spark, texts, items):
    assert search(spark, texts, items) == []


def test_benchmark_query_matches_reference_sql(spark, data_dir):
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark"):
            conn.read_parquet(
                str(data_dir / "sf0.01" / f"{table}.parquet")
            ).create_view(table)
        expected = conn.sql(RANKED_DOCUMENTS_SQL).to_arrow_table()
    assert len(expected) and not describe_differences(
        benchmark_matches(spark, str(data_dir / "sf0.01")).toArrow(), expected
    )


@pytest.mark.parametrize("block_bytes", [1, 50, 1 << 20])
def test_term_counts_are_independent_of_block_size(monkeypatch, block_bytes):
    monkeypatch.setattr(words, "BLOCK_BYTES", block_bytes)
    texts = [*EDGE_CASE_TEXTS, *TEXTS[:20], "ab", "cd"]
    vocab, *postings = count_terms(pa.array([(text or "").encode() for text in texts]))
    term_counts = {
        (vocab[term_id].as_py(), doc_id): count
        for term_id, doc_id, count in zip(*postings)
        if term_id
    }
    assert term_counts == {
        (term, i): count
        for i, text in enumerate(texts)
        for term, count in terms_of(text).items()
    }


@pytest.fixture(scope="module")
def topical():
    """Return an index, queries and topic labels. Each document has term 0 plus the terms of one of 20 topics."""
    rng = np.random.default_rng(0)
    topics = rng.integers(0, 20, 2000)
    impacts = (
        rng.integers(500, 1000, (2000, 201))
        * np.c_[np.ones(2000), np.arange(200) // 10 == topics[:, None]]
    )
    queries = [np.r_[0, 1 + 10 * topic : 6 + 10 * topic] for topic in range(20)]
    return (
        BlockedIndex(impacts.astype(np.int32), np.ones(201, int), queries),
        queries,
        topics,
    )


def test_posting_blocks_group_similar_documents_and_summaries_store_max_impacts(
    topical,
):
    index, _, topics = topical
    for term, posting_list in enumerate(index.lists):
        blocks = [
            index.members[index.starts[block] : index.starts[block + 1]]
            for block in posting_list.blocks
        ]
        assert (
            sorted(np.concatenate(blocks))
            == np.flatnonzero(index.impacts[:, term]).tolist()
        )
        assert (
            posting_list.summaries.T
            == [index.impacts[docs].max(axis=0)[posting_list.terms] for docs in blocks]
        ).all()
        assert all(len(set(topics[docs])) == 1 for docs in blocks)


def test_block_summaries_prune_most_documents_for_common_term(topical):
    index, queries, _ = topical
    for terms in queries:
        term_weights = np.r_[2, np.ones(5, int)]
        scored_docs, scores = index.search(terms, term_weights, 10, 1)
        assert (
            np.sort(scores)[-10:].tolist()
            == np.sort(index.impacts[:, terms] @ term_weights)[-10:].tolist()
        )
        assert len(scored_docs) < 150
