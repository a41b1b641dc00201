"""Test that rows with null IDs and exact duplicate rows do not affect the results for other rows."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from spotledger.llm import queries
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, embeddings, generate_text
from tests.llm.test_quality import make_labels_df
from tests.llm.test_warc import make_pages_df

TEXTS = [
    generate_text(seed % 12, 60, ("en", "el")[seed % 2]) for seed in range(16)
] + EDGE_CASE_TEXTS
# Maps each query to the columns to compare, and whether duplicate input rows produce duplicate output rows.
QUERIES = {
    queries.simhash_components: ("*", True),
    queries.bpe_round_trip: ("*", True),
    queries.packed_pieces: ("doc_id doc_tokens", False),
    queries.embedding_components: ("*", True),
    queries.quality_scores: ("doc_id held_out", True),
    queries.hilbert_shards: ("*", False),
    queries.predicted_languages: ("doc_id held_out", True),
    queries.embedding_neighbours: ("*", False),
    queries.removed_repeats: ("*", True),
    queries.warc_round_trip: ("*", False),
}


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    clean_dir, dirty_dir = (
        str(tmp_path_factory.mktemp(name)) for name in ("clean", "odd")
    )
    tables = {
        "documents": (
            "doc_id",
            documents(spark, TEXTS, ["en", "el"] * 8 + [None] * len(EDGE_CASE_TEXTS)),
        ),
        "labels": (
            "doc_id",
            make_labels_df(
                spark, [(doc_id, int(doc_id < 16)) for doc_id in range(len(TEXTS))]
            ),
        ),
        "embeddings": (
            "vec_id",
            embeddings(spark, [[1.0, 0.0], [1.0, 0.0], [1.0, 0.1], [0.0, 1.0], None]),
        ),
        "pages": ("page_id", make_pages_df(spark, TEXTS)),
    }
    for name, (id_col, df) in tables.items():
        df.write.parquet(f"{clean_dir}/{name}.parquet")
        df.union(df).union(df.withColumn(id_col, F.lit(None))).write.parquet(
            f"{dirty_dir}/{name}.parquet"
        )
    return clean_dir, dirty_dir


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_results_on_dirty_input_match_clean_input(spark, folders, query):
    (columns, keeps_duplicates), (clean, dirty) = QUERIES[query], (
        query(spark, input_dir) for input_dir in folders
    )
    if query is queries.packed_pieces:
        clean, dirty = (
            df.groupBy("doc_id").agg(F.sum("length").alias("doc_tokens"))
            for df in (clean, dirty)
        )
    clean, dirty = (df.select(columns.split()).collect() for df in (clean, dirty))
    assert sorted(dirty) == sorted(clean * 2 if keeps_duplicates else clean)


def test_sharding_packing_and_warc_keep_last_content_for_duplicate_id(spark, tmp_path):
    for texts in (["a" * 200, "a" * 200], ["b" * 300]):
        documents(spark, texts).write.parquet(
            f"{tmp_path}/documents.parquet", mode="append"
        )
        make_pages_df(spark, texts).write.parquet(
            f"{tmp_path}/pages.parquet", mode="append"
        )
    input_dir = str(tmp_path)
    expected_df = queries.pack_documents(documents(spark, ["b" * 300, "a" * 200]))
    assert sorted(
        queries.hilbert_shards(spark, input_dir).select("doc_id", "size").collect()
    ) == [(0, 308), (1, 208)]
    assert sorted(queries.packed_pieces(spark, input_dir).collect()) == sorted(
        expected_df.drop("ids").collect()
    )
    records_df = queries.warc_round_trip(spark, input_dir).select(
        "page_id", "payload_bytes", "record_type"
    )
    assert sorted(records_df.collect()) == [(0, 300, "response"), (1, 200, "response")]


def test_pipeline_packs_each_distinct_document_once(spark, folders):
    totals = (
        corpus_pipeline.run(spark, folders[1])
        .groupBy("doc_id", "doc_tokens")
        .sum("length")
        .collect()
    )
    assert sorted(
        doc_id
        for doc_id, doc_tokens, packed_tokens in totals
        if packed_tokens == doc_tokens
    ) == list(range(12))
