"""Tests for the pipeline stages on a synthetic corpus and the queries at small scale factors."""

import hashlib
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

import corpus_pipeline
from spotledger.llm import queries
from spotledger.llm.pipeline import keep_known_languages, run_stages
from spotledger.workspace import hadoop_path, stage
from tests.llm.corpus import index_by_id, documents, generate_text
from tests.llm.test_quality import TEXT_CORRUPTIONS, make_labels_df
from tests.llm.test_repeats import reference_remove_repeats
from tests.llm.test_simhash import reference_fingerprint, reference_components


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.001")


def column(folder, table_name, column_name):
    table = pq.read_table(f"{folder}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column_name].to_pylist()))


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def test_each_stage_removes_only_expected_documents(spark, tmp_path, library_tokenizer):
    clean = {
        doc_id: generate_text(doc_id, 30 + 9 * doc_id, ("en", "de")[doc_id % 2])
        for doc_id in range(100)
    }
    corrupted = {
        100 + 2 * i: TEXT_CORRUPTIONS[i % 4](generate_text(-i, 80)) for i in range(24)
    }
    passage = generate_text("shared", 70)
    injected = {
        200: clean[98],
        202: clean[98].replace(" ", "  ", 3),
        204: None,
        206: "",
        208: "1234 5678",
    }
    injected |= {
        210: f"{generate_text(210, 90)} {passage}\n",
        212: f"{generate_text(212, 90)}\n{passage} end",
        214: clean[96][:900],
    }
    texts = clean | corrupted | injected
    labels = [(doc_id, int(doc_id in clean)) for doc_id in clean | corrupted]
    make_labels_df(spark, labels).write.parquet(str(tmp_path / "labels.parquet"))

    docs_df = input_df = documents(
        spark, texts, [("en", "de")[doc_id % 2] for doc_id in texts]
    )
    removed_ids_by_stage = [{204, 206, 208}, set(corrupted), {200, 202}, {214}]
    for (name, transform), removed_ids in zip(
        corpus_pipeline.STAGES, removed_ids_by_stage
    ):
        docs_df = stage(transform(spark, docs_df, str(tmp_path)), name)
        texts = {
            doc_id: text for doc_id, text in texts.items() if doc_id not in removed_ids
        }
        assert (
            docs_df.dtypes == input_df.dtypes
            and index_by_id(docs_df).keys() == texts.keys()
        ), name

    texts[212] = f"{generate_text(212, 90)}\n end"
    actual = {
        doc_id: (row.text, row.n_chars, row.score)
        for doc_id, row in index_by_id(docs_df).items()
    }
    assert actual == {
        doc_id: (text, len(text), "clash") for doc_id, text in texts.items()
    }
    token_ids = {doc_id: [] for doc_id in texts}
    for piece in sorted(
        corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path)).collect()
    ):
        token_ids[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert {
        doc_id: library_tokenizer.decode(ids[:-1]) for doc_id, ids in token_ids.items()
    } == texts


def test_pipeline_returns_no_rows_for_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    make_labels_df(spark, []).write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_language_filter_without_labels_drops_only_texts_with_no_letters(spark):
    docs_df = documents(
        spark, [generate_text(0, 50), generate_text(1, 50, "ja"), None, "", "1234 !!"]
    )
    assert index_by_id(keep_known_languages(spark, docs_df, "")).keys() == {0, 1}


def test_interrupted_run_resumes_after_last_completed_stage(spark, tmp_path):
    documents(spark, ["a", "b", "c"]).write.parquet(str(tmp_path / "documents.parquet"))
    staged_files = []

    def drop_first(spark, docs_df, folder):
        docs_df = stage(docs_df.filter("doc_id > 0"), "working")
        staged_files.append(hadoop_path(spark, docs_df.inputFiles()[0]))
        return docs_df

    def run_pipeline(condition):
        stages = [
            ("first", drop_first),
            ("second", lambda spark, docs_df, folder: docs_df.filter(condition)),
        ]
        return run_stages(spark, str(tmp_path), stages, str(tmp_path / "the results"))

    with pytest.raises(PySparkException, match="interrupted"):
        run_pipeline("raise_error('interrupted') IS NULL")
    assert index_by_id(run_pipeline("doc_id < 2")).keys() == {1}
    assert [fs.exists(path) for fs, path in staged_files] == [False]


def test_exact_query_digests_match_reference(spark, folder, library_tokenizer):
    texts = column(folder, "documents", "text")
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    components = reference_components(fingerprints, 4)
    deduplicated = reference_remove_repeats(texts, 100)
    token_ids = {
        doc_id: library_tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }
    assert index_by_id(queries.simhash_components(spark, folder)) == {
        i: (i, f"{fingerprints[i]:016x}", components[i]) for i in texts
    }
    assert index_by_id(queries.bpe_round_trip(spark, folder)) == {
        i: (
            i,
            len(token_ids[i]),
            sha256(",".join(map(str, token_ids[i])).encode()),
            sha256(texts[i].encode()),
        )
        for i in texts
    }
    assert index_by_id(queries.removed_repeats(spark, folder)) == {
        i: (i, size, size - len(kept_bytes), len(spans), sha256(kept_bytes))
        for i, (size, spans, kept_bytes) in deduplicated.items()
    }
    pieces = queries.packed_pieces(spark, folder).collect()
    assert sum(piece.length for piece in pieces) == sum(
        len(ids) + 1 for ids in token_ids.values()
    )
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            np.array([*token_ids[piece.doc_id], 0], "<u4")[piece.start :][
                : piece.length
            ]
        )


def test_shard_and_archive_queries_match_source_tables(spark, folder):
    assignments = index_by_id(queries.hilbert_shards(spark, folder))
    texts = {
        doc_id: text.encode()
        for doc_id, text in column(folder, "documents", "text").items()
    }
    expected_metadata = {
        doc_id: (len(text) + 8, zlib.crc32(text), "rows")
        for doc_id, text in texts.items()
    }
    assert {
        doc_id: row[1:4] for doc_id, row in assignments.items()
    } == expected_metadata
    assert (
        np.ptp(
            [
                Counter(row.shard for row in assignments.values())[shard]
                for shard in range(24)
            ]
        )
        <= 1
    )
    with duckdb.connect() as conn:
        conn.read_parquet(f"{folder}/pages.parquet").create_view("pages")
        expected = conn.sql(queries.ARCHIVED_PAGES_SQL).fetchall()
    assert sorted(queries.warc_round_trip(spark, folder).collect()) == sorted(expected)


def test_classifiers_are_accurate_on_held_out_rows(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    langs, predictions = column(folder, "documents", "lang"), index_by_id(
        queries.predicted_languages(spark, folder)
    )
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in predictions.items()
    )
    assert (
        np.mean(
            [
                predictions[i].lang_pred == lang
                for i, lang in langs.items()
                if predictions[i].held_out
            ]
        )
        >= 0.97
    )
    labels, predictions = column(folder, "labels", "quality"), index_by_id(
        queries.quality_scores(spark, folder)
    )
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in predictions.items()
    )
    assert (
        np.mean(
            [
                predictions[i].predicted == label
                for i, label in labels.items()
                if predictions[i].held_out
            ]
        )
        >= 0.97
    )


def test_embedding_queries_agree_with_brute_force(spark, folder):
    vectors = np.array(
        [
            vector
            for _, vector in sorted(column(folder, "embeddings", "embedding").items())
        ]
    )
    actual_pairs = {
        (row.query_id, row.vec_id)
        for row in queries.embedding_neighbours(spark, folder).collect()
    }
    exact_neighbours = {
        i: np.argsort(np.linalg.norm(vectors - vectors[i], axis=1))[1:11]
        for i in range(0, len(vectors), 100)
    }
    assert (
        np.mean(
            [
                (query_id, vec_id) in actual_pairs
                for query_id, vec_ids in exact_neighbours.items()
                for vec_id in vec_ids
            ]
        )
        >= 0.9
    )
    link_counts = (
        vectors @ vectors.T >= 0.95 * np.outer(*[np.linalg.norm(vectors, axis=1)] * 2)
    ).sum(axis=1) - 1
    assert [
        row.n_links
        for row in sorted(queries.embedding_components(spark, folder).collect())
    ] == link_counts.tolist()
