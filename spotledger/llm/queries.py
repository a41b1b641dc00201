"""Queries that run each operator on a full table from a folder of ``<name>.parquet`` tables and return a compact result."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotledger.errors import ConfigurationError
from spotledger.llm.bpe import Tokenizer, encode_texts, load_tokenizer
from spotledger.llm.embedding_dedup import group_similar_embeddings
from spotledger.llm.language_id import (
    LanguageModel,
    fit_language_model,
    identify_languages,
)
from spotledger.llm.lexical_search import Bm25, index_documents, ranked_search
from spotledger.llm.neighbours import find_nearest_neighbours
from spotledger.llm.packing import pack_by_retrieval
from spotledger.llm.quality import QualityModel, fit_quality_model, score_quality
from spotledger.llm.repeats import remove_repeats
from spotledger.llm.rows import select_with_id, deduplicate_by_id, utf8_bytes
from spotledger.llm.sharding import assign_shards
from spotledger.llm.simhash import group_by_simhash
from spotledger.llm.vectors import is_finite
from spotledger.llm.warc_reader import extract_archived_pages, read_archives
from spotledger.llm.warc_writer import write_archives
from spotledger.llm.whitening import fit_whitening, identity_error, whitened
from spotledger.workspace import new_scratch_path, stage

TOKENIZER_FILE = "byte_bpe_50k.json"
MIN_QUALITY_SCORE = 0.3
NUM_SHARDS = 24
METADATA_COLUMNS = ("lang", "source")
# Holdout sets: documents excluded from training so that the two classifiers can be evaluated on them.
LANGUAGE_HOLDOUT_FILTER = "(crc32(string(doc_id)) % 4 = 2)"
QUALITY_HOLDOUT_FILTER = "(crc32(string(doc_id)) % 5 = 0)"

# DuckDB SQL equivalent of ``warc_round_trip``, over the ``pages`` table.
ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
), originals AS (
    SELECT *, if(payload_bytes >= 100, min(page_id) OVER (PARTITION BY payload_digest), page_id) AS original
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(original = page_id, 'response', 'revisit') AS record_type,
       nullif(original, page_id) AS refers_to
FROM originals
"""

# DuckDB SQL equivalent of ``benchmark_matches``, over the ``documents`` and ``benchmark`` tables.
RANKED_DOCUMENTS_SQL = r"""
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark
), terms AS (
    SELECT is_item, id, term, count(*) AS tf
    FROM texts,
         unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                   '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS found(term)
    GROUP BY ALL
), postings AS (
    SELECT id AS doc_id, term, tf, sum(tf) OVER (PARTITION BY id) AS n, count(*) OVER (PARTITION BY term) AS df
    FROM terms WHERE NOT is_item
), corpus AS (
    SELECT count(DISTINCT doc_id) AS docs, sum(tf) AS length FROM postings
), scores AS (
    SELECT asked.id AS item_id, doc_id,
           sum(asked.tf * floor(1000 * ln((2 * docs + 2) / (2 * df + 1)))::BIGINT
               * (1000000000 * postings.tf // (1000 * postings.tf + 8 * (25 + 75 * n * docs // length)))) AS score
    FROM terms AS asked JOIN postings USING (term), corpus WHERE is_item GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id,
       score::BIGINT AS score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = group_by_simhash(
        read_table(spark, folder, "documents"), shingle_words=4, max_distance=4
    )
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    tokenizer = load_default_tokenizer(spark, tokenizer_dir)
    encoded = encode_texts(
        read_table(spark, folder, "documents"), tokenizer, with_decoded=True
    )
    return encoded.selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed 1,024-token sequences, with a checksum of its token ids."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_dir).drop(
        "ids"
    )


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's edge count at cosine similarity >= 0.95, its component, and whether deduplication keeps it."""
    groups = group_similar_embeddings(
        read_table(spark, folder, "embeddings"), threshold=0.95
    )
    return groups.selectExpr(
        "vec_id", "n_links", "component_id", "vec_id = component_id AS kept"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score, its predicted label, and whether it is in the holdout set."""
    docs = read_table(spark, folder, "documents")
    scores = score_quality(
        docs, train_quality_model(docs, read_table(spark, folder, "labels"))
    )
    predicted_expr = f"int(score >= {MIN_QUALITY_SCORE}D) AS predicted"
    return scores.selectExpr(
        "doc_id", f"{QUALITY_HOLDOUT_FILTER} AS held_out", "score", predicted_expr
    )


def hilbert_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards of equal row count, clustered by language, source and size.

    Rows are deduplicated by id, keeping the largest.
    """
    text = utf8_bytes("text")
    text_stats = {"size": F.length(text).cast("long") + 8, "text_crc32": F.crc32(text)}
    docs = select_with_id(
        read_table(spark, folder, "documents"),
        "doc_id",
        **text_stats,
        **{c: F.col(c) for c in METADATA_COLUMNS},
    )
    docs = deduplicate_by_id(stage(docs, "sizes")).withColumnRenamed("id", "doc_id")
    sharded = docs.join(
        assign_shards(docs, [*METADATA_COLUMNS, "size"], NUM_SHARDS), "doc_id"
    )
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "curve",
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's predicted language, its probability, and whether the document is in the holdout set."""
    docs = read_table(spark, folder, "documents")
    predictions = identify_languages(docs, train_language_model(docs))
    return predictions.selectExpr(
        "doc_id", f"{LANGUAGE_HOLDOUT_FILTER} AS held_out", "lang_pred", "score"
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten nearest neighbours, by Euclidean distance, of every vector whose id is divisible by 100."""
    vectors = read_table(spark, folder, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter("vec_id % 100 = 0"), k=10
    ).withColumnRenamed("distance", "score")


def removed_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate substrings of 100 bytes or more; return per-document counts and a digest of the remaining text."""
    return remove_repeats(
        read_table(spark, folder, "documents"), min_bytes=100
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def warc_round_trip(
    spark: SparkSession, folder: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return each page's record metadata."""
    archive_dir = archive_dir or new_scratch_path(spark, "archives")
    write_archives(
        read_table(spark, folder, "pages"), archive_dir, min_revisit_bytes=100
    )
    pages = extract_archived_pages(read_archives(spark, archive_dir))
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten documents by BM25 score for each benchmark item."""
    index = index_documents(read_table(spark, folder, "documents"))
    queries = read_table(spark, folder, "benchmark")
    matches = ranked_search(
        index, queries, k=10, scoring=Bm25(k1_tenths=8, b_percent=75)
    )
    return matches.withColumnRenamed("query_id", "item_id")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's top eight whitened components, their explained variance ratios, and the whitening error.

    Values are first converted to fixed point so that ``deviation`` (``n`` squared times the vector's squared distance
    from the mean) is exact. It is null if it overflows 64 bits, and vectors whose values overflow are excluded.
    """
    fixed_point_expr = "transform(embedding, c -> IF(abs(double(c)) < 9e15, floor(1024 * double(c)) + 100000, NULL)) AS embedding"
    vectors = stage(
        read_table(spark, folder, "embeddings").selectExpr("vec_id", fixed_point_expr),
        "fixed-point",
    )
    vectors = vectors.filter(
        F.col("vec_id").isNotNull() & is_finite(F.col("embedding"))
    )
    model = fit_whitening(vectors, components=8)
    vectors = vectors.withColumn("whitened", whitened(vectors, model, "embedding"))

    n = model.moments.count
    sums_expr = (
        f"from_json('{list(map(int, model.moments.sums))}', 'array<decimal(38)>')"
    )
    offsets_expr = f"zip_with(embedding, {sums_expr}, (x, s) -> try_cast({n}BD * coalesce(x, 0) - s AS bigint))"
    deviation_expr = f"aggregate({offsets_expr}, 0L, (sum, offset) -> try_add(sum, try_multiply(offset, offset))) AS deviation"
    exploded = vectors.selectExpr("vec_id", deviation_expr, "whitened").selectExpr(
        "*", "posexplode(whitened) AS (place, value)"
    )
    return exploded.selectExpr(
        "vec_id",
        "place + 1 AS component",
        f"{n}L AS n",
        "deviation",
        "value AS whitened",
        f"from_json('{model.explained.tolist()}', 'array<double>')[place] AS explained",
        f"{identity_error(vectors)!r}D AS identity_error",
    )


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train the language classifier on the documents outside the holdout set."""
    return fit_language_model(docs.filter(f"NOT {LANGUAGE_HOLDOUT_FILTER}"))


def train_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train the quality classifier on the labels outside the holdout set, with document length as a metadata feature."""
    return fit_quality_model(
        docs, labels.filter(f"NOT {QUALITY_HOLDOUT_FILTER}"), metadata=["n_chars"]
    )


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each chunk with its token ids and their checksum."""
    chunks = pack_by_retrieval(
        docs,
        load_default_tokenizer(docs.sparkSession, tokenizer_dir),
        window=1024,
        end_id=0,
    )
    return chunks.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def load_default_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Tokenizer:
    """Load the byte-level BPE tokenizer from ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ConfigurationError(
            f"Pass the folder that holds {TOKENIZER_FILE}, or set TOKENIZER_DIR."
        )
    return load_tokenizer(Path(tokenizer_dir, TOKENIZER_FILE), spark)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")
