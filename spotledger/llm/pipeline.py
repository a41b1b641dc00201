"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the folder of input tables. All stages except the last
preserve their input columns, whatever their names. Documents with a null id are dropped and other nulls pass through.
Exact duplicate rows are kept or dropped together, and empty input returns no rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotledger.llm.language_id import has_letter, predict_language
from spotledger.llm.quality import predict_quality
from spotledger.llm.queries import (
    MIN_QUALITY_SCORE,
    train_language_model,
    train_quality_model,
    pack_documents,
    read_table,
)
from spotledger.llm.repeats import remove_marked_spans, mark_repeats
from spotledger.llm.rows import MAX_BROADCAST_IDS
from spotledger.llm.simhash import group_by_simhash
from spotledger.workspace import (
    hadoop_path,
    new_scratch_path,
    release_shuffles,
    scratch,
    stage,
)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or have a top language probability below 0.4.

    The model is trained on the ``lang`` column. If no document is labelled, all texts containing a letter are kept.
    """
    model = train_language_model(docs)
    accepted = (
        predict_language("text", model)["score"] >= MIN_LANGUAGE_SCORE
        if model.languages
        else has_letter("text")
    )
    return _drop_null_ids(docs).filter(accepted)


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the ``labels`` table. If it is empty, all are kept."""
    model = train_quality_model(docs, read_table(spark, folder, "labels"))
    return _drop_null_ids(docs).filter(
        predict_quality(docs, model) >= MIN_QUALITY_SCORE
    )


def keep_one_near_duplicate(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Remove near-duplicates using SimHash, keeping the smallest id in each connected component."""
    dupes_df = (
        group_by_simhash(docs, shingle_words=4, max_distance=4)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    dupes_df = stage(dupes_df, "near-duplicates")
    dupes_df = dupes_df.hint(
        "broadcast" if dupes_df.count() <= MAX_BROADCAST_IDS else "shuffle_hash"
    )
    return _drop_null_ids(docs).join(
        dupes_df, docs["doc_id"] == dupes_df["doc_id"], "left_anti"
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Remove spans of 100+ bytes that repeat earlier text, recompute ``n_chars`` and drop texts that become empty."""
    df = _drop_null_ids(docs).select("doc_id", F.struct("*").alias("doc"))
    df = df.join(mark_repeats(docs, min_bytes=100), "doc_id", "left")
    marked_text = F.when(F.col("marks").isNotNull(), F.col("doc.text"))
    df = df.withColumn(
        "rest",
        remove_marked_spans(marked_text, F.col("marks"), whole_characters=True)[
            "kept"
        ].cast("string"),
    )
    cleaned_doc = (
        F.col("doc")
        .withField("text", F.col("rest"))
        .withField("n_chars", F.length("rest").cast("long"))
    )
    df = df.withColumn(
        "doc", F.when(F.col("marks").isNull(), F.col("doc")).otherwise(cleaned_doc)
    )
    return df.filter("marks IS NULL OR rest != ''").select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return the pieces with their ids."""
    return pack_documents(docs)


def run_stages(
    spark: SparkSession,
    folder: str,
    stages: Sequence[tuple[str, Stage]],
    out_dir: str | None = None,
) -> DataFrame:
    """Run the stages on the folder's ``documents`` table, checkpointing each output as Parquet.

    Outputs go to ``<out_dir>/<number>-<name>/<attempt>``, and a stage's intermediate tables are deleted once its
    output is written. Rerunning with the same ``out_dir`` skips completed stages and reuses their output, so use a
    new ``out_dir`` for new input. The default is a new folder under ``spark.checkpoint.dir``.
    """
    docs = read_table(spark, folder, "documents")
    out_dir = out_dir or new_scratch_path(spark, "pipeline")
    for number, (name, run_stage) in enumerate(stages, 1):
        stage_dir = f"{out_dir}/{number}-{name}"
        if not (output_path := _find_completed_attempt(spark, stage_dir)):
            output_path = f"{stage_dir}/{uuid.uuid4().hex}"
            with scratch():
                run_stage(spark, docs, folder).write.parquet(output_path)
            release_shuffles(spark)
            pa.default_memory_pool().release_unused()
        docs = spark.read.parquet(output_path)
    return docs


def _find_completed_attempt(spark: SparkSession, stage_dir: str) -> str | None:
    """Return the path of an attempt with a ``_SUCCESS`` marker, or None if there is none."""
    fs, pattern = hadoop_path(spark, f"{stage_dir}/*/_SUCCESS")
    return next(
        (marker.getPath().getParent().toString() for marker in fs.globStatus(pattern)),
        None,
    )


def _drop_null_ids(docs: DataFrame) -> DataFrame:
    return docs.filter("doc_id IS NOT NULL")
