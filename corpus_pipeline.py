"""The corpus pipeline: language and quality filtering, near-duplicate and passage deduplication, sequence packing."""

from pyspark.sql import DataFrame, SparkSession

from spotledger.llm.pipeline import (
    cut_repeated_passages,
    keep_good_quality,
    keep_known_languages,
    keep_one_near_duplicate,
    pack_sequences,
    run_stages,
)

STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_near_duplicate),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed segments.

    If ``out_dir`` is set, each stage is checkpointed there and an interrupted run resumes after the last completed one.
    """
    return run_stages(spark, sf_dir, STAGES, out_dir)
