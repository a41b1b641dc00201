"""File streams that process a backlog in bounded micro-batches."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

# Progress is checkpointed after each micro-batch, so at most this much input is reprocessed after a crash.
BYTES_PER_BATCH = 256 * 2**30


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a reader that limits each micro-batch to ``files_per_batch`` files, or ``BYTES_PER_BATCH`` by default."""
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
