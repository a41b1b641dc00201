"""SparkSession configuration tuned for these jobs. None of the settings affect results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Clean up checkpoints once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A conversion generates more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Plans with many formulas can exceed the JVM's JIT method size limit. Make Spark split the code instead.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # With per-session class loading, compiling generated code makes a remote call for every class lookup.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column costs more than planning a small job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the SparkSession. Omit ``master`` when running with ``spark-submit``."""
    builder = SparkSession.builder.appName("spotledger").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def create_isolated_session(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Create a session that copies the config of ``spark`` and applies ``settings`` without affecting other jobs."""
    session = spark.newSession()
    for key, value in (
        spark.conf.getAll | dict(settings)
    ).items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session
