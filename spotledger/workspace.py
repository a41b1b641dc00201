"""Cluster utilities for jobs, chiefly a shared folder where intermediate results survive executor loss."""

from __future__ import annotations

import gc
import re
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from spotledger.errors import ConfigurationError
from spotledger.session import create_isolated_session

# Spots compress so well that a Parquet split of this size holds a few hundred thousand rows.
SPOT_SPLIT_BYTES = 4 << 20

_scratch_exit_stack: ContextVar[ExitStack | None] = ContextVar(
    "scratch_block", default=None
)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset, and then gets a new folder under its ``spark.local.dir``.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not shared_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ConfigurationError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        shared_dir = tempfile.mkdtemp(
            prefix="spotledger-",
            dir=spark.conf.get("spark.local.dir", "").split(",")[0] or None,
        )
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_dir(spark)}/spotledger/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage with a reliable checkpoint."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` as Parquet, which provides size statistics and enables column pruning in later reads."""
    if exit_stack := _scratch_exit_stack.get():
        return exit_stack.enter_context(staged(rows, label))
    return _materialize(rows, new_scratch_path(rows.sparkSession, label))


@contextmanager
def staged(
    rows: DataFrame, label: str, holds_spots: bool = False
) -> Iterator[DataFrame]:
    """Stage a large temporary result like ``stage``, and delete its folder when the block exits."""
    path = new_scratch_path(rows.sparkSession, label)
    try:
        yield _materialize(rows, path, holds_spots)
    finally:
        fs, staging_dir = hadoop_path(rows.sparkSession, path)
        fs.delete(staging_dir, True)


@contextmanager
def scratch() -> Iterator[None]:
    """On exit, delete the tables created by ``stage`` in this block, including within ``run_concurrently``.

    Write any results before the block exits.
    """
    with ExitStack() as exit_stack:
        exit_stack.callback(
            _scratch_exit_stack.reset, _scratch_exit_stack.set(exit_stack)
        )
        yield


def read_spots(
    spark: SparkSession, paths: Sequence[str], read: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Load the spot files under ``paths`` with ``read``, using input splits of at most ``SPOT_SPLIT_BYTES``.

    A default-sized split holds millions of spots, so a few tasks would get all the work and spill to disk. Split size
    depends on the session that opened the files, so an isolated session reads them and the union rebinds them to ``spark``.
    """
    resolved_paths = (hadoop_path(spark, path) for path in paths)
    total_bytes = sum(
        fs.getContentSummary(path).getLength()
        for fs, path in resolved_paths
        if fs.exists(path)
    )
    if total_bytes <= SPOT_SPLIT_BYTES:
        return read(spark)
    split_conf = {
        "maxPartitionBytes": SPOT_SPLIT_BYTES,
        "openCostInBytes": SPOT_SPLIT_BYTES // 64,
    }
    rows = read(
        create_isolated_session(
            spark,
            {f"spark.sql.files.{name}": str(size) for name, size in split_conf.items()},
        )
    )
    return spark.createDataFrame([], rows.schema).limit(0).union(rows)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent steps concurrently, so that small ones don't leave the cluster idle, and return their results."""
    get_shared_dir(spark)
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]


def release_shuffles(spark: SparkSession) -> None:
    """Trigger garbage collection, which Spark needs before it cleans up the shuffle files of unused plans."""
    gc.collect()
    spark._jvm.System.gc()


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so that executors don't need the package installed.

    Within the package, these functions may depend only on functions and classes from modules that are also registered.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``, as Spark itself resolves them."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def _materialize(rows: DataFrame, path: str, holds_spots: bool = False) -> DataFrame:
    def read_parquet(spark: SparkSession) -> DataFrame:
        return spark.read.schema(rows.schema).parquet(path)

    rows.write.parquet(path)
    return (
        read_spots(rows.sparkSession, [path], read_parquet)
        if holds_spots
        else read_parquet(rows.sparkSession)
    )
