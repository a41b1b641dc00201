"""List, read and write files directly from Spark tasks using PyArrow.

Spark's built-in sources skip empty files and names starting with ``_`` or ``.``, and its writers generate file names.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from itertools import batched
from weakref import WeakSet

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from spotledger.errors import ConfigurationError
from spotledger.workspace import hadoop_path, register_pickle_by_value, stage

register_pickle_by_value(__name__)

TARGET_BYTES_PER_TASK = 32 << 20
# Opening a file costs about as much as reading this many bytes.
FILE_OPEN_COST_BYTES = 16 << 10
# Each listing task scans every name in the folder, so more tasks would only add load on the file server.
MAX_LISTING_TASKS = 16

_registered_sessions: WeakSet[SparkSession] = WeakSet()


@dataclass(frozen=True)
class Folder:
    """A serializable handle to a folder that is accessible from every executor."""

    files: fs.FileSystem
    path: str
    uri: str

    @classmethod
    def at(cls, uri: str) -> Folder:
        """Create a ``Folder`` from a fully qualified URI."""
        return cls(*fs.FileSystem.from_uri(uri), uri)

    @property
    def is_mounted(self) -> bool:
        """Whether the folder is on a local or locally mounted file system."""
        return isinstance(self.files, fs.LocalFileSystem)

    @property
    def forbidden(self) -> str:
        """The printable characters that this file system does not allow in file names."""
        return "/:" if self.files.type_name == "hdfs" else "/"

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for random-access reading."""
        return self.files.open_input_file(f"{self.path}/{name}")

    def modified_second(self, name: str) -> int | None:
        """Return a file's mtime in whole seconds, the precision common to all backends, or None if it is missing."""
        mtime_ns = self.files.get_file_info(f"{self.path}/{name}").mtime_ns
        return mtime_ns and mtime_ns // 10**9

    @contextmanager
    def create(self, name: str, replace: bool = True) -> Iterator[pa.NativeFile]:
        """Write a file atomically, so that task failures and retries are safe."""
        with self.draft(name, replace) as path, self.files.open_output_stream(
            path, None, buffer_size=1 << 16
        ) as file:
            yield file

    @contextmanager
    def draft(self, name: str, replace: bool = True) -> Iterator[str]:
        """Yield a temporary path to write to, and rename it to ``name`` if the block succeeds.

        If ``replace`` is false and the target exists by then, keep the target and delete the temporary file.
        """
        temp_path = f"{self.path}/.{uuid.uuid4().hex}.tmp"
        target_path = f"{self.path}/{name}"
        try:
            yield temp_path
        except Exception:
            with suppress(FileNotFoundError):
                self.files.delete_file(temp_path)
            raise
        if replace or not self.files.get_file_info(target_path).is_file:
            self.files.move(temp_path, target_path)
        else:
            self.files.delete_file(temp_path)

    def entries(
        self, name_filter: Callable[[str], bool] = bool
    ) -> Iterator[tuple[str, int, int]]:
        """Yield the name, size and mtime in microseconds of each file matching ``name_filter``, without recursing."""
        if self.is_mounted:
            with os.scandir(self.path) as dir_entries:
                for entry in dir_entries:
                    if (
                        name_filter(
                            name := os.fsencode(entry.name).decode(errors="replace")
                        )
                        and entry.is_file()
                    ):
                        with suppress(FileNotFoundError):
                            yield name, entry.stat().st_size, entry.stat().st_mtime_ns // 1000
        else:
            for info in self.files.get_file_info(fs.FileSelector(self.path)):
                if info.is_file and name_filter(info.base_name):
                    yield info.base_name, info.size, info.mtime_ns // 1000


class FolderListingDataSource(DataSource):
    """The ``folder_listing`` data source, which lists the files directly under ``uri`` whose names end in ``suffix``.

    File names are hash-partitioned across ``partitions`` tasks. Each task scans all names but fetches metadata only
    for its own partition, since those calls are the bottleneck on a network drive. Object stores return sizes with
    the listing, so they are listed by a single task.
    """

    @classmethod
    def name(cls) -> str:
        return "folder_listing"

    def schema(self) -> str:
        return "name string, size long, modified timestamp"

    def reader(self, schema: StructType) -> DataSourceReader:
        folder = Folder.at(self.options["uri"])
        num_partitions = (
            int(self.options.get("partitions", 1)) if folder.is_mounted else 1
        )
        return _FolderListingReader(
            folder, self.options.get("suffix", ""), num_partitions
        )


@dataclass(frozen=True)
class _FolderListingReader(DataSourceReader):
    folder: Folder
    suffix: str
    shares: int

    def partitions(self) -> list[InputPartition]:
        return [InputPartition(partition_id) for partition_id in range(self.shares)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        def is_in_partition(name: str) -> bool:
            return (
                name.endswith(self.suffix)
                and zlib.crc32(name.encode()) % self.shares == partition.value
            )

        arrow_schema = pa.schema(
            {
                "name": pa.string(),
                "size": pa.int64(),
                "modified": pa.timestamp("us", "UTC"),
            }
        )
        for entries in batched(self.folder.entries(is_in_partition), 10_000):
            yield pa.record_batch(list(zip(*entries)), arrow_schema)


def open_folder(spark: SparkSession, path: str, create: bool = False) -> Folder:
    """Return the ``Folder`` at ``path``, resolving the path the same way Spark does."""
    hadoop_fs, resolved_path = hadoop_path(spark, path)
    uri = (
        hadoop_fs.makeQualified(resolved_path)
        .toUri()
        .toASCIIString()
        .replace("s3a://", "s3://", 1)
    )
    try:
        folder = Folder.at(uri)
    except (OSError, pa.ArrowException) as error:
        raise ConfigurationError(f"PyArrow can't reach {uri}: {error}") from error
    if create:
        hadoop_fs.mkdirs(resolved_path)
    return folder


def list_files(spark: SparkSession, folder: Folder, suffix: str = "") -> DataFrame:
    """Return a materialized snapshot of the ``name``, ``size`` and ``modified`` time of the folder's files."""
    if folder.files.get_file_info(folder.path).type != fs.FileType.Directory:
        raise ConfigurationError(f"{folder.path} is not a folder.")
    if spark not in _registered_sessions:
        spark.dataSource.register(FolderListingDataSource)
        _registered_sessions.add(spark)
    num_tasks = min(spark.sparkContext.defaultParallelism, MAX_LISTING_TASKS)
    files_df = spark.read.format(FolderListingDataSource.name()).load(
        uri=folder.uri, suffix=suffix, partitions=num_tasks
    )
    return stage(files_df, "listing")


def repartition_files_by_size(files_df: DataFrame, size_col: str = "size") -> DataFrame:
    """Repartition a file listing, scaling the partition count to the bytes to be read, as given by ``size_col``."""
    num_files, cost_bytes = files_df.selectExpr(
        "count(*)", f"coalesce(sum({size_col} + {FILE_OPEN_COST_BYTES}), 0)"
    ).first()
    num_tasks = max(
        cost_bytes // TARGET_BYTES_PER_TASK,
        files_df.sparkSession.sparkContext.defaultParallelism,
    )
    return files_df.repartition(max(min(num_tasks, num_files), 1))
