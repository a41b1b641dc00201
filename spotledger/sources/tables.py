"""Read input tables stored as ``<name>.parquet`` in one folder. Each table is a single file or a folder of files."""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from spotledger.schemas import TABLES, to_ddl
from spotledger.sources.bucketed import get_bucket_count, read_bucketed
from spotledger.sources.exports import DropFolder
from spotledger.sources.rules import RuleLoader
from spotledger.sources.streams import create_file_stream_reader
from spotledger.workspace import hadoop_path, read_spots


@dataclass(frozen=True)
class Limits:
    """Size limits for inputs that are processed as a single unit. Increase them if the cluster has enough memory."""

    # Option lists are user-facing menus and are inlined in query plans.
    option_rows: int = 100_000
    # The template is sent to every task that writes workbooks.
    template_bytes: int = 20_000_000
    # Larger exports in a drop folder are split into byte ranges of this size and parsed in parallel.
    range_bytes: int = 8 << 20
    # Approximate batch size for retrying and logging deliveries after an outage.
    retries_per_batch: int = 500_000


DEFAULT_LIMITS = Limits()


class Tables:
    """Reads each table on first use, with its declared schema.

    A DataFrame passed by table name overrides the stored table::

        Tables(spark, "s3a://billing/tables", sheet_rows=spark.table("ledger"))
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | os.PathLike,
        limits: Limits = DEFAULT_LIMITS,
        **overrides: DataFrame,
    ) -> None:
        if unknown_tables := overrides.keys() - TABLES.keys():
            raise ValueError(f"Unknown tables: {', '.join(sorted(unknown_tables))}")
        self.spark = spark
        self.folder = os.fspath(folder).rstrip("/")
        self.limits = limits
        self.drop_folder: DropFolder | None = None
        self._frames = overrides

    def __contains__(self, name: str) -> bool:
        fs, path = hadoop_path(self.spark, f"{self.folder}/{name}.parquet")
        return name in self._frames or fs.exists(path)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            path = f"{self.folder}/{name}.parquet"
            schema = to_ddl(TABLES[name])
            if name == "raw_spots" and (buckets := get_bucket_count(self.spark, path)):
                self._frames[name] = read_bucketed(self.spark, path, buckets)
            elif name == "raw_spots":
                self._frames[name] = read_spots(
                    self.spark,
                    [path],
                    lambda session: session.read.schema(schema).parquet(path),
                )
            else:
                self._frames[name] = self.spark.read.schema(schema).parquet(path)
        return self._frames[name]

    def replacing(self, **overrides: DataFrame) -> Tables:
        """Return a copy with the given tables overridden."""
        tables = Tables(
            self.spark, self.folder, self.limits, **{**self._frames, **overrides}
        )
        tables.drop_folder = None if "export_files" in overrides else self.drop_folder
        return tables

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the stored table as a streaming DataFrame that picks up files as they are added."""
        reader = create_file_stream_reader(self.spark, files_per_batch).schema(
            to_ddl(TABLES[name])
        )
        # The file stream source accepts a single file only if its path is a glob.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    @property
    def exports(self) -> DataFrame:
        """The delivered files: the drop folder listing (metadata only) if configured, otherwise ``export_files``."""
        return self.drop_folder.deliveries if self.drop_folder else self["export_files"]

    @property
    def deliveries(self) -> DataFrame:
        """Metadata for the delivered files, including ``size`` and excluding ``file_text``."""
        if self.drop_folder:
            return self.exports
        return self.exports.selectExpr(
            "* EXCEPT (file_text)", "bigint(octet_length(file_text)) AS size"
        )

    @cached_property
    def rules(self) -> RuleLoader:
        """The station's language rules, market codes and option lists."""
        return RuleLoader(self.__getitem__, self.limits.option_rows)


Source = str | os.PathLike | Tables


def open_tables(
    spark: SparkSession, source: Source, exports_dir: str | None = None
) -> Tables:
    """Open the tables in a folder, or reuse an existing ``Tables`` instance.

    If ``exports_dir`` is set, the files in that drop folder override ``export_files``.
    """
    tables = source if isinstance(source, Tables) else Tables(spark, source)
    if not exports_dir:
        return tables
    tables = tables.replacing()
    tables.drop_folder = DropFolder(spark, exports_dir, tables.limits.range_bytes)
    return tables
