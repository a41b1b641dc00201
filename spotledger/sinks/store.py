"""A versioned table that supports upserts by key without rewriting or deleting files.

Partitioning by order would need one directory per order, and partition overwrites are not atomic. Instead, each write
creates a new ``version=...`` directory of ordinary files, and each key resolves to the latest version containing it. A
version is committed when its numbered marker is renamed into ``_commits``, so readers never see a partial write. The
latest commit marker fully describes the table. Assumes a single writer at a time.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, replace
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotledger.errors import SpotLedgerError
from spotledger.schemas import to_ddl
from spotledger.sinks.buckets import bucket_id, get_latest_rows, filter_by_keys
from spotledger.workspace import hadoop_path, read_spots

# By default, Spark writes JSON timestamps with only millisecond precision.
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# A stream replays only its last micro-batch, so retaining a few labels is sufficient.
_MAX_RETAINED_LABELS = 16


class Version(NamedTuple):
    """A single write, which supersedes any earlier versions numbered ``since`` or higher."""

    number: int
    since: int
    label: str
    token: str

    @classmethod
    def parse(cls, name: str) -> Version:
        number, since, label, token = name.split(".")
        return cls(int(number), int(since), label, token)

    def __str__(self) -> str:
        return f"{self.number:010d}.{self.since}.{self.label}.{self.token}"

    @property
    def writes(self) -> int:
        """The number of writes this version covers, used as a proxy for its size."""
        return self.number - self.since + 1


@dataclass
class VersionedTable:
    """A fixed-schema table stored as a directory of versions. Without a ``key``, upserts append rows.

    ``sort_by`` range-partitions files on that column so that filters can skip files. ``buckets`` partitions each
    version by a hash of the key; the bucket count is fixed when the table is created. Tables with ``holds_spots``
    set are read in small input splits.
    """

    spark: SparkSession
    path: str
    columns: Mapping[str, str]
    key: Sequence[str] = ()
    file_format: str = "parquet"
    sort_by: str | None = None
    buckets: int = 0
    holds_spots: bool = False

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> VersionedTable:
        """Open an existing table using the schema, key and format in its latest commit marker."""
        if not (marker := cls(spark, path, {})._newest_marker()):
            raise FileNotFoundError(f"Nothing has been written to {path}.")
        return cls(spark, path, **marker["layout"])

    def upsert(self, df: DataFrame, label: str = "run") -> DataFrame:
        """Insert or replace all rows for the keys in ``df`` and return the new rows read back from storage."""
        return self._commit(df, label)

    def overwrite(self, df: DataFrame, label: str = "run") -> DataFrame:
        """Overwrite the table with ``df`` and return the rows read back from storage."""
        return self._commit(df, label, since=1)

    def read(self, keys: Sequence | None = None) -> DataFrame:
        """Read the current snapshot, optionally filtered to ``keys``. Later writes do not affect the result."""
        return self._resolve(self.live_versions(), keys)

    def compact(self) -> None:
        """Compact all live versions into one, leaving the older directories unreferenced."""
        self.overwrite(self.read(), "compacted")

    def limit_versions(self, most: int) -> None:
        """Compact the latest versions if the number of live versions exceeds ``most``.

        An older version is included only once the newer ones cover at least as many writes, so a stream does not
        repeatedly rewrite its entire history.
        """
        versions = self.live_versions()
        if len(versions) <= most:
            return
        older, to_compact = versions[:-2], versions[-2:]
        while older and older[-1].writes <= sum(
            version.writes for version in to_compact
        ):
            to_compact.insert(0, older.pop())
        self._commit(self._resolve(to_compact), "compacted", since=to_compact[0].since)

    def has_label(self, label: str) -> bool:
        """Return whether a recent commit used ``label``."""
        return label in self._newest_marker().get("labels", [])

    def live_versions(self) -> list[Version]:
        """Return the versions in the current snapshot, oldest first."""
        return [Version.parse(name) for name in self._newest_marker().get("live", [])]

    def _newest_marker(self) -> dict:
        """Load the latest commit marker. Marker numbers are contiguous, so a binary search avoids listing them."""

        def is_missing(number: int) -> bool:
            fs, path = hadoop_path(self.spark, self._marker(number))
            return not fs.exists(path)

        upper_bound = next(
            1 << exponent for exponent in count() if is_missing(1 << exponent)
        )
        if not (
            number := bisect_left(
                range(upper_bound), True, upper_bound // 2 + 1, key=is_missing
            )
            - 1
        ):
            return {}
        fs, path = hadoop_path(self.spark, self._marker(number))
        with closing(fs.open(path)) as file:
            marker = json.loads(file.readAllBytes())
        self.buckets = marker["layout"].get("buckets", 0)
        return marker

    def _commit(self, df: DataFrame, label: str, since: int | None = None) -> DataFrame:
        if not label.isidentifier():
            raise ValueError(
                f"A label may hold only letters, digits and underscores: {label!r}"
            )
        previous_marker = self._newest_marker()
        number = previous_marker.get("number", 0) + 1
        version = Version(number, since or number, label, uuid.uuid4().hex[:12])
        conformed_df = df.selectExpr(
            *(
                f"CAST({name} AS {data_type}) AS {name}"
                for name, data_type in self.columns.items()
            )
        )
        if self.sort_by:
            # Use a row hash as a tiebreaker to avoid skew when many rows share a sort value.
            conformed_df = conformed_df.orderBy(self.sort_by, F.xxhash64(*self.columns))
        writer = conformed_df.write
        if self.buckets:
            bucketed_df = conformed_df.withColumn(
                "bucket", bucket_id(F.col(self.key[0]), self.buckets)
            )
            writer = bucketed_df.write.partitionBy("bucket")
        writer.save(
            self._folder(version), self.file_format, timestampFormat=_TIMESTAMP_FORMAT
        )
        self._mark(version, previous_marker)
        return self._resolve([version])

    def _mark(self, version: Version, before: dict) -> None:
        retained_versions = [
            name
            for name in before.get("live", [])
            if Version.parse(name).number < version.since
        ]
        labels = [label for label in before.get("labels", []) if label != version.label]
        metadata = {
            "number": version.number,
            "live": [*retained_versions, str(version)],
            "labels": [*labels, version.label][-_MAX_RETAINED_LABELS:],
            "layout": {
                name: getattr(self, name)
                for name in ("columns", "key", "file_format", "sort_by", "buckets")
            },
        }
        fs, temp_path = hadoop_path(self.spark, f"{self._folder(version)}/_marker")
        with closing(fs.create(temp_path, False)) as marker_file:
            marker_file.write(json.dumps(metadata).encode())
        _, commit_path = hadoop_path(self.spark, self._marker(version.number))
        if fs.exists(commit_path) or not (
            fs.mkdirs(commit_path.getParent()) and fs.rename(temp_path, commit_path)
        ):
            raise SpotLedgerError(
                f"Another job wrote to {self.path} meanwhile, so this write doesn't count."
            )

    def _resolve(
        self, versions: Sequence[Version], keys: Sequence | None = None
    ) -> DataFrame:
        if not self.holds_spots:
            return self._newest_rows(versions, keys)
        version_dirs = [self._folder(version) for version in versions]
        return read_spots(
            self.spark,
            version_dirs,
            lambda spark: replace(self, spark=spark)._newest_rows(versions, keys),
        )

    def _newest_rows(
        self, versions: Sequence[Version], keys: Sequence | None
    ) -> DataFrame:
        def scan(subset: Sequence[Version]) -> DataFrame:
            return (
                self._scan(subset)
                if keys is None
                else filter_by_keys(self._scan(subset), self.key[0], keys, self.buckets)
            )

        needs_merge = self.key and len(versions) > 1
        df = (
            get_latest_rows(scan(versions), scan(versions[1:]), self.key)
            if needs_merge
            else scan(versions)
        )
        return df.select(*self.columns)

    def _marker(self, number: int) -> str:
        return f"{self.path}/_commits/{number:010d}"

    def _scan(self, versions: Sequence[Version]) -> DataFrame:
        columns = {**self.columns, "version": "string"} | (
            {"bucket": "int"} if self.buckets else {}
        )
        if not versions:
            null_exprs = (
                f"CAST(NULL AS {data_type}) AS {name}"
                for name, data_type in columns.items()
            )
            return self.spark.range(0).selectExpr(*null_exprs).limit(0)
        version_dirs = [self._folder(version) for version in versions]
        return self.spark.read.load(
            version_dirs,
            self.file_format,
            to_ddl(columns),
            basePath=self.path,
            mode="FAILFAST",
        )

    def _folder(self, version: Version) -> str:
        return f"{self.path}/version={version}"
