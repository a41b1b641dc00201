"""Assemble a single file from *segments*: rows of ``data`` and a byte offset (``position``) that cover the file.

On a mounted file system, each task writes its segments directly at their offsets. Other storage does not support
seeking, so tasks write consecutive part files sequentially and the file system concatenates them. If concatenation is
also unsupported, a single task merges the parts with a buffered copy.
"""

from __future__ import annotations

import posixpath
import shutil
from collections.abc import Iterator
from contextlib import suppress
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from spotledger.files import Folder, open_folder
from spotledger.operators.frames import extend
from spotledger.workspace import hadoop_path, register_pickle_by_value

register_pickle_by_value(__name__)

PART_BYTES = 128 << 20


class SparseFile:
    """An append-only, in-memory file that can reserve byte ranges for other writers."""

    def __init__(self) -> None:
        self.position = 0
        self.segments: list[tuple[int, bytes]] = []

    def write(self, data: bytes) -> int:
        self.segments.append((self.leave(len(data)), bytes(data)))
        return len(data)

    def leave(self, size: int) -> int:
        """Reserve ``size`` bytes and return their start offset."""
        self.position += size
        return self.position - size

    def tell(self) -> int:
        return self.position

    def flush(self) -> None:
        """Do nothing, as writes are unbuffered."""


def assemble_file(segments: DataFrame, path: str, name: str) -> None:
    """Write ``segments`` to the file ``name`` under ``path``, replacing any existing file only once complete."""
    folder = open_folder(segments.sparkSession, path, create=True)
    segments = segments.filter("length(data) > 0")
    with folder.draft(name) as draft:
        folder.files.open_output_stream(draft, None).close()
        if folder.is_mounted:
            segments.mapInArrow(
                partial(_write_in_place, draft), "segments long"
            ).count()
            return
        draft = posixpath.basename(draft)
        parts = extend(
            segments,
            part=f"concat('{draft}.', lpad(position div {PART_BYTES}, 12, '0'))",
        )
        parts = parts.repartition("part").sortWithinPartitions("position")
        # Collects only one name per part file.
        part_names = sorted(
            row.part
            for row in parts.mapInArrow(
                partial(_write_parts, folder), "part string"
            ).collect()
        )
        try:
            _concat_parts(segments.sparkSession, folder, path, part_names, draft)
        finally:
            for part_name in part_names:
                with suppress(FileNotFoundError):
                    folder.files.delete_file(f"{folder.path}/{part_name}")


def _concat_parts(
    spark: SparkSession, folder: Folder, path: str, parts: list[str], draft: str
) -> None:
    fs, target = hadoop_path(spark, f"{path}/{draft}")
    if fs.hasPathCapability(target, "fs.capability.paths.concat"):
        sources = spark.sparkContext._gateway.new_array(
            spark._jvm.org.apache.hadoop.fs.Path, len(parts)
        )
        sources[:] = [hadoop_path(spark, f"{path}/{part}")[1] for part in parts]
        fs.concat(target, sources)
    else:
        spark.range(1, numPartitions=1).mapInArrow(
            partial(_copy_parts, folder, parts, draft), "id long"
        ).count()


def _write_in_place(
    path: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each segment at its byte offset. Task retries are idempotent."""
    with open(path, "r+b") as file:
        for batch in batches:
            for segment in batch.to_pylist():
                file.seek(segment["position"])
                file.write(segment["data"])
            yield pa.record_batch({"segments": [len(batch)]})


def _write_parts(
    folder: Folder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for part, segments in groupby(
        (segment for batch in batches for segment in batch.to_pylist()),
        itemgetter("part"),
    ):
        with folder.create(part) as file:
            file.writelines(segment["data"] for segment in segments)
        yield pa.record_batch({"part": [part]})


def _copy_parts(
    folder: Folder, parts: list[str], name: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    with folder.create(name) as output_file:
        for part in parts:
            with folder.files.open_input_stream(
                f"{folder.path}/{part}", None
            ) as part_file:
                shutil.copyfileobj(part_file, output_file, 8 << 20)
    return batches
