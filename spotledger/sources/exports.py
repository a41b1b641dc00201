"""Read export files from a drop folder in parallel byte ranges.

Every top-level ``*.csv`` file is included, regardless of its size or filename prefix. Uploads should therefore use a
different suffix until they are complete.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import cached_property, partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from spotledger.files import Folder, list_files, open_folder, repartition_files_by_size
from spotledger.functions import csv_text
from spotledger.operators.frames import extend
from spotledger.operators.sections import plan_file_splits, scan_quote_states
from spotledger.schemas import NO_READ_ERROR, READ_ERROR_TYPE
from spotledger.workspace import register_pickle_by_value, stage

register_pickle_by_value(__name__)

LISTING_SCHEMA = (
    "delivery_id bigint, source_file string, arrived_at timestamp, size bigint"
)
# Initial read size when scanning for the end of a header or line. Each subsequent read doubles the buffer.
INITIAL_READ_BYTES = 4096
# Records can't be split, and Spark limits a single value to 2 GB. A file with an oversized record fails as unreadable.
MAX_RECORD_BYTES = 1 << 30

_FILE_COLUMNS = ["delivery_id", "source_file", "arrived_at", "size"]
_BATCH_BYTES = 8 << 20
# Matches three preamble lines, any blank lines, and the column header record. Python's end-of-input anchor is \Z.
_HEADER_PATTERN = re.compile(
    rf"(?:[^\n]*+\n){{3}}(?:[ \t]*+\r?\n)*+{csv_text.RECORD_PATTERN}\r?\n".replace(
        r"\z", r"\Z"
    ).encode()
)

# Takes an open file and a row describing what to read, and returns (byte offset, content).
FetchFn = Callable[[pa.NativeFile, dict], tuple[int | None, bytes]]


class DropFolder:
    """Reads the exports in a folder. Each task reads at most about ``range_bytes`` of a file at a time.

    Unreadable files get a ``read_error`` instead of text. Its ``is_gone`` flag is set if the file was removed or
    replaced after listing, so a delivery is never validated against another delivery's content.
    """

    def __init__(self, spark: SparkSession, path: str, range_bytes: int) -> None:
        self.spark = spark
        self.folder = open_folder(spark, path)
        self.range_bytes = range_bytes

    @cached_property
    def deliveries(self) -> DataFrame:
        """One row per file. A file redelivered with a different modification time or size gets a new ``delivery_id``."""
        return list_files(self.spark, self.folder, ".csv").selectExpr(
            "xxhash64(name, modified, size) AS delivery_id",
            "name AS source_file",
            "modified AS arrived_at",
            "size",
        )

    @property
    def has_split_files(self) -> bool:
        """Whether any file exceeds ``range_bytes`` and is therefore read in splits."""
        return not self.deliveries.filter(f"size > {self.range_bytes}").isEmpty()

    def heads(self, deliveries: DataFrame) -> DataFrame:
        """Read only each delivery's header, up to and including the column names, into ``file_text``."""
        return _decode_content(self._read(_init_read_state(deliveries), _head, "0"))

    def sections(self, deliveries: DataFrame) -> DataFrame:
        """Read each delivery as one or more splits, each with the file header and the records after ``rows_before``."""
        files = stage(_init_read_state(deliveries), "deliveries")
        large_files_df = files.filter(f"size > {self.range_bytes}")
        splits_df = extend(
            files.filter(f"size <= {self.range_bytes}"),
            head="0L",
            start="0L",
            stop="size",
            rows_before="0L",
        )
        if not large_files_df.isEmpty():
            splits_df = splits_df.unionByName(
                stage(self._split(large_files_df).select(splits_df.columns), "sections")
            )
        return _decode_content(
            self._read(splits_df, _section, "stop - start").drop(
                "head", "start", "stop"
            )
        )

    def _split(self, files: DataFrame) -> DataFrame:
        """Plan splits for large files. If any byte range of a file fails to read, return only its error rows."""
        headers_df = self._read(files, _head, "0").selectExpr(
            *_FILE_COLUMNS, "read_error", "bigint(length(content)) AS head"
        )
        last_range_expr = f"greatest(size - head - 1, 0) div {self.range_bytes}"
        ranges_df = stage(
            extend(headers_df, range=f"explode(sequence(0, {last_range_expr}))"),
            "byte-ranges",
        )
        ranges_df = extend(ranges_df, start=f"head + range * {self.range_bytes}")
        ranges_df = self._read(
            extend(ranges_df, stop=f"least(start + {self.range_bytes}, size)"),
            _lines,
            "stop - start",
        )
        scanned_df = stage(scan_quote_states(ranges_df), "quoting")
        failed_df = scanned_df.filter("read_error IS NOT NULL")
        splits_df = plan_file_splits(
            scanned_df.join(failed_df.select("delivery_id"), "delivery_id", "left_anti")
        )
        return splits_df.unionByName(failed_df, allowMissingColumns=True)

    def _read(self, df: DataFrame, fetch: FetchFn, size: str) -> DataFrame:
        """Add ``offset`` and ``content`` columns by calling ``fetch`` on each row without a ``read_error``."""
        df = repartition_files_by_size(
            extend(df, second="unix_seconds(arrived_at)"), size
        )
        schema = f"{df.drop('read_error').schema.toDDL()}, offset long, content binary, read_error {READ_ERROR_TYPE}"
        return df.mapInArrow(partial(_read_batches, self.folder, fetch), schema).drop(
            "second"
        )


def _init_read_state(deliveries: DataFrame) -> DataFrame:
    return deliveries.selectExpr(*_FILE_COLUMNS, f"{NO_READ_ERROR} AS read_error")


def _decode_content(df: DataFrame) -> DataFrame:
    return extend(df, file_text="make_valid_utf8(CAST(content AS string))").drop(
        "size", "offset", "content"
    )


def _read_batches(
    folder: Folder, fetch: FetchFn, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        column_types = {
            "offset": pa.int64(),
            "content": pa.binary(),
            "read_error": batch["read_error"].type,
        }
        results, buffered_bytes = [], 0
        for stop, row in enumerate(batch.drop_columns("arrived_at").to_pylist(), 1):
            results.append(
                (None, None, row["read_error"])
                if row["read_error"]
                else _try_fetch(folder, fetch, row)
            )
            buffered_bytes += len(results[-1][1] or b"")
            if buffered_bytes >= _BATCH_BYTES or stop == len(batch):
                output_batch = batch[stop - len(results) : stop].drop_columns(
                    "read_error"
                )
                for (name, data_type), values in zip(
                    column_types.items(), zip(*results)
                ):
                    output_batch = output_batch.append_column(
                        name, pa.array(values, data_type)
                    )
                yield output_batch
                results, buffered_bytes = [], 0


def _try_fetch(
    folder: Folder, fetch: FetchFn, row: dict
) -> tuple[int | None, bytes | None, dict | None]:
    try:
        with folder.open(row["source_file"]) as file:
            if (file.size(), folder.modified_second(row["source_file"])) != (
                row["size"],
                row["second"],
            ):
                raise FileNotFoundError
            return *fetch(file, row), None
    except FileNotFoundError:
        return (
            None,
            None,
            {
                "is_gone": True,
                "reason": "The file was removed or replaced after it was listed.",
            },
        )
    except OSError as error:
        return (
            None,
            None,
            {"is_gone": False, "reason": f"The file can't be read: {error}"},
        )


def _head(file: pa.NativeFile, _row: dict) -> tuple[int, bytes]:
    return 0, _read_until_match(file, _HEADER_PATTERN)


def _lines(file: pa.NativeFile, row: dict) -> tuple[int | None, bytes]:
    """Read the complete lines that start within a byte range. A range inside a single line returns no content."""
    file.seek(row["start"] - 1)
    chunk = file.read(row["stop"] - row["start"])
    if not (line_start := chunk.find(b"\n") + 1):
        return None, b""
    return row["start"] - 1 + line_start, chunk[line_start:] + _read_until_match(
        file, re.compile(rb"[^\n]*+\n")
    )


def _section(file: pa.NativeFile, row: dict) -> tuple[int, bytes]:
    _check_record_size(row["stop"] - row["start"])
    return row["start"], file.read(row["head"]) + file.read_at(
        row["stop"] - row["start"], row["start"]
    )


def _read_until_match(file: pa.NativeFile, pattern: re.Pattern[bytes]) -> bytes:
    """Return the bytes matching ``pattern`` at the current position, or all remaining bytes if it never matches."""
    buffer = b""
    while chunk := file.read(max(len(buffer), INITIAL_READ_BYTES)):
        if match := pattern.match(buffer := buffer + chunk):
            return match[0]
        _check_record_size(len(buffer))
    return buffer


def _check_record_size(size: int) -> None:
    if size >= MAX_RECORD_BYTES:
        raise OSError(
            f"one of its records doesn't end within {MAX_RECORD_BYTES:,} bytes"
        )
