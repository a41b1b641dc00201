"""Parallel WARC reader based on boundary-chain verification.

Archives have no index, and a record's magic bytes can also occur inside a payload, which may even be a nested archive.
Files are therefore divided into fixed-size splits, and each task emits every *candidate* record in its split with the
offset of its *successor*. The real records are the candidates on the successor chain from the start of the file.

The chain is resolved by two-level pointer jumping. Each task first jumps from its candidates to the first offset past
its split. Self-joins then double those jumps, so a file with n splits takes log2(n) passes over the offsets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from spotledger.files import Folder, list_files, open_folder
from spotledger.llm.warc_records import WarcArchive, WarcRecord
from spotledger.llm.warc_writer import ORIGINAL_FIELD, PAGE_FIELD
from spotledger.operators.frames import extend, salted_lookup
from spotledger.workspace import stage

DAMAGED_RECORD_TYPE = "damaged"
SPLITS_SCHEMA = "file string, split long, offsets array<long>, successors array<long>, exits array<long>"
_FIELDS_TYPE = pa.map_(pa.string(), pa.string())
RECORDS_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "fields": _FIELDS_TYPE,
        "http": _FIELDS_TYPE,
        "payload": pa.binary(),
    }
)


def read_archives(
    spark: SparkSession, path: str, *, split_bytes: int = 16 << 20
) -> DataFrame:
    """Read the records from a directory's ``.warc`` and ``.warc.gz`` files.

    Each row has the record's ``file``, ``offset``, ``record_type``, WARC header ``fields``, ``http`` headers and raw
    ``payload``. Header names are lower-cased. Records may span splits. If the record chain breaks before the end of a
    file, one ``damaged`` row is emitted and the remainder is skipped, as it can't be distinguished from payload.
    Empty files and directories return no rows.
    """
    folder = open_folder(spark, path)
    files = list_files(spark, folder).where(
        "size > 0 AND (name LIKE '%.warc' OR name LIKE '%.warc.gz')"
    )
    files = files.selectExpr("name AS file", f"(size - 1) div {split_bytes} AS last")
    num_splits, max_split_idx = files.selectExpr(
        "coalesce(sum(last + 1), 1)", "coalesce(max(last), 0)"
    ).first()
    num_tasks = min(
        num_splits, max(spark.sparkContext.defaultParallelism, num_splits // 8)
    )

    splits = files.selectExpr(
        "file", "explode(sequence(0, last)) AS split"
    ).repartition(num_tasks)
    splits = stage(
        splits.mapInArrow(
            partial(_find_candidate_offsets, folder, split_bytes), SPLITS_SCHEMA
        ),
        "record-candidates",
    )
    entries = _find_split_entry_offsets(
        splits, files.selectExpr("file", "0L AS entry"), max_split_idx.bit_length()
    )
    entries = extend(entries, split=f"entry div {split_bytes}")
    resolved = (
        splits.join(entries, ["file", "split"]).drop("exits").repartition(num_tasks)
    )
    return resolved.mapInArrow(
        partial(_read_split_records, folder, split_bytes),
        from_arrow_schema(RECORDS_SCHEMA),
    )


def extract_archived_pages(records: DataFrame) -> DataFrame:
    """Extract pages from records written by ``write_archives``.

    A revisit has a null ``payload``, and ``refers_to`` identifies the page that stores it. ``payload_bytes`` and
    ``payload_digest`` describe the full payload: computed for a response, and read from the headers for a revisit.
    A damaged archive raises an error.
    """
    error_expr = "raise_error(concat(file, ' is damaged at byte ', offset))"
    records = records.where(
        f"IF(record_type = '{DAMAGED_RECORD_TYPE}', {error_expr}, record_type IN ('response', 'revisit'))"
    )
    header_digest = "substring_index(fields['warc-payload-digest'], ':', -1)"
    return extend(
        records, payload="IF(record_type = 'response', payload, NULL)"
    ).selectExpr(
        f"bigint(fields['{PAGE_FIELD.lower()}']) AS page_id",
        "fields['warc-target-uri'] AS url",
        "record_type",
        f"bigint(fields['{ORIGINAL_FIELD.lower()}']) AS refers_to",
        "payload",
        "coalesce(length(payload), bigint(http['content-length'])) AS payload_bytes",
        f"coalesce(sha2(payload, 256), {header_digest}) AS payload_digest",
    )


def resolve_revisit_payloads(pages: DataFrame) -> DataFrame:
    """Fill in each revisit from ``extract_archived_pages`` with the payload of the response it refers to."""
    responses = pages.where("record_type = 'response'")
    payloads = responses.selectExpr("page_id AS refers_to", "payload")
    revisits = pages.where("record_type = 'revisit'").drop("payload")
    return responses.unionByName(
        salted_lookup(revisits, payloads, ["refers_to"], "pmod(xxhash64(page_id), 256)")
    )


def _find_split_entry_offsets(
    splits: DataFrame, reachable: DataFrame, num_passes: int
) -> DataFrame:
    """Find the offset at which each file's record chain enters each split. Every pass doubles the jump length."""
    jumps = splits.selectExpr(
        "file", "inline(arrays_zip(offsets, exits)) AS (entry, exit)"
    )
    jump_targets = (
        jumps.selectExpr("file", "exit AS entry").distinct().unionByName(reachable)
    )
    jumps = jumps.join(jump_targets, ["file", "entry"], "left_semi")
    for _ in range(num_passes):
        jumps = stage(jumps, "record-jumps")
        next_entries = reachable.join(jumps, ["file", "entry"]).selectExpr(
            "file", "exit AS entry"
        )
        reachable = stage(
            reachable.unionByName(next_entries).distinct(), "record-entries"
        )
        next_jumps = jumps.selectExpr("file", "entry AS exit", "exit AS beyond")
        jumps = jumps.join(next_jumps, ["file", "exit"]).selectExpr(
            "file", "entry", "beyond AS exit"
        )
    return reachable


def _open_splits(
    folder: Folder, split_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Yield each split's row, open archive, and start and stop byte offsets."""
    for split in (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    ):
        with folder.open(split["file"]) as file:
            archive, start = (
                WarcArchive(file, split["file"].endswith(".gz")),
                split["split"] * split_bytes,
            )
            stop = min(start + split_bytes, archive.size)
            archive.buffer(start, stop)
            yield split, archive, start, stop


def _find_candidate_offsets(
    folder: Folder, split_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each split's candidate record offsets with their successor and exit offsets.

    A candidate's exit is the first offset on its chain past the split, or -1 if the chain ends within the split.
    """
    for split, archive, start, stop in _open_splits(folder, split_bytes, batches):
        links = [
            (pos, next_pos)
            for pos in archive.magic_offsets(start, stop)
            if (next_pos := archive.successor(pos))
        ]
        offsets, successors = np.array(links, np.int64).reshape(-1, 2).T
        tails = np.where(
            np.isin(successors, offsets),
            np.searchsorted(offsets, successors),
            np.arange(len(offsets)),
        )
        while (tails[tails] != tails).any():
            tails = tails[tails]
        exits = np.where(successors[tails] >= stop, successors[tails], -1)
        row = split | {"offsets": offsets, "successors": successors, "exits": exits}
        yield pa.record_batch({name: [value] for name, value in row.items()})


def _read_split_records(
    folder: Folder, split_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for split, archive, _, stop in _open_splits(folder, split_bytes, batches):
        rows, batch_bytes = [], 0
        for offset, record in _iter_record_chain(
            archive,
            dict(zip(split["offsets"], split["successors"])),
            split["entry"],
            stop,
        ):
            content = (
                {"record_type": record.fields.get("warc-type"), **record._asdict()}
                if record
                else {}
            )
            rows.append(
                {
                    "file": split["file"],
                    "offset": offset,
                    "record_type": DAMAGED_RECORD_TYPE,
                }
                | content
            )
            if (
                batch_bytes := batch_bytes + len(content.get("payload", b"")) + 1024
            ) >= 4 << 20:
                yield pa.RecordBatch.from_pylist(rows, RECORDS_SCHEMA)
                rows, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, RECORDS_SCHEMA)


def _iter_record_chain(
    archive: WarcArchive, successors: dict[int, int], offset: int, stop: int
) -> Iterator[tuple[int, WarcRecord | None]]:
    while offset in successors:
        yield from (
            (offset, record) for record in archive.records(offset, successors[offset])
        )
        offset = successors[offset]
    if offset < stop:
        yield offset, None
