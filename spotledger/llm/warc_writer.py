"""WARC writer that deduplicates page payloads using revisit records."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotledger.errors import ConfigurationError
from spotledger.files import Folder, open_folder
from spotledger.llm.rows import ID_SALT, select_with_id, deduplicate_by_id, utf8_bytes
from spotledger.llm.warc_records import format_record
from spotledger.operators.frames import salted_lookup, total
from spotledger.workspace import stage

# WARC extension fields for a record's page id and, on revisits, the page id of the original response.
PAGE_FIELD = "WARC-Page-ID"
ORIGINAL_FIELD = "WARC-Refers-To-Page-ID"
# Non-alphanumeric characters that are exempt from percent-encoding in URIs.
URI_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="
HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
ROWS_PER_BATCH = 256


def write_archives(
    pages: DataFrame,
    path: str,
    *,
    min_revisit_bytes: int = 100,
    compression: int | None = 1,
    file_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
) -> DataFrame:
    """Write one record per page to an empty directory, and return each file's ``name``, ``records`` and ``size``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id is written as a response
    and the others as revisits of it. Records are gzip members at level ``compression``, or uncompressed if it is None.
    Each file holds about ``file_bytes`` of payload, or less if more files are needed to use all cores.

    Null payloads are written as empty, and payloads are never truncated. Null or empty URLs become ``about:blank``,
    and invalid URI characters are percent-encoded. Empty input writes no files. Completed files are immutable. Rows
    are deduplicated by id, keeping the payload that sorts last.
    """
    spark = pages.sparkSession
    folder = open_folder(spark, path, create=True)
    if next(folder.entries(), None):
        raise ConfigurationError(f"{path} already holds files.")
    pages = deduplicate_by_id(
        select_with_id(
            pages, id_col, payload=utf8_bytes(payload_col), url=utf8_bytes(url_col)
        )
    )

    digests = pages.selectExpr(
        "id", "sha2(payload, 256) AS digest", "length(payload) AS size"
    )
    digests = stage(digests, "digests")
    originals = total(
        digests.filter(f"size >= {min_revisit_bytes}"),
        ["digest"],
        original="min(id)",
        pages="count(*)",
    )
    metadata = salted_lookup(
        digests, originals.filter("pages > 1").drop("pages"), ["digest"], ID_SALT
    )
    # Materialise first, as Spark may restart the payload shuffle when it replans an adjacent join.
    metadata = stage(metadata, "record-roles")
    payload_bytes = digests.agg(F.sum("size")).first()[0] or 0
    num_files = max(
        spark.sparkContext.defaultParallelism, -(-payload_bytes // file_bytes)
    )

    # Shuffle payloads only once: the same partitioning by id serves both the join and the output files.
    records = pages.repartition(num_files, "id").join(
        metadata.repartition(num_files, "id").hint("shuffle_hash"), "id"
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(_write_warc_file, folder, uuid.uuid4(), date, compression)
    records = records.withColumn("file", F.spark_partition_id())
    return stage(
        records.mapInArrow(write_partition, "name string, records long, size long"),
        "archive-files",
    )


def _write_warc_file(
    folder: Folder,
    crawl: uuid.UUID,
    date: str,
    compression: int | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    pages = _iter_pages(batches)
    if not (first_page := next(pages, None)):
        return
    filename = f"pages-{first_page['file']:06d}.warc" + (
        "" if compression is None else ".gz"
    )
    # Never overwrite: another task attempt may have written the same records in a different order, and readers may
    # already depend on its offsets.
    with folder.create(filename, replace=False) as stream:
        records = (
            format_record(*_record(page, crawl, date), compression)
            for page in chain([first_page], pages)
        )
        sizes = list(map(stream.write, records))
    yield pa.record_batch(
        {"name": [filename], "records": [len(sizes)], "size": [sum(sizes)]}
    )


def _iter_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    chunks = (
        batch.slice(start, ROWS_PER_BATCH)
        for batch in batches
        for start in range(0, len(batch), ROWS_PER_BATCH)
    )
    return (page for chunk in chunks for page in chunk.to_pylist())


def _record(page: dict, crawl: uuid.UUID, date: str) -> tuple[dict[str, str], bytes]:
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{uuid.uuid5(crawl, str(page['id'])).urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"], URI_SAFE_CHARS) or "about:blank",
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        PAGE_FIELD: page["id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if page["original"] in (None, page["id"]):
        return fields, HTTP_HEADER_TEMPLATE % page["size"] + page["payload"]
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": f"<{uuid.uuid5(crawl, str(page['original'])).urn}>",
        "WARC-Refers-To-Date": date,
        ORIGINAL_FIELD: page["original"],
    }
    return fields | revisit_fields, HTTP_HEADER_TEMPLATE % page["size"]
