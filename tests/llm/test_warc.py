"""Tests that WARC archives round-trip exactly and record-like payloads are not parsed as records."""

import gzip
import hashlib
from itertools import product
import uuid

import pyarrow as pa
import pytest

from spotledger.errors import ConfigurationError
from spotledger.files import open_folder
from spotledger.llm import warc_writer
from spotledger.llm.warc_reader import (
    extract_archived_pages,
    read_archives,
    resolve_revisit_payloads,
)
from spotledger.llm.warc_writer import write_archives
from tests.llm.corpus import EDGE_CASE_TEXTS, index_by_id, make_df, generate_text


def make_warc_record(block, record_type="resource", extra=""):
    """Build a raw WARC record. These records, including the corrupt ones below, are synthetic test data."""
    header = f"WARC/1.0\r\nwarc-type: {record_type}\r\n{extra}content-length:  {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def make_pages_df(spark, payloads):
    urls = (["https://example.org/", None, "http://é/a b\r\nX: y"] * len(payloads))[
        : len(payloads)
    ]
    ids = pa.array(range(len(payloads)), pa.int64())
    return make_df(
        spark,
        {
            "page_id": ids,
            "url": pa.array(urls, pa.string()),
            "html": pa.array(payloads, pa.string()),
        },
    )


@pytest.mark.parametrize("compression", [None, 0, 1])
def test_pages_round_trip_with_duplicates_as_revisits(spark, tmp_path, compression):
    nested_warc = (
        make_warc_record(b"inner", "response", "WARC-Page-ID: 999\r\n") * 60
    ).decode()
    payloads = (
        [generate_text(seed, 10 * seed) for seed in range(30)]
        + EDGE_CASE_TEXTS * 2
        + [generate_text(0, 8000)]
        + [generate_text(9, 90)] * 25
    )
    payloads += [
        "é" * 50,
        "é" * 50,
        "s" * 99,
        "s" * 99,
        nested_warc,
        nested_warc[:-4],
        "\r\n\r\nWARC/1.1\r\n",
        "WARC/1.",
    ]
    manifest = write_archives(
        make_pages_df(spark, payloads), str(tmp_path), compression=compression
    ).collect()
    assert {row.name: row.size for row in manifest} == {
        path.name: path.stat().st_size for path in tmp_path.iterdir()
    }

    pages_df = extract_archived_pages(
        read_archives(spark, str(tmp_path), split_bytes=1500)
    )
    actual = index_by_id(resolve_revisit_payloads(pages_df), "page_id")
    contents = [(payload or "").encode() for payload in payloads]
    assert len(actual) == len(contents) == sum(row.records for row in manifest)
    for page_id, content in enumerate(contents):
        original_id = contents.index(content) if len(content) >= 100 else page_id
        type_and_reference = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        assert actual[page_id][2:] == (
            *type_and_reference,
            content,
            len(content),
            hashlib.sha256(content).hexdigest(),
        )
    assert [actual[page_id].url for page_id in (1, 2)] == [
        "about:blank",
        "http://%C3%A9/a%20b%0D%0AX:%20y",
    ]


def test_reads_only_top_level_records_from_nested_external_archives(spark, tmp_path):
    nested_records = [make_warc_record(f"inner {i}".encode()) for i in range(40)]
    bad_length_header = b"WARC/1.0\r\nContent-Length: 90000\r\n\r\n"
    blocks = [
        b"",
        b"".join(nested_records),
        b"".join(map(gzip.compress, nested_records)),
        bad_length_header,
        b"end",
    ]
    records = [
        make_warc_record(block, extra=f"Note: {'long ' * 1000}\r\n\tfolded\r\n")
        for block in blocks
    ]
    (tmp_path / "_plain.warc").write_bytes(b"".join(records))
    (tmp_path / "members.warc.gz").write_bytes(
        b"".join(gzip.compress(record, 0) for record in records)
    )
    (tmp_path / "single.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    (tmp_path / "empty.warc").touch()
    (tmp_path / "notes.txt").write_bytes(records[0])
    actual = read_archives(spark, str(tmp_path), split_bytes=701).collect()
    file_names = ["_plain.warc", "members.warc.gz", "single.warc.gz"]
    assert sorted((row.file, row.payload) for row in actual) == sorted(
        product(file_names, blocks)
    )
    assert all(
        row.record_type == "resource" and row.fields["note"].endswith("long  folded")
        for row in actual
    )


def test_reports_byte_offset_of_corrupt_records(spark, tmp_path):
    valid_record = make_warc_record(b"good")
    gzipped_record = gzip.compress(make_warc_record(b"good"))
    (tmp_path / "cut.warc").write_bytes(
        valid_record + make_warc_record(valid_record * 3)[:-9]
    )
    (tmp_path / "cut.warc.gz").write_bytes(gzipped_record + gzipped_record[:-3])
    (tmp_path / "junk.warc").write_bytes(b"junk" + valid_record)
    records_df = read_archives(spark, str(tmp_path), split_bytes=len(valid_record))
    assert sorted(row[:3] for row in records_df.collect()) == [
        ("cut.warc", 0, "resource"),
        ("cut.warc", len(valid_record), "damaged"),
        ("cut.warc.gz", 0, "resource"),
        ("cut.warc.gz", len(gzipped_record), "damaged"),
        ("junk.warc", 0, "damaged"),
    ]
    with pytest.raises(Exception, match="is damaged at byte"):
        extract_archived_pages(records_df).collect()


def test_handles_empty_input_and_rejects_existing_archives(spark, tmp_path):
    assert write_archives(make_pages_df(spark, []), str(tmp_path)).collect() == []
    assert read_archives(spark, str(tmp_path)).collect() == []
    (tmp_path / "earlier.warc").touch()
    with pytest.raises(ConfigurationError, match="already holds"):
        write_archives(make_pages_df(spark, ["page"]), str(tmp_path))


def test_task_retry_with_reordered_pages_is_idempotent(spark, tmp_path):
    common_fields = {
        "file": 0,
        "url": b"",
        "payload": b"x",
        "size": 1,
        "digest": "",
        "original": None,
    }

    def run_attempt(page_ids):
        batch = pa.RecordBatch.from_pylist(
            [common_fields | {"id": page_id} for page_id in page_ids]
        )
        manifest = list(
            warc_writer._write_warc_file(
                open_folder(spark, str(tmp_path)), uuid.UUID(int=0), "", None, [batch]
            )
        )
        return manifest, [file.read_bytes() for file in tmp_path.iterdir()]

    assert run_attempt([1, 22]) == run_attempt([22, 1])
