"""Tests for substring deduplication against a brute-force reference, and for the index against sorted suffixes."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spotledger.llm import repeats, run_length_index
from spotledger.llm.anchors import bucket_segments, find_stretches
from spotledger.llm.batches import flatten
from spotledger.llm.repeats import remove_repeats, find_repeated_windows
from spotledger.llm.run_length_index import RunLengthIndex, build_suffix_array
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    apply_random_edits,
    generate_text,
)


def reference_remove_repeats(texts, min_bytes):
    """Map each document ID to its original byte count, removed spans and retained bytes."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - min_bytes + 1):
            if data[start : start + min_bytes] in seen:
                removed_mask[start : start + min_bytes] = True
            seen.add(data[start : start + min_bytes])
        spans = (
            np.flatnonzero(np.diff(removed_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        results[doc_id] = (
            len(data),
            list(map(tuple, spans)),
            np.frombuffer(data, np.uint8)[~removed_mask].tobytes(),
        )
    return results


def run_remove_repeats(spark, texts, **options):
    return {
        doc_id: row[1:]
        for doc_id, row in index_by_id(
            remove_repeats(documents(spark, texts), **options)
        ).items()
    }


def assign_random_ids(texts):
    return dict(zip(random.Random(0).sample(range(-500, 10**6), len(texts)), texts))


def test_removes_duplicates_shared_passages_and_periodic_repeats(spark):
    original = generate_text(0, 300)
    passage = generate_text(1, 60, "el")
    line = generate_text(2, 14)[:80]
    texts = (
        [original] * 70
        + [apply_random_edits(original, seed, 2) for seed in range(80)]
        + EDGE_CASE_TEXTS * 2
    )
    texts += [
        f"{generate_text(seed, 30)} {passage} {generate_text(-seed, 30)}"
        for seed in range(3, 75)
    ]
    texts += [
        f"{generate_text(seed, 20, 'de')}\n{line}\n{generate_text(-seed, 20, 'de')}"
        for seed in range(1, 90)
    ]
    texts += [
        unit * size
        for unit in ("ab", "word ", generate_text(5, 8), generate_text(6, 30))
        for size in (2, 20, 21, 50, 51, 300)
    ]
    texts += [
        f"{seed}{generate_text(99, 40)[:size]}{seed}"
        for seed, size in enumerate((99, 99, 100, 101))
    ]
    texts += [
        long_text := generate_text(100, 9000),
        apply_random_edits(long_text, 0, 40),
        long_text[16_000:17_000],
        "z" * 100,
        "y" * 101,
    ]
    assert run_remove_repeats(
        spark, assign_random_ids(texts)
    ) == reference_remove_repeats(assign_random_ids(texts), 100)


@pytest.mark.parametrize(
    ("copies", "by_index"), [(repeats.CROWD, True), (repeats.CROWD + 1, False)]
)
def test_index_finds_exact_duplicates_up_to_frequency_threshold(
    spark, copies, by_index
):
    text = generate_text(0, 200).encode()
    texts_df = spark.createDataFrame(
        [(doc_id, text) for doc_id in range(copies)], "id long, content binary"
    )
    window_counts_df = (
        find_repeated_windows(texts_df, 100).groupBy("by_index").sum("windows")
    )
    assert dict(window_counts_df.collect()) == {
        by_index: (copies - 1) * (len(text) - 99)
    }


def test_duplicate_rows_with_same_id_do_not_self_match(spark):
    texts = {
        1: generate_text(0, 200),
        2: generate_text(1, 200),
        3: generate_text(1, 200),
    }
    actual = remove_repeats(
        documents(spark, texts).union(documents(spark, texts))
    ).collect()
    assert len(actual) == 6 and all(
        row[1:] == reference_remove_repeats(texts, 100)[row.doc_id] for row in actual
    )


def test_removes_only_in_bounds_spans_from_texts_sharing_an_id(spark):
    long_text = generate_text(0, 200)
    docs_df = documents(spark, {1: long_text[500:], 2: long_text}).union(
        documents(spark, {2: "short"})
    )
    actual = (
        remove_repeats(docs_df, whole_characters=True)
        .select("doc_id", "kept")
        .collect()
    )
    assert sorted(actual) == sorted(
        [(1, long_text[500:].encode()), (2, long_text[:500].encode()), (2, b"short")]
    )


@pytest.mark.parametrize("length", [1, 12])
def test_matches_reference_with_small_size_limits(spark, monkeypatch, set_conf, length):
    limits = {
        "PIECE_WINDOWS": 50,
        "CROWD": 6,
        "STRETCHES_PER_BUCKET": 200,
        "SHARD_BYTES": 300,
        "LANE_WINDOWS": 9,
    }
    for name, value in (limits | {"SAMPLED_ONE_IN": 3, "HOT_SIGHTINGS": 4}).items():
        monkeypatch.setattr(repeats, name, value)
    set_conf({"spark.sql.execution.arrow.maxRecordsPerBatch": "17"})
    rng = random.Random(length)
    texts = [
        "".join(rng.choices("ab\0cd"[: 2 + size % 4], k=size)) for size in range(200)
    ]
    texts = assign_random_ids(
        texts + [text[5:] + "é" + text[:30] for text in texts[::3]]
    )
    assert run_remove_repeats(
        spark, texts, min_bytes=length
    ) == reference_remove_repeats(texts, length)


def test_matches_respect_document_and_optional_character_boundaries(spark):
    texts = ["abcd", "efgh", "cdef", "é1234é", "©1234è"]
    assert [
        kept_bytes
        for *_, kept_bytes in map(
            run_remove_repeats(spark, texts, min_bytes=4).get, (2, 4)
        )
    ] == [b"cdef", b"\xc2\xa8"]
    assert run_remove_repeats(spark, texts, min_bytes=4, whole_characters=True)[4] == (
        8,
        [(2, 6)],
        "©è".encode(),
    )


@pytest.mark.parametrize(
    "texts", [{}, {1: None, 2: "short", 3: "short"}, {1: generate_text(0, 50)}]
)
def test_tables_without_repeats(spark, texts):
    assert run_remove_repeats(spark, texts) == reference_remove_repeats(texts, 100)


def test_hot_anchor_segments_are_distributed_across_all_buckets():
    batch = pa.record_batch(
        {
            "id": range(4000),
            "offset": [0] * 4000,
            "content": [generate_text(0, 40).encode()[:100]] * 4000,
        }
    )
    segments = find_stretches(100, 34, batch)
    bucket_sizes = np.diff(
        flatten(
            bucket_segments(segments, 8, np.unique(segments["anchor"]))["stretches"]
        )[1]
    )
    assert (
        len(bucket_sizes) == 8
        and bucket_sizes.sum() == segments.nbytes
        and bucket_sizes.max() < 1.3 * bucket_sizes.min()
    )


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        st.text("ab\0", min_size=1, max_size=30).map(str.encode), min_size=1, max_size=6
    )
)
def test_matching_statistics_agree_with_naive_suffix_array(passages):
    text = [
        symbol
        for i, passage in enumerate(passages)
        for symbol in [*passage, i - len(passages)]
    ]
    suffix_array = sorted(range(len(text)), key=lambda start: text[start:])
    expected = {
        position: (source, len(os.path.commonprefix([text[position:], text[source:]])))
        for source, position in zip(suffix_array, suffix_array[1:])
        if text[position] >= 0
    }
    batches = RunLengthIndex(*flatten(pa.array(passages)), 30).matching_statistics()
    assert {
        position: (source, size)
        for batch in batches
        for position, source, size in zip(*batch)
    } == expected


def test_index_compresses_near_duplicates():
    near_duplicates = [
        apply_random_edits(generate_text(0, 400), seed).encode() for seed in range(50)
    ]
    single_doc_runs, corpus_runs = (
        len(RunLengthIndex(*flatten(pa.array(texts)), 100).run_starts)
        for texts in (near_duplicates[:1], near_duplicates)
    )
    assert corpus_runs < 3 * single_doc_runs


def test_suffix_array_fallback_matches_packed_key_sort(monkeypatch):
    text = np.append(np.random.default_rng(0).integers(0, 4, 3000), 0).astype(np.uint16)
    expected = build_suffix_array(text)
    monkeypatch.setattr(run_length_index, "POSITION_BITS", 8)
    assert (build_suffix_array(text) == expected).all()
