"""Tests for SimHash grouping against brute-force fingerprints and Hamming distances."""

import random
import re
import tracemalloc
from itertools import combinations

import pyarrow as pa
import pytest
import xxhash

from spotledger.llm import simhash
from spotledger.llm.simhash import group_fingerprints, group_by_simhash
from spotledger.operators import components
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    apply_random_edits,
    reference_connected_components,
    generate_text,
)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(fingerprints, max_distance):
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return reference_connected_components(fingerprints, edges)


def compute_components(spark, fingerprints, max_distance):
    signed_rows = [
        (doc_id, value - (value >> 63 << 64)) for doc_id, value in fingerprints.items()
    ]
    components_df = group_fingerprints(
        spark.createDataFrame(signed_rows, "id long, fingerprint long"), max_distance
    )
    return {
        doc_id: row.component_id
        for doc_id, row in index_by_id(components_df, "id").items()
    }


def flip_random_bits(value, rng, num_bits, positions=range(64)):
    return value ^ sum(1 << bit for bit in rng.sample(positions, num_bits))


def test_fingerprints_and_components_match_brute_force(spark):
    long_text = generate_text(0, 600)
    texts = [generate_text(seed, 5 + seed) for seed in range(1, 30)] + [
        apply_random_edits(long_text, seed, seed) for seed in range(12)
    ]
    texts += [
        "One TWO\x0bthree",
        "one two\r\nTHREE ",
        "É",
        "é",
        generate_text(40, 20_000),
        *EDGE_CASE_TEXTS,
        *[long_text] * 25,
    ]
    texts = {7 * i - 100: text for i, text in enumerate(texts)}
    actual = index_by_id(group_by_simhash(documents(spark, texts)))
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    assert {
        doc_id: row.fingerprint % 2**64 for doc_id, row in actual.items()
    } == fingerprints
    assert {
        doc_id: row.component_id for doc_id, row in actual.items()
    } == reference_components(fingerprints, 4)
    assert len({row.component_id for row in actual.values()}) < len(
        set(fingerprints.values())
    )


@pytest.mark.parametrize("block_bytes", [1, 7, 100])
def test_fingerprint_is_independent_of_block_size(monkeypatch, block_bytes):
    monkeypatch.setattr(simhash, "BLOCK_BYTES", block_bytes)
    for text in [
        *(generate_text(num_words, num_words) for num_words in range(40)),
        "a\x0b\x0cB  c\x1cd \r\n",
        *EDGE_CASE_TEXTS,
    ]:
        assert simhash.fingerprint((text or "").encode(), 4) == reference_fingerprint(
            text
        )


def test_fingerprint_peak_memory_is_below_input_size(monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK_BYTES", 1 << 12)
    text = generate_text(0, 1000).encode() * 100
    tracemalloc.start()
    simhash.fingerprint(text, 4)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < len(text)


@pytest.mark.parametrize("distance", [3, 4])
def test_links_only_pairs_within_max_hamming_distance(spark, distance):
    rng, fingerprints = random.Random(distance), []
    for pair_distance in [*range(7)] * 25:
        fingerprints += [
            value := rng.getrandbits(64),
            flip_random_bits(value, rng, pair_distance),
        ]
    for _ in range(60):
        fingerprints.append(flip_random_bits(fingerprints[-1], rng, distance))
    fingerprints = dict(enumerate(rng.sample(fingerprints, len(fingerprints))))
    assert compute_components(spark, fingerprints, distance) == reference_components(
        fingerprints, distance
    )


def test_oversized_bucket_is_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET_VARIANTS", 20_000)
    monkeypatch.setattr(components, "EDGES_PER_TASK", 150)
    rng = random.Random(0)
    skewed_fingerprints = [0xABCD << 48 | rng.getrandbits(48) for _ in range(150)]
    skewed_fingerprints += [
        flip_random_bits(value, rng, rng.randint(1, 5), range(52))
        for value in skewed_fingerprints
    ]
    fingerprints = dict(
        enumerate(
            skewed_fingerprints
            + [flip_random_bits(0, rng, 3, range(20)) for _ in range(80)]
        )
    )
    assert compute_components(spark, fingerprints, 4) == reference_components(
        fingerprints, 4
    )


def test_bucket_edges_are_independent_of_row_order():
    rng = random.Random(0)
    fingerprints = {flip_random_bits(0, rng, 4, range(24)) for _ in range(60)}
    rows = [
        {"fingerprint": value, "holder": doc_id, "fixed": 1, "flips": 0}
        for doc_id, value in enumerate(fingerprints)
    ]
    edges, reverse_order_edges = (
        simhash._link_bucket(pa.Table.from_pylist(ordered_rows), 2, 4)
        for ordered_rows in (rows, rows[::-1])
    )
    assert len(edges) > 30 and edges == reverse_order_edges


def test_empty_input(spark):
    assert group_by_simhash(documents(spark, [])).collect() == []
