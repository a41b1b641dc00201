"""Test MinHash fingerprints against a reference implementation, and their estimates against exact Jaccard similarity."""

from itertools import count

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from spotledger.llm import words
from spotledger.llm.minhash import MinHash, fingerprint_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
)

MASK, GOLDEN = 2**64 - 1, 0x9E3779B97F4A7C15
TEXTS = [
    *EDGE_CASE_TEXTS,
    *(generate_text(size, size) for size in (1, 2, 3, 4, 5, 6, 30, 400, 4000)),
    "Two  WORDS",
    "two\twords\n",
]


def mix_hash(value):
    value &= MASK
    value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 & MASK
    value = (value ^ value >> 27) * 0x94D049BB133111EB & MASK
    return value ^ value >> 31


def shingles(text, size=5):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[start : start + size])
        for start in range(max(len(tokens) - size + 1, 1))
    }


def reference_fingerprint(text, scheme):
    def get_bin(value):
        return (value >> 32) * scheme.bins >> 32

    min_hashes, packed = {}, 0
    for shingle in shingles(text, scheme.shingle_words):
        value = mix_hash(
            sum(
                xxhash.xxh64_intdigest(w, scheme.seed) * GOLDEN**i
                for i, w in enumerate(shingle[::-1])
            )
        )
        min_hashes[get_bin(value)] = min(value, min_hashes.get(get_bin(value), MASK))
    for bin_id in range(scheme.bins):
        probes = (
            get_bin(
                mix_hash((attempt * scheme.bins + bin_id + 1) * GOLDEN + scheme.seed)
            )
            for attempt in count()
        )
        value = min_hashes.get(
            bin_id,
            mix_hash(
                next(min_hashes[probe] for probe in probes if probe in min_hashes)
                + (bin_id + 1) * GOLDEN
            ),
        )
        packed |= value % 2**scheme.bits << bin_id * scheme.bits
    return packed.to_bytes(scheme.bins * scheme.bits // 8, "little")


def estimate_similarities(spark, pairs, scheme):
    pairs_df = spark.createDataFrame(
        pa.table([pa.array(texts, pa.string()) for texts in zip(*pairs)], ["a", "b"])
    )
    return (
        pairs_df.select(
            scheme.likeness(scheme.fingerprint("a"), scheme.fingerprint("b"))
        )
        .toArrow()[0]
        .to_numpy()
    )


@pytest.mark.parametrize(
    ("scheme", "block"),
    [(MinHash(), 1 << 20), (MinHash(5, 40, 1, 7), 3), (MinHash(1, 8, 8), 90)],
)
def test_fingerprints_match_reference(spark, monkeypatch, scheme, block):
    monkeypatch.setattr(words, "BLOCK_BYTES", block)
    actual = sorted(fingerprint_documents(documents(spark, TEXTS), scheme).collect())
    assert actual == [
        (doc_id, reference_fingerprint(text, scheme))
        for doc_id, text in enumerate(TEXTS)
    ]


@pytest.mark.parametrize("bits", [1, 4])
@pytest.mark.parametrize("size", [20, 2000])
def test_jaccard_estimate_is_unbiased(spark, size, bits):
    pairs = [
        (text := generate_text(seed, size), apply_random_edits(text, seed, size // 20))
        for seed in range(150)
    ]
    exact_jaccard = np.array(
        [
            len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b))
            for a, b in pairs
        ]
    )
    errors = estimate_similarities(spark, pairs, MinHash(bits=bits)) - exact_jaccard
    match_prob = exact_jaccard + (1 - exact_jaccard) / 2**bits
    # Densified bins aren't independent, which at most doubles the variance.
    independent_variance = (
        np.mean(match_prob * (1 - match_prob)) / (1 - 2.0**-bits) ** 2 / 256
    )
    assert abs(errors.mean()) < 0.015 and errors.var() < 2 * independent_variance


def test_hash_collision_does_not_make_unrelated_short_texts_similar(spark):
    assert (
        estimate_similarities(
            spark, [(f"a{i}", f"b{i}") for i in range(300)], MinHash()
        ).max()
        < 0.1
    )


def test_similarity_is_one_for_identical_texts_and_pairs_of_blank_texts(spark):
    similarities = estimate_similarities(
        spark, [*zip(TEXTS, TEXTS), (None, " \n"), ("", "word")], MinHash()
    )
    assert (
        similarities[:-1].tolist() == [1] * (len(TEXTS) + 1) and similarities[-1] < 0.1
    )


def test_similarity_is_null_for_null_or_wrong_length_fingerprint(spark):
    pairs_df = spark.createDataFrame(
        [(None, b"1234"), (b"1234", b"123"), (b"1234", b"1234")], "a binary, b binary"
    )
    assert pairs_df.select(MinHash(bins=8).likeness("a", "b")).collect() == [
        (None,),
        (None,),
        (1,),
    ]


def test_long_text_is_not_truncated(spark):
    first, second = (
        " ".join(f"{letter}{i}" for i in range(400_000)) for letter in "ab"
    )
    assert estimate_similarities(
        spark, [(first, f"{first} {second}")], MinHash()
    ) == pytest.approx([0.5], abs=0.1)


def test_keeps_duplicate_ids_drops_null_ids_and_handles_empty_input(spark):
    docs_df = documents(spark, ["a", "b"]).union(documents(spark, ["a", "c"]))
    actual = fingerprint_documents(
        docs_df.union(docs_df.withColumn("doc_id", docs_df.doc_id + None))
    ).collect()
    assert sorted(actual) == sorted(
        (i, reference_fingerprint(text, MinHash()))
        for i, text in zip((0, 1, 0, 1), "abac")
    )
    assert fingerprint_documents(documents(spark, [])).collect() == []
