"""Tests for the factorisation machine's scores, gradients and held-out accuracy."""

from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from spotledger.llm.quality import (
    DesignMatrix,
    fit_quality_model,
    log_odds,
    loss_gradient,
    score_quality,
)
from spotledger.llm.text_features import BYTE_CLASSES, extract_text_features
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

# Synthetic corruptions used to generate low-quality test documents.
TEXT_CORRUPTIONS = [
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", "### "),
    lambda text: text.replace(" ", " | "),
    lambda text: " ".join(word for word in text.split()[:6] for _ in range(15)),
]


def make_labels_df(spark, pairs):
    return spark.createDataFrame(list(pairs), "doc_id long, quality int")


def held_out_accuracy(spark, docs_df, labels, **options):
    train_labels_df = make_labels_df(
        spark, ((doc_id, label) for doc_id, label in enumerate(labels) if doc_id % 5)
    )
    scores = dict(
        score_quality(
            docs_df, fit_quality_model(docs_df, train_labels_df, **options)
        ).collect()
    )
    return np.mean(
        [
            (scores[doc_id] >= 0.3) == labels[doc_id]
            for doc_id in range(0, len(labels), 5)
        ]
    )


def make_small_problem():
    rng = np.random.default_rng(0)
    dense = rng.normal(size=(5, 9)) * (rng.random((5, 9)) < 0.6)
    return (
        dense,
        DesignMatrix(5, *dense.nonzero(), dense[dense.nonzero()]),
        rng.normal(0, 0.4, (9, 4)),
    )


def test_linear_time_score_matches_pairwise_sum():
    dense, design, parameters = make_small_problem()
    weights = parameters[:, 0]
    factors = parameters[:, 1:]
    interactions = [
        sum(
            factors[a] @ factors[b] * row[a] * row[b]
            for a, b in combinations(range(9), 2)
        )
        for row in dense
    ]
    assert log_odds(parameters, design)[0] == pytest.approx(
        dense @ weights + interactions
    )


def test_gradient_matches_finite_differences():
    (_, design, parameters), labels = make_small_problem(), np.array([0, 1, 1, 0, 1])

    def loss(values):
        logits = log_odds(values, design)[0]
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    deltas = np.eye(parameters.size).reshape(-1, *parameters.shape) * 1e-6
    numerical_gradient = [
        (loss(parameters + delta) - loss(parameters - delta)) / 2e-6 for delta in deltas
    ]
    assert loss_gradient(parameters, design, labels).ravel() == pytest.approx(
        numerical_gradient, abs=1e-7
    )


def test_detects_corrupted_documents_with_capped_training_sample(spark):
    labels = [int(doc_id % 7 > 1) for doc_id in range(700)]
    texts = [
        generate_text(doc_id, 20 + doc_id % 150, ("en", "de")[doc_id % 11 % 2])
        for doc_id in range(700)
    ]
    texts = [
        text if labels[doc_id] else TEXT_CORRUPTIONS[doc_id % 4](text)
        for doc_id, text in enumerate(texts)
    ]
    assert (
        held_out_accuracy(spark, documents(spark, texts), labels, max_training_rows=200)
        >= 0.98
    )


def test_learns_word_metadata_interactions(spark):
    rng = np.random.default_rng(1)
    words = rng.choice(["offer", "study"], 800)
    langs = rng.choice(["en", "de"], 800)
    docs_df = documents(
        spark,
        [f"{word} {generate_text(doc_id, 3)}" for doc_id, word in enumerate(words)],
        langs.tolist(),
    )
    labels = ((words == "offer") ^ (langs == "en")).astype(int).tolist()
    assert held_out_accuracy(spark, docs_df, labels, metadata=["lang"]) >= 0.95


def test_trains_on_all_sampled_rows_regardless_of_min_steps(spark):
    docs_df = documents(spark, [f"w{doc_id}" for doc_id in range(640)])
    labels_df = make_labels_df(spark, enumerate([0, 1] * 320))
    assert (
        np.count_nonzero(
            fit_quality_model(docs_df, labels_df, min_steps=1).parameters[:, 0]
        )
        >= 640
    )


def test_text_features_match_reference():
    texts = [text or "" for text in EDGE_CASE_TEXTS[:-1]] + [
        generate_text(0, 200),
        "So so SO far, so far",
    ]
    features = extract_text_features(pa.array(texts), 1 << 20)
    for doc_index, text in enumerate(texts):
        words, doc_mask = text.lower().encode().split(), features.doc == doc_index
        buckets, bigrams = Counter(
            (xxhash.xxh64_intdigest(word) >> 32) % 2**20 for word in words
        ), list(pairwise(words))
        expected = {
            bucket: (count / len(words)) ** 0.5 for bucket, count in buckets.items()
        }
        assert dict(
            zip(features.bucket[doc_mask], features.value[doc_mask])
        ) == pytest.approx(expected)

        data, inv_word_count = text.encode(), 1 / max(len(words), 1)
        byte_stats = [
            (sum(byte in byte_class for byte in data) / max(len(data), 1)) ** 0.5
            for byte_class in BYTE_CLASSES
        ]
        length_stats = [
            np.log1p(len(words)),
            inv_word_count**0.5,
            np.log1p(len(data) * inv_word_count),
        ]
        repeat_stats = [
            max(buckets.values(), default=0),
            len(words) - len(buckets),
            len(bigrams) - len(set(bigrams)),
        ]
        repeat_stats = np.multiply(
            [*repeat_stats, sum(a == b for a, b in bigrams)], inv_word_count
        )
        assert features.statistics[doc_index] == pytest.approx(
            [*byte_stats, *length_stats, *repeat_stats]
        )


def test_edge_case_scores_depend_only_on_text(spark):
    texts = [
        generate_text(0, 50),
        TEXT_CORRUPTIONS[0](generate_text(1, 50)),
        generate_text(2, 400_000),
        *EDGE_CASE_TEXTS,
    ]
    docs_df = documents(spark, texts * 2)
    model = fit_quality_model(
        docs_df,
        make_labels_df(spark, [(0, 1), (0, 1), (1, 0), (2, None), (3, 0), (999, 1)]),
    )
    scores = [score for _, score in sorted(score_quality(docs_df, model).collect())]
    assert scores[: len(texts)] == pytest.approx(scores[len(texts) :]) and all(
        0 <= score <= 1 for score in scores
    )
    assert scores[0] > 0.5 > scores[1] and scores[3] == pytest.approx(scores[4])


def test_handles_empty_labels_and_empty_corpus(spark):
    docs_df = documents(spark, [None, "words"])
    empty_df = documents(spark, [])
    model = fit_quality_model(docs_df, make_labels_df(spark, []), metadata=["n_chars"])
    assert dict(score_quality(docs_df, model).collect()) == {0: 0.5, 1: 0.5}
    assert (
        score_quality(
            empty_df, fit_quality_model(empty_df, make_labels_df(spark, [(0, 1)]))
        ).collect()
        == []
    )
