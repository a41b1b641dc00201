"""Test the byte-level language classifier's gradients and its accuracy on unseen documents."""

from dataclasses import astuple

import numpy as np
import pyarrow as pa
import pytest

from spotledger.llm.language_id import (
    MAX_FILTER_WIDTH,
    WINDOW_SIZE,
    LanguageModel,
    fit_language_model,
    identify_languages,
)
from tests.llm.corpus import SYLLABLES, index_by_id, documents, generate_text


@pytest.fixture(scope="module")
def model(spark):
    langs = ["en"] * 900 + ["de"] * 60 + ["el"] * 30 + ["ja"] * 3
    texts = [generate_text(seed, 80, lang) for seed, lang in enumerate(langs)]
    docs_df = documents(
        spark, [*texts, "unlabelled", None, "123"], [*langs, None, "xx", "yy"]
    )
    return fit_language_model(docs_df, max_training_rows=60, min_steps=200)


def test_small_sample_covers_all_languages_with_usable_text(model):
    assert model.languages == ["de", "el", "en", "ja"]


def test_identifies_unseen_texts_regardless_of_label(spark, model):
    langs = list(SYLLABLES) * 50
    texts = [
        generate_text(-doc_id, 4 + doc_id, lang) for doc_id, lang in enumerate(langs)
    ]
    predictions = index_by_id(
        identify_languages(documents(spark, texts, ["en"] * len(texts)), model)
    )
    assert (
        np.mean(
            [predictions[doc_id].lang_pred == lang for doc_id, lang in enumerate(langs)]
        )
        >= 0.99
    )
    assert np.median([row.score for row in predictions.values()]) > 0.9


def test_prediction_does_not_truncate_long_text(spark, model):
    text = generate_text(0, 100_000, "en") + " " + generate_text(0, 300_000, "de")
    prediction = identify_languages(documents(spark, [text]), model).first()
    assert prediction.lang_pred == "de" and prediction.score == pytest.approx(
        0.75, abs=0.05
    )


def test_training_does_not_truncate_long_texts(spark):
    langs, padding = list(SYLLABLES), "1 2 3 a " * 500
    docs_df = documents(
        spark,
        [padding + generate_text(0, 4000, lang) + padding for lang in langs],
        langs,
    )
    texts = pa.array(
        [generate_text(seed, 30, langs[seed % 4]).encode() for seed in range(1, 401)]
    )
    model = fit_language_model(docs_df, min_steps=200)
    predictions = np.take(model.languages, model.probabilities(texts).argmax(axis=1))
    assert np.mean(predictions == np.take(langs, np.arange(1, 401) % 4)) >= 0.99


def test_probabilities_are_weighted_mean_over_windows(model):
    def predict_window(symbols):
        symbols = [*symbols, *[256] * (WINDOW_SIZE + MAX_FILTER_WIDTH)]
        patches = [
            model.embedding[symbols[start : start + MAX_FILTER_WIDTH]].ravel()
            for start in range(WINDOW_SIZE)
        ]
        pooled = np.maximum(
            np.max(patches @ model.filters, axis=0) + model.filter_bias, 0
        )
        exp_logits = np.exp((pooled @ model.output + model.output_bias).astype(float))
        return exp_logits / exp_logits.sum()

    texts = [
        b"a",
        b"x" * WINDOW_SIZE,
        (generate_text(0, 40, "de") + generate_text(0, 30, "el")).encode(),
    ]
    for text, actual in zip(texts, model.probabilities(pa.array(texts))):
        weighted_probs = [
            predict_window(text[start:]) * len(text[start : start + WINDOW_SIZE])
            for start in range(0, len(text), WINDOW_SIZE)
        ]
        assert actual == pytest.approx(sum(weighted_probs) / len(text), abs=1e-5)


def test_texts_without_letters_are_undetermined(spark, model):
    predictions = sorted(
        identify_languages(
            documents(spark, [None, "", " \n", "12 + 3 = ٣ 😀", "語"]), model
        ).collect()
    )
    assert [row[1:] for row in predictions[:4]] == [("und", 0)] * 4 and predictions[
        4
    ].lang_pred in model.languages


def test_gradient_matches_finite_differences(model):
    rng = np.random.default_rng(0)
    weights = [
        rng.normal(0, 0.2, values.shape) * (values != 0)
        for values in astuple(model)[1:]
    ]
    windows = rng.integers(0, 257, (3, WINDOW_SIZE + MAX_FILTER_WIDTH - 1))
    labels = np.array([0, 3, 1])

    def compute_loss(embedding, filters, filter_bias, output, output_bias):
        patches = [
            embedding[windows[:, start : start + MAX_FILTER_WIDTH]].reshape(3, -1)
            for start in range(WINDOW_SIZE)
        ]
        logits = (
            np.maximum(np.max(patches @ filters, axis=0) + filter_bias, 0) @ output
            + output_bias
        )
        return np.mean(np.log(np.exp(logits).sum(axis=1)) - logits[range(3), labels])

    for i, gradient in enumerate(
        LanguageModel(model.languages, *weights).gradients(windows, labels)
    ):
        delta = rng.normal(0, 1e-7, gradient.shape) * (weights[i] != 0)
        perturbed = [*weights[:i], weights[i] + delta, *weights[i + 1 :]]
        assert compute_loss(*perturbed) - compute_loss(*weights) == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_handles_unlabelled_and_empty_input(spark):
    unlabelled_df = documents(spark, ["some words"])
    empty_df = documents(spark, [])
    assert identify_languages(
        unlabelled_df, fit_language_model(unlabelled_df)
    ).collect() == [(0, "und", 0)]
    assert identify_languages(empty_df, fit_language_model(empty_df)).collect() == []
