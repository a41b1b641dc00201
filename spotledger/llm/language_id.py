"""Language identification with a byte-level convolutional neural network.

The network embeds the bytes of a fixed-length window, applies convolution filters of several widths, max-pools each
filter, and computes language probabilities with a softmax layer. Each text is split into windows that cover it fully,
and their probabilities are averaged. The model is trained on a bounded sample, and inference needs no shuffle.
"""

from __future__ import annotations

import pickle
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotledger.llm.batches import (
    to_binary_array,
    split_into_chunks,
    flatten,
    map_slices,
    sliced_udf,
)
from spotledger.llm.optimiser import Adam
from spotledger.llm.rows import draw_sample, select_with_id, utf8_bytes
from spotledger.operators.frames import total

UNDETERMINED_LANGUAGE = "und"
WINDOW_SIZE = 128
EMBEDDING_DIM = 8
FILTER_WIDTHS = (1, 2, 3, 5)
MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
# Windows overlap so that every filter is applied at every position.
PADDED_WINDOW_SIZE = WINDOW_SIZE + MAX_FILTER_WIDTH - 1
# Symbol used to pad a window past the end of its text.
PADDING_ID = 256
WINDOWS_PER_BATCH = 64
# Number of windows extracted from the texts at a time.
BLOCK_WINDOWS = 8192
_WINDOW_KEYS = ["id", "answer", "number"]


@dataclass(frozen=True)
class LanguageModel:
    """The network's weights. Narrow filters are padded to the maximum filter width with trailing zero taps."""

    languages: list[str]
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's mean window probabilities, weighted by byte count. Empty texts get an all-zero row."""
        data, offsets = flatten(texts)
        text_idx, window_offsets, window_sizes = split_into_chunks(
            np.diff(offsets), WINDOW_SIZE
        )
        starts = offsets[text_idx] + window_offsets
        stops = offsets[text_idx + 1]
        window_weights = window_sizes / np.diff(offsets)[text_idx]
        text_probs = np.zeros((len(texts), len(self.languages)))
        for block_start in range(0, len(text_idx), BLOCK_WINDOWS):
            block = slice(block_start, block_start + BLOCK_WINDOWS)
            base_offset = starts[block_start]
            windows = _extract_windows(
                data[base_offset : starts[block][-1] + PADDED_WINDOW_SIZE],
                starts[block] - base_offset,
                stops[block] - base_offset,
            )
            batches = np.split(
                windows, range(WINDOWS_PER_BATCH, len(windows), WINDOWS_PER_BATCH)
            )
            window_probs = np.concatenate(
                [
                    self._classify(self._convolve(batch).max(axis=0))[1]
                    for batch in batches
                ]
            )
            np.add.at(
                text_probs, text_idx[block], window_probs * window_weights[block, None]
            )
        return text_probs

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean cross-entropy loss for each weight array, in field order."""
        activations = self._convolve(windows)
        hidden, logit_grad = self._classify(activations.max(axis=0))
        window_idx = np.arange(len(windows))
        logit_grad[window_idx, labels] -= 1
        logit_grad /= len(windows)
        hidden_grad = logit_grad @ self.output.T * (hidden > 0)

        # With max pooling, gradients flow only through the position of each filter's highest activation.
        max_positions = activations.argmax(axis=0)
        symbols = windows[
            window_idx[:, None, None],
            max_positions[:, :, None] + np.arange(MAX_FILTER_WIDTH),
        ].ravel()
        filter_grad = np.einsum(
            "wft,wf->tf",
            self.embedding[symbols].reshape(*max_positions.shape, -1),
            hidden_grad,
        )
        input_grad = (hidden_grad[:, :, None] * self.filters.T).reshape(
            -1, EMBEDDING_DIM
        )
        embedding_grad = np.stack(
            [
                np.bincount(symbols, dim_grad, PADDING_ID + 1)
                for dim_grad in input_grad.T
            ],
            axis=1,
        )
        return [
            embedding_grad,
            filter_grad * (self.filters != 0),
            hidden_grad.sum(axis=0),
            hidden.T @ logit_grad,
            logit_grad.sum(axis=0),
        ]

    def _convolve(self, windows: np.ndarray) -> np.ndarray:
        """Return activations by position and window. Each tap is multiplied once per symbol, not per position."""
        taps = self.embedding @ self.filters.reshape(
            MAX_FILTER_WIDTH, EMBEDDING_DIM, -1
        )
        symbols = windows.T.astype(np.intp, order="C")
        activations = taps[0].take(symbols[:WINDOW_SIZE], axis=0)
        for tap in range(1, MAX_FILTER_WIDTH):
            activations += taps[tap].take(symbols[tap : tap + WINDOW_SIZE], axis=0)
        return activations

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_bias, 0)
        logits = hidden @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True, initial=-np.inf))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_language_model(
    docs: DataFrame,
    *,
    max_training_rows: int = 20_000,
    training_windows: int = 32_000,
    filters_per_width: int = 12,
    min_steps: int = 600,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Fit the network on a sample of at most ``max_training_rows`` documents, balanced across languages.

    About ``training_windows`` windows are drawn from the full texts, split equally among the languages with enough
    text. Each document contributes windows in proportion to its length (at least one), evenly spaced from start to end.
    Every window is used for training, and a small sample is repeated until ``min_steps`` steps have run.

    Documents with no language label or no letters are ignored. If none remain, the model has no languages.
    """
    labelled_df = select_with_id(
        docs,
        id_col,
        lang=F.col(lang_col).cast("string"),
        text=_bytes_if_has_letter(text_col),
    )
    labelled_df = labelled_df.filter("lang IS NOT NULL")
    # A sample can't contain more languages than rows, which bounds the broadcast size.
    lang_counts = (
        labelled_df.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .limit(max_training_rows)
        .toArrow()
    )
    quota = bisect_left(
        range(max_training_rows),
        max_training_rows,
        key=lambda n: np.minimum(lang_counts["count"], n).sum(),
    )
    doc_sizes_df = labelled_df.selectExpr("id", "lang", "length(text) AS size").filter(
        "size > 0"
    )
    doc_sizes_df = doc_sizes_df.join(
        F.broadcast(docs.sparkSession.createDataFrame(lang_counts)), "lang"
    )
    sampled_docs = draw_sample(
        doc_sizes_df,
        F.col("count") * max_training_rows / quota,
        max_training_rows,
        seed,
    ).toArrow()

    random = np.random.default_rng(seed)
    model = _init_model(
        sorted(set(sampled_docs["lang"].to_pylist())), filters_per_width, random
    )
    if not len(sampled_docs):
        return model

    def train_on_executor(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sample = pa.Table.from_batches(batches).sort_by(
            [(key, "ascending") for key in _WINDOW_KEYS]
        )
        windows = (
            flatten(sample["symbols"])[0]
            .view(np.uint16)
            .reshape(-1, PADDED_WINDOW_SIZE)
        )
        _train(model, windows, sample["answer"].to_numpy(), min_steps, random)
        yield pa.record_batch({"model": [pickle.dumps(vars(model))]})

    # Train on one executor so that only the weights, not the sample, are collected to the driver.
    sample = _sample_training_windows(
        labelled_df, sampled_docs, training_windows, random
    ).repartition(1)
    return LanguageModel(
        **pickle.loads(
            sample.mapInArrow(train_on_executor, "model binary").collect()[0].model
        )
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Predict each document's most likely language (``lang_pred``) and its probability (``score``) from text alone.

    Texts are never truncated. A text that is null or has no letters gets ``und`` with score 0, as does every text if
    the model has no languages. Ties go to the language that sorts first. Empty input returns no rows.
    """
    predictions_df = select_with_id(
        docs, id_col, language=predict_language(text_col, model)
    )
    return predictions_df.select(F.col("id").alias(id_col), "language.*")


def predict_language(text_col: str, model: LanguageModel) -> Column:
    """Return ``lang_pred`` and ``score`` as a struct column, so documents can be filtered without a shuffle."""
    languages = pa.array([UNDETERMINED_LANGUAGE, *model.languages])

    def predict_batch(texts: pa.Array) -> pa.Array:
        probs = np.pad(model.probabilities(texts), ((0, 0), (1, 0))).clip(0, 1)
        predictions = languages.take(probs.argmax(axis=1)), probs.max(axis=1)
        return pa.StructArray.from_arrays(predictions, ["lang_pred", "score"])

    return sliced_udf(predict_batch, "lang_pred string, score double")(
        _bytes_if_has_letter(text_col)
    )


def has_letter(text_col: str) -> Column:
    """Check whether a text contains a letter in any script, and so may have a language. Null text returns null."""
    return F.col(text_col).rlike(r"\p{L}")


def _bytes_if_has_letter(text_col: str) -> Column:
    """Return a text's UTF-8 bytes if it contains a letter, and no bytes otherwise."""
    return utf8_bytes(F.when(has_letter(text_col), F.col(text_col)))


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Extract a window of symbols at each start offset, padding from the corresponding stop offset onwards."""
    windows = sliding_window_view(
        np.pad(data, (0, PADDED_WINDOW_SIZE)), PADDED_WINDOW_SIZE
    )[starts].astype(np.uint16)
    windows[np.arange(PADDED_WINDOW_SIZE) >= (stops - starts)[:, None]] = PADDING_ID
    return windows


def _sample_training_windows(
    labelled: DataFrame,
    sampled_docs: pa.Table,
    window_budget: int,
    random: np.random.Generator,
) -> DataFrame:
    """Extract windows (``symbols``) and labels (``answer``) from the sampled documents without shuffling the texts."""
    sizes = sampled_docs["size"].to_numpy()
    labels = np.unique(sampled_docs["lang"].to_numpy(), return_inverse=True)[1]
    language_bytes = np.bincount(labels, sizes)
    window_counts = np.ceil(
        sizes
        * np.minimum(
            window_budget / len(language_bytes) / language_bytes[labels],
            1 / WINDOW_SIZE,
        )
    )
    sampling_plan = {
        "answer": labels,
        "windows": window_counts.astype(int),
        "phase": random.random(len(sampled_docs)),
    }
    sampling_plan = labelled.sparkSession.createDataFrame(
        pa.table(
            {"id": sampled_docs["id"], "lang": sampled_docs["lang"], **sampling_plan}
        )
    )

    def extract_batch_windows(batch: pa.RecordBatch) -> dict:
        (data, offsets), window_counts = (
            flatten(batch["text"]),
            batch["windows"].to_numpy(),
        )
        text_idx, window_idx, _ = split_into_chunks(window_counts, 1)
        strides = np.maximum(np.diff(offsets) - WINDOW_SIZE // 4, 0) / window_counts
        starts = offsets[text_idx] + (
            (window_idx + batch["phase"].to_numpy()[text_idx]) * strides[text_idx]
        ).astype(int)
        symbols = to_binary_array(
            _extract_windows(data, starts, offsets[text_idx + 1]).ravel(),
            np.arange(len(text_idx) + 1) * PADDED_WINDOW_SIZE,
        )
        return {key: batch[key].take(text_idx) for key in ("id", "answer")} | {
            "number": window_idx,
            "symbols": symbols,
        }

    texts_df = labelled.join(F.broadcast(sampling_plan), ["id", "lang"])
    windows_df = map_slices(
        texts_df,
        extract_batch_windows,
        "id long, answer long, number long, symbols binary",
        "text",
    )
    # Deduplicate so that rows sharing an id yield no more windows than were planned for one document.
    return total(windows_df, _WINDOW_KEYS, symbols="max(symbols)")


def _init_model(
    languages: list[str], filters_per_width: int, random: np.random.Generator
) -> LanguageModel:
    fan_in = np.repeat(FILTER_WIDTHS, filters_per_width) * EMBEDDING_DIM
    filter_mask = np.arange(MAX_FILTER_WIDTH * EMBEDDING_DIM)[:, None] < fan_in
    weights = (
        random.normal(0, 0.3, (PADDING_ID + 1, EMBEDDING_DIM)),
        random.normal(0, fan_in**-0.5, filter_mask.shape) * filter_mask,
        np.zeros(len(fan_in)),
        random.normal(0, 0.05, (len(fan_in), len(languages))),
        np.zeros(len(languages)),
    )
    return LanguageModel(languages, *(values.astype(np.float32) for values in weights))


def _train(
    model: LanguageModel,
    windows: np.ndarray,
    labels: np.ndarray,
    min_steps: int,
    random: np.random.Generator,
) -> None:
    """Train the model in place, oversampling languages with few windows.

    About half of the windows are randomly truncated to resemble the final window of a text.
    """
    min_per_language = -(
        -max(len(labels), min_steps * WINDOWS_PER_BATCH) // len(model.languages)
    )
    indices_by_language = np.split(
        labels.argsort(kind="stable"), np.cumsum(np.bincount(labels))[:-1]
    )
    order = random.permutation(
        np.concatenate(
            [
                np.resize(indices, max(len(indices), min_per_language))
                for indices in indices_by_language
            ]
        )
    )
    batches = np.array_split(order, -(-len(order) // WINDOWS_PER_BATCH))
    weights = [
        model.embedding,
        model.filters,
        model.filter_bias,
        model.output,
        model.output_bias,
    ]
    optimiser = Adam(weights, 0.02, len(batches))
    for batch in batches:
        length_mask = np.arange(PADDED_WINDOW_SIZE) < random.integers(
            4, 2 * WINDOW_SIZE, (len(batch), 1)
        )
        optimiser.step(
            model.gradients(
                np.where(length_mask, windows[batch], PADDING_ID), labels[batch]
            )
        )
