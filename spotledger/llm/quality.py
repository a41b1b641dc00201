"""A quality classifier: a factorisation machine over hashed words, structural statistics and metadata.

Every feature has a linear weight and a latent vector, and each pair of features contributes the dot product of their
vectors (Rendle, "Factorization Machines", 2010). The pairs are never materialised: their total is half the difference
between the square of the summed vectors and the sum of their squares, which takes linear time in the number of features.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import cycle, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from spotledger.llm.batches import sliced_udf
from spotledger.llm.optimiser import Adam
from spotledger.llm.rows import draw_sample, select_with_id
from spotledger.llm.text_features import (
    NUM_STATISTICS,
    TextFeatures,
    extract_text_features,
)
from spotledger.workspace import stage

DOCS_PER_BATCH = 64
MIN_EPOCHS = 2
WEIGHT_DECAY = 1e-4


class DesignMatrix(NamedTuple):
    """A sparse feature matrix in coordinate (COO) format, with one row for each of ``size`` documents."""

    size: int
    doc: np.ndarray
    feature: np.ndarray
    value: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine. Each row of ``parameters`` is a feature's weight followed by its latent vector.

    The features are the hash ``buckets`` for words and metadata, the text statistics, and a bias term.
    """

    metadata: tuple[str, ...]
    buckets: int
    centre: np.ndarray
    spread: np.ndarray
    parameters: np.ndarray

    def design(self, text_features: TextFeatures, metadata: pa.Array) -> DesignMatrix:
        """Build the design matrix for a batch of documents from their text features and metadata hashes."""
        num_docs = len(text_features.statistics)
        hashes = metadata.flatten().to_numpy()
        dense = np.column_stack(
            [
                ((text_features.statistics - self.centre) / self.spread).clip(-5, 5),
                np.ones(num_docs),
            ]
        )
        doc_idx, col_idx = np.indices(dense.shape).reshape(2, -1)
        parts = (
            (text_features.doc, text_features.bucket, text_features.value),
            (
                np.repeat(np.arange(num_docs), len(self.metadata)),
                hashes % self.buckets,
                np.ones(len(hashes)),
            ),
            (doc_idx, self.buckets + col_idx, dense.ravel()),
        )
        dtypes = np.int32, np.int32, np.float32
        return DesignMatrix(
            num_docs,
            *(
                np.concatenate(part, dtype=dtype)
                for part, dtype in zip(zip(*parts), dtypes)
            ),
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    metadata: Sequence[str] = (),
    max_training_rows: int = 20_000,
    max_training_bytes: int = 24 << 20,
    factors: int = 8,
    buckets: int = 1 << 18,
    min_steps: int = 300,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityModel:
    """Fit the model on ``labels``, which holds an id and a label of 0 or 1 for a subset of the documents.

    Training uses a pseudo-random sample of at most ``max_training_rows`` untruncated documents and at most
    ``max_training_bytes`` of text. It runs for two epochs or ``min_steps`` steps, whichever is longer.

    ``metadata`` lists additional feature columns. Numeric columns are binned by order of magnitude; all others are
    categorical, with null as its own category. Null labels and labels without a matching document are ignored, and
    multiple labels for one document are averaged. With no labels, the model scores every document 0.5.
    """
    targets = select_with_id(
        labels, id_col, answer=F.col(label_col).cast("double")
    ).dropna()
    targets = targets.groupBy("id").agg(F.avg("answer").alias("answer"))
    inputs = select_with_id(
        docs, id_col, **_build_input_columns(docs, metadata, text_col)
    )
    sample = _sample_within_limits(
        inputs, targets, max_training_rows, max_training_bytes, seed
    )
    fit = partial(
        _fit,
        metadata=tuple(metadata),
        buckets=buckets,
        factors=factors,
        min_steps=min_steps,
        seed=seed,
    )

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"model": [pickle.dumps(vars(fit(list(batches))))]})

    # Train on an executor so that only the parameters are collected to the driver, not the sample or its features.
    model_rows = (
        sample.repartition(1).mapInArrow(fit_partition, "model binary").collect()
    )
    return QualityModel(**pickle.loads(model_rows[0].model)) if model_rows else fit([])


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each document's ``score``, the probability of label 1. Requires no shuffle.

    Texts are never truncated. A null text is scored as an empty string, documents with identical text and metadata
    get the same score, and empty input returns no rows.
    """
    return select_with_id(
        docs, id_col, score=predict_quality(docs, model, text_col)
    ).withColumnRenamed("id", id_col)


def predict_quality(
    docs: DataFrame, model: QualityModel, text_col: str = "text"
) -> Column:
    """Return the quality score as a column expression, so that documents can be filtered without a join."""

    def score(texts: pa.Array, metadata: pa.Array) -> pa.Array:
        design = model.design(extract_text_features(texts, model.buckets), metadata)
        return pa.array(_sigmoid(log_odds(model.parameters, design)[0]))

    return sliced_udf(score, "double")(
        *_build_input_columns(docs, model.metadata, text_col).values()
    )


def log_odds(
    parameters: np.ndarray, design: DesignMatrix
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's logit (linear terms plus pairwise interactions) and its weighted sum of latent vectors."""
    terms = parameters.take(design.feature, axis=0) * design.value[:, None]
    sums = _sum_by_group(design.doc, terms, design.size)
    sum_of_squares = np.bincount(
        design.doc, np.einsum("ij,ij->i", terms[:, 1:], terms[:, 1:]), design.size
    )
    return (
        sums[:, 0] + ((sums[:, 1:] ** 2).sum(axis=1) - sum_of_squares) / 2,
        sums[:, 1:],
    )


def loss_gradient(
    parameters: np.ndarray, design: DesignMatrix, targets: np.ndarray
) -> np.ndarray:
    """Compute the gradient of the mean logistic loss."""
    logits, factor_sums = log_odds(parameters, design)
    error = ((_sigmoid(logits) - targets) / design.size)[design.doc] * design.value
    other_factors = (
        factor_sums[design.doc] - parameters[design.feature, 1:] * design.value[:, None]
    )
    return _sum_by_group(
        design.feature,
        np.column_stack([error, error[:, None] * other_factors]),
        len(parameters),
    )


def _build_input_columns(
    docs: DataFrame, metadata: Sequence[str], text_col: str
) -> dict[str, Column]:
    def hash_column(name: str) -> Column:
        value = F.col(name)
        if isinstance(docs.schema[name].dataType, NumericType):
            value = F.signum(value) * F.rint(F.log2(F.abs(value.cast("double")) + 1))
        return F.xxhash64(F.lit(name), value)

    text = F.coalesce(F.make_valid_utf8(text_col), F.lit(""))
    return {
        "text": text,
        "metadata": F.array(*map(hash_column, metadata)).cast("array<long>"),
    }


def _sample_within_limits(
    inputs: DataFrame, targets: DataFrame, max_rows: int, max_bytes: int, seed: int
) -> DataFrame:
    """Sample labelled rows within both limits using only ids and sizes, so that only sampled texts are shuffled."""
    sizes = inputs.selectExpr("id", "octet_length(text) AS size").join(targets, "id")
    sizes = stage(sizes, "labelled-sizes").filter(f"size <= {max_bytes}")
    sample = draw_sample(sizes, sizes.count(), max_rows, seed).toArrow()
    selected = inputs.sparkSession.createDataFrame(
        sample.filter(np.cumsum(sample["size"].to_numpy()) <= max_bytes)
    )
    return inputs.join(F.broadcast(selected.distinct()), "id")


def _fit(
    sample: list[pa.RecordBatch],
    metadata: tuple[str, ...],
    buckets: int,
    factors: int,
    min_steps: int,
    seed: int,
) -> QualityModel:
    parameters = np.zeros((buckets + NUM_STATISTICS + 1, 1 + factors), np.float32)
    if not (num_docs := sum(map(len, sample))):
        return QualityModel(
            metadata,
            buckets,
            np.zeros(NUM_STATISTICS),
            np.ones(NUM_STATISTICS),
            parameters,
        )
    batches = (
        pa.Table.from_batches(sample)
        .sort_by("turn")
        .to_batches(math.ceil(num_docs / math.ceil(num_docs / DOCS_PER_BATCH)))
    )
    batch_features = [
        extract_text_features(batch["text"], buckets) for batch in batches
    ]
    statistics = np.concatenate([features.statistics for features in batch_features])
    model = QualityModel(
        metadata,
        buckets,
        statistics.mean(axis=0),
        statistics.std(axis=0) + 0.02,
        parameters,
    )
    designs = (
        model.design(features, batch["metadata"])
        for features, batch in zip(batch_features, batches)
    )
    _train(
        parameters,
        zip(designs, (batch["answer"].to_numpy() for batch in batches)),
        min_steps,
        seed,
    )
    return model


def _train(
    parameters: np.ndarray,
    examples: Iterable[tuple[DesignMatrix, np.ndarray]],
    min_steps: int,
    seed: int,
) -> None:
    """Train in place, updating only the current batch's features. Unseen features stay zero and have no effect."""
    rng, batches = np.random.default_rng(seed), []
    for design, targets in examples:
        feature_ids, local_ids = np.unique(design.feature, return_inverse=True)
        parameters[feature_ids, 1:] = rng.normal(
            0, 0.01, parameters[feature_ids, 1:].shape
        )
        batches.append(
            (feature_ids, design._replace(feature=local_ids.astype(np.int32)), targets)
        )
    num_steps = max(MIN_EPOCHS * len(batches), min_steps)
    optimiser = Adam([parameters], 0.02, num_steps)
    for feature_ids, design, targets in islice(cycle(batches), num_steps):
        batch_params = parameters[feature_ids]
        optimiser.step(
            [
                loss_gradient(batch_params, design, targets)
                + WEIGHT_DECAY * batch_params
            ],
            feature_ids,
        )


def _sum_by_group(
    groups: np.ndarray, values: np.ndarray, num_groups: int
) -> np.ndarray:
    return np.column_stack(
        [np.bincount(groups, column, num_groups) for column in values.T]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
