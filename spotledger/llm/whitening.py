"""PCA whitening: project embeddings onto their principal components and scale each component to unit variance.

The mean and covariance are computed in two passes, so values are centred before they are multiplied. Each task emits
a single partial matrix. The components are computed by spectral divide and conquer, and the resulting projection is
broadcast and applied within each partition. A model can be saved and later updated incrementally, without rescanning
the vectors it was fitted on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from spotledger.errors import ConfigurationError
from spotledger.llm.batches import DEFAULT_SLICE_SIZE, to_list_array, sliced_udf
from spotledger.llm.rows import select_with_id
from spotledger.llm.spectral import EPSILON, leading_eigenpairs
from spotledger.llm.vectors import as_matrix, is_finite
from spotledger.operators.frames import total

# The full covariance matrix is held in memory and the projection is broadcast. At this dimension each takes 128 MB.
MAX_DIMENSIONS = 4096


@dataclass(frozen=True)
class Moments:
    """The count, per-dimension sums (exact for integers), mean and population covariance of a set of vectors."""

    count: int
    sums: list[Fraction]
    mean: np.ndarray
    covariance: np.ndarray

    def __add__(self, other: Moments) -> Moments:
        """Merge the centred moments of two sets of vectors using the pairwise update of Chan, Golub and LeVeque."""
        count = self.count + other.count
        width = max(len(self.mean), len(other.mean))
        left = self._widened(width)
        right = other._widened(width)
        w_left = left.count / max(count, 1)
        w_right = right.count / max(count, 1)
        delta = right.mean - left.mean
        covariance = (
            w_left * left.covariance
            + w_right * right.covariance
            + np.outer(w_left * delta, w_right * delta)
        )
        return Moments(
            count,
            [a + b for a, b in zip(left.sums, right.sums)],
            left.mean + w_right * delta,
            covariance,
        )

    def _widened(self, width: int) -> Moments:
        padding = width - len(self.mean)
        mean, covariance = (
            np.pad(values, (0, padding)) for values in (self.mean, self.covariance)
        )
        return Moments(
            self.count, self.sums + [Fraction(0)] * padding, mean, covariance
        )


@dataclass(frozen=True)
class WhiteningModel:
    """Principal ``axes`` as unit column vectors, sorted by descending ``variances``, and the fitted ``moments``."""

    moments: Moments
    variances: np.ndarray
    axes: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / np.trace(self.moments.covariance)


def fit_whitening(
    df: DataFrame,
    components: int | None = None,
    *,
    earlier: WhiteningModel | None = None,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> WhiteningModel:
    """Fit a model with the top ``components`` principal components (all by default), without sampling.

    Vectors that are null or contain null or non-finite entries are skipped. Zero vectors and duplicate rows are
    included, and shorter vectors are zero-padded. Components with equal variance form an arbitrary orthonormal basis
    of their eigenspace. Zero-variance directions can't be whitened and are dropped, so identical vectors, a single
    vector or an empty table yield no components. Vectors longer than ``MAX_DIMENSIONS`` raise ``ConfigurationError``.

    If an ``earlier`` model is given, the result covers both its vectors and the new ones, but only ``df`` is scanned.
    """
    moments = compute_vector_moments(_filter_finite_vectors(df, id_col, vector_col))
    if earlier:
        moments = earlier.moments + moments
    width = len(moments.mean)
    variances, axes = leading_eigenpairs(
        moments.covariance, width if components is None else components
    )
    # Variances up to this tolerance are rounding error from the decomposition and the mean.
    tolerance = (
        8 * width * EPSILON * variances.max(initial=0)
        + (8 * EPSILON * np.linalg.norm(moments.mean)) ** 2
    )
    return WhiteningModel(
        moments, variances[variances > tolerance], axes[:, variances > tolerance]
    )


def save_whitening(spark: SparkSession, model: WhiteningModel, path: str) -> None:
    """Save a model losslessly as a new Parquet table with one row per dimension.

    An extra row represents a constant feature of 1, so its sum is the vector count.
    """
    width, moments = len(model.axes), model.moments

    def to_list_column(matrix: np.ndarray) -> pa.Array:
        return to_list_array(
            matrix.ravel(), np.arange(width + 2).clip(0, width) * matrix.shape[1]
        )

    columns = {
        "place": np.arange(width + 1),
        "sum": [*map(str, moments.sums), str(moments.count)],
        "mean": np.r_[moments.mean, 1.0],
        "covariance": to_list_column(moments.covariance),
        "axes": to_list_column(model.axes),
        "variance": np.pad(model.variances, (0, width + 1 - len(model.variances))),
    }
    spark.createDataFrame(pa.table(columns)).write.parquet(path)


def load_whitening(spark: SparkSession, path: str) -> WhiteningModel:
    """Load a saved model, so that queries and new vectors get the same transform as the original vectors."""
    table = spark.read.parquet(path).toArrow().sort_by("place")
    *sums, count = map(Fraction, table["sum"].to_pylist())
    rows = table[: len(sums)]
    variances = np.trim_zeros(table["variance"].to_numpy())
    moments = Moments(
        int(count),
        sums,
        rows["mean"].to_numpy(),
        as_matrix(rows["covariance"], len(sums)),
    )
    return WhiteningModel(moments, variances, as_matrix(rows["axes"], len(variances)))


def whiten(
    df: DataFrame,
    model: WhiteningModel,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each row's ID and ``whitened`` vector, with one value per component. Requires no shuffle.

    Rows whose vector is null or contains null or non-finite entries are dropped. Empty input returns no rows.
    """
    vectors = _filter_finite_vectors(df, id_col, vector_col)
    return vectors.select(
        F.col("id").alias(id_col), whitened(vectors, model, "vector").alias("whitened")
    )


def whitened(df: DataFrame, model: WhiteningModel, vector_col: str) -> Column:
    """Return a column expression that whitens finite vectors. Entries beyond the model's input dimension are ignored."""
    broadcast = df.sparkSession.sparkContext.broadcast(
        (model.moments.mean, model.axes / np.sqrt(model.variances))
    )

    def project(vectors: pa.Array) -> pa.Array:
        mean, projection = broadcast.value
        values = np.concatenate(
            [
                centered @ projection
                for centered in _iter_centered_batches(vectors, mean)
            ]
        )
        return to_list_array(
            values.ravel(), np.arange(len(values) + 1) * values.shape[1]
        )

    return sliced_udf(project, "array<double>")(
        F.slice(vector_col, 1, len(model.moments.mean))
    )


def identity_error(df: DataFrame, vector_col: str = "whitened") -> float:
    """Return the whitening error: the maximum absolute difference between the covariance and the identity matrix."""
    covariance = compute_vector_moments(
        df.select(F.col(vector_col).alias("vector"))
    ).covariance
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def compute_vector_moments(vectors: DataFrame) -> Moments:
    """Compute the moments of the ``vector`` column, which must contain only finite values."""
    is_integral = isinstance(
        vectors.schema["vector"].dataType.elementType, IntegralType
    )
    entries = vectors.selectExpr(
        f"posexplode_outer(slice(vector, 1, {MAX_DIMENSIONS + 1})) AS (place, value)"
    )
    sum_expr = f"sum(CAST(value AS {'decimal(28)' if is_integral else 'double'}))"
    totals = total(
        entries, ["coalesce(place, 0) AS place"], holders="count(*)", sum=sum_expr
    )
    totals = sorted(totals.collect())
    if len(totals) > MAX_DIMENSIONS:
        raise ConfigurationError(
            f"Vectors of more than {MAX_DIMENSIONS:,} dimensions can't be whitened."
        )
    count = totals[0].holders if totals else 0
    sums = [Fraction(row.sum) for row in totals if row.sum is not None]
    mean = np.array([value / count for value in sums], float)

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Yield the upper triangle of a partition's Gram matrix. An appended column of ones sums the deviations."""
        gram = np.zeros((len(mean) + 1, len(mean) + 1))
        for chunk in (
            chunk
            for batch in batches
            for chunk in _iter_centered_batches(batch["vector"], mean)
        ):
            chunk = np.column_stack([chunk, np.ones(len(chunk))])
            gram += chunk.T @ chunk
        flat_indices = np.flatnonzero(np.triu(gram))
        yield pa.record_batch(
            {"cell": flat_indices, "product": gram.ravel()[flat_indices]}
        )

    partial_sums = vectors.select("vector").mapInArrow(
        compute_partial_gram, "cell long, product double"
    )
    cell_sums = total(partial_sums, ["cell"], sum="sum(product)").toArrow()
    upper = np.zeros((len(mean) + 1,) * 2)
    upper.flat[cell_sums["cell"].to_numpy()] = cell_sums["sum"].to_numpy() / max(
        count, 1
    )
    if not np.isfinite(upper).all():
        raise ConfigurationError(
            "The vectors' covariance is beyond the range of double precision."
        )
    # The mean deviation corrects for rounding error in the first pass.
    correction = upper[:-1, -1]
    gram = (upper + np.triu(upper, 1).T)[:-1, :-1]
    return Moments(
        count, sums, mean + correction, gram - np.outer(correction, correction)
    )


def _filter_finite_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    return select_with_id(df, id_col, vector=F.col(vector_col)).filter(
        is_finite(F.col("vector"))
    )


def _iter_centered_batches(vectors: pa.Array, mean: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the mean-centred vectors as matrices whose size stays bounded even when short vectors are padded."""
    step = DEFAULT_SLICE_SIZE // max(len(mean), 1)
    return (
        as_matrix(vectors[start : start + step], len(mean)) - mean
        for start in range(0, len(vectors), step)
    )
