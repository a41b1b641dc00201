"""Tests for the spectral divide-and-conquer eigensolver and whitening, using NumPy as the reference."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from spotledger.errors import ConfigurationError
from spotledger.llm import spectral, whitening
from spotledger.llm.queries import whitened_embeddings
from spotledger.llm.spectral import leading_eigenpairs, polar_factor
from spotledger.llm.whitening import (
    fit_whitening,
    identity_error,
    load_whitening,
    save_whitening,
    whiten,
)
from tests.llm.corpus import index_by_id, embeddings

RNG = np.random.default_rng(0)


def make_matrix_with_spectrum(eigenvalues):
    basis = np.linalg.qr(RNG.normal(size=(len(eigenvalues), len(eigenvalues)))).Q
    matrix = basis * eigenvalues @ basis.T
    return (matrix + matrix.T) / 2


MATRICES = {
    "random": make_matrix_with_spectrum(RNG.normal(size=90)),
    "graded": make_matrix_with_spectrum(10.0 ** -np.arange(30)),
    "repeated": make_matrix_with_spectrum(np.repeat([5.0, 2.0, 0.0], 12)),
    "clustered": make_matrix_with_spectrum(1 + 1e-14 * RNG.normal(size=40)),
    "rank one": np.ones((33, 33)),
    "shift on an eigenvalue": np.eye(7, k=1) + np.eye(7, k=-1),
    "diagonal": np.diag([1.0, 3.0, 2.0, 3.0]),
    "huge": 1e200 * make_matrix_with_spectrum(np.arange(6.0)),
    "tiny": 1e-200 * make_matrix_with_spectrum(np.arange(6.0)),
    "zero": np.zeros((3, 3)),
    "single": np.array([[2.0]]),
}


@pytest.mark.parametrize("name", MATRICES)
def test_eigenpairs_are_accurate_to_double_precision(name):
    matrix, size = MATRICES[name], len(MATRICES[name])
    eigenvalues, eigenvectors = leading_eigenpairs(matrix, size)
    tolerance = 1e-13 * np.abs(eigenvalues).max()
    assert (
        np.abs(eigenvalues - np.linalg.eigvalsh(matrix)[::-1]).max() <= tolerance
        and (np.diff(eigenvalues) <= 0).all()
    )
    assert np.abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max() <= tolerance
    assert np.abs(eigenvectors.T @ eigenvectors - np.eye(size)).max() < 1e-13


def test_polar_factor_matches_svd():
    left, _, right = np.linalg.svd(RNG.normal(size=(20, 20)))
    assert polar_factor(left * np.logspace(0, -5, 20) @ right) == pytest.approx(
        left @ right, abs=1e-10
    )


def test_subspaces_below_requested_components_are_not_split(monkeypatch):
    sizes = []
    monkeypatch.setattr(
        spectral,
        "polar_factor",
        lambda matrix: sizes.append(len(matrix)) or polar_factor(matrix),
    )
    eigenvalues, _ = leading_eigenpairs(MATRICES["random"], 2)
    assert (
        eigenvalues == pytest.approx(np.linalg.eigvalsh(MATRICES["random"])[:-3:-1])
        and len(sizes) < 12
    )


@pytest.mark.usefixtures("as_if_large")
def test_whitens_vectors_with_large_mean(spark):
    vectors = 1e9 + RNG.normal(size=(3000, 12)) @ RNG.normal(size=(12, 12))
    df = embeddings(spark, vectors, pa.float64())
    model = fit_whitening(df)
    assert model.variances == pytest.approx(
        np.linalg.eigvalsh(np.cov(vectors.T - 1e9, bias=True))[::-1], rel=1e-9
    )
    whitened_df = whiten(df, model)
    whitened = np.array([row.whitened for row in whitened_df.collect()])
    error = np.abs(np.cov(whitened.T, bias=True) - np.eye(12)).max()
    assert (
        len(whitened) == 3000
        and error < 1e-9
        and identity_error(whitened_df) == pytest.approx(error, abs=1e-13)
    )
    assert identity_error(df, "embedding") == pytest.approx(
        np.abs(np.cov(vectors.T, bias=True) - np.eye(12)).max()
    )


def test_incremental_fit_from_saved_model_matches_full_fit(spark, tmp_path):
    old = 100_000 + RNG.integers(-50, 50, (300, 4))
    new = 100_020 + RNG.integers(-9, 9, (100, 4))
    fitted = fit_whitening(embeddings(spark, old, pa.int64()), components=2)
    save_whitening(spark, fitted, str(tmp_path / "model"))
    loaded = load_whitening(spark, str(tmp_path / "model"))
    assert (
        loaded.axes.tolist() == fitted.axes.tolist()
        and loaded.explained.tolist() == fitted.explained.tolist()
    )

    model = fit_whitening(embeddings(spark, new, pa.int64()), earlier=loaded)
    combined = np.vstack([old, new])
    assert (model.moments.count, model.moments.sums) == (
        400,
        combined.sum(axis=0).tolist(),
    )
    assert model.moments.mean == pytest.approx(combined.mean(axis=0), abs=1e-9)
    assert model.variances == pytest.approx(
        np.linalg.eigvalsh(np.cov(combined.T, bias=True))[::-1], rel=1e-10
    )


@pytest.mark.parametrize(
    "old", [[], [[]], [[5.0]]], ids=["empty", "no entries", "shorter"]
)
def test_model_without_components_can_be_saved_and_updated(spark, tmp_path, old):
    save_whitening(
        spark, fit_whitening(embeddings(spark, old)), str(tmp_path / "model")
    )
    new = [[1.0, 2.0], [4.0, -1.0]]
    loaded = load_whitening(spark, str(tmp_path / "model"))
    combined = np.array([[*vector, 0.0, 0.0][:2] for vector in old + new])
    model = fit_whitening(embeddings(spark, new), earlier=loaded)
    assert model.moments.covariance == pytest.approx(np.cov(combined.T, bias=True))


def test_query_matches_numpy_reference(spark, data_dir):
    table = pq.read_table(data_dir / "sf0.01" / "embeddings.parquet").sort_by("vec_id")
    fixed_point = (
        np.floor(1024 * np.array(table["embedding"].to_pylist())).astype(np.int64)
        + 100_000
    )
    covariance = np.cov(fixed_point.T, bias=True)
    eigenvalues, eigenvectors = (
        part[..., :-9:-1] for part in np.linalg.eigh(covariance)
    )
    result = (
        whitened_embeddings(spark, str(data_dir / "sf0.01"))
        .sort("vec_id", "component")
        .toArrow()
    )
    actual = {
        name: result[name].to_numpy().reshape(len(fixed_point), 8)
        for name in result.column_names
    }

    assert (actual["component"] == np.arange(1, 9)).all() and (
        actual["n"] == len(fixed_point)
    ).all()
    assert (
        actual["deviation"].T
        == ((len(fixed_point) * fixed_point - fixed_point.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    expected = (
        (fixed_point - fixed_point.mean(axis=0)) @ eigenvectors / np.sqrt(eigenvalues)
    )
    assert actual["whitened"] == pytest.approx(
        expected * np.sign((expected * actual["whitened"]).sum(axis=0)), abs=1e-9
    )
    assert actual["explained"][-1] == pytest.approx(
        eigenvalues / np.trace(covariance), rel=1e-12
    )
    assert actual["identity_error"].max() < 1e-12


def test_drops_invalid_vectors_and_keeps_zero_short_and_duplicate_vectors(spark):
    vectors = [
        [3.0, 1.0],
        None,
        [1.0, None],
        [np.nan, 0.0],
        [-np.inf, 0.0],
        [0.0, 0.0],
        [2.0],
        [],
    ]
    df = embeddings(spark, vectors)
    model = fit_whitening(df.union(df.filter("vec_id = 0")))
    assert model.moments.covariance == pytest.approx(
        np.cov([[3, 3, 0, 2, 0], [1, 1, 0, 0, 0]], bias=True)
    )
    assert sorted(index_by_id(whiten(df, model), "vec_id")) == [0, 5, 6, 7]


def test_whitens_tied_components_and_drops_zero_variance_direction(spark):
    df = embeddings(
        spark,
        [[1.0, 0.0, 0.1], [-1.0, 0.0, 0.1], [0.0, 1.0, 0.1], [0.0, -1.0, 0.1]],
        pa.float64(),
    )
    model = fit_whitening(df, components=8)
    assert (
        model.explained.tolist() == pytest.approx([0.5, 0.5])
        and identity_error(whiten(df, model)) < 1e-14
    )


@pytest.mark.parametrize(
    "vectors",
    [[], [None], [[]], [[0.1, 0.7]] * 3],
    ids=["empty", "null", "no entries", "equal"],
)
def test_tables_without_variance_have_no_components(spark, tmp_path, vectors):
    embeddings(spark, vectors).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert whitened_embeddings(spark, str(tmp_path)).collect() == []


def test_query_handles_int64_overflow(spark, tmp_path):
    embeddings(spark, [[1e30], [1e9], [-1e9], [0.0]]).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    actual = index_by_id(whitened_embeddings(spark, str(tmp_path)), "vec_id")
    assert {vec_id: row.deviation for vec_id, row in actual.items()} == {
        1: None,
        2: None,
        3: 0,
    }


def test_rejects_vectors_exceeding_max_dimensions(spark, monkeypatch):
    monkeypatch.setattr(whitening, "MAX_DIMENSIONS", 3)
    with pytest.raises(ConfigurationError, match="more than 3 dimensions"):
        fit_whitening(embeddings(spark, [[1.0], [1.0] * 4]))
