"""An inverted-file index with product-quantised residuals (Jégou, Douze and Schmid, 2011), for unit vectors."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

KMEANS_ITERATIONS = 8
MAX_CELLS_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class Quantiser:
    """IVF-PQ quantiser holding the inverted lists' ``centres`` and the per-subspace residual ``codebooks``."""

    centres: np.ndarray
    codebooks: np.ndarray

    def route(
        self, vectors: np.ndarray, radius: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's assigned inverted list and a mask of the lists to probe.

        A list is probed if the vector is within ``radius`` of the hyperplane separating it from the assigned list.
        """
        distances = squared_distances(vectors, self.centres)
        assignments = distances.argmin(axis=1)
        centre_distances = np.sqrt(
            squared_distances(self.centres[assignments], self.centres)
        )
        return (
            assignments,
            distances - distances.min(axis=1, keepdims=True)
            <= 2 * radius * centre_distances + 1e-6,
        )

    def encode(self, residuals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each residual's nearest codeword index per subspace and its Euclidean reconstruction error."""
        subvectors = np.split(residuals, len(self.codebooks), axis=1)
        codes = np.column_stack(
            [
                nearest_centres(sub, codebook)
                for sub, codebook in zip(subvectors, self.codebooks)
            ]
        )
        reconstructed = self.codebooks[np.arange(len(self.codebooks)), codes].reshape(
            residuals.shape
        )
        return codes.astype(np.uint8), np.linalg.norm(residuals - reconstructed, axis=1)

    def lookup_distances(self, residuals: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Compute squared distances from encoded vectors (rows) to unquantised queries (columns) via lookup tables."""
        codebooks = self.codebooks.astype(np.float32)
        queries = residuals.T.astype(np.float32, order="C")
        tables = -2 * codebooks @ queries.reshape(len(codebooks), -1, len(residuals))
        tables += (codebooks**2).sum(axis=2, keepdims=True)
        distances = np.tile((queries**2).sum(axis=0), (len(codes), 1))
        for table, code in zip(tables, codes.T):
            distances += table.take(code, axis=0)
        return distances


def fit_quantiser(
    sample: np.ndarray, lists: int, subspaces: int, codewords: int
) -> Quantiser:
    """Fit centres and codebooks with k-means. The sample must be shuffled and its width divisible by ``subspaces``."""
    centres = _kmeans(sample, lists)
    subsample = sample[: 64 * codewords]
    residuals = subsample - centres[nearest_centres(subsample, centres)]
    return Quantiser(
        centres,
        np.stack(
            [_kmeans(sub, codewords) for sub in np.split(residuals, subspaces, axis=1)]
        ),
    )


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return pairwise squared Euclidean distances between the rows of ``a`` and ``b``."""
    distances = -2 * a @ b.T
    distances += np.einsum("ij,ij->i", a, a)[:, None]
    distances += np.einsum("ij,ij->i", b, b)
    return np.maximum(distances, 0, out=distances)


def nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centre."""
    batches = np.array_split(
        points, 1 + len(points) * len(centres) // MAX_CELLS_PER_BATCH
    )
    return np.concatenate(
        [squared_distances(batch, centres).argmin(axis=1) for batch in batches]
    )


def _kmeans(points: np.ndarray, num_clusters: int) -> np.ndarray:
    centres = points[:num_clusters].copy()
    for _ in range(KMEANS_ITERATIONS):
        assignments = nearest_centres(points, centres)
        sizes = np.bincount(assignments, minlength=len(centres))[:, None]
        sums = np.column_stack(
            [np.bincount(assignments, column, len(centres)) for column in points.T]
        )
        np.divide(sums, sizes, out=centres, where=sizes > 0)
    return centres
