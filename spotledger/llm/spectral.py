"""Symmetric eigendecomposition by spectral divide and conquer (Nakatsukasa and Higham, 2013).

The polar factor of ``A - shift * I`` has eigenvalue 1 for each eigenvalue of ``A`` above the shift, and -1 otherwise.
Averaging it with the identity gives the projector onto the upper invariant subspace. In a basis of that subspace and
its orthogonal complement, ``A`` is block diagonal, and the two blocks are split recursively.
"""

from __future__ import annotations

import numpy as np

from spotledger.errors import ConvergenceError

EPSILON = np.finfo(float).eps
MAX_SHIFTS = 30


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``count`` largest eigenvalues in descending order, and their unit eigenvectors as columns.

    Subspaces that contain only smaller eigenvalues are never split. Repeated eigenvalues get an arbitrary orthonormal
    basis of their eigenspace. Each vector's largest-magnitude entry is positive.
    """
    scale = np.abs(matrix).max(initial=0) or 1
    tol = 4 * EPSILON * np.linalg.norm(matrix / scale)
    random = np.random.default_rng(0)
    values = []
    vectors = []
    stack = [(matrix / scale, np.eye(len(matrix)))]
    while stack and len(values) < count:
        block, basis = stack.pop()
        diagonal = np.diag(block)
        if np.linalg.norm(block - np.diag(diagonal)) <= tol:
            values.extend(diagonal)
            vectors.extend(basis.T)
        else:
            stack += [
                (_symmetrise(subspace.T @ block @ subspace), basis @ subspace)
                for subspace in _split(block, tol, random)
            ]
    order = np.argsort(np.negative(values), kind="stable")[:count]
    oriented = [vectors[i] * np.sign(max(vectors[i], key=abs)) for i in order]
    return (
        scale * np.take(values, order),
        np.reshape(oriented, (len(oriented), len(matrix))).T,
    )


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """Compute a square matrix's orthogonal polar factor by QR-based dynamically weighted Halley iteration (QDWH).

    Each iteration maps singular values in ``[lower_bound, 1]`` as close to 1 as a rational function of its degree can.
    Six iterations suffice for any matrix that isn't singular to working precision.
    """
    size = len(matrix)
    factor = matrix / np.linalg.norm(matrix)
    lower_bound = EPSILON
    while 1 - lower_bound > 5 * EPSILON:
        gamma = np.cbrt(4 * (1 - lower_bound**2) / lower_bound**4)
        a = (
            np.sqrt(1 + gamma)
            + np.sqrt(
                8
                - 4 * gamma
                + 8 * (2 - lower_bound**2) / (lower_bound**2 * np.sqrt(1 + gamma))
            )
            / 2
        )
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q = np.linalg.qr(np.vstack([np.sqrt(c) * factor, np.eye(size)])).Q
        factor = b / c * factor + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        lower_bound *= (a + b * lower_bound**2) / (1 + c * lower_bound**2)
    return factor


def _split(
    block: np.ndarray, tol: float, random: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return orthonormal bases of the invariant subspaces below and above a shift, both non-empty.

    The first shift is the median of the diagonal, which tends to bisect the spectrum. If it coincides with an
    eigenvalue or leaves all eigenvalues on one side, retry with random shifts around the mean eigenvalue.
    """
    size, identity = len(block), np.eye(len(block))
    centred = block - np.trace(block) / size * identity
    spread = np.linalg.norm(centred) / size
    shift = np.median(np.diag(centred))
    for _ in range(MAX_SHIFTS):
        projector = _symmetrise(polar_factor(centred - shift * identity) + identity) / 2
        if 0 < (rank := round(np.trace(projector))) < size:
            approx_basis = np.linalg.qr(projector @ random.normal(size=(size, rank))).Q
            upper, lower = np.hsplit(
                np.linalg.qr(projector @ approx_basis, "complete").Q, [rank]
            )
            is_projector = np.linalg.norm(projector @ projector - projector) < np.sqrt(
                EPSILON
            )
            if is_projector and np.linalg.norm(lower.T @ centred @ upper) <= tol * size:
                return lower, upper
        shift = random.uniform(-spread, spread)
    raise ConvergenceError(f"No shift splits the spectrum of a {size} by {size} block.")


def _symmetrise(matrix: np.ndarray) -> np.ndarray:
    return (matrix + matrix.T) / 2
