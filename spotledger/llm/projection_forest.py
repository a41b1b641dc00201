"""A random-projection forest over one shard of vectors, searched with a priority queue shared by all trees."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import islice

import numpy as np

# Minimum number of nearest candidates used by the stopping criterion, even when k is smaller.
MIN_WITNESSES = 10


@dataclass(frozen=True)
class ProjectionForest:
    """Balanced trees in heap layout. Nodes split at the median along the line through two of their rows (``poles``).

    ``orders`` holds one row permutation per tree, and the leaves are equal-sized slices of that permutation.
    """

    vectors: np.ndarray
    poles: np.ndarray
    offsets: np.ndarray
    orders: np.ndarray

    @classmethod
    def grow(
        cls,
        vectors: np.ndarray,
        num_trees: int,
        leaf_size: int,
        rng: np.random.Generator,
    ) -> ProjectionForest:
        """Build a forest over distinct vectors, with at most ``leaf_size`` vectors per leaf."""
        size = len(vectors)
        leaves = 1 << ((size - 1) // max(leaf_size, 2)).bit_length()
        orders = np.tile(
            np.arange(size, dtype=np.min_scalar_type(size)), (num_trees, 1)
        )
        forest = cls(
            vectors,
            np.zeros((num_trees, leaves, 2), orders.dtype),
            np.zeros((num_trees, leaves)),
            orders,
        )
        for tree in range(num_trees):
            for node in range(1, leaves):
                rows = forest._rows(tree, node)
                mid = len(forest._rows(tree, 2 * node))
                forest.poles[tree, node] = rng.choice(rows, 2, replace=False)
                projections = vectors.take(rows, axis=0) @ forest._directions(
                    forest.poles[tree, node]
                )
                order = np.argsort(projections)
                forest.offsets[tree, node], rows[:] = (
                    projections[order[mid - 1 : mid + 1]].mean(),
                    rows[order],
                )
        return forest

    @property
    def leaves(self) -> int:
        """The number of leaves per tree, which is also the node index of the first leaf."""
        return self.offsets.shape[1]

    @cached_property
    def normals(self) -> np.ndarray:
        """The unit normal of each node's splitting hyperplane."""
        return self._directions(self.poles)

    def search(
        self, query: np.ndarray, k: int, recall: float, radius: float = math.inf
    ) -> tuple[np.ndarray, ...]:
        """Search for the ``k`` nearest rows within ``radius`` and return all visited rows with their exact distances.

        The search stops when no remaining leaf can contain a closer row, or when the nearest rows have been found in
        enough trees that a closer one would also have been found with probability ``recall``. The latter is
        confirmation sampling (Christiani, Pagh and Thorup, 2020), which only assumes that the trees are independent.
        """
        hits = np.zeros(len(self.vectors), np.int32)
        distances = np.full(len(self.vectors), math.inf)
        queue = LeafQueue(self, query, radius)
        top_rows = np.zeros(0, int)
        leaves, num_trees = iter(queue), len(self.orders)
        # Expected hit count for a row that is found with probability ``recall``, given that it is found at least once.
        hit_threshold = max(
            num_trees * (1 - (1 - recall) ** (1 / num_trees)) / recall, 1
        )
        while leaf_batch := [self._rows(*leaf) for leaf in islice(leaves, num_trees)]:
            batch_hits = np.bincount(np.concatenate(leaf_batch), minlength=len(hits))
            unseen = np.flatnonzero((batch_hits > 0) & (hits == 0))
            distances[unseen], hits = (
                euclidean_distances(self.vectors.take(unseen, axis=0), query),
                hits + batch_hits,
            )
            top_rows = np.r_[top_rows, unseen]
            top_rows = top_rows[distances[top_rows].argsort()[: max(k, MIN_WITNESSES)]]
            if len(top_rows) >= k:
                queue.reach = min(radius, distances[top_rows[k - 1]])
                # Clip hit counts so that a very close row found in every tree can't compensate for rarely found rows.
                if hits[top_rows].clip(0, hit_threshold + 1).mean() > hit_threshold:
                    break
        return np.flatnonzero(hits), distances[hits > 0]

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's 0-based leaf index in the first tree. Vectors on a hyperplane go to the lower side."""
        nodes = np.ones(len(vectors), np.int32)
        for _ in range(self.leaves.bit_length() - 1):
            nodes = 2 * nodes + (
                np.einsum("ij,ij->i", vectors, self.normals[0, nodes])
                > self.offsets[0, nodes]
            )
        return nodes - self.leaves

    def _directions(self, poles: np.ndarray) -> np.ndarray:
        differences = self.vectors[poles[..., 0]] - self.vectors[poles[..., 1]]
        norms = np.linalg.norm(differences, axis=-1, keepdims=True)
        return differences / np.where(norms > 0, norms, 1)

    def _rows(self, tree: int, node: int) -> np.ndarray:
        level = node.bit_length() - 1
        position = node - (1 << level)
        size = len(self.vectors)
        return self.orders[
            tree, size * position >> level : size * (position + 1) >> level
        ]


@dataclass
class LeafQueue:
    """Yields the leaves of all trees as ``(tree, node)``, ordered by the summed squared margins of crossed splits.

    Subtrees behind a hyperplane further than ``reach`` from the query are pruned. It may shrink during iteration.
    """

    forest: ProjectionForest
    query: np.ndarray
    reach: float

    def __iter__(self) -> Iterator[tuple[int, int]]:
        normals = self.forest.normals
        offsets = self.forest.offsets
        first_leaf = self.forest.leaves
        tolerance = 1e-12 * np.linalg.norm(self.query)
        queue = [(0.0, tree, 1, 0.0) for tree in range(len(normals))]
        while queue:
            cost, tree, node, lower_bound = heapq.heappop(queue)
            if lower_bound > self.reach * (1 + 1e-12) + tolerance:
                continue
            while node < first_leaf:
                margin = float(
                    normals[tree, node].dot(self.query) - offsets[tree, node]
                )
                node = 2 * node + (margin > 0)
                heapq.heappush(
                    queue,
                    (
                        cost + margin * margin,
                        tree,
                        node ^ 1,
                        max(lower_bound, abs(margin)),
                    ),
                )
            yield tree, node


def euclidean_distances(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Return each row's Euclidean distance to the query, computed directly from the element-wise differences."""
    differences = vectors - query
    return np.sqrt(np.einsum("ij,ij->i", differences, differences))
