"""An inverted index whose posting lists are partitioned into blocks of similar documents.

Based on Bruch, Nardini, Rulli and Venturini, "Efficient Inverted Indexes for Approximate Retrieval over Learned
Sparse Representations", 2024, but without pruning posting lists or summary values, so results are exact. Each list is
clustered using some of its documents as centroids, and a block's summary is the element-wise maximum of its documents.

Term ids are assigned rarest first. Each document is covered by the posting list of the first query term it contains, so
a summary only needs its own term and the later terms that co-occur with it in some query.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from spotledger.llm.batches import sizes_to_offsets, concat_ranges, find_run_offsets

BLOCK_DOCS = 8
SKETCH_WIDTH = 64
# Summaries store a per-block maximum for up to this many terms. More frequent terms fall back to the global maximum.
SUMMARY_WIDTH = 256


class BlockedPostingList(NamedTuple):
    """A posting list's block ids (``blocks``) and their ``summaries``, with one row per entry in ``terms``."""

    blocks: np.ndarray
    terms: np.ndarray
    summaries: np.ndarray


class BlockedIndex:
    """Blocked posting lists for a bounded set of documents.

    ``impacts`` is a document-term matrix with no all-zero rows or columns. ``weights`` gives each term's weight in
    document similarity, and ``queries`` holds the term ids of each expected query in ascending order.
    """

    def __init__(
        self, impacts: np.ndarray, weights: np.ndarray, queries: Sequence[np.ndarray]
    ) -> None:
        self.impacts = impacts
        self.ceilings = impacts.max(axis=0)
        docs, terms = impacts.nonzero()
        sketches = _compute_sketches(
            docs, terms, impacts[docs, terms] * weights[terms], len(impacts)
        )
        postings = np.split(
            docs[np.argsort(terms, kind="stable")], np.cumsum(np.bincount(terms))[:-1]
        )
        self.lists = []
        members = []
        sizes = []
        next_id = 0
        for doc_ids, term_ids in zip(
            postings, _find_cooccurring_terms(queries, len(postings))
        ):
            doc_ids, offsets = cluster_postings(doc_ids, sketches)
            summaries = np.maximum.reduceat(
                impacts[doc_ids, term_ids[:, None]], offsets[:-1], axis=1
            )
            self.lists.append(
                BlockedPostingList(
                    np.arange(next_id, next_id + len(offsets) - 1), term_ids, summaries
                )
            )
            members.append(doc_ids)
            sizes.append(offsets[1:] - offsets[:-1])
            next_id += len(offsets) - 1
        self.members = np.concatenate(members)
        self.sizes = np.concatenate(sizes)
        self.starts = sizes_to_offsets(self.sizes)

    def search(
        self, terms: np.ndarray, factors: np.ndarray, k: int, min_score: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate documents and their scores, including the top ``k`` that score at least ``min_score``.

        A score is the dot product of ``factors`` and the impacts of ``terms``, which must be in ascending order. Blocks
        are scored in growing batches by descending upper bound, and pruned if the bound is below ``min_score`` or the
        ``k``-th best score. Blocks whose bound equals the threshold are still scored.
        """
        blocks, upper_bounds = self.block_bounds(terms, factors)
        order = np.flatnonzero(upper_bounds >= min_score)
        order = order[np.argsort(-upper_bounds[order])]
        batch_size = k
        scores = np.full(len(self.impacts), -1)
        while len(order):
            batch_blocks = blocks[order[:batch_size]]
            docs = self.members[
                concat_ranges(self.starts[batch_blocks], self.sizes[batch_blocks])
            ]
            docs = np.flatnonzero(np.bincount(docs[scores[docs] < 0]))
            scores[docs] = self.impacts[docs[:, None], terms] @ factors
            if len(top_scores := scores[scores > min_score]) >= k:
                min_score = np.partition(top_scores, -k)[-k]
            order = order[batch_size:][upper_bounds[order[batch_size:]] >= min_score]
            batch_size = 4 * batch_size
        scored_docs = np.flatnonzero(scores >= 0)
        return scored_docs, scores[scored_docs]

    def block_bounds(
        self, terms: np.ndarray, factors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a query's blocks and their score upper bounds, valid for documents with no earlier query term."""
        suffix_bounds = np.r_[
            np.cumsum((factors * self.ceilings[terms])[::-1])[::-1], 0
        ]
        blocks, bounds = [], []
        for i, term in enumerate(terms.tolist()):
            entry = self.lists[term]
            end = terms.searchsorted(entry.terms[-1], "right")
            blocks.append(entry.blocks)
            bounds.append(
                factors[i:end] @ entry.summaries[entry.terms.searchsorted(terms[i:end])]
                + suffix_bounds[end]
            )
        return np.concatenate(blocks), np.concatenate(bounds)


def cluster_postings(
    docs: np.ndarray, sketches: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster a posting list by nearest centroid. Return the documents ordered by block, and the block offsets."""
    if len(docs) <= BLOCK_DOCS:
        return docs, np.array([0, len(docs)])
    doc_sketches = sketches[docs]
    cluster_ids = (doc_sketches @ doc_sketches[::BLOCK_DOCS].T).argmax(axis=1)
    order = cluster_ids.argsort(kind="stable")
    return docs[order], find_run_offsets(cluster_ids[order])


def _compute_sketches(
    docs: np.ndarray, terms: np.ndarray, values: np.ndarray, count: int
) -> np.ndarray:
    """Use signed feature hashing to build unit vectors whose dot products estimate document cosine similarity."""
    signs = np.random.default_rng(0).choice([-1, 1], terms.max() + 1)
    features = np.bincount(
        docs * SKETCH_WIDTH + terms % SKETCH_WIDTH,
        values * signs[terms],
        count * SKETCH_WIDTH,
    )
    sketches = features.reshape(count, SKETCH_WIDTH)
    return (sketches / np.linalg.norm(sketches, axis=1, keepdims=True).clip(1)).astype(
        np.float32
    )


def _find_cooccurring_terms(
    queries: Sequence[np.ndarray], count: int
) -> list[np.ndarray]:
    """Return each term with the later terms that co-occur with it in any query, up to ``SUMMARY_WIDTH`` in total."""
    cooccurring = defaultdict(list)
    for terms in queries:
        for i, term in enumerate(terms.tolist()):
            cooccurring[term].append(terms[i : i + SUMMARY_WIDTH])
    merged = (
        np.sort(np.concatenate([[term], *cooccurring[term]])) for term in range(count)
    )
    return [terms[find_run_offsets(terms)[:-1][:SUMMARY_WIDTH]] for terms in merged]
