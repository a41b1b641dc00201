"""Near-duplicate embedding detection using an inverted file index with product quantisation (IVF-PQ).

Identical vectors are deduplicated before indexing and weighted by their count. Each distinct vector is stored as PQ
codes in one inverted list and probes the lists that could contain a neighbour. Lookup-table distances prune most of a
list: a vector can only match if its codewords lie within the search radius plus its own quantisation error, so pruning
causes no false negatives.

1. Candidate filtering. Codes are compact, so a task holds the codes for a whole bundle of lists, and a query vector is
   shuffled to a bundle only once, however many of its lists it probes. The output only records which probes and which
   indexed vectors have a candidate match.
2. Reranking. Full vectors are fetched for those candidates only, grouped by list and compared by exact cosine
   similarity.

Both stages process bounded-size tiles of indexed vectors (``members``) and query vectors (``visitors``), so a skewed
list is spread across tasks. A tile returns each vector's link count and one spanning-tree edge, never the full pairs.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from spotledger.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    flatten,
    to_list_array,
    map_slices,
    find_run_offsets,
)
from spotledger.llm.product_quantisation import (
    MAX_CELLS_PER_BATCH,
    Quantiser,
    fit_quantiser,
)
from spotledger.llm.rows import ID_SALT, draw_sample
from spotledger.llm.vectors import (
    as_matrix,
    validate_vectors,
    count_and_width,
    map_tiles,
    normalize_rows,
)
from spotledger.operators.components import (
    connected_components,
    local_connected_components,
)
from spotledger.operators.frames import extend, salted_lookup, total
from spotledger.workspace import release_shuffles, stage, staged

TILE_SIZE = 4096
QUERY_BATCH_SIZE = 256
ROUNDING_TOLERANCE = 1e-3
# With wider subspaces, the quantisation error grows until lookups no longer prune anything.
SUBSPACE_WIDTH = 4
# Approximate limits per filtering tile: bytes of indexed vectors, and total components of query vectors.
BUNDLE_BYTES, VISITOR_VALUES = 16 << 20, 1 << 22

ENCODED_SCHEMA = "digest binary, id long, copies long, vector {}, own int, probes array<int>, codes binary, error double"
LINKS_SCHEMA = "a long, b long, partners long"


def group_similar_embeddings(
    df: DataFrame,
    *,
    threshold: float = 0.95,
    probe_reach: float = 1.0,
    lists: int | None = None,
    subspaces: int | None = None,
    codewords: int = 64,
    max_training_values: int = 1 << 22,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each row's neighbour count (``n_links``) and the minimum id in its connected component.

    Two rows are linked if and only if their cosine similarity is at least ``threshold``. If two neighbours are in
    different inverted lists, one of them lies within half the search radius of the hyperplane between those lists, and
    a vector probes every list whose hyperplane is within that distance. A ``probe_reach`` below 1 reduces the distance,
    trading recall for fewer probes.

    The quantiser is fitted on a pseudo-random sample of at most ``max_training_values`` components in total, and every
    vector is indexed. ``lists`` defaults to half the square root of the distinct vector count, and ``subspaces`` to one
    per four dimensions.

    Vectors that are null, empty or zero, or contain null or non-finite components, have no links. Identical vectors are
    all linked to each other. Shorter vectors are zero-padded. Empty input returns no rows.
    """
    if not -1 <= threshold < 1 or not 1 <= codewords <= 256:
        raise ValueError(
            "The threshold must be from -1 to below 1, and codewords from 1 to 256."
        )
    digest_expr = "IF(usable, unhex(sha2(string(vector), 256)), NULL)"
    vectors_df = extend(validate_vectors(df, id_col, vector_col), digest=digest_expr)
    dedup_aggs = {
        "id": "min(id)",
        "copies": "count(DISTINCT id)",
        "vector": "any_value(vector)",
    }
    with staged(
        total(vectors_df.filter("usable"), ["digest"], **dedup_aggs), "distinct-vectors"
    ) as distinct_df:
        num_vectors, dimension = count_and_width(distinct_df)
        if not num_vectors:
            return vectors_df.selectExpr(
                f"id AS `{id_col}`", "0L AS n_links", "id AS component_id"
            )
        release_shuffles(df.sparkSession)
        subspaces = subspaces or -(-dimension // SUBSPACE_WIDTH)
        padded_dim, lists = (
            -(-dimension // subspaces) * subspaces,
            lists or math.isqrt(num_vectors) // 2 + 1,
        )
        sample = draw_sample(
            distinct_df,
            num_vectors,
            max(min(max_training_values // padded_dim, 64 * lists), 1),
        ).toArrow()
        quantiser = fit_quantiser(
            normalize_rows(as_matrix(sample["vector"], padded_dim)),
            lists,
            subspaces,
            codewords,
        )
        encode = partial(
            _quantise_batch, quantiser, probe_reach * _cosine_to_radius(threshold) / 2
        )
        schema = ENCODED_SCHEMA.format(
            distinct_df.schema["vector"].dataType.simpleString()
        )
        slice_size = (
            MAX_CELLS_PER_BATCH // max(len(quantiser.centres), padded_dim) * dimension
        )
        encoded_df = stage(
            map_slices(distinct_df, encode, schema, "vector", slice_size), "codes"
        )

    candidates_df = stage(
        filter_candidates(encoded_df, num_vectors, quantiser, threshold), "candidates"
    )
    release_shuffles(df.sparkSession)
    members_df = extend(candidates_df.filter("is_sought").drop("is_sought"), part="own")
    queries_df = candidates_df.selectExpr(
        "id", "copies", "vector", "own", "explode(probes) AS part"
    )
    find_links = partial(_find_tile_links, quantiser, threshold)
    links_df = stage(
        map_tiles(members_df, queries_df, TILE_SIZE, find_links, LINKS_SCHEMA),
        "vector-links",
    )
    return _propagate_to_duplicates(
        vectors_df.select("id", "digest"), encoded_df, links_df
    ).withColumnRenamed("id", id_col)


def filter_candidates(
    encoded_df: DataFrame, num_vectors: int, quantiser: Quantiser, threshold: float
) -> DataFrame:
    """Return the encoded vectors that may have a neighbour, keeping only the ``probes`` that may find one.

    ``is_sought`` is true if a vector survives lookup-table pruning for at least one query that probes its list.
    """
    members_per_tile = max(BUNDLE_BYTES // (len(quantiser.codebooks) + 32), 1)
    num_bundles = -(-num_vectors // members_per_tile)
    # Every tile needs a copy of its bundle's codes, so make tiles as large as possible while still using every core.
    queries_per_tile = max(
        -(
            -num_vectors
            * num_bundles
            // encoded_df.sparkSession.sparkContext.defaultParallelism
        ),
        TILE_SIZE,
    )
    queries_per_tile = max(
        min(queries_per_tile, VISITOR_VALUES // quantiser.centres.shape[1]), 1
    )

    members_df = encoded_df.selectExpr(
        "id", "own", "codes", "error", f"own % {num_bundles} AS part"
    )
    probed_bundles_expr = f"explode(array_distinct(transform(probes, list -> list % {num_bundles}))) AS part"
    queries_df = encoded_df.selectExpr("id", "vector", "probes", probed_bundles_expr)
    queries_df = extend(
        queries_df, probes=f"filter(probes, list -> list % {num_bundles} = part)"
    )
    find_candidates = partial(_find_tile_candidates, quantiser, threshold)
    hits_df = map_tiles(
        members_df,
        queries_df,
        queries_per_tile,
        find_candidates,
        "id long, probe int",
        members_per_tile,
    )
    hits_df = stage(
        total(
            hits_df,
            ["id"],
            probes="collect_set(probe)",
            is_sought="bool_or(probe IS NULL)",
        ),
        "hits",
    )
    return encoded_df.drop("digest", "probes").join(hits_df, "id")


def _propagate_to_duplicates(
    vectors_df: DataFrame, distinct_df: DataFrame, links_df: DataFrame
) -> DataFrame:
    """Assign every vector the link count and component id of its deduplicated representative."""
    groups_df = distinct_df.join(
        total(links_df, ["a AS id"], partners="sum(partners)"), "id", "left"
    )
    groups_df = groups_df.join(
        connected_components(links_df).withColumnRenamed("node", "id"), "id", "left"
    )
    groups_df = groups_df.selectExpr(
        "digest",
        "copies - 1 + coalesce(partners, 0) AS others",
        "coalesce(least, id) AS least",
    )
    linked_df = salted_lookup(
        stage(vectors_df, "vector-digests"),
        groups_df.filter("others > 0"),
        ["digest"],
        ID_SALT,
    )
    return linked_df.selectExpr(
        "id", "coalesce(others, 0) AS n_links", "coalesce(least, id) AS component_id"
    )


def _cosine_to_radius(threshold: float) -> float:
    """Convert a cosine similarity to the Euclidean distance between unit vectors, plus a rounding tolerance."""
    return math.sqrt(2 - 2 * threshold) + ROUNDING_TOLERANCE


def _quantise_batch(quantiser: Quantiser, reach: float, batch: pa.RecordBatch) -> dict:
    vectors = normalize_rows(as_matrix(batch["vector"], quantiser.centres.shape[1]))
    list_ids, probe_mask = quantiser.route(vectors, reach)
    codes, errors = quantiser.encode(vectors - quantiser.centres[list_ids])
    return {name: batch[name] for name in ("digest", "id", "copies", "vector")} | {
        "own": list_ids.astype(np.int32),
        "probes": to_list_array(
            probe_mask.nonzero()[1].astype(np.int32),
            sizes_to_offsets(probe_mask.sum(axis=1)),
        ),
        "codes": to_binary_array(
            codes.ravel(), np.arange(0, codes.size + 1, codes.shape[1])
        ),
        "error": errors,
    }


def _find_tile_candidates(
    quantiser: Quantiser, threshold: float, members: pa.Table, visitors: pa.Table
) -> pa.Table:
    """Return ``(id, probe)`` for each query probe with a candidate, and ``(id, null)`` for each candidate member."""
    members = members.select(["id", "own", "codes", "error"]).sort_by("own")
    member_ids = members["id"].to_numpy()
    list_ids = members["own"].to_numpy()
    query_ids = visitors["id"].to_numpy()
    codes, distance_bounds = _get_codes_and_distance_bounds(members, threshold)
    queries = normalize_rows(as_matrix(visitors["vector"], quantiser.centres.shape[1]))
    probe_rows, probed_lists = _flatten_probes(visitors)
    probe_rows = probe_rows[probed_lists.argsort(kind="stable")]
    probed_lists = np.sort(probed_lists)

    is_candidate = np.zeros(len(members), bool)
    has_candidate = np.zeros(len(probed_lists), bool)
    for start, stop in pairwise(find_run_offsets(list_ids)):
        probe_slices = _make_batch_slices(
            *probed_lists.searchsorted([list_ids[start], list_ids[start] + 1]),
            QUERY_BATCH_SIZE,
        )
        for rows, columns in product(
            _make_batch_slices(start, stop, TILE_SIZE), probe_slices
        ):
            residuals = (
                queries[probe_rows[columns]] - quantiser.centres[list_ids[start]]
            )
            in_range = (
                quantiser.lookup_distances(residuals, codes[rows])
                <= distance_bounds[rows]
            )
            in_range &= member_ids[rows, None] != query_ids[probe_rows[columns]]
            is_candidate[rows] |= in_range.any(axis=1)
            has_candidate[columns] |= in_range.any(axis=0)
    probes = np.r_[
        probed_lists[has_candidate], np.full(is_candidate.sum(), -1, np.int32)
    ]
    ids = np.r_[query_ids[probe_rows[has_candidate]], member_ids[is_candidate]]
    return pa.table({"id": ids, "probe": pa.array(probes, mask=probes < 0)})


def _find_tile_links(
    quantiser: Quantiser, threshold: float, members: pa.Table, visitors: pa.Table
) -> pa.Table:
    """Return each linked vector ``a`` in this tile with its neighbour count and its component's minimum id ``b``."""
    ids, local_idx = np.unique(
        np.concatenate([members["id"].to_numpy(), visitors["id"].to_numpy()]),
        return_inverse=True,
    )
    copy_counts = np.zeros(len(ids))
    neighbour_counts = np.zeros(len(ids))
    roots = np.arange(len(ids))
    copy_counts[local_idx] = np.concatenate(
        [members["copies"].to_numpy(), visitors["copies"].to_numpy()]
    )

    centroid = quantiser.centres[members["part"][0].as_py()]
    member_vectors = normalize_rows(as_matrix(members["vector"], len(centroid)))
    codes, distance_bounds = _get_codes_and_distance_bounds(members, threshold)
    probe_rows, probed_lists = _flatten_probes(members)

    for start in range(0, len(visitors), QUERY_BATCH_SIZE):
        batch = visitors.slice(start, QUERY_BATCH_SIZE)
        queries = normalize_rows(as_matrix(batch["vector"], len(centroid)))
        in_range = (
            quantiser.lookup_distances(queries - centroid, codes) <= distance_bounds
        )
        rows = np.flatnonzero(in_range.any(axis=1))
        columns = np.flatnonzero(in_range.any(axis=0))
        adjacency = in_range[rows][:, columns] & (
            member_vectors[rows] @ queries[columns].T >= threshold
        )
        a = local_idx[rows]
        b = local_idx[len(members) + start + columns]

        # A pair appears twice if the member also probes the query's list. Count it only where the member's id is lower.
        query_lists, query_list_idx = np.unique(
            batch["own"].to_numpy(), return_inverse=True
        )
        is_mutual = np.zeros((len(members), len(query_lists)), bool)
        probes_query_list = np.isin(probed_lists, query_lists)
        is_mutual[
            probe_rows[probes_query_list],
            np.searchsorted(query_lists, probed_lists[probes_query_list]),
        ] = True
        adjacency &= (a[:, None] < b) | ~is_mutual[rows][:, query_list_idx[columns]]
        neighbour_counts[a] += adjacency @ copy_counts[b]
        neighbour_counts[b] += copy_counts[a] @ adjacency
        roots = _merge_components(roots, adjacency, a, b)

    linked = np.flatnonzero(neighbour_counts)
    return pa.table(
        {
            "a": ids[linked],
            "b": ids[roots[linked]],
            "partners": neighbour_counts[linked].astype(np.int64),
        }
    )


def _get_codes_and_distance_bounds(
    members: pa.Table, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each member's PQ codes and the upper bound on a neighbour's squared lookup distance, one row each."""
    codes = flatten(members["codes"])[0].reshape(len(members), -1)
    return codes, (
        (_cosine_to_radius(threshold) + members["error"].to_numpy()[:, None]) ** 2
    ).astype(np.float32)


def _flatten_probes(vectors: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the source row index and target list id of each probe."""
    probes = vectors["probes"].combine_chunks()
    return pc.list_parent_indices(probes).to_numpy(), probes.flatten().to_numpy()


def _make_batch_slices(start: int, stop: int, batch_size: int) -> list[slice]:
    return [
        slice(offset, min(offset + batch_size, stop))
        for offset in range(start, stop, batch_size)
    ]


def _merge_components(
    roots: np.ndarray, adjacency: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Merge the components connected by an adjacency matrix.

    Each iteration uses one edge per row and column, so a dense cluster converges in a few iterations.
    """
    while (unmerged := adjacency & (roots[a][:, None] != roots[b])).any():
        rows = np.flatnonzero(unmerged.any(axis=1))
        columns = np.flatnonzero(unmerged.any(axis=0))
        src = np.r_[rows, unmerged.argmax(axis=0)[columns]]
        dst = np.r_[unmerged.argmax(axis=1)[rows], columns]
        roots = local_connected_components(len(roots), roots[a[src]], roots[b[dst]])[
            roots
        ]
    return roots
