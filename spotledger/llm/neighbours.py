"""Approximate nearest neighbour search using random-projection forests.

A routing tree, built from a sample, partitions the vector space into regions. Each shard of a region is indexed once
with its own forest and stored as a single row. A query first searches the shards of its home region. The distance to
its k-th neighbour there becomes its search radius (``reach``), and it then searches every other region within that
radius, so routing causes no loss of recall. Each shard reranks the candidates from its visited leaves by exact
distance, and the per-shard top-k results are merged.
"""

from __future__ import annotations

import io
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotledger.llm.batches import sizes_to_offsets, concat_ranges, sliced_udf
from spotledger.llm.projection_forest import LeafQueue, ProjectionForest
from spotledger.llm.rows import draw_sample, deduplicate_by_id
from spotledger.llm.vectors import (
    as_matrix,
    validate_vectors,
    count_and_width,
    map_tiles,
)
from spotledger.operators.frames import extend, top_n_per_group, total
from spotledger.workspace import stage

# Maximum number of vector components per shard and per query block.
SHARD_VALUES = 1 << 20
SAMPLES_PER_REGION = 512

_RESULTS_SCHEMA = "query_id long, id long, distance double"


def find_nearest_neighbours(
    rows: DataFrame,
    queries: DataFrame,
    *,
    k: int = 10,
    recall: float = 0.97,
    trees: int = 48,
    leaf_size: int = 64,
    max_training_values: int = 1 << 22,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Find ``k`` approximate nearest neighbours per ``query_id``, with 1-based ``rank`` and Euclidean ``distance``.

    Regions are fitted on a pseudo-random sample of at most ``max_training_values`` components, but every row is
    indexed. Each query searches until it meets the ``recall`` target, so harder queries do more work. Results exclude
    the row with the query's own id and always contain ``k`` rows if that many exist. Ties are broken by the smaller
    id, and duplicate vectors share one entry in the trees.

    Vectors that are null, empty or zero, or contain null or non-finite components, are dropped from both inputs.
    Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the vector that sorts last. Returns no rows
    if either input is empty.
    """
    if k < 1 or not 0 < recall < 1:
        raise ValueError(
            "Ask for at least one neighbour, and for a recall between 0 and 1."
        )
    valid_dfs = (
        validate_vectors(df, id_col, vector_col).where("usable").drop("usable")
        for df in (rows, queries)
    )
    corpus_df, query_df = (deduplicate_by_id(stage(df, "vectors")) for df in valid_dfs)
    (count, width), (_, query_width) = map(count_and_width, (corpus_df, query_df))
    if not width or not query_width:
        return rows.sparkSession.createDataFrame(
            [], f"query_id long, rank int, `{id_col}` long, distance double"
        )
    width = max(width, query_width)

    regions = 1 + 2 * count * width // SHARD_VALUES
    shard_size = max(SHARD_VALUES // width, 1)
    sample = draw_sample(
        corpus_df,
        count,
        max(min(SAMPLES_PER_REGION * regions, max_training_values // width), 1),
        seed,
    )
    sample = np.unique(as_matrix(sample.toArrow()["vector"], width), axis=0)
    router = ProjectionForest.grow(
        sample, 1, -(-len(sample) // regions), np.random.default_rng(seed)
    )
    home_region = sliced_udf(
        lambda vectors: pa.array(router.leaves_of(as_matrix(vectors, width))), "int"
    )("vector")
    build = partial(_build_shard_index, width, trees, leaf_size, seed)
    shards = stage(
        _map_shards(
            stage(corpus_df.withColumn("part", home_region), "regions"),
            shard_size,
            build,
        ),
        "forests",
    )

    def search(df: DataFrame) -> DataFrame:
        return map_tiles(
            shards,
            df,
            shard_size,
            partial(_search_shards, width, k, recall),
            _RESULTS_SCHEMA,
            member_side=1,
        )

    home_df = stage(
        extend(query_df.withColumn("part", home_region), reach="double('inf')"),
        "visits",
    )
    top_k_df = stage(
        top_n_per_group(search(home_df), ["query_id"], ["distance", "id"], k),
        "nearest-at-home",
    )
    if router.leaves > 1:
        radii_df = top_k_df.where(f"place = {k:d}").selectExpr(
            "query_id AS id", "distance"
        )
        bounded_df = extend(
            home_df.join(radii_df, "id", "left"), reach="coalesce(distance, reach)"
        ).drop("distance")
        other_regions = sliced_udf(
            partial(_find_neighbouring_regions, router), "array<int>"
        )("vector", "part", "reach")
        matches_df = search(
            extend(
                stage(bounded_df.withColumn("part", other_regions), "visits"),
                part="explode(part)",
            )
        )
        top_k_df = top_n_per_group(
            matches_df.union(top_k_df.drop("place")),
            ["query_id"],
            ["distance", "id"],
            k,
        )
    return top_k_df.select("query_id", "place", "id", "distance").toDF(
        "query_id", "rank", id_col, "distance"
    )


def _find_neighbouring_regions(
    guide: ProjectionForest, vectors: pa.Array, homes: pa.Array, reaches: pa.Array
) -> pa.Array:
    queues = map(
        partial(LeafQueue, guide),
        as_matrix(vectors, guide.vectors.shape[1]),
        reaches.to_pylist(),
    )
    regions = (
        {node - guide.leaves for _, node in queue} - {home}
        for queue, home in zip(queues, homes.to_pylist())
    )
    return pa.array(map(sorted, regions), pa.list_(pa.int32()))


def _map_shards(rows: DataFrame, side: int, build_index: partial) -> DataFrame:
    """Hash-partition each region into shards of up to roughly ``side`` rows and return one index row per shard."""

    def index_shard(shard: pa.Table) -> pa.Table:
        return shard.select(["part", "shard"])[:1].append_column(
            "index", pa.array([build_index(shard)])
        )

    # Safe to broadcast: one row per region, and there are fewer regions than rows in the bounded sample.
    shard_counts = F.broadcast(total(rows, ["part"], height=f"ceil(count(*) / {side})"))
    sharded_df = extend(
        rows.join(shard_counts, "part"), shard="pmod(xxhash64(id), height)"
    )
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards = sharded_df.repartition(num_partitions, "part", "shard").groupBy(
        "part", "shard"
    )
    return shards.applyInArrow(
        index_shard, "part int, shard long, index binary"
    ).withColumnRenamed("shard", "id")


def _build_shard_index(
    width: int, trees: int, leaf_size: int, seed: int, rows: pa.Table
) -> bytes:
    """Serialise a forest over a shard's distinct vectors, with each one's sorted ``ids`` and count (``copies``)."""
    rows, buffer = rows.sort_by("id"), io.BytesIO()
    vectors, inverse = np.unique(
        as_matrix(rows["vector"], width), axis=0, return_inverse=True
    )
    arrays = vars(
        ProjectionForest.grow(vectors, trees, leaf_size, np.random.default_rng(seed))
    )
    arrays = arrays | {
        "vectors": vectors.astype(rows["vector"].type.value_type.to_pandas_dtype())
    }
    np.savez(
        buffer,
        ids=rows["id"].to_numpy()[np.argsort(inverse, kind="stable")],
        copies=np.bincount(inverse),
        **arrays,
    )
    return buffer.getvalue()


def _search_shards(
    width: int, k: int, recall: float, shards: pa.Table, queries: pa.Table
) -> pa.Table:
    query_args = list(
        zip(
            queries["id"].to_numpy(),
            as_matrix(queries["vector"], width),
            queries["reach"].to_pylist(),
        )
    )
    loaded_shards = (_Shard(index.as_py()) for index in shards["index"])
    results = [
        shard.nearest(*query, k, recall)
        for shard in loaded_shards
        for query in query_args
    ]
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "id", "distance"]
    )


class _Shard:
    def __init__(self, index: bytes) -> None:
        arrays = dict(np.load(io.BytesIO(index)))
        self.ids = arrays.pop("ids")
        self.copies = arrays.pop("copies")
        self.starts = sizes_to_offsets(self.copies)
        self.forest = ProjectionForest(
            **arrays | {"vectors": arrays["vectors"].astype(float)}
        )

    def nearest(
        self, query_id: int, query: np.ndarray, reach: float, k: int, recall: float
    ) -> tuple[np.ndarray, ...]:
        # Fetch k + 1 neighbours because the results may include the query's own row.
        rows, distances = self.forest.search(query, k + 1, recall, reach)
        mask = distances <= min(
            np.partition(distances, k)[k] if len(rows) > k else reach, reach
        )
        counts = np.minimum(self.copies[rows[mask]], k + 1)
        ids = self.ids[concat_ranges(self.starts[rows[mask]], counts)]
        distances = np.repeat(distances[mask], counts)
        order = np.lexsort((ids, distances))
        order = order[ids[order] != query_id][:k]
        return np.full(len(order), query_id), ids[order], distances[order]
