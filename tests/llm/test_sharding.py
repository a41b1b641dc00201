"""Tests for Hilbert curve indexing, shard balance and data skipping."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from spotledger.llm.sharding import assign_shards, hilbert_index, write_shards
from tests.llm.corpus import make_df


def slots_by_shard(assignments):
    curve_indices = [
        row.curve for row in sorted(assignments, key=lambda row: (row.shard, row.slot))
    ]
    assert curve_indices == sorted(curve_indices)
    slots = defaultdict(list)
    for row in assignments:
        slots[row.shard].append(row.slot)
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    return slots


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 5), (3, 3), (4, 3), (6, 2)]
)
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(spark, dimensions, bits):
    coordinates = [
        F.expr(f"int(shiftright(id, {axis * bits}) % {1 << bits})")
        for axis in range(dimensions)
    ]
    traversal = np.array(
        sorted(
            spark.range(1 << dimensions * bits)
            .select(hilbert_index(coordinates, bits), *coordinates)
            .collect()
        )
    )
    assert (traversal[:, 0] == np.arange(len(traversal))).all()
    assert (np.abs(np.diff(traversal[:, 1:], axis=0)).sum(axis=1) == 1).all()


def reference_hilbert_index(x, y, grid_size):
    """Compute the 2D Hilbert index recursively over four quadrants, reflecting the first and last."""
    if not (half := grid_size // 2):
        return 0
    quadrant = [(0, 0), (0, 1), (1, 1), (1, 0)].index((x // half, y // half))
    x = x % half
    y = y % half
    local_coords = {0: (y, x), 3: (half - 1 - y, half - 1 - x)}.get(quadrant, (x, y))
    return quadrant * half * half + reference_hilbert_index(*local_coords, half)


def test_shard_assignments_match_in_memory_reference(spark):
    num_rows = 500
    num_shards = 7
    rng = np.random.default_rng(2)
    columns = {
        "age": rng.integers(0, 300, num_rows),
        "words": rng.geometric(0.2, num_rows),
    }
    coordinates = [
        [
            ((values < x).sum() + (values <= x).sum()) * 16 // (2 * num_rows)
            for x in values
        ]
        for values in columns.values()
    ]
    curve_order = sorted(
        (reference_hilbert_index(x, y, 16), doc_id)
        for doc_id, (x, y) in enumerate(zip(*coordinates))
    )
    shard_ids = [int((rank + 0.5) * num_shards / num_rows) for rank in range(num_rows)]
    expected = [
        (doc_id, curve, shard_ids[i], i - shard_ids.index(shard_ids[i]))
        for i, (curve, doc_id) in enumerate(curve_order)
    ]
    assignments_df = assign_shards(
        make_df(spark, {"doc_id": range(num_rows), **columns}),
        list(columns),
        num_shards,
        bits=4,
    )
    assert sorted(assignments_df.collect()) == sorted(expected)


def test_shard_row_counts_differ_by_at_most_one_with_nulls_and_skew(spark):
    sources = ["hot" if i % 2 else f"s{i % 11}" if i % 3 else None for i in range(1003)]
    sizes = [7 if i % 2 else i if i % 5 else None for i in range(1003)]
    columns = {
        "doc_id": range(1003),
        "source": sources,
        "size": sizes,
        "blank": pa.nulls(1003, pa.date32()),
    }
    assignments_df = assign_shards(
        make_df(spark, columns), ["source", "size", "blank"], 24
    )
    assert not any(
        keyword in assignments_df._jdf.queryExecution().executedPlan().toString()
        for keyword in ("Python", "Arrow")
    )
    rows = assignments_df.collect()
    assert sorted(row.doc_id for row in rows) == list(range(1003))
    slots = slots_by_shard(rows)
    assert sorted(slots) == list(range(24)) and set(map(len, slots.values())) == {
        41,
        42,
    }


def test_shard_weights_are_balanced_within_max_row_weight(spark):
    sizes = np.random.default_rng(0).integers(1, 500, 900).tolist()
    df = make_df(spark, {"doc_id": range(902), "size": [*sizes, None, -5]})
    assignments = assign_shards(df, ["size"], 7, weight_col="size").collect()
    weights = Counter()
    for row in assignments:
        weights[row.shard] += [*sizes, 0, 0][row.doc_id]
    assert len(slots_by_shard(assignments)) == 7 and all(
        abs(weight - sum(sizes) / 7) <= 500 for weight in weights.values()
    )


def test_filter_on_either_dimension_skips_most_files(spark, tmp_path):
    rng = np.random.default_rng(1)
    df = make_df(
        spark,
        {
            "doc_id": range(6400),
            "age": rng.random(6400),
            "words": rng.lognormal(5, 2, 6400),
        },
    )
    shard_stats = write_shards(
        df,
        assign_shards(df, ["age", "words"], 64),
        ["age", "words"],
        str(tmp_path / "out"),
    )
    shard_stats = shard_stats.toPandas()
    assert (
        len(list(tmp_path.glob("out/shard=*/*.parquet"))) == 64
        and (shard_stats.n_rows == 100).all()
    )
    assert len(shard_stats.query("min_age <= 0.3 <= max_age")) <= 16
    assert len(shard_stats.query("min_words <= 400 <= max_words")) <= 16


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_rows_than_shards(spark, count):
    assignments = assign_shards(
        spark.range(count).selectExpr("id AS doc_id", "'a' AS lang"), ["lang"], 24
    ).collect()
    assert list(slots_by_shard(assignments).values()) == [[0]] * count
