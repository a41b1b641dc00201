"""Tests for VersionedTable, which replaces rows without deleting files."""

import json
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from spotledger.sinks import store
from spotledger.sinks.store import VersionedTable
from tests.comparing import sorted_rows


@pytest.fixture(
    params=[{"file_format": "parquet"}, {"file_format": "json"}, {"buckets": 3}],
    ids=str,
)
def table(spark, tmp_path, request):
    return VersionedTable(
        spark, str(tmp_path), {"name": "string", "n": "int"}, ["name"], **request.param
    )


def values(table, values_sql):
    return table.spark.sql(f"SELECT * FROM VALUES {values_sql} AS rows(name, n)")


def test_upsert_replaces_all_rows_for_matching_keys_only(table):
    assert sorted_rows(table.read()) == []
    table.upsert(values(table, "('a', 1), ('a', 2), ('b', 3), (NULL, 4), ('', 5)"))
    snapshot_df = table.read()
    table.upsert(values(table, "('a', 6), (NULL, 7), ('c', 8)"))
    table.upsert(values(table, "('c', 9), ('c', 9)"))
    assert sorted_rows(table.read()) == [
        (None, 7),
        ("", 5),
        ("a", 6),
        ("b", 3),
        ("c", 9),
        ("c", 9),
    ]
    assert snapshot_df.count() == 5
    assert sorted_rows(
        VersionedTable.open(table.spark, table.path).read()
    ) == sorted_rows(table.read())


def test_compaction_preserves_rows_and_labels(table):
    table.upsert(values(table, "('a', 1), ('b', 2)"), "first")
    table.upsert(values(table, "('a', 3)"))
    table.compact()
    assert sorted_rows(table.read()) == [("a", 3), ("b", 2)]
    assert (
        len(table.live_versions()) == 1
        and table.has_label("first")
        and not table.has_label("second")
    )


def test_limit_versions_does_not_rewrite_large_old_versions(table):
    for i in range(9):
        table.upsert(values(table, f"('same', {i}), ('own {i}', {i})"))
        table.limit_versions(3)
    assert sorted_rows(table.read()) == [
        *((f"own {i}", i) for i in range(9)),
        ("same", 8),
    ]
    assert [version.writes for version in table.live_versions()] == [5, 4, 3]


def test_failed_write_is_not_visible_to_readers(table):
    table.overwrite(values(table, "('a', 1)"))
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.overwrite(
            table.spark.range(8).selectExpr(
                "'a' AS name", "IF(id = 7, raise_error('lost'), id) AS n"
            )
        )
    table.upsert(values(table, "('b', 2)"))
    assert sorted_rows(table.read()) == [("a", 1), ("b", 2)]


def test_crash_before_commit_marker_leaves_table_unchanged(table, monkeypatch):
    def crash(_):
        raise InterruptedError

    table.upsert(values(table, "('a', 1)"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(store, "json", SimpleNamespace(loads=json.loads, dumps=crash))
        table.upsert(values(table, "('a', 2)"))
    assert sorted_rows(VersionedTable.open(table.spark, table.path).read()) == [
        ("a", 1)
    ]
