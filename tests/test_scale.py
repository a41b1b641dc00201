"""Scalability tests: no task skew, no unnecessary shuffles and bounded iterations."""

import random
import re
from itertools import combinations
from types import SimpleNamespace

import pyarrow as pa
import pytest

from spotledger import workspace
from spotledger.errors import ConfigurationError
from spotledger.files import open_folder
from spotledger.operators import components
from spotledger.operators.frames import extend, lookup, total
from spotledger.operators.ledger import concatenate_run_sheets
from spotledger.operators.similarity import find_similar_sets
from spotledger.plans import views
from spotledger.plans.billing.prices import billing_months, price_spots
from spotledger.plans.intake.exports import read_spot_lines
from spotledger.plans.language.tagging import apply_language_overrides
from spotledger.plans.models.spot_rates import predict_spot_rates
from spotledger.plans.revenue.monthly import monthly_market_revenue
from spotledger.sinks.output import Output
from spotledger.sources.tables import Tables
from tests.comparing import sorted_rows
from tests.samples import (
    make_delivery,
    entry,
    make_export_text,
    sheet_row,
    make_spot,
    write_tables,
)


def get_query_plan(df, capsys, mode="formatted"):
    df.explain(mode)
    return capsys.readouterr().out


def assert_balanced_tasks(df, task_expr="spark_partition_id()", most=1250):
    row_counts = (
        extend(df, task=task_expr)
        .toArrow()["task"]
        .value_counts()
        .field("counts")
        .to_pylist()
    )
    assert sum(row_counts) == 4000 and max(row_counts) < most


def run_sheet(spark, folder):
    return views.landed_run_sheet(Tables(spark, folder))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "job",
    [run_sheet, price_spots, billing_months, apply_language_overrides, read_spot_lines],
)
def test_large_order_is_balanced_across_tasks(spark, tmp_path, job):
    raw_spots = [make_spot(row_no=row_no) for row_no in range(4000)]
    export_files = [make_delivery(1, "a.csv", make_export_text(raw_spots))]
    result_df = job(
        spark,
        write_tables(
            tmp_path,
            raw_spots=raw_spots,
            export_files=export_files,
            order_terms=[entry()],
        ),
    )
    assert_balanced_tasks(result_df)


@pytest.mark.usefixtures("as_if_large")
def test_large_sheet_numbering_and_rate_prediction_are_balanced_across_tasks(
    spark, tmp_path
):
    assert_balanced_tasks(
        concatenate_run_sheets(
            spark.range(4000).selectExpr(
                "'a.csv' AS source_file", "id + 1 AS sheet_row"
            )
        )
    )
    tables_dir = write_tables(
        tmp_path, sheet_rows=[sheet_row(row_no=row_no) for row_no in range(4000)]
    )
    predict_spot_rates(spark, tables_dir, tmp_path)
    assert_balanced_tasks(
        Output(spark, tmp_path).read("predicted_rates"), "input_file_name()"
    )


@pytest.mark.usefixtures("as_if_large")
def test_large_order_stays_balanced_when_reading_multiple_versions(spark, tmp_path):
    table = Output(spark, tmp_path).table(
        "rows", {"name": "string", "n": "bigint"}, ["name"]
    )
    table.upsert(spark.range(0, 4000, 1, 100).selectExpr("'huge' AS name", "id AS n"))
    table.upsert(spark.sql("SELECT 'other' AS name, 1 AS n"))
    assert_balanced_tasks(table.read().filter("name = 'huge'"), most=2000)


def test_run_sheet_shuffles_spots_once_without_python_udfs(
    spark, data_dir, set_conf, capsys
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_query_plan(run_sheet(spark, data_dir / "sf0.001"), capsys)
    assert len(re.findall(r"\) Exchange\nInput.*row_no#", plan)) == 1
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop|SinglePartition|map_from_entries", plan
    )
    assert len(re.findall(r"\) Exchange\n", plan)) <= 16


def test_exports_are_shuffled_once_and_never_as_whole_files(
    spark, data_dir, set_conf, capsys
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput(.*)",
        get_query_plan(read_spot_lines(spark, data_dir / "sf0.001"), capsys),
    )
    assert sum("_lines#" in columns for columns in shuffle_inputs) == 1
    assert not any(
        re.search("file_text#|detail#|_records#", columns) for columns in shuffle_inputs
    )


def test_report_prunes_columns_and_aggregates_before_shuffle(spark, data_dir, capsys):
    plan = get_query_plan(monthly_market_revenue(spark, data_dir / "sf0.001"), capsys)
    assert "IsNotNull(dateschedule)" in plan and not re.search(
        "rowdescription|row_no|duration3", plan
    )
    assert not re.search(r"\) Exchange\nInput.*dateschedule#", plan)


def test_lookup_between_aggregations_uses_skew_join(spark, set_conf, capsys):
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(0, 50_000, 1, 4).selectExpr(
        "string(IF(id % 20 = 0, id, 0)) AS name", "id"
    )
    lookup_df = total(spark.range(100), ["string(id) AS name"], weight="count(*)")
    result_df = total(
        lookup(skewed_df, lookup_df, ["name"]), ["name"], n="sum(id * weight)"
    )
    result_df.collect()
    assert "skew=true" in get_query_plan(result_df, capsys, "simple")


def test_connected_components_converge_quickly_on_chains_and_hubs(spark, monkeypatch):
    chain = [
        (f"chain {i:04d}", f"step {i + step}") for i in range(1000) for step in (0, 1)
    ]
    hub = [(f"hub {i}", "shared") for i in range(500)]
    names, keys = zip(*chain, *hub, ("alone", "own"))
    links_df = spark.createDataFrame(pa.table({"name": names, "link": keys}))
    checkpoints = []
    monkeypatch.setattr(components, "EDGES_PER_TASK", 50)
    monkeypatch.setattr(
        components,
        "materialize",
        lambda df: checkpoints.append(1) or workspace.materialize(df),
    )

    components_df = components.with_component(
        links_df.select("name").distinct(), "name", links_df
    )
    sizes_df = total(components_df, ["component"], first="min(name)", size="count(*)")
    assert sorted_rows(sizes_df, "first", "size") == [
        ("alone", 1),
        ("chain 0000", 1000),
        ("hub 0", 500),
    ]
    assert len(checkpoints) < 36


@pytest.mark.usefixtures("as_if_large")
def test_star_edges_for_hot_key_are_balanced_across_tasks(spark):
    links_df = workspace.stage(
        spark.range(4000).selectExpr("string(id) AS node", "'shared' AS link"), "links"
    )
    assert_balanced_tasks(components._build_star_edges(links_df))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("percent", [50, 80])
def test_similar_sets_match_brute_force_jaccard(spark, percent):
    rng = random.Random(percent)
    base_sets = [set(rng.sample(range(60), size)) for size in (1, 4, 5, 10, 30)]
    sets = {
        f"{i:03d}": {-1}
        | rng.choice(base_sets) ^ set(rng.sample(range(70), rng.randrange(4)))
        for i in range(120)
    }
    names, items = zip(
        *((name, item) for name, members in sets.items() for item in members)
    )
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sets, 2)
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    assert (
        sorted_rows(
            find_similar_sets(
                spark.createDataFrame(pa.table({"name": names, "item": items})), percent
            )
        )
        == expected
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_shared_dir_raises(master):
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(mock_spark)


def test_staged_writes_to_shared_dir_and_cleans_up_on_exit(spark):
    with workspace.staged(spark.range(3), "numbers") as staged_df:
        hadoop_fs, path = workspace.hadoop_path(spark, staged_df.inputFiles()[0])
        assert (
            workspace.get_shared_dir(spark).removeprefix("file:")
            in staged_df.inputFiles()[0]
            and staged_df.count() == 3
        )
    assert not hadoop_fs.exists(path)


def test_scratch_removes_only_tables_staged_in_its_scope(spark):
    def stage_file():
        return workspace.hadoop_path(
            spark, workspace.stage(spark.range(3), "numbers").inputFiles()[0]
        )

    outer_file = stage_file()
    with pytest.raises(InterruptedError), workspace.scratch():
        scratch_files = [stage_file(), *workspace.run_concurrently(spark, stage_file)]
        raise InterruptedError
    assert [
        hadoop_fs.exists(path)
        for hadoop_fs, path in (outer_file, *scratch_files, stage_file())
    ] == [True, False, False, True]


@pytest.mark.parametrize(("replace", "content"), [(True, b"late"), (False, b"first")])
def test_late_task_attempt_overwrites_file_only_when_replace_is_set(
    spark, tmp_path, replace, content
):
    folder = open_folder(spark, str(tmp_path))
    with folder.create("a", replace) as late_writer, folder.create(
        "a", replace
    ) as first_writer:
        late_writer.write(b"late")
        first_writer.write(b"first")
    assert {file.name: file.read_bytes() for file in tmp_path.iterdir()} == {
        "a": content
    }
