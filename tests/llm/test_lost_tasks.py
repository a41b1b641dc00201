"""Test that mid-task failures do not change results. Requires a separate Spark session with task retries enabled."""

import subprocess
import sys
from pathlib import Path

import pytest
from pyspark import TaskContext

from spotledger import build_session
from spotledger.llm import (
    lexical_search,
    packing,
    queries,
    repeats,
    simhash,
    warc_writer,
)
from tests.llm.corpus import documents, apply_random_edits, generate_text
from tests.llm.test_lexical_search import make_items_df
from tests.llm.test_warc import make_pages_df

# Maps each query to a function its tasks call after a shuffle, and the call number at which the first attempt fails.
FAILURE_POINTS = {
    queries.simhash_components: (simhash, "_link_bucket", 1),
    queries.packed_pieces: (packing, "_pack_shard", 1),
    queries.removed_repeats: (repeats, "later_occurrences", 1),
    queries.warc_round_trip: (warc_writer, "format_record", 3),
    queries.benchmark_matches: (lexical_search, "_search_tile", 1),
}


def inject_failure(func, fail_on_call, marker_file):
    calls = []

    def wrapper(*args):
        calls.append(None)
        if len(calls) == fail_on_call and TaskContext.get().attemptNumber() == 0:
            marker_file.touch()
            raise InterruptedError
        return func(*args)

    return wrapper


def compare_with_failing_tasks(work_dir):
    conf = {
        "spark.sql.shuffle.partitions": "2",
        "spark.log.level": "OFF",
        "spark.checkpoint.dir": work_dir,
    }
    spark = build_session("local[2,2]", conf)
    texts = [
        apply_random_edits(generate_text(seed % 5, 400), seed % 10)
        for seed in range(30)
    ]
    documents(spark, texts).write.parquet(f"{work_dir}/documents.parquet")
    make_pages_df(spark, texts).write.parquet(f"{work_dir}/pages.parquet")
    make_items_df(spark, [text[:200] for text in texts[:5]]).write.parquet(
        f"{work_dir}/benchmark.parquet"
    )
    for query, (module, func_name, fail_on_call) in FAILURE_POINTS.items():
        expected = sorted(query(spark, work_dir).collect())
        marker_file = Path(work_dir, func_name)
        with pytest.MonkeyPatch.context() as monkeypatch:
            monkeypatch.setattr(
                module,
                func_name,
                inject_failure(getattr(module, func_name), fail_on_call, marker_file),
            )
            assert (
                sorted(query(spark, work_dir).collect()) == expected
                and marker_file.exists()
            )


def test_task_retries_do_not_change_results(tmp_path):
    script = f"from {__name__} import compare_with_failing_tasks as compare; compare({str(tmp_path)!r})"
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=Path(__file__).parents[2],
        check=True,
        timeout=600,
    )
