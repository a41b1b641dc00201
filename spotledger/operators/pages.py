"""Partition spot rows by page so that a large order never becomes a hot key in a shuffle.

A page covers 1,024 consecutive row numbers of one order. Row numbers are unique within an order, so a page holds at
most 1,024 rows. Lookup data (terms, rates, times, languages, row offsets) is computed on each page's distinct values
and packed into one array per page, sorted by those values. The wide spot rows are then shuffled and joined only once,
and each row indexes into the array by the rank of its own values, with no search.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from spotledger.operators.frames import extend, total
from spotledger.operators.sequences import with_running_total

PAGE_BITS = 10
# Row offsets are summed over segments of 2^15 pages.
SEGMENT_BITS = 15
# Target number of rows per task when sorting full spot rows.
TASK_SPOTS = 200_000
# Round task counts up to a multiple of the usual bucket count of stored sheets, so that each task writes few files.
_TASK_COUNT_STEP = 8

PAGE_KEYS = ["source_file", "page"]


def with_page(df: DataFrame) -> DataFrame:
    """Add ``page``, unless the data is already bucketed by page."""
    return df if _buckets(df) else extend(df, page=f"shiftright(row_no, {PAGE_BITS})")


def count_page_values(spots: DataFrame, *columns: str) -> DataFrame:
    """Count the ``spots`` for each distinct combination of ``columns`` on each page."""
    return total(spots, [*PAGE_KEYS, *columns], spots="count(*)")


def estimate_task_count(spark: SparkSession, spots: int) -> int:
    """Return the number of tasks needed for the given spot count, or 0 if the spots fit in one task.

    Spark would size tasks by compressed size, which is far below the in-memory size, and caps the number of tasks.
    """
    if spots <= TASK_SPOTS:
        return 0
    num_tasks = max(-(-spots // TASK_SPOTS), spark.sparkContext.defaultParallelism)
    return num_tasks + -num_tasks % _TASK_COUNT_STEP


def spread(df: DataFrame, num_tasks: int) -> DataFrame:
    """Repartition by page into ``num_tasks`` partitions, unless ``num_tasks`` is 0 or the data is bucketed."""
    return (
        df.repartition(num_tasks, *PAGE_KEYS) if num_tasks and not _buckets(df) else df
    )


def with_page_row(df: DataFrame, file: str = "source_file") -> DataFrame:
    """Add ``page_row``, a consecutive 1-based row number within each page."""
    return extend(
        df, page_row=f"row_number() OVER (PARTITION BY {file}, page ORDER BY row_no)"
    )


def page_offsets(contents: DataFrame) -> DataFrame:
    """Return one row per page with ``rows_before``, the number of spots on the order's preceding pages."""
    pages_df = total(contents, PAGE_KEYS, spots="sum(spots)")
    segment_expr = f"shiftright(page, {SEGMENT_BITS})"
    if contents.filter(f"{segment_expr} != 0").count():
        pages_df = extend(pages_df, segment=segment_expr)
    return with_running_total(
        pages_df, ["source_file"], ["page"], "spots", "rows_before"
    ).select(*PAGE_KEYS, "rows_before")


def join_pages(
    df: DataFrame, per_page_df: DataFrame, how: str = "inner", file: str = "source_file"
) -> DataFrame:
    """Sort-merge join a table with one row per page. The table grows with the data, so it is never broadcast."""
    if num_buckets := _buckets(df):
        # Otherwise Spark would shuffle the side with fewer partitions, even if that is the bucketed table.
        per_page_df = per_page_df.repartition(num_buckets, file, "page")
    return df.join(per_page_df.hint("merge"), [file, "page"], how)


def pack_page_values(keys: Sequence[str], *columns: str) -> str:
    """Build an aggregate that collects ``columns`` into an array sorted by ``keys``. Keys must be unique per page."""
    return f"sort_array(collect_list(struct({', '.join(keys)}, struct({', '.join(columns)}) AS found))).found"


def join_packed(
    df: DataFrame, per_page_df: DataFrame, keys: Sequence[str], num_tasks: int = 0
) -> DataFrame:
    """Join a per-page table, adding ``page_row`` and the fields of the ``packed`` entry for each row's ``keys``."""
    df = spread(df, num_tasks)
    per_page_df = spread(per_page_df, num_tasks)
    ranked_df = extend(
        df,
        _rank=f"dense_rank() OVER (PARTITION BY source_file, page ORDER BY {', '.join(keys)})",
    )
    joined_df = extend(
        join_pages(with_page_row(ranked_df), per_page_df),
        packed="element_at(packed, _rank)",
    )
    return joined_df.selectExpr("* EXCEPT (packed, _rank)", "packed.*")


def _buckets(df: DataFrame) -> int:
    return df.schema["page"].metadata.get("buckets", 0) if "page" in df.columns else 0
