"""Tests for global row numbering across the run sheets in a month-end close."""

from spotledger.operators import pages
from spotledger.operators.ledger import concatenate_run_sheets
from tests.comparing import sorted_rows
from tests.test_scale import assert_balanced_tasks


def test_concatenation_task_count_scales_with_spot_count(spark, monkeypatch):
    monkeypatch.setattr(pages, "PAGE_BITS", 3)
    monkeypatch.setattr(pages, "TASK_SPOTS", 250)
    sheets_df = spark.range(4000).selectExpr(
        "string(id div 2000) AS source_file", "id % 2000 + 1 AS sheet_row"
    )
    combined_df = concatenate_run_sheets(sheets_df)
    assert_balanced_tasks(combined_df, most=500)
    assert sorted_rows(combined_df) == [
        (str(row // 2000), row % 2000 + 1, row + 1) for row in range(4000)
    ]
