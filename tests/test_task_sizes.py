"""Tests that task count, not task size, grows with the number of spots, even with few shuffle partitions configured."""

from spotledger.operators import pages
from tests.samples import entry, make_spot, write_tables
from tests.test_scale import assert_balanced_tasks, run_sheet


def test_run_sheet_task_count_scales_with_spot_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(pages, "PAGE_BITS", 3)
    monkeypatch.setattr(pages, "TASK_SPOTS", 250)
    tables_dir = write_tables(
        tmp_path,
        raw_spots=[make_spot(row_no=row_no) for row_no in range(4000)],
        order_terms=[entry()],
    )
    sheet_df = run_sheet(spark, tables_dir)
    assert_balanced_tasks(sheet_df, most=500)
    assert sheet_df.filter("sheet_row = row_no + 1").count() == 4000
