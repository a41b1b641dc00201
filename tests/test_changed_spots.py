"""Tests for comparing run sheets before and after corrections."""

from spotledger.plans.conversion.reruns import find_changed_spots
from tests.comparing import sorted_rows
from tests.test_scale import get_query_plan


def test_find_changed_spots_uses_single_shuffle_by_page(spark, capsys):
    def make_sheet(values_sql):
        columns = "row_no, lang, gross_rate, broker_fees"
        return spark.sql(
            f"SELECT 'a.csv' AS source_file, * FROM VALUES {values_sql} AS spots({columns})"
        )

    before_df = make_sheet(
        "(1, 'E', 5, 0), (2, 'E', 5, 0), (2, 'E', 5, 0), (3, 'E', 5, 0), (4, 'E', 5, 0)"
    )
    changed_df = find_changed_spots(
        before_df,
        make_sheet("(1, 'E', 5, 1), (2, 'V', 5, 0), (3, 'E', 6, 1), (5, 'V', 7, 0)"),
    )
    [shuffle] = [
        line
        for line in get_query_plan(changed_df, capsys, "simple").splitlines()
        if "Exchange" in line
    ]
    assert "page#" in shuffle and "row_no#" not in shuffle
    assert sorted_rows(changed_df) == [
        *[("a.csv", 2, "E", "V", 5, 5, 0, 0)] * 2,
        ("a.csv", 3, "E", "E", 5, 6, 0, 1),
    ]
