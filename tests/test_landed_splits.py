"""Tests that landed rows are read with a split size that is independent of the table size."""

from spotledger import workspace
from spotledger.sources.tables import Tables
from tests.comparing import sorted_rows
from tests.samples import make_spot, write_tables


def test_landed_rows_are_read_in_small_splits(spark, tmp_path, monkeypatch):
    folder = write_tables(
        tmp_path, raw_spots=[make_spot(row_no=row) for row in range(1000)]
    )
    default_df = Tables(spark, folder)["raw_spots"]
    monkeypatch.setattr(workspace, "SPOT_SPLIT_BYTES", 2048)
    split_df = Tables(spark, folder)["raw_spots"]
    assert split_df.rdd.getNumPartitions() > default_df.rdd.getNumPartitions()
    assert (
        split_df.sparkSession is spark
        and split_df.schema == default_df.schema
        and sorted_rows(split_df) == sorted_rows(default_df)
    )
