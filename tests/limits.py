"""Overrides that force a few hundred rows through the code paths for skewed keys and large tables."""

from contextlib import ExitStack, contextmanager

import pytest

from spotledger.functions import search
from spotledger.operators import components, exports, pages, sequences, similarity
from spotledger.sources import rules

TINY_LIMITS = (
    (pages, "PAGE_BITS", 3),
    (pages, "SEGMENT_BITS", 2),
    (sequences, "MAX_GROUP_ROWS", 2),
    (search, "FEW_NEEDLES", 2),
    (rules, "MAX_INLINE_RULES", 3),
    (exports, "RECORDS_PER_BLOCK", 4),
    (similarity, "PARTNERS_PER_BLOCK", 2),
    (components, "EDGES_PER_TASK", 6),
)


@contextmanager
def settings(spark, values):
    """Override Spark session config, restoring the previous values on exit."""
    with ExitStack() as stack:
        for key, value in values.items():
            stack.callback(spark.conf.set, key, spark.conf.get(key))
            spark.conf.set(key, value)
        yield


@contextmanager
def lowered_limits(spark):
    """Lower every size limit, and disable automatic broadcast joins and adaptive query execution."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with pytest.MonkeyPatch.context() as monkeypatch, settings(spark, conf):
        for limit in TINY_LIMITS:
            monkeypatch.setattr(*limit)
        yield
