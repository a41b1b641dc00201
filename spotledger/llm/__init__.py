"""Operators that prepare a text corpus for training a language model.

Each operator reads only the columns it specifies and returns the row id with its results, so other columns never cause
name collisions. Ids are integers, and rows with a null id are dropped. Rows with the same content but different ids are
valid input. Identical rows, including the id, count as one document and are not duplicates of each other: row-level
operators return the same result for each copy, and other operators return the document once.

Conflicting content for the same id is a data quality issue but does not fail the job. Row-level operators return a
result for each row. Operators that place, search or archive documents keep the content that sorts last.

Most operators scan their input more than once, so it should be a materialized table. Intermediate results are written
as tables under ``spark.checkpoint.dir``.
"""

from spotledger.workspace import register_pickle_by_value

register_pickle_by_value(__name__)
