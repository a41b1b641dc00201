"""Find record boundaries in a large CSV file without reading it sequentially in one task.

A line starts a record unless it continues a quoted field, which depends on all preceding bytes. Each range of lines is
therefore scanned for both initial states, quoted and unquoted. A range has one of four effects on the quote state: it
preserves it, toggles it, or resets it to quoted or to unquoted. A prefix scan of these effects, over one small row per
range, then gives each range's actual initial state and the number of records before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from spotledger.functions import csv_text
from spotledger.operators.frames import extend
from spotledger.operators.sequences import (
    split_large_groups,
    with_running_total,
    with_next_value,
    with_previous_value,
)
from spotledger.workspace import materialize

_FILE_WINDOW_KEYS = ["delivery_id"], ["range"]


def scan_quote_states(ranges_df: DataFrame) -> DataFrame:
    """Replace each range's ``content`` (whole lines) with scan results for an ``unquoted`` and a ``quoted`` start.

    Each result has ``ends_quoted``, the number of ``records`` starting in the range, and the bytes ``skipped`` before
    the first possible record start. ``skipped`` is null if the entire range continues an earlier record.
    """
    # ISO-8859-1 maps each byte to one character, so character positions equal byte positions.
    decoded_df = extend(ranges_df, _text="decode(content, 'ISO-8859-1')")
    decoded_df = extend(decoded_df, _reopened="""concat('"', _text)""")

    def scan_result_expr(text: str, continued_records: int, skipped_bytes: str) -> str:
        record_count = f"size({csv_text.records(text)}) - {continued_records}"
        return f"struct({csv_text.has_unclosed_quote(text)} AS ends_quoted, {record_count} AS records, {skipped_bytes} AS skipped)"

    line_end = rf"nullif(locate('\n', _text, length({csv_text.extract_first_record('_reopened')})), 0)"
    scanned_df = extend(
        decoded_df,
        unquoted=scan_result_expr("_text", 0, "0"),
        quoted=scan_result_expr("_reopened", 1, line_end),
    )
    return scanned_df.drop("content", "_text", "_reopened")


def plan_file_splits(scanned_df: DataFrame) -> DataFrame:
    """Return record-aligned splits covering each file, with their ``start``, ``stop`` and ``rows_before``.

    Ranges are numbered from 0 within a file of ``size`` bytes. The first starts unquoted, after the file's ``head``.
    For every other range, ``offset`` is the position of its first line, if it has one.
    """
    ranges_df = split_large_groups(scanned_df, *_FILE_WINDOW_KEYS)
    ranges_df = with_running_total(
        ranges_df,
        *_FILE_WINDOW_KEYS,
        "int(unquoted.ends_quoted AND NOT quoted.ends_quoted)",
        "flips",
    )
    # Encode a reset as the initial file state that would produce the same result through toggles alone.
    reset_state = "IF(unquoted.ends_quoted = quoted.ends_quoted, int(quoted.ends_quoted) + flips, NULL)"
    ranges_df = with_previous_value(
        ranges_df, *_FILE_WINDOW_KEYS, reset_state, "settled"
    )
    ranges_df = materialize(
        extend(
            ranges_df,
            actual="IF((coalesce(settled, 0) + flips) % 2 = 1, quoted, unquoted)",
        )
    )

    ranges_df = extend(ranges_df, start="IF(range = 0, head, offset + actual.skipped)")
    ranges_df = with_running_total(
        ranges_df, *_FILE_WINDOW_KEYS, "actual.records", "rows_before"
    )
    ranges_df = with_next_value(ranges_df, *_FILE_WINDOW_KEYS, "start", "stop")
    return extend(ranges_df.filter("start IS NOT NULL"), stop="coalesce(stop, size)")
