"""Determine which failed deliveries are retryable and when each retry is due.

A failure caused by the file's content is permanent and requires a new delivery. Other failures can be retried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from spotledger.operators.frames import extend, lookup

# Maps each retryable error code to the dependency that must change for a retry to succeed.
RETRY_DEPENDENCIES = {
    "file_not_found": "file",
    "unreadable_file": "file",
    "invalid_terms": "terms",
}
# Exponential backoff between attempts to read a file stops growing at one day.
MAX_BACKOFF_MINUTES = 24 * 60


def filter_retryable_deliveries(log_df: DataFrame) -> DataFrame:
    """Return the logged deliveries with a retryable error, adding the blocking dependency as ``waits_for``."""
    cases = " ".join(
        f"WHEN '{code}' THEN '{dependency}'"
        for code, dependency in RETRY_DEPENDENCIES.items()
    )
    return extend(
        log_df.filter(log_df["error_code"].isin(*RETRY_DEPENDENCIES)),
        waits_for=f"CASE error_code {cases} END",
    )


def find_due_retries(
    log_df: DataFrame, valid_orders_df: DataFrame, pause_minutes: int = 0
) -> DataFrame:
    """Return the ``delivery_id`` of each delivery that is due for a retry.

    Readability can only be checked by reading the file, so file errors use exponential backoff: ``pause_minutes`` after
    the first failure, doubling each time. Terms errors are retried only once the order has valid terms, with no delay.
    """
    billable_df = valid_orders_df.selectExpr("source_file", "true AS has_terms")
    retryable_df = lookup(
        filter_retryable_deliveries(log_df), billable_df, ["source_file"]
    )
    backoff_minutes = f"least({pause_minutes:d} * power(2, attempts - 1), {max(pause_minutes, MAX_BACKOFF_MINUTES):d})"
    backoff_elapsed = (
        f"timestampdiff(MINUTE, recorded_at, current_timestamp()) >= {backoff_minutes}"
        if pause_minutes
        else "true"
    )
    return retryable_df.filter(
        f"IF(waits_for = 'file', {backoff_elapsed}, has_terms)"
    ).select("delivery_id")
