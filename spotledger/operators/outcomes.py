"""Determine which orders can be converted before writing any output. Failures are returned as rows, never raised."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from spotledger.functions.text import first_matching_name
from spotledger.operators import cleaning
from spotledger.operators.frames import extend, lookup, total
from spotledger.schemas import NO_READ_ERROR

# Maps each error code to its (condition, message) SQL expressions, in order of precedence.
FAILURE_CHECKS = {
    "file_not_found": (
        "rows_read IS NULL OR read_error.is_gone",
        "'No export of this name was delivered.'",
    ),
    "unreadable_file": ("column_count IS NULL", "'The file has no text.'"),
    "empty_file": ("column_count = 0", "'The file ends before its column names.'"),
    "missing_columns": (
        "missing_columns != ''",
        "concat('Required columns are missing: ', missing_columns)",
    ),
    "no_valid_rows": ("rows_kept = 0", "'No row is an aired spot.'"),
    "invalid_terms": (
        "is_valid IS NOT TRUE",
        "coalesce(concat('Invalid terms: ', errors), 'No terms were entered.')",
    ),
}

_VALUE_WARNINGS = {
    "rate": "unreadable rates billed as bonus spots",
    "length": "unreadable lengths set to 0",
    "line": "unreadable line numbers set to 0",
    "spot_no": "unreadable spot numbers set to 0",
    "date": "unreadable air dates left empty",
    "time": "unreadable times left empty",
    "extra_hyphen": "time ranges cut at a second hyphen",
}


def audit_rows(
    df: DataFrame, group_cols: Sequence[str], is_record: str = "true"
) -> DataFrame:
    """Compute ``rows_read``, ``rows_kept`` and ``warnings`` about dropped rows and invalid values for each file."""
    df = cleaning.with_invalid_values(cleaning.with_drop_reason(df))
    conditions = {
        f"{reason} rows dropped": f"drop_reason = '{reason}'"
        for reason in cleaning.DROP_REASONS
    }
    conditions |= {
        message: f"drop_reason IS NULL AND bad_{name} IS NOT NULL"
        for name, message in _VALUE_WARNINGS.items()
    }
    warnings = (
        f"concat('{message}: ', nullif(count_if({is_record} AND {condition}), 0))"
        for message, condition in conditions.items()
    )
    return total(
        df,
        group_cols,
        rows_read=f"count_if({is_record})",
        rows_kept=f"count_if({is_record} AND drop_reason IS NULL)",
        warnings=f"array_compact(array({', '.join(warnings)}))",
    )


def judge(files_df: DataFrame, validated_terms_df: DataFrame) -> DataFrame:
    """Join audited files to their terms and add ``success``, ``error_code``, ``error_message`` and ``rows_written``."""
    if "read_error" not in files_df.columns:
        files_df = extend(files_df, read_error=NO_READ_ERROR)
    error_code = first_matching_name(
        {code: condition for code, (condition, _) in FAILURE_CHECKS.items()}
    )
    message_cases = " ".join(
        f"WHEN '{code}' THEN {message}" for code, (_, message) in FAILURE_CHECKS.items()
    )
    return extend(
        extend(
            lookup(files_df, validated_terms_df, ["source_file"]), error_code=error_code
        ),
        success="error_code IS NULL",
        error_message=f"coalesce(read_error.reason, CASE error_code {message_cases} END)",
        rows_read="coalesce(rows_read, 0)",
        rows_written="IF(error_code IS NULL, rows_kept, 0)",
    )
