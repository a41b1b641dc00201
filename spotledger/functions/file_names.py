"""SQL expressions that derive an order's output file and ledger sheet names."""

from __future__ import annotations

from spotledger.functions.text import literal

# File names are limited to 255 bytes, 15 of which are reserved for the prefix and the longest suffix.
_MAX_STEM_BYTES = 240


def sheet_name(source_file: str) -> str:
    """Return the order's ledger sheet name, e.g. ``processed_X.xlsx`` for ``X.csv``."""
    return f"concat('processed_', {_strip_csv_suffix(source_file)}, '.xlsx')"


def safe_file_stem(source_file: str, forbidden_chars: str = "/") -> str:
    """Return the output file stem, e.g. ``processed_X`` for ``X.csv``.

    Names that are invalid or lack the ``.csv`` suffix are sanitized and given a hash suffix to avoid collisions between
    orders. ``forbidden_chars`` lists the characters that the storage rejects in addition to control characters.
    """
    stem = _strip_csv_suffix(source_file)
    unsafe_pattern = literal(rf"[\Q{forbidden_chars}\E\p{{Cntrl}}]")
    is_safe = f"octet_length({stem}) <= {_MAX_STEM_BYTES} AND {source_file} NOT RLIKE {unsafe_pattern}"
    sanitized = f"concat(regexp_replace(left({source_file}, 40), {unsafe_pattern}, '_'), '~', md5({source_file}))"
    return f"concat('processed_', IF(endswith({source_file}, '.csv') AND {is_safe}, {stem}, {sanitized}))"


def resolve_ledger_name(file_name: str, source_file: str) -> str:
    """Return the order's sheet name if the workbook name has that order's hash suffix, otherwise the workbook name."""
    has_hash_suffix = f"endswith({file_name}, concat('~', md5({source_file}), '.xlsx'))"
    return f"IF({has_hash_suffix}, {sheet_name(source_file)}, {file_name})"


def _strip_csv_suffix(name: str) -> str:
    return f"IF(endswith({name}, '.csv'), left({name}, length({name}) - 4), {name})"
