"""SQL expressions that parse CSV records and fields from a string column.

Spark's CSV reader expects one table and one schema per file. An export contains two tables and its columns vary
between files, so it is read as text and parsed with these expressions. They support any number of fields.
"""

from __future__ import annotations

from spotledger.functions.text import literal, matches_regex

_QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'
# An opening quote is only recognized at the start of a field. The closing quote may be missing in a truncated file.
_QUOTED_FIELD_PATTERN = rf'(?<![^,\n])"{_QUOTED_CONTENT_PATTERN}"?+'
_NON_BLANK_LINE_PATTERN = r"(?<![^\n])(?![ \t]*+\r?(?:\n|\z))"
RECORD_PATTERN = (
    rf'{_NON_BLANK_LINE_PATTERN}(?:[^"\r\n]++|{_QUOTED_FIELD_PATTERN}|"|\r(?!\n|\z))++'
)
_RECORD_PATTERN_SQL = literal(RECORD_PATTERN)
_BALANCED_QUOTES_PATTERN = (
    rf'(?:[^"]++|(?<![^,\n])"{_QUOTED_CONTENT_PATTERN}"|(?<=[^,\n])")*+'
)
_FIELD_AFTER_COMMA_PATTERN_SQL = literal(f",((?:{_QUOTED_FIELD_PATTERN})?+[^,]*+)")
_QUOTED_FIELD_PARTS_PATTERN_SQL = literal(f'(?s)^"({_QUOTED_CONTENT_PATTERN})"?(.*)')


def records(text: str) -> str:
    """Split text into records, dropping line endings and blank (space/tab-only) lines. Quoted line breaks are kept."""
    return f"regexp_extract_all({text}, {_RECORD_PATTERN_SQL}, 0)"


def extract_first_record(text: str) -> str:
    """Return the first non-blank record, or an empty string if there is none."""
    return f"regexp_extract({text}, {_RECORD_PATTERN_SQL}, 0)"


def has_unclosed_quote(text: str) -> str:
    """Check whether the text ends inside a quoted field."""
    return f"(NOT {matches_regex(text, _BALANCED_QUOTES_PATTERN)})"


def fields(record: str) -> str:
    """Split a record into an array of fields, removing quotes but preserving whitespace."""
    content, trailing = (
        f"regexp_extract(field, {_QUOTED_FIELD_PARTS_PATTERN_SQL}, {group})"
        for group in (1, 2)
    )
    return f"""IF(contains({record}, '"'),
        transform(regexp_extract_all(concat(',', {record}), {_FIELD_AFTER_COMMA_PATTERN_SQL}, 1),
                  field -> IF(startswith(field, '"'), concat(replace({content}, '""', '"'), {trailing}), field)),
        split({record}, ','))"""


def quoted(text: str) -> str:
    """Format a string as a CSV field, quoting it only when necessary."""
    return rf"""IF({text} RLIKE r'[",\r\n]', concat('"', replace({text}, '"', '""'), '"'), {text})"""
