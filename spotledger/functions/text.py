"""SQL expression helpers for string literals, trimming and lists."""

from __future__ import annotations

from collections.abc import Iterable, Mapping


def literal(text: str) -> str:
    """Convert a Python string to a SQL literal. ``${`` is escaped to prevent Spark's variable substitution."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "\\u0024{")
        + "'"
    )


def to_sql_literals(values: Iterable[str]) -> str:
    """Convert Python strings to a comma-separated list of SQL literals."""
    return ", ".join(map(literal, values))


def matches_regex(text: str, pattern: str) -> str:
    """Check whether the entire text matches a regular expression."""
    anchored = rf"^(?:{pattern})\z"
    return f"({text} RLIKE {literal(anchored)})"


def strip(text: str) -> str:
    """Trim leading and trailing Unicode whitespace."""
    return rf"regexp_replace({text}, r'(?U)^\s++|(?<!\s)\s++\z', '')"


def words(text: str) -> str:
    """Tokenize the text into an array of lowercase words, where a word is a run of Unicode letters."""
    return rf"regexp_extract_all(lower({text}), r'\p{{L}}+', 0)"


def unigrams_and_bigrams(word_array: str) -> str:
    """Return the distinct unigrams and bigrams in an array of words."""
    bigrams = f"transform({word_array}, (word, i) -> concat(word, ' ', get({word_array}, i + 1)))"
    return f"array_union({word_array}, array_compact({bigrams}))"


def is_one_of(text: str, options: Iterable[str]) -> str:
    """Check whether the text equals one of the options. Null input returns false."""
    in_list = to_sql_literals(options)
    return f"coalesce({text} IN ({in_list}), false)" if in_list else "false"


def join_matching_names(conditions: Mapping[str, str]) -> str:
    """Return the names whose condition is true as a comma-separated string, preserving order."""
    return (
        "concat_ws(',', "
        + ", ".join(f"IF({c}, {literal(n)}, NULL)" for n, c in conditions.items())
        + ")"
    )


def first_matching_name(conditions: Mapping[str, str]) -> str:
    """Return the first name whose condition is true, or null if there is none."""
    return (
        "CASE "
        + " ".join(f"WHEN {c} THEN {literal(n)}" for n, c in conditions.items())
        + " END"
    )


def format_map_entries(mapping: str) -> str:
    """Format a map as a string sorted by key, e.g. ``C=2,E=1``."""
    return f"concat_ws(',', transform(sort_array(map_entries({mapping})), pair -> concat(pair.key, '=', pair.value)))"


def unpivot_values(values: Mapping[str, str]) -> str:
    """Build a generator expression that emits one ``(name, value)`` row per entry."""
    return (
        "inline(array("
        + ", ".join(
            f"({literal(name)} AS name, {v} AS value)" for name, v in values.items()
        )
        + "))"
    )
