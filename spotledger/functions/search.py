"""Join keys that turn multi-pattern substring search into an equi-join.

Each needle (search string) is bucketed by the hash of its longest prefix of 1, 2, 4, 8, 16 or 32 characters. A text
probes the buckets of its substrings of those lengths, so it joins only to needles whose prefix it contains, with no
false negatives. A small set of needles is cheaper to check by brute force, so it uses one bucket with prefix length 0.
"""

from __future__ import annotations

FEW_NEEDLES = 256

_PREFIX_LENGTHS = (32, 16, 8, 4, 2, 1, 0)
ALL_PREFIX_LENGTHS = f"array{_PREFIX_LENGTHS}"


def collect_prefix_lengths(needle: str) -> str:
    """Aggregate a group of needles into the array of prefix lengths used to bucket them."""
    return f"IF(count(*) <= {FEW_NEEDLES}, array(0), collect_set({_prefix_length(needle)}))"


def needle_bucket(needle: str, sizes: str) -> str:
    """Return the needle's bucket id, which is always non-negative."""
    return _hash_prefix(
        f"left({needle}, least({_prefix_length(needle)}, array_max({sizes})))"
    )


def candidate_buckets(text: str, sizes: str) -> str:
    """Return the distinct buckets that could hold a needle occurring in the text."""
    starts = f"sequence(1, IF(size = 0, 1, greatest(1, length({text}) - size + 1)))"
    buckets = f"transform({starts}, start -> {_hash_prefix(f'substring({text}, start, size)')})"
    return f"array_distinct(flatten(transform({sizes}, size -> {buckets})))"


def _prefix_length(needle: str) -> str:
    return (
        "CASE "
        + " ".join(
            f"WHEN length({needle}) >= {size} THEN {size}" for size in _PREFIX_LENGTHS
        )
        + " END"
    )


def _hash_prefix(prefix: str) -> str:
    return f"shiftrightunsigned(xxhash64({prefix}), 1)"
