"""The station's configuration: language rules, market codes and lists of allowed values."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from spotledger.errors import ConfigurationError

REQUIRED_LISTS = ("language", "sales_person", "output_column")

# Maximum number of language rules to inline in query plans. Larger rule sets are joined as a table.
MAX_INLINE_RULES = 2_000
MAX_BROADCAST_MARKETS = 100_000


class RuleLoader:
    """Lazily loads each rule table on first use."""

    def __init__(
        self, read_table: Callable[[str], DataFrame], max_options: int
    ) -> None:
        self._read = read_table
        self._max_options = max_options

    def require_complete(self) -> None:
        """Fail a conversion before it writes anything if the market map or a required option list is missing."""
        if missing := [name for name in REQUIRED_LISTS if not self.options(name)]:
            raise ConfigurationError(
                f"option_lists has no values for: {', '.join(missing)}"
            )
        if not self._market_count:
            raise ConfigurationError("market_map is empty")

    def options(self, list_name: str) -> list[str]:
        """Return the values of an option list, in order."""
        return self._option_lists.get(list_name, [])

    @property
    def output_labels(self) -> list[str]:
        """The column headers of an output sheet. ``Number`` in the option list maps to ``#``."""
        labels = [label.strip() for label in self.options("output_column")]
        return ["#" if label == "Number" else label for label in labels]

    @property
    def market_map(self) -> DataFrame:
        """The lookup table from market name to code, with a broadcast hint if it is small enough."""
        markets_df = self._table("market_map")
        return (
            markets_df.hint("broadcast")
            if self._market_count <= MAX_BROADCAST_MARKETS
            else markets_df
        )

    @cached_property
    def language_rules(self) -> DataFrame:
        """The language rules, with the lowercased rule text in the ``needle`` column."""
        return self._table("language_rules").selectExpr(
            "rule_id", "kind", "lower(rule_text) AS needle", "lang"
        )

    @cached_property
    def inline_language_rules(self) -> list[dict] | None:
        """The language rules collected to the driver, or None if there are too many to inline in a query plan."""
        rules = self.language_rules.take(MAX_INLINE_RULES + 1)
        return (
            [rule.asDict() for rule in rules]
            if len(rules) <= MAX_INLINE_RULES
            else None
        )

    @cached_property
    def _market_count(self) -> int:
        return len(self._table("market_map").select().take(MAX_BROADCAST_MARKETS + 1))

    @cached_property
    def _option_lists(self) -> dict[str, list[str]]:
        options = self._table("option_lists").take(self._max_options + 1)
        if len(options) > self._max_options:
            raise ConfigurationError(
                f"option_lists has more than {self._max_options:,} rows"
            )
        values_by_list = defaultdict(list)
        for option in sorted(set(options), key=lambda option: option.list_pos):
            values_by_list[option.list_name].append(option.list_value)
        return dict(values_by_list)

    def _table(self, name: str) -> DataFrame:
        try:
            return self._read(name)
        except AnalysisException as error:
            raise ConfigurationError(
                f"The rule table {name} can't be read: {error}"
            ) from error
