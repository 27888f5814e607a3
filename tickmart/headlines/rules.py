"""Classifier rules: direction patterns and words, macro hints and company suffixes."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame, SparkSession

from tickmart.functions.binding import constant


class Rule(NamedTuple):
    kind: str
    term: str
    regex: str | None = None


@dataclass(frozen=True)
class TitleRules:
    """An ordered list of rules, treated as configuration and inlined in the query plan."""

    rules: tuple[Rule, ...] = ()

    @classmethod
    def from_table(cls, table: DataFrame) -> "TitleRules":
        """Load rules from a ``title_rules`` table. Patterns that fail to compile never match."""
        rows = table.orderBy("rule_no").collect()
        spark = table.sparkSession
        return cls(
            tuple(
                Rule(row.kind, row.term, _regex_if_valid(spark, row.regex))
                for row in rows
            )
        )

    def of_kind(self, kind: str) -> list[Rule]:
        return [rule for rule in self.rules if rule.kind == kind]

    def terms(self, kind: str) -> Column:
        """Return the distinct terms of the given kind as an array sorted by code point."""
        return constant(
            sorted({rule.term for rule in self.of_kind(kind)}), "array<string>"
        )


def _regex_if_valid(spark: SparkSession, regex: str | None) -> str | None:
    """Return the pattern if it is a valid Java regex, else None. A bad one would fail every task."""
    if regex is None:
        return None
    try:
        getattr(spark._jvm, "java.util.regex.Pattern").compile(regex)
    except IllegalArgumentException:
        return None
    return regex
