"""Case-insensitive substring matching of graph aliases in headlines, including overlaps."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmart.functions.binding import constant, let
from tickmart.operators.rows import null_safe_join, with_column_evaluated_once

INLINE_ALIAS_LIMIT = 10_000

_HASH_BUCKETS = 1021
_HIT_TYPE = "struct<kind:string,alias:string,target:string>"


class AliasMatcher:
    """Adds ``hits``: the (kind, alias, target) of each alias found in a title, in rank order.

    Up to ``inline_limit`` aliases are inlined in the query plan, so titles are not shuffled.
    A larger graph stays distributed and is joined to the titles' substrings. Both strategies
    produce the same hits.
    """

    def __init__(self, aliases: DataFrame, inline_limit: int = INLINE_ALIAS_LIMIT):
        self._inline_limit = inline_limit
        self._needles = aliases.selectExpr(
            "struct(-length(alias) AS shortness, first_line) AS rank",
            "lower(alias) AS needle",
            "struct(kind, alias, target) AS hit",
        )

    def with_hits(self, titles: DataFrame) -> DataFrame:
        """Add ``hits`` by matching aliases against ``standardized_title``."""
        if self._index is None:
            return self._match_by_join(titles)
        return with_column_evaluated_once(
            titles, "hits", let(F.lower("standardized_title"), self._hits_in)
        )

    @cached_property
    def _index(self) -> Column | None:
        """Aliases bucketed by first character, or None if they exceed the inline limit."""
        rows = self._needles.orderBy("rank").limit(self._inline_limit + 1).collect()
        if len(rows) > self._inline_limit:
            return None
        buckets = [[] for _ in range(_HASH_BUCKETS)]
        for rank, row in enumerate(rows):
            entry = {"rank": rank, "needle": row.needle, "hit": row.hit.asDict()}
            buckets[ord(row.needle[0]) % _HASH_BUCKETS].append(entry)
        return constant(
            buckets, f"array<array<struct<rank:int,needle:string,hit:{_HIT_TYPE}>>>"
        )

    def _hits_in(self, text: Column) -> Column:
        """Find aliases in the text, scanning only the buckets for the characters it contains."""
        buckets = F.transform(
            F.split(text, ""), lambda char: F.ascii(char) % _HASH_BUCKETS
        )
        candidates = F.flatten(
            F.transform(F.array_distinct(buckets), lambda bucket: self._index[bucket])
        )
        matches = F.filter(candidates, lambda entry: text.contains(entry["needle"]))
        return F.sort_array(matches)["hit"]

    def _match_by_join(self, titles: DataFrame) -> DataFrame:
        keyed = titles.withColumn(
            "_title_key", F.unhex(F.sha2("standardized_title", 256))
        )
        alias_lengths = self._needles.agg(F.collect_set(F.length("needle"))).scalar()
        substrings = F.expr(
            """explode(array_distinct(transform(
                sequence(1, length(text) - width + 1), start -> substr(text, start, width))))"""
        )
        hits = (
            keyed.selectExpr("_title_key", "lower(standardized_title) AS text")
            .distinct()
            .withColumn("widths", alias_lengths)
            .withColumn("width", F.explode("widths"))
            .filter("width <= length(text)")
            .select("_title_key", substrings.alias("needle"))
            .join(self._needles, "needle")
            .groupBy("_title_key")
            .agg(F.expr("sort_array(collect_list(struct(rank, hit))).hit AS hits"))
        )
        empty_hits = F.array().cast(f"array<{_HIT_TYPE}>")
        matched = null_safe_join(keyed, hits, ["_title_key"]).drop("_title_key")
        return matched.withColumn("hits", F.coalesce("hits", empty_hits))


def explode_hits(matched: DataFrame, *key_cols: str) -> DataFrame:
    """Return one row per hit, with a 1-based ``hit_no`` within each title and kind."""
    return (
        matched.selectExpr(
            *key_cols, "hits", "explode(array_distinct(hits.kind)) AS kind"
        )
        .selectExpr(
            *key_cols,
            "posexplode(filter(hits, hit -> hit.kind = kind)) AS (index, hit)",
        )
        .selectExpr(*key_cols, "hit.*", "index + 1 AS hit_no")
    )
