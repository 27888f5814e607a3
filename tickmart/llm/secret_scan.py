"""Detect and redact credentials using only built-in Spark functions.

Regex rules detect secrets with known formats. To find the rest, every long token is scored by the
log-likelihood ratio of two character-level Markov models: one for random strings and one for
ordinary words and identifiers. Scanning is a single projection, with no shuffle or Python UDF.
"""

import math
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmart.functions.binding import constant, let
from tickmart.llm.spans import LengthFn, gaps_between, regex_spans
from tickmart.llm.texts import text_or_empty


@dataclass(frozen=True)
class Rule:
    """Reports the full ``pattern`` match if ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    min_length: int
    group: int = 0

    def secret(self, match: Column) -> Column:
        return (
            F.regexp_extract(match, self.pattern, self.group) if self.group else match
        )

    def spans(self, text: Column, length_fn: LengthFn = F.length) -> Column:
        matches = regex_spans(text, self.pattern, length_fn)
        return F.filter(
            matches, lambda m: F.length(self.secret(m["value"])) >= self.min_length
        )


RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        min_length=6,
        group=2,
    ),
    Rule("access", "AKIA[A-Z0-9]+", min_length=20),
    Rule("hex", "[0-9a-f]{24,}", min_length=24),
)
MODEL_KIND = "random"
MASK = "[REDACTED]"

_ALPHABET = string.ascii_letters + string.digits + "+/_-"
_START_SYMBOL = "^"
_ASCII_SIZE = 128


@dataclass(frozen=True)
class MarkovJudge:
    """Holds the log-likelihood ratio (random vs. ordinary) of each character transition."""

    log_ratios: tuple[float, ...]

    @classmethod
    def fit(cls, samples: DataFrame, smoothing: float = 0.02) -> "MarkovJudge":
        """Fit both models from the character bigrams of ``token``, labelled by ``is_random``.

        Only the counts, two per bigram, are collected to the driver. Rows with nulls and characters
        outside the token alphabet are ignored. ``smoothing`` is the weight of the uniform
        distribution mixed into each model, which bounds the contribution of any one transition.
        """
        clean_token = F.regexp_replace("token", f"[^{_ALPHABET}]", "")
        tokens = samples.select(
            "is_random", F.concat(F.lit(_START_SYMBOL), clean_token).alias("token")
        )
        positions = F.explode(F.sequence(F.lit(1), F.length("token"))).alias("place")
        bigrams = tokens.select("*", positions).groupBy(
            "is_random", F.expr("substr(token, place, 2)")
        )
        counts = Counter(
            {(label, bigram): n for label, bigram, n in bigrams.count().collect()}
        )
        log_ratios = [0.0] * _ASCII_SIZE**2
        for first in _START_SYMBOL + _ALPHABET:
            for is_random, sign in ((True, 1), (False, -1)):
                smoothed_counts = [
                    counts[is_random, first + second] + 0.1 for second in _ALPHABET
                ]
                total = sum(smoothed_counts)
                for second, count in zip(_ALPHABET, smoothed_counts):
                    prob = (1 - smoothing) * count / total + smoothing / len(_ALPHABET)
                    log_ratios[
                        ord(first) * _ASCII_SIZE + ord(second)
                    ] += sign * math.log(prob)
        return cls(tuple(log_ratios))

    def log_ratio(self, token: Column) -> Column:
        """Return the log-likelihood ratio (random vs. ordinary) of an ASCII token, in nats."""
        bigrams = F.regexp_extract_all(
            F.concat(F.lit(_START_SYMBOL), token), F.lit("(?=(..))"), 1
        )
        indices = F.transform(
            bigrams,
            lambda bigram: F.ascii(bigram) * _ASCII_SIZE + F.ascii(bigram.substr(2, 1)),
        )
        return let(
            constant(self.log_ratios, "array<double>"),
            lambda table: F.aggregate(
                indices, F.lit(0.0), lambda acc, i: acc + table[i]
            ),
        )


@dataclass(frozen=True)
class SecretScanner:
    """Detects rule matches and tokens that reach both ``min_length`` and ``min_log_ratio``.

    The model skips tokens with fewer than ``min_distinct`` distinct characters, treating them as
    separators or placeholders.

    Each row is scanned independently and in full, so duplicate rows get identical results, other
    columns may be null and empty input produces empty output. Null or empty text has no secrets.
    """

    judge: MarkovJudge
    min_length: int = 16
    min_distinct: int = 6
    min_log_ratio: float = 12.0

    def scan(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``secrets``: ``kind``, ``start`` and ``end`` in code points.

        Spans are sorted by start, then by rule order. Spans of different kinds may overlap.
        """
        return docs.withColumn("secrets", self._spans(text_or_empty(), F.length))

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each range of ``text`` covered by secrets with ``MASK``, preserving nulls."""
        text = F.col("text").cast("string")

        # Use byte offsets: seeking is O(1) in binary, while a string is scanned from the start.
        def mask_spans(scanned: Column) -> Column:
            def extract_gap(gap: Column) -> Column:
                size = gap["end"] - gap["start"]
                return F.substring(scanned["bytes"], gap["start"] + 1, size).cast(
                    "string"
                )

            gaps = gaps_between(scanned["spans"], F.length(scanned["bytes"]))
            return F.array_join(F.transform(gaps, extract_gap), MASK)

        spans = self._spans(text, F.octet_length)
        scanned = F.struct(text.cast("binary").alias("bytes"), spans.alias("spans"))
        return docs.withColumn(
            "text", F.when(text.isNotNull(), let(scanned, mask_spans))
        )

    def _looks_random(self, token: Column) -> Column:
        has_enough_distinct = (
            F.size(F.array_distinct(F.split(token, ""))) >= self.min_distinct
        )
        return (self.judge.log_ratio(token) >= self.min_log_ratio) & has_enough_distinct

    def _spans(self, text: Column, length_fn: LengthFn) -> Column:
        tokens = regex_spans(text, f"[{_ALPHABET}]{{{self.min_length},}}", length_fn)
        model_spans = F.filter(tokens, lambda token: self._looks_random(token["value"]))
        by_kind = {rule.kind: rule.spans(text, length_fn) for rule in RULES} | {
            MODEL_KIND: model_spans
        }
        ranked = [
            _to_sortable_spans(spans, kind, rank)
            for rank, (kind, spans) in enumerate(by_kind.items())
        ]
        return F.transform(
            F.sort_array(F.concat(*ranked)),
            lambda span: F.struct(
                *(span[name].alias(name) for name in ("kind", "start", "end"))
            ),
        )


def _to_sortable_spans(spans: Column, kind: str, rank: int) -> Column:
    """Convert spans of one kind to structs whose field order defines the sort order."""
    return F.transform(
        spans,
        lambda span: F.struct(
            span["start"].alias("start"),
            F.lit(rank).alias("rank"),
            span["end"].alias("end"),
            F.lit(kind).alias("kind"),
        ),
    )
