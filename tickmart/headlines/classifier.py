"""Rule-based classifier for a headline's scope, driving factor and direction, with evidence.

Runs as a single projection over the titles, with no shuffle or Python UDFs.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickmart.functions.text import tokens
from tickmart.headlines.matching import AliasMatcher
from tickmart.headlines.rules import TitleRules
from tickmart.headlines.titles import Publisher, with_standardized_title

# Display labels: the three scopes, and the factor for headlines that mention only sectors.
WHOLE_MARKET = "시장전체"
SECTOR = "섹터"
COMPANY = "기업"
SECTOR_FACTOR = "산업수요/공급망"
# The label editors assign to headlines with no driving factor.
DEFAULT_FACTOR = "other"

PREDICTION_COLUMNS = (
    "impact_scope",
    "scope_evidence",
    "driver_category",
    "driver_evidence",
    "impact_direction",
    "direction_evidence",
    "matched_entities",
)
CLASSIFICATION_COLUMNS = ("standardized_title", *PREDICTION_COLUMNS)

_FACTOR_HITS = "filter(hits, hit -> hit.kind = 'factor')"
_SECTOR_HITS = "filter(hits, hit -> hit.kind = 'sector')"


@dataclass(frozen=True)
class TitleClassifier:
    """Classifies a DataFrame's ``title`` column. Without a matcher, only standardizes the title."""

    matcher: AliasMatcher | None = None
    rules: TitleRules = TitleRules()
    publisher: Publisher = Publisher()

    def classify(self, df: DataFrame) -> DataFrame:
        """Add the ``CLASSIFICATION_COLUMNS``."""
        return self.explain(df).drop("hits", "company_terms")

    def explain(self, df: DataFrame) -> DataFrame:
        """Like ``classify``, but keep the intermediate ``hits`` and ``company_terms`` columns."""
        return self.explain_standardized(with_standardized_title(df, self.publisher))

    def explain_standardized(self, titles: DataFrame) -> DataFrame:
        """Like ``explain``, for rows with a ``standardized_title``. Overwrites prior predictions."""
        titles = titles.drop(*PREDICTION_COLUMNS)
        if self.matcher is None:
            return titles.withColumns(
                dict.fromkeys(PREDICTION_COLUMNS, F.lit(None).cast("string"))
            )
        matched = with_company_terms(self.matcher.with_hits(titles), self.rules)
        classified = with_direction(
            with_factor(with_scope(matched, self.rules)), self.rules
        )
        evidence = (
            "array_distinct(_scope.evidence || _factor.evidence || _direction.evidence)"
        )
        return classified.selectExpr(
            "* EXCEPT (_scope, _factor, _direction)",
            f"{_listed(evidence)} AS matched_entities",
        )


def with_company_terms(matched: DataFrame, rules: TitleRules) -> DataFrame:
    """Add ``company_terms``: tokens with a company suffix that are neither excluded nor aliases.

    A token that equals an alias is already in the title's hits, so no graph lookup is needed.
    """
    suffix_lengths = sorted(
        {len(rule.term) for rule in rules.of_kind("company_suffix")}
    )
    suffixes_sql = ", ".join(f"right(token, {length})" for length in suffix_lengths)
    terms_sql = f"""array_distinct(filter(_tokens, token ->
        arrays_overlap(array({suffixes_sql}), _suffixes) AND length(token) >= 3
        AND NOT array_contains(_excluded, token) AND NOT array_contains(hits.alias, token)))"""
    temp_columns = {
        "_tokens": tokens(F.col("standardized_title")),
        "_suffixes": rules.terms("company_suffix"),
        "_excluded": rules.terms("company_exclude"),
    }
    return _with_derived_column(matched, temp_columns, terms_sql, "company_terms")


def with_scope(df: DataFrame, rules: TitleRules) -> DataFrame:
    """Add ``impact_scope`` and ``scope_evidence`` to rows with hits and company terms."""
    scope_sql = _first_with_evidence_sql(
        (f"'{COMPANY}'", "company_terms"),
        (
            f"'{WHOLE_MARKET}'",
            "filter(_factors, alias -> array_contains(_hints, alias))",
        ),
        (f"'{SECTOR}'", "_sectors"),
        (f"'{WHOLE_MARKET}'", "slice(_factors, 1, 3)"),
        otherwise=f"'{WHOLE_MARKET}'",
    )
    temp_columns = {
        "_factors": F.expr(f"{_FACTOR_HITS}.alias"),
        "_sectors": F.expr(f"{_SECTOR_HITS}.alias"),
        "_hints": rules.terms("macro_hint"),
    }
    classified = _with_derived_column(df, temp_columns, scope_sql, "_scope")
    return _unpack_prediction(classified, "_scope", "impact_scope", "scope_evidence")


def with_factor(matched: DataFrame) -> DataFrame:
    """Add ``driver_category`` (the factor with the most hits) and ``driver_evidence``."""
    top_factor_sql = f"""array_min(transform(array_distinct({_FACTOR_HITS}.target), name -> struct(
        -size(filter({_FACTOR_HITS}, own -> own.target = name)) AS weakness, name AS name))).name"""
    factor_sql = _first_with_evidence_sql(
        (
            "_top",
            f"slice(filter({_FACTOR_HITS}, own -> own.target = _top).alias, 1, 5)",
        ),
        (f"'{SECTOR_FACTOR}'", f"slice({_SECTOR_HITS}.alias, 1, 5)"),
        otherwise="NULL",
    )
    classified = _with_derived_column(
        matched, {"_top": F.expr(top_factor_sql)}, factor_sql, "_factor"
    )
    return _unpack_prediction(
        classified, "_factor", "driver_category", "driver_evidence"
    )


def with_direction(titles: DataFrame, rules: TitleRules) -> DataFrame:
    """Add ``impact_direction`` and ``direction_evidence`` to rows with a standardized title."""
    title = F.col("standardized_title")

    def match_signals(polarity):
        labels = [
            F.when(title.rlike(f"(?iu){rule.regex}"), rule.term)
            for rule in rules.of_kind(f"{polarity}_pattern")
            if rule.regex is not None
        ]
        words = F.array_intersect(rules.terms(f"{polarity}_word"), "_tokens")
        return F.array_union(
            F.array_compact(F.array(*labels).cast("array<string>")), words
        )

    mixed_evidence = "if(size(_up) > 0 AND size(_down) > 0, slice(_up, 1, 3) || slice(_down, 1, 3), NULL)"
    direction_sql = _first_with_evidence_sql(
        ("'mixed'", mixed_evidence),
        ("'positive'", "slice(_up, 1, 5)"),
        ("'negative'", "slice(_down, 1, 5)"),
        otherwise="'neutral'",
    )
    temp_columns = {
        "_up": match_signals("positive"),
        "_down": match_signals("negative"),
    }
    classified = _with_derived_column(
        titles.withColumn("_tokens", tokens(title)),
        temp_columns,
        direction_sql,
        "_direction",
    )
    return _unpack_prediction(
        classified.drop("_tokens"),
        "_direction",
        "impact_direction",
        "direction_evidence",
    )


def confusion_counts(classified: DataFrame) -> DataFrame:
    """Compute a confusion matrix of ``label_*`` values and predictions per ``origin`` and task."""
    label_pairs = classified.selectExpr(
        "origin",
        f"""stack(3,
            'scope', label_scope, impact_scope,
            'driver', label_driver, coalesce(driver_category, '{DEFAULT_FACTOR}'),
            'direction', label_direction, impact_direction) AS (task, expected, predicted)""",
    )
    label_total = F.sum("article_count").over(
        Window.partitionBy("origin", "task", "expected")
    )
    return (
        label_pairs.filter("expected IS NOT NULL")
        .groupBy("origin", "task", "expected", "predicted")
        .agg(F.count("*").alias("article_count"))
        .withColumn("share", F.col("article_count") / label_total)
    )


def _first_with_evidence_sql(*candidates: tuple[str, str], otherwise: str) -> str:
    """Build a CASE expression selecting the first (label, evidence) pair with non-empty evidence."""
    branches = " ".join(
        f"WHEN size({evidence}) > 0 THEN struct({label} AS label, {evidence} AS evidence)"
        for label, evidence in candidates
    )
    return f"CASE {branches} ELSE struct({otherwise} AS label, array() AS evidence) END"


def _with_derived_column(
    df: DataFrame, temp_columns: dict[str, Column], sql: str, name: str
) -> DataFrame:
    """Add a column from a SQL expression that can use ``temp_columns``, which are then dropped."""
    return df.withColumns(temp_columns).selectExpr(
        f"* EXCEPT ({', '.join(temp_columns)})", f"{sql} AS {name}"
    )


def _unpack_prediction(
    df: DataFrame, prediction_col: str, label_col: str, evidence_col: str
) -> DataFrame:
    evidence_sql = _listed(f"{prediction_col}.evidence")
    return df.selectExpr(
        "*",
        f"{prediction_col}.label AS {label_col}",
        f"{evidence_sql} AS {evidence_col}",
    )


def _listed(evidence: str) -> str:
    return f"nullif(array_join({evidence}, ', '), '')"
