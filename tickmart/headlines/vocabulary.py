"""Alias suggestions for graph maintainers, derived from standardized titles and their hits."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickmart.functions.text import tokens
from tickmart.operators.association import compute_association_scores
from tickmart.operators.rows import first_per_key
from tickmart.sources.scratch import stage

# Critical value of the log-likelihood ratio at p = 0.001.
SIGNIFICANCE_THRESHOLD = 10.83


def frequent_unmapped_terms(matched: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return the tokens that appear in at least ``min_share`` of the titles with no alias hits.

    Counts are exact, since partial aggregation before the shuffle costs no more than a sketch.
    """
    # Append one null per title so that the null group's count is the total number of titles.
    title_tokens = F.array_append(
        F.array_distinct(tokens(F.col("standardized_title"))), None
    )
    unmapped = matched.filter("size(hits) = 0").select(
        F.explode(title_tokens).alias("token")
    )
    counts = stage(unmapped.groupBy("token").agg(F.count("*").alias("estimated_count")))
    title_count = counts.filter("token IS NULL").select("estimated_count").scalar()
    return (
        counts.filter("token IS NOT NULL")
        .withColumn("title_count", title_count)
        .filter(F.col("estimated_count") / F.col("title_count") >= min_share)
    )


def suggest_aliases(
    matched: DataFrame,
    min_score: float = SIGNIFICANCE_THRESHOLD,
    min_share: float = 0.3,
) -> DataFrame:
    """Suggest unmapped words that often co-occur with the known aliases of a factor or sector.

    Each word is ranked under its top-scoring target of each kind. ``title_count`` is the number of
    distinct titles with both, and ``share`` is the target's fraction of the word's co-occurrences
    within that kind. Numeric tokens and words that overlap an alias in the same title are excluded.
    """
    candidates = F.expr(
        """filter(array_distinct(words), word -> NOT word RLIKE '^[-+%0-9]' AND NOT exists(
            hits.alias,
            known -> contains(lower(word), lower(known))
                OR array_contains(split(lower(known), '[^가-힣a-z0-9]'), lower(word))))"""
    )
    pairs = (
        matched.filter("size(hits) > 0")
        .select("standardized_title", "hits")
        .distinct()
        .withColumn("words", tokens(F.col("standardized_title")))
        .select("hits", F.explode(candidates).alias("alias"))
        .selectExpr(
            "alias",
            "inline(array_distinct(transform(hits, h -> struct(h.kind, h.target))))",
        )
    )
    significant_pairs = compute_association_scores(
        pairs, "alias", "target", within=["kind"]
    ).filter(
        (F.col("together") >= 2)
        & (F.col("score") >= min_score)
        & (F.col("share") >= min_share)
    )
    top_targets = first_per_key(
        significant_pairs, ["kind", "alias"], [F.desc("score"), "target"]
    )
    rank_window = Window.partitionBy("kind", "target").orderBy(F.desc("score"), "alias")
    return top_targets.withColumn("rank", F.row_number().over(rank_window)).selectExpr(
        "kind", "target", "alias", "rank", "together AS title_count", "share", "score"
    )
