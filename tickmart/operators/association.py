"""Association scores between words and labels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickmart.operators.rows import null_safe_join
from tickmart.sources.scratch import stage


def compute_association_scores(
    pairs_df: DataFrame, word_col: str, label_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Score each co-occurring word and label, given one row per occurrence.

    ``together`` is the co-occurrence count and ``share`` is its fraction of the word's total.
    ``score`` is the log-likelihood ratio of the pair's 2x2 contingency table (Dunning, "Accurate
    Methods for the Statistics of Surprise and Coincidence", 1993), negated for a negative
    association. Words may have high cardinality, so the grand total uses a window over the
    low-cardinality labels only.
    """
    pair_counts_df = stage(
        pairs_df.groupBy(*within, word_col, label_col).agg(
            F.count("*").alias("together")
        )
    )
    label_totals_df = (
        pair_counts_df.groupBy(*within, label_col)
        .agg(F.sum("together").alias("of_label"))
        .withColumn("of_all", F.sum("of_label").over(Window.partitionBy(*within)))
    )
    word_totals_df = pair_counts_df.withColumn(
        "of_word", F.sum("together").over(Window.partitionBy(*within, word_col))
    )

    def build_log_likelihood_sql(*cells):
        return " + ".join(
            f"({cell}) * ln(greatest({cell}, 1) / of_all)" for cell in cells
        )

    joint_sql = build_log_likelihood_sql(
        "together",
        "of_word - together",
        "of_label - together",
        "of_all - of_word - of_label + together",
    )
    marginal_sql = build_log_likelihood_sql(
        "of_word", "of_all - of_word", "of_label", "of_all - of_label"
    )
    return null_safe_join(
        word_totals_df, label_totals_df, [*within, label_col]
    ).selectExpr(
        *within,
        word_col,
        label_col,
        "together",
        "together / of_word AS share",
        f"sign(together / of_word - of_label / of_all) * 2 * (({joint_sql}) - ({marginal_sql})) AS score",
    )
