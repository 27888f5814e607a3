"""Detect and drop training documents that overlap with a benchmark."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmart.llm.phrase_index import PhraseIndex
from tickmart.llm.spans import gaps_between, total_length
from tickmart.llm.texts import text_digest
from tickmart.sources import files
from tickmart.sources.scratch import new_scratch_path, stage


@dataclass(frozen=True)
class ContaminationRule:
    """A document is contaminated if benchmark n-grams cover at least 1/``one_in`` of its words."""

    window_words: int = 13
    slop: int = 0
    one_in: int = 20


def compute_contamination(
    index: PhraseIndex,
    benchmark_df: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Compute each indexed row's overlap with a benchmark of ``item_id`` and ``text`` columns.

    Returns ``doc_id``, ``digest``, ``n_words``, ``n_hit`` (the number of words covered by any
    matching window), ``hits`` (the matched word spans), sorted ``item_ids`` and ``contaminated``.
    There is one result per row, regardless of its id. A null or empty text has no words and is
    clean. Items without words match nothing, duplicate items count once, and an item with a null
    id matches but is omitted from ``item_ids``. Other columns are ignored. With an empty benchmark
    every document is clean, and an empty corpus returns no rows.
    """
    matches_df = index.search(benchmark_df, rule.window_words, rule.slop)
    hits_df = matches_df.groupBy("row").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("hits"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    docs_df = index.documents().join(hits_df, "row", "left")
    docs_df = docs_df.withColumns(
        {name: F.coalesce(name, F.array()) for name in ("hits", "item_ids")}
    )
    n_hit = F.col("n_words") - total_length(
        gaps_between(F.col("hits"), F.col("n_words"))
    )
    overlap_df = docs_df.select(
        "doc_id", "digest", "n_words", n_hit.alias("n_hit"), "hits", "item_ids"
    )
    is_contaminated = F.expr(f"n_hit > 0 AND {rule.one_in:d} * n_hit >= n_words")
    return overlap_df.withColumn("contaminated", is_contaminated)


def check_documents(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Run ``compute_contamination`` on a temporary index that exists only during this call."""
    spark = docs_df.sparkSession
    index_dir = new_scratch_path(spark, "index")
    with files.own_folder(spark, index_dir):
        return stage(
            compute_contamination(
                PhraseIndex.build(docs_df, f"{index_dir}/postings"), benchmark_df, rule
            )
        )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Drop rows flagged by ``compute_contamination``, keeping all columns and clean duplicates."""
    results_df = check_documents(docs_df, benchmark_df, rule)
    contaminated_df = stage(
        results_df.filter("contaminated").select("digest").distinct()
    )
    return docs_df.join(
        contaminated_df, text_digest() == contaminated_df["digest"], "left_anti"
    )
