"""Pipeline that turns raw documents into training-ready token ids.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
``sf_dir`` contains the ``documents``, ``labels`` and ``benchmark`` Parquet tables. All stages
except the last return the ``documents`` columns and drop any others. Every stage treats null text
as empty, allows nulls in any other column, processes texts without truncation, and returns an empty
result for empty input. Duplicate rows are kept or dropped together, except that deduplication
keeps one of them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmart.llm.decontamination import drop_contaminated
from tickmart.llm.near_duplicates import drop_near_duplicates
from tickmart.llm.quality import fit_quality_model, score_quality
from tickmart.llm.queries import GOOD, load_tokenizer, read_grades, read_table
from tickmart.llm.secret_samples import build_labelled_tokens
from tickmart.llm.secret_scan import MarkovJudge, SecretScanner
from tickmart.llm.texts import text_digest
from tickmart.operators.rows import ensure_min_partitions
from tickmart.sources.scratch import stage, staging

OUTPUT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality and toxic documents using a model fit on the labelled ``documents``.

    If there are no such labelled examples, all documents are kept.
    """
    model = fit_quality_model(
        read_table(spark, sf_dir, "documents"), read_grades(spark, sf_dir)
    )
    return score_quality(docs, model, GOOD).filter("keep").select(OUTPUT_COLUMNS)


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each cluster."""
    return drop_near_duplicates(docs.select(OUTPUT_COLUMNS))


def drop_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are at least 5% covered by benchmark n-grams."""
    return drop_contaminated(
        docs.select(OUTPUT_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. No documents are dropped."""
    redacted_df = SecretScanner(MarkovJudge.fit(build_labelled_tokens(docs))).redact(
        docs.select(OUTPUT_COLUMNS)
    )
    return redacted_df.withColumn("n_chars", F.length("text").cast("long"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, the token count, and whether the ids decode back to the original text."""
    hashed_df = docs.select(*OUTPUT_COLUMNS, text_digest().alias("digest"))
    round_trips = F.unhex(F.md5("decoded")) == F.col("digest")
    new_columns = {
        "n_tokens": F.size("token_ids").cast("long"),
        "round_trips": round_trips,
    }
    return (
        load_tokenizer()
        .round_trip(hashed_df)
        .withColumns(new_columns)
        .drop("digest", "decoded")
    )


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_class),
    ("decontamination", drop_benchmark_quotes),
    ("secrets", mask_secrets),
    ("tokenization", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage."""
    docs = ensure_min_partitions(read_table(spark, sf_dir, "documents"))
    *upstream_stages, final_stage = (stage_fn for _, stage_fn in STAGES)
    with staging() as materialize:
        for stage_fn in upstream_stages:
            docs = materialize(stage_fn(spark, docs, sf_dir))
        return stage(final_stage(spark, docs, sf_dir))
