"""Corpus operators exposed as named queries, ``(spark, data_dir) -> DataFrame``, over full tables.

``data_dir`` contains ``documents``, ``labels``, ``benchmark``, ``pages``, ``embeddings`` and
``conversations`` as Parquet.
"""

import os
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmart.llm import personal_data, secret_scan
from tickmart.llm.bpe import Tokenizer
from tickmart.llm.decontamination import check_documents
from tickmart.llm.hamming_search import nearest_codes, sign_code
from tickmart.llm.lexical_search import rank_documents
from tickmart.llm.lm_scoring import score_documents, train_language_model
from tickmart.llm.near_duplicates import cluster_near_duplicates
from tickmart.llm.prefix_trie import PrefixTrie, build_trie
from tickmart.llm.quality import fit_quality_model, score_quality
from tickmart.llm.sanitizing import sanitize
from tickmart.llm.secret_samples import build_labelled_tokens
from tickmart.llm.secret_scan import MarkovJudge, SecretScanner
from tickmart.llm.sharding import assign_shards
from tickmart.llm.spans import format_spans
from tickmart.llm.substring_dedup import remove_duplicate_substrings
from tickmart.llm.texts import text_or_empty
from tickmart.llm.warc import read_archive, write_archive
from tickmart.operators.rows import ensure_min_partitions
from tickmart.sources.scratch import new_scratch_path

SHARDS = 256
NEIGHBORS = 10
RANKED_DOCUMENTS = 20
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
TOXIC, JUNK, GOOD = range(3)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the two flags in ``labels`` into one ordinal grade: toxic < junk < good."""
    grade = F.when(F.col("toxic") == 1, TOXIC).when(F.col("quality") == 0, JUNK)
    grade = grade.when(F.col("quality") == 1, GOOD)
    return read_table(spark, data_dir, "labels").select("doc_id", grade.alias("grade"))


def load_tokenizer(tokenizer_dir: str | None = None) -> Tokenizer:
    """Load the multilingual tokenizer from a directory, defaulting to ``$TOKENIZER_DIR``."""
    return Tokenizer.from_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def get_reference_sql(name: str) -> str:
    """Return the named DuckDB reference query, which expects views named after the tables."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot and shard by its id, falling back to a hash of its text."""
    key = F.coalesce(F.col("doc_id"), F.xxhash64("text"))
    return assign_shards(read_table(spark, data_dir, "documents"), key, range(SHARDS))


def sanitize_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule match counts and digest, all spans and the sanitized text."""
    sanitized = sanitize(_read_documents(spark, data_dir))
    report_columns = _span_report_columns(F.col("spans"), list(personal_data.RULES))
    return sanitized.select(
        "doc_id", *report_columns, F.col("text").alias("sanitized_text")
    )


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    encoded = load_tokenizer().round_trip(_read_documents(spark, data_dir))
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule match counts and digest, and all rule and model spans."""
    docs = read_table(spark, data_dir, "documents")
    scanned = SecretScanner(MarkovJudge.fit(build_labelled_tokens(docs))).scan(docs)
    kinds = [rule.kind for rule in secret_scan.RULES]
    return scanned.select("doc_id", *_span_report_columns(F.col("secrets"), kinds))


def grade_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, probability of being ``GOOD`` and ``keep`` flag."""
    docs = _read_documents(spark, data_dir)
    scored = score_quality(
        docs, fit_quality_model(docs, read_grades(spark, data_dir)), GOOD
    )
    return scored.select("doc_id", "expected_grade", "tail_probability", "keep")


def score_with_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's log10 probability, holding a seventh of them out of training."""
    docs = _read_documents(spark, data_dir)
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 7).eqNullSafe(2)
    model = train_language_model(docs.filter(~is_held_out))
    return score_documents(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum id in each document's near-duplicate cluster, and if it has that id."""
    return cluster_near_duplicates(_read_documents(spark, data_dir)).drop("digest")


def search_embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nearest neighbors by sign bits for each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    codes = embeddings.select("vec_id", sign_code(F.col("embedding"))).toDF(
        "id", "code"
    )
    return nearest_codes(codes.filter("id % 20 = 0"), codes, NEIGHBORS)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC files to the shared scratch directory and read the records back."""
    archive_dir = new_scratch_path(spark, "warc")
    write_archive(read_table(spark, data_dir, "pages"), archive_dir)
    records = read_archive(spark, archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def find_benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark n-gram coverage, matched items and contamination flag."""
    checked = check_documents(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return checked.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def rank_documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents by lexical match for each benchmark item, with scores."""
    items = read_table(spark, data_dir, "benchmark")
    return rank_documents(_read_documents(spark, data_dir), items, RANKED_DOCUMENTS)


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and duplicate word counts, and a digest of the words kept."""
    deduplicated = remove_duplicate_substrings(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalized_text = F.trim(
        F.regexp_replace(text_or_empty(), r"\s{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def list_shared_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct conversation prefix with the savings from sharing it."""
    return trie_report(build_trie(read_table(spark, data_dir, "conversations")))


def trie_report(trie: PrefixTrie) -> DataFrame:
    """List each node by its minimum ``conv_id``, with a digest of the ids that end there."""
    return trie.nodes.join(trie.ending_digests(), "node_id", "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def _span_report_columns(spans: Column, rule_kinds: list[str]) -> list[Column]:
    def filter_spans(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    return [
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in rule_kinds
        ),
        F.sha2(format_spans(filter_spans(*rule_kinds)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]
