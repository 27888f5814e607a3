"""Document scoring with a recurrent language model trained on the corpus itself.

Text is split on ASCII whitespace, A to Z are lowercased, and each document gets one end token.
The most frequent tokens have dedicated symbols in the network. Every other token shares a symbol
with its suffix bucket and receives a count-weighted fraction of that symbol's probability, so the
model is a normalized distribution over a vocabulary of any size.

Token counts stay in a Spark table. The top K are sent to tasks, and the rest are joined.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmart.llm.arrays import to_list_array, count_pairs, offsets_of
from tickmart.llm.gru import Gru, GruShape, GruTrainer
from tickmart.llm.texts import (
    END_TOKEN,
    chunks,
    hash_terms,
    lookup_term_indices,
    tokenize,
    text_or_empty,
)
from tickmart.sources.scratch import stage, staged

NUM_SUFFIX_BUCKETS = 256

# (relative share of documents, learning rate) per round. Short early rounds bring the replicas
# into the same loss basin before they train independently for longer.
_TRAINING_ROUNDS = ((1, 0.02), (3, 0.02), (12, 0.008))
_TOKENS_PER_REPLICA = 4_000_000
_MIN_REPLICAS = 6
_CHUNK_BYTES = 14 << 20
_SCORED_SCHEMA = """
    row long, doc_id long, n_tokens long, n_known long, log_counts double, log_model double,
    rare array<struct<term: string, uses: int>>"""

Batches = Iterable[pa.RecordBatch]


class Lexicon(NamedTuple):
    """The most frequent terms and their counts. The first ``own`` terms have dedicated symbols."""

    terms: pa.Array
    counts: np.ndarray
    own: int

    @classmethod
    def of(cls, term_counts: pa.Table, num_dedicated: int) -> "Lexicon":
        return cls(
            term_counts["term"].combine_chunks(),
            term_counts["count"].to_numpy(),
            num_dedicated,
        )

    def look_up(self, terms: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each term's lexicon index (-1 if absent) and its symbol."""
        indices = lookup_term_indices(terms, self.terms)
        is_dedicated = (indices >= 0) & (indices < self.own)
        return indices, np.where(
            is_dedicated, indices, self.own + _suffix_buckets(terms)
        ).astype(np.int32)


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and corpus statistics. ``masses`` sums add-one token counts per symbol."""

    network: Gru
    lexicon: Lexicon
    masses: np.ndarray
    counts: DataFrame
    train_tokens: int
    distinct_tokens: int


def train_language_model(
    docs: DataFrame,
    shape: GruShape = GruShape(),
    window: int = 16,
    lexicon_size: int = 500_000,
) -> LanguageModel:
    """Count all tokens in the corpus and train the network for one epoch.

    Each round partitions a subset of the documents across replicas, trains them with
    backpropagation over ``window`` steps, and averages them weighted by token count. A row hash
    determines replica assignment and order, so the weights do not depend on input partitioning.
    ``lexicon_size`` limits the data sent to tasks and does not affect results. Null text is treated
    as empty, duplicate rows count each time, and empty input yields an untrained model.
    """
    if shape.symbols <= NUM_SUFFIX_BUCKETS or lexicon_size < shape.symbols:
        raise ValueError(
            f"need {NUM_SUFFIX_BUCKETS} < symbols of the network <= lexicon_size"
        )
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    partial_counts = texts.select("text").mapInArrow(
        _count_terms, "term string, ending int, count long"
    )
    counts = stage(
        partial_counts.groupBy("term", "ending").agg(F.sum("count").alias("count"))
    )
    top_terms = _build_lexicon(counts, lexicon_size)
    num_dedicated = shape.symbols - NUM_SUFFIX_BUCKETS
    lexicon = Lexicon.of(top_terms, num_dedicated)
    dedicated = Lexicon.of(top_terms[:num_dedicated], num_dedicated)
    suffix_stats = counts.groupBy("ending").agg(F.sum("count"), F.count("*")).collect()
    suffix_buckets, token_counts, distinct_counts = (
        np.array(suffix_stats, np.int64).reshape(-1, 3).T
    )

    masses = np.ones(shape.symbols, np.int64)
    masses[: len(dedicated.counts)] += dedicated.counts
    masses[num_dedicated + suffix_buckets] += token_counts + distinct_counts
    np.subtract.at(
        masses,
        num_dedicated + _suffix_buckets(dedicated.terms),
        dedicated.counts + (dedicated.counts > 0),
    )

    network = Gru.initial(shape, masses)
    start_split = 0
    split_id = F.pmod(
        F.xxhash64("doc_id"), sum(num_splits for num_splits, _ in _TRAINING_ROUNDS)
    )
    num_replicas = max(
        math.ceil(token_counts.sum() / _TOKENS_PER_REPLICA), _MIN_REPLICAS
    )
    replica_id = F.pmod("lot", num_replicas).cast("int")
    for num_splits, learning_rate in _TRAINING_ROUNDS:
        round_texts = texts.filter(
            split_id.between(start_split, start_split + num_splits - 1)
        )
        partitioned = round_texts.withColumn(
            "lot", F.xxhash64("doc_id", "text")
        ).repartitionById(num_replicas, replica_id)
        round_texts = partitioned.sortWithinPartitions("lot").select("text")
        network = _train_round(round_texts, network, dedicated, learning_rate, window)
        start_split = start_split + num_splits
    return LanguageModel(
        network,
        lexicon,
        masses,
        counts,
        int(token_counts.sum()),
        int(distinct_counts.sum()),
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` per document.

    ``score`` is the model's log10 probability of the full text, and ``base_score`` is the add-one
    smoothed unigram baseline. ``n_known`` counts tokens seen in training. Each input row yields one
    result, regardless of its ID. Null or empty text is scored as just the end token. Other columns
    are ignored, and empty input yields empty output.
    """
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col("doc_id").cast("long"),
        text_or_empty().alias("text"),
    )
    score_partition = partial(_score_chunks, model.network, model.lexicon, model.masses)
    with staged(texts.mapInArrow(score_partition, _SCORED_SCHEMA)) as scored:
        min_lexicon_count = int(model.lexicon.counts[-1])
        rare_counts = model.counts.filter(F.col("count") <= min_lexicon_count).select(
            "term", "count"
        )
        rare_terms = scored.selectExpr("row", "inline(rare)").join(rare_counts, "term")
        rare_stats = rare_terms.groupBy("row").agg(
            F.sum("uses").alias("rare_known"),
            F.expr("sum(uses * log10(count + 1))").alias("rare_logs"),
        )
        rare_log_counts = F.coalesce("rare_logs", F.lit(0.0))
        log_total = float(np.log10(model.train_tokens + model.distinct_tokens + 1))
        scores = (
            scored.drop("rare")
            .join(rare_stats, "row", "left")
            .select(
                "doc_id",
                "n_tokens",
                F.expr("n_known + coalesce(rare_known, 0)").alias("n_known"),
                (
                    F.col("log_counts")
                    + rare_log_counts
                    - F.col("n_tokens") * log_total
                ).alias("base_score"),
                (F.col("log_model") + rare_log_counts).alias("score"),
            )
        )
        return stage(scores)


def _suffix_buckets(terms: pa.Array) -> np.ndarray:
    """Hash each term's last two characters to a suffix bucket."""
    suffixes = pc.utf8_slice_codeunits(terms, -2).dictionary_encode()
    return (hash_terms(suffixes.dictionary) % NUM_SUFFIX_BUCKETS).astype(np.int32)[
        suffixes.indices.to_numpy()
    ]


def _count_terms(batches: Batches) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches, _CHUNK_BYTES):
        terms, ids, _ = tokenize(chunk["text"])
        yield pa.record_batch(
            {"term": terms, "ending": _suffix_buckets(terms), "count": np.bincount(ids)}
        )


def _build_lexicon(counts: DataFrame, max_size: int) -> pa.Table:
    """Return up to ``max_size`` terms with counts: ``END_TOKEN``, then the most frequent terms.

    A histogram of the counts gives a frequency cutoff, so only terms that meet it are sorted.
    """
    word_counts = counts.filter(F.col("term") != END_TOKEN).select("term", "count")
    histogram = word_counts.groupBy("count").agg(F.count("*").alias("terms"))
    top_bins = histogram.orderBy(F.desc("count")).limit(max_size).toArrow()
    fills_lexicon = np.cumsum(top_bins["terms"].to_numpy()) >= max_size
    min_count = int(top_bins["count"].to_numpy()[fills_lexicon].max(initial=0))
    ranked = word_counts.filter(F.col("count") >= min_count).orderBy(
        F.desc("count"), "term"
    )
    top_terms = ranked.limit(max_size - 1).toArrow()
    end_token_count = (
        counts.filter(F.col("term") == END_TOKEN).agg(F.sum("count")).first()[0] or 0
    )
    return pa.concat_tables(
        [pa.table([[END_TOKEN], [end_token_count]], schema=top_terms.schema), top_terms]
    )


def _train_round(
    texts: DataFrame, network: Gru, lexicon: Lexicon, learning_rate: float, window: int
) -> Gru:
    def train_replica(batches: Batches) -> Iterator[pa.RecordBatch]:
        trainer = GruTrainer(network, learning_rate, window)
        num_tokens = 0
        for chunk in chunks(batches):
            terms, ids, _ = tokenize(chunk["text"])
            trainer.learn(lexicon.look_up(terms)[1][ids])
            num_tokens += len(ids)
        if num_tokens:
            yield pa.record_batch(
                {"seen": [num_tokens], "weights": [trainer.net.values]}
            )

    replicas = texts.mapInArrow(train_replica, "seen long, weights array<float>")
    weights = replicas.select("seen", F.posexplode("weights").alias("place", "weight"))
    # Sum as decimals: unlike doubles, the result does not depend on summation order.
    weighted_mean = F.expr(
        "float(sum(CAST(weight AS DECIMAL(14,8)) * seen) / sum(seen))"
    ).alias("weight")
    avg_weights = weights.groupBy("place").agg(weighted_mean).toArrow().sort_by("place")
    return (
        Gru(network.shape, avg_weights["weight"].to_numpy())
        if len(avg_weights)
        else network
    )


def _score_chunks(
    network: Gru, lexicon: Lexicon, masses: np.ndarray, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Score texts using a count of 0 for out-of-lexicon terms, and list those terms in ``rare``."""
    for chunk in chunks(batches, _CHUNK_BYTES):
        tokens = tokenize(chunk["text"])
        indices, symbols = lexicon.look_up(tokens.terms)
        counts = np.where(indices >= 0, lexicon.counts[indices], 0)
        n_known, log_counts, log_masses = (
            np.add.reduceat(term_values[tokens.ids], tokens.offsets[:-1])
            for term_values in (
                np.sign(counts),
                np.log10(counts + 1),
                np.log10(masses[symbols]),
            )
        )
        symbol_log_probs = network.log_likelihoods(
            symbols[tokens.ids], tokens.offsets
        ) / np.log(10)
        is_rare = (indices < 0)[tokens.ids]
        rows, term_ids, term_freqs = count_pairs(
            tokens.rows[is_rare], tokens.ids[is_rare]
        )
        rare_terms = pa.StructArray.from_arrays(
            [tokens.terms.take(term_ids), term_freqs.astype(np.int32)], ["term", "uses"]
        )
        yield pa.record_batch(
            {
                "row": chunk["row"],
                "doc_id": chunk["doc_id"],
                "n_tokens": tokens.sizes,
                "n_known": n_known,
                "log_counts": log_counts,
                "log_model": symbol_log_probs + log_counts - log_masses,
                "rare": to_list_array(
                    offsets_of(np.bincount(rows, minlength=len(chunk))), rare_terms
                ),
            }
        )
