import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    write_data_dir,
    documents,
    ascii_lower,
    edge_case_rows,
    generate_text,
    read_sample_rows,
)
from tickmart.llm import queries
from tickmart.llm.gru import Gru, GruShape, GruTrainer
from tickmart.llm.lm_scoring import score_documents, train_language_model

TINY_SHAPE = GruShape(embedding=3, hidden=4, classes=3, class_size=4)


def tokenize(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text)), ""]


def make_random_gru():
    num_params = len(Gru.initial(TINY_SHAPE, np.ones(TINY_SHAPE.symbols)).values)
    return Gru(TINY_SHAPE, np.random.default_rng(1).normal(0, 0.5, num_params))


def reference_log_likelihood(net, symbols):
    """Compute the log-likelihood of one document directly from the standard GRU equations."""
    state = np.zeros(net.shape.hidden)
    prev_symbol = 0
    total = 0.0
    for symbol in symbols:
        input_proj = (net.from_input @ net.embeddings[prev_symbol]).reshape(3, -1)
        hidden_proj = (net.from_state @ np.append(state, 1)).reshape(3, -1)
        update, reset = 1 / (1 + np.exp(-2 * (input_proj[:2] + hidden_proj[:2])))
        state = (1 - update) * state + update * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_id, index_in_class = divmod(symbol, net.shape.class_size)
        for layer, target in (
            (net.to_class, class_id),
            (net.to_place[class_id], index_in_class),
        ):
            logits = layer @ np.append(state, 1)
            total += logits[target] - np.log(np.exp(logits).sum())
        prev_symbol = symbol
    return total


def test_hidden_state_is_carried_across_windows():
    net = make_random_gru()
    rng = np.random.default_rng(2)
    docs = [np.append(rng.integers(1, 12, size), 0) for size in (0, 9000, 5, 3000, 5)]
    offsets = np.cumsum([0, *map(len, docs)])
    actual = net.log_likelihoods(np.concatenate(docs), offsets)
    assert actual == pytest.approx([reference_log_likelihood(net, doc) for doc in docs])


def test_gradient_matches_finite_differences():
    net = make_random_gru()
    batch = [[[3, 7, 0], [11, 4, 0]], [[5, 5, 9, 2, 1, 0]]]
    targets = np.array([sum(docs, []) for docs in batch]).T
    inputs = np.vstack([[0, 0], targets[:-1]])
    gradient, _ = net.gradient(
        inputs, targets, np.ones(targets.shape), np.zeros((4, 2))
    )

    def loss(params):
        return -sum(
            reference_log_likelihood(Gru(TINY_SHAPE, params), doc)
            for docs in batch
            for doc in docs
        )

    perturbations = 1e-6 * np.eye(len(net.values))
    numerical_gradient = [
        (loss(net.values + delta) - loss(net.values - delta)) / 2e-6
        for delta in perturbations
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-6)


def test_network_learns_long_range_dependency():
    first_symbols = np.random.default_rng(3).integers(1, 5, 3000)
    symbols = np.array(
        [[first, 9, 9, 9, first + 4, 0] for first in first_symbols]
    ).ravel()
    shape = TINY_SHAPE._replace(embedding=8, hidden=12)
    trainer = GruTrainer(
        Gru.initial(shape, np.bincount(symbols, minlength=12) + 1), 0.02, 12
    )
    for _ in range(10):
        trainer.learn(symbols)
    log_likelihoods = trainer.net.log_likelihoods(
        symbols, np.arange(0, len(symbols) + 1, 6)
    )
    assert log_likelihoods.mean() == pytest.approx(-math.log(4), abs=0.1)


def test_unigram_baseline_matches_brute_force_and_network_outperforms_it(
    spark, sample_dir, tmp_path
):
    rows = read_sample_rows(sample_dir) + [
        (doc_id and -doc_id, text) for doc_id, text in edge_case_rows()
    ]
    held_out = [n is not None and zlib.crc32(str(n).encode()) % 7 == 2 for n, _ in rows]
    counts = Counter(
        t
        for row, is_held_out in zip(rows, held_out)
        if not is_held_out
        for t in tokenize(row[1])
    )
    total, expected = counts.total(), []
    for (doc_id, text), is_held_out in zip(rows, held_out):
        token_counts = [counts[token] for token in tokenize(text)]
        base_score = math.fsum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        expected.append(
            (
                doc_id,
                is_held_out,
                len(token_counts),
                sum(map(bool, token_counts)),
                total,
                base_score,
            )
        )
    scored_df = queries.score_with_language_model(spark, write_data_dir(tmp_path, rows))
    assert_same_rows(scored_df.drop("score"), expected)
    held_out_df = scored_df.filter("held_out AND doc_id >= 0")
    base_score, score = held_out_df.groupBy().sum("base_score", "score").first()
    assert 0.98 * base_score < score < 0


def test_probabilities_are_normalized_with_truncated_lexicon(spark):
    training_rows = [(n, generate_text(n, 100)) for n in range(30)]
    shape = GruShape(embedding=4, hidden=4, classes=12, class_size=24)
    model = train_language_model(
        documents(spark, training_rows), shape, lexicon_size=300
    )
    counts = Counter(token for _, text in training_rows for token in tokenize(text))
    assert len(counts) > 3 * len(model.lexicon.terms)
    symbols = model.lexicon.look_up(pa.array(list(counts)))[1]
    observed_masses = np.bincount(
        symbols, [count + 1 for count in counts.values()], shape.symbols
    )
    assert list(model.masses - observed_masses) == [0] * 32 + [1] * 256

    rows = [(1, generate_text(1, 100)), (2, generate_text(77, 200) + " unseen")]
    expected = []
    for doc_id, text in rows:
        symbols = model.lexicon.look_up(pa.array(tokenize(text)))[1]
        token_counts = np.array([counts[token] for token in tokenize(text)])
        within_symbol_log_prob = np.log10(
            (token_counts + 1) / model.masses[symbols]
        ).sum()
        score = (
            reference_log_likelihood(model.network, symbols) / math.log(10)
            + within_symbol_log_prob
        )
        expected.append(
            (doc_id, np.count_nonzero(token_counts), pytest.approx(score, rel=1e-5))
        )
    scored_df = score_documents(documents(spark, rows), model).select(
        "doc_id", "n_known", "score"
    )
    assert list(map(tuple, sorted(scored_df.collect()))) == expected


def test_weights_are_independent_of_input_partitioning(spark):
    docs_df = documents(
        spark, [(n, generate_text(n, 80)) for n in range(200)] + [(None, None)] * 2
    )
    weights_a, weights_b = (
        train_language_model(docs_df.repartition(n)).network.values for n in (3, 24)
    )
    assert np.array_equal(weights_a, weights_b)


def test_empty_training_and_scoring_inputs(spark):
    model = train_language_model(documents(spark, []))
    row = score_documents(documents(spark, [(1, "two words")]), model).first()
    assert row[:4] == (1, 3, 0, 0.0) and row.score < 0
    assert score_documents(documents(spark, []), model).collect() == []
