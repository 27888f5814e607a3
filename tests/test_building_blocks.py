"""Test the generic operators against pure Python references and with skewed keys."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.compare import assert_same_rows
from tests.made_up import make_df, values
from tickmart.operators.association import compute_association_scores
from tickmart.operators.graphs import connected_components, pagerank
from tickmart.operators.rows import null_safe_join, with_match_flag
from tickmart.operators.sequences import with_row_number, with_adjacent_values


@pytest.fixture
def sequences():
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["hot", "hot", "cold", None]),
            step,
            rng.choice([None, None, None, step]),
        )
        for step in rng.sample(range(2000), 300)
    ]
    rows_by_key = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[1]):
        rows_by_key[row[0]].append(row)
    return rows, rows_by_key


def test_bucketed_row_number_matches_reference(spark, sequences):
    rows, rows_by_key = sequences
    df = make_df(spark, "key STRING, step INT, value INT", rows)
    numbered_df = with_row_number(
        df, ["key"], ["step"], F.expr("step DIV 50"), "number"
    )
    expected = [
        (*row, n) for group in rows_by_key.values() for n, row in enumerate(group, 1)
    ]
    assert_same_rows(numbered_df, expected)


def test_adjacent_values_are_found_across_empty_buckets(spark, sequences):
    def first_non_null(candidates):
        return next((row[2] for row in candidates if row[2] is not None), None)

    rows, rows_by_key = sequences
    df = make_df(spark, "key STRING, step INT, value INT", rows)
    result_df = with_adjacent_values(
        df, ["key"], ["step"], F.expr("step DIV 30"), F.col("value")
    )
    expected = [
        (
            *row,
            first_non_null(reversed(group[:index])),
            first_non_null(group[index + 1 :]),
        )
        for group in rows_by_key.values()
        for index, row in enumerate(group)
    ]
    assert_same_rows(result_df, expected)


def test_null_keys_match_each_other_but_not_empty_strings(spark):
    df = make_df(spark, "a STRING, b STRING", [(None, "x"), ("", "x"), ("x", None)])
    lookup_df = make_df(spark, "a STRING, b STRING", [(None, "x"), (None, "x")])
    matched_df = with_match_flag(df, lookup_df, ["a", "b"], "found").filter("found")
    assert values(matched_df, "a", "b") == [(None, "x")]


def test_skew_join_splits_hot_key_when_other_side_is_aggregated(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 32)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    skewed_df = session.range(60_000, numPartitions=8).selectExpr(
        "string(if(id % 3 = 0, 0, id)) AS key", "sha2(string(id), 256) AS ballast"
    )
    joined_df = null_safe_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    totals_df = joined_df.agg(F.sum("count"), F.max("ballast"))
    assert totals_df.collect()[0][0] == 20_000**2 + 40_000
    assert "skew=true" in totals_df._jdf.queryExecution().executedPlan().toString()


def test_connected_components_on_chain_star_and_isolated_edges(spark):
    chain = random.Random(2).sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), *[(500, leaf) for leaf in range(200, 400)]]
    edges += [(600, 601), (601, 600), (700, 700)]
    expected = [(node, 0) for node in range(1, 100)] + [(601, 600)]
    expected += [(node, 200) for node in [*range(201, 400), 500]]
    assert_same_rows(
        connected_components(make_df(spark, "a INT, b INT", edges)), expected
    )


def test_pagerank_with_node_multiplicity_matches_expanded_graph(spark):
    edges = [("twin", "a", 3), ("twin", "b", 3), ("a", "c", 1)]
    directed_edges = [(a, b, copies) for a, b, copies in edges] + [
        (b, a, 1) for a, b, _ in edges
    ]
    ranks_df = pagerank(
        make_df(spark, "node STRING, neighbour STRING, copies BIGINT", directed_edges),
        5,
    )
    expanded_edges = [
        (node, neighbour) for node in ("twin", "second", "third") for neighbour in "ab"
    ]
    expected_ranks = brute_force.pagerank([*expanded_edges, ("a", "c")], 5)
    assert_same_rows(
        ranks_df, [(node, *expected_ranks[node]) for node in ("twin", "a", "b", "c")]
    )


def test_association_score_is_signed_log_likelihood_ratio(spark):
    counts = Counter({("oil", "energy"): 8, ("oil", "banks"): 1, ("rate", "energy"): 3})
    counts["rate", "banks"] = 12
    pairs_df = make_df(spark, "word STRING, label STRING", list(counts.elements()))
    scores = {
        (row.word, row.label): row.score
        for row in compute_association_scores(pairs_df, "word", "label").collect()
    }
    contingency_cells = [(8, 9 * 11), (1, 9 * 13), (3, 15 * 11), (12, 15 * 13)]
    expected_llr = 2 * sum(
        observed * math.log(observed * 24 / marginal_product)
        for observed, marginal_product in contingency_cells
    )
    assert scores["oil", "energy"] == pytest.approx(expected_llr)
    assert scores["oil", "banks"] == pytest.approx(-expected_llr)
