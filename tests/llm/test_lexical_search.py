import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpus import (
    write_data_dir,
    documents,
    ascii_lower,
    edge_case_rows,
    generate_text,
    read_sample_rows,
)
from tickmart.llm import interval_search, queries
from tickmart.llm.interval_search import Cursors, ImpactTables, top_k_documents
from tickmart.llm.lexical_search import (
    LexicalIndex,
    assign_segments_to_shards,
    rank_documents,
)


def make_benchmark_df(spark, rows):
    items_df = spark.createDataFrame(rows, "item_id long, text string")
    return items_df.selectExpr("*", "'own' AS query", "'own' AS term", "'own' AS rank")


def brute_force_ranking(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    def tokenize(text):
        return re.findall(
            r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", ascii_lower(text)
        )

    doc_tfs = [
        (doc_id, Counter(tokenize(text))) for doc_id, text in docs if tokenize(text)
    ]
    total_length = sum(tf.total() for _, tf in doc_tfs)
    doc_freqs = Counter(t for _, tf in doc_tfs for t in tf)

    def bm25_score(tf, term):
        idf = math.floor(
            1000 * math.log((2 * len(doc_tfs) + 2) / (2 * doc_freqs[term] + 1))
        )
        length_norm = 75 + 25 * tf.total() * len(doc_tfs) // total_length
        return idf * (10**9 * tf[term] // (1000 * tf[term] + 12 * length_norm))

    ranked = []
    for item_id, text in set(items):
        scored = [
            (doc_id, sum(bm25_score(tf, t) for t in tokenize(text)))
            for doc_id, tf in doc_tfs
        ]
        scored.sort(key=lambda pair: (-pair[1], pair[0] is None, pair[0] or 0))
        ranked += [
            (item_id, rank, *pair) for rank, pair in enumerate(scored[:k], 1) if pair[1]
        ]
    return ranked


def test_query_matches_reference_sql(spark, sample_dir, tmp_path):
    edge_case_items = {
        "item_id": [1000, 1001, 1002, 1003, 1003, 1003, None],
        "text": [
            None,
            "...",
            "İK's ÉCOLE",
            generate_text(906, 20),
            generate_text(906, 20),
            "BA",
            generate_text(903, 9000),
        ],
    }
    sample_items = pq.read_table(f"{sample_dir}/benchmark.parquet")
    items = pa.concat_tables(
        [sample_items, pa.table(edge_case_items, schema=sample_items.schema)]
    )
    data_dir = write_data_dir(
        tmp_path, read_sample_rows(sample_dir) + edge_case_rows(), benchmark=items
    )
    result_df = queries.rank_documents_for_items(spark, data_dir)
    assert_matches_sql(
        result_df, queries.get_reference_sql("rank_documents_for_items"), data_dir
    )
    assert result_df.dtypes[1:] == [
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]


def test_persisted_index_matches_brute_force_across_segments_and_shards(
    spark, tmp_path
):
    rng = random.Random(1)
    texts = [generate_text(seed, rng.randint(0, 60)) for seed in range(400)] + [
        generate_text(7, 30)
    ] * 200
    docs = list(zip(rng.sample(range(-300, 300), 600), texts)) + [
        (None, generate_text(7, 30))
    ]
    docs += docs[:5]
    items = [(n, generate_text(n, n % 12)) for n in range(40)] + [
        (40, generate_text(7, 30)),
        (41, "unheard"),
    ]
    LexicalIndex.build(documents(spark, docs).repartition(3), f"{tmp_path}/index", 5000)
    index = LexicalIndex.open(spark, f"{tmp_path}/index")
    for k in (1, 7, 1000):
        result_df = index.search(
            make_benchmark_df(spark, items), k, shard_postings=1000
        )
        assert_same_rows(result_df, brute_force_ranking(docs, items, k))


def test_shards_are_balanced_when_tasks_have_many_segments(spark):
    segments = [
        (task, n)
        for task, count in enumerate([25] * 10 + [1] * 5)
        for n in range(count)
    ]
    assigned_df = assign_segments_to_shards(
        spark.createDataFrame(segments, "task int, segment int"), 85
    )
    assert_same_rows(
        assigned_df.groupBy("shard").count(), [(shard, 3) for shard in range(85)]
    )


def test_impact_tables_return_maximum_for_every_posting_range():
    rng = np.random.default_rng(1)
    sizes = np.array([37, 16, 5, 1])
    docs = np.concatenate(
        [np.sort(rng.choice(60_000, size, replace=False)) for size in sizes]
    )
    impacts = rng.permutation(10**6)[: len(docs)]
    tables = ImpactTables(sizes, docs, impacts)
    for start, end in zip(tables.offsets, tables.offsets[1:]):
        spans = [(a, b) for a in range(start, end) for b in range(a + 1, end + 1)]
        max_indices = [a + impacts[a:b].argmax() for a, b in spans]
        assert np.array_equal(
            tables.maximum(*np.array(spans).T),
            (impacts[max_indices], docs[max_indices]),
        )


@pytest.mark.parametrize("spread", [1, 10**6])
def test_top_k_prunes_most_documents_even_when_all_scores_tie(monkeypatch, spread):
    original_split = interval_search._split
    scored_docs = []

    def split_spy(tables, intervals):
        scored_docs.extend(intervals.pivot)
        return original_split(tables, intervals)

    monkeypatch.setattr(interval_search, "_split", split_spy)
    impacts = 1 + np.random.default_rng(2).integers(spread, size=50_000)
    tables = ImpactTables(np.array([50_000]), np.arange(50_000), impacts)
    full_list_cursors = Cursors(*np.array([[0], [0], [50_000], [3]]))
    top_k = top_k_documents(tables, full_list_cursors, np.ones(1, int), 10)
    assert list(top_k.doc) == list(np.argsort(-impacts, kind="stable")[:10])
    assert len(scored_docs) < 500


@pytest.mark.parametrize(
    ("docs", "items"),
    [([], [(1, "ba")]), ([(1, "ba")], []), ([(1, None), (2, "")], [(1, "ba")])],
)
def test_empty_inputs_return_no_results(spark, docs, items):
    assert (
        rank_documents(
            documents(spark, docs), make_benchmark_df(spark, items), 3
        ).collect()
        == []
    )


def test_k_must_be_positive(spark):
    with pytest.raises(ValueError, match="at least 1"):
        rank_documents(documents(spark, []), make_benchmark_df(spark, []), 0)
