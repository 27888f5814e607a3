import random
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpus import (
    write_data_dir,
    documents,
    edge_case_rows,
    generate_text,
    read_sample_rows,
)
from tickmart.llm import queries
from tickmart.llm.decontamination import check_documents, drop_contaminated
from tickmart.llm.phrase_index import PhraseIndex


def make_benchmark_df(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


def covered_positions(words, ngram, slop):
    """Yield the positions spanned by the shortest in-order match from each start, within ``slop``."""
    for start in (pos for pos, word in enumerate(words) if word == ngram[0]):
        remaining = iter(enumerate(words[start : start + len(ngram) + slop], start))
        positions = [
            next((pos for pos, word in remaining if word == term), None)
            for term in ngram
        ]
        if None not in positions:
            yield from range(start, positions[-1] + 1)


def test_query_matches_reference_sql(spark, sample_dir, tmp_path):
    edge_case_items = {
        "item_id": [1000, 1001, 1002, 1003, 1003, 999, 20000, None],
        "text": [
            None,
            "...",
            "İK's",
            generate_text(906, 20),
            generate_text(906, 20),
            "BA",
            "ba",
            generate_text(903, 99),
        ],
    }
    sample_items = pq.read_table(f"{sample_dir}/benchmark.parquet")
    items = pa.concat_tables(
        [sample_items, pa.table(edge_case_items, schema=sample_items.schema)]
    )
    data_dir = write_data_dir(
        tmp_path, read_sample_rows(sample_dir) + edge_case_rows(), benchmark=items
    )
    result_df = queries.find_benchmark_overlap(spark, data_dir)
    assert_matches_sql(
        result_df, queries.get_reference_sql("find_benchmark_overlap"), data_dir
    )
    assert result_df.filter("contaminated").count() > 5


@pytest.mark.parametrize("slop", [0, 1, 3])
def test_search_matches_brute_force_across_segments_and_blocks(spark, tmp_path, slop):
    rng = random.Random(slop)
    docs = [
        rng.choices("abcde", [9, 5, 3, 2, 1], k=rng.randint(0, 40)) for _ in range(60)
    ]
    items = [rng.choices("abcdez", [9, 5, 3, 2, 1, 1], k=n % 8 + 1) for n in range(24)]
    expected = defaultdict(set)
    actual = defaultdict(set)
    for doc_id, words in enumerate(docs):
        for item_id, item in enumerate(items):
            for start in range(max(len(item) - 3, 1)):
                for position in covered_positions(words, item[start : start + 4], slop):
                    expected[doc_id, item_id].add(position)

    docs_df = documents(spark, list(enumerate(map(", ".join, docs))))
    PhraseIndex.build(docs_df, str(tmp_path / "index"), segment_bytes=300)
    index = PhraseIndex.open(spark, str(tmp_path / "index"))
    matches_df = index.search(
        make_benchmark_df(spark, enumerate(map(" ".join, items))), 4, slop, 100
    )
    for match in matches_df.join(index.documents(), "row").collect():
        actual[match.doc_id, match.item_id].update(range(match.start, match.end))
    assert actual == expected


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    phrase = " ".join(f"q{n}" for n in range(13))
    contaminated = [
        (1, f"{generate_text(1, 247)} {phrase.upper()}!"),
        (None, phrase),
        (907, phrase),
    ]
    clean = [
        (2, f"{phrase} {generate_text(2, 248)}"),
        (3, phrase[:20]),
        (4, phrase[20:]),
        *edge_case_rows(),
    ]
    docs_df = documents(spark, contaminated + clean)
    result_df = drop_contaminated(
        docs_df, make_benchmark_df(spark, [(1, f"before {phrase} after")])
    )
    assert result_df.columns == docs_df.columns
    assert_same_rows(result_df.select("doc_id", "text"), clean)


def test_empty_documents_or_benchmark(spark):
    assert (
        check_documents(
            documents(spark, []), make_benchmark_df(spark, [(1, "a")])
        ).collect()
        == []
    )
    result_df = check_documents(
        documents(spark, [(1, "a b")]), make_benchmark_df(spark, [])
    )
    assert result_df.drop("digest").collect() == [(1, 2, 0, [], [], False)]
