import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tickmart.llm import queries
from tickmart.llm.hamming_search import MultiIndex, nearest_codes, sign_code


def brute_force_knn(query_codes, item_codes, k):
    """Yield each query's k nearest items by Hamming distance. Inputs map ids to integer codes."""
    for query_id, code in query_codes.items():
        ranked = sorted(
            ((code ^ other).bit_count(), item_id)
            for item_id, other in item_codes.items()
        )
        for rank, (distance, item_id) in enumerate(ranked[:k], 1):
            yield query_id, item_id, distance, rank


def make_codes_df(spark, rows):
    codes_df = spark.createDataFrame(rows, "id long, code array<int>")
    return codes_df.withColumns(
        dict.fromkeys(["shard", "block", "rank", "copy"], F.lit("own"))
    )


@pytest.mark.parametrize(
    "segments, highest, k", [(1, 9, 5), (3, 1 << 16, 1), (8, 1 << 16, 400)]
)
def test_index_matches_brute_force(segments, highest, k):
    codes = (
        np.random.default_rng(k).integers(0, highest, (320, segments)).astype(np.uint16)
    )
    distances, rows = MultiIndex(codes[20:]).search(codes[:20], k)
    distance_matrix = np.bitwise_count(codes[:20, None] ^ codes[20:]).sum(axis=2)
    assert (rows == np.argsort(distance_matrix, axis=1, kind="stable")[:, :k]).all()
    assert (distances == np.sort(distance_matrix, axis=1)[:, :k]).all()


def test_query_has_full_recall(spark, sample_dir):
    rows = pq.read_table(f"{sample_dir}/embeddings.parquet").to_pylist()
    item_codes = {
        r["vec_id"]: sum((x > 0) << i for i, x in enumerate(r["embedding"]))
        for r in rows
    }
    query_codes = {
        vec_id: code for vec_id, code in item_codes.items() if vec_id % 20 == 0
    }
    result_df = queries.search_embedding_codes(spark, sample_dir)
    assert_same_rows(
        result_df, brute_force_knn(query_codes, item_codes, queries.NEIGHBORS)
    )


def test_handles_ties_duplicates_and_edge_cases_across_shards(spark):
    codes = {n: 5 if n % 3 else n * 2654435761 % 2**32 for n in range(90)} | {
        90: 0,
        91: 3,
    }
    rows = [(n, [code & 0xFFFF, code >> 16]) for n, code in codes.items() if n < 90]
    rows += [
        *rows[:5],
        (1, [9, 9]),
        (90, []),
        (91, [3, None]),
        (None, [5, 0]),
        (92, None),
    ]
    result_df = nearest_codes(
        make_codes_df(spark, rows),
        make_codes_df(spark, rows),
        4,
        shard_rows=12,
        block_rows=40,
    )
    assert_same_rows(result_df, brute_force_knn(codes, codes, 4))


def test_sign_bits(spark):
    vectors = [
        ([1.0, -1.0, 0.0, None, float("nan"), 2.0],),
        ([1.0] * 17,),
        ([],),
        (None,),
    ]
    codes_df = spark.createDataFrame(vectors, "vector array<float>").select(
        sign_code(F.col("vector"))
    )
    assert [row[0] for row in codes_df.collect()] == [
        [0b100001],
        [0xFFFF, 1],
        [0],
        None,
    ]


def test_empty_queries_or_items(spark):
    codes_df = make_codes_df(spark, [(1, [1])])
    empty_df = make_codes_df(spark, [])
    assert (
        nearest_codes(codes_df, empty_df, 3).collect()
        == nearest_codes(empty_df, codes_df, 3).collect()
        == []
    )
