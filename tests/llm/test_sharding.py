from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import write_data_dir, documents, edge_case_rows
from tickmart.llm import queries, sharding
from tickmart.llm.__main__ import main
from tickmart.llm.sharding import assign_shards, build_maglev_table, write_shards


def test_maglev_table_matches_round_robin_reference():
    size, shards, table = 101, [2, 3, 5, 8], {}
    preferences = {}
    for shard in shards:
        offset, skip = (
            sharding._hash("start", shard),
            sharding._hash("step", shard) % 100 + 1,
        )
        preferences[shard] = [(offset + i * skip) % size for i in range(size)]
        assert sorted(preferences[shard]) == list(range(size))
    for i in range(size):
        shard = shards[i % len(shards)]
        table[next(slot for slot in preferences[shard] if slot not in table)] = shard
    assert build_maglev_table(reversed(shards), size) == [
        table[slot] for slot in range(size)
    ]


def test_shards_are_balanced_and_removing_one_remaps_few_other_slots():
    before = build_maglev_table(range(100), 65_537)
    after = build_maglev_table(set(range(100)) - {17}, 65_537)
    assert set(Counter(before).values()) == {655, 656}
    assert (
        sum(old != new and old != 17 for old, new in zip(before, after)) < 0.01 * 65_537
    )


@pytest.mark.parametrize(
    "shards, size", [(0, 7), (3, 9), (8, 7), (1, 1), (2, 2**31 - 1)]
)
def test_rejects_invalid_shard_count_or_table_size(shards, size):
    with pytest.raises(ValueError):
        build_maglev_table(range(shards), size)


def test_rows_are_assigned_to_shard_by_hash_slot(spark, tmp_path):
    sharded_df = assign_shards(
        documents(spark, edge_case_rows()), "doc_id", range(5), 101
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    rows = written_df.select(
        "slot", "shard", "row", F.xxhash64("doc_id").alias("hash")
    ).collect()
    assert len(rows) == len(edge_case_rows())
    for row in rows:
        assert row[:3] == (
            row.hash % 101,
            build_maglev_table(range(5), 101)[row.slot],
            "own",
        )
    assert assign_shards(documents(spark, []), "doc_id", range(5)).isEmpty()


def test_cli_writes_output(spark, tmp_path):
    main(
        [
            "shard_documents",
            "--data",
            write_data_dir(tmp_path, edge_case_rows()),
            f"--out={tmp_path}/out",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == len(edge_case_rows())


def test_query_plan_has_no_python_udf_or_shuffle(spark, tmp_path):
    sharded_df = queries.shard_documents(
        spark, write_data_dir(tmp_path, edge_case_rows())
    )
    assert sharded_df.filter("shard IS NOT NULL").count() == len(edge_case_rows())
    plan = sharded_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "RDD", "hashpartitioning")
    )
