"""Performance regression tests for large batches. All rows and payloads are synthetic."""

import json
import re
from pathlib import Path
from unittest.mock import Mock
from uuid import uuid4

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.made_up import (
    make_daily_document,
    make_df,
    make_quote,
    make_quote_document,
    values,
)
from tickmart.jobs.journal import record_results, with_admission_status
from tickmart.jobs.load import QuoteLoader
from tickmart.operators import broker, checks, ledger
from tickmart.operators.rows import bloom_prefilter
from tickmart.sources.lake import Lake


def test_stock_partitions_have_one_file_each_and_bounded_listing_tasks(spark, tmp_path):
    table = Lake(spark, str(tmp_path), stock_folders=True).silver.quotes
    quotes_df = make_df(
        spark, "silver_quotes", [make_quote(str(n), "09:00") for n in range(40)]
    )
    table.append(quotes_df.withColumn("polled_code", F.col("silver_path")))
    assert len(list(Path(table.path).glob("*/polled_code=*/*"))) == 40

    reader_session = spark.newSession()
    sc = spark.sparkContext
    job_group = uuid4().hex
    reader_session.conf.set(
        "spark.sql.sources.parallelPartitionDiscovery.parallelism", 10_000
    )
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        stored_df = Lake(reader_session, str(tmp_path)).silver.quotes.read()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert stored_df.count() == 40
    tracker = sc.statusTracker()
    (job_id,) = tracker.getJobIdsForGroup(job_group)
    (stage_id,) = tracker.getJobInfo(job_id).stageIds
    assert tracker.getStageInfo(stage_id).numTasks == sc.defaultParallelism


def get_shuffle_keys(df) -> list[str]:
    """Return the hash partitioning keys of each shuffle in the DataFrame's physical plan."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall("Exchange hashpartitioning(.*)", plan)


def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(100_000).selectExpr("nullif(id, 0) AS key")
    keys_df = spark.range(0, 100_000, 20).selectExpr("int(nullif(id, 0)) AS key")
    retained_keys = [
        row.key
        for row in bloom_prefilter(df, keys_df.union(keys_df), ["key"]).collect()
    ]
    assert set(retained_keys) >= {None, *range(20, 100_000, 20)}
    assert len(set(retained_keys)) == len(retained_keys) < 5_100


def test_load_shuffles_file_list_and_rows_once_each(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    silver_df = make_df(
        session, "silver_quotes", [make_quote(path, "09:00") for path in "aab"]
    )
    paths_df = make_df(session, "silver_path STRING", [("a",), ("lost",)])
    batch_df = QuoteLoader(Lake(session, str(tmp_path)), silver_df)._rows(paths_df)
    assert sum("silver_path" in key for key in get_shuffle_keys(batch_df)) == 2
    assert values(batch_df, "silver_path", "is_usable") == [("a", True), ("lost", None)]


def test_off_hours_prefilter_keeps_only_candidate_payloads(spark):
    poll_times = {"open": "15:30:59", "closed": "15:31:00", "escaped": "16:00:00"}
    payloads = {
        name: json.dumps(make_quote_document(name, poll_time))
        for name, poll_time in poll_times.items()
    }
    payloads["escaped"] = payloads["escaped"].replace("T16", "\\u005416")
    payloads_df = make_df(
        spark, "collection_id STRING, payload STRING", [*payloads.items(), ("x", None)]
    )
    candidates_df = broker.prefilter_off_hours(payloads_df)
    off_hours_df = broker.filter_off_hours_polls(broker.parse_payloads(payloads_df))
    for result_df in (candidates_df, off_hours_df):
        assert values(result_df, "collection_id") == ["closed", "escaped"]


def test_load_compresses_batch_and_facts_with_zstd(spark, tmp_path):
    def record_codecs():
        for footer in map(pq.read_metadata, tmp_path.rglob("*.parquet")):
            row_groups = map(footer.row_group, range(footer.num_row_groups))
            if "silver_path" in footer.schema.names:
                codecs.extend(
                    row_group.column(0).compression for row_group in row_groups
                )

    session, codecs = spark.newSession(), []
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set("spark.checkpoint.dir", f"{tmp_path}/shared")
    silver_df = make_df(session, "silver_quotes", [make_quote("a", "09:00")])
    manifests_df = ledger.build_manifests(
        silver_df.withColumn("source", F.lit(ledger.QUOTES_SOURCE))
    )
    lake = Lake(session, f"{tmp_path}/lake", schema=f"serving_{uuid4().hex}")
    QuoteLoader(lake, silver_df, manifests_df, before_marking=record_codecs).recover()
    assert codecs == ["ZSTD"] * 3


def test_admission_shuffles_rows_once_and_check_results_twice(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    lake = Lake(session, str(tmp_path))
    check = checks.Check("quotes", "silver", "file")
    schema = "collection_id STRING, status STRING, reason STRING"
    for result_rows in (
        [("a", "pass", None), ("b", "pass", None)],
        [("b", "fail", "gone")],
    ):
        record_results(
            lake, check.results(make_df(session, schema, result_rows), "job")
        )
    df = make_df(
        session, "collection_id STRING", [(collection_id,) for collection_id in "aabc"]
    )
    status_df = with_admission_status(lake, df, check, "job")
    assert sum("result_path" in key for key in get_shuffle_keys(status_df)) == 3
    statuses = values(status_df, "collection_id", "is_admitted")
    assert statuses == [("a", True), ("a", True), ("b", False), ("c", False)]


def test_parse_daily_payloads_filters_out_quotes_before_parsing(spark, monkeypatch):
    parse_spy = Mock(wraps=broker.parse_payloads)
    daily_json = json.dumps(make_daily_document("bars", []))
    monkeypatch.setattr(broker, "parse_payloads", parse_spy)
    payloads = [
        ("bars", daily_json),
        ("escaped", daily_json.replace("FHKST", "\\u0046HKST")),
        ("mention", json.dumps(make_quote_document(broker.DAILY_TR_ID))),
        ("quote", json.dumps(make_quote_document("quote"))),
    ]
    daily_df = broker.parse_daily_payloads(
        make_df(spark, "collection_id STRING, payload STRING", payloads)
    )
    assert values(daily_df, "collection_id") == ["bars", "escaped"]
    assert values(parse_spy.call_args.args[0], "collection_id") == [
        "bars",
        "escaped",
        "mention",
    ]


def test_large_daily_check_results_are_sorted_by_multiple_tasks(spark, lake):
    checked_df = spark.range(250_000, numPartitions=8).selectExpr(
        "'20250331T' || sha2(string(id), 256) AS collection_id",
        "'pass' AS status",
        "string(NULL) AS reason",
    )
    record_results(
        lake, checks.Check("quotes", "silver", "file").results(checked_df, "job")
    )
    output_files = Path(lake.ops.check_results.path).rglob("*.parquet")
    row_counts = [pq.read_metadata(path).num_rows for path in output_files]
    assert sum(row_counts) == 250_000 and max(row_counts) <= 125_000
