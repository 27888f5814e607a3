"""Tests for collection with the quality gate enabled. All payloads and keys are synthetic."""

import json
from collections import Counter

import pytest

from tests import brute_force
from tests.compare import assert_same_rows, run_named_sql
from tests.made_up import (
    at,
    make_df,
    make_rss_item,
    payload,
    make_poll,
    make_quote_document,
    values,
)
from tickmart.headlines.classifier import TitleClassifier
from tickmart.jobs import gate, journal
from tickmart.operators import broker, checks
from tickmart.operators.checks import QualityError
from tickmart.plans import quality
from tickmart.streaming import alerts, chaining


def test_collection_stops_at_first_failure_without_blocking_others(spark, lake):
    payloads_df = make_df(
        spark,
        "broker_payloads",
        [
            payload(make_quote_document("a_unpriced", stck_prpr="junk")),
            payload(make_quote_document("b_winner")),
            payload(make_quote_document("b_winner")),
            payload(make_quote_document("c_rival", stck_prpr="7")),
            payload(make_quote_document("evening", "15:31:00", stck_prpr="")),
            payload("{", "cut"),
            payload(
                make_quote_document("other") | {"collected_at": "soon"}, "misfiled"
            ),
            payload(make_quote_document("untimed") | {"collected_at": "soon"}),
            payload(make_quote_document("stockless") | {"stock": "000100"}),
        ],
    )
    polls = [
        make_poll("first", "09:00:00", make_rss_item("1", "처음")),
        make_poll(
            "corrected",
            "09:10:00",
            make_rss_item("1", "수정"),
            make_rss_item("2", "둘째"),
        ),
        make_poll("broken", "09:20:00", body="<rss>"),
        make_poll("undated", "09:30:00", make_rss_item("3", published="")),
        make_poll("untimed", "09:40:00", make_rss_item("4")) | {"collected_at": "soon"},
    ]
    response_dfs = payloads_df, make_df(spark, "feed_payloads", polls)
    with pytest.raises(QualityError) as exc_info:
        gate.collect_and_load(lake, *response_dfs, TitleClassifier(), strict=True)
    exc_info.match(
        "source=broker_quote stage=bronze check_name=broker_record message=failed: id_mis"
    )
    exc_info.match(
        "source=news_rss stage=raw check_name=feed_poll message=failed: bad_xml"
    )

    assert_same_rows(
        gate.get_collection_outcomes(
            lake, broker.filter_off_hours_polls(broker.parse_payloads(payloads_df))
        ),
        [
            ("broker_quote", "a_unpriced", "failed", "silver", "null_values", 0),
            ("broker_quote", "b_winner", "passed", None, None, 1),
            ("broker_quote", "c_rival", "passed", None, None, 0),
            ("broker_quote", "evening", "skipped", None, None, 0),
            ("broker_quote", "cut", "failed", "raw", "not_object", 0),
            ("broker_quote", "misfiled", "failed", "bronze", "id_mismatch", 0),
            ("broker_quote", "untimed", "failed", "silver", "no_rows", 0),
            ("broker_quote", "stockless", "failed", "silver", "no_rows", 0),
            ("news_rss", "first", "passed", None, None, 1),
            ("news_rss", "corrected", "passed", None, None, 1),
            ("news_rss", "broken", "failed", "raw", "bad_xml", 0),
            ("news_rss", "undated", "failed", "silver", "no_rows", 0),
            ("news_rss", "untimed", "failed", "silver", "no_rows", 0),
        ],
    )
    check_counts = Counter(values(lake.ops.check_results.read(), "collection_id"))
    assert [
        check_counts[collection_id]
        for collection_id in ("evening", "cut", "misfiled", "stockless")
    ] == [0, 1, 2, 3]
    loaded_paths = values(lake.ops.ledger.read(), "silver_path")
    assert len(loaded_paths) == 4 and "a_unpriced" not in str(loaded_paths)
    assert values(lake.mart.classifications.read(), "standardized_title") == [
        "둘째",
        "처음",
    ]


def make_priced_and_unpriced_payloads(spark):
    documents = [
        make_quote_document("priced"),
        make_quote_document("unpriced", "10:01:00", stck_prpr="junk"),
    ]
    return make_df(spark, "broker_payloads", list(map(payload, documents)))


def test_failure_overwritten_by_immediate_retry_is_still_counted(spark, lake):
    for reason in (None, "bad_status", None):
        checked_df = make_df(
            spark, "collection_id STRING, reason STRING", [("a", reason)]
        )
        results_df = checks.RAW_DAILY.results(
            checks.apply_check_rules(checked_df), "test", at("10:00")
        )
        journal.record_results(lake, results_df)
    alerts.watch_quality(
        lake, chaining.stream_lake_table(lake, "quality_files")
    ).awaitTermination()
    assert values(lake.ops.quality_alerts.read(), "attempt_count", "failure_count") == [
        (3, 1)
    ]


def expected_quote_outcomes(data_dir: str) -> list[tuple]:
    raw, bronze, silver, polls = (
        {row["collection_id"]: row for row in run_named_sql(query_name, data_dir)}
        for query_name in (
            "check_raw_quotes",
            "check_bronze_files",
            "collect_quotes",
            "stream_collect_quotes",
        )
    )
    first_id_by_key = {}
    for collection_id, row in sorted(silver.items()):
        if row["silver_status"] == "pass":
            first_id_by_key.setdefault(
                (row["stock_code"], row["price_at"]), collection_id
            )
    fact_counts = Counter(first_id_by_key.values())

    def get_outcome(collection_id):
        if polls[collection_id]["outcome"] == "off_hours":
            return "skipped", None, None
        for stage, check_results in (("raw", raw), ("bronze", bronze)):
            if check_results[collection_id]["reason"]:
                return "failed", stage, check_results[collection_id]["reason"]
        if collection_id not in silver:
            return "failed", "silver", "no_rows"
        if silver[collection_id]["silver_status"] == "fail":
            return "failed", "silver", "null_values"
        return "passed", None, None

    return [
        (
            "broker_quote",
            collection_id,
            *get_outcome(collection_id),
            fact_counts[collection_id],
        )
        for collection_id in polls
    ]


def expected_news_outcomes(data_dir: str) -> list[tuple]:
    observations = brute_force.read_feed_items(data_dir)
    ids_with_rows = {row.collection_id for row in observations}
    fact_counts = Counter(
        {row.article_id: row.collection_id for row in reversed(observations)}.values()
    )

    def get_outcome(poll):
        channels = brute_force.parse_channels(poll)
        if channels is None:
            return "failed", "raw", "bad_xml"
        if not (
            poll["collected_at"]
            and channels
            and brute_force.children(channels[0], "item")
        ):
            return "failed", "raw", "incomplete"
        if poll["collection_id"] not in ids_with_rows:
            return "failed", "silver", "no_rows"
        return "passed", None, None

    return [
        (
            "news_rss",
            poll["collection_id"],
            *get_outcome(poll),
            fact_counts[poll["collection_id"]],
        )
        for poll in brute_force.read_distinct_rows(data_dir, "feed_payloads")
    ]


def test_gate_outcomes_match_individual_checks(spark, odd_dir):
    expected = expected_quote_outcomes(odd_dir) + expected_news_outcomes(odd_dir)
    assert_same_rows(quality.enforce_quality_gate(spark, odd_dir), expected)
