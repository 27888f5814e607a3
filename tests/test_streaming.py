"""Streaming tests for out-of-order data, restarts and micro-batch replay."""

from decimal import Decimal
from pathlib import Path

import pytest

from tests.compare import assert_matches_sql
from tests.made_up import (
    at,
    make_df,
    make_rss_item,
    make_manifest,
    make_load_marker,
    payload,
    make_poll,
    make_quote,
    make_quote_document,
    make_result_file,
    values,
)
from tickmart.headlines.classifier import TitleClassifier
from tickmart.jobs.mart import EVENT_TIMELINE, PRICE_TIMELINE, Mart
from tickmart.plans.catalog import get_query_sql
from tickmart.sources.inputs import stream_input
from tickmart.streaming import alerts, news, quotes


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that appends rows to an input table and returns the table as a stream."""

    def append_rows(table, *rows):
        make_df(spark, table, list(rows)).coalesce(1).write.parquet(
            f"{tmp_path}/{table}.parquet", mode="append"
        )
        return stream_input(spark, str(tmp_path), table)

    return append_rows


def delete_last_commit(lake):
    """Simulate a crash after the last micro-batch was processed but before it was committed."""
    commits = [
        path
        for path in Path(lake.root).glob("streams/*/commits/*")
        if path.name.isdigit()
    ]
    last_commit = max(commits, key=lambda path: int(path.name))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def test_each_payload_is_routed_exactly_once(lake, deliver):
    valid = payload(make_quote_document("good"))
    off_hours = payload(make_quote_document("late", "16:00:00"))
    quotes.collect(
        lake, deliver("broker_payloads", valid, off_hours)
    ).awaitTermination()
    delete_last_commit(lake)
    quotes.collect(
        lake, deliver("broker_payloads", valid, payload("{", "cut"))
    ).awaitTermination()
    assert values(lake.silver.quotes.read(), "collection_id") == ["good"]
    assert values(lake.ops.quarantine.read(), "reason") == ["off_hours", "unreadable"]
    assert lake.silver.manifests.read().count() == 1


def test_load_keeps_earliest_written_quote_even_if_it_arrives_last(lake, deliver):
    conflicting_quote = make_quote("rival", "10:00", 2.0, written="10:05")
    quotes.load(lake, deliver("silver_quotes")).awaitTermination()
    quotes.load(lake, deliver("silver_quotes", conflicting_quote)).awaitTermination()
    rows = [
        make_quote("first", "10:00", None),
        make_quote("new", "10:00", 3.0, "000001"),
        conflicting_quote,
    ]
    stream = deliver("silver_quotes", *rows, make_quote("nameless", "10:00", code=None))
    quotes.load(lake, stream).awaitTermination()
    delete_last_commit(lake)
    quotes.load(lake, stream).awaitTermination()
    assert values(
        Mart(lake).read(PRICE_TIMELINE), "stock_id", "silver_path", "current_price"
    ) == [
        (1, "first", None),
        (2, "new", Decimal(3)),
    ]
    assert values(lake.ops.ledger.read(), "silver_path") == ["first", "new", "rival"]


def test_loading_one_file_per_trigger_matches_batch_result(spark, lake, odd_dir):
    quotes.load(
        lake, stream_input(spark, odd_dir, "silver_quotes", 1)
    ).awaitTermination()
    measures = ["current_price", "change_rate", "volume_accumulated", "collection_id"]
    loaded_df = (
        Mart(lake)
        .read(PRICE_TIMELINE)
        .select("stock_code", "price_at", "price_date", *measures)
    )
    assert_matches_sql(loaded_df, get_query_sql("stream_load_quotes"), odd_dir)


def test_single_file_table_can_be_streamed(spark, lake, sample_dir):
    stream = stream_input(spark, sample_dir, "silver_quotes")
    quotes.track_last_quotes(lake, stream).awaitTermination()
    assert_matches_sql(
        lake.mart.last_quotes.read(), get_query_sql("stream_last_quotes"), sample_dir
    )


def test_late_quote_does_not_overwrite_newer_quote(lake, deliver):
    def run_stream(*rows):
        quotes.track_last_quotes(
            lake, deliver("silver_quotes", *rows)
        ).awaitTermination()
        return values(
            lake.mart.last_quotes.read(), "stock_code", "last_price_at", "last_price"
        )

    null_price_row = ("000200", at("09:00"), None)
    first_result = run_stream(
        make_quote("a", "10:00", 1.0), make_quote("b", "09:00", None, "000200")
    )
    assert first_result == [("000100", at("10:00"), 1.0), null_price_row]
    delete_last_commit(lake)
    second_result = run_stream(
        make_quote("c", "09:30", 2.0), make_quote("d", "10:01", float("nan"))
    )
    assert second_result == [("000100", at("10:01"), 1.0), null_price_row]


def test_earliest_poll_determines_event_and_classification(lake, deliver):
    def run_stream(*polls):
        news.load(
            lake, deliver("feed_payloads", *polls), TitleClassifier()
        ).awaitTermination()

    run_stream(
        make_poll(
            "second",
            "09:10:00",
            make_rss_item("1", "고친 제목", "1 Apr 2025 09:00:00 +0900"),
            make_rss_item("2"),
        )
    )
    run_stream(
        make_poll("first", "09:00:00", make_rss_item("1", "첫 제목")),
        make_poll("broken", "09:05:00", body="<rss"),
    )
    delete_last_commit(lake)
    run_stream(
        make_poll("third", "09:20:00", make_rss_item("1", "또 고친 제목"), feed="other")
    )
    timeline = Mart(lake).read(EVENT_TIMELINE)
    assert values(
        timeline, "collection_id", "event_at", "event_title", "standardized_title"
    ) == [
        ("first", at("09:00"), "첫 제목", "첫 제목"),
        ("second", at("09:00"), "제목", "제목"),
    ]
    assert values(lake.ops.quarantine.read(), "collection_id") == ["broken"]


def test_attempts_are_counted_once_including_late_arrivals(lake, deliver):
    def run_stream(*rows):
        alerts.watch_quality(lake, deliver("quality_files", *rows)).awaitTermination()
        alerts_df = lake.ops.quality_alerts.read()
        return values(
            alerts_df,
            "hour_start",
            "attempt_count",
            "failure_count",
            "first_failure_at",
        )

    retry = make_result_file("a", "09:20:00", stage=None)
    assert run_stream(retry, make_result_file("b", "23:00:00")) == []
    delete_last_commit(lake)
    late_failure = make_result_file("a", "09:10:00", None, stage=None)
    assert run_stream(retry, late_failure) == [(at("09:00"), 2, 1, at("09:10"))]


def test_file_is_overdue_until_on_time_load_marker_arrives(lake, deliver):
    def run_stream(manifests, markers):
        streams = deliver("silver_manifests", *manifests), deliver(
            "load_ledger", *markers
        )
        alerts.watch_overdue(lake, *streams).awaitTermination()
        return values(lake.ops.overdue_files.read(), "silver_path", "state")

    first_result = run_stream(
        [make_manifest("m", "10:00", ["a"])],
        [make_load_marker("b", "10:03:01"), make_load_marker("stray", "10:00")],
    )
    assert first_result == [("a", "never_loaded")]
    delete_last_commit(lake)
    assert run_stream(
        [make_manifest("n", "10:00", ["b"])], [make_load_marker("a", "10:03")]
    ) == [("b", "loaded_late")]
