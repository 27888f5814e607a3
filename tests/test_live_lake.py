"""Tests for a lake with existing data and multiple writers. All payloads and keys are synthetic."""

import threading
import time
from datetime import date

import pytest

from tests.made_up import (
    make_article,
    at,
    make_df,
    payload,
    make_quote,
    make_quote_document,
    values,
)
from tickmart.headlines.classifier import TitleClassifier
from tickmart.jobs.journal import with_run_metadata
from tickmart.jobs.mart import PRICE_TIMELINE, Mart
from tickmart.sources import files
from tickmart.sources.lake import Lake
from tickmart.streaming import quotes


def make_quote_payloads(spark, *poll_times, **output_fields):
    documents = [
        make_quote_document(f"20250331T{t.replace(':', '')}_1", t, **output_fields)
        for t in poll_times
    ]
    return make_df(spark, "broker_payloads", list(map(payload, documents)))


def test_published_view_includes_rows_loaded_by_another_session(spark, lake):
    other_lake = Lake(spark.newSession(), lake.root)
    quotes.load_batch(lake, make_df(spark, "silver_quotes", [make_quote("a", "09:00")]))
    quotes.load_batch(
        other_lake,
        make_df(other_lake.spark, "silver_quotes", [make_quote("b", "09:01")]),
    )
    assert values(Mart(lake).read(PRICE_TIMELINE), "silver_path") == ["a", "b"]


def test_write_is_rejected_after_lock_lease_expires(spark, lake, tmp_path, monkeypatch):
    class StalledEvent(threading.Event):
        def wait(self, timeout=None):
            return super().wait()

    ledger_df = make_df(spark, "load_ledger", [("a", "broker_quote")])
    monkeypatch.setattr(threading, "Event", StalledEvent)
    with files.lock(spark, str(tmp_path / "lock"), wait_seconds=0, lease_seconds=1):
        time.sleep(2.1)
        with pytest.raises(files.LockLost):
            lake.ops.ledger.append(ledger_df)
    assert not lake.ops.ledger.exists()


def test_bronze_lookup_reads_only_writes_overlapping_the_batch(spark, lake):
    def make_bronze_df(*poll_times):
        return make_quote_payloads(spark, *poll_times).withColumnRenamed(
            "stock_code", "polled_code"
        )

    table = lake.bronze.quotes
    for poll_times in (
        ["09:00:00", "09:01:00"],
        ["09:02:00"],
        ["09:03:00"],
        ["09:02:00", "09:04:00"],
    ):
        table.insert_absent(make_bronze_df(*poll_times))
    assert table.read().count() == 5
    assert table.near(make_bronze_df("09:00:00")).count() == 2
    assert table.near(make_bronze_df("09:05:00")).count() == 0


def test_news_load_pushes_down_id_filter_and_matches_existing_article(spark, lake):
    def load_articles(*rows):
        articles_df = TitleClassifier().classify(
            make_df(spark, "silver_articles", list(rows))
        )
        Mart(lake).add_news(with_run_metadata(articles_df, "test"))
        return articles_df

    load_articles(
        *(
            make_article(f"old{n}", str(n), published_date=date(2024, 1, 5))
            for n in range(9)
        )
    )
    stored_df = Mart(lake).stored_news(
        load_articles(make_article("again", "3"), make_article("new", "9"))
    )
    assert values(stored_df, "silver_path") == ["new", "old3"]
    assert (
        "PushedFilters: [In(event_id"
        in stored_df._jdf.queryExecution().executedPlan().toString()
    )
