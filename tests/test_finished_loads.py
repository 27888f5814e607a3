"""Tests for atomic loads, the published views over them, and compaction."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark.errors import AnalysisException

from tests.made_up import (
    MONDAY,
    make_article,
    at,
    make_df,
    make_manifest,
    make_load_marker,
    make_quote,
    values,
)
from tickmart.cli import main
from tickmart.headlines.classifier import TitleClassifier
from tickmart.jobs.journal import with_run_metadata
from tickmart.jobs.load import QuoteLoader
from tickmart.jobs.mart import EVENT_TIMELINE, PRICE_TIMELINE, VIEWS, Mart
from tickmart.operators import star
from tickmart.sources.files import LockLost
from tickmart.sources.lake import Lake
from tickmart.streaming import alerts
from tickmart.streaming.quotes import load_batch

TUESDAY = date(2025, 4, 1)


def list_data_files(lake) -> set[Path]:
    return set(Path(lake.root).rglob("part-*"))


def test_failed_load_is_rolled_back(spark, lake):
    reader_session = spark.newSession()
    mid_load_reads = []

    def read_view():
        timeline_df = reader_session.sql(
            f"SELECT * FROM {lake.schema}.v_stock_price_timeline"
        )
        return values(timeline_df, "silver_path", "stock_id", "stock_name")

    def capture_state_and_fail():
        mid_load_reads.extend(
            [read_view(), values(lake.mart.quotes.read(), "silver_path")]
        )
        raise InterruptedError

    def load(path, code, **options):
        silver_df = make_df(
            spark,
            "silver_quotes",
            [make_quote(path, "10:00", code=code, stock_name=path)],
        )
        manifests_df = make_df(
            spark, "silver_manifests", [make_manifest(path, "10:00", [path])]
        )
        QuoteLoader(
            Lake(spark, lake.root, schema=lake.schema),
            silver_df,
            manifests_df,
            **options,
        ).recover()

    load("old", "000100")
    with pytest.raises(InterruptedError):
        load("failed", "000200", before_marking=capture_state_and_fail)
    assert (
        mid_load_reads == [[("old", 1, "old")], ["failed", "old"]]
        and read_view() == mid_load_reads[0]
    )
    assert values(Mart(lake).stock_list(PRICE_TIMELINE), "stock_name") == ["old"]

    load("rival", "000200")
    load("failed", "000200")
    assert read_view() == [("old", 1, "old"), ("rival", 2, "rival")]
    assert values(lake.ops.ledger.read(), "silver_path") == ["failed", "old", "rival"]
    assert values(lake.ops.load_reports.read(), "outcome") == [
        "inserted",
        "inserted",
        "superseded",
    ]


def test_overdue_monitor_ignores_markers_from_failed_load(spark, lake):
    def run_overdue_monitor():
        alerts.watch_own_overdue(lake).awaitTermination()
        return values(lake.ops.overdue_files.read(), "state")

    markers_df = make_df(spark, "load_ledger", [make_load_marker("a", "10:01")])
    lake.silver.manifests.append(
        make_df(spark, "silver_manifests", [make_manifest("m", "10:00", ["a"])])
    )
    with pytest.raises(InterruptedError), lake.loading():
        lake.ops.ledger.append(markers_df)
        raise InterruptedError
    assert run_overdue_monitor() == ["never_loaded"]
    lake.ops.ledger.append(markers_df)
    assert run_overdue_monitor() == []


def test_load_does_not_overwrite_concurrent_commit(spark, lake):
    def append_marker(path):
        lake.ops.ledger.append(
            make_df(spark, "load_ledger", [make_load_marker(path, "10:00")])
        )

    with pytest.raises(LockLost), lake.loads.running(), ThreadPoolExecutor(
        1
    ) as executor:
        append_marker("slow")
        executor.submit(append_marker, "quick").result()
    assert values(lake.ops.ledger.read(), "silver_path") == ["quick"]


def test_publish_creates_all_views_without_copying_data(spark, lake, tmp_path):
    lake = Lake(spark, f"{tmp_path}/it's a lake", schema=lake.schema)
    rows = [
        make_article("dated", "1"),
        make_article("undated", "2", published_date=None),
    ]
    classified_df = TitleClassifier().classify(make_df(spark, "silver_articles", rows))
    Mart(lake).add_news(with_run_metadata(classified_df, "test"))
    files_before = list_data_files(lake)
    reader_session = spark.newSession()
    for _ in range(2):
        main([f"--schema={lake.schema}", "publish", f"--lake={lake.root}"])
        quotes_df, bars_df, events_df = (
            reader_session.table(f"{lake.schema}.{view}") for view in VIEWS
        )
        assert values(events_df, "event_date", "standardized_title") == [
            (None, "제목"),
            (MONDAY, "제목"),
        ]
    assert (
        list_data_files(lake) == files_before
        and quotes_df.isEmpty()
        and bars_df.isEmpty()
    )
    assert set(star.PRICE_TIMELINE_COLUMNS) <= set(quotes_df.columns)
    assert set(star.DAILY_PRICE_COLUMNS) <= set(bars_df.columns)
    assert events_df.dtypes == Mart(lake).from_tables(EVENT_TIMELINE).dtypes


def test_schema_switches_lakes_only_on_take_over_and_preserves_unmanaged_views(
    spark, lake, tmp_path
):
    other_lake = Lake(spark, f"{tmp_path}/other", schema=lake.schema)
    view = PRICE_TIMELINE
    load_batch(lake, make_df(spark, "silver_quotes", [make_quote("first", "10:00")]))
    load_batch(
        other_lake, make_df(spark, "silver_quotes", [make_quote("second", "10:00")])
    )
    assert values(spark.table(f"{lake.schema}.{view}"), "silver_path") == ["first"]
    assert values(Mart(other_lake).read(view), "silver_path") == ["second"]

    spark.sql(f"CREATE VIEW {lake.schema}.{EVENT_TIMELINE} AS SELECT 1 AS own")
    Mart(other_lake).publish(view, take_over=True)
    assert values(spark.table(f"{lake.schema}.{view}"), "silver_path") == ["second"]
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        Mart(other_lake).publish(EVENT_TIMELINE, take_over=True)
    assert values(spark.table(f"{lake.schema}.{EVENT_TIMELINE}"), "own") == [1]


def test_compaction_merges_closed_partitions_and_corrections_without_changing_rows(
    spark, lake
):
    def read_view():
        return values(
            reader_session.table(f"{lake.schema}.{PRICE_TIMELINE}"), "silver_path"
        )

    def load(*rows):
        load_batch(lake, make_df(spark, "silver_quotes", list(rows)))

    reader_session = spark.newSession()
    fact_table = lake.mart.quotes
    tuesday_quotes = [
        make_quote(time, time, price_at=at(time, TUESDAY))
        for time in ("09:00", "09:01")
    ]
    load(
        make_quote("late", "10:00", written="10:05"),
        make_quote("kept", "10:01"),
        tuesday_quotes[0],
    )
    load(make_quote("early", "10:00"), tuesday_quotes[1])
    rows_before = read_view()
    pre_compaction_df = reader_session.table(f"{lake.schema}.{PRICE_TIMELINE}")
    assert (
        rows_before == ["09:00", "09:01", "early", "kept"]
        and fact_table.superseded_folders() == []
    )

    compact_args = [f"--schema={lake.schema}", "compact-mart", f"--lake={lake.root}"]
    main([*compact_args, f"--before={TUESDAY}"])
    assert fact_table.folder_counts() == {str(MONDAY): 1, str(TUESDAY): 2}
    assert (
        lake.ops.ledger.folder_counts() == {None: 1}
        and not fact_table.withdrawn.exists()
    )
    assert read_view() == values(pre_compaction_df, "silver_path") == rows_before

    files_after_compaction = list_data_files(lake)
    main([*compact_args, f"--before={TUESDAY}"])
    assert (
        list_data_files(lake) == files_after_compaction
        and len(fact_table.superseded_folders()) == 3
    )
    for folder in (
        fact_table.superseded_folders() + lake.ops.ledger.superseded_folders()
    ):
        shutil.rmtree(urlsplit(folder).path)
    assert read_view() == rows_before and lake.ops.ledger.read().count() == 5
