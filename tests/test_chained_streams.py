"""End-to-end tests of the chained streaming stages. All payloads and keys are synthetic."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.made_up import (
    at,
    make_df,
    make_rss_item,
    payload,
    make_poll,
    make_quote_document,
    values,
)
from tickmart.cli import main
from tickmart.jobs.mart import EVENT_TIMELINE, PRICE_TIMELINE, Mart
from tickmart.sources.inputs import stream_input
from tickmart.sources.loads import TransactionalTable
from tickmart.streaming import chaining


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends quote documents to the input table and returns its stream."""

    def append_documents(*documents):
        payloads_df = make_df(spark, "broker_payloads", list(map(payload, documents)))
        payloads_df.coalesce(1).write.parquet(
            f"{tmp_path}/broker_payloads.parquet", mode="append"
        )
        return stream_input(spark, str(tmp_path), "broker_payloads")

    return append_documents


def test_stages_started_on_empty_lake_process_new_data(spark, lake, deliver):
    with chaining.live_stages(lake, deliver(), "1 second") as stages:
        deliver(
            make_quote_document("a"),
            make_quote_document("b", "10:01:00", stck_prpr="junk"),
        )
        for stage in stages:
            stage.processAllAvailable()
    assert not any(stage.isActive for stage in stages)
    timeline_df = Mart(lake).read(PRICE_TIMELINE)
    assert values(timeline_df, "collection_id", "current_price") == [
        ("a", 100),
        ("b", None),
    ]
    latest_quotes_df = lake.mart.last_quotes.read()
    assert values(latest_quotes_df, "last_price_at", "priced_at") == [
        (at("10:01"), at("10:00"))
    ]
    assert values(lake.ops.quality_alerts.read(), "stage", "failure_count") == [
        ("silver", 1)
    ]
    assert lake.ops.file_moments.exists() and lake.ops.overdue_files.read().isEmpty()


def test_crash_recovery_keeps_lowest_collection_id_and_one_load_marker_per_file(
    spark, lake, deliver, tmp_path, monkeypatch
):
    original_append = TransactionalTable.append

    def fail_on_ledger_append(table, df):
        if table.name == "ledger":
            raise InterruptedError("stopped between facts and marks")
        return original_append(table, df)

    later_quote = make_quote_document("b", stck_prpr="2")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(TransactionalTable, "append", fail_on_ledger_append)
        chaining.run_streaming_pipeline(lake, deliver(later_quote))
    assert not spark.streams.active
    assert (
        list(Path(lake.mart.quotes.path).rglob("part-*"))
        and not lake.mart.quotes.exists()
    )

    deliver(
        later_quote,
        make_quote_document("a", stck_prpr="junk"),
        make_quote_document("c", code=None),
    )
    main(["live", f"--lake={lake.root}", f"--data={tmp_path}"])
    timeline_df = Mart(lake).read(PRICE_TIMELINE)
    assert values(timeline_df, "collection_id", "current_price") == [("a", None)]
    assert [path[-1] for path in values(lake.ops.ledger.read(), "silver_path")] == [
        "a",
        "b",
    ]


def test_news_and_quotes_share_lake_and_late_poll_updates_first_observation(
    spark, lake, deliver, tmp_path
):
    def run_pipeline(*polls):
        polls_df = make_df(spark, "feed_payloads", list(polls)).coalesce(1)
        polls_df.write.parquet(f"{tmp_path}/feed_payloads.parquet", mode="append")
        main(
            [
                f"--schema={lake.schema}",
                "live",
                f"--lake={lake.root}",
                f"--data={tmp_path}",
            ]
        )
        timeline_df = spark.table(f"{lake.schema}.{EVENT_TIMELINE}")
        return values(
            timeline_df, "source_record_id", "collection_id", "standardized_title"
        )

    for table in ("graph_nodes", "graph_edges", "title_rules"):
        make_df(spark, table, []).write.parquet(f"{tmp_path}/{table}.parquet")
    second_poll = make_poll(
        "second", "09:10:00", make_rss_item("1", "둘째"), make_rss_item("2", "처음")
    )
    third_poll = make_poll(
        "third", "09:20:00", make_rss_item("1", ""), make_rss_item("2", "수정")
    )
    assert run_pipeline(second_poll, third_poll) == [
        ("1", "second", "둘째"),
        ("2", "second", "처음"),
    ]

    deliver(make_quote_document("quote"))
    first_poll = make_poll("first", "09:00:00", make_rss_item("1", "첫째"))
    other_feed_poll = make_poll(
        "other",
        "09:05:00",
        make_rss_item("2", "먼저", "1 Apr 2025 09:00:00"),
        feed="other",
    )
    late_polls = [
        first_poll,
        other_feed_poll,
        second_poll,
        make_poll("broken", "09:30:00", body="<rss>"),
    ]
    assert run_pipeline(*late_polls) == [("1", "first", "첫째"), ("2", "other", "먼저")]
    assert values(lake.silver.articles.read(), "collection_id", "title") == [
        ("other", "먼저"),
        ("third", "수정"),
        ("third", None),
    ]
    assert values(lake.ops.ledger.read(), "source") == [
        "broker_quote",
        *["news_rss"] * 3,
    ]
    assert (
        lake.silver.manifests.read().count() == 5
        and lake.mart.event_ids.read().count() == 2
    )
    assert values(lake.ops.quality_alerts.read(), "source", "stage") == [
        ("news_rss", "raw")
    ]
    assert lake.ops.overdue_files.read().filter("loaded_at IS NULL").isEmpty()
