"""Tests for holding and releasing files at the quality gate. Payloads and keys are synthetic."""

import pytest

from tests.made_up import make_df, payload, make_quote_document, values
from tickmart.cli import main
from tickmart.headlines.classifier import TitleClassifier
from tickmart.jobs import gate, restore
from tickmart.jobs.mart import PRICE_TIMELINE, Mart
from tickmart.streaming import releases


def make_conflicting_quotes(spark):
    """Return two payloads for the same stock and timestamp; the first has no valid price."""
    documents = [
        make_quote_document("a", stck_prpr="junk"),
        make_quote_document("b", stck_prpr="7"),
    ]
    return make_df(spark, "broker_payloads", list(map(payload, documents)))


def read_price_timeline(lake) -> list[tuple]:
    return values(Mart(lake).read(PRICE_TIMELINE), "collection_id", "current_price")


def test_streaming_pipeline_holds_failed_quote_until_recheck_passes(
    spark, lake, tmp_path
):
    make_conflicting_quotes(spark).write.parquet(f"{tmp_path}/broker_payloads.parquet")
    options = ["--only-passed", f"--schema={lake.schema}"]
    main([*options, "live", f"--lake={lake.root}", f"--data={tmp_path}"])
    assert read_price_timeline(lake) == [("b", 7)]
    assert values(gate.get_held_files(lake), "collection_id", "held_for") == [
        ("a", "null_values")
    ]

    null_price_df = lake.silver.quotes.read().filter("current_price IS NULL")
    lake.silver.quotes.upsert(null_price_df.fillna({"current_price": 5.0}))
    gate.recheck_silver(lake)
    assert values(gate.get_held_files(lake), "held_for") == ["unreleased"]
    releases.release_passed(lake).awaitTermination()
    assert read_price_timeline(lake) == [("a", 5)]
    assert values(Mart(lake).stock_list(PRICE_TIMELINE), "last_close_price") == [5]
    assert lake.ops.ledger.read().count() == 2 and gate.get_held_files(lake).isEmpty()

    last_commit = lake.loads.current()
    gate.release_held(lake)
    assert lake.loads.current() == last_commit


def test_gated_replay_excludes_failed_files(spark, lake):
    lake.bronze.quotes.append(
        make_conflicting_quotes(spark).withColumnRenamed("stock_code", "polled_code")
    )
    restore.replay_bronze(lake, TitleClassifier(), only_passed=True)
    assert read_price_timeline(lake) == [("b", 7)]


def test_release_is_noop_without_held_files(lake):
    gate.release_held(lake)
    assert gate.get_held_files(lake).isEmpty() and not lake.loads.current().version


def test_unsupported_command_rejects_only_passed_flag(lake):
    with pytest.raises(SystemExit, match="drop --only-passed"):
        main(["--only-passed", "stream", "news", f"--lake={lake.root}"])
