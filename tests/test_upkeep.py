from datetime import date
from pathlib import Path

import pytest

from tests.made_up import (
    MONDAY,
    make_article,
    at,
    make_df,
    make_manifest,
    make_load_marker,
    make_quote,
    make_result_file,
    values,
)
from tickmart.jobs import upkeep
from tickmart.operators import checks, ledger, monitoring


@pytest.fixture
def books(spark):
    manifests = [
        make_manifest("a", "09:00", ["waiting", "waiting", "slow", None]),
        make_manifest("b", "09:58", ["fresh"]),
        make_manifest("c", "10:01", ["next"]),
    ]
    markers = [
        make_load_marker("slow", "10:00:01"),
        make_load_marker("waiting", "09:01", "news_rss"),
    ]
    return make_df(spark, "silver_manifests", manifests), make_df(
        spark, "load_ledger", markers
    )


def make_current_results(spark, *rows):
    return monitoring.current_results(make_df(spark, "quality_files", list(rows)))


def test_backlog_counts_manifest_entries_as_of_check_time(books):
    backlog = monitoring.compute_backlog(*books, at("10:00"))
    assert values(
        backlog, "source", "manifest_count", "pending_count", "pending_age_minutes"
    ) == [
        ("broker_quote", 2, 4, 60),
        ("news_rss", 0, 0, 0),
    ]


def test_health_check_reports_quality_failures_before_stale_backlog(spark, books):
    passing = make_current_results(spark, make_result_file("a", "09:30:00"))
    upkeep.require_healthy(passing, *books, at("09:59:59"))
    upkeep.require_healthy(passing, *books, at("20:00"))
    with pytest.raises(upkeep.HealthCheckError, match="stale_backlog.*broker_quote"):
        upkeep.require_healthy(passing, *books, at("10:00"))
    failing = make_current_results(spark, make_result_file("a", "09:00:00", "PASS"))
    with pytest.raises(upkeep.HealthCheckError, match="quality_failure"):
        upkeep.require_healthy(failing, *books, at("10:00"))


def test_malformed_retry_supersedes_earlier_result(spark):
    retry = make_result_file("a", "09:05:00") | {"result_json": "{"}
    assert (
        make_current_results(spark, make_result_file("a", "09:00:00"), retry).count()
        == 0
    )


def test_result_on_hour_boundary_appears_in_both_reports(spark):
    reports = monitoring.build_quality_reports(
        make_current_results(spark, make_result_file("a", "09:00:00", None))
    )
    assert values(reports, "check_at") == [at("09:00"), at("10:00")]
    assert values(reports, "report")[1].split("\n") == [
        "[Pipeline quality hourly summary]",
        "checked_from: 2025-03-31T09:00:00+09:00",
        "checked_to: 2025-03-31T10:00:00+09:00",
        "failure_count: 1",
        "feed/raw: None=1",
        "failure: feed/raw/shape - None",
    ]


def test_distinct_file_estimate_is_zero_for_day_without_paths(spark):
    empty_manifests = make_df(
        spark,
        "silver_manifests",
        [make_manifest("a", "09:00", None), make_manifest("b", "09:00", [])],
    )
    assert monitoring.estimate_distinct_files(empty_manifests).first()[2:] == (
        2,
        0,
        0,
        0,
    )


def test_only_late_files_are_written_to_late_files_table(lake, books):
    pending = upkeep.record_late_files(lake, *books, at("10:00"))
    assert values(pending, "silver_path", "listing_count", "timing") == [
        ("fresh", 1, "due"),
        ("next", 1, "upcoming"),
        ("waiting", 2, "late"),
    ]
    assert values(lake.ops.late_files.read(), "silver_path") == ["waiting"]


def test_manifest_repair_is_idempotent(spark, lake, books):
    quotes = make_df(
        spark,
        "silver_quotes",
        [make_quote(path, "09:00") for path in ("slow", "lost", "lost")],
    )
    written_files = ledger.get_written_files(
        quotes, make_df(spark, "silver_articles", [make_article("slow", "1")])
    )
    added_manifests = upkeep.repair_manifests(lake, written_files, *books)
    assert values(added_manifests, "source", "silver_paths") == [
        ("broker_quote", ["lost"]),
        ("news_rss", ["slow"]),
    ]
    assert upkeep.repair_manifests(lake, written_files, *books).count() == 0


def test_compaction_rewrites_only_selected_partition(spark, lake):
    friday = date(2025, 3, 28)
    table = lake.silver.compacted_quotes
    rows = [
        make_quote("a", "09:00", price_date=friday),
        make_quote("b", "09:00"),
        make_quote("b", "09:00"),
    ]
    upkeep.compact_quotes(lake, make_df(spark, "silver_quotes", rows))
    files_before = table.read([friday]).inputFiles()
    upkeep.compact_quotes(
        lake,
        make_df(spark, "silver_quotes", [*rows, make_quote("c", "09:00")]),
        [MONDAY],
    )
    assert values(table.read(), "silver_path") == ["a", "b", "c"]
    assert table.read([friday]).inputFiles() == files_before
    assert [Path(folder).name for folder in table.superseded_folders()] == [
        f"price_date={MONDAY}"
    ]


def test_missing_columns_and_failed_checks_raise_descriptive_errors(spark, books):
    quotes = make_df(spark, "silver_quotes", [make_quote("slow", "09:00")])
    with pytest.raises(
        checks.QualityError, match="lacks required columns: current_price"
    ):
        checks.check_silver_quote_files(quotes.drop("current_price"), books[0])
    with pytest.raises(checks.QualityError, match="lacks required columns: title"):
        checks.check_silver_news_polls(
            make_df(spark, "silver_articles", []).drop("title"), books[0]
        )
    with pytest.raises(checks.QualityError, match="3 rows failed"):
        checks.require_passed(checks.check_silver_quote_files(quotes, books[0]))
