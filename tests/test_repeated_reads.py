"""Test staging of data that jobs read repeatedly. All polls, payloads and files are synthetic."""

from collections import Counter
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tests.made_up import (
    MONDAY,
    make_df,
    make_manifest,
    make_load_marker,
    payload,
    make_quote,
    values,
)
from tickmart.jobs.load import QuoteLoader
from tickmart.sources import scratch
from tickmart.sources.tables import AppendTable


@pytest.fixture
def staged_rows(monkeypatch) -> Counter:
    """Track, per table, the maximum number of staged input rows for a single append."""
    max_rows = Counter()
    original_append = AppendTable.append

    def spy_append(table, df):
        paths = [urlparse(uri).path for uri in df.inputFiles() if "/stage-" in uri]
        max_rows[table.name] = max(
            max_rows[table.name], sum(pq.read_metadata(p).num_rows for p in paths)
        )
        original_append(table, df)

    monkeypatch.setattr(AppendTable, "append", spy_append)
    return max_rows


@pytest.mark.parametrize("start", [None, MONDAY])
def test_full_recovery_stages_only_files_without_load_markers(
    spark, lake, monkeypatch, start
):
    quotes = [
        make_quote("done", "09:00"),
        make_quote("new", "09:01"),
        make_quote("other", "09:02"),
    ] * 2
    manifests = [
        make_manifest("a", "09:03", ["done", "new", "new", None]),
        make_manifest("b", "09:04", ["other", "new", "gone"]),
        make_manifest("c", "09:05", None),
        make_manifest("d", "09:06", ["undated"]) | {"created_date": None},
    ]
    markers = [
        make_load_marker("done", "09:03"),
        make_load_marker(None, "09:03"),
        make_load_marker("other", "09:04", "news_rss"),
    ]
    lake.ops.ledger.append(make_df(spark, "load_ledger", markers))
    staged_paths = set()
    original_write = scratch._write_and_read

    def spy_write(df, directory, **options):
        staged_df = original_write(df, directory, **options)
        if "listed_at" in staged_df.columns:
            staged_paths.update(values(staged_df, "silver_path"))
        return staged_df

    monkeypatch.setattr(scratch, "_write_and_read", spy_write)
    silver_df = make_df(spark, "silver_quotes", quotes)
    QuoteLoader(lake, silver_df, make_df(spark, "silver_manifests", manifests)).recover(
        start
    )
    assert values(
        lake.ops.load_reports.read(), "silver_path", "outcome", "listed_by"
    ) == [
        ("gone", "rejected", "b"),
        ("new", "inserted", "a"),
        ("other", "inserted", "b"),
    ]
    if start is None:
        assert staged_paths == {"gone", "new", "other"}
