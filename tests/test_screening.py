"""Test quality gates on loads without manifests. All rows, payloads and keys are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.made_up import make_article, make_bar, make_df, payload, make_quote, values
from tickmart.cli import main
from tickmart.jobs import restore, screening, upkeep
from tickmart.jobs.mart import Mart
from tickmart.operators import checks
from tickmart.streaming import alerts
from tickmart.streaming.chaining import stream_lake_table
from tickmart.streaming.quotes import load_batch


def run_gated_command(lake, *command: str) -> None:
    main(["--only-passed", f"--schema={lake.schema}", *command, f"--lake={lake.root}"])


def write_files(directory, *files: list[dict]) -> str:
    directory.mkdir(exist_ok=True)
    for index, rows in enumerate(files):
        pq.write_table(pa.Table.from_pylist(rows), directory / f"{index}.parquet")
    return str(directory)


def test_gated_import_rejects_entire_file_with_missing_required_values(lake, tmp_path):
    quotes = [make_quote("nan", "09:00", float("nan"))], [
        make_quote("rival", "09:00", 7, written="09:05")
    ]
    incomplete_bars = [
        make_bar("2025-03-27", silver_path="torn"),
        make_bar("2025-03-26", code=None, silver_path="torn"),
    ]
    news = [make_article("undated", "1", published_at="yesterday")], [
        make_article("untitled", "2", None)
    ]
    run_gated_command(
        lake,
        "import",
        f"--quotes={write_files(tmp_path / 'quotes', *quotes)}",
        f"--bars={write_files(tmp_path / 'bars', incomplete_bars, [make_bar('2025-03-28', silver_path='whole')])}",
        f"--articles={write_files(tmp_path / 'news', *news)}",
    )
    fact_tables = lake.mart.quotes, lake.mart.bars, lake.mart.events
    loaded_paths = [values(table.read(), "silver_path") for table in fact_tables]
    assert loaded_paths == [["rival"], ["whole"], ["untitled"]]
    assert values(
        checks.filter_failed(screening.get_screening_results(lake)),
        "silver_path",
        "null_columns",
    ) == [
        ("nan", "current_price"),
        ("torn", "stock_code"),
        ("undated", "published_at"),
    ]


def test_quality_failure_alerts_once_when_load_is_interrupted_twice(
    lake, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    monkeypatch.setattr(Mart, "add_quotes", raise_interrupted)
    quotes_dir = write_files(tmp_path / "quotes", [make_quote("a", "09:00", None)])
    for _ in range(2):
        with pytest.raises(InterruptedError):
            restore.import_silver(lake, [quotes_dir], only_passed=True)
    alerts.watch_quality(
        lake, stream_lake_table(lake, "quality_files")
    ).awaitTermination()
    assert values(lake.ops.quality_alerts.read(), "stage", "failure_count") == [
        ("silver", 1)
    ]


def test_gated_stream_loads_rejected_file_once_corrected(spark, lake, tmp_path):
    def append_and_load(*rows):
        batch_df = make_df(spark, "silver_quotes", list(rows))
        batch_df.write.parquet(f"{tmp_path}/silver_quotes.parquet", mode="append")
        run_gated_command(lake, "stream", "load-quotes", f"--data={tmp_path}")
        tables = lake.mart.quotes, lake.ops.ledger
        return [values(table.read(), "silver_path") for table in tables]

    assert append_and_load(
        make_quote("a", "09:00", None), make_quote("b", "09:00", written="09:05")
    ) == [["b"], ["b"]]
    assert append_and_load(make_quote("a", "09:00", 5.0)) == [["a"], ["a", "b"]]
    (incident,) = upkeep.get_lake_incidents(lake).collect()
    assert (
        incident.message == "failed: null_values"
        and incident.resolved_at > incident.opened_at
    )


def test_screening_uses_latest_file_version_within_a_batch(spark, lake):
    versions = [
        make_quote("a", "09:00", None),
        make_quote("a", "09:00", 5.0, written="09:30"),
    ]
    load_batch(lake, make_df(spark, "silver_quotes", versions), only_passed=True)
    assert values(lake.mart.quotes.read(), "current_price") == [5]


def test_empty_input_produces_no_screening_results(spark, lake):
    assert screening.screen_files(
        lake, "silver_bars", make_df(spark, "silver_bars", [])
    ).isEmpty()
    assert screening.get_screening_results(lake).isEmpty()
