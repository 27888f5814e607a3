"""Test bronze replay and silver import. All payloads, keys and files are synthetic."""

import re
from collections import defaultdict
from datetime import UTC, date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import brute_force
from tests.compare import assert_same_rows, run_named_sql
from tests.made_up import (
    MONDAY,
    make_article,
    at,
    make_bar,
    make_daily_document,
    make_filing,
    make_df,
    make_rss_item,
    make_disclosure_page,
    payload,
    make_poll,
    make_quote,
    make_quote_document,
    values,
)
from tickmart.cli import main
from tickmart.headlines.classifier import TitleClassifier
from tickmart.jobs import landing, restore
from tickmart.operators import ledger
from tickmart.plans import loading
from tickmart.sources import files
from tickmart.sources.foreign import group_paths_by_days, read_silver_files


def write_file_per_row(directory: Path, *rows: dict) -> str:
    """Write each row to its own Parquet file, inferring the schema from that row alone."""
    for index, row in enumerate(rows):
        (directory / f"row={index}").mkdir(parents=True)
        pq.write_table(
            pa.Table.from_pylist([row]), directory / f"row={index}/data.parquet"
        )
    return str(directory)


def test_reads_files_with_different_schemas_from_one_directory(spark, tmp_path):
    utc_time = datetime(2025, 3, 31, 0, 3, tzinfo=UTC)
    directory = write_file_per_row(
        tmp_path,
        make_quote("a", "09:00", 100, volume_accumulated=2**53 + 1),
        make_quote("b", "09:01", 2.5, volume_accumulated=2.5),
        make_quote(
            "c", "09:02", None, price_at=f"{MONDAY}T09:02:00.000001+09:00", unknown=[1]
        ),
        make_quote(
            "d",
            "09:03",
            Decimal("1.25"),
            price_at=utc_time,
            volume_accumulated=float("nan"),
        ),
        make_quote(
            "e", "09:04", 2**60 + 1, price_date=str(MONDAY), volume_accumulated=1e30
        ),
    )
    (tmp_path / "manifest.json").write_text("{}")
    df = read_silver_files(spark, "silver_quotes", [directory])
    assert df.dtypes == make_df(spark, "silver_quotes", []).dtypes
    assert values(df, "price_date") == [MONDAY] * 5
    assert values(
        df, "silver_path", "price_at", "current_price", "volume_accumulated"
    ) == [
        ("a", at("09:00"), 100.0, 2**53 + 1),
        ("b", at("09:01"), 2.5, 2),
        ("c", at("09:02:00.000001"), None, None),
        ("d", at("09:03"), 1.25, None),
        ("e", at("09:04"), 2.0**60, None),
    ]


def test_each_schema_uses_native_scan_with_pushdown_and_column_pruning(spark, tmp_path):
    prices = [1, 2, 3, 2.5, None]
    directory = write_file_per_row(
        tmp_path / "a b", *(make_quote(f"{p}", "09:00", p, per=p) for p in prices)
    )
    df = read_silver_files(spark, "silver_quotes", [directory], files_per_scan=2)
    selected_df = df.filter("stock_code = '000100'").select("current_price")
    plan = spark._jvm.PythonSQLUtils.explainString(
        selected_df._jdf.queryExecution(), "formatted"
    )
    assert plan.count("EqualTo(stock_code,000100)") == 4
    scanned_columns = [
        set(re.findall(r"[<,]([a-z]\w*):", line))
        for line in re.findall("ReadSchema.*", plan)
    ]
    assert (
        set.union(*scanned_columns) == {"stock_code", "current_price"}
        and "Scan parquet" in plan
    )
    assert "Arrow" not in plan and "Python" not in plan and "binaryFile" not in plan
    assert values(selected_df, "current_price") == [1, 2, 2.5, 3, None]


@pytest.mark.parametrize("arrow_reaches", [True, False])
def test_reads_all_timestamp_and_numeric_types(
    spark, tmp_path, monkeypatch, arrow_reaches
):
    monkeypatch.setattr(files, "arrow_reaches", lambda _: arrow_reaches)
    local_time = at("09:00:00.001")
    utc_time = datetime(2025, 3, 31, 0, 0, 0, 1000, UTC)
    cases = [
        (pa.array([local_time], pa.timestamp("ns")), pa.int8(), {}),
        (pa.array([utc_time], pa.timestamp("ns", "Asia/Seoul")), pa.uint32(), {}),
        (pa.array([local_time], pa.timestamp("ms")), pa.uint64(), {}),
        (pa.array([utc_time]), pa.float32(), {}),
        (
            pa.array([local_time]),
            pa.decimal128(9, 1),
            {"use_deprecated_int96_timestamps": True},
        ),
        (
            pa.array([f"{local_time.isoformat()}+09:00"]).dictionary_encode(),
            pa.int32(),
            {},
        ),
    ]
    for index, (timestamps, numeric_type, options) in enumerate(cases):
        numeric_columns = dict.fromkeys(
            ["current_price", "volume_accumulated"], pa.array([7], numeric_type)
        )
        table = pa.table(
            {"price_at": timestamps, "price_date": timestamps} | numeric_columns
        )
        pq.write_table(table, tmp_path / f"[{index}].parquet", **options)
    df = read_silver_files(spark, "silver_quotes", [str(tmp_path)])
    actual = values(df, "price_at", "price_date", "current_price", "volume_accumulated")
    assert actual == [(local_time, MONDAY, 7.0, 7)] * len(
        set(values(df, "silver_path"))
    )
    assert len(actual) == len(cases)


def test_empty_directory_returns_no_rows(spark, tmp_path):
    assert read_silver_files(spark, "silver_bars", [str(tmp_path)]).collect() == []


def test_import_is_idempotent_and_leaves_source_files_unchanged(lake, tmp_path):
    source_dir = tmp_path / "old"
    quotes_dir = write_file_per_row(
        source_dir / "quotes",
        make_quote("first", "09:00", 2.675),
        make_quote("rival", "09:00", 7, written="09:05"),
    )
    bars_dir = write_file_per_row(
        source_dir / "bars",
        make_bar("2025-03-28", None),
        make_bar("2025-03-28", 5, written="20:00"),
    )
    news_dir = write_file_per_row(
        source_dir / "news",
        make_article("x", "1", written="11:00"),
        make_article("y", "1", None),
    )
    original_contents = {
        path: path.read_bytes() for path in source_dir.rglob("*") if path.is_file()
    }
    for _ in range(2):
        source_args = [
            f"--quotes={quotes_dir}",
            f"--bars={bars_dir}",
            f"--articles={news_dir}",
        ]
        main(["import", f"--lake={lake.root}", *source_args])
    assert values(lake.mart.quotes.read(), "current_price") == [Decimal("2.68")]
    assert values(lake.mart.bars.read(), "close_price") == [5]
    assert values(lake.mart.events.read(), "event_id", "silver_path") == [
        ("news_rss:1", "y")
    ]
    assert original_contents == {
        path: path.read_bytes() for path in source_dir.rglob("*") if path.is_file()
    }


@pytest.mark.parametrize("above", ["", "stock_code=[a] %3A/"])
def test_date_batches_cover_every_file_exactly_once(spark, tmp_path, above):
    for day in range(1, 4):
        write_file_per_row(
            tmp_path / f"{above}price_date=2025-03-0{day}",
            make_quote(f"{day}", "09:00"),
        )
    write_file_per_row(tmp_path / "strays", make_quote("stray", "09:00"))
    write_file_per_row(
        tmp_path / f"{above}_temporary", make_quote("unfinished", "09:00")
    )
    (tmp_path / "manifest.json").write_text("{}")
    path_batches = group_paths_by_days(spark, [str(tmp_path)], days=2)
    batch_dfs = [
        read_silver_files(spark, "silver_quotes", paths) for paths in path_batches
    ]
    assert [values(df, "silver_path") for df in batch_dfs] == [
        ["1", "stray"],
        ["2", "3"],
    ]


def test_large_import_indexes_in_monthly_batches_and_keeps_first_write(lake, tmp_path):
    for day in range(40):
        partition_dir = tmp_path / f"old/collected_date={MONDAY + timedelta(day)}"
        write_file_per_row(
            partition_dir, make_bar("2025-03-28", day, written=f"19:{59 - day}")
        )
    assert list(map(len, group_paths_by_days(lake.spark, [f"{tmp_path}/old"]))) == [
        31,
        9,
    ]
    restore.import_silver(lake, bars=[f"{tmp_path}/old"])
    assert values(lake.mart.bars.read(), "close_price") == [39]
    assert lake.loads.current().version == 1


def test_replay_writes_load_markers_and_is_idempotent(spark, lake):
    documents = [
        make_quote_document("a", stck_prpr="1.005"),
        make_quote_document("b"),
        make_daily_document("c", [{"stck_bsop_date": "20250331", "stck_clpr": "9"}]),
    ]
    polls = [
        make_poll("d", "09:00:00", make_rss_item("1", "처음")),
        make_poll("e", "09:10:00", make_rss_item("1", "수정")),
    ]
    landing.route_responses(
        lake,
        make_df(spark, "broker_payloads", list(map(payload, documents))),
        make_df(spark, "feed_payloads", polls),
        make_df(
            spark,
            "disclosure_pages",
            [
                make_disclosure_page(
                    "f", make_filing("7", code="000200", report_nm="공시")
                )
            ],
        ),
    )
    snapshots = []
    for _ in range(2):
        restore.replay_bronze(lake, TitleClassifier())
        tables = (
            lake.silver.manifests,
            lake.ops.ledger,
            lake.mart.events,
            lake.mart.classifications,
        )
        dfs = [restore.daily_inventory(lake), *(table.read() for table in tables)]
        snapshots.append([values(df, *df.columns) for df in dfs])
    assert snapshots[0] == snapshots[1]
    assert snapshots[0][0] == [
        ("fact_market_event", MONDAY, 2, 2, 1, None),
        ("fact_stock_price", MONDAY, 1, 1, 1, Decimal("1.01")),
        ("fact_stock_price_daily", MONDAY, 1, 1, 1, 9),
        ("silver_articles", MONDAY, 1, 1, 0, None),
        ("silver_bars", MONDAY, 1, 1, 1, None),
        ("silver_disclosures", MONDAY, 1, 1, 1, None),
        ("silver_quotes", MONDAY, 2, 2, 1, None),
    ]
    assert values(lake.silver.articles.read(), "title") == ["수정"]
    assert values(lake.mart.events.read(), "event_title") == ["공시", "처음"]
    listed_files_df = ledger.get_listed_files(lake.silver.manifests.read())
    assert values(lake.ops.ledger.read(), "silver_path") == values(
        listed_files_df, "silver_path"
    )


def test_replay_since_date_excludes_earlier_polls(spark, lake):
    tuesday = date(2025, 4, 1)
    tuesday_override = {"collected_at": f"{tuesday}T10:00:00+09:00"}
    broker_payloads = [
        payload(make_quote_document("old")),
        payload(
            make_daily_document(
                "bars", [{"stck_bsop_date": "20250331", "stck_clpr": "9"}]
            )
        ),
        payload(make_quote_document("new") | tuesday_override)
        | {"collected_date": tuesday},
    ]
    polls = [
        make_poll("old", "09:00:00", make_rss_item("1")),
        make_poll("new", "09:00:00", make_rss_item("2")) | tuesday_override,
    ]
    pages = [
        make_disclosure_page("old", make_filing("7")),
        make_disclosure_page("new", make_filing("8")) | tuesday_override,
    ]
    landing.route_responses(
        lake,
        make_df(spark, "broker_payloads", broker_payloads),
        make_df(spark, "feed_payloads", polls),
        make_df(spark, "disclosure_pages", pages),
    )
    restore.replay_bronze(lake, TitleClassifier(), since=tuesday)
    silver, mart = lake.silver, lake.mart
    for table in (silver.quotes, silver.articles, silver.filings, mart.quotes):
        assert values(table.read(), "collection_id") == ["new"]
    assert values(mart.events.read(), "event_id") == ["filings:8", "news_rss:2"]
    assert silver.bars.read().isEmpty() and lake.ops.ledger.read().count() == 2


def test_replay_of_empty_lake_is_noop(lake):
    restore.replay_bronze(lake, TitleClassifier())
    assert restore.daily_inventory(lake).isEmpty()


def first_row_per_key(
    rows: list[dict], key_cols: list[str], order_cols: list[str]
) -> list[dict]:
    sorted_rows = sorted(
        rows, key=lambda row: [row[name] for name in order_cols], reverse=True
    )
    return list(
        {tuple(row[name] for name in key_cols): row for row in sorted_rows}.values()
    )


def round_price(price: float | None) -> Decimal | None:
    if price is not None and abs(price) < 1e16:
        return Decimal(repr(price)).quantize(Decimal("0.01"), ROUND_HALF_UP)


def test_replayed_lake_matches_collector_output(spark, odd_dir):
    quotes, bars, silver_filings, filing_facts = (
        run_named_sql(name, odd_dir)
        for name in (
            "collect_quotes",
            "flatten_daily_bars",
            "upsert_disclosure_silver",
            "collect_disclosures",
        )
    )
    bodies = {
        row["collection_id"]: ((row["response"] or {}).get("body") or "").lstrip()
        for row in brute_force.read_distinct_rows(odd_dir, "feed_payloads")
    }
    feed_items = [
        row._asdict()
        for row in brute_force.read_feed_items(odd_dir)
        if (body := bodies[row.collection_id]).startswith(("<?xml", "<rss"))
        and "<rss" in body
    ]
    latest_articles = {
        (row["source_feed"], row["published_date"], row["article_id"]): row
        for row in feed_items
    }
    collection_order = ["collected_at", "collection_id", "position"]
    valid_quotes = [row for row in quotes if row["stock_code"] is not None]
    valid_bars = [row for row in bars if round_price(row["close_price"]) is not None]
    quote_facts = first_row_per_key(
        valid_quotes, ["stock_code", "price_at"], ["collection_id"]
    )
    bar_facts = first_row_per_key(
        valid_bars, ["stock_code", "price_date"], collection_order
    )

    records_by_table_day = defaultdict(list)
    for table, rows, date_col, price_col in [
        ("silver_quotes", quotes, "price_date", None),
        ("silver_bars", bars, "price_date", None),
        ("silver_articles", latest_articles.values(), "published_date", None),
        ("silver_disclosures", silver_filings, "event_date", None),
        ("fact_stock_price", quote_facts, "price_date", "current_price"),
        ("fact_stock_price_daily", bar_facts, "price_date", "close_price"),
        (
            "fact_market_event",
            first_row_per_key(feed_items, ["article_id"], collection_order),
            "published_date",
            None,
        ),
        ("fact_market_event", filing_facts, "event_date", None),
    ]:
        for row in rows:
            record = (
                row["collection_id"],
                row.get("stock_code"),
                round_price(row.get(price_col)),
            )
            records_by_table_day[table, row[date_col]].append(record)
    expected = []
    for key, records in records_by_table_day.items():
        collection_ids, stock_codes, prices = (
            [v for v in column if v is not None] for column in zip(*records)
        )
        total = sum(prices) if prices else None
        expected.append(
            (*key, len(records), len(set(collection_ids)), len(set(stock_codes)), total)
        )
    assert_same_rows(loading.replay_bronze_to_mart(spark, odd_dir), expected)
