"""Tests for reading and auditing a landing folder by date partition. Payloads are synthetic."""

from datetime import timedelta
from pathlib import Path
from unittest.mock import Mock

import pytest

from tests.made_up import MONDAY, make_df, make_poll, values
from tests.test_landed_files import write_landing_file
from tickmart.cli import main
from tickmart.jobs import audit
from tickmart.sources import landed

DAYS = [MONDAY + timedelta(n) for n in range(6)]


def write_landing_poll(root: Path, day_index: int, content: str | None = None) -> str:
    collection_id = f"{DAYS[day_index]:%Y%m%d}T090000"
    folder = (
        root
        / f"source_feed=markets/collected_date={DAYS[day_index]}/collection_id={collection_id}"
    )
    write_landing_file(
        folder / "data.json",
        make_poll(collection_id, "09:00:00") if content is None else content,
    )
    return collection_id


def test_reader_lists_only_requested_date_partitions(spark, tmp_path):
    for day in DAYS:
        for collection_id, text in (("blank", ""), ("full", "{}")):
            collection_dir = f"collection_id={collection_id}"
            write_landing_file(
                tmp_path
                / f"calls/stock_code=007/collected_date={day}/{collection_dir}/data.json",
                text,
            )
            write_landing_file(
                tmp_path
                / f"pages/bgn_de=1/end_de={day:%Y%m%d}/{collection_dir}/page_no=1/data.json",
                text,
            )
    calls_df = landed.read_broker_files(
        spark, f"{tmp_path}/calls", [*DAYS[1:3], DAYS[1]]
    )
    assert values(calls_df, "stock_code", "collected_date", "payload") == [
        ("007", day, text) for day in DAYS[1:3] for text in ("", "{}")
    ]
    assert len([path for path in calls_df.inputFiles() if path.endswith(".json")]) == 4
    pages_df = landed.read_disclosure_files(spark, f"{tmp_path}/pages", DAYS[:1])
    assert values(pages_df, "collection_id") == ["blank", "full"]
    assert landed.read_broker_files(
        spark, f"{tmp_path}/calls", ["1999-01-01"]
    ).isEmpty()


def test_incremental_audit_lists_only_open_and_new_partitions(
    spark, lake, tmp_path, monkeypatch
):
    root = tmp_path / "feeds"
    reader_spy = Mock(wraps=landed.read_feed_texts)
    monkeypatch.setattr(landed, "read_feed_texts", reader_spy)
    monkeypatch.setattr(audit, "DAYS_PER_LISTING", 3)
    collection_ids = [
        write_landing_poll(root, 0, "{"),
        *(write_landing_poll(root, day_index) for day_index in (1, 2, 3)),
    ]
    with pytest.raises(SystemExit, match="bad_json"):
        main(["audit", "feeds", f"--lake={lake.root}", f"--landed={root}", "--new"])

    write_landing_poll(root, 3, "")
    collection_ids += [write_landing_poll(root, 4), f"{DAYS[5]:%Y%m%d}T090000"]
    expected_ids_df = make_df(
        spark,
        "collection_id STRING",
        [(collection_id,) for collection_id in collection_ids],
    )
    results_df = audit.check_feed_folder(
        lake, str(root), expected_ids_df, only_new=True
    )
    reasons = [None, "missing_or_empty", None, "missing_or_empty"]
    assert values(results_df, "collection_id", "reason") == list(
        zip(collection_ids[2:], reasons)
    )
    listed_days = [list(call.args[2]) for call in reader_spy.call_args_list]
    assert listed_days == [
        list(map(str, days)) for days in (DAYS[:3], DAYS[3:4], DAYS[2:5])
    ]
    assert values(lake.ops.check_results.read(), "collection_id") == collection_ids


def test_audit_interrupted_before_writing_results_records_no_progress(
    lake, tmp_path, monkeypatch
):
    for day_index in range(3):
        write_landing_poll(tmp_path / "feeds", day_index)
    monkeypatch.setattr(audit, "record_results", Mock(side_effect=InterruptedError))
    with pytest.raises(InterruptedError):
        audit.check_feed_folder(lake, f"{tmp_path}/feeds", only_new=True)
    assert not lake.ops.audit_progress.exists()


def test_many_polls_are_read_without_driver_side_file_index(
    spark, tmp_path, monkeypatch
):
    root = tmp_path / "feed polls"
    for i in range(40):
        feed = "007%2F가" if i % 2 else "__HIVE_DEFAULT_PARTITION__"
        folder = (
            root / f"source_feed={feed}/collected_date={MONDAY}/collection_id={i:03}"
        )
        write_landing_file(folder / "data.json", "{\n" * (i % 4))
    write_landing_file(root / "notes.txt", "not a poll")
    arrow_df = landed.read_feed_texts(spark, str(root))
    assert not [path for path in arrow_df.inputFiles() if path.endswith(".json")]

    monkeypatch.setattr(landed.files, "arrow_reaches", lambda uri: False)
    fallback_df = landed.read_feed_texts(spark, str(root))
    fallback_df = fallback_df.withColumn(
        "file_path", landed.listing.plain_uri("file_path")
    )
    assert arrow_df.count() == 40
    assert (
        arrow_df.orderBy("collection_id").collect()
        == fallback_df.orderBy("collection_id").collect()
    )
