"""Tests for reading landing zone files, both directly and through the CLI.

All payloads and keys are synthetic.
"""

import json
from datetime import timedelta
from pathlib import Path

import pytest

from tests.made_up import (
    MONDAY,
    at,
    make_filing,
    make_df,
    make_rss_item,
    make_disclosure_page,
    make_poll,
    make_quote,
    make_quote_document,
    values,
)
from tickmart.cli import main
from tickmart.functions.clock import to_seoul_time
from tickmart.jobs import audit
from tickmart.operators import broker, checks, disclosures, feeds, monitoring
from tickmart.sources import foreign, landed


def write_landing_file(path: Path, content: dict | str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        content if isinstance(content, str) else json.dumps(content, indent=2)
    )


def write_landing_quote(root: Path, collection_id: str, content: dict | str) -> None:
    partition_path = (
        f"stock_code=000100/collected_date={MONDAY}/collection_id={collection_id}"
    )
    write_landing_file(root / partition_path / "data.json", content)


def test_read_broker_files_preserves_leading_zeros_and_full_payload(spark, tmp_path):
    write_landing_quote(tmp_path, "a", make_quote_document("a"))
    (row,) = landed.read_broker_files(spark, str(tmp_path)).collect()
    assert row[:3] == ("a", "000100", MONDAY)
    assert json.loads(row.payload) == make_quote_document("a")


def test_malformed_feed_file_keeps_collection_id(spark, tmp_path):
    date_dir = tmp_path / f"source_feed=markets/collected_date={MONDAY}"
    write_landing_file(
        date_dir / "collection_id=a/data.json",
        make_poll("a", "09:00:00", make_rss_item("1")),
    )
    write_landing_file(date_dir / "collection_id=b/data.json", "{")
    polls_df = landed.read_feed_files(spark, str(tmp_path))
    assert values(polls_df, "collection_id", "response.status_code") == [
        ("a", 200),
        ("b", None),
    ]
    assert values(
        feeds.get_article_observations(feeds.parse_polls(polls_df)), "article_id"
    ) == ["1"]


def test_empty_file_fails_bronze_check(spark, tmp_path):
    write_landing_quote(tmp_path, "a b+c", make_quote_document("a b+c"))
    write_landing_quote(tmp_path, "no bytes", "")
    payloads_df = landed.read_broker_files(spark, str(tmp_path))
    checked_df = checks.check_bronze_records(broker.parse_payloads(payloads_df))
    assert values(checked_df, "collection_id", "polled_code", "reason") == [
        ("a b+c", "000100", None),
        ("no bytes", "000100", "missing_or_empty"),
    ]


def test_empty_files_are_detected_without_collecting_all_paths(
    spark, tmp_path, monkeypatch
):
    def fail_on_full_listing(*args, **kwargs):
        raise AssertionError("the list of all files was asked for")

    monkeypatch.setattr(type(spark.range(0)), "inputFiles", fail_on_full_listing)
    monkeypatch.setattr(type(spark.read), "load", fail_on_full_listing)
    days = [MONDAY + timedelta(n) for n in range(3)]
    contents = {"blank": "", "full": "{}"}
    polls = [
        (feed, day, *content)
        for feed in "ab"
        for day in days
        for content in contents.items()
    ]
    for feed, day, collection_id, text in polls:
        partition_dir = (
            tmp_path
            / f"source_feed={feed}/collected_date={day}/collection_id={collection_id}"
        )
        write_landing_file(partition_dir / "data.json", text)
        for hidden_file in (
            "_SUCCESS",
            ".draft",
            "_temporary/data.json",
            "data.json._COPYING_",
        ):
            write_landing_file(partition_dir / hidden_file, "")
    texts_df = landed.read_feed_texts(spark, str(tmp_path))
    assert (
        values(texts_df, "source_feed", "collected_date", "collection_id", "text")
        == polls
    )


def test_empty_file_detection_matches_on_local_and_hadoop_filesystems(spark, tmp_path):
    for collection_id in ("a b+c", "d%3Ae", "가#[1]"):
        write_landing_quote(tmp_path / "my zone", collection_id, "")
    write_landing_quote(tmp_path / "my zone", "full", "{}")
    mount_key = "fs.viewfs.mounttable.landed.link./in"
    spark._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    empty_files = []
    for base_uri in (tmp_path.as_uri(), "viewfs://landed/in"):
        payloads_df = landed.read_broker_files(spark, f"{base_uri}/my zone").filter(
            "payload = ''"
        )
        rows = values(payloads_df, "collection_id", "file_path")
        empty_files.append(
            {collection_id: path.removeprefix(base_uri) for collection_id, path in rows}
        )
    assert empty_files[0] == empty_files[1]
    assert sorted(empty_files[0]) == ["a b+c", "d:e", "가#[1]"]


def test_read_disclosure_files_keeps_empty_page_and_skips_empty_manifest(
    spark, tmp_path
):
    collection_dir = tmp_path / "bgn_de=20250330/end_de=20250331/collection_id=a"
    write_landing_file(collection_dir / "manifest.json", "")
    write_landing_file(collection_dir / "page_no=0002/data.json", "")
    pages_df = landed.read_disclosure_files(spark, str(tmp_path))
    assert values(pages_df, "collection_id", "page_no") == [("a", 2)]


def test_feed_with_mismatched_collection_id_fails_bronze_check(spark, tmp_path):
    date_dir = tmp_path / f"source_feed=markets/collected_date={MONDAY}"
    for partition_value in "ab":
        write_landing_file(
            date_dir / f"collection_id={partition_value}/data.json",
            make_poll("b", "09:00:00", make_rss_item("1")),
        )
    parsed_df = feeds.parse_polls(landed.read_feed_files(spark, str(tmp_path)))
    assert values(
        checks.check_bronze_feed_records(parsed_df), "collection_id", "reason"
    ) == [
        ("a", "id_mismatch"),
        ("b", None),
    ]


def test_check_feed_folder_validates_file_contents_and_collection_ids(
    spark, lake, tmp_path
):
    def make_poll_json(collection_id, **kwargs):
        return json.dumps(make_poll(collection_id, "09:00:00", **kwargs))

    contents = {
        "any root": make_poll_json("any root", body="<html/>"),
        "cut": make_poll_json("cut")[:-1],
        "list": "[]",
        "misfiled": make_poll_json("other"),
        "no body": '{"collection_id": 7}',
        "no%3Abytes": "",
        "open tag": make_poll_json("other", body="<rss>"),
        "twice": make_poll_json("twice"),
    }
    date_dir = tmp_path / f"feeds/source_feed=markets/collected_date={MONDAY}"
    for partition_value, text in contents.items():
        write_landing_file(
            date_dir / f"collection_id={partition_value}/data.json", text
        )
    write_landing_file(
        date_dir / "collection_id=twice/retry.json", make_poll_json("twice") * 2
    )
    expected_ids_df = make_df(
        spark, "collection_id STRING", [("absent",), ("absent",), ("no:bytes",)]
    )
    results_df = audit.check_feed_folder(lake, f"{tmp_path}/feeds", expected_ids_df)
    flagged_df = results_df.selectExpr("*", "error <> '' AS explained")
    assert values(
        flagged_df, "collection_id", "reason", "found_collection_id", "explained"
    ) == [
        ("absent", "missing_or_empty", None, None),
        ("any root", None, "any root", None),
        ("cut", "bad_json", None, True),
        ("list", "bad_json", None, True),
        ("misfiled", "id_mismatch", "other", None),
        ("no body", "bad_xml", "7", True),
        ("no:bytes", "missing_or_empty", None, None),
        ("open tag", "bad_xml", "other", True),
        ("twice", "bad_json", None, True),
    ]
    details_by_id = dict(
        values(lake.ops.check_results.read(), "collection_id", "details")
    )
    assert "Expecting" in json.loads(details_by_id["cut"])["error"]
    assert json.loads(details_by_id["twice"])["file_path"].endswith(
        "collection_id=twice/retry.json"
    )
    assert all("file_path" in details for details in details_by_id.values())


def test_empty_feed_folder_reports_expected_files_as_missing(spark, lake, tmp_path):
    (tmp_path / "feeds").mkdir()
    expected_ids_df = make_df(spark, "collection_id STRING", [("a",)])
    results_df = audit.check_feed_folder(lake, f"{tmp_path}/feeds", expected_ids_df)
    assert values(results_df, "collection_id", "reason") == [("a", "missing_or_empty")]


def test_audit_command_persists_results_before_failing(lake, tmp_path):
    for collection_id, content in {
        "a": make_quote_document("a"),
        "b": "",
        "c": "{",
    }.items():
        write_landing_quote(tmp_path / "landed", collection_id, content)
    with pytest.raises(
        SystemExit, match="check_name=broker_file message=failed: missing_or_empty"
    ):
        main(["audit", "broker", f"--lake={lake.root}", f"--landed={tmp_path}/landed"])
    results_df = lake.ops.check_results.read().selectExpr(
        "*", "details LIKE '%Expecting%' AS told"
    )
    assert values(results_df, "collection_id", "status", "told") == [
        ("a", "pass", False),
        ("b", "fail", False),
        ("c", "fail", True),
    ]


def test_read_silver_files_parses_string_timestamps_and_dates(spark, tmp_path):
    rows = [(f"{MONDAY}T09:00:00.5+09:00", str(MONDAY), 1.0), ("junk", None, 2.0)]
    source_df = make_df(
        spark, "price_at STRING, price_date STRING, current_price DOUBLE", rows
    )
    source_df.write.parquet(f"{tmp_path}/x")
    silver_df = foreign.read_silver_files(spark, "silver_quotes", [str(tmp_path)])
    assert values(silver_df, "price_at", "price_date") == [
        (None, None),
        (at("09:00:00.5"), MONDAY),
    ]


def test_read_disclosure_files_reads_pages_and_skips_manifest(spark, tmp_path):
    collection_dir = tmp_path / "bgn_de=20250330/end_de=20250331/collection_id=a"
    write_landing_file(collection_dir / "manifest.json", {"total_page": 2})
    write_landing_file(
        collection_dir / "page_no=0002/data.json",
        make_disclosure_page("a", make_filing("1")),
    )
    pages_df = landed.read_disclosure_files(spark, str(tmp_path))
    assert values(disclosures.filings(pages_df), "page_no", "disclosure_id") == [
        (2, "1")
    ]


def test_read_manifest_files(spark, tmp_path):
    content = {"created_at": f"{MONDAY}T09:00:00+09:00", "silver_paths": ["x"]}
    write_landing_file(
        tmp_path
        / f"source=news_rss/created_date={MONDAY}/collection_id=a/manifest.json",
        content,
    )
    (row,) = landed.read_manifest_files(spark, str(tmp_path)).collect()
    assert tuple(row) == ("a", "news_rss", MONDAY, at("09:00"), ["x"])


def test_read_quality_files_searches_recursively(spark, tmp_path):
    write_landing_file(
        tmp_path / "a/b/c.json",
        {"status": "pass", "checked_at": f"{MONDAY}T09:00:00+09:00"},
    )
    write_landing_file(tmp_path / "broken.json", "{")
    results_df = landed.read_quality_files(spark, str(tmp_path))
    assert values(monitoring.current_results(results_df), "status") == ["pass"]
    assert abs(results_df.first().written_at - to_seoul_time()) < timedelta(minutes=5)


def test_read_silver_files_adds_source_file_path(spark, tmp_path):
    quotes_df = make_df(spark, "silver_quotes", [make_quote("", "09:00")])
    quotes_df.drop("silver_path").write.parquet(f"{tmp_path}/x")
    (path,) = values(
        foreign.read_silver_files(spark, "silver_quotes", [str(tmp_path)]),
        "silver_path",
    )
    assert f"{tmp_path}/x/part-" in path


def test_cli_end_to_end_from_landing_zone_to_price_output(spark, tmp_path, capsys):
    landing_dir = tmp_path / "landed"
    lake_arg = f"--lake={tmp_path}/lake"
    write_landing_quote(landing_dir, "a", make_quote_document("a", stck_prpr="123"))
    write_landing_quote(landing_dir, "cut", "{")
    with pytest.raises(SystemExit, match="1 rows failed"):
        main(
            [
                "collect",
                "quotes",
                lake_arg,
                f"--data={tmp_path}",
                f"--landed={landing_dir}",
            ]
        )
    main(["load", lake_arg])
    main(["prices", lake_arg, f"--out={tmp_path}/answer"])
    assert values(spark.read.json(f"{tmp_path}/answer/stocks"), "last_close_price") == [
        123.0
    ]
    main(["latest", lake_arg, f"--out={tmp_path}/front"])
    assert values(spark.read.json(f"{tmp_path}/front"), "close_price") == [123.0]
    main(["repair", lake_arg])
    assert "0 manifests added" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="quality_failure"):
        main(["health", lake_arg])
    assert "broker_quote/raw: fail=1, pass=1" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="unknown source"):
        main(["recover", "weather", lake_arg])


def test_cli_lists_and_runs_named_query(spark, sample_dir, capsys):
    main(["list"])
    assert "latest_prices" in capsys.readouterr().out
    main(["query", "latest_prices", f"--data={sample_dir}"])
    assert "close_price" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="PATH_NOT_FOUND"):
        main(["query", "latest_prices", f"--data={sample_dir}/nowhere"])
