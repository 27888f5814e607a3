"""Tests for the collection jobs. All payloads, keys and tokens are synthetic."""

import json
from datetime import date
from pathlib import Path

import pytest

from tests.made_up import (
    at,
    make_daily_document,
    make_df,
    make_rss_item,
    make_disclosure_page,
    payload,
    make_poll,
    make_quote_document,
    values,
)
from tickmart.functions.clock import to_seoul_time
from tickmart.jobs.landing import archive_masked, route_responses
from tickmart.operators import broker, checks, disclosures, feeds
from tickmart.operators.redaction import MASK, mask_broker_payloads


def read_stored_text(folder: str) -> str:
    return "".join(path.read_text() for path in Path(folder).rglob("part-*.json"))


def collect_tables(*tables) -> list:
    return [sorted(table.read().collect(), key=str) for table in tables]


def test_raw_check_reports_missing_fields(spark):
    malformed_docs = [
        make_quote_document("empty_stock") | {"stock": {}, "collected_at": ""},
        make_quote_document("junk_stock", stck_prpr=" ") | {"stock": "junk"},
        make_quote_document("no_output")
        | {"response": {"body": {"rt_cd": 1, "output": []}}},
        make_quote_document("no_low", stck_lwpr=None),
    ]
    parsed_df = broker.parse_payloads(
        make_df(spark, "broker_payloads", [payload(doc) for doc in malformed_docs])
    )
    assert values(
        checks.raw_quotes(parsed_df), "collection_id", "reason", "missing_fields"
    ) == [
        ("empty_stock", "missing_fields", "collected_at, stock"),
        ("junk_stock", None, None),
        ("no_low", "missing_fields", "response.body.output.stck_lwpr"),
        ("no_output", "bad_status", "response.body.output"),
    ]
    assert values(broker.validate_quotes(parsed_df), "outcome") == [
        *["failed_check"] * 3,
        "unreadable",
    ]


def test_feed_bodies_must_be_strictly_well_formed(spark):
    valid_xml = f"<rss><channel>{make_rss_item('1')}</channel></rss>"
    bodies = {
        "tail": valid_xml + "junk",
        "twice": valid_xml + valid_xml,
        "entity": valid_xml.replace("제목", "&nbsp;"),
        "upper": valid_xml.replace("channel", "Channel"),
        "cdata": f"<a><channel><![CDATA[{make_rss_item('1')}]]></channel><channel><item/></channel></a>",
        "declared": '<?xml version="1.0" encoding="EUC-KR"?>' + valid_xml,
    }
    polls = [make_poll(name, "09:00:00", body=body) for name, body in bodies.items()]
    checked_df = checks.raw_feeds(
        feeds.parse_polls(make_df(spark, "feed_payloads", polls))
    )
    assert values(
        checked_df, "collection_id", "reason", "has_channel", "item_count"
    ) == [
        ("cdata", "incomplete", True, 0),
        ("declared", None, True, 1),
        ("entity", "bad_xml", None, None),
        ("tail", "bad_xml", None, None),
        ("twice", "bad_xml", None, None),
        ("upper", "incomplete", False, 0),
    ]


def test_missing_article_id_falls_back_to_link_or_collection_id(spark):
    item_with_link = make_rss_item(" ").replace(
        "<title>", "<link> http://a/b// </link><title>"
    )
    polls_df = make_df(
        spark,
        "feed_payloads",
        [
            make_poll(
                "p", "09:00:00", item_with_link, make_rss_item("", "<![CDATA[&lt;]]>")
            )
        ],
    )
    assert values(
        feeds.get_article_observations(feeds.parse_polls(polls_df)),
        "position",
        "article_id",
        "title",
    ) == [
        (1, "b", "제목"),
        (2, "collection_p", "&lt;"),
    ]


def test_page_requests(spark):
    expected_pages = [
        make_disclosure_page("a", total_page=3),
        make_disclosure_page("a", page_no=2, status="020"),
        make_disclosure_page("a", page_no=3),
    ]
    other_pages = [
        make_disclosure_page("a", page_no=4),
        make_disclosure_page("b", total_page=None),
        make_disclosure_page("c", status="020"),
    ]
    pages_df = make_df(spark, "disclosure_pages", expected_pages + other_pages)
    requests_df = disclosures.build_page_requests(
        disclosures.build_page_manifests(pages_df), pages_df
    )
    assert values(
        requests_df, "collection_id", "page_no", "page_count", "is_collected"
    ) == [
        ("a", 1, "100", True),
        ("a", 2, "100", False),
        ("a", 3, "100", True),
        ("b", 1, "100", True),
    ]


def test_masking_preserves_unknown_fields_and_is_idempotent(spark):
    def make_document(app_key, token_fields):
        return {
            "extra": [1, {"deep": None}, '가"\n', 0.1, 10**20],
            "request": {
                "headers": {"appkey": app_key, "appsecret": None, "Accept": "x"}
            },
            "authentication": {
                "request": "odd",
                "response": {"body": {"expires_in": 9} | token_fields},
            },
        }

    def mask(df):
        return mask_broker_payloads(broker.parse_payloads(df))

    unmasked_doc = make_document(
        "made-up-key", {"access_token": "made-up-token", "refresh": None}
    )
    masked_df = mask(make_df(spark, "broker_payloads", [payload(unmasked_doc, "a")]))
    (first_pass,), (second_pass,) = masked_df.collect(), mask(masked_df).collect()
    assert json.loads(first_pass.payload) == make_document(MASK, {})
    assert (
        first_pass.changed_count,
        second_pass.changed_count,
        second_pass.payload,
    ) == (3, 0, first_pass.payload)


@pytest.mark.parametrize(
    "text",
    [
        '{"authentication":{"response":{"body":{"refresh":"made-up"},"body":{"token_type":"B"}}}}',
        '{"authentication":{"response":{"body":{"refresh":"made-up"}}},"authentication":null}',
        r'{"\u0061uthentication":{"response":{"body":{"refresh":"made-up"}}},"authentication":1}',
        r'{"request":{"headers":{"\u0061ppkey":"made-up"},"headers":{}}}',
        '{"authentication":{"request":[[1]],"response":{"body":{"refresh":"made-up"}}}}',
        '{"request":{"headers":{"appkey":{"nested":"made-up"},"appsecret":"***redacted***"}}}',
    ],
)
def test_masking_handles_duplicate_keys_escaped_keys_and_unexpected_types(spark, text):
    parsed_df = broker.parse_payloads(
        make_df(spark, "broker_payloads", [payload(text, "a")])
    )
    masked_row = mask_broker_payloads(parsed_df).first()
    assert "made-up" not in masked_row.payload and json.loads(masked_row.payload)
    assert masked_row.changed_count == 1


def test_unmaskable_payload_is_quarantined_without_content(spark, lake):
    truncated_payload = payload(json.dumps(make_quote_document("cut"))[:-9], "cut")
    payloads_df = make_df(
        spark,
        "broker_payloads",
        [truncated_payload, payload(make_quote_document("whole"))],
    )
    archive_masked(
        lake,
        payloads_df,
        make_df(spark, "disclosure_pages", [make_disclosure_page("list")]),
    )
    assert values(lake.bronze.masked_copies.read(), "collection_id") == [
        "list",
        "whole",
    ]
    assert values(lake.ops.quarantine.read(), "collection_id", "content") == [
        ("cut", None)
    ]
    assert "made-up-key" not in read_stored_text(lake.root)


def test_routing_writes_one_table_per_kind_and_quarantines_original_content(
    spark, lake
):
    broker_payloads = [
        payload(make_quote_document("q")),
        payload(make_daily_document("d", [])),
        payload("[]", "x"),
    ]
    polls = [make_poll("f", "09:00:00"), make_poll("html", "09:00:00", body="<html/>")]
    route_responses(
        lake,
        make_df(spark, "broker_payloads", broker_payloads),
        make_df(spark, "feed_payloads", polls),
        make_df(spark, "disclosure_pages", [make_disclosure_page("p")]),
    )
    bronze = lake.bronze
    tables = (bronze.quotes, bronze.daily, bronze.feeds, bronze.disclosures)
    assert [values(table.read(), "collection_id") for table in tables] == [
        ["q"],
        ["d"],
        ["f"],
        ["p"],
    ]
    quarantined = dict(values(lake.ops.quarantine.read(), "kind", "content"))
    assert quarantined["unknown"] == "[]"
    assert json.loads(quarantined["feed"])["response"]["body"] == "<html/>"


def test_routing_does_not_leak_credentials_to_checkpoint_dir(spark, lake):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_dirs = set(checkpoint_dir.iterdir())
    route_responses(
        lake,
        make_df(spark, "broker_payloads", [payload('{"appkey": "made-up-key', "cut")]),
        make_df(spark, "feed_payloads", []),
        make_df(
            spark, "disclosure_pages", [make_disclosure_page("refused", status="020")]
        ),
    )
    leftover_rows = [
        spark.read.parquet(str(folder)).collect()
        for folder in set(checkpoint_dir.iterdir()) - existing_dirs
    ]
    assert leftover_rows and "made-up-key" not in str(leftover_rows)
