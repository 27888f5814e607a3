"""Test named queries with no SQL equivalent against brute force, error bounds or held-out data."""

import json
import math
import re
import zlib
from collections import Counter, defaultdict
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.brute_force import FeedItem, read_distinct_rows
from tests.compare import assert_same_rows, run_named_sql
from tests.made_up import make_df
from tickmart.headlines.classifier import CLASSIFICATION_COLUMNS
from tickmart.headlines.matching import AliasMatcher
from tickmart.headlines.titles import with_standardized_title
from tickmart.headlines.vocabulary import suggest_aliases
from tickmart.plans import (
    bookkeeping,
    collection,
    insights,
    learning,
    loading,
    quality,
    streams,
)
from tickmart.plans.dataset import Dataset


def first_seen_by_article(articles) -> dict[str, FeedItem]:
    return {article.article_id: article for article in reversed(articles)}


@pytest.fixture(scope="module")
def seen(odd_dir):
    return brute_force.read_feed_items(odd_dir)


@pytest.fixture(scope="module")
def stored(odd_dir):
    rows = read_distinct_rows(odd_dir, "silver_articles")
    rows.sort(key=lambda row: (row["processed_at"], row["silver_path"]))
    return [FeedItem(*map(row.get, FeedItem._fields)) for row in rows]


@pytest.fixture(scope="module")
def verdicts(spark, odd_dir, seen, stored):
    """Map each title to its classification. The classifier itself is tested against SQL."""
    titles_df = make_df(
        spark, "title STRING", list({(row.title,) for row in seen + stored})
    )
    return {
        row.title: row
        for row in Dataset(spark, odd_dir).classifier().classify(titles_df).collect()
    }


def test_parse_feed_articles(spark, odd_dir, seen):
    articles_df = collection.parse_feed_articles(spark, odd_dir)
    assert articles_df.columns == list(FeedItem._fields)
    assert_same_rows(articles_df, seen)


def test_check_raw_feeds(spark, odd_dir):
    expected = []
    for poll in read_distinct_rows(odd_dir, "feed_payloads"):
        required_fields = {"collected_at": poll["collected_at"]}
        required_fields["response.body"] = (poll["response"] or {}).get("body")
        missing_fields = (
            ", ".join(name for name, value in required_fields.items() if not value)
            or None
        )
        channels = brute_force.parse_channels(poll)
        if channels is None:
            check_result = ("fail", "bad_xml", missing_fields, None, None)
        else:
            item_count = sum(
                len(brute_force.children(channel, "item")) for channel in channels[:1]
            )
            outcome = (
                ("fail", "incomplete")
                if missing_fields or not item_count
                else ("pass", None)
            )
            check_result = (*outcome, missing_fields, bool(channels), item_count)
        expected.append((poll["collection_id"], *check_result))
    assert_same_rows(quality.check_raw_feeds(spark, odd_dir), expected)


def test_collect_news(spark, odd_dir, seen, stored, verdicts):
    existing, incoming = (
        {(row.source_feed, row.published_date, row.article_id): row for row in rows}
        for rows in (stored, seen)
    )
    expected = [
        (
            *key,
            row.collection_id,
            *row[4:10],
            row.collected_at,
            *[verdicts[row.title][name] for name in CLASSIFICATION_COLUMNS],
            (
                "kept"
                if key not in incoming
                else "replaced" if key in existing else "inserted"
            ),
        )
        for key, row in (existing | incoming).items()
    ]
    assert_same_rows(collection.collect_news(spark, odd_dir), expected)


def test_stream_news_events(spark, odd_dir, seen, verdicts):
    expected = []
    for article_id, row in first_seen_by_article(seen).items():
        classified = verdicts[row.title]
        event = (
            f"news_rss:{article_id}",
            row.published_at,
            classified.standardized_title,
            row.article_url,
        )
        labels = (
            classified.impact_scope,
            classified.driver_category,
            classified.impact_direction,
        )
        expected.append(
            (*event, row.source_feed, row.collection_id, row.collected_at, *labels)
        )
    assert_same_rows(streams.stream_news_events(spark, odd_dir), expected)


def test_stream_feeds_to_mart(spark, odd_dir, seen, verdicts):
    first_seen = first_seen_by_article(seen)
    rows_by_file = defaultdict(list)
    expected = []
    for row in seen:
        rows_by_file[row.source_feed, row.published_date, row.article_id].append(row)
    for key, rows in rows_by_file.items():
        latest = rows[-1]
        earliest = first_seen[rows[0].article_id]
        classified = verdicts[earliest.title]
        collection_ids = {row.collection_id for row in rows}
        file_metadata = (latest.collection_id, latest.title, len(collection_ids), 1)
        event = (
            f"news_rss:{earliest.article_id}",
            earliest.collection_id,
            earliest.published_at,
        )
        labels = (
            classified.impact_scope,
            classified.driver_category,
            classified.impact_direction,
        )
        expected.append(
            (*key, *file_metadata, *event, classified.standardized_title, *labels)
        )
    assert_same_rows(streams.stream_feeds_to_mart(spark, odd_dir), expected)


def test_news_raw_to_serving(spark, odd_dir, seen, stored, verdicts):
    existing = first_seen_by_article(stored)
    rows_by_scope = defaultdict(list)
    expected = []
    for row in (first_seen_by_article(seen) | existing).values():
        rows_by_scope[verdicts[row.title].impact_scope].append(row)
    for scope, rows in rows_by_scope.items():
        totals = (len(rows), sum(row.article_id not in existing for row in rows))
        rows.sort(key=lambda row: (row.published_at, row.article_id), reverse=True)
        for rank, row in enumerate(rows[:20], 1):
            classified = verdicts[row.title]
            display_fields = (
                classified.standardized_title,
                classified.driver_category,
                classified.impact_direction,
            )
            expected.append(
                (
                    scope,
                    rank,
                    f"news_rss:{row.article_id}",
                    row.published_at,
                    *display_fields,
                    *totals,
                )
            )
    assert_same_rows(loading.news_raw_to_serving(spark, odd_dir), expected)


def test_feed_poll_novelty(spark, odd_dir, seen):
    ids_by_poll = defaultdict(set)
    known_ids = defaultdict(set)
    last_polled_at = {}
    expected = []
    for row in seen:
        ids_by_poll[row.collection_id, row.source_feed, row.collected_at].add(
            row.article_id
        )
    for (collection_id, feed, collected_at), article_ids in ids_by_poll.items():
        new_ids = article_ids - known_ids[feed]
        has_possible_gap = feed in last_polled_at and new_ids == article_ids
        expected.append(
            (
                collection_id,
                feed,
                collected_at,
                last_polled_at.get(feed),
                len(article_ids),
                len(new_ids),
                has_possible_gap,
            )
        )
        known_ids[feed] |= article_ids
        last_polled_at[feed] = collected_at
    assert_same_rows(bookkeeping.feed_poll_novelty(spark, odd_dir), expected)


def test_article_revisions(spark, odd_dir, seen):
    histories, expected = defaultdict(list), []
    for row in seen:
        histories[row.source_feed, row.article_id].append(row)
    for article_key, history in histories.items():
        changes = [
            (new.collection_id, new.collected_at, old.title, new.title)
            + (old.published_at, new.published_at)
            for old, new in pairwise(history)
            if (old.title, old.published_at) != (new.title, new.published_at)
        ]
        expected += [
            (*article_key, revision, *change)
            for revision, change in enumerate(changes, 1)
        ]
    assert expected
    assert_same_rows(bookkeeping.article_revisions(spark, odd_dir), expected)


def flatten_json(value, path=()) -> dict:
    if isinstance(value, dict) and value:
        return {
            leaf_path: leaf
            for key in value
            for leaf_path, leaf in flatten_json(value[key], (*path, key)).items()
        }
    return {} if value is None else {path: value}


def test_redaction_modifies_only_secret_fields(spark, odd_dir):
    originals = {
        ("broker", row["collection_id"], 1): document
        for row in read_distinct_rows(odd_dir, "broker_payloads")
        if (document := brute_force.parse_json_object(row["payload"])) is not None
    } | {
        ("disclosure", row["collection_id"], row["page_no"]): row["request"]
        for row in read_distinct_rows(odd_dir, "disclosure_pages")
    }
    masks = dict.fromkeys(["appkey", "appsecret", "crtfc_key"], "***redacted***")
    masks["Authorization"] = "Bearer ***redacted***"
    rows = collection.redact_payload_secrets(spark, odd_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(originals)
    for row in rows:
        original = flatten_json(originals[row[:3]])
        expected = {
            path: masks.get(path[-1], leaf)
            for path, leaf in original.items()
            if path[-1] != "access_token"
        }
        assert flatten_json(json.loads(row.redacted_json or "null")) == expected
        assert row.changed_count == sum(
            expected.get(path) != leaf for path, leaf in original.items()
        )
    assert any(row.changed_count for row in rows)


def test_assign_collection_ids(spark, odd_dir):
    expected = [
        (row["collection_id"], collected_at, bool(document.get("collection_id")))
        for row in read_distinct_rows(odd_dir, "broker_payloads")
        if (document := brute_force.parse_json_object(row["payload"]))
        and (
            collected_at := brute_force.parse_naive_datetime(
                document.get("collected_at")
            )
        )
    ]
    ids_df = collection.assign_collection_ids(spark, odd_dir)
    assert_same_rows(ids_df.drop("stable_id"), expected)
    rows = ids_df.collect()
    for row in rows:
        assert re.fullmatch(
            f"{row.collected_at:%Y%m%dT%H%M%S}_[0-9a-f]{{8}}", row.stable_id
        )
    assert len({row.stable_id[-8:] for row in rows}) == len(rows)
    assert_same_rows(collection.assign_collection_ids(spark, odd_dir), rows)


def test_mention_graph_rank(spark, odd_dir):
    article_id_by_path = {
        row["silver_path"]: row["article_id"]
        for row in run_named_sql("classified_articles", odd_dir)
    }
    edges = [
        (("article", article_id_by_path[hit["silver_path"]]), ("entity", hit["alias"]))
        for hit in run_named_sql("match_title_aliases", odd_dir)
        if hit["silver_path"] in article_id_by_path
    ] + [
        (("entity", row["alias"]), (row["kind"], row["target"]))
        for row in run_named_sql("graph_alias_map", odd_dir)
    ]
    expected = [
        (*node, *rank) for node, rank in brute_force.pagerank(edges, 20).items()
    ]
    assert_same_rows(insights.mention_graph_rank(spark, odd_dir), expected)


def test_load_delay_quantile_rank_error_is_within_half_a_percent(spark, odd_dir):
    listings = sorted(
        run_named_sql("file_listings", odd_dir), key=lambda row: row["created_at"]
    )
    delays = defaultdict(list)
    for row in {
        (row["source"], row["silver_path"]): row for row in reversed(listings)
    }.values():
        if row["loaded_at"]:
            delay = (row["loaded_at"] - row["created_at"]).total_seconds()
            delays[row["source"], row["created_at"].date()].append(delay)
    rows = bookkeeping.approx_load_delay(spark, odd_dir).collect()
    assert len(rows) == len(delays)
    for row in rows:
        exact_delays = sorted(delays[row.source, row.listed_date])
        assert (row.file_count, row.max_seconds) == (
            len(exact_delays),
            exact_delays[-1],
        )
        for percentile in (50, 95, 99):
            min_rank = max(math.floor((percentile - 0.5) / 100 * len(exact_delays)), 1)
            max_rank = min(
                math.ceil((percentile + 0.5) / 100 * len(exact_delays)) + 1,
                len(exact_delays),
            )
            assert (
                exact_delays[min_rank - 1]
                <= row[f"p{percentile}_seconds"]
                <= exact_delays[max_rank - 1]
            )


def test_distinct_file_estimates_are_within_five_percent(spark, odd_dir):
    path_lists = defaultdict(list)
    cumulative_paths = defaultdict(set)
    for row in read_distinct_rows(odd_dir, "silver_manifests"):
        path_lists[row["source"], row["created_date"]].append(row["silver_paths"] or [])
    rows = sorted(bookkeeping.approx_distinct_files(spark, odd_dir).collect())
    assert [row[:2] for row in rows] == sorted(path_lists)
    for row in rows:
        paths = [
            path
            for manifest_paths in path_lists[row[:2]]
            for path in manifest_paths
            if path is not None
        ]
        cumulative_paths[row.source].update(paths)
        assert (row.manifest_count, row.listing_count) == (
            len(path_lists[row[:2]]),
            len(paths),
        )
        assert row.distinct_files == pytest.approx(len(set(paths)), rel=0.05)
        assert row.distinct_files_to_date == pytest.approx(
            len(cumulative_paths[row.source]), rel=0.05
        )


def test_unmapped_terms(spark, odd_dir):
    unmapped_paths = {
        row["silver_path"] for row in read_distinct_rows(odd_dir, "silver_articles")
    }
    unmapped_paths -= {
        hit["silver_path"] for hit in run_named_sql("match_title_aliases", odd_dir)
    }
    titles = [
        row
        for row in run_named_sql("clean_titles", odd_dir)
        if row["silver_path"] in unmapped_paths
    ]
    token_counts = Counter(token for row in titles for token in set(row["tokens"]))
    expected = [
        (*entry, len(titles))
        for entry in token_counts.items()
        if entry[1] * 100 >= len(titles)
    ]
    assert_same_rows(learning.approx_unmapped_terms(spark, odd_dir), expected)


def test_suggest_aliases_recovers_held_out_aliases(spark, data_root):
    dataset = Dataset(spark, str(data_root / "sf0.1"))
    aliases_df = dataset.graph().aliases()
    ground_truth = {(row.kind, row.alias): row.target for row in aliases_df.collect()}
    held_out = [
        alias for _, alias in ground_truth if zlib.crc32(alias.encode()) % 5 == 1
    ]
    matcher = AliasMatcher(aliases_df.filter(~F.col("alias").isin(held_out)))
    titles_df = matcher.with_hits(with_standardized_title(dataset["silver_articles"]))
    recovered = [
        row for row in suggest_aliases(titles_df).collect() if row.alias in held_out
    ]
    correct = [
        row
        for row in recovered
        if ground_truth.get((row.kind, row.alias)) == row.target
    ]
    assert len(correct) >= 0.4 * len(held_out)
    assert len(correct) >= 0.8 * len(recovered)


def test_suggestions_exclude_existing_graph_aliases(spark, odd_dir):
    suggested = {
        row.alias for row in learning.suggest_graph_aliases(spark, odd_dir).collect()
    }
    assert suggested
    assert suggested.isdisjoint(
        row["alias"] for row in run_named_sql("graph_alias_map", odd_dir)
    )


@pytest.mark.parametrize(
    "query, scale, floor",
    [
        (learning.learn_title_direction, "sf0.1", 0.72),
        (learning.learn_title_scope, "sf0.1", 0.58),
        (learning.learn_title_driver, "sf0.1", 0.62),
        (learning.learn_title_direction, "sf0.01", 0.45),
        (learning.learn_title_driver, "sf0.01", 0.3),
    ],
)
def test_models_meet_minimum_accuracy_on_held_out_graph_articles(
    spark, data_root, query, scale, floor
):
    rows = query(spark, str(data_root / scale)).collect()
    training_labels = {row.expected for row in rows if row.origin == "silver"} - {None}
    held_out = [row for row in rows if row.origin == "graph" and row.expected]
    assert {row.predicted for row in rows} <= training_labels
    assert len({row[:2] for row in rows}) == len(rows)
    assert sum(row.predicted == row.expected for row in held_out) >= floor * len(
        held_out
    )
