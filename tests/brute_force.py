"""Brute-force reference implementations for logic that SQL cannot express.

These use different parsers from the library under test.
"""

import json
from collections import defaultdict
from contextlib import suppress
from datetime import date, datetime
from email.utils import parsedate_to_datetime
from typing import NamedTuple
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pyarrow.parquet as pq


class FeedItem(NamedTuple):
    collection_id: str
    position: int
    source_feed: str
    article_id: str
    article_url: str | None
    title: str | None
    description: str | None
    author: str | None
    category_names: list[str] | None
    published_at: datetime
    published_date: date
    collected_at: datetime


def read_distinct_rows(data_dir: str, table: str) -> list[dict]:
    rows = pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    return list({repr(row): row for row in rows}.values())


def parse_json_object(text: str | None) -> dict | None:
    with suppress(TypeError, ValueError):
        value = json.loads(text)
        return value if isinstance(value, dict) else None


def parse_naive_datetime(text: str | None) -> datetime | None:
    with suppress(TypeError, ValueError):
        return datetime.fromisoformat(text).replace(tzinfo=None)


def parse_channels(poll: dict) -> list | None:
    """Return the channel elements of a poll's response body, or None if it is not valid XML."""
    with suppress(ExpatError):
        body = (poll["response"] or {}).get("body") or ""
        return children(minidom.parseString(body).documentElement, "channel")


def children(element, tag: str) -> list:
    return [node for node in element.childNodes if node.nodeName == tag]


def read_feed_items(data_dir: str) -> list[FeedItem]:
    """Return items with a valid publication date from all parseable polls, in collection order."""
    feed_items = []
    for poll in read_distinct_rows(data_dir, "feed_payloads"):
        channels = parse_channels(poll)
        if channels and parse_naive_datetime(poll["collected_at"]):
            for position, item in enumerate(children(channels[0], "item"), 1):
                with suppress(ValueError):
                    feed_items.append(_parse_feed_item(poll, position, item))
    return sorted(
        feed_items, key=lambda row: (row.collected_at, row.collection_id, row.position)
    )


def _parse_feed_item(poll: dict, position: int, item) -> FeedItem:
    def get_texts(tag):
        return [
            "".join(part.data for part in node.childNodes).strip()
            for node in children(item, tag)
        ]

    def get_first_text(tag):
        return next(iter(get_texts(tag)), "") or None

    published_at = parsedate_to_datetime(get_first_text("pubDate")).replace(tzinfo=None)
    id_from_link = (get_first_text("link") or "").rstrip("/").rpartition("/")[2]
    return FeedItem(
        poll["collection_id"],
        position,
        poll["source_feed"],
        get_first_text("no") or id_from_link or "collection_" + poll["collection_id"],
        *map(get_first_text, ["link", "title", "description", "author"]),
        list(filter(None, get_texts("category"))) or None,
        published_at,
        published_at.date(),
        parse_naive_datetime(poll["collected_at"]),
    )


def pagerank(edges, iterations: int) -> dict:
    """Return the degree and PageRank score of each node in an undirected graph."""
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    scores = dict.fromkeys(neighbours, 1 / len(neighbours))
    for _ in range(iterations):
        contributions = {
            node: score / len(neighbours[node]) for node, score in scores.items()
        }
        scores = {
            node: 0.15 / len(neighbours)
            + 0.85 * sum(contributions[other] for other in adjacent)
            for node, adjacent in neighbours.items()
        }
    return {node: (len(neighbours[node]), score) for node, score in scores.items()}
