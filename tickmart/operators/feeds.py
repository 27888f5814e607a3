"""Parse news feed polls from RSS XML into one typed row per item."""

from collections.abc import Iterator
from contextlib import AbstractContextManager
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tickmart.functions.clock import floor_time
from tickmart.functions.parsing import parse_rfc822, parse_seoul_time
from tickmart.functions.text import empty_to_null, last_url_segment
from tickmart.operators.rows import semi_join, first_per_key, with_column_evaluated_once
from tickmart.operators.sequences import with_row_number, with_adjacent_values
from tickmart.sources.scratch import stage, staging
from tickmart.sources.settings import at_most

POLL_ORDER = ("collected_at", "collection_id")
OBSERVATION_ORDER = (*POLL_ORDER, "position")
ITEM_COLUMNS = (
    "collection_id",
    "position",
    "source_feed",
    "article_id",
    "article_url",
    "title",
    "description",
    "author",
    "category_names",
    "published_at",
    "published_date",
    "collected_at",
)

_ITEM_TAGS = ("no", "link", "title", "description", "author", "pubDate")
_ITEM_TYPE = pa.struct(
    [(tag, pa.string()) for tag in _ITEM_TAGS] + [("category", pa.list_(pa.string()))]
)
_FEED_TYPE = pa.struct(
    [
        ("has_channel", pa.bool_()),
        ("items", pa.list_(_ITEM_TYPE)),
        ("error", pa.string()),
    ]
)
_BATCH_BYTES = 2**20


def limit_arrow_batch_size(polls: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that caps the Arrow batches sent to the parser at 1 MiB.

    By default Spark sends up to 10,000 response bodies per batch, and each Python worker holds
    several batches in memory.
    """
    return at_most(
        polls.sparkSession, "spark.sql.execution.arrow.maxBytesPerBatch", _BATCH_BYTES
    )


def _read_feed(body: Column) -> Column:
    """Parse the items of a feed's first channel, or set ``error`` if the XML is malformed.

    ``from_xml`` is too lenient for validation: it matches names case-insensitively and accepts
    trailing content after the root element. Parsed Python objects use several times the memory of
    the raw text, so large batches are yielded in chunks.
    """

    def parse_item(item):
        fields = {tag: item.findtext(tag, "").strip() or None for tag in _ITEM_TAGS}
        categories = [
            (category.text or "").strip() for category in item.findall("category")
        ]
        return fields | {"category": [name for name in categories if name] or None}

    def parse_feed(xml):
        try:
            channel = ElementTree.fromstring(xml or "").find("channel")
        except ElementTree.ParseError as error:
            return {"error": str(error)}
        if channel is None:
            return {"has_channel": False, "items": []}
        return {
            "has_channel": True,
            "items": [parse_item(item) for item in channel.findall("item")],
        }

    @F.arrow_udf(from_arrow_type(_FEED_TYPE))
    def read_rss(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for bodies in batches:
            parsed_feeds, chunk_size = [], 0
            for xml in (body.as_py() for body in bodies):
                if chunk_size >= _BATCH_BYTES:
                    yield pa.array(parsed_feeds, _FEED_TYPE)
                    parsed_feeds, chunk_size = [], 0
                parsed_feeds.append(parse_feed(xml))
                chunk_size += len(xml or "")
            yield pa.array(parsed_feeds, _FEED_TYPE)

    return read_rss(body)


def xml_error(body: Column) -> Column:
    """Return the parse error for a missing or malformed XML body, or null if it parses."""
    return _read_feed(body)["error"]


def parse_polls(polls: DataFrame) -> DataFrame:
    """Deduplicate and parse polls, adding ``polled_at`` and either ``feed`` or ``xml_error``."""
    unique_polls = polls.dropDuplicates(["collection_id"])
    return with_column_evaluated_once(
        unique_polls, "feed", _read_feed(F.col("response.body"))
    ).withColumns(
        {
            "feed": F.expr("if(feed.error IS NULL, feed, NULL)"),
            "xml_error": F.col("feed.error"),
            "polled_at": parse_seoul_time(F.col("collected_at")),
        }
    )


def flatten_feed_items(parsed_polls: DataFrame) -> DataFrame:
    """Explode polls with a valid timestamp into one row per item.

    Invalid items carry a rejection ``reason`` and their JSON ``content``. ``article_id`` is the
    item number, falling back to the last segment of its link, then to a collection-based ID.
    """
    items = parsed_polls.where("polled_at IS NOT NULL").selectExpr(
        "collection_id",
        "source",
        "source_feed",
        "source_feed_name",
        "polled_at AS collected_at",
        "posexplode(feed.items) AS (index, item)",
    )
    article_id = F.coalesce(
        F.col("item.no"),
        empty_to_null(last_url_segment(F.col("item.link"))),
        F.expr("'collection_' || collection_id"),
    )
    return (
        with_column_evaluated_once(
            items, "published_at", parse_rfc822(F.col("item.pubDate"))
        )
        .withColumn("article_id", article_id)
        .selectExpr(
            "* EXCEPT (index, item)",
            "index + 1 AS position",
            "item.link AS article_url",
            "item.title",
            "item.description",
            "item.author",
            "item.category AS category_names",
            "CAST(published_at AS DATE) AS published_date",
            "if(published_at IS NULL, 'undated', NULL) AS reason",
            "if(published_at IS NULL, to_json(item), NULL) AS content",
        )
    )


def get_article_observations(parsed_polls: DataFrame) -> DataFrame:
    """Return the items with a valid publication date, one row per observation of an article."""
    return (
        flatten_feed_items(parsed_polls)
        .where("reason IS NULL")
        .drop("reason", "content")
    )


def count_new_articles_per_poll(seen: DataFrame) -> DataFrame:
    """Count the articles in each poll that appear in no earlier poll of the same feed.

    A feed lists only its latest articles. If a poll has no overlap with earlier ones, articles
    published between polls may have been missed.
    """
    poll_keys = ["source_feed", *POLL_ORDER]
    with limit_arrow_batch_size(seen):
        poll_articles = stage(seen.select(*poll_keys, "article_id").distinct())
    first_observations = first_per_key(
        poll_articles, ["source_feed", "article_id"], POLL_ORDER
    )
    counts = stage(
        poll_articles.withColumn("is_debut", F.lit(False))
        .unionByName(first_observations.withColumn("is_debut", F.lit(True)))
        .groupBy(*poll_keys)
        .agg(
            F.expr("count_if(NOT is_debut) AS article_count"),
            F.expr("count_if(is_debut) AS new_count"),
        )
    )
    collected_at = F.col("collected_at")
    polls = with_adjacent_values(
        counts, ["source_feed"], POLL_ORDER, floor_time(collected_at, 1), collected_at
    )
    return polls.selectExpr(
        "collection_id",
        "source_feed",
        "collected_at",
        "before AS previous_collected_at",
        "article_count",
        "new_count",
        "before IS NOT NULL AND new_count = article_count AS may_have_missed",
    )


def find_article_revisions(seen: DataFrame) -> DataFrame:
    """Detect title or publication time changes between an article's observations in a feed.

    Most articles never change, so an aggregation first finds those that do and only they are
    sorted.
    """
    article_keys = ["source_feed", "article_id"]
    minute_bucket = floor_time(F.col("collected_at"), 1)
    version = F.struct("title", "published_at")
    with limit_arrow_batch_size(seen), staging() as stage_temp:
        history = stage_temp(
            seen.select(*article_keys, *OBSERVATION_ORDER, "title", "published_at")
        )
        change_flags = history.groupBy(*article_keys).agg(
            (F.min(version) != F.max(version)).alias("varies")
        )
        revised_history = semi_join(
            history, stage_temp(change_flags.where("varies")), article_keys
        )
        with_previous = with_adjacent_values(
            revised_history, article_keys, OBSERVATION_ORDER, minute_bucket, version
        ).drop("after")
        changes = stage(with_previous.where(F.col("before") != version))
    return with_row_number(
        changes, article_keys, OBSERVATION_ORDER, minute_bucket, "revision_no"
    ).selectExpr(
        *article_keys,
        "CAST(revision_no AS INT) AS revision_no",
        "collection_id",
        "collected_at",
        "before.title AS old_title",
        "title AS new_title",
        "before.published_at AS old_published_at",
        "published_at AS new_published_at",
    )
