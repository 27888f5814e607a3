"""Tests that the feed parser's memory usage stays bounded. All polls are synthetic."""

import tracemalloc
from unittest.mock import Mock

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.made_up import make_df, make_rss_item, make_poll
from tickmart.operators import feeds
from tickmart.plans import collection, quality
from tickmart.sources.settings import at_most

POLL_COUNT = 24


@pytest.fixture
def polls(spark, monkeypatch):
    """Yield 200 kB polls that shuffle into one task, which fails on any Arrow batch over 2 MB."""

    @F.arrow_udf("string")
    def enforce_batch_limit(bodies: pa.Array) -> pa.Array:
        if bodies.nbytes > 2 * 2**20:
            raise MemoryError(f"a batch of {bodies.nbytes} bytes")
        return bodies

    original_read_feed = feeds._read_feed
    monkeypatch.setattr(
        feeds, "_read_feed", lambda body: original_read_feed(enforce_batch_limit(body))
    )
    rows = [
        make_poll(f"20250331T09{n:02}", f"09:{n:02}:00", make_rss_item(str(n)))
        for n in range(POLL_COUNT)
    ]
    for row in rows:
        row["response"]["body"] += " " * 200_000
    with at_most(spark, "spark.sql.shuffle.partitions", 1):
        yield make_df(spark, "feed_payloads", rows)


def test_parser_does_not_materialize_large_batch_as_python_objects(monkeypatch):
    udf_decorator = Mock()
    monkeypatch.setattr(F, "arrow_udf", lambda data_type: udf_decorator)
    feeds._read_feed(None)
    (parse,) = udf_decorator.call_args.args
    item_xml = f"<item><title>{'x' * 10_000}</title></item>"
    bodies = pa.array([f"<rss><channel>{item_xml}</channel></rss>"] * 2_000)
    tracemalloc.start()
    try:
        assert sum(map(len, parse(iter([bodies])))) == len(bodies)
        assert tracemalloc.get_traced_memory()[1] < bodies.nbytes / 4
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize(
    ("own", "within"), [(None, "2048"), ("3m", "2048"), ("1kb", "1kb")]
)
def test_config_cap_keeps_lower_value_and_restores_original(spark, own, within):
    session = spark.newSession()
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if own:
        session.conf.set(config_key, own)
    with pytest.raises(InterruptedError), at_most(session, config_key, 2048):
        assert session.conf.get(config_key) == within
        raise InterruptedError
    assert session.conf.get(config_key, None) == own


def test_raw_check_parses_in_small_batches(spark, polls, tmp_path):
    polls.write.parquet(f"{tmp_path}/feed_payloads.parquet")
    assert (
        quality.check_raw_feeds(spark, str(tmp_path)).filter("status = 'pass'").count()
        == POLL_COUNT
    )


def test_articles_are_parsed_in_small_batches(spark, polls, tmp_path):
    polls.write.parquet(f"{tmp_path}/feed_payloads.parquet")
    assert collection.parse_feed_articles(spark, str(tmp_path)).count() == POLL_COUNT


def test_revisions_and_new_article_counts_parse_in_small_batches(polls):
    observations_df = feeds.get_article_observations(feeds.parse_polls(polls))
    assert feeds.find_article_revisions(observations_df).isEmpty()
    assert (
        feeds.count_new_articles_per_poll(observations_df)
        .filter("new_count = 1")
        .count()
        == POLL_COUNT
    )
