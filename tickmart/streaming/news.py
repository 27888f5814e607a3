"""News streams that turn overlapping feed polls into classified events, via silver or directly."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickmart.headlines.classifier import TitleClassifier
from tickmart.jobs.collect_news import collect_news, ingest_news
from tickmart.jobs.load import NewsLoader
from tickmart.operators.feeds import POLL_ORDER
from tickmart.sources.lake import Lake
from tickmart.streaming.batches import start_foreach_batch


def collect(
    lake: Lake,
    polls: DataFrame,
    classifier: TitleClassifier,
    interval: str | None = None,
) -> StreamingQuery:
    """Ingest polls into bronze, run quality checks, and write classified silver and manifests."""

    def process_batch(batch_df: DataFrame) -> None:
        collect_news(lake.patient(), batch_df, classifier, in_any_order=True)

    return start_foreach_batch(
        polls, process_batch, lake.stream_progress("collect_news"), interval
    )


def load_listed(
    lake: Lake,
    manifests: DataFrame,
    interval: str | None = None,
    only_passed: bool = False,
) -> StreamingQuery:
    """Load and verify the lake's article files as their manifests arrive, and mark them as loaded.

    An article's earliest occurrence in any feed is kept, even if late or superseded in silver.
    """

    def process_batch(batch_df: DataFrame) -> None:
        loader = NewsLoader(lake.patient(), only_passed=only_passed)
        loader.take_listed(batch_df, loader.poll_order)

    return start_foreach_batch(
        manifests, process_batch, lake.stream_progress("load_listed_news"), interval
    )


def load(
    lake: Lake,
    polls: DataFrame,
    classifier: TitleClassifier,
    interval: str | None = None,
) -> StreamingQuery:
    """Load articles directly, bypassing silver and keeping the earliest polled version of each."""

    def process_batch(batch_df: DataFrame) -> None:
        ingest_news(lake.patient(), batch_df, classifier, displace_by=POLL_ORDER)

    return start_foreach_batch(
        polls, process_batch, lake.stream_progress("news_events"), interval
    )
