"""Quote streams: payloads to silver, silver to the mart, and the latest quote per stock."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickmart.functions.money import to_volume
from tickmart.functions.parsing import is_finite
from tickmart.jobs.collect_prices import collect_quotes, ingest_quotes
from tickmart.jobs.journal import with_run_metadata
from tickmart.jobs.load import STREAM_JOB, QuoteLoader
from tickmart.jobs.mart import PRICE_TIMELINE, Mart
from tickmart.jobs.screening import screen_files
from tickmart.operators import ledger, star
from tickmart.operators.rows import last_per_key
from tickmart.sources.lake import Lake
from tickmart.sources.scratch import staged
from tickmart.streaming.batches import start_foreach_batch


def collect(
    lake: Lake, payloads: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Write each incoming quote payload to silver with a manifest, or quarantine it."""
    lake, checkpoint_dir = lake.patient(), lake.stream_progress("collect_quotes")
    return start_foreach_batch(
        payloads, lambda df: ingest_quotes(lake, df), checkpoint_dir, interval
    )


def collect_checked(
    lake: Lake, payloads: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Like ``collect``, but ingest through bronze and store the result of every quality check."""
    lake, checkpoint_dir = lake.patient(), lake.stream_progress(
        "collect_checked_quotes"
    )
    return start_foreach_batch(
        payloads, lambda df: collect_quotes(lake, df), checkpoint_dir, interval
    )


def load_listed(
    lake: Lake,
    manifests: DataFrame,
    interval: str | None = None,
    only_passed: bool = False,
) -> StreamingQuery:
    """Load and verify the lake's silver files as their manifests arrive, and mark them as loaded.

    For each stock and timestamp, the lowest collection ID is kept, even if it is collected last.
    """

    def process_batch(batch_df: DataFrame) -> None:
        loader = QuoteLoader(lake.patient(), only_passed=only_passed)
        loader.take_listed(batch_df, loader.poll_order)

    return start_foreach_batch(
        manifests, process_batch, lake.stream_progress("load_listed_quotes"), interval
    )


def load(
    lake: Lake,
    quotes: DataFrame,
    interval: str | None = None,
    only_passed: bool = False,
) -> StreamingQuery:
    """Update the stock dimension, the quote facts and the ledger as silver rows arrive."""
    lake, checkpoint_dir = lake.patient(), lake.stream_progress("load_quotes")
    process_batch = partial(load_batch, lake, only_passed=only_passed)
    return start_foreach_batch(quotes, process_batch, checkpoint_dir, interval)


def load_batch(lake: Lake, quotes: DataFrame, only_passed: bool = False) -> None:
    """Load quotes, keeping the earliest-written file per stock and timestamp, even if it is late.

    With ``only_passed``, the latest version of each file is validated first. A file that fails is
    neither loaded nor recorded in the ledger until a corrected version arrives.
    """
    if only_passed:
        with staged(
            last_per_key(quotes, ["silver_path"], ["processed_at"])
        ) as latest_df:
            load_batch(lake, screen_files(lake, "silver_quotes", latest_df))
        return
    mart = Mart(lake)
    valid_df = quotes.filter("stock_code IS NOT NULL").drop(*star.SILVER_ONLY_COLUMNS)
    with_metadata_df = with_run_metadata(
        valid_df.dropDuplicates(["silver_path"]), STREAM_JOB
    )
    with lake.loading(), staged(with_metadata_df) as staged_df:
        mart.add_quotes(staged_df, displace_by=star.FILE_ORDER)
        lake.ops.ledger.insert_absent(
            staged_df.withColumn("source", F.lit(ledger.QUOTES_SOURCE))
        )
    mart.publish(PRICE_TIMELINE)


def last_quotes(quotes: DataFrame) -> DataFrame:
    """Return each stock's latest quote time and latest priced quote, in batch or streaming mode."""
    candidate = F.expr(
        """struct(
            TIMESTAMP_NTZ '1970-01-01' - price_at AS age, processed_at, silver_path,
            price_at AS priced_at, current_price AS last_price, change_rate, volume_accumulated)"""
    )
    return (
        quotes.filter("stock_code IS NOT NULL")
        .groupBy("stock_code")
        .agg(
            F.max("price_at").alias("last_price_at"),
            F.min(F.when(is_finite(F.col("current_price")), candidate)).alias("newest"),
        )
        .select("stock_code", "last_price_at", "newest.*")
        .drop("age", *star.FILE_ORDER)
    )


def track_last_quotes(
    lake: Lake, quotes: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``lake.mart.last_quotes``. The streaming state holds one row per stock."""
    checkpoint_dir = lake.stream_progress("last_quotes")
    table = lake.mart.last_quotes
    typed_df = quotes.withColumn(
        "volume_accumulated", to_volume(F.col("volume_accumulated"))
    )
    return start_foreach_batch(
        last_quotes(typed_df), table.upsert, checkpoint_dir, interval, "update"
    )
