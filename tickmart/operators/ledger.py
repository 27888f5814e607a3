"""Load tracking: manifests list silver files, and the ledger records which have been loaded."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmart.functions.clock import add_minutes, timestamp_ntz_lit, within_lookback
from tickmart.operators.rows import first_per_key, null_safe_join

QUOTES_SOURCE = "broker_quote"
NEWS = "news_rss"

FILE_KEY = ("source", "silver_path")
MANIFEST_KEY = ("source", "created_date", "collection_id")
LISTING_ORDER = ("listed_on", "listed_by", "list_position")


@dataclass(frozen=True)
class Schedule:
    """A source's load interval and the lookback window in which a run picks up manifests."""

    every_minutes: int
    lookback_minutes: int


SCHEDULES = {QUOTES_SOURCE: Schedule(1, 3), NEWS: Schedule(10, 20)}


def filter_scheduled_sources(df: DataFrame) -> DataFrame:
    """Keep the rows whose source has a load schedule."""
    return df.filter(F.col("source").isin(*SCHEDULES))


def lookback_minutes() -> Column:
    """Return the lookback window, in minutes, for each row's source."""
    source = F.col("source")
    return F.coalesce(
        *[
            F.when(source == name, schedule.lookback_minutes)
            for name, schedule in SCHEDULES.items()
        ]
    )


def explode_manifest_entries(manifests: DataFrame) -> DataFrame:
    """Explode manifests into one row per entry, with a 1-based ``position``.

    An empty manifest yields one row with a null path.
    """
    exploded = manifests.selectExpr(
        "* EXCEPT (silver_paths)",
        "posexplode_outer(silver_paths) AS (position, silver_path)",
    )
    return exploded.withColumn("position", F.expr("coalesce(position, 0) + 1"))


def get_file_listings(manifests: DataFrame) -> DataFrame:
    """Return one row per occurrence of a file in a manifest."""
    return explode_manifest_entries(manifests).filter("silver_path IS NOT NULL")


def get_listed_files(manifests: DataFrame, *aggregates: Column) -> DataFrame:
    """Return one row per file, with its first listing and any ``aggregates`` over its listings."""
    first_listing_expr = """min(struct(created_date AS listed_on, collection_id AS listed_by,
        position AS list_position, created_at AS listed_at)) AS first"""
    return (
        get_file_listings(manifests)
        .groupBy(*FILE_KEY)
        .agg(
            F.expr(first_listing_expr),
            F.min("created_at").alias("first_listed_at"),
            *aggregates,
        )
        .selectExpr("* EXCEPT (first)", "first.*")
    )


def find_unloaded_files(silver_files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the files that have no ledger entry for their source."""
    return silver_files.join(
        ledger.select(*FILE_KEY).distinct(), list(FILE_KEY), "left_anti"
    )


def paths_in_list_order(condition: Column) -> Column:
    """Aggregate a manifest's paths that match ``condition`` into an array ordered by position."""
    entry = F.when(
        F.col("silver_path").isNotNull() & condition,
        F.struct("position", "silver_path"),
    )
    return F.sort_array(F.collect_list(entry))["silver_path"]


def find_pending_files(
    manifests: DataFrame, ledger: DataFrame, run_at: datetime
) -> DataFrame:
    """Return unloaded files, classified as ``due``, ``upcoming`` or ``late`` as of ``run_at``."""
    created_at = F.col("created_at")
    run_time = timestamp_ntz_lit(run_at)
    timing = (
        F.when(
            F.bool_or(within_lookback(created_at, run_time, lookback_minutes())), "due"
        )
        .when(F.max(created_at) > run_time, "upcoming")
        .otherwise("late")
    )
    listed_files = get_listed_files(
        filter_scheduled_sources(manifests),
        F.count("*").alias("listing_count"),
        timing.alias("timing"),
    )
    return find_unloaded_files(listed_files, ledger).selectExpr(
        *FILE_KEY,
        "listed_by AS collection_id",
        "listed_at AS created_at",
        "listing_count",
        "timing",
    )


def verify_ledger_entries(manifests: DataFrame, ledger: DataFrame) -> DataFrame:
    """For each manifest, list files missing from the ledger and count those with duplicates."""
    load_counts = ledger.groupBy(*FILE_KEY).agg(F.count("*").alias("marks"))
    return (
        null_safe_join(explode_manifest_entries(manifests), load_counts, FILE_KEY)
        .groupBy(*MANIFEST_KEY)
        .agg(
            F.count("silver_path").alias("expected_count"),
            paths_in_list_order(F.col("marks").isNull()).alias("missing_paths"),
            F.expr("count_if(marks > 1) AS double_marked_count"),
        )
        .withColumn("status", F.expr("if(size(missing_paths) = 0, 'pass', 'fail')"))
    )


def get_written_files(quotes: DataFrame, articles: DataFrame) -> DataFrame:
    """Return the file of each silver row, tagged with its load source. Duplicates are kept."""
    columns = ["silver_path", "collection_id", "processed_at"]
    return quotes.select(F.lit(QUOTES_SOURCE).alias("source"), *columns).unionByName(
        articles.select(F.lit(NEWS).alias("source"), *columns)
    )


def build_manifests(silver_files: DataFrame) -> DataFrame:
    """Build one manifest per collection, listing its files in path order.

    A collection is a single response, which bounds the size of the path array.
    """
    return (
        silver_files.groupBy("source", "collection_id")
        .agg(
            F.max("processed_at").alias("created_at"),
            F.sort_array(F.collect_set("silver_path")).alias("silver_paths"),
        )
        .withColumn("created_date", F.col("created_at").cast("date"))
    )


def find_orphaned_files(
    silver_files: DataFrame, manifests: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return files absent from both the manifests and the ledger, which no loader will pick up."""
    tracked_files = (
        get_file_listings(manifests)
        .select(*FILE_KEY)
        .unionByName(ledger.select(*FILE_KEY))
    )
    return find_unloaded_files(
        silver_files.dropDuplicates(list(FILE_KEY)), tracked_files
    )


def build_file_lineage(
    silver_files: DataFrame, manifests: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Trace each file from its collection through its manifests to its first load.

    The three inputs are unioned and aggregated in a single shuffle. Partial aggregation reduces
    even a file listed a million times to one row per task.
    """
    listings = get_file_listings(
        manifests.withColumn("silver_paths", F.array_distinct("silver_paths"))
    )
    ledger_entries = ledger.selectExpr(
        *FILE_KEY, "struct(loaded_at, dag_id, run_id) AS mark"
    )
    return (
        silver_files.unionByName(
            listings.select(*FILE_KEY, "created_at"), allowMissingColumns=True
        )
        .unionByName(ledger_entries, allowMissingColumns=True)
        .groupBy(*FILE_KEY)
        .agg(
            F.min("collection_id").alias("collection_id"),
            F.min("processed_at").alias("processed_at"),
            F.count("created_at").alias("manifest_count"),
            F.min("created_at").alias("first_listed_at"),
            F.min("mark").alias("mark"),
        )
        .selectExpr(
            "* EXCEPT (mark)",
            "mark.*",
            """CASE WHEN processed_at IS NULL THEN 'no_file'
                    WHEN mark IS NOT NULL THEN 'loaded'
                    WHEN manifest_count > 0 THEN 'listed'
                    ELSE 'written' END AS stage""",
        )
    )


def summarize_load_runs(ledger: DataFrame) -> DataFrame:
    """Count the files each run recorded as loaded, and how many it was the first to record."""
    run_keys = ["dag_id", "run_id"]
    file_loads = ledger.groupBy(*FILE_KEY, *run_keys).agg(
        F.min("loaded_at").alias("loaded_at")
    )
    first_loads = first_per_key(file_loads, FILE_KEY, ["loaded_at", *run_keys]).drop(
        "loaded_at"
    )
    return (
        file_loads.unionByName(first_loads, allowMissingColumns=True)
        .groupBy("source", *run_keys)
        .agg(
            F.count("loaded_at").alias("file_count"),
            F.expr("count_if(loaded_at IS NULL) AS first_marked_count"),
            F.min("loaded_at").alias("first_mark_at"),
            F.max("loaded_at").alias("last_mark_at"),
        )
    )


def audit_loads(manifests: DataFrame, facts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Count the fact rows and ledger entries for each listed file."""
    return (
        get_file_listings(filter_scheduled_sources(manifests))
        .selectExpr(*FILE_KEY, "'manifest' AS book")
        .union(facts.selectExpr(*FILE_KEY, "'mart'"))
        .union(ledger.selectExpr(*FILE_KEY, "'ledger'"))
        .groupBy(*FILE_KEY)
        .agg(
            F.expr("count_if(book = 'mart') AS fact_rows"),
            F.expr("count_if(book = 'ledger') AS ledger_marks"),
            F.expr("any(book = 'manifest') AS is_listed"),
        )
        .filter("is_listed")
        .drop("is_listed")
    )


def file_moments(manifests: DataFrame, ledger: DataFrame) -> DataFrame:
    """Union listings (``first_listed_at``) and loads (``loaded_at``), in batch or streaming."""
    listings = get_file_listings(manifests).selectExpr(
        *FILE_KEY, "created_at AS first_listed_at"
    )
    return listings.unionByName(
        ledger.select(*FILE_KEY, "loaded_at"), allowMissingColumns=True
    )


def get_earliest_timestamps(file_events: DataFrame) -> DataFrame:
    """Return the time each file was first listed and first loaded."""
    return file_events.groupBy(*FILE_KEY).agg(
        F.min("first_listed_at").alias("first_listed_at"),
        F.min("loaded_at").alias("loaded_at"),
    )


def overdue_files(earliest_timestamps: DataFrame) -> DataFrame:
    """Return the listed files that were not loaded within their source's lookback window."""
    loaded_at = F.col("loaded_at")
    listed_at = F.col("first_listed_at")
    state = F.when(loaded_at.isNull(), "never_loaded").when(
        loaded_at > add_minutes(listed_at, lookback_minutes()), "loaded_late"
    )
    return (
        earliest_timestamps.filter(listed_at.isNotNull())
        .withColumn("state", state)
        .filter("state IS NOT NULL")
    )
