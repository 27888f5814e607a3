"""Lake maintenance: manifest repair, late-arriving files, compaction and health checks."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmart.functions.clock import days_between, to_seoul_time
from tickmart.functions.money import to_volume
from tickmart.jobs.mart import Mart
from tickmart.operators import ledger, monitoring
from tickmart.operators.incidents import group_failures_into_incidents
from tickmart.sources.lake import Lake
from tickmart.sources.scratch import stage

_REVISIONS_PER_SLICE = 100_000


class HealthCheckError(RuntimeError):
    """Raised when the hourly health check finds failed quality checks or a stale backlog."""


def repair_manifests(
    lake: Lake,
    silver_files_df: DataFrame,
    manifests_df: DataFrame,
    markers_df: DataFrame,
) -> DataFrame:
    """Append and return manifests for orphaned files that no loader would otherwise discover."""
    with lake.collecting("quotes", "news"), lake.journaling():
        existing_df = manifests_df.unionByName(lake.silver.manifests.read())
        new_df = stage(
            ledger.build_manifests(
                ledger.find_orphaned_files(silver_files_df, existing_df, markers_df)
            )
        )
        lake.silver.manifests.append(new_df)
    return new_df


def record_late_files(
    lake: Lake, manifests_df: DataFrame, markers_df: DataFrame, run_at: datetime
) -> DataFrame:
    """Return all pending files and record the late ones, which only a recovery run will load."""
    pending_df = stage(ledger.find_pending_files(manifests_df, markers_df, run_at))
    with lake.loading():
        lake.ops.late_files.replace(pending_df.filter("timing = 'late'"))
    return pending_df


def compact_quotes(
    lake: Lake, quotes_df: DataFrame, days: Sequence[date] | None = None
) -> None:
    """Compact the quotes for ``days`` (default: all) into large files sorted by stock and time.

    ``quotes_df`` must contain all rows for those days. Other days are left untouched.
    """
    if days is not None:
        quotes_df = quotes_df.filter(F.col("price_date").isin(*days))
    typed_df = quotes_df.withColumn(
        "volume_accumulated", to_volume(F.col("volume_accumulated"))
    )
    with lake.collecting("quotes"):
        lake.silver.compacted_quotes.replace(typed_df.dropDuplicates(["silver_path"]))


def compact_mart(lake: Lake, before: date | None = None) -> None:
    """Compact per-load folders, including corrections, into one per daily or monthly partition.

    Covers the facts, classifications, ledger, load reports and holds for days earlier than
    ``before`` (default: today) and for months containing such days. Single-folder partitions are
    not read. Each table is compacted in its own load, so readers always see the same rows.
    """
    mart, before = Mart(lake), str(before or to_seoul_time().date())
    fact_tables = (
        lake.mart.quotes,
        lake.mart.bars,
        lake.mart.events,
        lake.mart.classifications,
    )
    mart.forget_superseded()
    for table in (*fact_tables, lake.ops.ledger, lake.ops.load_reports, lake.ops.holds):
        with lake.loading():
            folder_counts = table.folder_counts().items()
            table.compact(
                [
                    day
                    for day, count in folder_counts
                    if count > 1 and (day or "") < before
                ]
            )
    with lake.loading():
        lake.mart.event_ids.resize()
    mart.refresh()


def require_healthy(
    results_df: DataFrame,
    manifests_df: DataFrame,
    markers_df: DataFrame,
    check_at: datetime,
) -> None:
    """Run the hourly check for a scheduler; raise ``HealthCheckError`` if the status is not ok."""
    health = monitoring.compute_health_status(
        monitoring.count_quality_results(results_df, check_at),
        monitoring.compute_backlog(manifests_df, markers_df, check_at),
    ).first()
    if health is not None and health.verdict != "ok":
        raise HealthCheckError(
            f"{health.verdict} at {check_at.isoformat()}: {health.failure_count} failed checks, "
            f"{health.pending_count} pending files, stale: {health.stale_sources or 'none'}"
        )


def read_recent_results(lake: Lake, check_at: datetime) -> DataFrame:
    """Read check results from the date partitions that overlap the hour before ``check_at``."""
    window = timedelta(minutes=monitoring.QUALITY_WINDOW_MINUTES)
    return lake.ops.check_results.read(
        days_between(check_at - window, check_at), level=1
    )


def get_lake_incidents(lake: Lake, days: Sequence[date] | None = None) -> DataFrame:
    """Group the lake's consecutive check failures into incidents, optionally for given poll days.

    All revisions of a result are partitioned by its poll date, so the incidents for those days are
    complete. A recheck with an unchanged result creates no revision and is not counted.
    """
    slice_id = F.floor(F.col("revision") / _REVISIONS_PER_SLICE)
    return group_failures_into_incidents(
        lake.ops.check_results.history(days), "revision", slice_id
    )


def require_healthy_lake(lake: Lake, check_at: datetime) -> None:
    """Run ``require_healthy`` on the lake's metadata tables, reading only recent partitions."""
    window = timedelta(minutes=monitoring.BACKLOG_WINDOW_MINUTES)
    manifests_df = lake.silver.manifests.read(days_between(check_at - window, check_at))
    markers_df = lake.ops.ledger.near(ledger.get_file_listings(manifests_df))
    require_healthy(
        read_recent_results(lake, check_at), manifests_df, markers_df, check_at
    )
