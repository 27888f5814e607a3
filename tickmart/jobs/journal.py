"""Job metadata written alongside the output: runs, manifests, check results and rejected rows."""

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmart.functions.clock import (
    days_between,
    iso_text,
    to_seoul_time,
    timestamp_ntz_lit,
)
from tickmart.operators.checks import Check, filter_passed, require_passed
from tickmart.operators.rows import semi_join, null_safe_join, bloom_prefilter, without
from tickmart.sources.lake import Lake
from tickmart.sources.scratch import staged

RUN_COLUMNS = ("loaded_at", "dag_id", "run_id")
# Quote and news check results are recorded under these job names, regardless of ingestion path.
QUOTES_JOB = "collect_quotes"
NEWS_JOB = "collect_news"


def with_run_metadata(
    df: DataFrame, job: str, run_at: Column | datetime | None = None
) -> DataFrame:
    """Add the ``RUN_COLUMNS`` for the loading job. ``run_at`` defaults to the current time."""
    loaded_at = run_at if isinstance(run_at, Column) else timestamp_ntz_lit(run_at)
    run_id = F.concat(F.lit(f"{job}__"), iso_text(loaded_at), F.lit("+09:00"))
    return df.withColumns(
        {"loaded_at": loaded_at, "dag_id": F.lit(job), "run_id": run_id}
    )


def release(
    lake: Lake,
    collections: DataFrame,
    *results: DataFrame,
    now: datetime | None = None,
    strict: bool = False,
) -> None:
    """Finalize a written collection by recording its check results, then writing its manifests.

    This order ensures that loaders never see a file before its check result, even if the collector
    fails midway. If ``strict``, any non-passing result raises ``QualityError`` after both writes.
    """
    record_results(lake, *results)
    write_manifests(lake, collections, now)
    if strict:
        require_passed(reduce(DataFrame.unionByName, results))


def write_manifests(
    lake: Lake, collections: DataFrame, now: datetime | None = None
) -> None:
    """Idempotently write a manifest for each collection and its ``silver_paths``.

    The loaders' lookback window is only minutes long, so a manifest must carry its write time
    rather than the job's start time. A previous attempt cannot precede ``collected_at``, so older
    partitions are not scanned for duplicates.
    """
    table = lake.silver.manifests
    dedup_keys = ["source", "collection_id", "silver_paths"]
    with lake.journaling():
        now = to_seoul_time(now)
        created_columns = {
            "created_at": timestamp_ntz_lit(now),
            "created_date": F.lit(now.date()),
        }
        new_manifests = manifests = collections.withColumns(created_columns)
        if table.exists():
            min_collected_at = collections.agg(F.min("collected_at")).first()[0] or now
            existing = table.read(days_between(min(min_collected_at, now), now))
            new_manifests = without(
                manifests, semi_join(existing, manifests, dedup_keys), dedup_keys
            )
        table.append(new_manifests)


def record_results(lake: Lake, *results: DataFrame, strict: bool = False) -> None:
    """Upsert check results. A recheck with a different result creates a new revision.

    An unchanged result is a no-op, so replaying a batch does not trigger a duplicate alert. If
    ``strict``, any non-passing result raises ``QualityError`` after the write.
    """
    all_results = reduce(DataFrame.unionByName, results)
    with lake.journaling():
        lake.ops.check_results.upsert(
            all_results, ignoring=["checked_at", "checked_date"]
        )
    if strict:
        require_passed(all_results)


def with_admission_status(
    lake: Lake, df: DataFrame, check: Check, job: str
) -> DataFrame:
    """Add the ``result_path`` and ``is_admitted`` columns for the given job and check.

    Admission requires a stored passing result, since a row with no failure may simply be unchecked.
    """
    keyed_df = df.withColumn("result_path", check.result_path(job))
    results = bloom_prefilter(
        lake.ops.check_results.near(keyed_df), keyed_df, ["result_path"]
    )
    passed = filter_passed(results).selectExpr("result_path", "true AS is_admitted")
    return null_safe_join(keyed_df, passed, ["result_path"]).fillna(
        {"is_admitted": False}
    )


def to_quarantine_rows(df: DataFrame, kind: Column | str) -> DataFrame:
    """Project rows with a non-null ``reason``, and their ``content``, to the quarantine schema.

    ``page_no`` and ``position`` identify the rejected part when a collection is partly rejected.
    """
    location_exprs = [
        name if name in df.columns else f"int(NULL) AS {name}"
        for name in ("page_no", "position")
    ]
    rejected = df.filter("reason IS NOT NULL").withColumn("kind", F.lit(kind))
    return rejected.selectExpr(
        "kind", "collection_id", *location_exprs, "reason", "content"
    )


def quarantine(lake: Lake, *rejected: DataFrame) -> None:
    """Idempotently insert the output of ``to_quarantine_rows`` into the quarantine table."""
    df = reduce(DataFrame.unionByName, rejected)
    with lake.journaling():
        lake.ops.quarantine.insert_absent(
            df.withColumn("quarantined_at", timestamp_ntz_lit())
        )


def quarantine_entries(lake: Lake, *rejected: DataFrame) -> None:
    """``quarantine`` the few rejected rows of a large input, staging them to scan it only once."""
    with staged(reduce(DataFrame.unionByName, rejected)) as df:
        quarantine(lake, df)
