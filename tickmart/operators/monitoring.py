"""Data lake monitoring: quality check results, load backlog and hourly health status."""

from datetime import datetime
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickmart.functions.clock import (
    add_minutes,
    floor_time,
    iso_text,
    seconds_between,
    timestamp_ntz_lit,
    within_lookback,
)
from tickmart.functions.parsing import parse_json_object, parse_seoul_time
from tickmart.functions.text import join_with_commas
from tickmart.operators import checks, ledger
from tickmart.operators.rows import (
    null_safe_join,
    top_n_per_key,
    with_column_evaluated_once,
)

QUALITY_WINDOW_MINUTES = 60
BACKLOG_WINDOW_MINUTES = 120
STALE_AFTER_MINUTES = 60
FAILURES_PER_REPORT = 5

RESULT_FIELDS = (
    "dag_id",
    "run_id",
    "task_id",
    "source",
    "stage",
    "check_name",
    "status",
    "message",
)
_RESULT_SCHEMA = ", ".join(f"{name} STRING" for name in (*RESULT_FIELDS, "checked_at"))
_IS_FAILURE = "NOT status <=> 'pass'"


def parse_result_writes(quality_files: DataFrame) -> DataFrame:
    """Parse each result file write into a typed row. ``checked_at`` is null if it is malformed."""
    parsed_result = parse_json_object(F.col("result_json"), _RESULT_SCHEMA)
    return (
        with_column_evaluated_once(quality_files, "result", parsed_result)
        .selectExpr("result_path", "written_at", "result.*")
        .withColumn("checked_at", parse_seoul_time(F.col("checked_at")))
    )


def current_results(quality_files: DataFrame) -> DataFrame:
    """Return the latest write of each result file, if it parses. Retries overwrite the file."""
    return _latest_readable_results(parse_result_writes(quality_files)).drop(
        "write_count"
    )


def current_results_with_history(quality_files: DataFrame) -> DataFrame:
    """Return ``current_results`` plus a distinct write count, at the cost of one more shuffle."""
    writes = parse_result_writes(quality_files).dropDuplicates(
        ["result_path", "written_at"]
    )
    return _latest_readable_results(writes)


def _latest_readable_results(writes: DataFrame) -> DataFrame:
    latest_exprs = [
        f"max_by({name}, written_at) AS {name}"
        for name in (*RESULT_FIELDS, "checked_at")
    ]
    return (
        writes.groupBy("result_path")
        .agg(*map(F.expr, latest_exprs), F.count("*").alias("write_count"))
        .filter("checked_at IS NOT NULL")
        .selectExpr(
            "* EXCEPT (write_count)", f"{_IS_FAILURE} AS is_failure", "write_count"
        )
    )


def assign_check_windows(
    df: DataFrame, time_col: str, window_minutes: int, as_of: datetime | None
) -> DataFrame:
    """Emit each row once per ``check_at`` whose lookback window (inclusive) contains it.

    Checks run every hour on the hour, or only at ``as_of`` if it is given.
    """
    if as_of is None:
        hour_start = floor_time(F.col(time_col), 60)
        check_times = [
            add_minutes(hour_start, 60 * offset)
            for offset in range(ceil(window_minutes / 60) + 1)
        ]
        check_at = F.explode(F.array(*check_times))
    else:
        check_at = timestamp_ntz_lit(as_of)
    candidates = df.withColumn("check_at", check_at)
    return candidates.filter(
        within_lookback(F.col(time_col), F.col("check_at"), window_minutes)
    )


def count_quality_results(
    results: DataFrame,
    as_of: datetime | None = None,
    window_minutes: int = QUALITY_WINDOW_MINUTES,
) -> DataFrame:
    """Count the results in each check window by source, stage and status."""
    return (
        assign_check_windows(results, "checked_at", window_minutes, as_of)
        .groupBy("check_at", "source", "stage", "status")
        .agg(F.count("*").alias("result_count"))
    )


def get_quality_failures(
    results: DataFrame,
    as_of: datetime | None = None,
    window_minutes: int = QUALITY_WINDOW_MINUTES,
) -> DataFrame:
    """Return all failed results in each check window."""
    return assign_check_windows(
        checks.filter_failed(results), "checked_at", window_minutes, as_of
    )


def build_quality_reports(
    results: DataFrame,
    as_of: datetime | None = None,
    window_minutes: int = QUALITY_WINDOW_MINUTES,
) -> DataFrame:
    """Build the alert text for each check: window bounds, counts and the first few failures."""
    filled_results = results.fillna(
        "None", ["source", "stage", "status", "check_name", "message"]
    )
    count_lines = (
        count_quality_results(filled_results, as_of, window_minutes)
        .groupBy("check_at", "source", "stage")
        .agg(
            _concat_ordered(
                ["status"], F.expr("status || '=' || result_count"), ", "
            ).alias("counts"),
            F.expr("sum(if(status = 'pass', 0, result_count)) AS failures"),
        )
        .selectExpr(
            "*", "0 AS failure_no", "source || '/' || stage || ': ' || counts AS line"
        )
    )
    failures = get_quality_failures(filled_results, as_of, window_minutes)
    failure_lines = top_n_per_key(
        failures, ["check_at"], ["result_path"], FAILURES_PER_REPORT, "failure_no"
    ).selectExpr(
        "check_at",
        "failure_no",
        "format_string('failure: %s/%s/%s - %s', source, stage, check_name, message) AS line",
    )
    header = F.format_string(
        "[Pipeline quality hourly summary]\n"
        "checked_from: %s+09:00\nchecked_to: %s+09:00\nfailure_count: %d\n",
        iso_text(add_minutes(F.col("check_at"), -window_minutes)),
        iso_text(F.col("check_at")),
        F.col("failure_count"),
    )
    return (
        count_lines.unionByName(failure_lines, allowMissingColumns=True)
        .groupBy("check_at")
        .agg(
            F.sum("failures").alias("failure_count"),
            _concat_ordered(
                ["failure_no", "source", "stage"], F.col("line"), "\n"
            ).alias("body"),
        )
        .select("check_at", "failure_count", F.concat(header, "body").alias("report"))
    )


def _concat_ordered(order_by: list[str], text: Column, separator: str) -> Column:
    sorted_entries = F.sort_array(
        F.collect_list(F.struct(*order_by, text.alias("text")))
    )
    return F.array_join(sorted_entries["text"], separator)


def count_failed_attempts(attempts: DataFrame) -> DataFrame:
    """Count attempts and failures for each ``hour_start``, source and stage with a failure."""
    return (
        attempts.groupBy("hour_start", "source", "stage")
        .agg(
            F.expr("count(*) AS attempt_count"),
            F.expr(f"count_if({_IS_FAILURE}) AS failure_count"),
            F.expr(f"min(checked_at) FILTER (WHERE {_IS_FAILURE}) AS first_failure_at"),
        )
        .filter("failure_count > 0")
    )


def compute_backlog(
    manifests: DataFrame,
    ledger_entries: DataFrame,
    as_of: datetime | None = None,
    window_minutes: int = BACKLOG_WINDOW_MINUTES,
) -> DataFrame:
    """Summarize, per check and source, the recent listings not yet loaded at check time.

    Files count once per listing. A source without manifests is reported with zeros.
    """
    manifest_entries = ledger.explode_manifest_entries(
        ledger.filter_scheduled_sources(manifests)
    )
    first_loads = (
        ledger.filter_scheduled_sources(ledger_entries)
        .groupBy(*ledger.FILE_KEY)
        .agg(F.min("loaded_at").alias("loaded_at"))
    )
    is_pending = (
        "silver_path IS NOT NULL AND (loaded_at IS NULL OR loaded_at > check_at)"
    )
    metrics = F.expr(f"""struct(
            count_if(position = 1) AS manifests,
            count(silver_path) AS files,
            count_if({is_pending}) AS pending,
            min(created_at) FILTER (WHERE {is_pending}) AS oldest) AS figures""")
    age_minutes = F.floor(
        seconds_between(F.col("figures.oldest"), F.col("check_at")) / 60
    )
    return (
        assign_check_windows(
            null_safe_join(manifest_entries, first_loads, ledger.FILE_KEY),
            "created_at",
            window_minutes,
            as_of,
        )
        .groupBy("check_at", "source")
        .agg(metrics)
        .groupBy("check_at")
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(source, figures))) AS by_source"
            )
        )
        .withColumn("source", F.explode(F.lit(list(ledger.SCHEDULES))))
        .withColumn("figures", F.expr("try_element_at(by_source, source)"))
        .withColumn(
            "pending_age_minutes", F.coalesce(age_minutes.cast("bigint"), F.lit(0))
        )
        .selectExpr(
            "check_at",
            "source",
            "coalesce(figures.manifests, 0) AS manifest_count",
            "coalesce(figures.files, 0) AS silver_file_count",
            "coalesce(figures.pending, 0) AS pending_count",
            "figures.oldest AS oldest_pending_created_at",
            "pending_age_minutes",
            f"pending_age_minutes >= {STALE_AFTER_MINUTES} AS is_stale",
        )
    )


def compute_health_status(quality_counts: DataFrame, backlogs: DataFrame) -> DataFrame:
    """Derive one health status per check from ``count_quality_results`` and ``compute_backlog``.

    Quality failures take precedence over a stale backlog.
    """
    failures = quality_counts.selectExpr(
        "check_at", f"if({_IS_FAILURE}, result_count, 0) AS failures"
    )
    pending_counts = backlogs.selectExpr(
        "check_at", "pending_count", "if(is_stale, source, NULL) AS stale"
    )
    health_status = F.expr("""CASE WHEN failure_count > 0 THEN 'quality_failure'
                WHEN stale_sources IS NOT NULL THEN 'stale_backlog'
                ELSE 'ok' END""")
    return (
        failures.unionByName(pending_counts, allowMissingColumns=True)
        .groupBy("check_at")
        .agg(
            F.expr("coalesce(sum(failures), 0) AS failure_count"),
            F.expr("coalesce(sum(pending_count), 0) AS pending_count"),
            join_with_commas(F.sort_array(F.collect_set("stale"))).alias(
                "stale_sources"
            ),
        )
        .withColumn("verdict", health_status)
    )


def load_latency_quantiles(
    manifests: DataFrame, ledger_entries: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate quantiles of the seconds from first listing to first load, per source and day.

    Each task shuffles one sketch per group, with a rank error of about ``1 / accuracy``.
    """
    latency_seconds = seconds_between(
        F.col("first_listed_at"), F.col("loaded_at")
    ).cast("double")
    return (
        ledger.get_earliest_timestamps(ledger.file_moments(manifests, ledger_entries))
        .withColumn("delay", latency_seconds)
        .filter("delay IS NOT NULL")
        .groupBy("source", F.col("first_listed_at").cast("date").alias("listed_date"))
        .agg(
            F.count("*").alias("file_count"),
            F.percentile_approx("delay", [0.5, 0.95, 0.99], accuracy).alias(
                "quantiles"
            ),
            F.max("delay").alias("max_seconds"),
        )
        .selectExpr(
            "source",
            "listed_date",
            "file_count",
            "quantiles[0] AS p50_seconds",
            "quantiles[1] AS p95_seconds",
            "quantiles[2] AS p99_seconds",
            "max_seconds",
        )
    )


def estimate_distinct_files(manifests: DataFrame) -> DataFrame:
    """Estimate the daily and cumulative number of distinct listed files per source.

    Daily HyperLogLog sketches, with a standard error below one percent, are merged for the
    cumulative count, so no paths are shuffled.
    """
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("source").orderBy("created_date")
    )
    return (
        ledger.explode_manifest_entries(manifests)
        .groupBy("source", "created_date")
        .agg(
            F.expr("count_if(position = 1) AS manifest_count"),
            F.count("silver_path").alias("listing_count"),
            F.hll_sketch_agg("silver_path", 15).alias("sketch"),
        )
        .withColumn("distinct_files", F.hll_sketch_estimate("sketch"))
        .withColumn("distinct_files_to_date", F.hll_sketch_estimate(cumulative_sketch))
        .drop("sketch")
    )
