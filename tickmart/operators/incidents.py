"""Derive incidents, periods of consecutive check failures, from the check result history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmart.operators import checks
from tickmart.operators.rows import semi_join
from tickmart.operators.sequences import with_adjacent_values
from tickmart.sources.scratch import stage, staged

_FAILURE_COLUMNS = ("source", "stage", "check_name", "message", "checked_at")


def group_failures_into_incidents(
    attempts: DataFrame, order_col: str, slice_by: Column
) -> DataFrame:
    """Return one row per sequence of consecutive failures for a ``result_path``.

    Each row has the source, stage, check and message of the first failure, plus ``opened_at``,
    ``last_failed_at``, ``failure_count`` and ``resolved_at`` (the time of the next passing
    attempt, or null while the incident is open). Any status other than ``pass`` is a failure.

    Attempts are ordered and deduplicated by ``order_col`` within each path. Only paths with at
    least one failure are sorted, in slices; see ``sequences`` for ``slice_by``.
    """
    keys = ["result_path"]
    affected_attempts = semi_join(
        attempts, checks.filter_failed(attempts).select(*keys).distinct(), keys
    )
    unique_attempts = affected_attempts.select(
        *keys, order_col, "status", *_FAILURE_COLUMNS
    ).dropDuplicates([*keys, order_col])
    with staged(unique_attempts) as history:
        passing_attempt = F.when(
            F.col("status") == "pass", F.struct(order_col, "checked_at")
        )
        # Failures belong to the same incident when they share the same next passing attempt.
        failures = checks.filter_failed(
            with_adjacent_values(history, keys, [order_col], slice_by, passing_attempt)
        )
        failure_groups = failures.groupBy(*keys, "after").agg(
            F.min_by(F.struct(*_FAILURE_COLUMNS), order_col).alias("first"),
            F.max_by("checked_at", order_col).alias("last_failed_at"),
            F.count("*").alias("failure_count"),
        )
        incidents = failure_groups.selectExpr(
            *keys,
            "first.*",
            "last_failed_at",
            "failure_count",
            "after.checked_at AS resolved_at"
        )
        return stage(incidents.withColumnRenamed("checked_at", "opened_at"))
