"""Tests for grouping consecutive check failures into incidents. All results are synthetic."""

from datetime import date

from pyspark.sql import functions as F

from tests.made_up import MONDAY, at, make_df, make_result_file, values
from tickmart.cli import main
from tickmart.functions.clock import floor_time
from tickmart.jobs import journal, upkeep
from tickmart.operators import checks, monitoring
from tickmart.operators.incidents import group_failures_into_incidents

INCIDENT_COLUMNS = ("opened_at", "last_failed_at", "failure_count", "resolved_at")


def test_incident_stays_open_across_time_buckets_until_next_pass(spark):
    status_by_time = {
        "09:00": "pass",
        "09:50": "fail",
        "11:10": None,
        "14:00": "pass",
        "14:01": "pass",
    }
    rows = [
        make_result_file("a", f"{time}:00", status, message=time)
        for time, status in status_by_time.items()
    ]
    rows += [make_result_file("a", "15:00:00", "warn")] * 2 + [
        make_result_file("never failed", "09:00:00")
    ]
    writes_df = monitoring.parse_result_writes(make_df(spark, "quality_files", rows))
    incidents_df = group_failures_into_incidents(
        writes_df, "written_at", floor_time(F.col("written_at"), 60)
    )
    assert values(incidents_df, "result_path", "message", *INCIDENT_COLUMNS) == [
        ("a", "09:50", at("09:50"), at("11:10"), 2, at("14:00")),
        ("a", None, at("15:00"), at("15:00"), 1, None),
    ]


def test_lake_incidents_use_revision_order_when_timestamps_tie(spark, lake, tmp_path):
    schema = "collection_id STRING, reason STRING"
    for reason in ("refused", None, "refused"):
        checked_df = checks.apply_check_rules(
            make_df(spark, schema, [("20250331T090000_0000000a", reason)])
        )
        journal.record_results(
            lake, checks.RAW_DAILY.results(checked_df, "job", at("09:00"))
        )
    incidents_df = upkeep.get_lake_incidents(lake, [MONDAY])
    assert values(incidents_df, "failure_count", "resolved_at") == [
        (1, None),
        (1, at("09:00")),
    ]
    assert upkeep.get_lake_incidents(lake, [date(2025, 4, 1)]).isEmpty()
    main(["incidents", f"--lake={lake.root}", f"--out={tmp_path}/open", "--open"])
    assert values(spark.read.json(f"{tmp_path}/open"), "message") == ["failed: refused"]


def test_lake_without_results_has_no_incidents(lake):
    assert upkeep.get_lake_incidents(lake).isEmpty()
