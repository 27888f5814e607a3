"""Data quality gate for loads that ingest silver rows directly, without manifests.

Like other loads, these admit a file only if it has a stored passing check result. The lake's own
files are checked at collection time. External files are checked on submission, and the results are
stored before any row is loaded, so every failure reaches alerting even if the load then aborts.
"""

from pyspark.sql import DataFrame

from tickmart.jobs.journal import (
    NEWS_JOB,
    QUOTES_JOB,
    record_results,
    with_admission_status,
)
from tickmart.operators import checks
from tickmart.operators.rows import without
from tickmart.sources.lake import Lake

SCREENING_JOB = "screen_silver"


def screen_files(lake: Lake, table_name: str, df: DataFrame) -> DataFrame:
    """Validate the rows of a silver table per file and return the rows of the files that pass.

    One incomplete row rejects its whole file. A resubmitted file is revalidated, and its result is
    stored only if it changed. ``df`` is read several times, so stage it if it is costly to compute.
    """
    check, required_columns = checks.SILVER_FILE_CHECKS[table_name]
    record_results(
        lake,
        check.results(
            checks.check_file_completeness(df, required_columns), SCREENING_JOB
        ),
    )
    return _filter_admitted(lake, df, check, SCREENING_JOB)


def read_passed_quotes(lake: Lake) -> DataFrame:
    """Read the lake's silver quotes whose latest silver check passed."""
    return _filter_admitted(
        lake, lake.silver.quotes.read(), checks.SILVER_QUOTE, QUOTES_JOB
    )


def read_passed_articles(lake: Lake) -> DataFrame:
    """Read the lake's silver articles from polls whose latest silver check passed.

    A file last written by a failed poll falls back to its first-seen version, if that one passed.
    """
    latest_df, first_seen_df = (
        _filter_admitted(lake, table.read(), checks.SILVER_POLL, NEWS_JOB)
        for table in (lake.silver.articles, lake.silver.first_sightings)
    )
    return latest_df.unionByName(
        without(first_seen_df, latest_df, ["silver_path"]).drop("position")
    )


def get_screening_results(lake: Lake) -> DataFrame:
    """Return the latest check result for each external file, with its ``null_columns``."""
    results_df = lake.ops.check_results.read().filter(f"dag_id = '{SCREENING_JOB}'")
    return results_df.selectExpr(
        "source",
        "run_id AS silver_path",
        "status",
        "get_json_object(details, '$.null_columns') AS null_columns",
    )


def _filter_admitted(
    lake: Lake, df: DataFrame, check: checks.Check, job: str
) -> DataFrame:
    return (
        with_admission_status(lake, df, check, job)
        .filter("is_admitted")
        .select(*df.columns)
    )
