"""Bronze quality checks on the raw contents of a landing folder with one file per response.

The folder is read in month-sized batches, so the driver never indexes its full history. Files are
validated in the tasks that read them, and only the check results are staged and shuffled.
"""

from collections.abc import Callable, Collection
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmart.functions.parsing import extract_date
from tickmart.jobs.journal import record_results
from tickmart.operators import broker, checks, feeds
from tickmart.operators.rows import first_per_key, without
from tickmart.sources import files, landed
from tickmart.sources.lake import Lake
from tickmart.sources.landing_zone import DAYS_PER_LISTING, Landing, finished_days
from tickmart.sources.scratch import stage, staging

_KEY_COLUMNS = ["collection_id"]


def check_feed_folder(
    lake: Lake,
    root: str,
    expected: DataFrame | None = None,
    strict: bool = False,
    only_new: bool = False,
) -> DataFrame:
    """Validate the feed polls under ``root``, record the results in the lake and return the findings.

    Returns one finding per collection that has a file or whose ``collection_id`` is in
    ``expected``. If a collection has multiple files, the first failing one is reported.
    If ``strict``, a failure raises ``QualityError`` after the results are stored.

    Use ``only_new`` for scheduled, incremental runs. It skips listing days that were already complete
    when an earlier incremental run checked them, and expects only collections whose ID has another date.
    """

    def validate(days: landed.Days) -> DataFrame:
        return checks.check_bronze_feed_files(
            landed.read_feed_texts(lake.spark, root, days)
        )

    landing = Landing.of_source("feed_payloads", root)
    return _run_audit(
        lake, landing, checks.FEED_FILE, validate, expected, strict, only_new
    )


def check_broker_folder(
    lake: Lake,
    root: str,
    expected: DataFrame | None = None,
    strict: bool = False,
    only_new: bool = False,
) -> DataFrame:
    """Validate the broker payloads under ``root``; see ``check_feed_folder``."""

    def validate(days: landed.Days) -> DataFrame:
        payloads = landed.read_broker_files(lake.spark, root, days)
        return checks.check_bronze_records(broker.parse_payloads(payloads))

    landing = Landing.of_source("broker_payloads", root)
    return _run_audit(
        lake, landing, checks.BROKER_FILE, validate, expected, strict, only_new
    )


def _run_audit(
    lake: Lake,
    landing: Landing,
    check: checks.Check,
    validate: Callable[[landed.Days], DataFrame],
    expected: DataFrame | None,
    strict: bool,
    only_new: bool,
) -> DataFrame:
    """Run the audit, saving progress after the results so an interrupted run never skips a day."""
    progress = lake.ops.audit_progress
    landing_path = files.qualified(lake.spark, landing.root)
    checkpoint = (
        progress.read().filter(F.col("landing") == landing_path).first()
        if only_new
        else None
    )
    audited_days = checkpoint.finished_days if checkpoint else []
    days = landing.day_folders(lake.spark).keys()
    if audited_days and expected is not None:
        collection_date = extract_date(F.col("collection_id")).cast("string")
        expected = expected.filter(~collection_date.isin(audited_days))
    findings = _compute_findings(
        landing.root, validate, days - set(audited_days), expected
    )
    results = check.results(findings, "audit")
    record_results(lake, results)
    if only_new and (completed_days := finished_days(days)) != audited_days:
        with lake.journaling():
            progress.upsert(
                lake.spark.createDataFrame(
                    [(landing_path, completed_days)], progress.schema
                )
            )
    if strict:
        checks.require_passed(results)
    return findings


def _compute_findings(
    root: str,
    validate: Callable[[landed.Days], DataFrame],
    days: Collection[str],
    expected: DataFrame | None,
) -> DataFrame:
    """Return one finding per collection. Reads the folder even with no days, so a bad path fails."""
    with staging() as stage_temp:
        batch_results = []
        for batch in list(batched(sorted(days), DAYS_PER_LISTING)) or [()]:
            checked = validate(batch).select(
                *_KEY_COLUMNS, "status", "reason", *checks.FILE_DETAIL_COLUMNS
            )
            with feeds.limit_arrow_batch_size(checked):
                batch_results.append(stage_temp(checked))
        failures_first = [F.col("reason").isNull(), "file_path"]
        findings = stage_temp(
            first_per_key(
                reduce(DataFrame.union, batch_results), _KEY_COLUMNS, failures_first
            )
        )
        missing_keys = without(
            (findings if expected is None else expected).select(*_KEY_COLUMNS),
            findings,
            _KEY_COLUMNS,
        )
        missing_findings = missing_keys.distinct().select(
            *_KEY_COLUMNS,
            F.lit("fail").alias("status"),
            F.lit("missing_or_empty").alias("reason"),
            F.concat(F.lit(f"{root}/*/*/collection_id="), *_KEY_COLUMNS).alias(
                "file_path"
            ),
        )
        return stage(findings.unionByName(missing_findings, allowMissingColumns=True))
