"""Quality-gated ingestion: only collections that pass every check are loaded."""

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmart.functions.clock import to_seoul_time
from tickmart.headlines.classifier import TitleClassifier
from tickmart.jobs import collect_news, collect_prices
from tickmart.jobs.journal import NEWS_JOB, QUOTES_JOB, record_results
from tickmart.jobs.load import NewsLoader, QuoteLoader
from tickmart.operators import ledger, star
from tickmart.operators.checks import QualityError
from tickmart.operators.rows import null_safe_join, last_per_key
from tickmart.sources.lake import Lake
from tickmart.sources.scratch import stage

STAGES = ("raw", "bronze", "silver")


def collect_and_load(
    lake: Lake,
    payloads: DataFrame,
    polls: DataFrame,
    classifier: TitleClassifier,
    strict: bool = False,
) -> None:
    """Collect quotes and news, stop each collection at its first failed check, and load the rest.

    A file with no recorded passing silver check is neither loaded nor marked as loaded. A failure
    never blocks other collections: if ``strict``, ``QualityError`` is raised only after all other
    work completes. The loaders read only manifests from the run date onward; older files are left
    for a recovery run.
    """
    today, errors = to_seoul_time().date(), []
    for collect in (
        partial(collect_prices.collect_quotes, lake, payloads),
        partial(collect_news.collect_news, lake, polls, classifier, in_any_order=True),
    ):
        try:
            collect(strict=strict)
        except QualityError as error:
            errors.append(str(error))
    for loader_cls in (QuoteLoader, NewsLoader):
        loader_cls(lake, only_passed=True).recover(
            today, max_files=None, order=loader_cls.poll_order
        )
    if errors:
        raise QualityError("\n".join(errors))


def recheck_silver(
    lake: Lake, days: Sequence[date] | None = None, strict: bool = False
) -> None:
    """Rerun the silver checks on the files in the manifests for ``days`` (all days by default).

    Use this to backfill missing results, e.g. after repairing a manifest, or to refresh results for
    files that have since been corrupted or repaired. New failures are sent to the alert stream.
    """
    manifests = lake.silver.manifests.read(days).dropDuplicates(
        ["source", "collection_id"]
    )
    results = [
        collector.silver_results(lake, manifests.filter(F.col("source") == source))
        for source, collector in (
            (ledger.QUOTES_SOURCE, collect_prices),
            (ledger.NEWS, collect_news),
        )
    ]
    record_results(lake, *results, strict=strict)


def release_held(lake: Lake, results: DataFrame | None = None) -> None:
    """Load held quotes and articles that have since passed their checks; see ``Loader.release``."""
    for loader_cls in (QuoteLoader, NewsLoader):
        loader_cls(lake, only_passed=True).release(results)


def get_held_files(lake: Lake) -> DataFrame:
    """Return the files the quality gate still blocks from the mart, with hold time and reason.

    ``held_for`` is the failed check's reason, ``unchecked`` if there is no check result, or
    ``unreleased`` if the file has passed and is waiting for ``release_held``.
    """
    active_holds = lake.ops.ledger.absent(lake.ops.holds.read())
    latest_holds = stage(
        last_per_key(active_holds, ledger.FILE_KEY, ["held_at", "result_path"])
    )
    reasons = lake.ops.check_results.matching(
        latest_holds.select("result_path").distinct()
    ).selectExpr(
        "result_path",
        "if(status = 'pass', 'unreleased', get_json_object(details, '$.reason')) AS held_for",
    )
    held_files = null_safe_join(latest_holds, reasons, ["result_path"]).fillna(
        {"held_for": "unchecked"}
    )
    return held_files.select(*ledger.FILE_KEY, "collection_id", "held_at", "held_for")


def get_collection_outcomes(lake: Lake, skipped_quotes: DataFrame) -> DataFrame:
    """Return each collection's outcome, first failed stage, failure reason and fact row count.

    Skipped polls write nothing to the lake, so ``skipped_quotes`` must supply their ``collection_id``.
    """
    key_cols = ["source", "collection_id"]
    check_results = lake.ops.check_results.read().filter(
        F.col("dag_id").isin(QUOTES_JOB, NEWS_JOB)
    )
    raw_reason = F.get_json_object("details", "$.reason")
    # A manifest with no paths means the poll returned no rows.
    reason = F.when(raw_reason == "no_paths", "no_rows").otherwise(raw_reason)
    stage_order = F.array_position(F.lit(list(STAGES)), F.col("stage"))
    failure = F.struct(stage_order.alias("place"), "stage", reason.alias("reason"))
    quote_key = [f"'{ledger.QUOTES_SOURCE}' AS source", "collection_id"]
    is_news = F.col("event_id") == star.NEWS_SOURCE.event_id("source_record_id")
    news = lake.mart.events.read().filter(is_news)
    outcome_inputs = [
        check_results.select(
            *key_cols,
            F.lit(False).alias("is_skipped"),
            F.when(F.col("status") != "pass", failure).alias("failure"),
        ),
        skipped_quotes.selectExpr(*quote_key, "true AS is_skipped"),
        lake.mart.quotes.read().selectExpr(*quote_key, "true AS is_fact"),
        news.selectExpr(
            f"'{ledger.NEWS}' AS source", "collection_id", "true AS is_fact"
        ),
    ]
    return (
        reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
            outcome_inputs,
        )
        .groupBy(*key_cols)
        .agg(
            F.bool_and("is_skipped").alias("is_skipped"),
            F.min("failure").alias("failure"),
            F.count("is_fact").alias("fact_rows"),
        )
        .filter("is_skipped IS NOT NULL")
        .selectExpr(
            *key_cols,
            "if(is_skipped, 'skipped', if(failure IS NULL, 'passed', 'failed')) AS outcome",
            "failure.stage AS failed_stage",
            "failure.reason",
            "fact_rows",
        )
    )
