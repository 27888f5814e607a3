"""Chain streaming stages by reading the lake's own tables as streaming sources."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickmart.functions.clock import iso_text
from tickmart.headlines.classifier import TitleClassifier
from tickmart.operators.monitoring import RESULT_FIELDS
from tickmart.sources.lake import Lake
from tickmart.streaming import alerts, news, quotes, releases


def run_streaming_pipeline(
    lake: Lake,
    payloads: DataFrame | None = None,
    interval: str | None = None,
    polls: DataFrame | None = None,
    classifier: TitleClassifier = TitleClassifier(),
    only_passed: bool = False,
) -> None:
    """Run ``live_stages`` until all queries terminate. If one fails, the rest are stopped."""
    with live_stages(
        lake, payloads, interval, polls, classifier, only_passed
    ) as queries:
        while queries:
            queries = [query for query in queries if not query.awaitTermination(1)]


@contextmanager
def live_stages(
    lake: Lake,
    payloads: DataFrame | None = None,
    interval: str | None = None,
    polls: DataFrame | None = None,
    classifier: TitleClassifier = TitleClassifier(),
    only_passed: bool = False,
) -> Iterator[list[StreamingQuery]]:
    """Start the collectors, loaders and monitors for quotes, news or both, and stop them on exit.

    Only the collectors read ``payloads`` and ``polls``; downstream stages read the lake, which may
    still be empty. Each has its own checkpoint. With an ``interval`` all stages run concurrently;
    otherwise each processes the available data once its upstream stages have terminated.

    With ``only_passed``, the loaders hold back files with no recorded passing silver check, and an
    additional stage loads them once they pass.
    """
    collectors = []
    consumers = [(alerts.watch_quality, "quality_files")]
    if payloads is not None:
        collectors.append((quotes.collect_checked, payloads))
        consumers.append(
            (partial(quotes.load_listed, only_passed=only_passed), "silver_manifests")
        )
        consumers.append((quotes.track_last_quotes, "silver_quotes"))
    if polls is not None:
        collectors.append((news.collect, polls, classifier))
        consumers.append(
            (partial(news.load_listed, only_passed=only_passed), "silver_manifests")
        )
    if not collectors:
        raise ValueError("a live lake needs broker payloads or feed polls")

    queries = []
    consumer_stages = (
        (start_query, stream_lake_table(lake, table))
        for start_query, table in consumers
    )
    release_stages = [(releases.release_passed,)] if only_passed else []
    with ExitStack() as stack:
        for stage_group in (
            collectors,
            consumer_stages,
            release_stages,
            [(alerts.watch_own_overdue,)],
        ):
            for start_query, *inputs in stage_group:
                queries.append(start_query(lake, *inputs, interval))
                stack.callback(queries[-1].stop)
            if interval is None:
                for query in queries:
                    query.awaitTermination()
        yield queries


def stream_lake_table(lake: Lake, table_name: str) -> DataFrame:
    """Stream the lake's own output using the schema of the input table ``table_name``."""
    match table_name:
        case "silver_quotes":
            return lake.silver.quotes.stream()
        case "silver_manifests":
            return lake.silver.manifests.stream()
        case "quality_files":
            return _to_result_files(lake.ops.check_results.stream())
    raise ValueError(
        f"{table_name} comes from outside the lake, so its folder must be given"
    )


def _to_result_files(results_df: DataFrame) -> DataFrame:
    """Convert each revision to a separate result file write, even if two share a timestamp."""
    written_at = F.expr(
        "timestampadd(MICROSECOND, revision - 1, checked_at) AS written_at"
    )
    checked_at = F.concat(iso_text(F.col("checked_at")), F.lit("+09:00")).alias(
        "checked_at"
    )
    result_json = F.to_json(F.struct(*RESULT_FIELDS, checked_at)).alias("result_json")
    return results_df.select("result_path", written_at, result_json)
