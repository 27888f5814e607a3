"""Streaming stage that releases files held by the quality gate once they pass their checks."""

from pyspark.sql.streaming import StreamingQuery

from tickmart.jobs.gate import release_held
from tickmart.sources.lake import Lake
from tickmart.streaming.batches import start_foreach_batch


def release_passed(lake: Lake, interval: str | None = None) -> StreamingQuery:
    """Stream changes to the silver check results and load each held file as soon as it passes.

    The loader streams process each manifest only once, so they never retry a file they held back.
    """
    changes_df = lake.ops.check_results.stream().filter("stage = 'silver'")
    lake, checkpoint_dir = lake.patient(), lake.stream_progress("release_passed")
    return start_foreach_batch(
        changes_df, lambda df: release_held(lake, df), checkpoint_dir, interval
    )
