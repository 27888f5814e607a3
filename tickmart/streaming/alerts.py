"""Monitoring streams for failed quality checks and overdue files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickmart.functions.clock import floor_time
from tickmart.operators import ledger, monitoring
from tickmart.operators.rows import semi_join, without
from tickmart.sources.files import has_data
from tickmart.sources.lake import Lake
from tickmart.sources.loads import PartitionWrite
from tickmart.sources.scratch import staged
from tickmart.streaming.batches import start_foreach_batch


def watch_quality(
    lake: Lake, quality_files: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``lake.ops.quality_alerts``: failed check attempts per hour, source and stage.

    Each attempt is logged once, and the hours affected by a batch are recomputed from the log.
    """
    log = lake.ops.check_attempts
    checked_at = F.col("checked_at")

    def process_batch(batch_df: DataFrame) -> None:
        parsed_df = monitoring.parse_result_writes(batch_df).filter(
            checked_at.isNotNull()
        )
        with_hour_df = parsed_df.withColumn("hour_start", floor_time(checked_at, 60))
        with staged(with_hour_df.dropDuplicates(list(log.key))) as attempts_df:
            log.insert_absent(attempts_df)
            hours_df = attempts_df.select("hour_start").distinct()
            affected_df = semi_join(log.near(attempts_df), hours_df, ["hour_start"])
            lake.ops.quality_alerts.upsert(
                monitoring.count_failed_attempts(affected_df)
            )

    return start_foreach_batch(
        quality_files, process_batch, lake.stream_progress("quality_alerts"), interval
    )


def watch_overdue(
    lake: Lake, manifests: DataFrame, marks: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``lake.ops.overdue_files``: files not loaded within their source's lookback window.

    The streams are unioned rather than joined, so a file's manifest and load marker may arrive in
    either order, however late. A file is removed once a marker shows that it was loaded on time.
    """
    timestamps_df = ledger.file_moments(manifests, marks)
    checkpoint_dir = lake.stream_progress("overdue_files")
    return start_foreach_batch(
        timestamps_df,
        lambda df: _record_file_timestamps(lake, df),
        checkpoint_dir,
        interval,
    )


def watch_own_overdue(lake: Lake, interval: str | None = None) -> StreamingQuery:
    """Like ``watch_overdue``, for the lake's own manifests and ledger. Markers arrive on commit."""
    ledger_table = lake.ops.ledger
    commits_df = lake.loads.stream().filter(F.col("table_name") == ledger_table.name)
    combined_df = lake.silver.manifests.stream().unionByName(
        commits_df, allowMissingColumns=True
    )

    def process_batch(batch_df: DataFrame) -> None:
        commit_rows = (
            batch_df.filter("write_id IS NOT NULL")
            .select(*PartitionWrite._fields)
            .collect()
        )
        # Skip directories removed by compaction; the stream also lists the compacted replacement.
        writes = [
            w
            for w in map(PartitionWrite._make, commit_rows)
            if has_data(lake.spark, ledger_table.location(w))
        ]
        _record_file_timestamps(
            lake, ledger.file_moments(batch_df, ledger_table.scan(writes))
        )

    return start_foreach_batch(
        combined_df, process_batch, lake.stream_progress("own_overdue_files"), interval
    )


def _record_file_timestamps(lake: Lake, batch_df: DataFrame) -> None:
    log = lake.ops.file_moments
    overdue_table = lake.ops.overdue_files
    key = ledger.FILE_KEY
    with staged(
        ledger.get_earliest_timestamps(ledger.filter_scheduled_sources(batch_df))
    ) as timestamps_df:
        log.insert_absent(timestamps_df)
        earliest_df = ledger.get_earliest_timestamps(
            semi_join(log.near(timestamps_df), timestamps_df, key)
        )
        unchanged_df = without(
            overdue_table.near(timestamps_df), timestamps_df, key
        ).drop("file_day")
        affected_days = (
            timestamps_df.select(overdue_table.derived["file_day"]).distinct().collect()
        )
        overdue_df = unchanged_df.unionByName(ledger.overdue_files(earliest_df))
        overdue_table.replace(overdue_df, clearing=[day for (day,) in affected_days])
