"""Helper for starting streaming queries with a ``foreachBatch`` sink."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], None],
    checkpoint_dir: str,
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Trigger every ``interval`` (e.g. ``1 minute``); if unset, process available data and stop."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(lambda batch_df, _: process_batch(batch_df))
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .start()
    )
