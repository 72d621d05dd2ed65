"""Run a streaming query as a series of micro-batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from ordermill.settings import Pace
from ordermill.storage.scratch import scratch_scope


def for_each_batch(
    stream_df: DataFrame,
    checkpoint: str,
    pace: Pace,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call ``process_batch`` with each micro-batch of new rows or updated aggregates, and its ID.

    After a restart, Spark replays the uncommitted batch with the same ID and rows, so
    ``process_batch`` must be idempotent.
    """

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(stream_df.sparkSession):
            process_batch(batch_df, batch_id)

    trigger = (
        {"processingTime": pace.watch_every}
        if pace.watch_every
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(process_with_cleanup)
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
