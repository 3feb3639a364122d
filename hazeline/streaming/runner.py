"""Run a streaming query that applies its micro-batches to warehouse tables."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def run_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], object],
    checkpoint_dir: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Pass each micro-batch to ``process_batch``, resuming from the checkpoint in ``checkpoint_dir``.

    Without ``every``, this processes all available data and then returns. With it, the stream triggers
    at that interval and the running query is returned. After a failure Spark replays the uncommitted
    batch, so ``process_batch`` must be idempotent. For an aggregation, a batch contains the current
    totals of the groups that changed.
    """
    trigger = (
        {"processingTime": f"{every.total_seconds()} seconds"}
        if every
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(lambda batch_df, _: process_batch(batch_df))
        .trigger(**trigger)
        .start()
    )
    if not every:
        query.awaitTermination()
    return query
