"""Start streaming queries that pass each micro-batch to an idempotent handler."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


class MicroBatch(NamedTuple):
    """A micro-batch's 0-based number and a load ID that is unique across streams. Both are stable on replay."""

    number: int
    load_id: str


def start_stream(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, MicroBatch], None],
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``handler`` with each micro-batch's new or updated rows.

    With a ``trigger_interval`` such as ``"1 minute"``, the query runs until stopped. Otherwise it processes the
    available data and terminates, which suits scheduled jobs.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch_df, MicroBatch(batch_id, f"{query_id}-{batch_id}"))

    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(process_batch)
    )
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    ).start()
