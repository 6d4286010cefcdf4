"""Streaming table sinks with exactly-once semantics across restarts."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from matchframe.sources.folders import scratch_scope
from matchframe.sources.versioned import VersionedTable

BatchHandler = Callable[[DataFrame, int], object]


def append_stream(
    stream_df: DataFrame,
    output_path: str,
    table_name: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Append a stream's new rows to the named table and return the table's contents.

    Spark's file sink logs the files of committed batches, and readers see only those. One log entry
    covers all partitions, so each batch is committed atomically across them.
    """
    writer = (
        stream_df.writeStream.trigger(availableNow=True)
        .format("parquet")
        .partitionBy(*partition_by)
    )
    query = writer.start(
        f"{output_path}/{table_name}",
        checkpointLocation=f"{output_path}/checkpoint/{table_name}",
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return stream_df.sparkSession.read.schema(stream_df.schema).parquet(
        f"{output_path}/{table_name}"
    )


def update_table(
    stream_df: DataFrame,
    table: VersionedTable,
    output_path: str,
    apply_batch: BatchHandler | None = None,
) -> DataFrame:
    """Process each micro-batch with `apply_once` and return the table's contents.

    For a streaming aggregation, a batch contains only the keys that changed.
    """
    query = (
        stream_df.writeStream.outputMode("update")
        .trigger(availableNow=True)
        .foreachBatch(partial(apply_once, table, apply_batch=apply_batch))
        .start(checkpointLocation=f"{output_path}/checkpoint")
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return table.read()


def apply_once(
    table: VersionedTable,
    batch: DataFrame,
    number: int,
    apply_batch: BatchHandler | None = None,
) -> None:
    """Apply a batch to a table idempotently, using an upsert by default.

    `apply_batch` must commit its result with the batch ID (`number`) as the table version, so that
    a batch replayed after a restart is detected and skipped.
    """
    if number > table.latest_version():
        with scratch_scope(table.spark):
            (apply_batch or table.upsert)(batch, number)
    else:
        # The batch must still be executed for the stream's state store to advance.
        batch.write.format("noop").mode("append").save()
