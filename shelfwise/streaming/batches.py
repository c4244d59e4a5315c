"""``foreachBatch`` helpers for exactly-once micro-batch processing."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shelfwise.sources.scratch import scratch_scope
from shelfwise.sources.snapshots import Transaction, SnapshotStore

_QUERY_ID_PROPERTY = "sql.streaming.queryId"


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and trigger interval for a streaming query.

    With an ``interval`` such as ``"1 minute"``, the query runs until stopped. Without one, it
    processes the available messages and terminates. Restarting with the same checkpoint resumes it.
    """

    checkpoint: str
    interval: str | None = None

    def below(self, name: str) -> StreamRun:
        """Return a copy that checkpoints to the subdirectory ``name``, for a separate query."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return stream_df.writeStream.option(
            "checkpointLocation", self.checkpoint
        ).trigger(**trigger)


@dataclass(frozen=True)
class BatchIdentity:
    """A micro-batch ID that is stable across replays and changes with a new checkpoint."""

    query_id: str
    number: int

    def __str__(self) -> str:
        return f"batch-{self.query_id}-{self.number:012d}"


def for_each_batch(
    stream_df: DataFrame,
    config: StreamRun,
    handler: Callable[[DataFrame, BatchIdentity], None],
) -> StreamingQuery:
    """Start a query that calls ``handler`` on each micro-batch of ``stream_df``.

    ``handler`` must be idempotent. Its scratch tables are cleaned up after each batch.
    """

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        spark = batch_df.sparkSession
        with scratch_scope(spark):
            handler(
                batch_df,
                BatchIdentity(
                    spark.sparkContext.getLocalProperty(_QUERY_ID_PROPERTY),
                    batch_number,
                ),
            )

    return config.writer(stream_df).foreachBatch(process_batch).start()


def update_store(
    stream_df: DataFrame,
    config: StreamRun,
    store: SnapshotStore,
    apply_batch: Callable[[Transaction, DataFrame], None],
    **settings: int,
) -> StreamingQuery:
    """Start a query that applies each micro-batch to ``store`` exactly once, in one transaction.

    A store is bound to the checkpoint and ``settings`` of its first write. A different checkpoint
    would double-count messages, and different settings would misinterpret the stored data.
    """

    def apply_once(batch_df: DataFrame, batch_id: BatchIdentity) -> None:
        writer_metadata = {"query_id": batch_id.query_id, **settings}
        properties = store.snapshot().properties
        if properties.get("fed_by", writer_metadata) != writer_metadata:
            raise ValueError(
                f"the store is fed by the stream {properties['fed_by']}, not by {writer_metadata}"
            )
        if properties.get("last_batch", -1) >= batch_id.number:
            return
        with store.change() as txn:
            apply_batch(txn, batch_df)
            txn.properties.update(fed_by=writer_metadata, last_batch=batch_id.number)

    return for_each_batch(stream_df, config, apply_once)
