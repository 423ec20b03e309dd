"""Run streaming queries from their checkpoints."""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from framemill.session import defaults, listing_defaults
from framemill.sinks.parquet import parquet_options
from framemill.storage.locations import child_names
from framemill.storage.scratch import scratch_scope

# Late notifications must not be dropped, so state never expires. It is therefore kept on disk in
# RocksDB rather than on the heap, unless the session config overrides this.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class MicroBatch(NamedTuple):
    """A micro-batch. `token` is an idempotency key for table writes, stable across replays."""

    rows: DataFrame
    number: int
    token: str


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and trigger settings for a streaming job.

    By default the job processes all available input and returns. Stopping it before the last file
    raises an error, so that callers can't mistake a partial result for a complete one. If `every`
    is set to a trigger interval such as '1 minute', it polls for input until the query is stopped.
    """

    checkpoint: str
    every: str | None = None

    def for_each_batch(
        self,
        stream: DataFrame,
        handler: Callable[[MicroBatch], object],
        mode: str = "append",
    ) -> None:
        """Pass each micro-batch to `handler`. The last batch may be replayed after a restart.

        If the stream has never had input, `handler` gets one empty batch to create its tables.
        """
        spark = stream.sparkSession
        last_started_id = self._last_begun(spark)
        handler = scratch_scope()(handler)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id <= last_started_id:
                # On replay, `handler` may skip committed writes and never read the batch. Force
                # evaluation, because streaming state only advances when the batch is computed.
                batch_df.write.format("noop").mode("append").save()
            query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            query_hash = hashlib.sha256(
                f"{query_id or self.checkpoint}".encode()
            ).hexdigest()[:16]
            handler(MicroBatch(batch_df, batch_id, f"{query_hash}_{batch_id}"))

        self._run(
            spark, stream.writeStream.outputMode(mode).foreachBatch(process_batch)
        )
        if self._last_begun(spark) < 0:
            handler(MicroBatch(spark.createDataFrame([], stream.schema), 0, "no_input"))

    def append_parquet(self, stream: DataFrame, target: str) -> DataFrame:
        """Append to a Parquet table through Spark's exactly-once file sink."""
        spark = stream.sparkSession
        if _last_batch(spark, f"{target}/_spark_metadata") > self._last_begun(spark):
            # The sink would treat this stream's next batches as replays and skip them.
            raise ValueError(
                f"{target} was written with another checkpoint than {self.checkpoint}"
            )
        sink = stream.writeStream.format("parquet").options(
            path=target, **parquet_options(stream)
        )
        self._run(spark, sink)
        return spark.read.schema(stream.schema).parquet(target)

    def stop(self, spark: SparkSession) -> None:
        """Stop the active query that uses this checkpoint, if any."""
        for query in spark.streams.active:
            if query.name == self.checkpoint:
                query.stop()

    def _last_begun(self, spark: SparkSession) -> int:
        return _last_batch(spark, f"{self.checkpoint}/offsets")

    def _run(self, spark: SparkSession, writer: DataStreamWriter) -> None:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = writer.option("checkpointLocation", self.checkpoint).trigger(**trigger)
        writer = writer.queryName(self.checkpoint)
        with defaults(spark, _STATE_DEFAULTS | listing_defaults(spark)):
            query = writer.start()
            query.awaitTermination()
        if not self.every and (not query.lastProgress or _has_pending_files(query)):
            raise InterruptedError(
                f"the stream at {self.checkpoint} was stopped; run it again"
            )


def _has_pending_files(query: StreamingQuery) -> bool:
    """Return whether any file source of a terminated query has uncommitted input.

    The query status is the same whether it finished or was stopped, so compare source offsets.
    """
    execution = query._jsq.streamingQuery()
    sources = execution.sources()
    for source in map(sources.apply, range(sources.size())):
        if source.getClass().getSimpleName() == "FileStreamSource":
            latest = source.latestOffset(None, source.getDefaultReadLimit())
            committed = execution.committedOffsets().get(source)
            if latest is not None and (
                committed.isEmpty() or committed.get().json() != latest.json()
            ):
                return True
    return False


def _last_batch(spark: SparkSession, log_folder: str) -> int:
    """Return the highest batch ID in a streaming metadata log, or -1 if the log is empty."""
    batch_ids = (
        name.removesuffix(".compact") for name in child_names(spark, log_folder)
    )
    return max(
        (int(batch_id) for batch_id in batch_ids if batch_id.isdigit()), default=-1
    )
