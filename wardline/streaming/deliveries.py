"""Streaming file sources and exactly-once micro-batch sinks."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from wardline.operators.dedupe import keep_last
from wardline.sources.releases import Draft, Release, open_release
from wardline.workspace import scratch_folder

# Approximate minimum rows per file when a replayed micro-batch is split to use all cores.
MIN_FILE_ROWS = 20_000


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    files_per_delivery: int = 1_000,
) -> DataFrame:
    """Read a directory of Parquet files as a stream."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_delivery)
        .parquet(input_dir)
    )


def replay_as_stream(df: DataFrame, num_batches: int = 3) -> DataFrame:
    """Replay a static DataFrame as micro-batches to backfill a new stream's output."""
    spark = df.sparkSession
    replay_dir = scratch_folder(spark, "deliveries")
    rows_per_batch = math.ceil(df.count() / num_batches)
    files_per_batch = min(
        2 * spark.sparkContext.defaultParallelism, rows_per_batch // MIN_FILE_ROWS + 1
    )
    df.write.option(
        "maxRecordsPerFile", math.ceil(rows_per_batch / files_per_batch)
    ).parquet(replay_dir)
    num_files = len(spark.read.schema(df.schema).parquet(replay_dir).inputFiles())
    return read_parquet_stream(
        spark,
        replay_dir,
        df.schema,
        files_per_delivery=math.ceil(num_files / num_batches),
    )


@dataclass(frozen=True)
class StreamOutput:
    """The output location and trigger interval for a stream.

    Without an ``interval`` such as ``5 minutes``, the stream processes all available data and stops.
    """

    spark: SparkSession
    root: str
    interval: str | None = None

    def writer(self, stream: DataFrame, checkpoint_name: str) -> DataStreamWriter:
        """Create a stream writer with this output's trigger and the named checkpoint."""
        writer = stream.writeStream.option(
            "checkpointLocation", f"{self.root}/checkpoints/{checkpoint_name}"
        )
        return (
            writer.trigger(processingTime=self.interval)
            if self.interval
            else writer.trigger(availableNow=True)
        )

    def append(self, stream: DataFrame, table: str) -> StreamingQuery:
        """Start appending a stream to a Parquet table."""
        return (
            self.writer(stream, table).format("parquet").start(f"{self.root}/{table}")
        )

    def appended(self, table: str) -> DataFrame:
        """Read a table written by ``append``."""
        return self.spark.read.parquet(f"{self.root}/{table}")

    def publish(
        self, stream: DataFrame, write_batch: Callable[[Draft, DataFrame], object]
    ) -> StreamingQuery:
        """Start publishing one release per micro-batch; ``write_batch`` writes the new or changed rows."""
        release = self.release()

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            nonlocal release
            if release.figures.get("delivery") == batch_id:
                # Already published before the restart. Spark must still evaluate the batch to restore its state.
                batch_df.write.format("noop").mode("append").save()
                return
            draft = release.draft()
            write_batch(draft, batch_df)
            draft.report(delivery=batch_id)
            release = draft.publish()

        return (
            self.writer(stream, "releases")
            .outputMode("update")
            .foreachBatch(process_batch)
            .start()
        )

    def release(self) -> Release:
        """Open the latest release written by ``publish``."""
        return open_release(self.spark, self.root)


@dataclass(frozen=True)
class LiveTable:
    """A merge-on-read table with one current row per key. Each micro-batch appends only its changes.

    The last row by ``order_by`` is current; ``summed`` columns are totaled across all rows for the key.
    """

    name: str
    keys: Sequence[str]
    order_by: Sequence[str]
    summed: Sequence[str] = ()

    def merge(self, df: DataFrame) -> DataFrame:
        """Deduplicate to the latest row per key, totaling the ``summed`` columns."""
        sums = {name: F.sum(name) for name in self.summed}
        return keep_last(df, self.keys, self.order_by, **sums).select(*df.columns)

    def store(self, draft: Draft, updates_df: DataFrame) -> DataFrame:
        """Append updates to the draft release and return the stored rows."""
        return draft.append(self.name, updates_df, compact=self.merge)

    def read(self, release: Release) -> DataFrame:
        """Read the current row for each key."""
        return self.merge(release.read(self.name))


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()
