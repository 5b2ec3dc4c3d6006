"""Shared streaming infrastructure: checkpointing, exactly-once sinks and late data handling."""

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cartatlas.functions import times
from cartatlas.sinks.versioned import CommitMetadata, VersionedTable
from cartatlas.sources.tables import SCHEMAS
from cartatlas.workspace import configured

_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# For jobs whose state can outgrow the executors' heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A job that stores its tables and checkpoints in one directory. Reusing the directory resumes the job.

    Queries start with the session configuration plus the job's own `settings`. For jobs that temporarily keep every
    row in state, `memory_seconds` is the state retention period.
    """

    settings: Mapping[str, str] = {}
    memory_seconds: float = math.inf

    def __init__(self, spark: SparkSession, job_dir: str):
        self.spark = spark
        self.folder = str(job_dir)

    @abstractmethod
    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's latest committed output."""

    def start(self, stream: DataFrame, **trigger: str | bool) -> list[StreamingQuery]:
        """Start the queries with a trigger such as ``processingTime="1 minute"``, or with Spark's default."""
        writers = {
            name: writer.trigger(**trigger) if trigger else writer
            for name, writer in self.writers(stream).items()
        }
        checkpoint_dir = f"{self.folder}/checkpoints"
        # State partitions are never coalesced, so default to one per core unless the session sets a partition count.
        num_partitions = self.spark.conf.get(
            _PARTITIONS_SETTING, str(self.spark.sparkContext.defaultParallelism)
        )
        with configured(
            self.spark, {_PARTITIONS_SETTING: num_partitions, **self.settings}
        ):
            return [
                writer.start(checkpointLocation=f"{checkpoint_dir}/{name}")
                for name, writer in writers.items()
            ]

    @contextmanager
    def running(
        self, stream: DataFrame, **trigger: str | bool
    ) -> Iterator[list[StreamingQuery]]:
        """Start and yield the queries, then stop them when the context exits."""
        queries = self.start(stream, **trigger)
        try:
            yield queries
        finally:
            for query in queries:
                query.stop()

    def drain(self, stream: DataFrame) -> None:
        """Process all available data, then stop."""
        with self.running(stream, availableNow=True) as queries:
            for query in queries:
                query.awaitTermination()


def arrives_within(max_delay: int) -> Column:
    """Return whether a purchase has a valid event time and was received 0 to `max_delay` seconds after it."""
    delay = times.epoch_seconds("received_at") - F.col("event_ts")
    return F.when(
        times.is_valid_time("event_ts"), delay.between(0, max_delay)
    ).eqNullSafe(True)


class BoundedLatenessJob(StreamJob):
    """A job that accepts purchases up to `max_delay` seconds after their event time and quarantines the rest.

    Lateness is determined by each row's own `received_at`. As long as micro-batches arrive in that order, batch
    boundaries do not affect the result. Rows from a file that lands out of order are still counted.
    """

    def __init__(self, spark: SparkSession, job_dir: str, max_delay: int = times.DAY):
        super().__init__(spark, job_dir)
        self.max_delay = max_delay

    @abstractmethod
    def write_on_time(self, purchases: DataFrame) -> DataStreamWriter:
        """Return the stream writer for on-time purchases."""

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        is_on_time = arrives_within(self.max_delay)
        quarantine_writer = (
            stream.filter(~is_on_time)
            .writeStream.format("parquet")
            .option("path", f"{self.folder}/set_aside")
        )
        return {
            "on_time": self.write_on_time(stream.filter(is_on_time)),
            "set_aside": quarantine_writer,
        }

    def set_aside(self) -> DataFrame:
        """Read the quarantined rows, which arrived too late, too early or without a valid timestamp."""
        return self.spark.read.schema(SCHEMAS["purchases"]).parquet(
            f"{self.folder}/set_aside"
        )


def commit_each_batch(
    stream: DataFrame,
    table: VersionedTable,
    commit: Callable[[VersionedTable, DataFrame, CommitMetadata], None],
) -> DataStreamWriter:
    """Call `commit(table, batch_df, metadata)` once per micro-batch; it must commit data and metadata atomically."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > table.notes.get("batch_id", -1):
            commit(table, batch_df, {"batch_id": batch_id})
            table.merge_writes()
        else:
            # This batch is already committed, but it must still be consumed to advance Spark's state store.
            batch_df.write.format("noop").mode("append").save()

    return stream.writeStream.outputMode("update").foreachBatch(process_batch)


def upsert_aggregates(
    existing_df: DataFrame, updates_df: DataFrame, *keys: str
) -> DataFrame:
    """Upsert `updates_df` into `existing_df`. Counts only increase, so the highest count marks a key's latest row."""
    metric_cols = [name for name in updates_df.columns if name not in keys]
    combined_df = existing_df.select(updates_df.columns).unionByName(updates_df)
    return combined_df.groupBy(*keys).agg(
        *(F.max_by(name, "sales_count").alias(name) for name in metric_cols)
    )
