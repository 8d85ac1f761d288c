"""Shared base for streaming jobs: checkpointing, idempotent batch writes and state tables."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import isnotnull
from pyspark.sql.streaming import StreamingQuery

from moodwire.files import Location
from moodwire.functions.times import DAY, HOUR, micros_between, time_bucket
from moodwire.sinks.tables import AppendTable, KeyedTable, PartitionedTable
from moodwire.sources.messages import decode
from moodwire.sources.schemas import Columns
from moodwire.workspace import scratch_scope

MAX_DELAY = DAY

# Per-tweet state is too large for the heap. RocksDB stores it on disk and checkpoints only the changelog.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# A query copies the session config on startup, so jobs that modify the config must start one at a time.
_query_start_lock = threading.Lock()


def is_on_time() -> Column:
    """Return whether a message has a date and arrived at most ``MAX_DELAY`` after it. Never null."""
    return isnotnull("date") & (micros_between("date", "received_at") <= MAX_DELAY)


def deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch, without a shuffle.

    Unlike an aggregation, streaming ``dropDuplicates`` has no map-side combine. Without this step, all copies
    of a heavily duplicated message would be shuffled to a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)


@contextmanager
def _with_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class FeedJob(ABC):
    """Base class for a streaming job that stores its checkpoint and tables under ``root``.

    On restart, Spark replays the last unfinished micro-batch with the same batch ID and messages. The tables
    skip batch IDs they have already committed, which gives exactly-once semantics.
    """

    output_mode = "append"
    query_settings: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, root: str, table: AppendTable | KeyedTable):
        self.spark = spark
        self.root = root
        self.table = table

    def transform(self, decoded_df: DataFrame) -> DataFrame:
        """Apply the transformations that run inside the streaming query."""
        return decoded_df

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of :meth:`transform` output. ``table`` must be written last."""

    def result(self) -> DataFrame:
        """Read the job's current output from storage."""
        return self.table.read()

    def start(self, messages_df: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the job. ``trigger`` takes the arguments of ``DataStreamWriter.trigger``."""
        checkpoint_path = f"{self.root}/checkpoint"
        if not Location(self.spark, checkpoint_path).exists() and self.table.commits():
            # Batch IDs would restart from 0, and the tables would skip those batches as already committed.
            raise FileNotFoundError(
                f"{self.root} has tables but no checkpoint; restore it or use a new folder"
            )
        writer = self.transform(decode(messages_df)).writeStream.outputMode(
            self.output_mode
        )
        if trigger:
            writer = writer.trigger(**trigger)
        with _query_start_lock, _with_default_settings(self.spark, self.query_settings):
            return writer.foreachBatch(self._write_once).start(
                checkpointLocation=checkpoint_path
            )

    def catch_up(self, messages_df: DataFrame) -> DataFrame:
        """Process all currently available messages, stop the query and return the result."""
        query = self.start(messages_df, availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()

    def _write_once(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.complete(batch_id):
            # Spark's state store advances only if the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(self.spark):
            self.write_batch(batch_df, batch_id)


class HourlyState(PartitionedTable):
    """State table partitioned by epoch hour of ``date``, so a batch can read only the partitions it needs."""

    def __init__(self, spark: SparkSession, root: str, columns: Columns):
        super().__init__(spark, root, columns, partition_by="hour")

    def add(self, df: DataFrame, batch_id: int) -> tuple[DataFrame, set[int]]:
        """Append a batch and return its rows and hours. The rows are read back so that their size is known."""
        self.write(df.withColumn("hour", time_bucket("date", HOUR)), batch_id)
        return self.read_batch(batch_id)

    def read_around(self, hours: Iterable[int]) -> DataFrame:
        """Read the partitions for ``hours``, plus the hour before and after each."""
        return self.read({hour + offset for hour in hours for offset in (-1, 0, 1)})
