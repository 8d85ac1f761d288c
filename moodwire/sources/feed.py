"""Streaming readers for the message feed, with columns ``msg_id``, ``received_at`` and ``value``."""

import math
import time
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from moodwire.files import Location
from moodwire.sources.schemas import (
    BROKER_RECORD_SCHEMA,
    MESSAGE_SCHEMA,
    conform_to_schema,
    to_ddl,
)
from moodwire.workspace import new_temp_path

# File sources require an explicit schema. Others, such as Kafka, have a fixed schema and reject a user-specified one.
_FILE_FORMATS = ("parquet", "orc", "json", "csv", "avro", "xml")
_KAFKA_OFFSET_BITS = 48
_MIN_REPLAY_FILE_BYTES = 256 * 1024


def open_feed(
    spark: SparkSession,
    source_format: str,
    options: Mapping[str, object],
    broker_records: bool = False,
) -> DataFrame:
    """Open a streaming source by its Spark format and options. Options set to None are ignored.

    The source must provide messages or, with ``broker_records``, the records that :func:`kafka_records_to_messages`
    expects. Non-file sources need their connector on the classpath.
    """
    reader = spark.readStream.format(source_format)
    reader = reader.options(
        **{key: value for key, value in options.items() if value is not None}
    )
    if source_format in _FILE_FORMATS:
        reader = reader.schema(
            to_ddl(BROKER_RECORD_SCHEMA if broker_records else MESSAGE_SCHEMA)
        )
    return (
        kafka_records_to_messages(reader.load())
        if broker_records or source_format == "kafka"
        else conform_to_schema(reader.load(), MESSAGE_SCHEMA)
    )


def read_feed(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream messages from Parquet files as they arrive in ``input_dir``."""
    return open_feed(
        spark, "parquet", {"path": input_dir, "maxFilesPerTrigger": files_per_batch}
    )


def kafka_records_to_messages(records_df: DataFrame) -> DataFrame:
    """Convert one topic's Kafka records to messages, deriving ``msg_id`` from ``feed_partition`` and ``feed_offset``."""
    return conform_to_schema(records_df, BROKER_RECORD_SCHEMA).selectExpr(
        f"shiftleft(bigint(partition), {_KAFKA_OFFSET_BITS}) + offset AS msg_id",
        "timestamp AS received_at",
        "value",
        "partition AS feed_partition",
        "offset AS feed_offset",
    )


def replay_archive(
    spark: SparkSession, archive_path: str, n_batches: int = 3
) -> DataFrame:
    """Stream a Parquet archive of messages in about ``n_batches`` micro-batches, e.g. for a backfill.

    Files are read with their stored schema and then cast. A micro-batch consumes whole files, so an archive with too
    few files is first repartitioned into a temporary copy. Feed job results do not depend on batch order or size.
    """
    archive_df = spark.read.parquet(archive_path)
    if len(archive_df.inputFiles()) < n_batches:
        archive_path = _split_archive(
            conform_to_schema(archive_df, MESSAGE_SCHEMA),
            Location(spark, archive_path).size(),
            n_batches,
        )
        archive_df = spark.read.schema(to_ddl(MESSAGE_SCHEMA)).parquet(archive_path)
    files_per_batch = max(1, len(archive_df.inputFiles()) // n_batches)
    reader = spark.readStream.schema(archive_df.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return conform_to_schema(reader.parquet(archive_path), MESSAGE_SCHEMA)


def _split_archive(messages_df: DataFrame, n_bytes: int, n_batches: int) -> str:
    """Rewrite an archive to a temporary directory with enough files for ``n_batches``, in arrival order."""
    spark = messages_df.sparkSession
    max_files_per_batch = math.ceil(n_bytes / (n_batches * _MIN_REPLAY_FILE_BYTES))
    files_per_batch = min(max_files_per_batch, spark.sparkContext.defaultParallelism)
    replay_dir = new_temp_path(spark, "replay")
    messages_df.repartitionByRange(
        n_batches * files_per_batch, "received_at", "msg_id"
    ).write.parquet(replay_dir)
    # The file source processes files in order of modification time.
    now_ms = int(time.time() * 1000)
    for age_seconds, path in enumerate(
        reversed(Location(spark, replay_dir).glob("part-*"))
    ):
        Location(spark, path).set_modified(now_ms - age_seconds * 1000)
    return replay_dir
