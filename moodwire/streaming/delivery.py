"""Streaming jobs that write tweets to the report, the tweet store, an archive or per-topic partitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_micros

from moodwire.functions.text import fingerprint
from moodwire.functions.times import utc_day
from moodwire.operators.flags import DEFAULT_FLAG_RULES, FlagRules
from moodwire.operators.lexicon import Lexicon
from moodwire.operators.report import REPORT_SCHEMA, build_report
from moodwire.operators.store import DELIVERY_ORDER, get_latest_messages
from moodwire.operators.watch_lists import WatchLists
from moodwire.sinks.tables import AppendTable, KeyedTable
from moodwire.sources.messages import (
    select_valid_messages,
    drop_valid_payloads,
    select_rejected_messages,
)
from moodwire.sources.schemas import (
    MESSAGE_SCHEMA,
    REJECTED_MESSAGE_SCHEMA,
    TWEET_SCHEMA,
)
from moodwire.streaming.base import (
    ROCKSDB_STATE_SETTINGS,
    FeedJob,
    deduplicate_within_batches,
)
from moodwire.workspace import cached


class ReportStream(FeedJob):
    """Appends a report row for each valid message with tokens, and quarantines invalid messages."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        lexicon: Lexicon,
        rules: FlagRules = DEFAULT_FLAG_RULES,
    ):
        super().__init__(
            spark,
            root,
            AppendTable(spark, f"{root}/report", {"msg_id": "bigint", **REPORT_SCHEMA}),
        )
        self.quarantine = AppendTable(
            spark, f"{root}/quarantine", REJECTED_MESSAGE_SCHEMA
        )
        self._lexicon = lexicon
        self._rules = rules

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(drop_valid_payloads(batch_df)) as decoded_df:
            self.quarantine.append(select_rejected_messages(decoded_df), batch_id)
            self.table.append(
                build_report(
                    select_valid_messages(decoded_df),
                    self._lexicon,
                    self._rules,
                    keep=("msg_id",),
                ),
                batch_id,
            )


class TweetIngest(FeedJob):
    """Upserts the latest delivered version of each tweet, and quarantines invalid messages.

    The table ranks each ID's rows by delivery order, so an older message processed out of order has no effect
    and a batch never needs to read existing rows.
    """

    def __init__(self, spark: SparkSession, root: str):
        columns = {**TWEET_SCHEMA, "msg_id": "bigint", "received_at": "timestamp"}
        super().__init__(
            spark,
            root,
            KeyedTable(
                spark, f"{root}/tweets", columns, ["id"], newest_by=DELIVERY_ORDER
            ),
        )
        self.quarantine = AppendTable(
            spark, f"{root}/quarantine", REJECTED_MESSAGE_SCHEMA
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(drop_valid_payloads(batch_df)) as decoded_df:
            self.quarantine.append(select_rejected_messages(decoded_df), batch_id)
            self.table.upsert(
                get_latest_messages(select_valid_messages(decoded_df)), batch_id
            )

    def result(self) -> DataFrame:
        return self.table.read().drop("received_at")


class RedeliveryFilter(FeedJob):
    """Deduplicates tweet versions, however late they are redelivered. Keeps a 32-byte state key per version."""

    query_settings = ROCKSDB_STATE_SETTINGS

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(
            spark, root, AppendTable(spark, f"{root}/versions", TWEET_SCHEMA)
        )

    def transform(self, decoded_df: DataFrame) -> DataFrame:
        version_hash = fingerprint(
            *[unix_micros(name) if name == "date" else name for name in TWEET_SCHEMA]
        )
        return (
            deduplicate_within_batches(
                select_valid_messages(decoded_df).select(*TWEET_SCHEMA)
            )
            .withColumn("version", version_hash)
            .dropDuplicates(["version"])
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.append(batch_df, batch_id)


class TopicRouter(FeedJob):
    """Appends each valid message to the partition of every watch list topic that it matches."""

    def __init__(self, spark: SparkSession, root: str, watch_lists: WatchLists):
        columns = {"topic": "string", "msg_id": "bigint"}
        columns |= {
            name: TWEET_SCHEMA[name] for name in ("id", "date", "text", "hashtags")
        }
        super().__init__(
            spark,
            root,
            AppendTable(spark, f"{root}/topics", columns, partition_by="topic"),
        )
        self._watch_lists = watch_lists

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.append(
            self._watch_lists.matches(select_valid_messages(batch_df)), batch_id
        )

    def result(self) -> DataFrame:
        # An empty-string partition value is read back as null.
        return self.table.read().fillna("", "topic")


class FeedArchive(FeedJob):
    """Archives every raw message byte for byte, partitioned by UTC arrival day, for ``replay_archive`` to read.

    Each row also stores the tweet ``id``, if the message is valid, and the broker partition and offset. A source
    without a broker is treated as a single partition with ``msg_id`` as the offset.
    """

    def __init__(self, spark: SparkSession, root: str):
        columns = {
            **MESSAGE_SCHEMA,
            "feed_partition": "int",
            "feed_offset": "bigint",
            "id": "bigint",
            "arrival_day": "date",
        }
        super().__init__(
            spark,
            root,
            AppendTable(spark, f"{root}/archive", columns, partition_by="arrival_day"),
        )

    def transform(self, decoded_df: DataFrame) -> DataFrame:
        if "feed_partition" not in decoded_df.columns:
            decoded_df = decoded_df.withColumns(
                {"feed_partition": lit(0), "feed_offset": col("msg_id")}
            )
        return decoded_df.withColumn("arrival_day", utc_day("received_at")).select(
            *self.table.columns
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.append(batch_df, batch_id)
