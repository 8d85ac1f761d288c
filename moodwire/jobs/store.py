"""Jobs that validate, compact and update the stored tweets."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr, lit, when

from moodwire.errors import reconcile
from moodwire.operators.store import (
    id_bucket,
    collect_id_buckets,
    get_latest_non_null_fields,
    flag_missing_fields,
    upsert_tweets,
    one_row_per_id,
)
from moodwire.sinks.exports import require_paths_absent, write_parquet
from moodwire.sinks.tables import AppendTable, PartitionedTable
from moodwire.sources.messages import (
    select_valid_messages,
    decode,
    drop_valid_payloads,
    select_rejected_messages,
)
from moodwire.sources.schemas import (
    REJECTED_MESSAGE_SCHEMA,
    TWEET_SCHEMA,
    conform_to_schema,
)
from moodwire.workspace import materialize

log = logging.getLogger(__name__)


def validate(df: DataFrame, output: str, quarantine: str) -> DataFrame:
    """Write complete tweets to ``output`` and the rest to ``quarantine``; return the union of the written data."""
    require_paths_absent(df.sparkSession, output, quarantine)
    flagged = flag_missing_fields(conform_to_schema(df, TWEET_SCHEMA))
    accepted = write_parquet(flagged.filter("accepted").select(*TWEET_SCHEMA), output)
    rejected = write_parquet(
        flagged.filter("NOT accepted").drop("accepted"), quarantine
    )
    n_accepted = accepted.count()
    n_rejected = rejected.count()
    reconcile("Accepted plus rejected rows", n_accepted + n_rejected, df.count())
    log.info("Accepted %d tweets and rejected %d", n_accepted, n_rejected)
    return accepted.selectExpr("*", "'' AS missing", "true AS accepted").union(
        rejected.selectExpr("*", "false")
    )


def compact(tweets: DataFrame, output: str) -> DataFrame:
    """Deduplicate by id into ``output``, reconcile against the source and return the written data."""
    require_paths_absent(tweets.sparkSession, output)
    written = write_parquet(one_row_per_id(tweets), output)
    signed_counts = written.selectExpr("id", "1 AS kept", "n_rows").union(
        tweets.selectExpr("id", "0", "-1")
    )
    id_checks = signed_counts.groupBy("id").agg(
        expr("sum(kept) = 1 AND sum(n_rows) = 0 AS accounted_for")
    )
    reconcile(
        "Ids lost, repeated or miscounted",
        id_checks.filter("NOT accounted_for").count(),
        0,
    )
    return written


def decode_archive(messages: DataFrame, quarantine: str) -> DataFrame:
    """Return each message's ``msg_id``, ``valid`` and tweet fields. Also write invalid messages to ``quarantine``."""
    require_paths_absent(messages.sparkSession, quarantine)
    decoded = _decode_and_materialize(messages)
    write_parquet(select_rejected_messages(decoded), quarantine)
    return decoded.select("msg_id", "valid", *TWEET_SCHEMA)


def _decode_and_materialize(messages: DataFrame) -> DataFrame:
    """Decode the messages and materialize the result for reuse."""
    return materialize(drop_valid_payloads(decode(messages)), "decoded")


class TweetStore:
    """Maintains a mutable ``tweets`` table and a ``quarantine`` table of feed messages that could not be applied.

    The tweets are partitioned by id range, and a merge reads and rewrites only the affected partitions.
    """

    def __init__(self, spark: SparkSession, root: str):
        schema = {**TWEET_SCHEMA, "outcome": "string"}
        self.tweets = PartitionedTable(
            spark, f"{root}/tweets", schema, "id_range", replacing=True
        )
        self.quarantine = AppendTable(
            spark, f"{root}/quarantine", REJECTED_MESSAGE_SCHEMA
        )

    def create(self, tweets: DataFrame) -> None:
        """Initialize the store with ``tweets``. No-op if it is already initialized."""
        self.tweets.write(
            conform_to_schema(tweets, TWEET_SCHEMA).withColumns(
                {"outcome": lit("inserted"), "id_range": id_bucket()}
            ),
            0,
        )

    def read(self) -> DataFrame:
        """Return all tweets, with each row's ``outcome`` from the latest merge."""
        is_latest_batch = col("batch") == len(self.tweets.commits()) - 1
        outcome = when(is_latest_batch, col("outcome")).otherwise("unchanged")
        return self.tweets.read().select(*TWEET_SCHEMA, outcome.alias("outcome"))

    def merge(self, messages: DataFrame) -> dict[str, int]:
        """Upsert an archive of messages atomically across partitions and return the row count per outcome."""
        decoded = _decode_and_materialize(messages)
        self.quarantine.complete(len(self.quarantine.commits()))
        newly_rejected = select_rejected_messages(decoded).join(
            self.quarantine.read(), "msg_id", "left_anti"
        )
        self.quarantine.append(newly_rejected, len(self.quarantine.commits()))

        batch_id = len(self.tweets.commits())
        existing = self.tweets.read(collect_id_buckets(select_valid_messages(decoded)))
        merged = upsert_tweets(
            existing, get_latest_non_null_fields(select_valid_messages(decoded))
        )
        self.tweets.write(merged.withColumn("id_range", id_bucket()), batch_id)

        count_exprs = [
            count_if(col("outcome") == name).alias(name)
            for name in ("inserted", "updated")
        ]
        counts = self.tweets.read_batch(batch_id)[0].agg(*count_exprs).first().asDict()
        counts["unchanged"] = self.tweets.read().count() - sum(counts.values())
        log.info("Merged the feed: %s", counts)
        return counts
