"""Streaming job that counts the retweets each post receives in its first hour."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, create_map, explode, lit

from moodwire.functions.times import HOUR, time_bucket
from moodwire.operators.relational import join_dimension
from moodwire.operators.retweets import (
    count_retweets_per_post,
    count_retweets_across_versions,
    post_join_key,
    retweet_join_key,
)
from moodwire.operators.store import id_bucket, collect_id_buckets
from moodwire.sinks.tables import KeyedTable
from moodwire.sources.messages import select_valid_messages
from moodwire.streaming.base import FeedJob, HourlyState, is_on_time
from moodwire.workspace import materialize

RETWEET_WINDOW = HOUR

_VERSION_SCHEMA = {"key": "binary", "id": "bigint", "date": "timestamp"}
_COUNTS_SCHEMA = {"n_retweets": "bigint", "first_retweet": "timestamp"}


class EarlyRetweets(FeedJob):
    """Counts the distinct retweets dated within an hour after each original post. Either may arrive first.

    Every message is stored as a candidate original and, if it is a retweet, also as a retweet. Each batch recounts
    the post versions (key, ID and date) that it may affect, then aggregates those counts by post ID.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(
            spark,
            root,
            KeyedTable(
                spark, f"{root}/counts", {"id": "bigint", **_COUNTS_SCHEMA}, ["id"]
            ),
        )
        self._seen = HourlyState(
            spark, f"{root}/seen", {**_VERSION_SCHEMA, "is_retweet": "boolean"}
        )
        columns = {**_VERSION_SCHEMA, **_COUNTS_SCHEMA, "id_range": "bigint"}
        self._versions = KeyedTable(
            spark,
            f"{root}/versions",
            columns,
            list(_VERSION_SCHEMA),
            partition_by="id_range",
        )

    def transform(self, decoded_df: DataFrame) -> DataFrame:
        join_keys = explode(
            create_map(lit(False), post_join_key(), lit(True), retweet_join_key())
        )
        return (
            select_valid_messages(decoded_df)
            .filter(is_on_time())
            .select("id", "date", join_keys.alias("is_retweet", "key"))
            .dropna()
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        new_events_df, hours = self._seen.add(batch_df, batch_id)
        self._versions.upsert(
            self._recount_versions(new_events_df, hours).withColumn(
                "id_range", id_bucket()
            ),
            batch_id,
        )
        self.table.upsert(
            self._sum_up(self._versions.read_batch(batch_id).select("id").distinct()),
            batch_id,
        )

    def _recount_versions(self, new_events_df: DataFrame, hours: set[int]) -> DataFrame:
        nearby_events_df = self._seen.read_around(hours).drop("batch")
        retweeted_keys_df = (
            nearby_events_df.filter("is_retweet").select("key").distinct()
        )
        affected_keys_df = (
            new_events_df.select("key")
            .distinct()
            .join(retweeted_keys_df, "key", "left_semi")
        )
        events_df = materialize(
            join_dimension(
                nearby_events_df, affected_keys_df, ["key"], "left_semi"
            ).distinct(),
            "retweet-events",
        )
        # These posts' retweet windows overlap the batch's hours and are fully covered by the partitions read above.
        is_affected = col("hour").isin(hours | {hour - 1 for hour in hours})
        posts_df = events_df.filter(~col("is_retweet") & is_affected)
        return count_retweets_per_post(
            posts_df.select(*_VERSION_SCHEMA),
            events_df.filter("is_retweet"),
            RETWEET_WINDOW,
        )

    def _sum_up(self, ids_df: DataFrame) -> DataFrame:
        """Return the retweet totals for ``ids_df``. Nearly all IDs have one retweeted version and reuse its counts."""
        partition_filter = col("id_range").isin(collect_id_buckets(ids_df))
        versions_df = self._versions.read(
            narrow=lambda df: join_dimension(
                df.filter(partition_filter), ids_df, ["id"], "left_semi"
            )
        )
        versions_df = materialize(versions_df, "retweeted-versions")
        duplicate_ids_df = versions_df.groupBy("id").count().filter("count > 1")
        multi_version_df = join_dimension(
            versions_df, duplicate_ids_df, ["id"], "left_semi"
        )
        hours = multi_version_df.agg(collect_set(time_bucket("date", HOUR))).first()[0]
        if not hours:
            return versions_df
        single_version_df = join_dimension(
            versions_df, duplicate_ids_df, ["id"], "left_anti"
        ).select("id", *_COUNTS_SCHEMA)
        retweets_df = self._seen.read_around(hours).filter("is_retweet")
        return single_version_df.unionByName(
            count_retweets_across_versions(
                multi_version_df, retweets_df, RETWEET_WINDOW
            )
        )
