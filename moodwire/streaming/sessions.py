"""Streaming job that sessionizes posts by author."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    sequence,
    size,
    timestamp_micros,
)

from moodwire.functions.times import HOUR, MINUTE, micros_between, time_bucket
from moodwire.operators.flags import DEFAULT_FLAG_RULES, FlagRules
from moodwire.operators.relational import join_dimension
from moodwire.sinks.tables import KeyedTable
from moodwire.sources.messages import select_valid_messages
from moodwire.streaming.base import FeedJob, HourlyState, is_on_time
from moodwire.workspace import materialize

_SESSION_SPAN_SCHEMA = {
    "name": "string",
    "first_date": "timestamp",
    "last_date": "timestamp",
}
_POST_SCHEMA = {
    "name": "string",
    "id": "bigint",
    "date": "timestamp",
    "keyword_hit": "boolean",
}


class AuthorSessions(FeedJob):
    """Tracks each author's sessions, including open ones. Inactivity of ``gap`` microseconds or more starts a new one.

    Posts are pre-aggregated into time buckets of width ``gap``, so no bucket spans two sessions. Only buckets and
    sessions are sorted, never individual posts, so a continuously posting account does not overload one task.
    A late message may move a session's start or merge two sessions; the superseded sessions are deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        rules: FlagRules = DEFAULT_FLAG_RULES,
        gap: int = 30 * MINUTE,
    ):
        columns = {**_SESSION_SPAN_SCHEMA, "n_tweets": "bigint", "n_keyword": "bigint"}
        super().__init__(
            spark,
            root,
            KeyedTable(spark, f"{root}/sessions", columns, ["name", "first_date"]),
        )
        self._posts = HourlyState(spark, f"{root}/posts", _POST_SCHEMA)
        self._rules = rules
        self._gap = gap

    def transform(self, decoded_df: DataFrame) -> DataFrame:
        posts_df = select_valid_messages(decoded_df).filter(
            is_on_time() & isnotnull("name")
        )
        return posts_df.withColumn("keyword_hit", self._rules.keyword_hit())

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        new_posts_df, hours = self._posts.add(batch_df, batch_id)
        if not hours:
            return
        changed_df = materialize(
            self._changed_sessions(new_posts_df, min(hours)), "sessions"
        )
        superseded_df = changed_df.selectExpr(
            "name", "explode(array_remove(stored_starts, first_date))", "last_date"
        )
        updates_df = self._recount(changed_df, batch_id).unionByName(
            superseded_df.toDF(*_SESSION_SPAN_SCHEMA), allowMissingColumns=True
        )
        self.table.upsert(updates_df, batch_id, delete_if=isnull("n_tweets"))

    def _changed_sessions(self, new_posts_df: DataFrame, first_hour: int) -> DataFrame:
        """Return the sessions containing new posts, with those posts' ID range and the stored sessions each covers."""
        buckets_df = new_posts_df.groupBy(
            "name", time_bucket("date", self._gap).alias("slot")
        ).agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
        )
        is_merge_candidate = col("last_date") >= timestamp_micros(
            lit(first_hour * HOUR - self._gap)
        )
        authors_df = new_posts_df.select("name").distinct()
        stored_sessions_df = self.table.read(
            narrow=lambda df: join_dimension(
                df.filter(is_merge_candidate), authors_df, ["name"], "left_semi"
            )
        )

        author_window = Window.partitionBy("name").orderBy("first_date", "slot")
        previous_end = F.max("last_date").over(
            author_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            buckets_df.unionByName(stored_sessions_df, allowMissingColumns=True)
            .withColumn(
                "after_pause", micros_between(previous_end, "first_date") >= self._gap
            )
            .withColumn("session", count_if("after_pause").over(author_window))
            .groupBy("name", "session")
            .agg(
                *[F.min(name).alias(name) for name in ("first_date", "min_id")],
                *[F.max(name).alias(name) for name in ("last_date", "max_id")],
                expr(
                    "collect_list(first_date) FILTER (WHERE slot IS NULL) AS stored_starts"
                ),
                F.sum("n_tweets").alias("stored_tweets"),
                F.sum("n_keyword").alias("stored_keyword"),
            )
            .filter("min_id IS NOT NULL")
            .withColumn("extends", size("stored_starts") == 1)
        )

    def _recount(self, changed_df: DataFrame, batch_id: int) -> DataFrame:
        """Count the distinct tweet IDs in each changed session.

        A session that extends a single stored session only adds the IDs first seen in this batch, so a
        long-running session is not fully recounted on every batch. New and merged sessions are counted in full.
        """

        def total_count(stored_col: str, first_batch_col: str) -> Column:
            return expr(
                f"IF(extends, {stored_col} + count_if({first_batch_col} = {batch_id}), count({first_batch_col}))"
            )

        buckets = sequence(
            time_bucket("first_date", self._gap), time_bucket("last_date", self._gap)
        )
        session_buckets_df = changed_df.drop("stored_starts").withColumn(
            "slot", explode(buckets)
        )
        posts_df = self._posts_to_check(changed_df).withColumn(
            "slot", time_bucket("date", self._gap)
        )
        session_cols = [
            *_SESSION_SPAN_SCHEMA,
            "extends",
            "stored_tweets",
            "stored_keyword",
        ]
        return (
            join_dimension(posts_df, session_buckets_df, ["name", "slot"])
            .filter("NOT extends OR id BETWEEN min_id AND max_id")
            .groupBy(*session_cols, "id")
            .agg(
                expr("min(batch) AS seen_in"),
                expr("min(batch) FILTER (WHERE keyword_hit) AS matched_in"),
            )
            .groupBy(*session_cols)
            .agg(
                total_count("stored_tweets", "seen_in"),
                total_count("stored_keyword", "matched_in"),
            )
            .drop("extends", "stored_tweets", "stored_keyword")
            .toDF(*self.table.columns)
        )

    def _posts_to_check(self, changed_df: DataFrame) -> DataFrame:
        """Read posts in the changed sessions' hours. IDs increase over time, so the ID filter skips most old Parquet files."""
        exploded_hours = explode(
            sequence(time_bucket("first_date", HOUR), time_bucket("last_date", HOUR))
        )
        session_hours_df = changed_df.withColumn("hour", exploded_hours)
        hours, full_scan_hours, min_id, max_id = session_hours_df.selectExpr(
            "collect_set(hour)",
            "collect_set(hour) FILTER (WHERE NOT extends)",
            "min(min_id)",
            "max(max_id)",
        ).first()
        incremental_posts_df = self._posts.read(set(hours) - set(full_scan_hours))
        return self._posts.read(full_scan_hours).union(
            incremental_posts_df.filter(col("id").between(min_id, max_id))
        )
