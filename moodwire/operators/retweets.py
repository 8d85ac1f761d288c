"""Match retweets to their original posts.

A retweet references its original only by author and text, so the join key is a fingerprint of those two values.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    expr,
    greatest,
    isnotnull,
    lag,
    lower,
    timestamp_micros,
    unix_micros,
    when,
)

from moodwire.functions.numbers import floor_divide
from moodwire.functions.text import (
    fingerprint,
    strip_retweet_prefix,
    extract_retweeted_handle,
)
from moodwire.functions.times import SECOND, time_bucket
from moodwire.operators.relational import accumulate, join_dimension
from moodwire.workspace import materialize


def post_join_key() -> Column:
    """Return the key that joins a post to its retweets, or null if its author or text is null."""
    return when(
        isnotnull("name") & isnotnull("text"), fingerprint(lower("name"), "text")
    )


def retweet_join_key() -> Column:
    """Return the :func:`post_join_key` of the retweeted post, or null if the row is not a retweet."""
    return when(
        extract_retweeted_handle().isNotNull(),
        fingerprint(extract_retweeted_handle(), strip_retweet_prefix()),
    )


def summarize_cascades(tweets: DataFrame) -> DataFrame:
    """Return retweet and author counts, date range and original id (if stored) per retweeted handle and body."""
    retweets = (
        tweets.filter(col("text").startswith("RT @"))
        .withColumns(
            {"handle": extract_retweeted_handle(), "body": strip_retweet_prefix()}
        )
        .filter("handle IS NOT NULL")
    )
    cascades = retweets.groupBy("handle", "body").agg(
        count_distinct("id").alias("n_retweets"),
        count_distinct("name").alias("n_authors"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    originals = tweets.groupBy(post_join_key().alias("key")).agg(
        F.min("id").alias("original_id")
    )
    return (
        cascades.withColumn("key", fingerprint("handle", "body"))
        .join(originals, "key", "left")
        .drop("key")
    )


def count_retweets_per_post(
    posts: DataFrame, retweets: DataFrame, window_micros: int
) -> DataFrame:
    """Count the distinct retweets with the same key dated 0 to ``window_micros`` after each post.

    Both inputs must have ``key``, ``id`` and ``date``. Returns the posts with at least one such retweet, adding
    ``n_retweets`` and ``first_retweet``.

    Many posts and retweets can share a key, so a sweep line is used instead of a many-to-many join. Time is split
    into buckets of ``window_micros``, and each key and bucket is scanned in reverse time order. A retweet adds +1
    where it enters the window and -1 where it leaves, so the cumulative sum at a post's date is its retweet count.
    """
    bucketed = retweets.select(
        "key",
        "id",
        unix_micros("date").alias("at"),
        time_bucket("date", window_micros).alias("home"),
    )
    replicated = bucketed.withColumn("slot", explode(array("home", col("home") - 1)))
    # A retweet counts for posts up to its last date in the bucket, and for posts within one window of its next date.
    bounds = replicated.groupBy("key", "slot", "id").agg(
        expr("max(at) FILTER (WHERE home = slot) AS last"),
        expr("min(at) FILTER (WHERE home > slot) AS next"),
    )
    window_exit_expr = (
        f"IF(next IS NULL, NULL, greatest(next - {window_micros} - 1, last))"
    )
    deltas = bounds.selectExpr(
        "key",
        "slot",
        f"stack(3, next, 1, {window_exit_expr}, -1, last, 1) AS (at, step)",
    )
    retweet_events = replicated.selectExpr(
        "key", "slot", "at", "timestamp_micros(at) AS retweeted"
    )
    post_events = posts.select(
        "key",
        time_bucket("date", window_micros).alias("slot"),
        unix_micros("date").alias("at"),
        "date",
    )

    events = (
        deltas.filter("at IS NOT NULL")
        .unionByName(retweet_events, allowMissingColumns=True)
        .unionByName(post_events, allowMissingColumns=True)
        .groupBy("key", "slot", (-col("at")).alias("backwards"))
        .agg(
            F.sum("step").alias("n_retweets"),
            F.min("retweeted").alias("first_retweet"),
            F.min("date").alias("date"),
        )
    )
    cumulative = accumulate(
        events,
        ["key", "slot"],
        "backwards",
        SECOND,
        {"n_retweets": F.sum, "first_retweet": F.min},
    )
    retweet_counts = cumulative.filter("date IS NOT NULL AND n_retweets > 0").select(
        "key", "date", "n_retweets", "first_retweet"
    )
    return join_dimension(posts, retweet_counts, ["key", "date"])


def count_retweets_across_versions(
    versions: DataFrame, retweets: DataFrame, window_micros: int
) -> DataFrame:
    """Count the distinct retweets per id dated within ``window_micros`` after any of its ``versions``.

    Summing per-version counts would double-count retweets that follow several versions. Each id's windows are
    therefore converted to disjoint intervals, so a retweet with a single key and date falls into at most one.
    These retweets are counted with cumulative sums. Only retweets with multiple keys or dates need a range join.
    """
    intervals = materialize(_merge_intervals(versions, window_micros), "intervals")
    retweet_events = retweets.select(
        "key", col("id").alias("retweet_id"), unix_micros("date").alias("at")
    ).distinct()
    retweet_events = materialize(
        join_dimension(
            retweet_events, retweet_events.groupBy("retweet_id").count(), ["retweet_id"]
        ),
        "retweets",
    )
    return (
        _count_by_cumulative_sum(intervals, retweet_events.filter("count = 1"))
        .unionByName(
            _count_by_range_join(
                intervals, retweet_events.filter("count > 1"), window_micros
            )
        )
        .groupBy("id")
        .agg(
            F.sum("n").alias("n_retweets"),
            timestamp_micros(F.min("first")).alias("first_retweet"),
        )
    )


def _merge_intervals(versions: DataFrame, window_micros: int) -> DataFrame:
    """Merge the versions' retweet windows into disjoint ``[start, end)`` intervals per id and key."""
    # Dates in the same bucket are less than one window apart, so their windows form one contiguous interval.
    date_micros = unix_micros("date")
    intervals = versions.groupBy(
        "id", "key", time_bucket("date", window_micros).alias("home")
    )
    intervals = intervals.agg(
        F.min(date_micros).alias("start"),
        (F.max(date_micros) + window_micros + 1).alias("end"),
    )
    previous_end = lag("end").over(Window.partitionBy("id", "key").orderBy("home"))
    return intervals.withColumn("start", greatest("start", previous_end))


def _count_by_cumulative_sum(
    intervals: DataFrame, retweet_events: DataFrame
) -> DataFrame:
    """Count retweets per interval as the number at or after its start minus the number at or after its end."""
    endpoints = intervals.selectExpr(
        "id", "key", "home", "stack(2, -start, 1, -end, -1) AS (backwards, sign)"
    )
    events = (
        retweet_events.selectExpr("key", "-at AS backwards", "at")
        .unionByName(endpoints.select("key", "backwards"), allowMissingColumns=True)
        .groupBy("key", "backwards")
        .agg(count("at").alias("n"), F.min("at").alias("first"))
    )
    cumulative = accumulate(
        events, ["key"], "backwards", SECOND, {"n": F.sum, "first": F.min}
    )
    by_interval = join_dimension(endpoints, cumulative, ["key", "backwards"]).groupBy(
        "id", "key", "home"
    )
    return (
        by_interval.agg(expr("sum(sign * n) AS n"), F.min("first").alias("first"))
        .filter("n > 0")
        .drop("key", "home")
    )


def _count_by_range_join(
    intervals: DataFrame, retweet_events: DataFrame, window_micros: int
) -> DataFrame:
    bucketed_intervals = intervals.withColumn(
        "slot", explode(array("home", col("home") + 1))
    )
    return (
        join_dimension(
            retweet_events.withColumn("slot", floor_divide(col("at"), window_micros)),
            bucketed_intervals,
            ["key", "slot"],
        )
        .filter("at >= start AND at < end")
        .groupBy("id")
        .agg(count_distinct("retweet_id").alias("n"), F.min("at").alias("first"))
    )
