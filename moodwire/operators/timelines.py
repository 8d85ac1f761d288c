"""Time series of tweet volume and sentiment.

Tweets are pre-aggregated by hour or day. Window functions run only on those aggregates, so their partition
size is bounded by the date range rather than the number of tweets.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    min_by,
    row_number,
    sequence,
    struct,
    unix_date,
    when,
)

from moodwire.functions.times import HOUR, time_bucket, time_bucket_start, utc_day
from moodwire.operators.sentiment import filter_scorable

_HOURS_PER_BLOCK = 10_000


def _with_time_buckets(tweets: DataFrame) -> DataFrame:
    """Drop rows with a null date, and add ``hour`` (hours since the epoch) and ``tweet_day``."""
    return tweets.filter("date IS NOT NULL").withColumns(
        {"hour": time_bucket("date", HOUR), "tweet_day": utc_day("date")}
    )


def aggregate_hourly(annotated: DataFrame) -> DataFrame:
    """Compute hourly counts and mean score, filling gaps between the first and last hour."""
    count_cols = ("n_tweets", "n_keyword", "n_topic")
    hourly = (
        _with_time_buckets(annotated)
        .groupBy("hour")
        .agg(
            count("*").alias("n_tweets"),
            count_if("keyword_hit").alias("n_keyword"),
            count_if("topic_hit").alias("n_topic"),
            avg("score").alias("mean_score"),
        )
        .withColumn(
            "until", coalesce(lead("hour").over(Window.orderBy("hour")) - 1, "hour")
        )
    )
    # Fill the gap after each non-empty hour in blocks, so an outlier date cannot create an oversized array or task.
    blocks = hourly.withColumn(
        "block", explode(sequence("hour", "until", lit(_HOURS_PER_BLOCK)))
    )
    blocks = blocks.repartition(
        annotated.sparkSession.sparkContext.defaultParallelism, "block"
    )
    block_end = least("until", col("block") + (_HOURS_PER_BLOCK - 1))
    has_tweets = col("filled") == col("hour")
    return blocks.withColumn("filled", explode(sequence("block", block_end))).select(
        time_bucket_start(col("filled"), HOUR).alias("hour_start"),
        *[when(has_tweets, col(name)).otherwise(0).alias(name) for name in count_cols],
        when(has_tweets, col("mean_score")).alias("mean_score"),
    )


def daily_weighted_scores(scored: DataFrame) -> DataFrame:
    """Compute three daily mean scores: unweighted, weighted by 1 + retweets, and weighted equally per non-null author."""
    weight = greatest("retweets", lit(0)).cast("double") + 1
    author_totals = (
        _with_time_buckets(filter_scorable(scored))
        .groupBy("tweet_day", "name")
        .agg(
            count("*").alias("n"),
            F.sum("score").alias("score_sum"),
            F.sum(weight).alias("weight"),
            F.sum(weight * col("score")).alias("weighted_sum"),
        )
    )
    return author_totals.groupBy("tweet_day").agg(
        F.sum("n").alias("n_tweets"),
        (F.sum("score_sum") / F.sum("n")).alias("mean_score"),
        (F.sum("weighted_sum") / F.sum("weight")).alias("reach_score"),
        avg(when(isnotnull("name"), col("score_sum") / col("n"))).alias("author_score"),
    )


def rolling_scores_by_country(scored: DataFrame) -> DataFrame:
    """Compute each country's daily mean score and its rolling mean over the trailing seven calendar days."""
    grouped = _with_time_buckets(filter_scorable(scored)).groupBy(
        "country", "tweet_day"
    )
    week_window = (
        Window.partitionBy("country")
        .orderBy(unix_date("tweet_day"))
        .rangeBetween(-6, 0)
    )
    n_week = F.sum("n_tweets").over(week_window)
    return grouped.agg(
        count("*").alias("n_tweets"), F.sum("score").alias("score_sum")
    ).select(
        "country",
        "tweet_day",
        "n_tweets",
        (col("score_sum") / col("n_tweets")).alias("mean_score"),
        n_week.alias("n_week"),
        (F.sum("score_sum").over(week_window) / n_week).alias("week_score"),
    )


def detect_keyword_bursts(
    flagged: DataFrame, min_matches: int = 5, factor: int = 3, baseline_hours: int = 24
) -> DataFrame:
    """Find runs of consecutive hours with a spike in keyword matches, and return each run's total and peak.

    An hour is a spike if it has at least ``min_matches`` and more than ``factor`` times the mean of the preceding
    ``baseline_hours``. Hours without a full baseline period are excluded.
    """
    hour, matches = col("hour"), col("matches")
    hour_window = Window.orderBy("hour")
    baseline_sum = coalesce(
        F.sum(matches).over(hour_window.rangeBetween(-baseline_hours, -1)), lit(0)
    )
    has_baseline = hour >= F.min(hour).over(hour_window) + baseline_hours
    spike_hours = (
        _with_time_buckets(flagged)
        .groupBy("hour")
        .agg(count_if("keyword_hit").alias("matches"))
        .withColumn(
            "hot",
            has_baseline
            & (matches >= min_matches)
            & (matches * baseline_hours > baseline_sum * factor),
        )
        .filter("hot")
        .withColumn("run", hour - row_number().over(hour_window))
    )
    bursts = spike_hours.groupBy("run").agg(
        time_bucket_start(F.min(hour), HOUR).alias("burst_start"),
        time_bucket_start(F.max(hour) + 1, HOUR).alias("burst_end"),
        F.sum(matches).alias("n_matches"),
        time_bucket_start(min_by(hour, struct(-matches, hour)), HOUR).alias(
            "peak_hour"
        ),
        F.max(matches).alias("peak_matches"),
    )
    return bursts.drop("run")


def compare_sentiment_around_peak(
    annotated: DataFrame, window_hours: int = 24
) -> DataFrame:
    """Compare the sentiment of all tweets per country before and after the start of the keyword's peak hour.

    Each period lasts ``window_hours``. The peak is collected first so that the second scan's date filter can be
    pushed down to the source.
    """
    hourly_counts = (
        _with_time_buckets(annotated).filter("keyword_hit").groupBy("hour").count()
    )
    peak_hour = hourly_counts.agg(
        min_by("hour", struct(-col("count"), "hour"))
    ).first()[0]
    start, peak_start, end = (
        time_bucket_start(lit(peak_hour) + offset, HOUR)
        for offset in (-window_hours, 0, window_hours)
    )
    date = col("date")
    score_before = when(date < peak_start, col("score"))
    score_after = when(date >= peak_start, col("score"))
    return (
        filter_scorable(annotated)
        .filter((date >= start) & (date < end))
        .groupBy("country")
        .agg(
            peak_start.alias("peak_hour"),
            count(score_before).alias("n_before"),
            count(score_after).alias("n_after"),
            avg(score_before).alias("mean_before"),
            avg(score_after).alias("mean_after"),
            (avg(score_after) - avg(score_before)).alias("shift"),
        )
    )
