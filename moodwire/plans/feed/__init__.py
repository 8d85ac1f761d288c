"""Queries that run each streaming job to completion on a replay of the archived feed."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from moodwire.sources.feed import replay_archive
from moodwire.sources.folder import DataFolder
from moodwire.streaming.alerts import KeywordAlerts
from moodwire.streaming.base import FeedJob
from moodwire.streaming.delivery import (
    RedeliveryFilter,
    ReportStream,
    TopicRouter,
    TweetIngest,
)
from moodwire.streaming.early_retweets import EarlyRetweets
from moodwire.streaming.sessions import AuthorSessions
from moodwire.streaming.totals import (
    FeedHealth,
    HourlySentiment,
    MatchTotals,
    RetweetGrowth,
    TopHashtags,
)
from moodwire.workspace import new_temp_path


def stream_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a flagged and scored report row for each message."""
    return _replay_through_job(
        spark, data_dir, ReportStream, DataFolder(spark, data_dir).lexicon()
    )


def stream_ingest_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the most recently delivered version of each tweet into a tweet store."""
    return _replay_through_job(spark, data_dir, TweetIngest)


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered messages so that each tweet version is emitted only once."""
    return _replay_through_job(spark, data_dir, RedeliveryFilter)


def stream_topic_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route messages to one directory per watch list topic."""
    return _replay_through_job(
        spark, data_dir, TopicRouter, DataFolder(spark, data_dir).watch_lists()
    )


def stream_match_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running counts of messages, keyword matches and football matches per country."""
    return _replay_through_job(spark, data_dir, MatchTotals)


def stream_hourly_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly sentiment aggregates for keyword and non-keyword tweets."""
    return _replay_through_job(
        spark, data_dir, HourlySentiment, DataFolder(spark, data_dir).lexicon()
    )


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid, undated and late messages per hour."""
    return _replay_through_job(spark, data_dir, FeedHealth)


def stream_retweet_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the growth rate of each tweet's retweet count between snapshots."""
    return _replay_through_job(spark, data_dir, RetweetGrowth)


def stream_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a leaderboard of each day's ten most used hashtags."""
    return _replay_through_job(spark, data_dir, TopHashtags)


def stream_keyword_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each one-hour sliding window in which the keyword's share of tweets reaches one third."""
    return _replay_through_job(spark, data_dir, KeywordAlerts)


def stream_author_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each author's tweets."""
    return _replay_through_job(spark, data_dir, AuthorSessions)


def stream_early_retweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the retweets that each post gets in its first hour."""
    return _replay_through_job(spark, data_dir, EarlyRetweets)


def _replay_through_job(
    spark: SparkSession, data_dir: str, job: Callable[..., FeedJob], *inputs: object
) -> DataFrame:
    messages = replay_archive(spark, DataFolder(spark, data_dir).path("tweet_messages"))
    return job(spark, new_temp_path(spark, job.__name__), *inputs).catch_up(messages)
