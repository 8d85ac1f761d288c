"""Queries that read, validate and maintain the tweet store."""

from pyspark.sql import DataFrame, SparkSession

from moodwire.jobs import store
from moodwire.jobs.history import TweetHistory
from moodwire.operators.store import compute_daily_coverage, summarize_rejects
from moodwire.sources.folder import DataFolder
from moodwire.sources.messages import (
    select_valid_messages,
    decode,
    select_rejected_messages,
)
from moodwire.sources.tweets import scan_table
from moodwire.workspace import new_temp_path


def scan_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw tweet table."""
    return scan_table(spark, DataFolder(spark, data_dir).path("tweets"))


def conform_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the seven tweet columns by name and cast them to the tweet schema."""
    return DataFolder(spark, data_dir).tweets()


def validate_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write complete tweets to an accepted table and quarantine those with a missing field."""
    output_dir = new_temp_path(spark, "validated")
    return store.validate(
        scan_posts(spark, data_dir),
        f"{output_dir}/accepted",
        f"{output_dir}/quarantine",
    )


def compact_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the tweets deduplicated by id, recording each id's original row and version counts."""
    return store.compact(
        DataFolder(spark, data_dir).tweets(), new_temp_path(spark, "compacted")
    )


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode archived messages into typed tweets and quarantine the invalid messages."""
    return store.decode_archive(
        DataFolder(spark, data_dir).messages(), new_temp_path(spark, "quarantine")
    )


def merge_feed_into_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into a copy of the stored tweets."""
    data = DataFolder(spark, data_dir)
    tweet_store = store.TweetStore(spark, new_temp_path(spark, "tweet-store"))
    tweet_store.create(data.tweets())
    tweet_store.merge(data.messages())
    return tweet_store.read()


def tweet_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each tweet in the feed with its validity interval (SCD Type 2)."""
    return TweetHistory(spark, new_temp_path(spark, "history")).backfill(
        DataFolder(spark, data_dir).messages()
    )


def store_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the delivered tweets that are missing from the store, per day."""
    data = DataFolder(spark, data_dir)
    return compute_daily_coverage(
        data.tweets(), select_valid_messages(decode(data.messages()))
    )


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize message decoding failures by day and reason."""
    return summarize_rejects(
        select_rejected_messages(decode(DataFolder(spark, data_dir).messages()))
    )
