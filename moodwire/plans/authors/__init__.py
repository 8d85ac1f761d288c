"""Queries on author activity, mentions and retweets."""

from pyspark.sql import DataFrame, SparkSession

from moodwire.operators import authors, retweets
from moodwire.sources.folder import DataFolder


def author_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each author's activity, most frequent country, keyword interest and sentiment."""
    return authors.summary(DataFolder(spark, data_dir).annotated_tweets())


def author_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each author's posting rate and repetitiveness, for bot detection."""
    return authors.compute_cadence(DataFolder(spark, data_dir).tweets())


def author_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's PageRank in the mention and retweet graph."""
    return authors.influence(DataFolder(spark, data_dir).tweets())


def mention_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate mention volume and sentiment per mentioned account."""
    return authors.mention_sentiment(DataFolder(spark, data_dir).scored_tweets())


def retweet_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group retweets by their original post."""
    return retweets.summarize_cascades(DataFolder(spark, data_dir).tweets())
