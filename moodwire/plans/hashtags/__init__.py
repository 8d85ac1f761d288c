"""Queries on hashtag usage and co-occurrence."""

from pyspark.sql import DataFrame, SparkSession

from moodwire.operators import hashtags
from moodwire.sources.folder import DataFolder


def hashtag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each hashtag's volume, reach, first use and sentiment."""
    return hashtags.summary(DataFolder(spark, data_dir).scored_tweets())


def trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's ten fastest-growing hashtags relative to the preceding week."""
    return hashtags.top_trending_tags(DataFolder(spark, data_dir).tweets())


def hashtag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurring hashtag pairs and their lift."""
    return hashtags.count_tag_pairs(DataFolder(spark, data_dir).tweets())


def hashtag_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster hashtags into communities connected by strong co-occurrence."""
    return hashtags.find_tag_communities(DataFolder(spark, data_dir).tweets())


def topic_hashtag_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iteratively expand each watch list with hashtags that frequently co-occur with its existing ones."""
    data = DataFolder(spark, data_dir)
    return hashtags.expand_topics(data.tweets(), data.watch_lists())
