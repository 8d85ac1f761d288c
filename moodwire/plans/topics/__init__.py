"""Queries that match tweets against the user's watch lists."""

from pyspark.sql import DataFrame, SparkSession

from moodwire.operators import topics
from moodwire.sinks.exports import write_parquet
from moodwire.sources.folder import DataFolder
from moodwire.workspace import new_temp_path


def tag_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each tweet's matching topics and terms to a table partitioned by topic."""
    data = DataFolder(spark, data_dir)
    tagged_df = write_parquet(
        topics.tag(data.tweets(), data.watch_lists()),
        new_temp_path(spark, "topics"),
        "topic",
    )
    # Spark reads an empty-string partition value back as null.
    return tagged_df.fillna("", "topic")


def topic_daily_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each topic's daily sentiment and share of tweets."""
    data = DataFolder(spark, data_dir)
    return topics.daily_topic_share(data.scored_tweets(), data.watch_lists())


def topic_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily author retention per topic, with cohorts defined by the day of first mention."""
    data = DataFolder(spark, data_dir)
    return topics.cohort_retention(data.tweets(), data.watch_lists())


def topic_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find watch lists that match the same tweets."""
    data = DataFolder(spark, data_dir)
    return topics.overlap(data.tweets(), data.watch_lists())


def topic_term_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits per search term to find terms that never match, are redundant or mostly match inside other words."""
    data = DataFolder(spark, data_dir)
    return topics.audit_terms(data.tweets(), data.watch_lists())


def most_retweeted_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty most retweeted tweets per topic."""
    data = DataFolder(spark, data_dir)
    return topics.top_retweeted_tweets(data.tweets(), data.watch_lists())


def sentiment_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent positive and negative lexicon words per topic."""
    data = DataFolder(spark, data_dir)
    return topics.top_sentiment_words(data.tweets(), data.watch_lists(), data.lexicon())


def approx_topic_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each topic's distinct author count per day and per rolling 7-day window."""
    data = DataFolder(spark, data_dir)
    return topics.estimate_reach(data.tweets(), data.watch_lists())
