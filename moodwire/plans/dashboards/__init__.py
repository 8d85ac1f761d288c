"""Dashboard queries: volume and sentiment by country, time, flag and score."""

from pyspark.sql import DataFrame, SparkSession

from moodwire.operators import summaries, timelines
from moodwire.sinks.exports import write_parquet
from moodwire.sources.folder import DataFolder
from moodwire.workspace import new_temp_path


def country_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, keyword share and sentiment per country."""
    return summaries.summarize_by_country(
        DataFolder(spark, data_dir).annotated_tweets()
    )


def country_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume and sentiment per country after mapping aliases to a canonical name."""
    data = DataFolder(spark, data_dir)
    return summaries.summarize_by_resolved_country(
        data.annotated_tweets(), data.country_aliases()
    )


def report_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a cube of the report totals over day, country and flags."""
    return write_parquet(
        summaries.cube(DataFolder(spark, data_dir).annotated_tweets()),
        new_temp_path(spark, "cube"),
    )


def flag_sentiment_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the sentiment of keyword tweets and of football tweets with that of the remaining tweets."""
    return summaries.compare_scores_by_flag(
        DataFolder(spark, data_dir).annotated_tweets()
    )


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute score histograms for keyword and non-keyword tweets."""
    return summaries.score_histogram(DataFolder(spark, data_dir).annotated_tweets())


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate box-plot quantiles of the score per country."""
    return summaries.score_quantiles(DataFolder(spark, data_dir).scored_tweets())


def daily_extreme_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's ten most positive and ten most negative texts about the keyword."""
    return summaries.daily_extreme_texts(DataFolder(spark, data_dir).annotated_tweets())


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of texts, stratified by keyword flag and score sign, for manual review."""
    return summaries.review_sample(DataFolder(spark, data_dir).annotated_tweets())


def hourly_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate tweet count, match counts and mean score per hour, including hours with no tweets."""
    return timelines.aggregate_hourly(DataFolder(spark, data_dir).annotated_tweets())


def weighted_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean daily sentiment three ways: per tweet, weighted by retweets, and per author."""
    return timelines.daily_weighted_scores(DataFolder(spark, data_dir).scored_tweets())


def rolling_country_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's daily and rolling 7-day sentiment."""
    return timelines.rolling_scores_by_country(
        DataFolder(spark, data_dir).scored_tweets()
    )


def keyword_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods in which keyword mentions spike above their recent baseline."""
    return timelines.detect_keyword_bursts(DataFolder(spark, data_dir).flagged_tweets())


def keyword_peak_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each country's sentiment before and after the keyword's peak hour."""
    return timelines.compare_sentiment_around_peak(
        DataFolder(spark, data_dir).annotated_tweets()
    )
