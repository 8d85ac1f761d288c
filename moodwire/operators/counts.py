"""Global aggregate counts. Each function returns exactly one row, even for empty input."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if, try_divide, when


def count_tweets(tweets: DataFrame) -> DataFrame:
    return tweets.agg(count("*").alias("n_total"))


def stage_counts(flagged: DataFrame, is_scored: Column) -> DataFrame:
    """Count all rows, the non-null values of each flag (matching or not), and the distinct ids of scored rows."""
    return flagged.agg(
        count("*").alias("n_total"),
        count("keyword_flag").alias("n_keyword_stage"),
        count("topic_flag").alias("n_topic_stage"),
        count_distinct(when(is_scored, col("id"))).alias("n_scored"),
    )


def summarize_matches(flagged: DataFrame) -> DataFrame:
    """Return the count and share of rows that match the keyword and the topic."""
    counts = flagged.agg(
        count("*").alias("n_total"),
        count_if("keyword_hit").alias("n_keyword"),
        count_if("topic_hit").alias("n_topic"),
        count_if(col("keyword_hit") & col("topic_hit")).alias("n_both"),
    )
    return counts.withColumns(
        {
            "keyword_share": try_divide("n_keyword", "n_total"),
            "topic_share": try_divide("n_topic", "n_total"),
        }
    )
