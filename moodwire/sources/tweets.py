"""Batch readers for stored tweets."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from moodwire.sources.schemas import TWEET_SCHEMA, conform_to_schema


def scan_table(
    spark: SparkSession,
    path: str | None = None,
    source_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a table with its stored schema from any Spark data source.

    A database source needs its connector on the classpath and no ``path``: for Cassandra, the format is
    ``org.apache.spark.sql.cassandra`` and the options are ``keyspace`` and ``table``.
    """
    return spark.read.format(source_format).options(**(options or {})).load(path)


def read_tweets(
    spark: SparkSession,
    path: str | None = None,
    source_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the seven tweet columns from a table and cast them to ``TWEET_SCHEMA``."""
    return conform_to_schema(
        scan_table(spark, path, source_format, options), TWEET_SCHEMA
    )
