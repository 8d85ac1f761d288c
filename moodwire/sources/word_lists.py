"""Readers for word-list files: UTF-8 text with one entry per line."""

from pyspark.sql import DataFrame, SparkSession

from moodwire.files import Location, escape_glob
from moodwire.operators.lexicon import Lexicon


def read_word_list(spark: SparkSession, path: str | None) -> DataFrame:
    """Read every line of a file or directory, untrimmed. Return an empty DataFrame if ``path`` is None."""
    if path is None:
        return spark.range(0).selectExpr("'' AS word")
    if not Location(spark, path).exists():
        raise FileNotFoundError(f"Word list not found: {path}")
    return spark.read.text(escape_glob(path)).toDF("word")


def read_lexicon(
    spark: SparkSession, positive: str | None = None, negative: str | None = None
) -> Lexicon:
    """Build a lexicon from two word-list files. Both paths are optional, but any path given must exist."""
    return Lexicon(read_word_list(spark, positive), read_word_list(spark, negative))
