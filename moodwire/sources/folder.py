"""Access to a directory of input tables stored as ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from moodwire.operators.flags import with_flags
from moodwire.operators.lexicon import Lexicon
from moodwire.operators.report import annotate
from moodwire.operators.sentiment import with_score
from moodwire.operators.watch_lists import WatchLists
from moodwire.sources import schemas
from moodwire.sources.tweets import read_tweets, scan_table


@dataclass(frozen=True)
class DataFolder:
    """Typed access to the tables in one directory. Tables are opened on demand."""

    spark: SparkSession
    root: str

    def path(self, table: str) -> str:
        return f"{self.root}/{table}.parquet"

    def tweets(self) -> DataFrame:
        return read_tweets(self.spark, self.path("tweets"))

    def flagged_tweets(self) -> DataFrame:
        return with_flags(self.tweets())

    def scored_tweets(self) -> DataFrame:
        return with_score(self.tweets(), self.lexicon())

    def annotated_tweets(self) -> DataFrame:
        """Return the tweets with their flags and sentiment score."""
        return annotate(self.tweets(), self.lexicon())

    def messages(self) -> DataFrame:
        return schemas.conform_to_schema(
            scan_table(self.spark, self.path("tweet_messages")), schemas.MESSAGE_SCHEMA
        )

    def ratings(self) -> DataFrame:
        return schemas.conform_to_schema(
            scan_table(self.spark, self.path("tweet_labels")), schemas.RATING_SCHEMA
        )

    def country_aliases(self) -> DataFrame:
        return schemas.conform_to_schema(
            scan_table(self.spark, self.path("country_aliases")),
            schemas.COUNTRY_ALIAS_SCHEMA,
        )

    def positive_words(self) -> DataFrame:
        return self._list("positive_words", schemas.WORD_LIST_SCHEMA)

    def negative_words(self) -> DataFrame:
        return self._list("negative_words", schemas.WORD_LIST_SCHEMA)

    def lexicon(self) -> Lexicon:
        return Lexicon(self.positive_words(), self.negative_words())

    def watch_lists(self) -> WatchLists:
        return WatchLists(self._list("topic_terms", schemas.WATCH_LIST_SCHEMA))

    def _list(self, table: str, schema: schemas.Columns) -> DataFrame:
        # An explicit schema avoids an inference job per list. A missing column reads as nulls, which the lists reject.
        return self.spark.read.schema(schemas.to_ddl(schema)).parquet(self.path(table))
