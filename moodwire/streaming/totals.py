"""Streaming jobs that maintain running aggregates and upsert the rows changed by each batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    isnull,
    lit,
    struct,
    try_divide,
)

from moodwire.functions.numbers import SCORE_SUM_TYPE, to_decimal_score
from moodwire.functions.times import HOUR, SECOND, micros_between, utc_day, utc_hour
from moodwire.operators.flags import DEFAULT_FLAG_RULES, FlagRules, with_flags
from moodwire.operators.hashtags import explode_tags
from moodwire.operators.lexicon import Lexicon
from moodwire.operators.relational import top_k_per_group
from moodwire.operators.report import annotate
from moodwire.operators.sentiment import filter_scorable
from moodwire.operators.store import DELIVERY_ORDER
from moodwire.sinks.tables import AppendTable, KeyedTable
from moodwire.sources.messages import select_valid_messages, may_have_hashtags
from moodwire.sources.schemas import TWEET_SCHEMA
from moodwire.streaming.base import (
    ROCKSDB_STATE_SETTINGS,
    FeedJob,
    is_on_time,
    deduplicate_within_batches,
)
from moodwire.workspace import cached


class RunningAggregate(FeedJob):
    """Base class for jobs whose :meth:`transform` is an aggregation. In update mode, Spark emits only changed groups."""

    output_mode = "update"

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, batch_id)


class MatchTotals(RunningAggregate):
    """Counts valid messages, keyword matches and topic matches per country."""

    def __init__(
        self, spark: SparkSession, root: str, rules: FlagRules = DEFAULT_FLAG_RULES
    ):
        columns = {
            "country": "string",
            "n_messages": "bigint",
            "n_keyword": "bigint",
            "n_topic": "bigint",
        }
        super().__init__(
            spark, root, KeyedTable(spark, f"{root}/totals", columns, ["country"])
        )
        self._rules = rules

    def transform(self, decoded_df: DataFrame) -> DataFrame:
        flagged_df = with_flags(select_valid_messages(decoded_df), self._rules)
        return flagged_df.groupBy("country").agg(
            count("*").alias("n_messages"),
            count_if("keyword_hit").alias("n_keyword"),
            count_if("topic_hit").alias("n_topic"),
        )


class FeedHealth(RunningAggregate):
    """Counts messages that are invalid, undated, over an hour late or future-dated, per arrival hour."""

    def __init__(self, spark: SparkSession, root: str):
        count_columns = dict.fromkeys(
            ("n_messages", "n_invalid", "n_undated", "n_late", "n_early"), "bigint"
        )
        columns = {"hour_start": "timestamp", **count_columns, "max_delay_s": "double"}
        super().__init__(
            spark, root, KeyedTable(spark, f"{root}/health", columns, ["hour_start"])
        )

    def transform(self, decoded_df: DataFrame) -> DataFrame:
        delay = micros_between("date", "received_at")
        return decoded_df.groupBy(utc_hour("received_at").alias("hour_start")).agg(
            count("*").alias("n_messages"),
            count_if(~col("valid")).alias("n_invalid"),
            count_if(col("valid") & isnull("date")).alias("n_undated"),
            count_if(delay > HOUR).alias("n_late"),
            count_if(delay < 0).alias("n_early"),
            (F.max(delay) / SECOND).alias("max_delay_s"),
        )


class RetweetGrowth(RunningAggregate):
    """Computes the hourly retweet growth rate of each tweet observed at least twice with a known retweet count."""

    query_settings = ROCKSDB_STATE_SETTINGS

    def __init__(self, spark: SparkSession, root: str):
        columns = {
            "id": "bigint",
            "n_sightings": "bigint",
            "first_retweets": "int",
            "last_retweets": "int",
            "gain_per_hour": "double",
        }
        super().__init__(
            spark, root, KeyedTable(spark, f"{root}/growth", columns, ["id"])
        )

    def transform(self, decoded_df: DataFrame) -> DataFrame:
        observation = struct(*DELIVERY_ORDER, "retweets")
        elapsed_hours = micros_between("first.received_at", "last.received_at") / HOUR
        return (
            select_valid_messages(decoded_df)
            .filter("retweets >= 0")
            .groupBy("id")
            .agg(
                count("*").alias("n_sightings"),
                F.min(observation).alias("first"),
                F.max(observation).alias("last"),
            )
            .filter("n_sightings >= 2")
            .select(
                "id",
                "n_sightings",
                col("first.retweets").alias("first_retweets"),
                col("last.retweets").alias("last_retweets"),
                try_divide(
                    col("last.retweets") - col("first.retweets"), elapsed_hours
                ).alias("gain_per_hour"),
            )
        )


class TopHashtags(RunningAggregate):
    """Maintains the top ``k`` hashtags by distinct tweet count for each posting day.

    Counts never decrease, so a day's new top ``k`` can only come from its previous top ``k`` and the tags updated
    by the batch.
    """

    query_settings = ROCKSDB_STATE_SETTINGS

    def __init__(self, spark: SparkSession, root: str, k: int = 10):
        columns = {
            "tweet_day": "date",
            "place": "int",
            "tag": "string",
            "n_tweets": "bigint",
        }
        super().__init__(
            spark,
            root,
            KeyedTable(spark, f"{root}/board", columns, ["tweet_day", "place"]),
        )
        self._k = k

    def transform(self, decoded_df: DataFrame) -> DataFrame:
        tweet_tags_df = explode_tags(
            select_valid_messages(decoded_df.filter(may_have_hashtags())).filter(
                "date IS NOT NULL"
            )
        )
        deduplicated_df = deduplicate_within_batches(
            tweet_tags_df.select(utc_day("date").alias("tweet_day"), "tag", "id")
        ).dropDuplicates()
        return deduplicated_df.groupBy("tweet_day", "tag").agg(
            count("*").alias("n_tweets")
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        leaderboard_df = self.table.read().selectExpr(
            "tweet_day", "tag", "n_tweets", "struct(place, n_tweets) AS stored"
        )
        rank_order = [desc("n_tweets"), "tag"]
        # A tag has at most one stored and one updated row, so a day's top 2k rows contain its top k tags. Only those
        # rows are shuffled, by day, and they are then merged and ranked without another shuffle.
        candidates_df = (
            top_k_per_group(
                batch_df.unionByName(leaderboard_df, allowMissingColumns=True),
                ["tweet_day"],
                rank_order,
                2 * self._k,
            )
            .groupBy("tweet_day", "tag")
            .agg(F.max("n_tweets").alias("n_tweets"), F.max("stored").alias("stored"))
        )
        ranked_df = top_k_per_group(candidates_df, ["tweet_day"], rank_order, self._k)
        self.table.upsert(
            ranked_df.filter("stored IS DISTINCT FROM struct(place, n_tweets)"),
            batch_id,
        )


class HourlySentiment(FeedJob):
    """Computes the mean score per posting hour and keyword flag. Undated and late messages go to ``set_aside``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        lexicon: Lexicon,
        rules: FlagRules = DEFAULT_FLAG_RULES,
    ):
        key_columns = {"hour_start": "timestamp", "keyword_flag": "string"}
        columns = {**key_columns, "n_messages": "bigint", "score_sum": SCORE_SUM_TYPE}
        super().__init__(
            spark, root, KeyedTable(spark, f"{root}/hours", columns, list(key_columns))
        )
        message_columns = {
            "msg_id": "bigint",
            "received_at": "timestamp",
            **TWEET_SCHEMA,
        }
        self.set_aside = AppendTable(spark, f"{root}/set_aside", message_columns)
        self._lexicon = lexicon
        self._rules = rules

    def transform(self, decoded_df: DataFrame) -> DataFrame:
        return select_valid_messages(decoded_df).withColumns(
            {"on_time": is_on_time(), "hour_start": utc_hour("date")}
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as messages_df:
            self.set_aside.append(messages_df.filter("NOT on_time"), batch_id)
            scored_df = annotate(
                filter_scorable(messages_df.filter("on_time")),
                self._lexicon,
                self._rules,
            )
            increments_df = scored_df.withColumns(
                {"n_messages": lit(1), "score_sum": to_decimal_score(col("score"))}
            )
            self.table.add_to_totals(increments_df, batch_id)

    def result(self) -> DataFrame:
        return (
            self.table.read()
            .withColumn("mean_score", expr("double(score_sum) / n_messages"))
            .drop("score_sum")
        )
