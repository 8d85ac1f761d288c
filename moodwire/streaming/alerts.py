"""Alerts for one-hour windows in which a high share of tweets match the keyword."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, sequence

from moodwire.functions.times import HOUR, MINUTE, time_bucket, time_bucket_start
from moodwire.operators.flags import DEFAULT_FLAG_RULES, FlagRules
from moodwire.operators.relational import join_dimension
from moodwire.sinks.tables import KeyedTable
from moodwire.sources.messages import select_valid_messages
from moodwire.streaming.base import FeedJob, HourlyState, is_on_time

WINDOW, SLIDE = HOUR, 15 * MINUTE


class KeywordAlerts(FeedJob):
    """Emit an alert per one-hour sliding window whose keyword matches reach ``min_matches`` and ``min_share``.

    Each batch deduplicates its tweet ids against those seen in nearby hours and adds the new ones to the window counts.
    An alert is retracted if later messages push its share below the threshold.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        rules: FlagRules = DEFAULT_FLAG_RULES,
        min_matches: int = 5,
        min_share: float = 1 / 3,
    ):
        counts_schema = {
            "window_start": "timestamp",
            "n_tweets": "bigint",
            "n_keyword": "bigint",
        }
        alerts_table = KeyedTable(
            spark,
            f"{root}/alerts",
            {**counts_schema, "share": "double"},
            ["window_start"],
        )
        super().__init__(spark, root, alerts_table)
        self._counts = KeyedTable(
            spark, f"{root}/counts", counts_schema, ["window_start"]
        )
        self._seen = HourlyState(
            spark,
            f"{root}/seen",
            {"id": "bigint", "date": "timestamp", "keyword_hit": "boolean"},
        )
        self._rules = rules
        self._is_alert = (col("n_keyword") >= min_matches) & (col("share") >= min_share)

    def transform(self, decoded_df: DataFrame) -> DataFrame:
        return (
            select_valid_messages(decoded_df)
            .filter(is_on_time())
            .withColumn("keyword_hit", self._rules.keyword_hit())
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df, hours = self._seen.add(batch_df, batch_id)
        occurrences_df = join_dimension(
            self._seen.read_around(hours),
            new_df.select("id").distinct(),
            ["id"],
            "left_semi",
        )
        last_window = time_bucket("date", SLIDE)
        increments_df = (
            occurrences_df.withColumn(
                "window",
                explode(sequence(last_window - (WINDOW // SLIDE - 1), last_window)),
            )
            .groupBy(
                time_bucket_start(col("window"), SLIDE).alias("window_start"), "id"
            )
            .agg(
                expr(f"int(min(batch) = {batch_id}) AS n_tweets"),
                expr(
                    f"int(min(batch) FILTER (WHERE keyword_hit) <=> {batch_id}) AS n_keyword"
                ),
            )
        )
        self._counts.add_to_totals(increments_df, batch_id)
        updated_counts_df = self._counts.read_batch(batch_id).withColumn(
            "share", expr("n_keyword / n_tweets")
        )
        self.table.upsert(updated_counts_df, batch_id, delete_if=~self._is_alert)
