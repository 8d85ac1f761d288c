"""Daily totals, maintained with one incremental run per day of the feed."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, expr, lit

from moodwire.functions.numbers import SCORE_SUM_TYPE, to_decimal_score
from moodwire.functions.times import (
    DAY,
    epoch_day_to_date,
    time_bucket,
    time_bucket_start,
    utc_day,
)
from moodwire.operators.flags import DEFAULT_FLAG_RULES, FlagRules
from moodwire.operators.lexicon import Lexicon
from moodwire.operators.report import annotate
from moodwire.operators.store import (
    DELIVERY_ORDER,
    id_bucket,
    collect_id_buckets,
    get_latest_messages,
)
from moodwire.sinks.tables import KeyedTable
from moodwire.sources.messages import select_valid_messages, decode

log = logging.getLogger(__name__)

_REPORT_SCHEMA = {
    "id": "bigint",
    "tweet_day": "date",
    "keyword_hit": "boolean",
    "score": "double",
}
_TOTALS_SCHEMA = {
    "tweet_day": "date",
    "n_tweets": "bigint",
    "n_keyword": "bigint",
    "n_scored": "bigint",
    "score_sum": SCORE_SUM_TYPE,
}


class DailyRefresh:
    """Maintains a ``report`` table with the last delivered version of each id, and its ``totals`` by posting day.

    Each run decodes and scores the messages of one UTC arrival day, which must be complete. It retracts the previous
    versions of those tweets from the totals and adds the new ones, which also updates earlier days. Both tables use
    the arrival day as the batch id, and a day is finished once its batch is committed to the totals. The report is
    partitioned by id range, so a run reads only the partitions that contain its tweets.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        lexicon: Lexicon,
        rules: FlagRules = DEFAULT_FLAG_RULES,
    ):
        schema = {**_REPORT_SCHEMA, "id_range": "bigint"}
        self.report = KeyedTable(
            spark, f"{root}/report", schema, keys=["id"], partition_by="id_range"
        )
        self.totals = KeyedTable(
            spark, f"{root}/totals", _TOTALS_SCHEMA, keys=["tweet_day"]
        )
        self._lexicon = lexicon
        self._rules = rules

    def finished_days(self) -> list[date]:
        return [epoch_day_to_date(commit.number) for commit in self.totals.commits()]

    def run_next(self, messages: DataFrame) -> date | None:
        """Process the next pending arrival day and return its date, or None if no day is pending."""
        pending_days = self._pending_days(messages)
        if not pending_days:
            return None
        self._run(self._scored(messages), pending_days[0])
        return epoch_day_to_date(pending_days[0])

    def catch_up(self, messages: DataFrame) -> DataFrame:
        """Process each pending arrival day in order and return the summary."""
        scored = self._scored(messages)
        for day in self._pending_days(messages):
            self._run(scored, day)
        return self.summary()

    def summary(self) -> DataFrame:
        mean_score = "try_divide(double(score_sum), n_scored) AS mean_score"
        return self.totals.read().selectExpr(
            "tweet_day", "n_tweets", "n_keyword", mean_score
        )

    def _pending_days(self, messages: DataFrame) -> list[int]:
        commits = self.totals.commits()
        if commits:
            messages = messages.filter(
                col("received_at") >= time_bucket_start(commits[-1].number + 1, DAY)
            )
        return sorted(
            messages.agg(collect_set(time_bucket("received_at", DAY))).first()[0]
        )

    def _scored(self, messages: DataFrame) -> DataFrame:
        annotated = annotate(
            select_valid_messages(decode(messages)), self._lexicon, self._rules
        )
        return annotated.withColumn("tweet_day", utc_day("date")).select(
            *DELIVERY_ORDER, *_REPORT_SCHEMA
        )

    def _run(self, scored: DataFrame, day: int) -> None:
        received_at = col("received_at")
        day_messages = scored.filter(
            (received_at >= time_bucket_start(day, DAY))
            & (received_at < time_bucket_start(day + 1, DAY))
        )
        self.report.upsert(
            get_latest_messages(day_messages).withColumn("id_range", id_bucket()), day
        )

        new_rows = self.report.read_batch(day)
        partition_filter = col("id_range").isin(collect_id_buckets(new_rows))
        old_rows = self.report.read(
            day,
            narrow=lambda df: df.filter(partition_filter).join(
                new_rows, "id", "left_semi"
            ),
        )
        changes = new_rows.withColumn("sign", lit(1)).union(
            old_rows.withColumn("sign", lit(-1))
        )
        deltas = changes.select(
            "tweet_day",
            expr("sign AS n_tweets"),
            expr("IF(keyword_hit, sign, 0) AS n_keyword"),
            expr("IF(score IS NULL, 0, sign) AS n_scored"),
            to_decimal_score(expr("sign * score")).alias("score_sum"),
        )
        self.totals.add_to_totals(deltas, day, delete_if=col("n_tweets") == 0)
        log.info("Finished arrival day %s", epoch_day_to_date(day))
