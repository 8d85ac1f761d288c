"""Stored scores that can be backfilled when the lexicon changes."""

from pyspark.sql import DataFrame, SparkSession

from moodwire.operators.lexicon import Lexicon
from moodwire.operators.sentiment import filter_scorable, with_score
from moodwire.sinks.tables import AppendTable, SnapshotTable

_SCORE_SCHEMA = {
    "id": "bigint",
    "text": "string",
    "score": "double",
    "previous_score": "double",
}
_CHANGE_SCHEMA = {
    "id": "bigint",
    "old_score": "double",
    "new_score": "double",
    "sign_changed": "boolean",
}


class ScoreStore:
    """Maintains the ``scores`` table, with one row per scored tweet, and its change log, ``changes``.

    Rows include the raw text, so a backfill is a single pass with no join to the tweets, whose ids may not be
    unique. They also include the previous score, which is used to recover the change log after an interrupted run.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.scores = SnapshotTable(spark, f"{root}/scores", _SCORE_SCHEMA)
        self.changes = AppendTable(spark, f"{root}/changes", _CHANGE_SCHEMA)

    def create(self, tweets: DataFrame, lexicon: Lexicon) -> None:
        """Initialize the store by scoring ``tweets``. No-op if it is already initialized."""
        if not self.scores.commits():
            scored = with_score(filter_scorable(tweets), lexicon)
            self.scores.replace(
                scored.selectExpr(
                    "id", "text", "score", "double(NULL) AS previous_score"
                )
            )

    def backfill(self, lexicon: Lexicon) -> DataFrame:
        """Rescore the store with ``lexicon`` and return the full change log. Skip the write if no score changes."""
        self._log_current_version()
        stored = self.scores.read().selectExpr("id", "text", "score AS previous_score")
        rescored = with_score(stored, lexicon).select(*_SCORE_SCHEMA)
        if not rescored.filter("score != previous_score").isEmpty():
            self.scores.replace(rescored)
            self._log_current_version()
        return self.changes.read()

    def _log_current_version(self) -> None:
        changed = self.scores.read().filter("score != previous_score")
        version = self.scores.commits()[-1].number
        if version > 0:
            sign_changed = "sign(score) != sign(previous_score) AS sign_changed"
            entries = changed.selectExpr(
                "id", "previous_score AS old_score", "score AS new_score", sign_changed
            )
            self.changes.append(entries, version)
