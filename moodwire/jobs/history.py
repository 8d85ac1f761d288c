"""Tweet version history (SCD Type 2), maintained by incremental loads of the feed."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit

from moodwire.operators.relational import join_dimension
from moodwire.operators.store import id_bucket, build_version_history
from moodwire.sinks.tables import KeyedTable, PartitionedTable
from moodwire.sources.messages import decode
from moodwire.sources.schemas import TWEET_SCHEMA

log = logging.getLogger(__name__)

_DELIVERY_SCHEMA = {"msg_id": "bigint", "received_at": "timestamp", **TWEET_SCHEMA}
_VALIDITY_SCHEMA = {"valid_from": "timestamp", "valid_to": "timestamp"}
HISTORY_SCHEMA = {
    "id": "bigint",
    "version": "int",
    **TWEET_SCHEMA,
    **_VALIDITY_SCHEMA,
    "changed": "string",
}
# Partition for invalid messages, which are logged so that later runs do not decode them again. No id maps to it.
_NULL_ID_SENTINEL = 1 << 32


class TweetHistory:
    """Maintains the version history ``table`` and the ``deliveries`` log it is derived from.

    Each run appends new messages to the log and rebuilds the history of the affected ids, reading only their id range
    partitions. Late-arriving messages are therefore applied in the correct order. A late message can split a version
    but never remove one, so the upsert always overwrites all existing rows of those ids.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.deliveries = PartitionedTable(
            spark, f"{root}/deliveries", _DELIVERY_SCHEMA, "id_range"
        )
        self.table = KeyedTable(
            spark, f"{root}/history", HISTORY_SCHEMA, ["id", "version"]
        )

    def load(self, messages: DataFrame) -> int:
        """Complete any interrupted run, then load the new messages and return their count."""
        if self.deliveries.has_batch(batch_id := len(self.table.commits())):
            self._revise(batch_id)
            batch_id += 1
        # The msg_id range filter lets Parquet skip files from earlier runs.
        loaded = self.deliveries.read().filter(
            col("msg_id").between(*_msg_id_bounds(messages))
        )
        new_messages = decode(messages.join(loaded, "msg_id", "left_anti"))
        self.deliveries.write(
            new_messages.withColumn(
                "id_range", coalesce(id_bucket(), lit(_NULL_ID_SENTINEL))
            ),
            batch_id,
        )
        return self._revise(batch_id)

    def backfill(self, messages: DataFrame, n_runs: int = 3) -> DataFrame:
        """Load an archive in ``n_runs`` ranges of ``msg_id`` to limit rework after a failure. Return the history."""
        min_msg_id, max_msg_id = _msg_id_bounds(messages)
        if min_msg_id is not None:
            step = (max_msg_id - min_msg_id) // n_runs + 1
            for start in range(min_msg_id, max_msg_id + 1, step):
                self.load(
                    messages.filter(
                        col("msg_id").between(start, min(start + step - 1, max_msg_id))
                    )
                )
        return self.table.read()

    def as_of(self, timestamp: datetime) -> DataFrame:
        """Return a point-in-time snapshot of the tweets as they were known at ``timestamp``."""
        is_open = isnull("valid_to") | (col("valid_to") > timestamp)
        return (
            self.table.read()
            .filter((col("valid_from") <= timestamp) & is_open)
            .select(*TWEET_SCHEMA)
        )

    def _revise(self, batch_id: int) -> int:
        new_messages, partitions = self.deliveries.read_batch(batch_id)
        affected = join_dimension(
            self.deliveries.read(partitions - {_NULL_ID_SENTINEL}),
            new_messages.select("id").distinct(),
            ["id"],
            "left_semi",
        )
        self.table.upsert(build_version_history(affected), batch_id)
        n_loaded = new_messages.count()
        log.info("Run %d loaded %d messages", batch_id, n_loaded)
        return n_loaded


def _msg_id_bounds(messages: DataFrame) -> tuple[int | None, int | None]:
    return tuple(messages.agg(F.min("msg_id"), F.max("msg_id")).first())
