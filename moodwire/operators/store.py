"""Tweet store maintenance: validation, deduplication and upserts from the feed."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    max_by,
    shiftright,
    struct,
    unix_micros,
    when,
)

from moodwire.functions.times import MINUTE, utc_day
from moodwire.operators.relational import accumulate, join_dimension
from moodwire.sources.schemas import TWEET_SCHEMA
from moodwire.workspace import materialize

REQUIRED_FIELDS = ("date", "name", "text", "retweets", "hashtags")
# Deduplication keeps the row that sorts highest by these columns for each id.
DEDUP_ORDER = ("retweets", "date", "text", "name", "country", "hashtags")
DELIVERY_ORDER = ("received_at", "msg_id")
_NON_KEY_FIELDS = [name for name in TWEET_SCHEMA if name != "id"]
_ID_RANGE_BITS = 49


def id_bucket() -> Column:
    """Map ``id`` to one of 32,768 range buckets. Ids increase over time, so a day's tweets span very few buckets."""
    return shiftright("id", _ID_RANGE_BITS)


def collect_id_buckets(df: DataFrame) -> list[int]:
    """Collect the distinct :func:`id_bucket` values in ``df``."""
    return df.agg(collect_set(id_bucket())).first()[0]


def flag_missing_fields(
    tweets: DataFrame, required_fields: Sequence[str] = REQUIRED_FIELDS
) -> DataFrame:
    """Add ``missing``, a comma-separated list of the required fields that are null, and the ``accepted`` flag."""
    missing = concat_ws(",", *[when(isnull(name), name) for name in required_fields])
    return tweets.withColumn("missing", missing).withColumn(
        "accepted", col("missing") == ""
    )


def one_row_per_id(tweets: DataFrame) -> DataFrame:
    """Deduplicate by id, keeping the highest row by ``DEDUP_ORDER`` and adding row and distinct version counts."""
    versions = tweets.groupBy(*TWEET_SCHEMA).agg(count("*").alias("copies"))
    deduplicated = versions.groupBy("id").agg(
        F.max(struct(*DEDUP_ORDER)).alias("best"),
        F.sum("copies").alias("n_rows"),
        count("*").alias("n_versions"),
    )
    return deduplicated.select(
        "id", *[f"best.{name}" for name in _NON_KEY_FIELDS], "n_rows", "n_versions"
    )


def get_latest_messages(messages: DataFrame) -> DataFrame:
    """Return the latest of the valid ``messages`` for each id, with all its columns."""
    payload_cols = [
        name for name in messages.columns if name not in ("id", *DELIVERY_ORDER)
    ]
    latest = messages.groupBy("id").agg(
        F.max(struct(*DELIVERY_ORDER, *payload_cols)).alias("last")
    )
    return latest.select("id", "last.*").select(*messages.columns)


def get_latest_non_null_fields(messages: DataFrame) -> DataFrame:
    """Return the latest non-null value of each field per id, in delivery order."""
    sort_key = struct(*DELIVERY_ORDER)
    return messages.groupBy("id").agg(
        *[
            max_by(name, when(isnotnull(name), sort_key)).alias(name)
            for name in _NON_KEY_FIELDS
        ]
    )


def upsert_tweets(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` (one row per id) into ``stored``. Null fields in an update keep their stored values.

    ``outcome`` marks each row as ``inserted``, ``updated`` or ``unchanged``.
    """
    joined = join_dimension(
        stored,
        updates.select("id", struct(*_NON_KEY_FIELDS).alias("update")),
        ["id"],
        "left",
    )
    merged_cols = [
        coalesce(f"update.{name}", name).alias(name) for name in _NON_KEY_FIELDS
    ]
    outcome = when(
        struct(*merged_cols) == struct(*_NON_KEY_FIELDS), "unchanged"
    ).otherwise("updated")
    inserted = updates.join(stored.select("id").distinct(), "id", "left_anti")
    return joined.select("id", *merged_cols, outcome.alias("outcome")).unionByName(
        inserted.withColumn("outcome", lit("inserted"))
    )


def build_version_history(messages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each id from its valid messages, with a 1-based ``version`` number.

    ``valid_from`` is the arrival time of a version's first message, and ``valid_to`` is that of the next version.
    ``changed`` lists the fields that differ from the previous version. Messages are sorted in one-minute blocks,
    so a hot id does not overload a single task.
    """

    def accumulate_by_id(
        df: DataFrame, col_name: str, agg_func: Callable[[str], Column], **options: bool
    ) -> DataFrame:
        return accumulate(
            df,
            ["id"],
            "at",
            MINUTE,
            {col_name: agg_func},
            then_by=["msg_id"],
            **options,
        )

    events = messages.select(
        *TWEET_SCHEMA, "msg_id", unix_micros("received_at").alias("at")
    )
    events = events.withColumn("previous", struct("at", "msg_id", *_NON_KEY_FIELDS))
    changed_fields = [
        when(~col(name).eqNullSafe(col(f"previous.{name}")), name)
        for name in _NON_KEY_FIELDS
    ]
    version_starts = (
        accumulate_by_id(events, "previous", F.max, exclusive=True)
        .withColumn(
            "changed",
            when(isnull("previous"), "").otherwise(concat_ws(",", *changed_fields)),
        )
        .filter("previous IS NULL OR changed != ''")
        .drop("previous")
    )
    versions = accumulate_by_id(
        materialize(version_starts, "versions").withColumn("version", lit(1)),
        "version",
        F.sum,
    )
    version_ends = versions.selectExpr(
        "id", "version - 1 AS version", "timestamp_micros(at) AS valid_to"
    )
    return versions.join(version_ends, ["id", "version"], "left").selectExpr(
        "id",
        "int(version) AS version",
        *_NON_KEY_FIELDS,
        "timestamp_micros(at) AS valid_from",
        "valid_to",
        "changed",
    )


def compute_daily_coverage(stored: DataFrame, messages: DataFrame) -> DataFrame:
    """Count the ids in the store, in the valid ``messages`` and in both, by the day of each id's earliest date.

    ``missed_share`` is the fraction of the feed's ids that are missing from the store.
    """
    combined = stored.selectExpr("id", "date", "true AS stored").union(
        messages.selectExpr("id", "date", "false")
    )
    ids = combined.groupBy("id").agg(
        utc_day(F.min("date")).alias("tweet_day"),
        expr("bool_or(stored) AS in_store"),
        expr("bool_or(NOT stored) AS in_feed"),
    )
    counts = ids.groupBy("tweet_day").agg(
        expr("count_if(in_store) AS n_stored"),
        expr("count_if(in_feed) AS n_delivered"),
        expr("count_if(in_store AND in_feed) AS n_both"),
    )
    return counts.withColumn(
        "missed_share", expr("try_divide(n_delivered - n_both, n_delivered)")
    )


def summarize_rejects(quarantined: DataFrame) -> DataFrame:
    """Count rejected messages by arrival day and reason, with the lowest ``msg_id`` as an example to inspect."""
    return quarantined.groupBy(
        utc_day("received_at").alias("arrival_day"), "reason"
    ).agg(count("*").alias("n_messages"), F.min("msg_id").alias("first_msg_id"))
