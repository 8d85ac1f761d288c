"""Author activity metrics and mention analysis."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    dense_rank,
    explode,
    expr,
    grouping,
    lag,
    median,
    pmod,
    row_number,
    struct,
    try_divide,
    unix_micros,
)

from moodwire.functions.text import fingerprint, extract_mentions
from moodwire.functions.times import HOUR, MINUTE, SECOND
from moodwire.operators.graphs import pagerank
from moodwire.operators.relational import accumulate, broadcast_if_small, join_dimension
from moodwire.workspace import materialize

_GAPS_PER_BLOCK = 10_000
# An author is a skewed key if fewer than this many authors of that size would fill an average shuffle partition.
_MIN_AUTHORS_PER_PARTITION = 10
# A skewed author has more rows than this many average hash buckets, so few other buckets reach the threshold.
_BUCKETS_PER_SKEWED_AUTHOR = 4


def summary(annotated: DataFrame) -> DataFrame:
    """Return each author's activity, keyword match count, most frequent country and mean score.

    Grouping sets keep this to one scan: (name, id) gives the distinct id count and (name, country) the other metrics.
    """
    totals = (
        annotated.filter("name IS NOT NULL")
        .groupingSets([["name", "id"], ["name", "country"]], "name", "id", "country")
        .agg(
            (grouping("id") == 1).alias("by_country"),
            count("*").alias("n"),
            count_if("keyword_hit").alias("n_keyword"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            count("score").alias("n_scored"),
            F.sum("score").alias("score_sum"),
        )
    )
    return totals.groupBy("name").agg(
        expr("sum(n) FILTER (WHERE by_country) AS n_tweets"),
        expr("count_if(NOT by_country) AS n_ids"),
        expr("sum(n_keyword) FILTER (WHERE by_country) AS n_keyword"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        expr("min(struct(-n, country)) FILTER (WHERE country != '')")["country"].alias(
            "main_country"
        ),
        try_divide(F.sum("score_sum"), F.sum("n_scored")).alias("mean_score"),
    )


def _explode_mentions(tweets: DataFrame) -> DataFrame:
    return tweets.filter(col("text").contains("@")).withColumn(
        "handle", explode(extract_mentions())
    )


def mention_sentiment(scored: DataFrame) -> DataFrame:
    """Return the row count, distinct author count and sentiment metrics for each mentioned handle."""
    return (
        _explode_mentions(scored)
        .groupBy("handle")
        .agg(
            count("*").alias("n_tweets"),
            count_distinct("name").alias("n_authors"),
            count_if(col("score") < 0).alias("n_negative"),
            avg("score").alias("mean_score"),
        )
    )


def build_mention_edges(tweets: DataFrame) -> DataFrame:
    """Build edges from each lowercased author to the other accounts they mention, weighted by distinct tweet ids."""
    edges = _explode_mentions(tweets.filter(col("name") != "")).selectExpr(
        "lower(name) AS src", "handle AS dst", "id"
    )
    return (
        edges.filter("src != dst")
        .groupBy("src", "dst")
        .agg(count_distinct("id").alias("weight"))
    )


def influence(tweets: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each account's weighted PageRank in the graph of mentions and retweets."""
    return pagerank(build_mention_edges(tweets), iterations).toDF(
        "account", "influence"
    )


def compute_cadence(tweets: DataFrame) -> DataFrame:
    """Compute repetition and posting frequency metrics for each author with at least two posts.

    A post is the earliest row per author and id. Rows are shuffled once, by name, and aggregated within each
    partition. The few skewed authors that would overload a task are processed in blocks, with identical results.
    """
    skewed_authors = _find_skewed_authors(tweets)
    valid_rows = tweets.dropna(subset=["name", "date", "text"])
    unskewed = _compute_cadence_prepartitioned(
        _posts(valid_rows.join(skewed_authors, "name", "left_anti").repartition("name"))
    )
    skewed = _compute_cadence_in_blocks(
        _posts(valid_rows.join(skewed_authors, "name", "left_semi"))
    )
    return unskewed.unionByName(skewed).filter("n_posts >= 2")


def _find_skewed_authors(tweets: DataFrame) -> DataFrame:
    """Return the authors whose share of rows is too large for one task. The threshold also bounds the result size.

    Grouping directly by name would shuffle every name from every task. Instead, count rows per hash bucket first,
    then count by name only in buckets large enough to contain a skewed author.
    """
    max_authors = _MIN_AUTHORS_PER_PARTITION * int(
        tweets.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    bucketed = tweets.select(
        "name",
        pmod(F.hash("name"), max_authors * _BUCKETS_PER_SKEWED_AUTHOR).alias("bucket"),
    )
    bucket_counts = materialize(bucketed.groupBy("bucket").count(), "name-buckets")
    n_rows = bucket_counts.agg(F.sum("count")).first()[0] or 0
    is_large = col("count") > n_rows // max_authors
    candidates = bucketed.join(
        broadcast_if_small(bucket_counts.filter(is_large), max_authors),
        "bucket",
        "left_semi",
    )
    skewed_authors = candidates.groupBy("name").count().filter(is_large).select("name")
    return broadcast_if_small(
        materialize(skewed_authors, "prolific-authors"), max_authors
    )


def _posts(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy("name", "id")
        .agg(F.min(struct("date", "text")).alias("post"))
        .select(
            "name",
            unix_micros("post.date").alias("at"),
            fingerprint("post.text").alias("text_key"),
        )
    )


def _compute_cadence_prepartitioned(posts: DataFrame) -> DataFrame:
    """Compute cadence metrics from posts already partitioned by name, without another shuffle."""
    text_window, time_window = (
        Window.partitionBy("name").orderBy(column) for column in ("text_key", "at")
    )
    # Subtract running counts, because Spark would recompute a sliding window frame for every row.
    n_expired = count("*").over(
        time_window.rangeBetween(Window.unboundedPreceding, -HOUR)
    )
    ranked = posts.select("name", "at", dense_rank().over(text_window).alias("text_no"))
    with_gaps = ranked.withColumns(
        {
            "gap": col("at") - lag("at").over(time_window),
            "in_span": row_number().over(time_window) - n_expired,
        }
    )
    return with_gaps.groupBy("name").agg(
        count("*").alias("n_posts"),
        (1 - F.max("text_no") / count("*")).alias("repeat_share"),
        (median("gap") / SECOND).alias("median_gap_s"),
        F.max("in_span").alias("max_per_hour"),
    )


def _compute_cadence_in_blocks(posts: DataFrame) -> DataFrame:
    """Compute cadence metrics without sorting all of an author's posts in a single task.

    Posts are pre-aggregated by timestamp, and running totals are computed in one-minute blocks.
    """
    posts = materialize(posts, "posts")
    post_stats = posts.groupBy("name").agg(
        count("*").alias("n_posts"),
        (1 - count_distinct("text_key") / count("*")).alias("repeat_share"),
    )
    timestamp_counts = posts.groupBy("name", "at").agg(count("*").alias("n"))
    return post_stats.join(_compute_median_gap(timestamp_counts), "name").join(
        _peak_hourly_post_counts(timestamp_counts), "name"
    )


def _compute_median_gap(timestamp_counts: DataFrame) -> DataFrame:
    """Compute the exact median gap, in seconds, between each author's consecutive posts."""
    timestamp_counts = timestamp_counts.withColumn("previous", col("at"))
    gaps = (
        accumulate(
            timestamp_counts,
            ["name"],
            "at",
            MINUTE,
            {"previous": F.max},
            exclusive=True,
        )
        .selectExpr("name", "stack(2, at - previous, 1L, 0L, n - 1) AS (gap, n)")
        .filter("gap IS NOT NULL AND n > 0")
        .groupBy("name", "gap")
        .agg(F.sum("n").alias("n"))
    )
    gaps = materialize(gaps, "gaps")
    ranked = accumulate(
        gaps.withColumn("up_to", col("n")),
        ["name"],
        "gap",
        _GAPS_PER_BLOCK,
        {"up_to": F.sum},
    )
    ranked = join_dimension(
        ranked, gaps.groupBy("name").agg(F.sum("n").alias("total")), ["name"]
    )
    median_rows = ranked.filter("2 * up_to >= total AND 2 * (up_to - n) <= total")
    return median_rows.groupBy("name").agg((avg("gap") / SECOND).alias("median_gap_s"))


def _peak_hourly_post_counts(timestamp_counts: DataFrame) -> DataFrame:
    """Return each author's peak post count in any 60-minute window: a running sum that drops posts after an hour."""
    deltas = timestamp_counts.selectExpr(
        "name", f"stack(2, at, n, at + {HOUR}, -n) AS (at, in_span)"
    )
    running_totals = accumulate(deltas, ["name"], "at", MINUTE, {"in_span": F.sum})
    return running_totals.groupBy("name").agg(F.max("in_span").alias("max_per_hour"))
