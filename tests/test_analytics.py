"""Edge case tests for the analytics operators, with hand-computed expected values."""

import random
from datetime import timedelta
from hashlib import sha256

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id, timestamp_millis

from moodwire import annotate
from moodwire.functions.times import HOUR
from moodwire.operators import authors, hashtags, retweets, summaries, timelines
from moodwire.operators.flags import with_flags
from moodwire.operators.relational import accumulate
from tests.support import (
    START,
    assert_same_rows,
    at,
    make_lexicon,
    to_sorted_rows,
    settings,
    tweet,
    make_tweets_df,
)

FIRST_HOUR = START.replace(minute=0, second=0)


def hour_at(offset):
    return FIRST_HOUR + timedelta(hours=offset)


def test_review_sample_selects_distinct_texts_with_lowest_hashes(spark):
    texts = [f"good {n}" for n in range(30)]
    tweets_df = make_tweets_df(
        spark, *[tweet(n, text) for n, text in enumerate(texts * 2)], tweet(99, "bad")
    )
    lowest_hash_texts = sorted(texts, key=lambda text: sha256(text.encode()).digest())[
        :3
    ]
    expected = [
        ("NO", 1, rank, texts.index(text), text, 0.5)
        for rank, text in enumerate(lowest_hash_texts, 1)
    ]
    sample_df = summaries.review_sample(
        annotate(tweets_df, make_lexicon(spark)), per_stratum=3
    )
    assert_same_rows(sample_df, [*expected, ("NO", -1, 1, 99, "bad", -1.0)])


def test_bursts_require_full_baseline_and_count_above_three_times_its_mean(spark):
    matches_by_hour = {0: 1, 23: 39, 24: 5, 60: 4, 61: 6, 62: 6, 63: 5, 65: 9}
    rows = [
        tweet(1, "manchester", date=hour_at(hour))
        for hour, n in matches_by_hour.items()
        for _ in range(n)
    ]
    assert to_sorted_rows(
        timelines.detect_keyword_bursts(with_flags(make_tweets_df(spark, *rows)))
    ) == [
        (hour_at(61), hour_at(64), 17, hour_at(61), 6),
        (hour_at(65), hour_at(66), 9, hour_at(65), 9),
    ]


def test_hourly_timeline_fills_multi_year_gap(spark):
    tweets_df = make_tweets_df(
        spark,
        tweet(1, "good"),
        tweet(2, None, date=hour_at(25_000)),
        tweet(3, date=None),
    )
    timeline = to_sorted_rows(
        timelines.aggregate_hourly(annotate(tweets_df, make_lexicon(spark)))
    )
    gap_rows = [(hour_at(hour), 0, 0, 0, None) for hour in range(1, 25_000)]
    assert timeline == [
        (hour_at(0), 1, 0, 0, 1.0),
        *gap_rows,
        (hour_at(25_000), 1, 0, 0, None),
    ]


def test_long_gap_is_filled_across_multiple_partitions(spark):
    tweets_df = make_tweets_df(spark, tweet(1), tweet(2, date=hour_at(-475_000)))
    partition_counts_df = (
        timelines.aggregate_hourly(annotate(tweets_df, make_lexicon(spark)))
        .groupBy(spark_partition_id())
        .count()
    )
    assert partition_counts_df.count() > 1 or spark.sparkContext.defaultParallelism == 1


def test_peak_comparison_is_empty_without_keyword_matches(spark):
    assert (
        to_sorted_rows(
            timelines.compare_sentiment_around_peak(
                annotate(make_tweets_df(spark, tweet(1, "good")), make_lexicon(spark))
            )
        )
        == []
    )


def test_histogram_bins_include_lower_bound(spark):
    texts = [
        "good " * n_positive + "x " * (20 - n_positive) for n_positive in range(21)
    ] + ["bad " + "x " * 99, "bad"]
    tweets_df = make_tweets_df(spark, *[tweet(1, text) for text in texts])
    bins = to_sorted_rows(
        summaries.score_histogram(annotate(tweets_df, make_lexicon(spark))).select(
            "bin", "n_tweets"
        )
    )
    assert bins == [(bin_index, 1) for bin_index in (-20, *range(-1, 21))]


def test_cadence_uses_sliding_hour_windows_with_exclusive_end(spark):
    minutes = [0, 50, 50, 60, 109, 110, 400]
    posts = [
        tweet(i, f"text {i % 2}", date=at(minutes=minute))
        for i, minute in enumerate(minutes)
    ]
    ignored_rows = [
        tweet(0, "a later capture", date=at(minutes=55)),
        tweet(9, None),
        tweet(1, "alone", name="bo"),
    ]
    # The gaps are 0, 1, 10, 49, 50 and 290 minutes; the busiest window covers minutes [50, 110).
    assert_same_rows(
        authors.compute_cadence(make_tweets_df(spark, *posts, *ignored_rows)),
        [("ana", 7, 5 / 7, 29.5 * 60, 4)],
    )


@pytest.mark.parametrize("n_others", [0, 2000], ids=["prolific", "among many"])
def test_cadence_handles_edge_cases_regardless_of_author_skew(spark, n_others):
    rows = [
        *[
            tweet(1, "b"),
            tweet(1, "b"),
            tweet(1, "B"),
            tweet(1, "A", date=at(seconds=1)),
        ],
        *[
            tweet(2, "B"),
            tweet(2, None, date=at(days=-1)),
            tweet(2, "undated", date=None),
        ],
        *[
            tweet(3, "", date=at(hours=1, microseconds=-1)),
            tweet(4, "B", date=at(hours=1)),
        ],
        *[tweet(1, "x", name=""), tweet(None, "x", name="", date=at(hours=1))],
        *[
            tweet(None, "y", name="", date=at(hours=2)),
            tweet(5, "y", name="", date=at(hours=3, microseconds=1)),
        ],
        *[
            tweet(6, name="Ana"),
            tweet(6, name="Ana"),
            tweet(7, name=None),
            tweet(8, name=None),
        ],
    ]
    other_author_rows = [tweet(n, name=f"other {n}") for n in range(n_others)]
    with settings(spark, {"spark.sql.shuffle.partitions": "8"}):
        actual = to_sorted_rows(
            authors.compute_cadence(make_tweets_df(spark, *rows, *other_author_rows))
        )
    assert actual == [("", 3, 1 - 2 / 3, 5400.0000005, 1), ("ana", 4, 0.5, 0.000001, 3)]


def test_blockwise_running_aggregates_match_single_window(spark):
    df = spark.range(400).selectExpr(
        "id % 3 AS key",
        "pmod(hash(id), 90) - 45 AS place",
        "nullif(id % 7, 0) AS added",
        "nullif(id % 101, 1) AS low",
    )
    window = Window.partitionBy("key").orderBy("place")
    expected_df = df.withColumns(
        {"added": F.sum("added").over(window), "low": F.min("low").over(window)}
    )
    assert_same_rows(
        accumulate(df, ["key"], "place", 8, {"added": F.sum, "low": F.min}), expected_df
    )


def test_retweet_counts_match_brute_force_range_join(spark):
    rng = random.Random(4)

    def generate_events(n, n_ids=25):
        times = [
            hour_at(rng.randrange(30) / 4)
            + timedelta(microseconds=rng.randrange(-1, 2))
            for _ in range(n)
        ]
        return {(rng.choice("ab"), rng.randrange(n_ids), time) for time in times}

    def compute_retweet_stats(versions):
        matches = [
            (retweet_id, time)
            for key, _, date in versions
            for retweet_key, retweet_id, time in retweet_events
            if retweet_key == key and date <= time <= date + timedelta(hours=1)
        ]
        return (len(dict(matches)), min(time for _, time in matches)) if matches else ()

    posts = generate_events(120)
    retweet_events = generate_events(90) | generate_events(90, n_ids=10_000)
    dfs = [
        spark.createDataFrame(list(rows), "key string, id long, date timestamp")
        for rows in (posts, retweet_events)
    ]
    expected_per_version = [
        (*post, *stats) for post in posts if (stats := compute_retweet_stats([post]))
    ]
    assert_same_rows(retweets.count_retweets_per_post(*dfs, HOUR), expected_per_version)
    expected_per_id = [
        (n, *stats)
        for n in range(25)
        if (stats := compute_retweet_stats([post for post in posts if post[1] == n]))
    ]
    assert_same_rows(
        retweets.count_retweets_across_versions(*dfs, HOUR), expected_per_id
    )


def test_retweet_counts_across_versions_avoid_join_explosion_on_hot_key(spark):
    n = 50_000
    posts_df = spark.range(n).selectExpr(
        "'k' AS key", "id", "explode(array(id, id + 7)) AS at"
    )
    retweets_df = spark.range(n).selectExpr("'k' AS key", "id", "id AS at")
    dfs = [
        df.withColumn("date", timestamp_millis("at")).drop("at")
        for df in (posts_df, retweets_df)
    ]
    counts_df = retweets.count_retweets_across_versions(*dfs, HOUR)
    assert (
        counts_df.filter(
            f"n_retweets = {n} - id AND unix_millis(first_retweet) = id"
        ).count()
        == n
    )


def test_large_repeated_tag_list_forms_one_community_without_pairwise_expansion(spark):
    large_tag_list = " ".join(f"t{n:05}" for n in range(50_000))
    rows = [
        tweet(1, hashtags=tags)
        for tags in (
            large_tag_list,
            large_tag_list,
            "t00007 a",
            "t00007 a",
            "once only",
        )
    ]
    communities_df = (
        hashtags.find_tag_communities(make_tweets_df(spark, *rows))
        .groupBy("community", "n_tags")
        .count()
    )
    assert to_sorted_rows(communities_df) == [
        ("a", 50_001, 50_001),
        ("once", 1, 1),
        ("only", 1, 1),
    ]
