"""Tests for the physical plan properties that the jobs rely on to scale."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from moodwire import DataFolder
from moodwire.operators import authors
from moodwire.operators.relational import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    join_dimension,
)
from moodwire.plans.catalog import get_all_queries
from moodwire.sources.messages import select_valid_messages, decode
from tests.support import physical_plan, settings


@pytest.fixture
def plan_of(spark, small_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield lambda name: physical_plan(get_all_queries()[name](spark, small_dir))


@pytest.mark.parametrize(
    "name", ["report", "format_lines", "refined_sentiment", "export_damage_audit"]
)
def test_row_level_queries_scan_once_without_shuffles_or_python_udfs(plan_of, name):
    plan = plan_of(name)
    assert plan.count("FileScan") == 1
    assert "Exchange" not in plan
    assert "Python" not in plan


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("keyword_flag", ["id", "text", "hashtags"]),
        ("stage_counts", ["id", "text"]),
        ("country_summary", ["text", "country", "hashtags"]),
        ("trending_hashtags", ["date", "hashtags"]),
        ("approx_topic_reach", ["date", "name", "text", "hashtags"]),
    ],
)
def test_scans_prune_unused_columns(plan_of, name, columns):
    [schema] = re.findall(r"ReadSchema: struct<(.*)>", plan_of(name))
    assert re.findall(r"(\w+):", schema) == columns


@pytest.mark.parametrize(
    "name",
    [
        "report",
        "sentiment_by_id",
        "country_summary",
        "flag_sentiment_contrast",
        "score_histogram",
        "daily_extreme_tweets",
        "review_sample",
        "hourly_timeline",
        "weighted_daily_sentiment",
        "keyword_peak_impact",
        "hashtag_summary",
        "author_summary",
        "mention_sentiment",
    ],
)
def test_score_is_computed_once(plan_of, name):
    assert len(re.findall(r"\baggregate\(", plan_of(name))) == 1


@pytest.mark.parametrize(
    "name",
    [
        "topic_term_audit",
        "most_retweeted_by_topic",
        "sentiment_drivers",
        "approx_topic_reach",
    ],
)
def test_watch_lists_are_searched_once(plan_of, name):
    assert plan_of(name).count("find_hits(") == 1


@pytest.mark.parametrize(
    "name", ["join_topic", "join_keyword", "join_sentiment", "join_annotations"]
)
def test_joins_scan_tweets_once_and_shuffle_at_most_four_times(spark, small_dir, name):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = get_all_queries()[name](spark, small_dir)
        result.collect()
    assert physical_plan(result).count("FileScan") == 1
    assert len(re.findall(r"- Exchange ", physical_plan(result))) <= 4


def test_messages_are_parsed_once_and_received_at_filter_is_pushed_down(
    spark, small_dir
):
    decoded_df = select_valid_messages(decode(DataFolder(spark, small_dir).messages()))
    plan = physical_plan(
        decoded_df.filter(
            "retweets > 0 AND text IS NOT NULL AND received_at > '2024-04-01'"
        )
    )
    assert plan.count("from_json") == 1
    assert "GreaterThan(received_at" in plan


def test_peak_window_date_filter_is_pushed_down(plan_of):
    assert "GreaterThanOrEqual(date" in plan_of("keyword_peak_impact")


@pytest.mark.parametrize(
    "name", ["daily_extreme_tweets", "review_sample", "trending_hashtags"]
)
def test_rankings_apply_window_group_limit_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of(name))


def test_text_is_fetched_and_shuffled_only_for_top_ranked_tweets(plan_of):
    assert re.search(
        r"(?s)find_hits\(.*BroadcastHashJoin .*LeftSemi",
        plan_of("most_retweeted_by_topic"),
    )


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark):
    facts_df = spark.range(0, 300_000, 1, 16).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    totals_df = facts_df.groupBy("key").agg(count("*").alias("n"))
    result = (
        join_dimension(facts_df, totals_df, ["key"])
        .groupBy("key")
        .agg(F.max("value"), F.max("n").alias("n"))
        .filter("n > 1")
    )
    scaled_down_skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    }
    with settings(spark, scaled_down_skew_conf):
        assert [(row.key, row.n) for row in result.collect()] == [(0, 100_000)]
    assert "skew=true" in physical_plan(result)


def test_cadence_splits_only_skewed_authors_into_blocks_and_shuffles_others_once(spark):
    tweets = spark.range(2000).selectExpr(
        "id",
        "IF(id % 5 = 0, 'bot', string(id % 500)) AS name",
        "timestamp_seconds(id) AS date",
        "'hi' AS text",
    )
    with patch.object(
        authors, "accumulate", wraps=authors.accumulate
    ) as accumulate_spy:
        result = authors.compute_cadence(tweets)
    assert {
        row.name
        for call in accumulate_spy.call_args_list
        for row in call.args[0].collect()
    } == {"bot"}
    assert sorted(row[1:] for row in result.collect()) == [
        *[(4, 0.75, 500.0, 4)] * 400,
        (400, 1 - 1 / 400, 5.0, 400),
    ]
    non_skewed_plan = (
        result._jdf.queryExecution().executedPlan().initialPlan().children().head()
    )
    assert non_skewed_plan.toString().count("Exchange hashpartitioning") == 1


def test_skewed_authors_are_detected_without_shuffling_every_name(spark):
    name_expr = "CASE id % 10 WHEN 0 THEN 'bot' WHEN 1 THEN '' WHEN 2 THEN NULL ELSE string(id) END AS name"
    tweets = spark.range(0, 20_000, 1, 2).selectExpr(name_expr)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        with patch.object(
            authors, "materialize", wraps=authors.materialize
        ) as materialize_spy:
            assert {
                row.name for row in authors._find_skewed_authors(tweets).collect()
            } == {"bot", "", None}
        for call in materialize_spy.call_args_list:
            call.args[0].collect()
            node = call.args[0]._jdf.queryExecution().executedPlan()
            while not node.metrics().contains("shuffleRecordsWritten"):
                node = node.children().head()
            assert node.metrics().apply("shuffleRecordsWritten").value() < 1000
    assert authors._find_skewed_authors(tweets.limit(0)).isEmpty()


def test_broadcast_hint_is_applied_only_within_row_limit(spark):
    small_df, large_df = (
        broadcast_if_small(spark.range(5), n)
        for n in (MAX_BROADCAST_ROWS, MAX_BROADCAST_ROWS + 1)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" in physical_plan(
            join_dimension(spark.range(9), small_df, ["id"])
        )
        assert "Broadcast" not in physical_plan(
            join_dimension(spark.range(9), large_df, ["id"])
        )
