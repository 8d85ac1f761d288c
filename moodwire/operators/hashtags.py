"""Hashtag usage, trends and co-occurrence."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    try_divide,
    unix_date,
)

from moodwire.functions.text import extract_hashtags
from moodwire.functions.times import utc_day
from moodwire.operators.cooccurrence import ItemSets
from moodwire.operators.graphs import connected_components
from moodwire.operators.relational import join_dimension, top_k_per_group
from moodwire.operators.watch_lists import WatchLists
from moodwire.workspace import materialize, pinned


def _filter_tagged(tweets: DataFrame) -> DataFrame:
    """Keep rows that may have a tag. The predicate is pushed down to the scan, so other rows are never scored."""
    return tweets.filter(col("hashtags") != "")


def explode_tags(tweets: DataFrame) -> DataFrame:
    """Return one row per tweet and distinct ``tag``."""
    return _filter_tagged(tweets).withColumn("tag", explode(extract_hashtags()))


def summary(scored: DataFrame) -> DataFrame:
    """Return each tag's row count, distinct author count, first use date and mean score."""
    per_author = (
        explode_tags(scored)
        .groupBy("tag", "name")
        .agg(
            count("*").alias("n_tweets"),
            F.min("date").alias("first_date"),
            count("score").alias("n_scored"),
            F.sum("score").alias("score_sum"),
        )
    )
    return per_author.groupBy("tag").agg(
        F.sum("n_tweets").alias("n_tweets"),
        count("name").alias("n_authors"),
        F.min("first_date").alias("first_date"),
        try_divide(F.sum("score_sum"), F.sum("n_scored")).alias("mean_score"),
    )


def top_trending_tags(
    tweets: DataFrame, k: int = 10, min_tweets: int = 3, baseline_days: int = 7
) -> DataFrame:
    """Return the top ``k`` tags per day by growth relative to their daily mean over the previous ``baseline_days``.

    ``growth`` applies add-one smoothing to both daily rates, so it stays finite for new tags.
    """
    baseline_window = (
        Window.partitionBy("tag")
        .orderBy(unix_date("tweet_day"))
        .rangeBetween(-baseline_days, -1)
    )
    candidates = (
        explode_tags(tweets.filter("date IS NOT NULL"))
        .groupBy(utc_day("date").alias("tweet_day"), "tag")
        .agg(count("*").alias("n_tweets"))
        .withColumn(
            "n_before", coalesce(F.sum("n_tweets").over(baseline_window), lit(0))
        )
        .filter(col("n_tweets") >= min_tweets)
        .withColumn(
            "growth",
            (col("n_tweets") + 1) * baseline_days / (col("n_before") + baseline_days),
        )
    )
    ranked = top_k_per_group(
        candidates, ["tweet_day"], [desc("growth"), desc("n_tweets"), "tag"], k
    )
    return ranked.select("tweet_day", "place", "tag", "n_tweets", "n_before", "growth")


def count_tag_pairs(tweets: DataFrame, min_tweets: int = 2) -> DataFrame:
    """Count co-occurring tag pairs and compute their ``lift``, the ratio of observed to expected co-occurrences."""
    tag_sets = ItemSets(_filter_tagged(tweets), extract_hashtags())
    pair_counts = tag_sets.pair_counts(min_tweets).toDF(
        "tag_a", "tag_b", "n_both", "n_a", "n_b"
    )
    return pair_counts.withColumn(
        "lift", expr("double(n_both)") * tag_sets.n_rows() / expr("double(n_a) * n_b")
    )


def find_tag_communities(
    tweets: DataFrame, min_tweets: int = 2, min_jaccard: float = 0.1
) -> DataFrame:
    """Return each tag with the smallest tag and the size of its connected component in the Jaccard similarity graph.

    Tags that occur in exactly the same rows are connected to each other and have the same neighbours. Only one
    representative is paired, so a long tag list that is posted repeatedly costs no more than a single tag.
    """
    tag_sets = ItemSets(_filter_tagged(tweets), extract_hashtags())
    representatives = tag_sets.twins(min_tweets)
    edges = tag_sets.restricted_to(representatives.filter("item = first")).pair_counts(
        min_tweets
    )
    edges = edges.filter(expr("n_both / (n_a + n_b - n_both)") >= min_jaccard)
    components = connected_components(
        edges.selectExpr("item_a AS src", "item_b AS dst")
    ).toDF("first", "component")
    tag_components = join_dimension(representatives, components, ["first"], "left")
    tag_components = materialize(
        tag_components.selectExpr(
            "item AS tag", "coalesce(component, first) AS component"
        ),
        "components",
    )
    communities = tag_components.groupBy("component").agg(
        F.min("tag").alias("community"), count("*").alias("n_tags")
    )
    all_tags = tag_sets.item_counts().selectExpr("item AS tag")
    return all_tags.join(
        join_dimension(tag_components, communities, ["component"]), "tag", "left"
    ).selectExpr(
        "tag", "coalesce(community, tag) AS community", "coalesce(n_tags, 1) AS n_tags"
    )


def expand_topics(
    tweets: DataFrame,
    watch_lists: WatchLists,
    steps: int = 10,
    min_tweets: int = 2,
    min_share: float = 1 / 3,
) -> DataFrame:
    """Iteratively expand each topic from the seed tags that contain one of its terms.

    Each step adds a tag if at least ``min_tweets`` of its rows, and at least ``min_share`` of them, also contain a
    tag already in the topic. ``added_in`` records that step, or 0 for seed tags. The tweets' tag sets
    are partitioned once and reused in every step.
    """
    tag_sets = ItemSets(_filter_tagged(tweets), extract_hashtags())
    tag_counts = tag_sets.item_counts().toDF("item", "n_tweets")
    seeds = watch_lists.matches(tag_counts, ["item"]).selectExpr(
        "topic", "item", "n_tweets", "0 AS added_in"
    )
    topic_tags = materialize(seeds, "topic-tags")
    members = join_dimension(
        tag_sets.members().filter("set_size > 1").drop("set_size"), tag_counts, ["item"]
    )
    support = col("support")
    is_supported = (support >= min_tweets) & (support / col("n_tweets") >= min_share)

    with pinned(members, ["set_id"], "tag-sets") as members:
        for step in range(1, steps + 1):
            matched_sets = (
                join_dimension(members, topic_tags.select("topic", "item"), ["item"])
                .select("topic", "set_id")
                .distinct()
            )
            expanded = (
                topic_tags.unionByName(
                    matched_sets.join(members.hint("merge"), "set_id"),
                    allowMissingColumns=True,
                )
                .groupBy("topic", "item", "n_tweets")
                .agg(
                    F.min("added_in").alias("added_in"),
                    F.sum("n_rows").alias("support"),
                )
                .filter(isnotnull("added_in") | is_supported)
            )
            topic_tags = materialize(
                expanded.fillna(step, "added_in").drop("support"), "topic-tags"
            )
            if topic_tags.filter(col("added_in") == step).isEmpty():
                break
    return topic_tags.selectExpr("topic", "item AS tag", "added_in", "n_tweets")
