"""Reports on watch list topics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    desc,
    explode,
    explode_outer,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    lower,
    size,
    struct,
    unix_date,
    when,
    xxhash64,
)

from moodwire.functions.text import contains_whole_word, split_tokens
from moodwire.functions.times import utc_day
from moodwire.operators.cooccurrence import ItemSets
from moodwire.operators.lexicon import Lexicon
from moodwire.operators.relational import join_dimension, top_k_per_group
from moodwire.operators.watch_lists import WatchLists
from moodwire.workspace import materialize


def tag(tweets: DataFrame, watch_lists: WatchLists) -> DataFrame:
    """Return one row per tweet and matching topic, with ``id``, ``topic`` and the matched ``terms``."""
    return watch_lists.matches(tweets).select("id", "topic", "terms")


def daily_topic_share(scored: DataFrame, watch_lists: WatchLists) -> DataFrame:
    """Compute the match count, share of daily volume and mean score for every topic and every day with tweets."""
    tagged = watch_lists.with_hits(scored.filter("date IS NOT NULL"))
    # Append a null topic to every row to get the daily totals from the same scan.
    topic = explode(array_append(col("hits.topic"), lit(None).cast("string")))
    totals = tagged.select(
        utc_day("date").alias("tweet_day"), "score", topic.alias("topic")
    )
    totals = totals.groupBy("topic", "tweet_day").agg(
        count("*").alias("n"), avg("score").alias("mean_score")
    )
    totals = materialize(totals, "topic-days")

    daily_totals = totals.filter("topic IS NULL").selectExpr("tweet_day", "n AS n_day")
    date_spine = daily_totals.agg(collect_list(struct("tweet_day", "n_day"))).scalar()
    topic_days = watch_lists.topics.withColumn("calendar", date_spine).select(
        "topic", inline("calendar")
    )
    return topic_days.join(totals, ["topic", "tweet_day"], "left").selectExpr(
        "topic",
        "tweet_day",
        "coalesce(n, 0) AS n_tweets",
        "coalesce(n, 0) / n_day AS share",
        "mean_score",
    )


def cohort_retention(tweets: DataFrame, watch_lists: WatchLists) -> DataFrame:
    """Compute how many authors who first matched a topic on ``cohort_day`` also matched it ``days_after`` days later.

    Tweets are first deduplicated by topic, author and day, so each window partition has at most one row per day.
    """
    matches = watch_lists.matches(
        tweets.filter("date IS NOT NULL AND name IS NOT NULL")
    )
    return (
        matches.select("topic", "name", utc_day("date").alias("tweet_day"))
        .distinct()
        .withColumn(
            "cohort_day", F.min("tweet_day").over(Window.partitionBy("topic", "name"))
        )
        .groupBy(
            "topic",
            "cohort_day",
            datediff("tweet_day", "cohort_day").alias("days_after"),
        )
        .agg(count("*").alias("n_active"))
        .withColumn(
            "n_cohort",
            F.max("n_active").over(Window.partitionBy("topic", "cohort_day")),
        )
        .selectExpr(
            "topic",
            "cohort_day",
            "days_after",
            "n_cohort",
            "n_active",
            "n_active / n_cohort AS retention",
        )
    )


def overlap(tweets: DataFrame, watch_lists: WatchLists) -> DataFrame:
    """Return the pairs of co-occurring topics with their Jaccard similarity."""
    topic_sets = ItemSets(watch_lists.with_hits(tweets), col("hits.topic"))
    return topic_sets.pair_counts().selectExpr(
        "item_a AS topic_a",
        "item_b AS topic_b",
        "n_a",
        "n_b",
        "n_both",
        "n_both / (n_a + n_b - n_both) AS jaccard",
    )


def audit_terms(tweets: DataFrame, watch_lists: WatchLists) -> DataFrame:
    """Count each term's matching rows: in total, as a whole word, and as the only matching term of its topic."""
    matches = watch_lists.matches(tweets).withColumn("sole", size("terms") == 1)
    hits = matches.withColumn("term", explode_outer("terms"))
    is_whole_word = contains_whole_word(
        lower("text"), col("term")
    ) | contains_whole_word(lower("hashtags"), col("term"))
    counts = hits.groupBy("topic", "term").agg(
        count("*").alias("n_hits"),
        count_if(is_whole_word).alias("n_whole"),
        count_if("sole").alias("n_sole"),
    )
    return join_dimension(watch_lists.terms, counts, ["topic", "term"], "left").fillna(
        0
    )


def top_retweeted_tweets(
    tweets: DataFrame, watch_lists: WatchLists, k: int = 20
) -> DataFrame:
    """Return the ``k`` most retweeted ids per topic, each with the text of its most retweeted matching row.

    Ids are ranked without ``text``. A second scan fetches it for the top ids only, to avoid shuffling the other texts.
    """
    grouped = watch_lists.matches(tweets.filter("retweets >= 0")).groupBy("topic", "id")
    ranked = top_k_per_group(
        grouped.agg(F.max("retweets").alias("retweets")),
        ["topic"],
        [desc("retweets"), "id"],
        k,
    )
    top_ids = materialize(ranked, "winners")
    top_tweets = watch_lists.matches(
        join_dimension(tweets, top_ids, ["id", "retweets"], "left_semi")
    )
    texts = top_tweets.groupBy("topic", "id", "retweets").agg(
        F.max("text").alias("text")
    )
    return top_ids.join(texts, ["topic", "id", "retweets"]).select(
        "topic", "place", "id", "retweets", "text"
    )


def top_sentiment_words(
    tweets: DataFrame, watch_lists: WatchLists, lexicon: Lexicon, k: int = 10
) -> DataFrame:
    """Return the ``k`` most frequent lexicon words per topic and polarity, with their share of that group's hits."""
    tagged = watch_lists.with_hits(tweets).select(
        "text", col("hits.topic").alias("topics")
    )
    tokens = tagged.select(
        "topics", explode(when(size("topics") > 0, split_tokens())).alias("word")
    )
    counts = (
        join_dimension(tokens, lexicon.table, ["word"])
        .select(explode_outer("topics").alias("topic"), "polarity", "word")
        .groupBy("topic", "polarity", "word")
        .agg(count("*").alias("n_hits"))
    )
    # Each window partition has at most one row per lexicon entry.
    total_hits = F.sum("n_hits").over(Window.partitionBy("topic", "polarity"))
    shares = counts.withColumn("share", col("n_hits") / total_hits)
    ranked = top_k_per_group(shares, ["topic", "polarity"], [desc("n_hits"), "word"], k)
    return ranked.select("topic", "polarity", "place", "word", "n_hits", "share")


def estimate_reach(
    tweets: DataFrame, watch_lists: WatchLists, precision: int = 14
) -> DataFrame:
    """Estimate the distinct authors per topic for each day and its trailing seven-day window.

    Each day has one HyperLogLog sketch of ``2 ** precision`` registers (about 1% error at 14). Weekly estimates
    use the union of the daily sketches, so author names are never shuffled.
    """
    matches = watch_lists.matches(
        tweets.filter("date IS NOT NULL AND name IS NOT NULL")
    )
    # Hash the names because the sketch ignores empty strings.
    daily_sketches = matches.groupBy("topic", utc_day("date").alias("tweet_day")).agg(
        count("*").alias("n_tweets"),
        hll_sketch_agg(xxhash64("name"), precision).alias("authors"),
    )
    week_window = (
        Window.partitionBy("topic").orderBy(unix_date("tweet_day")).rangeBetween(-6, 0)
    )
    return daily_sketches.select(
        "topic",
        "tweet_day",
        "n_tweets",
        hll_sketch_estimate("authors").alias("authors_day"),
        hll_sketch_estimate(hll_union_agg("authors").over(week_window)).alias(
            "authors_week"
        ),
    )
