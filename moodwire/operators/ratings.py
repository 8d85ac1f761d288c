"""Aggregate manual ratings into one label per tweet, and evaluate the lexicon, term list and raters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    map_from_arrays,
    signum,
    struct,
    try_divide,
)

from moodwire.functions.text import contains_any
from moodwire.operators.flags import SEARCHED_COLUMNS
from moodwire.operators.lexicon import Lexicon
from moodwire.operators.relational import MAX_BROADCAST_ROWS, join_dimension
from moodwire.operators.sentiment import score_by_id


def aggregate_sentiment_labels(ratings: DataFrame) -> DataFrame:
    """Label each rated id with the sign of the sum of its sentiment ratings."""
    valid_ratings = ratings.filter("sentiment IS NOT NULL")
    return valid_ratings.groupBy("id").agg(
        signum(F.sum("sentiment")).cast("int").alias("label")
    )


def aggregate_football_labels(ratings: DataFrame) -> DataFrame:
    """Label each rated id as football-related or not, by strict majority vote."""
    valid_ratings = ratings.filter("football IS NOT NULL")
    return valid_ratings.groupBy("id").agg(
        (2 * count_if("football") > count("*")).alias("label")
    )


def _prefilter_rated_tweets(tweets: DataFrame, ratings: DataFrame) -> DataFrame:
    """Drop unrated tweets at the scan if the rated ids are small enough to broadcast; a later join drops them anyway."""
    if ratings.count() > MAX_BROADCAST_ROWS:
        return tweets
    return tweets.join(broadcast(ratings.select("id")), "id", "left_semi")


def lexicon_confusion_matrix(
    tweets: DataFrame, ratings: DataFrame, lexicon: Lexicon
) -> DataFrame:
    """Return the 3x3 confusion matrix of the manual ``label`` against ``predicted``, the sign of each id's score."""
    labelled_scores = score_by_id(
        _prefilter_rated_tweets(tweets, ratings), lexicon
    ).join(aggregate_sentiment_labels(ratings), "id")
    predictions = labelled_scores.selectExpr(
        "label", "int(sign(score)) AS predicted", "1 AS n_ids"
    )
    empty_cells = tweets.sparkSession.range(0, 9, 1, 1).selectExpr(
        "int(id div 3 - 1)", "int(id % 3 - 1)", "0"
    )
    cells = (
        predictions.union(empty_cells)
        .groupBy("label", "predicted")
        .agg(F.sum("n_ids").alias("n_ids"))
    )
    return cells.withColumns(
        {
            f"{axis}_share": try_divide(
                "n_ids", F.sum("n_ids").over(Window.partitionBy(axis))
            )
            for axis in ("label", "predicted")
        }
    )


def term_precision(
    tweets: DataFrame, ratings: DataFrame, terms: Sequence[str]
) -> DataFrame:
    """Count the rated ids that each lowercased term matches, and how many of them are labelled as football.

    ``precision`` divides these true positives by the matched ids, and ``recall`` by all ids labelled as football.
    """
    normalized_terms = list(dict.fromkeys(term.lower() for term in terms))
    hits = [
        bool_or(contains_any(SEARCHED_COLUMNS, [term])) for term in normalized_terms
    ]
    rated_tweets = _prefilter_rated_tweets(tweets, ratings)
    hits_by_id = (
        rated_tweets.groupBy("id")
        .agg(array(*hits).alias("hits"))
        .join(aggregate_football_labels(ratings), "id")
    )
    return (
        hits_by_id.select(
            "label",
            explode(map_from_arrays(lit(normalized_terms), "hits")).alias(
                "term", "hit"
            ),
        )
        .groupBy("term")
        .agg(
            expr("count_if(hit) AS n_matched"),
            expr("count_if(hit AND label) AS n_football"),
            expr("try_divide(count_if(hit AND label), count_if(hit)) AS precision"),
            expr("try_divide(count_if(hit AND label), count_if(label)) AS recall"),
        )
    )


def rater_agreement(ratings: DataFrame) -> DataFrame:
    """Compare each rater's sentiment ratings with other raters' ratings of the same tweets.

    ``agreement`` is the share of pairwise comparisons that match. ``lean`` is the rater's bias: the mean difference,
    above zero for a rater who is more positive than the others. Both are derived from per-tweet counts, without
    enumerating the pairs.
    """
    classes = {"negative": -1, "neutral": 0, "positive": 1}
    class_counts = [
        count_if(col("sentiment") == value).alias(name)
        for name, value in classes.items()
    ]
    valid_ratings = ratings.filter(col("sentiment").isin(*classes.values()))
    tweet_totals = valid_ratings.groupBy("id").agg(
        struct(*class_counts).alias("everyone")
    )
    rater_counts = join_dimension(
        valid_ratings.groupBy("id", "rater").agg(*class_counts), tweet_totals, ["id"]
    )

    own_counts = [col(name) for name in classes]
    other_counts = [col(f"everyone.{name}") - col(name) for name in classes]
    n_comparisons = F.sum(sum(own_counts) * sum(other_counts))
    n_agreements = F.sum(
        sum(n_own * n_other for n_own, n_other in zip(own_counts, other_counts))
    )
    total_difference = F.sum(
        (own_counts[-1] - own_counts[0]) * sum(other_counts)
        - (other_counts[-1] - other_counts[0]) * sum(own_counts)
    )
    return rater_counts.groupBy("rater").agg(
        F.sum(sum(own_counts)).alias("n_ratings"),
        n_comparisons.alias("n_comparisons"),
        try_divide(n_agreements, n_comparisons).alias("agreement"),
        try_divide(total_difference, n_comparisons).alias("lean"),
    )
