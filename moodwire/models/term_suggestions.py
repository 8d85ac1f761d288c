"""Suggest new search terms for the watch lists, using word vectors learned from all tweets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, desc, expr

from moodwire.functions.text import extract_words
from moodwire.models.associations import compute_word_associations, normalized_words
from moodwire.operators.relational import join_dimension, top_k_per_group
from moodwire.operators.watch_lists import WatchLists
from moodwire.workspace import materialize


def suggest_terms(tweets: DataFrame, watch_lists: WatchLists, k: int = 10) -> DataFrame:
    """Return each topic's top ``k`` words by cosine similarity to the centroid of its term vectors.

    Words that the topic already matches are excluded, as are its terms with punctuation stripped, such as ``c`` for
    ``c++``. A topic gets no suggestions if none of its terms is in the vocabulary.
    """
    associations = compute_word_associations(
        tweets.select(normalized_words().alias("words")).distinct()
    )
    vectors = materialize(_l2_normalize(associations, "word"), "word-vectors")
    seeds = join_dimension(
        vectors, watch_lists.terms.withColumnRenamed("term", "word"), ["word"]
    )
    centroids = _l2_normalize(
        seeds.groupBy("topic", "context").agg(F.sum("weight").alias("weight")), "topic"
    )
    # Round so that ties do not depend on floating-point summation order.
    similarities = (
        join_dimension(
            vectors, centroids.withColumnRenamed("weight", "topic_weight"), ["context"]
        )
        .groupBy("topic", "word")
        .agg(expr("round(sum(weight * topic_weight), 9) AS similarity"))
    )
    stripped = watch_lists.terms.select(
        "topic", array_join(extract_words("term"), " ").alias("word")
    )
    excluded = (
        watch_lists.matches(vectors.select("word").distinct(), ["word"])
        .select("topic", "word")
        .union(stripped)
    )
    ranked = top_k_per_group(
        similarities.join(excluded, ["topic", "word"], "left_anti"),
        ["topic"],
        [desc("similarity"), "word"],
        k,
    )
    return ranked.selectExpr("topic", "place", "word AS term", "similarity")


def _l2_normalize(vectors: DataFrame, key_col: str) -> DataFrame:
    norms = vectors.groupBy(key_col).agg(expr("sqrt(sum(weight * weight)) AS length"))
    return join_dimension(vectors, norms, [key_col]).selectExpr(
        key_col, "context", "weight / length AS weight"
    )
