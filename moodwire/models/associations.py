"""Word associations from co-occurrence counts.

A word's associations, weighted by pointwise mutual information (PMI), form a sparse word embedding (Levy and
Goldberg, NeurIPS 2014). They are count-based, so they are deterministic and never have to fit on one machine.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    log,
    posexplode_outer,
    regexp_replace,
)

from moodwire.functions.text import strip_retweet_prefix, extract_words
from moodwire.operators.relational import join_dimension
from moodwire.workspace import materialize

MIN_COOCCURRENCES = 3
MIN_LIFT = 2
# Critical value of the log-likelihood ratio statistic (G-squared) at p = 0.001.
MIN_SIGNIFICANCE = 10.83

_LINK_OR_MENTION = r"https?://\S+|@\w+"


def normalized_words() -> Column:
    """Return a text's distinct words, stripping the retweet prefix, links and mentions so that duplicates match."""
    return array_distinct(
        extract_words(regexp_replace(strip_retweet_prefix(), _LINK_OR_MENTION, ""))
    )


def compute_word_associations(tokenized_texts: DataFrame, window: int = 5) -> DataFrame:
    """Return the (``word``, ``context``) pairs that co-occur significantly more than expected, in both directions.

    ``tokenized_texts`` has the array column ``words`` and should be deduplicated, so that retweets and boilerplate do
    not inflate the counts. Each word is paired only with the next ``window`` words, which keeps the cost linear in
    text length. ``weight`` is the smoothed PMI, and ``excess`` is the observed count minus the expected count.
    """
    tokens = tokenized_texts.select(
        "words", posexplode_outer("words").alias("position", "word")
    )
    n_neighbours = expr(
        f"least(position, {window}) + least(size(words) - 1 - position, {window})"
    )
    totals = (
        tokens.filter("word IS NOT NULL")
        .groupBy("word")
        .agg(F.sum(n_neighbours).alias("n_word"))
    )
    totals = materialize(totals, "word-counts")
    pair_counts = (
        tokens.select(
            "word",
            explode(F.slice("words", col("position") + 2, window)).alias("other"),
        )
        .groupBy(
            least("word", "other").alias("word"),
            greatest("word", "other").alias("context"),
        )
        .agg(count("*").alias("n"))
        .filter(col("n") >= MIN_COOCCURRENCES)
    )
    pair_counts = join_dimension(pair_counts, totals, ["word"])
    pair_counts = join_dimension(
        pair_counts, totals.toDF("context", "n_context"), ["context"]
    )
    n, expected = col("n"), col("expected")
    associations = (
        pair_counts.withColumn(
            "expected",
            expr("double(n_word) * n_context") / totals.agg(F.sum("n_word")).scalar(),
        )
        .filter(
            (n > MIN_LIFT * expected)
            & (2 * (n * log(n / expected) - (n - expected)) >= MIN_SIGNIFICANCE)
        )
        .withColumns({"weight": log((n + 1) / (expected + 1)), "excess": n - expected})
        .selectExpr(
            "stack(2, word, context, context, word) AS (word, context)",
            "weight",
            "excess",
        )
    )
    return materialize(associations, "associations")
