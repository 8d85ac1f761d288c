"""Word-level statistics: keyword associations, lexicon coverage and polarity propagation."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    log,
    monotonically_increasing_id,
    posexplode,
    spark_partition_id,
    struct,
)

from moodwire.functions.text import split_tokens, extract_words
from moodwire.operators.lexicon import Lexicon
from moodwire.operators.relational import broadcast_if_small, join_dimension
from moodwire.workspace import iterate, materialize, pinned

# The error of a frequent-items sketch with n counters is at most this factor * total count / n.
_SKETCH_ERROR_FACTOR = 3.5
# Pre-merge the per-task sketches in this many groups so that a single task does not have to merge them all.
_SKETCH_MERGE_GROUPS = 1024


def smoothed_log_odds(
    hits_a: Column, total_a: Column, hits_b: Column, total_b: Column
) -> Column:
    """Return the log odds ratio of group A to group B, adding 0.5 to each count to keep it finite."""
    return log(
        ((hits_a + 0.5) / (total_a - hits_a + 0.5))
        / ((hits_b + 0.5) / (total_b - hits_b + 0.5))
    )


def keyword_associations(flagged_df: DataFrame, min_tweets: int = 5) -> DataFrame:
    """Return the log odds ratio, keyword matches vs. other rows, of each word in at least ``min_tweets`` rows."""
    # Append a null sentinel word to every row so that the same scan also yields both totals.
    word = explode(
        array_append(array_distinct(extract_words()), lit(None).cast("string"))
    )
    counts = (
        flagged_df.select("keyword_hit", word.alias("word"))
        .groupBy("word")
        .agg(
            count_if("keyword_hit").alias("n_keyword"),
            count_if(~col("keyword_hit")).alias("n_other"),
        )
        .filter(expr("n_keyword + n_other") >= min_tweets)
    )
    counts = materialize(counts, "word-counts")
    totals = (
        counts.filter("word IS NULL").select(struct("n_keyword", "n_other")).scalar()
    )
    total_keyword = totals["n_keyword"]
    total_other = totals["n_other"]
    log_odds = smoothed_log_odds(
        col("n_keyword"), total_keyword, col("n_other"), total_other
    )
    return counts.filter("word IS NOT NULL").withColumn("log_odds", log_odds)


def lexicon_usage(tweets: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Count each lexicon entry's matches, both as an exact token and ignoring case and punctuation."""
    tokenized = tweets.select(
        posexplode(array(split_tokens(), extract_words())).alias("reading", "pieces")
    )
    occurrences = tokenized.select("reading", explode("pieces").alias("word"))
    counts = (
        join_dimension(occurrences, lexicon.table, ["word"], "left_semi")
        .groupBy("word")
        .agg(
            expr("count_if(reading = 0) AS n_exact"),
            expr("count_if(reading = 1) AS n_loose"),
        )
    )
    return lexicon.table.join(counts, "word", "left").fillna(0)


def find_frequent_oov_words(
    tweets: DataFrame,
    lexicon: Lexicon,
    min_share: float = 0.001,
    max_error: float = 0.0002,
) -> DataFrame:
    """Return the out-of-vocabulary (OOV) words that make up at least ``min_share`` of all word occurrences.

    Each task keeps one fixed-size frequent-items sketch, so the long tail of words is never shuffled. Counts are
    never underestimated, and are overestimated by at most ``max_error`` of all occurrences.
    """
    if not 0 < max_error < min_share:
        raise ValueError("max_error must be above 0 and below min_share")
    n_reported = math.ceil(1 / (min_share - max_error))
    n_tracked = max(n_reported, math.ceil(_SKETCH_ERROR_FACTOR / max_error))
    merged_sketch = (
        tweets.select(
            (spark_partition_id() % _SKETCH_MERGE_GROUPS).alias("merger"),
            explode(extract_words()).alias("word"),
        )
        .groupBy("merger")
        .agg(
            expr(f"approx_top_k_accumulate(word, {n_tracked}) AS sketch"),
            count("*").alias("total"),
        )
        .groupBy(
            lit("all")
        )  # A constant key yields no rows on empty input, where a global aggregate would fail.
        .agg(
            expr(f"approx_top_k_combine(sketch, {n_tracked}) AS sketch"),
            F.sum("total").alias("total"),
        )
    )
    estimates = merged_sketch.selectExpr(
        "total",
        f"inline(approx_top_k_estimate(sketch, {n_reported})) AS (word, n_estimate)",
    )
    return lexicon.unlisted(
        estimates.filter(expr("n_estimate / total") >= min_share).drop("total")
    )


def propagate_polarity(
    tweets: DataFrame, lexicon: Lexicon, iterations: int = 10, min_texts: int = 5
) -> DataFrame:
    """Infer a polarity (``leaning``) for each out-of-vocabulary (OOV) word in at least ``min_texts`` distinct texts.

    Runs label propagation on the text-word graph. Each iteration scores every text as the mean of its lexicon
    words and frequent OOV words, then scores every frequent OOV word as the mean of its texts. Lexicon words keep
    their polarity. The edges stay partitioned by text, so they are not reshuffled as long as the vocabulary is
    small enough to broadcast.
    """
    texts = (
        tweets.select("text")
        .distinct()
        .select(array_distinct(extract_words()).alias("words"))
    )
    texts = materialize(
        texts.withColumn("text_id", monotonically_increasing_id()), "texts"
    )
    occurrences = texts.select("text_id", explode("words").alias("word"))
    word_counts = lexicon.with_polarity(
        occurrences.groupBy("word").agg(count("*").alias("n_texts"))
    )
    eligible_words = word_counts.filter(
        (col("polarity") != 0) | (col("n_texts") >= min_texts)
    )
    vocabulary = materialize(
        eligible_words.withColumn("word_id", monotonically_increasing_id()),
        "vocabulary",
    )
    oov_words = vocabulary.filter("polarity = 0")
    n_oov_words = oov_words.count()

    edges = join_dimension(occurrences, vocabulary, ["word"]).select(
        "text_id", "word_id", "polarity"
    )
    text_mean = avg(coalesce("leaning", "polarity")).over(Window.partitionBy("text_id"))

    with pinned(edges, ["text_id"], "word-links") as edges:

        def update_scores(scores: DataFrame) -> DataFrame:
            scored_edges = join_dimension(
                edges, broadcast_if_small(scores, n_oov_words), ["word_id"], "left"
            )
            oov_edges = scored_edges.withColumn("text_mean", text_mean).filter(
                "polarity = 0"
            )
            return oov_edges.groupBy("word_id").agg(avg("text_mean").alias("leaning"))

        scores = iterate(
            oov_words.select("word_id", lit(0.0).alias("leaning")),
            update_scores,
            iterations,
            "leanings",
        )
    return oov_words.join(scores, "word_id").select("word", "n_texts", "leaning")
