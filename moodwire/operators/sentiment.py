"""Lexicon-based sentiment scoring. A text's score is the mean polarity of its tokens."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, get, posexplode, size, try_divide

from moodwire.functions.text import has_tokens, split_tokens, extract_words
from moodwire.operators.lexicon import Lexicon

NEGATIONS = ("not", "no", "never")


def explode_tokens(tweets: DataFrame) -> DataFrame:
    """Return one row per token with ``id``, ``token_no`` (1-based) and ``word``."""
    exploded = tweets.select("id", posexplode(split_tokens()).alias("position", "word"))
    return exploded.select("id", (col("position") + 1).alias("token_no"), "word")


def token_polarity(tweets: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return every token with its polarity. The lookup is an exact match, sensitive to case and punctuation."""
    return lexicon.with_polarity(explode_tokens(tweets))


def with_score(tweets: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add ``n_tokens``, ``polarity_sum`` and their ratio ``score``, which is null for rows without tokens."""
    summed = lexicon.with_polarity_sum(
        tweets.withColumn("_tokens", split_tokens()), "_tokens", "polarity_sum"
    )
    n_tokens = size("_tokens")
    scored = summed.withColumns(
        {"n_tokens": n_tokens, "score": try_divide("polarity_sum", n_tokens)}
    )
    return scored.drop("_tokens")


def filter_scorable(tweets: DataFrame) -> DataFrame:
    """Keep rows with at least one token. Filtering on ``score`` instead would compute it twice."""
    return tweets.filter(has_tokens())


def score_by_id(tweets: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Compute one score per id over the tokens of all its rows. Only token counts and polarity sums are shuffled."""
    return (
        with_score(filter_scorable(tweets), lexicon)
        .groupBy("id")
        .agg(
            F.sum("n_tokens").alias("n_tokens"),
            (F.sum("polarity_sum") / F.sum("n_tokens")).alias("score"),
        )
    )


def score_by_text(tweets: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Score each distinct text once and count its occurrences."""
    texts = filter_scorable(tweets).groupBy("text").agg(count("*").alias("n_tweets"))
    return with_score(texts, lexicon).select("text", "n_tweets", "score")


def with_word_polarity(
    tweets: DataFrame, lexicon: Lexicon, negations: Sequence[str] = NEGATIONS
) -> DataFrame:
    """Add ``words``, their polarity sum ``folded_sum``, and the negation-aware sum ``negated_sum``.

    In ``negated_sum``, the polarity of a word that directly follows a negation is inverted.
    """
    negated_words = F.filter("words", lambda _, i: get("words", i - 1).isin(*negations))
    tokenized = tweets.withColumn("words", extract_words()).withColumn(
        "_negated", negated_words
    )
    summed = lexicon.with_polarity_sum(tokenized, "words", "folded_sum")
    summed = lexicon.with_polarity_sum(summed, "_negated", "_reversed")
    return summed.withColumn("negated_sum", expr("folded_sum - 2 * _reversed")).drop(
        "_negated", "_reversed"
    )


def compute_refined_scores(
    tweets: DataFrame, lexicon: Lexicon, negations: Sequence[str] = NEGATIONS
) -> DataFrame:
    """Compute two scores per row: one that ignores case and attached punctuation, and one that also handles negation."""
    return with_word_polarity(tweets, lexicon, negations).selectExpr(
        "id",
        "size(words) AS n_words",
        "try_divide(folded_sum, size(words)) AS folded_score",
        "try_divide(negated_sum, size(words)) AS negated_score",
    )
