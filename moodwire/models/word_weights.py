"""Learn sentiment weights for out-of-lexicon words from manual ratings."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    lit,
    log,
)

from moodwire.functions.text import extract_words
from moodwire.models.evaluation import (
    QualityMetrics,
    evaluate_ranking,
    save_quality_metrics,
    split,
)
from moodwire.operators.lexicon import Lexicon
from moodwire.operators.ratings import aggregate_sentiment_labels
from moodwire.operators.relational import join_dimension
from moodwire.sinks.exports import require_paths_absent, write_parquet
from moodwire.workspace import materialize

PRIOR_PSEUDOCOUNT = 4
# The z-score (standard errors from the base rate) at which a word's weight is shrunk by half.
HALF_SHRINKAGE_Z = 2.5


@dataclass(frozen=True)
class WordWeights:
    """The saved table of ``word``, ``n_train`` and ``weight``, with its quality metrics on the test split."""

    table: DataFrame
    quality: QualityMetrics


def learn_word_weights(
    tweets: DataFrame,
    ratings: DataFrame,
    lexicon: Lexicon,
    output: str,
    min_ids: int = 5,
) -> WordWeights:
    """Fit weights for out-of-lexicon words found in at least ``min_ids`` training ids and write them to ``output``.

    A weight is the log odds that a tweet with the word is rated positive rather than negative, relative to all
    tweets. Most words differ from the base rate only by chance, so weights with weak evidence are shrunk towards zero.
    """
    require_paths_absent(tweets.sparkSession, output)
    labels = (
        aggregate_sentiment_labels(ratings)
        .filter("label != 0")
        .selectExpr("id", "label > 0 AS label")
    )
    # Append a null word to every id so that ids without words are still counted.
    word = explode(
        array_append(array_distinct(extract_words()), lit(None).cast("string"))
    )
    tokens = (
        join_dimension(tweets.select("id", "text"), labels, ["id"])
        .select("id", "label", word.alias("word"))
        .distinct()
    )
    tokens = materialize(tokens.withColumn("split", split()), "rated-words")
    n_positive, n_train = (
        tokens.filter("split = 'train' AND word IS NULL")
        .agg(count_if("label"), count("*"))
        .first()
    )

    counts = (
        tokens.filter("split = 'train' AND word IS NOT NULL")
        .groupBy("word")
        .agg(count("*").alias("n_train"), count_if("label").alias("n_positive"))
        .filter(col("n_train") >= min_ids)
    )
    weights = write_parquet(
        _compute_weights(
            lexicon.unlisted(counts), base_rate=(n_positive + 1) / (n_train + 2)
        ),
        output,
    )

    test_tokens = join_dimension(
        tokens.filter("split = 'test'"), weights, ["word"], "left"
    ).fillna(0.0, "weight")
    test_scores = materialize(
        test_tokens.groupBy("id", "label").agg(F.sum("weight").alias("weight")),
        "test-sums",
    )
    quality = evaluate_ranking(test_scores, "weight")
    save_quality_metrics(tweets.sparkSession, quality, output)
    return WordWeights(weights, quality)


def _compute_weights(counts: DataFrame, base_rate: float) -> DataFrame:
    n = col("n_train")
    n_positive = col("n_positive")
    smoothed_rate = (n_positive + PRIOR_PSEUDOCOUNT * base_rate) / (
        n + PRIOR_PSEUDOCOUNT
    )
    log_odds = log(smoothed_rate / (1 - smoothed_rate) * ((1 - base_rate) / base_rate))
    z_squared = (n_positive - n * base_rate) ** 2 / (n * (base_rate * (1 - base_rate)))
    return counts.select(
        "word",
        "n_train",
        (log_odds * z_squared / (z_squared + HALF_SHRINKAGE_Z**2)).alias("weight"),
    )
