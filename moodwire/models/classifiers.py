"""Tweet classifiers for sentiment, football relevance and retweet popularity.

All are naive Bayes models over the combined terms of an id's rows. Training is count-based, so the same training ids
always produce the same model. The probabilities rank well but are poorly calibrated, tending towards 0 and 1.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, isnotnull, lit, when

from moodwire.models import features
from moodwire.models.evaluation import (
    QualityMetrics,
    accuracy,
    evaluate_ranking,
    save_quality_metrics,
    split,
)
from moodwire.models.naive_bayes import NaiveBayes, TermExtractor, collect_terms_by_id
from moodwire.operators.lexicon import Lexicon
from moodwire.operators.ratings import (
    aggregate_football_labels,
    aggregate_sentiment_labels,
)
from moodwire.sinks.exports import require_paths_absent
from moodwire.workspace import materialize


@dataclass(frozen=True)
class ClassificationResult:
    """The ``predictions``, one row per id, and the quality metrics on the test set.

    The saved model can be loaded as a ``NaiveBayes`` and applied to any tweets whose ``terms`` were extracted by the
    same function in :mod:`moodwire.models.features`.
    """

    predictions: DataFrame
    quality: QualityMetrics


def classify_sentiment(
    tweets: DataFrame, ratings: DataFrame, lexicon: Lexicon, model_path: str
) -> ClassificationResult:
    """Train on manual ratings and assign a ``predicted`` sentiment of -1, 0 or 1 to every id with a text."""
    term_extractor = partial(features.sentiment_terms, lexicon=lexicon)
    df = tweets.dropna(subset="text")
    scored = _fit_and_predict(
        df, term_extractor, aggregate_sentiment_labels(ratings), [-1, 0, 1], model_path
    )
    prediction_expr = (
        "int(array_position(probabilities, array_max(probabilities))) - 2 AS predicted"
    )
    return _evaluate_predictions(
        scored.selectExpr("id", "split", "label", prediction_expr), accuracy, model_path
    )


def classify_football(
    tweets: DataFrame, ratings: DataFrame, model_path: str
) -> ClassificationResult:
    """Train on manual ratings and predict, for every id with a text, the ``probability`` that it is about football."""
    return _classify_binary(
        tweets,
        features.topic_terms,
        aggregate_football_labels(ratings),
        model_path,
        isnotnull("text"),
    )


def predict_retweets(
    tweets: DataFrame, model_path: str, min_retweets: int = 10
) -> ClassificationResult:
    """Predict each id's ``probability`` of reaching ``min_retweets``. Retweet counts are used only as labels."""
    labels = (
        tweets.filter("retweets >= 0")
        .groupBy("id")
        .agg((F.max("retweets") >= min_retweets).alias("label"))
    )
    return _classify_binary(tweets, features.popularity_terms, labels, model_path)


def _classify_binary(
    df: DataFrame,
    term_extractor: TermExtractor,
    labels: DataFrame,
    model_path: str,
    condition: Column | bool = True,
) -> ClassificationResult:
    scored = _fit_and_predict(
        df, term_extractor, labels, [False, True], model_path, condition
    )
    predictions = scored.selectExpr(
        "id", "split", "label", "probabilities[1] AS probability"
    )
    return _evaluate_predictions(
        predictions, lambda test: evaluate_ranking(test, "probability"), model_path
    )


def _fit_and_predict(
    df: DataFrame,
    term_extractor: TermExtractor,
    labels: DataFrame,
    classes: list[int] | list[bool],
    model_path: str,
    condition: Column | bool = True,
) -> DataFrame:
    """Fit on the training set, save the model, and score every id that has a row matching ``condition``."""
    require_paths_absent(df.sparkSession, model_path)
    ids = df.filter(lit(condition)).select("id").distinct().join(labels, "id", "left")
    terms = collect_terms_by_id(df, materialize(ids, "ids"), term_extractor)
    target = when(split() == "train", array_position(lit(classes), col("label")) - 1)
    return (
        NaiveBayes.fit(terms, target, len(classes), model_path)
        .probabilities(terms)
        .withColumn("split", split())
    )


def _evaluate_predictions(
    predictions: DataFrame,
    metric_fn: Callable[[DataFrame], QualityMetrics],
    model_path: str,
) -> ClassificationResult:
    materialized = materialize(predictions, "predictions")
    metrics = metric_fn(materialized.filter("split = 'test'"))
    save_quality_metrics(materialized.sparkSession, metrics, model_path)
    return ClassificationResult(materialized, metrics)
