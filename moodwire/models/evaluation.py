"""Train/test splitting by id, and evaluation metrics for the test set."""

import json
import logging

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, isnull, when

from moodwire.files import Location

log = logging.getLogger(__name__)

TEST_SPLIT_MODULUS = 5

QualityMetrics = dict[str, float | int | None]


def split() -> Column:
    """Return ``unlabelled`` if ``label`` is null, ``test`` if ``id`` is divisible by 5, and ``train`` otherwise."""
    return (
        when(isnull("label"), "unlabelled")
        .when(col("id") % TEST_SPLIT_MODULUS == 0, "test")
        .otherwise("train")
    )


def accuracy(test: DataFrame) -> QualityMetrics:
    """Compute the accuracy of ``predicted`` against ``label``, along with the majority-class baseline."""
    per_label = test.groupBy("label").agg(
        expr("count(*) AS n"), expr("count_if(predicted = label) AS correct")
    )
    overall = per_label.selectExpr(
        "coalesce(sum(n), 0) AS n_test",
        "sum(correct) / sum(n) AS accuracy",
        "max(n) / sum(n) AS majority_share",
    )
    return overall.first().asDict()


def evaluate_ranking(test: DataFrame, score_col: str) -> QualityMetrics:
    """Compute the ROC AUC of ``score_col`` for a boolean ``label``. The AUC is None unless both classes occur."""
    n_test, n_true = test.agg(count("*"), count_if("label")).first()
    auc = None
    if 0 < n_true < n_test:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol=score_col)
        auc = evaluator.evaluate(test.selectExpr(score_col, "double(label) AS label"))
    return {"n_test": n_test, "n_true": n_true, "area_under_roc": auc}


def save_quality_metrics(
    spark: SparkSession, metrics: QualityMetrics, folder: str
) -> None:
    """Log a model's quality, and keep it as ``_quality.json`` in the folder where the model is saved."""
    log.info("Quality of %s on the test ids: %s", folder, metrics)
    Location(spark, f"{folder}/_quality.json").create(json.dumps(metrics))
