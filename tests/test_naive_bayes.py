"""Tests for classifier shuffle volume and for consistent results across skew-handling and join strategies."""

import math

import pytest

from moodwire.models import classifiers, naive_bayes
from moodwire.models.naive_bayes import NaiveBayes, collect_terms_by_id
from moodwire.workspace import materialize
from tests.support import (
    make_df,
    make_lexicon,
    to_sorted_rows,
    settings,
    tweet,
    make_tweets_df,
)

N_IDS = 200
N_WORDS = 60


def count_shuffled_rows(plan) -> int:
    """Return the total number of shuffle records written by a plan that has already been executed."""
    node_name = plan.nodeName()
    if node_name == "AdaptiveSparkPlan":
        return count_shuffled_rows(plan.executedPlan())
    if node_name.endswith("QueryStage"):
        return count_shuffled_rows(plan.plan())
    node_rows = (
        plan.metrics().apply("shuffleRecordsWritten").value()
        if node_name == "Exchange"
        else 0
    )
    return node_rows + sum(
        count_shuffled_rows(plan.children().apply(i))
        for i in range(plan.children().size())
    )


def test_collects_distinct_terms_into_one_row_per_id(spark):
    df = spark.createDataFrame(
        [(1, ["a", "b"]), (1, ["b", "c"]), (1, ["b", "c"]), (2, [])], ["id", "terms"]
    )
    assert to_sorted_rows(
        collect_terms_by_id(df).selectExpr("id", "sort_array(terms)")
    ) == [(1, ["", "a", "b", "c"]), (2, [""])]


def test_skewed_id_is_split_across_rows_without_duplicate_terms(spark):
    df = spark.range(1002).selectExpr(
        "greatest(id, 999) AS id", "array('a', string(id % 300)) AS terms"
    )
    terms_df = collect_terms_by_id(
        df, spark.createDataFrame([(999, True), (1000, None)], "id long, label boolean")
    )
    expected = [(999, True, term) for term in ["", "a", *map(str, range(300))]]
    expected += [(1000, None, term) for term in ["", "a", "100"]]
    assert to_sorted_rows(
        terms_df.selectExpr("id", "label", "explode(terms)")
    ) == to_sorted_rows(expected)
    assert to_sorted_rows(terms_df.selectExpr("max(size(terms))")) == [(3,)]


def test_common_rare_and_long_terms_all_count_once(spark):
    long_term = "z" * 100
    likelihoods = {
        "": (1, 1),
        "common": (0.1, 0.2),
        "rare": (1e-9, 3e-9),
        long_term: (0.1, 0.5),
    }
    weights = [
        (term, math.log(p0), math.log(p1)) for term, (p0, p1) in likelihoods.items()
    ]
    model = NaiveBayes(spark.createDataFrame(weights, ["term", "class_0", "class_1"]))
    rows = [
        (1, ["common", "rare", long_term, "new"]),
        (2, ["rare"]),
        (3, ["new"]),
        *[(4, ["common", "rare"])] * 1000,
    ]
    scored_df = model.probabilities(
        collect_terms_by_id(spark.createDataFrame(rows, ["id", "terms"]))
    )
    actual = to_sorted_rows(scored_df.selectExpr("id", "probabilities[1]"))
    assert actual == [
        (row_id, pytest.approx(prob))
        for row_id, prob in enumerate([30 / 31, 3 / 4, 1 / 2, 6 / 7], 1)
    ]


@pytest.fixture
def shuffled(spark, monkeypatch):
    """Record the shuffled row count of each materialized classifier step, with automatic broadcast joins disabled."""
    shuffle_counts = []

    def materialize_spy(df, *args):
        df.collect()
        shuffle_counts.append(
            count_shuffled_rows(df._jdf.queryExecution().executedPlan())
        )
        return materialize(df, *args)

    for module in (classifiers, naive_bayes):
        monkeypatch.setattr(module, "materialize", materialize_spy)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield shuffle_counts


@pytest.fixture(scope="module")
def wordy(spark):
    """Return long synthetic tweets and their labels. The last word of each tweet determines its labels."""
    filler = " ".join("w" * length for length in range(1, N_WORDS))
    tweets = make_tweets_df(
        spark,
        *[tweet(n, f"{filler} {'good' if n % 2 else 'bad'}") for n in range(N_IDS)],
    )
    labels = [
        {"id": n, "sentiment": 1 if n % 2 else -1, "football": bool(n % 2)}
        for n in range(N_IDS)
    ]
    return tweets, make_df(spark, "tweet_labels", labels)


def test_classify_sentiment_shuffles_fewer_rows_than_tokens(
    spark, wordy, shuffled, tmp_path
):
    result = classifiers.classify_sentiment(
        *wordy, make_lexicon(spark), str(tmp_path / "model")
    )
    assert result.predictions.filter("predicted = label").count() == N_IDS
    assert 0 < sum(shuffled) < N_IDS * N_WORDS / 2


def test_classify_football_shuffles_fewer_rows_than_tokens(wordy, shuffled, tmp_path):
    result = classifiers.classify_football(*wordy, str(tmp_path / "model"))
    assert result.predictions.filter("(probability > 0.5) = label").count() == N_IDS
    assert 0 < sum(shuffled) < N_IDS * N_WORDS / 2


def count_shuffled_rows_with_column(plan, column: str) -> int:
    """Return the number of shuffle records written by the exchanges of an executed plan that include ``column``."""
    node_name = plan.nodeName()
    if node_name == "AdaptiveSparkPlan":
        return count_shuffled_rows_with_column(plan.executedPlan(), column)
    if node_name.endswith("QueryStage"):
        return count_shuffled_rows_with_column(plan.plan(), column)
    shuffles_column = node_name == "Exchange" and column in plan.schema().fieldNames()
    node_rows = (
        plan.metrics().apply("shuffleRecordsWritten").value() if shuffles_column else 0
    )
    return node_rows + sum(
        count_shuffled_rows_with_column(plan.children().apply(i), column)
        for i in range(plan.children().size())
    )


def test_terms_are_shuffled_only_for_duplicate_ids(spark, wordy, monkeypatch, tmp_path):
    shuffle_counts = []

    def materialize_spy(df, *args):
        df.collect()
        shuffle_counts.append(
            count_shuffled_rows_with_column(
                df._jdf.queryExecution().executedPlan(), "terms"
            )
        )
        return materialize(df, *args)

    for module in (classifiers, naive_bayes):
        monkeypatch.setattr(module, "materialize", materialize_spy)
    tweets, labels = wordy
    result = classifiers.classify_football(
        tweets.union(make_tweets_df(spark, tweet(1, "again"))), labels, f"{tmp_path}/m"
    )
    assert result.predictions.filter("(probability > 0.5) = label").count() == N_IDS
    assert sum(shuffle_counts) == 2


@pytest.mark.parametrize(("room", "n_shuffled"), [(4, 0), (3, 4)])
def test_weights_join_shuffles_only_when_model_exceeds_broadcast_limit(
    spark, monkeypatch, room, n_shuffled
):
    monkeypatch.setattr(naive_bayes, "MAX_BROADCAST_ROWS", room)
    weights = [
        ("", 0.0, 0.0),
        *[(term, math.log(1e-9), math.log(3e-9)) for term in "abc"],
    ]
    model = NaiveBayes(spark.createDataFrame(weights, ["term", "class_0", "class_1"]))
    df = spark.createDataFrame(
        [(1, ["a", "a", "new"]), (2, ["b", "c"])], ["id", "terms"]
    )
    scored_df = model.probabilities(collect_terms_by_id(df))
    assert {
        row.id: row.probabilities[1] for row in scored_df.collect()
    } == pytest.approx({1: 3 / 4, 2: 9 / 10})
    assert (
        count_shuffled_rows_with_column(
            scored_df._jdf.queryExecution().executedPlan(), "term"
        )
        == n_shuffled
    )
