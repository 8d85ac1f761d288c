"""Tests for the models, evaluated on held-out tweet ids."""

import json
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import expr

from moodwire import DataFolder
from moodwire.models import classifiers, features
from moodwire.models.naive_bayes import NaiveBayes, collect_terms_by_id
from moodwire.models.term_suggestions import suggest_terms
from moodwire.models.themes import discover_themes
from moodwire.models.word_weights import learn_word_weights
from moodwire.operators.graphs import merge_weak_communities
from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_df,
    make_lexicon,
    read_rows,
    to_sorted_rows,
    run_sql,
    tweet,
    make_tweets_df,
    make_watch_lists,
)

SENTIMENT_LABELS_SQL = (
    "SELECT id, sign(sum(sentiment))::INTEGER AS label FROM tweet_labels GROUP BY id"
)
FOOTBALL_LABELS_SQL = (
    "SELECT id, avg(football::INTEGER) > 0.5 AS label FROM tweet_labels GROUP BY id"
)
POPULARITY_LABELS_SQL = "SELECT id, max(retweets) >= 10 AS label FROM tweets WHERE retweets >= 0 GROUP BY id"

THEME_WORDS = {
    "good": ["goal", "derby", "striker", "referee", "penalty", "keeper"],
    "bad": ["storm", "flood", "siren", "shelter", "rescue", "blackout"],
    "plain": ["song", "album", "guitar", "chorus", "vinyl", "encore"],
    "calm": ["coffee", "pizza", "soup", "lunch", "bakery", "recipe"],
}


@pytest.fixture(scope="module")
def data(spark, sample_dir):
    return DataFolder(spark, sample_dir)


@pytest.fixture(scope="module")
def awkward(spark, awkward_dir):
    return DataFolder(spark, awkward_dir)


def expected_splits(data_dir, labels_sql, predicate="text IS NOT NULL"):
    split_sql = "CASE WHEN label IS NULL THEN 'unlabelled' WHEN id % 5 = 0 THEN 'test' ELSE 'train' END AS split"
    ids_sql = f"SELECT DISTINCT id FROM tweets WHERE {predicate}"
    return to_sorted_rows(
        run_sql(
            f"SELECT id, {split_sql}, label FROM ({ids_sql}) LEFT JOIN ({labels_sql}) USING (id)",
            data_dir,
        )
    )


def held_out(result, expected):
    """Check every id's split and label, then return the ``(prediction, label)`` pairs of the test split."""
    rows = to_sorted_rows(result.predictions)
    assert [row[:3] for row in rows] == expected
    assert all(
        prediction is not None and -1 <= prediction <= 1 for *_, prediction in rows
    )
    return [
        (prediction, label) for _, split, label, prediction in rows if split == "test"
    ]


def test_sentiment_classifier_beats_majority_class_baseline(data, tmp_path):
    result = classifiers.classify_sentiment(
        data.tweets(), data.ratings(), data.lexicon(), str(tmp_path / "model")
    )
    test_set = held_out(result, expected_splits(data.root, SENTIMENT_LABELS_SQL))
    accuracy = sum(predicted == label for predicted, label in test_set) / len(test_set)
    majority_share = max(Counter(label for _, label in test_set).values()) / len(
        test_set
    )
    assert result.quality == pytest.approx(
        {
            "n_test": len(test_set),
            "accuracy": accuracy,
            "majority_share": majority_share,
        }
    )
    assert (
        json.loads((tmp_path / "model" / "_quality.json").read_text()) == result.quality
    )
    assert accuracy >= majority_share + 0.2


def test_football_classifier_meets_auc_threshold_and_saved_model_scores_new_tweets(
    spark, data, tmp_path
):
    result = classifiers.classify_football(
        data.tweets(), data.ratings(), str(tmp_path / "model")
    )
    auc = brute_force.area_under_roc(
        held_out(result, expected_splits(data.root, FOOTBALL_LABELS_SQL))
    )
    assert auc >= 0.85
    assert result.quality["area_under_roc"] == pytest.approx(auc, abs=0.002)

    new_terms_df = features.topic_terms(
        make_tweets_df(
            spark,
            tweet(1, "derby goal striker"),
            tweet(2, "colleague meeting deadline"),
        )
    )
    predictions_df = NaiveBayes.load(spark, str(tmp_path / "model")).probabilities(
        collect_terms_by_id(new_terms_df)
    )
    assert to_sorted_rows(
        predictions_df.selectExpr("id", "probabilities[1] > 0.5")
    ) == [(1, True), (2, False)]


def test_naive_bayes_keeps_rare_discriminative_term_in_large_vocabulary(
    spark, tmp_path
):
    common_terms_sql = "transform(sequence(1, 300000), n -> string(n))"
    train_df = spark.range(6).selectExpr(
        "id",
        f"IF(id < 3, {common_terms_sql}, array_append({common_terms_sql}, 'offside')) AS terms",
    )
    model = NaiveBayes.fit(
        collect_terms_by_id(train_df),
        train_df.selectExpr("id", "int(id >= 3) AS target"),
        2,
        str(tmp_path / "model"),
    )
    assert model.weights.count() == 300_002
    [row] = model.probabilities(
        collect_terms_by_id(
            spark.range(1).selectExpr("id", "array('offside') AS terms")
        )
    ).collect()
    assert row.probabilities == pytest.approx([0.2, 0.8], abs=1e-4)


def test_probability_uses_features_from_all_rows_of_an_id(spark, tmp_path):
    labelled_rows = [tweet(n, "offside" if n % 2 else "lunch") for n in range(1, 30)]
    ratings_df = make_df(
        spark,
        "tweet_labels",
        [
            {"id": row["id"], "football": row["text"] == "offside"}
            for row in labelled_rows
        ],
    )
    tweets_df = make_tweets_df(
        spark,
        *labelled_rows,
        tweet(31, "zzz"),
        tweet(31, None, hashtags="#Offside"),
        tweet(32, "zzz"),
    )
    probabilities = dict(
        to_sorted_rows(
            classifiers.classify_football(
                tweets_df, ratings_df, f"{tmp_path}/m"
            ).predictions.select("id", "probability")
        )
    )
    assert probabilities[31] > 0.9 > probabilities[32]


def test_retweet_prediction_meets_auc_threshold(data, tmp_path):
    result = classifiers.predict_retweets(data.tweets(), str(tmp_path / "model"))
    assert (
        brute_force.area_under_roc(
            held_out(result, expected_splits(data.root, POPULARITY_LABELS_SQL, "true"))
        )
        >= 0.8
    )


def test_word_weights_separate_positive_from_negative_test_ids(data, tmp_path):
    labels = {
        row[0]: row[1:]
        for row in expected_splits(data.root, SENTIMENT_LABELS_SQL, "true")
        if row[2]
    }
    words_by_id = defaultdict(set)
    for row in read_rows(data.root, "tweets"):
        words_by_id[row["id"]].update(brute_force.extract_words(row["text"]))
    train_doc_freq = Counter(
        word
        for tweet_id, (split, _) in labels.items()
        if split == "train"
        for word in words_by_id[tweet_id]
    )
    lexicon = brute_force.lexicon(data.root)

    result = learn_word_weights(
        data.tweets(), data.ratings(), data.lexicon(), str(tmp_path / "weights")
    )
    actual = to_sorted_rows(result.table)
    assert [row[:2] for row in actual] == sorted(
        (w, n) for w, n in train_doc_freq.items() if n >= 5 and w not in lexicon
    )
    weights = {word: weight for word, _, weight in actual}
    test_set = [
        (tweet_id, label)
        for tweet_id, (split, label) in labels.items()
        if split == "test"
    ]
    scores_and_labels = [
        (sum(weights.get(word, 0) for word in words_by_id[tweet_id]), label > 0)
        for tweet_id, label in test_set
    ]
    assert brute_force.area_under_roc(scores_and_labels) >= 0.65
    assert result.quality["area_under_roc"] == pytest.approx(
        brute_force.area_under_roc(scores_and_labels), abs=0.002
    )


@pytest.mark.parametrize("model", ["sentiment", "football", "retweets", "word weights"])
def test_held_out_labels_do_not_leak_into_model_output(awkward, tmp_path, model):
    def run_model(tweets_df, ratings_df, path):
        if model == "word weights":
            return learn_word_weights(
                tweets_df, ratings_df, awkward.lexicon(), path
            ).table
        if model == "sentiment":
            result = classifiers.classify_sentiment(
                tweets_df, ratings_df, awkward.lexicon(), path
            )
        elif model == "football":
            result = classifiers.classify_football(tweets_df, ratings_df, path)
        else:
            result = classifiers.predict_retweets(tweets_df, path)
        return result.predictions.drop("split", "label")

    tweets_df = awkward.tweets()
    ratings_df = awkward.ratings()
    perturbed_tweets_df = tweets_df.withColumn(
        "retweets", expr("IF(id % 5 = 0, int(id % 23), retweets)")
    )
    perturbed_ratings_df = ratings_df.selectExpr(
        "id",
        "IF(id % 5 = 0, -1, sentiment) AS sentiment",
        "id % 5 = 0 OR football AS football",
    )
    assert_same_rows(
        run_model(perturbed_tweets_df, perturbed_ratings_df, f"{tmp_path}/a"),
        run_model(tweets_df, ratings_df, f"{tmp_path}/b"),
    )


def test_classifier_returns_uniform_probability_without_ratings(spark, tmp_path):
    tweets_df = make_tweets_df(spark, tweet(1, "goal"), tweet(2, None))
    result = classifiers.classify_football(
        tweets_df, make_df(spark, "tweet_labels", []), str(tmp_path / "model")
    )
    assert_same_rows(result.predictions, [(1, "unlabelled", None, 0.5)])
    assert result.quality["area_under_roc"] is None


@pytest.fixture(scope="module")
def conversation(spark):
    """Build synthetic tweets on four themes, each with its own mood word, plus stop words, edge cases and spam."""
    rng = random.Random(2)
    stop_words = ["the", "and", "of", "a", "was", "we", "it", "to"]
    texts = [
        " ".join(
            rng.sample([mood, *rng.sample(words, 3), *rng.sample(stop_words, 4)], 8)
        )
        for mood, words in THEME_WORDS.items()
        for _ in range(200)
    ]
    texts += [None, "", "  ", "?!"] + [
        f"RT @fan{n}: buy cheap shiny watches online today" for n in range(198)
    ]
    return make_tweets_df(spark, *[tweet(i, text) for i, text in enumerate(texts)])


def test_discover_themes_recovers_synthetic_themes(spark, conversation):
    themes = discover_themes(conversation, make_lexicon(spark)).collect()
    assert all(row.theme == row.leading_words[0] for row in themes)
    actual = [
        (sorted(row.leading_words), row.n_tweets, row.share, row.mean_score)
        for row in themes
    ]
    score_by_mood = {"good": 1 / 8, "bad": -1 / 8}
    expected = [
        (
            sorted(words if mood in score_by_mood else [*words, mood]),
            200,
            0.2,
            score_by_mood.get(mood, 0.0),
        )
        for mood, words in THEME_WORDS.items()
    ]
    assert_same_rows(actual, expected)


def test_weak_community_merges_into_most_connected_strong_community(spark):
    edges = [
        ("a1", "a2", 100),
        ("b1", "b2", 50),
        ("a1", "b1", 200),
        ("c1", "c2", 2),
        ("d1", "d2", 3),
    ]
    edges += [("c1", "a1", 3), ("c1", "b1", 2), ("c2", "b2", 2)]
    edges_df = spark.createDataFrame(
        edges + [(dst, src, weight) for src, dst, weight in edges],
        ["src", "dst", "weight"],
    )
    labels_df = edges_df.selectExpr(
        "src AS node", "left(src, 1) AS community"
    ).distinct()
    community_by_node = dict(
        to_sorted_rows(merge_weak_communities(edges_df, labels_df, min_share=0.1))
    )
    assert community_by_node == {
        "a1": "a",
        "a2": "a",
        "b1": "b",
        "b2": "b",
        "c1": "b",
        "c2": "b",
    }


def test_discover_themes_recovers_most_watch_lists_from_sample_data(data):
    themes = discover_themes(data.tweets(), data.lexicon()).collect()
    watch_lists = brute_force.watch_lists(data.root).values()
    assert (
        sum(
            any(len(terms & set(row.leading_words)) >= 3 for row in themes)
            for terms in watch_lists
        )
        >= 10
    )


def test_suggest_terms_recovers_held_out_terms(spark, conversation):
    terms_by_topic = {
        "sport": ["GOAL", "derby", "good"],
        "weather": ["storm", "flood", "bad"],
        "unused": ["absent"],
    }
    suggestions_df = suggest_terms(
        conversation, make_watch_lists(spark, terms_by_topic), k=4
    )
    expected = [("sport", word) for word in THEME_WORDS["good"][2:]] + [
        ("weather", word) for word in THEME_WORDS["bad"][2:]
    ]
    assert_same_rows(suggestions_df.select("topic", "term"), expected)


def test_suggest_terms_excludes_existing_terms_stripped_of_punctuation(
    spark, conversation
):
    watch_lists = make_watch_lists(
        spark, {"sport": ["goal", "derby", "good", "striker++", "(keeper)"]}
    )
    assert to_sorted_rows(
        suggest_terms(conversation, watch_lists, k=2).select("term")
    ) == [("penalty",), ("referee",)]
