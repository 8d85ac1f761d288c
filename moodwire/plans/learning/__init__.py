"""Queries that train models on the tweets and their human labels."""

from pyspark.sql import DataFrame, SparkSession

from moodwire.models import classifiers
from moodwire.models.term_suggestions import suggest_terms
from moodwire.models.themes import discover_themes
from moodwire.models.word_weights import learn_word_weights
from moodwire.sources.folder import DataFolder
from moodwire.workspace import new_temp_path


def sentiment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each tweet's sentiment with a classifier trained on human labels."""
    data = DataFolder(spark, data_dir)
    model_path = new_temp_path(spark, "sentiment-model")
    return classifiers.classify_sentiment(
        data.tweets(), data.ratings(), data.lexicon(), model_path
    ).predictions


def football_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each tweet is about football with a classifier trained on human labels."""
    data = DataFolder(spark, data_dir)
    model_path = new_temp_path(spark, "football-model")
    return classifiers.classify_football(
        data.tweets(), data.ratings(), model_path
    ).predictions


def retweet_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each tweet is retweeted at least ten times."""
    model_path = new_temp_path(spark, "retweet-model")
    return classifiers.predict_retweets(
        DataFolder(spark, data_dir).tweets(), model_path
    ).predictions


def learned_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn sentiment weights for out-of-vocabulary words from human labels."""
    data = DataFolder(spark, data_dir)
    return learn_word_weights(
        data.tweets(),
        data.ratings(),
        data.lexicon(),
        new_temp_path(spark, "word-weights"),
    ).table


def theme_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover themes in the tweets and return each theme's top words, size and sentiment."""
    data = DataFolder(spark, data_dir)
    return discover_themes(data.tweets(), data.lexicon())


def suggest_topic_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest ten new words per watch list that appear in contexts similar to those of its existing terms."""
    data = DataFolder(spark, data_dir)
    return suggest_terms(data.tweets(), data.watch_lists())
