"""Queries on tweet vocabulary and on the quality of the word lists and human labels."""

from pyspark.sql import DataFrame, SparkSession

from moodwire.operators import ratings, sentiment, vocabulary
from moodwire.operators.flags import FOOTBALL_TERMS
from moodwire.sources.folder import DataFolder


def keyword_associated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score words by their log odds ratio in keyword vs. non-keyword tweets."""
    return vocabulary.keyword_associations(DataFolder(spark, data_dir).flagged_tweets())


def lexicon_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each lexicon entry's matches, both as an exact token and ignoring case and punctuation."""
    data = DataFolder(spark, data_dir)
    return vocabulary.lexicon_usage(data.tweets(), data.lexicon())


def refined_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sentiment scores that ignore case and punctuation and handle negation."""
    data = DataFolder(spark, data_dir)
    return sentiment.compute_refined_scores(data.tweets(), data.lexicon())


def lexicon_vs_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of the lexicon score against human labels."""
    data = DataFolder(spark, data_dir)
    return ratings.lexicon_confusion_matrix(
        data.tweets(), data.ratings(), data.lexicon()
    )


def football_terms_vs_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the precision and recall of each football term against human labels."""
    data = DataFolder(spark, data_dir)
    return ratings.term_precision(data.tweets(), data.ratings(), FOOTBALL_TERMS)


def rater_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inter-rater agreement for each rater to identify unreliable or biased raters."""
    return ratings.rater_agreement(DataFolder(spark, data_dir).ratings())


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent out-of-vocabulary words, with approximate counts."""
    data = DataFolder(spark, data_dir)
    return vocabulary.find_frequent_oov_words(data.tweets(), data.lexicon())


def lexicon_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the polarity of out-of-vocabulary words by label propagation from co-occurring lexicon words."""
    data = DataFolder(spark, data_dir)
    return vocabulary.propagate_polarity(data.tweets(), data.lexicon())
