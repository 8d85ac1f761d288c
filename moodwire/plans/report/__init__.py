"""Queries for the flagged and scored report, its intermediate stages and its exports."""

from pyspark.sql import DataFrame, SparkSession

from moodwire.functions import layout
from moodwire.functions.text import has_tokens
from moodwire.jobs import reports
from moodwire.jobs.daily_refresh import DailyRefresh
from moodwire.jobs.rescore import ScoreStore
from moodwire.operators import counts, sentiment
from moodwire.operators import report as stages
from moodwire.operators.flags import FlagRules
from moodwire.operators.lexicon import Lexicon
from moodwire.sinks.exports import write_parquet, write_text
from moodwire.sources.folder import DataFolder
from moodwire.sources.word_lists import read_lexicon
from moodwire.workspace import new_temp_path


def report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every tweet that has tokens, with its topic flag, keyword flag and sentiment score."""
    data = DataFolder(spark, data_dir)
    return stages.build_report(data.tweets(), data.lexicon())


def report_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report as one text file, scored with word-list files, and log the stage counts."""
    data = DataFolder(spark, data_dir)
    output_path = new_temp_path(spark, "report-text")
    return reports.run_text_report(
        spark, data.path("tweets"), output_path, *_export_word_lists(data)
    ).lines


def report_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report as lossless CSV and read it back."""
    data = DataFolder(spark, data_dir)
    return reports.export_csv(
        data.tweets(), data.lexicon(), new_temp_path(spark, "report-csv")
    )


def report_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the report as a typed table partitioned by day, and read it back."""
    data = DataFolder(spark, data_dir)
    return reports.publish_table(
        data.tweets(), data.lexicon(), new_temp_path(spark, "report-table")
    )


def report_daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one incremental refresh per message arrival date and return the daily totals."""
    data = DataFolder(spark, data_dir)
    return DailyRefresh(
        spark, new_temp_path(spark, "daily-refresh"), data.lexicon()
    ).catch_up(data.messages())


def report_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store scores from a positive-only lexicon, backfill with the full lexicon, and return the changed scores."""
    data = DataFolder(spark, data_dir)
    store = ScoreStore(spark, new_temp_path(spark, "scores"))
    store.create(data.tweets(), Lexicon(data.positive_words()))
    return store.backfill(data.lexicon())


def load_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the two word-list files into one table of words and polarities."""
    lexicon = read_lexicon(spark, *_export_word_lists(DataFolder(spark, data_dir)))
    return write_parquet(lexicon.table, new_temp_path(spark, "lexicon"))


def keyword_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each tweet mentions the keyword."""
    return DataFolder(spark, data_dir).flagged_tweets().select("id", "keyword_flag")


def topic_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each tweet mentions a football term, using both the original and the lowercased terms."""
    lowercase_rules = FlagRules(fold_terms=True)
    flagged_df = DataFolder(spark, data_dir).flagged_tweets()
    return flagged_df.select(
        "id",
        "topic_flag",
        lowercase_rules.label(lowercase_rules.topic_hit()).alias("folded_flag"),
    )


def explode_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each tweet into one row per token."""
    return sentiment.explode_tokens(DataFolder(spark, data_dir).tweets())


def token_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every token with its polarity, for tracing a score back to its words."""
    data = DataFolder(spark, data_dir)
    return sentiment.token_polarity(data.tweets(), data.lexicon())


def sentiment_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one sentiment score per id over the tokens of all rows with that id."""
    data = DataFolder(spark, data_dir)
    return sentiment.score_by_id(data.tweets(), data.lexicon())


def sentiment_by_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one sentiment score per distinct text."""
    data = DataFolder(spark, data_dir)
    return sentiment.score_by_text(data.tweets(), data.lexicon())


def sanitize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace commas and line feeds with spaces in ``text`` and ``name``."""
    tweets = DataFolder(spark, data_dir).tweets()
    return tweets.select(
        "id",
        layout.sanitize("text").alias("text"),
        layout.sanitize("name").alias("name"),
    )


def format_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each tweet's date in the report's date format."""
    return (
        DataFolder(spark, data_dir)
        .tweets()
        .select("id", layout.format_date("date").alias("date"))
    )


def report_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the report's descriptive columns for every tweet."""
    return stages.select_report_fields(DataFolder(spark, data_dir).tweets())


def format_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the report as text lines without writing it."""
    return stages.format_report_lines(report(spark, data_dir))


def join_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the report fields to the topic flags on id, with the duplicate count of each result row."""
    sanitized_df = stages.sanitize_fields(DataFolder(spark, data_dir).flagged_tweets())
    return stages.self_join_annotations(
        sanitized_df, stages.REPORT_FIELDS_SCHEMA, flags=["topic"], scored=False
    )


def join_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the report fields to the topic and keyword flags on id."""
    sanitized_df = stages.sanitize_fields(DataFolder(spark, data_dir).flagged_tweets())
    return stages.self_join_annotations(
        sanitized_df, stages.REPORT_FIELDS_SCHEMA, scored=False
    )


def join_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the report fields to both flags and the score on id. Equivalent to the report when ids are unique."""
    sanitized_df = stages.sanitize_fields(
        DataFolder(spark, data_dir).annotated_tweets()
    )
    return stages.self_join_annotations(sanitized_df, stages.REPORT_FIELDS_SCHEMA)


def join_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the raw texts to both flags and the score on id, showing the join fan-out caused by duplicate ids."""
    return stages.self_join_annotations(
        DataFolder(spark, data_dir).annotated_tweets(), ["id", "text"]
    )


def total_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored tweets."""
    return counts.count_tweets(DataFolder(spark, data_dir).tweets())


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the output rows of each report stage to detect dropped rows."""
    return counts.stage_counts(
        DataFolder(spark, data_dir).flagged_tweets(), is_scored=has_tokens()
    )


def match_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of tweets that match the keyword, a football term, and both."""
    return counts.summarize_matches(DataFolder(spark, data_dir).flagged_tweets())


def export_damage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tweets that would be corrupted if the text export were parsed as CSV."""
    return stages.find_export_violations(DataFolder(spark, data_dir).tweets())


def _export_word_lists(data: DataFolder) -> tuple[str, str]:
    """Export the positive and negative word tables as text and return their paths."""
    positive_path = new_temp_path(data.spark, "positive")
    negative_path = new_temp_path(data.spark, "negative")
    write_text(data.positive_words(), positive_path)
    write_text(data.negative_words(), negative_path)
    return positive_path, negative_path
