"""Jobs that publish the report as text, CSV or a table."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, isnotnull, when

from moodwire.errors import reconcile
from moodwire.functions.layout import format_report_line
from moodwire.functions.text import has_tokens
from moodwire.functions.times import utc_day
from moodwire.operators.counts import stage_counts
from moodwire.operators.flags import (
    FOOTBALL_TERMS,
    KEYWORD,
    DEFAULT_FLAG_RULES,
    FlagRules,
)
from moodwire.operators.lexicon import Lexicon
from moodwire.operators.report import (
    REPORT_SCHEMA,
    annotate,
    build_report,
    sanitize_fields,
)
from moodwire.sinks.exports import read_csv, require_paths_absent, write_csv, write_text
from moodwire.sinks.single_file import write_single_text
from moodwire.sinks.tables import SnapshotTable
from moodwire.sources.tweets import read_tweets
from moodwire.sources.word_lists import read_lexicon
from moodwire.workspace import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TextExport:
    """The exported lines and per-stage row counts. Line breaks in the country and hashtags fields are preserved."""

    lines: DataFrame
    counts: dict[str, int]


def export_text(
    tweets: DataFrame,
    lexicon: Lexicon,
    output: str,
    rules: FlagRules = DEFAULT_FLAG_RULES,
    single_file: bool = False,
) -> TextExport:
    """Write the report in the line layout, computing the lines and stage counts from a single scan of the tweets.

    With ``single_file``, the part files are merged into one; see :func:`write_single_text`.
    """
    require_paths_absent(tweets.sparkSession, output)
    line = when(isnotnull("score"), format_report_line())
    rows = sanitize_fields(annotate(tweets, lexicon, rules)).select(
        "id", "keyword_flag", "topic_flag", line.alias("line")
    )
    rows = materialize(rows, "report-lines")
    counts = stage_counts(rows, is_scored=isnotnull("line")).first().asDict()
    log.info("Stage counts: %s", counts)
    lines = rows.select("line").dropna()
    write = write_single_text if single_file else write_text
    write(lines, output)
    return TextExport(lines, counts)


def run_text_report(
    spark: SparkSession,
    tweets_path: str,
    output: str,
    positive_path: str | None,
    negative_path: str | None = None,
    keyword: str = KEYWORD,
    topic_terms: Sequence[str] = FOOTBALL_TERMS,
) -> TextExport:
    """Run the main job end to end: read a Parquet table and word lists, and write a single text file."""
    lexicon = read_lexicon(spark, positive_path, negative_path)
    rules = FlagRules(keyword, tuple(topic_terms))
    return export_text(
        read_tweets(spark, tweets_path), lexicon, output, rules, single_file=True
    )


def export_csv(
    tweets: DataFrame,
    lexicon: Lexicon,
    output: str,
    rules: FlagRules = DEFAULT_FLAG_RULES,
) -> DataFrame:
    """Write the report as well-formed CSV and return the written data."""
    require_paths_absent(tweets.sparkSession, output)
    write_csv(build_report(tweets, lexicon, rules), output)
    return read_csv(tweets.sparkSession, output, REPORT_SCHEMA)


def report_table(spark: SparkSession, root: str) -> SnapshotTable:
    """Return the typed report table, partitioned by day, that :func:`publish_table` maintains at ``root``."""
    return SnapshotTable(
        spark,
        root,
        {**REPORT_SCHEMA, "date": "timestamp", "tweet_day": "date"},
        partition_by="tweet_day",
    )


def publish_table(
    tweets: DataFrame,
    lexicon: Lexicon,
    root: str,
    rules: FlagRules = DEFAULT_FLAG_RULES,
) -> DataFrame:
    """Overwrite the report table and return the written data. Keep the old version if row counts do not reconcile."""

    def reconcile_row_counts(written: DataFrame) -> None:
        n_read, n_without_tokens = tweets.agg(
            count("*"), count_if(~has_tokens())
        ).first()
        reconcile(
            "Rows written plus rows without tokens",
            written.count() + n_without_tokens,
            n_read,
        )
        log.info("Read %d tweets, of which %d have no tokens", n_read, n_without_tokens)

    report = build_report(tweets, lexicon, rules, typed_date=True).withColumn(
        "tweet_day", utc_day("date")
    )
    return report_table(tweets.sparkSession, root).replace(report, reconcile_row_counts)
