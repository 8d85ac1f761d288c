"""Command-line interface: ``python -m moodwire <command>``."""

import argparse
import json
import logging
from collections.abc import Sequence
from datetime import UTC, datetime, time

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from moodwire.jobs import reports
from moodwire.jobs.daily_refresh import DailyRefresh
from moodwire.jobs.history import TweetHistory
from moodwire.jobs.report_import import import_report
from moodwire.operators.flags import FOOTBALL_TERMS, KEYWORD, FlagRules
from moodwire.operators.lexicon import Lexicon
from moodwire.operators.watch_lists import WatchLists
from moodwire.plans.catalog import get_all_queries
from moodwire.session import build_session
from moodwire.sinks.exports import require_paths_absent, write_parquet
from moodwire.sources.feed import open_feed
from moodwire.sources.schemas import (
    MESSAGE_SCHEMA,
    WATCH_LIST_SCHEMA,
    conform_to_schema,
)
from moodwire.sources.tweets import read_tweets, scan_table
from moodwire.sources.word_lists import read_lexicon
from moodwire.streaming.alerts import KeywordAlerts
from moodwire.streaming.delivery import (
    FeedArchive,
    RedeliveryFilter,
    ReportStream,
    TopicRouter,
    TweetIngest,
)
from moodwire.streaming.early_retweets import EarlyRetweets
from moodwire.streaming.sessions import AuthorSessions
from moodwire.streaming.totals import (
    FeedHealth,
    HourlySentiment,
    MatchTotals,
    RetweetGrowth,
    TopHashtags,
)
from moodwire.workspace import scratch_scope


def _lexicon(spark: SparkSession, args: argparse.Namespace) -> Lexicon:
    if not (args.positive or args.negative):
        raise SystemExit("Give a word list with --positive, --negative or both")
    return read_lexicon(spark, args.positive, args.negative)


def _rules(_: SparkSession, args: argparse.Namespace) -> FlagRules:
    return FlagRules(args.keyword, tuple(args.topic_terms), args.fold_terms)


def _watch_lists(spark: SparkSession, args: argparse.Namespace) -> WatchLists:
    if not args.watch_lists:
        raise SystemExit("Give the topics and their terms with --watch-lists")
    return WatchLists(
        conform_to_schema(scan_table(spark, args.watch_lists), WATCH_LIST_SCHEMA)
    )


# Streaming job name -> (job class, *factories for the constructor arguments that follow the root directory).
STREAMS = {
    "report": (ReportStream, _lexicon, _rules),
    "archive": (FeedArchive,),
    "ingest": (TweetIngest,),
    "drop-redeliveries": (RedeliveryFilter,),
    "route-topics": (TopicRouter, _watch_lists),
    "match-totals": (MatchTotals, _rules),
    "hourly-sentiment": (HourlySentiment, _lexicon, _rules),
    "feed-health": (FeedHealth,),
    "retweet-growth": (RetweetGrowth,),
    "top-hashtags": (TopHashtags,),
    "keyword-alerts": (KeywordAlerts, _rules),
    "author-sessions": (AuthorSessions, _rules),
    "early-retweets": (EarlyRetweets,),
}


def _run_report(spark: SparkSession, args: argparse.Namespace) -> None:
    tweets = read_tweets(
        spark, args.tweets, args.source_format, dict(args.source_option)
    )
    report_args = (tweets, _lexicon(spark, args), args.output, _rules(spark, args))
    if args.format == "text":
        print(
            json.dumps(
                reports.export_text(*report_args, single_file=args.single_file).counts
            )
        )
    elif args.format == "csv":
        reports.export_csv(*report_args)
    else:
        reports.publish_table(*report_args)
        print(reports.report_table(spark, args.output).location())


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.output:
        require_paths_absent(spark, args.output)
        write_parquet(get_all_queries()[args.name](spark, args.data), args.output)
    else:
        get_all_queries()[args.name](spark, args.data).show(truncate=60)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    job_class, *arg_factories = STREAMS[args.job]
    job = job_class(
        spark, args.root, *[factory(spark, args) for factory in arg_factories]
    )
    options = {
        "path": args.feed,
        "maxFilesPerTrigger": args.files_per_batch,
        **dict(args.source_option),
    }
    messages = open_feed(spark, args.source_format, options, args.broker_records)
    if args.every:
        job.start(messages, processingTime=args.every).awaitTermination()
    else:
        job.catch_up(messages).show(truncate=60)


def _run_refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    job = DailyRefresh(spark, args.root, _lexicon(spark, args), _rules(spark, args))
    # Exclude today: each day is processed only once, and today's messages are still arriving.
    midnight = datetime.combine(datetime.now(UTC).date(), time(), UTC)
    messages = conform_to_schema(
        scan_table(spark, args.messages), MESSAGE_SCHEMA
    ).filter(col("received_at") < midnight)
    if args.all_days:
        job.catch_up(messages)
    else:
        job.run_next(messages)
    job.summary().orderBy("tweet_day", ascending=False).show()


def _run_history(spark: SparkSession, args: argparse.Namespace) -> None:
    n_loaded = TweetHistory(spark, args.root).load(
        conform_to_schema(scan_table(spark, args.messages), MESSAGE_SCHEMA)
    )
    print(json.dumps({"n_loaded": n_loaded}))


def _run_import(spark: SparkSession, args: argparse.Namespace) -> None:
    result = import_report(spark, args.report, args.output, args.quarantine)
    print(
        json.dumps(
            {
                "n_imported": result.table.count(),
                "n_quarantined": result.quarantine.count(),
            }
        )
    )


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    scoring = argparse.ArgumentParser(add_help=False)
    scoring.add_argument("--positive", help="text file of positive words, one per line")
    scoring.add_argument("--negative", help="text file of negative words, one per line")
    scoring.add_argument("--keyword", default=KEYWORD, help="default: %(default)s")
    scoring.add_argument(
        "--topic-terms",
        nargs="*",
        default=FOOTBALL_TERMS,
        metavar="TERM",
        help="default: football",
    )
    scoring.add_argument(
        "--fold-terms",
        action="store_true",
        help="lower-case the topic terms, so that all can match",
    )

    source = argparse.ArgumentParser(add_help=False)
    source.add_argument(
        "--source-format", default="parquet", help="any Spark data source"
    )
    source.add_argument(
        "--source-option",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
    )

    parser = argparse.ArgumentParser(
        "moodwire", description="Keyword, topic and sentiment analytics for tweets."
    )
    parser.add_argument(
        "--master",
        help="Spark master; by default that of spark-submit, else all local cores",
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the named queries")

    report = commands.add_parser(
        "report", parents=[scoring, source], help="flag, score and export stored tweets"
    )
    report.add_argument(
        "--tweets", help="path of the tweet table; leave out for a database source"
    )
    report.add_argument("--output", required=True)
    report.add_argument("--format", choices=("text", "csv", "table"), default="text")
    report.add_argument(
        "--single-file", action="store_true", help="write text as one file"
    )
    report.set_defaults(run=_run_report)

    query = commands.add_parser("query", help="run a named query on a folder of tables")
    query.add_argument("name", choices=get_all_queries(), metavar="NAME")
    query.add_argument(
        "--data",
        required=True,
        help="folder that holds tweets.parquet and the other tables",
    )
    query.add_argument(
        "--output",
        help="write the result here as Parquet instead of showing its first rows",
    )
    query.set_defaults(run=_run_query)

    stream = commands.add_parser(
        "stream", parents=[scoring, source], help="start or resume a job on the feed"
    )
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "--feed",
        help="folder into which files of messages arrive; leave out for a broker",
    )
    stream.add_argument(
        "--broker-records",
        action="store_true",
        help="rows are partition, offset, timestamp, value",
    )
    stream.add_argument(
        "--root", required=True, help="folder for the job's checkpoint and tables"
    )
    stream.add_argument("--watch-lists", help="Parquet table of topic and term")
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument(
        "--every",
        help='keep running at this interval, such as "5 minutes"; else stop when caught up',
    )
    stream.set_defaults(run=_run_stream)

    refresh = commands.add_parser(
        "refresh",
        parents=[scoring],
        help="add the next arrival day to the daily totals",
    )
    refresh.add_argument(
        "--messages", required=True, help="Parquet archive of messages"
    )
    refresh.add_argument(
        "--root", required=True, help="folder for the stored report and totals"
    )
    refresh.add_argument(
        "--all-days", action="store_true", help="go on until no day is pending"
    )
    refresh.set_defaults(run=_run_refresh)

    history = commands.add_parser(
        "history", help="add the messages not yet loaded to the history of tweets"
    )
    history.add_argument(
        "--messages", required=True, help="Parquet archive of messages"
    )
    history.add_argument(
        "--root", required=True, help="folder for the history and its log"
    )
    history.set_defaults(run=_run_history)

    import_parser = commands.add_parser(
        "import", help="load report files in the line layout into a typed table"
    )
    import_parser.add_argument(
        "--report", required=True, help="a report file, or a folder of them"
    )
    import_parser.add_argument("--output", required=True)
    import_parser.add_argument(
        "--quarantine", required=True, help="folder for what does not fit the layout"
    )
    import_parser.set_defaults(run=_run_import)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in get_all_queries().items():
            print(f"{name:28}{query.__doc__}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("moodwire").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    with scratch_scope(spark):
        args.run(spark, args)
