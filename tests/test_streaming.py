import random
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from moodwire import DataFolder
from moodwire.plans import feed as queries
from moodwire.sources.feed import read_feed, replay_archive
from moodwire.streaming.alerts import KeywordAlerts
from moodwire.streaming.base import ROCKSDB_STATE_SETTINGS, deduplicate_within_batches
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
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    at,
    folders_read,
    make_lexicon,
    message,
    read_rows,
    to_sorted_rows,
    settings,
    stopping_before_commit,
    tweet,
    make_tweets_df,
    make_watch_lists,
)

JOBS = [
    (queries.stream_report_job, ReportStream, [DataFolder.lexicon]),
    (queries.stream_ingest_tweets, TweetIngest, []),
    (queries.stream_drop_redeliveries, RedeliveryFilter, []),
    (queries.stream_topic_routing, TopicRouter, [DataFolder.watch_lists]),
    (queries.stream_match_totals, MatchTotals, []),
    (queries.stream_hourly_sentiment, HourlySentiment, [DataFolder.lexicon]),
    (queries.stream_feed_health, FeedHealth, []),
    (queries.stream_retweet_growth, RetweetGrowth, []),
    (queries.stream_top_hashtags, TopHashtags, []),
    (queries.stream_keyword_alerts, KeywordAlerts, []),
    (queries.stream_author_sessions, AuthorSessions, []),
    (queries.stream_early_retweets, EarlyRetweets, []),
]


class FakeFeed:
    """A folder into which a test delivers one batch at a time."""

    def __init__(self, spark, folder: Path):
        folder.mkdir()
        self._folder = folder
        self._n_delivered = 0
        self.stream = read_feed(spark, str(folder), files_per_batch=1)

    def deliver_rows(self, rows):
        pq.write_table(
            make_arrow_table("tweet_messages", rows),
            self._folder / f"{self._n_delivered}.parquet",
        )
        self._n_delivered += len(rows)
        return self.stream

    def deliver(self, *contents):
        return self.deliver_rows(
            [
                message(n, content)
                for n, content in enumerate(contents, self._n_delivered)
            ]
        )


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def feed(spark, tmp_path):
    return FakeFeed(spark, tmp_path / "feed")


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "job")


@pytest.mark.parametrize(
    ("query", "job_type", "inputs"), JOBS, ids=[job.__name__ for _, job, _ in JOBS]
)
def test_a_shuffled_feed_and_a_crash_change_no_result(
    spark, awkward_dir, feed, root, query, job_type, inputs
):
    def start_anew():
        return job_type(
            spark, root, *[read(DataFolder(spark, awkward_dir)) for read in inputs]
        )

    rows = read_rows(awkward_dir, "tweet_messages")
    random.Random(1).shuffle(rows)
    start_anew().catch_up(feed.deliver_rows(rows[:500]))
    doomed = start_anew()
    with stopping_before_commit(doomed.table):
        doomed.catch_up(feed.deliver_rows(rows[500:-15]))
    assert_matches_sql(
        start_anew().catch_up(feed.deliver_rows(rows[-15:])), query, awkward_dir
    )


@pytest.mark.parametrize("job_type", [MatchTotals, RedeliveryFilter])
def test_a_stored_batch_that_spark_repeats_counts_once(spark, feed, root, job_type):
    job_type(spark, root).catch_up(feed.deliver(tweet(1), tweet(2)))
    # As if the job had died between storing the batch and noting that in its checkpoint.
    for name in ("0", ".0.crc"):
        Path(root, "checkpoint", "commits", name).unlink(missing_ok=True)
    result = job_type(spark, root).catch_up(feed.deliver(tweet(1), tweet(3)))
    if job_type is MatchTotals:
        assert to_sorted_rows(result) == [("UK", 4, 0, 0)]
    else:
        assert to_sorted_rows(result.select("id")) == [(1,), (2,), (3,)]
    assert all(spark.conf.get(key, None) is None for key in ROCKSDB_STATE_SETTINGS)


def test_tables_without_their_checkpoint_are_refused(spark, feed, root):
    job = RedeliveryFilter(spark, root)
    job.table.append(make_tweets_df(spark, tweet(1)), 0)
    with pytest.raises(FileNotFoundError, match="checkpoint"):
        job.catch_up(feed.deliver(tweet(2)))


def test_invalid_messages_are_quarantined_once_with_their_raw_value(spark, feed, root):
    messages = feed.deliver(b"{", tweet(1), None)
    for job in (
        ReportStream(spark, f"{root}/a", make_lexicon(spark)),
        TweetIngest(spark, f"{root}/b"),
    ):
        with stopping_before_commit(job.table):
            job.catch_up(messages)
        assert job.catch_up(messages).count() == 1
        assert to_sorted_rows(job.quarantine.read().select("msg_id", "value")) == [
            (0, b"{"),
            (2, None),
        ]


def test_undated_and_too_late_messages_are_set_aside(spark, feed, root):
    job = HourlySentiment(spark, root, make_lexicon(spark, inline_bytes=100))
    dates = [at(hours=-24), at(hours=-24, microseconds=-1), None]
    result = job.catch_up(
        feed.deliver(*[tweet(n, "good", date=date) for n, date in enumerate(dates)])
    )
    assert to_sorted_rows(result.drop("hour_start")) == [("NO", 1, 1.0)]
    assert to_sorted_rows(job.set_aside.read().select("id")) == [(1,), (2,)]


def test_each_topic_has_one_folder_that_holds_each_message_once_after_a_crash(
    spark, feed, root
):
    job = TopicRouter(
        spark,
        root,
        make_watch_lists(
            spark, {"rail": ["train"], "weather": ["rain"]}, automaton_bytes=100
        ),
    )
    with stopping_before_commit(job.table):
        job.catch_up(feed.deliver(tweet(1, "Train")))
    job.catch_up(feed.deliver(tweet(2, "rain"), tweet(3, "sun")))
    assert sorted(folder.name for folder in Path(root).glob("topics/topic=*")) == [
        "topic=rail",
        "topic=weather",
    ]
    assert to_sorted_rows(
        spark.read.parquet(f"{root}/topics/topic=weather").select("id")
    ) == [(1,), (2,)]


def test_a_hot_topic_is_written_by_several_tasks(spark, feed, root, tmp_path):
    for _ in range(4):
        feed.deliver(*[tweet(n, f"rain {n}") for n in range(200)])
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"}):
        job = TopicRouter(spark, root, make_watch_lists(spark, {"weather": ["rain"]}))
        routed = job.catch_up(read_feed(spark, str(tmp_path / "feed")))
    assert routed.count() == 800
    assert len(job.table.commits()) == 1
    assert len(routed.inputFiles()) > 1


def test_a_flood_of_copies_is_thinned_before_any_shuffle(spark):
    rows = spark.range(0, 30_000, 1, 3).selectExpr(
        "IF(id % 10000 < 5, id, NULL) AS id", "string(NULL) AS text"
    )
    thinned = to_sorted_rows(deduplicate_within_batches(rows))
    assert set(thinned) == set(to_sorted_rows(rows))
    assert thinned.count((None, None)) == 3


def test_messages_without_hashtags_are_dropped_before_they_are_parsed(
    spark, feed, root
):
    untagged = [
        tweet(1),
        tweet(2, hashtags=None),
        {"id": 3},
        tweet(4, '"hashtags": "café"'),
        b"",
        None,
    ]
    query = TopHashtags(spark, root).start(
        feed.deliver(*untagged, tweet(5, hashtags="a")), availableNow=True
    )
    query.awaitTermination()
    step = query._jsq.streamingQuery().lastExecution().executedPlan()
    while "from_json" in step.toString() or not step.metrics().contains(
        "numOutputRows"
    ):
        step = step.children().head()
    assert step.metrics().apply("numOutputRows").value() == 1


def test_hashtags_count_once_per_id_however_a_valid_message_spells_them(
    spark, feed, root
):
    # Oddly spelled and deliberately corrupted messages, made up for the test.
    counted = [
        b'"hashtags":"a"',
        b'"hashtags" \t\r\n: \n"A a"',
        rb'"\u0068ashtags":"a"',
        rb'"hashtag\u0073":"a"',
        rb'"hashtags":"\u0041"',
        rb'"hashtags":"\"a"',
        b'"hashtags":"","hashtags":"a"',
        b'"extra":{"hashtags":""},"hashtags":"a"',
    ]
    ignored = [
        b'"hashtags":null',
        b'"hashtags":["a"]',
        b'"Hashtags":"a"',
        b'"hashtags":"a","hashtags":""',
        b'"extra":{"hashtags":"a"}',
        b'"hashtags":"a","text":5',
        b'"hashtags":"a","text":"\xff"',
    ]
    values = [
        b'{"id":%d,"date":"2024-03-04T12:00Z",%s}' % pair
        for pair in enumerate([*counted, *ignored])
    ]
    others = [tweet(None, hashtags="a"), tweet(99, hashtags="a", date=None), b"", None]
    board = TopHashtags(spark, root).catch_up(feed.deliver(*values, *values, *others))
    assert to_sorted_rows(board) == [(at().date(), 1, "a", len(counted))]


def test_the_board_is_merged_in_one_shuffle_and_its_old_rows_crowd_out_no_tag(
    spark, root
):
    day = at().date()
    job = TopHashtags(spark, root, k=3)

    def counts(**n_tweets):
        rows = [(day, tag, n) for tag, n in n_tweets.items()]
        return spark.createDataFrame(
            rows, "tweet_day date, tag string, n_tweets bigint"
        )

    job.write_batch(counts(a=9, b=7, d=2, e=2, c=1), 0)
    with patch.object(job.table, "upsert", wraps=job.table.upsert) as upsert:
        job.write_batch(counts(a=9, b=8, c=2, f=1), 1)
    plan = upsert.call_args.args[0]._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert to_sorted_rows(job.table.read_batch(1)) == [
        (day, 2, "b", 8),
        (day, 3, "c", 2),
    ]
    job.write_batch(counts(), 2)
    assert to_sorted_rows(job.result()) == [
        (day, 1, "a", 9),
        (day, 2, "b", 8),
        (day, 3, "c", 2),
    ]


def test_an_alert_is_withdrawn_when_later_messages_dilute_it(spark, feed, root):
    job = KeywordAlerts(spark, root)
    a_third = [tweet(n, "manchester" if n < 5 else "other") for n in range(15)]
    assert (
        to_sorted_rows(job.catch_up(feed.deliver(*a_third)).drop("window_start"))
        == [(15, 5, 1 / 3)] * 4
    )
    remaining = job.catch_up(
        feed.deliver(tweet(15, date=at(minutes=15)), tweet(0, "again"))
    )
    assert to_sorted_rows(remaining) == [(at(minutes=-50, seconds=-30), 15, 5, 1 / 3)]


def test_a_late_message_joins_two_sessions(spark, feed, root):
    job = AuthorSessions(spark, root)
    before = at(minutes=160)
    between = at(minutes=175)
    after = at(minutes=190)
    apart = job.catch_up(
        feed.deliver(tweet(1, date=before), tweet(1, "manchester", date=after))
    )
    assert to_sorted_rows(apart) == [
        ("ana", before, before, 1, 0),
        ("ana", after, after, 1, 1),
    ]
    feed.deliver(b"")
    assert to_sorted_rows(job.catch_up(feed.deliver(tweet(2, date=between)))) == [
        ("ana", before, after, 2, 1)
    ]


def test_a_session_may_last_for_days(spark, feed, root):
    job = AuthorSessions(spark, root)
    job.catch_up(feed.deliver(*[tweet(n, date=at(minutes=20 * n)) for n in range(300)]))
    recaptured = tweet(0, "manchester", date=at(minutes=6000))
    new = tweet(300, date=at(minutes=6001))
    result = job.catch_up(feed.deliver(recaptured, new))
    assert to_sorted_rows(result) == [("ana", at(), at(minutes=6001), 301, 1)]


def test_retweets_wait_for_their_original_across_restarts(spark, feed, root):
    def retweet(tweet_id, **offset):
        return tweet(tweet_id, "RT @ANA: hi\nall", name="bo", date=at(**offset))

    early = [
        retweet(2, minutes=150),
        retweet(3, minutes=210),
        retweet(4, minutes=210, microseconds=1),
    ]
    assert (
        to_sorted_rows(
            EarlyRetweets(spark, root).catch_up(
                feed.deliver(*early, retweet(5, days=5))
            )
        )
        == []
    )
    found = EarlyRetweets(spark, root).catch_up(
        feed.deliver(tweet(1, "hi\nall", date=at(minutes=150)))
    )
    assert to_sorted_rows(found) == [(1, 2, at(minutes=150))]
    recaptured = EarlyRetweets(spark, root).catch_up(
        feed.deliver(tweet(1, "hi\nall", date=at(days=5)))
    )
    assert to_sorted_rows(recaptured) == [(1, 3, at(minutes=150))]


@pytest.mark.parametrize(
    ("job_type", "state"),
    [(KeywordAlerts, "_seen"), (AuthorSessions, "_posts"), (EarlyRetweets, "_seen")],
)
def test_a_small_batch_after_a_long_history_reads_only_the_hours_around_it(
    spark, feed, root, job_type, state
):
    job = job_type(spark, root)
    job.catch_up(feed.deliver(*[tweet(n, "hi", date=at(hours=n)) for n in range(30)]))
    with folders_read(getattr(job, state)) as hours:
        job.catch_up(
            feed.deliver(tweet(99, "RT @ana: hi", date=at(hours=15, minutes=1)))
        )
    assert 1 <= len(hours) <= 3


def test_an_archive_replays_every_message_once_after_a_crash(spark, feed, root):
    values = [b"\xff", b"", None, b'{"id":1}', b'{"id":1}']
    rows = [message(n, value, at(days=n % 2)) for n, value in enumerate(values)]
    job = FeedArchive(spark, f"{root}/live")
    with stopping_before_commit(job.table):
        job.catch_up(feed.deliver_rows(rows[:3]))
    job.catch_up(feed.deliver_rows(rows[3:]))
    copy = FeedArchive(spark, f"{root}/copy").catch_up(
        replay_archive(spark, job.table.root)
    )
    assert to_sorted_rows(copy.select("msg_id", "received_at", "value")) == [
        tuple(row.values()) for row in rows
    ]
    assert len(list(Path(job.table.root).glob("arrival_day=*"))) == 2
