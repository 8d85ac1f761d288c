import csv
from datetime import date

import pytest

from moodwire import DataFolder, build_report
from moodwire.errors import ReconciliationError
from moodwire.jobs import reports, store
from moodwire.jobs.daily_refresh import DailyRefresh
from moodwire.jobs.rescore import ScoreStore
from moodwire.operators.report import REPORT_SCHEMA
from moodwire.operators.store import one_row_per_id
from moodwire.sources.schemas import TWEET_SCHEMA
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    make_lexicon,
    message,
    to_sorted_rows,
    corrupt_data_files,
    stopping_before_commit,
    tweet,
    make_tweets_df,
)


@pytest.fixture(scope="module")
def data(spark, awkward_dir):
    return DataFolder(spark, awkward_dir)


@pytest.fixture(scope="module")
def lexicon(spark):
    return make_lexicon(spark)


def test_text_export_writes_exactly_the_returned_lines(data, tmp_path):
    tweets_df = data.tweets().repartition(4)
    export = reports.export_text(
        tweets_df, data.lexicon(), str(tmp_path / "out"), single_file=True
    )
    [file] = (tmp_path / "out").glob("part-*")
    expected = "".join(f"{line}\n" for (line,) in to_sorted_rows(export.lines))
    assert sorted(file.read_bytes().decode().split("\n")) == sorted(
        expected.split("\n")
    )
    n_rows = tweets_df.count()
    n_scored = build_report(tweets_df, data.lexicon()).select("id").distinct().count()
    stage_counts = dict.fromkeys(
        ("n_total", "n_keyword_stage", "n_topic_stage"), n_rows
    )
    assert export.counts == {**stage_counts, "n_scored": n_scored}


def test_csv_export_round_trips_through_stdlib_reader(data, tmp_path):
    tweets_df = data.tweets().repartition(3)
    exported_df = reports.export_csv(tweets_df, data.lexicon(), str(tmp_path / "out"))
    expected = to_sorted_rows(build_report(tweets_df, data.lexicon()))
    assert to_sorted_rows(exported_df) == expected

    actual = []
    for file in (tmp_path / "out").glob("part-*"):
        with file.open(newline="", encoding="utf-8") as csv_file:
            header, *records = csv.reader(csv_file, strict=True)
        assert header == list(REPORT_SCHEMA)
        actual += [
            (int(record[0]), *record[1:-1], float(record[-1])) for record in records
        ]
    assert sorted(actual) == sorted(
        tuple("" if value is None else value for value in row) for row in expected
    )


@pytest.mark.parametrize("export", [reports.export_text, reports.export_csv])
def test_exports_fail_if_output_directory_exists(spark, lexicon, tmp_path, export):
    with pytest.raises(FileExistsError):
        export(make_tweets_df(spark, tweet(1)), lexicon, str(tmp_path))


def test_report_table_is_partitioned_by_day_and_overwritten_on_rerun(
    spark, lexicon, tmp_path
):
    initial_df = make_tweets_df(
        spark, tweet(1), tweet(2, date=at(hours=3)), tweet(3, date=None), tweet(4, None)
    )
    reports.publish_table(initial_df, lexicon, str(tmp_path))
    table = reports.report_table(spark, str(tmp_path))
    parquet_df = spark.read.parquet(table.location())
    assert to_sorted_rows(parquet_df.select("id", "tweet_day")) == [
        (1, date(2024, 3, 4)),
        (2, date(2024, 3, 5)),
        (3, None),
    ]
    assert len(list(tmp_path.glob("*/tweet_day=*"))) == 3

    reports.publish_table(make_tweets_df(spark, tweet(5)), lexicon, str(tmp_path))
    assert (
        to_sorted_rows(table.read().select("id"))
        == to_sorted_rows(spark.read.parquet(str(tmp_path)).select("id"))
        == [(5,)]
    )


def test_report_is_not_published_when_reconciliation_fails(
    spark, lexicon, tmp_path, monkeypatch
):
    tweets_df = make_tweets_df(spark, tweet(1), tweet(2))
    reports.publish_table(tweets_df, lexicon, str(tmp_path))
    monkeypatch.setattr(
        reports,
        "build_report",
        lambda *args, **kwargs: build_report(*args, **kwargs).limit(1),
    )
    with pytest.raises(ReconciliationError):
        reports.publish_table(tweets_df, lexicon, str(tmp_path))
    assert reports.report_table(spark, str(tmp_path)).read().count() == 2


def test_validation_quarantines_rows_and_lists_missing_fields(spark, tmp_path):
    tweets_df = make_tweets_df(
        spark,
        tweet(1, " ", country=None, retweets=-1),
        tweet(2, None, date=None, hashtags=None),
    )
    store.validate(
        tweets_df.selectExpr("1 AS extra", "*"),
        str(tmp_path / "good"),
        str(tmp_path / "bad"),
    )
    valid_df = spark.read.parquet(str(tmp_path / "good"))
    assert valid_df.columns == list(TWEET_SCHEMA)
    assert to_sorted_rows(valid_df.select("id")) == [(1,)]
    assert to_sorted_rows(
        spark.read.parquet(str(tmp_path / "bad")).select("id", "missing")
    ) == [(2, "date,text,hashtags")]


def test_compaction_is_idempotent(data, tmp_path):
    compacted_df = store.compact(data.tweets(), str(tmp_path / "once")).select(
        *TWEET_SCHEMA
    )
    assert to_sorted_rows(
        store.compact(compacted_df, str(tmp_path / "twice")).select(*TWEET_SCHEMA)
    ) == to_sorted_rows(compacted_df)


def test_compaction_fails_reconciliation_when_an_id_is_dropped(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        store, "one_row_per_id", lambda df: one_row_per_id(df).filter("id > 1")
    )
    with pytest.raises(ReconciliationError):
        store.compact(make_tweets_df(spark, tweet(1), tweet(2)), str(tmp_path / "out"))


def test_decode_archive_quarantines_malformed_payloads(spark, tmp_path):
    messages_df = make_df(
        spark, "tweet_messages", [message(1, tweet(7)), message(2, b"\xff")]
    )
    decoded_df = store.decode_archive(messages_df, str(tmp_path / "bad"))
    assert to_sorted_rows(decoded_df.select("msg_id", "valid", "id")) == [
        (1, True, 7),
        (2, False, None),
    ]
    assert to_sorted_rows(
        spark.read.parquet(str(tmp_path / "bad")).select("msg_id", "value")
    ) == [(2, b"\xff")]


def test_merge_can_be_retried_after_crash(spark, tmp_path):
    tweet_store = store.TweetStore(spark, str(tmp_path))
    tweet_store.create(
        make_tweets_df(
            spark, tweet(1, "old"), tweet(1, "new", retweets=-1), tweet(2, "kept")
        )
    )
    messages = [
        message(1, {"id": 1, "text": "new", "retweets": 5}),
        message(2, {"id": 1, "retweets": -1}),
        message(3, {"id": 1, "text": "older"}, at(seconds=-1)),
        message(4, {"id": 3}),
        message(5, b"{"),
    ]
    messages_df = make_df(spark, "tweet_messages", messages)
    with stopping_before_commit(tweet_store.tweets):
        tweet_store.merge(messages_df)

    assert tweet_store.merge(messages_df) == {
        "inserted": 1,
        "updated": 1,
        "unchanged": 2,
    }
    assert tweet_store.merge(messages_df) == {
        "inserted": 0,
        "updated": 0,
        "unchanged": 4,
    }
    merged_rows = to_sorted_rows(tweet_store.read().select("id", "text", "retweets"))
    assert merged_rows == [
        (1, "new", -1),
        (1, "new", -1),
        (2, "kept", 0),
        (3, None, None),
    ]
    assert to_sorted_rows(tweet_store.quarantine.read().select("msg_id", "value")) == [
        (5, b"{")
    ]


def test_merge_rewrites_only_affected_id_partitions(spark, tmp_path):
    tweet_store = store.TweetStore(spark, str(tmp_path))
    tweet_store.create(make_tweets_df(spark, *[tweet(n << 55) for n in range(10)]))
    counts = tweet_store.merge(
        make_df(spark, "tweet_messages", [message(1, {"id": 3 << 55, "text": "new"})])
    )
    assert counts == {"inserted": 0, "updated": 1, "unchanged": 9}
    assert to_sorted_rows(tweet_store.read().groupBy("outcome").count()) == [
        ("unchanged", 9),
        ("updated", 1),
    ]
    assert (
        len(list(tmp_path.glob("tweets/id_range=*/commit=1_*")))
        == len(tweet_store.tweets.unused_folders())
        == 1
    )


def test_daily_refresh_reads_only_affected_id_partitions(spark, lexicon, tmp_path):
    messages = [
        message(1, tweet(1, "good")),
        message(2, tweet(1 << 60, "good")),
        message(3, tweet(1 << 60, "bad"), at(days=1)),
    ]
    job = DailyRefresh(spark, str(tmp_path), lexicon)
    messages_df = make_df(spark, "tweet_messages", messages)
    job.run_next(messages_df)
    corrupt_data_files(tmp_path, "report/*/id_range=0/part-*")
    assert to_sorted_rows(job.catch_up(messages_df)) == [(date(2024, 3, 4), 2, 0, 0.0)]


def test_backfill_matches_full_recompute_and_logs_changes_once(
    spark, lexicon, tmp_path
):
    tweets_df = make_tweets_df(
        spark,
        *[tweet(1, "good bad bad")] * 2,
        tweet(2, "good good bad x"),
        tweet(3, "envious"),
    )
    score_store = ScoreStore(spark, str(tmp_path / "old"))
    fresh_store = ScoreStore(spark, str(tmp_path / "fresh"))
    score_store.create(tweets_df, make_lexicon(spark, negative=()))
    fresh_store.create(tweets_df, lexicon)
    with stopping_before_commit(score_store.changes):
        score_store.backfill(lexicon)

    for _ in range(2):
        assert_same_rows(
            score_store.backfill(lexicon),
            [(1, 1 / 3, -1 / 3, True)] * 2 + [(2, 0.5, 0.25, False)],
        )
        assert to_sorted_rows(
            score_store.scores.read().select("id", "score")
        ) == to_sorted_rows(fresh_store.scores.read().select("id", "score"))


def test_daily_refresh_updates_days_with_added_changed_or_moved_tweets(
    spark, lexicon, tmp_path
):
    messages = [
        message(1, tweet(1, "good manchester"), at()),
        message(2, tweet(2, "bad", date=at(days=-1)), at()),
        message(3, tweet(1, "bad"), at(days=1)),
        message(4, tweet(2, None, date=None), at(days=1)),
        message(5, b"", at(days=3)),
    ]
    messages_df = make_df(spark, "tweet_messages", messages)
    job = DailyRefresh(spark, str(tmp_path), lexicon)
    assert job.run_next(messages_df) == date(2024, 3, 4)
    assert to_sorted_rows(job.summary()) == [
        (date(2024, 3, 3), 1, 0, -1.0),
        (date(2024, 3, 4), 1, 1, 0.5),
    ]
    with stopping_before_commit(job.totals):
        job.run_next(messages_df)
    assert job.finished_days() == [date(2024, 3, 4)]

    restarted_job = DailyRefresh(spark, str(tmp_path), lexicon)
    expected_summary = [(None, 1, 0, None), (date(2024, 3, 4), 1, 0, -1.0)]
    assert to_sorted_rows(restarted_job.catch_up(messages_df)) == expected_summary
    assert restarted_job.finished_days() == [
        date(2024, 3, 4),
        date(2024, 3, 5),
        date(2024, 3, 7),
    ]
    assert restarted_job.run_next(messages_df) is None
    assert to_sorted_rows(restarted_job.summary()) == expected_summary
