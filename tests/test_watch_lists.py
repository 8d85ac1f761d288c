import pytest

from moodwire import DataFolder
from tests import brute_force
from tests.awkward import WATCH_LISTS
from tests.support import (
    assert_same_rows,
    physical_plan,
    read_rows,
    to_sorted_rows,
    settings,
    tweet,
    make_tweets_df,
    make_watch_lists,
)

parametrize_inline_and_sharded = pytest.mark.parametrize(
    "options", [{}, {"automaton_bytes": 60}], ids=["inline", "sharded"]
)


@parametrize_inline_and_sharded
def test_matches_agree_with_brute_force_search(spark, awkward_dir, options):
    expected = [
        (row["id"], topic, matched_terms)
        for topic, terms in brute_force.watch_lists(awkward_dir).items()
        for row in read_rows(awkward_dir, "tweets")
        if (matched_terms := brute_force.find_matching_terms(row, terms))
    ]
    matches_df = make_watch_lists(spark, WATCH_LISTS, **options).matches(
        DataFolder(spark, awkward_dir).tweets()
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_same_rows(matches_df.select("id", "topic", "terms"), expected)


@parametrize_inline_and_sharded
def test_terms_may_overlap_but_never_span_text_and_hashtags(spark, options):
    watch_lists = make_watch_lists(
        spark,
        {"a": ["aba", "BAB", "ab", "b\x01c", "b c", "bc"], "b": ["ab"]},
        **options,
    )
    tweets_df = make_tweets_df(
        spark,
        tweet(1, "x" * 5000 + "abab", hashtags="c"),
        tweet(2, None, hashtags=None),
    )
    hits_by_id = {
        row.id: [tuple(hit) for hit in row.hits]
        for row in watch_lists.with_hits(tweets_df).collect()
    }
    assert hits_by_id == {1: [("a", ["ab", "aba", "bab"]), ("b", ["ab"])], 2: []}


@parametrize_inline_and_sharded
def test_watch_list_with_only_empty_terms_matches_nothing(spark, options):
    watch_lists = make_watch_lists(spark, {"blank": [""]}, **options)
    assert (
        to_sorted_rows(watch_lists.matches(make_tweets_df(spark, tweet(1, "anything"))))
        == []
    )
    assert to_sorted_rows(watch_lists.topics) == [("blank",)]


def test_single_long_term_does_not_trigger_shuffle(spark):
    matches_df = make_watch_lists(spark, {"long": ["o" * 100_000]}).matches(
        make_tweets_df(spark, tweet(1, "O" * 100_001))
    )
    assert matches_df.count() == 1
    assert "Exchange" not in physical_plan(matches_df)
