import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from moodwire import DataFolder, FlagRules, Lexicon, annotate, build_report
from moodwire.errors import SchemaError
from moodwire.functions.text import has_tokens
from moodwire.operators import counts, sentiment
from moodwire.operators.flags import with_flags
from moodwire.operators.report import (
    REPORT_FIELDS_SCHEMA,
    join_annotations_by_id,
    sanitize_fields,
    self_join_annotations,
    select_report_fields,
    format_report_lines,
)
from tests import brute_force
from tests.support import (
    NEGATIVE,
    POSITIVE,
    assert_same_rows,
    make_lexicon,
    physical_plan,
    to_sorted_rows,
    tweet,
    make_tweets_df,
)

# Synthetic tweets, each with its expected topic flag, keyword flag and score.
CASES = [
    (tweet(1, "We love Manchester today"), "NO", "SI", 0.25),
    (tweet(2, "great goal by Messi", hashtags="UCL"), "SI", "NO", 0.25),
    (tweet(3, "bad sad day here", hashtags="VisitManchester"), "NO", "SI", -0.5),
    (tweet(4, "Real Madrid FCB Leicester"), "NO", "NO", 0.0),
    (tweet(5, "my colleague ran"), "SI", "NO", 0.0),
    (tweet(6, "Good good good! GOOD"), "NO", "NO", 0.25),
    (tweet(7, " good  day  "), "NO", "NO", 0.25),
    (tweet(8, ""), "NO", "NO", 0.0),
    (tweet(9, "   "), "NO", "NO", None),
    (tweet(10, "good,bad\ngreat win", name="Jo, K\nL"), "NO", "NO", 0.5),
    (tweet(11, "man", hashtags="chester"), "NO", "NO", 0.0),
    (tweet(12, "happy :) [x] (y)", country=None, hashtags="a,b"), "NO", "NO", 0.25),
    (tweet(13, "envious", hashtags="ChampionsLeague"), "SI", "NO", 1.0),
    (tweet(14, "not good", hashtags=None, date=None, name=None), "NO", "NO", 0.5),
    (tweet(15, None, hashtags="manchester"), "NO", "SI", None),
]


@pytest.fixture(scope="module")
def tweets(spark):
    return make_tweets_df(spark, *[row for row, *_ in CASES])


@pytest.fixture(scope="module", params=["inline", "joined"])
def lexicon(spark, request):
    return (
        make_lexicon(spark)
        if request.param == "inline"
        else make_lexicon(spark, inline_bytes=200)
    )


def test_flags_and_scores(tweets, lexicon):
    actual_df = annotate(tweets, lexicon).select(
        "id", "topic_flag", "keyword_flag", "score"
    )
    assert_same_rows(actual_df, [(row["id"], *expected) for row, *expected in CASES])


def test_report_lines_match_expected_format(tweets, lexicon):
    lines = {
        line
        for (line,) in to_sorted_rows(
            format_report_lines(build_report(tweets, lexicon))
        )
    }
    assert len(lines) == 13
    assert lines >= {
        "1,(((Mon Mar 04 21:05:30 UTC 2024, We love Manchester today, ana, UK, ,NO,SI,0.25",
        "10,(((Mon Mar 04 21:05:30 UTC 2024, good bad great win, Jo  K L, UK, ,NO,NO,0.5",
        "12,(((Mon Mar 04 21:05:30 UTC 2024, happy : x (y, ana, null, a,b,NO,NO,0.25",
        "14,(((null, not good, null, UK, null,NO,NO,0.5",
    }


@pytest.mark.parametrize(
    ("rules", "matching"),
    [
        (FlagRules(fold_terms=True), {2, 4, 5, 13}),
        (FlagRules(topic_terms=()), set()),
        (FlagRules(topic_terms=(":)", ".*")), {12}),
        (FlagRules(topic_terms=("man\x01chester", "man chester")), set()),
        (FlagRules(topic_terms=(*[f"term {n};" for n in range(600)], "ucl")), {2}),
    ],
)
def test_topic_terms_match_literally_and_never_span_columns(tweets, rules, matching):
    assert {
        row.id for row in with_flags(tweets, rules).collect() if row.topic_hit
    } == matching


def test_keyword_and_labels_are_configurable(tweets):
    flagged_df = with_flags(
        tweets, FlagRules(keyword="Messi", match_label="yes", no_match_label="no")
    )
    assert_same_rows(
        flagged_df.groupBy("keyword_flag").count(), [("yes", 1), ("no", 14)]
    )


def test_count_by_stage_counts_rows_and_summarize_matches_counts_matches(tweets):
    flagged_df = with_flags(tweets)
    assert_same_rows(counts.stage_counts(flagged_df, has_tokens()), [(15, 15, 15, 13)])
    assert_same_rows(counts.summarize_matches(flagged_df), [(15, 3, 3, 0, 0.2, 0.2)])


def join_all_annotations(tweets, lexicon):
    flagged_df = with_flags(tweets)
    scores_df = sentiment.score_by_id(tweets, lexicon).select("id", "score")
    annotation_dfs = (
        flagged_df.select("id", "topic_flag"),
        flagged_df.select("id", "keyword_flag"),
        scores_df,
    )
    return join_annotations_by_id(select_report_fields(tweets), *annotation_dfs)


def test_joins_match_report_when_ids_are_unique(tweets, lexicon):
    assert_same_rows(
        join_all_annotations(tweets, lexicon),
        build_report(tweets, lexicon).selectExpr("*", "1"),
    )


def test_duplicate_ids_fan_out_in_joins_but_not_in_report(spark, lexicon):
    duplicates_df = make_tweets_df(spark, tweet(20, "good"), tweet(20, "bad day here"))
    joined_df = join_all_annotations(duplicates_df, lexicon).select(
        "text", "score", "copies"
    )
    assert_same_rows(joined_df, [("good", 0.0, 4), ("bad day here", 0.0, 4)])
    assert_same_rows(
        build_report(duplicates_df, lexicon).select("score"), [(1.0,), (-1 / 3,)]
    )


def test_self_join_matches_joining_separate_annotations(spark, awkward_dir, lexicon):
    tweets = DataFolder(spark, awkward_dir).tweets()
    assert_same_rows(
        self_join_annotations(
            sanitize_fields(annotate(tweets, lexicon)), REPORT_FIELDS_SCHEMA
        ),
        join_all_annotations(tweets, lexicon),
    )


def test_refined_scores_ignore_case_and_handle_negation(spark, lexicon):
    df = make_tweets_df(
        spark,
        tweet(1, "NOT... good! never never bad"),
        tweet(2, "Good, no"),
        tweet(3, "42"),
    )
    assert_same_rows(
        sentiment.compute_refined_scores(df, lexicon),
        [(1, 5, 0.0, 0.0), (2, 2, 0.5, 0.5), (3, 0, None, None)],
    )
    assert_same_rows(
        sentiment.compute_refined_scores(
            make_tweets_df(spark, tweet(4, "not bad")), lexicon
        ),
        [(4, 2, -0.5, 0.5)],
    )


TEXT_STRATEGY = st.lists(
    st.sampled_from([*POSITIVE, *NEGATIVE, *"     \n,"]) | st.text(max_size=3)
).map("".join)


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(TEXT_STRATEGY, min_size=20, max_size=40))
def test_scores_match_brute_force_reference(spark, lexicon, texts):
    df = make_tweets_df(
        spark, *[tweet(tweet_id, text) for tweet_id, text in enumerate(texts)]
    )
    scores_df = sentiment.with_score(df, lexicon).select("id", "score")
    polarities = dict.fromkeys(NEGATIVE, -1) | dict.fromkeys(POSITIVE, 1)
    assert_same_rows(
        scores_df, enumerate(brute_force.score(text, polarities) for text in texts)
    )


@pytest.mark.parametrize(
    ("options", "is_joined"), [({}, False), ({"inline_bytes": 50_000}, True)]
)
def test_long_lexicon_entry_is_scored_and_plan_depends_only_on_total_size(
    spark, options, is_joined
):
    long_word = "o" * 100_000
    scored_df = sentiment.with_score(
        make_tweets_df(spark, tweet(1, f" {long_word}")),
        make_lexicon(spark, [long_word], **options),
    )
    assert to_sorted_rows(scored_df.select("score")) == [(0.5,)]
    assert ("Join" in physical_plan(scored_df)) == is_joined


def test_word_list_with_nulls_raises_schema_error(spark, tweets):
    with pytest.raises(SchemaError, match="word"):
        sentiment.with_score(
            tweets, Lexicon(spark.createDataFrame([(None,)], "word string"))
        )
