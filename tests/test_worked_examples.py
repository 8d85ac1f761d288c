"""Check queries against hand-computed results on synthetic tweets: ties, nulls, duplicates and window boundaries."""

from datetime import date
from math import log

import pytest

from moodwire.plans.catalog import get_all_queries
from tests.support import (
    NEGATIVE,
    POSITIVE,
    assert_same_rows,
    at,
    message,
    make_term_rows,
    tweet,
    make_word_rows,
    write_tables,
)

WATCH_LISTS = {
    "rail": ["Train", "tram", "train"],
    "weather": ["rain", ""],
    "unused": ["c++"],
}
MARCH_4 = date(2024, 3, 4)
MARCH_5 = date(2024, 3, 5)
MIDNIGHT = at(hours=2, minutes=54, seconds=30)
BEFORE_MIDNIGHT = at(hours=2, minutes=54, seconds=30, microseconds=-1)


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, tweets=(), **tables):
        lexicon_tables = {
            "positive_words": make_word_rows(POSITIVE),
            "negative_words": make_word_rows(NEGATIVE),
        }
        data_dir = write_tables(
            tmp_path,
            tweets=tweets,
            topic_terms=make_term_rows(WATCH_LISTS),
            **lexicon_tables | tables,
        )
        return get_all_queries()[name](spark, data_dir)

    return run_query


def make_rating(tweet_id, sentiment=None, football=None, rater="r"):
    return {
        "id": tweet_id,
        "rater": rater,
        "sentiment": sentiment,
        "football": football,
    }


def test_token_polarity(run):
    tweets = [
        tweet(1, " Good  bad envious "),
        *[tweet(2, "good\tgood")] * 2,
        tweet(3, ""),
        tweet(4, " "),
        tweet(5, None),
    ]
    first_tweet_rows = [
        (1, 1, "", 0),
        (1, 2, "Good", 0),
        (1, 3, "", 0),
        (1, 4, "bad", -1),
        (1, 5, "envious", 1),
    ]
    assert_same_rows(
        run("token_polarity", tweets),
        [*first_tweet_rows, *[(2, 1, "good\tgood", 0)] * 2, (3, 1, "", 0)],
    )


def test_sentiment_by_text(run):
    texts = ["good day", "good day", "good day ", "Good day", "", "  ", None]
    expected = [
        ("good day", 2, 0.5),
        ("good day ", 1, 0.5),
        ("Good day", 1, 0.0),
        ("", 1, 0.0),
    ]
    assert_same_rows(run("sentiment_by_text", map(tweet, range(7), texts)), expected)


def test_export_damage_audit(run):
    tweets = [
        tweet(1, "a, b\n\rc\n(", name="d,\n"),
        tweet(2, "a\r\nb :)", name="[x]"),
        tweet(3, "", name=None, country="Korea, South", hashtags="a,b\r\n"),
        tweet(4, " ", country="a,b"),
    ]
    assert_same_rows(run("export_damage_audit", tweets), [(2, 0, 1, 3), (3, 2, 2, 0)])


def test_country_summary(run):
    tweets = [
        tweet(1, "good"),
        tweet(1, "bad x"),
        tweet(2, "x"),
        tweet(3, None, hashtags="#Manchester"),
    ]
    tweets += [tweet(4, None, country=None), tweet(5, "sad", country="")]
    expected = [
        ("UK", 4, 0.25, 1, 1, 1, 0.5 / 3),
        (None, 1, 0.0, 0, 0, 0, None),
        ("", 1, 0.0, 0, 0, 1, -1.0),
    ]
    assert_same_rows(run("country_summary", tweets), expected)


def test_country_spellings(run):
    aliases = [
        (" UK", "United Kingdom"),
        ("uk", "United Kingdom"),
        ("", "Nowhere"),
        ("Korea", "North"),
        ("korea", "South"),
    ]
    countries = ["uk ", "UK", "UK", "united kingdom", "KOREA", "Perú", " ", None]
    tweets = [
        tweet(1, "good manchester" if country == "UK" else "x", country=country)
        for country in countries
    ]
    result_df = run(
        "country_spellings",
        tweets,
        country_aliases=[
            {"spelling": alias, "country": country} for alias, country in aliases
        ],
    )
    unresolved_rows = [
        ("unresolved", normalized, 1, 1, 0, 0.0) for normalized in ("korea", "perú")
    ]
    assert_same_rows(
        result_df,
        [
            ("mapped", "United Kingdom", 4, 3, 2, 0.25),
            *unresolved_rows,
            ("missing", None, 2, 1, 0, 0.0),
        ],
    )


def test_report_cube_distinguishes_data_nulls_from_rollup_nulls(run):
    cube_df = run(
        "report_cube",
        [
            tweet(1, "good goal"),
            tweet(2, "bad", date=None, country=None),
            tweet(3, None),
        ],
    )
    by_country = [
        (11, None, "UK", None, None, 1, 0.5),
        (11, None, None, None, None, 1, -1.0),
    ]
    totals = [
        (14, None, None, None, "NO", 2, -0.25),
        (15, None, None, None, None, 2, -0.25),
    ]
    assert_same_rows(cube_df.filter("rolled_up IN (11, 14, 15)"), by_country + totals)
    assert cube_df.count() == 14 * 2 + 2


def test_flag_sentiment_contrast(run):
    keyword_tweets = [tweet(3, "manchester bad"), tweet(4, None, hashtags="goal")]
    result_df = run(
        "flag_sentiment_contrast", [tweet(1, "good"), tweet(2, "x"), *keyword_tweets]
    )
    assert_same_rows(
        result_df, [("NO", "NO", 2, 0.5, 0.5, 0.0), ("NO", "SI", 1, -0.5, None, -1.0)]
    )
    assert_same_rows(
        run("flag_sentiment_contrast", keyword_tweets),
        [("NO", "SI", 1, -0.5, None, None)],
    )


def test_daily_extreme_tweets(run):
    tied_tweets = [tweet(20 - n, f"manchester good x{n}") for n in range(12)]
    negative_tweets = [
        tweet(n, f"manchester {word}", date=BEFORE_MIDNIGHT)
        for n in (5, 4)
        for word in ("sad", "bad")
    ]
    excluded_tweets = [
        tweet(1, "good"),
        tweet(2, "manchester"),
        tweet(3, "manchester good", date=None),
    ]
    result_df = run(
        "daily_extreme_tweets",
        [
            *tied_tweets,
            *negative_tweets,
            *excluded_tweets,
            tweet(6, "manchester bad", date=MIDNIGHT),
        ],
    )
    expected = [
        (MARCH_4, "positive", rank, 8 + rank, f"manchester good x{12 - rank}", 1 / 3)
        for rank in range(1, 11)
    ]
    expected += [
        (MARCH_4, "negative", 1, 4, "manchester bad", -0.5),
        (MARCH_4, "negative", 2, 4, "manchester sad", -0.5),
    ]
    assert_same_rows(
        result_df, [*expected, (MARCH_5, "negative", 1, 6, "manchester bad", -0.5)]
    )


def test_weighted_daily_sentiment(run):
    tweets = [
        tweet(1, "good", retweets=None),
        tweet(2, "good", retweets=-1),
        tweet(3, "bad x", name="bo", retweets=7),
    ]
    tweets += [
        tweet(4, "bad", name=None, date=MIDNIGHT, retweets=2**31 - 1),
        tweet(5, "good", date=None),
    ]
    assert_same_rows(
        run("weighted_daily_sentiment", tweets),
        [(MARCH_4, 3, 0.5, -0.2, 0.25), (MARCH_5, 1, -1.0, -1.0, None)],
    )


def test_rolling_country_sentiment_spans_seven_calendar_days(run):
    tweets = [
        *[tweet(1, "good")] * 2,
        tweet(2, "bad", date=at(days=6)),
        tweet(3, "x", date=at(days=7)),
    ]
    expected = [
        ("UK", MARCH_4, 2, 1.0, 2, 1.0),
        ("UK", date(2024, 3, 10), 1, -1.0, 3, 1 / 3),
    ]
    expected += [
        ("UK", date(2024, 3, 11), 1, 0.0, 2, -0.5),
        (None, MARCH_4, 1, -1.0, 1, -1.0),
    ]
    assert_same_rows(
        run("rolling_country_sentiment", [*tweets, tweet(4, "sad", country=None)]),
        expected,
    )


def test_author_summary(run):
    tweets = [
        tweet(1, "good manchester", country="b"),
        tweet(1, None, country="Z", date=at(days=1)),
    ]
    tweets += [tweet(2, "x", country="", date=None)] * 2
    tweets += [tweet(3, None, name="Ana", date=None, country=None), tweet(4, name=None)]
    expected = [
        ("ana", 4, 2, 1, at(), at(days=1), "Z", 0.5 / 3),
        ("Ana", 1, 1, 0, None, None, None, None),
    ]
    assert_same_rows(run("author_summary", tweets), expected)


def test_mention_sentiment(run):
    tweets = [
        tweet(1, "@Bo @bo, bad x@cy"),
        tweet(2, "good @bo@cy", name=None),
        tweet(3, "é@@a_1é @"),
    ]
    assert_same_rows(
        run("mention_sentiment", tweets),
        [("bo", 2, 1, 1, 0.125), ("a_1", 1, 1, 0, 0.0)],
    )


def test_retweet_cascades(run):
    tweets = [
        tweet(9, "hi\nall", name="Bo"),
        tweet(8, "hi\nall", name="bo"),
        tweet(7, "hi\nall"),
    ]
    tweets += [
        *[tweet(1, "RT @BO: hi\nall")] * 2,
        tweet(2, "RT @bo: hi\nall", name=None, date=at(days=1)),
    ]
    tweets += [
        tweet(3, "RT @cy: RT @bo: hi\nall", date=None),
        tweet(4, " RT @bo: x"),
        tweet(5, "RT @bo:x"),
    ]
    expected = [
        ("bo", "hi\nall", 2, 1, at(), at(days=1), 8),
        ("cy", "RT @bo: hi\nall", 1, 1, None, None, None),
    ]
    assert_same_rows(run("retweet_cascades", tweets), expected)


def test_hashtag_summary(run):
    tweets = [
        tweet(1, "good", hashtags="#Café,café"),
        tweet(2, "x", hashtags="café", date=at(days=-1)),
    ]
    tweets += [
        tweet(3, None, hashtags="CAFÉ\nx_1", name=None, date=None),
        tweet(4, hashtags=None),
    ]
    assert_same_rows(
        run("hashtag_summary", tweets),
        [("café", 3, 1, at(days=-1), 0.5), ("x_1", 1, 0, None, None)],
    )


def test_trending_hashtags_use_seven_day_lookback(run):
    usage_counts = {
        ("old", -8): 2,
        ("old", 0): 3,
        ("new", 0): 3,
        ("busy", -7): 2,
        ("busy", 0): 3,
        ("rare", 0): 2,
    }
    tweets = [
        tweet(1, hashtags=tag, date=at(days=day))
        for (tag, day), n in usage_counts.items()
        for _ in range(n)
    ]
    expected = [
        (MARCH_4, 1, "new", 3, 0, 4.0),
        (MARCH_4, 2, "old", 3, 0, 4.0),
        (MARCH_4, 3, "busy", 3, 2, 28 / 9),
    ]
    assert_same_rows(run("trending_hashtags", tweets), expected)


def test_topic_daily_share(run):
    tweets = [
        tweet(1, "good TRAIN tram x"),
        tweet(2, None, hashtags="tram"),
        tweet(3),
        tweet(4),
        tweet(5, date=MIDNIGHT),
    ]
    zero_count_rows = [
        ("unused", MARCH_4, 0, 0.0, None),
        *[(topic, MARCH_5, 0, 0.0, None) for topic in WATCH_LISTS],
    ]
    result_df = run("topic_daily_share", [*tweets, tweet(6, "rain", date=None)])
    assert_same_rows(
        result_df,
        [
            ("rail", MARCH_4, 2, 0.5, 0.25),
            ("weather", MARCH_4, 1, 0.25, 0.25),
            *zero_count_rows,
        ],
    )


def test_topic_retention(run):
    tweets = [
        tweet(1, "tram", date=BEFORE_MIDNIGHT),
        tweet(2, "tram", name="Ana"),
        *[tweet(3, "train", date=MIDNIGHT)] * 2,
    ]
    result_df = run(
        "topic_retention",
        [*tweets, tweet(4, "tram", name=None), tweet(5, "tram", name="cy", date=None)],
    )
    assert_same_rows(
        result_df,
        [
            ("rail", MARCH_4, 0, 2, 2, 1.0),
            ("rail", MARCH_4, 1, 2, 1, 0.5),
            ("weather", MARCH_5, 0, 1, 1, 1.0),
        ],
    )


def test_topic_overlap(run):
    tweets = [
        tweet(1, "train"),
        tweet(1, "tram"),
        tweet(1, "rain"),
        tweet(2, "tram", hashtags="Rain"),
        tweet(3, "rain"),
    ]
    assert_same_rows(run("topic_overlap", tweets), [("rail", "weather", 3, 4, 2, 0.4)])


def test_topic_term_audit(run):
    tweets = [tweet(1, "Trains, tram_"), tweet(2, "train2 (train)")]
    tweets += [tweet(3, "érain", hashtags=None), tweet(4, "ra", hashtags="in")]
    expected = [
        ("rail", "train", 2, 1, 1),
        ("rail", "tram", 1, 1, 0),
        ("weather", "rain", 3, 0, 3),
        ("unused", "c++", 0, 0, 0),
    ]
    assert_same_rows(run("topic_term_audit", tweets), expected)


def test_most_retweeted_by_topic(run):
    tweets = [tweet(n, "tram", retweets=1) for n in range(25)] + [
        tweet(40, "rain", retweets=-1)
    ]
    tweets += [
        tweet(30, text, retweets=5, hashtags="tram") for text in ("a", "b", None)
    ] + [tweet(30, "x", retweets=9)]
    expected = [
        ("rail", 1, 30, 5, "b"),
        *[("rail", n + 2, n, 1, "tram") for n in range(19)],
    ]
    assert_same_rows(run("most_retweeted_by_topic", tweets), expected)


def test_sentiment_drivers(run):
    tweets = [
        tweet(1, "tram win win love good Good"),
        tweet(2, "sad", hashtags="tram"),
        tweet(3, "best"),
    ]
    positive_rows = [
        ("rail", 1, 1, "win", 2, 0.5),
        ("rail", 1, 2, "good", 1, 0.25),
        ("rail", 1, 3, "love", 1, 0.25),
    ]
    assert_same_rows(
        run("sentiment_drivers", tweets),
        [*positive_rows, ("rail", -1, 1, "sad", 1, 1.0)],
    )


def test_keyword_associated_words(run):
    tweets = [tweet(1, "Manchester: Rain, rain!")] * 4 + [
        tweet(2, "rain"),
        tweet(3, None),
        tweet(4, "42"),
    ]
    assert_same_rows(
        run("keyword_associated_words", tweets),
        [("rain", 4, 1, log((4.5 / 0.5) / (1.5 / 2.5)))],
    )


def test_lexicon_usage(run):
    lexicon_tables = {
        "positive_words": make_word_rows(["Good", "a+"]),
        "negative_words": make_word_rows(["good", " bad"]),
    }
    result_df = run(
        "lexicon_usage",
        [tweet(1, "good Good! good\nbad a+"), tweet(2, None)],
        **lexicon_tables,
    )
    assert_same_rows(
        result_df, [("good", 1, 1, 3), ("a+", 1, 1, 0), (" bad", -1, 0, 0)]
    )


def test_lexicon_vs_labels(run):
    tweets = [
        tweet(1, "good"),
        tweet(2, "good"),
        tweet(2, "bad x"),
        tweet(3, "x"),
        tweet(4, None),
        tweet(5, "bad"),
    ]
    ratings = [
        make_rating(1, 1),
        make_rating(2, 1),
        make_rating(2, 0),
        make_rating(3, 1),
        make_rating(3, -1),
        make_rating(4, -1),
        make_rating(5),
        make_rating(6, 1),
    ]
    confusion_matrix_df = run("lexicon_vs_labels", tweets, tweet_labels=ratings)
    assert_same_rows(
        confusion_matrix_df.filter("n_ids > 0"),
        [(1, 1, 1, 0.5, 1.0), (1, 0, 1, 0.5, 0.5), (0, 0, 1, 1.0, 0.5)],
    )
    assert_same_rows(
        confusion_matrix_df.filter("label = -1"),
        [(-1, -1, 0, None, None), (-1, 0, 0, None, 0.0), (-1, 1, 0, None, 0.0)],
    )


def test_football_terms_vs_labels(run):
    tweets = [
        tweet(1, "league"),
        tweet(1, "x", hashtags="FCB"),
        tweet(2, "colleague"),
        tweet(3, "offside"),
        tweet(4, "goal"),
    ]
    ratings = [
        make_rating(tweet_id, football=is_football)
        for tweet_id, is_football in [(1, True), (2, True), (2, False), (3, True)]
    ]
    result_df = run("football_terms_vs_labels", tweets, tweet_labels=ratings).filter(
        "term IN ('league', 'fcb', 'goal')"
    )
    assert_same_rows(
        result_df,
        [
            ("league", 2, 1, 0.5, 0.5),
            ("fcb", 1, 1, 1.0, 0.5),
            ("goal", 0, 0, None, 0.0),
        ],
    )


def test_rater_agreement(run):
    ratings = [
        (1, 1, "a"),
        (1, 1, "b"),
        (1, -1, "c"),
        (1, None, "c"),
        (2, 0, "d"),
        (2, 1, "d"),
    ]
    result_df = run(
        "rater_agreement",
        tweet_labels=[
            make_rating(tweet_id, sentiment, rater=rater)
            for tweet_id, sentiment, rater in ratings
        ],
    )
    assert_same_rows(
        result_df,
        [
            ("a", 1, 2, 0.5, 1.0),
            ("b", 1, 2, 0.5, 1.0),
            ("c", 1, 2, 0.0, -2.0),
            ("d", 2, 0, None, None),
        ],
    )


def test_store_coverage(run):
    messages = map(
        message, range(4), [tweet(1, date=MIDNIGHT), tweet(2), tweet(2), b"{"]
    )
    result_df = run(
        "store_coverage",
        [tweet(1), tweet(3), tweet(4, date=None)],
        tweet_messages=messages,
    )
    assert_same_rows(result_df, [(MARCH_4, 2, 2, 1, 0.5), (None, 1, 0, 0, None)])


def test_feed_rejects(run):
    messages = [
        message(7, None),
        message(3, b"", BEFORE_MIDNIGHT),
        message(1, b"", MIDNIGHT),
        message(4, {}),
    ]
    result_df = run("feed_rejects", tweet_messages=[*messages, message(5, {"id": 1})])
    assert_same_rows(
        result_df,
        [(MARCH_4, "empty", 2, 3), (MARCH_5, "empty", 1, 1), (MARCH_4, "no_id", 1, 4)],
    )
