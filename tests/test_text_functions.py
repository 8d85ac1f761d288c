import math
from datetime import UTC, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, element_at, lit, size

from moodwire.functions import layout, text, times
from moodwire.functions.numbers import floor_divide


def evaluate(spark, column, values, data_type="string"):
    df = spark.createDataFrame(list(enumerate(values)), f"place int, text {data_type}")
    return [value for _, value in sorted(df.select("place", column).collect())]


def assert_column_results(spark, column, cases, data_type="string"):
    assert dict(zip(cases, evaluate(spark, column, cases, data_type))) == cases


def test_split_tokens_splits_on_spaces_and_drops_only_trailing_empty_tokens(spark):
    cases = {
        " good  day  ": ["", "good", "", "day"],
        "a\tb\nc\xa0d e": ["a\tb\nc\xa0d", "e"],
        "": [""],
        " \n": ["", "\n"],
        "   ": [],
        None: [],
    }
    assert_column_results(spark, text.split_tokens(), cases)
    assert_column_results(
        spark,
        text.has_tokens(),
        {value: bool(tokens) for value, tokens in cases.items()},
    )


def test_extract_words_lowercases_and_strips_surrounding_non_letters(spark):
    cases = {
        "Don't, #ÉCLAIR!\t2024 wi-fi… 1st": ["don't", "éclair", "wi-fi", "st"],
        "a\xa0b\x0bc\x0cd": ["a\xa0b", "c", "d"],
        "🙂日本🙂 𝒜": ["日本", "𝒜"],
        "?! 42": [],
        None: [],
    }
    assert_column_results(spark, text.extract_words(), cases)


def test_very_long_texts_are_tokenized_without_truncation(spark):
    values = ["a" * 200_000 + "!" * 200_000 + " end", "x " * 100_000 + "end"]
    assert evaluate(spark, element_at(text.extract_words(), -1), values) == [
        "end",
        "end",
    ]
    assert evaluate(spark, size(text.split_tokens()), values) == [2, 100_001]


def test_extract_hashtags_returns_distinct_runs_of_letters_digits_and_underscores(
    spark,
):
    cases = {
        "#Goal,goal #CAFÉ\n[a_1]": ["goal", "café", "a_1"],
        "": [],
        "# ,": [],
        None: [],
    }
    assert_column_results(spark, text.extract_hashtags("text"), cases)


def test_extract_mentions_requires_boundary_before_at_sign(spark):
    cases = {
        "@Ana, @ana é@bo_1": ["ana", "bo_1"],
        "x@y @a@b @@c @": ["a", "c"],
        None: [],
    }
    assert_column_results(spark, text.extract_mentions(), cases)


def test_only_outermost_retweet_prefix_is_parsed_and_stripped(spark):
    nested_retweet = "RT @Ana: RT @bo: one\ntwo"
    assert_column_results(
        spark,
        text.extract_retweeted_handle(),
        {nested_retweet: "ana", " RT @a: x": None, "RT @a:x": None, "rt @a: x": None},
    )
    assert_column_results(
        spark,
        text.strip_retweet_prefix(),
        {nested_retweet: "RT @bo: one\ntwo", "RT @a: ": ""},
    )


@pytest.mark.parametrize(
    ("term", "cases"),
    [
        (
            "goal",
            {
                "goal": True,
                "goals goal!": True,
                "_goal": True,
                "égoal": False,
                "𝒜goal": False,
                "goal2": False,
            },
        ),
        ("c++", {"c++ code": True, "abc++": False, "ccc": False, None: False}),
        ("\\e", {"a \\e": True, "\x1b": False}),
        ("a a", {"ba a a": True}),
    ],
)
def test_whole_word_matching_is_literal(spark, term, cases):
    assert_column_results(
        spark, text.contains_whole_word(col("text"), lit(term)), cases
    )


def test_fingerprint_avoids_concatenation_collisions(spark):
    pairs = [
        ("a", "b"),
        ("ab", ""),
        ("", "ab"),
        ("ab", None),
        (None, "ab"),
        (None, None),
        ("null", "null"),
    ]
    fingerprints_df = spark.createDataFrame(pairs, "a string, b string").select(
        text.fingerprint("a", "b")
    )
    assert fingerprints_df.distinct().count() == len(pairs)


def test_sanitize_preserves_carriage_return_in_crlf(spark):
    cases = {"a,b\nc": "a b c", "a\r\nb\n\rc": "a\r b c", "\n,\r": "  \r", None: None}
    assert_column_results(spark, layout.sanitize("text"), cases)


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.datetimes(datetime(1900, 1, 1), datetime(2200, 1, 1)),
        min_size=30,
        max_size=60,
    )
)
def test_timestamps_are_formatted_and_truncated_in_utc(spark, generated_datetimes):
    # The first value falls in a daylight saving time gap in the session time zone.
    naive_datetimes = [
        datetime(2024, 3, 10, 2, 30),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        *generated_datetimes,
    ]
    timestamps = [dt.replace(tzinfo=UTC) for dt in naive_datetimes]
    formatted = evaluate(spark, layout.format_date("text"), timestamps, "timestamp")
    assert formatted == [ts.strftime("%a %b %d %H:%M:%S UTC %Y") for ts in timestamps]
    assert evaluate(spark, times.utc_day("text"), timestamps, "timestamp") == [
        ts.date() for ts in timestamps
    ]


def test_floor_division_is_exact_for_large_and_negative_numbers(spark):
    assert_column_results(
        spark,
        floor_divide(col("text"), 7),
        {n: n // 7 for n in (0, 6, 7, -1, -7, -8, 2**62 + 1)},
        "bigint",
    )


def test_scores_cast_to_shortest_round_trip_string(spark):
    fractions_df = (
        spark.range(1, 500)
        .selectExpr("id", "explode(sequence(1, id)) AS hits")
        .union(spark.range(500, 6000).selectExpr("id", "explode(sequence(1, 20))"))
    )
    results = (
        fractions_df.selectExpr("hits / id AS score", "string(hits / id) AS text")
        .toArrow()
        .to_pydict()
    )
    for score, score_text in zip(results["score"], results["text"]):
        digits = repr(score).replace(".", "").lstrip("0")
        scientific = f"{digits[0]}.{digits[1:] or 0}E{math.floor(math.log10(score))}"
        assert score_text == (repr(score) if score >= 0.001 else scientific)
