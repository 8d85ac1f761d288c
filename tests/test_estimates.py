"""Check that approximate queries stay within their documented error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from moodwire.operators.summaries import BOX_PLOT_QUANTILES
from moodwire.operators.vocabulary import find_frequent_oov_words
from moodwire.plans import dashboards, topics, vocabulary
from tests import brute_force
from tests.support import make_lexicon, read_rows, to_sorted_rows


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_topic_reach(spark, data_dir):
    authors_by_topic_day = defaultdict(list)
    watch_lists = brute_force.watch_lists(data_dir)
    for row in read_rows(data_dir, "tweets"):
        for topic, terms in watch_lists.items():
            if (
                row["date"]
                and row["name"] is not None
                and brute_force.find_matching_terms(row, terms)
            ):
                authors_by_topic_day[topic, row["date"].date()].append(row["name"])

    actual = to_sorted_rows(topics.approx_topic_reach(spark, data_dir))
    assert [row[:3] for row in actual] == sorted(
        (*key, len(authors)) for key, authors in authors_by_topic_day.items()
    )
    for topic, day, _, *estimates in actual:
        for estimate, n_days in zip(estimates, (1, 7)):
            exact = len(
                {
                    name
                    for lag in range(n_days)
                    for name in authors_by_topic_day.get(
                        (topic, day - timedelta(lag)), ()
                    )
                }
            )
            assert abs(estimate - exact) <= max(0.05 * exact, 1)


def test_score_quantiles(spark, data_dir):
    lexicon = brute_force.lexicon(data_dir)
    scores_by_country = defaultdict(list)
    for row in read_rows(data_dir, "tweets"):
        if (score := brute_force.score(row["text"], lexicon)) is not None:
            scores_by_country[row["country"]].append(score)

    actual = to_sorted_rows(dashboards.approx_score_quantiles(spark, data_dir))
    assert {country: n for country, n, *_ in actual} == {
        country: len(scores) for country, scores in scores_by_country.items()
    }
    for country, n, *estimates in actual:
        assert estimates == sorted(estimates)
        sorted_scores = sorted(scores_by_country[country])
        rank_tolerance = 0.01 * n + 1
        for estimate, quantile in zip(estimates, BOX_PLOT_QUANTILES.values()):
            min_rank = bisect_left(sorted_scores, estimate) + 1
            max_rank = bisect_right(sorted_scores, estimate)
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance <= quantile * n <= max_rank + rank_tolerance
            )


def test_frequent_words(spark, data_dir):
    counts = Counter(
        word
        for row in read_rows(data_dir, "tweets")
        for word in brute_force.extract_words(row["text"])
    )
    total = counts.total()
    lexicon = brute_force.lexicon(data_dir)
    estimates = dict(to_sorted_rows(vocabulary.approx_frequent_words(spark, data_dir)))
    assert estimates.keys() >= {
        word for word, n in counts.items() if n >= 0.001 * total and word not in lexicon
    }
    for word, estimate in estimates.items():
        assert word not in lexicon
        assert counts[word] >= 0.0008 * total
        assert abs(estimate - counts[word]) <= 0.0002 * total


def test_frequent_words_stay_within_error_bound_when_long_tail_overflows_sketch(spark):
    rare_word_sql = "translate(string(id), '0123456789', 'abcdefghij')"
    late_word_sql = "CASE WHEN id % 5 = 0 THEN 'often' WHEN id % 40 = 1 THEN 'enough' WHEN id % 100 = 2 THEN 'seldom' END"
    word_sql = (
        f"coalesce(IF(id % 50000 >= 25000, {late_word_sql}, NULL), {rare_word_sql})"
    )
    tweets_df = spark.range(0, 200_000, 1, 4).selectExpr(f"{word_sql} AS text")
    estimates = dict(
        to_sorted_rows(
            find_frequent_oov_words(
                tweets_df, make_lexicon(spark), min_share=0.01, max_error=0.004
            )
        )
    )
    assert estimates.keys() == {"often", "enough"}
    # The overestimate confirms that the sketch evicted counters.
    assert (
        0 < estimates["often"] - 20_000 <= 800
        and 0 < estimates["enough"] - 2_500 <= 800
    )
