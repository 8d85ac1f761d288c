"""Tests for text quality filtering. All low-quality texts are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from moodwire.llm.mcd import fit_mcd
from moodwire.llm.numerics import chi2_cdf, chi2_quantile
from moodwire.llm.quality import evaluate_quality, compute_text_statistics
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    random_prose,
)
from tests.support import physical_plan, to_sorted_rows

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def reference_counts(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_statistics_match_reference_counts(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "b",
        "😀",
        "#",
        "<|",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\r",
        "\t",
        "\u00a0",
        "\u2028",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        random_prose(rng, 50_000),
        "ha " * 50_000,
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(300)]
    stats_df = compute_text_statistics(make_documents_df(spark, enumerate(texts)))
    assert to_sorted_rows(stats_df.select("doc_id", *COUNT_COLUMNS)) == [
        (doc_id, *reference_counts(text or "")) for doc_id, text in enumerate(texts)
    ]
    assert "Python" not in physical_plan(stats_df)


def test_chi_squared_matches_tabulated_values():
    assert chi2_quantile(0.975, 6) == pytest.approx(14.449, abs=1e-3)
    assert chi2_cdf(3.841, 1) == pytest.approx(0.95, abs=1e-4)


def test_mcd_is_robust_to_one_third_outliers_per_pool(spark):
    rng = np.random.default_rng(2)
    covariance = np.array([[1, 0.6, 0], [0.6, 2, -0.5], [0, -0.5, 1]])
    means = {1: [0, 0, 0], 2: [30, -5, 8]}
    rows = [
        (pool, x)
        for pool, mean in means.items()
        for x in rng.multivariate_normal(mean, covariance, 2000).tolist()
        + (rng.normal(12, 2, (1000, 3)) + mean).tolist()
    ]
    models = collect_by_id(
        fit_mcd(
            spark.createDataFrame(rows, "pool bigint, x array<double>"), [1e-3] * 3
        ),
        "pool",
    )
    for pool, mean in means.items():
        assert models[pool]["mean"] == pytest.approx(mean, abs=0.15)
        assert np.linalg.inv(
            np.reshape(models[pool].precision, (3, 3))
        ) == pytest.approx(covariance, abs=0.3)


def test_detects_outliers_per_language_and_source(spark):
    rng = random.Random(3)

    def make_text():
        return random_prose(rng, rng.randint(80, 400))

    def make_table_row():
        return make_text().replace(" ", "| ")

    inliers = [(make_text(), "en", "news") for _ in range(150)] + [
        (make_table_row(), "en", "tables") for _ in range(60)
    ]
    inliers += [
        (random_prose(rng, 20_000), "en", "news"),
        (make_text(), "en", "tiny"),
        (make_text(), None, None),
    ]
    outliers = [(make_text().upper(), "en", "news")] * 400 + [
        (make_text().replace(" ", "### "), "en", "news")
    ]
    outliers += [
        (make_table_row(), "en", "news"),
        (make_table_row(), "en", "tiny"),
        (make_table_row(), None, None),
    ]
    docs_df = make_documents_df(
        spark, [(doc_id, *row) for doc_id, row in enumerate(inliers + outliers)]
    )
    result_df = evaluate_quality(
        docs_df.withColumns(
            {name: lit("own") for name in ("x", "pool", "kept", "n_words")}
        )
    )
    expected = [
        (doc_id, False, doc_id < len(inliers))
        for doc_id in range(len(inliers + outliers))
    ]
    assert to_sorted_rows(result_df.select("doc_id", "base_failed", "kept")) == expected


def test_applies_only_base_rules_to_small_input(spark):
    def make_distinct_words(n):
        return " ".join(f"w{i}" for i in range(n))

    texts = [
        None,
        "",
        make_distinct_words(49),
        make_distinct_words(50),
        "ha " * 30 + make_distinct_words(30),
        "ha " * 31 + make_distinct_words(30),
    ]
    result_df = evaluate_quality(
        make_documents_df(spark, [*enumerate(texts), (3, texts[3]), (None, texts[3])])
    )
    assert to_sorted_rows(result_df.filter("kept").select("doc_id", "distance")) == [
        (None, None),
        (3, None),
        (3, None),
        (4, None),
    ]
    assert result_df.count() == 8


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(make_documents_df(spark, [])).collect() == []
