import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import length, lit

from moodwire.llm.mixing import MixTarget, plan_mixture, solve_exponent
from tests.llm.corpus import make_documents_df
from tests.support import to_sorted_rows

TOTALS = np.array([10.0, 200.0, 5000.0])
MAX_LENGTH = 20


def expected_weights(exponent):
    return TOTALS**exponent / (TOTALS**exponent).sum()


def test_exponent_meets_target_entropy():
    weights = expected_weights(
        solve_exponent(TOTALS, np.ones(3), MixTarget(entropy=0.8, max_epochs=1000))
    )
    assert -(weights * np.log(weights)).sum() == pytest.approx(0.8 * math.log(3))


def test_max_epochs_takes_precedence_over_target_entropy():
    weights = expected_weights(
        solve_exponent(TOTALS, np.ones(3), MixTarget(entropy=0.8, max_epochs=3))
    )
    assert (weights * TOTALS.sum() / TOTALS).max() == pytest.approx(3)


def test_exponent_is_one_when_target_is_met_and_infeasible_target_raises():
    assert solve_exponent(TOTALS, np.ones(3), MixTarget(entropy=0.1)) == 1
    assert solve_exponent(np.array([7.0]), np.array([5.0]), MixTarget()) == 1
    with pytest.raises(ValueError, match="budget"):
        MixTarget(budget=2, max_epochs=1)


@pytest.fixture(scope="module")
def skewed():
    rng = random.Random(1)
    sources = ["hot"] * 3000 + ["middle"] * 700 + ["rare"] * 150 + [None] * 200
    return [
        (doc_id, "x" * rng.randint(1, MAX_LENGTH), "en", source)
        for doc_id, source in enumerate(sources)
    ]


@pytest.fixture(scope="module")
def mixture(spark, skewed):
    return plan_mixture(
        make_documents_df(spark, skewed),
        length("text"),
        MixTarget(max_epochs=3),
        block_tokens=50,
    )


def test_each_source_fills_its_budget_to_within_one_document(spark, skewed, mixture):
    total_tokens = Counter()
    sampled_tokens = Counter()
    copies_by_doc = Counter()
    for _, text, _, source in skewed:
        total_tokens[source] += len(text)
    for row in mixture.apply(make_documents_df(spark, skewed)).collect():
        sampled_tokens[row.source] += len(row.text)
        copies_by_doc[row.doc_id] += 1
    scale = total_tokens.total() / sum(
        total**mixture.exponent for total in total_tokens.values()
    )
    for source, total in total_tokens.items():
        budget = round(total**mixture.exponent * scale)
        assert budget - MAX_LENGTH < sampled_tokens[source] <= budget
        copy_counts = {
            copies_by_doc[doc_id]
            for doc_id, _, _, doc_source in skewed
            if doc_source == source
        }
        assert copy_counts <= {budget // total, -(-budget // total)}
    assert (
        max(copies_by_doc.values()) == 3 and sampled_tokens["hot"] < total_tokens["hot"]
    )


def test_interleave_preserves_source_proportions_in_each_window(spark, skewed, mixture):
    rows = mixture.interleave(make_documents_df(spark, skewed)).collect()
    hot_fraction = sum(row.source == "hot" for row in rows) / len(rows)
    for start in range(0, len(rows) - 500, 500):
        assert sum(
            row.source == "hot" for row in rows[start : start + 500]
        ) / 500 == pytest.approx(hot_fraction, abs=0.06)


def test_each_epoch_uses_a_different_permutation(spark, skewed, mixture):
    rare_rows = (
        mixture.apply(make_documents_df(spark, skewed))
        .filter("source = 'rare'")
        .orderBy("position", "doc_id")
        .collect()
    )
    first_epoch_ids, second_epoch_ids = (
        [row.doc_id for row in rare_rows if row.epoch == epoch] for epoch in (0, 1)
    )
    assert first_epoch_ids != second_epoch_ids and sorted(first_epoch_ids) == sorted(
        second_epoch_ids
    )
    assert [row.epoch for row in rare_rows] == sorted(row.epoch for row in rare_rows)


def test_sampling_is_independent_of_partitioning(spark, skewed, mixture):
    docs_df = make_documents_df(spark, reversed(skewed)).repartition(7)
    repartitioned_mixture = plan_mixture(
        docs_df, length("text"), MixTarget(max_epochs=3), block_tokens=50
    )
    assert to_sorted_rows(repartitioned_mixture.apply(docs_df)) == to_sorted_rows(
        mixture.apply(docs_df)
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (1, "aa", None, "a"),
        (1, "aa", None, "a"),
        (None, None, None, "a"),
        (2, "bbbb"),
        (3, "", None, "blank"),
    ]
    docs_df = make_documents_df(spark, rows).withColumns(
        {name: lit("own") for name in ("key", "block", "row", "a.b", "epoch")}
    )
    mixed_df = plan_mixture(docs_df, length("text")).apply(docs_df)
    assert to_sorted_rows(mixed_df.select("doc_id", "epoch", "weight")) == [
        (None, 0, 0.5),
        (1, 0, 0.5),
        (1, 0, 0.5),
        (2, 0, 0.5),
    ]
    assert mixed_df.select("key", "block", "row", "`a.b`").distinct().collect() == [
        ("own",) * 4
    ]


def test_empty_input_returns_no_rows(spark):
    docs_df = make_documents_df(spark, [])
    assert plan_mixture(docs_df, length("text")).apply(docs_df).collect() == []
