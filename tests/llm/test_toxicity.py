"""Tests for the toxicity classifier. Made-up words stand in for real insults."""

import math
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, xxhash64

from moodwire.llm.frames import bounded_sample
from moodwire.llm.ftrl import FtrlOptimizer
from moodwire.llm.toxicity import drop_toxic, train_toxicity, with_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    random_words,
)
from tests.support import to_sorted_rows

LABEL_SCHEMA = "doc_id bigint, toxic int"


def test_ftrl_matches_published_per_coordinate_algorithm():
    rng = random.Random(1)
    ftrl = FtrlOptimizer(alpha=0.5, beta=1.0, l1=0.4, l2=0.2)
    state = np.zeros((10, 2))
    z = defaultdict(float)
    n = defaultdict(float)

    def reference_weight(i):
        thresholded_z = z[i] - math.copysign(ftrl.l1, z[i])
        return (
            0.0
            if abs(z[i]) <= ftrl.l1
            else -thresholded_z / ((ftrl.beta + math.sqrt(n[i])) / ftrl.alpha + ftrl.l2)
        )

    for _ in range(200):
        x = {i: rng.random() * 2 for i in rng.sample(range(10), 3)}
        label, weights = int(0 in x), {i: reference_weight(i) for i in x}
        error = 1 / (1 + math.exp(-sum(weights[i] * x[i] for i in x))) - label
        for i in x:
            gradient = error * x[i]
            z[i] += (
                gradient
                - (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i]))
                / ftrl.alpha
                * weights[i]
            )
            n[i] += gradient**2
        ftrl.learn(state, np.array(list(x)), np.array(list(x.values())), label)
    assert ftrl.weights(state) == pytest.approx(
        [reference_weight(i) for i in range(10)]
    )


def make_example(rng, is_toxic):
    """Generate a text, with a toxic unigram, bigram or skip-gram if `is_toxic`. Clean texts reverse the word pairs."""
    words, [filler] = random_words(rng, rng.randint(10, 80)), random_words(rng, 1)
    phrase = rng.choice(
        [
            ["grumblewort"] * is_toxic,
            ["utter", "snollop"],
            ["you", filler, "blatherkin"],
        ]
    )
    words.insert(
        rng.randrange(len(words)), " ".join(phrase if is_toxic else phrase[::-1])
    )
    return " ".join(words)


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(2)
    return make_documents_df(
        spark, [(doc_id, make_example(rng, doc_id % 4 == 0)) for doc_id in range(3000)]
    )


@pytest.fixture(scope="module")
def model(spark, docs):
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(2000)] + [
        (0, 1),
        (4, 0),
        (5, None),
        (None, 1),
        (99_999, 1),
    ]
    return train_toxicity(
        docs.union(docs.limit(5)),
        spark.createDataFrame(labels, LABEL_SCHEMA),
        shard_examples=700,
    )


def test_detects_toxic_unigrams_bigrams_and_skip_grams_in_held_out_texts(docs, model):
    held_out_rows = with_toxicity(docs.filter("doc_id >= 2000"), model).collect()
    assert (
        sum(row.predicted == (row.doc_id % 4 == 0) for row in held_out_rows)
        / len(held_out_rows)
        > 0.99
    )


def test_generalizes_to_unseen_word_forms(model):
    scores = model.predict(
        pa.array(["such grumbleworts", "so grumblewortish", "such gravel", "so gruff"])
    )
    assert (scores >= 0.5).tolist() == [True, True, False, False]


def test_model_is_sparse(model):
    assert 3 <= len(model.weights) < 200


def test_scores_edge_case_and_long_texts_independently_without_truncation(spark, model):
    texts = [*EDGE_CASE_TEXTS, "calm " * 200_000 + "Grumblewort!", "utter", "snollop"]
    docs = make_documents_df(spark, [*enumerate(texts), (None, None)]).withColumn(
        "score", lit("own")
    )
    rows_by_id = collect_by_id(with_toxicity(docs, model))
    assert [doc_id for doc_id, row in rows_by_id.items() if row.predicted] == [
        len(EDGE_CASE_TEXTS)
    ]
    assert rows_by_id[0].score == rows_by_id[1].score == rows_by_id[None].score
    for doc_id, text in enumerate(texts):
        assert (
            rows_by_id[doc_id].score == model.predict(pa.array([text], pa.string()))[0]
        )
    assert to_sorted_rows(drop_toxic(docs, model)) == to_sorted_rows(
        docs.filter(f"NOT doc_id <=> {len(EDGE_CASE_TEXTS)}")
    )


def test_empty_labels_give_neutral_score_and_drop_no_rows(spark):
    docs = make_documents_df(spark, [(1, "text")])
    labels_df = spark.createDataFrame([], LABEL_SCHEMA)
    model = train_toxicity(docs, labels_df, epochs=1)
    assert with_toxicity(docs, model).first().score == 0.5
    assert drop_toxic(docs, model).count() == 1
    assert with_toxicity(make_documents_df(spark, []), model).collect() == []


def test_bounded_sample_caps_row_count_and_is_independent_of_partitioning(spark):
    single_partition_df, multi_partition_df = (
        bounded_sample(spark.range(0, 5000, 1, n_partitions), 100, xxhash64("id"))
        for n_partitions in (1, 7)
    )
    assert (
        to_sorted_rows(single_partition_df) == to_sorted_rows(multi_partition_df)
        and single_partition_df.count() == 100
    )
    assert bounded_sample(spark.range(50), 100, xxhash64("id")).count() == 50
