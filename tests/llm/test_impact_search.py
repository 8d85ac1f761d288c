import math

import numpy as np
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql.functions import lit

from moodwire.llm.impact_search import ImpactIndex, quantize_embeddings, search
from tests.support import to_sorted_rows

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<float>"


def brute_force_top_k(queries, vectors, k):
    for query_id, query in queries.items():
        candidates = {
            vec_id: vector for vec_id, vector in vectors.items() if vec_id != query_id
        }
        scores = {
            vec_id: sum(a * b for a, b in zip(query, vector))
            for vec_id, vector in candidates.items()
        }
        for rank, vec_id in enumerate(
            sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k], 1
        ):
            yield query_id, rank, vec_id, scores[vec_id]


@settings(max_examples=200, deadline=None, database=None)
@given(
    seed=strategies.integers(0, 1000),
    shape=strategies.tuples(strategies.integers(1, 300), strategies.integers(0, 9)),
    spread=strategies.sampled_from([0, 1, 3, 100, 10**8]),
    centre=strategies.sampled_from([0, -50, 10**8]),
    k=strategies.integers(1, 7),
)
def test_index_matches_brute_force_with_ties_negatives_and_large_values(
    seed, shape, spread, centre, k
):
    rng = np.random.default_rng(seed)
    ids = rng.permutation(shape[0])
    matrix = centre + rng.integers(-spread, spread + 1, shape)
    vectors = dict(zip(ids.tolist(), matrix.tolist()))
    expected = brute_force_top_k(
        {query_id: vectors[query_id] for query_id in ids[:6]}, vectors, k
    )
    actual = zip(*ImpactIndex(ids, matrix).search(ids[:6], matrix[:6], k))
    assert list(actual) == [
        (query_id, vec_id, score) for query_id, _, vec_id, score in expected
    ]


def test_early_termination_skips_low_impact_postings():
    matrix = (np.random.default_rng(1).standard_normal((4000, 32)) * 40).astype(
        np.int64
    )
    index = ImpactIndex(np.arange(4000), matrix)
    index.search(np.arange(50), matrix[:50], 5)
    assert 0 < index.postings_read < 0.8 * 50 * matrix.size


def test_raises_when_scores_could_overflow():
    matrix = np.full((2, 4), 2**31)
    with pytest.raises(OverflowError):
        ImpactIndex(np.arange(2), matrix).search(np.arange(1), matrix[:1], 1)


def test_sharded_search_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    valid_embeddings = {
        vec_id: rng.standard_normal(8).astype(np.float32).tolist()
        for vec_id in range(300)
    }
    valid_embeddings |= {vec_id: valid_embeddings[0] for vec_id in range(300, 450)} | {
        450: [0.0] * 8,
        460: [],
        470: [2.0] * 3,
        480: [1.0] * 11,
    }
    invalid_rows = [
        (490, None),
        (500, [1.0, None]),
        (510, [math.nan]),
        (520, [-math.inf]),
        (None, [9.0]),
    ]
    rows = [
        *valid_embeddings.items(),
        *invalid_rows,
        (10, valid_embeddings[10]),
        (470, [3.0] * 3),
    ]
    vectors_df = quantize_embeddings(
        spark.createDataFrame(rows, EMBEDDING_SCHEMA).withColumn("vector", lit("own"))
    )
    result_df = search(
        vectors_df.filter("vec_id % 10 = 0"), vectors_df, shard_rows=70, block_rows=20
    )

    quantized = {
        vec_id: [math.floor(256 * x) for x in vector]
        for vec_id, vector in valid_embeddings.items()
    }
    assert to_sorted_rows(result_df) == to_sorted_rows(
        brute_force_top_k(
            {vec_id: quantized[vec_id] for vec_id in quantized if vec_id % 10 == 0},
            quantized,
            5,
        )
    )


@pytest.mark.parametrize(("n_rows", "n_hits"), [(0, 0), (1, 0), (3, 6)])
def test_returns_all_neighbors_when_fewer_than_k_exist(spark, n_rows, n_hits):
    vectors_df = quantize_embeddings(
        spark.createDataFrame(
            [(vec_id, [-1.0 * vec_id]) for vec_id in range(n_rows)], EMBEDDING_SCHEMA
        )
    )
    assert search(vectors_df, vectors_df).count() == n_hits
