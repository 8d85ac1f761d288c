"""Exact top-k inner-product search with impact-ordered, score-at-a-time indexes."""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    transform,
    xxhash64,
)

from moodwire.llm.arrays import concat_ranges, run_offsets
from moodwire.llm.tasks import ship_library
from moodwire.operators.relational import top_k_per_group
from moodwire.workspace import materialize

_IMPACT_LEVELS = 24
_TERMINATION_CHECKS = 6
_QUERY_BATCH_SIZE = 128
# Cost of rescoring one vector component, relative to reading one posting.
_RESCORING_COST = 4
_COMPONENTS_PER_BATCH = 1 << 20
# Several times the float32 relative error. Score bounds are widened by this so rounding never prunes a true result.
_ROUNDING_TOLERANCE = 2.0**-21


class _SearchStage(NamedTuple):
    """Posting segments between two early-termination checks, with the residual norms and postings left after them."""

    segments: list[tuple[int, np.float32, np.ndarray]]
    unseen_norms: np.ndarray
    postings_left: int


class ImpactIndex:
    """An inverted index of one shard. A segment lists the rows that share a dimension and a quantised impact."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self._ids, self._vectors = ids, vectors
        self.postings_read = 0
        residuals = vectors.astype(float)
        step = max(1.0, math.ceil(np.abs(residuals).max(initial=0) / _IMPACT_LEVELS))
        impacts = np.rint(residuals / step) * step
        rows, dimensions = np.nonzero(impacts)
        impacts = impacts[rows, dimensions]
        order = np.lexsort((dimensions, impacts, -np.abs(impacts)))
        rows, dimensions, impacts = rows[order], dimensions[order], impacts[order]
        offsets = run_offsets(dimensions, impacts)

        self._norms = np.linalg.norm(residuals, axis=1)
        margin = self._norms * (vectors.shape[1] + 8) * _ROUNDING_TOLERANCE
        self._stages = []
        stage_bounds = np.searchsorted(
            offsets, np.linspace(0, len(rows), _TERMINATION_CHECKS + 1)
        )
        for first, last in zip(stage_bounds, stage_bounds[1:]):
            segments = zip(offsets[first:last], offsets[first + 1 : last + 1])
            segments = [
                (dimensions[start], np.float32(impacts[start]), rows[start:end])
                for start, end in segments
            ]
            stage_slice = slice(offsets[first], offsets[last])
            residuals[rows[stage_slice], dimensions[stage_slice]] -= impacts[
                stage_slice
            ]
            residual_norms = (np.linalg.norm(residuals, axis=1) + margin).astype(
                np.float32
            )
            self._stages.append(
                _SearchStage(segments, residual_norms, len(rows) - offsets[last])
            )

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query id, row id and exact score of each query's top ``k`` rows, excluding self-matches."""
        query_idx, row_idx = self._possible_members(
            query_ids, queries, min(k, len(self._ids))
        )
        scores = self._rescore(queries, query_idx, row_idx)
        order = np.lexsort((self._ids[row_idx], -scores, query_idx))
        top_k = order[concat_ranges(0, np.bincount(query_idx)) < k]
        return query_ids[query_idx[top_k]], self._ids[row_idx[top_k]], scores[top_k]

    def _possible_members(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> np.ndarray:
        """Return the (query, row) index pairs that remain top-``k`` candidates after pruning.

        The unread part of a score is at most the query norm times the row's residual norm. A row is pruned if its
        upper bound is below ``k`` exact scores. A query terminates early once rescoring its candidates is cheaper
        than reading the remaining postings.
        """
        query_norms = np.linalg.norm(queries.astype(float), axis=1)
        if query_norms.max() * self._norms.max() >= 2.0**63 * (1 - _ROUNDING_TOLERANCE):
            raise OverflowError(
                "These vectors are so long that their scores may not fit in 64 bits"
            )
        active, candidates = np.arange(len(queries)), []
        partial_scores = np.where(
            self._ids[:, None] == query_ids, np.float32(-np.inf), np.float32(0)
        )
        for stage in self._stages:
            weights = np.ascontiguousarray(queries[active].T, np.float32)
            for dimension, impact, rows in stage.segments:
                partial_scores[rows] += impact * weights[dimension]
                self.postings_read += len(rows) * len(active)

            scores_by_query = np.ascontiguousarray(partial_scores.T)
            top_rows = np.argpartition(scores_by_query, -k)[:, -k:]
            exact_scores = self._rescore(
                queries, np.repeat(active, k), top_rows.ravel()
            ).reshape(-1, k)
            cutoff = np.where(
                self._ids[top_rows] == query_ids[active, None], -(2.0**64), exact_scores
            ).min(axis=1)
            scores_by_query += np.outer(
                query_norms[active].astype(np.float32), stage.unseen_norms
            )
            is_candidate = (
                scores_by_query
                >= (cutoff - np.abs(cutoff) * _ROUNDING_TOLERANCE).astype(np.float32)[
                    :, None
                ]
            )
            rescoring_cost = (
                np.count_nonzero(is_candidate, axis=1)
                * queries.shape[1]
                * _RESCORING_COST
            )
            is_done = (rescoring_cost <= stage.postings_left) | (
                stage.postings_left == 0
            )
            query_idx, row_idx = np.nonzero(is_candidate[is_done])
            candidates.append([active[is_done][query_idx], row_idx])
            active = active[~is_done]
            partial_scores = partial_scores.compress(~is_done, axis=1)
            if not len(active):
                break
        return np.concatenate(candidates, axis=1)

    def _rescore(
        self, queries: np.ndarray, query_idx: np.ndarray, row_idx: np.ndarray
    ) -> np.ndarray:
        n_chunks = len(row_idx) * queries.shape[1] // _COMPONENTS_PER_BATCH + 1
        chunks = zip(
            np.array_split(query_idx, n_chunks), np.array_split(row_idx, n_chunks)
        )
        return np.concatenate(
            [
                np.einsum("ij,ij->i", queries[left], self._vectors[right])
                for left, right in chunks
            ]
        )


def quantize_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return a materialised table of ``vec_id`` and ``vector``, quantising ``embedding`` as floor(``scale`` * x).

    Rows with a null id or embedding, or with a null or non-finite component, are dropped. Duplicate ids keep their
    lexicographically smallest vector.
    """
    is_finite = forall("embedding", lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    vector = transform("embedding", lambda x: floor(x.cast("double") * scale))
    valid_embeddings = embeddings.filter(col("vec_id").isNotNull() & is_finite)
    return materialize(
        valid_embeddings.groupBy("vec_id").agg(F.min(vector).alias("vector")), "vectors"
    )


def search(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    shard_rows: int = 8192,
    block_rows: int = 32_768,
) -> DataFrame:
    """Return each query's top ``k`` vectors by inner product as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have the output schema of ``quantize_embeddings``. Vectors are hash-partitioned by id into shards of
    about ``shard_rows`` and queries into blocks of about ``block_rows``, so duplicate vectors cause no skew. Each task
    indexes one shard, which is far cheaper than searching it, runs one block of queries against it, and emits at most
    ``k`` rows per query.

    The result is exact. Self-matches are excluded, ties go to the smaller id, and a query with fewer than ``k``
    candidates returns all of them. Shorter vectors are zero-padded. If either input is empty, so is the result.
    """
    if k < 1:
        raise ValueError("k must be positive")
    ship_library(vectors.sparkSession)
    n_shards = vectors.count() // shard_rows + 1
    n_blocks = queries.count() // block_rows + 1

    def assign_tiles(
        df: DataFrame, hash_col: str, n_buckets: int, replica_col: str, n_replicas: int
    ) -> DataFrame:
        return df.select(
            col("vec_id").cast("bigint"),
            "vector",
            lit(hash_col == "block").alias("is_query"),
            pmod(xxhash64("vec_id"), lit(n_buckets)).alias(hash_col),
            explode(sequence(lit(0), lit(n_replicas - 1))).alias(replica_col),
        )

    def search_tile(tile: pa.Table) -> pa.Table:
        ids = tile["vec_id"].to_numpy()
        is_query = tile["is_query"].to_numpy()
        matrix = _to_matrix(tile["vector"])
        hits = [np.zeros((3, 0), np.int64)]
        if is_query.any() and not is_query.all():
            index = ImpactIndex(ids[~is_query], matrix[~is_query])
            query_rows = np.flatnonzero(is_query)
            for batch_rows in np.array_split(
                query_rows, math.ceil(len(query_rows) / _QUERY_BATCH_SIZE)
            ):
                hits.append(index.search(ids[batch_rows], matrix[batch_rows], k))
        return pa.table(
            list(np.concatenate(hits, axis=1)), ["query_id", "vec_id", "score"]
        )

    tiles = assign_tiles(vectors, "shard", n_shards, "block", n_blocks)
    tiles = tiles.unionByName(
        assign_tiles(queries, "block", n_blocks, "shard", n_shards)
    )
    hits = tiles.groupBy("shard", "block").applyInArrow(
        search_tile, "query_id bigint, vec_id bigint, score bigint"
    )
    ranked = top_k_per_group(hits, ["query_id"], [desc("score"), "vec_id"], k)
    return ranked.select("query_id", col("place").alias("rank"), "vec_id", "score")


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max()), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix
