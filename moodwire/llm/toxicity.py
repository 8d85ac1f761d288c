"""A sparse toxicity classifier over hashed word n-grams and skip-grams, trained by FTRL-proximal."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from moodwire.llm.arrays import (
    alphanumeric,
    combine_hashes,
    hash_words,
    run_offsets,
    slices_by_bytes,
)
from moodwire.llm.frames import bounded_sample, materialize_for_join, to_valid_utf8
from moodwire.llm.ftrl import FtrlOptimizer, sigmoid
from moodwire.llm.tasks import (
    SLICE_BYTES,
    Batches,
    map_batches,
    map_texts,
    release_memory,
)
from moodwire.workspace import cached

# Token distances for word-pair features: 1 produces bigrams, larger values produce skip-grams.
_SKIP_GRAM_DISTANCES = (1, 2, 3)
# Prefix lengths for truncation stemming, so that learned weights generalize across a word's inflections.
_STEM_BYTES = (4, 6, 8)
_BIAS_INDEX = 0
# Label-neutral pseudo-count that smooths log-count ratios towards zero.
_PRIOR_EXAMPLES = 20
_N_BLOCKS = 64


def hash_ngram_features(
    texts: pa.Array, bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield arrays of row indices and hashed feature indices (below ``2 ** bits``), one feature type at a time.

    Words and stems use the lower half of the hash space to avoid collisions with the far more numerous word pairs.
    """
    words = hash_words(texts, alphanumeric)
    rows, shift = words.rows(), np.uint64(65 - bits)
    yield np.arange(len(texts)), np.full(len(texts), _BIAS_INDEX)
    yield rows, (words.hashes >> shift).view(np.int64)
    for stemmed, stems in map(words.stems, _STEM_BYTES):
        yield rows[stemmed], (stems >> shift).view(np.int64)
    for distance in _SKIP_GRAM_DISTANCES:
        pair_hashes = combine_hashes(
            words.hashes[:-distance] + np.uint64(distance), words.hashes[distance:]
        )
        same_text = rows[:-distance] == rows[distance:]
        yield rows[distance:][same_text], (pair_hashes[same_text] >> shift).view(
            np.int64
        ) + (1 << bits - 1)


def _deduplicate_features(
    features: Iterator[tuple[np.ndarray, np.ndarray]], bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row, feature index) pairs in sorted order, as two parallel arrays."""
    keys = np.sort(
        np.concatenate([rows << bits | indices for rows, indices in features])
    )
    keys = keys[run_offsets(keys)[:-1]]
    return keys >> bits, keys & (1 << bits) - 1


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse linear model over ``2 ** bits`` features: non-zero ``weights`` and their indices, ``coordinates``."""

    bits: int
    coordinates: np.ndarray
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic. Repeated features count only once per text."""
        has_weight = np.zeros(1 << self.bits, bool)
        has_weight[self.coordinates] = True
        features = (
            (rows, idx, has_weight[idx])
            for rows, idx in hash_ngram_features(texts, self.bits)
        )
        rows, indices = _deduplicate_features(
            ((rows[mask], idx[mask]) for rows, idx, mask in features), self.bits
        )
        return sigmoid(
            np.bincount(
                rows,
                self.weights[np.searchsorted(self.coordinates, indices)],
                len(texts),
            )
        )

    def score(self, text: Column | str) -> Column:
        """Apply ``predict`` to a text column without truncation. Null and empty texts get the bias-only score."""
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)
        return map_texts(
            text, lambda texts: pa.array(broadcast_model.value.predict(texts)), "double"
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    shard_examples: int = 10_000,
    epochs: int = 3,
    bits: int = 21,
    optimiser: FtrlOptimizer = FtrlOptimizer(),
) -> ToxicityModel:
    """Train a toxicity classifier on ``docs`` and ``labels`` (``doc_id``, ``toxic``), where 1 means toxic.

    At most ``max_examples`` labels are sampled by id hash, then partitioned into shards of about ``shard_examples``
    rows. In each epoch, every shard runs FTRL from the same broadcast state, and Spark averages the updates.
    Binary features are scaled by their absolute log-count ratio (Wang and Manning, ACL 2012), so that a rare insult
    is learned faster than the noise in common words. This scaling is folded into the model's weights.

    Labels with a null id, a null value or no matching document are ignored. Duplicate ids are resolved by taking the
    maximum label and the maximum text. With no training examples, every text scores 0.5.
    """
    labels = labels.select("doc_id", col("toxic").cast("boolean").cast("int")).dropna()
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    labels = materialize_for_join(
        bounded_sample(labels, max_examples, xxhash64("doc_id")), "labels"
    )
    examples = (
        docs.select("doc_id", "text")
        .join(labels, "doc_id")
        .repartition(max(1, -(-labels.count() // shard_examples)), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max(to_valid_utf8("text")).alias("text"))
        .sortWithinPartitions(xxhash64("doc_id", "toxic"))
    )
    with cached(examples.select("text", "toxic")) as examples:
        model = _fit(examples, epochs, bits, optimiser)
    release_memory()
    return model


def _fit(
    examples: DataFrame, epochs: int, bits: int, optimiser: FtrlOptimizer
) -> ToxicityModel:
    """Fit the model, updating two dense arrays in place, block by block, to avoid full-size temporary copies."""
    state = np.zeros((1 << bits, 2), np.float32)
    values = np.zeros(1 << bits, np.float32)
    blocks = list(zip(np.split(state, _N_BLOCKS), np.split(values, _N_BLOCKS)))
    if _accumulate_shards(state, examples, partial(_count_by_label, bits)):
        class_priors = (state[_BIAS_INDEX] + 1) / (state[_BIAS_INDEX] + 1).sum()
        for counts, ratios in blocks:
            ratios[:], counts[:] = _log_count_ratios(counts, class_priors), 0
        values[_BIAS_INDEX] = 1
        for _ in range(epochs):
            broadcast_blocks = examples.sparkSession.sparkContext.broadcast(blocks)
            _accumulate_shards(
                state,
                examples,
                partial(_run_epoch, bits, optimiser, broadcast_blocks),
                mean=True,
            )
            broadcast_blocks.destroy()
    for state_block, value_block in blocks:
        value_block *= optimiser.weights(state_block)
    return ToxicityModel(bits, np.flatnonzero(values), values[values != 0])


def _iter_examples(batches: Batches, bits: int) -> Iterator[tuple[np.ndarray, int]]:
    """Yield the distinct feature indices of each row's ``text``, with its ``toxic`` label."""
    for batch in batches:
        for chunk in slices_by_bytes(batch["text"], SLICE_BYTES):
            rows, features = _deduplicate_features(
                hash_ngram_features(batch["text"][chunk], bits), bits
            )
            yield from zip(
                np.split(features, run_offsets(rows)[1:-1]),
                batch["toxic"][chunk].to_pylist(),
            )


def _count_by_label(bits: int, batches: Batches) -> np.ndarray:
    counts = np.zeros((1 << bits, 2), np.float32)
    for features, label in _iter_examples(batches, bits):
        counts[features, label] += 1
    return counts


def _log_count_ratios(counts: np.ndarray, class_priors: np.ndarray) -> np.ndarray:
    """Return each feature's smoothed, absolute log-count ratio between the two classes."""
    clean, toxic = (counts / class_priors + _PRIOR_EXAMPLES).T
    return np.abs(np.log(toxic / clean))


def _run_epoch(
    bits: int, optimiser: FtrlOptimizer, shared: Broadcast, batches: Batches
) -> np.ndarray:
    """Run one FTRL pass over a shard and return the delta from the broadcast state."""
    state, values = map(np.concatenate, zip(*shared.value))
    for features, label in _iter_examples(batches, bits):
        optimiser.learn(state, features, values[features], label)
    for block, (initial_block, _) in zip(np.split(state, _N_BLOCKS), shared.value):
        block -= initial_block
    return state


def _accumulate_shards(
    target: np.ndarray,
    examples: DataFrame,
    shard_fn: Callable[[Batches], np.ndarray],
    mean: bool = False,
) -> bool:
    """Add the sum or mean of ``shard_fn`` over all shards to ``target``. Return whether any shard has rows.

    The arrays are split into blocks, which Spark reduces in parallel. Only non-zero values are shuffled, so their
    volume scales with the number of examples rather than the number of shards.
    """

    def map_shard(batches: Batches) -> Iterator[dict]:
        if first_batch := next(batches, None):
            blocks = shard_fn(chain([first_batch], batches)).reshape(_N_BLOCKS, -1)
            yield {
                "block": np.arange(_N_BLOCKS),
                "cells": list(map(_pack_sparse, blocks)),
            }

    def reduce_block(group: pa.Table) -> pa.Table:
        total = sum(_unpack_sparse(cells.as_py(), size) for cells in group["cells"])
        return pa.table(
            {
                "block": group["block"][:1],
                "cells": [_pack_sparse(total / len(group) if mean else total)],
            }
        )

    schema = "block bigint, cells binary"
    size = target.size // _N_BLOCKS
    rows = (
        map_batches(examples, map_shard, schema)
        .groupBy("block")
        .applyInArrow(reduce_block, schema)
        .collect()
    )
    for row in rows:
        target.reshape(_N_BLOCKS, size)[row.block] += _unpack_sparse(row.cells, size)
    return bool(rows)


def _pack_sparse(cells: np.ndarray) -> bytes:
    """Serialize an array as a bitmap of its non-zero positions, followed by the non-zero values."""
    return np.packbits(cells != 0).tobytes() + cells[cells != 0].astype("<f4").tobytes()


def _unpack_sparse(packed: bytes, size: int) -> np.ndarray:
    cells = np.zeros(size)
    is_set = np.unpackbits(np.frombuffer(packed, np.uint8), count=size).view(bool)
    cells[is_set] = np.frombuffer(packed, "<f4", offset=math.ceil(size / 8))
    return cells


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``score``, computed from the text alone, and ``predicted``: 1 if ``score >= threshold``, else 0."""
    scored = docs.withColumn("score", model.score("text"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged. A model with no weights keeps every row."""
    return docs.filter(model.score("text") < threshold) if len(model.weights) else docs
