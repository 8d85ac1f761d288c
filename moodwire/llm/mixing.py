"""Temperature mixing: flatten the sources' token shares, then sample each source's budget in permuted blocks."""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    expr,
    greatest,
    lit,
    pmod,
    try_divide,
    xxhash64,
)

from moodwire.llm.frames import materialize_for_join, unwrap_rows, wrap_rows
from moodwire.llm.numerics import bisect_boundary
from moodwire.operators.relational import accumulate, join_dimension
from moodwire.workspace import materialize

_POSITION_RANGE = 1 << 62
_RANGES_PER_EPOCH = 256


@dataclass(frozen=True)
class MixTarget:
    """The token budget, entropy target and epoch limit of a mixture."""

    # Tokens to sample, as a multiple of the corpus token count.
    budget: float = 1.0
    # Target entropy of the weights, as a fraction of the entropy of uniform weights.
    entropy: float = 0.99
    # Maximum number of passes over a source. Takes precedence over the entropy target.
    max_epochs: float = 4.0

    def __post_init__(self):
        if not (0 < self.budget <= self.max_epochs and 0 <= self.entropy <= 1):
            raise ValueError(
                "The budget must be positive and at most max_epochs, and the entropy between 0 and 1"
            )


def solve_exponent(
    token_totals: np.ndarray, n_sources: np.ndarray, target: MixTarget
) -> float:
    """Solve for the token share exponent in [0, 1], given the number of sources with each positive token total.

    Returns the largest exponent that reaches the target entropy, increased if necessary to keep the smallest source
    within ``max_epochs``.
    """

    def compute_weights(exponent: float) -> np.ndarray:
        powers = (token_totals / token_totals.max()) ** exponent
        return powers / (n_sources @ powers)

    def meets_entropy_target(exponent: float) -> bool:
        entropy = -n_sources @ (
            compute_weights(exponent) * np.log(compute_weights(exponent))
        )
        return entropy >= target.entropy * math.log(n_sources.sum())

    def within_epoch_limit(exponent: float) -> bool:
        return (compute_weights(exponent) / token_totals).max() * target.budget * (
            n_sources @ token_totals
        ) <= target.max_epochs

    if n_sources.sum() < 2:
        return 1.0
    return bisect_boundary(
        within_epoch_limit, 1.0, bisect_boundary(meets_entropy_target, 0.0, 1.0)
    )


@dataclass(frozen=True)
class Mixture:
    """A sampling plan. Its tables are materialised, so it can be applied more than once."""

    exponent: float
    seed: int
    # Per input row: doc_id, source and n_tokens.
    sizes: DataFrame
    # Per source that has tokens: source_id (the hash of its name), source_tokens, weight, budget and n_blocks.
    sources: DataFrame
    # Per sampled block and epoch: source_id, block, epoch, position, and the last_key sampled if it is truncated.
    draws: DataFrame

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return each row once per time it is sampled, with its ``epoch``, source ``weight`` and ``position``.

        Positions range from 0 to 1. Sorting by position interleaves the sources in proportion to their weights.
        """
        return unwrap_rows(
            self._drawn(docs),
            {name: col(name) for name in ("epoch", "weight", "position")},
        )

    def interleave(self, docs: DataFrame) -> DataFrame:
        """Return each row, unchanged, once per time it is sampled, ordered by position."""
        return unwrap_rows(self._drawn(docs).orderBy("position", "key"))

    def _drawn(self, docs: DataFrame) -> DataFrame:
        rows = _with_blocks(wrap_rows(docs, **_sampling_keys(self.seed)), self.sources)
        return join_dimension(rows, self.draws, ["source_id", "block"]).filter(
            "last_key IS NULL OR key <= last_key"
        )


def plan_mixture(
    docs: DataFrame,
    token_count: Column,
    target: MixTarget = MixTarget(),
    block_tokens: int = 16_384,
    seed: int = 0,
) -> Mixture:
    """Weight the sources by a power of their token shares, and sample documents to match those weights.

    ``token_count`` gives the size of each row. A source's documents are hashed into blocks of about ``block_tokens``.
    Each epoch reads the blocks in a new permutation until the source's budget is reached. The budget is met to within
    one document and never exceeded. Only sizes are shuffled, and a hot source is spread across tasks like any other.
    The bisection uses one row per distinct source total, so fewer than sqrt(2 * total tokens) rows are collected.

    Rows with a null source are treated as one source. A null or negative size counts as 0; such rows are sampled with
    their block, and a source with no tokens is never sampled. Rows of a source with the same id, or a null id, are
    sampled together. Empty input gives an empty mixture.
    """
    n_tokens = greatest(token_count.cast("bigint"), lit(0)).alias("n_tokens")
    sizes = materialize(docs.select("doc_id", "source", n_tokens), "sizes")
    keyed_sizes = sizes.withColumns(_sampling_keys(seed))
    totals = keyed_sizes.groupBy("source_id").agg(
        F.sum("n_tokens").alias("source_tokens")
    )
    totals = materialize_for_join(totals.filter("source_tokens > 0"), "sources")

    histogram = (
        totals.groupBy("source_tokens").count().toArrow().sort_by("source_tokens")
    )
    source_tokens, n_sources = (
        column.to_numpy().astype(float) for column in histogram.columns
    )
    exponent = solve_exponent(source_tokens, n_sources, target)
    weight = try_divide(
        F.pow("source_tokens", lit(exponent)),
        lit(float(n_sources @ source_tokens**exponent)),
    )
    sources = totals.withColumns(
        {
            "weight": weight,
            "budget": F.round(
                weight * target.budget * float(n_sources @ source_tokens)
            ).cast("bigint"),
            "n_blocks": ceil(col("source_tokens") / block_tokens),
        }
    )
    block_assignments = _with_blocks(keyed_sizes, sources.filter("budget > 0"))
    return Mixture(
        exponent,
        seed,
        sizes,
        sources,
        materialize_for_join(_sample_blocks(block_assignments, seed), "draws"),
    )


def _sampling_keys(seed: int) -> dict[str, Column]:
    """Return a fixed-width source id and the hash key that determines a row's block and its order within it."""
    return {"source_id": xxhash64("source"), "key": xxhash64(lit(seed), "doc_id")}


def _with_blocks(df: DataFrame, sources: DataFrame) -> DataFrame:
    return join_dimension(df, sources, ["source_id"]).withColumn(
        "block", pmod("key", "n_blocks")
    )


def _sample_blocks(block_assignments: DataFrame, seed: int) -> DataFrame:
    """Select each source's blocks in permuted order up to its budget, truncating the block that exceeds it."""
    permuted_blocks = (
        block_assignments.groupBy("source_id", "source_tokens", "budget", "block")
        .agg(F.sum("n_tokens").alias("block_tokens"))
        .withColumn(
            "epoch", expr("explode(sequence(0, int((budget - 1) DIV source_tokens)))")
        )
        .withColumn(
            "place",
            pmod(
                xxhash64(lit(seed), "source_id", "epoch", "block"), lit(_POSITION_RANGE)
            ),
        )
        .withColumn("so_far", col("block_tokens"))
    )
    running_totals = accumulate(
        permuted_blocks,
        ["source_id", "epoch"],
        "place",
        _POSITION_RANGE // _RANGES_PER_EPOCH,
        {"so_far": F.sum},
    )
    running_totals = running_totals.withColumn(
        "room", expr("budget - epoch * source_tokens - so_far + block_tokens")
    )
    midpoint = expr("(budget - room + least(room, block_tokens) / 2) / budget").alias(
        "position"
    )
    selected_blocks = running_totals.filter("room >= 0").select(
        "source_id", "block", "epoch", midpoint, "room", "block_tokens"
    )
    selected_blocks = materialize(selected_blocks, "blocks")

    sample_keys = ["source_id", "block", "epoch", "position"]
    truncated_blocks = (
        join_dimension(
            block_assignments,
            selected_blocks.filter("room < block_tokens"),
            ["source_id", "block"],
        )
        .groupBy(*sample_keys, "room", "key")
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .withColumn(
            "so_far",
            F.sum("n_tokens").over(Window.partitionBy(*sample_keys).orderBy("key")),
        )
        .filter("so_far <= room")
        .groupBy(*sample_keys)
        .agg(F.max("key").alias("last_key"))
    )
    return (
        selected_blocks.filter("room >= block_tokens")
        .select(*sample_keys)
        .unionByName(truncated_blocks, allowMissingColumns=True)
    )
