"""Connected components within groups of any size, computed without materialising all pairs."""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from moodwire.llm.arrays import run_offsets
from moodwire.llm.tasks import Batches, map_batches
from moodwire.operators.relational import join_dimension
from moodwire.workspace import materialize

# Takes the payloads and offsets of several tiles and returns, per row, the lowest row index in its component.
FindRoots = Callable[[pa.Array, np.ndarray], np.ndarray]

_TILE_KEYS = ["group", "block", "stray_block"]


class LinkResult(NamedTuple):
    # Edges from ``node`` to a lower ``root``.
    edges: DataFrame
    # Each ``node`` of the oversized groups left unresolved, with its group's ``anchor``; None if there are none.
    crowded: DataFrame | None


def link_within_groups(
    members: DataFrame,
    payloads: DataFrame,
    find_roots: FindRoots,
    block_cost: int,
    max_unmatched_blocks: float = math.inf,
) -> LinkResult:
    """Return edges with the same connected components as an all-pairs comparison within each group.

    ``members`` has ``group``, ``node`` and ``cost``; ``payloads`` has one ``payload`` per ``node``. Tasks compare
    tiles of about ``block_cost`` and emit at most one edge per member.

    Each group is hash-partitioned into blocks. A tile is one block plus the group's lowest node, its anchor. Members
    connected to the anchor need no further comparison with each other, so a huge group of near duplicates is resolved
    in linear time. Only the unmatched members are then compared with every block of their group. If they fill more
    than ``max_unmatched_blocks``, that would be quadratic, so the group is returned in ``crowded`` for the caller to
    split another way.
    """
    groups = (
        members.groupBy("group")
        .agg(
            F.min("node").alias("anchor"),
            _n_blocks(block_cost).alias("n_blocks"),
            count("*").alias("n_members"),
        )
        .filter("n_members > 1")
    )
    tiles = (
        join_dimension(members, groups, ["group"])
        .join(payloads, "node")
        .withColumn(
            "block", _explode_blocks("n_blocks", every=col("node") == col("anchor"))
        )
        .withColumn("stray_block", lit(0))
    )
    tile_roots = materialize(
        _find_tile_roots(tiles, find_roots).filter("node != root OR n_blocks > 1"),
        "links",
    )
    edges = tile_roots.filter("node != root").select("node", "root")
    split_members = tile_roots.filter("n_blocks > 1 AND node != anchor")
    unmatched = split_members.filter("root != anchor")
    if unmatched.isEmpty():
        return LinkResult(edges, None)

    unmatched_block_counts = unmatched.groupBy("group").agg(
        _n_blocks(block_cost).alias("n_stray_blocks")
    )
    is_oversized = col("n_stray_blocks") > max_unmatched_blocks
    tiles = (
        join_dimension(
            split_members, unmatched_block_counts.filter(~is_oversized), ["group"]
        )
        .join(payloads, "node")
        .withColumn(
            "as_stray",
            expr("explode(IF(root = anchor, array(false), array(false, true)))"),
        )
        .withColumn("block", _explode_blocks("n_blocks", every=col("as_stray")))
        .withColumn(
            "stray_block", _explode_blocks("n_stray_blocks", every=~col("as_stray"))
        )
    )
    edges = edges.union(
        _find_tile_roots(tiles, find_roots)
        .filter("node != root")
        .select("node", "root")
    )
    oversized = unmatched_block_counts.filter(is_oversized)
    return LinkResult(
        edges,
        (
            join_dimension(split_members, oversized, ["group"]).select("node", "anchor")
            if oversized.count()
            else None
        ),
    )


def assign_component_groups(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in the edges with the root of its connected component as ``group``."""
    return (
        find_component_roots(edges)
        .selectExpr("root AS `group`", "explode(array(node, root)) AS node")
        .distinct()
    )


def _n_blocks(block_cost: int) -> Column:
    return least(ceil(F.sum("cost") / block_cost), count("*"))


def _explode_blocks(n_blocks_col: str, every: Column) -> Column:
    """Assign each row to its node's hash block, or replicate it to all blocks where ``every`` is true."""
    hash_block = array(pmod(xxhash64("node"), n_blocks_col))
    return explode(
        when(every, sequence(lit(0), col(n_blocks_col) - 1)).otherwise(hash_block)
    )


def _find_tile_roots(tiles: DataFrame, find_roots: FindRoots) -> DataFrame:
    """Add a ``root`` column holding the lowest node that each row is connected to within its tile."""
    passthrough_cols = ["group", "node", "cost", "anchor", "n_blocks"]

    def compare_tiles(batches: Batches) -> Iterator[dict]:
        for batch, offsets in _rebatch_by_tile(batches):
            roots = batch["node"].take(find_roots(batch["payload"], offsets))
            yield {name: batch[name] for name in passthrough_cols} | {"root": roots}

    tiles = tiles.select(*dict.fromkeys([*_TILE_KEYS, *passthrough_cols, "payload"]))
    sorted_tiles = tiles.repartition(*_TILE_KEYS).sortWithinPartitions(
        *_TILE_KEYS, "node"
    )
    return map_batches(
        sorted_tiles,
        compare_tiles,
        ", ".join(f"`{name}` bigint" for name in [*passthrough_cols, "root"]),
    )


def _rebatch_by_tile(batches: Batches) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches aligned to tile boundaries, each with its tile offsets."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        offsets = run_offsets(*[rows[name].to_numpy() for name in _TILE_KEYS])
        pending = [rows[offsets[-2] :]]
        if len(offsets) > 2:
            yield rows[: offsets[-2]], offsets[:-1]
    for rows in pending:
        yield rows, np.array([0, len(rows)])


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with the lowest node of its connected component as ``root``.

    Edges must point to lower nodes, and roots get no row of their own. Large-star and small-star steps alternate until
    the edges form stars (Kiveris et al., SoCC 2014). Edges from ``link_within_groups`` are already close to that, so
    one or two steps are usually enough.
    """
    while True:
        edges = materialize(edges.distinct(), "links")
        endpoints = edges.selectExpr(
            "stack(2, node, true, root, false) AS (node, is_leaf)"
        )
        star_violations = endpoints.groupBy("node").agg(
            (bool_or("is_leaf") & (count("*") > 1)).alias("tangled")
        )
        if not star_violations.filter("tangled").count():
            return edges
        large_star_edges = join_dimension(
            edges, _min_root_per_node(edges).toDF("root", "lowest"), ["root"], "left"
        )
        large_star_edges = materialize(
            large_star_edges.select("node", least("root", "lowest").alias("root")),
            "links",
        )
        edges = join_dimension(
            large_star_edges, _min_root_per_node(large_star_edges), ["node"]
        )
        edges = edges.selectExpr(
            "IF(root = lowest, node, root) AS node", "lowest AS root"
        )


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))
