"""Iterative graph algorithms on edge lists with the columns ``src`` and ``dst``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from moodwire.operators.relational import join_dimension
from moodwire.workspace import iterate, materialize, pinned

EDGES_PER_SALT = 100_000
_DANGLING_NODE_ID = -1


def pagerank(
    edges: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    edges_per_salt: int = EDGES_PER_SALT,
) -> DataFrame:
    """Compute each ``node``'s ``rank`` over a fixed number of iterations. Edges must have a positive ``weight``.

    Dangling nodes (no outgoing edges) distribute their rank evenly, so ranks sum to 1. The edges are partitioned once
    and never reshuffled. Edges of high-degree sources are salted, and the source's rank is replicated to each salt.
    """
    edges = materialize(edges, "edges")
    endpoints = edges.selectExpr("src AS node", "weight").union(
        edges.selectExpr("dst", "NULL")
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("weight").alias("out_weight"), count("weight").alias("n_out")
    )
    node_columns = {
        "id": monotonically_increasing_id(),
        "n_salts": ceil(col("n_out") / edges_per_salt),
    }
    nodes = materialize(degrees.withColumns(node_columns), "nodes")
    n_nodes, n_dangling = nodes.selectExpr("count(*)", "count_if(n_out = 0)").first()
    if not n_nodes:
        return nodes.select("node", lit(0.0).alias("rank"))

    n_virtual_salts = n_nodes // edges_per_salt + 1
    virtual_node = [
        lit(_DANGLING_NODE_ID),
        lit(n_virtual_salts),
        lit(n_dangling / n_nodes),
    ]
    initial_ranks = nodes.select("id", "n_salts", lit(1 / n_nodes).alias("rank"))
    initial_ranks = materialize(
        initial_ranks.union(edges.sparkSession.range(0, 1, 1, 1).select(*virtual_node)),
        "ranks",
    )
    teleport_ranks = initial_ranks.withColumn("rank", col("rank") * (1 - damping))

    with pinned(
        _build_transitions(edges, nodes, n_nodes, n_virtual_salts),
        ["id", "salt"],
        "transitions",
    ) as transitions:

        def update_ranks(ranks: DataFrame) -> DataFrame:
            salted_ranks = ranks.selectExpr(
                "id",
                "rank",
                "explode(IF(n_salts > 0, sequence(0, n_salts - 1), NULL)) AS salt",
            )
            messages = transitions.join(salted_ranks.hint("merge"), ["id", "salt"])
            contributions = teleport_ranks.union(
                messages.select("dst", lit(0), expr("rank * share") * damping)
            )
            return contributions.groupBy("id").agg(
                F.max("n_salts").alias("n_salts"), F.sum("rank").alias("rank")
            )

        return (
            iterate(initial_ranks, update_ranks, iterations, "ranks")
            .join(nodes, "id")
            .select("node", "rank")
        )


def _build_transitions(
    edges: DataFrame, nodes: DataFrame, n_nodes: int, n_virtual_salts: int
) -> DataFrame:
    """Build the transition matrix: the ``share`` of rank that each node ``id`` sends to ``dst``, with its ``salt``.

    A virtual node receives a copy of every contribution to a dangling node and distributes its rank evenly to all
    nodes. It therefore holds the total dangling rank, which avoids a separate aggregation in each iteration.
    """
    sources = nodes.selectExpr("node AS src", "id", "n_salts", "out_weight")
    targets = nodes.selectExpr(
        "node AS dst",
        f"IF(n_salts = 0, array(id, {_DANGLING_NODE_ID}), array(id)) AS receivers",
    )
    edge_transitions = join_dimension(
        join_dimension(edges, sources, ["src"]), targets, ["dst"]
    ).selectExpr("id", "n_salts", "receivers", "weight / out_weight AS share")
    virtual_transitions = targets.select(
        lit(_DANGLING_NODE_ID), lit(n_virtual_salts), "receivers", lit(1 / n_nodes)
    )
    return (
        edge_transitions.union(virtual_transitions)
        .withColumn("dst", explode("receivers"))
        .groupBy("id", expr("pmod(xxhash64(dst), n_salts) AS salt"), "dst")
        .agg(F.sum("share").alias("share"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of an undirected graph with its ``component``, identified by one of its members.

    Each iteration rehashes the nodes and merges every node into its neighbour with the lowest hash. This removes a
    constant fraction of the nodes regardless of topology, so even a long chain converges in O(log n)
    iterations (randomised contraction: Bögeholz, Brand and Todor, ICDE 2020).
    """
    mappings = []
    edges = materialize(edges.select("src", "dst"), "edges")
    while not mappings or not edges.isEmpty():
        priority = struct(xxhash64("neighbour", lit(len(mappings))), "neighbour")
        mapping = (
            edges.selectExpr(
                "stack(4, src, src, src, dst, dst, src, dst, dst) AS (node, neighbour)"
            )
            .groupBy("node")
            .agg(F.min(priority)["neighbour"].alias("component"))
        )
        mappings.append(mapping)
        relabelled = join_dimension(
            join_dimension(edges, mapping.toDF("src", "a"), ["src"]),
            mapping.toDF("dst", "b"),
            ["dst"],
        )
        contracted = (
            relabelled.filter("a != b")
            .selectExpr("least(a, b) AS src", "greatest(a, b) AS dst")
            .distinct()
        )
        edges = materialize(contracted, "edges")

    components = mappings.pop()
    for mapping in reversed(mappings):
        resolved = join_dimension(
            mapping, components.toDF("component", "final"), ["component"], "left"
        )
        components = resolved.selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return components


def label_propagation(edges: DataFrame, iterations: int = 6) -> DataFrame:
    """Assign each ``node`` a ``community`` by label propagation, using node ids as labels.

    Every edge must be listed in both directions, with an integer ``weight`` so that ties are exact. In each
    iteration a node adopts the label with the highest total weight among its neighbours. A self-loop with the
    node's maximum edge weight prevents two nodes from swapping labels indefinitely.
    """
    self_loops = (
        edges.groupBy("src")
        .agg(F.max("weight").alias("weight"))
        .withColumn("dst", col("src"))
    )
    all_edges = materialize(
        edges.select("src", "dst", "weight").unionByName(self_loops), "edges"
    )

    def update_labels(labels: DataFrame) -> DataFrame:
        votes = join_dimension(
            all_edges, labels.toDF("src", "community"), ["src"]
        ).groupBy("dst", "community")
        votes = votes.agg(F.sum("weight").alias("weight"))
        return (
            votes.groupBy("dst")
            .agg(F.max(struct("weight", "community"))["community"])
            .toDF("node", "community")
        )

    initial_labels = all_edges.filter("src = dst").selectExpr(
        "src AS node", "src AS community"
    )
    return iterate(initial_labels, update_labels, iterations, "labels", cut_every=3)


def with_communities(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Add each edge's source community as ``community`` and its destination community as ``other``."""
    return join_dimension(
        join_dimension(edges, labels.toDF("src", "community"), ["src"]),
        labels.toDF("dst", "other"),
        ["dst"],
    )


def merge_weak_communities(
    edges: DataFrame, labels: DataFrame, min_share: float
) -> DataFrame:
    """Merge each weak community into the strong community with which it shares the most edge ``weight``.

    A strong community has at least ``min_share`` of the total intra-community weight. Nodes of a weak community
    with no edge to a strong one are dropped.
    """
    community_edges = (
        with_communities(edges, labels)
        .groupBy("community", "other")
        .agg(F.sum("weight").alias("weight"))
    )
    community_edges = materialize(community_edges, "ties")
    internal_weights = community_edges.filter("community = other")
    strong_communities = internal_weights.filter(
        col("weight") >= min_share * internal_weights.agg(F.sum("weight")).scalar()
    )
    merge_targets = (
        join_dimension(
            community_edges, strong_communities.select("other"), ["other"], "left_semi"
        )
        .groupBy("community")
        .agg(
            F.max(struct(expr("community = other"), "weight", "other"))["other"].alias(
                "home"
            )
        )
    )
    return materialize(
        join_dimension(labels, merge_targets, ["community"]).selectExpr(
            "node", "home AS community"
        ),
        "labels",
    )
