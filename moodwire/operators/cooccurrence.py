"""Co-occurrence counts for items in the same row, such as a tweet's tags or topics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    nvl2,
    sequence,
    size,
    sort_array,
    xxhash64,
)

from moodwire.operators.relational import join_dimension
from moodwire.workspace import materialize

WIDE_SET_THRESHOLD = 256


class ItemSets:
    """The deduplicated non-empty item sets of an array column, with a row count for each.

    ``table`` has ``set_id``, the sorted ``items`` and ``n_rows``, so downstream steps process each distinct set only
    once. The arrays must not contain duplicates or nulls. Each row of ``df`` counts as ``weight`` rows.
    """

    def __init__(
        self,
        df: DataFrame,
        items: Column,
        wide_set: int = WIDE_SET_THRESHOLD,
        weight: Column | int = 1,
    ):
        # Filter empty sets by count: a predicate on the items would be pushed down and evaluate them twice.
        item_sets = (
            df.select(sort_array(items).alias("items"), lit(weight).alias("weight"))
            .groupBy("items")
            .agg(expr("sum(weight) FILTER (WHERE size(items) > 0) AS n_rows"))
            .filter("n_rows > 0")
            .withColumn("set_id", monotonically_increasing_id())
        )
        self.table = materialize(item_sets, "item-sets")
        self._wide_set = wide_set

    def members(self) -> DataFrame:
        """Explode the sets into one row per item, with ``set_id``, ``set_size``, ``n_rows`` and ``item``."""
        return self.table.selectExpr(
            "set_id", "size(items) AS set_size", "n_rows", "explode(items) AS item"
        )

    def item_counts(self) -> DataFrame:
        """Return each ``item`` with ``n``, the number of rows that contain it."""
        return self.members().groupBy("item").agg(F.sum("n_rows").alias("n"))

    def twins(self, min_rows: int) -> DataFrame:
        """Map each ``item`` in at least ``min_rows`` rows to ``first``, the smallest item in exactly the same rows.

        Items are compared by a 128-bit hash of their set ids, so their rows never have to be collected.
        """
        hash_parts = [bit_xor(xxhash64(lit(seed), "set_id")) for seed in (0, 1)]
        signatures = (
            self.members()
            .groupBy("item")
            .agg(F.sum("n_rows").alias("n"), array(hash_parts).alias("home"))
        )
        signatures = signatures.filter(col("n") >= min_rows)
        representatives = signatures.groupBy("home").agg(F.min("item").alias("first"))
        return materialize(
            join_dimension(signatures, representatives, ["home"]).select(
                "item", "first"
            ),
            "twins",
        )

    def restricted_to(self, allowed_items: DataFrame) -> "ItemSets":
        """Return new item sets containing only the items in the ``item`` column of ``allowed_items``."""
        members = join_dimension(self.members(), allowed_items, ["item"], "left_semi")
        filtered_sets = members.groupBy("set_id", "n_rows").agg(
            collect_list("item").alias("items")
        )
        return ItemSets(
            filtered_sets, col("items"), self._wide_set, weight=col("n_rows")
        )

    def n_rows(self) -> Column:
        """Return the number of rows with at least one item, as a scalar subquery."""
        return self.table.agg(F.sum("n_rows")).scalar()

    def pair_counts(self, min_rows: int = 1) -> DataFrame:
        """Return ``n_both``, ``n_a`` and ``n_b`` for pairs ``item_a`` < ``item_b`` in at least ``min_rows`` rows."""
        narrow_sets = self.table.filter(size("items").between(2, self._wide_set))
        blocks = narrow_sets.selectExpr(
            "items", "n_rows", "1 AS first", "size(items) - 1 AS last"
        )
        wide_members = self.members().filter(col("set_size") > self._wide_set)
        pairs = (
            _count_pairs(blocks)
            if wide_members.isEmpty()
            else self._count_with_wide_sets(blocks, wide_members, min_rows)
        )
        with_n_a = join_dimension(
            pairs.filter(col("n_both") >= min_rows),
            self.item_counts().toDF("item_a", "n_a"),
            ["item_a"],
        )
        return join_dimension(
            with_n_a, self.item_counts().toDF("item_b", "n_b"), ["item_b"]
        )

    def _count_with_wide_sets(
        self, narrow_blocks: DataFrame, wide_members: DataFrame, min_rows: int
    ) -> DataFrame:
        """Compute exact counts for every pair that can reach ``min_rows``, without enumerating all wide-set pairs.

        If an item appears in only one wide row, a pair containing it must also occur in a narrow row to be counted
        twice. Such pairs are generated from the narrow rows and looked up in that wide row. Only the remaining
        items of a wide set are paired, in blocks that are distributed across tasks.
        """
        item_stats = wide_members.groupBy("item").agg(
            F.sum("n_rows").alias("n"), F.min("set_id").alias("home")
        )
        singletons = materialize(
            item_stats.filter(col("n") < min(min_rows, 2)).drop("n"), "lone-items"
        )
        wide_blocks = (
            join_dimension(wide_members, singletons, ["item"], "left_anti")
            .groupBy("set_id", "n_rows")
            .agg(sort_array(collect_list("item")).alias("items"))
            .filter("size(items) > 1")
            .withColumn(
                "first",
                explode(sequence(lit(1), size("items") - 1, lit(self._wide_set))),
            )
            .withColumn("last", least(col("first") + self._wide_set, size("items")) - 1)
            .repartition(
                int(self.table.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                "set_id",
                "first",
            )
        )
        pairs = _count_pairs(narrow_blocks.unionByName(wide_blocks.drop("set_id")))
        for side in ("a", "b"):
            pairs = join_dimension(
                pairs,
                singletons.toDF(f"item_{side}", f"home_{side}"),
                [f"item_{side}"],
                "left",
            )
        lookup_keys = {
            "set_id": coalesce("home_a", "home_b"),
            "item": nvl2("home_a", "item_b", "item_a"),
        }
        joined = join_dimension(
            pairs.withColumns(lookup_keys), wide_members, ["set_id", "item"], "left"
        )
        return joined.selectExpr(
            "item_a", "item_b", "n_both + coalesce(n_rows, 0) AS n_both"
        )


def _count_pairs(blocks: DataFrame) -> DataFrame:
    """Count the pairs formed by each block's ``items`` at positions ``first`` to ``last`` and every later item."""
    return (
        blocks.select(
            "items", "n_rows", explode(sequence("first", "last")).alias("place")
        )
        .selectExpr(
            "n_rows",
            "items[place - 1] AS item_a",
            "explode(slice(items, place + 1, size(items))) AS item_b",
        )
        .groupBy("item_a", "item_b")
        .agg(F.sum("n_rows").alias("n_both"))
    )
