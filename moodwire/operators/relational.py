"""Skew-resistant joins, rankings and cumulative aggregations."""

import operator
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    col,
    concat_ws,
    octet_length,
    row_number,
    when,
)

from moodwire.errors import SchemaError
from moodwire.functions.numbers import floor_divide

MAX_BROADCAST_ROWS = 1_000_000
# Memory overhead per config list entry, excluding its string data.
ENTRY_BYTES = 64
_MAX_SHORT_ENTRY_BYTES = 3 * ENTRY_BYTES


def join_dimension(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``facts``, which may have skewed keys, to a ``dimension`` with few rows per key.

    Adaptive query execution (AQE) broadcasts a side that is small at runtime and otherwise splits skewed
    partitions, but only if each side reads directly from its own shuffle. A plain equi-join would share its
    shuffle with an upstream or downstream aggregation on the same keys, leaving a hot key in a single task.
    A null-safe join is partitioned differently, which prevents this. As a result, null keys match each other.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = reduce(
        operator.and_,
        [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()],
    )
    return facts.join(dimension.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def broadcast_if_small(frame: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint if ``n_rows``, an upper bound on the row count, is within the limit. Assumes narrow rows."""
    return broadcast(frame) if n_rows <= MAX_BROADCAST_ROWS else frame


def estimate_entry_bytes(entries: DataFrame) -> Column:
    """Estimate the size in bytes of each row of a config list."""
    string_cols = [name for name, dtype in entries.dtypes if dtype == "string"]
    return octet_length(concat_ws("", *string_cols)) + ENTRY_BYTES


def collect_if_small(entries: DataFrame, max_bytes: int) -> list[tuple] | None:
    """Collect a config list to the driver, or return None if it exceeds ``max_bytes``. Entries must not contain nulls.

    The read is limited by the number of rows that could fit. Long entries are fetched only after the size check passes.
    """
    string_cols = [name for name, dtype in entries.dtypes if dtype == "string"]
    size = estimate_entry_bytes(entries)
    masked_cols = {
        name: when(size > _MAX_SHORT_ENTRY_BYTES, "").otherwise(col(name))
        for name in string_cols
    }
    limited = (
        entries.withColumns({**masked_cols, "size": size})
        .coalesce(1)
        .limit(max_bytes // ENTRY_BYTES + 1)
    )
    columns = limited.toArrow().to_pydict()
    sizes = columns.pop("size")
    if sum(sizes) > max_bytes:
        return None
    if max(sizes, default=0) > _MAX_SHORT_ENTRY_BYTES:
        columns = entries.toArrow().to_pydict()
    for name, values in columns.items():
        if None in values:
            raise SchemaError(f"Column {name} is missing or holds nulls")
    return list(zip(*columns.values()))


def top_k_per_group(
    frame: DataFrame, groups: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their 1-based rank in ``place``.

    Spark pushes the ``row_number`` limit below the shuffle, so a group is never shuffled in full to one task.
    """
    rank = row_number().over(Window.partitionBy(*groups).orderBy(*order_by))
    return frame.withColumn("place", rank).filter(col("place") <= k)


def accumulate(
    frame: DataFrame,
    groups: Sequence[str],
    position: str,
    block_width: int,
    aggregates: Mapping[str, Callable[[str], Column]],
    then_by: Sequence[str] = (),
    exclusive: bool = False,
) -> DataFrame:
    """Replace each column in ``aggregates`` with its cumulative sum, minimum or maximum, ordered by ``position``.

    Rows with the same position are aggregated together unless ``then_by`` breaks the tie. With ``exclusive``,
    the window frame excludes the current row, so the first row gets null.

    A plain window would sort an entire group in one task. Instead, the integer ``position`` is bucketed into
    blocks that are sorted independently. Each block starts with an offset row that aggregates all preceding blocks.
    """

    def aggregate_over(window: WindowSpec) -> dict[str, Column]:
        return {
            name: agg_func(name).over(window) for name, agg_func in aggregates.items()
        }

    bucketed = frame.withColumn("_block", floor_divide(col(position), block_width))
    block_offsets = (
        bucketed.groupBy(*groups, "_block")
        .agg(*[agg_func(name).alias(name) for name, agg_func in aggregates.items()])
        .withColumns(
            aggregate_over(
                Window.partitionBy(*groups)
                .orderBy("_block")
                .rowsBetween(Window.unboundedPreceding, -1)
            )
        )
    )
    block_window = Window.partitionBy(*groups, "_block").orderBy(
        asc_nulls_first(position), *then_by
    )
    return (
        bucketed.unionByName(block_offsets, allowMissingColumns=True)
        .withColumns(
            aggregate_over(
                block_window.rowsBetween(Window.unboundedPreceding, -1)
                if exclusive
                else block_window
            )
        )
        .dropna(subset=position)
        .drop("_block")
    )
