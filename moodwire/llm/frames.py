"""DataFrame helpers shared by the corpus operators."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    sha2,
    struct,
    unhex,
)

from moodwire.operators.relational import broadcast_if_small
from moodwire.workspace import materialize

_HASH_RANGE = 1 << 62


def wrap_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add ``columns`` alongside it, avoiding name collisions."""
    return df.select(
        struct("*").alias("row"),
        *[column.alias(name) for name, column in columns.items()]
    )


def unwrap_rows(
    df: DataFrame, extra_columns: Mapping[str, Column] | None = None
) -> DataFrame:
    """Flatten the ``row`` struct from ``wrap_rows`` and add ``extra_columns``, replacing any with the same name."""
    extra_columns = extra_columns or {}
    field_names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_columns
    ]
    columns = {name: col("row")[name] for name in field_names} | dict(extra_columns)
    return df.select(*[column.alias(name) for name, column in columns.items()])


def to_valid_utf8(text: Column | str) -> Column:
    """Sanitize text for tasks: replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def text_digest(text_col: str = "text") -> Column:
    """Return the 32-byte SHA-256 digest of a text column. Nulls are treated as empty strings."""
    return unhex(sha2(coalesce(text_col, lit("")), 256))


def materialize_for_join(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame of narrow, fixed-width rows and add a broadcast hint if the row count is small enough."""
    materialized_df = materialize(df, purpose)
    return broadcast_if_small(materialized_df, materialized_df.count())


def bounded_sample(df: DataFrame, max_rows: int, sample_hash: Column) -> DataFrame:
    """Sample up to ``max_rows`` rows with the lowest ``sample_hash``. The result is independent of partitioning.

    A hash threshold filters out nearly all other rows during the scan, before the sort.
    """
    sample_hash = pmod(sample_hash, lit(_HASH_RANGE))
    fraction = min(1.0, (max_rows + 6 * math.sqrt(max_rows) + 20) / max(df.count(), 1))
    return (
        df.filter(sample_hash < math.ceil(fraction * _HASH_RANGE))
        .orderBy(sample_hash)
        .limit(max_rows)
    )
