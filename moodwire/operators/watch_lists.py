"""Multi-pattern matching of rows against watch lists of search terms."""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    inline_outer,
    lower,
    sort_array,
    struct,
)

from moodwire.functions.text import fingerprint, build_search_text
from moodwire.operators.flags import SEARCHED_COLUMNS
from moodwire.operators.relational import (
    estimate_entry_bytes,
    collect_if_small,
    join_dimension,
)

MAX_AUTOMATON_BYTES = 16 * 1024 * 1024
_HITS_TYPE = "array<struct<topic: string, terms: array<string>>>"


class WatchLists:
    """Topics and their literal search terms, built from a DataFrame with ``topic`` and ``term`` columns.

    Terms are lowercased but not trimmed, match as substrings, and are ignored if empty. Lists totaling up to
    ``automaton_bytes`` (about 200,000 terms by default) are sent to every task, so matching needs no shuffle.
    Larger lists are sharded across several automatons of that size and produce the same results.
    """

    def __init__(self, entries: DataFrame, automaton_bytes: int = MAX_AUTOMATON_BYTES):
        self._entries = entries.selectExpr("topic", "lower(term) AS term")
        self._automaton_bytes = automaton_bytes

    @cached_property
    def topics(self) -> DataFrame:
        """Distinct topics, including those that have only null or empty terms."""
        return self._entries.select("topic").distinct()

    @cached_property
    def terms(self) -> DataFrame:
        """Distinct ``(topic, term)`` pairs, excluding null and empty terms."""
        return self._entries.filter(col("term") != "").distinct()

    def with_hits(
        self, df: DataFrame, columns: Sequence[str] = SEARCHED_COLUMNS
    ) -> DataFrame:
        """Add a ``hits`` column listing each row's matching topics and their matched terms, both sorted ascending."""
        if self._inline_terms is None:
            return self._hits_by_shard(df, columns)
        if not self._inline_terms:
            return df.withColumn("hits", array().cast(_HITS_TYPE))
        search_text = build_search_text(
            columns, (term for _, term in self._inline_terms)
        )
        return df.withColumn(
            "hits", _build_matcher_udf(self._inline_terms)(search_text)
        )

    def matches(
        self, df: DataFrame, columns: Sequence[str] = SEARCHED_COLUMNS
    ) -> DataFrame:
        """Return one row per input row and matching ``topic``, with the matched ``terms``."""
        # With a non-outer generator, Spark would infer a filter on the hits and search every row twice.
        exploded = self.with_hits(df, columns).select(*df.columns, inline_outer("hits"))
        return exploded.filter(col("topic").isNotNull())

    @cached_property
    def _inline_terms(self) -> list[tuple[str, str]] | None:
        entries = collect_if_small(self._entries, self._automaton_bytes)
        return (
            None
            if entries is None
            else sorted({(topic, term) for topic, term in entries if term})
        )

    def _hits_by_shard(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Match every shard of terms against every block of distinct values, then join the hits back by row key."""
        n_shards = (
            self._entries.agg(F.sum(estimate_entry_bytes(self._entries))).first()[0]
            // self._automaton_bytes
            + 1
        )
        n_blocks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        keyed = df.withColumn("_row_key", fingerprint(*columns))
        values = (
            keyed.select(
                "_row_key", explode(array(*map(lower, columns))).alias("value")
            )
            .dropna()
            .distinct()
        )
        values = values.selectExpr(
            f"explode(sequence(0, {n_shards - 1})) AS shard",
            f"pmod(hash(_row_key), {n_blocks}) AS block",
            "*",
        )
        terms = self.terms.selectExpr(
            f"pmod(hash(term), {n_shards})",
            f"explode(sequence(0, {n_blocks - 1}))",
            "binary(NULL)",
            "term",
        )
        tiles = (
            values.union(terms)
            .repartition("shard", "block")
            .sortWithinPartitions("shard", "block", "_row_key")
        )
        hits = (
            join_dimension(_match_terms_in_tiles(tiles), self.terms, ["term"])
            .groupBy("_row_key", "topic")
            .agg(sort_array(collect_set("term")).alias("terms"))
            .groupBy("_row_key")
            .agg(sort_array(collect_list(struct("topic", "terms"))).alias("hits"))
        )
        joined = join_dimension(keyed, hits, ["_row_key"], "left").drop("_row_key")
        return joined.withColumn("hits", coalesce("hits", array()))


def _match_terms_in_tiles(tiles: DataFrame) -> DataFrame:
    """Return the ``(_row_key, term)`` matches in each tile, where a tile is one ``(shard, block)`` group.

    Each tile must be sorted so that its terms, which have a null row key, come before the values to search.
    """

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_tile = automaton = None
        for batch in batches:
            matches = set()
            for shard, block, row_key, value in zip(*batch.to_pydict().values()):
                if current_tile != (shard, block):
                    current_tile, automaton = (shard, block), ahocorasick.Automaton()
                if row_key is None:
                    automaton.add_word(value, value)
                elif len(automaton):
                    automaton.make_automaton()
                    matches.update((row_key, term) for _, term in automaton.iter(value))
            if matches:
                yield pa.record_batch(list(zip(*matches)), ["_row_key", "term"])

    return tiles.mapInArrow(match_batches, "_row_key binary, term string")


def _build_matcher_udf(
    entries: Sequence[tuple[str, str]],
) -> Callable[[Column], Column]:
    """Build an Arrow UDF that matches the sorted ``(topic, term)`` entries in a single Aho-Corasick pass.

    Spark's built-in functions would scan the string once per term. The UDF references nothing in this package,
    so the package does not need to be installed on executors.
    """
    topics, terms = (pa.array(column, pa.string()) for column in zip(*entries))
    topic_codes = topics.dictionary_encode().indices.to_numpy()
    entry_ids_by_term = defaultdict(list)
    for entry_id, (_, term) in enumerate(entries):
        entry_ids_by_term[term].append(entry_id)

    @arrow_udf(_HITS_TYPE)
    def find_hits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for term, entry_ids in entry_ids_by_term.items():
            automaton.add_word(term, entry_ids)
        automaton.make_automaton()
        n_entries = len(terms)
        for batch in batches:
            encoded_hits = [
                row_id * n_entries + entry_id
                for row_id, value in enumerate(batch.to_numpy(zero_copy_only=False))
                for _, entry_ids in automaton.iter(value)
                for entry_id in entry_ids
            ]
            hit_rows, hit_entries = np.divmod(
                np.unique(np.array(encoded_hits, dtype=np.int64)), n_entries
            )
            _, offsets = np.unique(
                hit_rows * n_entries + topic_codes[hit_entries], return_index=True
            )
            term_lists = pa.ListArray.from_arrays(
                np.append(offsets, len(hit_entries)), terms.take(hit_entries)
            )
            topic_hits = pa.StructArray.from_arrays(
                [topics.take(hit_entries[offsets]), term_lists], ["topic", "terms"]
            )
            yield pa.ListArray.from_arrays(
                np.searchsorted(hit_rows[offsets], np.arange(len(batch) + 1)),
                topic_hits,
            )

    return find_hits
