"""The sentiment lexicon and its word lookup strategies."""

import json
from functools import cached_property
from itertools import chain, zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    explode,
    expr,
    from_json,
    get,
    lit,
    pmod,
)

from moodwire.functions.text import fingerprint
from moodwire.operators.relational import collect_if_small, join_dimension

MAX_INLINE_BYTES = 16 * 1024 * 1024
_WORDS_PER_BUCKET = 2


class Lexicon:
    """Lowercased, untrimmed entries with polarity +1 or -1. An entry in both lists is positive.

    Each list is a DataFrame with a ``word`` column. A lexicon of up to ``inline_bytes`` in total (about 200,000
    entries by default) is inlined in the query plan as a literal, so scoring needs no shuffle. Larger lexicons fall
    back to a join, with identical results.
    """

    def __init__(
        self,
        positive: DataFrame,
        negative: DataFrame | None = None,
        inline_bytes: int = MAX_INLINE_BYTES,
    ):
        self._entries = positive.selectExpr("lower(word) AS word", "1 AS polarity")
        if negative is not None:
            self._entries = self._entries.union(
                negative.selectExpr("lower(word)", "-1")
            )
        self._inline_bytes = inline_bytes

    @cached_property
    def table(self) -> DataFrame:
        """The deduplicated entries, with columns ``word`` and ``polarity``."""
        return self._entries.groupBy("word").agg(F.max("polarity").alias("polarity"))

    def with_polarity(self, df: DataFrame) -> DataFrame:
        """Add the ``polarity`` of each row's ``word``, or 0 if it is not in the lexicon."""
        return join_dimension(df, self.table, ["word"], "left").fillna(0, "polarity")

    def unlisted(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ``word`` is not in the lexicon."""
        return join_dimension(df, self._entries, ["word"], "left_anti")

    def with_polarity_sum(
        self, df: DataFrame, words_col: str, output_col: str
    ) -> DataFrame:
        """Add ``output_col``, the sum of the word polarities in the array column ``words_col``."""
        if self._buckets is not None:
            total = aggregate(
                words_col, lit(0), lambda acc, word: acc + self._inline_polarity(word)
            )
            return df.withColumn(output_col, total)

        keyed = df.withColumn("_words_key", fingerprint(words_col))
        occurrences = (
            keyed.select("_words_key", words_col)
            .distinct()
            .select("_words_key", explode(words_col).alias("word"))
        )
        sums = join_dimension(occurrences, self.table, ["word"]).groupBy("_words_key")
        sums = sums.agg(F.sum("polarity").cast("int").alias(output_col))
        return (
            join_dimension(keyed, sums, ["_words_key"], "left")
            .fillna(0, output_col)
            .drop("_words_key")
        )

    def _inline_polarity(self, word: Column) -> Column:
        buckets, n_buckets, max_bucket_size = self._buckets
        position = array_position(
            get(buckets, pmod(F.hash(word), lit(n_buckets))), word
        )
        return get(
            expr(f"array(0{', 1, -1' * (max_bucket_size // 2)})"), position.cast("int")
        )

    @cached_property
    def _buckets(self) -> tuple[Column, int, int] | None:
        """A literal hash table with its bucket count and maximum bucket size, or None if too large to inline.

        Positive and negative words are interleaved in each bucket, so a word's position encodes its polarity. A hash
        table is used because Spark's map lookup is a linear scan, and ``IN`` lists of thousands are slow to plan.
        """
        entries = collect_if_small(
            self._entries.withColumn("hash", F.hash("word")), self._inline_bytes
        )
        if entries is None:
            return None
        polarity_buckets = [
            {1: set(), -1: set()} for _ in range(len(entries) // _WORDS_PER_BUCKET + 1)
        ]
        for word, polarity, word_hash in entries:
            polarity_buckets[word_hash % len(polarity_buckets)][polarity].add(word)
        buckets = [
            list(chain(*zip_longest(sorted(bucket[1]), sorted(bucket[-1] - bucket[1]))))
            for bucket in polarity_buckets
        ]
        return (
            from_json(lit(json.dumps(buckets)), "array<array<string>>"),
            len(buckets),
            max(map(len, buckets)),
        )
