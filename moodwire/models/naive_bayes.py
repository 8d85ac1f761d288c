"""Multinomial naive Bayes that stores its weights in a DataFrame, so the vocabulary size is unbounded."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    flatten,
    lit,
    log,
    octet_length,
    struct,
    when,
)

from moodwire.files import escape_glob
from moodwire.operators.relational import MAX_BROADCAST_ROWS, join_dimension
from moodwire.sinks.exports import write_parquet
from moodwire.workspace import materialize

MIN_EXAMPLES_PER_TERM = 3
MAX_POOLED_ROWS = 200
_MAX_COMMON_TERM_BYTES = 64
# Sentinel term added to every id. Its weights are the class priors.
_PRIOR_TERM = ""
# Parquet falls back to plain encoding when a dictionary fills up. Small row groups and a large dictionary avoid that.
_TERM_PARQUET_OPTIONS = {
    "parquet.block.size": 2 * 1024 * 1024,
    "parquet.dictionary.page.size": 8 * 1024 * 1024,
}

TermExtractor = Callable[[DataFrame], DataFrame]


def collect_terms_by_id(
    df: DataFrame,
    ids: DataFrame | None = None,
    term_extractor: TermExtractor = lambda df: df,
) -> DataFrame:
    """Collect and materialize the distinct ``terms`` across all rows of each ``id``.

    If a table of distinct ``ids`` is given, the result is limited to those ids and includes that table's other columns.
    ``term_extractor`` adds the ``terms`` column to input that lacks it. It runs after the shuffle, since a text is far
    smaller than its terms.

    Terms are shuffled only for ids with multiple rows. Hot keys (ids with too many rows to aggregate in one task) are
    partitioned by term instead, and produce one row per term.
    """
    n_rows = col("_n_rows")
    counts = df.groupBy("id").agg(count("*").alias("_n_rows"))
    if ids is not None:
        counts = counts.join(ids.hint("shuffle_hash"), "id")
    keys = counts.drop("_n_rows").columns
    # Use a shuffle hash join with the narrow table as the build side to avoid sorting the input rows.
    with_counts = join_dimension(
        df.drop(*keys[1:]), counts.hint("shuffle_hash"), ["id"]
    )
    terms = array_union("terms", array(lit(_PRIOR_TERM))).alias("terms")
    row_terms = materialize(
        term_extractor(with_counts).select(*counts.columns, terms),
        "terms",
        _TERM_PARQUET_OPTIONS,
    )

    tiers = n_rows == 1, n_rows.between(2, MAX_POOLED_ROWS), n_rows > MAX_POOLED_ROWS
    single_row, multi_row, skewed = [
        row_terms.filter(tier).drop("_n_rows") for tier in tiers
    ]
    merged = multi_row.repartition("id").groupBy(keys)
    merged = merged.agg(array_distinct(flatten(collect_list("terms"))).alias("terms"))
    exploded = (
        _explode_terms(skewed).distinct().select(*keys, array("term").alias("terms"))
    )
    return single_row.unionByName(
        materialize(merged.unionByName(exploded), "pooled-terms", _TERM_PARQUET_OPTIONS)
    )


def _explode_terms(terms: DataFrame) -> DataFrame:
    return terms.withColumn("term", explode("terms")).drop("terms")


@dataclass(frozen=True)
class NaiveBayes:
    """A fitted model. ``weights`` has one row per ``term`` and one log-probability column per class."""

    weights: DataFrame

    @classmethod
    def fit(
        cls, terms: DataFrame, targets: DataFrame | Column, n_classes: int, path: str
    ) -> "NaiveBayes":
        """Fit and save a model from the output of ``collect_terms_by_id``, using the ids that have a target class.

        ``targets`` is either a table of ``id`` and ``target`` or an expression over ``terms``, which avoids a join.
        """
        if isinstance(targets, Column):
            examples = terms.withColumn("target", targets).filter("target IS NOT NULL")
        else:
            examples = join_dimension(terms, targets, ["id"])
        class_cols = [f"class_{target}" for target in range(n_classes)]
        is_prior = col("term") == _PRIOR_TERM
        counts = (
            _explode_terms(examples)
            .groupBy("term")
            .agg(
                *[
                    count_if(col("target") == target).alias(name)
                    for target, name in enumerate(class_cols)
                ]
            )
            .filter(is_prior | (sum(map(col, class_cols)) >= MIN_EXAMPLES_PER_TERM))
        )
        counts = materialize(counts, "term-counts")
        smoothed_sums = struct(
            *[F.sum(col(name) + 1).alias(name) for name in class_cols]
        )
        totals = counts.filter(~is_prior).agg(smoothed_sums).scalar()
        weights = {
            name: log((col(name) + 1) / when(is_prior, 1).otherwise(totals[name]))
            for name in class_cols
        }
        return cls(write_parquet(counts.withColumns(weights), path))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NaiveBayes":
        return cls(spark.read.parquet(escape_glob(path)))

    def probabilities(self, terms: DataFrame) -> DataFrame:
        """Score the output of ``collect_terms_by_id``, replacing each id's terms with its class ``probabilities``.

        Out-of-vocabulary terms are ignored. Weights of common terms are broadcast, so only rare terms are shuffled.
        """
        class_cols = self.weights.columns[1:]
        # Sum as decimals so that ties do not depend on floating-point summation order.
        decimal_cols = {name: col(name).cast("decimal(18, 12)") for name in class_cols}
        sums = [expr(f"double(coalesce(sum({name}), 0))") for name in class_cols]
        exploded = _explode_terms(terms)
        is_common = self._is_common()
        common, rare = [
            self.weights.filter(cond).withColumns(decimal_cols)
            for cond in (is_common, ~is_common)
        ]
        weighted = join_dimension(exploded, broadcast(common), ["term"], "left")
        if not rare.isEmpty():
            unmatched = join_dimension(
                exploded, broadcast(common), ["term"], "left_anti"
            )
            weighted = weighted.unionByName(
                join_dimension(unmatched, rare.hint("shuffle_hash"), ["term"])
            )
        return (
            weighted.groupBy(terms.drop("terms").columns)
            .agg(array(sums).alias("scores"))
            .selectExpr(
                "*",
                "transform(scores, score -> exp(score - array_max(scores))) AS odds",
            )
            .selectExpr(
                "*",
                "transform(odds, own -> own / aggregate(odds, 0D, (a, b) -> a + b)) AS probabilities",
            )
            .drop("scores", "odds")
        )

    def _is_common(self) -> Column:
        """Return a predicate that selects the terms to broadcast.

        Terms must be short and, if the model is too large to broadcast in full, frequent in at least one class. Each
        class's probabilities sum to 1, which bounds the number of frequent terms.
        """
        class_cols = self.weights.columns[1:]
        is_frequent = array_max(array(class_cols)) >= math.log(
            len(class_cols) / MAX_BROADCAST_ROWS
        )
        fits_broadcast = is_frequent | lit(self.weights.count() <= MAX_BROADCAST_ROWS)
        return coalesce(
            fits_broadcast & (octet_length("term") <= _MAX_COMMON_TERM_BYTES),
            lit(False),
        )
