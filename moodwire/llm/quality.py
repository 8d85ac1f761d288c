"""Document quality filtering: two fixed thresholds, plus robust outlier detection per language and source.

Uses only built-in DataFrame and SQL functions, so no Python runs on the executors.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_size,
    arrays_zip,
    coalesce,
    col,
    expr,
    flatten,
    get,
    length,
    lit,
    min_by,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    to_json,
    transform,
    when,
    xxhash64,
)

from moodwire.llm.mcd import fit_mcd, squared_distance
from moodwire.llm.numerics import chi2_quantile
from moodwire.operators.relational import join_dimension
from moodwire.workspace import materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Maps each feature expression (transformed to be roughly symmetric) to a lower bound on its spread.
FEATURES = {
    "ln(word_chars / n_words)": 0.05,
    "sqrt(n_symbols / n_words)": 0.05,
    "sqrt(n_capitals / word_chars)": 0.05,
    "sqrt(n_non_letters / word_chars)": 0.05,
    "sqrt(n_dup_lines / n_lines)": 0.15,
    "sqrt(n_repeat_words / n_words)": 0.125,
}

_WORD_CHARACTER = r"[^\x20\x09-\x0D]"
_NGRAM_SIZE = 3


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source`` and counts over each full text. Null text is treated as empty.

    Words are split on ASCII whitespace. ``n_lines`` counts non-blank lines, ``n_dup_lines`` those that duplicate an
    earlier line, and ``n_repeat_words`` the words covered by any trigram that occurs more than once.
    """

    def count_matches(pattern: str) -> Column:
        return regexp_count("text", lit(pattern))

    tokenised = docs.select(
        "doc_id", "lang", "source", coalesce("text", lit("")).alias("text")
    ).withColumns(
        {
            "words": regexp_extract_all("text", lit(f"{_WORD_CHARACTER}+"), 0),
            "lines": F.filter(
                split("text", "\n"), lambda line: line.rlike(_WORD_CHARACTER)
            ),
        }
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": count_matches(r"[#*$%&|<>]"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_words_in_repeated_ngrams(col("windows")),
        "n_lines": size("lines"),
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_non_letters": count_matches(r"[^a-z\x20\p{L}\p{M}\x09-\x0D]"),
    }
    count_cols = [count.cast("bigint").alias(name) for name, count in counts.items()]
    return tokenised.withColumn("windows", _sorted_ngrams(col("words"))).select(
        "doc_id", "lang", "source", *count_cols
    )


def _sorted_ngrams(words: Column) -> Column:
    """Return word trigrams with their positions. Sorting makes duplicates adjacent, avoiding pairwise comparison."""
    n_ngrams = size(words) - _NGRAM_SIZE + 1
    shifted = [
        F.slice(words, step + 1, n_ngrams).alias(f"word{step}")
        for step in range(_NGRAM_SIZE)
    ]
    return when(
        n_ngrams > 1,
        sort_array(arrays_zip(*shifted, sequence(lit(1), n_ngrams).alias("place"))),
    )


def _count_words_in_repeated_ngrams(ngrams: Column) -> Column:
    def repeated_positions(ngram: Column, index: Column) -> Column:
        previous = get(ngrams, index - 1)
        is_repeat = (
            (ngram.word2 == previous.word2)
            & (ngram.word1 == previous.word1)
            & (ngram.word0 == previous.word0)
        )
        return when(
            is_repeat,
            array(
                [
                    x.place + step
                    for x in (previous, ngram)
                    for step in range(_NGRAM_SIZE)
                ]
            ),
        )

    positions = array_distinct(
        flatten(array_compact(transform(ngrams, repeated_positions)))
    )
    return coalesce(array_size(positions), lit(0))


def evaluate_quality(
    docs: DataFrame, false_positive_rate: float = 1e-6, min_pool_size: int = 50
) -> DataFrame:
    """Return the ``compute_text_statistics`` columns plus ``base_failed``, Mahalanobis ``distance`` and ``kept``.

    A text fails the base rules if it has fewer than 50 words, or over half of them are in repeated trigrams. The rest
    are used to fit one minimum covariance determinant (MCD) estimate of ``FEATURES`` per language and source. A text is
    rejected beyond the distance that normally distributed data would exceed with probability ``false_positive_rate``.

    Feature vectors are deduplicated before fitting, so heavily duplicated texts cannot dominate an estimate. A language
    and source with fewer than ``min_pool_size`` distinct vectors falls back to the estimate for its language, then to
    the global one. If the whole table is too small, ``distance`` is null and only the base rules apply.

    A null language or source is a valid group key. Null and empty texts fail the base rules. Duplicate rows get the
    same result, other columns are ignored, and empty input produces no rows.
    """
    failure_expr = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    stats = materialize(compute_text_statistics(docs), "statistics").withColumn(
        "base_failed", expr(failure_expr)
    )
    feature_vector = expr(f"IF(base_failed, NULL, array({', '.join(FEATURES)}))")
    features = stats.withColumn("x", feature_vector)
    points = materialize(
        features.filter("NOT base_failed").select("lang", "source", "x").distinct(),
        "points",
    )

    pooled_points = points.select("*", posexplode(_pool_keys()).alias("width", "pool"))
    group_counts = pooled_points.groupBy("lang", "source", "width", "pool").count()
    eligible_pools = (
        group_counts.groupBy("pool")
        .agg(F.sum("count").alias("n_points"))
        .filter(col("n_points") >= min_pool_size)
    )
    selected_pools = (
        join_dimension(group_counts, eligible_pools, ["pool"])
        .groupBy("lang", "source")
        .agg(min_by("pool", "width").alias("pool"))
    )
    selected_pools = materialize(selected_pools, "pools")
    training_points = join_dimension(
        pooled_points.select("pool", "x"),
        selected_pools.select("pool").distinct(),
        ["pool"],
    )
    models = join_dimension(
        selected_pools,
        fit_mcd(materialize(training_points, "points"), list(FEATURES.values())),
        ["pool"],
    )

    is_scorable = col("x").isNotNull() & col("mean").isNotNull()
    max_distance = math.sqrt(chi2_quantile(1 - false_positive_rate, len(FEATURES)))
    return (
        join_dimension(features, models, ["lang", "source"], "left")
        .select(
            *stats.columns,
            when(is_scorable, sqrt(squared_distance(len(FEATURES)))).alias("distance"),
        )
        .withColumn(
            "kept",
            ~col("base_failed") & coalesce(col("distance") <= max_distance, lit(True)),
        )
    )


def _pool_keys() -> Column:
    """Return a row's hashed pool keys, from finest to coarsest: language and source, language, and global."""
    grouping_keys = [array("lang", "source"), array("lang"), array(lit(0))]
    return array([xxhash64(to_json(key)) for key in grouping_keys])
