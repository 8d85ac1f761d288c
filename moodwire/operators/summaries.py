"""Dashboard summaries of annotated tweets, by country, flag and score."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    grouping_id,
    isnull,
    lit,
    lower,
    nullif,
    sha2,
    signum,
    sqrt,
    stddev_samp,
    trim,
    try_divide,
    when,
)

from moodwire.functions.numbers import floor_divide
from moodwire.functions.times import utc_day
from moodwire.operators.relational import join_dimension, top_k_per_group
from moodwire.operators.sentiment import filter_scorable

CUBE_DIMENSIONS = ("tweet_day", "country", "topic_flag", "keyword_flag")
BOX_PLOT_QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def summarize_by_country(annotated: DataFrame) -> DataFrame:
    """Aggregate volume, keyword share and sentiment by raw ``country`` value, including null."""
    score = col("score")
    return annotated.groupBy("country").agg(
        count("*").alias("n_tweets"),
        (count_if("keyword_hit") / count("*")).alias("keyword_share"),
        count_if(score > 0).alias("n_positive"),
        count_if(score == 0).alias("n_neutral"),
        count_if(score < 0).alias("n_negative"),
        avg(score).alias("mean_score"),
    )


def summarize_by_resolved_country(
    annotated: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Aggregate volume, keyword matches and sentiment by canonical country name, resolved through ``aliases``.

    Spellings are trimmed and lowercased before matching, and each canonical name is also an alias of itself.
    ``status`` is ``mapped``, ``missing`` (no country given) or ``unresolved`` (an unknown or ambiguous spelling,
    which is reported as the country). Tweets are pre-aggregated by spelling before the join to the aliases.
    """
    country_lookup = (
        aliases.selectExpr("country", "explode(array(spelling, country)) AS written")
        .groupBy(lower(trim("written")).alias("folded"))
        .agg(expr("IF(min(country) = max(country), min(country), NULL) AS name"))
    )
    spelling_totals = annotated.groupBy("country").agg(
        nullif(lower(trim("country")), lit("")).alias("folded"),
        count("*").alias("n_tweets"),
        count_if("keyword_hit").alias("n_keyword"),
        count("score").alias("n_scored"),
        F.sum("score").alias("score_sum"),
    )
    status = (
        when(isnull("folded"), "missing")
        .when(isnull("name"), "unresolved")
        .otherwise("mapped")
    )
    return (
        join_dimension(
            spelling_totals.withColumnRenamed("country", "spelling"),
            country_lookup,
            ["folded"],
            "left",
        )
        .groupBy(status.alias("status"), coalesce("name", "folded").alias("country"))
        .agg(
            F.sum("n_tweets").alias("n_tweets"),
            count("spelling").alias("n_spellings"),
            F.sum("n_keyword").alias("n_keyword"),
            try_divide(F.sum("score_sum"), F.sum("n_scored")).alias("mean_score"),
        )
    )


def cube(annotated: DataFrame) -> DataFrame:
    """Compute tweet counts and mean scores for every grouping set of day, country and both flags.

    A rolled-up dimension is null and sets its bit in ``rolled_up``. Tweets are pre-aggregated at the finest
    grain, so the cube's 16x row expansion applies to the aggregates rather than the raw tweets.
    """
    grouped = (
        filter_scorable(annotated)
        .withColumn("tweet_day", utc_day("date"))
        .groupBy(*CUBE_DIMENSIONS)
    )
    return (
        grouped.agg(count("*").alias("n_tweets"), F.sum("score").alias("score_sum"))
        .cube(*CUBE_DIMENSIONS)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            F.sum("n_tweets").alias("n_tweets"),
            (F.sum("score_sum") / F.sum("n_tweets")).alias("mean_score"),
        )
        .select("rolled_up", *CUBE_DIMENSIONS, "n_tweets", "mean_score")
    )


def compare_scores_by_flag(annotated: DataFrame) -> DataFrame:
    """Compute each flag combination's mean score, standard error and ``gap`` from tweets that match neither flag."""
    flag_stats = (
        filter_scorable(annotated)
        .groupBy(
            "topic_flag",
            "keyword_flag",
            expr("NOT (topic_hit OR keyword_hit) AS is_control"),
        )
        .agg(
            count("*").alias("n_tweets"),
            avg("score").alias("mean_score"),
            (stddev_samp("score") / sqrt(count("*"))).alias("std_error"),
        )
    )
    global_window = Window.partitionBy()  # At most four rows, one per flag combination.
    control_mean = F.max(when(col("is_control"), col("mean_score"))).over(global_window)
    return flag_stats.withColumn("gap", col("mean_score") - control_mean).drop(
        "is_control"
    )


def score_histogram(annotated: DataFrame, bins_per_unit: int = 20) -> DataFrame:
    """Count rows per keyword flag and score bin. Binning uses integer arithmetic to avoid floating-point error."""
    score_bin = floor_divide(
        col("polarity_sum").cast("bigint") * bins_per_unit, col("n_tokens")
    )
    bins = filter_scorable(annotated).groupBy(
        "keyword_flag", score_bin.cast("int").alias("bin")
    )
    flag_window = Window.partitionBy("keyword_flag")
    flag_total = F.sum("n_tweets").over(flag_window)
    return bins.agg(count("*").alias("n_tweets")).withColumns(
        {
            "share": col("n_tweets") / flag_total,
            "cumulative_share": F.sum("n_tweets").over(flag_window.orderBy("bin"))
            / flag_total,
        }
    )


def score_quantiles(
    scored: DataFrame, quantiles: Mapping[str, float] = BOX_PLOT_QUANTILES
) -> DataFrame:
    """Compute score quantiles per country, each as the lowest score whose cumulative share reaches the quantile.

    Scores are ratios of small integers, so their cardinality is low. Counting rows per score is cheaper than
    merging quantile sketches, distributes a large country across many tasks, and is exact.
    """
    country_window = Window.partitionBy("country")
    histogram = filter_scorable(scored).groupBy("country", "score").count()
    cdf = F.sum("count").over(country_window.orderBy("score")) / F.sum("count").over(
        country_window
    )
    quantile_cols = [
        F.min(when(col("reached") >= q, col("score"))).alias(name)
        for name, q in quantiles.items()
    ]
    return (
        histogram.withColumn("reached", cdf)
        .groupBy("country")
        .agg(F.sum("count").alias("n_tweets"), *quantile_cols)
    )


def daily_extreme_texts(annotated: DataFrame, k: int = 10) -> DataFrame:
    """Return each day's ``k`` most positive and ``k`` most negative distinct texts that match the keyword."""
    texts = (
        annotated.filter("keyword_hit AND date IS NOT NULL")
        .groupBy(utc_day("date").alias("tweet_day"), "text")
        .agg(F.min("id").alias("id"), F.min("score").alias("score"))
        .filter("score != 0")
        .withColumn("side", when(col("score") > 0, "positive").otherwise("negative"))
    )
    ranked = top_k_per_group(
        texts, ["tweet_day", "side"], [F.abs("score").desc(), "id", "text"], k
    )
    return ranked.select("tweet_day", "side", "place", "id", "text", "score")


def review_sample(annotated: DataFrame, per_stratum: int = 50) -> DataFrame:
    """Sample up to ``per_stratum`` distinct texts per keyword flag and score sign.

    The texts with the lowest SHA-256 digests are selected, so the sample does not depend on row order or a seed.
    """
    strata = ["keyword_flag", "score_sign"]
    scored = filter_scorable(annotated).withColumn(
        "score_sign", signum("score").cast("int")
    )
    texts = scored.groupBy(*strata, "text", "score").agg(
        F.min("id").alias("id"), sha2("text", 256).alias("digest")
    )
    return top_k_per_group(texts, strata, ["digest"], per_stratum).select(
        *strata, "place", "id", "text", "score"
    )
