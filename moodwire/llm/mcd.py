"""Minimum covariance determinant (MCD) estimates for any number of pools of points, using only DataFrame operations.

Points have a ``pool`` and a vector ``x``. Each concentration step (Rousseeuw and Van Driessen, 1999) is a single pass
that partially aggregates moments before the shuffle, so a dominant pool causes no task skew. The models stay in a
DataFrame, and their covariance matrices are inverted in SQL.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, least, lit, log1p

from moodwire.llm.numerics import chi2_cdf, chi2_quantile
from moodwire.operators.relational import join_dimension, top_k_per_group
from moodwire.workspace import materialize

_BINS_PER_LOG_UNIT = 16
_CONVERGENCE_TOLERANCE = 0.02
_REWEIGHTING_COVERAGE = 0.975


def squared_distance(n_dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of ``x``, using the row's ``mean`` and ``precision`` columns."""
    terms = (
        f"{1 + (i != j)} * precision[{i * n_dimensions + j}] * (x[{i}] - mean[{i}]) * (x[{j}] - mean[{j}])"
        for i, j in combinations_with_replacement(range(n_dimensions), 2)
    )
    return expr(f"greatest({' + '.join(terms)}, 0)")


def fit_mcd(
    points: DataFrame,
    std_floors: Sequence[float],
    support_fraction: float = 0.6,
    max_steps: int = 6,
) -> DataFrame:
    """Estimate the robust ``mean`` and ``precision`` (row-major inverse covariance) of each ``pool``.

    Two initial estimates are used, one classical and one median-based. Each step refits them to the nearest
    ``support_fraction`` of the points, until the determinants converge. The estimate with the lower determinant is
    selected, scaled to be consistent for normal data, and refitted to all of its inliers.

    The squares of ``std_floors`` are added to the variances. This keeps the covariance invertible when most points
    are identical, and sets the smallest meaningful difference in each dimension.
    """
    models = materialize(_initial_estimates(points, std_floors), "models")
    scale = _consistency_factor(support_fraction, len(std_floors))
    for _ in range(max_steps):
        models = materialize(
            _estimate_from_moments(
                _run_concentration_step(
                    points, models, len(std_floors), support_fraction
                ),
                std_floors,
                scale,
            ),
            "models",
        )
        if models.filter(
            F.abs(col("log_det") - col("previous")) > _CONVERGENCE_TOLERANCE
        ).isEmpty():
            break
    best_models = top_k_per_group(models, ["pool"], ["log_det", "start"], 1)
    cutoff = chi2_quantile(_REWEIGHTING_COVERAGE, len(std_floors))
    inliers = join_dimension(points, best_models, ["pool"]).filter(
        squared_distance(len(std_floors)) <= cutoff
    )
    moments = inliers.groupBy("pool").agg(*_moment_aggregates(len(std_floors)))
    reweighted = _estimate_from_moments(
        moments, std_floors, _consistency_factor(_REWEIGHTING_COVERAGE, len(std_floors))
    )
    return materialize(reweighted.select("pool", "mean", "precision"), "models")


def _consistency_factor(coverage: float, n_dimensions: int) -> float:
    """Return the covariance correction factor for a normal distribution truncated to its central ``coverage``."""
    return coverage / chi2_cdf(chi2_quantile(coverage, n_dimensions), n_dimensions + 2)


def _moment_terms(n_dimensions: int) -> dict[str, str]:
    pairs = combinations_with_replacement(range(n_dimensions), 2)
    linear_terms = {f"m{i}": f"x[{i}]" for i in range(n_dimensions)}
    return (
        {"m": "1"} | linear_terms | {f"m{i}_{j}": f"x[{i}] * x[{j}]" for i, j in pairs}
    )


def _moment_aggregates(n_dimensions: int) -> list[Column]:
    return [
        expr(f"sum({term}) AS {name}")
        for name, term in _moment_terms(n_dimensions).items()
    ]


def _initial_estimates(points: DataFrame, std_floors: Sequence[float]) -> DataFrame:
    """Return two estimates per pool: the classical one, and one from medians and interquartile ranges."""
    dimensions = range(len(std_floors))
    quartiles = [
        expr(f"percentile_approx(x[{i}], array(0.25, 0.5, 0.75), 200) AS q{i}")
        for i in dimensions
    ]
    medians = ", ".join(f"q{i}[1]" for i in dimensions)
    iqr_covariance = ", ".join(
        (
            f"pow((q{i}[2] - q{i}[0]) / 1.349, 2) + {std_floors[i] ** 2:e}"
            if i == j
            else "0"
        )
        for i, j in product(dimensions, repeat=2)
    )
    mean, covariance = _mean_and_covariance(std_floors, 1.0)
    summary = points.groupBy("pool").agg(
        *_moment_aggregates(len(std_floors)), *quartiles
    )
    stack_expr = f"stack(2, 0, {mean}, {covariance}, 1, array({medians}), array({iqr_covariance})) AS (start, mean, covariance)"
    return _invert_covariance(summary.selectExpr("pool", stack_expr), len(std_floors))


def _run_concentration_step(
    points: DataFrame, models: DataFrame, n_dimensions: int, support_fraction: float
) -> DataFrame:
    """Aggregate the moments of the ``support_fraction`` of points nearest to each model.

    Moments are summed in at most a few hundred narrow distance bins, which are selected in order of increasing
    distance. The bin that crosses the support fraction is weighted proportionally.
    """
    model_keys = ["pool", "start", "previous"]
    bins = (
        join_dimension(points, models.withColumn("previous", col("log_det")), ["pool"])
        .groupBy(
            *model_keys,
            floor(log1p(squared_distance(n_dimensions)) * _BINS_PER_LOG_UNIT).alias(
                "bin"
            ),
        )
        .agg(*_moment_aggregates(n_dimensions))
    )
    model_window = Window.partitionBy(*model_keys)
    remaining_support = (
        support_fraction * F.sum("m").over(model_window)
        - F.sum("m").over(model_window.orderBy("bin"))
        + col("m")
    )
    selected_bins = bins.withColumn(
        "share", least(remaining_support / col("m"), lit(1.0))
    ).filter("share > 0")
    weighted_sums = [
        expr(f"sum(share * {name}) AS {name}") for name in _moment_terms(n_dimensions)
    ]
    return selected_bins.groupBy(*model_keys).agg(*weighted_sums)


def _mean_and_covariance(std_floors: Sequence[float], scale: float) -> tuple[str, str]:
    dimensions = range(len(std_floors))
    covariance_entries = (
        f"{scale:e} * (m{min(i, j)}_{max(i, j)} - m{i} * m{j} / m) / m + {(i == j) * std_floors[i] ** 2:e}"
        for i, j in product(dimensions, repeat=2)
    )
    return (
        f"array({', '.join(f'm{i} / m' for i in dimensions)})",
        f"array({', '.join(covariance_entries)})",
    )


def _estimate_from_moments(
    moments: DataFrame, std_floors: Sequence[float], scale: float
) -> DataFrame:
    mean, covariance = _mean_and_covariance(std_floors, scale)
    estimates = moments.withColumns(
        {"mean": expr(mean), "covariance": expr(covariance)}
    )
    return _invert_covariance(
        estimates.drop(*_moment_terms(len(std_floors))), len(std_floors)
    )


def _invert_covariance(models: DataFrame, n: int) -> DataFrame:
    """Replace ``covariance`` with its inverse and log-determinant, computed with the sweep operator."""
    pivot = f"swept.cells[k * {n + 1}]"
    row = f"int(at DIV {n})"
    column = f"at % {n}"
    sweep_expr = f"""
        aggregate(sequence(0, {n - 1}), named_struct('cells', covariance, 'log_det', 0D), (swept, k) -> named_struct(
            'cells', transform(swept.cells, (cell, at) -> CASE
                WHEN {row} = k AND {column} = k THEN -1 / cell
                WHEN {row} = k OR {column} = k THEN cell / {pivot}
                ELSE cell - swept.cells[{row} * {n} + k] * swept.cells[k * {n} + {column}] / {pivot} END),
            'log_det', swept.log_det + ln({pivot})))
    """
    output_cols = {
        "precision": expr("transform(swept.cells, cell -> -cell)"),
        "log_det": col("swept.log_det"),
    }
    return (
        models.withColumn("swept", expr(sweep_expr))
        .withColumns(output_cols)
        .drop("swept", "covariance")
    )
