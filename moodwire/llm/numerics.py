"""Small numerical routines for choosing parameters."""

import math
from collections.abc import Callable
from itertools import count

_BISECTION_STEPS = 60


def bisect_boundary(
    predicate: Callable[[float], bool], feasible: float, limit: float
) -> float:
    """Bisect from ``feasible`` to find the point nearest to ``limit`` that satisfies a monotonic predicate."""
    if predicate(limit):
        return limit
    for _ in range(_BISECTION_STEPS):
        midpoint = (feasible + limit) / 2
        feasible, limit = (
            (midpoint, limit) if predicate(midpoint) else (feasible, midpoint)
        )
    return feasible


def chi2_cdf(x: float, dof: int) -> float:
    """Compute the chi-squared CDF using the power series of the incomplete gamma function."""
    if x <= 0:
        return 0.0
    shape, half_x = dof / 2, x / 2
    total = term = math.exp(shape * math.log(half_x) - half_x - math.lgamma(shape + 1))
    for n in count(1):
        term *= half_x / (shape + n)
        if total + term == total:
            return total
        total += term


def chi2_quantile(probability: float, dof: int) -> float:
    return bisect_boundary(
        lambda x: chi2_cdf(x, dof) <= probability, 0.0, 100.0 + 4 * dof
    )
