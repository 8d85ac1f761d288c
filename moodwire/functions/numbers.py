"""Exact integer and decimal arithmetic."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, pmod

SCORE_SUM_TYPE = "decimal(38,18)"


def floor_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding down even for negative values, without casting to double."""
    divisor = lit(divisor)
    return call_function("div", dividend - pmod(dividend, divisor), divisor)


def to_decimal_score(score: Column) -> Column:
    """Cast a score to decimal so that stored totals do not drift as scores are added and retracted."""
    return score.cast("decimal(20,18)")
