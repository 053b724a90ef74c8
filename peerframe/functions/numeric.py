"""Numeric column expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_divide(a: Column, b: Column) -> Column:
    """a / b, null when either side is null or the divisor is zero (negative divisors allowed)."""
    return F.try_divide(a, b)


def finite_or_null(x: Column) -> Column:
    """x unless it is NaN or +/- infinity, in which case null.

    Spark orders NaN above every number, so one comparison rejects NaN and
    both infinities.
    """
    return F.when(F.abs(x) < F.lit(float("inf")), x)


def round_half_even(x: Column, digits: int) -> Column:
    """Round to `digits` decimals, ties to even, the way NumPy rounds.

    Scales, rounds to the nearest integer with ties to even and scales back.
    Spark's `round` rounds ties away from zero and `bround` rounds the decimal
    expansion, and both disagree with NumPy on values such as 0.50145.
    A result of -0.0 is returned as 0.0 (adding +0.0 turns -0.0 into 0.0
    and leaves every other value unchanged).
    """
    factor = float(10**digits)
    return F.rint(x * F.lit(factor)) / F.lit(factor) + F.lit(0.0)


def ratio(a: Column, b: Column, digits: int = 4) -> Column:
    """A published ratio: safe division, infinities and NaN made null, rounded half to even."""
    return round_half_even(finite_or_null(safe_divide(a, b)), digits)


def clipped_score(x: Column, low: float = 0.0, high: float = 100.0) -> Column:
    """Clamp a score to [low, high]; a null input stays null (greatest/least alone would give `low`)."""
    return F.when(x.isNotNull(), F.least(F.greatest(x, F.lit(low)), F.lit(high)))


def risk_rating(score: Column, low_below: float = 25.0, medium_below: float = 50.0) -> Column:
    """Rating band of a risk score: Low below 25, Medium below 50, otherwise (null included) High."""
    return (
        F.when(score < low_below, F.lit("Low Risk"))
        .when(score < medium_below, F.lit("Medium Risk"))
        .otherwise(F.lit("High Risk"))
    )
