"""Parsing vendor and display strings into numbers, and numbers into display strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction, optional exponent.
# Text such as 'nan', 'inf', '1,234', '12.5%', '$1.00' or '' does not match.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def strip_space(s: Column) -> Column:
    """Remove leading and trailing white space, tabs and Unicode spaces included."""
    return F.regexp_replace(s, r"(?U)^\s+|\s+$", "")


def is_number(s: Column) -> Column:
    """True when the trimmed text is a plain decimal number (null text gives null)."""
    return strip_space(s).rlike(NUMBER_PATTERN)


def parse_number(s: Column) -> Column:
    """The trimmed text as a double when it is a plain decimal number, else null."""
    t = strip_space(s)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def parse_trimmed_metric(t: Column) -> Column:
    """`parse_metric` for a cell already stripped of surrounding white space."""
    body = strip_space(F.regexp_replace(t, r"(?s).$", ""))
    number = F.when(body.rlike(NUMBER_PATTERN), body.try_cast("double"))
    whole = F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
    return (
        F.when(t.endswith("%"), number / F.lit(100.0))
        .when(t.endswith("x"), number)
        .otherwise(whole)
    )


def parse_metric(s: Column) -> Column:
    """Parse a display cell: 'p%' gives p / 100, 'mx' gives m, a plain number itself; junk gives null."""
    return parse_trimmed_metric(strip_space(s))


def format_fixed(x: Column, digits: int) -> Column:
    """Fixed-point text with `digits` decimals, ties to even on the exact double, no separators.

    `format_number` rounds the exact binary value half to even, as Python's
    fixed-point format does; its thousands separators are removed.
    """
    return F.regexp_replace(F.format_number(x, digits), ",", "")


def format_percent(x: Column, digits: int = 1) -> Column:
    """A fraction shown as a percentage, e.g. 0.1234 -> '12.3%'."""
    return F.concat(format_fixed(x * F.lit(100.0), digits), F.lit("%"))


def format_multiple(x: Column, digits: int = 2) -> Column:
    """A multiple with an x suffix, e.g. 1.5 -> '1.50x'."""
    return F.concat(format_fixed(x, digits), F.lit("x"))
