"""Column expressions shared by every job: safe arithmetic, rounding, parsing and formatting."""

from peerframe.functions.numeric import (
    clipped_score,
    finite_or_null,
    ratio,
    risk_rating,
    round_half_even,
    safe_divide,
)
from peerframe.functions.text import (
    format_fixed,
    format_multiple,
    format_percent,
    is_number,
    parse_metric,
    parse_trimmed_metric,
    parse_number,
    strip_space,
)

__all__ = [
    "clipped_score",
    "finite_or_null",
    "format_fixed",
    "format_multiple",
    "format_percent",
    "is_number",
    "parse_metric",
    "parse_trimmed_metric",
    "parse_number",
    "ratio",
    "risk_rating",
    "round_half_even",
    "safe_divide",
    "strip_space",
]
