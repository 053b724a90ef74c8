"""What changed between two states of the wide company-year panel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerframe.schemas import WIDE_NUMERIC


def panel_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Ticker, Year, metric, old_value, new_value for every measure and ratio that differs.

    A company-year that one side lacks counts as null there in every metric.
    """
    before = old.select("Ticker", "Year", F.struct(*WIDE_NUMERIC).alias("old"))
    after = new.select("Ticker", "Year", F.struct(*WIDE_NUMERIC).alias("new"))
    pairs = [
        F.struct(F.lit(c).alias("metric"), F.col(f"old.{c}").alias("old_value"), F.col(f"new.{c}").alias("new_value"))
        for c in WIDE_NUMERIC
    ]
    long = before.join(after, ["Ticker", "Year"], "full").select("Ticker", "Year", F.inline(F.array(*pairs)))
    return long.filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
