"""Vendor betas: one current beta per universe company."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerframe.operators.dimension import Universe


def current_betas(betas: DataFrame, universe: Universe, default: float = 1.0) -> DataFrame:
    """Each universe ticker's beta from its latest pull; null, NaN, zero or no pull gives `default`.

    Negative betas pass through. Older pulls never matter, even when the
    latest beta is null.
    """
    latest = betas.groupBy(F.col("ticker").alias("__bt")).agg(
        F.max(F.struct("pulled_at", "pull_id", "beta")).alias("w")
    )
    b = F.col("w.beta")
    usable = b.isNotNull() & ~F.isnan(b) & (b != 0.0)
    return (
        universe.frame.select("Ticker")
        .join(latest, F.col("Ticker") == F.col("__bt"), "left")
        .select("Ticker", F.when(usable, b).otherwise(F.lit(default)).alias("Beta"))
    )
