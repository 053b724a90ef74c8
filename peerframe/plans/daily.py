"""Market values and multiples on every trading day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peerframe.functions.numeric import round_half_even
from peerframe.operators.dimension import Universe
from peerframe.plans.ratios import level_ratio_expressions
from peerframe.schemas import SCALE, VALUATION_RATIOS


def daily_multiples(panel: DataFrame, cutoffs: DataFrame, prices: DataFrame, universe: Universe) -> DataFrame:
    """Each current price valued with the measures of the company's latest closed fiscal year.

    A fiscal year is in force from its cutoff to the day before the cutoff of
    the next year that the panel has, so a price meets at most one. Prices of
    tickers outside the universe, the market index among them, are dropped
    before the join.
    """
    years = panel.join(cutoffs.filter("cutoff is not null"), ["Ticker", "Year"]).select(
        "Ticker", "Year", "cutoff", "Shares", "NetDebt", "NetIncome", "EBITDA", "Revenue", "FCF"
    )
    until = F.lead("cutoff").over(Window.partitionBy("Ticker").orderBy("Year"))
    years = years.withColumn("until", F.coalesce(until, F.lit("9999-12-31").cast("date")))
    days = universe.restrict(prices).select(
        F.col("ticker").alias("Ticker"), "trade_date", round_half_even(F.col("close"), 2).alias("Close")
    )
    in_force = (F.col("d.Ticker") == F.col("y.Ticker")) & (F.col("trade_date") >= F.col("cutoff"))
    in_force &= F.col("trade_date") < F.col("until")
    valued = (
        days.alias("d")
        .join(years.alias("y"), in_force)
        .drop(F.col("y.Ticker"))
        .withColumn("MarketCap", round_half_even(F.col("Close") * F.col("Shares"), 2))
        .withColumn("EV", round_half_even(F.col("MarketCap") + F.col("NetDebt") * F.lit(SCALE), 2))
    )
    ratios = level_ratio_expressions()
    return valued.select(
        "Ticker", "trade_date", "Year", "Close", "MarketCap", "EV", *(ratios[r].alias(r) for r in VALUATION_RATIOS)
    )
