"""Backward as-of lookup of fiscal-year closes.

Spark has no as-of join. A range join `trade_date <= cutoff` would repeat
each price for every later year, so instead every price is assigned to the
first fiscal year whose cutoff it can serve, each (ticker, fiscal year)
bucket keeps only its latest row (a partial aggregate, so the shuffle moves
at most one row per bucket and map task), and a short running window over
each ticker's years carries the last bucket forward into years without
prices. The ordering struct starts with trade_date and then follows the
current-row rule (pulled_at, pull_id, close with null lowest), so the raw
price pulls need no separate de-duplication pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peerframe.functions.numeric import round_half_even
from peerframe.operators.dimension import Universe
from peerframe.operators.fiscal import cutoff_date, year_end_parts


def price_windows(span: DataFrame, universe: Universe) -> DataFrame:
    """Per ticker: price window bounds and parsed fiscal year-end (valid year-ends only)."""
    fye = universe.frame.select("Ticker", "fiscal_year_end")
    valid, month, day = year_end_parts(F.col("fiscal_year_end"))
    return (
        span.join(fye, "Ticker")
        .select(
            F.col("Ticker").alias("__t"),
            "first_year",
            "last_year",
            F.make_date(F.col("first_year") - 1, F.lit(12), F.lit(1)).alias("win_start"),
            F.make_date(F.col("last_year") + 1, F.lit(1), F.lit(15)).alias("win_end"),
            valid.alias("fy_valid"),
            month.alias("fy_month"),
            day.alias("fy_day"),
        )
        .filter(F.col("fy_valid"))
    )


def close_buckets(prices: DataFrame, windows: DataFrame, universe: Universe) -> DataFrame:
    """Ticker, Year, p: the latest price row (as a struct) of each fiscal-year bucket.

    `windows` is `price_windows(...)`. `prices` may be raw pulls, current
    prices or any slice of them: buckets of different slices combine by
    taking the maximum `p`, which is how the streaming job folds in batches.
    """
    windows = universe.bounded(windows)
    d = F.col("trade_date")
    in_window = (F.col("ticker") == F.col("__t")) & (d >= F.col("win_start")) & (d < F.col("win_end"))
    y = F.year(d)
    own_cutoff = cutoff_date(y, F.col("fy_valid"), F.col("fy_month"), F.col("fy_day"))
    bucket = F.greatest(F.when(d <= own_cutoff, y).otherwise(y + 1), F.col("first_year"))
    return (
        prices.join(windows, in_window)
        .select(F.col("ticker").alias("Ticker"), bucket.alias("Year"), "last_year",
                F.struct(d.alias("trade_date"), "pulled_at", "pull_id", "close").alias("p"))
        .filter(F.col("Year") <= F.col("last_year"))
        .groupBy("Ticker", "Year")
        .agg(F.max("p").alias("p"))
    )


def closes_from_buckets(buckets: DataFrame, cutoffs: DataFrame, merge: bool = False) -> DataFrame:
    """Carry each ticker's latest bucket forward over its cutoff years; years before any price get no row.

    With `merge=True` the buckets may repeat a (Ticker, Year), as a log of
    per-batch buckets does, and are first reduced by their maximum.
    """
    if merge:
        buckets = buckets.groupBy("Ticker", "Year").agg(F.max("p").alias("p"))
    years = cutoffs.filter(F.col("cutoff").isNotNull()).select("Ticker", "Year")
    upto = Window.partitionBy("Ticker").orderBy("Year").rowsBetween(Window.unboundedPreceding, 0)
    return (
        years.join(buckets, ["Ticker", "Year"], "left")
        .withColumn("p", F.last("p", ignorenulls=True).over(upto))
        .filter(F.col("p").isNotNull())
        .select(
            "Ticker",
            "Year",
            round_half_even(F.col("p.close"), 2).alias("Close"),
            F.col("p.trade_date").alias("close_date"),
        )
    )


def fiscal_year_closes(prices: DataFrame, cutoffs: DataFrame, span: DataFrame, universe: Universe) -> DataFrame:
    """Ticker, Year, Close (2 dp, half to even) and close_date of the last current price on or before each cutoff.

    `prices` may be raw pulls or current prices: the latest trade date of a
    bucket is resolved by the current-row rule either way. A null latest
    close stays null rather than falling back to an earlier day.
    """
    return closes_from_buckets(close_buckets(prices, price_windows(span, universe), universe), cutoffs)
