"""Price feed: current adjusted closes and a data-quality summary of the pulls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerframe.operators.dimension import Universe

PRICE_KEY = ["ticker", "trade_date"]


def latest_pull_per_key(rows: DataFrame) -> DataFrame:
    """Reduce price rows to the current row per (ticker, trade_date), its pull_id included (idempotent, order-free).

    Latest pulled_at wins, then the greatest pull_id, then the greatest close
    with null lowest. Grouping by ticker and day spreads even the market
    index, a tenth of all rows, over many tasks.
    """
    winner = F.max(F.struct("pulled_at", "pull_id", "close", "volume")).alias("w")
    return rows.groupBy(*PRICE_KEY).agg(winner).select(
        *PRICE_KEY, "w.close", "w.volume", "w.pulled_at", "w.pull_id"
    )


def latest_price_per_key(rows: DataFrame) -> DataFrame:
    """The current close and volume per (ticker, trade_date)."""
    return latest_pull_per_key(rows).drop("pull_id")


def current_prices(prices: DataFrame) -> DataFrame:
    """One current close and volume per ticker and trading day over all pulls."""
    return latest_price_per_key(prices)


def price_quality_report(prices: DataFrame, universe: Universe) -> DataFrame:
    """Per ticker: span, current days, null closes, days with conflicting closes, repeated rows.

    Rows are shuffled once, by ticker and day. Sorted within a day, a repeated
    row follows its copy, so repeats and the day's figures come from one pass.
    A NaN close differs from every other close of its day, another NaN included.
    """
    details = [c for c in prices.columns if c not in PRICE_KEY]
    within_day = Window.partitionBy(*PRICE_KEY).orderBy(*details)
    repeat = F.row_number().over(within_day) > 1
    for c in details:
        repeat = repeat & F.col(c).eqNullSafe(F.lag(c).over(within_day))
    nan_closes = F.count(F.when(~F.col("repeat") & F.isnan("close"), 1))
    per_day = prices.withColumn("repeat", repeat).groupBy(*PRICE_KEY).agg(
        F.max(F.struct("pulled_at", "pull_id", "close")).alias("w"),
        ((F.min("close") < F.max("close")) | (nan_closes >= 2)).alias("conflicting"),
        F.count(F.when(F.col("repeat"), 1)).alias("repeats"),
    )
    per_ticker = per_day.groupBy("ticker").agg(
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        F.count(F.lit(1)).alias("days"),
        F.count(F.when(F.col("w.close").isNull(), 1)).alias("null_closes"),
        F.count(F.when(F.col("conflicting"), 1)).alias("conflicting_days"),
        F.sum("repeats").alias("repeated_rows"),
    )
    members = universe.frame.select(F.col("Ticker").alias("__member"))
    return per_ticker.join(
        universe.bounded(members), F.col("ticker") == F.col("__member"), "left"
    ).select(
        "ticker",
        "first_date",
        "last_date",
        "days",
        "null_closes",
        "conflicting_days",
        F.col("repeated_rows").cast("bigint").alias("repeated_rows"),
        F.col("__member").isNotNull().alias("in_universe"),
    )


def price_adjustments(prices: DataFrame, tolerance: float = 0.0001) -> DataFrame:
    """Stretches of days whose closes a later pull changed by one factor, such as a split or dividend adjustment.

    A close is compared with the one that it replaced: that of the same day's
    pull before. In each pull, a stretch goes on while the ratio stays within
    `tolerance` of the stretch's first. Stretches that begin at a ratio of 1
    are left out. Closes that are not finite and positive are passed over.
    """
    pull = F.struct("pulled_at", "pull_id", "close")
    days = prices.groupBy(*PRICE_KEY).agg(F.array_sort(F.collect_set(pull)).alias("pulls")).filter(F.size("pulls") > 1)

    def usable(close: Column) -> Column:
        return (close > 0) & (close < float("inf"))

    def compared(new: Column, old: Column) -> Column:
        ratio = F.when(usable(new["close"]) & usable(old["close"]), new["close"] / old["close"])
        return F.struct(new["pulled_at"].alias("pulled_at"), new["pull_id"].alias("pull_id"), ratio.alias("ratio"))

    later, earlier = F.slice("pulls", F.lit(2), F.size("pulls") - 1), F.slice("pulls", F.lit(1), F.size("pulls") - 1)
    ratios = days.select(*PRICE_KEY, F.inline(F.zip_with(later, earlier, compared))).filter("ratio is not null")
    # A pull that only repeats known closes has no stretch to find; its days are not sorted.
    changed = F.max(F.abs(F.col("ratio") - 1)) > tolerance
    day = F.struct("trade_date", "ratio", "pulled_at")
    by_pull = ratios.groupBy("ticker", "pull_id").agg(changed.alias("changed"), F.collect_list(day).alias("days"))
    by_pull = by_pull.filter("changed").select("ticker", "pull_id", F.array_sort("days").alias("days"))
    runs = by_pull.select("ticker", "pull_id", F.inline(_constant_runs(F.col("days"), tolerance)))
    return runs.filter(F.abs(F.col("factor") - 1) > tolerance).select(
        "ticker", "pull_id", "first_date", "last_date", "days", "factor", "pulled_at"
    )


def _constant_runs(days: Column, tolerance: float) -> Column:
    """Cut sorted days into runs whose ratio stays within `tolerance` of the run's first ratio."""
    run_type = "struct<first_date:date,last_date:date,days:bigint,factor:double,pulled_at:timestamp>"

    def run(first: Column, last: Column, n: Column, factor: Column, pulled_at: Column) -> Column:
        return F.struct(
            first.alias("first_date"), last.alias("last_date"), n.alias("days"), factor.alias("factor"), pulled_at.alias("pulled_at")
        )

    def step(state: Column, day: Column) -> Column:
        now, date = state["run"], day["trade_date"]
        same = F.abs(day["ratio"] - now["factor"]) <= tolerance * now["factor"]
        longer = run(now["first_date"], date, now["days"] + 1, now["factor"], now["pulled_at"])
        new = run(date, date, F.lit(1).cast("long"), day["ratio"], day["pulled_at"])
        ended = F.when(now.isNull(), state["ended"]).otherwise(F.concat(state["ended"], F.array(now)))
        return F.struct(
            F.when(same, state["ended"]).otherwise(ended).alias("ended"), F.when(same, longer).otherwise(new).alias("run")
        )

    start = F.struct(F.array().cast(f"array<{run_type}>").alias("ended"), F.lit(None).cast(run_type).alias("run"))
    return F.aggregate(days, start, step, lambda state: F.concat(state["ended"], F.array(state["run"])))
