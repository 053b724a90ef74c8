"""Rankings within peer groups, and how well implied upside foretold returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peerframe.functions.numeric import round_half_even
from peerframe.operators.dimension import Universe
from peerframe.operators.order_stats import ranked
from peerframe.plans.explore import display_name
from peerframe.schemas import WIDE_NUMERIC


def peer_rankings(wide: DataFrame, universe: Universe) -> DataFrame:
    """Rank of every company within its peer group and year on every measure and ratio, greatest value first.

    Equal values share a rank. previous_rank is the company's rank of the year
    before, null if it had none. A null peer group is a group of its own.
    """
    grouped = universe.labels(wide.select("Ticker", "Year", *WIDE_NUMERIC), "peer_group")
    members = grouped.unpivot(["Ticker", "Year", "peer_group"], WIDE_NUMERIC, "metric", "value")
    found = ranked(members, ["peer_group", "Year", "metric"], "value", "Ticker")
    found = found.withColumn("rank", (F.col("n") - F.col("last") + 1).cast("int"))
    by_year = Window.partitionBy("Ticker", "metric").orderBy("Year")
    before = F.when(F.lag("Year").over(by_year) == F.col("Year") - 1, F.lag("rank").over(by_year))
    return display_name(found.withColumn("previous_rank", before), universe).select(
        "peer_group", "Year", "metric", "Ticker", "Company", "value", "rank", "n", "previous_rank"
    )


def upside_backtest(valuations: DataFrame, panel: DataFrame) -> DataFrame:
    """Per year and multiple, how the implied upside of companies relates to their return of the next year.

    `valuations` holds implied prices for all years. Only companies with both
    an upside and a next return count. rank_corr is the correlation of their
    ranks, ties at their mean rank; null for fewer than two companies or if
    either side is all equal.
    """
    closes = panel.select("Ticker", "Year", "Close")
    later = closes.select("Ticker", (F.col("Year") - 1).alias("Year"), F.col("Close").alias("later"))
    returns = closes.join(later, ["Ticker", "Year"]).select(
        "Ticker", "Year", round_half_even(F.try_divide("later", "Close") - F.lit(1.0), 4).alias("gain")
    )
    rows = valuations.select("Ticker", "Year", "Multiple", round_half_even(F.col("Upside"), 4).alias("upside"))
    rows = rows.join(returns, ["Ticker", "Year"]).filter("upside is not null and gain is not null")
    group = ["Year", "Multiple"]
    mean_rank = (F.col("first") + F.col("last")) / F.lit(2.0)
    for column in ("upside", "gain"):
        rows = ranked(rows, group, column, "Ticker").withColumn(f"{column}_rank", mean_rank)
        rows = rows.drop("n", "first", "last")
    cheap = F.col("upside") > 0
    found = rows.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_sxx("gain_rank", "upside_rank").alias("sxx"),
        F.regr_syy("gain_rank", "upside_rank").alias("syy"),
        F.regr_sxy("gain_rank", "upside_rank").alias("sxy"),
        F.count_if(cheap).alias("n_cheap"),
        F.avg(F.when(cheap, F.col("gain"))).alias("cheap_return"),
        F.avg(F.when(~cheap, F.col("gain"))).alias("other_return"),
    )
    corr = F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy"))
    corr = F.when((F.col("sxx") > 0) & (F.col("syy") > 0), F.greatest(F.least(corr, F.lit(1.0)), F.lit(-1.0)))
    return found.select(*group, "n", corr.alias("rank_corr"), "n_cheap", "cheap_return", "other_return")
