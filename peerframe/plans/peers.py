"""Peer comparisons: one-year comparison tables, peer statistics and implied valuations.

Peers of a company are the other companies of its peer group with a row in
the same year; a null peer group is a group of its own. Statistics for
every company at once use the leave-one-out operator, which never pairs
companies with each other, so the work grows with the number of companies,
not with the square of a group's size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerframe.functions.numeric import round_half_even
from peerframe.operators.dimension import Universe
from peerframe.operators.order_stats import group_summary, leave_one_out
from peerframe.operators.resampling import median_ranges
from peerframe.plans.panel import year_filter
from peerframe.schemas import RATIO_NAMES, SCALE

OPERATING_BILLIONS = {"Revenue_B": "Revenue", "EBITDA_B": "EBITDA", "NetIncome_B": "NetIncome", "FCF_B": "FCF"}
OPERATING_RATIOS = [
    "Revenue_Growth",
    "NetIncome_Growth",
    "EBITDA_Margin",
    "Net_Margin",
    "FCF_Margin",
    "ROE",
    "ROA",
    "FCF_Conversion",
    "NetDebtToEBITDA",
    "InterestCoverage",
]
OPERATING_COLUMNS = list(OPERATING_BILLIONS) + OPERATING_RATIOS
VALUATION_COLUMNS = ["MarketCap_B", "EV_B", "EV_EBITDA", "EV_Revenue", "PE", "FCF_Yield"]
COMPARISON_METRICS = OPERATING_COLUMNS + VALUATION_COLUMNS

# Multiples that set an implied price, with their display names.
MULTIPLES = {"EV_EBITDA": "EV/EBITDA", "EV_Revenue": "EV/Revenue", "PE": "P/E"}


def operating_comparison(wide: DataFrame, universe: Universe, year: int | None = None) -> DataFrame:
    """Per company in one year: size in billions (2 dp) and ten operating ratios as published."""
    snap = wide.filter(year_filter(wide, year))
    billions = [
        round_half_even(F.col(src) / F.lit(1000.0), 2).alias(name) for name, src in OPERATING_BILLIONS.items()
    ]
    return universe.labels(snap, "Company").select("Ticker", "Company", *billions, *OPERATING_RATIOS)


def valuation_comparison(wide: DataFrame, universe: Universe, year: int | None = None) -> DataFrame:
    """Per company in one year: market cap and EV in billions and the multiples, 2 dp; FCF yield as published."""
    snap = wide.filter(year_filter(wide, year))
    c = F.col
    return universe.labels(snap, "Company").select(
        "Ticker",
        "Company",
        round_half_even(c("MarketCap") / F.lit(1e9), 2).alias("MarketCap_B"),
        round_half_even(c("EV") / F.lit(1e9), 2).alias("EV_B"),
        round_half_even(c("EV_EBITDA"), 2).alias("EV_EBITDA"),
        round_half_even(c("EV_Revenue"), 2).alias("EV_Revenue"),
        round_half_even(c("PE"), 2).alias("PE"),
        "FCF_Yield",
    )


def comparison_table(wide: DataFrame, universe: Universe, year: int | None = None) -> DataFrame:
    """Operating and valuation comparisons side by side, one row per company of the year."""
    op = operating_comparison(wide, universe, year)
    val = valuation_comparison(wide, universe, year).drop("Company")
    return op.join(val, "Ticker")


def _with_group(df: DataFrame, universe: Universe) -> DataFrame:
    return universe.labels(df, "peer_group")


def _long(df: DataFrame, ids: list[str], metrics: list[str], name: str = "metric") -> DataFrame:
    return df.unpivot(ids, metrics, name, "value")


def _subject_group(df: DataFrame, members: DataFrame, subject: str) -> DataFrame:
    """Members restricted to the subject's peer group; empty when the subject has no row."""
    grp = df.filter(F.col("Ticker") == F.lit(subject)).select(F.col("peer_group").alias("__sg"))
    return members.join(F.broadcast(grp), F.col("peer_group").eqNullSafe(F.col("__sg")), "left_semi")


def _rounded_stats(df: DataFrame, digits: int = 2) -> list:
    return [round_half_even(F.col(c), digits).alias(c) for c in ("median", "mean", "high", "low")]


def peer_statistics_all(wide: DataFrame, universe: Universe, year: int | None = None) -> DataFrame:
    """Leave-one-out peer median, mean, high and low (2 dp) of the 20 comparison measures, per company."""
    comp = _with_group(comparison_table(wide, universe, year), universe)
    members = _long(comp, ["Ticker", "peer_group"], COMPARISON_METRICS)
    loo = leave_one_out(members, ["peer_group", "metric"], "Ticker", "value")
    return loo.select("Ticker", "metric", "n", *_rounded_stats(loo))


def peer_statistics(
    wide: DataFrame, universe: Universe, subject: str = "VQXN", year: int | None = None
) -> DataFrame:
    """Peer median, mean, high and low (2 dp) of the 20 comparison measures over one subject's peers."""
    comp = _with_group(comparison_table(wide, universe, year), universe)
    members = _long(_subject_group(comp, comp, subject), ["Ticker", "peer_group"], COMPARISON_METRICS)
    loo = leave_one_out(members, ["peer_group", "metric"], "Ticker", "value")
    return loo.filter(F.col("Ticker") == F.lit(subject)).select("metric", "n", *_rounded_stats(loo))


def _multiple_members(wide: DataFrame, universe: Universe) -> DataFrame:
    grouped = _with_group(wide.select("Ticker", "Year", *MULTIPLES), universe)
    return _long(grouped, ["Ticker", "Year", "peer_group"], list(MULTIPLES), "multiple")


def peer_multiples(
    wide: DataFrame, universe: Universe, subject: str = "VQXN", year: int | None = None
) -> DataFrame:
    """Peer n, median and mean (unrounded) of EV/EBITDA, EV/revenue and P/E for one subject."""
    snap = wide.filter(year_filter(wide, year))
    members = _multiple_members(snap, universe)
    members = _subject_group(members, members, subject)
    loo = leave_one_out(members, ["peer_group", "Year", "multiple"], "Ticker", "value")
    return loo.filter(F.col("Ticker") == F.lit(subject)).select(
        "multiple", "n", F.col("median").alias("peer_median"), F.col("mean").alias("peer_mean")
    )


def implied_price(multiple: Column) -> Column:
    """Share price at a value of the row's `multiple`, from EBITDA, Revenue, NetIncome, NetDebt and Shares."""
    c, s = F.col, F.lit(SCALE)

    def ev_based(measure: str) -> Column:
        return F.try_divide(c(measure) * s * multiple - c("NetDebt") * s, c("Shares"))

    return (
        F.when(c("multiple") == "EV_EBITDA", ev_based("EBITDA"))
        .when(c("multiple") == "EV_Revenue", ev_based("Revenue"))
        .otherwise(F.try_divide(c("NetIncome") * s * multiple, c("Shares")))
    )


def _priced(stats: DataFrame, wide: DataFrame) -> DataFrame:
    """Add what `implied_price` needs, the close, and the multiple's display name as Multiple."""
    label = F.element_at(F.create_map(*[F.lit(x) for kv in MULTIPLES.items() for x in kv]), F.col("multiple"))
    rows = wide.select("Ticker", "Year", "EBITDA", "Revenue", "NetIncome", "NetDebt", "Shares", "Close")
    return stats.withColumn("__label", label).join(rows, ["Ticker", "Year"])


def _implied(loo: DataFrame, wide: DataFrame) -> DataFrame:
    """Implied price and upside per (Ticker, Year, multiple) from the peer median multiple."""
    c = F.col
    return (
        _priced(loo, wide)
        .withColumn("Implied_Price", implied_price(c("median")))
        .select(
            "Ticker",
            "Year",
            c("__label").alias("Multiple"),
            c("median").alias("Peer_Median"),
            c("mean").alias("Peer_Mean"),
            "Implied_Price",
            c("Close").alias("Current_Price"),
            (F.try_divide(c("Implied_Price"), c("Close")) - F.lit(1.0)).alias("Upside"),
        )
    )


def implied_price_ranges(wide: DataFrame, universe: Universe, year: int | None = None) -> DataFrame:
    """Implied prices of one year with the range in which nine of ten other draws of the same peers would put them."""
    snap = wide.filter(year_filter(wide, year))
    spread = median_ranges(_multiple_members(snap, universe), ["peer_group", "Year", "multiple"], "Ticker", "value")
    ends = F.array(implied_price(F.col("low")), implied_price(F.col("high")))
    # A company with losses is worth less at a higher multiple.
    return _priced(spread, snap).select(
        "Ticker",
        F.col("__label").alias("Multiple"),
        "n",
        implied_price(F.col("median")).alias("Implied_Price"),
        F.array_min(ends).alias("Price_Low"),
        F.array_max(ends).alias("Price_High"),
        F.col("Close").alias("Current_Price"),
    )


def implied_valuation_history(wide: DataFrame, universe: Universe) -> DataFrame:
    """Implied prices at peer median multiples for every company and every year."""
    members = _multiple_members(wide, universe)
    loo = leave_one_out(members, ["peer_group", "Year", "multiple"], "Ticker", "value")
    return _implied(loo, wide)


def implied_valuation_all(wide: DataFrame, universe: Universe, year: int | None = None) -> DataFrame:
    """Implied prices at peer median multiples for every company of one year."""
    snap = wide.filter(year_filter(wide, year))
    members = _multiple_members(snap, universe)
    loo = leave_one_out(members, ["peer_group", "Year", "multiple"], "Ticker", "value")
    return _implied(loo, snap).drop("Year")


def implied_valuation(
    wide: DataFrame, universe: Universe, subject: str = "VQXN", year: int | None = None
) -> DataFrame:
    """One subject valued at its peers' median multiples: three rows, none if it has no row that year."""
    snap = wide.filter(year_filter(wide, year))
    members = _multiple_members(snap, universe)
    members = _subject_group(members, members, subject)
    loo = leave_one_out(members, ["peer_group", "Year", "multiple"], "Ticker", "value").filter(
        F.col("Ticker") == F.lit(subject)
    )
    return _implied(loo, snap).drop("Ticker", "Year")


def ratio_members(wide: DataFrame, universe: Universe) -> DataFrame:
    """Long table (peer_group, Year, metric, Ticker, value) of the 27 ratios."""
    grouped = _with_group(wide.select("Ticker", "Year", *RATIO_NAMES), universe)
    return _long(grouped, ["Ticker", "Year", "peer_group"], RATIO_NAMES)


def peer_group_benchmarks(wide: DataFrame, universe: Universe) -> DataFrame:
    """Exact median, mean, high and low of every ratio per peer group and year (unrounded)."""
    summary = group_summary(ratio_members(wide, universe), ["peer_group", "Year", "metric"], "value", "Ticker")
    return summary.select("peer_group", "Year", "metric", "n", "median", "mean", "high", "low")


def approx_peer_statistics_all(wide: DataFrame, universe: Universe, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of every ratio per peer group and year, with exact n and mean.

    Quartiles come from Spark's mergeable quantile sketch: map tasks build
    partial sketches, so a large group never gathers on one task, and the
    rank error is at most n / accuracy.
    """
    members = ratio_members(wide, universe).filter(F.col("value").isNotNull())
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    out = members.groupBy("peer_group", "Year", "metric").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("value").try_cast("decimal(38,8)")).alias("__exact"),
        F.count(F.col("value").try_cast("decimal(38,8)")).alias("__exact_n"),
        F.avg("value").alias("__avg"),
        q.alias("__q"),
    )
    mean = F.when(
        F.col("__exact_n") == F.col("n"), F.col("__exact").cast("double") / F.col("n")
    ).otherwise(F.col("__avg"))
    return out.select(
        "peer_group",
        "Year",
        "metric",
        "n",
        mean.alias("mean"),
        F.col("__q")[0].alias("p25"),
        F.col("__q")[1].alias("p50"),
        F.col("__q")[2].alias("p75"),
    )
