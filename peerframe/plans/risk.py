"""Risk scorecards: leverage, earnings volatility, market beta and cash-flow quality on a 0-100 scale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerframe.functions.numeric import clipped_score, risk_rating, round_half_even
from peerframe.operators.dimension import Universe
from peerframe.plans.panel import year_filter

COMPONENTS = ["Leverage", "Volatility", "Market_Risk", "FCF_Quality"]


def growth_volatility(ratios: DataFrame) -> DataFrame:
    """Sample std of each ticker's published (rounded, finite) net income growth over all years."""
    return ratios.groupBy("Ticker").agg(F.stddev_samp("NetIncome_Growth").alias("growth_volatility"))


def _components(ratios: DataFrame, betas: DataFrame, universe: Universe) -> DataFrame:
    """Ticker, Year and the four clipped components for every ratio row.

    Volatility is over all years and the beta is today's, also for past
    years, as in the scorecard this reproduces.
    """
    c = F.col
    vol = growth_volatility(ratios)
    joined = ratios.select("Ticker", "Year", "NetDebtToEBITDA", "FCF_Conversion").join(
        vol, "Ticker", "left"
    ).join(universe.bounded(betas), "Ticker", "left")
    raw = {
        "Leverage": c("NetDebtToEBITDA") / F.lit(3.0) * F.lit(100.0),
        "Volatility": c("growth_volatility") / F.lit(0.4) * F.lit(100.0),
        "Market_Risk": (c("Beta") - F.lit(0.5)) / F.lit(1.5) * F.lit(100.0),
        "FCF_Quality": (F.lit(1.5) - c("FCF_Conversion")) / F.lit(1.5) * F.lit(100.0),
    }
    return joined.select(
        "Ticker", "Year", *[round_half_even(clipped_score(e), 3).alias(k) for k, e in raw.items()]
    )


def risk_components(
    ratios: DataFrame, betas: DataFrame, universe: Universe, year: int | None = None
) -> DataFrame:
    """The four components for each company with a ratio row in one year (default: latest)."""
    comps = _components(ratios, betas, universe)
    return comps.filter(year_filter(ratios, year)).select("Ticker", *COMPONENTS)


def _score(df: DataFrame, universe: Universe) -> DataFrame:
    present = [F.col(k).isNotNull().cast("int") for k in COMPONENTS]
    count = present[0] + present[1] + present[2] + present[3]
    total = F.lit(0.0)
    for k in COMPONENTS:
        total = total + F.coalesce(F.col(k), F.lit(0.0))
    score = round_half_even(F.when(count > 0, total / count), 1)
    return universe.labels(df, "Company").withColumn("Risk_Score", score).withColumn(
        "Risk_Rating", risk_rating(F.col("Risk_Score"))
    )


def risk_scorecard(
    ratios: DataFrame, betas: DataFrame, universe: Universe, year: int | None = None
) -> DataFrame:
    """Components, average score (1 dp) and rating per company, safest first."""
    scored = _score(risk_components(ratios, betas, universe, year), universe)
    return safest_first(scored.select("Ticker", "Company", *COMPONENTS, "Risk_Score", "Risk_Rating"))


def safest_first(scorecard: DataFrame) -> DataFrame:
    return scorecard.orderBy(F.col("Risk_Score").asc_nulls_last(), "Ticker")


def risk_scorecard_all_years(ratios: DataFrame, betas: DataFrame, universe: Universe) -> DataFrame:
    """The scorecard of every company-year, to follow ratings over time."""
    scored = _score(_components(ratios, betas, universe), universe)
    return scored.select("Ticker", "Year", "Company", *COMPONENTS, "Risk_Score", "Risk_Rating")
