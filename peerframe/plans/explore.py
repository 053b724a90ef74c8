"""Exploratory analyses: trends, one-year comparisons, correlations and outliers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerframe.functions.numeric import round_half_even
from peerframe.operators.dimension import Universe
from peerframe.plans.panel import year_filter
from peerframe.schemas import CORRELATION_RATIOS, WIDE_COLUMNS, WIDE_NUMERIC

ANALYSES = {
    "growth_analysis": ["Revenue_Growth", "NetIncome_Growth", "EBITDA_Growth", "FCF_Growth"],
    "margin_analysis": ["Net_Margin", "Operating_Margin", "EBITDA_Margin", "FCF_Margin"],
    "cashflow_analysis": ["FCF_Conversion", "OCF_to_NetIncome", "FCF_to_EBITDA"],
    "leverage_analysis": ["NetDebtToEBITDA", "InterestCoverage", "Debt_to_Equity"],
    "valuation_analysis": ["PE", "EV_EBITDA", "EV_Revenue", "FCF_Yield"],
}


def display_name(df: DataFrame, universe: Universe) -> DataFrame:
    """Add Company: the firm's name, or the ticker when the name is missing."""
    return universe.labels(df, "Company").withColumn("Company", F.coalesce(F.col("Company"), F.col("Ticker")))


def metric_trends(wide: DataFrame, universe: Universe, metrics: list[str] | None = None) -> DataFrame:
    """Long yearly series (metric, Ticker, Company, Year, value), ordered by metric, Company, Ticker, Year."""
    metrics = metrics or WIDE_NUMERIC
    long = wide.select("Ticker", "Year", *metrics).unpivot(["Ticker", "Year"], metrics, "metric", "value")
    return (
        display_name(long, universe)
        .select("metric", "Ticker", "Company", "Year", "value")
        .orderBy("metric", "Company", "Ticker", "Year")
    )


def comparison(wide: DataFrame, universe: Universe, metrics: list[str], year: int | None = None) -> DataFrame:
    """Chosen ratios for one year (default: latest), labelled and ordered by Company, then Ticker."""
    snap = wide.filter(year_filter(wide, year)).select("Ticker", *metrics)
    return display_name(snap, universe).select("Ticker", "Company", *metrics).orderBy("Company", "Ticker")


CHOSEN_METRICS = ("Revenue", "Net_Margin", "ROE", "FCF_Conversion", "PE", "Revenue_Growth")


def chosen_metrics(
    wide: DataFrame, universe: Universe, metrics: Sequence[str] = CHOSEN_METRICS, year: int | None = None
) -> DataFrame:
    """Any metrics side by side: a `comparison` of one year (default: latest; 4 dp) and the `trend` over all years.

    Names match exactly; a repeated one counts once and an unknown one is an error.
    """
    metrics = list(dict.fromkeys(metrics))
    if unknown := [m for m in metrics if m not in WIDE_NUMERIC]:
        raise ValueError(f"no such metrics: {', '.join(map(str, unknown))}")
    if not metrics:
        raise ValueError("name at least one metric")
    trend = wide.select("Ticker", "Year", *metrics).unpivot(["Ticker", "Year"], metrics, "metric", "value")
    compared = trend.filter(year_filter(wide, year)).withColumn("value", round_half_even(F.col("value"), 4))
    both = compared.withColumn("view", F.lit("comparison")).union(trend.withColumn("view", F.lit("trend")))
    return display_name(both, universe).select("view", "metric", "Ticker", "Company", "Year", "value")


def ratio_correlation(ratios: DataFrame, metrics: list[str] | None = None) -> DataFrame:
    """Pearson correlation of each ordered pair of ratios over rows where both are present.

    Each row emits one (x, y) value pair per unordered pair of metrics, and a
    grouped aggregate of pairwise-complete count and co-moments (`regr_*`
    skip rows where either side is null) reduces them; partial aggregation
    collapses the emitted pairs inside each map task, so only one row per
    pair and task is shuffled. The matrix is then mirrored. `corr` is not
    used because it raises on a constant column under ANSI mode.
    """
    metrics = metrics or CORRELATION_RATIOS
    pairs = [(a, b) for i, a in enumerate(metrics) for b in metrics[i:]]
    emitted = ratios.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(a).alias("x"), F.col(b).alias("y"))
                    for a, b in pairs
                ]
            )
        )
    )
    moments = emitted.groupBy("a", "b").agg(
        F.regr_count("y", "x").alias("n"),
        F.regr_sxx("y", "x").alias("sxx"),
        F.regr_syy("y", "x").alias("syy"),
        F.regr_sxy("y", "x").alias("sxy"),
    )
    defined = (F.col("n") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0)
    r = F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy"))
    corr = F.when(defined, F.when(F.col("a") == F.col("b"), F.lit(1.0)).otherwise(
        F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0))
    ))
    both = F.array(
        F.struct(F.col("a").alias("metric_x"), F.col("b").alias("metric_y")),
        F.struct(F.col("b").alias("metric_x"), F.col("a").alias("metric_y")),
    )
    return (
        moments.select(F.explode(F.array_distinct(both)).alias("p"), corr.alias("corr"), F.col("n").cast("long").alias("n"))
        .select("p.metric_x", "p.metric_y", "corr", "n")
    )


def with_zscores(wide: DataFrame, columns: list[str], tolerance: float = 1e-6) -> DataFrame:
    """The panel with z_<column> for each of the columns, standardised within each Year.

    Per-year means and sample deviations are one grouped aggregate (one row
    per year, broadcast) joined back on Year, so no window puts a whole year
    on one task. z is 0 when the deviation is at most `tolerance`.
    """
    stats = wide.groupBy("Year").agg(
        *[F.avg(c).alias(f"__mu_{c}") for c in columns],
        *[F.stddev_samp(c).alias(f"__sd_{c}") for c in columns],
    )
    # One row per calendar year: the row count is bounded by the calendar, not the data.
    joined = wide.join(F.broadcast(stats), "Year")
    zs = []
    for c in columns:
        x, mu, sd = F.col(c), F.col(f"__mu_{c}"), F.col(f"__sd_{c}")
        z = F.when(x.isNotNull(), F.when(sd > tolerance, (x - mu) / sd).otherwise(F.lit(0.0)))
        zs.append(z.alias(f"z_{c}"))
    return joined.select(*wide.columns, *zs)


def yearly_zscores(wide: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Ticker, Year and z_<column> for each numeric column, standardised within each Year."""
    columns = columns or WIDE_NUMERIC
    return with_zscores(wide, columns).select("Ticker", "Year", *(f"z_{c}" for c in columns))


def outlier_scores(wide: DataFrame, threshold: float = 2.5) -> DataFrame:
    """The wide panel plus outlier_flag (any |z| above threshold) and outlier_score (largest |z|, 2 dp)."""
    largest = F.greatest(*(F.abs(F.col(f"z_{c}")) for c in WIDE_NUMERIC))
    return with_zscores(wide, WIDE_NUMERIC).select(
        *WIDE_COLUMNS,
        F.coalesce(largest > F.lit(threshold), F.lit(False)).alias("outlier_flag"),
        round_half_even(largest, 2).alias("outlier_score"),
    )


def flagged_outliers(scores: DataFrame) -> DataFrame:
    """Flagged company-years with their score and raw measures, most extreme first."""
    return (
        scores.filter(F.col("outlier_flag"))
        .select("Ticker", "Year", "outlier_score", *WIDE_NUMERIC)
        .orderBy(F.col("outlier_score").desc(), "Ticker", "Year")
    )
