"""Display tables, dashboard datasets and CSV extracts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerframe.functions.text import (
    format_fixed,
    format_multiple,
    format_percent,
    parse_trimmed_metric,
    strip_space,
)
from peerframe.operators.dimension import Universe
from peerframe.plans.explore import display_name
from peerframe.plans.panel import year_filter
from peerframe.plans.peers import COMPARISON_METRICS
from peerframe.schemas import FINANCIAL_COLUMNS, MILLION_COLUMNS, RATIO_COLUMNS, SCALE

PERCENT_COLUMNS = [
    "Revenue_Growth", "NetIncome_Growth", "EBITDA_Margin", "Net_Margin", "FCF_Margin", "ROE", "ROA", "FCF_Yield",
]
MULTIPLE_2DP = ["FCF_Conversion", "NetDebtToEBITDA"]
MULTIPLE_1DP = ["InterestCoverage"]


def format_metric(name: str) -> Column:
    """A comparison column as display text: percent (1 dp), multiples with x, plain 2 dp otherwise."""
    x = F.col(name)
    if name in PERCENT_COLUMNS:
        return format_percent(x, 1).alias(name)
    if name in MULTIPLE_2DP:
        return format_multiple(x, 2).alias(name)
    if name in MULTIPLE_1DP:
        return format_multiple(x, 1).alias(name)
    return format_fixed(x, 2).alias(name)


def format_metrics(comparison: DataFrame) -> DataFrame:
    """Comparison numbers as display strings (see `format_metric`)."""
    return comparison.select("Ticker", *map(format_metric, COMPARISON_METRICS))


def implied_valuation_table(valuations: DataFrame) -> DataFrame:
    """Implied valuations as display text: multiples with x (1 dp), prices with $ (2 dp), upside in percent (1 dp)."""
    c = F.col
    return valuations.select(
        "Ticker",
        "Multiple",
        *(format_multiple(c(m), 1).alias(m) for m in ("Peer_Median", "Peer_Mean")),
        *(F.concat(F.lit("$"), format_fixed(c(p), 2)).alias(p) for p in ("Implied_Price", "Current_Price")),
        format_percent(c("Upside"), 1).alias("Upside"),
    )


def parse_metrics(display: DataFrame) -> DataFrame:
    """Display strings back to numbers: 'p%' -> p/100, 'mx' -> m, junk -> null.

    Cells are trimmed in one projection and parsed in the next, which keeps
    each generated expression small enough for whole-stage code generation.
    """
    cols = [c for c in display.columns if c != "Ticker"]
    trimmed = display.select("Ticker", *[strip_space(F.col(c)).alias(c) for c in cols])
    return trimmed.select("Ticker", *[parse_trimmed_metric(F.col(c)).alias(c) for c in cols])


DASHBOARD_METRICS = {
    "dashboard_overview": (["Revenue", "NetIncome", "MarketCap"], ["Revenue", "EBITDA", "FCF"]),
    "dashboard_margins": (["Net_Margin", "Operating_Margin", "EBITDA_Margin", "FCF_Margin"],) * 2,
    "dashboard_valuation_risk": (["PE", "EV_EBITDA", "EV_Revenue", "Earnings_Volatility"],) * 2,
    "dashboard_growth": (["Revenue_Growth", "EBITDA_Growth", "NetIncome_Growth", "FCF_Growth"],) * 2,
}


def dashboard(name: str, wide: DataFrame, universe: Universe) -> DataFrame:
    """The two-view table (latest, trend) behind one of the dashboards."""
    latest_metrics, trend_metrics = DASHBOARD_METRICS[name]
    latest = wide.filter(year_filter(wide))

    def long(df: DataFrame, view: str, metrics: list[str]) -> DataFrame:
        return (
            df.select("Ticker", "Year", *metrics)
            .unpivot(["Ticker", "Year"], metrics, "metric", "value")
            .withColumn("view", F.lit(view))
        )

    both = long(latest, "latest", latest_metrics).unionByName(long(wide, "trend", trend_metrics))
    return display_name(both, universe).select("view", "Ticker", "Company", "Year", "metric", "value")


def dashboard_returns(wide: DataFrame, universe: Universe) -> DataFrame:
    """ROE, ROA and their spread per company-year."""
    df = wide.select("Ticker", "Year", "ROE", "ROA", (F.col("ROE") - F.col("ROA")).alias("ROE_minus_ROA"))
    return display_name(df, universe).select("Ticker", "Company", "Year", "ROE", "ROA", "ROE_minus_ROA")


CASH_CAPITAL_METRICS = ["FCF_Conversion", "FCF_Yield", "NetDebtToEBITDA", "InterestCoverage", "Debt_to_Equity"]


def dashboard_cash_capital(wide: DataFrame, universe: Universe) -> DataFrame:
    """Yearly cash conversion, FCF yield, leverage and coverage per company, long form."""
    long = wide.select("Ticker", "Year", *CASH_CAPITAL_METRICS).unpivot(
        ["Ticker", "Year"], CASH_CAPITAL_METRICS, "metric", "value"
    )
    return display_name(long, universe).select("Ticker", "Company", "Year", "metric", "value")


def income_bridge(panel: DataFrame) -> DataFrame:
    """Five steps from revenue to net income per company-year, with running totals.

    The steps are a fixed list, so running totals are plain column sums and
    the rows are generated with `inline`; no window or shuffle is needed. A
    null amount makes its running total, and every later one, null.
    """
    c = F.col
    amounts = [
        ("Revenue", c("Revenue")),
        ("Operating costs", c("EBIT") - c("Revenue")),
        ("Interest", -F.abs(c("Interest"))),
        ("Tax", -c("Tax")),
        ("Other", c("NetIncome") - (c("EBIT") - F.abs(c("Interest")) - c("Tax"))),
    ]
    steps, running = [], None
    for i, (label, amount) in enumerate(amounts, start=1):
        running = amount if running is None else running + amount
        steps.append(
            F.struct(
                F.lit(i).alias("step"),
                F.lit(label).alias("label"),
                amount.alias("amount"),
                running.alias("running_total"),
            )
        )
    return panel.select("Ticker", "Year", F.inline(F.array(*steps)))


def financials_extract(panel: DataFrame, universe: Universe) -> DataFrame:
    """The panel in whole currency with Company and Business_Model, sorted by Ticker and Year."""
    restored = panel.withColumns({c: F.col(c) * F.lit(SCALE) for c in MILLION_COLUMNS})
    return (
        universe.labels(restored, "Company", "Business_Model")
        .select(*FINANCIAL_COLUMNS, "Company", "Business_Model")
        .orderBy("Ticker", "Year")
    )


def ratios_extract(ratios: DataFrame, universe: Universe) -> DataFrame:
    """The ratio panel with Company and Business_Model, sorted by Ticker and Year."""
    return (
        universe.labels(ratios, "Company", "Business_Model")
        .select(*RATIO_COLUMNS, "Company", "Business_Model")
        .orderBy("Ticker", "Year")
    )


# Label of the separator row and the text of each of its cells, as the display table shows them.
SEPARATOR_LABEL = "────────"
SEPARATOR_CELL = "—"
# Statistic rows of the summary, in display order.
SUMMARY_STATS = ["Median", "Mean", "High", "Low"]


def peer_summary(wide: DataFrame, universe: Universe, subject: str = "VQXN", year: int | None = None) -> DataFrame:
    """The comparison display table of a subject's peer group with peer statistics appended.

    Rows: one per company of the group (section 1, formatted as the
    comparison tables), a separator (section 2), then Median, Mean, High and
    Low over the subject's peers (section 3). As in the display it
    reproduces, the statistics are taken over the parsed display values,
    rounded to 2 decimals, then formatted like their column, so a 9.5%
    median shows as 10.0%. Order rows by section, stat_order, Ticker.
    """
    from peerframe.operators.order_stats import leave_one_out
    from peerframe.plans.peers import _subject_group, _with_group, comparison_table
    from peerframe.functions.numeric import round_half_even

    comp = _with_group(comparison_table(wide, universe, year), universe)
    group = _subject_group(comp, comp, subject)
    shown = group.select(
        "Ticker",
        "peer_group",
        F.coalesce(F.col("Company"), F.col("Ticker")).alias("label"),
        *map(format_metric, COMPARISON_METRICS),
    )
    parsed = shown.select(
        "Ticker", "peer_group", *[parse_trimmed_metric(strip_space(F.col(c))).alias(c) for c in COMPARISON_METRICS]
    )
    members = parsed.unpivot(["Ticker", "peer_group"], COMPARISON_METRICS, "metric", "value")
    stats = (
        leave_one_out(members, ["peer_group", "metric"], "Ticker", "value")
        .filter(F.col("Ticker") == F.lit(subject))
        .select(
            "metric",
            *[round_half_even(F.col(s.lower()), 2).alias(s) for s in SUMMARY_STATS],
        )
        .unpivot(["metric"], SUMMARY_STATS, "stat", "value")
    )
    stat_rows = stats.groupBy("stat").pivot("metric", COMPARISON_METRICS).agg(F.first("value"))
    order = F.array_position(F.array(*[F.lit(s) for s in SUMMARY_STATS]), F.col("stat")).cast("int")
    cols = COMPARISON_METRICS
    companies = shown.select(
        F.lit(1).alias("section"), F.lit(0).alias("stat_order"), "label", "Ticker", *cols
    )
    separator = shown.filter(F.col("Ticker") == F.lit(subject)).select(
        F.lit(2).alias("section"),
        F.lit(0).alias("stat_order"),
        F.lit(SEPARATOR_LABEL).alias("label"),
        F.lit(None).cast("string").alias("Ticker"),
        *[F.lit(SEPARATOR_CELL).alias(c) for c in cols],
    )
    summary = stat_rows.select(
        F.lit(3).alias("section"),
        order.alias("stat_order"),
        F.col("stat").alias("label"),
        F.lit(None).cast("string").alias("Ticker"),
        *map(format_metric, cols),
    )
    return companies.unionByName(separator).unionByName(summary)
