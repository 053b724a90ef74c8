"""The 27 ratios of each company-year, computed in one pass over the panel.

Growth and incremental margins look at the previous panel row of the same
ticker (even across a gap year), earnings volatility at all of a ticker's
rows; all three are windows partitioned by Ticker, which Spark evaluates
after a single shuffle. A ticker holds one row per fiscal year, so each
window partition is small whatever the size of the market.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerframe.functions.numeric import finite_or_null, ratio, round_half_even, safe_divide
from peerframe.schemas import (
    CASH_RATIOS,
    FINANCIAL_COLUMNS,
    GROWTH_RATIOS,
    INCREMENTAL_RATIOS,
    LEVERAGE_RATIOS,
    MARGIN_RATIOS,
    RATIO_COLUMNS,
    RETURN_RATIOS,
    SCALE,
    VALUATION_RATIOS,
    WIDE_COLUMNS,
)



def _by_year():
    return Window.partitionBy("Ticker").orderBy("Year")


def _up_to_row():
    return _by_year().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _whole_ticker():
    return Window.partitionBy("Ticker")


GROWTH_SOURCES = {
    "Revenue_Growth": "Revenue",
    "NetIncome_Growth": "NetIncome",
    "EBITDA_Growth": "EBITDA",
    "EBIT_Growth": "EBIT",
    "FCF_Growth": "FCF",
}
INCREMENTAL_SOURCES = {
    "Incremental_Operating_Margin": "EBIT",
    "Incremental_EBITDA_Margin": "EBITDA",
    "Incremental_Net_Margin": "NetIncome",
    "Incremental_FCF_Margin": "FCF",
}


def carried(x: str) -> Column:
    """The ticker's last non-null value of x up to and including this row."""
    return F.last(F.col(x), ignorenulls=True).over(_up_to_row())


def previous(x: Column) -> Column:
    """Value on the ticker's previous panel row."""
    return F.lag(x).over(_by_year())


def incremental_expressions() -> dict[str, Column]:
    """Change in a measure over the change in revenue since the previous row (no carry-forward)."""
    d_rev = F.col("Revenue") - previous(F.col("Revenue"))
    return {
        name: ratio(F.col(src) - previous(F.col(src)), d_rev)
        for name, src in INCREMENTAL_SOURCES.items()
    }


def level_ratio_expressions() -> dict[str, Column]:
    """Ratios of one row's own measures (margins, returns, cash quality, leverage, valuation)."""
    c = F.col
    s = F.lit(SCALE)
    return {
        "Net_Margin": ratio(c("NetIncome"), c("Revenue")),
        "Operating_Margin": ratio(c("EBIT"), c("Revenue")),
        "EBITDA_Margin": ratio(c("EBITDA"), c("Revenue")),
        "FCF_Margin": ratio(c("FCF"), c("Revenue")),
        "ROE": ratio(c("NetIncome"), c("Equity")),
        "ROA": ratio(c("NetIncome"), c("TotalAssets")),
        "FCF_Conversion": ratio(c("FCF"), c("NetIncome")),
        "OCF_to_NetIncome": ratio(c("OCF"), c("NetIncome")),
        "FCF_to_EBITDA": ratio(c("FCF"), c("EBITDA")),
        "Debt_to_Equity": ratio(c("TotalDebt"), c("Equity")),
        "DebtToEBITDA": ratio(c("TotalDebt"), c("EBITDA")),
        "InterestCoverage": ratio(c("EBIT"), c("Interest")),
        "NetDebtToEBITDA": ratio(c("NetDebt"), c("EBITDA")),
        "PE": ratio(c("MarketCap"), c("NetIncome") * s),
        "EV_EBITDA": ratio(c("EV"), c("EBITDA") * s),
        "EV_Revenue": ratio(c("EV"), c("Revenue") * s),
        "FCF_Yield": ratio(c("FCF") * s, c("MarketCap")),
    }


def with_ratios(panel: DataFrame, fill_gaps: bool = True) -> DataFrame:
    """The panel's 22 columns followed by the 27 ratios (the wide company-year table).

    Carried values and previous-row values are computed once as columns, so
    every ratio is a plain expression over columns of the same row.

    Earnings volatility uses unrounded net income growth. Carried net income
    going from 0 to non-zero is an infinite growth, which makes the
    company's volatility null; `try_divide` returns null there, so the case
    is flagged explicitly. 0 over 0 (NaN) is skipped, as a null is.
    """
    sources = list(GROWTH_SOURCES.values())
    lagged_measures = sorted(set(INCREMENTAL_SOURCES.values()) | {"Revenue"})
    base = panel.select(*FINANCIAL_COLUMNS)
    if fill_gaps:
        base = base.select("*", *[carried(src).alias(f"__f_{src}") for src in sources])
    else:
        base = base.select("*", *[F.col(src).alias(f"__f_{src}") for src in sources])
    lags = base.select(
        "*",
        *[previous(F.col(f"__f_{src}")).alias(f"__pf_{src}") for src in sources],
        *[previous(F.col(m)).alias(f"__p_{m}") for m in lagged_measures],
    )
    growth = {
        name: round_half_even(
            finite_or_null(safe_divide(F.col(f"__f_{src}"), F.col(f"__pf_{src}")) - F.lit(1.0)), 4
        )
        for name, src in GROWTH_SOURCES.items()
    }
    f_ni, p_ni = F.col("__f_NetIncome"), F.col("__pf_NetIncome")
    raw_ni = safe_divide(f_ni, p_ni) - F.lit(1.0)
    infinite = F.coalesce(((p_ni == 0.0) & (f_ni != 0.0)) | (F.abs(raw_ni) == F.lit(float("inf"))), F.lit(False))
    d_rev = F.col("Revenue") - F.col("__p_Revenue")
    incremental = {
        name: ratio(F.col(src) - F.col(f"__p_{src}"), d_rev) for name, src in INCREMENTAL_SOURCES.items()
    }
    rows = lags.select(
        *FINANCIAL_COLUMNS,
        *[e.alias(k) for k, e in growth.items()],
        *[e.alias(k) for k, e in level_ratio_expressions().items()],
        *[e.alias(k) for k, e in incremental.items()],
        raw_ni.alias("__raw_ni"),
        infinite.alias("__inf_ni"),
    )
    volatility = F.when(
        ~F.max("__inf_ni").over(_whole_ticker()),
        round_half_even(F.stddev_samp("__raw_ni").over(_whole_ticker()), 4),
    )
    return rows.select(*[c for c in WIDE_COLUMNS if c != "Earnings_Volatility"], volatility.alias("Earnings_Volatility"))


def ratio_panel(wide: DataFrame) -> DataFrame:
    """Ticker, Year and the 27 ratios, in the published order."""
    return wide.select(*RATIO_COLUMNS)


def panel_with_ratios(wide: DataFrame) -> DataFrame:
    """The 22 panel columns then the 27 ratios; one row per panel row."""
    return wide.select(*WIDE_COLUMNS)


def ratio_group(wide: DataFrame, names: list[str]) -> DataFrame:
    """Ticker, Year and one family of ratios."""
    return wide.select("Ticker", "Year", *names)


FAMILIES = {
    "growth_rates": GROWTH_RATIOS,
    "incremental_margins": INCREMENTAL_RATIOS,
    "earnings_volatility": ["Earnings_Volatility"],
    "margin_ratios": MARGIN_RATIOS,
    "return_ratios": RETURN_RATIOS,
    "cash_quality_ratios": CASH_RATIOS,
    "leverage_ratios": LEVERAGE_RATIOS,
    "valuation_multiples": VALUATION_RATIOS,
}

__all__ = ["FAMILIES", "FINANCIAL_COLUMNS", "panel_with_ratios", "ratio_group", "ratio_panel", "with_ratios"]
