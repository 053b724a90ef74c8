"""Declared input schemas, the vendor line-item map and the panel column orders.

Every raw feed is read with a declared schema so that a malformed file fails
fast instead of silently changing types, and so that no schema-inference job
runs over the data.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

FIRMS = StructType(
    [
        StructField("ticker", StringType()),
        StructField("company", StringType()),
        StructField("business_model", StringType()),
        StructField("fiscal_year_end", StringType()),
        StructField("peer_group", StringType()),
        StructField("summary", StringType()),
    ]
)

STATEMENTS = StructType(
    [
        StructField("ticker", StringType()),
        StructField("statement", StringType()),
        StructField("period_end", DateType()),
        StructField("line_item", StringType()),
        StructField("value", StringType()),
        StructField("pulled_at", TimestampType()),
        StructField("pull_id", LongType()),
    ]
)

PRICES = StructType(
    [
        StructField("ticker", StringType()),
        StructField("trade_date", DateType()),
        StructField("close", DoubleType()),
        StructField("volume", LongType()),
        StructField("pulled_at", TimestampType()),
        StructField("pull_id", LongType()),
    ]
)

BETAS = StructType(
    [
        StructField("ticker", StringType()),
        StructField("beta", DoubleType()),
        StructField("pulled_at", TimestampType()),
        StructField("pull_id", LongType()),
    ]
)

INPUT_SCHEMAS = {
    "firms": FIRMS,
    "statements": STATEMENTS,
    "prices": PRICES,
    "betas": BETAS,
}

# Statement names a landed row may carry; anything else is quarantined.
STATEMENT_NAMES = ("income", "balance", "cashflow")

# The market index in the price feed, used for beta estimation.
MARKET_INDEX = "^WLDX"

# The 17 vendor labels the panel uses: (statement, vendor label, aligned column).
# The aligned column is the label without spaces.
MAPPED_LINE_ITEMS = [
    ("income", "Total Revenue"),
    ("income", "Net Income"),
    ("income", "Operating Income"),
    ("income", "EBITDA"),
    ("income", "Interest Expense"),
    ("income", "Tax Provision"),
    ("income", "Pretax Income"),
    ("income", "Diluted EPS"),
    ("cashflow", "Operating Cash Flow"),
    ("cashflow", "Capital Expenditure"),
    ("cashflow", "Free Cash Flow"),
    ("cashflow", "Depreciation And Amortization"),
    ("balance", "Total Assets"),
    ("balance", "Stockholders Equity"),
    ("balance", "Total Debt"),
    ("balance", "Cash And Cash Equivalents"),
    ("balance", "Ordinary Shares Number"),
]


def aligned_name(label: str) -> str:
    """Column name of a vendor label in the aligned statements table."""
    return label.replace(" ", "")


ALIGNED_COLUMNS = [aligned_name(label) for _, label in MAPPED_LINE_ITEMS]

# Labels whose total absence makes a company fail to load, in reporting order.
REQUIRED_LINE_ITEMS = [
    ("income", "Diluted EPS"),
    ("cashflow", "Capital Expenditure"),
    ("cashflow", "Depreciation And Amortization"),
]

# Amounts reported in whole currency and stored in the panel in millions.
SCALE = 1_000_000.0

# Panel measures, in the order of the published financial extract.
MEASURES = [
    "Revenue",
    "NetIncome",
    "EBIT",
    "EBITDA",
    "Interest",
    "Tax",
    "OCF",
    "Capex",
    "FCF",
    "Depreciation",
    "TotalAssets",
    "Equity",
    "TotalDebt",
    "Cash",
]

FINANCIAL_COLUMNS = MEASURES + [
    "EPS",
    "Shares",
    "Ticker",
    "Year",
    "Close",
    "MarketCap",
    "NetDebt",
    "EV",
]

# Columns the dashboard extract restores from millions to whole currency.
MILLION_COLUMNS = MEASURES + ["NetDebt"]

GROWTH_RATIOS = [
    "Revenue_Growth",
    "NetIncome_Growth",
    "EBITDA_Growth",
    "EBIT_Growth",
    "FCF_Growth",
]
MARGIN_RATIOS = ["Net_Margin", "Operating_Margin", "EBITDA_Margin", "FCF_Margin"]
RETURN_RATIOS = ["ROE", "ROA"]
INCREMENTAL_RATIOS = [
    "Incremental_Operating_Margin",
    "Incremental_EBITDA_Margin",
    "Incremental_Net_Margin",
    "Incremental_FCF_Margin",
]
CASH_RATIOS = ["FCF_Conversion", "OCF_to_NetIncome", "FCF_to_EBITDA"]
LEVERAGE_RATIOS = ["Debt_to_Equity", "DebtToEBITDA", "InterestCoverage", "NetDebtToEBITDA"]
VALUATION_RATIOS = ["PE", "EV_EBITDA", "EV_Revenue", "FCF_Yield"]

RATIO_NAMES = (
    GROWTH_RATIOS
    + MARGIN_RATIOS
    + RETURN_RATIOS
    + INCREMENTAL_RATIOS
    + CASH_RATIOS
    + LEVERAGE_RATIOS
    + VALUATION_RATIOS
    + ["Earnings_Volatility"]
)
RATIO_COLUMNS = ["Ticker", "Year"] + RATIO_NAMES

WIDE_COLUMNS = FINANCIAL_COLUMNS + RATIO_NAMES

# The 47 numeric columns of the wide panel other than Year.
WIDE_NUMERIC = [c for c in WIDE_COLUMNS if c not in ("Ticker", "Year")]

# Ratios in the correlation matrix.
CORRELATION_RATIOS = [
    "Net_Margin",
    "Operating_Margin",
    "EBITDA_Margin",
    "FCF_Margin",
    "ROE",
    "ROA",
    "FCF_Conversion",
    "Revenue_Growth",
    "NetDebtToEBITDA",
    "InterestCoverage",
    "PE",
    "EV_EBITDA",
    "EV_Revenue",
    "FCF_Yield",
]
