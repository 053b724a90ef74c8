"""Statement figures that contradict each other, and which of them are most likely wrong.

The figures of a period must satisfy five identities. A repair is a set of
figures that can take new values so that all identities hold. The suspects
are the figures of the smallest repairs. Only the two identities of Net Income
share a figure, so the others are mended one by one and no sets are tried.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# In each identity the first two figures add up to the third.
SUMS = [
    ("income", ("Cost Of Revenue", "Gross Profit", "Total Revenue")),
    ("income", ("Tax Provision", "Net Income", "Pretax Income")),
    ("cashflow", ("Operating Cash Flow", "Capital Expenditure", "Free Cash Flow")),
    ("balance", ("Total Liabilities Net Minority Interest", "Stockholders Equity", "Total Assets")),
]
PROFIT = SUMS[1][1]
# Net Income / shares = earnings per share.
PER_SHARE = ("Net Income", "Ordinary Shares Number", "Basic EPS")
STATEMENT_OF = {label: statement for statement, labels in SUMS for label in labels} | {
    "Ordinary Shares Number": "balance",
    "Basic EPS": "income",
}
SLIPS = (1e3, 1e6, 1e-3, 1e-6)
SUM_TOLERANCE = 0.001


def _eps_tolerance(eps: Column) -> Column:
    return F.greatest(F.lit(0.01), 0.05 * F.abs(eps))


def _adds_up(a: Column, b: Column, total: Column) -> Column:
    """Whether a + b = total, null if one is missing: greatest skips nulls, the sum does not."""
    return F.abs(a + b - total) <= SUM_TOLERANCE * F.greatest(F.abs(a), F.abs(b), F.abs(total))


def _earned_per_share(income: Column, shares: Column, eps: Column) -> Column:
    """Whether income / shares = eps, null if one is missing or there are no shares."""
    return F.abs(F.try_divide(income, shares) - eps) <= _eps_tolerance(eps)


def _one_net_income_fits() -> Column:
    """Whether some Net Income satisfies both of its identities; null if one of them is not checked."""
    tax, _, pretax = (F.col(f"`{label}`") for label in PROFIT)
    _, shares, eps = (F.col(f"`{label}`") for label in PER_SHARE)
    exact = pretax - tax
    margin = SUM_TOLERANCE * F.greatest(F.abs(tax), F.abs(pretax))
    # The tolerance grows with Net Income itself where that is the greatest figure.
    ends = (exact - margin, exact + margin, exact / (1 + SUM_TOLERANCE), exact / (1 - SUM_TOLERANCE))
    shares = F.nullif(shares, F.lit(0.0))
    reach = _eps_tolerance(eps) * F.abs(shares)
    return (F.least(*ends) <= eps * shares + reach) & (F.greatest(*ends) >= eps * shares - reach)


def suspect_figures(statements: DataFrame) -> DataFrame:
    """One row per suspect figure of a period: Ticker, period_end, line_item, value, certain, unit_slip.

    `certain` marks a figure that every smallest repair contains, `unit_slip`
    one that satisfies its identities once multiplied or divided by 1,000 or
    1,000,000. `statements` holds the current figures.
    """
    figures = [
        F.max(F.when((F.col("statement") == s) & (F.col("line_item") == label), F.col("value"))).alias(label)
        for label, s in STATEMENT_OF.items()
    ]
    known = statements.filter(F.col("line_item").isin(*STATEMENT_OF))
    periods = known.groupBy(F.col("ticker").alias("Ticker"), "period_end").agg(*figures)

    def named(labels: tuple[str, str, str]) -> list[Column]:
        return [F.col(f"`{label}`") for label in labels]

    def broken(holds: Column, name: str) -> Column:
        return F.coalesce(~holds, F.lit(False)).alias(name)

    checked = periods.select(
        "*",
        *(broken(_adds_up(*named(labels)), labels[2] + " broken") for _, labels in SUMS),
        broken(_earned_per_share(*named(PER_SHARE)), "per_share"),
        F.coalesce(_one_net_income_fits(), F.lit(True)).alias("fits"),
    )
    profit, per_share, fits = F.col("`Pretax Income broken`"), F.col("per_share"), F.col("fits")
    both = profit & per_share
    others = ~(both & fits)
    suspect = {label: F.col(f"`{labels[2]} broken`") for _, labels in SUMS for label in labels} | {
        "Tax Provision": profit & others,
        "Pretax Income": profit & others,
        "Net Income": (profit | per_share) & (fits | both),
        "Basic EPS": per_share & others,
        # No number of shares gives earnings to a company without income, unless that changes as well.
        "Ordinary Shares Number": per_share & others & (both | (F.col("`Net Income`") != 0)),
    }
    rows = [
        F.struct(
            F.lit(label).alias("line_item"),
            F.col(f"`{label}`").alias("value"),
            F.coalesce(suspect[label], F.lit(False)).alias("suspect"),
            F.array(*named(next((labels for _, labels in SUMS if label in labels), PER_SHARE))).alias("sum"),
            F.lit(next((labels.index(label) for _, labels in SUMS if label in labels), None)).cast("int").alias("place"),
        )
        for label in STATEMENT_OF
    ]
    per_share_figures = F.array(*named(PER_SHARE)).alias("per_share")
    found = checked.select("Ticker", "period_end", per_share_figures, F.array(*rows).alias("figures"))
    joined = {*PROFIT, *PER_SHARE}
    alone = F.size(F.filter("figures", lambda f: f["suspect"] & f["line_item"].isin(*joined))) == 1
    found = found.select("Ticker", "period_end", "per_share", alone.alias("alone"), F.inline(F.filter("figures", lambda f: f["suspect"])))

    def mended(by: Column) -> Column:
        new = F.col("value") * by
        total = [F.when(F.col("place") == i, new).otherwise(F.col("sum")[i]) for i in range(3)]
        shares = [F.when(F.col("line_item") == label, new).otherwise(F.col("per_share")[i]) for i, label in enumerate(PER_SHARE)]
        sums = F.col("place").isNull() | F.coalesce(_adds_up(*total), F.lit(True))
        return sums & (~F.col("line_item").isin(*PER_SHARE) | F.coalesce(_earned_per_share(*shares), F.lit(True)))

    return found.select(
        "Ticker",
        "period_end",
        "line_item",
        "value",
        (F.col("alone") & F.col("line_item").isin(*joined)).alias("certain"),
        F.exists(F.array(*map(F.lit, SLIPS)), mended).alias("unit_slip"),
    )
