"""Small builders for hand-made test tables."""

from __future__ import annotations

import datetime as dt

from peerframe.operators.dimension import Universe
from peerframe.schemas import FIRMS, PRICES, STATEMENTS

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def firms_df(spark, rows):
    """rows: (ticker, company, fiscal_year_end, peer_group)."""
    return spark.createDataFrame(
        [(t, c, "Network", fye, pg, None) for t, c, fye, pg in rows], FIRMS
    )


def universe(spark, rows) -> Universe:
    from peerframe.sources.universe import load_firm_universe

    frame = load_firm_universe(firms_df(spark, rows))
    return Universe(frame, len(rows))


def statements_df(spark, rows):
    """rows: (ticker, statement, period_end, line_item, value, pulled_at offset days, pull_id)."""
    return spark.createDataFrame(
        [
            (t, s, pe, li, v, T0 + dt.timedelta(days=d), pid)
            for t, s, pe, li, v, d, pid in rows
        ],
        STATEMENTS,
    )


def prices_df(spark, rows):
    """rows: (ticker, trade_date, close, pulled offset days, pull_id)."""
    return spark.createDataFrame(
        [(t, d, c, 100, T0 + dt.timedelta(days=o), pid) for t, d, c, o, pid in rows], PRICES
    )


def full_year(ticker, period_end, values, pull=1, day=0):
    """Statement rows for one complete period from a dict label -> value (text)."""
    statement_of = {
        "Total Revenue": "income", "Net Income": "income", "Operating Income": "income", "EBITDA": "income",
        "Interest Expense": "income", "Tax Provision": "income", "Pretax Income": "income",
        "Diluted EPS": "income", "Operating Cash Flow": "cashflow", "Capital Expenditure": "cashflow",
        "Free Cash Flow": "cashflow", "Depreciation And Amortization": "cashflow", "Total Assets": "balance",
        "Stockholders Equity": "balance", "Total Debt": "balance", "Cash And Cash Equivalents": "balance",
        "Ordinary Shares Number": "balance",
    }
    return [(ticker, statement_of[k], period_end, k, v, day, pull) for k, v in values.items()]
