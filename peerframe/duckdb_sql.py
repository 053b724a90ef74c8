"""Independent DuckDB SQL for the jobs, used by the tests to check the Spark results.

Each constant is a complete query over views named firms, statements,
prices and betas. Means of peer values sum exact decimals and divide as
doubles, as the jobs do, so rounding ties do not depend on summation order. The SQL restates each rule directly (row_number over a
full sort, correlated windows, built-in median), not the distributed
algorithms of the Spark jobs, so agreement is a real check.
"""

from __future__ import annotations

_NUM = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"

# Building blocks, each a list of common table expressions.
_CURRENT = rf"""
univ AS (
  SELECT ticker AS Ticker, company AS Company, business_model AS Business_Model,
         coalesce(fiscal_year_end, '12-31') AS fiscal_year_end, peer_group
  FROM firms),
checked AS (
  SELECT *, regexp_replace(value, '^\s+|\s+$', '', 'g') AS tv,
    CASE WHEN statement IS NULL OR statement NOT IN ('income', 'balance', 'cashflow') THEN 'unknown_statement'
         WHEN period_end IS NULL THEN 'missing_period_end'
         WHEN value IS NOT NULL AND NOT regexp_full_match(regexp_replace(value, '^\s+|\s+$', '', 'g'), '{_NUM}')
           THEN 'unparsable_value' END AS reason
  FROM statements),
valid AS (
  SELECT ticker, statement, period_end, line_item, CAST(tv AS DOUBLE) AS value, pulled_at, pull_id
  FROM checked WHERE reason IS NULL),
cur AS (
  SELECT ticker, statement, period_end, line_item, value, pulled_at, pull_id FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, statement, period_end, line_item
                                 ORDER BY pulled_at DESC, pull_id DESC, value DESC NULLS LAST) AS rn
    FROM valid) WHERE rn = 1),
ucur AS (SELECT * FROM cur WHERE ticker IN (SELECT Ticker FROM univ)),
cprice AS (
  SELECT ticker, trade_date, close, volume, pulled_at FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, trade_date
                                 ORDER BY pulled_at DESC, pull_id DESC, close DESC NULLS LAST) AS rn
    FROM prices) WHERE rn = 1)
"""

_ALIGN = """
aligned AS (
  SELECT ticker AS Ticker, period_end,
    max(value) FILTER (WHERE statement = 'income' AND line_item = 'Total Revenue') AS TotalRevenue,
    max(value) FILTER (WHERE statement = 'income' AND line_item = 'Net Income') AS NetIncome,
    max(value) FILTER (WHERE statement = 'income' AND line_item = 'Operating Income') AS OperatingIncome,
    max(value) FILTER (WHERE statement = 'income' AND line_item = 'EBITDA') AS EBITDA,
    max(value) FILTER (WHERE statement = 'income' AND line_item = 'Interest Expense') AS InterestExpense,
    max(value) FILTER (WHERE statement = 'income' AND line_item = 'Tax Provision') AS TaxProvision,
    max(value) FILTER (WHERE statement = 'income' AND line_item = 'Pretax Income') AS PretaxIncome,
    max(value) FILTER (WHERE statement = 'income' AND line_item = 'Diluted EPS') AS DilutedEPS,
    max(value) FILTER (WHERE statement = 'cashflow' AND line_item = 'Operating Cash Flow') AS OperatingCashFlow,
    max(value) FILTER (WHERE statement = 'cashflow' AND line_item = 'Capital Expenditure') AS CapitalExpenditure,
    max(value) FILTER (WHERE statement = 'cashflow' AND line_item = 'Free Cash Flow') AS FreeCashFlow,
    max(value) FILTER (WHERE statement = 'cashflow' AND line_item = 'Depreciation And Amortization')
      AS DepreciationAndAmortization,
    max(value) FILTER (WHERE statement = 'balance' AND line_item = 'Total Assets') AS TotalAssets,
    max(value) FILTER (WHERE statement = 'balance' AND line_item = 'Stockholders Equity') AS StockholdersEquity,
    max(value) FILTER (WHERE statement = 'balance' AND line_item = 'Total Debt') AS TotalDebt,
    max(value) FILTER (WHERE statement = 'balance' AND line_item = 'Cash And Cash Equivalents')
      AS CashAndCashEquivalents,
    max(value) FILTER (WHERE statement = 'balance' AND line_item = 'Ordinary Shares Number')
      AS OrdinarySharesNumber
  FROM ucur GROUP BY ticker, period_end
  HAVING bool_or(statement = 'income')),
lab AS (
  SELECT ticker,
    bool_or(statement = 'income' AND line_item = 'Diluted EPS') AS has_eps,
    bool_or(statement = 'cashflow' AND line_item = 'Capital Expenditure') AS has_capex,
    bool_or(statement = 'cashflow' AND line_item = 'Depreciation And Amortization') AS has_dep,
    bool_or(statement = 'income' AND line_item = 'Pretax Income') AS has_pretax
  FROM ucur GROUP BY ticker),
inc_periods AS (
  SELECT ticker, period_end,
    bool_or(line_item = 'Operating Income' AND value IS NOT NULL) AS has_oi
  FROM ucur WHERE statement = 'income' GROUP BY ticker, period_end),
inc AS (
  SELECT ticker, bool_and(has_oi) AS all_oi,
         count(*) > count(DISTINCT year(period_end)) AS dup_year
  FROM inc_periods GROUP BY ticker),
stmt_status AS (
  SELECT u.Ticker,
    list_filter([CASE WHEN NOT l.has_eps THEN 'Diluted EPS' END,
                 CASE WHEN NOT l.has_capex THEN 'Capital Expenditure' END,
                 CASE WHEN NOT l.has_dep THEN 'Depreciation And Amortization' END,
                 CASE WHEN NOT l.has_pretax AND NOT i.all_oi THEN 'Pretax Income' END], lambda x: x IS NOT NULL) AS missing,
    i.all_oi IS NOT NULL AS has_income, i.dup_year
  FROM univ u LEFT JOIN inc i ON i.ticker = u.Ticker LEFT JOIN lab l ON l.ticker = u.Ticker),
loaded AS (SELECT Ticker FROM stmt_status WHERE has_income AND len(missing) = 0),
measures_all AS (
  SELECT a.Ticker, CAST(year(period_end) AS INTEGER) AS Year, period_end,
    TotalRevenue / 1e6 AS Revenue, NetIncome / 1e6 AS NetIncome,
    coalesce(OperatingIncome, PretaxIncome + abs(InterestExpense)) / 1e6 AS EBIT,
    CASE WHEN EBITDA IS NULL THEN coalesce(OperatingIncome, PretaxIncome + abs(InterestExpense))
                                  + DepreciationAndAmortization
         WHEN coalesce(OperatingIncome, PretaxIncome + abs(InterestExpense)) + DepreciationAndAmortization IS NULL
           THEN EBITDA
         ELSE greatest(EBITDA, coalesce(OperatingIncome, PretaxIncome + abs(InterestExpense))
                               + DepreciationAndAmortization) END / 1e6 AS EBITDA,
    InterestExpense / 1e6 AS Interest, TaxProvision / 1e6 AS Tax, OperatingCashFlow / 1e6 AS OCF,
    coalesce(abs(CapitalExpenditure), 0) / 1e6 AS Capex, FreeCashFlow / 1e6 AS FCF,
    DepreciationAndAmortization / 1e6 AS Depreciation, TotalAssets / 1e6 AS TotalAssets,
    StockholdersEquity / 1e6 AS Equity, TotalDebt / 1e6 AS TotalDebt, CashAndCashEquivalents / 1e6 AS Cash,
    round_even(DilutedEPS * 100, 0) / 100 AS EPS, OrdinarySharesNumber AS Shares
  FROM aligned a WHERE a.Ticker IN (SELECT Ticker FROM loaded) AND TotalRevenue IS NOT NULL),
measures AS (
  SELECT * EXCLUDE (rn, period_end) FROM (
    SELECT *, row_number() OVER (PARTITION BY Ticker, Year ORDER BY period_end DESC) AS rn FROM measures_all)
  WHERE rn = 1)
"""

_PANEL = """
span AS (
  SELECT ticker AS Ticker, CAST(min(year(period_end)) AS INTEGER) AS first_year,
         CAST(max(year(period_end)) AS INTEGER) AS last_year
  FROM ucur WHERE statement = 'income' GROUP BY ticker),
fy AS (
  SELECT s.*, u.fiscal_year_end AS fye,
    regexp_full_match(u.fiscal_year_end, '[0-9]{2}-[0-9]{2}')
      AND CAST(substr(u.fiscal_year_end, 1, 2) AS INTEGER) BETWEEN 1 AND 12
      AND CAST(substr(u.fiscal_year_end, 4, 2) AS INTEGER) BETWEEN 1 AND 31 AS ok
  FROM span s JOIN univ u USING (Ticker)),
cutoffs AS (
  SELECT Ticker, CAST(y.Year AS INTEGER) AS Year,
    CASE WHEN ok THEN make_date(CAST(y.Year AS BIGINT), CAST(substr(fye, 1, 2) AS BIGINT),
         CAST(least(CAST(substr(fye, 4, 2) AS INTEGER),
                    day(last_day(make_date(CAST(y.Year AS BIGINT), CAST(substr(fye, 1, 2) AS BIGINT), 1))))
              AS BIGINT)) END AS cutoff
  FROM fy, LATERAL (SELECT unnest(range(first_year, last_year + 1)) AS Year) y),
cand AS (
  SELECT p.ticker AS Ticker, p.trade_date, p.close
  FROM cprice p JOIN span s ON p.ticker = s.Ticker
  WHERE p.trade_date >= make_date(s.first_year - 1, 12, 1) AND p.trade_date < make_date(s.last_year + 1, 1, 15)),
closes AS (
  SELECT Ticker, Year, round_even(close * 100, 0) / 100 AS Close, close_date FROM (
    SELECT c.Ticker, c.Year, p.close, p.trade_date AS close_date,
      row_number() OVER (PARTITION BY c.Ticker, c.Year ORDER BY p.trade_date DESC) AS rn
    FROM cutoffs c JOIN cand p ON p.Ticker = c.Ticker AND p.trade_date <= c.cutoff
    WHERE c.cutoff IS NOT NULL) WHERE rn = 1),
panel AS (
  SELECT m.Revenue, m.NetIncome, m.EBIT, m.EBITDA, m.Interest, m.Tax, m.OCF, m.Capex, m.FCF, m.Depreciation,
    m.TotalAssets, m.Equity, m.TotalDebt, m.Cash, m.EPS, m.Shares, m.Ticker, m.Year, c.Close,
    round_even(c.Close * m.Shares * 100, 0) / 100 AS MarketCap, m.TotalDebt - m.Cash AS NetDebt,
    round_even((round_even(c.Close * m.Shares * 100, 0) / 100 + (m.TotalDebt - m.Cash) * 1e6) * 100, 0) / 100
      AS EV
  FROM measures m LEFT JOIN closes c USING (Ticker, Year))
"""


def _r4(expr: str) -> str:
    """Ratio rule in SQL: safe division, non-finite to null, 4 dp half to even, -0 to 0."""
    return (
        f"(CASE WHEN isfinite({expr}) THEN round_even(({expr}) * 10000, 0) / 10000 + 0.0 END)"
    )


def _div(a: str, b: str) -> str:
    return f"(({a}) / nullif({b}, 0))"


_RATIOS = f"""
carried AS (
  SELECT *,
    last_value(Revenue IGNORE NULLS) OVER w AS fRevenue,
    last_value(NetIncome IGNORE NULLS) OVER w AS fNetIncome,
    last_value(EBITDA IGNORE NULLS) OVER w AS fEBITDA,
    last_value(EBIT IGNORE NULLS) OVER w AS fEBIT,
    last_value(FCF IGNORE NULLS) OVER w AS fFCF
  FROM panel WINDOW w AS (PARTITION BY Ticker ORDER BY Year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
lagged AS (
  SELECT *,
    lag(fRevenue) OVER o AS pRevenue, lag(fNetIncome) OVER o AS pNetIncome, lag(fEBITDA) OVER o AS pEBITDA,
    lag(fEBIT) OVER o AS pEBIT, lag(fFCF) OVER o AS pFCF,
    lag(Revenue) OVER o AS lRevenue, lag(EBIT) OVER o AS lEBIT, lag(EBITDA) OVER o AS lEBITDA,
    lag(NetIncome) OVER o AS lNetIncome, lag(FCF) OVER o AS lFCF
  FROM carried WINDOW o AS (PARTITION BY Ticker ORDER BY Year)),
vol AS (
  SELECT Ticker,
    CASE WHEN bool_or(pNetIncome = 0 AND fNetIncome <> 0) THEN NULL
         ELSE round_even(stddev_samp(fNetIncome / nullif(pNetIncome, 0) - 1) * 10000, 0) / 10000 END AS evol
  FROM lagged GROUP BY Ticker),
ratios AS (
  SELECT l.Ticker, l.Year,
    {_r4(_div('fRevenue', 'pRevenue') + ' - 1')} AS Revenue_Growth,
    {_r4(_div('fNetIncome', 'pNetIncome') + ' - 1')} AS NetIncome_Growth,
    {_r4(_div('fEBITDA', 'pEBITDA') + ' - 1')} AS EBITDA_Growth,
    {_r4(_div('fEBIT', 'pEBIT') + ' - 1')} AS EBIT_Growth,
    {_r4(_div('fFCF', 'pFCF') + ' - 1')} AS FCF_Growth,
    {_r4(_div('NetIncome', 'Revenue'))} AS Net_Margin,
    {_r4(_div('EBIT', 'Revenue'))} AS Operating_Margin,
    {_r4(_div('EBITDA', 'Revenue'))} AS EBITDA_Margin,
    {_r4(_div('FCF', 'Revenue'))} AS FCF_Margin,
    {_r4(_div('NetIncome', 'Equity'))} AS ROE,
    {_r4(_div('NetIncome', 'TotalAssets'))} AS ROA,
    {_r4(_div('EBIT - lEBIT', 'Revenue - lRevenue'))} AS Incremental_Operating_Margin,
    {_r4(_div('EBITDA - lEBITDA', 'Revenue - lRevenue'))} AS Incremental_EBITDA_Margin,
    {_r4(_div('NetIncome - lNetIncome', 'Revenue - lRevenue'))} AS Incremental_Net_Margin,
    {_r4(_div('FCF - lFCF', 'Revenue - lRevenue'))} AS Incremental_FCF_Margin,
    {_r4(_div('FCF', 'NetIncome'))} AS FCF_Conversion,
    {_r4(_div('OCF', 'NetIncome'))} AS OCF_to_NetIncome,
    {_r4(_div('FCF', 'EBITDA'))} AS FCF_to_EBITDA,
    {_r4(_div('TotalDebt', 'Equity'))} AS Debt_to_Equity,
    {_r4(_div('TotalDebt', 'EBITDA'))} AS DebtToEBITDA,
    {_r4(_div('EBIT', 'Interest'))} AS InterestCoverage,
    {_r4(_div('NetDebt', 'EBITDA'))} AS NetDebtToEBITDA,
    {_r4(_div('MarketCap', 'NetIncome * 1e6'))} AS PE,
    {_r4(_div('EV', 'EBITDA * 1e6'))} AS EV_EBITDA,
    {_r4(_div('EV', 'Revenue * 1e6'))} AS EV_Revenue,
    {_r4(_div('FCF * 1e6', 'MarketCap'))} AS FCF_Yield,
    v.evol AS Earnings_Volatility
  FROM lagged l JOIN vol v USING (Ticker))
"""


def _with(*blocks: str) -> str:
    return "WITH " + ",\n".join(b.strip() for b in blocks) + "\n"


_BASE = (_CURRENT,)
_PANEL_BASE = (_CURRENT, _ALIGN, _PANEL)
_RATIO_BASE = (_CURRENT, _ALIGN, _PANEL, _RATIOS)

LOAD_FIRM_UNIVERSE = _with(*_BASE) + "SELECT * FROM univ"

INGEST_STATEMENT_PULLS = _with(*_BASE) + "SELECT * FROM cur"

QUARANTINE_STATEMENT_ROWS = _with(*_BASE) + (
    "SELECT ticker, statement, period_end, line_item, value, pulled_at, pull_id, reason "
    "FROM checked WHERE reason IS NOT NULL"
)

INGEST_PRICE_PULLS = _with(*_BASE) + "SELECT * FROM cprice"

CURRENT_BETAS = _with(*_BASE) + """
SELECT u.Ticker,
  CASE WHEN b.beta IS NULL OR isnan(b.beta) OR b.beta = 0 THEN 1.0 ELSE b.beta END AS Beta
FROM univ u LEFT JOIN (
  SELECT ticker, beta, row_number() OVER (PARTITION BY ticker ORDER BY pulled_at DESC, pull_id DESC) AS rn
  FROM betas) b ON b.ticker = u.Ticker AND b.rn = 1
"""

ALIGN_STATEMENTS = _with(_CURRENT, _ALIGN) + "SELECT * FROM aligned"

STATEMENT_MEASURES = _with(_CURRENT, _ALIGN) + "SELECT * FROM measures"

LOAD_STATUS = _with(_CURRENT, _ALIGN) + """
SELECT Ticker, 'statements' AS stage,
  CASE WHEN NOT has_income OR len(missing) > 0 THEN 'failed' ELSE 'ok' END AS status,
  CASE WHEN NOT has_income THEN 'no income statement'
       WHEN len(missing) > 0 THEN array_to_string(missing, ', ')
       WHEN dup_year THEN 'duplicate year' END AS reason
FROM stmt_status
UNION ALL
SELECT u.Ticker, 'prices' AS stage,
  CASE WHEN coalesce(p.ok, false) THEN 'ok' ELSE 'failed' END,
  CASE WHEN coalesce(p.ok, false) THEN NULL ELSE 'no prices' END
FROM univ u LEFT JOIN (SELECT ticker, bool_or(close IS NOT NULL) AS ok FROM cprice GROUP BY ticker) p
  ON p.ticker = u.Ticker
"""

STATEMENT_YEAR_SPAN = _with(*_PANEL_BASE) + "SELECT * FROM span"

FISCAL_CUTOFFS = _with(*_PANEL_BASE) + "SELECT * FROM cutoffs"

FISCAL_YEAR_CLOSES = _with(*_PANEL_BASE) + "SELECT * FROM closes"

FINANCIAL_PANEL = _with(*_PANEL_BASE) + "SELECT * FROM panel"

RATIO_PANEL = _with(*_RATIO_BASE) + "SELECT * FROM ratios"

LATE_FILERS = _with(*_PANEL_BASE) + """
SELECT Ticker, max(Year) AS last_year, CAST((SELECT max(Year) FROM panel) - max(Year) AS INTEGER) AS years_behind
FROM panel GROUP BY Ticker HAVING max(Year) < (SELECT max(Year) FROM panel)
"""

LIMIT_PERIODS = _with(*_BASE) + """
SELECT ticker AS Ticker, statement, period_end, CAST(r AS INTEGER) AS period_rank FROM (
  SELECT *, rank() OVER (PARTITION BY ticker, statement ORDER BY period_end) AS r
  FROM (SELECT DISTINCT ticker, statement, period_end FROM ucur)) WHERE r <= 5
"""

DEDUPE_STATEMENT_PERIODS = _with(*_BASE) + """
SELECT ticker AS Ticker, statement, min(period_end) AS period_end, CAST(any_value(n) AS INTEGER) AS n_items
FROM (
  SELECT ticker, statement, period_end,
    list_sort(list(struct_pack(l := line_item, v := value)) FILTER (WHERE value IS NOT NULL)) AS content,
    count(value) AS n
  FROM ucur GROUP BY ticker, statement, period_end)
GROUP BY ticker, statement, coalesce(content, [])
"""

LINE_ITEM_COVERAGE = _with(*_BASE) + """
SELECT statement, line_item, count(DISTINCT ticker) AS tickers, count(*) AS rows,
  count(*) FILTER (WHERE value IS NULL) AS null_values,
  (statement, line_item) IN (
    ('income', 'Total Revenue'), ('income', 'Net Income'), ('income', 'Operating Income'), ('income', 'EBITDA'),
    ('income', 'Interest Expense'), ('income', 'Tax Provision'), ('income', 'Pretax Income'),
    ('income', 'Diluted EPS'), ('cashflow', 'Operating Cash Flow'), ('cashflow', 'Capital Expenditure'),
    ('cashflow', 'Free Cash Flow'), ('cashflow', 'Depreciation And Amortization'), ('balance', 'Total Assets'),
    ('balance', 'Stockholders Equity'), ('balance', 'Total Debt'), ('balance', 'Cash And Cash Equivalents'),
    ('balance', 'Ordinary Shares Number')) AS mapped
FROM cur GROUP BY statement, line_item
"""

ORPHAN_FEED_TICKERS = _with(*_BASE) + """
SELECT ticker, feed, count(*) AS rows, min(pulled_at) AS first_pulled_at, max(pulled_at) AS last_pulled_at
FROM (
  SELECT ticker, 'statements' AS feed, pulled_at FROM statements
  UNION ALL SELECT ticker, 'prices', pulled_at FROM prices WHERE ticker <> '^WLDX'
  UNION ALL SELECT ticker, 'betas', pulled_at FROM betas)
WHERE ticker NOT IN (SELECT Ticker FROM univ)
GROUP BY ticker, feed
"""

PRICE_QUALITY_REPORT = _with(*_BASE) + """
SELECT c.ticker, c.first_date, c.last_date, c.days, c.null_closes, q.conflicting_days, q.repeated_rows,
  c.ticker IN (SELECT Ticker FROM univ) AS in_universe
FROM (SELECT ticker, min(trade_date) AS first_date, max(trade_date) AS last_date, count(*) AS days,
             count(*) FILTER (WHERE close IS NULL) AS null_closes FROM cprice GROUP BY ticker) c
JOIN (SELECT ticker,
        (SELECT count(*) FROM (SELECT trade_date FROM prices p2 WHERE p2.ticker = p.ticker AND close IS NOT NULL
                               GROUP BY trade_date HAVING count(DISTINCT close) >= 2)) AS conflicting_days,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM prices p3 WHERE p3.ticker = p.ticker))
          AS repeated_rows
      FROM prices p GROUP BY ticker) q USING (ticker)
"""

GROWTH_VOLATILITY = _with(*_RATIO_BASE) + (
    "SELECT Ticker, stddev_samp(NetIncome_Growth) AS growth_volatility FROM ratios GROUP BY Ticker"
)

INCOME_BRIDGE = _with(*_PANEL_BASE) + """
SELECT Ticker, Year, step, label, amount, running_total FROM (
  SELECT Ticker, Year,
    Revenue AS a1, EBIT - Revenue AS a2, -abs(Interest) AS a3, -Tax AS a4,
    NetIncome - (EBIT - abs(Interest) - Tax) AS a5
  FROM panel),
LATERAL (
  SELECT unnest([1, 2, 3, 4, 5]) AS step,
         unnest(['Revenue', 'Operating costs', 'Interest', 'Tax', 'Other']) AS label,
         unnest([a1, a2, a3, a4, a5]) AS amount,
         unnest([a1, a1 + a2, a1 + a2 + a3, a1 + a2 + a3 + a4, a1 + a2 + a3 + a4 + a5]) AS running_total)
"""

PEER_GROUP_BENCHMARKS = _with(*_RATIO_BASE) + """
SELECT u.peer_group, r.Year, m.metric, count(m.value) AS n, median(m.value) AS median,
  CAST(sum(CAST(m.value AS DECIMAL(38, 8))) AS DOUBLE) / count(m.value) AS mean,
  max(m.value) AS high, min(m.value) AS low
FROM ratios r JOIN univ u USING (Ticker),
  LATERAL (UNPIVOT (SELECT r.* EXCLUDE (Ticker, Year)) ON COLUMNS(*) INTO NAME metric VALUE value) m
GROUP BY u.peer_group, r.Year, m.metric HAVING count(m.value) > 0
"""

RATIO_CORRELATION_METRICS = [
    "Net_Margin", "Operating_Margin", "EBITDA_Margin", "FCF_Margin", "ROE", "ROA", "FCF_Conversion",
    "Revenue_Growth", "NetDebtToEBITDA", "InterestCoverage", "PE", "EV_EBITDA", "EV_Revenue", "FCF_Yield",
]

RATIO_CORRELATION = _with(*_RATIO_BASE) + " UNION ALL ".join(
    f"""SELECT '{a}' AS metric_x, '{b}' AS metric_y,
  CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) >= 2
            AND var_pop({a}) FILTER (WHERE {b} IS NOT NULL) > 0 AND var_pop({b}) FILTER (WHERE {a} IS NOT NULL) > 0
       THEN {'1.0' if a == b else f'corr({a}, {b})'} END AS corr,
  count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n
FROM ratios"""
    for a in RATIO_CORRELATION_METRICS
    for b in RATIO_CORRELATION_METRICS
)

# Query name -> SQL, for the jobs that have an independent DuckDB statement.
BY_QUERY = {
    "load_firm_universe": LOAD_FIRM_UNIVERSE,
    "ingest_statement_pulls": INGEST_STATEMENT_PULLS,
    "quarantine_statement_rows": QUARANTINE_STATEMENT_ROWS,
    "ingest_price_pulls": INGEST_PRICE_PULLS,
    "current_betas": CURRENT_BETAS,
    "align_statements": ALIGN_STATEMENTS,
    "statement_measures": STATEMENT_MEASURES,
    "load_status": LOAD_STATUS,
    "statement_year_span": STATEMENT_YEAR_SPAN,
    "fiscal_cutoffs": FISCAL_CUTOFFS,
    "fiscal_year_closes": FISCAL_YEAR_CLOSES,
    "financial_panel": FINANCIAL_PANEL,
    "ratio_panel": RATIO_PANEL,
    "late_filers": LATE_FILERS,
    "limit_periods": LIMIT_PERIODS,
    "dedupe_statement_periods": DEDUPE_STATEMENT_PERIODS,
    "line_item_coverage": LINE_ITEM_COVERAGE,
    "orphan_feed_tickers": ORPHAN_FEED_TICKERS,
    "price_quality_report": PRICE_QUALITY_REPORT,
    "growth_volatility": GROWTH_VOLATILITY,
    "income_bridge": INCOME_BRIDGE,
    "peer_group_benchmarks": PEER_GROUP_BENCHMARKS,
    "ratio_correlation": RATIO_CORRELATION,
}

# Downstream of the panel ---------------------------------------------------
_WIDE = """
wide AS (
  SELECT p.*, r.* EXCLUDE (Ticker, Year) FROM panel p JOIN ratios r USING (Ticker, Year)),
top AS (SELECT max(Year) AS Y FROM panel),
named AS (SELECT Ticker, Company, coalesce(Company, Ticker) AS Label, Business_Model, peer_group FROM univ)
"""

_WIDE_BASE = (_CURRENT, _ALIGN, _PANEL, _RATIOS, _WIDE)

_NUMERIC = [
    "Revenue", "NetIncome", "EBIT", "EBITDA", "Interest", "Tax", "OCF", "Capex", "FCF", "Depreciation",
    "TotalAssets", "Equity", "TotalDebt", "Cash", "EPS", "Shares", "Close", "MarketCap", "NetDebt", "EV",
    "Revenue_Growth", "NetIncome_Growth", "EBITDA_Growth", "EBIT_Growth", "FCF_Growth", "Net_Margin",
    "Operating_Margin", "EBITDA_Margin", "FCF_Margin", "ROE", "ROA", "Incremental_Operating_Margin",
    "Incremental_EBITDA_Margin", "Incremental_Net_Margin", "Incremental_FCF_Margin", "FCF_Conversion",
    "OCF_to_NetIncome", "FCF_to_EBITDA", "Debt_to_Equity", "DebtToEBITDA", "InterestCoverage", "NetDebtToEBITDA",
    "PE", "EV_EBITDA", "EV_Revenue", "FCF_Yield", "Earnings_Volatility",
]
_PANEL_COLS = _NUMERIC[:16] + ["Ticker", "Year"] + _NUMERIC[16:20]
_RATIO_COLS = _NUMERIC[20:]


def _cols(names: list[str], prefix: str = "") -> str:
    return ", ".join(f"{prefix}{c}" for c in names)


def _r(expr: str, digits: int) -> str:
    return f"(round_even(({expr}) * {10 ** digits}, 0) / {10 ** digits} + 0.0)"


PANEL_WITH_RATIOS = _with(*_WIDE_BASE) + f"SELECT {_cols(_PANEL_COLS + _RATIO_COLS)} FROM wide"

YEAR_SNAPSHOT = _with(*_WIDE_BASE) + f"SELECT {_cols(_PANEL_COLS + _RATIO_COLS)} FROM wide WHERE Year = (SELECT Y FROM top)"

_FAMILIES = {
    "growth_rates": ["Revenue_Growth", "NetIncome_Growth", "EBITDA_Growth", "EBIT_Growth", "FCF_Growth"],
    "incremental_margins": ["Incremental_Operating_Margin", "Incremental_EBITDA_Margin", "Incremental_Net_Margin",
                            "Incremental_FCF_Margin"],
    "earnings_volatility": ["Earnings_Volatility"],
    "margin_ratios": ["Net_Margin", "Operating_Margin", "EBITDA_Margin", "FCF_Margin"],
    "return_ratios": ["ROE", "ROA"],
    "cash_quality_ratios": ["FCF_Conversion", "OCF_to_NetIncome", "FCF_to_EBITDA"],
    "leverage_ratios": ["Debt_to_Equity", "DebtToEBITDA", "InterestCoverage", "NetDebtToEBITDA"],
    "valuation_multiples": ["PE", "EV_EBITDA", "EV_Revenue", "FCF_Yield"],
}
RATIO_FAMILIES = {
    name: _with(*_RATIO_BASE) + f"SELECT Ticker, Year, {_cols(cols)} FROM ratios" for name, cols in _FAMILIES.items()
}

METRIC_TRENDS = _with(*_WIDE_BASE) + f"""
SELECT metric, Ticker, coalesce(n.Company, Ticker) AS Company, Year, value
FROM (SELECT * FROM (SELECT Ticker, Year, {_cols(_NUMERIC)} FROM wide)
      UNPIVOT INCLUDE NULLS (value FOR metric IN ({_cols(_NUMERIC)}))) u
LEFT JOIN named n USING (Ticker)
"""

_ANALYSES = {
    "growth_analysis": ["Revenue_Growth", "NetIncome_Growth", "EBITDA_Growth", "FCF_Growth"],
    "margin_analysis": ["Net_Margin", "Operating_Margin", "EBITDA_Margin", "FCF_Margin"],
    "cashflow_analysis": ["FCF_Conversion", "OCF_to_NetIncome", "FCF_to_EBITDA"],
    "leverage_analysis": ["NetDebtToEBITDA", "InterestCoverage", "Debt_to_Equity"],
    "valuation_analysis": ["PE", "EV_EBITDA", "EV_Revenue", "FCF_Yield"],
}
ANALYSES = {
    name: _with(*_WIDE_BASE)
    + f"SELECT r.Ticker, coalesce(n.Company, r.Ticker) AS Company, {_cols(cols, 'r.')} FROM ratios r "
    "LEFT JOIN named n USING (Ticker) WHERE r.Year = (SELECT max(Year) FROM ratios)"
    for name, cols in _ANALYSES.items()
}

_Z = """
zs AS (
  SELECT Ticker, Year, {z} FROM wide)
""".format(
    z=", ".join(
        f"CASE WHEN {c} IS NULL THEN NULL WHEN stddev_samp({c}) OVER y > 0.000001 "
        f"THEN ({c} - avg({c}) OVER y) / stddev_samp({c}) OVER y ELSE 0.0 END AS z_{c}"
        for c in _NUMERIC
    )
).replace("FROM wide)", "FROM wide WINDOW y AS (PARTITION BY Year))")

YEARLY_ZSCORES = _with(*_WIDE_BASE, _Z) + "SELECT * FROM zs"

_SCORES = """
scores AS (
  SELECT w.*, coalesce(greatest({a}) > 2.5, false) AS outlier_flag,
         round_even(greatest({a}) * 100, 0) / 100 AS outlier_score
  FROM wide w JOIN zs z USING (Ticker, Year))
""".format(a=", ".join(f"abs(z.z_{c})" for c in _NUMERIC))

OUTLIER_SCORES = _with(*_WIDE_BASE, _Z, _SCORES) + (
    f"SELECT {_cols(_PANEL_COLS + _RATIO_COLS)}, outlier_flag, outlier_score FROM scores"
)

FLAGGED_OUTLIERS = _with(*_WIDE_BASE, _Z, _SCORES) + (
    f"SELECT Ticker, Year, outlier_score, {_cols(_NUMERIC)} FROM scores WHERE outlier_flag"
)

_COMP = f"""
opcomp AS (
  SELECT w.Ticker, n.Company,
    {_r('w.Revenue / 1000', 2)} AS Revenue_B, {_r('w.EBITDA / 1000', 2)} AS EBITDA_B,
    {_r('w.NetIncome / 1000', 2)} AS NetIncome_B, {_r('w.FCF / 1000', 2)} AS FCF_B,
    w.Revenue_Growth, w.NetIncome_Growth, w.EBITDA_Margin, w.Net_Margin, w.FCF_Margin, w.ROE, w.ROA,
    w.FCF_Conversion, w.NetDebtToEBITDA, w.InterestCoverage
  FROM wide w LEFT JOIN named n USING (Ticker) WHERE w.Year = (SELECT Y FROM top)),
valcomp AS (
  SELECT w.Ticker, n.Company,
    {_r('w.MarketCap / 1e9', 2)} AS MarketCap_B, {_r('w.EV / 1e9', 2)} AS EV_B,
    {_r('w.EV_EBITDA', 2)} AS EV_EBITDA, {_r('w.EV_Revenue', 2)} AS EV_Revenue, {_r('w.PE', 2)} AS PE, w.FCF_Yield
  FROM wide w LEFT JOIN named n USING (Ticker) WHERE w.Year = (SELECT Y FROM top)),
comp AS (
  SELECT o.*, v.* EXCLUDE (Ticker, Company), n.peer_group FROM opcomp o JOIN valcomp v USING (Ticker)
  LEFT JOIN named n USING (Ticker)),
complong AS (
  SELECT * FROM (SELECT * EXCLUDE (Company) FROM comp)
  UNPIVOT INCLUDE NULLS (value FOR metric IN (
     Revenue_B, EBITDA_B, NetIncome_B, FCF_B, Revenue_Growth, NetIncome_Growth, EBITDA_Margin, Net_Margin,
     FCF_Margin, ROE, ROA, FCF_Conversion, NetDebtToEBITDA, InterestCoverage, MarketCap_B, EV_B, EV_EBITDA,
     EV_Revenue, PE, FCF_Yield))),
loo AS (
  SELECT s.Ticker, s.metric, count(p.value) AS n,
    {_r('median(p.value)', 2)} AS median,
    {_r('CAST(sum(CAST(p.value AS DECIMAL(38, 8))) AS DOUBLE) / count(p.value)', 2)} AS mean,
    {_r('max(p.value)', 2)} AS high, {_r('min(p.value)', 2)} AS low
  FROM complong s LEFT JOIN complong p
    ON p.metric = s.metric AND p.peer_group IS NOT DISTINCT FROM s.peer_group AND p.Ticker <> s.Ticker
  GROUP BY s.Ticker, s.metric)
"""

OPERATING_COMPARISON = _with(*_WIDE_BASE, _COMP) + "SELECT * FROM opcomp"
VALUATION_COMPARISON = _with(*_WIDE_BASE, _COMP) + "SELECT * FROM valcomp"
PEER_STATISTICS_ALL = _with(*_WIDE_BASE, _COMP) + "SELECT * FROM loo"
PEER_STATISTICS = _with(*_WIDE_BASE, _COMP) + (
    "SELECT metric, n, median, mean, high, low FROM loo WHERE Ticker = 'VQXN'"
)

_MULT = """
mlong AS (
  SELECT w.Ticker, w.Year, n.peer_group, m.multiple, m.value
  FROM wide w LEFT JOIN named n USING (Ticker),
  LATERAL (SELECT unnest(['EV_EBITDA', 'EV_Revenue', 'PE']) AS multiple,
                  unnest([w.EV_EBITDA, w.EV_Revenue, w.PE]) AS value) m),
mloo AS (
  SELECT s.Ticker, s.Year, s.multiple, count(p.value) AS n, median(p.value) AS peer_median,
         CAST(sum(CAST(p.value AS DECIMAL(38, 8))) AS DOUBLE) / count(p.value) AS peer_mean
  FROM mlong s LEFT JOIN mlong p
    ON p.multiple = s.multiple AND p.Year = s.Year AND p.peer_group IS NOT DISTINCT FROM s.peer_group
       AND p.Ticker <> s.Ticker
  GROUP BY s.Ticker, s.Year, s.multiple),
implied AS (
  SELECT m.Ticker, m.Year,
    CASE m.multiple WHEN 'EV_EBITDA' THEN 'EV/EBITDA' WHEN 'EV_Revenue' THEN 'EV/Revenue' ELSE 'P/E' END AS Multiple,
    m.peer_median AS Peer_Median, m.peer_mean AS Peer_Mean,
    CASE m.multiple
      WHEN 'EV_EBITDA' THEN (w.EBITDA * 1e6 * m.peer_median - w.NetDebt * 1e6) / nullif(w.Shares, 0)
      WHEN 'EV_Revenue' THEN (w.Revenue * 1e6 * m.peer_median - w.NetDebt * 1e6) / nullif(w.Shares, 0)
      ELSE w.NetIncome * 1e6 * m.peer_median / nullif(w.Shares, 0) END AS Implied_Price,
    w.Close AS Current_Price
  FROM mloo m JOIN wide w USING (Ticker, Year))
"""

PEER_MULTIPLES = _with(*_WIDE_BASE, _MULT) + (
    "SELECT multiple, n, peer_median, peer_mean FROM mloo WHERE Ticker = 'VQXN' AND Year = (SELECT Y FROM top)"
)
IMPLIED_VALUATION = _with(*_WIDE_BASE, _MULT) + (
    "SELECT Multiple, Peer_Median, Peer_Mean, Implied_Price, Current_Price, "
    "Implied_Price / nullif(Current_Price, 0) - 1 AS Upside FROM implied "
    "WHERE Ticker = 'VQXN' AND Year = (SELECT Y FROM top)"
)
IMPLIED_VALUATION_ALL = _with(*_WIDE_BASE, _MULT) + (
    "SELECT Ticker, Multiple, Peer_Median, Peer_Mean, Implied_Price, Current_Price, "
    "Implied_Price / nullif(Current_Price, 0) - 1 AS Upside FROM implied WHERE Year = (SELECT Y FROM top)"
)
IMPLIED_VALUATION_HISTORY = _with(*_WIDE_BASE, _MULT) + (
    "SELECT Ticker, Year, Multiple, Peer_Median, Peer_Mean, Implied_Price, Current_Price, "
    "Implied_Price / nullif(Current_Price, 0) - 1 AS Upside FROM implied"
)

_FMT = """
fmt AS (
  SELECT c.Ticker,
    printf('%.2f', Revenue_B) AS Revenue_B, printf('%.2f', EBITDA_B) AS EBITDA_B,
    printf('%.2f', NetIncome_B) AS NetIncome_B, printf('%.2f', FCF_B) AS FCF_B,
    printf('%.1f%%', Revenue_Growth * 100) AS Revenue_Growth, printf('%.1f%%', NetIncome_Growth * 100) AS NetIncome_Growth,
    printf('%.1f%%', EBITDA_Margin * 100) AS EBITDA_Margin, printf('%.1f%%', Net_Margin * 100) AS Net_Margin,
    printf('%.1f%%', FCF_Margin * 100) AS FCF_Margin, printf('%.1f%%', ROE * 100) AS ROE,
    printf('%.1f%%', ROA * 100) AS ROA, printf('%.2fx', FCF_Conversion) AS FCF_Conversion,
    printf('%.2fx', NetDebtToEBITDA) AS NetDebtToEBITDA, printf('%.1fx', InterestCoverage) AS InterestCoverage,
    printf('%.2f', MarketCap_B) AS MarketCap_B, printf('%.2f', EV_B) AS EV_B, printf('%.2f', EV_EBITDA) AS EV_EBITDA,
    printf('%.2f', EV_Revenue) AS EV_Revenue, printf('%.2f', PE) AS PE, printf('%.1f%%', FCF_Yield * 100) AS FCF_Yield
  FROM comp c)
"""

FORMAT_METRICS = _with(*_WIDE_BASE, _COMP, _FMT) + "SELECT * FROM fmt"

_PCOLS = ["Revenue_B", "EBITDA_B", "NetIncome_B", "FCF_B", "Revenue_Growth", "NetIncome_Growth", "EBITDA_Margin",
          "Net_Margin", "FCF_Margin", "ROE", "ROA", "FCF_Conversion", "NetDebtToEBITDA", "InterestCoverage",
          "MarketCap_B", "EV_B", "EV_EBITDA", "EV_Revenue", "PE", "FCF_Yield"]


def _parse(c: str) -> str:
    t = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    body = f"left({t}, length({t}) - 1)"

    def num(s: str) -> str:
        trimmed = f"regexp_replace({s}, '^\\s+|\\s+$', '', 'g')"
        return f"CASE WHEN regexp_full_match({trimmed}, '{_NUM}') THEN CAST({trimmed} AS DOUBLE) END"

    return (f"CASE WHEN {t} LIKE '%\\%' ESCAPE '\\' THEN ({num(body)}) / 100 "
            f"WHEN {t} LIKE '%x' THEN {num(body)} ELSE {num(t)} END")


PARSE_METRICS = _with(*_WIDE_BASE, _COMP, _FMT) + (
    "SELECT Ticker, " + ", ".join(f"{_parse(c)} AS {c}" for c in _PCOLS) + " FROM fmt"
)

_RISK = """
gv AS (SELECT Ticker, stddev_samp(NetIncome_Growth) AS g FROM ratios GROUP BY Ticker),
beta AS (
  SELECT u.Ticker,
    CASE WHEN b.beta IS NULL OR isnan(b.beta) OR b.beta = 0 THEN 1.0 ELSE b.beta END AS Beta
  FROM univ u LEFT JOIN (
    SELECT ticker, beta, row_number() OVER (PARTITION BY ticker ORDER BY pulled_at DESC, pull_id DESC) AS rn
    FROM betas) b ON b.ticker = u.Ticker AND b.rn = 1),
comps AS (
  SELECT r.Ticker, r.Year,
    CASE WHEN r.NetDebtToEBITDA IS NOT NULL THEN round_even(least(greatest(r.NetDebtToEBITDA / 3 * 100, 0), 100) * 1000, 0) / 1000 END AS Leverage,
    CASE WHEN g.g IS NOT NULL THEN round_even(least(greatest(g.g / 0.4 * 100, 0), 100) * 1000, 0) / 1000 END AS Volatility,
    CASE WHEN b.Beta IS NOT NULL THEN round_even(least(greatest((b.Beta - 0.5) / 1.5 * 100, 0), 100) * 1000, 0) / 1000 END AS Market_Risk,
    CASE WHEN r.FCF_Conversion IS NOT NULL THEN round_even(least(greatest((1.5 - r.FCF_Conversion) / 1.5 * 100, 0), 100) * 1000, 0) / 1000 END AS FCF_Quality
  FROM ratios r LEFT JOIN gv g USING (Ticker) LEFT JOIN beta b USING (Ticker)),
card AS (
  SELECT c.*, n.Company,
    round_even((coalesce(Leverage, 0) + coalesce(Volatility, 0) + coalesce(Market_Risk, 0) + coalesce(FCF_Quality, 0))
      / nullif((Leverage IS NOT NULL)::INT + (Volatility IS NOT NULL)::INT + (Market_Risk IS NOT NULL)::INT
               + (FCF_Quality IS NOT NULL)::INT, 0) * 10, 0) / 10 AS Risk_Score
  FROM comps c LEFT JOIN named n USING (Ticker))
"""

RISK_COMPONENTS = _with(*_WIDE_BASE, _RISK) + (
    "SELECT Ticker, Leverage, Volatility, Market_Risk, FCF_Quality FROM comps WHERE Year = (SELECT Y FROM top)"
)
_RATING = "CASE WHEN Risk_Score < 25 THEN 'Low Risk' WHEN Risk_Score < 50 THEN 'Medium Risk' ELSE 'High Risk' END"
RISK_SCORECARD = _with(*_WIDE_BASE, _RISK) + (
    f"SELECT Ticker, Company, Leverage, Volatility, Market_Risk, FCF_Quality, Risk_Score, {_RATING} AS Risk_Rating "
    "FROM card WHERE Year = (SELECT Y FROM top)"
)
RISK_SCORECARD_ALL_YEARS = _with(*_WIDE_BASE, _RISK) + (
    f"SELECT Ticker, Year, Company, Leverage, Volatility, Market_Risk, FCF_Quality, Risk_Score, {_RATING} AS Risk_Rating "
    "FROM card"
)

_EST = """
rets AS (
  SELECT ticker, trade_date, close / nullif(lag(close) OVER (PARTITION BY ticker ORDER BY trade_date), 0) - 1 AS ret
  FROM cprice),
win AS (SELECT * FROM rets WHERE trade_date > DATE '2020-12-31' AND trade_date <= DATE '2025-12-31' AND ret IS NOT NULL),
est AS (
  SELECT u.Ticker, count(m.ret) AS n_obs,
    CASE WHEN count(m.ret) >= 60 AND var_pop(m.ret) > 0 THEN covar_pop(s.ret, m.ret) / var_pop(m.ret) END AS beta
  FROM univ u LEFT JOIN win s ON s.ticker = u.Ticker AND s.ticker <> '^WLDX'
  LEFT JOIN win m ON m.ticker = '^WLDX' AND m.trade_date = s.trade_date
  GROUP BY u.Ticker)
"""

ESTIMATE_BETAS = _with(*_BASE, _EST) + "SELECT * FROM est"

BETA_VENDOR_VS_ESTIMATE = _with(*_WIDE_BASE, _RISK, _EST) + (
    "SELECT b.Ticker, b.Beta AS vendor_beta, e.beta AS estimated_beta, e.n_obs, b.Beta - e.beta AS difference "
    "FROM beta b LEFT JOIN est e USING (Ticker)"
)

FISCAL_YEAR_END_MISMATCH = _with(*_BASE) + """
SELECT DISTINCT c.ticker AS Ticker, c.period_end, u.fiscal_year_end AS configured, strftime(c.period_end, '%m-%d') AS reported
FROM ucur c JOIN univ u ON u.Ticker = c.ticker
WHERE c.statement = 'income' AND strftime(c.period_end, '%m-%d') <> u.fiscal_year_end
  AND NOT (u.fiscal_year_end = '02-29' AND strftime(c.period_end, '%m-%d') = '02-28' AND day(last_day(c.period_end)) = 28)
"""

STATEMENT_RESTATEMENTS = _with(*_BASE) + """
SELECT ticker, statement, period_end, line_item, old_value, value AS new_value, old_pulled_at, pulled_at AS new_pulled_at
FROM (
  SELECT *, lag(value) OVER w AS old_value, lag(pulled_at) OVER w AS old_pulled_at
  FROM (SELECT DISTINCT ticker, statement, period_end, line_item, pulled_at, pull_id, value FROM valid)
  WINDOW w AS (PARTITION BY ticker, statement, period_end, line_item ORDER BY pulled_at, pull_id, value NULLS FIRST))
WHERE old_pulled_at IS NOT NULL AND old_value IS DISTINCT FROM value
"""


def _dash(latest: list[str], trend: list[str], source: str) -> str:
    def long(view: str, metrics: list[str], where: str) -> str:
        return (
            f"SELECT '{view}' AS view, t.Ticker, coalesce(n.Company, t.Ticker) AS Company, t.Year, m.metric, m.value "
            f"FROM {source} t LEFT JOIN named n USING (Ticker), LATERAL (SELECT unnest({metrics!r}) AS metric, "
            f"unnest([{_cols(metrics, 't.')}]) AS value) m {where}"
        )

    return _with(*_WIDE_BASE) + long("latest", latest, "WHERE t.Year = (SELECT Y FROM top)") + " UNION ALL " + long(
        "trend", trend, ""
    )


DASHBOARDS = {
    "dashboard_overview": _dash(["Revenue", "NetIncome", "MarketCap"], ["Revenue", "EBITDA", "FCF"], "wide"),
    "dashboard_margins": _dash(*[["Net_Margin", "Operating_Margin", "EBITDA_Margin", "FCF_Margin"]] * 2, "ratios"),
    "dashboard_valuation_risk": _dash(*[["PE", "EV_EBITDA", "EV_Revenue", "Earnings_Volatility"]] * 2, "ratios"),
    "dashboard_growth": _dash(*[["Revenue_Growth", "EBITDA_Growth", "NetIncome_Growth", "FCF_Growth"]] * 2, "ratios"),
}

DASHBOARD_RETURNS = _with(*_WIDE_BASE) + (
    "SELECT r.Ticker, coalesce(n.Company, r.Ticker) AS Company, r.Year, r.ROE, r.ROA, r.ROE - r.ROA AS ROE_minus_ROA "
    "FROM ratios r LEFT JOIN named n USING (Ticker)"
)

_CC = ["FCF_Conversion", "FCF_Yield", "NetDebtToEBITDA", "InterestCoverage", "Debt_to_Equity"]
DASHBOARD_CASH_CAPITAL = _with(*_WIDE_BASE) + (
    f"SELECT r.Ticker, coalesce(n.Company, r.Ticker) AS Company, r.Year, m.metric, m.value "
    f"FROM ratios r LEFT JOIN named n USING (Ticker), LATERAL (SELECT unnest({_CC!r}) AS metric, "
    f"unnest([{_cols(_CC, 'r.')}]) AS value) m"
)

EXPORT_FINANCIALS = _with(*_WIDE_BASE) + (
    "SELECT " + ", ".join(
        f"p.{c} * 1e6 AS {c}" if c in _NUMERIC[:14] + ["NetDebt"] else f"p.{c}" for c in _PANEL_COLS
    ) + ", n.Company, n.Business_Model FROM panel p LEFT JOIN named n USING (Ticker)"
)

EXPORT_RATIOS = _with(*_WIDE_BASE) + (
    f"SELECT r.Ticker, r.Year, {_cols(_RATIO_COLS, 'r.')}, n.Company, n.Business_Model "
    "FROM ratios r LEFT JOIN named n USING (Ticker)"
)

BY_QUERY.update(
    {
        "panel_with_ratios": PANEL_WITH_RATIOS,
        "year_snapshot": YEAR_SNAPSHOT,
        **RATIO_FAMILIES,
        "metric_trends": METRIC_TRENDS,
        **ANALYSES,
        "yearly_zscores": YEARLY_ZSCORES,
        "outlier_scores": OUTLIER_SCORES,
        "flagged_outliers": FLAGGED_OUTLIERS,
        "operating_comparison": OPERATING_COMPARISON,
        "valuation_comparison": VALUATION_COMPARISON,
        "peer_statistics": PEER_STATISTICS,
        "peer_statistics_all": PEER_STATISTICS_ALL,
        "peer_multiples": PEER_MULTIPLES,
        "implied_valuation": IMPLIED_VALUATION,
        "implied_valuation_all": IMPLIED_VALUATION_ALL,
        "implied_valuation_history": IMPLIED_VALUATION_HISTORY,
        "format_metrics": FORMAT_METRICS,
        "parse_metrics": PARSE_METRICS,
        "risk_components": RISK_COMPONENTS,
        "risk_scorecard": RISK_SCORECARD,
        "risk_scorecard_all_years": RISK_SCORECARD_ALL_YEARS,
        "estimate_betas": ESTIMATE_BETAS,
        "beta_vendor_vs_estimate": BETA_VENDOR_VS_ESTIMATE,
        "fiscal_year_end_mismatch": FISCAL_YEAR_END_MISMATCH,
        "statement_restatements": STATEMENT_RESTATEMENTS,
        **DASHBOARDS,
        "dashboard_returns": DASHBOARD_RETURNS,
        "dashboard_cash_capital": DASHBOARD_CASH_CAPITAL,
        "export_financials": EXPORT_FINANCIALS,
        "export_ratios": EXPORT_RATIOS,
        "stream_price_merge": INGEST_PRICE_PULLS,
        "stream_statement_merge": INGEST_STATEMENT_PULLS,
        "stream_fiscal_year_closes": FISCAL_YEAR_CLOSES,
        "resume_statement_ingestion": INGEST_STATEMENT_PULLS,
        "incremental_panel_refresh": FINANCIAL_PANEL,
    }
)

STATEMENT_PULL_LATENCY = _with(*_BASE) + """
SELECT ticker AS Ticker, period_end, min(pulled_at) AS first_pulled_at, max(pulled_at) AS last_pulled_at,
  CAST(date_diff('day', period_end, CAST(min(pulled_at) AS DATE)) AS INTEGER) AS latency_days
FROM valid WHERE statement = 'income' AND ticker IN (SELECT Ticker FROM univ)
GROUP BY ticker, period_end
"""

BY_QUERY["statement_pull_latency"] = STATEMENT_PULL_LATENCY
