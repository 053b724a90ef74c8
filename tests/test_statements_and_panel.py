import datetime as dt

from pyspark.sql import functions as F

from helpers import full_year, prices_df, statements_df, universe
from peerframe.operators.asof import fiscal_year_closes
from peerframe.plans import panel as panel_plans
from peerframe.plans import statements as st
from peerframe.sources.prices import price_quality_report
from peerframe.sources.statements import current_statements, quarantine_rows

D = dt.date

BASE = {
    "Total Revenue": "1000000000", "Net Income": "100000000", "Operating Income": "80000000",
    "EBITDA": "85000000", "Interest Expense": "-10000000", "Tax Provision": "20000000",
    "Pretax Income": "70000000", "Diluted EPS": "1.234", "Operating Cash Flow": "150000000",
    "Capital Expenditure": "-5000000", "Free Cash Flow": "145000000",
    "Depreciation And Amortization": "10000000", "Total Assets": "5000000000",
    "Stockholders Equity": "2000000000", "Total Debt": "1000000000",
    "Cash And Cash Equivalents": "500000000", "Ordinary Shares Number": "100000000",
}


def test_current_row_rule_and_quarantine(spark):
    rows = [
        ("A", "income", D(2022, 12, 31), "Net Income", "10", 0, 1),
        ("A", "income", D(2022, 12, 31), "Net Income", "12", 5, 2),  # restated later
        ("A", "income", D(2022, 12, 31), "Net Income", "12", 5, 2),  # exact repeat
        ("A", "income", D(2022, 12, 31), "EBITDA", "5", 0, 1),
        ("A", "income", D(2022, 12, 31), "EBITDA", None, 9, 3),  # a later null replaces
        ("A", "Income", D(2022, 12, 31), "EBITDA", "5", 0, 1),
        ("A", "income", None, "EBITDA", "5", 0, 1),
        ("A", "income", D(2022, 12, 31), "Tax Provision", "12.5%", 0, 1),
        ("A", "income", D(2022, 12, 31), "Tax Provision", "12.5%", 0, 1),
    ]
    s = statements_df(spark, rows)
    cur = {(r.line_item): r.value for r in current_statements(s).collect()}
    assert cur == {"Net Income": 12.0, "EBITDA": None}
    reasons = sorted(r.reason for r in quarantine_rows(s).collect())
    assert reasons == ["missing_period_end", "unknown_statement", "unparsable_value", "unparsable_value"]


def _measures(spark, rows, firm_rows):
    u = universe(spark, firm_rows)
    cur = u.restrict(current_statements(statements_df(spark, rows)), "ticker")
    return st.statement_measures(st.align_statements(cur), st.loaded_tickers(cur, u), u), cur, u


def test_measures_impute_reconcile_and_capex(spark):
    firm = [("A", "Alpha", "12-31", "G")]
    y1 = dict(BASE, **{"Operating Income": None})  # EBIT from pretax + |interest| = 80
    y2 = dict(BASE, **{"EBITDA": "95000000", "Capital Expenditure": None})
    y3 = dict(BASE, **{"EBITDA": None, "Total Revenue": "0"})
    y4 = dict(BASE, **{"Total Revenue": None})
    rows = full_year("A", D(2020, 12, 31), y1) + full_year("A", D(2021, 12, 31), y2)
    rows += full_year("A", D(2022, 12, 31), y3) + full_year("A", D(2023, 12, 31), y4)
    m, _, _ = _measures(spark, rows, firm)
    got = {r.Year: r for r in m.collect()}
    assert sorted(got) == [2020, 2021, 2022]
    assert got[2020].EBIT == 80.0 and got[2020].EBITDA == 90.0
    assert got[2021].EBITDA == 95.0 and got[2021].Capex == 0.0
    assert got[2022].EBITDA == 90.0 and got[2022].Revenue == 0.0
    assert got[2020].Capex == 5.0 and got[2020].EPS == 1.23


def test_duplicate_year_keeps_later_and_is_reported(spark):
    firm = [("A", "Alpha", "12-31", "G")]
    rows = full_year("A", D(2022, 1, 1), BASE) + full_year("A", D(2022, 12, 31), dict(BASE, **{"Net Income": "7000000"}))
    m, cur, u = _measures(spark, rows, firm)
    got = m.collect()
    assert len(got) == 1 and got[0].NetIncome == 7.0
    status = st.statement_load_status(cur, u).collect()[0]
    assert (status.status, status.reason) == ("ok", "duplicate year")


def test_missing_label_excludes_company(spark):
    firms = [("A", "Alpha", "12-31", "G"), ("B", "Beta", "12-31", "G"), ("C", "Gamma", "12-31", "G")]
    no_eps = {k: v for k, v in BASE.items() if k != "Diluted EPS"}
    rows = full_year("A", D(2022, 12, 31), BASE) + full_year("B", D(2022, 12, 31), no_eps)
    m, cur, u = _measures(spark, rows, firms)
    assert [r.Ticker for r in m.collect()] == ["A"]
    status = {r.Ticker: (r.status, r.reason) for r in st.statement_load_status(cur, u).collect()}
    assert status["B"] == ("failed", "Diluted EPS")
    assert status["C"] == ("failed", "no income statement")


def test_balance_one_day_off_gives_null_balance(spark):
    rows = [r for r in full_year("A", D(2022, 12, 31), BASE) if r[1] != "balance"]
    rows += [(t, s, D(2022, 12, 30), li, v, d, p) for t, s, _, li, v, d, p in full_year("A", D(2022, 12, 31), BASE) if s == "balance"]
    u = universe(spark, [("A", "Alpha", "12-31", "G")])
    cur = current_statements(statements_df(spark, rows))
    aligned = st.align_statements(cur).collect()
    assert len(aligned) == 1 and aligned[0].TotalAssets is None and aligned[0].TotalRevenue == 1e9
    del u


def test_dedupe_and_limit(spark):
    a = full_year("A", D(2021, 12, 31), BASE) + full_year("A", D(2022, 12, 31), BASE)
    cur = current_statements(statements_df(spark, a))
    kept = {(r.statement, r.period_end) for r in st.dedupe_statement_periods(cur).collect()}
    assert kept == {("income", D(2021, 12, 31)), ("cashflow", D(2021, 12, 31)), ("balance", D(2021, 12, 31))}
    b = a + [("A", "income", D(2022, 12, 31), "Gross Profit", "1", 0, 1)]
    cur = current_statements(statements_df(spark, b))
    kept = {(r.statement, r.period_end) for r in st.dedupe_statement_periods(cur).collect()}
    assert ("income", D(2022, 12, 31)) in kept
    many = []
    for y in range(2018, 2025):
        many += [("A", "income", D(y, 12, 31), "Net Income", str(y), 0, 1)]
    cur = current_statements(statements_df(spark, many))
    assert sorted(r.period_end.year for r in st.limit_periods(cur).collect()) == [2018, 2019, 2020, 2021, 2022]
    assert sorted(r.period_end.year for r in st.limit_periods(cur, keep="newest").collect()) == [2020, 2021, 2022, 2023, 2024]


def test_dedupe_of_odd_figures(spark):
    """Figures made up for this test: missing, zero with a sign, written differently, of an unnamed company."""
    figures = {
        2018: [("EBITDA", None)],
        2019: [("EBITDA", None), ("Net Income", None)],  # as empty as 2018
        2020: [("EBITDA", "0"), ("Net Income", "10")],
        2021: [("Net Income", "1e1"), ("EBITDA", "-0.0"), ("Tax Provision", None)],  # equals 2020
        2022: [("EBITDA", "10"), ("Net Income", "0")],
    }
    rows = [(t, "income", D(y, 12, 31), li, v, 0, 1) for t in ("A", None) for y, items in figures.items() for li, v in items]
    rows += [("A", "cashflow", D(2022, 12, 31), "EBITDA", "10", 0, 1), ("A", "cashflow", D(2022, 12, 31), "EBITDA", "10", 0, 1)]
    kept = st.dedupe_statement_periods(current_statements(statements_df(spark, rows)))
    years = [(2018, 0), (2020, 2), (2022, 2)]
    expected = {(t, "income", D(y, 12, 31), n) for t in ("A", None) for y, n in years} | {("A", "cashflow", D(2022, 12, 31), 1)}
    found = [tuple(r) for r in kept.collect()]
    assert set(found) == expected and len(found) == len(expected)


def test_dedupe_shuffles_current_figures_once(spark, capsys):
    cur = current_statements(statements_df(spark, full_year("A", D(2022, 12, 31), BASE)))
    capsys.readouterr()
    cur.explain()
    before = capsys.readouterr().out.count("Exchange hashpartitioning")
    st.dedupe_statement_periods(cur).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == before + 1


def _closes(spark, fye, span_years, price_rows):
    u = universe(spark, [("A", "Alpha", fye, "G")])
    span = spark.createDataFrame([("A", span_years[0], span_years[1])], "Ticker string, first_year int, last_year int")
    cut = panel_plans.fiscal_cutoffs(span, u)
    return {r.Year: (r.Close, r.close_date) for r in fiscal_year_closes(prices_df(spark, price_rows), cut, span, u).collect()}, cut


def test_asof_close_rules(spark):
    got, _ = _closes(spark, "09-30", (2022, 2023), [
        ("A", D(2023, 9, 29), 10.0, 0, 1), ("A", D(2023, 10, 2), 11.0, 0, 1),
        ("A", D(2022, 6, 1), 8.004, 0, 1),
    ])
    assert got == {2022: (8.0, D(2022, 6, 1)), 2023: (10.0, D(2023, 9, 29))}
    got, _ = _closes(spark, "12-31", (2021, 2023), [
        ("A", D(2022, 12, 30), 5.0, 0, 1), ("A", D(2022, 12, 30), None, 3, 2),  # later pull nulls the close
    ])
    assert got == {2022: (None, D(2022, 12, 30)), 2023: (None, D(2022, 12, 30))}


def test_leap_year_end_clamps(spark):
    _, cut = _closes(spark, "02-29", (2023, 2024), [])
    assert {r.Year: r.cutoff for r in cut.collect()} == {2023: D(2023, 2, 28), 2024: D(2024, 2, 29)}
    _, cut = _closes(spark, "13-01", (2023, 2023), [])
    assert [r.cutoff for r in cut.collect()] == [None]


def test_panel_market_values(spark):
    measures = spark.createDataFrame(
        [("A", 2022, 100.0, 10.0, 20.0, 25.0, 1.0, 2.0, 30.0, 5.0, 25.0, 5.0, 500.0, 200.0, 80.0, 30.0, 1.0, 1e6)],
        "Ticker string, Year int, Revenue double, NetIncome double, EBIT double, EBITDA double, Interest double, "
        "Tax double, OCF double, Capex double, FCF double, Depreciation double, TotalAssets double, Equity double, "
        "TotalDebt double, Cash double, EPS double, Shares double",
    )
    closes = spark.createDataFrame([("A", 2022, 12.34, D(2022, 12, 30))], "Ticker string, Year int, Close double, close_date date")
    row = panel_plans.financial_panel(measures, closes).first()
    assert row.MarketCap == 12340000.0 and row.NetDebt == 50.0 and row.EV == 62340000.0
    assert panel_plans.financial_panel(measures, closes.filter(F.lit(False))).first().EV is None


def test_price_quality_of_odd_days(spark):
    """Prices made up for this test: copies, missing closes, NaN and signed zeros."""
    nan = float("nan")
    days = {
        1: [(5.0, 0, 1), (5.0, 0, 1), (5.0, 0, 1), (5.0, 1, 2)],  # two repeats, no conflict
        2: [(5.0, 0, 1), (6.0, 1, 2), (6.0, 1, 2)],  # conflict, one repeat
        3: [(5.0, 0, 1), (None, 1, 2), (None, 1, 2)],  # the current close is null, one repeat
        4: [(None, 1, 2), (7.0, 1, 2)],  # a null close is lowest within a pull
        5: [(nan, 0, 1), (nan, 0, 1)],  # one repeat
        6: [(nan, 0, 1), (nan, 1, 2)],  # conflict
        7: [(nan, 0, 1), (3.0, 0, 1)],  # conflict
        8: [(0.0, 0, 1), (-0.0, 0, 1)],  # one repeat
    }
    rows = [(t, D(2024, 1, d), *pull) for t in ("A", None) for d, pulls in days.items() for pull in pulls]
    report = price_quality_report(prices_df(spark, [*rows, ("B", D(2024, 1, 1), None, 0, 1)]), universe(spark, [("A", "Alpha", "12-31", "G")]))
    assert {tuple(r) for r in report.collect()} == {
        ("A", D(2024, 1, 1), D(2024, 1, 8), 8, 1, 3, 6, True),
        (None, D(2024, 1, 1), D(2024, 1, 8), 8, 1, 3, 6, False),
        ("B", D(2024, 1, 1), D(2024, 1, 1), 1, 1, 0, 0, False),
    }


def test_price_quality_shuffles_prices_once(spark, capsys):
    prices = prices_df(spark, [("A", D(2024, 1, 1), 5.0, 0, 1)])
    capsys.readouterr()
    price_quality_report(prices, universe(spark, [("A", "Alpha", "12-31", "G")])).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning(ticker") == 2  # the rows, then one row for each ticker and task
