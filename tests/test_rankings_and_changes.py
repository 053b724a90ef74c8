"""Rankings, backtest, daily multiples, changes and display tables against values worked out by hand."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from helpers import universe
from peerframe import jobs
from peerframe.operators.order_stats import leave_one_out, ranked
from peerframe.plans import changes, daily, explore, rankings, reports
from peerframe.schemas import WIDE_NUMERIC
from peerframe.sources import versions


def wide_of(spark, rows, metric="ROE"):
    """rows: (Ticker, Year, value of one metric); the other metrics are null."""
    df = spark.createDataFrame(rows, "Ticker string, Year int, v double")
    return df.select("Ticker", "Year", *[(F.col("v") if c == metric else F.lit(None).cast("double")).alias(c) for c in WIDE_NUMERIC])


def test_one_hot_group_of_equal_values(spark):
    values = [5.0] * 300 + [1.0, 9.0, None]
    rows = [("hot", f"m{i}", v) for i, v in enumerate(values)] + [("cold", "a", 5.0)]
    df = spark.createDataFrame(rows, "grp string, member string, x double")
    places = {r.member: (r.n, r.first, r.last) for r in ranked(df, ["grp"], "x", "member").collect()}
    assert len(places) == 303 and places["a"] == (1, 1, 1)
    assert places["m0"] == places["m299"] == (302, 2, 301) and places["m300"] == (302, 1, 1)
    rest = {r.member: (r.n, r.median, r.high, r.low) for r in leave_one_out(df, ["grp"], "member", "x").collect()}
    assert rest["m0"] == (301, 5.0, 9.0, 1.0) and rest["m301"] == (301, 5.0, 5.0, 1.0) and rest["m302"][0] == 302


def test_peer_rankings(spark):
    firms = universe(spark, [("A", "Same", "12-31", "G"), ("B", "Same", "12-31", "G"), ("C", "C", "12-31", "G"), ("D", "D", "12-31", None)])
    wide = wide_of(spark, [("A", 2020, 3.0), ("B", 2020, 3.0), ("C", 2020, 1.0), ("D", 2020, 0.0),
                           ("A", 2021, 1.0), ("B", 2021, 2.0), ("C", 2021, None), ("C", 2022, 7.0)])
    got = {(r.Ticker, r.Year): (r.peer_group, r.rank, r.n, r.previous_rank) for r in rankings.peer_rankings(wide, firms).collect()}
    assert got == {
        ("A", 2020): ("G", 1, 3, None), ("B", 2020): ("G", 1, 3, None), ("C", 2020): ("G", 3, 3, None),
        ("D", 2020): (None, 1, 1, None), ("A", 2021): ("G", 2, 2, 1), ("B", 2021): ("G", 1, 2, 1), ("C", 2022): ("G", 1, 1, None),
    }


def test_upside_backtest(spark):
    upside = {"A": 0.5, "B": 0.1, "C": -0.2, "D": None}
    valuations = spark.createDataFrame([(t, 2020, "P/E", u) for t, u in upside.items()], "Ticker string, Year int, Multiple string, Upside double")
    closes = [("A", 2020, 10.0), ("A", 2021, 15.0), ("B", 2020, 10.0), ("B", 2021, 12.0), ("C", 2020, 10.0), ("C", 2021, 9.0), ("D", 2020, 1.0), ("D", 2021, 2.0)]
    panel = spark.createDataFrame(closes, "Ticker string, Year int, Close double")
    (row,) = rankings.upside_backtest(valuations, panel).collect()
    assert (row.Year, row.Multiple, row.n, row.n_cheap) == (2020, "P/E", 3, 2)
    assert (row.rank_corr, row.cheap_return, row.other_return) == pytest.approx((1.0, 0.35, -0.1))
    (row,) = rankings.upside_backtest(valuations.where("Ticker = 'A'"), panel).collect()
    assert (row.n, row.rank_corr, row.other_return) == (1, None, None)


def test_daily_multiples_follow_the_year_in_force(spark):
    firms = universe(spark, [("A", "A", "12-31", "G")])
    panel = spark.createDataFrame([("A", 2020, 100.0, 1.0, 2.0, 4.0, 8.0, 0.5), ("A", 2022, 200.0, 1.0, 2.0, 4.0, 8.0, 0.5)],
                                  "Ticker string, Year int, Shares double, NetDebt double, NetIncome double, EBITDA double, Revenue double, FCF double")
    cutoffs = spark.createDataFrame([("A", y, dt.date(y, 12, 31)) for y in (2020, 2021, 2022)], "Ticker string, Year int, cutoff date")
    days = [("A", dt.date(2020, 12, 30), 1.0), ("A", dt.date(2020, 12, 31), 20000.0), ("A", dt.date(2022, 12, 30), None),
            ("A", dt.date(2023, 1, 5), 2.005), ("^WLDX", dt.date(2021, 1, 1), 5.0)]
    prices = spark.createDataFrame(days, "ticker string, trade_date date, close double")
    got = {r.trade_date: r for r in daily.daily_multiples(panel, cutoffs, prices, firms).collect()}
    assert {d: r.Year for d, r in got.items()} == {dt.date(2020, 12, 31): 2020, dt.date(2022, 12, 30): 2020, dt.date(2023, 1, 5): 2022}
    first = got[dt.date(2020, 12, 31)]
    assert (first.MarketCap, first.EV, first.PE, first.EV_EBITDA, first.FCF_Yield) == (2e6, 3e6, 1.0, 0.75, 0.25)
    assert got[dt.date(2022, 12, 30)].MarketCap is None


def test_panel_changes(spark):
    old = wide_of(spark, [("A", 2020, 1.0), ("A", 2021, 0.0), ("B", 2020, None), ("C", 2020, 4.0)])
    new = wide_of(spark, [("A", 2020, 1.5), ("A", 2021, -0.0), ("B", 2020, 2.0), ("D", 2020, 5.0)])
    got = {(r.Ticker, r.Year, r.metric, r.old_value, r.new_value) for r in changes.panel_changes(old, new).collect()}
    assert got == {("A", 2020, "ROE", 1.0, 1.5), ("B", 2020, "ROE", None, 2.0), ("C", 2020, "ROE", 4.0, None), ("D", 2020, "ROE", None, 5.0)}


def test_implied_valuation_table(spark):
    rows = [("A", "P/E", 18.25, 18.35, 104.5, 98.0, 0.0663), ("B", "P/E", None, 1.0, -12.3, -0.001, -1.5)]
    schema = "Ticker string, Multiple string, Peer_Median double, Peer_Mean double, Implied_Price double, Current_Price double, Upside double"
    got = [tuple(r)[2:] for r in reports.implied_valuation_table(spark.createDataFrame(rows, schema)).orderBy("Ticker").collect()]
    assert got == [("18.2x", "18.4x", "$104.50", "$98.00", "6.6%"), (None, "1.0x", "$-12.30", "$-0.00", "-150.0%")]


def test_chosen_metrics(spark):
    firms = universe(spark, [("A", "Firm", "12-31", "G")])
    wide = wide_of(spark, [("A", 2020, 0.123456), ("B", 2021, None)])
    got = explore.chosen_metrics(wide, firms, ["ROE", "ROE"], 2020).collect()
    assert {(r.view, r.Ticker, r.Company, r.value) for r in got} == {
        ("comparison", "A", "Firm", 0.1235), ("trend", "A", "Firm", 0.123456), ("trend", "B", "B", None)}
    assert len(got) == 3
    with pytest.raises(ValueError, match="roe"):
        explore.chosen_metrics(wide, firms, ["roe"])


def test_benchmark_refresh_publishes_what_it_counts(spark, data_root):
    got = {r.dataset: (r.rows, r.companies) for r in jobs.benchmark_refresh(spark, os.path.join(data_root, "sf0.001")).collect()}
    assert len(got) == 17 and got["ratio_correlation"] == (196, None)
    panel = versions.read_current(spark, jobs.output_dir(spark, "benchmark/financial_panel"))
    assert got["financial_panel"][0] == panel.count() == got["export_financials"][0] == got["outlier_scores"][0] > 0
