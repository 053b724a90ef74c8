"""Nearest companies, the panel's history, rolling betas and label suggestions against direct computation."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from helpers import firms_df, full_year, prices_df, statements_df, universe
from peerframe.operators import nearest as nearest_module
from peerframe.operators.nearest import nearest
from peerframe.plans import history, similar
from peerframe.plans.context import PeerBook
from peerframe.schemas import CORRELATION_RATIOS
from peerframe.sources.statements import current_statements, label_suggestions

FIGURES = {
    "Total Revenue": "100e6", "Net Income": "10e6", "Operating Income": "20e6", "EBITDA": "30e6",
    "Interest Expense": "1e6", "Tax Provision": "2e6", "Pretax Income": "12e6", "Diluted EPS": "1.5",
    "Operating Cash Flow": "15e6", "Capital Expenditure": "-5e6", "Free Cash Flow": "10e6",
    "Depreciation And Amortization": "4e6", "Total Assets": "500e6", "Stockholders Equity": "200e6",
    "Total Debt": "50e6", "Cash And Cash Equivalents": "20e6", "Ordinary Shares Number": "1000000",
}


@pytest.mark.parametrize("block", [1000, 7])
def test_nearest_match_brute_force_with_ties(spark, monkeypatch, block):
    monkeypatch.setattr(nearest_module, "BLOCK_POINTS", block)
    rnd = random.Random(2)
    points = {f"t{i:03d}": [round(rnd.random(), 1 + i % 3) for _ in range(4)] for i in range(460)}
    points |= {f"same{i:02d}": [0.5] * 4 for i in range(40)}
    table = spark.createDataFrame(list(points.items()), "name string, profile array<double>")
    want = {
        a: [b for _, b in sorted((round(math.dist(p, q), 9), b) for b, q in points.items() if b != a)[:5]]
        for a, p in points.items()
    }
    assert {r.name: r.neighbours for r in nearest(table, "name", 5).collect()} == want


def test_comparisons_are_dealt_to_many_tasks(spark, monkeypatch, capsys):
    monkeypatch.setattr(nearest_module, "BLOCK_POINTS", 20)
    rnd = random.Random(5)
    table = spark.createDataFrame([(i, [rnd.random() for _ in range(3)]) for i in range(200)], "name long, profile array<double>")
    nearest(table, "name", 3).explain()
    # However small the table is: 11 parts make 121 pairs.
    assert "RoundRobinPartitioning(16)" in capsys.readouterr().out


def test_fewer_points_than_neighbours(spark):
    table = spark.createDataFrame([("a", [0.0]), ("b", [2.0]), ("c", [1.0])], "name string, profile array<double>")
    assert {r.name: r.neighbours for r in nearest(table, "name", 9).collect()} == {"a": ["c", "b"], "b": ["c", "a"], "c": ["a", "b"]}
    assert nearest(table.limit(0), "name", 9).count() == 0


def test_drift_names_the_label_of_similar_companies(spark):
    names = universe(spark, [(t, t, None, None if t == "A0" else t[0]) for t in ("A0", "A1", "A2", "A3", "B1", "B2", "B3", "B4")])
    columns = ", ".join(f"{c} double" for c in CORRELATION_RATIOS)
    rows = [(t, 2024, *[(1.0 if t[0] == "A" else 9.0) + int(t[1]) / 10] * 14) for t in ("A0", "A1", "A2", "A3", "B1", "B2", "B3", "B4")]
    wide = spark.createDataFrame([*rows, ("B4", 2023, *[1.0] * 14)], f"Ticker string, Year int, {columns}")
    found = similar.peer_group_drift(wide, names, k=3).collect()
    # B1 is the lowest of its group: by rank it lies as near to A3 and A2 as to B2 and B3.
    assert sorted(map(tuple, found)) == [("A0", "peer_group", None, "A", 3, 3), ("B1", "peer_group", "B", "A", 3, 2)]


def test_history_equals_the_panel_of_every_moment(spark):
    # Made-up pulls: a restated figure, a label that arrives late, a year taken back, prices of before and after.
    first, second = dt.date(2022, 12, 31), dt.date(2023, 12, 31)
    late = {k: v for k, v in FIGURES.items() if k != "Total Debt"}
    rows = full_year("AA", first, FIGURES) + full_year("BB", first, late) + full_year("AA", second, FIGURES, 2, 5)
    rows += full_year("AA", first, FIGURES, 3, 9) + full_year("BB", second, FIGURES, 4, 12)
    rows += [("AA", "income", first, "Net Income", "11e6", 7, 3), ("AA", "income", second, "Total Revenue", None, 14, 5)]
    statements = statements_df(spark, rows)
    days = [(dt.date(2022, 12, 30), 10.0), (dt.date(2023, 6, 1), 11.0), (dt.date(2023, 12, 29), 12.0)]
    prices = prices_df(spark, [("AA", d, c, 3, 1) for d, c in days] + [("AA", days[0][0], 5.0, 8, 2), ("BB", days[1][0], 7.0, 1, 1)])
    firms = firms_df(spark, [("AA", "A", "12-31", "x"), ("BB", "B", "06-30", "x"), ("CC", "C", "12-31", "x")])
    book = PeerBook.from_frames(spark, firms=firms, statements=statements, prices=prices)
    found = history.panel_as_known(statements, prices, book.universe).cache()
    assert found.count() == found.select("Ticker", "Year", "valid_from").distinct().count()
    instants = [r[0] for r in statements.select("pulled_at").union(prices.select("pulled_at")).distinct().collect()]
    for instant in instants:
        landed = F.col("pulled_at") <= F.lit(instant)
        then = PeerBook.from_frames(spark, firms=firms, statements=statements.filter(landed), prices=prices.filter(landed))
        assert sorted(map(str, history.known_at(found, instant).collect())) == sorted(map(str, then.panel.collect()))


def test_label_suggestions(spark):
    end = dt.date(2023, 12, 31)
    rows = [
        ("AA", "income", end, "Total  revenue ", "5", 0, 1),
        ("BB", "income", end, "Total  revenue ", "5", 0, 1),
        ("BB", "income", end, "Total Revenue", "5", 0, 1),
        ("CC", "income", end, "Total  revenue ", None, 0, 1),
        ("AA", "income", end, "Ebitd", "5", 0, 1),
        ("AA", "balance", end, "Net Income", "5", 0, 1),
        ("AA", "income", end, "Net Inc", "5", 0, 1),
    ]
    found = label_suggestions(current_statements(statements_df(spark, rows))).collect()
    assert sorted(map(tuple, found)) == [
        ("income", "Ebitd", "EBITDA", 1, 1, 1), ("income", "Total  revenue ", "Total Revenue", 0, 2, 1)
    ]
