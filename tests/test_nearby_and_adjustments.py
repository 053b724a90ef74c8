"""Nearby statement periods and price adjustments against plain Python versions, on made-up rows."""

import datetime as dt
import os
import random

import pytest

from helpers import T0, prices_df, statements_df
from peerframe import jobs
from peerframe.plans.nearby import align_nearby_statements, nearest_periods
from peerframe.schemas import ALIGNED_COLUMNS
from peerframe.sources.prices import price_adjustments
from peerframe.sources.statements import current_statements

DAY0 = dt.date(2023, 12, 1)


def closest_pairs(income, others, most):
    left, found = sorted((abs((a - b).days), a, b) for a in income for b in others), set()
    left = [p for p in left if p[0] <= most]
    while left:
        _, a, b = left[0]
        found.add((a, b))
        left = [p for p in left if p[1] != a and p[2] != b]
    return found


def test_periods_match_one_to_one_closest_first(spark):
    rng, rows, want = random.Random(4), [], set()
    for ticker in map(str, range(40)):
        dates = {s: rng.sample([DAY0 + dt.timedelta(d) for d in range(30)], rng.randint(0, 7)) for s in ("income", "balance", "cashflow")}
        rows += [(ticker, s, d, "Total Assets", "1", 0, 1) for s, found in dates.items() for d in found]
        want |= {(ticker, s, a, b) for s in ("balance", "cashflow") for a, b in closest_pairs(dates["income"], dates[s], 4)}
    current = current_statements(statements_df(spark, rows))
    assert {tuple(r) for r in nearest_periods(current, 4).collect()} == want and len(want) > 40


def test_values_come_from_the_matched_period(spark):
    day = [DAY0 + dt.timedelta(d) for d in range(9)]
    rows = [("A", "income", day[3], "Total Revenue", "5", 0, 1), ("A", "balance", day[1], "Total Debt", "7", 0, 1),
            ("A", "balance", day[5], "Total Debt", "8", 0, 1), ("B", "income", day[3], "Total Revenue", "6", 0, 1)]
    current = current_statements(statements_df(spark, rows))
    got = {r.Ticker: (r.TotalRevenue, r.TotalDebt, r.balance_date, r.cashflow_date) for r in align_nearby_statements(current).collect()}
    assert got == {"A": (5, 7, day[1], None), "B": (6, None, None, None)}
    assert align_nearby_statements(current.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_no_tolerance_equals_exact_dates(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    columns = ["Ticker", "period_end", *ALIGNED_COLUMNS]
    got = jobs.align_nearby_statements(spark, data_dir, max_days=0).select(*columns).collect()
    assert sorted(map(str, got)) == sorted(map(str, jobs.align_statements(spark, data_dir).select(*columns).collect()))


def test_adjustments_match_a_plain_scan(spark):
    rng, rows = random.Random(8), []
    for ticker in "ABCDE":
        for d in range(40):
            for pull in rng.sample(range(1, 6), rng.randint(1, 5)):
                factor = rng.choice([1, 1.00008]) * (0.5 if pull > 2 and d < 25 else 1) * (0.98 if pull > 3 and 5 < d < 18 else 1)
                close = rng.choice([None, 0.0, float("nan"), float("inf")]) if rng.random() < 0.05 else 100.0 * factor
                rows += [(ticker, DAY0 + dt.timedelta(d), close, 9 - pull if pull < 3 else pull + 9, pull)] * rng.choice([1, 1, 2])
    want, known = set(), {}
    for ticker, day, close, at, pull in sorted(set(rows), key=lambda r: (r[3], r[4], r[0], r[1])):
        old = known.get((ticker, day))
        known[ticker, day] = close
        good = all(x is not None and 0 < x < float("inf") for x in (old, close))
        if good:
            runs = known.setdefault((ticker, pull, "runs"), [])
            ratio = close / old
            if runs and abs(ratio - runs[-1][3]) <= 0.0001 * runs[-1][3]:
                runs[-1][1:3] = day, runs[-1][2] + 1
            else:
                runs.append([day, day, 1, ratio, at])
    for key, runs in known.items():
        if len(key) == 3:
            want |= {(*key[:2], *run[:4], T0 + dt.timedelta(run[4])) for run in runs if abs(run[3] - 1) > 0.0001}
    found = price_adjustments(prices_df(spark, rows)).collect()
    got = {(*r[:6], r.pulled_at.astimezone(dt.timezone.utc)) for r in found}
    assert got == want and len(found) == len(want) > 20
