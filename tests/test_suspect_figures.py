"""Suspect figures against trying every set of figures, on made-up periods with planted errors."""

import datetime as dt
import itertools
import os
import random

from helpers import statements_df
from peerframe import jobs
from peerframe.plans.suspects import PER_SHARE, STATEMENT_OF, SUMS, suspect_figures
from peerframe.sources.statements import current_statements

DAY = dt.date(2023, 12, 31)
IDENTITIES = [labels for _, labels in SUMS] + [PER_SHARE]


def holds(labels, v):
    a, b, c = (v[label] for label in labels)
    if None in (a, b, c) or (labels == PER_SHARE and b == 0):
        return True
    if labels == PER_SHARE:
        return abs(a / b - c) <= max(0.01, 0.05 * abs(c))
    return abs(a + b - c) <= 0.001 * max(abs(a), abs(b), abs(c))


def can_mend(free, v):
    """Whether new values of the free figures make all identities hold, by trying the values that could."""
    if not all(holds(i, v) or free & set(i) for i in IDENTITIES):
        return False
    tax, income, pretax = (v[x] for x in SUMS[1][1])
    shares, eps = v[PER_SHARE[1]], v[PER_SHARE[2]]
    incomes = {income}
    if "Net Income" in free:
        for exact, most in ((pretax - tax, 0.00099 * max(abs(tax), abs(pretax))), (eps * shares, 0.999 * max(0.01, 0.05 * abs(eps)) * abs(shares))):
            incomes |= {exact, exact + most, exact - most}
    for new in incomes:
        options = {
            "Tax Provision": {tax, pretax - new}, "Net Income": {new}, "Pretax Income": {pretax, tax + new},
            "Ordinary Shares Number": {shares, new / eps if eps and new else shares, 1e15},
            "Basic EPS": {eps, new / shares if shares else eps},
        }
        names = [x for x in options if x in free]
        for values in itertools.product(*(options[x] for x in names)):
            if all(holds(i, v | {"Net Income": new} | dict(zip(names, values, strict=True))) for i in (SUMS[1][1], PER_SHARE)):
                return True
    return False


def smallest_repairs(v):
    """For each part of the figures that share identities, its smallest repairs."""
    for part in (SUMS[0][1], SUMS[2][1], SUMS[3][1], tuple(dict.fromkeys(SUMS[1][1] + PER_SHARE))):
        rest = set(STATEMENT_OF) - set(part)
        # The other parts are made whole, so that only this one can be broken.
        own = {x: None if x in rest else v[x] for x in STATEMENT_OF}
        if all(holds(i, own) for i in IDENTITIES):
            continue
        for size in range(1, len(part) + 1):
            sets = [set(s) for s in itertools.combinations([x for x in part if v[x] is not None], size)]
            found = [s for s in sets if (can_mend(s, own) if part[0] == "Tax Provision" else True)]
            if found:
                yield found
                break


def test_suspects_equal_trying_every_set(spark):
    rng, rows, periods = random.Random(2), [], {}
    for n in range(500):
        cost, gross, tax, income, flow, capex, debt, equity = (rng.randint(-50, 900) * 1000.0 for _ in range(8))
        shares = rng.choice([1000.0, 50_000.0, -20.0])
        income = rng.choice([0.0, income, income])
        v = dict(zip(STATEMENT_OF, (cost, gross, cost + gross, tax, income, tax + income, flow, capex, flow + capex,
                                    debt, equity, debt + equity, shares, round(income / shares, 2)), strict=True))
        for label in rng.sample(list(v), rng.randint(0, 4)):
            v[label] = rng.choice([v[label] * 1000, v[label] / 1e6, v[label] + 70_000, v[label] * 1.04, 0.0])
        periods[str(n)] = v
        rows += [(str(n), STATEMENT_OF[x], DAY, x, repr(y), 0, 1) for x, y in v.items()]
    want = {}
    for name, v in periods.items():
        for found in smallest_repairs(v):
            for label in set().union(*found):
                own = [i for i in IDENTITIES if label in i]
                slip = any(all(holds(i, v | {label: v[label] * by}) for i in own) for by in (1e3, 1e6, 1e-3, 1e-6))
                want[name, label] = (v[label], all(label in s for s in found), slip)
    got = suspect_figures(current_statements(statements_df(spark, rows))).collect()
    found = {(r.Ticker, r.line_item): (r.value, r.certain, r.unit_slip) for r in got}
    assert {k: (found.get(k), want.get(k)) for k in found.keys() | want.keys() if found.get(k) != want.get(k)} == {}
    assert len(got) == len(found) and {x[1:] for x in found.values()} >= {(True, False), (False, True), (False, False)}


def test_missing_figures_are_not_checked(spark):
    rows = [("A", "income", DAY, "Total Revenue", "5", 0, 1), ("A", "income", DAY, "Gross Profit", None, 0, 1),
            ("A", "income", DAY, "Cost Of Revenue", "9", 0, 1), ("B", "income", DAY, "Net Income", "9", 0, 1),
            ("B", "income", DAY, "Basic EPS", "3", 0, 1), ("B", "balance", DAY, "Ordinary Shares Number", "0", 0, 1)]
    current = current_statements(statements_df(spark, rows))
    assert suspect_figures(current).count() == suspect_figures(current.limit(0)).count() == 0


def test_runs_on_the_tables(spark, data_root):
    found = jobs.suspect_figures(spark, os.path.join(data_root, "sf0.01"))
    assert found.count() == found.select("Ticker", "period_end", "line_item").distinct().count() > 0
