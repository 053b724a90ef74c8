"""Ranges of medians against drawing anew and exact binomial chances, on made-up values."""

import math
import os
import random

import pytest
from pyspark.sql import functions as F

from peerframe import jobs
from peerframe.operators.resampling import FEW, median_ranges, middle_chances, tail_ranks


def chances(values):
    """Every possible median of as many draws from the sorted values, with its exact chance."""
    found = {}
    for i, j, chance in middle_chances(len(values)):
        middle = (values[i - 1] + values[j - 1]) / 2
        found[middle] = found.get(middle, 0) + chance
    return found


@pytest.mark.parametrize("n", [1, 2, 3, 4, 5])
def test_chances_equal_listing_every_draw(n):
    values, counted = [x * x for x in range(n)], {}
    for draw in range(n**n):
        drawn = sorted(values[draw // n**k % n] for k in range(n))
        middle = (drawn[(n - 1) // 2] + drawn[n // 2]) / 2
        counted[middle] = counted.get(middle, 0) + 1 / n**n
    assert chances(values) == pytest.approx(counted)


def test_ranks_of_large_groups_keep_the_chances(spark):
    sizes = [*range(FEW + 1, 300), 1000, 1001, 20_000]
    found = spark.createDataFrame([(n,) for n in sizes], "n long").select("n", *tail_ranks(F.col("n"))).collect()

    def reached(n, i, least):
        p = i / n
        logs = (math.lgamma(n + 1) - math.lgamma(c + 1) - math.lgamma(n - c + 1) + c * math.log(p) + (n - c) * math.log1p(-p) for c in range(least, n + 1))
        return sum(map(math.exp, logs))

    for n, *ranks in found:
        for rank, chance in zip(ranks, (0.05, 0.95), strict=True):
            # The mean of the middle two is at most the value when both are, and below it only if the lower one is.
            assert reached(n, rank, n // 2 + 1) >= chance - 0.02
            assert reached(n, rank - 1, (n + 1) // 2) <= chance + 0.02


def test_ranges_of_the_others(spark):
    rng = random.Random(5)
    rows = [(g, f"{g}{i}", None if rng.random() < 0.1 else float(rng.choice([rng.randint(-9, 9), rng.random()])))
            for g, size in (("a", 1), ("b", 2), ("c", 7), ("d", 24), (None, 45), ("e", 150)) for i in range(size)]
    got = median_ranges(spark.createDataFrame(rows, "g string, name string, x double"), ["g"], "name", "x").collect()
    assert len(got) == len(rows)
    for r in got:
        values = sorted(x for g, name, x in rows if g == r.g and name != r.name and x is not None)
        assert r.n == len(values)
        if not values:
            assert (r.median, r.low, r.high) == (None, None, None)
            continue
        assert r.median == (values[(r.n - 1) // 2] + values[r.n // 2]) / 2
        possible = chances(values) if r.n < 100 else {}
        for end, chance in ((r.low, 0.05), (r.high, 0.95)) if possible else ():
            assert sum(c for m, c in possible.items() if m < end - 1e-9) <= chance + 0.02
            assert sum(c for m, c in possible.items() if m <= end + 1e-9) >= chance - 0.02


def test_prices_lie_in_their_ranges(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    got = {(r.Ticker, r.Multiple): r for r in jobs.implied_price_ranges(spark, data_dir).collect()}
    want = {(r.Ticker, r.Multiple): r for r in jobs.implied_valuation_all(spark, data_dir).collect()}
    assert got.keys() == want.keys() and got
    for key, r in got.items():
        assert r.Implied_Price == want[key].Implied_Price and r.Current_Price == want[key].Current_Price
        if r.Implied_Price is None:
            assert r.Price_Low is None and r.Price_High is None
        else:
            assert r.Price_Low <= r.Implied_Price <= r.Price_High
            assert r.n > 1 or r.Price_Low == r.Price_High == r.Implied_Price
