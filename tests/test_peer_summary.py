"""The peer summary's statistic rows equal a brute-force recomputation from its own display rows."""

import os
import re
import statistics

from peerframe import jobs
from peerframe.plans.peers import COMPARISON_METRICS
from peerframe.plans.reports import MULTIPLE_1DP, MULTIPLE_2DP, PERCENT_COLUMNS

NUM = re.compile(r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$")


def _parse(s):
    if s is None:
        return None
    t = s.strip()
    if t.endswith("%"):
        body = t[:-1].strip()
        return float(body) / 100 if NUM.match(body) else None
    if t.endswith("x"):
        body = t[:-1].strip()
        return float(body) if NUM.match(body) else None
    return float(t) if NUM.match(t) else None


def _fmt(name, x):
    if x is None:
        return None
    if name in PERCENT_COLUMNS:
        return f"{x * 100:.1f}%"
    if name in MULTIPLE_2DP:
        return f"{x:.2f}x"
    if name in MULTIPLE_1DP:
        return f"{x:.1f}x"
    return f"{x:.2f}"


def test_summary_matches_brute_force(spark, data_root):
    import numpy as np

    rows = jobs.peer_summary(spark, os.path.join(data_root, "sf0.01")).collect()
    companies = [r for r in rows if r.section == 1]
    assert sum(r.section == 2 for r in rows) == 1
    stats = {r.label: r for r in rows if r.section == 3}
    assert sorted(stats) == ["High", "Low", "Mean", "Median"]
    peers = [r for r in companies if r.Ticker != "VQXN"]
    assert len(companies) == len(peers) + 1
    for c in COMPARISON_METRICS:
        vals = [v for v in (_parse(getattr(r, c)) for r in peers) if v is not None]
        if not vals:
            assert stats["Median"][c] is None
            continue
        want = {
            "Median": statistics.median(vals),
            "Mean": sum(vals) / len(vals),
            "High": max(vals),
            "Low": min(vals),
        }
        for label, v in want.items():
            got = stats[label][c]
            expected = _fmt(c, float(np.round(v, 2)))
            assert got == expected or abs(_parse(got) - _parse(expected)) <= 0.0100001, (c, label, got, expected)
