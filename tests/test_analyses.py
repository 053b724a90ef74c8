import statistics

import pytest
from pyspark.sql import functions as F

from helpers import universe
from peerframe.operators.order_stats import group_summary, leave_one_out
from peerframe.plans import explore, risk
from peerframe.plans.ratios import with_ratios
from peerframe.schemas import FINANCIAL_COLUMNS


def _panel(spark, rows):
    """rows: (Ticker, Year, Revenue, NetIncome); other measures fixed."""
    full = []
    for t, y, rev, ni in rows:
        d = dict.fromkeys(FINANCIAL_COLUMNS, 1.0)
        d.update(Ticker=t, Year=y, Revenue=rev, NetIncome=ni)
        full.append(tuple(d[c] for c in FINANCIAL_COLUMNS))
    schema = ", ".join(f"{c} {'string' if c == 'Ticker' else 'int' if c == 'Year' else 'double'}" for c in FINANCIAL_COLUMNS)
    return spark.createDataFrame(full, schema)


def test_growth_carries_forward_and_negative_base(spark):
    p = _panel(spark, [("A", 2020, 100.0, 100.0), ("A", 2021, 100.0, None), ("A", 2022, 100.0, 150.0),
                       ("B", 2020, 1.0, -10.0), ("B", 2023, 1.0, 5.0)])
    got = {(r.Ticker, r.Year): r.NetIncome_Growth for r in with_ratios(p).collect()}
    assert got[("A", 2020)] is None and got[("A", 2021)] == 0.0 and got[("A", 2022)] == 0.5
    assert got[("B", 2023)] == -1.5
    plain = {(r.Ticker, r.Year): r.NetIncome_Growth for r in with_ratios(p, fill_gaps=False).collect()}
    assert plain[("A", 2022)] is None


def test_volatility_null_on_infinite_growth(spark):
    p = _panel(spark, [("A", 2020, 1.0, 0.0), ("A", 2021, 1.0, 10.0), ("A", 2022, 1.0, 20.0), ("A", 2023, 1.0, 30.0)])
    rows = sorted(with_ratios(p).collect(), key=lambda r: r.Year)
    assert [r.NetIncome_Growth for r in rows] == [None, None, 1.0, 0.5]
    assert all(r.Earnings_Volatility is None for r in rows)
    vol = risk.growth_volatility(with_ratios(p).select("Ticker", "Year", "NetIncome_Growth")).first()
    assert vol.growth_volatility == pytest.approx(0.35355, abs=1e-4)


def test_incremental_margin_null_when_revenue_flat(spark):
    p = _panel(spark, [("A", 2020, 100.0, 10.0), ("A", 2021, 100.0, 12.0)])
    r = [x for x in with_ratios(p).collect() if x.Year == 2021][0]
    assert r.Incremental_Net_Margin is None and r.Net_Margin == 0.12


def _brute_loo(values):
    """values: list of (group, member, x) -> {member: (n, median, mean, high, low)}."""
    out = {}
    for g, m, x in values:
        peers = [v for gg, mm, v in values if gg == g and mm != m and v is not None]
        if peers:
            out[m] = (len(peers), statistics.median(peers), sum(peers) / len(peers), max(peers), min(peers))
        else:
            out[m] = (0, None, None, None, None)
    return out


def test_leave_one_out_equals_brute_force(spark):
    vals = [1.0, 2.0, 3.0, 10.0, 2.0, None, 2.0, 7.5, -1.0, 3.0]
    rows = [("g1" if i % 3 else None, f"m{i}", v) for i, v in enumerate(vals)]
    rows += [("g2", "solo", 4.0), ("g3", "a", 1.0), ("g3", "b", 2.0), ("g3", "c", 3.0), ("g3", "d", 10.0)]
    df = spark.createDataFrame(rows, "grp string, member string, x double")
    got = {r.member: (r.n, r.median, r.mean, r.high, r.low) for r in leave_one_out(df, ["grp"], "member", "x").collect()}
    want = _brute_loo(rows)
    assert set(got) == set(want)
    for k, w in want.items():
        g = got[k]
        assert g[0] == w[0]
        for a, b in zip(g[1:], w[1:]):
            assert (a is None and b is None) or a == pytest.approx(b)
    assert [got[m][1] for m in "abcd"] == [3.0, 3.0, 2.0, 2.0]


def test_group_summary_median(spark):
    rows = [(g, float(v), str(v)) for g, vs in {"x": [5, 1, 3], "y": [4, 1, 2, 3], None: [7]}.items() for v in vs]
    df = spark.createDataFrame(rows, "grp string, v double, member string")
    got = {r.grp: (r.n, r.median, r.mean, r.high, r.low) for r in group_summary(df, ["grp"], "v", "member").collect()}
    assert got == {"x": (3, 3.0, 3.0, 5.0, 1.0), "y": (4, 2.5, 2.5, 4.0, 1.0), None: (1, 7.0, 7.0, 7.0, 7.0)}


def test_outlier_needs_nine_companies(spark):
    def scores(n_zero):
        rows = [(f"T{i}", 2020, 1.0, 0.0) for i in range(n_zero)] + [("Z", 2020, 1.0, 1.0)]
        return {r.Ticker: r for r in explore.outlier_scores(with_ratios(_panel(spark, rows))).collect()}

    s = scores(8)
    assert s["Z"].outlier_flag and s["Z"].outlier_score == 2.67
    s = scores(7)
    assert not s["Z"].outlier_flag and s["Z"].outlier_score == 2.47


def test_correlation_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.1, 5.0), (3.0, 5.9, 5.0)], "a double, b double, c double")
    got = {(r.metric_x, r.metric_y): r.corr for r in explore.ratio_correlation(df, ["a", "b", "c"]).collect()}
    assert len(got) == 9 and got[("a", "a")] == 1.0 and got[("a", "c")] is None
    assert got[("a", "b")] == got[("b", "a")] and 0.99 < got[("a", "b")] <= 1.0


def test_risk_components_betas(spark):
    u = universe(spark, [(t, t, "12-31", "G") for t in "ABCD"])
    ratios = spark.createDataFrame([(t, 2024, None, None, 0.1) for t in "ABCD"],
                                   "Ticker string, Year int, NetDebtToEBITDA double, FCF_Conversion double, NetIncome_Growth double")
    betas = spark.createDataFrame([("A", 1.0), ("B", 1.0), ("C", -0.3), ("D", 2.5)], "Ticker string, Beta double")
    got = {r.Ticker: r.Market_Risk for r in risk.risk_components(ratios, betas, u).collect()}
    assert got == {"A": 33.333, "B": 33.333, "C": 0.0, "D": 100.0}
    card = risk.risk_scorecard(ratios, betas, u).collect()
    assert [r.Ticker for r in card] == ["C", "A", "B", "D"]


def test_approx_quartiles_within_rank_error(spark):
    from peerframe.plans.peers import approx_peer_statistics_all

    u = universe(spark, [(f"T{i}", "x", "12-31", "G" if i % 4 else None) for i in range(400)])
    vals = [((i * 7919) % 401) / 10.0 for i in range(400)]
    wide = spark.createDataFrame([(f"T{i}", 2024, v) for i, v in enumerate(vals)], "Ticker string, Year int, ROE double")
    from peerframe.schemas import RATIO_NAMES
    wide = wide.select("Ticker", "Year", *[F.col("ROE").alias(n) if n == "ROE" else F.lit(None).cast("double").alias(n) for n in RATIO_NAMES])
    rows = [r for r in approx_peer_statistics_all(wide, u).collect() if r.metric == "ROE"]
    groups = {g: sorted(v for i, v in enumerate(vals) if (("G" if i % 4 else None) == g)) for g in ("G", None)}
    for r in rows:
        xs = groups[r.peer_group]
        n = len(xs)
        assert r.n == n
        for q, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            target = -(-q * n // 1)
            positions = [i + 1 for i, v in enumerate(xs) if v == got]
            assert any(abs(p - target) <= 0.01 * n for p in positions)
