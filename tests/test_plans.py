"""Physical plans stay JVM-side, never pair rows, and push filters into the scans."""

import os

import pytest

from peerframe import jobs

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]
JOBS = [
    "ingest_statement_pulls", "ingest_price_pulls", "fiscal_year_closes", "financial_panel", "ratio_panel",
    "outlier_scores", "ratio_correlation", "peer_statistics_all", "implied_valuation_history",
    "peer_group_benchmarks", "risk_scorecard_all_years", "estimate_betas", "metric_trends", "late_filers",
]


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", JOBS)
def test_no_python_or_pairing_nodes(spark, data_root, name, capsys):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")), capsys)
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans {node}"


def test_filters_and_columns_reach_the_scan(spark, data_root, capsys):
    from peerframe.sources.feeds import read_feed
    from pyspark.sql import functions as F

    prices = read_feed(spark, os.path.join(data_root, "sf0.001"), "prices")
    df = jobs.price_src.current_prices(prices.filter(F.col("trade_date") >= "2020-01-01"))
    plan = _plan(df, capsys)
    assert "PushedFilters: [IsNotNull(trade_date), GreaterThanOrEqual(trade_date" in plan
    assert "ReadSchema: struct<ticker:string,trade_date:date,close:double,volume:bigint,pulled_at:timestamp,pull_id:bigint>" in plan
    span = jobs.statement_year_span(spark, os.path.join(data_root, "sf0.001"))
    assert "summary" not in _plan(span, capsys).split("ReadSchema")[1].split("\n")[0]
