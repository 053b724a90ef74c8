"""Each job with an independent DuckDB statement must return the same rows.

Every statement is checked on sf0.01. The odd folder (nulls, repeats,
junk) is checked for the jobs whose rules it exercises most: ingestion,
statements, the panel, ratios, peers and risk.
"""

import os

import pytest

from compare import diff_rows, duckdb_rows
from peerframe import duckdb_sql, jobs

ODD = [
    "ingest_statement_pulls", "quarantine_statement_rows", "ingest_price_pulls", "current_betas",
    "align_statements", "statement_measures", "load_status", "fiscal_year_closes", "financial_panel",
    "ratio_panel", "dedupe_statement_periods", "line_item_coverage", "orphan_feed_tickers",
    "price_quality_report", "statement_restatements", "fiscal_year_end_mismatch", "peer_statistics_all",
    "implied_valuation_all", "peer_group_benchmarks", "risk_scorecard_all_years", "outlier_scores",
    "ratio_correlation", "estimate_betas", "parse_metrics",
]
CASES = [(n, "sf0.01") for n in sorted(duckdb_sql.BY_QUERY)] + [(n, "odd") for n in ODD]


@pytest.mark.parametrize("name,folder", CASES)
def test_matches_duckdb(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"{folder} is not available")
    df = getattr(jobs, name)(spark, data_dir)
    cols, rows = duckdb_rows(data_dir, duckdb_sql.BY_QUERY[name])
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    _, _, problem = diff_rows(df.collect(), rows)
    assert not problem, problem
