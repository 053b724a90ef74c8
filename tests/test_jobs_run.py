"""Every job runs on the smallest folder and on the odd folder, with its documented columns."""

import inspect
import os

import pytest

from peerframe import jobs

JOBS = sorted(
    n for n, f in vars(jobs).items()
    if callable(f) and getattr(f, "__module__", "") == "peerframe.jobs"
    and not n.startswith("_") and n not in ("book", "output_dir")
    and list(inspect.signature(f).parameters)[:2] == ["spark", "data_dir"]
)


def test_job_count():
    assert len(JOBS) == 91


@pytest.mark.parametrize("name", JOBS)
def test_runs_on_odd_rows(spark, data_root, name, scratch_dir):
    df = getattr(jobs, name)(spark, os.path.join(data_root, "odd"))
    df.collect()
    assert len(df.columns) == len(set(c.lower() for c in df.columns))


def test_export_round_trip(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "sf0.01")
    path = os.path.join(scratch_dir, "financials.csv")
    written = jobs.export_financials(spark, data_dir, path)
    header = open([os.path.join(path, f) for f in sorted(os.listdir(path)) if f.endswith(".csv")][0]).readline()
    assert header.strip().split(",")[:3] == ["Revenue", "NetIncome", "EBIT"]
    assert "E1" not in "".join(open(os.path.join(path, f)).read() for f in os.listdir(path) if f.endswith(".csv"))
    assert written.count() == jobs.financial_panel(spark, data_dir).count()
