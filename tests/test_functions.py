import numpy as np
import pytest
from pyspark.sql import functions as F

from peerframe.functions import (
    clipped_score,
    format_fixed,
    format_percent,
    parse_metric,
    parse_number,
    risk_rating,
    round_half_even,
)


def test_round_half_even_matches_numpy_on_grid(spark):
    grid = [round(-2 + i * 0.0001, 4) for i in range(40001)]
    df = spark.createDataFrame([(x,) for x in grid], "x double")
    got = [r[0] for r in df.select(round_half_even(F.col("x"), 2)).collect()]
    want = [float(v) + 0.0 for v in np.round(np.array(grid), 2)]
    assert got == want


def test_round_half_even_catches_published_tie(spark):
    df = spark.createDataFrame([(20058 / 40000,), (-1e-9,)], "x double")
    got = [r[0] for r in df.select(round_half_even(F.col("x"), 4)).collect()]
    assert got[0] == 0.5014
    assert str(got[1]) == "0.0"


def test_format_matches_python(spark):
    grid = [round(-2 + i * 0.0013, 4) for i in range(3000)] + [1234567.891, 2.675, 0.125, None]
    df = spark.createDataFrame([(x,) for x in grid], "x double")
    rows = df.select("x", format_fixed(F.col("x"), 2).alias("f"), format_percent(F.col("x")).alias("p")).collect()
    for r in rows:
        if r.x is None:
            assert r.f is None and r.p is None
        else:
            assert r.f == f"{r.x:.2f}"
            assert r.p == f"{r.x * 100:.1f}%"


@pytest.mark.parametrize(
    "text,want",
    [("12.5%", 0.125), ("1.50x", 1.5), ("7", 7.0), ("—", None), ("$1.00", None), ("abc%", None),
     ("1,000", None), ("nan", None), ("", None), (None, None), ("  -3e2 ", -300.0), ("-", None)],
)
def test_parse_metric(spark, text, want):
    got = spark.createDataFrame([(text,)], "s string").select(parse_metric(F.col("s"))).first()[0]
    assert got == want


@pytest.mark.parametrize("text,want", [(" 52862000000.0 ", 52862000000.0), ("inf", None), ("1d", None), ("N/A", None)])
def test_parse_number(spark, text, want):
    assert spark.createDataFrame([(text,)], "s string").select(parse_number(F.col("s"))).first()[0] == want


def test_clip_and_rating(spark):
    df = spark.createDataFrame([(None,), (-5.0,), (150.0,), (24.96,), (25.0,), (49.9,)], "x double")
    rows = df.select(clipped_score(F.col("x")).alias("c"), risk_rating(round_half_even(F.col("x"), 1)).alias("r")).collect()
    assert [r.c for r in rows] == [None, 0.0, 100.0, 24.96, 25.0, 49.9]
    assert [r.r for r in rows] == ["High Risk", "Low Risk", "High Risk", "Medium Risk", "Medium Risk", "Medium Risk"]
