"""What jobs write must be what they return, and later runs must leave it readable."""

import os

import pytest
from pyspark.sql import functions as F

from peerframe import jobs
from peerframe.sources import prices, versions
from peerframe.sources.extracts import read_csv_extract, write_csv_extract


def test_csv_extract_keeps_names_as_they_are(spark, scratch_dir):
    names = [" padded ", 'say "hi"', "a, b", "two\nlines", "plain"]
    for repeat in (2, 1):
        path = os.path.join(scratch_dir, f"names-{repeat}.csv")
        df = spark.createDataFrame([(n, 1.5) for n in names * repeat], "Company string, Price double")
        write_csv_extract(df, path)
    got = read_csv_extract(spark, path, df.schema).collect()
    assert sorted(r.Company for r in got) == sorted(names)


PUBLISHED = (jobs.load_firm_universe, jobs.ingest_statement_pulls, jobs.income_bridge, jobs.export_ratios)


@pytest.mark.parametrize("job", PUBLISHED, ids=lambda job: job.__name__)
def test_results_stay_readable_after_runs_on_other_data(spark, data_root, job):
    first = job(spark, os.path.join(data_root, "sf0.001"))
    before = sorted(map(str, first.collect()))
    other = job(spark, os.path.join(data_root, "sf0.01"))
    assert sorted(map(str, first.collect())) == before and len(before) > 0
    assert other.count() > len(before)


def test_a_run_that_stops_halfway_leaves_the_last_version(spark, scratch_dir):
    path = os.path.join(scratch_dir, "numbers")
    assert versions.current_version(spark, path) is None
    with pytest.raises(FileNotFoundError):
        versions.read_current(spark, path)
    versions.publish(spark.range(3), path)
    with pytest.raises(Exception, match="stopped"):
        versions.publish(spark.range(5).select(F.when(F.col("id") < 4, F.col("id")).otherwise(F.raise_error(F.lit("stopped")))), path)
    assert versions.read_current(spark, path).count() == 3


def test_upserts_read_new_pulls_only_and_equal_a_full_build(spark, scratch_dir):
    path = os.path.join(scratch_dir, "prices")
    rows = [("A", f"2024-01-0{d}", float(pull * d), 5, f"2024-02-0{pull}", pull) for pull in (1, 2, 3) for d in range(1, 5 - pull)]
    columns = "ticker string, day string, close double, volume long, at string, pull_id long"
    feed = spark.createDataFrame(rows + rows[-1:], columns).select(
        "ticker", F.to_date("day").alias("trade_date"), "close", "volume", F.to_timestamp("at").alias("pulled_at"), "pull_id")
    read = []

    def prepare(landed):
        read.append({r.pull_id for r in landed.select("pull_id").distinct().collect()})
        return landed

    def run(part, source="a"):
        found = versions.upsert_pulls(part, source, path, prepare, prices.latest_pull_per_key)
        assert sorted(map(str, found.select(*columns_out).collect())) == sorted(
            map(str, prices.latest_pull_per_key(part).select(*columns_out).collect()))

    columns_out = ["ticker", "trade_date", "close", "volume", "pulled_at", "pull_id"]
    run(feed.filter("pull_id = 2"))
    run(feed.filter("pull_id < 3"))  # an older pull that landed late
    run(feed)
    run(feed)  # nothing new
    run(feed.filter("pull_id <> 2"))  # a pull was withdrawn
    run(feed.filter("pull_id <> 2"), "b")  # another folder
    assert read == [{2}, {1}, {3}, {1, 3}, {1, 3}]
