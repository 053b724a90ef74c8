"""Streams, resumable ingestion and incremental refresh must end equal to the batch jobs."""

import datetime as dt
import os

from pyspark.sql import functions as F

from peerframe import jobs
from peerframe.plans.context import PeerBook
from peerframe.sources.feeds import read_feed
from peerframe.streaming import incremental, merges
from peerframe.streaming.tables import compact, read_log, write_batch

from helpers import statements_df


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _land(df, folder, parts):
    df.repartition(parts).write.mode("overwrite").parquet(folder)


def test_price_stream_out_of_order_with_restart(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "sf0.01")
    prices = read_feed(spark, data_dir, "prices")
    landing = os.path.join(scratch_dir, "landing")
    # Newer pulls land first; older history arrives after a restart.
    _land(prices.filter(F.year("pulled_at") >= 2025), os.path.join(landing, "a"), 3)
    state = os.path.join(scratch_dir, "state")
    merges.start_price_merge(spark, os.path.join(landing, "*"), state, max_files=1).awaitTermination()
    _land(prices.filter(F.year("pulled_at") < 2025), os.path.join(landing, "b"), 3)
    merges.start_price_merge(spark, os.path.join(landing, "*"), state, max_files=2, compact_every=2).awaitTermination()
    # The log was compacted between batches: readers take its newest base and what came after.
    log = read_log(spark, os.path.join(state, "prices_log"), merges.PRICE_LOG)
    assert log.agg(F.min("batch")).first()[0] > 0
    assert _same(merges.current_price_table(spark, state), jobs.ingest_price_pulls(spark, data_dir))


def test_compaction_that_stops_or_repeats_changes_nothing(spark, scratch_dir):
    log, schema = os.path.join(scratch_dir, "log"), merges.BUCKET_LOG
    stamp = dt.datetime(2024, 1, 1)

    def bucket(ticker, close):
        # Made-up closes.
        return spark.createDataFrame([(ticker, 2023, (dt.date(2023, 1, int(close)), stamp, 1, close))], schema)

    def table():
        return {r.Ticker: r.p.close for r in merges.reduce_buckets(read_log(spark, log, schema)).collect()}

    for batch, rows in enumerate([bucket("A", 1.0), bucket("A", 3.0), bucket("B", 2.0)]):
        write_batch(rows, log, batch)
    # A base without its mark, as a compaction that was stopped leaves it, does not count.
    write_batch(bucket("A", 9.0), f"{log}_base", 2)
    assert table() == {"A": 3.0, "B": 2.0}
    for _ in range(2):
        compact(spark, log, schema, merges.reduce_buckets, 2)
        assert read_log(spark, log, schema).count() == 2 and table() == {"A": 3.0, "B": 2.0}
    write_batch(bucket("B", 5.0), log, 3)
    compact(spark, log, schema, merges.reduce_buckets, 3)
    assert table() == {"A": 3.0, "B": 5.0}


def test_statement_stream_and_quarantine(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "odd")
    statements = read_feed(spark, data_dir, "statements")
    landing = os.path.join(scratch_dir, "landing")
    _land(statements.filter(F.month("pulled_at") > 6), os.path.join(landing, "a"), 2)
    state = os.path.join(scratch_dir, "state")
    merges.start_statement_merge(spark, os.path.join(landing, "*"), state, max_files=1).awaitTermination()
    _land(statements.filter(F.month("pulled_at") <= 6), os.path.join(landing, "b"), 2)
    merges.start_statement_merge(spark, os.path.join(landing, "*"), state).awaitTermination()
    assert _same(merges.current_statement_table(spark, state), jobs.ingest_statement_pulls(spark, data_dir))
    assert _same(merges.quarantine_table(spark, state), jobs.quarantine_statement_rows(spark, data_dir))


def test_close_stream_matches_batch(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "sf0.01")
    assert _same(jobs.stream_fiscal_year_closes(spark, data_dir, scratch_dir), jobs.fiscal_year_closes(spark, data_dir))


def test_close_stream_takes_late_data_after_a_restart(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "sf0.001")
    book = PeerBook(spark, data_dir)
    prices = read_feed(spark, data_dir, "prices")
    landing, state = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "state")
    for name, part in (("a", F.year("trade_date") >= 2015), ("b", F.year("trade_date") < 2015)):
        _land(prices.filter(part), os.path.join(landing, name), 2)
        stream = merges.start_close_merge(
            spark, os.path.join(landing, "*"), state, book.span, book.universe, max_files=1, compact_every=3
        )
        stream.awaitTermination()
    assert _same(merges.current_closes(spark, state, book.cutoffs), jobs.fiscal_year_closes(spark, data_dir))


def test_resumable_ingestion_survives_stops(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "odd")
    statements = read_feed(spark, data_dir, "statements")
    for _ in range(3):
        incremental.ingest_statements_resumably(spark, statements, scratch_dir, stop_after=3)
    incremental.ingest_statements_resumably(spark, statements, scratch_dir)
    current = incremental.resumed_current_statements(spark, scratch_dir)
    assert _same(current, jobs.ingest_statement_pulls(spark, data_dir))
    assert _same(incremental.resumed_quarantine(spark, scratch_dir), jobs.quarantine_statement_rows(spark, data_dir))
    before = current.count()
    incremental.ingest_statements_resumably(spark, statements, scratch_dir)
    assert incremental.resumed_current_statements(spark, scratch_dir).count() == before


def test_incremental_refresh_equals_full_build(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "sf0.01")
    b = PeerBook(spark, data_dir)
    for upto in incremental.refresh_points(b.statements, b.prices, "quarter"):
        incremental.refresh_panel(spark, b.firms, b.statements, b.prices, scratch_dir, upto)
    assert _same(incremental.stored_panel(spark, scratch_dir), jobs.financial_panel(spark, data_dir))


def test_late_pull_of_a_committed_quarter_is_applied(spark, scratch_dir):
    # Made-up figures: a restatement lands after the quarter's first pull was committed, and an older pull after both.
    day = dt.date(2023, 12, 31)
    rows = [
        ("AAA", "income", day, "Total Revenue", "10", 10, 1),
        ("AAA", "income", day, "Total Revenue", "12", 40, 2),
        ("AAA", "income", day, "Net Income", "3", -200, 3),
        ("AAA", "income", day, "Net Income", "junk", 41, 2),
    ]
    for n in (1, 2, 4):
        incremental.ingest_statements_resumably(spark, statements_df(spark, rows[:n]), scratch_dir)
    got = {r.line_item: r.value for r in incremental.resumed_current_statements(spark, scratch_dir).collect()}
    # Pull 2 was committed before its junk row was there: pulls land whole.
    assert got == {"Total Revenue": 12.0, "Net Income": 3.0}


def test_refresh_never_moves_back(spark, data_root, scratch_dir):
    b = PeerBook(spark, os.path.join(data_root, "sf0.001"))
    points = incremental.refresh_points(b.statements, b.prices, "year")
    for upto in (points[-1], points[0], points[-1]):
        incremental.refresh_panel(spark, b.firms, b.statements, b.prices, scratch_dir, upto)
    assert incremental._last_refresh(spark, scratch_dir)[0] == 1
    assert _same(incremental.stored_panel(spark, scratch_dir), b.panel)
