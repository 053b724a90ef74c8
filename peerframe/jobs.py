"""Runnable jobs: each takes a SparkSession and the folder holding the landed feeds.

A data folder holds firms.parquet, statements.parquet, prices.parquet and
betas.parquet. Every job returns a lazy DataFrame (or, for sinks, the
DataFrame it wrote); nothing is collected to the driver. Jobs that keep
state (streams, resumable ingestion, incremental refresh, extracts) write
under the session's shared checkpoint folder unless given a path.
"""

from __future__ import annotations

import functools
import posixpath
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerframe.plans import betas as beta_plans
from peerframe.plans import changes, daily, explore, history, nearby, peers, rankings, reports, risk, similar, suspects
from peerframe.plans import panel as panel_plans
from peerframe.plans import ratios as ratio_plans
from peerframe.plans import statements as st
from peerframe.plans.context import PeerBook
from peerframe.schemas import FINANCIAL_COLUMNS
from peerframe.session import checkpoint_root, fresh_state_dir, materialize
from peerframe.sources import betas as beta_src
from peerframe.sources import prices as price_src
from peerframe.sources import statements as stmt_src
from peerframe.sources import versions
from peerframe.sources.extracts import read_csv_extract, write_csv_extract
from peerframe.sources.universe import orphan_feed_tickers as _orphans

DEFAULT_SUBJECT = "VQXN"


def published(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let a job write its result as the next version of the table of its name, and return what was written.

    The tables lie in the output folder (see `output_dir`); `versions.read_current` reads the newest.
    """

    @functools.wraps(job)
    def run(spark: SparkSession, data_dir: str, *args, **options) -> DataFrame:
        return versions.publish(job(spark, data_dir, *args, **options), output_dir(spark, job.__name__))

    return run


def book(spark: SparkSession, data_dir: str) -> PeerBook:
    """All shared tables of a data folder, built lazily."""
    return PeerBook(spark, data_dir)


# Sources and ingestion ---------------------------------------------------
@published
def load_firm_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    return book(spark, data_dir).universe.frame


def ingest_statement_pulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the new statement pulls into the current table; rejected rows go to the quarantine table."""
    quarantine_statement_rows(spark, data_dir)
    feed, path = book(spark, data_dir).statements, output_dir(spark, "ingest_statement_pulls")
    found = versions.upsert_pulls(feed, data_dir, path, stmt_src.valid_rows, stmt_src.latest_per_key)
    return found.select(*stmt_src.CURRENT_COLUMNS)


def quarantine_statement_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the rejected rows of new statement pulls to the quarantine table."""
    feed, path = book(spark, data_dir).statements, output_dir(spark, "quarantine_statement_rows")
    return versions.upsert_pulls(feed, data_dir, path, stmt_src.quarantine_rows, lambda rows: rows)


def ingest_price_pulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the new price pulls into the current table."""
    feed, path = book(spark, data_dir).prices, output_dir(spark, "ingest_price_pulls")
    found = versions.upsert_pulls(feed, data_dir, path, lambda rows: rows, price_src.latest_pull_per_key)
    return found.drop("pull_id")


def current_betas(spark: SparkSession, data_dir: str) -> DataFrame:
    return book(spark, data_dir).current_betas


def statement_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    return stmt_src.statement_restatements(book(spark, data_dir).statements)


def price_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    b = book(spark, data_dir)
    return price_src.price_quality_report(b.prices, b.universe)


def line_item_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return stmt_src.line_item_coverage(book(spark, data_dir).current_statements)


def orphan_feed_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    b = book(spark, data_dir)
    return _orphans(b.statements, b.prices, b.betas, b.universe)


# Statements to panel -----------------------------------------------------
@published
def load_status(spark: SparkSession, data_dir: str) -> DataFrame:
    b = book(spark, data_dir)
    return st.statement_load_status(b.universe_statements, b.universe, b.ticker_facts).unionByName(
        st.price_load_status(b.current_prices, b.universe)
    )


def statement_year_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return book(spark, data_dir).span


def dedupe_statement_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.dedupe_statement_periods(book(spark, data_dir).universe_statements)


def limit_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.limit_periods(book(spark, data_dir).universe_statements)


def align_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    return book(spark, data_dir).aligned


def statement_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return book(spark, data_dir).measures


def fiscal_year_end_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    b = book(spark, data_dir)
    return st.fiscal_year_end_mismatch(b.universe_statements, b.universe)


def fiscal_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    return book(spark, data_dir).cutoffs


def fiscal_year_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    return book(spark, data_dir).closes


@published
def financial_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return book(spark, data_dir).panel


def late_filers(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel_plans.late_filers(book(spark, data_dir).panel)


# Ratios ------------------------------------------------------------------
@published
def ratio_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return book(spark, data_dir).ratios_plan


def panel_with_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratio_plans.panel_with_ratios(book(spark, data_dir).wide_plan)


def _family(name: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return ratio_plans.ratio_group(book(spark, data_dir).wide_plan, ratio_plans.FAMILIES[name])

    job.__name__ = name
    job.__doc__ = f"Ticker, Year and the {name.replace('_', ' ')} of every panel row."
    return job


growth_rates = _family("growth_rates")
incremental_margins = _family("incremental_margins")
earnings_volatility = _family("earnings_volatility")
margin_ratios = _family("margin_ratios")
return_ratios = _family("return_ratios")
cash_quality_ratios = _family("cash_quality_ratios")
leverage_ratios = _family("leverage_ratios")
valuation_multiples = _family("valuation_multiples")


# Exploration -------------------------------------------------------------
def year_snapshot(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
    w = book(spark, data_dir).wide
    return panel_plans.in_year(w, w, year)


def metric_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    b = book(spark, data_dir)
    return explore.metric_trends(b.wide_plan, b.universe)


def _analysis(name: str):
    def job(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
        b = book(spark, data_dir)
        return explore.comparison(b.wide, b.universe, explore.ANALYSES[name], year)

    job.__name__ = name
    job.__doc__ = f"One-year comparison of {', '.join(explore.ANALYSES[name])}, ordered by company."
    return job


growth_analysis = _analysis("growth_analysis")
margin_analysis = _analysis("margin_analysis")
cashflow_analysis = _analysis("cashflow_analysis")
leverage_analysis = _analysis("leverage_analysis")
valuation_analysis = _analysis("valuation_analysis")


def ratio_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.ratio_correlation(book(spark, data_dir).ratios_plan)


def yearly_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.yearly_zscores(book(spark, data_dir).wide)


def outlier_scores(spark: SparkSession, data_dir: str, threshold: float = 2.5) -> DataFrame:
    return explore.outlier_scores(book(spark, data_dir).wide, threshold)


def flagged_outliers(spark: SparkSession, data_dir: str, threshold: float = 2.5) -> DataFrame:
    return explore.flagged_outliers(explore.outlier_scores(book(spark, data_dir).wide, threshold))


# Peers -------------------------------------------------------------------
def operating_comparison(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
    b = book(spark, data_dir)
    return peers.operating_comparison(b.wide, b.universe, year)


def valuation_comparison(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
    b = book(spark, data_dir)
    return peers.valuation_comparison(b.wide, b.universe, year)


def peer_statistics(
    spark: SparkSession, data_dir: str, subject: str = DEFAULT_SUBJECT, year: int | None = None
) -> DataFrame:
    b = book(spark, data_dir)
    return peers.peer_statistics(b.wide, b.universe, subject, year)


def peer_statistics_all(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
    b = book(spark, data_dir)
    return peers.peer_statistics_all(b.wide, b.universe, year)


def peer_multiples(
    spark: SparkSession, data_dir: str, subject: str = DEFAULT_SUBJECT, year: int | None = None
) -> DataFrame:
    b = book(spark, data_dir)
    return peers.peer_multiples(b.wide, b.universe, subject, year)


def implied_valuation(
    spark: SparkSession, data_dir: str, subject: str = DEFAULT_SUBJECT, year: int | None = None
) -> DataFrame:
    b = book(spark, data_dir)
    return peers.implied_valuation(b.wide, b.universe, subject, year)


def implied_valuation_all(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
    b = book(spark, data_dir)
    return peers.implied_valuation_all(b.wide, b.universe, year)


def implied_valuation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    b = book(spark, data_dir)
    return peers.implied_valuation_history(b.wide, b.universe)


def peer_group_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    b = book(spark, data_dir)
    return peers.peer_group_benchmarks(b.wide, b.universe)


def approx_peer_statistics_all(spark: SparkSession, data_dir: str) -> DataFrame:
    b = book(spark, data_dir)
    return peers.approx_peer_statistics_all(b.wide, b.universe)


def format_metrics(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
    b = book(spark, data_dir)
    return reports.format_metrics(peers.comparison_table(b.wide, b.universe, year))


def parse_metrics(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
    return reports.parse_metrics(format_metrics(spark, data_dir, year))


# Risk and betas ----------------------------------------------------------
def growth_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.growth_volatility(book(spark, data_dir).ratios)


def risk_components(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
    b = book(spark, data_dir)
    return risk.risk_components(b.ratios, b.current_betas, b.universe, year)


@published
def scorecard(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
    b = book(spark, data_dir)
    return risk.risk_scorecard(b.ratios, b.current_betas, b.universe, year)


def risk_scorecard(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
    """Write the scorecard table of a year and return it, safest company first."""
    return risk.safest_first(scorecard(spark, data_dir, year))


def risk_scorecard_all_years(spark: SparkSession, data_dir: str) -> DataFrame:
    b = book(spark, data_dir)
    return risk.risk_scorecard_all_years(b.ratios, b.current_betas, b.universe)


def estimate_betas(spark: SparkSession, data_dir: str, end: str = "2025-12-31") -> DataFrame:
    b = book(spark, data_dir)
    return beta_plans.estimate_betas(b.current_prices, b.universe, end)


def beta_vendor_vs_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    b = book(spark, data_dir)
    return beta_plans.beta_vendor_vs_estimate(
        b.current_betas, beta_plans.estimate_betas(b.current_prices, b.universe)
    )


# Dashboards and extracts -------------------------------------------------
def _dashboard(name: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        b = book(spark, data_dir)
        return reports.dashboard(name, b.wide, b.universe)

    job.__name__ = name
    job.__doc__ = f"Long table (latest and trend views) behind the {name.split('_', 1)[1]} dashboard."
    return published(job)


dashboard_overview = _dashboard("dashboard_overview")
dashboard_margins = _dashboard("dashboard_margins")
dashboard_valuation_risk = _dashboard("dashboard_valuation_risk")
dashboard_growth = _dashboard("dashboard_growth")


@published
def dashboard_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    b = book(spark, data_dir)
    return reports.dashboard_returns(b.wide_plan, b.universe)


@published
def dashboard_cash_capital(spark: SparkSession, data_dir: str) -> DataFrame:
    b = book(spark, data_dir)
    return reports.dashboard_cash_capital(b.wide_plan, b.universe)


@published
def income_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.income_bridge(book(spark, data_dir).panel)


def output_dir(spark: SparkSession, name: str) -> str:
    """Where a job writes: under `peerframe.output.dir` if set, else in the SQL warehouse folder."""
    root = spark.conf.get("peerframe.output.dir", None)
    return posixpath.join(root or posixpath.join(spark.conf.get("spark.sql.warehouse.dir"), "peerframe"), name)


def _export(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write the extract to `path`, which must be unused."""
    write_csv_extract(df, path)
    return read_csv_extract(spark, path, df.schema).orderBy("Ticker", "Year")


def export_financials(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the financial extract as CSV and return the rows written."""
    b = book(spark, data_dir)
    checkpoint_root(spark)
    return _export(spark, reports.financials_extract(b.panel, b.universe), path or versions.new_version(output_dir(spark, "financials.csv")))


def export_ratios(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the ratio extract as CSV and return the rows written."""
    b = book(spark, data_dir)
    checkpoint_root(spark)
    return _export(spark, reports.ratios_extract(b.ratios_plan, b.universe), path or versions.new_version(output_dir(spark, "ratios.csv")))


# Continuous and incremental maintenance ----------------------------------
def stream_price_merge(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Run the price merge stream over the landed price pulls until caught up; return the current table."""
    from peerframe.streaming import merges
    from peerframe.streaming.tables import stream_source

    state_dir = state_dir or fresh_state_dir(spark, "stream_price_merge")
    merges.start_price_merge(spark, stream_source(data_dir, "prices"), state_dir).awaitTermination()
    return merges.current_price_table(spark, state_dir)


def stream_statement_merge(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Run the statement merge stream until caught up; return the current statements table."""
    from peerframe.streaming import merges
    from peerframe.streaming.tables import stream_source

    state_dir = state_dir or fresh_state_dir(spark, "stream_statement_merge")
    merges.start_statement_merge(spark, stream_source(data_dir, "statements"), state_dir).awaitTermination()
    return merges.current_statement_table(spark, state_dir)


def stream_fiscal_year_closes(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Run the fiscal-year close stream over the price pulls until caught up; return the closes."""
    from peerframe.streaming import merges
    from peerframe.streaming.tables import stream_source

    b = book(spark, data_dir)
    checkpoint_root(spark)
    state_dir = state_dir or fresh_state_dir(spark, "stream_fiscal_year_closes")
    merges.start_close_merge(spark, stream_source(data_dir, "prices"), state_dir, b.span, b.universe).awaitTermination()
    return merges.current_closes(spark, state_dir, b.cutoffs)


def resume_statement_ingestion(
    spark: SparkSession, data_dir: str, state_dir: str | None = None, period: str = "quarter"
) -> DataFrame:
    """Ingest statement pulls batch by batch with commits (resuming if `state_dir` holds a run)."""
    from peerframe.streaming import incremental

    state_dir = state_dir or fresh_state_dir(spark, "resume_statement_ingestion")
    incremental.ingest_statements_resumably(spark, book(spark, data_dir).statements, state_dir, period)
    return incremental.resumed_current_statements(spark, state_dir)


def incremental_panel_refresh(
    spark: SparkSession, data_dir: str, state_dir: str | None = None, period: str | None = None
) -> DataFrame:
    """Bring the stored panel up to the newest pull and return it.

    Without a stored panel, it is first built from all pulls but those of the
    newest year, then refreshed for the companies that these touch. With a
    stored panel, one refresh covers all that is new. With a `period` such as
    "year", the landing history is replayed as one refresh for each.
    """
    from peerframe.streaming import incremental

    b = book(spark, data_dir)
    checkpoint_root(spark)
    state_dir = state_dir or fresh_state_dir(spark, "incremental_panel_refresh")
    points = incremental.refresh_points(b.statements, b.prices, period or "year")
    if not period:
        points = points[-2:] if incremental.stored_panel(spark, state_dir) is None else points[-1:]
    for upto in points:
        incremental.refresh_panel(spark, b.firms, b.statements, b.prices, state_dir, upto)
    return incremental.stored_panel(spark, state_dir)


# Rankings, trends and changes ---------------------------------------------
def chosen_metrics(
    spark: SparkSession, data_dir: str, metrics: Sequence[str] = explore.CHOSEN_METRICS, year: int | None = None
) -> DataFrame:
    """Companies compared on any metrics of the wide panel, for one year and as yearly trends."""
    b = book(spark, data_dir)
    return explore.chosen_metrics(b.wide, b.universe, metrics, year)


def implied_valuation_table(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
    """Implied valuations of every company as display text."""
    return reports.implied_valuation_table(implied_valuation_all(spark, data_dir, year))


def peer_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every company's rank in its peer group on every metric and year, and its rank of the year before."""
    b = book(spark, data_dir)
    return rankings.peer_rankings(b.wide, b.universe)


def upside_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether companies that looked cheap at peer multiples went on to earn more."""
    b = book(spark, data_dir)
    return rankings.upside_backtest(peers.implied_valuation_history(b.wide, b.universe), b.wide)


def daily_multiples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market values and multiples of every company on every trading day."""
    b = book(spark, data_dir)
    return daily.daily_multiples(b.panel, b.cutoffs, b.current_prices, b.universe)


def panel_changes(spark: SparkSession, data_dir: str, since: str = "2025-12-31 00:00:00+00:00") -> DataFrame:
    """Measures and ratios that pulls after `since` have changed, with their old and new values."""
    b = book(spark, data_dir)
    landed = F.col("pulled_at") <= F.lit(since).cast("timestamp")
    old = PeerBook.from_frames(
        spark, firms=b.firms, statements=b.statements.filter(landed), prices=b.prices.filter(landed)
    )
    return changes.panel_changes(old.wide_plan, b.wide_plan)


def peer_group_drift(spark: SparkSession, data_dir: str, year: int | None = None, k: int = 10) -> DataFrame:
    """Companies whose business model or peer group differs from that of most companies with similar ratios."""
    b = book(spark, data_dir)
    return similar.peer_group_drift(b.wide, b.universe, year, k)


@published
def panel_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history of the financial panel; `plans.history.known_at` gives the panel of any moment from it."""
    b = book(spark, data_dir)
    return history.panel_as_known(b.statements, b.prices, b.universe)


def rolling_betas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market beta of every company on each of its trading days, over the five years before."""
    b = book(spark, data_dir)
    return beta_plans.rolling_betas(b.current_prices, b.universe)


def label_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which mapped line item each misspelt vendor label may mean, and the figures that a correction would bring back."""
    return stmt_src.label_suggestions(book(spark, data_dir).current_statements)


def align_nearby_statements(spark: SparkSession, data_dir: str, max_days: int = 7) -> DataFrame:
    """Statements side by side, with balance sheets and cash flows dated up to `max_days` off their income period."""
    return nearby.align_nearby_statements(book(spark, data_dir).universe_statements, max_days)


def suspect_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Figures most likely wrong in periods whose statements contradict themselves."""
    return suspects.suspect_figures(book(spark, data_dir).universe_statements)


def price_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Splits and dividend adjustments that later price pulls applied to older closes."""
    return price_src.price_adjustments(book(spark, data_dir).prices)


def implied_price_ranges(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
    """Implied share prices, and how far each hangs on which companies happen to be peers."""
    b = book(spark, data_dir)
    return peers.implied_price_ranges(b.wide, b.universe, year)


def benchmark_refresh(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
    """Rebuild the whole benchmark from one state of the feeds and count what was published.

    The datasets lie under `benchmark` in the output folder, the two extracts
    as CSV; each run writes new versions. All come from one stored wide
    panel and one copy of the small feeds, so feeds that land meanwhile
    cannot make them disagree.
    """
    landed = book(spark, data_dir)
    b = PeerBook.from_frames(
        spark,
        firms=materialize(landed.firms, "firms"),
        betas=materialize(landed.betas, "betas"),
        statements=landed.statements,
        prices=landed.prices,
    )
    wide, names = b.wide, b.universe
    scores = explore.outlier_scores(wide)
    tables = {
        "financial_panel": wide.select(*FINANCIAL_COLUMNS),
        "ratio_panel": b.ratios,
        **{name: explore.comparison(wide, names, metrics, year) for name, metrics in explore.ANALYSES.items()},
        "ratio_correlation": explore.ratio_correlation(b.ratios),
        "outlier_scores": scores,
        "flagged_outliers": explore.flagged_outliers(scores),
        "operating_comparison": peers.operating_comparison(wide, names, year),
        "valuation_comparison": peers.valuation_comparison(wide, names, year),
        "peer_statistics_all": peers.peer_statistics_all(wide, names, year),
        "implied_valuation_all": peers.implied_valuation_all(wide, names, year),
        "risk_scorecard": risk.risk_scorecard(b.ratios, b.current_betas, names, year),
        "export_financials": reports.financials_extract(wide, names),
        "export_ratios": reports.ratios_extract(b.ratios, names),
    }
    counted = None
    for name, table in tables.items():
        path = output_dir(spark, posixpath.join("benchmark", name))
        if name.startswith("export_"):
            path = versions.new_version(path)
            write_csv_extract(table, path)
            stored = read_csv_extract(spark, path, table.schema)
        else:
            stored = versions.publish(table, path)
        companies = F.count_distinct("Ticker") if "Ticker" in stored.columns else F.lit(None).cast("long")
        row = stored.agg(F.count(F.lit(1)).alias("rows"), companies.alias("companies"))
        row = row.select(F.lit(name).alias("dataset"), "rows", "companies")
        counted = row if counted is None else counted.union(row)
    return counted


def peer_summary(
    spark: SparkSession, data_dir: str, subject: str = DEFAULT_SUBJECT, year: int | None = None
) -> DataFrame:
    """Display table of the subject's peer group with peer median, mean, high and low rows appended."""
    b = book(spark, data_dir)
    return reports.peer_summary(b.wide, b.universe, subject, year)


def statement_pull_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from each universe company's income period end to the first pull that delivered it."""
    b = book(spark, data_dir)
    return b.universe.restrict(stmt_src.statement_pull_latency(b.statements), "Ticker")
