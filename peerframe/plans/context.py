"""The shared tables of one data folder, from landed feeds to the wide company-year panel.

Each property is a lazy DataFrame built once per `PeerBook`, so a job that
needs the panel and the ratios builds one plan over one scan of each feed.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from peerframe.operators.asof import fiscal_year_closes
from peerframe.plans import panel as panel_plans
from peerframe.plans import ratios as ratio_plans
from peerframe.plans import statements as st
from peerframe.session import materialize
from peerframe.sources.feeds import Feeds


class PeerBook(Feeds):
    """Feeds plus the statement, price and panel tables derived from them."""

    @cached_property
    def period_facts(self) -> DataFrame:
        """Per (ticker, period) statement facts, written once as a table.

        The panel reads them four ways (year span, load checks, alignment,
        price windows). Column pruning makes each read a different plan, so
        Spark could not share one shuffle between them and would redo the
        pull merge each time; the table is one row per company-period.
        """
        return materialize(st.period_facts(self.universe_statements), "period_facts")

    @cached_property
    def ticker_facts(self) -> DataFrame:
        return st.ticker_facts(self.period_facts)

    @cached_property
    def span(self) -> DataFrame:
        return st.statement_year_span(self.universe_statements, self.ticker_facts)

    @cached_property
    def loaded(self) -> DataFrame:
        return st.loaded_tickers(self.universe_statements, self.universe, self.ticker_facts)

    @cached_property
    def aligned(self) -> DataFrame:
        return st.align_statements(self.universe_statements, self.period_facts)

    @cached_property
    def measures(self) -> DataFrame:
        return st.statement_measures(self.aligned, self.loaded, self.universe)

    @cached_property
    def cutoffs(self) -> DataFrame:
        return panel_plans.fiscal_cutoffs(self.span, self.universe)

    @cached_property
    def closes(self) -> DataFrame:
        # Raw pulls: the as-of aggregate resolves the current row itself.
        return fiscal_year_closes(self.prices, self.cutoffs, self.span, self.universe)

    @cached_property
    def panel(self) -> DataFrame:
        return panel_plans.financial_panel(self.measures, self.closes)

    @cached_property
    def wide_plan(self) -> DataFrame:
        """Panel plus ratios as a lazy plan, for jobs that read it exactly once."""
        return ratio_plans.with_ratios(self.panel)

    @cached_property
    def ratios_plan(self) -> DataFrame:
        """The ratio panel as a lazy plan, for jobs that read it exactly once."""
        return ratio_plans.ratio_panel(self.wide_plan)

    @cached_property
    def wide(self) -> DataFrame:
        """Panel plus ratios, written once as a table in the shared checkpoint folder.

        Peer, outlier and dashboard jobs read this table several times in one
        plan (self-joins, scalar subqueries, the order-statistics sort). The
        table computes the statement and price lineage once, keeps the
        downstream plans shallow, and survives executor loss. The table has
        one row per company-year, tiny next to the feeds it summarises.
        """
        return materialize(self.wide_plan, "wide_panel")

    @cached_property
    def ratios(self) -> DataFrame:
        return ratio_plans.ratio_panel(self.wide)
