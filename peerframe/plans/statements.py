"""From current statement rows to the cleaned company-year measures of the panel.

Inputs are the current statements of universe tickers (one value per
ticker, statement, period_end and line_item).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerframe.functions.numeric import round_half_even
from peerframe.operators.dimension import Universe
from peerframe.schemas import (
    ALIGNED_COLUMNS,
    MAPPED_LINE_ITEMS,
    REQUIRED_LINE_ITEMS,
    SCALE,
    aligned_name,
)


def _is(statement: str, label: str | None = None) -> Column:
    cond = F.col("statement") == statement
    if label is not None:
        cond = cond & (F.col("line_item") == label)
    return cond


def period_facts(statements: DataFrame) -> DataFrame:
    """One row per (Ticker, period_end): the 17 aligned values and the flags load checks need.

    A single aggregation at period grain serves alignment, the year span and
    the load status, so the statements are shuffled once for all of them.
    """
    values = [
        F.max(F.when(_is(st, lb), F.col("value"))).alias(aligned_name(lb))
        for st, lb in MAPPED_LINE_ITEMS
    ]
    labels = [F.max(_is(st, lb)).alias(f"__has_{aligned_name(lb)}") for st, lb in REQUIRED_LINE_ITEMS]
    return statements.groupBy(F.col("ticker").alias("Ticker"), "period_end").agg(
        F.max(_is("income")).alias("has_income"),
        F.max(_is("income", "Operating Income") & F.col("value").isNotNull()).alias("has_oi"),
        F.max(_is("income", "Pretax Income")).alias("__has_PretaxIncome"),
        *labels,
        *values,
    )


def ticker_facts(periods: DataFrame) -> DataFrame:
    """One row per ticker with statements: label presence, income span, and the load checks' inputs."""
    income_year = F.when(F.col("has_income"), F.year("period_end"))
    return periods.groupBy("Ticker").agg(
        F.max("has_income").alias("has_income"),
        *[F.max(f"__has_{aligned_name(lb)}").alias(aligned_name(lb)) for _, lb in REQUIRED_LINE_ITEMS],
        F.max("__has_PretaxIncome").alias("PretaxIncome"),
        F.min(F.when(F.col("has_income"), F.col("has_oi"))).alias("all_oi"),
        (F.count(income_year) > F.size(F.collect_set(income_year))).alias("dup_year"),
        F.min(income_year).alias("first_year"),
        F.max(income_year).alias("last_year"),
    )


def statement_year_span(statements: DataFrame, facts: DataFrame | None = None) -> DataFrame:
    """First and last calendar year of each ticker's income periods (null revenue included)."""
    facts = facts if facts is not None else ticker_facts(period_facts(statements))
    return facts.filter(F.col("has_income")).select("Ticker", "first_year", "last_year")


def _status_columns(facts: DataFrame) -> DataFrame:
    missing = F.array_compact(
        F.array(
            *[F.when(~F.col(aligned_name(lb)), F.lit(lb)) for _, lb in REQUIRED_LINE_ITEMS],
            F.when(~F.col("PretaxIncome") & ~F.col("all_oi"), F.lit("Pretax Income")),
        )
    )
    has_income = F.coalesce(F.col("has_income"), F.lit(False))
    status = F.when(~has_income | (F.size(missing) > 0), F.lit("failed")).otherwise(F.lit("ok"))
    reason = (
        F.when(~has_income, F.lit("no income statement"))
        .when(F.size(missing) > 0, F.array_join(missing, ", "))
        .when(F.col("dup_year"), F.lit("duplicate year"))
    )
    return facts.select("Ticker", status.alias("status"), reason.alias("reason"))


def statement_load_status(
    statements: DataFrame, universe: Universe, facts: DataFrame | None = None
) -> DataFrame:
    """Statements stage of the load report: Ticker, status, reason, one row per universe ticker.

    A company fails without income rows, or when a required label never
    occurs; pretax income is required only when some income period lacks
    operating income. A company that loads but has two income periods in
    one calendar year is reported with reason 'duplicate year'.
    """
    facts = facts if facts is not None else ticker_facts(period_facts(statements))
    joined = universe.frame.select("Ticker").join(facts, "Ticker", "left")
    return _status_columns(joined).select("Ticker", F.lit("statements").alias("stage"), "status", "reason")


def price_load_status(current_prices: DataFrame, universe: Universe) -> DataFrame:
    """Prices stage of the load report: failed with 'no prices' when no current close is present."""
    has_close = current_prices.groupBy(F.col("ticker").alias("Ticker")).agg(
        F.max(F.col("close").isNotNull()).alias("has_close")
    )
    ok = F.coalesce(F.col("has_close"), F.lit(False))
    return universe.frame.select("Ticker").join(has_close, "Ticker", "left").select(
        "Ticker",
        F.lit("prices").alias("stage"),
        F.when(ok, F.lit("ok")).otherwise(F.lit("failed")).alias("status"),
        F.when(~ok, F.lit("no prices")).alias("reason"),
    )


def load_status(statements: DataFrame, current_prices: DataFrame, universe: Universe) -> DataFrame:
    """Per universe ticker and stage (statements, prices): whether it loaded and why not."""
    return statement_load_status(statements, universe).unionByName(
        price_load_status(current_prices, universe)
    )


def loaded_tickers(statements: DataFrame, universe: Universe, facts: DataFrame | None = None) -> DataFrame:
    """Tickers whose statements load (at most one row per universe ticker)."""
    facts = facts if facts is not None else ticker_facts(period_facts(statements))
    return _status_columns(facts).filter(F.col("status") == "ok").select("Ticker")


def align_statements(statements: DataFrame, periods: DataFrame | None = None) -> DataFrame:
    """One row per (Ticker, income period_end) with the 17 mapped labels side by side, unscaled.

    Rows of other statements join on the exact same period_end, so a balance
    sheet dated a day off leaves its columns null.
    """
    periods = periods if periods is not None else period_facts(statements)
    return periods.filter(F.col("has_income")).select("Ticker", "period_end", *ALIGNED_COLUMNS)


def statement_measures(aligned: DataFrame, loaded: DataFrame, universe: Universe) -> DataFrame:
    """Cleaned company-year measures in millions, from aligned rows of tickers that load.

    EBIT falls back to pretax income plus absolute interest; EBITDA is the
    larger of the reported figure and EBIT plus depreciation; capex is made
    positive (0 when missing). Rows without revenue are dropped and, when a
    ticker has two periods in one calendar year, the later one is kept.
    """
    c = F.col
    ebit = F.coalesce(c("OperatingIncome"), c("PretaxIncome") + F.abs(c("InterestExpense")))
    ebitda = F.greatest(c("EBITDA"), ebit + c("DepreciationAndAmortization"))
    capex = F.coalesce(F.abs(c("CapitalExpenditure")), F.lit(0.0))
    scale = F.lit(SCALE)
    m = aligned.join(universe.bounded(loaded), "Ticker", "left_semi").select(
        "Ticker",
        F.year("period_end").alias("Year"),
        "period_end",
        (c("TotalRevenue") / scale).alias("Revenue"),
        (c("NetIncome") / scale).alias("NetIncome"),
        (ebit / scale).alias("EBIT"),
        (ebitda / scale).alias("EBITDA"),
        (c("InterestExpense") / scale).alias("Interest"),
        (c("TaxProvision") / scale).alias("Tax"),
        (c("OperatingCashFlow") / scale).alias("OCF"),
        (capex / scale).alias("Capex"),
        (c("FreeCashFlow") / scale).alias("FCF"),
        (c("DepreciationAndAmortization") / scale).alias("Depreciation"),
        (c("TotalAssets") / scale).alias("TotalAssets"),
        (c("StockholdersEquity") / scale).alias("Equity"),
        (c("TotalDebt") / scale).alias("TotalDebt"),
        (c("CashAndCashEquivalents") / scale).alias("Cash"),
        round_half_even(c("DilutedEPS"), 2).alias("EPS"),
        c("OrdinarySharesNumber").alias("Shares"),
    ).filter(c("Revenue").isNotNull())
    latest_in_year = Window.partitionBy("Ticker", "Year").orderBy(F.col("period_end").desc())
    return (
        m.withColumn("__rank", F.row_number().over(latest_in_year))
        .filter(F.col("__rank") == 1)
        .drop("__rank", "period_end")
    )


def dedupe_statement_periods(statements: DataFrame) -> DataFrame:
    """Periods that are the earliest among periods with identical figures (dates ignored).

    A period's content is the sorted set of its (line_item, value) pairs with
    a value; equal contents within one ticker and statement are duplicates.
    One shuffle by ticker and statement serves both groupings. Such a group is
    small: one company's history, its pulls already merged.
    """
    pair = F.when(F.col("value").isNotNull(), F.struct("line_item", "value"))
    histories = statements.repartition("ticker", "statement")
    periods = histories.groupBy("ticker", "statement", "period_end").agg(
        F.array_sort(F.collect_list(pair)).alias("content")
    )
    return periods.groupBy("ticker", "statement", "content").agg(
        F.min("period_end").alias("period_end")
    ).select(
        F.col("ticker").alias("Ticker"),
        "statement",
        "period_end",
        F.size("content").cast("int").alias("n_items"),
    )


def limit_periods(statements: DataFrame, max_periods: int = 5, keep: str = "oldest") -> DataFrame:
    """The first `max_periods` distinct period ends of each ticker and statement, oldest first.

    `keep="newest"` keeps the most recent periods instead.
    """
    order = F.col("period_end").asc() if keep == "oldest" else F.col("period_end").desc()
    w = Window.partitionBy("ticker", "statement").orderBy(order)
    return (
        statements.select("ticker", "statement", "period_end")
        .distinct()
        .withColumn("period_rank", F.rank().over(w).cast("int"))
        .filter(F.col("period_rank") <= max_periods)
        .select(F.col("ticker").alias("Ticker"), "statement", "period_end", "period_rank")
    )


def fiscal_year_end_mismatch(statements: DataFrame, universe: Universe) -> DataFrame:
    """Income period ends whose MM-DD differs from the configured fiscal year-end.

    A configured 02-29 agrees with 28 February in common years.
    """
    periods = statements.filter(_is("income")).select(F.col("ticker").alias("Ticker"), "period_end").distinct()
    fye = universe.bounded(universe.frame.select("Ticker", F.col("fiscal_year_end").alias("configured")))
    reported = F.date_format("period_end", "MM-dd")
    leap_ok = (
        (F.col("configured") == "02-29")
        & (reported == "02-28")
        & (F.dayofmonth(F.last_day("period_end")) == 28)
    )
    return (
        periods.join(fye, "Ticker")
        .withColumn("reported", reported)
        .filter((F.col("reported") != F.col("configured")) & ~leap_ok)
        .select("Ticker", "period_end", "configured", "reported")
    )
