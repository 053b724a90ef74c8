"""The company-year financial panel: statement measures valued at fiscal-year closes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerframe.functions.numeric import round_half_even
from peerframe.operators.dimension import Universe
from peerframe.operators.fiscal import cutoff_date, year_end_parts
from peerframe.schemas import FINANCIAL_COLUMNS, SCALE


def fiscal_cutoffs(span: DataFrame, universe: Universe) -> DataFrame:
    """Ticker, Year, cutoff for every year from first to last statement year, gap years included."""
    fye = universe.bounded(universe.frame.select("Ticker", "fiscal_year_end"))
    valid, month, day = year_end_parts(F.col("fiscal_year_end"))
    return (
        span.join(fye, "Ticker")
        .select(
            "Ticker",
            F.explode(F.sequence("first_year", "last_year")).alias("Year"),
            valid.alias("v"),
            month.alias("m"),
            day.alias("d"),
        )
        .select("Ticker", "Year", cutoff_date(F.col("Year"), F.col("v"), F.col("m"), F.col("d")).alias("cutoff"))
    )


def financial_panel(measures: DataFrame, closes: DataFrame) -> DataFrame:
    """The 22-column panel: measures, Close, MarketCap, NetDebt (millions) and EV."""
    return with_values(measures.join(closes.select("Ticker", "Year", "Close"), ["Ticker", "Year"], "left"))


def with_values(priced: DataFrame) -> DataFrame:
    """The panel's columns from measures that have their Close."""
    c = F.col
    market_cap = round_half_even(c("Close") * c("Shares"), 2)
    net_debt = c("TotalDebt") - c("Cash")
    return (
        priced.withColumn("MarketCap", market_cap)
        .withColumn("NetDebt", net_debt)
        .withColumn("EV", round_half_even(c("MarketCap") + c("NetDebt") * F.lit(SCALE), 2))
        .select(*FINANCIAL_COLUMNS)
    )


def latest_year(panel: DataFrame) -> Column:
    """The greatest Year anywhere in the panel, as a scalar subquery (nothing is collected)."""
    return panel.agg(F.max("Year")).scalar()


def year_filter(panel: DataFrame, year: int | None = None) -> Column:
    """Predicate on Year: the given year, or the panel's table-wide latest year."""
    if year is not None:
        return F.col("Year") == F.lit(int(year))
    return F.col("Year") == latest_year(panel)


def in_year(df: DataFrame, panel: DataFrame, year: int | None = None) -> DataFrame:
    """Rows of `df` in `year`, by default the panel's table-wide latest year."""
    return df.filter(year_filter(panel, year))


def late_filers(panel: DataFrame) -> DataFrame:
    """Tickers whose newest panel year is older than the table-wide latest year."""
    top = latest_year(panel)
    return (
        panel.groupBy("Ticker")
        .agg(F.max("Year").alias("last_year"))
        .filter(F.col("last_year") < top)
        .select("Ticker", "last_year", (top - F.col("last_year")).cast("int").alias("years_behind"))
    )
