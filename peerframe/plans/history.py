"""The financial panel as it was known at every past moment."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerframe.functions.numeric import round_half_even
from peerframe.operators.dimension import Universe
from peerframe.operators.fiscal import cutoff_date, year_end_parts
from peerframe.plans import panel as panel_plans
from peerframe.plans import statements as st
from peerframe.schemas import FINANCIAL_COLUMNS
from peerframe.session import materialize
from peerframe.sources.statements import STATEMENT_KEY, valid_rows

_VALUES = [name for name in FINANCIAL_COLUMNS if name not in ("Ticker", "Year")]
_STAMP = 20


def panel_as_known(statements: DataFrame, prices: DataFrame, universe: Universe) -> DataFrame:
    """Every state that a panel row has had: Ticker, Year, valid_from, valid_to (null while it holds), and the row.

    `statements` and `prices` are landed pulls. A company's statements are
    taken once for each instant at which one of its figures changed, closes
    once for each instant at which a fiscal year's last price did. The two
    timelines meet in one pass over the instants of each company-year.
    """
    figures = measures_over_time(statements, universe)
    closes = closes_over_time(prices, figures, universe)
    events = figures.select("Ticker", "Year", "at", "measures").unionByName(closes, allowMissingColumns=True)
    merged = events.groupBy("Ticker", "Year", "at").agg(
        F.first("measures", ignorenulls=True).alias("measures"), F.first("price", ignorenulls=True).alias("price")
    )
    of_row = Window.partitionBy("Ticker", "Year").orderBy("at")
    known = merged.select(
        "Ticker",
        "Year",
        "at",
        F.last("measures", ignorenulls=True).over(of_row).alias("measures"),
        F.last("price", ignorenulls=True).over(of_row).alias("price"),
    ).filter("measures is not null")
    in_reach = F.col("price.trade_date") >= F.make_date(F.col("measures.first_year") - 1, F.lit(12), F.lit(1))
    priced = known.withColumn("Close", F.when(in_reach, round_half_even(F.col("price.close"), 2)))
    exists = F.col("measures.row").isNotNull()
    rows = priced.select("at", exists.alias("exists"), "Ticker", "Year", "measures.row.*", "Close")
    values = panel_plans.with_values(rows.withColumn("Ticker", F.struct("Ticker", "at", "exists")))
    state = F.struct("exists", *(_signless(name, dtype) for name, dtype in values.dtypes if name in _VALUES))
    values = values.select("Ticker.*", *[c for c in values.columns if c != "Ticker"]).withColumn("state", state)
    before = F.lag("state").over(of_row)
    changes = values.withColumn("changed", ~F.col("state").eqNullSafe(before)).filter("changed")
    return changes.withColumn("valid_to", F.lead("at").over(of_row)).filter("exists").select(
        "Ticker", "Year", F.col("at").alias("valid_from"), "valid_to", *_VALUES
    )


def _signless(name: str, dtype: str) -> Column:
    """The value with -0.0 as 0.0."""
    return F.col(name) + F.lit(0.0) if dtype == "double" else F.col(name)


def known_at(history: DataFrame, instant: str | dt.datetime) -> DataFrame:
    """The panel known at an instant, from the table of `panel_as_known`."""
    t = F.lit(instant).cast("timestamp")
    held = (F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") > t))
    return history.filter(held).select(*FINANCIAL_COLUMNS)


def measures_over_time(statements: DataFrame, universe: Universe) -> DataFrame:
    """Ticker, Year, at, and the year's measures from then on: first_year, and row, null while the panel lacks the year.

    Each company gets one snapshot of its statements for every instant at which
    a figure changed; the snapshots go through the panel's own rules as if
    they were companies.
    """
    landed = universe.restrict(valid_rows(statements), "ticker")
    versions = landed.groupBy(*STATEMENT_KEY, "pulled_at").agg(F.max(F.struct("pull_id", "value")).alias("w"))
    of_figure = Window.partitionBy(*STATEMENT_KEY).orderBy("pulled_at")
    versions = versions.select(*STATEMENT_KEY, "pulled_at", F.struct("w.value").alias("held")).withColumn(
        "before", F.lag("held").over(of_figure)
    )
    versions = versions.filter(~F.col("held").eqNullSafe(F.col("before")))
    versions = versions.withColumn("until", F.lead("pulled_at").over(of_figure))
    versions = materialize(versions, "figure_versions")
    instants = versions.select("ticker", F.col("pulled_at").alias("at")).distinct()
    valid = (F.col("at") >= F.col("pulled_at")) & (F.col("until").isNull() | (F.col("at") < F.col("until")))
    stamped = F.concat("ticker", F.lpad(F.unix_micros("at").cast("string"), _STAMP, " "))
    snapshots = instants.join(versions, "ticker").filter(valid).select(
        stamped.alias("ticker"), "statement", "period_end", "line_item", F.col("held.value").alias("value")
    )
    periods = materialize(st.period_facts(snapshots), "snapshot_periods")
    facts = st.ticker_facts(periods)
    all_snapshots = Universe(instants.select(stamped.alias("Ticker")), instants.count())
    loaded = st.loaded_tickers(snapshots, all_snapshots, facts)
    measures = st.statement_measures(st.align_statements(snapshots, periods), loaded, all_snapshots)
    columns = [name for name in measures.columns if name not in ("Ticker", "Year")]
    rows = measures.select("Ticker", "Year", F.struct(*columns).alias("row"))
    # A year can leave the panel again, so every snapshot speaks of every year of the company.
    name, at = F.expr(f"left(Ticker, length(Ticker) - {_STAMP})"), F.expr(f"right(Ticker, {_STAMP})")
    years = rows.select(name.alias("name"), "Year").distinct()
    spans = st.statement_year_span(snapshots, facts).select("Ticker", "first_year", name.alias("name"))
    spoken = spans.join(years, "name").join(rows, ["Ticker", "Year"], "left")
    found = spoken.select(
        F.col("name").alias("Ticker"),
        "Year",
        F.timestamp_micros(F.trim(at).cast("long")).alias("at"),
        F.struct("first_year", "row").alias("measures"),
    )
    return materialize(found, "measures_over_time")


def closes_over_time(prices: DataFrame, figures: DataFrame, universe: Universe) -> DataFrame:
    """Ticker, Year, at, and price: the last price up to the year's cutoff, from each instant at which it changed.

    Prices go to the first fiscal year whose cutoff they can serve, and each
    of these keeps its latest price of every pull. Only then do they count for
    later years as well, as many as the company has.
    """
    span = figures.groupBy("Ticker").agg(F.min("Year").alias("from_year"), F.max("Year").alias("to_year"))
    valid, month, day = year_end_parts(F.col("fiscal_year_end"))
    windows = universe.frame.select("Ticker", valid.alias("v"), month.alias("m"), day.alias("d")).filter("v").join(span, "Ticker")
    windows = universe.bounded(windows.withColumnRenamed("Ticker", "__t"))
    date = F.col("trade_date")
    own = cutoff_date(F.year(date), F.col("v"), F.col("m"), F.col("d"))
    first = F.greatest(F.year(date) + F.when(date > own, 1).otherwise(0), F.col("from_year"))
    served = prices.join(windows, F.col("ticker") == F.col("__t")).withColumn("first", first)
    price = F.struct("trade_date", "pulled_at", "pull_id", "close")
    latest = served.filter(F.col("first") <= F.col("to_year")).groupBy(
        F.col("__t").alias("Ticker"), "first", "to_year", F.col("pulled_at").alias("at")
    ).agg(F.max(price).alias("price"))
    later = latest.select("Ticker", F.explode(F.sequence("first", "to_year")).alias("Year"), "at", "price")
    landed = later.groupBy("Ticker", "Year", "at").agg(F.max("price").alias("price"))
    so_far = Window.partitionBy("Ticker", "Year").orderBy("at")
    best = landed.withColumn("price", F.max("price").over(so_far))
    before = F.lag("price").over(so_far)
    return best.withColumn("before", before).filter(~F.col("price").eqNullSafe(F.col("before"))).drop("before")
