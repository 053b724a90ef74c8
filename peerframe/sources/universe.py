"""The company universe dimension and the feed tickers that fall outside it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerframe.operators.dimension import Universe
from peerframe.schemas import MARKET_INDEX

DEFAULT_FISCAL_YEAR_END = "12-31"


def load_firm_universe(firms: DataFrame) -> DataFrame:
    """One row per firm: Ticker, Company, Business_Model, fiscal_year_end (default 12-31), peer_group.

    Names and labels are copied unchanged; only a missing fiscal year-end is
    defaulted. Later jobs join to this table by exact ticker.
    """
    return firms.select(
        F.col("ticker").alias("Ticker"),
        F.col("company").alias("Company"),
        F.col("business_model").alias("Business_Model"),
        F.coalesce(F.col("fiscal_year_end"), F.lit(DEFAULT_FISCAL_YEAR_END)).alias(
            "fiscal_year_end"
        ),
        F.col("peer_group"),
    )


def _feed_counts(df: DataFrame, feed: str) -> DataFrame:
    return df.groupBy("ticker").agg(
        F.lit(feed).alias("feed"),
        F.count(F.lit(1)).alias("rows"),
        F.min("pulled_at").alias("first_pulled_at"),
        F.max("pulled_at").alias("last_pulled_at"),
    )


def orphan_feed_tickers(
    statements: DataFrame, prices: DataFrame, betas: DataFrame, universe: Universe
) -> DataFrame:
    """Tickers present in a feed but missing from the universe, with row counts and pull span.

    Each feed is first reduced to one row per ticker (partial aggregation
    before the shuffle), so the anti join only sees per-ticker rows.
    """
    per_feed = (
        _feed_counts(statements, "statements")
        .unionByName(_feed_counts(prices.filter(F.col("ticker") != MARKET_INDEX), "prices"))
        .unionByName(_feed_counts(betas, "betas"))
    )
    return universe.exclude(per_feed, "ticker").select(
        "ticker", "feed", "rows", "first_pulled_at", "last_pulled_at"
    )
