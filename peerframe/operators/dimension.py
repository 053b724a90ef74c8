"""Joins to dimension tables whose size is proven before they are broadcast."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerframe.session import broadcast_row_limit


@dataclass(frozen=True)
class Universe:
    """The company universe and its exact row count.

    Any table with at most one row per universe ticker is no larger than
    `rows`, so it may be broadcast when `rows` is within the session's
    broadcast limit; otherwise joins to it shuffle.
    """

    frame: DataFrame
    rows: int

    @property
    def broadcastable(self) -> bool:
        return self.rows <= broadcast_row_limit(self.frame.sparkSession)

    def bounded(self, per_ticker: DataFrame) -> DataFrame:
        """Hint a broadcast of a table with at most one row per universe ticker, if small enough."""
        return F.broadcast(per_ticker) if self.broadcastable else per_ticker

    def restrict(self, df: DataFrame, column: str = "ticker") -> DataFrame:
        """Keep rows of universe tickers (exact, case-sensitive match)."""
        keys = self.frame.select(F.col("Ticker").alias("__universe_ticker"))
        return df.join(
            self.bounded(keys), F.col(column) == F.col("__universe_ticker"), "left_semi"
        )

    def exclude(self, df: DataFrame, column: str = "ticker") -> DataFrame:
        """Keep rows of tickers missing from the universe."""
        keys = self.frame.select(F.col("Ticker").alias("__universe_ticker"))
        return df.join(
            self.bounded(keys), F.col(column) == F.col("__universe_ticker"), "left_anti"
        )

    def labels(self, df: DataFrame, *columns: str) -> DataFrame:
        """Left join the named universe columns (e.g. Company) onto a table keyed by Ticker."""
        dim = self.frame.select("Ticker", *columns)
        return df.join(self.bounded(dim), "Ticker", "left")


def one_row(df: DataFrame) -> DataFrame:
    """Broadcast a global aggregate (exactly one row)."""
    return F.broadcast(df)
