"""Reading the four landed feeds of a data folder, and the shared derived tables.

`Feeds` memoises the DataFrames that many jobs share (current statements,
current prices, the panel, the ratios), so a job that combines several of
them builds one Spark plan in which common subtrees are planned once and
shuffle outputs are reused.
"""

from __future__ import annotations

import posixpath
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from peerframe.operators.dimension import Universe
from peerframe.schemas import INPUT_SCHEMAS


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed feed (firms, statements, prices or betas) with its declared schema."""
    path = posixpath.join(data_dir, f"{name}.parquet")
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(path)


class Feeds:
    """The feeds of one data folder and the tables derived from them, built lazily."""

    def __init__(self, spark: SparkSession, data_dir: str | None, frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.frames = dict(frames or {})

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame):
        """Build from DataFrames already in hand (firms, statements, prices, betas)."""
        return cls(spark, None, frames)

    def _feed(self, name: str) -> DataFrame:
        if name in self.frames:
            return self.frames[name]
        return read_feed(self.spark, self.data_dir, name)

    # Raw feeds -----------------------------------------------------------
    @cached_property
    def firms(self) -> DataFrame:
        return self._feed("firms")

    @cached_property
    def statements(self) -> DataFrame:
        return self._feed("statements")

    @cached_property
    def prices(self) -> DataFrame:
        return self._feed("prices")

    @cached_property
    def betas(self) -> DataFrame:
        return self._feed("betas")

    # Dimension -----------------------------------------------------------
    @cached_property
    def universe(self) -> Universe:
        from peerframe.sources.universe import load_firm_universe

        frame = load_firm_universe(self.firms)
        # One small job: the exact size of the dimension decides broadcasting.
        return Universe(frame, frame.count())

    # Current tables ------------------------------------------------------
    @cached_property
    def current_statements(self) -> DataFrame:
        from peerframe.sources.statements import current_statements

        return current_statements(self.statements)

    @cached_property
    def universe_statements(self) -> DataFrame:
        """Current statements of universe tickers."""
        return self.universe.restrict(self.current_statements, "ticker")

    @cached_property
    def current_prices(self) -> DataFrame:
        from peerframe.sources.prices import current_prices

        return current_prices(self.prices)

    @cached_property
    def current_betas(self) -> DataFrame:
        from peerframe.sources.betas import current_betas

        return current_betas(self.betas, self.universe)
