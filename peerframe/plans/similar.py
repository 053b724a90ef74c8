"""Companies with similar ratios, whatever their labels say."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerframe.operators.dimension import Universe
from peerframe.operators.nearest import nearest
from peerframe.operators.order_stats import ranked
from peerframe.plans.panel import in_year
from peerframe.schemas import CORRELATION_RATIOS, VALUATION_RATIOS

# What companies do, without what the market pays for them.
BUSINESS_RATIOS = [name for name in CORRELATION_RATIOS if name not in VALUATION_RATIOS]
LABELS = ["business_model", "peer_group"]


def profiles(snapshot: DataFrame, metrics: Sequence[str] = CORRELATION_RATIOS) -> DataFrame:
    """Ticker and profile: each metric as the share of companies with a smaller value, plus half of those with an equal one.

    `snapshot` is one year of the wide panel. A missing metric counts as 0.5;
    companies without any of them are left out.
    """
    values = snapshot.select("Ticker", *metrics).unpivot(["Ticker"], list(metrics), "metric", "value")
    placed = ranked(values, ["metric"], "value", "Ticker")
    share = (F.col("first") - 1 + (F.col("last") - F.col("first") + 1) / F.lit(2.0)) / F.col("n")
    shares = placed.groupBy("Ticker").agg(F.map_from_entries(F.collect_list(F.struct("metric", share))).alias("shares"))
    profile = [F.coalesce(F.try_element_at("shares", F.lit(name)), F.lit(0.5)) for name in metrics]
    return shares.select("Ticker", F.array(*profile).alias("profile"))


def peer_group_drift(wide: DataFrame, universe: Universe, year: int | None = None, k: int = 10) -> DataFrame:
    """Labels that differ from the one that more than half of a company's k nearest companies carry."""
    near = nearest(profiles(in_year(wide, wide, year)), "Ticker", k)
    pairs = near.select("Ticker", F.size("neighbours").alias("neighbours"), F.explode("neighbours").alias("other"))
    labelled = universe.frame.select(F.col("Ticker").alias("other"), F.col("Business_Model").alias(LABELS[0]), LABELS[1])
    carried = pairs.join(universe.bounded(labelled), "other").unpivot(["Ticker", "neighbours"], LABELS, "label", "usual_value")
    usual = carried.filter("usual_value is not null").groupBy("Ticker", "neighbours", "label", "usual_value").agg(
        F.count(F.lit(1)).cast("int").alias("agreeing")
    )
    usual = usual.filter(2 * F.col("agreeing") > F.col("neighbours"))
    own = labelled.withColumnRenamed("other", "Ticker").unpivot(["Ticker"], LABELS, "label", "current_value")
    return usual.join(own, ["Ticker", "label"]).filter(~F.col("usual_value").eqNullSafe(F.col("current_value"))).select(
        "Ticker", "label", "current_value", "usual_value", "neighbours", "agreeing"
    )
