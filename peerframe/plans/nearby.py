"""Balance sheets and cash flows joined to income periods that end a few days off."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerframe.plans.statements import align_statements
from peerframe.schemas import ALIGNED_COLUMNS


def _closest_first(pairs: Column) -> Column:
    """Of pairs sorted by closeness, those left when each pair taken uses up both of its periods."""
    none = F.filter(pairs, lambda p: F.lit(False))

    def take(taken: Column, pair: Column) -> Column:
        used = F.exists(taken, lambda t: (t["income_end"] == pair["income_end"]) | (t["other_end"] == pair["other_end"]))
        return F.when(used, taken).otherwise(F.concat(taken, F.array(pair)))

    return F.aggregate(pairs, none, take)


def nearest_periods(statements: DataFrame, max_days: int) -> DataFrame:
    """Other statements' periods matched one to one with income periods: ticker, statement, income_end, period_end.

    The closest pair is matched first; ties go to the earlier income period,
    then to the earlier other one. Candidates meet by an equi-join on each date
    within reach, so a ticker's periods are never all paired.
    """
    periods = statements.select("ticker", "statement", "period_end").distinct()
    income = periods.filter("statement = 'income'").select("ticker", F.col("period_end").alias("income_end"))
    reach = F.sequence(F.date_sub("period_end", max_days), F.date_add("period_end", max_days))
    others = periods.filter("statement in ('balance', 'cashflow')").withColumn("income_end", F.explode(reach))
    gap = F.abs(F.datediff("period_end", "income_end")).alias("gap")
    pair = F.struct(gap, "income_end", F.col("period_end").alias("other_end"))
    pairs = others.join(income, ["ticker", "income_end"]).groupBy("ticker", "statement").agg(
        F.array_sort(F.collect_list(pair)).alias("pairs")
    )
    matched = pairs.select("ticker", "statement", F.inline(_closest_first(F.col("pairs"))))
    return matched.select("ticker", "statement", "income_end", F.col("other_end").alias("period_end"))


def align_nearby_statements(statements: DataFrame, max_days: int = 7) -> DataFrame:
    """`align_statements` with balance sheets and cash flows of the nearest period at most `max_days` away.

    No period serves twice. balance_date and cashflow_date are the dates of the
    matched periods, null where there is none.
    """
    matched = nearest_periods(statements, max_days)
    moved = statements.join(matched, ["ticker", "statement", "period_end"]).drop("period_end")
    moved = moved.withColumnRenamed("income_end", "period_end")
    aligned = align_statements(statements.filter("statement = 'income'").unionByName(moved))
    dates = matched.groupBy(F.col("ticker").alias("Ticker"), F.col("income_end").alias("period_end")).agg(
        *(F.max(F.when(F.col("statement") == s, F.col("period_end"))).alias(f"{s}_date") for s in ("balance", "cashflow"))
    )
    return aligned.join(dates, ["Ticker", "period_end"], "left").select(
        "Ticker", "period_end", "balance_date", "cashflow_date", *ALIGNED_COLUMNS
    )
