"""How far a median would move if its values were drawn anew, computed without drawing.

Of n draws with replacement from n sorted values, the middle one (or the
middle two) has a known chance to fall on each rank. For few values all
chances are listed; for many, the rank of the middle is close to normal. So a
range needs a few values of each group, and reruns always agree.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerframe.operators.order_stats import join_null_safe, kth_of_others, order_statistics

# Up to so many values the chances are exact.
FEW = 40
TAIL = 0.05


def middle_chances(n: int) -> list[tuple[int, int, float]]:
    """Ranks (i, j) of the middle two of n draws from n sorted values, each with its chance; i = j for odd n."""
    half = (n + 1) // 2

    def reached(i: int) -> int:
        """In how many of the n**n draws at least `half` values are among the i smallest."""
        return sum(math.comb(n, c) * i**c * (n - i) ** (n - c) for c in range(half, n + 1))

    found = []
    for i in range(1, n + 1):
        here = reached(i) - reached(i - 1)
        if n % 2 == 0:
            lower = math.comb(n, half) * (i**half - (i - 1) ** half)
            here -= lower * (n - i) ** half
            found += [(i, j, lower * ((n - j + 1) ** half - (n - j) ** half) / n**n) for j in range(i + 1, n + 1)]
        found.append((i, i, here / n**n))
    return found


def tail_ranks(n: Column) -> tuple[Column, Column]:
    """Ranks that the middle of n > FEW draws falls below with a chance of TAIL, and of 1 - TAIL."""
    reach = F.lit(NormalDist().inv_cdf(1 - TAIL) / 2) * n / F.sqrt(n + 2)
    return F.ceil(n / 2 - reach).cast("int"), F.ceil(n / 2 + reach).cast("int")


def _wanted(n: Column) -> Column:
    """Positions of a group of n values that the range of any member's others can need."""
    far = []
    for m in (n - 1, n):
        for k in (F.floor((m + 1) / 2).cast("int"), (F.floor(m / 2) + 1).cast("int"), *tail_ranks(m)):
            far += [k, k + 1]
    return F.when(n <= FEW + 1, F.sequence(F.lit(1), n.cast("int"))).otherwise(F.array(*far))


def _listed_range(others: Column, ranks: Column) -> Column:
    """low and high: the medians at which the chances, summed from the lowest median on, reach TAIL and 1 - TAIL."""

    def middle(r: Column) -> Column:
        return F.struct(((F.get(others, r["i"] - 1) + F.get(others, r["j"] - 1)) / 2).alias("value"), r["chance"].alias("chance"))

    def step(state: Column, m: Column) -> Column:
        total = state["total"] + m["chance"]
        return F.struct(
            total.alias("total"),
            F.coalesce(state["low"], F.when(total >= TAIL, m["value"])).alias("low"),
            F.coalesce(state["high"], F.when(total >= 1 - TAIL, m["value"])).alias("high"),
        )

    none = F.lit(None).cast("double")
    start = F.struct(F.lit(0.0).alias("total"), none.alias("low"), none.alias("high"))
    return F.aggregate(F.array_sort(F.transform(ranks, middle)), start, step)


def median_ranges(members: DataFrame, group: Sequence[str], member: str, value: str) -> DataFrame:
    """For every member row: n and median of the others' values in its group, and the median's range, low to high.

    Another draw of n of these n values, with replacement, has its median
    below `low` in one case of 20, and above `high` in one of 20. All are null
    when no other member has a value.
    """
    spark, group = members.sparkSession, list(group)
    stats = order_statistics(members, group, value, member, _wanted).select(*group, F.col("n").alias("__all"), "at")
    joined = join_null_safe(members.select(*group, member, value), stats, group, "left")
    own, everyone = F.col(value), F.coalesce("__all", F.lit(0))
    joined = joined.withColumn("n", F.when(own.isNull(), everyone).otherwise(everyone - 1).cast("long"))
    # A row for each number up to FEW.
    listed = [(n, middle_chances(n)) for n in range(1, FEW + 1)]
    ranks = spark.createDataFrame(listed, "n long, ranks array<struct<i:int,j:int,chance:double>>")
    joined = joined.join(F.broadcast(ranks), "n", "left")

    n = F.col("n")
    at = {k: kth_of_others(F.col("at"), own, rank) for k, rank in zip(("low", "high"), tail_ranks(n), strict=True)}
    sorted_values = F.array_sort(F.map_values("at"))
    place = F.array_position(sorted_values, own).cast("int")
    without = F.concat(F.slice(sorted_values, F.lit(1), place - 1), F.slice(sorted_values, place + 1, F.size(sorted_values)))
    others = F.when(own.isNull(), sorted_values).otherwise(without)
    joined = joined.withColumn("__others", F.when(n.between(1, FEW), others))
    joined = joined.withColumn("__listed", F.when(n.between(1, FEW), _listed_range(F.col("__others"), F.col("ranks"))))
    middle = [kth_of_others(F.col("at"), own, k) for k in (F.floor((n + 1) / 2), F.floor(n / 2) + 1)]
    return joined.select(
        *group,
        member,
        "n",
        F.when(n > 0, (middle[0] + middle[1]) / 2).alias("median"),
        *(F.when(n > FEW, at[k]).otherwise(F.col(f"__listed.{k}")).alias(k) for k in ("low", "high")),
    )
