"""Exact order statistics per group, with leave-one-out variants, that do not put a group on one task.

Peer groups are heavily skewed: one group may hold a large share of all
companies. A window partitioned by group would sort that whole group in a
single task, and Spark's exact `median` holds a group's values in one
task's memory. Instead, values are range-partitioned on (group, value) by a
global sort, so a large group is split across many tasks. Each row's global
position is its row number inside its sorted partition plus the number of
rows in earlier partitions; its position inside the group follows from the
group's first global position. The sorted, numbered rows are written once
as a table in the shared checkpoint folder, so the row numbers are fixed
even if tasks are re-run after an executor loss.

Only a handful of positions per group are ever needed (the middle pair, the
ends and their neighbours), so they are fetched by an equi-join on
(group, position) and folded into a small map per group. The
leave-one-out statistics of a member follow from those positions alone:
without member x, the k-th smallest of the rest is v[k] if x > v[k], else
v[k+1] (ties give the same value either way).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerframe.session import broadcast_row_limit, materialize

_SUM_TYPE = "decimal(38,8)"


def exact_sum(x: Column) -> Column:
    """Sum of doubles, exact when every value has at most 8 decimals (it then does not depend on order)."""
    return F.sum(x.try_cast(_SUM_TYPE))


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Join on `keys` treating null keys as equal (a null peer group is a group)."""
    renamed = right.select(*[F.col(c).alias(f"__r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"__r_{k}"))
        cond = c if cond is None else cond & c
    out = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti"):
        return out
    return out.drop(*[f"__r_{k}" for k in keys])


def _small_table(df: DataFrame, name: str) -> DataFrame:
    """Write a per-group table once and broadcast it when its counted size is within the limit.

    Members of a hot group all join to one row of this table; a broadcast
    keeps that join free of skew. Above the limit the join shuffles and
    adaptive execution may split the skewed partitions.
    """
    table = materialize(df, name)
    rows = table.count()
    return F.broadcast(table) if rows <= broadcast_row_limit(df.sparkSession) else table


def _positions(values: DataFrame, keys: Sequence[str], value: str, member: str) -> DataFrame:
    """keys, value, pos, n: 1-based position of each non-null value within its group, ascending, and the group's size.

    Members with equal values are sorted by their hash, so that the sort can
    deal even a group of nothing but equal values out to many tasks.
    """
    ordered = values.orderBy(*keys, value, F.xxhash64(member)).select(
        *keys,
        value,
        F.spark_partition_id().alias("__part"),
        F.monotonically_increasing_id().alias("__id"),
    )
    ordered = materialize(ordered, "ordered_values")
    # Row number within its sorted partition: the id is (partition << 33) + row index.
    local = F.col("__id") - F.shiftleft(F.col("__part").cast("long"), 33)
    sizes = ordered.groupBy("__part").agg(F.count(F.lit(1)).alias("__rows"))
    # One row per partition: the running total is over the partition count, not the data.
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__part", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__offset"))
    numbered = ordered.join(F.broadcast(offsets), "__part").select(
        *keys, value, (F.col("__offset") + local + F.lit(1)).alias("__global")
    )
    starts = numbered.groupBy(*keys).agg(F.min("__global").alias("__start"), F.count(F.lit(1)).alias("n"))
    return join_null_safe(numbered, _small_table(starts, "group_starts"), keys, "inner").select(
        *keys, value, (F.col("__global") - F.col("__start") + F.lit(1)).alias("pos"), "n"
    )


def ranked(values: DataFrame, keys: Sequence[str], value: str, member: str) -> DataFrame:
    """The rows that have a value, with n, first and last.

    n is the number of values in the row's group; equal values take the
    ascending positions `first` to `last` there. Ranks of any kind follow:
    `first` counts from the lowest, n - last + 1 from the highest, and
    (first + last) / 2 is the mean rank of ties.
    """
    keys = list(keys)
    present = values.filter(F.col(value).isNotNull())
    places = _positions(present.select(*keys, value, member), keys, value, member)
    ties = places.groupBy(*keys, value).agg(
        F.first("n").alias("n"), F.min("pos").alias("first"), F.max("pos").alias("last")
    )
    return join_null_safe(present, ties, [*keys, value], "inner")


def order_statistics(
    values: DataFrame,
    keys: Sequence[str],
    value: str,
    member: str,
    wanted: Callable[[Column], Column],
) -> DataFrame:
    """Per group: n, exact sum, min, max and `at`, a map from position to value.

    `member` names whose value it is. `wanted(n)` returns an array<int> of the
    positions to fetch for a group of n non-null values; positions outside
    1..n are ignored.
    """
    keys = list(keys)
    present = values.filter(F.col(value).isNotNull()).select(*keys, value, member)
    stats = present.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        exact_sum(F.col(value)).alias("total"),
        F.sum(value).alias("__fsum"),
        F.count(F.col(value).try_cast(_SUM_TYPE)).alias("__exact"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
    )
    stats = _small_table(stats.select(
        *keys,
        "n",
        F.when(F.col("__exact") == F.col("n"), F.col("total").cast("double"))
        .otherwise(F.col("__fsum"))
        .alias("total"),
        F.when(F.col("__exact") == F.col("n"), F.col("total")).alias("total_exact"),
        "low",
        "high",
    ), "group_stats")
    asks = stats.select(*keys, F.explode(F.array_distinct(wanted(F.col("n")))).alias("pos"), "n").filter(
        (F.col("pos") >= 1) & (F.col("pos") <= F.col("n"))
    ).drop("n")
    picked = (
        join_null_safe(_positions(present, keys, value, member), asks, keys + ["pos"], "left_semi")
        .groupBy(*keys)
        .agg(F.map_from_entries(F.collect_list(F.struct("pos", value))).alias("at"))
    )
    return join_null_safe(stats, picked, keys, "left")


def middle_positions(n: Column) -> Column:
    """Positions of the median of n values: the middle one, or the middle pair."""
    return F.array(F.floor((n + 1) / 2).cast("int"), (F.floor(n / 2) + 1).cast("int"))


def median_from(at: Column, n: Column) -> Column:
    """Median from a position map: middle value, or the mean of the middle pair."""
    lo = F.element_at(at, F.floor((n + 1) / 2).cast("int"))
    hi = F.element_at(at, (F.floor(n / 2) + 1).cast("int"))
    return F.when(n > 0, (lo + hi) / F.lit(2.0))


def group_summary(values: DataFrame, keys: Sequence[str], value: str, member: str) -> DataFrame:
    """keys, n, median, mean, high, low over the non-null values of each group (exact)."""
    stats = order_statistics(values, keys, value, member, middle_positions)
    return stats.select(
        *keys,
        "n",
        median_from(F.col("at"), F.col("n")).alias("median"),
        (F.col("total") / F.col("n")).alias("mean"),
        F.col("high"),
        F.col("low"),
    )


def _loo_positions(n: Column) -> Column:
    """Positions that leave-one-out statistics of any member can need, for groups of n values."""
    ks = []
    for m in (n - 1, n):
        for k in (F.lit(1), m, F.floor((m + 1) / 2), F.floor(m / 2), F.floor(m / 2) + 1):
            ks.append(k.cast("int"))
            ks.append((k + 1).cast("int"))
    return F.array(*ks)


def kth_of_others(at: Column, own: Column, k: Column) -> Column:
    """The k-th smallest value of a group without the member's `own` value, from the group's position map."""
    k = k.cast("int")
    return F.when(own.isNull() | (own > F.element_at(at, k)), F.element_at(at, k)).otherwise(F.element_at(at, k + 1))


def leave_one_out(
    members: DataFrame, group: Sequence[str], member: str, value: str
) -> DataFrame:
    """For every member row: statistics of `value` over the other members of its group.

    Output: group columns, member, n (peers with a value), median, mean, high
    and low over those peers, exact and unrounded; null statistics when n = 0.
    A member whose own value is null has all the group's values as peers.
    Group columns are compared null-safely, so a null group is a group.
    """
    group = list(group)
    stats = order_statistics(members, group, value, member, _loo_positions)
    s = stats.select(*[F.col(g).alias(f"__g_{g}") for g in group], "n", "total", "total_exact", "at", "low", "high")
    cond = None
    for g in group:
        c = F.col(g).eqNullSafe(F.col(f"__g_{g}"))
        cond = c if cond is None else cond & c
    joined = members.select(*group, member, value).join(s, cond, "left")
    x = F.col(value)
    n_all = F.coalesce(F.col("n"), F.lit(0))
    m = F.when(x.isNull(), n_all).otherwise(n_all - 1)

    def kth(k: Column) -> Column:
        return kth_of_others(F.col("at"), x, k)

    median = F.when(
        m > 0,
        F.when(m % 2 == 1, kth(F.floor((m + 1) / 2))).otherwise(
            (kth(F.floor(m / 2)) + kth(F.floor(m / 2) + 1)) / F.lit(2.0)
        ),
    )
    exact_rest = F.col("total_exact") - F.coalesce(x.try_cast(_SUM_TYPE), F.lit(0).cast(_SUM_TYPE))
    rest = F.when(
        F.col("total_exact").isNotNull() & (x.isNull() | x.try_cast(_SUM_TYPE).isNotNull()),
        exact_rest.cast("double"),
    ).otherwise(F.col("total") - F.coalesce(x, F.lit(0.0)))
    return joined.select(
        *group,
        member,
        m.cast("long").alias("n"),
        median.alias("median"),
        F.when(m > 0, rest / m).alias("mean"),
        F.when(m > 0, kth(m)).alias("high"),
        F.when(m > 0, kth(F.lit(1))).alias("low"),
    )
