"""Exact nearest neighbours of many points, without comparing every two of them.

Points are dealt to the nearest of a few pivots. The distances to the pivots
bound from above how far a point's k-th neighbour can be, and from below how
far the points of another pivot are. The points of a pivot are compared only
with those pivots' points that the bounds leave over, block by block, a few
pairs of blocks in each task. Equal points are compared once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerframe.session import materialize

MAX_PIVOTS = 256
BLOCK_POINTS = 2000
# Different points that are broadcast; each takes some hundred bytes.
BROADCAST_POINTS = 200_000
# Distances compare rounded to so many decimals.
DECIMALS = 9


def distance(a: Column, b: Column) -> Column:
    """Euclidean distance of two arrays of doubles."""
    squares = F.zip_with(a, b, lambda x, y: (x - y) * (x - y))
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))


def nearest(points: DataFrame, member: str, k: int) -> DataFrame:
    """The k nearest other members of each: member, neighbours (array of member, nearest first).

    `points` holds each member once, with its `profile`, an array of doubles.
    Equal distances go by member, ascending. Members get all others if there
    are fewer than k.
    """
    points = materialize(points.select(member, "profile"), "points")
    # Of equal points only the first k + 1 members can be anyone's neighbours.
    first = Window.partitionBy("profile").orderBy(member)
    leading = points.withColumn("place", F.row_number().over(first)).filter(F.col("place") <= k + 1)
    distinct = leading.groupBy("profile").agg(F.array_sort(F.collect_list(member)).alias("members"))
    distinct = materialize(distinct, "distinct_points")
    count = distinct.count()
    parts = count // BLOCK_POINTS + 1
    pivots = min(MAX_PIVOTS, parts)
    # The table is small and the work on it is not, so tasks go by pairs of blocks, not by bytes.
    tasks = min(parts**2, max(4 * points.sparkSession.sparkContext.defaultParallelism, parts**2 // 8))
    chosen = distinct.orderBy(F.xxhash64("profile"), "profile").limit(pivots).agg(F.collect_list("profile"))
    chosen = materialize(chosen.toDF("pivots"), "pivots").scalar()
    to_pivots = F.transform("pivots", lambda pivot: distance(F.col("profile"), pivot))
    dealt = distinct.repartition(parts).withColumn("id", F.monotonically_increasing_id()).withColumn("pivots", chosen).withColumn("to_pivots", to_pivots).drop("pivots")
    dealt = dealt.withColumn("own", F.array_min("to_pivots"))
    dealt = materialize(dealt.withColumn("cell", F.array_position("to_pivots", F.col("own")).cast("int")), "dealt_points")

    close = Window.partitionBy("cell").orderBy("own", "profile")
    cells = dealt.groupBy("cell").agg(F.max("own").alias("radius"), F.count(F.lit(1)).alias("points"))
    near = dealt.withColumn("place", F.row_number().over(close)).filter(F.col("place") <= k + 1)
    near = near.groupBy("cell").agg(F.array_sort(F.collect_list("own")).alias("near"))
    summary = cells.join(near, "cell").agg(F.collect_list(F.struct("cell", "radius", "near", "points")).alias("cells"))
    summary = materialize(summary, "pivot_cells").scalar()

    # The bound: k + 1 points, the member itself included, are at most so far away.
    reachable = F.array_sort(
        F.flatten(
            F.transform("cells", lambda c: F.transform(c["near"], lambda d: d + F.element_at("to_pivots", c["cell"])))
        )
    )
    bound = F.coalesce(F.try_element_at(reachable, F.lit(k + 1)), F.lit(math.inf)) + F.lit(10.0**-DECIMALS)
    left = F.filter("cells", lambda c: F.element_at("to_pivots", c["cell"]) - c["radius"] <= F.col("bound"))
    left = F.transform(left, lambda c: F.struct(c["cell"].alias("cell"), c["points"].alias("points")))
    blocks_of = F.floor(F.element_at("cells", F.array_position(F.col("cells.cell"), F.col("cell")).cast("int"))["points"] / BLOCK_POINTS)
    asked = dealt.repartition(parts).withColumn("cells", summary).withColumn("bound", bound).select(
        "id", "profile", "members", "bound", "cell", F.pmod(F.col("id"), blocks_of + 1).alias("block"), left.alias("left")
    )
    asked = materialize(asked, "asked_points")
    pairs = asked.select("cell", "block", F.explode("left").alias("c")).select(
        "cell",
        "block",
        F.col("c.cell").alias("other_cell"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.floor(F.col("c.points") / BLOCK_POINTS))).alias("other_block"),
    )
    blocks = asked.groupBy("cell", "block").agg(F.collect_list(F.struct("id", "profile", "members", "bound")).alias("points"))
    blocks = F.broadcast(blocks) if count <= BROADCAST_POINTS else blocks
    others = blocks.toDF("other_cell", "other_block", "others")
    compared = pairs.distinct().repartition(tasks).join(blocks, ["cell", "block"]).join(others, ["other_cell", "other_block"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for mine, theirs in zip(*batch.columns, strict=True):
                yield from close_pairs(mine.values, theirs.values, k + 1)

    names = points.schema[member].dataType.simpleString()
    found = compared.select("points", "others").mapInArrow(run, f"id long, distance double, members array<{names}>")
    found = found.select("id", F.round("distance", DECIMALS).alias("distance"), F.explode("members").alias("member"))
    order = Window.partitionBy("id").orderBy("distance", "member")
    found = found.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= k + 1)
    found = found.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("distance", "member"))).alias("found"))
    found = found.join(asked.select("id", "profile"), "id")
    others = F.filter("found", lambda f: f["member"] != F.col(member))
    return points.join(found, "profile").select(member, F.slice(others, 1, k)["member"].alias("neighbours"))


def close_pairs(mine: pa.StructArray, theirs: pa.StructArray, most: int) -> Iterator[pa.RecordBatch]:
    """For each point of one block those of another that can be among its `most` nearest, ties included."""
    a, b = (np.asarray(x.field("profile").flatten()).reshape(len(x), -1) for x in (mine, theirs))
    ids, bounds = np.asarray(mine.field("id")), np.asarray(mine.field("bound"))
    for i in range(0, len(a), 128):
        squares = np.zeros((len(a[i : i + 128]), len(b)))
        for x, y in zip(a[i : i + 128].T, b.T, strict=True):
            apart = x[:, None] - y
            squares += apart * apart
        far = np.sqrt(squares)
        limit = bounds[i : i + 128]
        if len(b) > most:
            limit = np.minimum(limit, np.partition(far, most - 1)[:, most - 1])
        # Distances that are equal once rounded may differ by one unit of the last decimal.
        rows, columns = np.nonzero(far <= limit[:, None] + 2 * 10.0**-DECIMALS)
        found = [pa.array(ids[i + rows]), pa.array(far[rows, columns]), theirs.field("members").take(pa.array(columns))]
        yield pa.record_batch(found, ["id", "distance", "members"])
