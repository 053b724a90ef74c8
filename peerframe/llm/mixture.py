"""Mixing sources to target weights by hash thresholds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from peerframe.session import materialize

LEVEL_BITS = 12
LEVELS = 3
BROADCAST_BYTES = 64 << 20


def word_count(text: str) -> Column:
    """Number of words of a text column; null has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def place(doc_id: str, seed: int) -> Column:
    """A document's fixed place in hash order, from 0 to 2^36 - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(doc_id)), 64 - LEVEL_BITS * LEVELS)


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Words to take from each source.

    `sizes` has a row for each source: source, source_size. Sources in code
    point order, null last, get the weights in turn. Together they share
    `share` times all words; none gets over `most` times its own, and what it
    would have had over that goes to the others by weight. The table holds a
    row for each source, so its global windows stay small.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    every = Window.partitionBy()
    full_at = Window.orderBy("__full_at", F.col("source").isNull(), "source")
    before = full_at.rowsBetween(Window.unboundedPreceding, -1)
    onward = full_at.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    # Sources fill up in order of `full_at`, the words for each unit of weight at which they are
    # full. `level` is what each unit gets once the sources before this one are full.
    ranked = (
        sizes.withColumn("__weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn % len(weights) + 1))
        .withColumn("__most", F.col("source_size") * F.lit(float(most)))
        .withColumn("__full_at", F.col("__most") / F.col("__weight"))
        .withColumn("__all", F.sum("source_size").over(every) * F.lit(float(share)))
        .withColumn(
            "__level",
            (F.col("__all") - F.coalesce(F.sum("__most").over(before), F.lit(0.0))) / F.sum("__weight").over(onward),
        )
    )
    is_open = F.col("__level") < F.col("__full_at")
    level = F.max(F.when(is_open, F.col("__level"))).over(every)
    return ranked.withColumn("target", F.when(is_open, level * F.col("__weight")).otherwise(F.col("__most"))).select(
        "source", "source_size", "target"
    )


def plan_mix(
    docs: DataFrame, weights: Sequence[float], share: float, most: float = 2.0, seed: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Decide how often each document enters the mix.

    Returns the sized documents (doc_id, source, size, place) and the plan, a
    row for each source: source, source_size, target, passes, cut. A document
    is taken `passes` times, and once more if its place is below `cut`.

    A histogram of words by source and hash bucket shows in which bucket the
    words of the extra pass reach the target. Only that bucket is split into
    finer ones, down to single documents, so no source is ever sorted. The
    last document is taken if that comes nearer to the target. Equal document
    ids share a place and are taken together.
    """
    sized = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"), place("doc_id", seed).alias("place")),
        "mixture-sizes",
    )
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, share, most)
    passes = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    targets = materialize(
        targets.withColumn("passes", passes).withColumn("left", F.col("target") - F.col("passes") * F.col("source_size")),
        "mixture-targets",
    )
    edge = targets.select("source", "left", F.lit(0).cast("long").alias("bucket"))
    for level in reversed(range(LEVELS)):
        finer = F.shiftright("place", LEVEL_BITS * level)
        inside = sized.withColumn("finer", finer).withColumn("up", F.shiftright("finer", LEVEL_BITS))
        counts = (
            join_sources(inside, edge.withColumnRenamed("bucket", "up"), "up")
            .groupBy("source", "left", F.col("finer").alias("bucket"))
            .agg(F.sum("size").alias("words"))
        )
        upto = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
        reached = counts.withColumn("upto", upto).where("upto >= left and upto - words < left")
        edge = reached.select("source", (F.col("left") - F.col("upto") + F.col("words")).alias("left"), "bucket", "words")
        edge = materialize(edge, f"mixture-edge-{level}")
        if level:
            edge = edge.drop("words")
    cut = edge.select("source", (F.col("bucket") + (2 * F.col("left") >= F.col("words")).cast("long")).alias("cut"))
    plan = targets.drop("left").join(
        cut.withColumnRenamed("source", "__source"), F.col("source").eqNullSafe(F.col("__source")), "left"
    )
    plan = plan.drop("__source").withColumn("cut", F.coalesce("cut", F.lit(0).cast("long")))
    return sized, materialize(plan, "mixture-plan")


def join_sources(docs: DataFrame, plan: DataFrame, *also: str) -> DataFrame:
    """Join a table that has a row for each source, by source (null to null) and the columns `also`.

    It is broadcast if its measured size is within BROADCAST_BYTES.
    """
    width = F.coalesce(F.octet_length("source"), F.lit(0)) + 64
    small = (plan.agg(F.sum(width)).first()[0] or 0) <= BROADCAST_BYTES
    plan = plan.withColumnsRenamed({c: f"__plan_{c}" for c in ("source", *also)})
    on = F.col("source").eqNullSafe(F.col("__plan_source"))
    for c in also:
        on &= F.col(c) == F.col(f"__plan_{c}")
    joined = docs.join(F.broadcast(plan) if small else plan, on)
    return joined.drop("__plan_source", *(f"__plan_{c}" for c in also))


def copies() -> Column:
    return F.col("passes") + (F.col("place") < F.col("cut")).cast("long")


def mix_sizes(docs: DataFrame, weights: Sequence[float], share: float, most: float = 2.0) -> DataFrame:
    """For every document its size, its source's size and target, and the words that the mix takes."""
    sized, plan = plan_mix(docs, weights, share, most)
    return join_sources(sized, plan).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * copies()).alias("taken"), "source"
    )


def mix(docs: DataFrame, weights: Sequence[float], share: float, most: float = 2.0, seed: int = 0) -> DataFrame:
    """The mixed documents themselves: each row as often as the mix takes it, with its own columns."""
    _, plan = plan_mix(docs, weights, share, most, seed)
    plan = plan.select("source", F.struct("passes", "cut").alias("__plan"))
    times = F.col("__plan.passes") + (place("doc_id", seed) < F.col("__plan.cut")).cast("long")
    joined = join_sources(docs, plan).withColumn("__times", F.explode(F.array_repeat(F.lit(0), times.cast(T.IntegerType()))))
    return joined.select(*(F.col(f"`{c}`") for c in docs.columns))
