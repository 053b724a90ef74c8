"""Connected components of links between very many nodes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerframe.session import materialize


def merge(labels: DataFrame | None, links: DataFrame) -> DataFrame:
    """Bring labels (node, label) up to date with new links (a, b) between nodes.

    Linked nodes get one label; a node without a row is its own label. Every
    round merges each label into that neighbour, or itself, that has most
    neighbours, ties in the round's hash order, and carries the links over,
    until none is left. Stars merge in one round and long chains lose a fixed
    share of their nodes in each.
    """
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    if labels is None:
        labels = nodes.withColumn("label", F.col("node"))
    else:
        new = nodes.join(labels, "node", "left_anti")
        links = relabel(links, labels)
        labels = labels.union(new.select("node", F.col("node").alias("label")))
    links = materialize(links.where("a <> b").select("a", "b").distinct(), "links")
    turn = 0
    while not links.isEmpty():
        both = links.union(links.select("b", "a")).toDF("label", "next")
        degrees = both.groupBy("label").agg(F.count("*").alias("degree"))

        def rank(name: str, degree: str, turn: int = turn) -> Column:
            return F.struct((-F.col(degree)).alias("d"), F.xxhash64(F.lit(turn), name).alias("h"), F.col(name).alias("id"))

        first = both.join(degrees.toDF("next", "n"), "next").groupBy("label").agg(F.min(rank("next", "n")).alias("first"))
        merged = first.join(degrees, "label").select("label", F.least("first", rank("label", "degree"))["id"].alias("into"))
        merged = materialize(merged, "merged")
        labels = labels.join(merged, "label", "left").select("node", F.coalesce("into", "label").alias("label"))
        links = relabel(links, merged.toDF("node", "label"))
        links = materialize(links.where("a <> b").select("a", "b").distinct(), "links")
        turn += 1
    return materialize(labels, "labels")


def relabel(links: DataFrame, labels: DataFrame) -> DataFrame:
    for end in ("a", "b"):
        links = links.join(labels.toDF(end, "__to"), end, "left")
        links = links.withColumn(end, F.coalesce("__to", end)).drop("__to")
    return links
