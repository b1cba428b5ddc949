"""Connected components of a graph of links, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import materialize


def _contents(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the links ``a``-``b`` except the smallest.

    Each round points every node's larger neighbours, then its smaller ones, to the smallest node among
    them. Only minima are grouped, so a node with many links is no group that one task must hold. Rounds
    are written to the shared folder; they end when a round changes nothing, which happens after a number
    of rounds that grows with the logarithm of the largest component.
    """
    current = materialize(
        links.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    )
    before = _contents(current)
    while before[0]:
        ends = current.select("high", "low").union(current.select(F.col("low"), F.col("high"))).toDF("node", "other")
        least = ends.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        large = (
            ends.join(least, "node").where("other > node").select(F.col("other").alias("high"), F.col("least").alias("low"))
        ).distinct()
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = (
            large.join(least, "high")
            .select(F.explode(F.array("high", "low")).alias("high"), F.col("least").alias("low"))
            .where("high != low")
            .distinct()
        )
        current = materialize(small)
        now = _contents(current)
        if now == before:
            break
        before = now
    return current.select(F.col("high").alias("node"), F.col("low").alias("component"))
