"""Uniform shuffle of a table into shards whose sizes differ by one row at most.

A shuffle that deals each row to a random shard gives shards of random size.
Here the number of rows that each run of the table sends to each shard is drawn
first, as a matrix whose row sums are the runs' sizes and whose column sums are
the exact shard sizes. Under a uniform permutation that matrix follows the
multivariate hypergeometric law, so drawing it first and permuting inside the
runs and inside the shards gives every permutation the same chance. Only ticket
numbers are permuted; the rows themselves move once, to their places.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.columns import uniform, without
from ledgerlens.session import materialize

# Rows of one input partition that are permuted together, as a power of two.
# Neither a run nor a piece of a shard holds more (a piece: on average), whatever the table's size.
RUN_BITS = 16

# After so many halvings the runs are spread over the cluster.
SPREAD_LEVEL = 7


def _hypergeometric(good: Column, other: Column, draws: Column, chance: Column) -> Column:
    """How many of ``draws`` rows taken from ``good + other`` are good, by inversion of the distribution.

    The weights are built by their ratio from one count to the next, over twelve
    standard deviations around the mean; what lies outside is below rounding error.
    """
    everything = good + other
    mean = draws * (good / everything)
    reach = 12 * F.sqrt(mean * (other / everything) * (everything - draws) / F.greatest(everything - 1, F.lit(1))) + 3
    low = F.greatest(F.lit(0).cast("long"), draws - other, F.floor(mean - reach))
    high = F.least(good, draws, F.ceil(mean + reach))
    counts = F.sequence(low, high)

    def heavier(weight: Column, count: Column) -> Column:
        return weight * ((good - count) * 1.0 * (draws - count)) / ((count + 1) * 1.0 * (other - draws + count + 1))

    total = F.aggregate(
        counts,
        F.struct(F.lit(1.0).alias("weight"), F.lit(0.0).alias("sum")),
        lambda at, count: F.struct(
            heavier(at["weight"], count).alias("weight"), (at["sum"] + at["weight"]).alias("sum")
        ),
        lambda at: at["sum"],
    )
    picked = F.aggregate(
        counts,
        F.struct(F.lit(1.0).alias("weight"), (total * chance).alias("left"), low.alias("count")),
        lambda at, count: F.struct(
            heavier(at["weight"], count).alias("weight"),
            (at["left"] - at["weight"]).alias("left"),
            F.when(at["left"] >= at["weight"], count + 1).otherwise(at["count"]).alias("count"),
        ),
        lambda at: at["count"],
    )
    return F.when(everything == 0, F.lit(0).cast("long")).otherwise(F.least(picked, high))


def _split_quotas(quotas: Column, rows: Column, seed: int, node: Column) -> Column:
    """How many of each shard's places go to the first ``rows`` rows: one draw after another."""
    empty = F.array().cast("array<bigint>")
    start = F.struct(
        F.aggregate(quotas, F.lit(0).cast("long"), lambda sum_, quota: sum_ + quota).alias("places"),
        rows.alias("rows"),
        empty.alias("drawn"),
    )

    def draw(at: Column, quota: Column) -> Column:
        chance = uniform(seed, node, F.size(at["drawn"]))
        return F.struct(
            (at["places"] - quota).alias("places"),
            at["rows"].alias("rows"),
            F.concat(
                at["drawn"], F.array(_hypergeometric(quota, at["places"] - quota, at["rows"], chance))
            ).alias("drawn"),
        )

    def settle(at: Column, quota: Column) -> Column:
        drawn = draw(at, quota)
        return F.transform(
            F.array(drawn),
            lambda now: F.struct(
                now["places"].alias("places"),
                (now["rows"] - F.element_at(now["drawn"], -1)).alias("rows"),
                now["drawn"].alias("drawn"),
            ),
        )[0]

    return F.aggregate(quotas, start, settle, lambda at: at["drawn"])


def communication_matrix(runs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Draw how many rows each run sends to each shard.

    ``runs`` has the columns ``run`` and ``rows`` (both long). The result has one
    row per run with ``quotas``, an array of ``shards`` counts: they add up to
    the run's rows, and over all runs to shard sizes that differ by one at most.
    The table of runs is halved again and again; each halving splits every
    shard's places between the halves by hypergeometric draws.
    """
    total = F.aggregate("runs", F.lit(0).cast("long"), lambda sum_, run: sum_ + run["rows"])
    nodes = (
        runs.agg(F.sort_array(F.collect_list(F.struct("run", "rows"))).alias("runs"))
        .withColumn("total", total)
        .select(
            "runs",
            F.transform(
                F.sequence(F.lit(0), F.lit(shards - 1)),
                lambda shard: F.floor((F.col("total") + shard) / shards).cast("long"),
            ).alias("quotas"),
        )
    )
    levels = math.ceil(math.log2(max(1, runs.count())))
    for level in range(levels):
        if level == SPREAD_LEVEL:
            nodes = nodes.repartition(F.col("runs")[0]["run"])
        half = F.floor(F.size("runs") / 2).cast("int")
        nodes = (
            nodes.withColumn("first", F.slice("runs", 1, half))
            .withColumn("second", F.slice("runs", half + 1, F.size("runs")))
            .withColumn("rows", F.aggregate("first", F.lit(0).cast("long"), lambda sum_, run: sum_ + run["rows"]))
            .withColumn(
                "taken", _split_quotas(F.col("quotas"), F.col("rows"), seed + level, F.col("runs")[0]["run"])
            )
            .withColumn("left", F.zip_with("quotas", "taken", lambda quota, taken: quota - taken))
            .select(
                F.inline(
                    F.array(
                        F.struct(F.col("first").alias("runs"), F.col("taken").alias("quotas")),
                        F.struct(F.col("second").alias("runs"), F.col("left").alias("quotas")),
                    )
                )
            )
            .where(F.size("runs") > 0)
        )
    return nodes.select(F.inline("runs"), "quotas").select("run", "quotas")


def deal_tickets(tickets: DataFrame, shards: int, seed: int = 0, run_bits: int = RUN_BITS) -> DataFrame:
    """Give each ``ticket`` (distinct longs from ``monotonically_increasing_id``) its ``shard`` and ``slot``."""
    runs = tickets.select("ticket", F.shiftright("ticket", run_bits).alias("run"))
    sizes = materialize(runs.groupBy("run").agg(F.count("*").alias("rows")))
    matrix = communication_matrix(sizes, shards, seed)
    bounds = F.transform(
        F.sequence(F.lit(1), F.lit(shards)),
        lambda upto: F.aggregate(
            F.slice("quotas", 1, upto), F.lit(0).cast("long"), lambda sum_, quota: sum_ + quota
        ),
    )
    in_run = Window.partitionBy("run").orderBy(F.xxhash64(F.lit(seed), F.lit("run"), "ticket"), "ticket")
    dealt = materialize(
        runs.join(matrix.select("run", bounds.alias("bounds")), "run")
        .withColumn("place", F.row_number().over(in_run))
        .select(
            "ticket",
            F.size(F.filter("bounds", lambda bound: bound < F.col("place"))).alias("shard"),
            uniform(seed, F.lit("shard"), F.col("ticket")).alias("order"),
        )
    )
    pieces = 1 + (dealt.count() // shards >> run_bits)
    dealt = dealt.withColumn("piece", F.floor(F.col("order") * pieces))
    before = Window.partitionBy("shard").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy("shard", "piece")
        .agg(F.count("*").alias("rows"))
        .select("shard", "piece", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    )
    in_piece = Window.partitionBy("shard", "piece").orderBy("order", "ticket")
    return dealt.join(starts, ["shard", "piece"]).select(
        "ticket", "shard", (F.col("start") + F.row_number().over(in_piece) - 1).alias("slot")
    )


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0, run_bits: int = RUN_BITS) -> DataFrame:
    """``rows`` with the columns ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... inside the shard).

    Shard sizes differ by one row at most, whatever the rows hold: nulls, empty
    texts and repeated rows are dealt like any others, and an empty table gives
    an empty one. Existing columns named ``shard`` or ``slot`` are replaced.
    The rows are written once to the shared folder with their ticket numbers,
    so a task that is run again deals the same rows to the same places.
    """
    stored = materialize(
        rows.select(
            F.struct(*without(rows, "shard", "slot")).alias("row"), F.monotonically_increasing_id().alias("ticket")
        )
    )
    places = deal_tickets(stored.select("ticket"), shards, seed, run_bits)
    return stored.join(places, "ticket").select("row.*", "shard", "slot")
