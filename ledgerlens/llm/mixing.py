"""Mix the sources of a corpus to target weights by Pareto order sampling.

Each source gets a target size from its weight. A document's expected number of
copies is its source's target over its source's size. The whole part of it is
certain; for the remainder the source's documents are ranked by the odds of a
random number over their odds of inclusion, and the first ones are taken until
their size reaches what the target still lacks. A document that would overshoot is
passed over, and shorter ones further down fill the gap. Such a sample has a fixed size,
unlike one that draws each document on its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.columns import uniform, without
from ledgerlens.session import materialize

WORD = r"[^\x20\x09-\x0D]+"

# Ranks are first summed in so many intervals a source; only the interval in which a sample ends is sorted.
INTERVALS = 4096


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], growth: float, most: float) -> DataFrame:
    """Add ``target`` to a table with one row per ``source`` and its ``source_size``.

    Sources in order (null last) weigh ``weights``, repeated as often as needed,
    and share ``growth`` times the total size. No target exceeds ``most`` times its source's
    size; what is cut off is shared again among the others by weight. Sorted by
    the share at which they fill up, the full sources come first, so running
    sums settle all rounds of sharing at once. The table is small: a row per source.
    """
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sizes.withColumn("weight", F.array(*[F.lit(float(w)) for w in weights])[order % len(weights)])
    everything = Window.partitionBy()
    fill = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = fill.rowsBetween(Window.unboundedPreceding, -1)
    limit = most * F.col("source_size")
    level = (
        growth * F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(earlier), F.lit(0.0))
    ) / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0)))
    filled = weighed.withColumn("level", level).withColumn("full", F.col("level") * F.col("weight") >= limit)
    shared = F.min(F.when(~F.col("full"), F.struct(F.col("source_size") / F.col("weight"), "level"))).over(everything)
    return filled.select(
        "source",
        "source_size",
        F.when(F.col("full"), limit).otherwise(shared["level"] * F.col("weight")).alias("target"),
    )


def sampling_plan(
    sized: DataFrame, weights: Sequence[float], growth: float = 1.5, most: float = 2.0
) -> DataFrame:
    """Per source: its size, target, certain copies of each document, and ``fills``, which documents get one more.

    ``sized`` has the columns ``source``, ``size`` and ``chance`` (see ``uniform``). Only sums
    per source and interval are shuffled, and the rows of one interval per source. Each fill takes the
    documents between two ranks up to a size; what it leaves open is at most half of what was lacking, so there are few.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    plan = materialize(
        source_targets(sizes, weights, growth, most)
        .withColumn("whole", F.floor(copies + 1e-9))
        .withColumn("part", F.greatest(copies - F.col("whole"), F.lit(0.0)))
        .withColumn("budget", F.col("part") * F.col("source_size"))
    )
    ranked = sized.join(
        plan.select(F.col("source").alias("of"), "part"), F.col("source").eqNullSafe(F.col("of"))
    ).select("source", "size", pareto_rank(F.col("chance"), F.col("part")).alias("rank"))
    gaps = plan.where("budget > 0").select(
        F.col("source").alias("of"), F.col("budget").alias("lacking"), F.lit(-1.0).alias("start"), F.lit(float("inf")).alias("largest")
    )
    fills = None
    while fills is None or not gaps.isEmpty():
        filled = materialize(_fill(ranked, gaps))
        fills = filled if fills is None else fills.union(filled)
        gaps = filled.where("passed is not null and left > 0").select(
            "of", F.col("left").alias("lacking"), F.col("passed").alias("start"), F.col("left").alias("largest")
        )
    fills = fills.groupBy("of").agg(F.collect_list(F.struct("start", "upto", "largest")).alias("fills"))
    return plan.join(fills, F.col("source").eqNullSafe(F.col("of")), "left").select(
        "source", "source_size", "target", "whole", "part", "fills"
    )


def _fill(ranked: DataFrame, gaps: DataFrame) -> DataFrame:
    """Take documents above rank ``start`` and no larger than ``largest`` until they make up what is ``lacking``.

    Adds ``upto``, the rank where that ends, ``passed``, the rank of the document that would overshoot (null if there
    is none), and ``left``, what is lacking then. Sources without such documents drop out.
    """
    fitting = (
        ranked.join(gaps, F.col("source").eqNullSafe(F.col("of")))
        .where((F.col("size") > 0) & (F.col("rank") > F.col("start")) & (F.col("size") <= F.col("largest")))
        .select("of", "lacking", "start", "largest", "size", "rank", F.floor(F.col("rank") * INTERVALS).alias("interval"))
    )
    through = F.sum("size").over(Window.partitionBy("of").orderBy("interval"))
    ends = materialize(
        fitting.groupBy("of", "lacking", "start", "largest", "interval")
        .agg(F.sum("size").alias("size"))
        .withColumn("through", through)
        .groupBy("of", "lacking", "start", "largest")
        .agg(
            F.min(F.when(F.col("through") > F.col("lacking"), F.struct("interval", "through", "size"))).alias("last"),
            F.sum("size").alias("total"),
        )
    )
    last = ends.select(F.col("of").alias("source"), F.col("last.interval").alias("ends"), (F.col("last.through") - F.col("last.size")).alias("before"))
    earlier = Window.partitionBy("source").orderBy("rank").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (
        fitting.join(last, F.col("of").eqNullSafe(F.col("source")) & (F.col("interval") == F.col("ends")))
        .groupBy("source", "lacking", "before", "rank")
        .agg(F.sum("size").alias("size"))
        .withColumn("sum", F.col("before") + F.coalesce(F.sum("size").over(earlier), F.lit(0)))
        .where(F.col("sum") + F.col("size") / 2 > F.col("lacking"))
        .groupBy("source")
        .agg(F.min(F.struct("rank", "sum")).alias("cut"))
    )
    return ends.join(cuts, F.col("of").eqNullSafe(F.col("source")), "left").select(
        "of",
        "start",
        "largest",
        F.coalesce("cut.rank", (F.col("last.interval") + 1) / INTERVALS, F.lit(2.0)).alias("upto"),
        F.col("cut.rank").alias("passed"),
        (F.col("lacking") - F.coalesce("cut.sum", "last.through", "total")).alias("left"),
    )


def pareto_rank(chance: Column, inclusion: Column) -> Column:
    """Odds of ``chance`` over odds of ``inclusion``, carried to [0, 1] as r / (1 + r); low ranks are taken first."""
    lose = chance * (1 - inclusion)
    win = (1 - chance) * inclusion
    return F.when(inclusion <= 0, F.lit(1.0)).otherwise(lose / (lose + win))


def mix_sources(
    documents: DataFrame,
    weights: Sequence[float],
    growth: float = 1.5,
    most: float = 2.0,
    seed: int = 0,
    key: str = "doc_id",
    source: str = "source",
    size: Column | None = None,
) -> DataFrame:
    """``documents`` with ``source_size``, ``target`` (of their source) and ``copies``, how often the mix takes each.

    ``size`` defaults to the number of words of ``text``. Null is a source of its own. Documents without
    words count nothing and are drawn like the others; those of a source without any words stay once.
    Rows that repeat a key or have none are told apart by their place in the table, so reruns over the same files agree.
    What a source lacks in the end is less than any document left out further down its ranks. An empty table
    gives an empty one. Existing columns with the names of the new ones are replaced.
    """
    kept = documents.select(*without(documents, "source_size", "target", "copies"))
    size = word_count(F.col("text")) if size is None else size
    rows = kept.select(
        F.struct("*").alias("row"), F.col(source).alias("of"), F.col(key).alias("key"), size.cast("long").alias("size")
    )
    chance = uniform(seed, F.col("key"))
    if not rows.groupBy("key").count().where("count > 1 or key is null").isEmpty():
        rows = materialize(rows.withColumn("place", F.monotonically_increasing_id()))
        chance = uniform(seed, F.col("key"), F.col("place"))
    rows = rows.withColumn("chance", chance)
    sized = materialize(rows.select(F.col("of").alias("source"), "size", "chance"))
    plan = materialize(sampling_plan(sized, weights, growth, most)).select(F.struct("*").alias("plan"))
    rank = pareto_rank(F.col("chance"), F.col("plan.part"))
    # Documents without words fill no gap, so only the first fill draws them.
    taken = F.exists(
        "plan.fills",
        lambda fill: (rank > fill["start"])
        & (rank < fill["upto"])
        & (F.col("size") <= fill["largest"])
        & ((F.col("size") > 0) | (fill["start"] < 0)),
    )
    # Chosen before the row is unfolded: its columns may have the names of those above.
    chosen = rows.join(plan, F.col("of").eqNullSafe(F.col("plan.source"))).select(
        "row",
        F.struct(
            F.col("plan.source_size").alias("source_size"),
            F.col("plan.target").alias("target"),
            (F.col("plan.whole") + F.coalesce(taken, F.lit(False)).cast("long")).alias("copies"),
        ).alias("mix"),
    )
    return chosen.select("row.*", "mix.source_size", "mix.target", "mix.copies")
