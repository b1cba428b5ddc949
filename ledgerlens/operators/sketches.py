"""Estimates for very large expense tables: distinct counts, quantiles, heavy hitters.

Each estimate carries a stated error bound and is computed from mergeable
per-partition summaries, so no task ever sees more than its own partition plus
bounded summaries of the others.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.variance import group_dated

# Size of a distinct-count sketch as a power of two: the relative standard error is below 0.8%.
SKETCH_BITS = 14
QUANTILE_PROBABILITIES = (0.25, 0.5, 0.75, 0.9, 0.99)


def approx_distinct_counts(df: DataFrame, columns: Mapping[str, str], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct non-NULL values, output name -> column.

    ``rsd`` is the relative standard deviation; 0.01 keeps estimates well within
    5% of the exact count. An all-NULL column estimates exactly 0.
    """
    return df.agg(
        *[F.approx_count_distinct(F.col(src), rsd).cast("double").alias(name) for name, src in columns.items()]
    )


def approx_quantiles(
    df: DataFrame, col: str, probabilities: Sequence[float] = QUANTILE_PROBABILITIES, accuracy: int = 10_000
) -> DataFrame:
    """One (probability, value) row per probability; rank error at most ``n / accuracy``.

    Values are amounts present in the data; NULL when there are none.
    """
    sketch = df.agg(F.percentile_approx(F.col(col), list(probabilities), accuracy).alias("q"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probabilities]).alias("probability"), F.col("q").alias("value"))
    return sketch.select(F.inline(pairs)).select(
        F.col("probability").cast("double"), F.col("value").cast(df.schema[col].dataType).alias("value")
    )


def approx_top_values(df: DataFrame, col: str, support: float = 0.01, error: float = 0.001) -> DataFrame:
    """Values holding at least ``support`` of the non-NULL rows, with estimated counts.

    Every value with at least ``support * n`` rows is returned and none with
    fewer than ``(support - error) * n``. Partitions send fixed-size summaries,
    so the merge never sees all distinct values.
    """
    most, tracked = math.ceil(1 / (support - error)) + 1, math.ceil(10 / error)
    summary = df.where(F.col(col).isNotNull()).agg(
        F.expr(f"approx_top_k(`{col}`, {most}, {tracked})").alias("top"), F.count(F.lit(1)).alias("n")
    )
    return (
        summary.select(F.inline("top"), "n")
        .where(F.col("count") >= F.lit(support - error / 2) * F.col("n"))
        .select(F.col("item").alias(col), F.col("count").cast("double").alias("estimated_rows"))
    )


def monthly_vendors(spend: DataFrame) -> DataFrame:
    """A fact per area and month: expense rows with a vendor, and a sketch of the vendors that can be merged with others.

    A sketch takes 16 KB at most, however many vendors it has seen, and estimates them within 1% as a rule.
    """
    named = spend.where(F.col("vendor").isNotNull())
    month = [F.coalesce(part("expense_date"), F.lit(0)).alias(name) for name, part in (("year", F.year), ("month", F.month))]
    return group_dated(
        named, ["area_id", *month], [F.count("*").alias("expense_rows"), F.hll_sketch_agg("vendor", SKETCH_BITS).alias("vendors")]
    )


def vendors_in_periods(fact: DataFrame, periods: int = 12) -> DataFrame:
    """Estimated vendors of each area in every run of months, from the monthly ``fact`` of one year alone.

    A month's sketch goes to each run that it lies in, and the sketches of a run are merged.
    """
    runs = F.expr(
        f"explode(flatten(transform(sequence(1, month), f -> transform(sequence(month, {periods}), l -> struct(f AS first, l AS last)))))"
    )
    spread = fact.select("area_id", "vendors", runs.alias("run"))
    return spread.groupBy("area_id", F.col("run.first").alias("first_month"), F.col("run.last").alias("last_month")).agg(
        F.hll_sketch_estimate(F.hll_union_agg("vendors")).cast("double").alias("vendors")
    )
