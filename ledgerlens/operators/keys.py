"""Gap-free surrogate keys 1..N in a total order, without a single-partition window.

``row_number()`` over a window with no partition moves every row into one task.
Here the rows are range-partitioned on the full sort order, sorted inside each
partition, and numbered locally; one small table of per-partition row counts,
with at most as many rows as there are partitions, then turns local positions
into global keys. Range bounds are sampled over every sort column, so a hot
leading value (one area or id holding a large share of rows) is still split by
the later columns; only rows equal in every sort column stay together, and such
rows are interchangeable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import materialize

# Rows of a key range at most, as far as sampled bounds cut the input evenly.
RANGE_ROWS = 2_000_000


def assign_gapless_keys(
    df: DataFrame,
    order_by: Sequence[Column],
    key_col: str,
    num_partitions: int | None = None,
    stage: str | None = None,
) -> DataFrame:
    """``df`` with ``key_col`` numbering its rows 1..N in ``order_by`` order.

    The numbering does not depend on the input partitioning. The ranged rows are
    written once to the shared folder so that the counts and the final numbering
    see the same rows, and so that a lost executor does not force a re-sort. A
    caller that writes the result names the folder ``stage`` and removes it then. There are as many ranges as
    the session has shuffle partitions, more if the rows ask for it.
    """
    spark = df.sparkSession
    parts = num_partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1 + df.count() // RANGE_ROWS)
    part = F.spark_partition_id()
    ranged = materialize(
        df.repartitionByRange(parts, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_part", part)
        # monotonically_increasing_id is (partition << 33) + position in partition.
        .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33)),
        stage,
    )
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select(
        "_part",
        (F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows")).alias("_offset"),
    )
    # One row per partition: a size bound fixed by ``parts``.
    keyed = ranged.join(F.broadcast(offsets), "_part")
    return keyed.withColumn(key_col, F.col("_offset") + F.col("_pos") + 1).drop("_part", "_pos", "_offset")
