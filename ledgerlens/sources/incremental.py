"""Incremental loading of expense deliveries with restart safety.

Deliveries are applied in ``received_at`` order, a batch at a time. Each batch
writes its accepted rows and rejected lines under its own batch number and
then commits by writing its entry in the delivery log; a batch whose log entry
is incomplete is simply redone, overwriting its own folders, so a stop at any
point neither loses nor doubles a row. The current table holds, for every file
name, the rows of its latest applied delivery, so a re-delivered file replaces
the earlier rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import child_names, is_complete, materialize
from ledgerlens.sources.extracts import (
    DELIVERY,
    EXPENSE_FIELDS,
    EXPENSE_PREFIX,
    LOAD_EXPENSE_EXTRACT_SQL,
    classify_expense_lines,
    load_expense_extract,
)

BATCH_PREFIX = "batch="


def _committed(spark: SparkSession, state: str) -> list[int]:
    log = f"{state}/deliveries"
    batches = [int(n[len(BATCH_PREFIX):]) for n in child_names(spark, log) if n.startswith(BATCH_PREFIX)]
    return sorted(b for b in batches if is_complete(spark, f"{log}/{BATCH_PREFIX}{b}"))


def delivery_log(spark: SparkSession, state: str) -> DataFrame | None:
    """Applied deliveries (file name, received at, batch), or None before the first batch."""
    done = _committed(spark, state)
    if not done:
        return None
    paths = [f"{state}/deliveries/{BATCH_PREFIX}{b}" for b in done]
    return spark.read.option("basePath", f"{state}/deliveries").parquet(*paths)


def current_expenses(spark: SparkSession, state: str) -> DataFrame:
    """Rows of the latest applied delivery of every expense file."""
    log = delivery_log(spark, state)
    if log is None:
        raise RuntimeError(f"no delivery has been applied under {state}")
    rows = spark.read.option("basePath", f"{state}/rows").parquet(
        *[f"{state}/rows/{BATCH_PREFIX}{b}" for b in _committed(spark, state)]
    )
    latest = log.groupBy("file_name").agg(F.max("received_at").alias("received_at"))
    return rows.join(latest, ["file_name", "received_at"], "left_semi").select(*DELIVERY, *EXPENSE_FIELDS)


def apply_next_batch(lines: DataFrame, state: str, max_deliveries: int | None = None) -> int:
    """Apply the oldest pending deliveries; returns how many were applied (0 when up to date).

    A delivery is pending when it is not in the log and is newer than the
    applied delivery of the same file; older re-deliveries are skipped.
    """
    spark = lines.sparkSession
    expense_lines = lines.filter(F.col("file_name").startswith(EXPENSE_PREFIX))
    deliveries = expense_lines.select("file_name", "received_at").distinct()
    log = delivery_log(spark, state)
    batch = len(_committed(spark, state))
    if log is not None:
        newest = log.groupBy("file_name").agg(F.max("received_at").alias("_applied"))
        deliveries = deliveries.join(newest, "file_name", "left").filter(
            F.col("_applied").isNull() | (F.col("received_at") > F.col("_applied"))
        ).drop("_applied")
    ordered = deliveries.orderBy("received_at", "file_name")
    chosen = ordered.limit(max_deliveries) if max_deliveries else ordered
    pending = materialize(chosen, f"{state}/pending/{uuid.uuid4().hex}")
    count = pending.count()
    if count == 0:
        return 0
    classified = classify_expense_lines(expense_lines.join(pending, ["file_name", "received_at"], "left_semi"))
    accepted = classified.filter(F.col("reject_reason").isNull()).select(*DELIVERY, *EXPENSE_FIELDS)
    rejected = classified.filter(F.col("reject_reason").isNotNull()).select(*DELIVERY, "line", "reject_reason")
    accepted.write.mode("overwrite").parquet(f"{state}/rows/{BATCH_PREFIX}{batch}")
    rejected.write.mode("overwrite").parquet(f"{state}/quarantine/{BATCH_PREFIX}{batch}")
    # Writing the log entry commits the batch.
    pending.write.mode("overwrite").parquet(f"{state}/deliveries/{BATCH_PREFIX}{batch}")
    return count


def incremental_expense_load(lines: DataFrame, state: str, max_deliveries: int | None = None) -> DataFrame:
    """Apply every pending delivery, a batch at a time, and return the current table.

    Each batch scans the line table once; without ``max_deliveries`` one batch
    takes every pending delivery. Without any expense delivery the table is empty.
    """
    while apply_next_batch(lines, state, max_deliveries):
        pass
    if not _committed(lines.sparkSession, state):
        return load_expense_extract(lines).limit(0)
    return current_expenses(lines.sparkSession, state)


# --- the same results restated in DuckDB SQL, for tests --------------------------------

INCREMENTAL_EXPENSE_LOAD_SQL = f"""SELECT l.* FROM ({LOAD_EXPENSE_EXTRACT_SQL}) l
JOIN (SELECT file_name, max(received_at) AS received_at FROM extract_lines
      WHERE starts_with(file_name, 'expenses/') GROUP BY file_name) d
ON l.file_name = d.file_name AND l.received_at = d.received_at"""
