"""Structured Streaming jobs over expense deliveries as they arrive.

Deliveries are read with the file stream source, in arrival order, and every
job keeps its progress in a checkpoint folder, so a stopped job resumes where
it left off.

* ``stream_expense_ingest`` appends accepted lines to the raw expense table,
  exactly once per (file, line): the earliest delivery of each file in the first
  micro-batch that has one claims the file. Later deliveries are skipped, later
  lines of the claimed one are taken in.
  Every write of micro-batch ``n`` goes to folders named after ``n`` and is
  overwritten if the batch is replayed, so replays never double rows.
* ``stream_quarterly_actuals`` ingests in the same way and adds each
  micro-batch's accepted rows to running sums per area and quarter, so what it
  keeps between batches grows with files and areas, not with lines.
* ``stream_variance_refresh`` joins those running sums with the static budget
  and catalogue after every micro-batch and replaces the report.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import parse_expense_date, parse_money
from ledgerlens.functions.sql import AMOUNT, EXPENSE_DATE
from ledgerlens.operators import variance as V
from ledgerlens.operators.cleaning import with_parsed_values
from ledgerlens.session import child_names, is_complete
from ledgerlens.sources.extracts import (
    DELIVERY,
    EXPENSE_FIELDS,
    EXPENSE_PREFIX,
    LOAD_EXPENSE_EXTRACT_SQL,
    LOADED_EXPENSES,
    classify_expense_lines,
)
from ledgerlens.tables import EXTRACT_LINES

BATCH_PREFIX = "batch="
# Claimed-file folders are folded into one table every this many micro-batches.
COMPACT_EVERY = 50
# What identifies a delivery of a file.
CLAIM = ("file_name", "received_at")
CLAIMS = "file_name string, received_at timestamp, batch long"


def delivery_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Delivered lines as a stream from Parquet files under ``source`` (a folder or glob)."""
    reader = spark.readStream.schema(EXTRACT_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def run_to_end(query) -> None:
    """Wait for an available-now query to finish and release its checkpoint."""
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _batch_number(name: str) -> int:
    return int(name.split("=", 1)[1])


def _claimed_files(spark: SparkSession, target: str, batch_id: int) -> DataFrame | None:
    """Which delivery of each file the micro-batches before ``batch_id`` took lines from, a row for each such ``batch``.

    Micro-batches run one after another, so all earlier ones are complete and their folders are known by number.
    Every ``COMPACT_EVERY`` batches the claims so far are folded into one folder, so a long-running stream reads that
    and at most ``COMPACT_EVERY`` small ones.
    """
    if not batch_id:
        return None
    base = (batch_id - 1) // COMPACT_EVERY * COMPACT_EVERY
    paths = [f"{target}/claims_compacted/upto={base}"] if base else []
    paths += [f"{target}/files/{BATCH_PREFIX}{b}" for b in range(base, batch_id)]
    claims = spark.read.schema(CLAIMS).parquet(*paths)
    if batch_id % COMPACT_EVERY == 0:
        claims.write.mode("overwrite").parquet(f"{target}/claims_compacted/upto={batch_id}")
        claims = spark.read.schema(CLAIMS).parquet(f"{target}/claims_compacted/upto={batch_id}")
    return claims


def ingest_batch(target: str) -> Callable[[DataFrame, int], None]:
    """What to do with each micro-batch: take in its expense lines, each file from its earliest delivery, once."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        expense = batch.filter(F.col("file_name").startswith(EXPENSE_PREFIX))
        deliveries = expense.select(*CLAIM).distinct()
        taken = deliveries.groupBy("file_name").agg(F.min("received_at").alias("received_at"))
        claimed = _claimed_files(spark, target, batch_id)
        if claimed is not None:
            continued = deliveries.join(claimed, list(CLAIM), "left_semi")
            taken = taken.join(claimed, "file_name", "left_anti").unionByName(continued)
        name = f"{BATCH_PREFIX}{batch_id}"
        staging = f"{target}/staging/{name}"
        taken.write.mode("overwrite").parquet(f"{staging}/taken")
        taken = spark.read.parquet(f"{staging}/taken")
        lines = expense.join(taken, list(CLAIM), "left_semi")
        earlier = claimed.join(taken, list(CLAIM), "left_semi").select("batch").distinct().collect() if claimed is not None else []
        if earlier:
            # More of a delivery that came in several micro-batches; copies of its earlier lines stay out.
            folders = [f"{target}/{kind}/{BATCH_PREFIX}{row['batch']}" for kind in ("rows", "quarantine") for row in earlier]
            seen = spark.read.schema(LOADED_EXPENSES).parquet(*folders).select(*DELIVERY)
            lines = lines.join(seen, list(DELIVERY), "left_anti")
        classify_expense_lines(lines).write.mode("overwrite").parquet(f"{staging}/classified")
        classified = spark.read.parquet(f"{staging}/classified")
        classified.filter(F.col("reject_reason").isNull()).select(*DELIVERY, *EXPENSE_FIELDS).write.mode(
            "overwrite"
        ).parquet(f"{target}/rows/{name}")
        classified.filter(F.col("reject_reason").isNotNull()).select(*DELIVERY, "line", "reject_reason").write.mode(
            "overwrite"
        ).parquet(f"{target}/quarantine/{name}")
        # The claimed files are written last: they mark the batch as applied.
        taken.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(f"{target}/files/{name}")

    return handle


def stream_expense_ingest(lines: DataFrame, target: str, checkpoint: str, available_now: bool = True):
    """Start the ingest query; returns the running ``StreamingQuery``."""
    return start_stream(lines, ingest_batch(target), checkpoint, available_now)


def ingested_expenses(spark: SparkSession, target: str) -> DataFrame:
    """The rows ingested so far: one per (file, line) of each file's earliest delivery."""
    paths = [f"{target}/rows/{BATCH_PREFIX}{n}" for n in finished_batches(spark, f"{target}/files")]
    if not paths:
        return spark.createDataFrame([], LOADED_EXPENSES)
    return spark.read.option("basePath", f"{target}/rows").parquet(*paths).select(*DELIVERY, *EXPENSE_FIELDS)


def finished_batches(spark: SparkSession, folder: str) -> list[int]:
    """Numbers of the micro-batches with a complete result in ``folder``, ascending.

    Only the last one can be incomplete, since each starts when the one before it is done.
    """
    found = sorted(_batch_number(n) for n in child_names(spark, folder) if n.startswith(BATCH_PREFIX))
    if found and not is_complete(spark, f"{folder}/{BATCH_PREFIX}{found[-1]}"):
        found.pop()
    return found


def _add_to_actuals(target: str, report: Callable[[DataFrame], DataFrame]):
    """Ingest a micro-batch, add its rows to the sums of the batch before it, and write the ``report`` on them."""
    ingest = ingest_batch(f"{target}/expenses")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark, sums = batch.sparkSession, f"{target}/sums"
        ingest(batch, batch_id)
        rows = spark.read.schema(LOADED_EXPENSES).parquet(f"{target}/expenses/rows/{BATCH_PREFIX}{batch_id}")
        actuals = V.actuals_by_quarter(with_parsed_values(rows), with_rows=True)
        if batch_id:
            actuals = actuals.unionByName(spark.read.parquet(f"{sums}/{BATCH_PREFIX}{batch_id - 1}")).groupBy("area_id", "quarter").agg(
                F.sum("actual").cast(V.ACTUAL).alias("actual"), F.sum("expense_rows").alias("expense_rows")
            )
        actuals.write.mode("overwrite").parquet(f"{sums}/{BATCH_PREFIX}{batch_id}")
        current = spark.read.parquet(f"{sums}/{BATCH_PREFIX}{batch_id}")
        report(current).write.mode("overwrite").parquet(f"{target}/{BATCH_PREFIX}{batch_id}")

    return handle


def latest_result(spark: SparkSession, target: str) -> DataFrame:
    """The newest complete result written by a streaming job."""
    done = finished_batches(spark, target)
    if not done:
        raise RuntimeError(f"no result has been written under {target}")
    return spark.read.parquet(f"{target}/{BATCH_PREFIX}{done[-1]}")


def start_stream(lines: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool):
    """Start a query that hands every micro-batch to ``handle``."""
    writer = lines.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_quarterly_actuals(lines: DataFrame, target: str, checkpoint: str, available_now: bool = True):
    """Start the running-actuals query; each micro-batch writes the full current sums."""
    return start_stream(lines, _add_to_actuals(target, lambda actuals: actuals), checkpoint, available_now)


def stream_variance_refresh(
    lines: DataFrame, budget: DataFrame, areas: DataFrame, target: str, checkpoint: str, available_now: bool = True
):
    """Start the variance query: running actuals joined with the static budget and catalogue."""
    budget_q = V.budget_by_quarter(budget)

    def report(actuals: DataFrame) -> DataFrame:
        return V.quarterly_variance(actuals.select("area_id", "quarter", "actual"), budget_q, areas)

    return start_stream(lines, _add_to_actuals(target, report), checkpoint, available_now)


def late_delivery_report(ingested: DataFrame) -> DataFrame:
    """Ingested lines delivered after their quarter closed, per area, year and quarter."""
    spend = ingested.select(
        "area_id", "received_at",
        parse_money(F.col("amount_text")).alias("amount"),
        parse_expense_date(F.col("date_text")).alias("expense_date"),
    ).filter(F.col("expense_date").isNotNull())
    quarter_end = F.last_day(F.add_months(F.trunc("expense_date", "quarter"), 2))
    # The UTC calendar day of arrival, whatever the session time zone.
    arrival_day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("received_at")) / 86400).cast("int"))
    late = spend.filter(arrival_day > quarter_end)
    return late.groupBy(
        "area_id", F.year("expense_date").alias("year"), F.quarter("expense_date").alias("quarter")
    ).agg(F.count(F.lit(1)).alias("late_rows"), F.sum("amount").cast(V.ACTUAL).alias("late_amount"))



# --- the same results restated in DuckDB SQL, for tests --------------------------------


def first_delivery_rows(pick: str) -> str:
    return f"""SELECT l.* FROM ({LOAD_EXPENSE_EXTRACT_SQL}) l
JOIN (SELECT file_name, {pick}(received_at) AS received_at FROM extract_lines
      WHERE starts_with(file_name, 'expenses/') GROUP BY file_name) d
ON l.file_name = d.file_name AND l.received_at = d.received_at"""


STREAM_EXPENSE_INGEST_SQL = first_delivery_rows("min")

_INGESTED_SPEND = (
    f"spend AS (SELECT *, {AMOUNT} AS amount, {EXPENSE_DATE} AS expense_date FROM ({STREAM_EXPENSE_INGEST_SQL}))"
)

STREAM_QUARTERLY_ACTUALS_SQL = f"""WITH {_INGESTED_SPEND}
SELECT area_id, CAST(quarter(expense_date) AS INT) AS quarter, CAST(sum(amount) AS DECIMAL(25,2)) AS actual,
  CAST(count(*) AS BIGINT) AS expense_rows FROM spend WHERE expense_date IS NOT NULL GROUP BY ALL"""

STREAM_VARIANCE_REFRESH_SQL = V.report_sql(_INGESTED_SPEND)

LATE_DELIVERY_REPORT_SQL = f"""WITH {_INGESTED_SPEND}
SELECT area_id, CAST(year(expense_date) AS INT) AS year, CAST(quarter(expense_date) AS INT) AS quarter,
  CAST(count(*) AS BIGINT) AS late_rows, CAST(sum(amount) AS DECIMAL(25,2)) AS late_amount
FROM spend WHERE expense_date IS NOT NULL
  AND CAST(timezone('UTC', received_at) AS DATE) > last_day(CAST(date_trunc('quarter', expense_date) AS DATE) + INTERVAL 2 MONTH)
GROUP BY ALL"""
