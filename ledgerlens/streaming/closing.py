"""Month-end closing of spend while expense deliveries stream in.

A month closes on a fixed day of the next one. Until then its spend adds up in sums that each micro-batch
takes over from the one before. Once deliveries have reached the closing time, the month's figures are issued, in the one
micro-batch that passes it, and its sums are dropped, so what a job carries along covers
open months only. Expenses that arrive afterwards go to a table of their own and change no issued figure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.sql import AMOUNT, EXPENSE_DATE
from ledgerlens.operators.cleaning import with_parsed_values
from ledgerlens.operators.variance import ACTUAL
from ledgerlens.sources.extracts import EXPENSE_PREFIX, LOADED_EXPENSES
from ledgerlens.streaming.ingest import BATCH_PREFIX, STREAM_EXPENSE_INGEST_SQL, finished_batches, ingest_batch, start_stream

MONTH = ("area_id", "year", "month")
SUMS = "area_id string, year int, month int, closed_rows long, closed_amount decimal(25,2)"
REPORT = f"{SUMS}, late_rows long, late_amount decimal(25,2)"
SECONDS_A_DAY = 86400


def closing_second(month: Column, closing_day: int) -> Column:
    """When a month (its first day) closes: midnight UTC on ``closing_day`` of the next, in seconds since 1970."""
    return (F.unix_date(F.add_months(month, 1)).cast("long") + (closing_day - 1)) * SECONDS_A_DAY


def _close_months(target: str, closing_day: int):
    """Take in a micro-batch, set late expenses aside and issue the months that its deliveries have passed."""
    ingest = ingest_batch(f"{target}/expenses")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark, name = batch.sparkSession, f"{BATCH_PREFIX}{batch_id}"
        ingest(batch, batch_id)
        arrived = batch.where(F.col("file_name").startswith(EXPENSE_PREFIX)).agg(F.unix_seconds(F.max("received_at"))).first()[0]
        before = f"{BATCH_PREFIX}{batch_id - 1}" if batch_id else None
        reached = spark.read.parquet(f"{target}/progress/{before}").first()[0] if before else None
        latest = max((moment for moment in (arrived, reached) if moment is not None), default=None)

        rows = spark.read.schema(LOADED_EXPENSES).parquet(f"{target}/expenses/rows/{name}")
        spend = with_parsed_values(rows).where("expense_date is not null").withColumn(
            "closes", closing_second(F.trunc("expense_date", "month"), closing_day)
        )
        # What is issued stays: a row that comes after that is late, whenever it was received.
        late = (F.unix_seconds("received_at") >= F.col("closes")) | F.coalesce(F.col("closes") <= F.lit(reached), F.lit(False))
        spend.where(late).write.mode("overwrite").parquet(f"{target}/late/{name}")

        dated = [F.year("expense_date").alias("year"), F.month("expense_date").alias("month")]
        sums = spend.where(~late).groupBy("area_id", *dated, "closes").agg(
            F.count("*").alias("closed_rows"), F.sum("amount").cast(ACTUAL).alias("closed_amount")
        )
        if before:
            still_open = spark.read.parquet(f"{target}/open/{before}")
            sums = sums.unionByName(still_open).groupBy(*MONTH, "closes").agg(
                F.sum("closed_rows").alias("closed_rows"), F.sum("closed_amount").cast(ACTUAL).alias("closed_amount")
            )
        sums.write.mode("overwrite").parquet(f"{target}/sums/{name}")
        sums, passed = spark.read.parquet(f"{target}/sums/{name}"), F.coalesce(F.col("closes") <= F.lit(latest), F.lit(False))
        sums.where(passed).drop("closes").write.mode("overwrite").parquet(f"{target}/closed/{name}")
        sums.where(~passed).write.mode("overwrite").parquet(f"{target}/open/{name}")
        # Written last: it marks the batch as done.
        spark.createDataFrame([(latest,)], "latest long").write.mode("overwrite").parquet(f"{target}/progress/{name}")

    return handle


def stream_month_end_close(lines: DataFrame, target: str, checkpoint: str, closing_day: int = 11, available_now: bool = True):
    """Start the closing query over delivered ``lines``. Months close on day 1 to 28 of the next.

    Deliveries should reach the stream in about the order in which they were received. A month's figures are issued
    under ``closed``, one micro-batch each, and late expenses are kept under ``late``.
    """
    if not 1 <= closing_day <= 28:
        raise ValueError("closing_day must be from 1 to 28")
    return start_stream(lines, _close_months(target, closing_day), checkpoint, available_now)


def closed_months(spark: SparkSession, target: str) -> DataFrame:
    """Issued figures beside what arrived late, per area, year and month; open months have no row."""
    done = [f"{BATCH_PREFIX}{n}" for n in finished_batches(spark, f"{target}/progress")]
    if not done:
        return spark.createDataFrame([], REPORT)
    closed = spark.read.schema(SUMS).parquet(*[f"{target}/closed/{name}" for name in done])
    late = spark.read.parquet(*[f"{target}/late/{name}" for name in done]).groupBy(
        "area_id", F.year("expense_date").alias("year"), F.month("expense_date").alias("month")
    ).agg(F.count("*").alias("late_rows"), F.sum("amount").alias("late_amount"))
    # Added up instead of joined, since a missing area id is an area of its own.
    return closed.unionByName(late, allowMissingColumns=True).groupBy(*MONTH).agg(
        F.coalesce(F.sum("closed_rows"), F.lit(0)).alias("closed_rows"),
        F.sum("closed_amount").cast(ACTUAL).alias("closed_amount"),
        F.coalesce(F.sum("late_rows"), F.lit(0)).alias("late_rows"),
        F.sum("late_amount").cast(ACTUAL).alias("late_amount"),
    )


# --- the same results restated in DuckDB SQL, for tests --------------------------------

_CLOSES = "date_trunc('month', expense_date) + INTERVAL 1 MONTH + INTERVAL 10 DAY"

MONTH_END_CLOSE_SQL = f"""WITH spend AS (
  SELECT *, {AMOUNT} AS amount, {EXPENSE_DATE} AS expense_date, timezone('UTC', received_at) AS received
  FROM ({STREAM_EXPENSE_INGEST_SQL})),
dated AS (SELECT *, received < {_CLOSES} AS on_time FROM spend WHERE expense_date IS NOT NULL AND {_CLOSES} <=
  (SELECT max(timezone('UTC', received_at)) FROM extract_lines WHERE starts_with(file_name, '{EXPENSE_PREFIX}')))
SELECT area_id, CAST(year(expense_date) AS INT) AS year, CAST(month(expense_date) AS INT) AS month,
  count(*) FILTER (on_time) AS closed_rows, CAST(sum(amount) FILTER (on_time) AS DECIMAL(25,2)) AS closed_amount,
  count(*) FILTER (NOT on_time) AS late_rows, CAST(sum(amount) FILTER (NOT on_time) AS DECIMAL(25,2)) AS late_amount
FROM dated GROUP BY ALL"""
