"""Tables as they were on a given day: budget revisions in force, and a catalogue with validity intervals.

Revised budgets and catalogues arrive as whole files. A report on past days must use
what was valid then, so that a new delivery changes nothing about days before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import to_cents
from ledgerlens.functions.sql import BUDGET_CENTS, SPEND_CTE
from ledgerlens.operators.variance import ACTUAL, group_dated
from ledgerlens.session import child_names, is_complete
from ledgerlens.sources.extracts import (
    AREA_FIELDS,
    AREA_FILE,
    BUDGET_FILE,
    LOAD_AREA_EXTRACT_SQL,
    LOAD_BUDGET_EXTRACT_SQL,
    load_area_extract,
    load_budget_extract,
)

HISTORY_FIELDS = (*AREA_FIELDS, "valid_from", "valid_to")
BATCH_PREFIX = "batch="


# --- budgets in force --------------------------------------------------------------------


def utc_day(moment: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(moment) / 86400).cast("int"))


def budget_in_force(days: DataFrame, deliveries: DataFrame) -> DataFrame:
    """``days`` (column ``day``) with ``revision``: the latest ``received_at`` up to that day, null before the first.

    Both sides are merged in order of time and each day takes the last delivery before it, so no day is paired with
    every revision. There is a row for each day and delivery, not for each expense.
    """
    timeline = days.select("day", F.lit(None).cast("timestamp").alias("received_at")).unionByName(
        deliveries.select(utc_day(F.col("received_at")).alias("day"), "received_at")
    )
    so_far = Window.orderBy("day", F.col("received_at").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    marked = timeline.withColumn("revision", F.last("received_at", ignorenulls=True).over(so_far))
    return marked.where(F.col("received_at").isNull()).select("day", "revision")


def daily_budget_control(spend: DataFrame, budget: DataFrame, lines: DataFrame, year: int) -> DataFrame:
    """Per area and day of ``year``: spent that day and since the month began, beside the month's budget in force.

    ``budget`` holds until the first delivery of the budget file in ``lines``; from the UTC day of its arrival on, a
    delivery replaces the whole budget, even if none of its lines is good. A day without readable amounts
    has spent 0; an area without a budget for the month has none, and is then neither over nor under it.
    """
    day = F.max("expense_date").alias("day")
    # The year is checked on an aggregate, so that the date is parsed once a row.
    daily = group_dated(spend, ["area_id", "expense_date"], [F.sum("amount").alias("sum"), day]).where(F.year("day") == year)
    to_date = Window.partitionBy("area_id", F.month("day")).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    spent = F.coalesce("sum", F.lit(0)).cast(ACTUAL)
    running = daily.select("area_id", "day", spent.alias("spent"), F.sum(spent).over(to_date).cast(ACTUAL).alias("month_to_date"))

    own = lines.where(F.col("file_name") == BUDGET_FILE)
    revisions = budget_in_force(running.select("day").distinct(), own.select("received_at").distinct())
    first = budget.select(F.lit(None).cast("timestamp").alias("revision"), "area_id", "month_num", "budget_amount")
    delivered = load_budget_extract(own).select(F.col("received_at").alias("revision"), "area_id", "month_num", "budget_amount")
    cells = first.unionByName(delivered).groupBy("revision", "area_id", "month_num").agg(
        F.sum(to_cents(F.col("budget_amount"))).cast(ACTUAL).alias("month_budget")
    )
    # The month of a revision's budget, as one key that is never null.
    cell = lambda revision, month: F.concat_ws(" ", F.coalesce(F.unix_micros(revision).cast("string"), F.lit("first")), month)
    dated = running.join(revisions, "day").withColumn("cell", cell(F.col("revision"), F.month("day"))).drop("revision")
    in_force = cells.select("area_id", cell(F.col("revision"), F.col("month_num")).alias("cell"), "month_budget")
    return dated.join(in_force, ["area_id", "cell"], "left").select(
        "area_id", F.col("day").alias("expense_date"), "spent", "month_to_date", "month_budget",
        (F.col("month_to_date") > F.col("month_budget")).alias("over_budget"),
    )


# --- the catalogue with validity intervals -----------------------------------------------


def validity_intervals(current: DataFrame, deliveries: DataFrame, delivered: DataFrame) -> DataFrame:
    """``current`` (catalogue rows with ``valid_from``) carried on through later whole catalogues.

    ``deliveries`` has a row for each ``received_at``, ``delivered`` their catalogue rows. A row valid in consecutive
    catalogues is one interval; one that leaves and returns has two.
    """
    order = Window.orderBy("received_at")
    numbered = deliveries.select(
        "received_at", F.row_number().over(order).alias("version"), F.lead("received_at").over(order).alias("next")
    )
    first = deliveries.agg(F.min("received_at").alias("next")).select(F.lit(0).alias("version"), "next")
    ends = numbered.select("version", "next").unionByName(first)
    rows = current.select(*AREA_FIELDS, "valid_from", F.lit(0).alias("version")).unionByName(
        delivered.join(numbered, "received_at").select(*AREA_FIELDS, F.col("received_at").alias("valid_from"), "version")
    ).dropDuplicates([*AREA_FIELDS, "version"])
    # In an unbroken run the version and the row's count of versions grow together.
    count = F.row_number().over(Window.partitionBy(*AREA_FIELDS).orderBy("version"))
    runs = rows.withColumn("run", F.col("version") - count).groupBy(*AREA_FIELDS, "run").agg(
        F.min(F.struct("version", "valid_from"))["valid_from"].alias("valid_from"), F.max("version").alias("version")
    )
    return runs.join(ends, "version", "left").select(*AREA_FIELDS, "valid_from", F.col("next").alias("valid_to"))


def update_catalog_history(areas: DataFrame, lines: DataFrame, state: str) -> DataFrame:
    """Merge the catalogue deliveries that ``state`` does not hold yet, and return every version with its validity.

    ``areas`` is the catalogue before the first delivery; its rows are valid from null on. Rows that are valid now have a
    null ``valid_to``. Only the open rows meet new deliveries, and a run without new ones writes nothing.
    A delivery older than one already merged starts the history anew from ``areas`` and all of ``lines``. Each
    batch goes to folders of its own and counts once its list of deliveries is complete, so a stopped run is repeated.
    """
    spark = areas.sparkSession
    own = lines.where(F.col("file_name") == AREA_FILE)
    deliveries = own.select("received_at").distinct()
    names = [name for name in child_names(spark, f"{state}/deliveries") if is_complete(spark, f"{state}/deliveries/{name}")]
    done = max((int(name.removeprefix(BATCH_PREFIX)) for name in names), default=-1)
    base, closed = areas.withColumn("valid_from", F.lit(None).cast("timestamp")), None
    if done >= 0:
        merged = spark.read.parquet(f"{state}/deliveries/{BATCH_PREFIX}{done}")
        history = spark.read.parquet(f"{state}/history/{BATCH_PREFIX}{done}")
        fresh = deliveries.join(merged, "received_at", "left_anti")
        earliest, latest = fresh.agg(F.min("received_at")).first()[0], merged.agg(F.max("received_at")).first()[0]
        if earliest is None:
            return history
        if latest is None or earliest > latest:
            base, closed = history.where("valid_to is null"), history.where("valid_to is not null")
            own, deliveries = own.join(fresh, "received_at", "left_semi"), fresh
    found = validity_intervals(base, deliveries, load_area_extract(own))
    if closed is not None:
        found = found.unionByName(closed)
        deliveries = deliveries.unionByName(merged)
    batch = f"{BATCH_PREFIX}{done + 1}"
    found.write.mode("overwrite").parquet(f"{state}/history/{batch}")
    deliveries.write.mode("overwrite").parquet(f"{state}/deliveries/{batch}")
    return spark.read.parquet(f"{state}/history/{batch}")


def catalog_on(history: DataFrame, moment: Column) -> DataFrame:
    """The catalogue as it was at ``moment``."""
    since = F.col("valid_from").isNull() | (F.col("valid_from") <= moment)
    return history.where(since & (F.col("valid_to").isNull() | (F.col("valid_to") > moment))).select(*AREA_FIELDS)


# --- the same results restated in DuckDB SQL, for tests --------------------------------

DAILY_BUDGET_CONTROL_SQL = f"""WITH {SPEND_CTE},
daily AS (SELECT area_id, expense_date, coalesce(sum(amount), 0) AS spent FROM spend
  WHERE year(expense_date) = 2024 GROUP BY ALL),
deliveries AS (SELECT DISTINCT received_at FROM extract_lines WHERE file_name = '{BUDGET_FILE}'),
dated AS (SELECT *, (SELECT max(received_at) FROM deliveries
                     WHERE CAST(timezone('UTC', received_at) AS DATE) <= expense_date) AS revision FROM daily),
cells AS (SELECT NULL AS revision, area_id, month_num, budget_amount FROM budget
  UNION ALL SELECT received_at, area_id, month_num, budget_amount FROM ({LOAD_BUDGET_EXTRACT_SQL})),
totals AS (SELECT revision, area_id, month_num, CAST(sum({BUDGET_CENTS}) AS DECIMAL(25,2)) AS month_budget FROM cells GROUP BY ALL)
SELECT *, month_to_date > month_budget AS over_budget FROM (
  SELECT d.area_id, d.expense_date, CAST(d.spent AS DECIMAL(25,2)) AS spent,
    CAST(sum(d.spent) OVER (PARTITION BY d.area_id, month(d.expense_date) ORDER BY d.expense_date) AS DECIMAL(25,2)) AS month_to_date,
    t.month_budget
  FROM dated d LEFT JOIN totals t
  ON t.area_id = d.area_id AND t.month_num = month(d.expense_date) AND t.revision IS NOT DISTINCT FROM d.revision)"""

_AREA_LIST = ", ".join(AREA_FIELDS)

CATALOG_HISTORY_SQL = f"""WITH deliveries AS (
  SELECT NULL AS received_at, 0 AS version UNION ALL
  SELECT received_at, row_number() OVER (ORDER BY received_at) FROM (
    SELECT DISTINCT received_at FROM extract_lines WHERE file_name = '{AREA_FILE}')),
catalogue AS (SELECT DISTINCT {_AREA_LIST}, 0 AS version FROM areas
  UNION ALL SELECT DISTINCT {_AREA_LIST}, version FROM ({LOAD_AREA_EXTRACT_SQL}) JOIN deliveries USING (received_at)),
runs AS (SELECT *, version - row_number() OVER (PARTITION BY {_AREA_LIST} ORDER BY version) AS run FROM catalogue),
spans AS (SELECT {_AREA_LIST}, min(version) AS first, max(version) AS last FROM runs GROUP BY {_AREA_LIST}, run)
SELECT {_AREA_LIST}, f.received_at AS valid_from, t.received_at AS valid_to
FROM spans JOIN deliveries f ON f.version = first LEFT JOIN deliveries t ON t.version = last + 1"""
