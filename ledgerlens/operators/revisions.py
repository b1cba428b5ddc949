"""Reconciling a delivered revision of the catalogue or budget with the current table.

A revised area catalogue and a revised budget arrive as delivered files; before
either replaces the current table, finance reviews what would change. Both
comparisons are set operations and grouped sums, so they scale with the
tables and never pair rows beyond their own key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import to_cents
from ledgerlens.functions.sql import BUDGET_CENTS
from ledgerlens.sources.extracts import (
    AREA_FIELDS,
    LOAD_AREA_EXTRACT_SQL,
    LOAD_BUDGET_EXTRACT_SQL,
)

ACTUAL = "decimal(25,2)"


def latest_delivery(lines: DataFrame, file_name: str) -> DataFrame | None:
    """Lines of the most recent delivery of a file, None if it never came.

    It is chosen among all lines, so a delivery whose lines are all rejected still counts as the latest.
    """
    own = lines.filter(F.col("file_name") == file_name)
    newest = own.agg(F.max("received_at")).first()[0]
    return None if newest is None else own.filter(F.col("received_at") == F.lit(newest))


def catalog_revision_diff(areas: DataFrame, delivered: DataFrame) -> DataFrame:
    """Catalogue rows present on one side only, compared on all six columns.

    ``delivered`` is the latest delivery of the catalogue file, loaded. ``side`` says whether a row exists only in the current table or
    only in the delivery; a manager change shows as one row on each side.
    """
    revised = delivered.select(*AREA_FIELDS).distinct()
    current = areas.select(*AREA_FIELDS).distinct()
    return (
        current.exceptAll(revised).withColumn("side", F.lit("table_only"))
        .unionByName(revised.exceptAll(current).withColumn("side", F.lit("delivery_only")))
        .select("side", *AREA_FIELDS)
    )


def budget_revision_diff(budget: DataFrame, delivered: DataFrame) -> DataFrame:
    """Per (area, month) cell whose total differs between the table and the delivered budget.

    Totals are sums of amounts taken to cents, repeated rows included. A cell
    missing on one side has status ``table_only`` or ``delivery_only``;
    otherwise ``changed`` when the totals differ (NULL totals compare equal).
    """
    def totals(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("area_id", "month_num").agg(
            F.sum(to_cents(F.col("budget_amount"))).cast(ACTUAL).alias(name), F.lit(True).alias(f"_{name}")
        )

    table = totals(budget, "table_budget")
    revised = totals(delivered, "delivered_budget")
    both = table.join(revised, ["area_id", "month_num"], "full")
    status = (
        F.when(F.col("_delivered_budget").isNull(), "table_only")
        .when(F.col("_table_budget").isNull(), "delivery_only")
        .when(~F.col("table_budget").eqNullSafe(F.col("delivered_budget")), "changed")
    )
    return (
        both.withColumn("status", status)
        .filter(F.col("status").isNotNull())
        .select(
            "area_id", "month_num", "table_budget", "delivered_budget",
            (F.col("delivered_budget") - F.col("table_budget")).alias("difference"), "status",
        )
    )


# --- the same results restated in DuckDB SQL, for tests --------------------------------

_AREA_COLS = ", ".join(AREA_FIELDS)

CATALOG_REVISION_DIFF_SQL = f"""WITH d AS (SELECT * FROM ({LOAD_AREA_EXTRACT_SQL})
            WHERE received_at = (SELECT max(received_at) FROM ({LOAD_AREA_EXTRACT_SQL}))),
cur AS (SELECT DISTINCT {_AREA_COLS} FROM areas), rev AS (SELECT DISTINCT {_AREA_COLS} FROM d)
SELECT 'table_only' AS side, * FROM (SELECT * FROM cur EXCEPT SELECT * FROM rev)
UNION ALL
SELECT 'delivery_only', * FROM (SELECT * FROM rev EXCEPT SELECT * FROM cur)"""

BUDGET_REVISION_DIFF_SQL = f"""WITH d AS (SELECT * FROM ({LOAD_BUDGET_EXTRACT_SQL})
            WHERE received_at = (SELECT max(received_at) FROM ({LOAD_BUDGET_EXTRACT_SQL}))),
t AS (SELECT area_id, month_num, CAST(sum({BUDGET_CENTS}) AS DECIMAL(25,2)) AS table_budget FROM budget GROUP BY ALL),
r AS (SELECT area_id, month_num, CAST(sum({BUDGET_CENTS}) AS DECIMAL(25,2)) AS delivered_budget FROM d GROUP BY ALL),
j AS (SELECT coalesce(t.area_id, r.area_id) AS area_id, coalesce(t.month_num, r.month_num) AS month_num,
             t.table_budget, r.delivered_budget,
             CASE WHEN r.area_id IS NULL THEN 'table_only' WHEN t.area_id IS NULL THEN 'delivery_only'
                  WHEN t.table_budget IS DISTINCT FROM r.delivered_budget THEN 'changed' END AS status
      FROM t FULL JOIN r ON t.area_id = r.area_id AND t.month_num = r.month_num)
SELECT area_id, month_num, table_budget, delivered_budget,
       CAST(delivered_budget - table_budget AS DECIMAL(26,2)) AS difference, status FROM j WHERE status IS NOT NULL"""

