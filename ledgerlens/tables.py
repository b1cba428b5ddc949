"""Declared schemas of the finance tables and how to read them.

The raw tables keep dates and amounts as text on purpose, so no row is lost at
load time; the cleaning jobs turn them into typed columns. Schemas are given
explicitly so that no job depends on schema inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerlens.sources import contracts
from ledgerlens.sources.contracts import text_limits


def _strings(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType()) for n in names]


EXPENSE_TEXT_COLUMNS = (
    "date_text", "area_id", "area_label", "cost_center",
    "expense_type", "vendor", "amount_text", "approver",
)

EXPENSES_RAW = T.StructType([T.StructField("expense_id", T.LongType()), *_strings(*EXPENSE_TEXT_COLUMNS)])

AREAS = T.StructType(_strings("area_id", "area_name", "manager", "main_cost_center", "division", "active"))

BUDGET = T.StructType([
    *_strings("area_id", "area_name", "month_name"),
    T.StructField("month_num", T.IntegerType()),
    T.StructField("budget_amount", T.DoubleType()),
    T.StructField("currency", T.StringType()),
])

BUDGET_BACKFILL = T.StructType([*BUDGET.fields, T.StructField("requested_at", T.TimestampType())])

BUDGET_YEARS = T.StructType([*BUDGET.fields, T.StructField("budget_year", T.IntegerType())])

EXTRACT_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

SCHEMAS = {
    "expenses_raw": EXPENSES_RAW,
    "areas": AREAS,
    "budget": BUDGET,
    "budget_backfill": BUDGET_BACKFILL,
    "budget_years": BUDGET_YEARS,
    "extract_lines": EXTRACT_LINES,
}

# Declared text limits, in characters, of each table's columns.
EXPENSE_TEXT_LIMITS = text_limits(contracts.EXPENSES)
AREA_TEXT_LIMITS = text_limits(contracts.AREAS)
BUDGET_TEXT_LIMITS = text_limits(contracts.BUDGET)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of a folder holding ``<name>.parquet`` per table, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
