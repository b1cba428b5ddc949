"""Cleaning jobs for raw expenses.

Every cleaner keeps the row count: it adds or rewrites a column and never drops
a row. The column cleaners are projections that fuse into one stage; only the
surrogate key needs a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import (
    PENDING_APPROVAL,
    UNCLASSIFIED_TYPE,
    UNKNOWN_COST_CENTER,
    fill_blank,
    fill_null,
    parse_expense_date,
    parse_money,
    replace_sentinels,
)
from ledgerlens.functions.sql import AMOUNT, EXPENSE_DATE, percent_sql
from ledgerlens.operators.keys import assign_gapless_keys
from ledgerlens.session import new_run_dir, remove_folder
from ledgerlens.sources.sinks import write_table

CLEAN_COLUMNS = (
    "expense_key", "source_expense_id", "date_text", "expense_date", "area_id", "area_label",
    "cost_center", "expense_type", "vendor", "amount_text", "amount", "approver",
)


def clean_amounts(df: DataFrame, src: str = "amount_text", dst: str = "amount") -> DataFrame:
    """Adds ``dst``, the money in ``src`` as decimal(15,2); the raw text stays."""
    return df.withColumn(dst, parse_money(F.col(src)))


def clean_dates(df: DataFrame, src: str = "date_text", dst: str = "expense_date") -> DataFrame:
    """Adds ``dst``, the first real date among the accepted formats of ``src``."""
    return df.withColumn(dst, parse_expense_date(F.col(src)))


def fill_cost_center(df: DataFrame, col: str = "cost_center", label: str = UNKNOWN_COST_CENTER) -> DataFrame:
    """NULL or space-only cost centres become ``label``; others stay untrimmed."""
    return df.withColumn(col, fill_blank(F.col(col), label))


def fill_expense_type(df: DataFrame, col: str = "expense_type", label: str = UNCLASSIFIED_TYPE) -> DataFrame:
    """NULL expense types become ``label``; blanks stay as they are."""
    return df.withColumn(col, fill_null(F.col(col), label))


def standardize_approver(df: DataFrame, col: str = "approver", label: str = PENDING_APPROVAL) -> DataFrame:
    """NULL or exactly ``Pending`` approvers become ``label``."""
    return df.withColumn(col, replace_sentinels(F.col(col), label))


def with_clean_values(raw: DataFrame) -> DataFrame:
    """Raw expenses with parsed amount and date and the three fills applied."""
    return (
        raw.transform(clean_amounts)
        .transform(clean_dates)
        .transform(fill_cost_center)
        .transform(fill_expense_type)
        .transform(standardize_approver)
    )


def with_parsed_values(raw: DataFrame) -> DataFrame:
    """Raw expenses with parsed ``amount`` and ``expense_date``; text left as is."""
    return raw.transform(clean_amounts).transform(clean_dates)


def clean_expenses(
    raw: DataFrame, num_partitions: int | None = None, tiebreak: str | None = None, stage: str | None = None
) -> DataFrame:
    """The 12-column clean expense table, numbered 1..N by a new ``expense_key``.

    Keys follow the source id, then the clean date (NULL last), then the other
    output columns (NULL last); rows equal in all of them are interchangeable.
    ``tiebreak`` names a column of ``raw`` that orders such equal rows
    deterministically (a row's file and position, say), so that many copies of
    one row can still spread over several ranges; it is not output. ``stage`` is
    where the sorted rows are kept until the result is written.
    """
    cleaned = with_clean_values(raw).withColumnRenamed("expense_id", "source_expense_id")
    order = [
        F.col(c).asc_nulls_last()
        for c in (
            "source_expense_id", "expense_date", "date_text", "area_id", "area_label",
            "cost_center", "expense_type", "vendor", "amount_text", "approver",
        )
    ]
    if tiebreak:
        order.append(F.col(tiebreak).asc())
    keyed = assign_gapless_keys(cleaned, order, "expense_key", num_partitions, stage)
    return keyed.select(*CLEAN_COLUMNS)


def with_row_position(scan: DataFrame, name: str = "_row") -> DataFrame:
    """A Parquet scan with each row's file and row index, stable across re-reads."""
    return scan.select("*", F.struct(F.col("_metadata.file_path"), F.col("_metadata.row_index")).alias(name))


def from_keyed_rows(
    scan: DataFrame, key: Callable[..., DataFrame], finish: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """What ``finish`` writes from the rows of a Parquet scan that ``key`` numbers; their sorted copy is removed then."""
    stage = new_run_dir(scan.sparkSession, "stage")
    result = finish(key(with_row_position(scan), tiebreak="_row", stage=stage))
    remove_folder(scan.sparkSession, stage)
    return result


def write_clean_expenses(scan: DataFrame, target: str) -> DataFrame:
    """The clean table of a Parquet scan, written to the new folder ``target``; nothing else is left behind."""
    return from_keyed_rows(scan, clean_expenses, lambda clean: write_table(clean, target))


def assign_expense_keys(
    raw: DataFrame, num_partitions: int | None = None, tiebreak: str | None = None, stage: str | None = None
) -> DataFrame:
    """Raw expenses numbered 1..N by id, clean date, then the raw text columns.

    ``tiebreak`` names a column that tells copies of one row apart, so that they spread over key ranges.
    """
    dated = clean_dates(raw).withColumnRenamed("expense_id", "source_expense_id")
    order = [
        F.col(c).asc_nulls_last()
        for c in (
            "source_expense_id", "expense_date", "date_text", "area_id", "area_label",
            "cost_center", "expense_type", "vendor", "amount_text", "approver", *([tiebreak] if tiebreak else []),
        )
    ]
    keyed = assign_gapless_keys(dated, order, "expense_key", num_partitions, stage)
    return keyed.select(
        "expense_key", "source_expense_id", "expense_date", "date_text", "area_id", "area_label",
        "cost_center", "expense_type", "vendor", "amount_text", "approver",
    )


# --- the same results restated in DuckDB SQL, for tests --------------------------------

_CC_FILLED = "CASE WHEN cost_center IS NULL OR regexp_full_match(cost_center, ' *') THEN '9999-Desconocido' ELSE cost_center END"
_TYPE_FILLED = "coalesce(expense_type, 'Sin Clasificar')"
_APPROVER_FILLED = "CASE WHEN approver IS NULL OR approver = 'Pending' THEN 'Pendiente de Aprobación' ELSE approver END"

CLEAN_AMOUNTS_SQL = f"SELECT expense_id, amount_text, {AMOUNT} AS amount FROM expenses_raw"

CLEAN_DATES_SQL = f"SELECT expense_id, date_text, {EXPENSE_DATE} AS expense_date FROM expenses_raw"

FILL_COST_CENTER_SQL = f"SELECT expense_id, {_CC_FILLED} AS cost_center FROM expenses_raw"

FILL_EXPENSE_TYPE_SQL = f"SELECT expense_id, {_TYPE_FILLED} AS expense_type FROM expenses_raw"

STANDARDIZE_APPROVER_SQL = f"SELECT expense_id, {_APPROVER_FILLED} AS approver FROM expenses_raw"

_KEY_ORDER = (
    "expense_id, expense_date NULLS LAST, date_text NULLS LAST, area_id NULLS LAST, area_label NULLS LAST, "
    "cost_center NULLS LAST, expense_type NULLS LAST, vendor NULLS LAST, amount_text NULLS LAST, approver NULLS LAST"
)

ASSIGN_EXPENSE_KEYS_SQL = f"""WITH d AS (SELECT *, {EXPENSE_DATE} AS expense_date FROM expenses_raw)
SELECT CAST(row_number() OVER (ORDER BY {_KEY_ORDER}) AS BIGINT) AS expense_key, expense_id AS source_expense_id,
  expense_date, date_text, area_id, area_label, cost_center, expense_type, vendor, amount_text, approver FROM d"""

CLEAN_EXPENSES_SQL = f"""WITH c AS (SELECT expense_id, date_text, {EXPENSE_DATE} AS expense_date, area_id, area_label,
  {_CC_FILLED} AS cost_center, {_TYPE_FILLED} AS expense_type, vendor, amount_text, {AMOUNT} AS amount,
  {_APPROVER_FILLED} AS approver FROM expenses_raw)
SELECT CAST(row_number() OVER (ORDER BY {_KEY_ORDER}) AS BIGINT) AS expense_key, expense_id AS source_expense_id,
  date_text, expense_date, area_id, area_label, cost_center, expense_type, vendor, amount_text, amount, approver FROM c"""

EXPENSE_KEY_UNIQUENESS_SQL = """SELECT CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) AS BIGINT) AS distinct_keys
FROM expenses_raw"""

CLEAN_PROFILE_SQL = f"""WITH c AS (SELECT {AMOUNT} AS amount, {EXPENSE_DATE} AS expense_date FROM expenses_raw)
SELECT CAST(count(*) AS BIGINT) AS total_rows, CAST(count_if(amount IS NULL) AS BIGINT) AS null_amount,
  CAST(count_if(expense_date IS NULL) AS BIGINT) AS null_date, CAST(0 AS BIGINT) AS null_cost_center,
  CAST(0 AS BIGINT) AS null_expense_type, CAST(count_if(amount < 0) AS BIGINT) AS negative_amounts,
  CAST(count(*) AS BIGINT) AS distinct_keys, min(amount) AS amount_min, max(amount) AS amount_max,
  CAST({percent_sql('sum(amount)', 'count(amount) * 100')} AS DECIMAL(19,2)) AS amount_mean FROM c"""
