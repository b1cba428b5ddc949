"""Rebuilding everything from the delivered files: load, clean, complete the budget, publish the report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators import variance as V
from ledgerlens.operators.cleaning import write_clean_expenses
from ledgerlens.sources import extracts as X
from ledgerlens.sources.sinks import BACKFILL_BUDGET_SQL, backfill_budget, replace_table, snapshot, write_table


def latest_deliveries(lines: DataFrame) -> DataFrame:
    """The lines of each file's latest delivery, which counts even if all its lines are bad."""
    newest = lines.groupBy("file_name").agg(F.max("received_at").alias("received_at"))
    return lines.join(newest, ["file_name", "received_at"], "left_semi")


def rebuild_from_deliveries(lines: DataFrame, backfill: DataFrame, target: str, name: str) -> DataFrame:
    """Build all tables under the new folder ``target`` and publish the quarterly variance as ``name``.

    Writes, in order: the loaded expense, area and budget lines, each with its quarantine; loaded and
    rejected counts per delivery; a backup of the raw expenses; the clean expenses; the completed
    budget. A kind of file that never came gives an empty table.
    """
    current = latest_deliveries(lines)
    loads = {
        "expense_lines": (X.classify_expense_lines(current), X.EXPENSE_FIELDS),
        "area_lines": (X.classify_area_lines(current), X.AREA_FIELDS),
        "budget_lines": (X.classify_budget_lines(current), X.BUDGET_FIELDS),
    }
    tables, counts = [], []
    for folder, (classified, fields) in loads.items():
        loaded, quarantine = X.load_with_quarantine(classified, fields, f"{target}/{folder}")
        tables.append(loaded.select(*fields))
        counts.append(X.delivery_counts(loaded, quarantine))
    write_table(counts[0].unionByName(counts[1]).unionByName(counts[2]), f"{target}/load_counts")

    expenses, areas, budget = tables
    backup = snapshot(expenses, f"{target}/expenses_raw_backup")
    clean = write_clean_expenses(backup, f"{target}/expenses")
    completed = write_table(backfill_budget(budget, backfill), f"{target}/budget")
    report = V.quarterly_variance(V.actuals_by_quarter(clean), V.budget_by_quarter(completed), areas)
    return replace_table(report, name, target)


# --- the same results restated in DuckDB SQL, for tests --------------------------------


def _latest(load_sql: str) -> str:
    newest = "(SELECT file_name, max(received_at) AS received_at FROM extract_lines GROUP BY file_name)"
    return f"SELECT l.* FROM ({load_sql}) l JOIN {newest} n ON l.file_name = n.file_name AND l.received_at = n.received_at"


# The loaded tables take the names of the current ones, which the report then reads.
REBUILD_FROM_DELIVERIES_SQL = V.report_sql(
    budget_table="filled",
    prelude=f"expenses_raw AS ({_latest(X.LOAD_EXPENSE_EXTRACT_SQL)}), areas AS ({_latest(X.LOAD_AREA_EXTRACT_SQL)}), "
    f"budget AS ({_latest(X.LOAD_BUDGET_EXTRACT_SQL)}), filled AS ({BACKFILL_BUDGET_SQL})",
)
