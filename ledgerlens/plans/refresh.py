"""End-to-end refresh of the quarterly variance report, resumable after a stop.

Steps, each writing one folder under the state folder:

1. back up the raw expenses (and keep the budget as it was),
2. write the clean expense table,
3. write the budget with missing cells backfilled from requests,
4. publish the quarterly variance over the clean spend and backfilled budget, written and named in the catalog, so
   that other sessions, such as a dashboard's, read it.

A step with an attempt that carries Spark's ``_SUCCESS`` marker is done and is
skipped on a rerun; a step stopped half-way is redone from its inputs as a new
attempt, and what the stopped one left stays unread. Steps 2-4 read the outputs of earlier steps, never the
live tables, so a rerun sees the same inputs and adds no budget row twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import variance as V
from ledgerlens.operators.cleaning import write_clean_expenses
from ledgerlens.session import child_names, is_complete
from ledgerlens.sources.sinks import BACKFILL_BUDGET_SQL, backfill_budget, replace_table, write_table


def finished_attempt(spark: SparkSession, folder: str) -> str | None:
    """The finished attempt of a step, None if there is none."""
    attempts = (f"{folder}/{name}" for name in sorted(child_names(spark, folder)))
    return next((attempt for attempt in attempts if is_complete(spark, attempt)), None)


def run_step(spark: SparkSession, folder: str, write: Callable[[str], DataFrame]) -> DataFrame:
    """The table that ``write`` puts into the new folder it is given, or the one that an earlier run finished."""
    done = finished_attempt(spark, folder)
    return spark.read.parquet(done) if done else write(f"{folder}/attempt-{uuid.uuid4().hex}")


def refresh_variance_report(
    raw: DataFrame,
    budget: DataFrame,
    backfill: DataFrame,
    areas: DataFrame,
    state: str,
    view_name: str = "quarterly_variance",
) -> DataFrame:
    """Run or resume the refresh under ``state`` and return the published report."""
    spark = raw.sparkSession
    backup = run_step(spark, f"{state}/expenses_raw_backup", partial(write_table, raw))
    clean = run_step(spark, f"{state}/expenses", partial(write_clean_expenses, backup))
    budget_in = run_step(spark, f"{state}/budget_before", partial(write_table, budget))
    filled = run_step(spark, f"{state}/budget", partial(write_table, backfill_budget(budget_in, backfill)))
    report = V.quarterly_variance(V.actuals_by_quarter(clean), V.budget_by_quarter(filled), areas)
    return replace_table(report, view_name, f"{state}/published")


# --- the same results restated in DuckDB SQL, for tests --------------------------------

REFRESH_VARIANCE_REPORT_SQL = V.report_sql(budget_table="filled", prelude=f"filled AS ({BACKFILL_BUDGET_SQL})")
