"""Incremental loading, the resumable refresh and the streaming jobs.

Each is checked against their DuckDB restatement for its final result, and against a
stop part-way through followed by a restart.
"""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerlens import jobs
from ledgerlens.plans import refresh as R
from ledgerlens.sources import incremental as INC
from ledgerlens.sources import sinks as S
from ledgerlens.streaming import ingest as ST
from ledgerlens.tables import read_table
from oracle import assert_same

CASES = [
    ("backfill_budget", S.BACKFILL_BUDGET_SQL),
    ("incremental_expense_load", INC.INCREMENTAL_EXPENSE_LOAD_SQL),
    ("refresh_variance_report", R.REFRESH_VARIANCE_REPORT_SQL),
    ("stream_expense_ingest", ST.STREAM_EXPENSE_INGEST_SQL),
    ("stream_quarterly_actuals", ST.STREAM_QUARTERLY_ACTUALS_SQL),
    ("stream_variance_refresh", ST.STREAM_VARIANCE_REFRESH_SQL),
    ("late_delivery_report", ST.LATE_DELIVERY_REPORT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_final_result_matches_sql(spark, request, folder, name, sql):
    root = request.getfixturevalue(folder)
    assert_same(getattr(jobs, name)(spark, root), sql, root)


def _scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_incremental_load_restarts_after_a_stop(spark, odd):
    lines = read_table(spark, odd, "extract_lines")
    state = _scratch()
    assert INC.apply_next_batch(lines, state, max_deliveries=1) == 1
    # A stop after the rows of the next batch were written but before its log entry.
    batch = len(INC._committed(spark, state))
    assert INC.apply_next_batch(lines, state, max_deliveries=1) == 1
    os.remove(os.path.join(state, "deliveries", f"batch={batch}", "_SUCCESS"))
    result = INC.incremental_expense_load(lines, state, max_deliveries=1)
    assert_same(result, INC.INCREMENTAL_EXPENSE_LOAD_SQL, odd)
    again = INC.incremental_expense_load(lines, state, max_deliveries=1)
    assert_same(again, INC.INCREMENTAL_EXPENSE_LOAD_SQL, odd)


def test_refresh_resumes_and_adds_no_budget_row_twice(spark, odd):
    state = _scratch()
    args = (
        read_table(spark, odd, "expenses_raw"), read_table(spark, odd, "budget"),
        read_table(spark, odd, "budget_backfill"), read_table(spark, odd, "areas"),
    )
    R.refresh_variance_report(*args, state)
    budget_rows = spark.read.parquet(f"{state}/budget/*").count()
    # A stop half-way through writing the clean table: its marker is missing.
    [stopped] = os.listdir(f"{state}/expenses")
    os.remove(f"{state}/expenses/{stopped}/_SUCCESS")
    report = R.refresh_variance_report(*args, state)
    assert spark.read.parquet(f"{state}/budget/*").count() == budget_rows
    assert len(os.listdir(f"{state}/expenses")) == 2 and len(os.listdir(f"{state}/expenses_raw_backup")) == 1
    assert_same(report, R.REFRESH_VARIANCE_REPORT_SQL, odd)


def _land_deliveries(spark, root, landing):
    """Writes each delivery of the table as its own file, in arrival order."""
    lines = read_table(spark, root, "extract_lines")
    times = [r.received_at for r in lines.select("received_at").distinct().orderBy("received_at").collect()]
    for i, t in enumerate(times):
        lines.filter(F.col("received_at") == F.lit(t)).coalesce(1).write.parquet(f"{landing}/part-{i:05d}")
    return len(times)


def test_stream_ingest_survives_a_restart(spark, odd, monkeypatch):
    # Fold the claimed-file folders every two batches so that compaction is exercised too.
    monkeypatch.setattr(ST, "COMPACT_EVERY", 2)
    run = _scratch()
    landing = f"{run}/landing"
    count = _land_deliveries(spark, odd, landing)
    stream = ST.delivery_stream(spark, f"{landing}/*", max_files_per_trigger=1)
    target, checkpoint = f"{run}/expenses", f"{run}/checkpoint"
    ST.run_to_end(ST.stream_expense_ingest(stream, target, checkpoint))
    # Simulate a replay of the last micro-batch: forget that it was committed.
    commits = sorted(os.listdir(f"{checkpoint}/commits"), key=lambda n: int(n) if n.isdigit() else -1)
    last = [n for n in commits if n.isdigit()][-1]
    for name in (last, f".{last}.crc"):
        if os.path.exists(f"{checkpoint}/commits/{name}"):
            os.remove(f"{checkpoint}/commits/{name}")
    ST.run_to_end(ST.stream_expense_ingest(stream, target, checkpoint))
    assert count > 1
    assert_same(ST.ingested_expenses(spark, target), ST.STREAM_EXPENSE_INGEST_SQL, odd)


def test_stream_actuals_survive_a_restart(spark, odd):
    run = _scratch()
    landing = f"{run}/landing"
    _land_deliveries(spark, odd, landing)
    stream = ST.delivery_stream(spark, f"{landing}/*", max_files_per_trigger=1)
    target, checkpoint = f"{run}/actuals", f"{run}/checkpoint"
    ST.run_to_end(ST.stream_quarterly_actuals(stream, target, checkpoint))
    ST.run_to_end(ST.stream_quarterly_actuals(stream, target, checkpoint))
    assert_same(ST.latest_result(spark, target), ST.STREAM_QUARTERLY_ACTUALS_SQL, odd)
    shutil.rmtree(run)
