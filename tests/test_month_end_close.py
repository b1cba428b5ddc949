"""Closing months: against SQL on the sample tables, and step by step with stops in between."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerlens import jobs
from ledgerlens.streaming import closing as C
from ledgerlens.streaming.ingest import delivery_stream, run_to_end
from ledgerlens.tables import EXTRACT_LINES
from oracle import assert_same


@pytest.mark.parametrize("name", ["sf001", "odd"])
def test_against_sql(spark, request, name):
    root = request.getfixturevalue(name)
    assert assert_same(jobs.month_end_close(spark, root), C.MONTH_END_CLOSE_SQL, root) > 10


def test_issued_figures_stay_and_restarts_count_once(spark, tmp_path):
    """Made-up deliveries, one stop after each; the third repeats the first."""
    received = [dt.datetime(2024, *moment, tzinfo=dt.timezone.utc) for moment in ((1, 20), (2, 10, 23, 59), (2, 11), (2, 12), (3, 30))]
    line = lambda day, area, amount: f"1,{day},{area},x,cc,t,v,{amount},ap"
    contents = [
        ("a", [line("2024-01-05", "A1", "10"), line("2024-02-05", "A1", "7"), line("n/a", "A1", "7")]),
        ("b", [line("2024-01-31", "A1", "n/a"), line("2024-01-31", "", "1")]),
        ("a", [line("2024-01-05", "A1", "10"), line("2024-02-05", "A1", "7")]),
        ("c", [line("2024-01-31", "A1", "100"), line("2024-01-30", "A2", "n/a")]),
        ("d", [line("2024-02-01", "A1", "1")]),
    ]
    steps = []
    for moment, (name, rows) in zip(received, contents):
        lines = [(f"expenses/{name}.csv", moment, i + 1, text) for i, text in enumerate(["header", *rows])]
        spark.createDataFrame(lines, EXTRACT_LINES).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        for _ in range(2):
            stream = delivery_stream(spark, str(tmp_path / "in"))
            run_to_end(C.stream_month_end_close(stream, str(tmp_path / "out"), str(tmp_path / "checkpoint")))
        steps.append({tuple(row)[:3]: tuple(row)[3:] for row in C.closed_months(spark, str(tmp_path / "out")).collect()})
    january = {("A1", 2024, 1): (2, 10, 0, None), (None, 2024, 1): (1, 1, 0, None)}
    assert steps[:3] == [{}, {}, january]
    assert steps[3] == january | {("A1", 2024, 1): (2, 10, 1, 100), ("A2", 2024, 1): (0, None, 1, None)}
    assert steps[4] == steps[3] | {("A1", 2024, 2): (1, 7, 1, 1)}
    issued = [row for batch in (tmp_path / "out" / "closed").iterdir() for row in spark.read.parquet(str(batch)).collect()]
    assert len(issued) == 3
