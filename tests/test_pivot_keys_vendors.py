"""Subtotals, key discovery and merged vendor counts against SQL or plain Python."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from ledgerlens import jobs
from ledgerlens.functions.sql import SPEND_CTE
from ledgerlens.operators import variance as V
from oracle import assert_same, duck


@pytest.mark.parametrize("name", ["sf001", "odd"])
def test_pivot_against_sql(spark, request, name):
    root = request.getfixturevalue(name)
    assert assert_same(jobs.spend_pivot(spark, root), V.SPEND_PIVOT_SQL, root) > 100


def test_pivot_tells_missing_areas_from_subtotals(spark):
    rows = [(None, "T", "2024-01-01", 5, "v"), (None, None, "2023-02-01", None, "v"), ("A", "T", None, 7, "w"), ("A", "T", "2024-05-01", 1, None)]
    spend = spark.createDataFrame(rows, "area_id string, expense_type string, day string, amount int, vendor string").selectExpr("*", "date(day) expense_date")
    found = {tuple(row)[:6]: tuple(row)[6:] for row in V.spend_pivot(spend).collect()}
    assert found[False, False, False, None, None, None] == (6, 3, 1)
    assert found[True, False, False, None, None, None] == (5, 2, 1)
    assert found[True, False, False, "A", None, None] == (1, 1, 0)
    assert found[False, True, True, None, V.UNCLASSIFIED_TYPE, 1] == (None, 1, 1)
    assert V.spend_pivot(spend.where("day is null")).count() == 0


def brute_keys(rows: list[tuple], names: list[str]) -> set[tuple]:
    rows = list(set(rows))
    sets = [own for size in range(len(names) + 1) for own in combinations(range(len(names)), size)]
    groups = {own: len({tuple(row[i] for i in own) for row in rows}) for own in sets}
    found = set()
    for column in (None, *range(len(names))):
        minimal = []
        for own in sets:
            if column in own or any(set(smaller) <= set(own) for smaller in minimal):
                continue
            if groups[own] == (len(rows) if column is None else groups[tuple(sorted({*own, column}))]):
                minimal.append(own)
        found |= {(", ".join(names[i] for i in own), None if column is None else names[column]) for own in minimal}
    return found


def test_keys_of_the_sample_tables(spark, odd):
    found = {tuple(row) for row in jobs.find_keys(spark, odd).collect()}
    for name in ("areas", "budget"):
        table = spark.read.parquet(f"{odd}/{name}.parquet")
        assert {row[1:] for row in found if row[0] == name} == brute_keys([tuple(row) for row in table.collect()], table.columns)
    raw = spark.read.parquet(f"{odd}/expenses_raw.parquet").distinct()
    for _, columns, determined in [row for row in found if row[0] == "expenses_raw"]:
        own = columns.split(", ")
        more = raw.columns if determined is None else [*own, determined]
        assert raw.select(own).distinct().count() == raw.select(more).distinct().count()


@pytest.mark.parametrize("name", ["sf001", "odd"])
def test_vendors_of_all_periods_are_close(spark, request, name):
    root = request.getfixturevalue(name)
    exact = duck(root).execute(f"""WITH {SPEND_CTE}, runs AS (
        SELECT f.range AS f, l.range AS l FROM range(1, 13) f JOIN range(1, 13) l ON f.range <= l.range)
        SELECT area_id, f, l, count(DISTINCT vendor) FROM spend JOIN runs ON month(expense_date) BETWEEN f AND l
        WHERE vendor IS NOT NULL AND year(expense_date) = 2024 GROUP BY ALL""").fetchall()
    found = {tuple(row)[:3]: row["vendors"] for row in jobs.vendors_in_period(spark, root).collect()}
    assert set(found) == {row[:3] for row in exact}
    assert all(abs(found[row[:3]] - row[3]) <= 0.05 * row[3] for row in exact)
