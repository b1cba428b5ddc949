"""Budgets in force and catalogue versions, on the sample tables and over several made-up deliveries."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens import jobs
from ledgerlens.operators import history as H
from ledgerlens.operators.cleaning import with_parsed_values
from ledgerlens.sources.extracts import AREA_FIELDS, AREA_FILE, BUDGET_FILE
from ledgerlens.tables import AREAS, BUDGET, EXPENSES_RAW, EXTRACT_LINES
from oracle import assert_same


@pytest.mark.parametrize("name", ["sf001", "odd"])
def test_against_sql(spark, request, name):
    root = request.getfixturevalue(name)
    assert assert_same(jobs.daily_budget_control(spark, root), H.DAILY_BUDGET_CONTROL_SQL, root) > 100
    assert assert_same(jobs.catalog_history(spark, root), H.CATALOG_HISTORY_SQL, root) > 10


def moment(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, 3, day, hour, tzinfo=dt.timezone.utc)


def delivery(name: str, received: dt.datetime, *rows: str) -> list[tuple]:
    return [(name, received, i + 1, line) for i, line in enumerate(("header", *rows))]


def test_a_revised_budget_changes_only_later_days(spark):
    """Made-up spend of one area, with two revisions on one day and one without good lines."""
    raw = [(i, f"2024-03-{day:02}", area, None, None, None, None, amount, None) for i, (day, area, amount) in enumerate([
        (1, "A1", "60"), (4, "A1", "60"), (5, "A1", "n/a"), (9, "A1", "1"), (4, None, "5"), (4, "A2", "5"), (31, "A1", "1"),
    ])]
    budget = spark.createDataFrame([("A1", None, None, 3, 100.0, "MXN"), ("A1", None, None, 3, None, "MXN")], BUDGET)
    lines = [
        *delivery(BUDGET_FILE, moment(4, 1), "A1,,,3,1,MXN"),
        *delivery(BUDGET_FILE, moment(4, 23), "A1,,,3,100,MXN", "A1,,,3,50,MXN", "A2,,,4,7,MXN"),
        *delivery(BUDGET_FILE, moment(9), "short"),
    ]
    spend = with_parsed_values(spark.createDataFrame(raw, EXPENSES_RAW))
    for upto in range(len(lines) + 1):
        table = spark.createDataFrame(lines[:upto], EXTRACT_LINES)
        found = {(r.area_id, r.expense_date.day): tuple(r)[2:] for r in H.daily_budget_control(spend, budget, table, 2024).collect()}
        assert found["A1", 1] == (60, 60, 100, False)
        if upto == len(lines):
            assert found["A1", 4] == (60, 120, 150, False)
            assert found["A1", 5] == (0, 120, 150, False)
            assert found["A1", 9] == (1, 121, None, None) and found["A1", 31][1:] == (Decimal(122), None, None)
            assert found[None, 4] == found["A2", 4] == (5, 5, None, None)


def test_catalogues_of_past_days(spark, tmp_path):
    """Rows leave and return; a repeated delivery adds nothing, whether merged at once or one by one."""
    row = lambda area, manager: f"{area},Name,{manager},CC,Div,1"
    areas = spark.createDataFrame([tuple(text.split(",")) for text in (row("A1", "M"), row("A1", "M"), row("A2", "M"))], AREAS)
    contents = [
        (row("A1", "M"), row("A2", "N")), (row("A1", "M"), row("A2", "N")), (row("A2", "M"), "A3,,,,,"), ("short",), (row("A1", "M"),),
    ]
    lines = [delivery(AREA_FILE, moment(2 + i), *rows) for i, rows in enumerate(contents)]
    table = lambda count: spark.createDataFrame([line for own in lines[:count] for line in own], EXTRACT_LINES)
    at_once = sorted(map(repr, H.update_catalog_history(areas, table(5), str(tmp_path / "once")).collect()))
    for count in (0, 1, 1, 2, 3, 4, 5, 5):
        history = H.update_catalog_history(areas, table(count), str(tmp_path / "steps"))
    assert sorted(map(repr, history.collect())) == at_once
    assert len(list((tmp_path / "steps" / "history").iterdir())) == 6
    assert history.where("area_id = 'A1'").count() == 2
    assert history.where("area_id = 'A2' and manager = 'N'").select(F.dayofmonth("valid_from"), F.dayofmonth("valid_to")).collect() == [(2, 4)]
    for day, wanted in ((1, {("A1", "M"), ("A2", "M")}), (3, {("A1", "M"), ("A2", "N")}), (4, {("A2", "M"), ("A3", None)}), (5, set()), (9, {("A1", "M")})):
        own = H.catalog_on(history, F.lit(moment(day, 12)))
        assert own.columns == list(AREA_FIELDS) and {(r.area_id, r.manager) for r in own.collect()} == wanted
    late = [*table(5).collect(), *delivery(AREA_FILE, moment(1), row("A9", "M"))]
    again = H.update_catalog_history(areas, spark.createDataFrame(late, EXTRACT_LINES), str(tmp_path / "steps"))
    assert {(r.area_id, r.manager) for r in H.catalog_on(again, F.lit(moment(1, 12))).collect()} == {("A9", "M")}
