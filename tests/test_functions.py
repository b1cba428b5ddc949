"""Edge cases of the column rules and small operators, on rows built by the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions import (
    fill_blank,
    fill_null,
    parse_expense_date,
    parse_money,
    parse_short_year_date,
    percent_of,
    replace_sentinels,
)
from ledgerlens.operators import variance as V
from ledgerlens.operators.cleaning import clean_expenses
from ledgerlens.sources.sinks import backfill_budget
from ledgerlens.tables import BUDGET, BUDGET_BACKFILL, EXPENSES_RAW


def _one(spark, expr, values, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


@pytest.mark.parametrize(
    "text,amount",
    [
        ("$1,234.56", Decimal("1234.56")), ("-$5.00", Decimal("-5.00")), ("$-5.00", Decimal("-5.00")),
        ("1.005", Decimal("1.01")), (" $ 12 ", Decimal("12.00")), ("12.", Decimal("12.00")), (".5", Decimal("0.50")),
        ("N/D", None), ("$", None), ("(12)", None), ("NaN", None), ("12d", None), ("1,234.56 MXN", None),
        ("10000000000000", None), ("9999999999999.995", None), (None, None),
    ],
)
def test_parse_money(spark, text, amount):
    assert _one(spark, parse_money, [text]) == [amount]


@pytest.mark.parametrize(
    "text,date",
    [
        ("2024-03-05", dt.date(2024, 3, 5)), ("5/3/2024", dt.date(2024, 3, 5)), ("05/03/2024", dt.date(2024, 3, 5)),
        ("05/Mar/2024", dt.date(2024, 3, 5)), ("2024-3-5", dt.date(2024, 3, 5)),
        ("15/Ene/2024", dt.date(2024, 1, 15)), ("15/Abr/2024", dt.date(2024, 4, 15)),
        ("15/Ago/2024", dt.date(2024, 8, 15)), ("15/Dic/2024", dt.date(2024, 12, 15)),
        ("15/Dec/2023", dt.date(2023, 12, 15)), ("29/02/2024", dt.date(2024, 2, 29)),
        ("31/02/2024", None), ("5/3/24", None), ("01-Jun-24", None), ("15/ene/2024", None), ("123/4/2024", None),
        ("2024-03-05T10:22:00", None), ("n/a", None), ("0000-01-01", None), (" 2024-03-05", None), (None, None),
    ],
)
def test_parse_expense_date(spark, text, date):
    assert _one(spark, parse_expense_date, [text]) == [date]


@pytest.mark.parametrize(
    "text,date",
    [
        ("01-Jun-24", dt.date(2024, 6, 1)), ("1/6/24", dt.date(2024, 6, 1)), ("01-Jun-95", dt.date(1995, 6, 1)),
        ("01-JUN-68", dt.date(2068, 6, 1)), ("01-jun-69", dt.date(1969, 6, 1)),
        ("2024-06-01", None), ("01-Ene-24", None), ("31/02/24", None), ("1/6/2024", None), (None, None),
    ],
)
def test_parse_short_year_date(spark, text, date):
    assert _one(spark, parse_short_year_date, [text]) == [date]


def test_fills(spark):
    values = [None, "", "  ", "\t", " x ", "Pending", "pending", "Pending "]
    assert _one(spark, lambda c: fill_blank(c, "U"), values) == ["U", "U", "U", "\t", " x ", "Pending", "pending", "Pending "]
    assert _one(spark, lambda c: fill_null(c, "U"), values) == ["U", "", "  ", "\t", " x ", "Pending", "pending", "Pending "]
    assert _one(spark, lambda c: replace_sentinels(c, "P"), values) == ["P", "", "  ", "\t", " x ", "P", "pending", "Pending "]


def test_percent_rounds_half_up_exactly(spark):
    rows = [(Decimal("20.00"), Decimal("100.00")), (Decimal("1.00"), Decimal("0.00")), (Decimal("-1.00"), Decimal("8.00")),
            (Decimal("1.00"), Decimal("3.00")), (Decimal("1.00"), None), (Decimal("0.005"), Decimal("1.00"))]
    df = spark.createDataFrame(rows, "a decimal(26,2), b decimal(25,2)")
    got = [r[0] for r in df.select(percent_of(F.col("a"), F.col("b"))).collect()]
    assert got == [20.0, None, -12.5, 33.33, None, 1.0]


def _spend(spark, rows):
    df = spark.createDataFrame(rows, "area_id string, expense_date date, expense_type string, amount decimal(15,2)")
    return df


def _budget(spark, rows):
    return spark.createDataFrame(rows, BUDGET)


def _areas(spark, rows):
    return spark.createDataFrame([(a, n, None, None, d, None) for a, n, d in rows], "area_id string, area_name string, manager string, main_cost_center string, division string, active string")


def test_variance_edges(spark):
    spend = _spend(spark, [
        ("A01", dt.date(2024, 1, 5), "Software", Decimal("120.00")),
        ("A02", dt.date(2024, 1, 5), "Software", Decimal("50.00")),
        ("A03", dt.date(2024, 1, 5), "Software", Decimal("10.00")),
    ])
    budget = _budget(spark, [
        ("A01", "x", "Enero", 1, 100.0, "MXN"), ("A02", "y", "Enero", 1, 0.0, "MXN"), ("A04", "z", "Enero", 1, 9.0, "MXN"),
    ])
    areas = _areas(spark, [("A01", "Uno", "D1"), ("A02", "Dos", "D1"), ("A03", "Tres", "D2"), ("A04", "Cuatro", "D2")])
    report = V.quarterly_variance(V.actuals_by_quarter(spend), V.budget_by_quarter(budget), areas)
    got = {r.area_name: (r.variance, r.variance_pct) for r in report.collect()}
    assert got == {"Uno": (Decimal("20.00"), 20.0), "Dos": (Decimal("50.00"), None)}


def test_top_overruns_has_no_overspend_filter(spark):
    spend = _spend(spark, [("A01", dt.date(2024, m, 1), "T", Decimal("1.00")) for m in (1, 4, 7, 10)])
    budget = _budget(spark, [("A01", "x", "m", m, 100.0, "MXN") for m in range(1, 13)])
    areas = _areas(spark, [("A01", "Uno", "D1"), ("A01", "Uno bis", "D1")])
    report = V.quarterly_variance(V.actuals_by_quarter(spend), V.budget_by_quarter(budget), areas)
    top = V.top_overruns(report).collect()
    assert len(top) == 5 and all(r.variance < 0 for r in top)


def test_monthly_status_per_type_and_per_area(spark):
    spend = _spend(spark, [
        ("A01", dt.date(2024, 2, 1), "Software", Decimal("60.00")),
        ("A01", dt.date(2024, 2, 9), "Fletes", Decimal("60.00")),
        ("A01", dt.date(2024, 3, 9), "Fletes", Decimal("100.00")),
    ])
    budget = _budget(spark, [("A01", "x", "Febrero", 2, 100.0, "MXN"), ("A01", "x", "Marzo", 3, None, "MXN")])
    areas = _areas(spark, [("A01", "Uno", "D1")])
    by_type = {(r.month_num, r.expense_type): r.status for r in V.monthly_status(spend, budget, areas).collect()}
    assert by_type == {(2, "Software"): "BAJO", (2, "Fletes"): "BAJO", (3, "Fletes"): "EN META"}
    by_area = {r.month_num: r.status for r in V.monthly_status(spend, budget, areas, by_type=False).collect()}
    assert by_area == {2: "SOBRE", 3: "EN META"}


def test_company_variance_flag(spark):
    spend = _spend(spark, [(None, dt.date(2024, 1, 1), "T", Decimal("100.00")), ("A9", dt.date(2024, 4, 1), "T", Decimal("5.00"))])
    budget = _budget(spark, [("A01", "x", "m", 1, 100.0, "MXN"), ("A01", "x", "m", 4, 1.0, "MXN")])
    got = {r.quarter: r.over_budget for r in V.company_variance(spend, budget).collect()}
    assert got == {1: "No", 2: "Sí"}


def test_backfill_is_idempotent(spark):
    budget = spark.createDataFrame([("A01", "x", "Enero", 1, 5.0, "MXN")], BUDGET)
    ts = dt.datetime(2024, 9, 2, 9, 0)
    requests = spark.createDataFrame([
        ("A04", "y", "Agosto", 8, 10.0, "MXN", ts), ("A04", "y", "Agosto", 8, 20.0, "MXN", ts + dt.timedelta(days=1)),
        ("A01", "x", "Enero", 1, 99.0, "MXN", ts),
    ], BUDGET_BACKFILL)
    once = backfill_budget(budget, requests)
    twice = backfill_budget(once, requests)
    assert sorted(tuple(r) for r in once.collect()) == sorted(tuple(r) for r in twice.collect())
    assert {(r.area_id, r.budget_amount) for r in once.collect()} == {("A01", 5.0), ("A04", 20.0)}


def test_clean_keys_put_null_dates_last(spark):
    rows = [(7, "n/a", "A01", "x", None, None, "v", "$1.00", None), (7, "2024-01-01", "A01", "x", None, None, "v", "$1.00", None),
            (3, "2024-05-01", "A01", "x", None, None, "v", "$1.00", None)]
    clean = clean_expenses(spark.createDataFrame(rows, EXPENSES_RAW), num_partitions=3)
    got = [(r.expense_key, r.source_expense_id, r.date_text) for r in clean.orderBy("expense_key").collect()]
    assert got == [(1, 3, "2024-05-01"), (2, 7, "2024-01-01"), (3, 7, "n/a")]


def test_append_rows_with_a_key_is_idempotent(spark):
    from ledgerlens.sources.sinks import append_rows

    budget = spark.createDataFrame([("A01", "x", "Enero", 1, 5.0, "MXN")], BUDGET)
    cell = [("A04", "Compras", "Agosto", 8, 836594.11, "MXN")]
    once = append_rows(budget, cell, key=["area_id", "month_num"])
    twice = append_rows(once, cell, key=["area_id", "month_num"])
    assert once.count() == 2 and twice.count() == 2
    assert append_rows(budget, cell).count() == 2
