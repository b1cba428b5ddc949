"""Laws the jobs keep whatever the data: stable keys, idempotent fills, reconciling totals."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlens import jobs
from ledgerlens.functions import parse_money
from ledgerlens.operators import variance as V
from ledgerlens.operators.cleaning import clean_expenses, with_clean_values
from ledgerlens.tables import read_table

KEYED = ["expense_key", "source_expense_id", "date_text", "expense_date", "area_id", "area_label",
         "cost_center", "expense_type", "vendor", "amount_text", "amount", "approver"]


def test_keys_do_not_depend_on_partitioning(spark, odd):
    raw = read_table(spark, odd, "expenses_raw")
    results = []
    for parts, spread in ((1, 1), (5, 3), (16, 11)):
        clean = clean_expenses(raw.repartition(spread), num_partitions=parts)
        results.append({tuple(r) for r in clean.select(*KEYED).collect()})
    assert results[0] == results[1] == results[2]
    keys = sorted(r[0] for r in results[0])
    assert keys == list(range(1, raw.count() + 1))


def test_fills_are_idempotent(spark, odd):
    raw = read_table(spark, odd, "expenses_raw")
    once = with_clean_values(raw).select("expense_id", "cost_center", "expense_type", "approver")
    twice = with_clean_values(with_clean_values(raw).drop("amount", "expense_date")).select(
        "expense_id", "cost_center", "expense_type", "approver"
    )
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_control_total_gap_is_dropped_minus_repeated_spend(spark, sf001):
    spend = jobs._spend(spark, sf001)
    areas = jobs._areas(spark, sf001)
    budget_q = V.budget_by_quarter(jobs._budget(spark, sf001))
    gap = jobs.reconcile_totals(spark, sf001).first().difference
    dropped = V.unbudgeted_spend(spend, budget_q, areas).agg(F.sum("actual")).first()[0] or 0
    copies = areas.groupBy("area_id").count().filter("count > 1")
    report = V.quarterly_variance(V.actuals_by_quarter(spend), budget_q, areas)
    kept = V.actuals_by_quarter(spend).join(budget_q, ["area_id", "quarter"], "left_semi")
    repeated = (
        kept.join(copies, "area_id").agg(F.sum(F.col("actual") * (F.col("count") - 1))).first()[0] or 0
    )
    assert report.count() > 0
    assert gap == dropped - repeated


def _plain_money(text):
    """Plain-Python restatement of the money rule, for comparison."""
    if text is None:
        return None
    rest = text.replace("$", "").replace(",", "").strip(" ")
    if not re.fullmatch(r"-?([0-9]+\.?[0-9]*|\.[0-9]+)", rest):
        return None
    try:
        value = Decimal(rest).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return value if abs(value) < Decimal("10000000000000") else None


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="$,.-0123456789 N/D", max_size=16), min_size=1, max_size=40))
def test_money_rule_matches_plain_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_money(F.col("t"))).collect()]
    assert got == [_plain_money(t) for t in texts]
