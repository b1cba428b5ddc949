"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import re

import pytest

from ledgerlens import jobs
from ledgerlens.operators.payments import similar_names
from ledgerlens.sources import extracts
from ledgerlens.tables import read_table

LAZY_JOBS = [
    "actuals_by_quarter", "budget_by_quarter", "quarterly_variance", "top_overruns", "company_variance",
    "areas_without_spend", "spend_breakdown", "monthly_status", "monthly_status_by_area", "division_variance",
    "annual_area_variance", "unbudgeted_spend", "reconcile_totals", "ytd_variance_by_area", "approval_backlog",
    "vendor_spend_ranking", "vendor_concentration", "budget_burn_rate", "failed_amount_conversions",
    "missing_value_counts", "unparsed_dates", "negative_amounts", "duplicate_expense_rows", "duplicate_expense_ids",
    "missing_budget_cells", "orphan_area_keys", "data_quality_scorecard", "conform_expense_lines", "load_counts",
    "expense_null_profile", "quarter_histogram", "date_coverage", "column_profile", "budget_month_coverage",
    "null_profile_before_after", "duplicate_spend_exposure", "expense_type_suggestion", "amount_anomaly_flags",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_in_the_plan(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas"):
        assert marker not in plan


def test_flagship_aggregates_before_joining_and_broadcasts_dimensions(spark, sf001):
    plan = _plan(jobs.quarterly_variance(spark, sf001))
    assert "partial_sum" in plan
    assert plan.count("BroadcastHashJoin") >= 2 or "BroadcastExchange" in plan


def test_flagship_reads_only_the_columns_it_needs(spark, sf001):
    plan = _plan(jobs.quarterly_variance(spark, sf001))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    expense_scan = [s for s in schemas if "amount_text" in s]
    assert expense_scan == ["struct<date_text:string,area_id:string,amount_text:string>"]


def test_cell_lookup_filters_at_the_scan(spark, sf001):
    plan = _plan(jobs.budget_cell_lookup(spark, sf001))
    assert plan.count("EqualTo(area_id,A04)") == 2 and plan.count("EqualTo(month_num,8)") == 2


def test_shortened_names_are_not_broadcast(spark):
    plan = _plan(similar_names(spark.createDataFrame([("abc",), ("abd",)], "name string")))
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_only_repeated_expense_rows_are_grouped_by_their_texts(spark, sf001):
    plan = _plan(jobs.duplicate_expense_rows(spark, sf001))
    assert re.search(r"HashAggregate\(keys=\[date_text.*LeftSemi", plan, re.DOTALL)


def test_only_repeated_expense_rows_are_grouped_for_their_exposure(spark, sf001):
    plan = _plan(jobs.duplicate_spend_exposure(spark, sf001))
    assert re.search(r"HashAggregate\(keys=\[expense_id.*LeftSemi", plan, re.DOTALL)


def test_top_overruns_is_a_bounded_top_k(spark, sf001):
    plan = _plan(jobs.top_overruns(spark, sf001))
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize("load", [extracts.load_counts, extracts.load_rejects, extracts.load_expense_extract, extracts.load_budget_extract])
def test_delivered_lines_are_read_and_parsed_once(spark, sf001, load):
    plan = _plan(load(read_table(spark, sf001, "extract_lines")))
    assert plan.count("FileScan") == plan.count("regexp_extract_all(") == 1


def test_scorecard_reads_the_expenses_once(spark, sf001):
    # One scan of the expenses and one of the catalogue.
    assert _plan(jobs.data_quality_scorecard(spark, sf001)).count("FileScan") == 2
