"""Variance reports checked against their DuckDB restatement on the sample and odd tables."""

from __future__ import annotations

import pytest

from ledgerlens import jobs
from ledgerlens.operators import variance as V
from ledgerlens.operators.area_keys import REPAIR_AREA_KEYS_SQL
from ledgerlens.plans.rebuild import REBUILD_FROM_DELIVERIES_SQL
from ledgerlens.plans.star_schema import MONTHLY_SPEND_AND_BUDGET_SQL
from oracle import assert_same

CASES = [
    ("actuals_by_quarter", V.ACTUALS_BY_QUARTER_SQL),
    ("budget_by_quarter", V.BUDGET_BY_QUARTER_SQL),
    ("quarterly_variance", V.QUARTERLY_VARIANCE_SQL),
    ("company_variance", V.COMPANY_VARIANCE_SQL),
    ("areas_without_spend", V.AREAS_WITHOUT_SPEND_SQL),
    ("spend_breakdown", V.SPEND_BREAKDOWN_SQL),
    ("monthly_status", V.MONTHLY_STATUS_SQL),
    ("monthly_status_by_area", V.MONTHLY_STATUS_BY_AREA_SQL),
    ("available_quarters", V.AVAILABLE_QUARTERS_SQL),
    ("quarter_slice", V.QUARTER_SLICE_SQL),
    ("variance_series", V.VARIANCE_SERIES_SQL),
    ("division_variance", V.DIVISION_VARIANCE_SQL),
    ("annual_area_variance", V.ANNUAL_AREA_VARIANCE_SQL),
    ("unbudgeted_spend", V.UNBUDGETED_SPEND_SQL),
    ("reconcile_totals", V.RECONCILE_TOTALS_SQL),
    ("ytd_variance_by_area", V.YTD_VARIANCE_BY_AREA_SQL),
    ("approval_backlog", V.APPROVAL_BACKLOG_SQL),
    ("vendor_spend_ranking", V.VENDOR_SPEND_RANKING_SQL),
    ("spend_fact", V.SPEND_FACT_SQL),
    ("vendor_concentration", V.VENDOR_CONCENTRATION_SQL),
    ("budget_burn_rate", V.BUDGET_BURN_RATE_SQL),
    ("cost_center_variance", V.COST_CENTER_VARIANCE_SQL),
    ("multi_year_variance", V.MULTI_YEAR_VARIANCE_SQL),
    ("repair_area_keys", REPAIR_AREA_KEYS_SQL),
    ("build_star_schema", MONTHLY_SPEND_AND_BUDGET_SQL),
    ("rebuild_from_deliveries", REBUILD_FROM_DELIVERIES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_report_matches_sql(spark, request, folder, name, sql):
    root = request.getfixturevalue(folder)
    assert_same(getattr(jobs, name)(spark, root), sql, root)


def test_top_overruns_in_order(spark, sf001):
    assert_same(jobs.top_overruns(spark, sf001), V.TOP_OVERRUNS_SQL, sf001, ordered=True)
