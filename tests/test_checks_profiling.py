"""Checks, profiles and cleaners checked against their DuckDB restatement."""

from __future__ import annotations

import pytest

from ledgerlens import jobs
from ledgerlens.operators import variance as V
from oracle import assert_same


def test_preview_in_view_order(spark, sf001):
    assert_same(jobs.preview_monthly_status(spark, sf001), V.PREVIEW_MONTHLY_STATUS_SQL, sf001, ordered=True)
