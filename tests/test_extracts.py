"""Loading delivered CSV lines: the splitter on edge cases and the loads against their DuckDB restatement."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlens import jobs
from ledgerlens.operators import revisions as RV
from ledgerlens.sources import extracts as X
from oracle import assert_same

CASES = [
    ("conform_expense_lines", X.CONFORM_EXPENSE_LINES_SQL),
    ("load_expense_extract", X.LOAD_EXPENSE_EXTRACT_SQL),
    ("load_area_extract", X.LOAD_AREA_EXTRACT_SQL),
    ("load_budget_extract", X.LOAD_BUDGET_EXTRACT_SQL),
    ("load_rejects", X.LOAD_REJECTS_SQL),
    ("load_counts", X.LOAD_COUNTS_SQL),
    ("catalog_revision_diff", RV.CATALOG_REVISION_DIFF_SQL),
    ("budget_revision_diff", RV.BUDGET_REVISION_DIFF_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_load_matches_sql(spark, request, folder, name, sql):
    root = request.getfixturevalue(folder)
    assert_same(getattr(jobs, name)(spark, root), sql, root)


@pytest.mark.parametrize(
    "line,fields",
    [
        ("a,b,c", ["a", "b", "c"]),
        (",a", [None, "a"]),
        ("a,", ["a", None]),
        (' "x,y" , "say ""hi""" ,NULL,null,"NULL",,"" ', ["x,y", 'say "hi"', None, None, "NULL", None, ""]),
        ("\t x \t,y", ["x", "y"]),
        ('"unclosed,a', None),
        ('ab"c,d', None),
        ('"a"b,c', None),
    ],
)
def test_split_record(spark, line, fields):
    got = spark.createDataFrame([(line,)], ["line"]).select(X.split_record(F.col("line"))).first()[0]
    assert got == fields


def test_loaded_plus_rejected_is_every_data_line(spark, odd):
    counts = jobs.load_counts(spark, odd)
    bad = counts.filter(F.col("loaded") + F.col("rejected") != F.col("data_lines")).count()
    assert bad == 0
