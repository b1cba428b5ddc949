"""Duplicate families against a brute-force union-find, and estimates against exact answers."""

from __future__ import annotations

import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from ledgerlens import jobs
from ledgerlens.operators import duplicates as D
from ledgerlens.operators import learning as L
from ledgerlens.operators.cleaning import clean_amounts
from oracle import assert_same

COLS = ["expense_id", "date_text", "area_id", "area_label", "cost_center",
        "expense_type", "vendor", "amount_text", "approver"]


def _raw_rows(root):
    con = duckdb.connect()
    return con.execute(f"SELECT {', '.join(COLS)} FROM read_parquet('{os.path.join(root, 'expenses_raw.parquet')}')").fetchall()


def brute_force_families(rows):
    from collections import Counter

    mult = Counter(rows)
    nodes = list(mult)
    parent = list(range(len(nodes)))

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    first_by_id, first_by_content = {}, {}
    for i, node in enumerate(nodes):
        for index, key in ((first_by_id, node[0]), (first_by_content, node[1:])):
            if key in index:
                union(i, index[key])
            else:
                index[key] = i
    fams = {}
    for i, node in enumerate(nodes):
        fams.setdefault(find(i), []).append(node)
    out = set()
    for members in fams.values():
        raw = sum(mult[m] for m in members)
        if raw >= 2:
            out.add((min(m[0] for m in members), raw, len(members), len({m[0] for m in members})))
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_duplicate_families_match_union_find(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = {tuple(r) for r in jobs.duplicate_families(spark, root).collect()}
    assert got == brute_force_families(_raw_rows(root))


def test_families_follow_chains(spark):
    # Made-up rows: 1-2 share an id, 2-3 share content, 3-4 share an id; 5 stands alone.
    text = ["d", "A01", "x", "cc", "t", "v", "$1.00", "ap"]
    rows = [
        (1, *text[:-1], "p"), (1, *text),
        (2, *text), (2, *text[:-1], "q"),
        (3, *text[:-1], "q"), (9, *text[:-1], "z"),
    ]
    df = spark.createDataFrame(rows, COLS)
    got = sorted(tuple(r) for r in D.duplicate_families(df).collect())
    assert got == [(1, 5, 5, 3)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_duplicate_spend_exposure(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same(jobs.duplicate_spend_exposure(spark, root), D.DUPLICATE_SPEND_EXPOSURE_SQL, root)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_top_vendors_bounds(spark, request, folder):
    root = request.getfixturevalue(folder)
    con = duckdb.connect()
    path = os.path.join(root, "expenses_raw.parquet")
    exact = dict(con.execute(f"SELECT vendor, count(*) FROM read_parquet('{path}') WHERE vendor IS NOT NULL GROUP BY 1").fetchall())
    n = sum(exact.values())
    got = {r.vendor: r.estimated_rows for r in jobs.approx_top_vendors(spark, root).collect()}
    for vendor, count in exact.items():
        if count >= 0.01 * n:
            assert vendor in got
        if count < 0.009 * n:
            assert vendor not in got
    for vendor, estimate in got.items():
        assert abs(estimate - exact[vendor]) <= 0.001 * n


def test_approx_top_values_small_partitions(spark):
    # Made-up vendor column spread over many small partitions, so the per-partition summaries must cut.
    values = [f"v{i % 7}" if i % 3 else f"rare{i}" for i in range(20000)]
    df = spark.createDataFrame([(v,) for v in values], ["vendor"]).repartition(16)
    from ledgerlens.operators.sketches import approx_top_values

    got = {r.vendor: r.estimated_rows for r in approx_top_values(df, "vendor", 0.01, 0.001).collect()}
    exact = {f"v{k}": sum(1 for i in range(20000) if i % 3 and i % 7 == k) for k in range(7)}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 20


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_distinct_counts_within_five_percent(spark, request, folder):
    root = request.getfixturevalue(folder)
    exact = jobs.expense_distinct_counts(spark, root).first().asDict()
    approx = jobs.approx_distinct_counts(spark, root).first().asDict()
    for key, value in exact.items():
        assert abs(approx[key] - value) <= 0.05 * value


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_quantile_ranks(spark, request, folder):
    root = request.getfixturevalue(folder)
    amounts = sorted(r.amount for r in jobs.clean_amounts(spark, root).filter(F.col("amount").isNotNull()).collect())
    n = len(amounts)
    for row in jobs.approx_amount_quantiles(spark, root).collect():
        target = math.ceil(row.probability * n)
        first = amounts.index(row.value) + 1
        last = n - amounts[::-1].index(row.value)
        assert first - 0.01 * n <= target <= last + 0.01 * n


def _held_out_accuracy(spend):
    labelled = spend.filter(F.col("expense_type").isNotNull() & (F.trim("expense_type") != ""))
    held_out = F.pmod(F.xxhash64("expense_id"), F.lit(5)) == 0
    train, test = labelled.filter(~held_out), labelled.filter(held_out)
    model = L.fit_type_model(train)
    scored = L.suggest_types(model, test.select("expense_id", "vendor", "area_id", "amount", "expense_type"))
    accuracy = scored.agg(F.avg((F.col("suggested_type") == F.col("expense_type")).cast("double"))).first()[0]
    majority = train.groupBy("expense_type").count().orderBy(F.desc("count")).first()["expense_type"]
    baseline = test.agg(F.avg((F.col("expense_type") == majority).cast("double"))).first()[0]
    return accuracy, baseline


def test_type_suggestion_learns_a_vendor_signal(spark):
    # Made-up history where each vendor mostly books one type and a few rows are noise.
    types = ["Software", "Fletes", "Viáticos", "Materiales"]
    rows = [
        (i, f"vendor{i % 40}", f"A0{i % 5}", f"${100 + i % 900}.00", types[(i % 40) % 4] if i % 10 else types[i % 4])
        for i in range(4000)
    ]
    spend = clean_amounts(spark.createDataFrame(rows, ["expense_id", "vendor", "area_id", "amount_text", "expense_type"]))
    accuracy, baseline = _held_out_accuracy(spend)
    assert accuracy > 0.85 > baseline


def test_type_suggestion_not_worse_than_majority_on_held_out_rows(spark, sf001):
    accuracy, baseline = _held_out_accuracy(clean_amounts(jobs._expenses(spark, sf001)))
    assert accuracy >= baseline - 0.01


def test_suggestions_cover_every_unclassified_row(spark, odd):
    got = jobs.expense_type_suggestion(spark, odd)
    expected = jobs._expenses(spark, odd).filter(F.col("expense_type").isNull()).count()
    assert got.count() == expected
    assert got.filter(F.col("suggested_type").isNull()).count() == 0


def test_anomaly_flags_find_planted_outliers(spark):
    # Made-up history: steady amounts in one area and type, plus two planted extremes.
    rows = [(i, "A01", "Software", f"${1000 + (i % 50) * 10}.00") for i in range(200)]
    rows += [(900, "A01", "Software", "$2,500,000.00"), (901, "A01", "Software", "$0.50"), (902, "A01", "Software", "-$5.00")]
    df = clean_amounts(spark.createDataFrame(rows, ["expense_id", "area_id", "expense_type", "amount_text"]))
    flags = {r.expense_id: r.reason for r in L.amount_anomaly_flags(df).filter("is_anomaly").collect()}
    assert flags == {900: "high", 901: "low", 902: "non_positive"}
