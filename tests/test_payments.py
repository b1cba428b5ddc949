"""Like names and double payments against all pairs."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from ledgerlens import jobs
from ledgerlens.functions import parse_expense_date, parse_money
from ledgerlens.operators.payments import similar_names, suspected_double_payments


def edits(one: str, other: str) -> int:
    row = list(range(len(other) + 1))
    for i, a in enumerate(one, 1):
        last, row[0] = row[0], i
        for j, b in enumerate(other, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (a != b))
    return row[-1]


def changed(draw: random.Random, name: str, times: int) -> str:
    for _ in range(times):
        at = draw.randrange(len(name) + 1)
        name = name[:at] + draw.choice(("", "x", "é")) + name[at + draw.choice((0, 1)) :]
    return name


def test_similar_names_equal_all_pairs(spark):
    """Made-up names of all lengths, many with one ending, around the length where the index changes."""
    draw = random.Random(7)
    names = {"a", "b", "ab", "abc", "", "𝒳y"}
    for size in (3, 6, 12, 28, 30, 31, 32, 33, 34, 60, 150):
        for _ in range(5):
            stem = "".join(draw.choices("abcdeé", k=size)) + "sadecv"
            names |= {changed(draw, stem, n) for n in (0, 1, 2, 2, 3)} | {stem[:-6]}
    table = spark.createDataFrame([(name,) for name in names] * 2 + [(None,)], "name string")
    found = {(row["name"], row["other"]): row["edits"] for row in similar_names(table).collect()}
    real = sorted(names - {""})
    assert found == {(a, b): own for a in real for b in real if a != b and abs(len(a) - len(b)) < 3 and (own := edits(a, b)) <= 2}


def brute_pairs(rows: list[tuple]) -> set[tuple]:
    """Rows are (id, amount, date, vendor)."""
    by_amount = defaultdict(set)
    for key, amount, day, vendor in rows:
        name = "".join(c for c in (vendor or "").lower() if c.isalpha() or c.isdecimal())
        if amount and amount > 0 and day and name:
            by_amount[amount].add((key, day, name))
    best = {}
    for amount, own in by_amount.items():
        for key, day, name in own:
            for other, later, spelled in own:
                if key < other and abs((later - day).days) <= 30 and abs(len(name) - len(spelled)) <= 2 and (n := edits(name, spelled)) <= 2:
                    old = best.get((key, other, amount), (99, 99))
                    best[key, other, amount] = min(old[0], abs((later - day).days)), min(old[1], n)
    return {(*key, *value) for key, value in best.items()}


def test_double_payments_of_repeated_and_odd_rows(spark):
    """Made-up payments of few amounts, days and spellings."""
    draw = random.Random(3)
    vendors = ["Grupo Xasope, S.A. de C.V.", "GRUPO XASOPE SA DE CV", "Grupo Xasopé", "Grupo Xasope", "Otro", "otr", "--", None, ""]
    days = [dt.date(2023, 12, 20) + dt.timedelta(n) for n in (0, 1, 30, 31, 32, 61, 62)] + [None]
    rows = [(draw.randrange(60), draw.choice((5, 10, 0, -5, None)), draw.choice(days), draw.choice(vendors)) for _ in range(400)]
    table = spark.createDataFrame(rows, "expense_id long, amount int, expense_date date, vendor string")
    found = [tuple(row) for row in suspected_double_payments(table).collect()]
    assert len(found) == len(set(found)) and set(found) == brute_pairs(rows)
    assert suspected_double_payments(table.limit(0)).count() == 0


@pytest.mark.parametrize("name", ["tiny", "odd"])
def test_double_payments_of_the_sample_tables(spark, request, name):
    root = request.getfixturevalue(name)
    raw = spark.read.parquet(f"{root}/expenses_raw.parquet")
    rows = raw.select("expense_id", parse_money(raw.amount_text), parse_expense_date(raw.date_text), "vendor").collect()
    found = {tuple(row) for row in jobs.suspected_double_payments(spark, root).collect()}
    assert found == brute_pairs([tuple(row) for row in rows])
