"""Cases stated by hand: missing deliveries, stopped jobs, refused backups, small groups and stray line breaks."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from ledgerlens import jobs
from ledgerlens.functions import parse_expense_date, parse_money
from ledgerlens.functions.text import is_null_or_spaces
from ledgerlens.operators import area_keys, learning, variance
from ledgerlens.operators import forecast as forecasts
from ledgerlens.operators.cleaning import with_parsed_values
from ledgerlens.plans import star_schema
from ledgerlens.session import child_names, new_run_dir, shared_dir
from ledgerlens.sources import incremental
from ledgerlens.streaming import ingest
from ledgerlens.tables import BUDGET_BACKFILL, read_table

LINES = "file_name string, received_at timestamp, line_no long, line string"
EXPENSE = "7,2024-03-05,A01,North,CC-1001,Software,Acme,$10.00,Ann"


def deliveries(spark, rows):
    """A tables folder that holds only the given delivered lines."""
    folder = new_run_dir(spark, "test")
    spark.createDataFrame(rows, LINES).write.parquet(f"{folder}/extract_lines.parquet")
    return folder


def test_a_final_line_break_is_no_part_of_a_value(spark):
    row = spark.range(1).select(
        parse_money(F.lit("12\n")).alias("money"), is_null_or_spaces(F.lit("\n")).alias("blank"),
        parse_expense_date(F.lit("5/3/2024\n")).alias("day"), parse_expense_date(F.lit("5/3/2024")).alias("good"),
    ).first()
    assert (row["money"], row["blank"], row["day"], row["good"]) == (None, False, None, date(2024, 3, 5))


def test_loads_without_files_of_their_kind_are_empty(spark):
    folder = deliveries(spark, [("notes.txt", datetime(2024, 1, 1), 2, "hello")])
    for job in (jobs.load_expense_extract, jobs.load_area_extract, jobs.load_budget_extract, jobs.incremental_expense_load, jobs.load_rejects):
        assert job(spark, folder).count() == 0
    assert [row["rejected"] for row in jobs.load_counts(spark, folder).collect()] == [1]


def test_a_stopped_load_goes_on_where_it_stopped(spark, monkeypatch):
    rows = [(f"expenses/2024/0{m}/x.csv", datetime(2024, m, 9), n, EXPENSE) for m in (1, 2, 3) for n in (1, 2)]
    folder, state = deliveries(spark, rows), new_run_dir(spark, "test")
    apply, calls = incremental.apply_next_batch, []

    def stop_after_one(*args):
        if calls:
            raise KeyboardInterrupt
        calls.append(apply(*args))
        return calls[-1]

    monkeypatch.setattr(incremental, "apply_next_batch", stop_after_one)
    with pytest.raises(KeyboardInterrupt):
        jobs.incremental_expense_load(spark, folder, max_deliveries=1, state=state)
    monkeypatch.setattr(incremental, "apply_next_batch", lambda *args: calls.append(apply(*args)) or calls[-1])
    assert jobs.incremental_expense_load(spark, folder, max_deliveries=1, state=state).count() == 3
    assert calls == [1, 1, 1, 0]


def test_a_backup_is_never_overwritten(spark, tiny):
    target = f"{new_run_dir(spark, 'test')}/backup"
    rows = jobs.snapshot_expenses(spark, tiny, target).count()
    with pytest.raises(AnalysisException):
        jobs.snapshot_expenses(spark, tiny, target)
    assert spark.read.parquet(target).count() == rows > 0


def test_other_sessions_read_the_published_report(spark, tiny):
    published = jobs.publish_variance_view(spark, tiny, "shared_report")
    assert spark.newSession().table("shared_report").count() == published.count() > 0


def test_an_extreme_amount_in_a_group_of_three_is_flagged(spark):
    usual = [(i, f"A{i % 5}", "Travel", Decimal(900 + i)) for i in range(200)]
    few = [(900, "A9", "Travel", Decimal(950)), (901, "A9", "Travel", Decimal(1010)), (902, "A9", "Travel", Decimal(9_000_000))]
    rows = spark.createDataFrame(usual + few, "expense_id long, area_id string, expense_type string, amount decimal(15,2)")
    flagged = learning.amount_anomaly_flags(rows).where("is_anomaly").collect()
    assert [(row["expense_id"], row["reason"]) for row in flagged] == [(902, "high")]


SPEND = "area_id string, vendor string, cost_center string, expense_date date, amount decimal(15,2)"
BUDGET = "area_id string, month_num int, budget_amount double"
AREAS = "area_id string, area_name string, division string, main_cost_center string"


def test_burn_rate_of_tiny_spend_and_of_no_budget(spark):
    spend = spark.createDataFrame([(a, "v", "c", date(2024, 1, 5), Decimal("0.01")) for a in ("A1", "A2")], SPEND)
    budget = spark.createDataFrame([("A1", 1, 36_000_000.0), ("A2", 1, 0.0)], BUDGET)
    areas = spark.createDataFrame([("A1", "One", "D", None), ("A2", "Two", "D", None)], AREAS)
    assert {row["exhaust_month"] for row in variance.budget_burn_rate(spend, budget, areas).collect()} == {None}


def test_concentration_counts_spend_without_a_vendor(spark):
    rows = [("A1", "Acme", "c", date(2024, 1, 5), Decimal(10)), ("A1", None, "c", date(2024, 1, 6), Decimal(90))]
    row = variance.vendor_concentration(spark.createDataFrame(rows, SPEND)).first()
    assert (row["vendors"], row["total_spend"], row["top_share_pct"]) == (1, Decimal(100), 10.0)


def test_sub_centres_roll_up_to_their_centre(spark):
    day = date(2024, 2, 1)
    rows = [("A1", "v", "CC-1-07", day, Decimal(30)), ("A1", "v", "CC-1", day, Decimal(20)), ("A1", "v", "CC-2", day, None), ("A1", "v", "CC-1", None, Decimal(5))]
    areas = spark.createDataFrame([("A1", "One", "D", "CC-1"), ("A1", "Uno", "D", "CC-1"), ("A2", "Two", "D", "CC-1")], AREAS)
    budget_q = spark.createDataFrame([("A1", 1, Decimal(25)), ("A2", 1, Decimal(15))], "area_id string, quarter int, budget decimal(25,2)")
    found = variance.cost_center_variance(spark.createDataFrame(rows, SPEND), budget_q, areas).orderBy("cost_center").collect()
    assert [tuple(row) for row in found] == [
        ("CC-1", "CC-1", 1, Decimal(20), Decimal(50), Decimal(40), Decimal(10), 50.0),
        ("CC-1", "CC-1-07", 1, Decimal(30), Decimal(50), Decimal(40), Decimal(10), 75.0),
        ("CC-2", "CC-2", 1, None, None, None, None, None),
    ]


def test_years_stay_apart(spark):
    spend = variance.with_year(spark.createDataFrame(
        [("A1", "v", "c", date(2023, 12, 5), Decimal(7)), ("A1", "v", "c", date(2024, 12, 5), Decimal(9)), ("A1", "v", "c", None, Decimal(1))], SPEND
    ).withColumn("expense_type", F.lit("Travel")))
    budget = spark.createDataFrame(
        [("A1", 2023, 12, "Dic", 10.0), ("A1", 2024, 12, "Dic", 5.0)], "area_id string, year int, month_num int, month_name string, budget_amount double"
    )
    areas, keys = spark.createDataFrame([("A1", "One", "D", None)], AREAS), ["area_id", "year"]
    report = variance.quarterly_variance(variance.actuals_by_quarter(spend, keys), variance.budget_by_quarter(budget, keys), areas, ["year"])
    expected = {(2023, Decimal(7), Decimal(10)), (2024, Decimal(9), Decimal(5))}
    for found in (report, variance.company_variance(spend, budget, ["year"]), variance.monthly_status(spend, budget, areas, extra_keys=["year"])):
        assert {tuple(row) for row in found.select("year", "actual", "budget").collect()} == expected


def test_reports_with_missing_amounts_and_areas_listed_twice(spark):
    """Amounts that are missing add nothing; each name of an area listed twice gets the area's spend."""
    may, june, july = date(2024, 5, 2), date(2024, 6, 2), date(2024, 7, 2)
    spend = spark.createDataFrame(
        [
            ("A1", may, "Travel", Decimal(30)), ("A1", may, "Travel", None), ("A1", june, None, None), ("A1", july, "Travel", None),
            ("A2", june, None, Decimal(4)), (None, june, "Travel", Decimal(1)), ("A1", None, "Travel", Decimal(99)),
        ],
        "area_id string, expense_date date, expense_type string, amount decimal(15,2)",
    )
    areas = spark.createDataFrame([("A1", "One", "D", None), ("A1", "Uno", "D", None), ("A2", "Two", None, None)], AREAS)
    budget = spark.createDataFrame(
        [("A1", 5, "May", 20.0), ("A1", 6, "Jun", 5.0), ("A2", 6, "Jun", None), ("A2", 7, "Jul", 8.0)],
        "area_id string, month_num int, month_name string, budget_amount double",
    )

    def rows(found, *columns):
        return sorted(map(tuple, found.select(*columns).collect()), key=repr)

    company = variance.company_variance(spend, budget)
    assert rows(company, "quarter", "actual", "budget", "variance", "over_budget") == [
        (2, Decimal(35), Decimal(25), Decimal(10), "Sí"), (3, None, Decimal(8), None, "No"),
    ]
    breakdown = variance.spend_breakdown(spend, areas)
    untyped = breakdown.where("area_name = 'Two'").first()["expense_type"]
    assert rows(breakdown, "area_name", "quarter", "expense_type", "actual") == sorted([
        *[(name, 2, "Travel", Decimal(30)) for name in ("One", "Uno")], *[(name, 2, untyped, None) for name in ("One", "Uno")],
        *[(name, 3, "Travel", None) for name in ("One", "Uno")], ("Two", 2, untyped, Decimal(4)),
    ], key=repr)
    status = variance.monthly_status(spend, budget, areas)
    assert rows(status, "area_name", "month_num", "actual", "budget", "variance_pct", "status") == [
        ("One", 5, Decimal(30), Decimal(20), 50.0, "SOBRE"), ("Two", 6, Decimal(4), None, None, "EN META"),
        ("Uno", 5, Decimal(30), Decimal(20), 50.0, "SOBRE"),
    ]


def test_area_keys_are_repaired_from_their_own_text(spark):
    areas = spark.createDataFrame(
        [("A1", "Logística", "D", None), ("A1", "Logística ", "E", None), ("A2", "Ventas", "D", None), ("A3", "ventas", "D", None), ("a3", None, "D", None)], AREAS
    )
    typed = [("A1", "Ventas"), (" a1", None), (None, "LOGÍSTICA"), (None, "Logistica"), ("X", "VENTAS"), ("A3 ", "logística"), (None, None)]
    rows = spark.createDataFrame(typed + typed[:1], "area_id string, area_label string")
    found = {tuple(row)[:2]: tuple(row)[2:] for row in area_keys.repair_area_keys(rows, areas).collect()}
    assert found == dict(zip(typed, [
        ("A1", "id"), ("A1", "id_text"), ("A1", "label"), (None, None), (None, None), ("A1", "label"), (None, None),
    ]))
    assert area_keys.repair_area_keys(rows, areas).count() == len(typed) + 1


def test_forecast_beats_the_monthly_mean_and_ignores_later_spend(spark, sf001, odd):
    for folder in (sf001, odd):
        spend = with_parsed_values(read_table(spark, folder, "expenses_raw"))
        budget, as_of = read_table(spark, folder, "budget"), date(2024, 9, 30)
        forecast = forecasts.year_end_forecast(spend, budget, as_of)
        early = forecasts.year_end_forecast(spend.where("expense_date <= '2024-09-30'"), budget, as_of)
        assert sorted(map(str, early.collect())) == sorted(map(str, forecast.collect()))
        later = spend.where("expense_date between '2024-10-01' and '2024-12-31'").groupBy("area_id").agg(F.sum("amount").alias("real"))
        real = {row["area_id"]: float(row["real"] or 0) for row in later.collect()}
        rows = forecast.collect()
        assert rows and all(row["forecast"] is not None for row in rows)
        missed = sum(abs(row["forecast"] - real.get(row["area_id"], 0)) for row in rows)
        assert missed < sum(abs(float(row["spent"]) / 3 - real.get(row["area_id"], 0)) for row in rows)


def test_forecast_without_a_budget_goes_by_days(spark):
    spend = spark.createDataFrame([(None, "v", "c", date(2023, 6, 1), Decimal(146))], SPEND)
    row = forecasts.year_end_forecast(spend, spark.createDataFrame([], BUDGET), date(2023, 10, 19)).first()
    assert (row["area_id"], row["budget"], row["expected_variance"]) == (None, None, None)
    assert row["forecast"] == pytest.approx(146 * 73 / 292)


def test_a_rebuild_takes_the_latest_delivery_even_if_all_its_lines_are_bad(spark):
    day, later = datetime(2024, 4, 1), datetime(2024, 5, 1)
    rows = [("expenses/a.csv", day, 2, EXPENSE), ("expenses/b.csv", day, 2, EXPENSE), ("expenses/b.csv", later, 2, "no expense")]
    rows += [("catalog/areas.csv", day, 2, "A01,North,,,Sales,Si"), ("budget/budget_2024.csv", day, 2, "A01,North,Feb,2,4,MXN")]
    backfill = spark.createDataFrame([("A01", "North", "Mar", 3, 1.0, "MXN", day)], BUDGET_BACKFILL)
    for kept, expected in ((rows, [("North", "Sales", 1, Decimal(10), Decimal(5), Decimal(5), 100.0)]), (rows[:3], [])):
        folder = deliveries(spark, kept)
        backfill.write.parquet(f"{folder}/budget_backfill.parquet")
        assert [tuple(row) for row in jobs.rebuild_from_deliveries(spark, folder, "rebuilt").collect()] == expected


def test_star_schema_dimensions_cover_the_facts(spark, odd):
    target = new_run_dir(spark, "test")
    tables = [read_table(spark, odd, name) for name in ("expenses_raw", "budget", "areas")]
    star_schema.build_star_schema(with_parsed_values(tables[0]), tables[1], tables[2], target, 2024)
    dimension = [row["area_id"] for row in spark.read.parquet(f"{target}/area_dimension").collect()]
    used = {row["area_id"] for fact in ("spend_fact", "budget_fact") for row in spark.read.parquet(f"{target}/{fact}").select("area_id").collect()}
    assert len(dimension) == len(set(dimension)) and used <= set(dimension) and None in used
    dates = spark.read.parquet(f"{target}/time_dimension")
    assert dates.count() == dates.select("date").distinct().count() > 0


def test_a_delivery_split_over_files_is_ingested_whole_and_once(spark):
    """One file per micro-batch: later lines of a claimed delivery count, copies and re-deliveries do not."""
    folder, day = new_run_dir(spark, "test"), datetime(2024, 4, 1)
    parts = [[(day, 2), (day, 3)], [(day, 3), (day, 4)], [(datetime(2024, 6, 1), n) for n in (2, 3, 4, 5)]]
    for number, part in enumerate(parts):
        rows = [("expenses/a.csv", received, line, EXPENSE) for received, line in part]
        spark.createDataFrame(rows, LINES).coalesce(1).write.parquet(f"{folder}/landing/{number}")
    stream = ingest.delivery_stream(spark, f"{folder}/landing/*", max_files_per_trigger=1)
    ingest.run_to_end(ingest.stream_expense_ingest(stream, f"{folder}/table", f"{folder}/log"))
    taken = [(row["received_at"], row["line_no"]) for row in ingest.ingested_expenses(spark, f"{folder}/table").collect()]
    assert sorted(taken) == [(day, 2), (day, 3), (day, 4)]
    ingest.run_to_end(ingest.stream_quarterly_actuals(stream, f"{folder}/sums", f"{folder}/sums_log"))
    assert [tuple(row) for row in ingest.latest_result(spark, f"{folder}/sums").collect()] == [("A01", 1, Decimal(30), 3)]


def test_a_delivery_goes_on_after_its_claim_was_folded(spark, monkeypatch):
    """Lines of one delivery in micro-batches 0, 3 and 5, with claims folded at 2 and 4; repeated lines count once."""
    monkeypatch.setattr(ingest, "COMPACT_EVERY", 2)
    folder, day = new_run_dir(spark, "test"), datetime(2024, 4, 1)
    parts = [("a", (2, 3)), ("b", (2,)), ("c", (2,)), ("a", (3, 4)), ("b", (2,)), ("a", (2, 4, 5))]
    for number, (name, lines) in enumerate(parts):
        rows = [(f"expenses/{name}.csv", day, line, EXPENSE) for line in lines]
        spark.createDataFrame(rows, LINES).coalesce(1).write.parquet(f"{folder}/landing/{number}")
        # A stream that is started again for each new file goes on where it stopped.
        stream = ingest.delivery_stream(spark, f"{folder}/landing/*")
        ingest.run_to_end(ingest.stream_expense_ingest(stream, f"{folder}/table", f"{folder}/log"))
    taken = [(row["file_name"][9], row["line_no"]) for row in ingest.ingested_expenses(spark, f"{folder}/table").collect()]
    assert sorted(taken) == [("a", 2), ("a", 3), ("a", 4), ("a", 5), ("b", 2), ("c", 2)]
    assert ingest.finished_batches(spark, f"{folder}/table/files") == list(range(6))


def test_cleaning_leaves_no_sorted_copy_behind(spark, tiny):
    stages = f"{shared_dir(spark)}/ledgerlens/stage"
    before = child_names(spark, stages)
    assert jobs.clean_expenses(spark, tiny).count() > 0
    assert child_names(spark, stages) == before


def test_numbered_rows_leave_no_sorted_copy(spark, tiny):
    stage = f"{shared_dir(spark)}/ledgerlens/stage"
    before = set(child_names(spark, stage))
    for job in (jobs.assign_expense_keys, jobs.replace_expense_table, jobs.expense_key_uniqueness, jobs.clean_profile, jobs.amount_stats):
        assert job(spark, tiny).count() > 0
        assert set(child_names(spark, stage)) == before
