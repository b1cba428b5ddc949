"""Runnable jobs: each takes a session and the folder holding the tables.

A job reads ``<root>/<table>.parquet`` for the tables it needs, builds its plan
from the operators and returns the resulting ``DataFrame`` without collecting
it. Jobs that must leave something behind (a snapshot, a rebuilt table, a
published view) write under the shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import area_keys as A
from ledgerlens.operators import checks as K
from ledgerlens.operators import cleaning as C
from ledgerlens.operators import dependencies as DEP
from ledgerlens.operators import duplicates as D
from ledgerlens.operators import forecast as FC
from ledgerlens.operators import history as H
from ledgerlens.operators import learning as L
from ledgerlens.operators import payments as PAY
from ledgerlens.operators import profiling as P
from ledgerlens.operators import revisions as RV
from ledgerlens.operators import sketches as Q
from ledgerlens.operators import variance as V
from ledgerlens.operators.cleaning import with_parsed_values
from ledgerlens.plans import rebuild as RB
from ledgerlens.plans import refresh as R
from ledgerlens.plans import star_schema as SS
from ledgerlens.session import new_run_dir, single_file_glob
from ledgerlens.sources import extracts as X
from ledgerlens.sources import incremental as INC
from ledgerlens.sources import sinks as S
from ledgerlens.streaming import closing as CL
from ledgerlens.streaming import ingest as ST
from ledgerlens.tables import EXPENSE_TEXT_LIMITS, read_table, table_path


def _expenses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "expenses_raw")


def _spend(spark: SparkSession, root: str) -> DataFrame:
    """Raw expenses with parsed amount and date."""
    return with_parsed_values(_expenses(spark, root))


def _budget(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "budget")


def _areas(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "areas")


def _variance(spark: SparkSession, root: str) -> DataFrame:
    actuals = V.actuals_by_quarter(_spend(spark, root))
    return V.quarterly_variance(actuals, V.budget_by_quarter(_budget(spark, root)), _areas(spark, root))


# --- variance reports -------------------------------------------------------------------


def actuals_by_quarter(spark: SparkSession, root: str) -> DataFrame:
    return V.actuals_by_quarter(_spend(spark, root))


def budget_by_quarter(spark: SparkSession, root: str) -> DataFrame:
    return V.budget_by_quarter(_budget(spark, root))


def quarterly_variance(spark: SparkSession, root: str, view: str = "quarterly_variance") -> DataFrame:
    """The flagship report, published under ``view`` and read back through it."""
    return S.publish_view(_variance(spark, root), view)


def top_overruns(spark: SparkSession, root: str) -> DataFrame:
    return V.top_overruns(_variance(spark, root))


def company_variance(spark: SparkSession, root: str) -> DataFrame:
    return V.company_variance(_spend(spark, root), _budget(spark, root))


def areas_without_spend(spark: SparkSession, root: str) -> DataFrame:
    return V.areas_without_spend(_areas(spark, root), _expenses(spark, root))


def spend_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return V.spend_breakdown(_spend(spark, root), _areas(spark, root))


def monthly_status(spark: SparkSession, root: str, view: str = "monthly_status") -> DataFrame:
    """Monthly status per area and type, published under ``view`` and read back through it."""
    return S.publish_view(V.monthly_status(_spend(spark, root), _budget(spark, root), _areas(spark, root)), view)


def monthly_status_by_area(spark: SparkSession, root: str) -> DataFrame:
    return V.monthly_status(_spend(spark, root), _budget(spark, root), _areas(spark, root), by_type=False)


def available_quarters(spark: SparkSession, root: str) -> DataFrame:
    return V.available_quarters(_variance(spark, root))


def quarter_slice(spark: SparkSession, root: str, quarter: int = 1) -> DataFrame:
    return V.quarter_slice(_variance(spark, root), quarter)


def variance_series(spark: SparkSession, root: str, quarter: int = 1) -> DataFrame:
    return V.variance_series(_variance(spark, root), quarter)


def division_variance(spark: SparkSession, root: str) -> DataFrame:
    return V.division_variance(_variance(spark, root))


def annual_area_variance(spark: SparkSession, root: str) -> DataFrame:
    return V.annual_area_variance(_variance(spark, root))


def unbudgeted_spend(spark: SparkSession, root: str) -> DataFrame:
    return V.unbudgeted_spend(_spend(spark, root), V.budget_by_quarter(_budget(spark, root)), _areas(spark, root))


def reconcile_totals(spark: SparkSession, root: str) -> DataFrame:
    actuals = V.actuals_by_quarter(_spend(spark, root))
    report = V.quarterly_variance(actuals, V.budget_by_quarter(_budget(spark, root)), _areas(spark, root))
    return V.reconcile_totals(actuals, report)


def spend_pivot(spark: SparkSession, root: str) -> DataFrame:
    return V.spend_pivot(_spend(spark, root))


def ytd_variance_by_area(spark: SparkSession, root: str) -> DataFrame:
    return V.ytd_variance_by_area(_spend(spark, root), _budget(spark, root), _areas(spark, root))


def approval_backlog(spark: SparkSession, root: str) -> DataFrame:
    return V.approval_backlog(_spend(spark, root))


def vendor_spend_ranking(spark: SparkSession, root: str) -> DataFrame:
    return V.vendor_spend_ranking(_spend(spark, root))


def vendor_concentration(spark: SparkSession, root: str) -> DataFrame:
    return V.vendor_concentration(_spend(spark, root))


def cost_center_variance(spark: SparkSession, root: str) -> DataFrame:
    """Which sub-centre drives a cost centre's overrun, by quarter."""
    return V.cost_center_variance(
        C.fill_cost_center(_spend(spark, root)), V.budget_by_quarter(_budget(spark, root)), _areas(spark, root)
    )


def multi_year_variance(spark: SparkSession, root: str) -> DataFrame:
    """The quarterly report over several years, each against its own budget."""
    budget = read_table(spark, root, "budget_years").withColumnRenamed("budget_year", "year")
    keys = ["area_id", "year"]
    actuals = V.actuals_by_quarter(V.with_year(_spend(spark, root)), keys)
    return V.quarterly_variance(actuals, V.budget_by_quarter(budget, keys), _areas(spark, root), ["year"])


def year_end_forecast(spark: SparkSession, root: str, as_of: date = date(2024, 9, 30)) -> DataFrame:
    return FC.year_end_forecast(_spend(spark, root), _budget(spark, root), as_of)


def budget_burn_rate(spark: SparkSession, root: str) -> DataFrame:
    return V.budget_burn_rate(_spend(spark, root), _budget(spark, root), _areas(spark, root))


# --- checks ------------------------------------------------------------------------------


def failed_amount_conversions(spark: SparkSession, root: str) -> DataFrame:
    return K.failed_conversions(_spend(spark, root))


def missing_value_counts(spark: SparkSession, root: str) -> DataFrame:
    return K.missing_value_counts(_expenses(spark, root))


def unparsed_dates(spark: SparkSession, root: str) -> DataFrame:
    return K.unparsed_dates(_spend(spark, root))


def negative_amounts(spark: SparkSession, root: str) -> DataFrame:
    return K.negative_amounts(_spend(spark, root))


def duplicate_expense_rows(spark: SparkSession, root: str) -> DataFrame:
    return K.duplicate_expense_rows(_expenses(spark, root))


def duplicate_expense_ids(spark: SparkSession, root: str) -> DataFrame:
    return K.duplicate_keys(_expenses(spark, root), "expense_id")


def conform_expenses_raw(spark: SparkSession, root: str) -> DataFrame:
    return K.conform_text_limits(_expenses(spark, root), EXPENSE_TEXT_LIMITS, "expense_id")


def missing_budget_cells(spark: SparkSession, root: str) -> DataFrame:
    return K.missing_budget_cells(_budget(spark, root), _areas(spark, root))


def budget_cell_lookup(spark: SparkSession, root: str, area_id: str = "A04", month_num: int = 8) -> DataFrame:
    return K.budget_cell_lookup(
        _budget(spark, root), read_table(spark, root, "budget_backfill"), area_id, month_num
    )


def orphan_area_keys(spark: SparkSession, root: str) -> DataFrame:
    return K.orphan_area_keys(_expenses(spark, root), _budget(spark, root), _areas(spark, root))


def data_quality_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return K.data_quality_scorecard(_expenses(spark, root), _areas(spark, root))


# --- profiling ---------------------------------------------------------------------------


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return P.row_counts(
        {"expenses_raw": _expenses(spark, root), "budget": _budget(spark, root), "areas": _areas(spark, root)}
    )


def expense_null_profile(spark: SparkSession, root: str) -> DataFrame:
    return P.null_profile(_expenses(spark, root))


def amount_stats(spark: SparkSession, root: str) -> DataFrame:
    return P.amount_stats(C.clean_amounts(_expenses(spark, root)))


def quarter_histogram(spark: SparkSession, root: str) -> DataFrame:
    return P.quarter_histogram(_expenses(spark, root))


def date_coverage(spark: SparkSession, root: str) -> DataFrame:
    return P.date_coverage(_expenses(spark, root))


def expense_distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    return P.distinct_counts(
        _expenses(spark, root),
        {"areas": "area_id", "expense_types": "expense_type", "vendors": "vendor", "approvers": "approver"},
    )


def budget_distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    return P.distinct_counts(_budget(spark, root), {"areas": "area_id", "months": "month_num", "currencies": "currency"})


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    return P.column_profile(_expenses(spark, root))


def find_keys(spark: SparkSession, root: str) -> DataFrame:
    """Minimal keys and dependencies of the catalogue, the budget and the raw expenses."""
    return DEP.find_keys({name: read_table(spark, root, name) for name in ("areas", "budget", "expenses_raw")})


def budget_month_coverage(spark: SparkSession, root: str) -> DataFrame:
    return P.budget_month_coverage(_budget(spark, root))


def null_profile_before_after(spark: SparkSession, root: str) -> DataFrame:
    return P.null_profile_before_after(_expenses(spark, root))


# --- cleaning ----------------------------------------------------------------------------


def clean_amounts(spark: SparkSession, root: str) -> DataFrame:
    return C.clean_amounts(_expenses(spark, root)).select("expense_id", "amount_text", "amount")


def clean_dates(spark: SparkSession, root: str) -> DataFrame:
    return C.clean_dates(_expenses(spark, root)).select("expense_id", "date_text", "expense_date")


def fill_cost_center(spark: SparkSession, root: str) -> DataFrame:
    return C.fill_cost_center(_expenses(spark, root)).select("expense_id", "cost_center")


def fill_expense_type(spark: SparkSession, root: str) -> DataFrame:
    return C.fill_expense_type(_expenses(spark, root)).select("expense_id", "expense_type")


def standardize_approver(spark: SparkSession, root: str) -> DataFrame:
    return C.standardize_approver(_expenses(spark, root)).select("expense_id", "approver")


def assign_expense_keys(spark: SparkSession, root: str) -> DataFrame:
    """The numbered rows, written to the shared folder."""
    target = f"{new_run_dir(spark, 'assign_expense_keys')}/expenses"
    return C.from_keyed_rows(_expenses(spark, root), C.assign_expense_keys, lambda rows: S.write_table(rows, target))


def rebuild_clean_expenses(raw: DataFrame, run_dir: str) -> DataFrame:
    """Back up the raw rows, then write the clean table next to the backup.

    Raises if the clean table's row count differs from the raw count.
    """
    backup = S.snapshot(raw, f"{run_dir}/expenses_raw_backup")
    clean = C.write_clean_expenses(backup, f"{run_dir}/expenses")
    raw_rows, clean_rows = backup.count(), clean.count()
    if raw_rows != clean_rows:
        raise RuntimeError(f"cleaning changed the row count: {raw_rows} raw, {clean_rows} clean")
    return clean


def clean_expenses(spark: SparkSession, root: str) -> DataFrame:
    return rebuild_clean_expenses(_expenses(spark, root), new_run_dir(spark, "clean_expenses"))


def _from_clean(spark: SparkSession, root: str, finish: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``finish`` writes from the clean rows, which are not written themselves."""
    return C.from_keyed_rows(_expenses(spark, root), C.clean_expenses, finish)


def snapshot_expenses(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Back up the raw expenses to ``target`` (default: a new folder); an existing target is refused, not touched."""
    return S.snapshot(
        _expenses(spark, root), target or f"{new_run_dir(spark, 'snapshot_expenses')}/expenses_raw_backup"
    )


def replace_expense_table(spark: SparkSession, root: str, table: str = "expenses") -> DataFrame:
    """Make ``table`` name the cleaned expenses.

    The catalog is switched once, after the clean version is written in full, so
    readers see the version before it or the clean one.
    """
    target = new_run_dir(spark, "replace_expense_table")
    return _from_clean(spark, root, lambda clean: S.replace_table(clean, table, target))


def expense_key_uniqueness(spark: SparkSession, root: str) -> DataFrame:
    target = f"{new_run_dir(spark, 'expense_key_uniqueness')}/counts"
    return _from_clean(spark, root, lambda clean: S.write_table(K.key_uniqueness(clean, "expense_key"), target))


def clean_profile(spark: SparkSession, root: str) -> DataFrame:
    target = f"{new_run_dir(spark, 'clean_profile')}/profile"
    return _from_clean(spark, root, lambda clean: S.write_table(P.clean_profile(clean), target))


def repair_area_keys(spark: SparkSession, root: str) -> DataFrame:
    """The catalogue area that each expense means."""
    expenses = _expenses(spark, root).select("expense_id", "area_id", "area_label")
    return A.repair_area_keys(expenses, _areas(spark, root))


# --- budget backfill, views and previews -------------------------------------------------


def backfill_budget(spark: SparkSession, root: str) -> DataFrame:
    new = S.backfill_budget(_budget(spark, root), read_table(spark, root, "budget_backfill"))
    return S.write_table(new, f"{new_run_dir(spark, 'backfill_budget')}/budget")


def publish_variance_view(spark: SparkSession, root: str, name: str = "quarterly_variance") -> DataFrame:
    """Write the quarterly variance and publish it under ``name`` in the catalog, where other sessions read it too."""
    return S.replace_table(_variance(spark, root), name, new_run_dir(spark, "publish_variance_view"))


def preview_monthly_status(spark: SparkSession, root: str) -> DataFrame:
    view = S.publish_view(monthly_status(spark, root), "monthly_status")
    order = [
        F.col("month_num").asc_nulls_last(), F.col("variance").asc_nulls_last(), F.col("area_name").asc_nulls_last(),
        F.col("division").asc_nulls_last(), F.col("expense_type").asc_nulls_last(), F.col("budget").asc_nulls_last(),
    ]
    return S.preview(view, order, 10)


# --- loading delivered extracts ----------------------------------------------------------


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "extract_lines")


def load_expense_extract(spark: SparkSession, root: str) -> DataFrame:
    """Load every expense delivery: raw expense table, quarantine and per-delivery counts."""
    run = new_run_dir(spark, "load_expense_extract")
    loaded, quarantine = X.load_with_quarantine(
        X.classify_expense_lines(_lines(spark, root)), X.EXPENSE_FIELDS, f"{run}/expense_lines"
    )
    X.delivery_counts(loaded, quarantine).write.parquet(f"{run}/load_counts")
    return loaded


def load_area_extract(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "load_area_extract")
    loaded, _ = X.load_with_quarantine(X.classify_area_lines(_lines(spark, root)), X.AREA_FIELDS, f"{run}/area_lines")
    return loaded


def load_budget_extract(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "load_budget_extract")
    loaded, _ = X.load_with_quarantine(
        X.classify_budget_lines(_lines(spark, root)), X.BUDGET_FIELDS, f"{run}/budget_lines"
    )
    return loaded


def conform_expense_lines(spark: SparkSession, root: str) -> DataFrame:
    return X.conform_expense_lines(_lines(spark, root))


def load_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine of every delivered file, written as its own table."""
    target = f"{new_run_dir(spark, 'load_rejects')}/quarantine"
    return S.write_table(X.load_rejects(_lines(spark, root)), target)


def load_counts(spark: SparkSession, root: str) -> DataFrame:
    return X.load_counts(_lines(spark, root))


# --- duplicates, estimates and learned checks --------------------------------------------


def duplicate_spend_exposure(spark: SparkSession, root: str) -> DataFrame:
    return D.duplicate_spend_exposure(_expenses(spark, root))


def suspected_double_payments(spark: SparkSession, root: str) -> DataFrame:
    return PAY.suspected_double_payments(_spend(spark, root))


def duplicate_families(spark: SparkSession, root: str) -> DataFrame:
    return D.duplicate_families(_expenses(spark, root))


def approx_top_vendors(spark: SparkSession, root: str) -> DataFrame:
    return Q.approx_top_values(_expenses(spark, root), "vendor", support=0.01, error=0.001)


def approx_distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    return Q.approx_distinct_counts(
        _expenses(spark, root),
        {"areas": "area_id", "expense_types": "expense_type", "vendors": "vendor", "approvers": "approver"},
    )


def vendors_in_period(spark: SparkSession, root: str, year: int = 2024) -> DataFrame:
    """Write the monthly vendor fact and read from it how many vendors each area used in every run of months of ``year``."""
    fact = S.write_table(Q.monthly_vendors(_spend(spark, root)), f"{new_run_dir(spark, 'vendors_in_period')}/monthly_vendors")
    return Q.vendors_in_periods(fact.where(F.col("year") == year))


def approx_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return Q.approx_quantiles(C.clean_amounts(_expenses(spark, root)), "amount")


def expense_type_suggestion(spark: SparkSession, root: str) -> DataFrame:
    return L.expense_type_suggestion(C.clean_amounts(_expenses(spark, root)))


def amount_anomaly_flags(spark: SparkSession, root: str) -> DataFrame:
    return L.amount_anomaly_flags(C.clean_amounts(_expenses(spark, root)))


def spend_fact(spark: SparkSession, root: str) -> DataFrame:
    """The spend fact table, written to the shared folder and read back."""
    return S.write_table(V.spend_fact(_spend(spark, root)), f"{new_run_dir(spark, 'spend_fact')}/spend_fact")


def build_star_schema(spark: SparkSession, root: str, year: int = 2024) -> DataFrame:
    """Write facts and dimensions and read monthly spend beside budget from them; the budget is that of ``year``."""
    target = new_run_dir(spark, "build_star_schema")
    return SS.build_star_schema(_spend(spark, root), _budget(spark, root), _areas(spark, root), target, year)


# --- incremental, end-to-end and streaming jobs ------------------------------------------


def incremental_expense_load(
    spark: SparkSession, root: str, max_deliveries: int | None = None, state: str | None = None
) -> DataFrame:
    """Apply every pending expense delivery and return the current table.

    By default all pending deliveries go in one batch, one scan of the lines;
    the latest delivery of each file wins either way. ``max_deliveries`` caps a
    batch when a backlog should be applied in steps. Calls with the same
    ``state`` folder go on where the last one stopped; the default is a new one.
    """
    state = state or new_run_dir(spark, "incremental_expense_load")
    return INC.incremental_expense_load(_lines(spark, root), state, max_deliveries)


def refresh_variance_report(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Refresh the published report; a call with the ``state`` folder of a stopped one skips its finished steps."""
    return R.refresh_variance_report(
        _expenses(spark, root), _budget(spark, root), read_table(spark, root, "budget_backfill"),
        _areas(spark, root), state or new_run_dir(spark, "refresh_variance_report"),
    )


def rebuild_from_deliveries(spark: SparkSession, root: str, name: str = "quarterly_variance") -> DataFrame:
    """Load the delivered files, clean and complete them, and publish the report that they give as ``name``."""
    backfill = read_table(spark, root, "budget_backfill")
    return RB.rebuild_from_deliveries(_lines(spark, root), backfill, new_run_dir(spark, "rebuild_from_deliveries"), name)


def _delivery_stream(spark: SparkSession, root: str) -> DataFrame:
    return ST.delivery_stream(spark, single_file_glob(table_path(root, "extract_lines")))


def _ingest(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    run = state or new_run_dir(spark, "stream_expense_ingest")
    ST.run_to_end(ST.stream_expense_ingest(_delivery_stream(spark, root), f"{run}/expenses", f"{run}/checkpoint"))
    return ST.ingested_expenses(spark, f"{run}/expenses")


def stream_expense_ingest(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Ingest new deliveries; the stream goes on from the checkpoint in ``state`` (default: a new folder)."""
    return _ingest(spark, root, state)


def stream_quarterly_actuals(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Spend per area and quarter from the deliveries so far; goes on from the checkpoint in ``state``."""
    run = state or new_run_dir(spark, "stream_quarterly_actuals")
    ST.run_to_end(ST.stream_quarterly_actuals(_delivery_stream(spark, root), f"{run}/actuals", f"{run}/checkpoint"))
    return ST.latest_result(spark, f"{run}/actuals")


def stream_variance_refresh(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """The variance report from the deliveries so far; goes on from the checkpoint in ``state``."""
    run = state or new_run_dir(spark, "stream_variance_refresh")
    ST.run_to_end(ST.stream_variance_refresh(
        _delivery_stream(spark, root), _budget(spark, root), _areas(spark, root), f"{run}/report", f"{run}/checkpoint"
    ))
    return ST.latest_result(spark, f"{run}/report")


def late_delivery_report(spark: SparkSession, root: str) -> DataFrame:
    return ST.late_delivery_report(_ingest(spark, root))


def month_end_close(spark: SparkSession, root: str, closing_day: int = 11, state: str | None = None) -> DataFrame:
    """Closed months with what came late; the stream goes on from the checkpoint in ``state`` (default: a new folder)."""
    run = state or new_run_dir(spark, "month_end_close")
    ST.run_to_end(CL.stream_month_end_close(_delivery_stream(spark, root), f"{run}/months", f"{run}/checkpoint", closing_day))
    return CL.closed_months(spark, f"{run}/months")


# --- revisions delivered for review ------------------------------------------------------


def catalog_revision_diff(spark: SparkSession, root: str) -> DataFrame:
    """What the latest delivered catalogue would change; nothing if none was delivered."""
    areas, latest = _areas(spark, root), RV.latest_delivery(_lines(spark, root), X.AREA_FILE)
    if latest is None:
        return RV.catalog_revision_diff(areas, areas).limit(0)
    return RV.catalog_revision_diff(areas, X.load_area_extract(latest))


def budget_revision_diff(spark: SparkSession, root: str) -> DataFrame:
    """What the latest delivered budget would change; nothing if none was delivered."""
    budget, latest = _budget(spark, root), RV.latest_delivery(_lines(spark, root), X.BUDGET_FILE)
    if latest is None:
        return RV.budget_revision_diff(budget, budget).limit(0)
    return RV.budget_revision_diff(budget, X.load_budget_extract(latest))


def daily_budget_control(spark: SparkSession, root: str, year: int = 2024) -> DataFrame:
    """Spend per area and day against the budget revision in force that day; the budget is that of ``year``."""
    return H.daily_budget_control(_spend(spark, root), _budget(spark, root), _lines(spark, root), year)


def catalog_history(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Every version of the area catalogue with its validity; calls with one ``state`` folder merge only new deliveries."""
    state = state or new_run_dir(spark, "catalog_history")
    return H.update_catalog_history(_areas(spark, root), _lines(spark, root), state)
