"""Budget-variance reports: actual spend against approved budget.

``variance = actual - budget``, so a positive value is overspend, and
``variance_pct`` is ``variance / budget * 100`` rounded half up to 2 decimals,
NULL for a zero or missing budget.

Spend is always aggregated before it meets the budget or the area catalogue:
joining first would repeat each budget per expense, and aggregating first means
only one row per group leaves each map task (partial aggregation), so a hot
area holding a large share of rows does not overload one reducer.

Reports cover one year unless ``extra_keys`` names a column, such as ``year``,
that spend and budget both carry; each value of it is then a report of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import fill_null, percent_of, to_cents, UNCLASSIFIED_TYPE
from ledgerlens.functions.sql import BUDGET_CENTS, SPEND_CTE, percent_sql
from ledgerlens.functions.text import is_null_or_sentinel

ACTUAL = "decimal(25,2)"
TOTAL = "decimal(35,2)"
REPORT_COLUMNS = ("area_name", "division", "quarter", "actual", "budget", "variance", "variance_pct")

# Labels of the company-wide overspend flag and the monthly status.
OVER_YES, OVER_NO = "Sí", "No"
STATUS_OVER, STATUS_UNDER, STATUS_ON_TARGET = "SOBRE", "BAJO", "EN META"


def _quarter_of_month(month: Column) -> Column:
    return F.ceil(month / F.lit(3)).cast("int")


def dated(spend: DataFrame) -> DataFrame:
    """Spend rows that have a clean date."""
    return spend.filter(F.col("expense_date").isNotNull())


def _date_part(part) -> Column:
    """A calendar part of the expense date, 0 for an undated row (never NULL)."""
    return F.coalesce(part(F.col("expense_date")), F.lit(0))


def with_year(spend: DataFrame) -> DataFrame:
    """Spend with the calendar ``year`` of its date, 0 for an undated row."""
    return spend.withColumn("year", _date_part(F.year))


def group_dated(spend: DataFrame, keys: Sequence, aggs: Sequence[Column], require: Sequence[str] = ()) -> DataFrame:
    """Aggregate dated spend per ``keys`` without filtering rows first.

    Undated rows fall into their own groups (date parts are 0 there) and are
    dropped after aggregation by a condition on an aggregate, which the
    optimizer cannot push below the aggregate; so the date text is parsed once
    per row, and date-part keys are never NULL, so joins on them infer no
    filter that would parse it again. Columns in ``require`` must have a
    non-NULL value in a group for it to be kept.
    """
    checks = [F.count("expense_date").alias("_dated"), *[F.count(c).alias(f"_has_{c}") for c in require]]
    kept = spend.groupBy(*keys).agg(*aggs, *checks).filter(F.col("_dated") > 0)
    for c in require:
        kept = kept.filter(F.col(f"_has_{c}") > 0)
    return kept.drop("_dated", *[f"_has_{c}" for c in require])


def actuals_by_quarter(spend: DataFrame, keys: Sequence[str] = ("area_id",), with_rows: bool = False) -> DataFrame:
    """Dated spend summed per ``keys`` and calendar quarter (any year).

    NULL amounts are skipped and a group of only NULL amounts sums to NULL; a
    NULL key forms its own group.
    """
    aggs = [F.sum("amount").cast(ACTUAL).alias("actual")]
    if with_rows:
        aggs.append(F.count(F.lit(1)).alias("expense_rows"))
    return group_dated(spend, [*keys, _date_part(F.quarter).alias("quarter")], aggs)


def budget_by_quarter(budget: DataFrame, keys: Sequence[str] = ("area_id",)) -> DataFrame:
    """Monthly budget, taken to cents, summed per ``keys`` and quarter ``ceil(month / 3)``."""
    return budget.groupBy(*keys, _quarter_of_month(F.col("month_num")).alias("quarter")).agg(
        F.sum(to_cents(F.col("budget_amount"))).cast(ACTUAL).alias("budget")
    )


def _area_names(areas: DataFrame) -> DataFrame:
    return areas.select("area_id", "area_name", "division")


def with_variance(df: DataFrame, actual: str = "actual", budget: str = "budget") -> DataFrame:
    variance = F.col(actual) - F.col(budget)
    return df.withColumn("variance", variance).withColumn("variance_pct", percent_of(variance, F.col(budget)))


def quarterly_variance(
    actuals: DataFrame, budget_q: DataFrame, areas: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Per catalogue row and quarter: actual, budget, variance and percentage.

    A row exists only where actuals, budget and the catalogue share the exact
    area id (and the first two the quarter). A catalogue id listed twice gives
    two rows, as an inner join does.
    """
    joined = actuals.join(budget_q, ["area_id", *extra_keys, "quarter"]).join(_area_names(areas), "area_id")
    return with_variance(joined).select(*REPORT_COLUMNS[:2], *extra_keys, *REPORT_COLUMNS[2:])


def top_overruns(variance: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` report rows with the largest variance; no overspend filter."""
    return (
        variance.orderBy(F.col("variance").desc_nulls_last(), F.col("area_name").asc(), F.col("quarter").asc())
        .limit(n)
        .select("area_name", "quarter", "actual", "budget", "variance", "variance_pct")
    )


def company_variance(spend: DataFrame, budget: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Company-wide actual against budget per quarter, whatever the area."""
    actual = actuals_by_quarter(spend, keys=extra_keys)
    budget_q = budget_by_quarter(budget, keys=extra_keys)
    joined = actual.join(budget_q, [*extra_keys, "quarter"])
    return joined.select(
        *extra_keys,
        "quarter",
        "actual",
        "budget",
        (F.col("actual") - F.col("budget")).alias("variance"),
        F.when(F.col("actual") > F.col("budget"), OVER_YES).otherwise(OVER_NO).alias("over_budget"),
    )


def areas_without_spend(areas: DataFrame, expenses: DataFrame) -> DataFrame:
    """Catalogue rows whose area id appears on no expense row."""
    used = expenses.select("area_id").where(F.col("area_id").isNotNull()).distinct()
    return areas.join(used, "area_id", "left_anti").select("area_id", "area_name", "division")


def spend_breakdown(spend: DataFrame, areas: DataFrame) -> DataFrame:
    """Dated spend per area name, quarter and expense type, with no budget."""
    per_area = group_dated(
        spend.withColumn("expense_type", fill_null(F.col("expense_type"), UNCLASSIFIED_TYPE)),
        ["area_id", _date_part(F.quarter).alias("quarter"), "expense_type"],
        [F.sum("amount").alias("actual")],
    )
    named = per_area.join(areas.select("area_id", "area_name"), "area_id")
    return named.groupBy("area_name", "quarter", "expense_type").agg(F.sum("actual").cast(ACTUAL).alias("actual"))


def spend_pivot(spend: DataFrame) -> DataFrame:
    """Dated spend by area, expense type and quarter, with every subtotal and the grand total.

    ``by_area``, ``by_type`` and ``by_quarter`` tell a subtotal from a group whose key is null. Amounts are added up per
    vendor first, so the eight groupings work on sums; a vendor in several groups counts once in their total.
    """
    typed = spend.withColumn("expense_type", fill_null(F.col("expense_type"), UNCLASSIFIED_TYPE))
    sums = group_dated(
        typed,
        ["area_id", "expense_type", _date_part(F.quarter).alias("quarter"), "vendor"],
        [F.sum("amount").alias("sum"), F.count("*").alias("rows")],
    )
    by = {"by_area": "area_id", "by_type": "expense_type", "by_quarter": "quarter"}
    return sums.cube(*by.values()).agg(
        *[(F.grouping(column) == 0).alias(name) for name, column in by.items()],
        F.sum("sum").cast(ACTUAL).alias("actual"),
        F.sum("rows").alias("expense_rows"),
        F.count_distinct("vendor").alias("vendors"),
    ).select(*by, *by.values(), "actual", "expense_rows", "vendors")


def monthly_status(
    spend: DataFrame, budget: DataFrame, areas: DataFrame, by_type: bool = True, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Monthly actual against the area's whole month budget, with a status.

    With ``by_type`` every expense type row carries the area's whole monthly
    budget, so that column must not be summed across types.
    """
    type_keys = ["expense_type"] if by_type else []
    monthly = group_dated(
        spend.withColumn("expense_type", fill_null(F.col("expense_type"), UNCLASSIFIED_TYPE)),
        ["area_id", *extra_keys, _date_part(F.month).alias("month_num"), *type_keys],
        [F.sum("amount").alias("s")],
        require=["amount"],
    )
    cells = budget.select(
        "area_id", *extra_keys, "month_name", "month_num", to_cents(F.col("budget_amount")).alias("budget")
    )
    joined = monthly.join(cells, ["area_id", *extra_keys, "month_num"]).join(_area_names(areas), "area_id")
    grouped = joined.groupBy("area_name", "division", *extra_keys, "month_name", "month_num", *type_keys, "budget").agg(
        F.sum("s").cast(ACTUAL).alias("actual")
    )
    s, b = F.col("actual"), F.col("budget")
    status = F.when(s > b, STATUS_OVER).when(s < b, STATUS_UNDER).otherwise(STATUS_ON_TARGET)
    return grouped.select(
        "area_name", "division", *extra_keys, "month_name", "month_num", *type_keys,
        "actual", "budget", (s - b).alias("variance"), percent_of(s - b, b).alias("variance_pct"),
        status.alias("status"),
    )


def spend_fact(spend: DataFrame) -> DataFrame:
    """Spend at area x date x expense type, with calendar attributes."""
    return (
        group_dated(
            spend.withColumn("expense_type", fill_null(F.col("expense_type"), UNCLASSIFIED_TYPE)),
            ["area_id", "expense_date", "expense_type"],
            [F.sum("amount").cast(ACTUAL).alias("spend"), F.count(F.lit(1)).alias("expense_rows")],
        )
        .select(
            "area_id", "expense_date", "expense_type",
            F.year("expense_date").alias("year"),
            F.quarter("expense_date").alias("quarter"),
            F.month("expense_date").alias("month"),
            "spend", "expense_rows",
        )
    )


def available_quarters(variance: DataFrame) -> DataFrame:
    return variance.select("quarter").distinct()


def quarter_slice(variance: DataFrame, quarter: int = 1) -> DataFrame:
    """Report rows of one quarter, filtered before anything reaches the caller."""
    return variance.filter(F.col("quarter") == F.lit(quarter))


def variance_series(variance: DataFrame, quarter: int = 1) -> DataFrame:
    """(area name, summed variance) pairs of one quarter, for a bar chart."""
    return quarter_slice(variance, quarter).groupBy("area_name").agg(F.sum("variance").alias("variance"))


def _rollup(variance: DataFrame, keys: Sequence[str], extra: Sequence[Column] = ()) -> DataFrame:
    rolled = variance.groupBy(*keys).agg(
        F.sum("actual").alias("actual"), F.sum("budget").alias("budget"), *extra
    )
    return with_variance(rolled)


def division_variance(variance: DataFrame) -> DataFrame:
    """The quarterly report rolled up from areas to divisions."""
    return _rollup(variance, ["division", "quarter"]).select(
        "division", "quarter", "actual", "budget", "variance", "variance_pct"
    )


def annual_area_variance(variance: DataFrame) -> DataFrame:
    """Full-year totals per area, with the number of overspent quarters."""
    over = F.count_if(F.col("variance") > 0).alias("quarters_over")
    return _rollup(variance, ["area_name", "division"], [over]).select(
        "area_name", "division", "actual", "budget", "variance", "variance_pct", "quarters_over"
    )


def unbudgeted_spend(spend: DataFrame, budget_q: DataFrame, areas: DataFrame) -> DataFrame:
    """Quarterly actuals that the variance report drops, with the reason."""
    actuals = actuals_by_quarter(spend, with_rows=True)
    known = areas.select("area_id").distinct().withColumn("_known", F.lit(True))
    budgeted = budget_q.select("area_id", "quarter").withColumn("_budgeted", F.lit(True))
    flagged = actuals.join(known, "area_id", "left").join(budgeted, ["area_id", "quarter"], "left")
    reason = (
        F.when(F.col("area_id").isNull(), "no_area")
        .when(F.col("_known").isNull(), "unknown_area")
        .when(F.col("_budgeted").isNull(), "no_budget")
    )
    return (
        flagged.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select("area_id", "quarter", "reason", "actual", "expense_rows")
    )


def reconcile_totals(actuals: DataFrame, variance: DataFrame) -> DataFrame:
    """Direct dated total beside the report's total, and their difference.

    The direct side is the sum of the quarterly actuals, which cover every dated
    row; both sides are combined in one aggregate instead of a join.
    """
    sides = actuals.select(F.lit(True).alias("_direct"), F.col("actual").cast(TOTAL).alias("_v")).unionByName(
        variance.select(F.lit(False).alias("_direct"), F.col("actual").cast(TOTAL).alias("_v"))
    )
    totals = sides.agg(
        F.sum(F.when(F.col("_direct"), F.col("_v"))).cast(ACTUAL).alias("direct_total"),
        F.sum(F.when(~F.col("_direct"), F.col("_v"))).cast(TOTAL).alias("report_total"),
    )
    return totals.withColumn("difference", (F.col("direct_total") - F.col("report_total")).cast("decimal(36,2)"))


def ytd_variance_by_area(spend: DataFrame, budget: DataFrame, areas: DataFrame) -> DataFrame:
    """Year-to-date actual against year-to-date budget per area at each month end.

    Every catalogue area with a budget gets twelve month rows, generated per area
    rather than by a cross join.
    """
    budgeted_areas = areas.select("area_id").distinct().join(budget.select("area_id").distinct(), "area_id")
    grid = budgeted_areas.select("area_id", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month_num"))
    monthly_actual = group_dated(
        spend, ["area_id", _date_part(F.month).alias("month_num")], [F.sum("amount").alias("m_actual")]
    )
    monthly_budget = budget.groupBy("area_id", "month_num").agg(
        F.sum(to_cents(F.col("budget_amount"))).alias("m_budget")
    )
    cells = grid.join(monthly_actual, ["area_id", "month_num"], "left").join(
        monthly_budget, ["area_id", "month_num"], "left"
    )
    to_date = Window.partitionBy("area_id").orderBy("month_num").rowsBetween(Window.unboundedPreceding, 0)
    ytd = cells.select(
        "area_id",
        "month_num",
        F.sum(F.coalesce(F.col("m_actual"), F.lit(0))).over(to_date).cast(ACTUAL).alias("ytd_actual"),
        F.sum(F.coalesce(F.col("m_budget"), F.lit(0))).over(to_date).cast(ACTUAL).alias("ytd_budget"),
    )
    return ytd.withColumn("variance", F.col("ytd_actual") - F.col("ytd_budget"))


def approval_backlog(spend: DataFrame) -> DataFrame:
    """Per area, expenses and money still waiting for approval."""
    pending = is_null_or_sentinel(F.col("approver"))
    return spend.groupBy("area_id").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(pending).alias("pending_rows"),
        F.sum(F.when(pending, F.col("amount"))).cast(ACTUAL).alias("pending_amount"),
    )


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], k: int, spread_col: str, buckets: int = 64
) -> DataFrame:
    """The first ``k`` rows of each group in ``order_by`` order, as ``rank`` 1..k.

    Rows are first ranked inside (group, hash bucket of ``spread_col``) cells and
    cut to ``k`` per cell, so one group never sends more than ``k * buckets``
    rows to the single task that ranks it.
    """
    bucket = F.pmod(F.xxhash64(spread_col), F.lit(buckets))
    local = Window.partitionBy(*group_cols, bucket).orderBy(*order_by)
    final = Window.partitionBy(*group_cols).orderBy(*order_by)
    return (
        df.withColumn("_r", F.row_number().over(local))
        .filter(F.col("_r") <= k)
        .withColumn("rank", F.row_number().over(final))
        .filter(F.col("rank") <= k)
        .drop("_r")
    )


def vendor_spend_ranking(spend: DataFrame, n: int = 10) -> DataFrame:
    """Per quarter, the ``n`` vendors with the largest dated spend."""
    per_vendor = group_dated(
        spend.filter(F.col("vendor").isNotNull()),
        [_date_part(F.quarter).alias("quarter"), "vendor"],
        [F.sum("amount").cast(ACTUAL).alias("spend"), F.count(F.lit(1)).alias("expense_rows")],
    )
    ranked = top_k_per_group(
        per_vendor, ["quarter"], [F.col("spend").desc_nulls_last(), F.col("vendor").asc()], n, "vendor"
    )
    return ranked.select("quarter", F.col("rank").cast("int").alias("rank"), "vendor", "spend", "expense_rows")


def vendor_concentration(spend: DataFrame, top: int = 3) -> DataFrame:
    """Per area and quarter: how much of the dated spend the ``top`` vendors hold.

    Vendors are ranked by their spend (largest first, ties by name); the share
    is their spend over the area-quarter total, in percent to 2 decimals, NULL
    when the total is 0 or NULL. Rows without a vendor count in the total but
    in no vendor's spend.
    """
    per_vendor = group_dated(
        spend,
        ["area_id", _date_part(F.quarter).alias("quarter"), "vendor"],
        [F.sum("amount").alias("spend")],
    )
    ranked = top_k_per_group(
        per_vendor.filter(F.col("vendor").isNotNull()), ["area_id", "quarter"], [F.col("spend").desc_nulls_last(), F.col("vendor").asc()], top, "vendor"
    )
    leaders = ranked.groupBy("area_id", "quarter").agg(F.sum("spend").cast(ACTUAL).alias("top_spend"))
    totals = per_vendor.groupBy("area_id", "quarter").agg(
        F.count("vendor").alias("vendors"), F.sum("spend").cast(ACTUAL).alias("total_spend")
    )
    # Spend without an area id is its own group, so its key must match NULL to NULL.
    same = [totals["area_id"].eqNullSafe(leaders["area_id"]), totals["quarter"] == leaders["quarter"]]
    joined = totals.join(leaders, same, "left").select(totals["area_id"], totals["quarter"], "vendors", "total_spend", "top_spend")
    return joined.select(
        "area_id", "quarter", "vendors", "total_spend", "top_spend",
        percent_of(F.col("top_spend"), F.col("total_spend")).alias("top_share_pct"),
    )


def cost_center_variance(spend: DataFrame, budget_q: DataFrame, areas: DataFrame) -> DataFrame:
    """Per cost centre or sub-centre and quarter: its spend, its centre's spend and the centre's budget.

    ``CC-1003-07`` belongs to the centre ``CC-1003``, whose budget is that of the
    areas that name it as their main cost centre. A centre without such an area
    stays, without a budget. ``spend`` has its missing cost centres filled.
    """
    own = group_dated(
        spend, ["cost_center", _date_part(F.quarter).alias("quarter")], [F.sum("amount").cast(ACTUAL).alias("actual")]
    ).withColumn("center", F.substring_index("cost_center", "-", 2))
    whole = own.groupBy("center", "quarter").agg(F.sum("actual").cast("decimal(35,2)").alias("center_actual"))
    owners = areas.select("area_id", F.col("main_cost_center").alias("center")).distinct()
    budget = (
        owners.join(budget_q, "area_id").groupBy("center", "quarter").agg(F.sum("budget").cast("decimal(35,2)").alias("budget"))
    )
    joined = own.join(whole, ["center", "quarter"]).join(budget, ["center", "quarter"], "left")
    return joined.select(
        "center", "cost_center", "quarter", "actual", "center_actual", "budget",
        (F.col("center_actual") - F.col("budget")).alias("variance"),
        percent_of(F.col("actual"), F.col("budget").cast(ACTUAL)).alias("budget_share_pct"),
    )


def _ceil_ratio(num: Column, den: Column) -> Column:
    """``ceil(num / den)`` for positive exact numbers with at most two decimals, exactly."""
    big = "decimal(38,0)"
    n = (num * 100).cast(big)
    d = (den * 100).cast(big)
    top = (n + d - F.lit(1).cast(big)).cast(big)
    return ((top - top % d) / d).cast(big)


def budget_burn_rate(spend: DataFrame, budget: DataFrame, areas: DataFrame) -> DataFrame:
    """Per budgeted catalogue area and month end: share of the annual budget spent so far.

    ``burn_pct`` is year-to-date spend over the whole year's budget, in percent
    to 2 decimals (NULL for a zero or missing annual budget). At the spending
    pace so far (year-to-date spend per elapsed month), ``exhaust_month`` is
    the month in which the annual budget runs out, NULL when spend or budget is not
    positive or the budget lasts beyond month 12.
    """
    ytd = ytd_variance_by_area(spend, budget, areas).select("area_id", "month_num", "ytd_actual")
    annual = budget.groupBy("area_id").agg(F.sum(to_cents(F.col("budget_amount"))).cast(ACTUAL).alias("annual_budget"))
    joined = ytd.join(annual, "area_id")
    months = _ceil_ratio(F.col("annual_budget") * F.col("month_num"), F.col("ytd_actual"))
    exhaust = F.when((F.col("ytd_actual") > 0) & (F.col("annual_budget") > 0), months)
    return joined.select(
        "area_id", "month_num", "ytd_actual", "annual_budget",
        percent_of(F.col("ytd_actual"), F.col("annual_budget")).alias("burn_pct"),
        F.when(exhaust <= 12, exhaust.try_cast("int")).alias("exhaust_month"),
    )


# --- the same results restated in DuckDB SQL, for tests --------------------------------

_ACTUALS = (
    "actuals AS (SELECT area_id, CAST(quarter(expense_date) AS INT) AS quarter, "
    "CAST(sum(amount) AS DECIMAL(25,2)) AS actual FROM spend WHERE expense_date IS NOT NULL GROUP BY ALL)"
)
def _budgets(table: str = "budget") -> str:
    return (
        "budgets AS (SELECT area_id, CAST(ceil(month_num / 3.0) AS INT) AS quarter, "
        f"CAST(sum({BUDGET_CENTS}) AS DECIMAL(25,2)) AS budget FROM {table} GROUP BY ALL)"
    )


_BUDGETS = _budgets()
_REPORT = (
    "report AS (SELECT ar.area_name, ar.division, a.quarter, a.actual, b.budget, "
    "CAST(a.actual - b.budget AS DECIMAL(26,2)) AS variance, "
    f"{percent_sql('a.actual - b.budget', 'b.budget')} AS variance_pct "
    "FROM actuals a JOIN budgets b ON a.area_id = b.area_id AND a.quarter = b.quarter "
    "JOIN areas ar ON a.area_id = ar.area_id)"
)
_WITH_REPORT = f"WITH {SPEND_CTE}, {_ACTUALS}, {_BUDGETS}, {_REPORT}"


def report_sql(spend_cte: str = SPEND_CTE, budget_table: str = "budget", prelude: str = "") -> str:
    """The quarterly report over a given ``spend`` CTE and budget relation."""
    head = f"{prelude}, " if prelude else ""
    return f"WITH {head}{spend_cte}, {_ACTUALS}, {_budgets(budget_table)}, {_REPORT} SELECT * FROM report"

ACTUALS_BY_QUARTER_SQL = f"WITH {SPEND_CTE}, {_ACTUALS} SELECT * FROM actuals"

BUDGET_BY_QUARTER_SQL = f"WITH {_BUDGETS} SELECT * FROM budgets"

QUARTERLY_VARIANCE_SQL = f"{_WITH_REPORT} SELECT * FROM report"

TOP_OVERRUNS_SQL = (
    f"{_WITH_REPORT} SELECT area_name, quarter, actual, budget, variance, variance_pct FROM report "
    "ORDER BY variance DESC NULLS LAST, area_name ASC NULLS FIRST, quarter LIMIT 5"
)

COMPANY_VARIANCE_SQL = f"""WITH {SPEND_CTE},
a AS (SELECT CAST(quarter(expense_date) AS INT) AS quarter, CAST(sum(amount) AS DECIMAL(25,2)) AS actual
      FROM spend WHERE expense_date IS NOT NULL GROUP BY ALL),
b AS (SELECT CAST(ceil(month_num / 3.0) AS INT) AS quarter, CAST(sum({BUDGET_CENTS}) AS DECIMAL(25,2)) AS budget
      FROM budget GROUP BY ALL)
SELECT a.quarter, a.actual, b.budget, CAST(a.actual - b.budget AS DECIMAL(26,2)) AS variance,
       CASE WHEN a.actual > b.budget THEN 'Sí' ELSE 'No' END AS over_budget
FROM a JOIN b ON a.quarter = b.quarter"""

AREAS_WITHOUT_SPEND_SQL = """SELECT area_id, area_name, division FROM areas a
WHERE NOT EXISTS (SELECT 1 FROM expenses_raw e WHERE e.area_id = a.area_id)"""

SPEND_PIVOT_SQL = f"""WITH {SPEND_CTE},
dated AS (SELECT area_id, coalesce(expense_type, '{UNCLASSIFIED_TYPE}') AS expense_type,
  CAST(quarter(expense_date) AS INT) AS quarter, amount, vendor FROM spend WHERE expense_date IS NOT NULL)
SELECT grouping(area_id) = 0 AS by_area, grouping(expense_type) = 0 AS by_type, grouping(quarter) = 0 AS by_quarter,
  area_id, expense_type, quarter, CAST(sum(amount) AS DECIMAL(25,2)) AS actual, count(*) AS expense_rows,
  count(DISTINCT vendor) AS vendors
FROM dated GROUP BY CUBE (area_id, expense_type, quarter) HAVING count(*) > 0"""

SPEND_BREAKDOWN_SQL = f"""WITH {SPEND_CTE}
SELECT ar.area_name, CAST(quarter(s.expense_date) AS INT) AS quarter,
       coalesce(s.expense_type, 'Sin Clasificar') AS expense_type, CAST(sum(s.amount) AS DECIMAL(25,2)) AS actual
FROM spend s JOIN areas ar ON s.area_id = ar.area_id
WHERE s.expense_date IS NOT NULL GROUP BY ALL"""


def _monthly_sql(by_type: bool) -> str:
    type_col = "coalesce(s.expense_type, 'Sin Clasificar') AS expense_type, " if by_type else ""
    return f"""WITH {SPEND_CTE},
g AS (SELECT ar.area_name, ar.division, b.month_name, b.month_num, {type_col}
             {BUDGET_CENTS.replace('budget_amount', 'b.budget_amount')} AS budget, sum(s.amount) AS s
      FROM spend s JOIN areas ar ON s.area_id = ar.area_id
      JOIN budget b ON s.area_id = b.area_id AND month(s.expense_date) = b.month_num
      WHERE s.expense_date IS NOT NULL AND s.amount IS NOT NULL GROUP BY ALL)
SELECT area_name, division, month_name, month_num, {"expense_type, " if by_type else ""}
       CAST(s AS DECIMAL(25,2)) AS actual, budget, CAST(s - budget AS DECIMAL(26,2)) AS variance,
       {percent_sql('s - budget', 'budget')} AS variance_pct,
       CASE WHEN s > budget THEN 'SOBRE' WHEN s < budget THEN 'BAJO' ELSE 'EN META' END AS status
FROM g"""


MONTHLY_STATUS_SQL = _monthly_sql(True)
MONTHLY_STATUS_BY_AREA_SQL = _monthly_sql(False)

PREVIEW_MONTHLY_STATUS_SQL = (
    f"SELECT * FROM ({MONTHLY_STATUS_SQL}) ORDER BY month_num, variance NULLS LAST, area_name NULLS LAST, "
    "division NULLS LAST, expense_type NULLS LAST, budget NULLS LAST LIMIT 10"
)

SPEND_FACT_SQL = f"""WITH {SPEND_CTE}
SELECT area_id, expense_date, coalesce(expense_type, 'Sin Clasificar') AS expense_type,
       CAST(year(expense_date) AS INT) AS year, CAST(quarter(expense_date) AS INT) AS quarter,
       CAST(month(expense_date) AS INT) AS month, CAST(sum(amount) AS DECIMAL(25,2)) AS spend,
       CAST(count(*) AS BIGINT) AS expense_rows
FROM spend WHERE expense_date IS NOT NULL GROUP BY area_id, expense_date, 3"""

AVAILABLE_QUARTERS_SQL = f"{_WITH_REPORT} SELECT DISTINCT quarter FROM report"

QUARTER_SLICE_SQL = f"{_WITH_REPORT} SELECT * FROM report WHERE quarter = 1"

VARIANCE_SERIES_SQL = (
    f"{_WITH_REPORT} SELECT area_name, CAST(sum(variance) AS DECIMAL(36,2)) AS variance "
    "FROM report WHERE quarter = 1 GROUP BY area_name"
)

DIVISION_VARIANCE_SQL = f"""{_WITH_REPORT},
r AS (SELECT division, quarter, CAST(sum(actual) AS DECIMAL(35,2)) AS actual, CAST(sum(budget) AS DECIMAL(35,2)) AS budget
      FROM report GROUP BY ALL)
SELECT division, quarter, actual, budget, CAST(actual - budget AS DECIMAL(36,2)) AS variance,
       {percent_sql('actual - budget', 'budget')} AS variance_pct FROM r"""

ANNUAL_AREA_VARIANCE_SQL = f"""{_WITH_REPORT},
r AS (SELECT area_name, division, CAST(sum(actual) AS DECIMAL(35,2)) AS actual,
             CAST(sum(budget) AS DECIMAL(35,2)) AS budget, CAST(count_if(variance > 0) AS BIGINT) AS quarters_over
      FROM report GROUP BY ALL)
SELECT area_name, division, actual, budget, CAST(actual - budget AS DECIMAL(36,2)) AS variance,
       {percent_sql('actual - budget', 'budget')} AS variance_pct, quarters_over FROM r"""

UNBUDGETED_SPEND_SQL = f"""WITH {SPEND_CTE}, {_BUDGETS},
a AS (SELECT area_id, CAST(quarter(expense_date) AS INT) AS quarter, CAST(sum(amount) AS DECIMAL(25,2)) AS actual,
             CAST(count(*) AS BIGINT) AS expense_rows FROM spend WHERE expense_date IS NOT NULL GROUP BY ALL)
SELECT * FROM (
  SELECT area_id, quarter,
         CASE WHEN area_id IS NULL THEN 'no_area'
              WHEN area_id NOT IN (SELECT area_id FROM areas WHERE area_id IS NOT NULL) THEN 'unknown_area'
              WHEN NOT EXISTS (SELECT 1 FROM budgets b WHERE b.area_id = a.area_id AND b.quarter = a.quarter)
                THEN 'no_budget' END AS reason,
         actual, expense_rows FROM a)
WHERE reason IS NOT NULL"""

RECONCILE_TOTALS_SQL = f"""{_WITH_REPORT},
t AS (SELECT (SELECT CAST(sum(amount) AS DECIMAL(25,2)) FROM spend WHERE expense_date IS NOT NULL) AS direct_total,
             (SELECT CAST(sum(actual) AS DECIMAL(35,2)) FROM report) AS report_total)
SELECT direct_total, report_total, CAST(direct_total - report_total AS DECIMAL(36,2)) AS difference FROM t"""

YTD_VARIANCE_BY_AREA_SQL = f"""WITH {SPEND_CTE},
ids AS (SELECT DISTINCT area_id FROM areas WHERE area_id IN (SELECT area_id FROM budget)),
grid AS (SELECT area_id, CAST(m AS INT) AS month_num FROM ids, range(1, 13) t(m)),
r AS (SELECT g.area_id, g.month_num,
        CAST(coalesce((SELECT sum(amount) FROM spend s WHERE s.area_id = g.area_id AND s.expense_date IS NOT NULL
                        AND month(s.expense_date) <= g.month_num), 0) AS DECIMAL(25,2)) AS ytd_actual,
        CAST(coalesce((SELECT sum({BUDGET_CENTS}) FROM budget b WHERE b.area_id = g.area_id
                        AND b.month_num <= g.month_num), 0) AS DECIMAL(25,2)) AS ytd_budget
      FROM grid g)
SELECT area_id, month_num, ytd_actual, ytd_budget, CAST(ytd_actual - ytd_budget AS DECIMAL(26,2)) AS variance FROM r"""

APPROVAL_BACKLOG_SQL = f"""WITH {SPEND_CTE}
SELECT area_id, CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count_if(approver IS NULL OR approver = 'Pending') AS BIGINT) AS pending_rows,
       CAST(sum(CASE WHEN approver IS NULL OR approver = 'Pending' THEN amount END) AS DECIMAL(25,2)) AS pending_amount
FROM spend GROUP BY area_id"""

VENDOR_SPEND_RANKING_SQL = f"""WITH {SPEND_CTE},
v AS (SELECT CAST(quarter(expense_date) AS INT) AS quarter, vendor, CAST(sum(amount) AS DECIMAL(25,2)) AS spend,
             CAST(count(*) AS BIGINT) AS expense_rows
      FROM spend WHERE expense_date IS NOT NULL AND vendor IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY quarter ORDER BY spend DESC NULLS LAST, vendor ASC) AS INT) AS rank FROM v)
SELECT quarter, rank, vendor, spend, expense_rows FROM r WHERE rank <= 10"""

VENDOR_CONCENTRATION_SQL = f"""WITH {SPEND_CTE},
v AS (SELECT area_id, CAST(quarter(expense_date) AS INT) AS quarter, vendor, sum(amount) AS spend
      FROM spend WHERE expense_date IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY area_id, quarter ORDER BY vendor IS NULL, spend DESC NULLS LAST, vendor) AS rk FROM v),
t AS (SELECT area_id, quarter, CAST(count(vendor) AS BIGINT) AS vendors, CAST(sum(spend) AS DECIMAL(25,2)) AS total_spend,
             CAST(sum(CASE WHEN rk <= 3 AND vendor IS NOT NULL THEN spend END) AS DECIMAL(25,2)) AS top_spend FROM r GROUP BY ALL)
SELECT area_id, quarter, vendors, total_spend, top_spend, {percent_sql('top_spend', 'total_spend')} AS top_share_pct FROM t"""

BUDGET_BURN_RATE_SQL = f"""WITH y AS ({YTD_VARIANCE_BY_AREA_SQL}),
a AS (SELECT area_id, CAST(sum({BUDGET_CENTS}) AS DECIMAL(25,2)) AS annual_budget FROM budget GROUP BY area_id),
j AS (SELECT y.area_id, y.month_num, y.ytd_actual, a.annual_budget,
             CASE WHEN y.ytd_actual > 0 AND a.annual_budget > 0 THEN
               (CAST(a.annual_budget * y.month_num * 100 AS HUGEINT) + CAST(y.ytd_actual * 100 AS HUGEINT) - 1)
                    // CAST(y.ytd_actual * 100 AS HUGEINT) END AS m
      FROM y JOIN a ON y.area_id = a.area_id)
SELECT area_id, month_num, ytd_actual, annual_budget, {percent_sql('ytd_actual', 'annual_budget')} AS burn_pct,
       CASE WHEN m <= 12 THEN CAST(m AS INT) END AS exhaust_month FROM j"""

COST_CENTER_VARIANCE_SQL = f"""WITH {SPEND_CTE}, {_BUDGETS},
o AS (SELECT CASE WHEN cost_center IS NULL OR regexp_full_match(cost_center, ' *') THEN '9999-Desconocido' ELSE cost_center END
             AS cost_center, CAST(quarter(expense_date) AS INT) AS quarter, CAST(sum(amount) AS DECIMAL(25,2)) AS actual
      FROM spend WHERE expense_date IS NOT NULL GROUP BY ALL),
c AS (SELECT array_to_string(string_split(cost_center, '-')[1:2], '-') AS center, * FROM o),
b AS (SELECT center, quarter, CAST(sum(budget) AS DECIMAL(35,2)) AS budget
      FROM (SELECT DISTINCT area_id, main_cost_center AS center FROM areas) JOIN budgets USING (area_id) GROUP BY ALL),
w AS (SELECT *, CAST(sum(actual) OVER (PARTITION BY center, quarter) AS DECIMAL(35,2)) AS center_actual FROM c)
SELECT center, cost_center, quarter, actual, center_actual, budget,
       CAST(center_actual - budget AS DECIMAL(36,2)) AS variance, {percent_sql('actual', 'budget')} AS budget_share_pct
FROM w LEFT JOIN b USING (center, quarter)"""

MULTI_YEAR_VARIANCE_SQL = f"""WITH {SPEND_CTE},
a AS (SELECT area_id, CAST(year(expense_date) AS INT) AS year, CAST(quarter(expense_date) AS INT) AS quarter,
             CAST(sum(amount) AS DECIMAL(25,2)) AS actual FROM spend WHERE expense_date IS NOT NULL GROUP BY ALL),
b AS (SELECT area_id, budget_year AS year, CAST(ceil(month_num / 3.0) AS INT) AS quarter,
             CAST(sum({BUDGET_CENTS}) AS DECIMAL(25,2)) AS budget FROM budget_years GROUP BY ALL)
SELECT area_name, division, year, quarter, actual, budget, CAST(actual - budget AS DECIMAL(26,2)) AS variance,
       {percent_sql('actual - budget', 'budget')} AS variance_pct
FROM a JOIN b USING (area_id, year, quarter) JOIN areas USING (area_id)"""
