"""The star schema: spend and budget facts with an area and a time dimension.

Facts keep every area id as it was typed, so the area dimension also has a row
for ids that the catalogue does not list, and one for spend without an id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import to_cents
from ledgerlens.functions.sql import BUDGET_CENTS, SPEND_CTE
from ledgerlens.operators.variance import ACTUAL, TOTAL, spend_fact
from ledgerlens.sources.sinks import write_table


def budget_fact(budget: DataFrame, year: int) -> DataFrame:
    """Budget per area and month of ``year``; repeated cells add up."""
    return budget.groupBy("area_id", F.lit(year).alias("year"), F.col("month_num").alias("month")).agg(
        F.sum(to_cents(F.col("budget_amount"))).cast(ACTUAL).alias("budget")
    )


def area_dimension(areas: DataFrame, *facts: DataFrame) -> DataFrame:
    """One row per area id of the catalogue or a fact, with the attributes of the smallest catalogue row of that id."""
    attributes = [c for c in areas.columns if c != "area_id"]
    listed = areas.select("area_id", F.struct(*attributes).alias("row"))
    for fact in facts:
        listed = listed.unionByName(fact.select("area_id").distinct(), allowMissingColumns=True)
    ids = listed.groupBy("area_id").agg(F.min("row").alias("row"), F.count("row").alias("listed"))
    return ids.select("area_id", "row.*", (F.col("listed") > 0).alias("in_catalog"))


def time_dimension(spend: DataFrame, budget: DataFrame) -> DataFrame:
    """One row per date of the spend fact and per first day of a budget month."""
    first_days = budget.where(F.col("month").between(1, 12)).select(F.make_date("year", "month", F.lit(1)).alias("date"))
    day = F.col("date")
    return spend.select(F.col("expense_date").alias("date")).union(first_days).distinct().select(
        "date", F.year(day).alias("year"), F.quarter(day).alias("quarter"), F.month(day).alias("month"),
        F.dayofmonth(day).alias("day"), F.weekday(day).alias("weekday"),
    )


def monthly_spend_and_budget(spend: DataFrame, budget: DataFrame) -> DataFrame:
    """Spend beside budget per area and month, from the two facts; neither side needs the other.

    The facts are stacked and summed rather than joined, which also brings rows without an area id together.
    """
    keys = ["area_id", "year", "month"]
    both = spend.select(*keys, F.col("spend").alias("actual"), "expense_rows").unionByName(
        budget.select(*keys, "budget"), allowMissingColumns=True
    )
    return both.groupBy(*keys).agg(
        F.sum("actual").cast(TOTAL).alias("actual"),
        F.sum("budget").cast(ACTUAL).alias("budget"),
        F.coalesce(F.sum("expense_rows"), F.lit(0)).cast("long").alias("expense_rows"),
    )


def build_star_schema(spend: DataFrame, budget: DataFrame, areas: DataFrame, target: str, year: int) -> DataFrame:
    """Write both facts and both dimensions under ``target`` and return monthly spend beside budget read from them."""
    spends = write_table(spend_fact(spend), f"{target}/spend_fact")
    budgets = write_table(budget_fact(budget, year), f"{target}/budget_fact")
    write_table(area_dimension(areas, spends, budgets), f"{target}/area_dimension")
    write_table(time_dimension(spends, budgets), f"{target}/time_dimension")
    return monthly_spend_and_budget(spends, budgets)


# --- the same results restated in DuckDB SQL, for tests --------------------------------

MONTHLY_SPEND_AND_BUDGET_SQL = f"""WITH {SPEND_CTE},
s AS (SELECT area_id, year(expense_date) AS year, month(expense_date) AS month, sum(amount) AS actual, count(*) AS expense_rows
      FROM spend WHERE expense_date IS NOT NULL GROUP BY ALL),
b AS (SELECT area_id, 2024 AS year, month_num AS month, sum({BUDGET_CENTS}) AS budget FROM budget GROUP BY ALL)
SELECT coalesce(s.area_id, b.area_id) AS area_id, CAST(coalesce(s.year, b.year) AS INT) AS year,
  CAST(coalesce(s.month, b.month) AS INT) AS month, CAST(actual AS DECIMAL(35,2)) AS actual,
  CAST(budget AS DECIMAL(25,2)) AS budget, CAST(coalesce(expense_rows, 0) AS BIGINT) AS expense_rows
FROM s FULL JOIN b ON s.area_id = b.area_id AND s.year = b.year AND s.month = b.month"""
