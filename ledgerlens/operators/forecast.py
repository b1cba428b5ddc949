"""Forecasting each area's spend for the rest of a year.

Spend is seasonal (December is far above the other months), and the approved
budget knows the seasons before they come. An area's spend so far is therefore
carried on by the ratio of the budget still to come to the budget gone by. The
ratio is taken over all areas: single budget cells are missing, repeated or
zero too often for each area to have a season of its own.
"""

from __future__ import annotations

import calendar
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import to_cents
from ledgerlens.operators.variance import ACTUAL


def _share_gone(as_of: date) -> Column:
    """The share of the month ``month_num`` that has passed at the end of ``as_of``."""
    this_month = as_of.day / calendar.monthrange(as_of.year, as_of.month)[1]
    month = F.col("month_num")
    return F.when(month < as_of.month, 1.0).when(month == as_of.month, this_month).otherwise(0.0)


def season_ahead(budget: DataFrame, as_of: date) -> DataFrame:
    """One value: budget after ``as_of`` for each unit of budget up to it.

    Months count by their mean cell, so a month with missing cells is not taken for a quiet one. Where the
    budget says nothing about the months gone by, days take its place.
    """
    months = budget.groupBy("month_num").agg(F.avg(to_cents(F.col("budget_amount"))).cast("double").alias("level"))
    gone, ahead = F.sum(F.col("level") * _share_gone(as_of)), F.sum(F.col("level") * (1 - _share_gone(as_of)))
    days_gone = (as_of - date(as_of.year, 1, 1)).days + 1
    by_days = (date(as_of.year, 12, 31) - as_of).days / days_gone
    return months.agg(F.coalesce(F.when(gone > 0, ahead / gone), F.lit(by_days)).alias("ratio"))


def year_end_forecast(spend: DataFrame, budget: DataFrame, as_of: date) -> DataFrame:
    """Per area with spend in the year up to ``as_of``: spend so far, forecast of the rest, and variance at year end.

    Later expenses are not looked at. Areas without a budget have a forecast but no expected variance; spend
    without an area id is a row of its own.
    """
    so_far = spend.where(F.col("expense_date").between(F.lit(date(as_of.year, 1, 1)), F.lit(as_of)))
    spent = so_far.groupBy("area_id").agg(F.coalesce(F.sum("amount"), F.lit(0)).cast(ACTUAL).alias("spent"))
    annual = budget.groupBy("area_id").agg(F.sum(to_cents(F.col("budget_amount"))).cast(ACTUAL).alias("budget"))
    forecast = F.col("spent").cast("double") * season_ahead(budget, as_of).scalar()
    return (
        spent.join(annual, "area_id", "left")
        .select("area_id", "spent", "budget", forecast.alias("forecast"))
        .withColumn("expected_variance", F.col("spent").cast("double") + F.col("forecast") - F.col("budget").cast("double"))
    )
