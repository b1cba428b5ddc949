"""Column expressions shared by the operators: money, dates and missing-value rules."""

from ledgerlens.functions.dates import parse_expense_date, parse_short_year_date
from ledgerlens.functions.money import parse_money, percent_of, to_cents
from ledgerlens.functions.text import (
    PENDING_APPROVAL,
    UNCLASSIFIED_TYPE,
    UNKNOWN_COST_CENTER,
    fill_blank,
    fill_null,
    is_null_or_sentinel,
    is_null_or_spaces,
    replace_sentinels,
)

__all__ = [
    "PENDING_APPROVAL",
    "UNCLASSIFIED_TYPE",
    "UNKNOWN_COST_CENTER",
    "fill_blank",
    "fill_null",
    "is_null_or_sentinel",
    "is_null_or_spaces",
    "parse_expense_date",
    "parse_money",
    "parse_short_year_date",
    "percent_of",
    "replace_sentinels",
    "to_cents",
]
