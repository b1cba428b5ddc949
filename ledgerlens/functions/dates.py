"""Date expressions for the mixed formats typed into expense extracts.

Parsing is done with anchored regular expressions that pick the day, month and
year parts, followed by a strict ``try_to_date`` on a canonical ISO string, so
impossible dates such as 31 February give NULL instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month abbreviations accepted in day/month-name/year dates, in calendar order:
# the Spanish ones, then the English spellings of the four that differ.
SPANISH_MONTHS = {
    "Ene": 1, "Feb": 2, "Mar": 3, "Abr": 4, "May": 5, "Jun": 6,
    "Jul": 7, "Ago": 8, "Sep": 9, "Oct": 10, "Nov": 11, "Dic": 12,
    "Jan": 1, "Apr": 4, "Aug": 8, "Dec": 12,
}

# English three-letter month abbreviations, matched in any letter case.
ENGLISH_MONTHS = {
    "jan": 1, "feb": 2, "mar": 3, "apr": 4, "may": 5, "jun": 6,
    "jul": 7, "aug": 8, "sep": 9, "oct": 10, "nov": 11, "dec": 12,
}

# Anchored shapes of the accepted formats; year 0000 is not a calendar year.
ISO_DATE = r"^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
DAY_MONTH_YEAR = r"^[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"
DAY_MONTHNAME_YEAR = r"^[0-9]{1,2}/(" + "|".join(SPANISH_MONTHS) + r")/(?!0000)[0-9]{4}\z"

SHORT_DAY_MONTHNAME_YEAR = r"^([0-9]{1,2})-([A-Za-z]{3})-([0-9]{2})\z"
SHORT_DAY_MONTH_YEAR = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})\z"

# Two-digit years fall in this window: 69-99 are 1969-1999, 00-68 are 2000-2068.
PIVOT_YEAR = 69


def _month_lookup(mapping: dict[str, int]) -> Column:
    pairs = []
    for name, number in mapping.items():
        pairs += [F.lit(name), F.lit(number)]
    return F.create_map(*pairs)


def calendar_date(year: Column, month: Column, day: Column) -> Column:
    """A date from integer parts, NULL when they name no real calendar day."""
    iso = F.concat_ws(
        "-",
        F.lpad(year.cast("string"), 4, "0"),
        F.lpad(month.cast("string"), 2, "0"),
        F.lpad(day.cast("string"), 2, "0"),
    )
    return F.when(year > 0, F.try_to_date(iso, "yyyy-MM-dd"))


def _part(text: Column, pattern: str, group: int) -> Column:
    return F.regexp_extract(text, pattern, group).cast("int")


def parse_expense_date(text: Column) -> Column:
    """The first real date among ISO ``Y-M-D``, ``D/M/YYYY`` and ``D/Mon/YYYY``.

    Month names are the case-sensitive abbreviations in ``SPANISH_MONTHS``.
    Each shape is checked with one anchored regular expression and then parsed
    strictly, so two-digit years, times, lower-case names, impossible dates
    and free text give NULL.
    """
    iso = F.when(text.rlike(ISO_DATE), F.try_to_date(text, "yyyy-M-d"))
    numeric = F.when(text.rlike(DAY_MONTH_YEAR), F.try_to_date(text, "d/M/yyyy"))
    parts = F.split(text, "/")
    month = F.element_at(_month_lookup(SPANISH_MONTHS), F.get(parts, 1))
    named = F.when(
        text.rlike(DAY_MONTHNAME_YEAR),
        F.try_to_date(F.concat_ws("/", F.get(parts, 0), month.cast("string"), F.get(parts, 2)), "d/M/yyyy"),
    )
    return F.coalesce(iso, numeric, named)


def _two_digit_year(yy: Column) -> Column:
    return F.when(yy >= PIVOT_YEAR, yy + 1900).otherwise(yy + 2000)


def parse_short_year_date(text: Column) -> Column:
    """A date read as ``D-Mon-YY`` (English month, any case) or ``D/M/YY``.

    This is the reading used when profiling the raw text; ISO dates, four-digit
    years and Spanish month names give NULL.
    """
    month = F.element_at(
        _month_lookup(ENGLISH_MONTHS), F.lower(F.regexp_extract(text, SHORT_DAY_MONTHNAME_YEAR, 2))
    )
    named = F.when(
        text.rlike(SHORT_DAY_MONTHNAME_YEAR),
        calendar_date(
            _two_digit_year(_part(text, SHORT_DAY_MONTHNAME_YEAR, 3)),
            month,
            _part(text, SHORT_DAY_MONTHNAME_YEAR, 1),
        ),
    )
    numeric = F.when(
        text.rlike(SHORT_DAY_MONTH_YEAR),
        calendar_date(
            _two_digit_year(_part(text, SHORT_DAY_MONTH_YEAR, 3)),
            _part(text, SHORT_DAY_MONTH_YEAR, 2),
            _part(text, SHORT_DAY_MONTH_YEAR, 1),
        ),
    )
    return F.coalesce(named, numeric)
