"""DuckDB SQL fragments that restate the column rules, for checking the Spark jobs.

Each query module builds its DuckDB restatement from these fragments; tests run
that text in DuckDB over the same Parquet tables and compare the results.
"""

from __future__ import annotations

from ledgerlens.functions.dates import SPANISH_MONTHS

_STRIPPED = "trim(replace(replace(amount_text, '$', ''), ',', ''), ' ')"

# amount_text read as money: decimal(15,2), NULL when unreadable or too large.
AMOUNT = f"""(CASE WHEN regexp_full_match({_STRIPPED}, '-?([0-9]+\\.?[0-9]*|\\.[0-9]+)')
  AND abs(round(TRY_CAST({_STRIPPED} AS DECIMAL(38,20)), 2)) < 10000000000000
  THEN CAST(round(TRY_CAST({_STRIPPED} AS DECIMAL(38,20)), 2) AS DECIMAL(15,2)) END)"""


def _iso(year: str, month: str, day: str) -> str:
    return f"TRY_CAST(lpad({year}, 4, '0') || '-' || lpad({month}, 2, '0') || '-' || lpad({day}, 2, '0') AS DATE)"


_MONTH_CASE = "CASE split_part(date_text, '/', 2) " + " ".join(
    f"WHEN '{name}' THEN '{number}'" for name, number in SPANISH_MONTHS.items()
) + " END"

# date_text read as an expense date.
EXPENSE_DATE = f"""COALESCE(
  CASE WHEN regexp_full_match(date_text, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') AND split_part(date_text, '-', 1) <> '0000'
    THEN {_iso("split_part(date_text, '-', 1)", "split_part(date_text, '-', 2)", "split_part(date_text, '-', 3)")} END,
  CASE WHEN regexp_full_match(date_text, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') AND split_part(date_text, '/', 3) <> '0000'
    THEN {_iso("split_part(date_text, '/', 3)", "split_part(date_text, '/', 2)", "split_part(date_text, '/', 1)")} END,
  CASE WHEN regexp_full_match(date_text, '[0-9]{{1,2}}/({"|".join(SPANISH_MONTHS)})/[0-9]{{4}}') AND split_part(date_text, '/', 3) <> '0000'
    THEN {_iso("split_part(date_text, '/', 3)", _MONTH_CASE, "split_part(date_text, '/', 1)")} END)"""

_ENGLISH_CASE = "CASE lower(split_part(date_text, '-', 2)) " + " ".join(
    f"WHEN '{m}' THEN '{i}'"
    for i, m in enumerate(("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"), 1)
) + " END"


def _yy(text: str) -> str:
    return f"CAST(CASE WHEN CAST({text} AS INT) >= 69 THEN 1900 + CAST({text} AS INT) ELSE 2000 + CAST({text} AS INT) END AS VARCHAR)"


# date_text read in the two-digit-year profiling formats.
SHORT_YEAR_DATE = f"""COALESCE(
  CASE WHEN regexp_full_match(date_text, '[0-9]{{1,2}}-[A-Za-z]{{3}}-[0-9]{{2}}')
    THEN {_iso(_yy("split_part(date_text, '-', 3)"), _ENGLISH_CASE, "split_part(date_text, '-', 1)")} END,
  CASE WHEN regexp_full_match(date_text, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{2}}')
    THEN {_iso(_yy("split_part(date_text, '/', 3)"), "split_part(date_text, '/', 2)", "split_part(date_text, '/', 1)")} END)"""

# Raw expenses with parsed amount and date.
SPEND_CTE = f"spend AS (SELECT *, {AMOUNT} AS amount, {EXPENSE_DATE} AS expense_date FROM expenses_raw)"


def percent_sql(num: str, den: str) -> str:
    """``num / den * 100`` rounded half up to 2 decimals in integer cents, as a double."""
    n = f"CAST(({num}) * 100 AS HUGEINT)"
    d = f"CAST(({den}) * 100 AS HUGEINT)"
    q = f"((2 * abs({n}) * 10000 + abs({d})) // (2 * abs({d})))"
    return (
        f"(CASE WHEN ({den}) <> 0 THEN CAST((CASE WHEN ({n} < 0) <> ({d} < 0) THEN -{q} ELSE {q} END) AS DOUBLE) / 100 END)"
    )


# Monthly budget rows with the amount taken to cents.
BUDGET_CENTS = "CAST(round(CAST(budget_amount AS DECIMAL(38,10)), 2) AS DECIMAL(15,2))"
