"""Money expressions: reading typed amounts and exact variance percentages.

Every function returns a Spark ``Column`` built from built-in expressions, so it
stays inside whole-stage code generation and needs no Python at run time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(15,2)"

# A plain decimal number: optional minus, digits, optional point and digits,
# at least one digit somewhere.
PLAIN_NUMBER = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)\z"


def parse_money(text: Column) -> Column:
    """Amount text such as ``$1,234.56`` as decimal(15,2), NULL when unreadable.

    Every ``$`` and ``,`` is removed and outer spaces are ignored. The rest must
    be a plain decimal number; it is rounded half up to cents, and a value that
    needs more than 13 integer digits gives NULL.
    """
    stripped = F.trim(F.translate(text, "$,", ""))
    return F.when(stripped.rlike(PLAIN_NUMBER), stripped.try_cast(MONEY))


def to_cents(amount: Column) -> Column:
    """A double amount rounded half up to cents, NULL for NaN or overflow."""
    return amount.try_cast(MONEY)


def divide_half_up(num: Column, den: Column) -> Column:
    """``num / den`` rounded half up to 2 decimals, exactly, as decimal(38,2).

    Both inputs are exact numbers with at most two decimals (cents or counts).
    The quotient is rounded once in integer arithmetic on unscaled cents, so no
    intermediate rounding of a decimal division can move a result across a
    half-cent boundary. NULL when ``den`` is 0 or NULL, or ``num`` is NULL.
    """
    big = "decimal(38,0)"
    n = (num * 100).cast(big)
    d = (den * 100).cast(big)
    abs_n, abs_d = F.abs(n), F.abs(d)
    # round_half_up(|n| * 100 / |d|) == floor((2 * |n| * 100 + |d|) / (2 * |d|))
    top = (abs_n * F.lit(200).cast(big) + abs_d).cast(big)
    bottom = (abs_d * F.lit(2).cast(big)).cast(big)
    hundredths = ((top - top % bottom) / bottom).cast(big)
    signed = F.when((n < 0) != (d < 0), -hundredths).otherwise(hundredths)
    return F.when(d != 0, (signed / F.lit(100)).cast("decimal(38,2)"))


def percent_of(part: Column, whole: Column) -> Column:
    """``part / whole * 100`` rounded half up to 2 decimals, as a double."""
    return divide_half_up(part * 100, whole).cast("double")
