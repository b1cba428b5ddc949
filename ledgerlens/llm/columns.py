"""Small column helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def without(rows: DataFrame, *names: str) -> list[Column]:
    """The columns of ``rows`` other than ``names``, which an operator is about to add.

    Names compare as Spark compares them, without regard to case.
    """
    taken = {name.lower() for name in names}
    return [F.col("`" + name.replace("`", "``") + "`") for name in rows.columns if name.lower() not in taken]


def uniform(seed: int, *values: Column) -> Column:
    """A number in [0, 1) that depends on ``seed`` and ``values`` alone, so that every rerun draws it again."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *values), 11) * F.lit(2.0**-53)
