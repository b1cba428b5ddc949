"""Text rules for missing values, each used by a cleaner and by its check."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels written into the clean table in place of missing values.
UNKNOWN_COST_CENTER = "9999-Desconocido"
UNCLASSIFIED_TYPE = "Sin Clasificar"
PENDING_APPROVAL = "Pendiente de Aprobación"
# Approver values that mean "not approved yet"; compared exactly.
PENDING_SENTINELS = ("Pending",)


def is_null_or_spaces(value: Column) -> Column:
    """NULL, empty, or made only of space characters (a tab is not a space)."""
    return value.isNull() | value.rlike(r"^ *\z")


def is_null_or_sentinel(value: Column, sentinels: Sequence[str] = PENDING_SENTINELS) -> Column:
    return value.isNull() | value.isin(list(sentinels))


def fill_blank(value: Column, label: str) -> Column:
    """``label`` where the value is NULL or only spaces; otherwise untouched."""
    return F.when(is_null_or_spaces(value), F.lit(label)).otherwise(value)


def fill_null(value: Column, label: str) -> Column:
    """``label`` where the value is NULL; blanks and everything else stay."""
    return F.coalesce(value, F.lit(label))


def replace_sentinels(value: Column, label: str, sentinels: Sequence[str] = PENDING_SENTINELS) -> Column:
    """``label`` where the value is NULL or exactly one of ``sentinels``."""
    return F.when(is_null_or_sentinel(value, sentinels), F.lit(label)).otherwise(value)
