"""Table definitions for delivered files, and checking parsed fields against them.

A contract lists each field's required shape: whether it may be NULL, the
pattern a typed field's text must match and the type it is read as, and the
longest text it may hold. ``reject_reason`` names the first rule a line
breaks, in the order: field count, missing required field, bad type, text too
long. Declared keys are not enforced here; repeated keys load and are
reported by the checks.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class FieldRule:
    name: str
    max_length: int | None = None
    required: bool = False
    pattern: str | None = None
    cast: str | None = None


@dataclass(frozen=True)
class TableContract:
    fields: tuple[FieldRule, ...]

    @property
    def names(self) -> tuple[str, ...]:
        return tuple(f.name for f in self.fields)


INTEGER = r"^-?[0-9]+\z"
TWO_DIGIT_INTEGER = r"^-?[0-9]{1,2}\z"
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"

# The expense table: the id is a 64-bit integer, everything else stays text.
EXPENSES = TableContract((
    FieldRule("expense_id", required=True, pattern=INTEGER, cast="bigint"),
    FieldRule("date_text", 20),
    FieldRule("area_id", 10),
    FieldRule("area_label", 100),
    FieldRule("cost_center", 30),
    FieldRule("expense_type", 80),
    FieldRule("vendor", 150),
    FieldRule("amount_text", 30),
    FieldRule("approver", 100),
))

# The area catalogue: text only, the area id required.
AREAS = TableContract((
    FieldRule("area_id", 10, required=True),
    FieldRule("area_name", 100),
    FieldRule("manager", 150),
    FieldRule("main_cost_center", 20),
    FieldRule("division", 200),
    FieldRule("active", 5),
))

# The monthly budget: area and month required, the amount a plain number.
BUDGET = TableContract((
    FieldRule("area_id", 10, required=True),
    FieldRule("area_name", 100),
    FieldRule("month_name", 20),
    FieldRule("month_num", required=True, pattern=TWO_DIGIT_INTEGER, cast="int"),
    FieldRule("budget_amount", pattern=PLAIN_DECIMAL, cast="double"),
    FieldRule("currency", 5),
))


def _any(conditions: list[Column]) -> Column:
    result = F.lit(False)
    for condition in conditions:
        result = result | condition
    return result


def reject_reason(contract: TableContract, bad_shape: Column, value: Callable[[str], Column] = F.col) -> Column:
    """The first rule broken by a parsed line, NULL when it conforms.

    ``bad_shape`` is true for a line that is not a well-formed record with the
    contract's field count; ``value`` gives a field's parsed text, before casting.
    """
    missing = _any([value(f.name).isNull() for f in contract.fields if f.required])
    bad_type = _any([
        value(f.name).isNotNull() & (~value(f.name).rlike(f.pattern) | value(f.name).try_cast(f.cast).isNull())
        for f in contract.fields if f.pattern
    ])
    too_long = _any([
        F.coalesce(F.length(value(f.name)) > f.max_length, F.lit(False))
        for f in contract.fields if f.max_length is not None
    ])
    return (
        F.when(bad_shape, "field_count")
        .when(missing, "missing_required")
        .when(bad_type, "bad_type")
        .when(too_long, "too_long")
    )


def typed_columns(contract: TableContract) -> list[Column]:
    """The contract's fields, typed fields cast to their declared types."""
    return [F.col(f.name).try_cast(f.cast).alias(f.name) if f.cast else F.col(f.name) for f in contract.fields]


def text_limits(contract: TableContract) -> dict[str, int]:
    return {f.name: f.max_length for f in contract.fields if f.max_length is not None}
