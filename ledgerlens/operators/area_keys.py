"""Finding the catalogue area that an expense means when its area id is missing, mistyped or unknown.

Reports count spend only under ids that the catalogue lists, so an expense typed
as `` a03`` or with nothing but an area name is lost to them until its id is repaired.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def loose(text: Column) -> Column:
    """Text without spaces at its ends and without letter case; accents stay."""
    return F.lower(F.trim(text))


def _unambiguous(areas: DataFrame, key: Column, name: str) -> DataFrame:
    """The area id that each ``key`` stands for, where the catalogue has exactly one."""
    ids = areas.where(F.col("area_id").isNotNull() & key.isNotNull()).groupBy(key.alias(f"_{name}_key"))
    found = ids.agg(F.min("area_id").alias(f"_{name}"), F.max("area_id").alias("_other"))
    return found.where(F.col(f"_{name}") == F.col("_other")).drop("_other")


def repair_area_keys(expenses: DataFrame, areas: DataFrame) -> DataFrame:
    """Expenses with ``resolved_area_id`` and, in ``matched_by``, the rule that found it.

    Rules in order: ``id``, the catalogue lists the id as it is; ``id_text``, it lists it in other
    letter case or without spaces; ``label``, the area label names one catalogue area. A text that
    stands for several ids decides nothing. Rows without a match keep NULL in both columns.

    Each lookup has one row per catalogue key, so no join adds rows, and a hot
    area costs nothing while the catalogue is small enough for Spark to broadcast.
    """
    resolved = (
        expenses.join(_unambiguous(areas, F.col("area_id"), "id"), F.col("area_id") == F.col("_id_key"), "left")
        .join(_unambiguous(areas, loose(F.col("area_id")), "id_text"), loose(F.col("area_id")) == F.col("_id_text_key"), "left")
        .join(_unambiguous(areas, loose(F.col("area_name")), "label"), loose(F.col("area_label")) == F.col("_label_key"), "left")
    )
    rules = ("id", "id_text", "label")
    return resolved.select(
        *expenses.columns,
        F.coalesce(*[F.col(f"_{rule}") for rule in rules]).alias("resolved_area_id"),
        F.coalesce(*[F.when(F.col(f"_{rule}").isNotNull(), rule) for rule in rules]).alias("matched_by"),
    )


# --- the same results restated in DuckDB SQL, for tests --------------------------------

REPAIR_AREA_KEYS_SQL = """WITH n AS (SELECT DISTINCT area_id, lower(trim(area_id, ' ')) AS id_text,
  lower(trim(area_name, ' ')) AS label FROM areas WHERE area_id IS NOT NULL),
t AS (SELECT id_text, min(area_id) AS area_id FROM n GROUP BY id_text HAVING count(DISTINCT area_id) = 1),
l AS (SELECT label, min(area_id) AS area_id FROM n GROUP BY label HAVING count(DISTINCT area_id) = 1)
SELECT e.expense_id, e.area_id, e.area_label,
  CASE WHEN e.area_id IN (SELECT area_id FROM n) THEN e.area_id ELSE coalesce(t.area_id, l.area_id) END AS resolved_area_id,
  CASE WHEN e.area_id IN (SELECT area_id FROM n) THEN 'id' WHEN t.area_id IS NOT NULL THEN 'id_text'
       WHEN l.area_id IS NOT NULL THEN 'label' END AS matched_by
FROM expenses_raw e LEFT JOIN t ON lower(trim(e.area_id, ' ')) = t.id_text
LEFT JOIN l ON lower(trim(e.area_label, ' ')) = l.label"""
