"""Writing results: backups, table rebuilds, published views and keyed appends.

Plain Parquet tables cannot be updated in place or overwritten while being
read, so a rebuild writes a complete new version and then repoints the table
name at it in the catalog; readers see the old or the new version, never a mix.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def snapshot(df: DataFrame, target: str) -> DataFrame:
    """Write an independent backup copy of ``df`` and return it as read back.

    Fails, leaving the target unchanged, if ``target`` already exists. The copy
    is physical, so later changes to the source do not reach it.
    """
    df.write.mode("errorifexists").parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target)


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def replace_table(df: DataFrame, name: str, root: str) -> DataFrame:
    """Make the catalog name ``name`` resolve to the rows of ``df``.

    ``df`` may be computed from what ``name`` currently resolves to: the new
    version is written completely under ``root/<name>/<version>`` first, and
    only then is the name repointed, by replacing the catalog view over the
    version folder in one statement. Earlier versions stay on disk, so nothing
    is lost before the switch, and the schema may change between versions.
    One writer is assumed.
    """
    spark = df.sparkSession
    location = f"{root.rstrip('/')}/{name.replace('.', '/')}/v-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(location)
    spark.sql(f"CREATE OR REPLACE VIEW {_quote(name)} AS SELECT * FROM parquet.`{location}`")
    # With its database, since a temporary view of the same name would come first.
    return spark.table(name if "." in name else f"{spark.catalog.currentDatabase()}.{name}")


def publish_view(df: DataFrame, name: str, global_scope: bool = False) -> DataFrame:
    """Create or replace the view ``name`` over ``df`` and read it back by name.

    With ``global_scope`` the view lives in ``global_temp`` and is visible to
    every session of the application, such as a dashboard's.
    """
    spark = df.sparkSession
    if global_scope:
        df.createOrReplaceGlobalTempView(name)
        return spark.table(f"global_temp.{name}")
    df.createOrReplaceTempView(name)
    return spark.table(name)


def preview(df: DataFrame, order_by: Sequence, n: int = 10) -> DataFrame:
    """The first ``n`` rows of ``df`` in a stated order, so the preview repeats."""
    return df.orderBy(*order_by).limit(n)


def add_absent_rows(
    base: DataFrame,
    requests: DataFrame,
    key: Sequence[str],
    latest_by: Sequence = (),
) -> DataFrame:
    """``base`` plus one request per key that ``base`` lacks.

    Requests for keys already present are ignored, so running the job on its
    own output adds nothing. Among several requests for one absent key the
    first in ``latest_by`` order wins.
    """
    cols = base.columns
    absent = requests.join(base.select(*key).distinct(), list(key), "left_anti")
    if latest_by:
        pick = Window.partitionBy(*key).orderBy(*latest_by)
        absent = absent.withColumn("_pick", F.row_number().over(pick)).filter(F.col("_pick") == 1)
    return base.unionByName(absent.select(*cols))


def append_rows(df: DataFrame, rows: Sequence[tuple], key: Sequence[str] | None = None) -> DataFrame:
    """``df`` plus literal ``rows`` in its column order; with ``key``, only rows whose key is absent.

    With a key the append is idempotent: running it on its own output adds
    nothing, so a rerun cannot insert the same budget cell twice.
    """
    extra = df.sparkSession.createDataFrame(list(rows), df.schema)
    if key is None:
        return df.unionByName(extra)
    return add_absent_rows(df, extra.dropDuplicates(list(key)), key)


def backfill_budget(budget: DataFrame, backfill: DataFrame) -> DataFrame:
    """Budget plus the latest request for each (area, month) cell it lacks."""
    return add_absent_rows(
        budget,
        backfill,
        ["area_id", "month_num"],
        [F.col("requested_at").desc_nulls_last(), F.col("budget_amount").desc_nulls_last()],
    )


def write_table(df: DataFrame, target: str) -> DataFrame:
    """Write ``df`` to a new Parquet folder and return it as read back."""
    df.write.mode("errorifexists").parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target)


# --- the same results restated in DuckDB SQL, for tests --------------------------------

BACKFILL_BUDGET_SQL = """SELECT area_id, area_name, month_name, month_num, budget_amount, currency FROM budget
UNION ALL
SELECT area_id, area_name, month_name, month_num, budget_amount, currency FROM (
  SELECT *, row_number() OVER (PARTITION BY area_id, month_num
                               ORDER BY requested_at DESC NULLS LAST, budget_amount DESC NULLS LAST) AS pick
  FROM budget_backfill r
  WHERE NOT EXISTS (SELECT 1 FROM budget b WHERE b.area_id = r.area_id AND b.month_num = r.month_num))
WHERE pick = 1"""

SNAPSHOT_EXPENSES_SQL = "SELECT * FROM expenses_raw"
