"""Duplicate analysis: money counted twice and families of linked expense rows.

Families are connected components of a graph whose nodes are the distinct raw
rows. Rows are linked when they share a source id or are equal on every other
column. Each node is linked only to the smallest node of its groups (a star,
never all pairs), and components are found by iterated minimum-label
propagation with pointer jumping, each round a pair of grouped minimums and
joins, written to the shared folder so lineage stays short and a lost
executor costs one round.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import parse_money
from ledgerlens.functions.sql import AMOUNT
from ledgerlens.operators.checks import perhaps_repeated
from ledgerlens.session import materialize, new_run_dir, remove_folder
from ledgerlens.tables import EXPENSE_TEXT_COLUMNS

ALL_COLUMNS = ("expense_id", *EXPENSE_TEXT_COLUMNS)


def duplicate_spend_exposure(raw: DataFrame) -> DataFrame:
    """Per area: extra copies of whole rows and the money they add.

    Rows equal on all nine columns (NULLs equal) form a group of k rows, k - 1
    of them extra. The amount is parsed once per group, not per row.
    """
    repeated = perhaps_repeated(raw, ALL_COLUMNS)
    groups = repeated.groupBy(*ALL_COLUMNS).agg(F.count(F.lit(1)).alias("k")).filter(F.col("k") > 1)
    extra = F.col("k") - 1
    return groups.groupBy("area_id").agg(
        F.sum(extra).alias("extra_rows"),
        F.sum(extra * parse_money(F.col("amount_text"))).cast("decimal(25,2)").alias("extra_amount"),
    )


def content_digest(columns: Sequence[str]) -> Column:
    """A digest of text columns that tells NULL from empty text and one column from the next."""
    marked = [F.coalesce(F.concat(F.length(c).cast("string"), F.lit(":"), F.col(c)), F.lit("-")) for c in columns]
    return F.sha2(F.concat(*marked), 256)


def _nodes(raw: DataFrame) -> DataFrame:
    """Distinct rows with multiplicity, node id, content group and both group sizes."""
    nodes = materialize(
        raw.groupBy("expense_id", content_digest(EXPENSE_TEXT_COLUMNS).alias("content"))
        .agg(F.count(F.lit(1)).alias("mult"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    groups = nodes.groupBy("content").agg(F.min("node").alias("cgroup"), F.count(F.lit(1)).alias("c_size"))
    id_sizes = nodes.groupBy("expense_id").agg(F.count(F.lit(1)).alias("id_size"))
    return materialize(nodes.join(groups, "content").join(id_sizes, "expense_id").drop("content"))


def connected_labels(nodes: DataFrame) -> DataFrame:
    """(node, label): the smallest node id reachable through shared id or content group.

    Labels only ever get smaller, so the rounds end by themselves, after about
    the logarithm of the longest chain. Each round is written to the shared
    folder; the round before it is then removed, so only two rounds are ever kept.
    """
    spark = nodes.sparkSession
    run = new_run_dir(spark, "connected_labels")
    labels = materialize(nodes.select("node", "expense_id", "cgroup", F.col("node").alias("label")), f"{run}/0")
    previous = f"{run}/0"
    for round_no in count(1):
        by_id = labels.groupBy("expense_id").agg(F.min("label").alias("_a"))
        by_content = labels.groupBy("cgroup").agg(F.min("label").alias("_b"))
        spread = (
            labels.join(by_id, "expense_id")
            .join(by_content, "cgroup")
            .withColumn("spread", F.least("label", "_a", "_b"))
        )
        # Pointer jumping: adopt the label of the node named by the new label.
        jump = spread.select(F.col("node").alias("spread"), F.col("label").alias("_j"))
        moved = materialize(
            spread.join(jump, "spread", "left").select(
                "node", "expense_id", "cgroup", "label",
                F.least("spread", F.coalesce("_j", "spread")).alias("new_label"),
            ),
            f"{run}/{round_no}",
        )
        remove_folder(spark, previous)
        previous = f"{run}/{round_no}"
        changed = moved.filter(F.col("new_label") != F.col("label")).limit(1).count()
        labels = moved.select("node", "expense_id", "cgroup", F.col("new_label").alias("label"))
        if changed == 0:
            return labels.select("node", "label")


def duplicate_families(raw: DataFrame) -> DataFrame:
    """Families of rows linked by a shared source id or identical content.

    One row per family covering at least two raw rows: its smallest id, raw
    rows (repeats included), distinct rows and distinct ids. Only rows that
    share an id or content with another distinct row take part in label
    propagation; a row linked to nothing is a family of its own copies.
    """
    nodes = _nodes(raw)
    linked = (F.col("id_size") > 1) | (F.col("c_size") > 1)
    members = nodes.filter(linked)
    labels = connected_labels(members)
    grouped = (
        members.join(labels, "node")
        .groupBy("label")
        .agg(
            F.min("expense_id").alias("family_id"),
            F.sum("mult").alias("raw_rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.count_distinct("expense_id").alias("distinct_ids"),
        )
        .select("family_id", "raw_rows", "distinct_rows", "distinct_ids")
    )
    alone = nodes.filter(~linked & (F.col("mult") >= 2)).select(
        F.col("expense_id").alias("family_id"),
        F.col("mult").alias("raw_rows"),
        F.lit(1).cast("bigint").alias("distinct_rows"),
        F.lit(1).cast("bigint").alias("distinct_ids"),
    )
    return grouped.filter(F.col("raw_rows") >= 2).unionByName(alone)


# --- the same results restated in DuckDB SQL, for tests --------------------------------

_ALL = ", ".join(ALL_COLUMNS)

DUPLICATE_SPEND_EXPOSURE_SQL = f"""WITH g AS (SELECT {_ALL}, count(*) AS k FROM expenses_raw GROUP BY ALL HAVING count(*) > 1)
SELECT area_id, CAST(sum(k - 1) AS BIGINT) AS extra_rows,
  CAST(sum((k - 1) * {AMOUNT}) AS DECIMAL(25,2)) AS extra_amount FROM g GROUP BY area_id"""
