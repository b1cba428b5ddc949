"""Sharding and source mixing: exact sizes, uniform draws, odd rows and reruns."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm.mixing import mix_sources, source_targets
from ledgerlens.llm.sharding import _split_quotas, communication_matrix, shuffle_into_shards


def test_shards_are_exact_whole_and_gapless(spark):
    rows = spark.range(0, 1003, numPartitions=7).select("id", F.lit(None).cast("string").alias("Shard"))
    dealt = shuffle_into_shards(rows, 8, seed=3, run_bits=5).collect()
    assert sorted(row["id"] for row in dealt) == list(range(1003))
    slots = defaultdict(list)
    for row in dealt:
        slots[row["shard"]].append(row["slot"])
    assert {len(own) for own in slots.values()} == {125, 126}
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())


def test_empty_and_repeated_rows_are_dealt(spark):
    assert shuffle_into_shards(spark.range(0), 4).count() == 0
    same = spark.range(40).select(F.lit("x").alias("text"), F.lit(None).cast("long").alias("doc_id"))
    assert Counter(row["shard"] for row in shuffle_into_shards(same, 4).collect()) == dict.fromkeys(range(4), 10)


def test_matrix_keeps_both_margins(spark):
    sizes = [0, 3, 17, 40, 1, 200]
    runs = spark.createDataFrame(list(enumerate(sizes)), "run long, rows long")
    drawn = {row["run"]: row["quotas"] for row in communication_matrix(runs, 5, seed=1).collect()}
    assert [sum(drawn[run]) for run in range(len(sizes))] == sizes
    shards = [sum(quotas[i] for quotas in drawn.values()) for i in range(5)]
    assert sum(shards) == sum(sizes) and max(shards) - min(shards) <= 1


def test_draws_follow_the_hypergeometric_law(spark):
    """Half of eight rows go to two shards of four: 0 to 4 to the first, with odds 1, 16, 36, 16, 1 of 70."""
    four = F.lit(4).cast("long")
    drawn = spark.range(7000).select(_split_quotas(F.array(four, four), four, 1, F.col("id"))[0].alias("rows"))
    counts = {row["rows"]: row["count"] for row in drawn.groupBy("rows").count().collect()}
    assert [counts[rows] / 100 for rows in range(5)] == pytest.approx([1, 16, 36, 16, 1], abs=3)


def brute_targets(sizes: dict, weights, growth, most):
    """Share, cut off what is above a limit and share again, until nothing is."""
    order = sorted(sizes, key=lambda source: (source is None, source or ""))
    weight = {source: weights[i % len(weights)] for i, source in enumerate(order)}
    full, total = {}, growth * sum(sizes.values())
    while True:
        free = [source for source in order if source not in full]
        left = total - sum(full.values())
        shares = {source: left * weight[source] / sum(weight[s] for s in free) for source in free}
        over = [source for source in free if shares[source] > most * sizes[source]]
        if not over:
            return full | shares
        full |= {source: most * sizes[source] for source in over}


def test_targets_equal_repeated_sharing(spark):
    sizes = {"a": 10, "b": 500, "ä": 90, "Z": 40, None: 70, "empty": 0}
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {row["source"]: row["target"] for row in source_targets(rows, (5, 2, 1), 1.5, 2.0).collect()}
    assert found == pytest.approx(brute_targets(sizes, (5, 2, 1), 1.5, 2.0))


def test_mix_meets_targets_and_repeats(spark):
    rows = spark.range(6000).select(
        F.col("id").alias("doc_id"),
        F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 7 == 0, None).otherwise(F.concat(F.lit("s"), F.col("id") % 5)).alias("source"),
        F.when(F.col("id") % 50 != 1, F.repeat(F.lit("wörd "), (F.col("id") % 40).cast("int"))).alias("text"),
    )
    first = mix_sources(rows, (5, 2, 1)).collect()
    assert sorted(first) == sorted(mix_sources(rows.repartition(3), (5, 2, 1)).collect())
    taken, target = Counter(), {}
    for row in first:
        taken[row["source"]] += row["copies"] * len((row["text"] or "").split())
        target[row["source"]] = row["target"]
        assert 0 <= row["copies"] <= 2
    assert len(first) == 6000
    for source, wanted in target.items():
        assert abs(taken[source] - wanted) <= 40


def test_short_documents_fill_the_gap_of_a_long_one(spark):
    size = F.when(F.col("doc_id") == 0, 1_000_000).otherwise(500)
    rows = spark.range(1001).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), size.cast("long").alias("words"))
    for seed in (0, 1):
        mixed = mix_sources(rows, (1,), growth=1.3, seed=seed, size=F.col("words")).collect()
        assert abs(sum(row["words"] * row["copies"] for row in mixed) - mixed[0]["target"]) <= 500


def test_documents_that_share_an_id_are_drawn_apart(spark, tmp_path):
    for key in (None, 7):
        folder = str(tmp_path / str(key))
        spark.range(1000).select(
            F.lit(key).cast("long").alias("doc_id"), F.lit("s").alias("source"), F.lit("a b").alias("text"), F.col("id")
        ).write.parquet(folder)
        first = mix_sources(spark.read.parquet(folder), (1,)).collect()
        assert abs(sum(2 * row["copies"] for row in first) - 3000) <= 2
        assert sorted(map(str, first)) == sorted(map(str, mix_sources(spark.read.parquet(folder), (1,)).collect()))


def test_mix_of_nothing_is_nothing(spark):
    empty = spark.createDataFrame([], "doc_id long, source string, text string")
    assert mix_sources(empty, (5, 2, 1)).count() == 0
    blank = spark.createDataFrame([(1, "a", None), (2, "a", "")], "doc_id long, source string, text string")
    assert [row["copies"] for row in mix_sources(blank, (5, 2, 1)).collect()] == [1, 1]
