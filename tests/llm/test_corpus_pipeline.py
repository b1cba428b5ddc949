"""The pipeline's stages on small tables with odd rows."""

from __future__ import annotations

import random

import corpus_pipeline
from pyspark.sql import functions as F

from ledgerlens.session import new_run_dir


def test_stages_keep_columns_and_drop_what_they_find(spark):
    draw = random.Random(4)
    prose = lambda n: " ".join("".join(draw.choice("abcdefghij") for _ in range(6)) for _ in range(n))
    passage = prose(12)
    texts = {i: prose(60) for i in range(60)}
    texts |= {i: f"{prose(20)}. Some idiotic word {prose(9)}" for i in range(60, 90)}
    texts |= {100: texts[1], 101: texts[1] + " ", 102: None, 103: "", 104: f"{prose(30)} {passage} {prose(5)}"}
    folder = new_run_dir(spark, "test")
    rows = [(i, text, None if i % 9 == 0 else f"s{i % 3}", "x") for i, text in texts.items()]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, shard string")
    documents.write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(60 <= i < 90)) for i in range(90)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    docs, kept = documents, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        kept[name] = [row["doc_id"] for row in docs.collect()]
        assert docs.columns == documents.columns if name != "sharding" else "slot" in docs.columns
    clean = set(range(60)) - {1}
    assert set(kept["toxicity"]) == set(texts) - set(range(60, 90))
    assert len(kept["near duplicates"]) == 62 and clean | {104} <= set(kept["near duplicates"])
    assert set(kept["near duplicates"]) - set(kept["benchmark decontamination"]) == {104}
    assert len(kept["source mixing"]) == len(kept["sharding"]) > 0
    assert corpus_pipeline.run(spark, folder).where(F.col("slot").isNull()).count() == 0


def test_documents_predicted_toxic_are_left_out(spark, monkeypatch):
    folder = new_run_dir(spark, "test")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    score = F.struct(F.col("text").cast("double").alias("score")).alias("toxicity")
    monkeypatch.setattr(corpus_pipeline, "fit_toxicity", lambda docs, labels: None)
    monkeypatch.setattr(corpus_pipeline, "score_toxicity", lambda docs, *_: docs.select("*", score))
    docs = spark.createDataFrame([(1, "0.29"), (2, "0.3"), (3, "0.45"), (4, "0.6")], "doc_id long, text string")
    assert [row["doc_id"] for row in corpus_pipeline.drop_toxic(spark, docs, folder).collect()] == [1]


def test_stages_accept_an_empty_table(spark):
    folder = new_run_dir(spark, "test")
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    empty.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
