"""From raw documents to training shards: filter, de-duplicate, decontaminate, mix and shard.

Each stage takes (spark, docs, folder) and returns a DataFrame that is written as
Parquet and read again as the next stage's ``docs``. Stages keep all columns of
the documents; the last adds ``shard`` and ``slot``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.decontamination import benchmark_matches
from ledgerlens.llm.mixing import mix_sources
from ledgerlens.llm.sharding import shuffle_into_shards
from ledgerlens.llm.simhash import near_duplicates
from ledgerlens.llm.toxicity import fit_toxicity, score_toxicity
from ledgerlens.session import materialize, new_run_dir

TOXIC_FROM = 0.3
SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 8


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that a model trained on the folder's ``labels`` finds toxic; texts without words stay."""
    model = fit_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    scored = score_toxicity(docs.select(F.struct("*").alias("doc"), "text"), model, TOXIC_FROM)
    return scored.where(F.col("toxicity.score") < TOXIC_FROM).select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies.

    Rows are numbered in a written copy, so repeated and missing ids do not matter. Texts without words are
    copies of one another.
    """
    rows = materialize(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")))
    groups = near_duplicates(rows.select("row", F.col("doc.text").alias("text")), shingle=4, distance=4, key="row")
    return rows.join(groups.where("row = component_id").select("row"), "row").select("doc.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that repeat ten or more words of an item of the folder's ``benchmark``."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    found = benchmark_matches(docs.select(F.struct("*").alias("doc"), "text"), benchmark, window=10)
    return found.where(F.col("overlap.n_hit") == 0).select("doc.*")


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents until each source has its share of the corpus."""
    rows = docs.select(F.struct("*").alias("doc"), "doc_id", "source", "text")
    return mix_sources(rows, SOURCE_WEIGHTS).select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select(
        "doc.*"
    )


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Deal the documents to shards of equal size in random order."""
    return shuffle_into_shards(docs, SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents`` and return the sharded corpus."""
    work = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, sf_dir), f"{work}/{number}")
    return docs
