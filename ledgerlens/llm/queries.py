"""Corpus jobs over a folder of tables: each applies one operator to a whole table and returns a compact result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.decontamination import benchmark_matches
from ledgerlens.llm.main_text import extract_main_text
from ledgerlens.llm.mixing import mix_sources, word_count
from ledgerlens.llm.credentials import BASE_RULES, find_secrets
from ledgerlens.llm.personal_data import KINDS, find_personal_data
from ledgerlens.llm.quality import fit_quality, score_quality
from ledgerlens.llm.sharding import shuffle_into_shards
from ledgerlens.llm.simhash import near_duplicates
from ledgerlens.llm.toxicity import fit_toxicity, score_toxicity
from ledgerlens.llm.warc import new_archive_folder, read_archives, write_archives

SHARDS = 8
SOURCE_WEIGHTS = (5, 2, 1)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One table of the folder."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents to eight shards whose row counts differ by one at most, in uniformly random order."""
    text = F.coalesce("text", F.lit(""))
    rows = read(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return shuffle_into_shards(rows, SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def mix_document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Choose how often each document enters a mix with weighted sources, half as large again as the corpus."""
    rows = read(spark, folder, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mix_sources(rows, SOURCE_WEIGHTS, size=F.col("size")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def span_list(spans: Column | str) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")


def span_count(spans: str, kind: str) -> Column:
    """``n_<kind>``: how many of the spans are of that kind."""
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Count and locate credentials in all documents."""
    found = find_secrets(read(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "secrets")
    base = F.filter("secrets", lambda span: span["order"] < len(BASE_RULES))
    counts = [span_count("secrets", rule.kind) for rule in BASE_RULES]
    return found.select(
        "doc_id", *counts, F.sha2(span_list(base), 256).alias("base_sha256"), span_list("secrets").alias("spans")
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose fingerprints over four-word shingles differ in four bits or fewer."""
    found = near_duplicates(read(spark, folder, "documents"), shingle=4, distance=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat ten or more words of a benchmark item, and which items."""
    found = benchmark_matches(
        read(spark, folder, "documents").select("doc_id", "text"), read(spark, folder, "benchmark"), window=10
    )
    items = F.array_sort(F.array_distinct(F.col("overlap.matches.item")))
    return found.select(
        "doc_id",
        F.col("overlap.words").alias("n_words"),
        F.col("overlap.n_hit").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.col("overlap.n_hit") > 0).alias("contaminated"),
    )


TOXIC_FROM = 0.3


def held_out() -> Column:
    """Documents whose labels are kept for testing: a quarter, by a checksum of their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents for toxicity with a model that never saw the labels of the held-out quarter."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    model = fit_toxicity(documents, read(spark, folder, "labels").where(~held_out()))
    return score_toxicity(documents, model, TOXIC_FROM).select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("toxicity.score").alias("score"),
        (F.col("toxicity.score") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents for quality with a model that never saw the labels of a held-out third."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    documents = read(spark, folder, "documents").select("doc_id", "text")
    model = fit_quality(documents, read(spark, folder, "labels").where(~held_out))
    return score_quality(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("quality").alias("score"),
        (F.col("quality") >= 0.5).cast("int").alias("predicted"),
    )


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC bundles, repeated payloads as revisits, and report what the archives say on reading."""
    archives = new_archive_folder(spark)
    index = write_archives(read(spark, folder, "pages"), archives, date="2024-01-01T00:00:00Z")
    return read_archives(index, archives, payloads=False).select(
        F.col("id").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        F.col("type").alias("record_type"),
        F.col("refers_to").cast("long").alias("refers_to"),
    )


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page."""
    return extract_main_text(read(spark, folder, "pages")).select(
        "page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars")
    )


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Count and locate e-mail and IP addresses, card and phone numbers in all documents."""
    found = find_personal_data(read(spark, folder, "documents").select("doc_id", "text")).withColumn(
        "base", F.filter("personal", lambda span: span["exact"])
    )
    return found.select(
        "doc_id",
        *[span_count("base", kind) for kind in KINDS],
        F.sha2(span_list("base"), 256).alias("base_sha256"),
        span_list("personal").alias("spans"),
    )
