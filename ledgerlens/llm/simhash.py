"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints are compared, not documents: copies share one. The 64 bits are cut
into blocks; two fingerprints that differ in at most ``distance`` bits agree on
all but that many blocks, so joining on every choice of the remaining blocks
misses no pair. Large families of near copies would make many pairs there.
Fingerprints that differ inside one group of at most ``distance`` bits are close for
certain and are linked first, without pairs; the join then only compares
fingerprints of different families.
"""

from __future__ import annotations

import math
from itertools import combinations, islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.components import connected_components
from ledgerlens.session import materialize

BITS = 64
SEED = 42
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle: int) -> int:
    """Majority of the bits of all shingles' hashes, as a signed long; 0 without words.

    Words are separated by ASCII white space and A-Z count as a-z. A text shorter than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    count = max(1, len(words) - shingle + 1)
    spans = zip(starts[:count].tolist(), ends[-count:].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(BITS, np.int64)
    for _ in range(0, count, HASHES_AT_ONCE):
        hashes = [digest(line[start:end], SEED) for start, end in islice(spans, HASHES_AT_ONCE)]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle: int) -> Column:
    """SimHash fingerprints of whole texts as longs."""

    @F.pandas_udf("long")
    def batch(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(one, shingle) for one in texts], dtype="int64")

    return batch(text)


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _masks(groups: int) -> list[int]:
    edges = [BITS * i // groups for i in range(groups + 1)]
    return [((1 << high) - 1) ^ ((1 << low) - 1) for low, high in zip(edges, edges[1:])]


def block_masks(distance: int, prints: int) -> list[int]:
    """Bits to join on: every choice of blocks that a close pair can agree on.

    The more fingerprints there are, the more bits a choice has, so that few unrelated ones meet.
    """
    blocks = distance + 2
    while BITS * (blocks - distance) / blocks < math.log2(max(2, prints)) + 2 and blocks < BITS:
        blocks += 1
    return [_signed(sum(chosen)) for chosen in combinations(_masks(blocks), blocks - distance)]


def _keyed(prints: DataFrame, masks: list[int]) -> DataFrame:
    """Each row once per mask, with ``mask`` (its number) and ``bits``."""
    choices = F.array(*[F.struct(F.lit(i).alias("mask"), F.lit(mask).alias("kept")) for i, mask in enumerate(masks)])
    return prints.select("*", F.inline(choices)).withColumn("bits", F.col("print").bitwiseAND(F.col("kept"))).drop("kept")


def link_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """``print`` and ``family`` for distinct fingerprints: the same family if a chain of close ones joins them."""
    near = [_signed(((1 << BITS) - 1) ^ mask) for mask in _masks(-(-BITS // distance))] if distance else []
    if not near:
        return prints.select("print", F.col("print").alias("family"))
    certain = (
        _keyed(prints, near)
        .groupBy("mask", "bits")
        .agg(F.min("print").alias("a"), F.max("print").alias("b"), F.count("*").alias("prints"))
        .where("prints > 1")
    )
    certain = materialize(certain)
    stars = _keyed(prints, near).join(certain, ["mask", "bits"]).select("a", F.col("print").alias("b"))
    families = _families(prints, connected_components(stars))
    families = materialize(
        families.join(families.groupBy("family").agg(F.count("*").alias("size")), "family").select(
            "print", F.struct((-F.col("size")).alias("size"), "family").alias("family")
        )
    )
    keyed = _keyed(families, block_masks(distance, families.count()))
    mixed = materialize(
        keyed.groupBy("mask", "bits")
        .agg(F.min("family").alias("largest"), F.max("family").alias("smallest"))
        .where("largest != smallest")
        .select("mask", "bits", "largest")
    )
    met = keyed.join(mixed, ["mask", "bits"])
    left = met.select("mask", "bits", F.col("print").alias("one"), F.col("family.family").alias("a"))
    right = met.where("family != largest").select(
        "mask", "bits", F.col("print").alias("other"), F.col("family.family").alias("b")
    )
    close = left.join(right, ["mask", "bits"]).where(
        (F.col("a") != F.col("b")) & (F.bit_count(F.col("one").bitwiseXOR(F.col("other"))) <= distance)
    )
    merged = connected_components(close.select("a", "b").distinct())
    found = families.select("print", F.col("family.family").alias("family"))
    return (
        found.join(merged, F.col("family") == F.col("node"), "left")
        .select("print", F.coalesce("component", "family").alias("family"))
    )


def _families(prints: DataFrame, components: DataFrame) -> DataFrame:
    return prints.join(components, F.col("print") == F.col("node"), "left").select(
        "print", F.coalesce("component", "print").alias("family")
    )


def near_duplicates(
    documents: DataFrame, shingle: int = 4, distance: int = 4, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``key``, ``fingerprint`` (long) and ``component_id`` for every row of ``documents``.

    ``component_id`` is the smallest key among the documents that a chain of fingerprints at most
    ``distance`` bits apart joins. Texts without words have the fingerprint 0 and link like others. Rows that
    repeat a key stay; a null key is never a component's smallest unless there is no other.
    """
    rows = materialize(documents.select(F.col(key).alias("key"), fingerprints(F.col(text), shingle).alias("print")))
    first = materialize(rows.groupBy("print").agg(F.min("key").alias("first")))
    families = materialize(link_fingerprints(first.select("print"), distance))
    smallest = families.join(first, "print").groupBy("family").agg(F.min("first").alias("component_id"))
    named = families.join(smallest, "family").select("print", "component_id")
    return rows.join(named, "print").select(
        F.col("key").alias(key), F.col("print").alias("fingerprint"), "component_id"
    )
