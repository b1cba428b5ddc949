"""Text quality by a generalised additive model with pairwise interactions.

A text is reduced to a few measures, such as the share of repeated words. The model adds up one number for each
measure and each chosen pair of measures, read from lookup tables over bins. The tables are learned by
boosting: shallow trees over the bins of one measure, or of one pair, are fitted to what is still
unexplained, in turn, many times. Every table can be printed and read, and scoring is a sum of lookups.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.columns import without

# Labelled documents of each class that the model is fitted on: those with the smallest hash of their key.
SAMPLE_PER_CLASS = 20_000
BINS = 32
PAIR_BINS = 8
PAIRS = 10
ROUNDS = 200
PAIR_ROUNDS = 100
RATE = 0.1
# Cuts of a tree over one measure.
CUTS = 3
# Added to a leaf's weight, so that leaves with few documents stay near zero.
CAUTION = 5.0

SENTENCE_END = re.compile(r"[.!?…。！？]+(?=\s|$)")
LETTERS = bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256))
CAPITALS, DIGITS, SPACES = bytes(range(65, 91)), b"0123456789", b" \t\n\r\v\f"
COMMON_MARKS = b".,;:!?'\"()-"
MEASURES = (
    "words", "word length", "longest word", "distinct words", "most common word", "capitals", "digits", "common marks",
    "other marks", "words a sentence", "exclamation marks", "repeated lines", "words a line", "letters", "repeated pairs",
)


def measures(text: str | None) -> tuple[float, ...]:
    """The ``MEASURES`` of a whole text; all zero if it has no words."""
    data = (text or "").encode()
    words = data.split()
    if not words:
        return (0.0,) * len(MEASURES)
    count, solid = len(words), len(data) - sum(map(data.count, (b" ", b"\t", b"\n", b"\r", b"\v", b"\f")))
    letters = len(data) - len(data.translate(None, LETTERS))
    share = lambda kind: (len(data) - len(data.translate(None, kind))) / solid
    often = Counter(words)
    lines = [line for line in data.split(b"\n") if line.strip()]
    pairs = len(set(zip(words, words[1:])))
    marks = share(COMMON_MARKS)
    return (
        np.log1p(count),
        solid / count,
        np.log1p(max(map(len, words))),
        len(often) / count,
        max(often.values()) / count,
        share(CAPITALS),
        share(DIGITS),
        marks,
        1 - letters / solid - share(DIGITS) - marks,
        np.log1p(count / (1 + len(SENTENCE_END.findall(text)))),
        data.count(b"!") / count,
        1 - len(set(lines)) / len(lines),
        np.log1p(count / len(lines)),
        letters / solid,
        1 - pairs / max(1, count - 1),
    )


class Additive(NamedTuple):
    """Edges of each measure's bins, a table for each measure, and tables for pairs of measures over coarser bins."""

    start: float
    edges: list[np.ndarray]
    tables: np.ndarray
    coarse: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray

    def score(self, values: np.ndarray) -> np.ndarray:
        """Chance of the positive class for rows of measures."""
        total = np.full(len(values), self.start)
        for measure, edges in enumerate(self.edges):
            total += self.tables[measure][np.searchsorted(edges, values[:, measure], "right")]
        bins = [np.searchsorted(edges, values[:, measure], "right") for measure, edges in enumerate(self.coarse)]
        for (one, other), table in zip(self.pairs, self.pair_tables):
            total += table[bins[one], bins[other]]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def cut_points(values: np.ndarray, bins: int) -> np.ndarray:
    """Edges between up to ``bins`` bins of about equally many different values."""
    seen = np.unique(values)
    return np.unique(np.quantile(seen, np.arange(1, bins) / bins)) if len(seen) > 1 else np.zeros(0)


def leaf(pull: np.ndarray | float, weight: np.ndarray | float) -> np.ndarray | float:
    """A Newton step, held back where there is little weight."""
    return pull / (weight + CAUTION)


def tree(pull: np.ndarray, weight: np.ndarray, cuts: int = CUTS) -> np.ndarray:
    """Steps for the bins of one measure: a tree that makes the best cut, then the best within its parts."""
    parts, pulls, weights = [(0, len(pull))], np.append(0, np.cumsum(pull)), np.append(0, np.cumsum(weight))
    gain = lambda a, b: (pulls[b] - pulls[a]) ** 2 / (weights[b] - weights[a] + CAUTION)
    for _ in range(cuts):
        found = [
            (gain(a, c) + gain(c, b) - gain(a, b), a, c, b)
            for a, b in parts if b - a > 1
            for c in (np.arange(a + 1, b),)
        ]
        options = [(float(gains.max()), a, int(c[gains.argmax()]), b) for gains, a, c, b in found]
        if not options or max(options)[0] <= 1e-12:
            break
        _, a, c, b = max(options)
        parts.remove((a, b))
        parts += [(a, c), (c, b)]
    steps = np.zeros(len(pull))
    for a, b in parts:
        steps[a:b] = leaf(pulls[b] - pulls[a], weights[b] - weights[a])
    return steps


def pair_tree(pull: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Steps for the bins of a pair: the cut of one measure, and the other's within each side, that explain most.

    Also returns how much that explains.
    """
    best = (0.0, None)
    for turned in (False, True):
        pulls, weights = (table.T if turned else table for table in (pull, weight))
        across, heavy = np.cumsum(pulls, axis=0), np.cumsum(weights, axis=0)
        for cut in range(1, len(pulls)):
            steps, explained = np.zeros(pulls.shape), 0.0
            for rows, p, w in ((slice(0, cut), across[cut - 1], heavy[cut - 1]), (slice(cut, None), across[-1] - across[cut - 1], heavy[-1] - heavy[cut - 1])):
                own = tree(p, w, 1)
                steps[rows] = own
                explained += float((own * p).sum())
            if explained > best[0]:
                best = explained, steps.T if turned else steps
    return best if best[1] is not None else (0.0, np.zeros(pull.shape))


def train(values: np.ndarray, labels: np.ndarray) -> Additive:
    """Fit the tables by cyclic boosting: all measures first, then the pairs that explain most of the rest."""
    count = len(MEASURES)
    edges = [cut_points(values[:, i], BINS) if len(values) else np.zeros(0) for i in range(count)]
    coarse = [cut_points(values[:, i], PAIR_BINS) if len(values) else np.zeros(0) for i in range(count)]
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    start = float(np.log(share / (1 - share)))
    tables = np.zeros((count, BINS))
    if not len(labels) or labels.min() == labels.max():
        return Additive(start, edges, tables, coarse, [], np.zeros((0, PAIR_BINS, PAIR_BINS)))
    bins = [np.searchsorted(own, values[:, i], "right") for i, own in enumerate(edges)]
    rough = [np.searchsorted(own, values[:, i], "right") for i, own in enumerate(coarse)]
    total = np.full(len(labels), start)

    def rest() -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return labels - chance, chance * (1 - chance)

    for _ in range(ROUNDS):
        for i, own in enumerate(bins):
            pull, weight = rest()
            steps = RATE * tree(np.bincount(own, pull, BINS), np.bincount(own, weight, BINS))
            tables[i] += steps
            total += steps[own]

    def spread(pair: tuple[int, int], amounts: np.ndarray) -> np.ndarray:
        return np.bincount(rough[pair[0]] * PAIR_BINS + rough[pair[1]], amounts, PAIR_BINS**2).reshape(PAIR_BINS, PAIR_BINS)

    pull, weight = rest()
    ranked = sorted(combinations(range(count), 2), key=lambda pair: -pair_tree(spread(pair, pull), spread(pair, weight))[0])
    pairs = ranked[:PAIRS]
    pair_tables = np.zeros((len(pairs), PAIR_BINS, PAIR_BINS))
    for _ in range(PAIR_ROUNDS):
        for i, pair in enumerate(pairs):
            pull, weight = rest()
            steps = RATE * pair_tree(spread(pair, pull), spread(pair, weight))[1]
            pair_tables[i] += steps
            total += steps[rough[pair[0]], rough[pair[1]]]
    return Additive(start, edges, tables, coarse, pairs, pair_tables)


def _measured(texts: Iterable[str | None]) -> np.ndarray:
    return np.array([measures(text) for text in texts]).reshape(-1, len(MEASURES))


def fit_quality(
    documents: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality", most: int = SAMPLE_PER_CLASS
) -> Additive:
    """Train on at most ``most`` labelled documents of each class, chosen by a hash of their key.

    Labels other than 0 and 1 and rows without a key are left out. Texts are measured where they lie; only the measures are
    gathered. With labels of one class or none, every text scores the same.
    """

    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return pd.Series(list(_measured(texts)))

    known = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).select(F.col(key).alias("of"), F.col(label).alias("label"))
    order = F.xxhash64(F.lit("quality"), "of")
    chosen = known.where("label = 0").orderBy(order, "of").limit(most).union(known.where("label = 1").orderBy(order, "of").limit(most))
    texts = documents.select(F.col(key).alias("id"), F.col("text").alias("own"))
    sample = texts.join(F.broadcast(chosen), F.col("id") == F.col("of")).select("id", measured("own").alias("values"), "label").toPandas()
    # In a fixed order, so that sums and with them the model do not depend on the order in which tasks finish.
    sample = sample.assign(text=sample["values"].map(tuple)).sort_values(["id", "text", "label"])
    return train(np.array(sample["values"].tolist()).reshape(-1, len(MEASURES)), sample["label"].to_numpy(float))


def score_quality(documents: DataFrame, model: Additive, text: str = "text") -> DataFrame:
    """``documents`` with ``quality``, the chance from 0 to 1 that a text would be labelled good.

    Whole texts are measured; null and empty ones count as texts without words. An existing column ``quality``
    is replaced.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(_measured(texts)))

    return documents.select(*without(documents, "quality"), score(F.col(text)).alias("quality"))
