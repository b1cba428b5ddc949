"""Toxic documents and the sentences that make them so, learned from labels of whole documents.

A document is toxic if at least one of its sentences is: its score is the
noisy-or of its sentences' scores, one minus the product of their complements. Only documents are labelled, so the
sentence scores are trained through that formula (multiple-instance learning)
and then point to the offending sentences.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.columns import without

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"\w+")

# Labelled documents of each class that the model is fitted on; those with the smallest hash of their key.
SAMPLE_PER_CLASS = 3000
FEATURES = 1 << 20
STEMS = (3, 4, 5)
STEPS = 150
RATE = 0.1
# A feature gets a weight only if so many documents of one class speak for it, so that rare words are not learned by heart.
EVIDENCE = 2.0
# After the features are chosen, so many steps fit their weights alone.
REFIT = 50
# What clean documents count in training together; the others count the rest.
CLEAN_SHARE = 0.8
# Words whose weight a task remembers.
REMEMBERED = 500_000

SCORE = "score double, sentences array<struct<start:int,end:int,score:double>>"


def word_features(word: str) -> list[int]:
    """Numbers of a word and of its stems, so that inflected forms share what is learned."""
    return [crc32(part.encode()) % FEATURES for part in (word, *(f"{word[:n]}-" for n in STEMS))]


class Model(NamedTuple):
    """Weight of each feature, and what a sentence without known words scores."""

    weights: np.ndarray
    bias: float


def train(texts: Iterable[str], labels: Iterable[int]) -> Model:
    """Fit the sentence scores to document labels by gradient steps on the noisy-or likelihood.

    A penalty keeps the weights of rare words at zero; the last steps go without it.
    """
    numbers: dict[str, int] = {}
    tokens, sentences, documents = [], [], []
    toxic = np.array(list(labels), float)
    for document, text in enumerate(texts):
        for sentence in SENTENCE.findall(text or "") or [""]:
            found = {numbers.setdefault(word, len(numbers)) for word in WORD.findall(sentence.lower())}
            tokens.append(np.fromiter(found, np.int32, len(found)))
            sentences.append(len(found))
            documents.append(document)
    if not len(toxic):
        return Model(np.zeros(FEATURES), -20.0)
    owner = np.array(documents)
    sentence = np.repeat(np.arange(len(sentences)), sentences)
    token = np.concatenate(tokens)
    features = np.array([word_features(word) for word in numbers] or np.zeros((0, 1 + len(STEMS)), int))
    used, features = np.unique(features, return_inverse=True)
    features = features.reshape(len(numbers), 1 + len(STEMS))
    share = np.where(toxic == 1, (1 - CLEAN_SHARE) / max(1, toxic.sum()), CLEAN_SHARE / max(1, (toxic == 0).sum()))
    least = EVIDENCE * share[toxic == 1].max(initial=0.0)
    weights, bias = np.zeros(len(used)), -4.0
    speed, speed_bias = np.zeros(len(used)), 0.0
    pace, pace_bias = np.zeros(len(used)), 0.0
    for step in range(1, STEPS + REFIT + 1):
        sums = bias + np.bincount(sentence, weights[features].sum(axis=1)[token], len(sentences))
        chance = 1 / (1 + np.exp(-np.clip(sums, -30, 30)))
        clean = np.exp(np.bincount(owner, np.log1p(-np.minimum(chance, 1 - 1e-12)), len(toxic)))
        pull = share * np.where(toxic == 1, -clean / np.maximum(1 - clean, 1e-6), 1.0)
        slope = pull[owner] * chance
        by_word = np.bincount(token, slope[sentence], len(numbers))
        gradient = np.bincount(features.ravel(), np.repeat(by_word, features.shape[1]), len(used))
        if step <= STEPS:
            shrunk = np.sign(gradient) * np.maximum(np.abs(gradient) - least, 0)
            gradient = np.where(weights == 0, shrunk, gradient + least * np.sign(weights))
        speed, speed_bias = 0.9 * speed + 0.1 * gradient, 0.9 * speed_bias + 0.1 * slope.sum()
        pace, pace_bias = 0.99 * pace + 0.01 * gradient**2, 0.99 * pace_bias + 0.01 * slope.sum() ** 2
        grown, steady = 1 - 0.9**step, 1 - 0.99**step
        moved = weights - RATE * (speed / grown) / (np.sqrt(pace / steady) + 1e-7)
        weights = np.where((moved * weights < 0) | (weights == 0) & (step > STEPS), 0.0, moved)
        bias -= RATE * (speed_bias / grown) / (np.sqrt(pace_bias / steady) + 1e-7)
    full = np.zeros(FEATURES)
    full[used] = weights
    return Model(full, float(bias))


class Scorer:
    """Scores texts with a model, remembering the weights of words."""

    def __init__(self, model: Model, threshold: float):
        self.weights, self.bias, self.threshold = model.weights, model.bias, threshold
        self.known: dict[str, float] = {}

    def _word(self, word: str) -> float:
        if len(self.known) >= REMEMBERED:
            self.known.clear()
        weight = self.known[word] = float(sum(self.weights[i] for i in word_features(word)))
        return weight

    def score(self, text: str | None) -> tuple[float, list[tuple[int, int, float]]]:
        """Noisy-or of all sentences, and the sentences that reach the threshold on their own."""
        known = self.known
        spans, sums = [], []
        for match in SENTENCE.finditer(text or ""):
            total = self.bias
            for word in set(WORD.findall(match[0].lower())):
                weight = known.get(word)
                total += self._word(word) if weight is None else weight
            spans.append(match.span())
            sums.append(total)
        if not sums:
            spans, sums = [(0, 0)], [self.bias]
        chance = 1 / (1 + np.exp(-np.clip(np.array(sums), -30, 30)))
        score = -np.expm1(np.log1p(-np.minimum(chance, 1 - 1e-12)).sum())
        worst = [(*spans[i], float(chance[i])) for i in np.flatnonzero(chance >= self.threshold)]
        return min(1.0, max(0.0, float(score))), worst


def labelled_sample(
    documents: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "toxic", most: int = SAMPLE_PER_CLASS
) -> pd.DataFrame:
    """``text`` and ``label`` of at most ``most`` labelled documents of each class."""
    known = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).select(key, F.col(label).alias("label"))
    order = F.xxhash64(F.lit("sample"), F.col(key))
    chosen = known.where("label = 0").orderBy(order, key).limit(most).union(
        known.where("label = 1").orderBy(order, key).limit(most)
    )
    return documents.select(key, "text").join(F.broadcast(chosen), key).select("text", "label").toPandas()


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "toxic", most: int = SAMPLE_PER_CLASS
) -> Model:
    """Train on a sample of labelled documents that is bounded by ``most`` for each class.

    Without labels of a class the model knows nothing of it: with none at all every score is near 0.
    """
    sample = labelled_sample(documents, labels, key, label, most)
    return train(sample["text"], sample["label"])


def score_toxicity(documents: DataFrame, model: Model, threshold: float = 0.3, text: str = "text") -> DataFrame:
    """``documents`` with ``toxicity``: a ``score`` from 0 to 1 and the offending ``sentences`` (start, end, score).

    Sentences count as offending from ``threshold`` on. Whole texts are scored; null and empty ones count as
    one sentence without words. An existing column ``toxicity`` is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(SCORE)
    def score(texts: pd.Series) -> pd.DataFrame:
        scorer = Scorer(shared.value, threshold)
        return pd.DataFrame([scorer.score(one) for one in texts], columns=["score", "sentences"])

    return documents.select(*without(documents, "toxicity"), score(F.col(text)).alias("toxicity"))
