"""The quality model: held-out accuracy on made-up texts, additivity and odd rows."""

from __future__ import annotations

import random

import numpy as np

from ledgerlens.llm.quality import MEASURES, Additive, cut_points, fit_quality, measures, score_quality, train


def made_up(size: int, seed: int) -> tuple[list[str], list[int]]:
    """Invented prose, and junk of three kinds: repeated, shouted or full of symbols."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choices("aeioustrnlé", k=draw.randint(2, 9)))
    texts, labels = [], []
    for _ in range(size):
        sentences = [[word() for _ in range(draw.randint(4, 12))] for _ in range(draw.randint(1, 20))]
        text = " ".join(" ".join(own).capitalize() + "." for own in sentences)
        labels.append(int(draw.random() < 0.7))
        if not labels[-1]:
            text = draw.choice((lambda: " ".join([word()] * 90), lambda: text.upper().replace(" ", "!! "), lambda: text.replace(" ", "## ")))()
        texts.append(text)
    return texts, labels


def test_quality_on_held_out_documents(spark):
    texts, labels = made_up(900, 1)
    rows = spark.createDataFrame([(i, text, 5, 0.5) for i, text in enumerate(texts)], "doc_id long, text string, label int, quality double")
    marks = spark.createDataFrame([(i, label) for i, label in enumerate(labels) if i % 3] + [(None, 1), (3, None), (7000, 0)], "doc_id long, quality int")
    model = fit_quality(rows, marks)
    scores = {row["doc_id"]: row["quality"] for row in score_quality(rows, model).collect()}
    right = [(scores[i] >= 0.5) == bool(labels[i]) for i in range(0, 900, 3)]
    assert np.mean(right) >= 0.97
    assert scores == {row["doc_id"]: row["quality"] for row in score_quality(rows, fit_quality(rows.repartition(5), marks)).collect()}


def test_odd_texts_and_labels(spark):
    rows = spark.createDataFrame([(1, None), (2, ""), (3, " \n"), (None, "word"), (5, "x" * 300_000 + " y" * 100_000)], "doc_id long, text string")
    marks = spark.createDataFrame([(1, 1), (5, 0)], "doc_id long, quality int")
    for labels in (marks, marks.where("quality = 1"), marks.limit(0)):
        found = {row["doc_id"]: row["quality"] for row in score_quality(rows, fit_quality(rows, labels)).collect()}
        assert len(found) == 5 and all(0 <= score <= 1 for score in found.values())
        assert found[1] == found[2] == found[3]
    assert score_quality(rows.limit(0), fit_quality(rows.limit(0), marks)).count() == 0


def test_pairs_explain_what_single_measures_cannot():
    draw = np.random.default_rng(0)
    values = np.zeros((4000, len(MEASURES)))
    values[:, :4] = draw.random((4000, 4))
    labels = ((values[:, 1] > 0.5) ^ (values[:, 3] > 0.5)).astype(float)
    model = train(values[:3000], labels[:3000])
    assert model.pairs[0] == (1, 3)
    assert ((model.score(values[3000:]) >= 0.5) == labels[3000:]).mean() > 0.9


def test_scores_are_sums_of_table_entries():
    edges = [np.array([0.5])] * len(MEASURES)
    tables = np.zeros((len(MEASURES), 2))
    tables[2, 1] = 1.5
    model = Additive(-1.0, edges, tables, edges, [(0, 2)], np.array([[[0.0, 0.25], [0.0, 0.0]]]))
    values = np.zeros((2, len(MEASURES)))
    values[1, 2] = 1
    assert np.allclose(np.log(model.score(values) / (1 - model.score(values))), [-1.0, 0.75])


def test_measures_cover_the_whole_text():
    assert len(cut_points(np.array([1.0, 1.0]), 8)) == 0
    plain = measures("one two three. " * 5000)
    assert plain != measures("one two three. " * 5000 + "#####")
    assert len(plain) == len(MEASURES)
