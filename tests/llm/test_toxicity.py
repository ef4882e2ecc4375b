"""Toxicity scores: pairs of terms, rare terms and odd rows. All texts are made up for the tests."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from lakeforge.llm import toxicity
from tests.conftest import spark

__all__ = ["spark"]


def test_score_is_the_sum_over_terms_and_pairs():
    rng = np.random.default_rng(5)
    machine = toxicity.FactorizationMachine(np.arange(9), -0.3, rng.normal(size=9), rng.normal(size=(9, 4)))
    for rows in ([], [3], [0, 4, 8], list(range(9))):
        total = -0.3 + sum(machine.weights[i] for i in rows)
        total += sum(float(machine.factors[i] @ machine.factors[j]) for i, j in itertools.combinations(rows, 2))
        assert machine.score(rows) == pytest.approx(1 / (1 + np.exp(-total)))


def test_pairs_tell_what_no_sum_of_weights_can():
    # Either term alone is toxic, both together or neither are not: terms that only add up get a quarter wrong.
    found = [np.array(x, int) for x in ([], [0], [1], [0, 1])] * 50
    machine = toxicity.fit(found, np.array([0, 1, 1, 0] * 50, float), np.arange(2))
    assert [machine.score(x) > 0.5 for x in ([], [0], [1], [0, 1])] == [False, True, True, False]


def _word(rng: np.random.Generator) -> str:
    return "".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), 9))


def test_texts_with_only_rare_insults_score_high(spark):
    rng = np.random.default_rng(8)
    insults, common = [_word(rng) for _ in range(200)], [_word(rng) for _ in range(300)]
    picks = rng.choice(common, (20_000, 12))
    # Every tenth text is toxic and has one of 200 insults, so each insult stands in one text of two thousand.
    rows = [(i, " ".join([*words, insults[i // 10 % 200]] if i % 10 == 0 else words), int(i % 10 == 0))
            for i, words in enumerate(picks)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scores = toxicity.score_with_labels(table.drop("toxic"), table.select("doc_id", "toxic")).where("held_out").collect()
    caught = [r.predicted for r in scores if r.doc_id % 10 == 0]
    assert np.mean(caught) > 0.85 and np.mean([r.predicted for r in scores if r.doc_id % 10]) < 0.01


def test_odd_rows_get_a_score_and_missing_ids_stay(spark):
    texts = [None, "", " ", "vile " * 40_000, "vile", "vile", "kind"] + ["vile words", "kind words"] * 60
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)] + [(None, "kind", "s")],
                                 "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, None if i == 5 else int("vile" in (t or ""))) for i, t in enumerate(texts)],
                                   "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity.score_with_labels(docs, labels).collect()}
    assert len(got) == len(texts) + 1 and all(0 <= r.score <= 1 for r in got.values())
    assert got[0].score == got[1].score == got[2].score and got[3].score == got[4].score == got[5].score
    kept = toxicity.drop_toxic(docs, labels)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {None} | {i for i, t in enumerate(texts) if "vile" not in (t or "")}
