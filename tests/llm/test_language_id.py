"""Language labels against brute force, and held-out accuracy on languages made up for the tests."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from lakeforge.llm import language_id
from tests.conftest import spark

__all__ = ["spark"]

DOCS = "doc_id long, text string, lang string, score string, label string"  # the last two clash with names used inside
PARTS = {"aa": "ka ru mi to ne".split(), "bb": "stra ploek wurt eng isch".split(), "cc": "ção lhe ñu zeb ique".split()}


def speak(lang: str, n: int, seed: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(PARTS[lang], rng.integers(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, speak(lang, 40, i), lang, None, "x") for i, lang in enumerate(["aa", "bb", "cc"] * 30)]
    odd = [(900, None, "aa", None, None), (901, "", "bb", None, None), (902, speak("aa", 9, 1), None, None, None),
           (None, speak("aa", 9, 1), "bb", None, None), (903, "12 34", "dd", None, None)]
    return language_id.train(spark.createDataFrame(rows + odd + rows[:5], DOCS).repartition(3))


def test_messages_equal_all_labellings():
    rng = np.random.default_rng(1)
    start, change = rng.random(3) + 0.1, rng.random((3, 3)) + 0.1
    lengths = [1, 4, 2, 5, 1, 1]
    first = np.concatenate([np.eye(n, dtype=bool)[0] for n in lengths])
    e = rng.random((len(first), 3)) + 0.1
    a, b = language_id.forward_backward(e, first, start, change)
    got, at = a * b / (a * b).sum(1, keepdims=True), 0
    for n in lengths:
        want = np.zeros((n, 3))
        for labels in itertools.product(range(3), repeat=n):
            p = start[labels[0]] * np.prod([e[at + i, y] for i, y in enumerate(labels)])
            p *= np.prod([change[x, y] for x, y in itertools.pairwise(labels)])
            want[range(n), labels] += p
        assert np.allclose(got[at:at + n], want / want.sum(1, keepdims=True))
        at += n


def test_held_out_texts_and_mixed_text(spark, model, monkeypatch):
    assert model.labels == ["aa", "bb", "cc"]
    assert (np.diag(model.change) > (model.change.sum(1) - np.diag(model.change)) / 2).all()
    fresh = [(i, speak(lang, 1 + i, 5000 + i), lang, None, None) for i, lang in enumerate(["aa", "bb", "cc"] * 20)]
    mixed = f"{speak('aa', 30, 7)}, {speak('cc', 50, 8)}! {speak('bb', 20, 9)}"
    odd = [(100, None), (101, " "), (102, "12 ½ ?!"), (103, mixed), (103, mixed), (None, mixed), (104, "x" * 50_000),
           (105, speak("bb", 30_000, 3))]
    rows = spark.createDataFrame(fresh + [(i, t, None, None, None) for i, t in odd], DOCS).repartition(2)
    monkeypatch.setattr(language_id, "SLICE_WORDS", 500)
    got = language_id.identify(rows, model).collect()
    assert len(got) == len(fresh) + len(odd)
    by_id = {r.doc_id: r for r in got}
    assert sum(by_id[i].lang_pred == lang for i, _, lang, *_ in fresh[3:]) >= 55
    for i in (100, 101, 102):
        assert tuple(by_id[i])[1:] == ("und", 0.0, 0, [], [])
    assert by_id[103].run_langs == ["aa", "cc", "bb"]
    assert np.allclose(by_id[103].run_starts, [0, 30, 80], atol=1)
    assert by_id[103].lang_pred == "cc" and 0.4 < by_id[103].score < 0.6
    assert by_id[105].lang_pred == "bb" and by_id[105].n_words == 30_000 and by_id[104].n_words == 1
    assert all(0 <= r.score <= 1 for r in got)


def test_nothing_to_learn_from(spark):
    none = spark.createDataFrame([], DOCS)
    assert language_id.train(none) is None
    one = spark.createDataFrame([(1, "some text", None, None, None)], DOCS)
    assert [(r.lang_pred, r.score, r.n_words) for r in language_id.identify(one, None).collect()] == [("und", 0.0, 2)]
    assert language_id.identify(none, None).count() == 0
