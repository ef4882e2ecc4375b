"""Ranked search against scores computed for every pair, on texts made up for the tests."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from lakeforge.llm import lexical_search
from tests.conftest import spark

__all__ = ["spark"]

DOCS = "doc_id long, text string, m string, score string"  # the last two clash with names used inside
ITEMS = "item_id int, text string, rank string"


def made_up() -> list[tuple]:
    rng = np.random.default_rng(3)
    words = ["".join(rng.choice(list("abcdeé1"), rng.integers(1, 4))) for _ in range(80)]
    texts = [" ".join(rng.choice(words, int(rng.integers(1, 90)))) for _ in range(300)]
    odd = [None, "", " ?! ", "Ab" * 20_000, " ".join(words * 300), *["same Text, abc bcd"] * 30]
    return [*enumerate(texts + odd), (None, "same text abc bcd"), (7, texts[7])]


def terms(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda x: x[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def every_pair(docs: list[tuple], items: dict, top: int) -> list[tuple]:
    counts = [(i, Counter(terms(t))) for i, t in docs]
    full = [c.total() for _, c in counts if c]
    n_docs, n_words, out = len(full), sum(full), []
    for item, text in items.items():
        scored = []
        for i, c in counts:
            m, score = 25 + 75 * c.total() * n_docs // max(n_words, 1), 0
            for t in terms(text):
                if c[t]:
                    df = sum(t in other for _, other in counts)
                    w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                    score += w * (10**9 * c[t] // (1000 * c[t] + 8 * m))
            if score:
                scored.append((-score, i is None, i or 0, i))
        out += [(item, n + 1, x[3], -x[0]) for n, x in enumerate(sorted(scored, key=lambda x: x[:3])[:top])]
    return out


@pytest.mark.parametrize("block_chars, group_terms, slice_rows", [(10**6, 2048, 2048), (400, 20, 7)])
def test_search_equals_every_pair(spark, monkeypatch, block_chars, group_terms, slice_rows):
    docs = made_up()
    items = {1: docs[5][1], 2: "Same text ABC abc", 3: "unknown zzz", 4: None, 5: "", None: docs[9][1], 6: "é " * 200 + docs[11][1]}
    rows = [(i, t, "r") for i, t in items.items()] + [(1, items[1], "again")]
    monkeypatch.setattr(lexical_search, "GROUP_TERMS", group_terms)
    monkeypatch.setattr(lexical_search, "SLICE", slice_rows)
    found = lexical_search.search(
        spark.createDataFrame([(*d, "x", "y") for d in docs], DOCS).repartition(3), spark.createDataFrame(rows, ITEMS),
        top=12, block_chars=block_chars)
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, every_pair(docs, items, 12)))


def test_small_groups_and_slices_give_the_same_best():
    """One task's search, with strata cut and items apart, against all at once."""
    rng = np.random.default_rng(4)
    n, v = 400, 30
    table = rng.integers(0, 9, (n, v)) * (rng.random((n, v)) < 0.2)
    doc, term = np.nonzero(table)
    strata = np.array([0, 1, 90, 91, 250, n])
    weights = [{int(t): int(rng.integers(1, 50)) for t in rng.choice(v, 5, replace=False)} for _ in range(9)]
    group = lexical_search.ItemGroup(list(enumerate(weights)), v, 4)
    group.search(list(range(n)), strata, doc, term, table[doc, term])
    for i, w in enumerate(weights):
        scores = sum(table[:, t] * x for t, x in w.items())
        want = sorted((-int(s), d) for d, s in enumerate(scores) if s > 0)[:4]
        assert [(s, k) for s, _, k in group.best[i]] == want


def test_nothing_to_search(spark):
    docs, items = spark.createDataFrame([], DOCS), spark.createDataFrame([], ITEMS)
    assert lexical_search.search(docs, items).count() == 0
    assert lexical_search.search(docs, spark.createDataFrame([(1, "a", None)], ITEMS)).count() == 0
    assert lexical_search.search(spark.createDataFrame([(1, "a", None, None)], DOCS), items).count() == 0
