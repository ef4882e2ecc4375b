"""The corpus operators against brute force, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakeforge.llm import (
    bpe,
    decontamination,
    exact_dedup,
    language_model,
    licenses,
    near_duplicates,
    repeated_passages,
    sharding,
    token_counts,
    toxicity,
)
from tests.conftest import spark

__all__ = ["spark"]

DOCS = "doc_id long, text string, spans string, source string"  # ``spans`` clashes with a name used inside


def prose(seed: int, n: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("aeioumnrst"), rng.integers(2, 9))) for _ in range(n))


BASE = prose(1, 300)
ODD = [(0, None), (1, ""), (2, " \t\n"), (3, "?! ..."), (4, "one"), (5, "one"), (6, "One  two\tthree"), (7, "one two three"),
       (8, "x" * 30_000), (9, BASE), (10, BASE), (11, BASE.replace(" ", "  ")), (12, BASE + " end"), (13, prose(2, 4000)),
       (14, prose(3, 80) + " " + " ".join(BASE.split()[100:160]) + " " + prose(4, 90)), (15, "東京" * 3000), (None, BASE),
       (16, "it's <|endoftext|> É ß \x1c á")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "s", None) for i, t in ODD], DOCS).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def by_key(df) -> dict:
    return {r[0]: r for r in df.collect()}


def test_encoding_equals_the_library(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.WORD_TOKENIZER)
    tok, got = Tokenizer.from_file(path), by_key(bpe.encode_documents(docs, path))
    small = bpe.ChunkEncoder(path, chunk_bits=3)
    for i, t in ODD:
        want = tok.encode(t or "", add_special_tokens=False).ids
        packed = np.array(want, "<u4").tobytes()
        assert bytes(got[i].ids) == packed == small.encode([t or ""])[0]
        assert got[i].decoded == tok.decode(want, skip_special_tokens=False)


def test_language_model_counts_and_scores(docs):
    train = docs["doc_id"] % 3 != 0
    got = by_key(language_model.score_documents(docs, train))
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), "\0"] for i, t in ODD}
    seen = Counter(w for i, ws in tokens.items() if i is not None and i % 3 for w in ws)
    n, v = sum(seen.values()), len(seen)
    for i, ws in tokens.items():
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(ws), sum(w in seen for w in ws), n)
        assert math.isclose(got[i].base_score, sum(math.log10((seen[w] + 0.5) / (n + 0.5 * (v + 1))) for w in ws))
        assert got[i].score < 0


def test_contamination_equals_a_plain_scan(spark, docs):
    bench = spark.createDataFrame([("a", " ".join(BASE.split()[:40])), ("b", "ONE two"), ("c", None), ("d", "--"),
                                   (None, "one"), ("a", "one two")], "item_id string, text string")
    for block in (16_000_000, 60):  # one broadcast, then one per few items
        got = by_key(decontamination.with_hits(decontamination.find_contamination(
            docs.where("doc_id is not null"), bench, block_chars=block)))
        assert (got[9].n_hit, got[9]["items"]) == (40, ["a"])
        assert (got[7].n_hit, got[7]["items"]) == (2, ["a", "b"])
        assert [got[i].n_hit for i in (0, 1, 2, 3, 4, 13)] == [0] * 6
    assert decontamination.remove_spans("A, b c! d", [1, 3]) == "A, ! d"


def test_shards_are_gapless_and_growth_moves_rows_to_the_new_one_only(spark):
    rows = spark.range(30_000).selectExpr("id doc_id", "cast(id as string) text")
    got = sharding.assign_shards(rows).toPandas()
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in got.groupby("shard"))
    assert set(got[got["shard"] != got.grown_shard].grown_shard) == {16}
    assert got["shard"].value_counts().between(1600, 2150).all()


def test_exact_duplicates(docs):
    got = by_key(exact_dedup.duplicate_groups(docs))
    groups: dict = {}
    for i, t in ODD:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", t or ""), []).append(i)
    for text, ids in groups.items():
        first = min(i for i in ids if i is not None)
        for i in ids:
            assert tuple(got[i])[1:] == (first, len(ids), i == first, hashlib.sha256(text.encode()).hexdigest())


def test_cuckoo_index_grows_and_forgets():
    index, keys = exact_dedup.CuckooIndex(buckets=2), [hashlib.sha256(bytes([i, j])).digest() for i in range(20) for j in range(99)]
    for k in keys:
        index.insert([k])
    assert all(index.get(k) for k in keys) and len(list(index)) == len(keys)
    assert all(index.delete(k) for k in keys[::2]) and not index.delete(keys[0])
    assert [bool(index.get(k)) for k in keys[:4]] == [False, True, False, True]


def test_toxicity_learns_on_held_out_rows(spark):
    # Made-up texts: every third one holds an insult
    rows = [(i, prose(i, 30) + (" moron " if i % 3 == 0 else " ") + prose(i + 5000, 9), int(i % 3 == 0)) for i in range(900)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    got = toxicity.score_with_labels(table.drop("toxic"), table.select("doc_id", "toxic")).where("held_out").collect()
    assert sum(r.predicted == int(r.doc_id % 3 == 0) for r in got) >= 0.98 * len(got)


def test_licences_are_stated_or_inherited(spark):
    files = [(1, "a/LICENSE", "Released under the MIT License."), (2, "a/b/x.py", "x = 1"), (3, "c/x.py", None),
             (4, "a/b/y.py", "#\n# Licensed under the Apache License, Version 2.0\n"), (5, None, "free text"), (6, "a/b/c/COPYING", "none")]
    got = by_key(licenses.file_licences(spark.createDataFrame(files, "file_id long, path string, text string")))
    assert [got[i].licence for i in range(1, 7)] == ["MIT", "MIT", None, "Apache-2.0", None, "MIT"]
    assert got[2].inherited_from == "a"


def test_repeated_passages_equal_a_plain_scan(docs):
    got = {r.doc_id for r in repeated_passages.repeated_passages(docs).collect()}
    assert got == {9, 10, 11, 12, 14}


def test_passages_whose_parts_also_stand_elsewhere(spark):
    rng, rows, want = np.random.default_rng(3), [], {}
    for i in range(0, 400, 4):
        n = int(rng.integers(50, 91))
        passage, half = prose(1000 + i, n).split(), n // 2
        for j, part in enumerate((passage[:half], passage[half:], passage, passage)):
            before = int(rng.integers(0, 60))
            rows.append((i + j, " ".join([*prose(9000 + i + j, before).split(), *part, *prose(5000 + i + j, 40).split()])))
            if j > 1:
                want[i + j] = (before, before + n, i + 2)
    got = repeated_passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.start, r.end, r.first_id) for r in got} == want and len(got) == len(want)


def test_one_copy_of_every_passage_stays(spark):
    a, b, c = (prose(i, 55) for i in (71, 72, 73))
    rows = [(0, None), (1, a), (5, f"{a} {b}"), (9, b), (10, f"{prose(74, 20)} {b} {c}"), (11, f"{c} {prose(75, 9)}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = repeated_passages.remove_repeats(docs, repeated_passages.repeated_passages(docs)).collect()
    assert {r.doc_id: (r.text or "").split() for r in kept} == {
        0: [], 1: a.split(), 5: b.split(), 9: [], 10: f"{prose(74, 20)} {c}".split(), 11: prose(75, 9).split()}


def test_token_counts_equal_the_best_segmentation():
    scores = {"▁": -3.0, "▁a": -2.0, "ab": -2.5, "b": -2.0, "▁ab": -4.5, "c": -1.0}
    counter = token_counts.TrieCounter(scores)

    def best(s: str) -> tuple[float, int]:
        if not s:
            return 0.0, 0
        options = [(scores[s[:n]] + best(s[n:])[0], -1 + best(s[n:])[1]) for n in range(1, len(s) + 1) if s[:n] in scores]
        size = len(s[0].encode())
        return max([*options, (size * counter.byte_score + best(s[1:])[0], -size + best(s[1:])[1])])

    words = ["ab", "abc", "abcab", "é", "cab", "b"]
    assert counter.count([" ".join(words), ""]) == [(6, -sum(best("▁" + w)[1] for w in words)), (0, 0)]


def test_near_duplicates(docs):
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert {i for i, c in got.items() if c == 9} == {9, 10, 11, 12}
    assert (got[5], got[7], got[None]) == (4, 6, None)
    assert all(got[i] == i for i in (0, 1, 2, 3, 8, 13, 14, 15, 16))


@pytest.mark.parametrize("n", [300, 200_000])
def test_samples_agree_as_often_as_texts_are_similar(n):
    rng, sampler, agreeing, similar = np.random.default_rng(7), near_duplicates.Sampler(), [], []
    for _ in range(12):
        h, weight = rng.integers(0, 2**64, n + n // 13, dtype=np.uint64), rng.uniform(1.5, 2.5, n + n // 13).astype(np.float32)
        weight[:n // 13] *= 1.3
        weight[n:] *= 1.3
        texts = [(h[at], weight[at]) for at in (np.argsort(h[:n]), n // 13 + np.argsort(h[n // 13:]))]
        a, b = (sampler.samples(*t) for t in texts)
        agreeing.append((a == b).sum())
        similar.append(near_duplicates.weighted_jaccard(*texts))
    assert min(agreeing) >= near_duplicates.LEAST_AGREEING
    assert abs(np.mean(agreeing) / near_duplicates.SAMPLES - np.mean(similar)) < 0.05


def test_blocks_join_all_similar_texts_with_few_links(spark, monkeypatch):
    """Near copies of one text, about as similar as a link asks for, compared with all pairs."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 50)
    rng, words = np.random.default_rng(5), prose(8, 200).split()
    texts = []
    for i in range(160):
        own = list(words)
        for at in rng.integers(0, 200, 2 + i % 6):
            own[at] = f"w{i}x{at}"
        texts.append((i, " ".join(own)))
    docs = spark.createDataFrame(texts, "id long, text string")
    idf = np.ones(near_duplicates.IDF_BUCKETS, np.float32)
    near_duplicates.ship(spark)
    members = near_duplicates.sketches(docs, idf, "id", "text").join(docs, "id").select(
        "*", F.posexplode("bands").alias("band", "bucket"), F.col("id").alias("class"))
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "30")
    try:
        links = [tuple(r) for r in near_duplicates._in_blocks(members, idf).collect()]
        met = members.groupBy("bucket").agg(F.collect_list("id").alias("ids")).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    hashes = near_duplicates.WordHashes()
    sets = [near_duplicates.shingles(hashes.of(t), idf) for _, t in texts]
    similar = {(a, b) for r in met for a in r.ids for b in r.ids
               if a < b and near_duplicates.weighted_jaccard(sets[a], sets[b]) >= near_duplicates.SIMILARITY}

    def classes(pairs):
        label = list(range(len(texts)))
        for a, b in pairs:
            old, new = label[a], label[b]
            label = [new if x == old else x for x in label]
        return {frozenset(i for i, x in enumerate(label) if x == y) for y in label}

    assert all((min(p), max(p)) in similar for p in links)
    assert classes(links) == classes(similar) and 1 < len(classes(links)) < len(texts)
    assert len(links) < len(similar)


def test_ids_of_any_type(spark):
    rows = [(1, "a  b"), (2, "a b"), (3, "c")]
    for kind in ("int", "string"):
        docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("doc_id", F.col("doc_id").cast(kind))
        assert sorted((int(r.doc_id), int(r.keep_id)) for r in exact_dedup.duplicate_groups(docs).collect()) == [(1, 1), (2, 1), (3, 3)]


def test_empty_tables(spark, nothing):
    path = os.environ["TOKENIZER_DIR"]
    bench = spark.createDataFrame([], "item_id string, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    for df in (bpe.encode_documents(nothing, os.path.join(path, bpe.WORD_TOKENIZER)),
               language_model.score_documents(nothing, nothing["doc_id"] > 0), decontamination.find_contamination(nothing, bench),
               sharding.assign_shards(nothing), exact_dedup.duplicate_groups(nothing), toxicity.score_with_labels(nothing, labels),
               repeated_passages.repeated_passages(nothing), near_duplicates.near_duplicate_classes(nothing),
               token_counts.count_tokens(nothing, os.path.join(path, token_counts.VOCABULARY))):
        assert df.count() == 0
