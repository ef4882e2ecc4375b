"""Toxicity scores from a factorization machine over hashed terms.

A term is a word or the first bytes of a word, hashed into ``BUCKETS``. Besides a
weight per term, the machine learns a short vector per term; the product of two
vectors is the weight of both terms standing in one text, so an insult can count more
beside the mention of a group than alone.

Training uses at most ``TRAIN_ROWS`` labelled documents, chosen by a hash of their id. Of their
hashed terms the machine keeps all whose documents divide over the two labels as chance
hardly would, however many those are: a rare insult that only a few toxic texts hold is
kept like a common one. Scoring reads every whole text once and moves no text between machines.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeforge.llm.decontamination import words_of
from lakeforge.llm.workers import ship, stored, whole_text

BUCKETS = 2**20
PREFIXES = (4, 5, 6)
TRAIN_ROWS = 20_000
LEAST_EVIDENCE = 10.0  # log-likelihood ratio of a term's split over the labels; chance alone exceeds it for 1 term in 600
FACTORS = 4
THRESHOLD = 0.7
MAX_WORDS = 500_000


def terms_of(word: bytes) -> set[int]:
    """Hashed terms of a word: the word itself and its beginnings."""
    return {zlib.crc32(word) % BUCKETS, *(zlib.crc32(word[:n], n) % BUCKETS for n in PREFIXES if len(word) >= n)}


@dataclass(frozen=True)
class FactorizationMachine:
    """Weights for the presence of terms; ``terms[i]`` is the hashed term of row ``i``."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, rows: list[int]) -> float:
        v = self.factors[rows]
        pairs = 0.5 * float((v.sum(0) ** 2 - (v**2).sum(0)).sum())
        return float(_sigmoid(self.bias + float(self.weights[rows].sum()) + pairs))


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(found: list[np.ndarray], y: np.ndarray, terms: np.ndarray, factors: int = FACTORS, steps: int = 600,
        batch: int = 1024, rate: float = 0.03, decay: float = 1e-4) -> FactorizationMachine:
    """Minimise the log loss with Adam; both labels weigh the same in total.

    ``found[i]`` has the places in ``terms`` of the terms of text ``i``, so work and memory follow the
    terms that texts have and not the size of the vocabulary.
    """
    rng = np.random.default_rng(1)
    n, m = len(found), len(terms)
    each = np.where(y == 1, 0.5 / max(y.mean(), 1e-9), 0.5 / max(1 - y.mean(), 1e-9))
    params = [np.zeros(1), np.zeros(m), rng.normal(0, 0.05, (m, factors))]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]

    def add(groups: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
        """Sums of ``values`` (one row per term of a text) by group."""
        if values.ndim == 1:
            return np.bincount(groups, values, size)
        return np.stack([np.bincount(groups, column, size) for column in values.T], 1)

    for step in range(1, steps + 1):
        at = rng.integers(0, n, min(batch, n))
        term = np.concatenate([found[i] for i in at])
        text = np.repeat(np.arange(len(at)), [len(found[i]) for i in at])
        bias, w, v = params
        vt = v[term]
        xv = add(text, vt, len(at))
        score = bias[0] + add(text, w[term], len(at)) + 0.5 * ((xv**2).sum(1) - add(text, (vt**2).sum(1), len(at)))
        g = (_sigmoid(score) - y[at]) * each[at] / len(at)
        gt = g[text]
        grads = [np.array([g.sum()]), add(term, gt, m) + decay * w, add(term, gt[:, None] * (xv[text] - vt), m) + decay * v]
        for p, d, a, b in zip(params, grads, first, second):
            a += 0.1 * (d - a)
            b += 0.001 * (d * d - b)
            p -= rate * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.999**step)) + 1e-8)
    return FactorizationMachine(terms, float(params[0][0]), params[1], params[2])


def _evidence(toxic: int, clean: int) -> Column:
    """Log-likelihood ratio of a term's documents of either label against the labels' shares of all documents."""
    seen = F.col("toxic") + F.col("clean")

    def part(n: Column, total: Column, share: float) -> Column:
        return F.when(n > 0, n * F.log(n / (total * F.lit(share)))).otherwise(0.0)

    p, n = toxic / (toxic + clean), F.lit(toxic + clean)
    inside = part(F.col("toxic"), seen, p) + part(F.col("clean"), seen, 1 - p)
    outside = part(toxic - F.col("toxic"), n - seen, p) + part(clean - F.col("clean"), n - seen, 1 - p)
    return 2 * (inside + outside)


def _term_counts(train: DataFrame) -> DataFrame:
    """(term, toxic, clean): documents of either label that have the term."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = set().union(*map(terms_of, set(words_of(text.lower()))))
                counts[label, np.fromiter(found, np.int64, len(found))] += 1
        used = np.flatnonzero(counts.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (used, counts[1, used], counts[0, used])],
                                         names=["term", "toxic", "clean"])

    partial = train.select("text", "label").mapInArrow(run, "term long, toxic long, clean long")
    return partial.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
          rows: int = TRAIN_ROWS, evidence: float = LEAST_EVIDENCE) -> FactorizationMachine:
    """Learn from labelled documents; ``labels`` has (key, label 0/1), NULL labels are left out.

    Without both labels among the documents every text gets the same score: the share
    of toxic labels, drawn towards one half.
    """
    ship(docs.sparkSession)
    chosen = labels.where(F.col("label").isin(0, 1)).select(key, F.col("label").cast("int")).orderBy(
        F.xxhash64(key), key).limit(rows)
    sample = stored(docs.select(key, whole_text(text).alias("text")).join(F.broadcast(chosen), key), "toxicity")
    toxic, clean = (int(x or 0) for x in sample.agg(F.sum("label"), F.sum(1 - F.col("label"))).first())
    if not toxic or not clean:
        p = (toxic + 1) / (toxic + clean + 2)
        return FactorizationMachine(np.zeros(0, np.int64), float(np.log(p / (1 - p))), np.zeros(0),
                                    np.zeros((0, FACTORS)))
    telling = _term_counts(sample).where(_evidence(toxic, clean) >= evidence).select("term").orderBy("term")
    best = telling.toArrow().column(0).to_numpy()
    order = {int(t): i for i, t in enumerate(best)}

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted({order[t] for w in set(words_of(x.lower())) for t in terms_of(w) if t in order})
                     for x in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(found, pa.list_(pa.int32()))],
                                             names=["label", "found"])

    seen = sample.select("text", "label").mapInArrow(find, "label int, found array<int>").toArrow()
    found = seen.column("found").combine_chunks()
    places, ends = found.values.to_numpy(), found.offsets.to_numpy()
    return fit(np.split(places, ends[1:-1]), seen.column("label").to_numpy().astype(np.float64), best)


def score_documents(docs: DataFrame, machine: FactorizationMachine, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """(key, score) of every row; a NULL or empty text scores as one without known terms."""
    ship(docs.sparkSession)
    rows = docs.select(F.col(key).alias("key"), whole_text(text).alias("text"))
    schema = T.StructType([T.StructField("key", rows.schema["key"].dataType), T.StructField("score", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = {int(t): i for i, t in enumerate(machine.terms)}
        seen: set[bytes] = set()
        telling: dict[bytes, list[int]] = {}  # words that have a term of the machine
        for batch in batches:
            scores = []
            for t in batch.column(1):
                words = set(words_of(t.as_py().lower()))
                for w in words - seen:
                    if found := [order[x] for x in terms_of(w) if x in order]:
                        telling[w] = found
                seen |= words
                scores.append(machine.score(sorted({i for w in words & telling.keys() for i in telling[w]})))
                if len(seen) > MAX_WORDS:
                    seen, telling = set(), {}
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], names=schema.names)

    return rows.mapInArrow(run, schema).withColumnRenamed("key", key)


def held_out(key: str = "doc_id") -> Column:
    """Whether a document's label is kept from training: one in three, by its id."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1


def score_with_labels(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, held_out, score, predicted): train on the labels that aren't held out, score every document."""
    known = labels.where(~held_out(key)).select(key, F.col("toxic").alias("label"))
    scores = score_documents(docs, train(docs, known, key, text), key, text)
    return scores.select(key, held_out(key).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents not predicted toxic, with all their columns."""
    bad = score_with_labels(docs, labels, key, text).where("predicted = 1").select(key)
    return docs.join(bad, key, "left_anti").select(*docs.columns)


def query_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    d = tables_dir.rstrip("/")
    return score_with_labels(spark.read.parquet(f"{d}/documents.parquet"), spark.read.parquet(f"{d}/labels.parquet"))
