"""The language of every word and document, from a linear-chain conditional random field.

A word's features are its beginnings and ends, its runs of three letters, the word itself, and the
languages whose lexicon has it. Features give each language a score, learned transitions say how
likely a text goes on in the same language, and the forward-backward algorithm turns both into
probabilities for each word in its text. So one text can hold several languages. A document's
language is the one that most of its words are expected to have.

Training uses at most ``TRAIN_ROWS`` labelled documents of each language, chosen by a hash of their
key, and ``PASSAGES`` passages of ``PASSAGE`` words from anywhere in each. Labelled texts hardly ever
change their language, so some training texts are joined from passages of different documents.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeforge.llm.workers import ship, whole_text

WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")
UNDETERMINED = "und"

BUCKETS = 2**16
AFFIXES = (1, 2, 3, 4)
TRAIN_ROWS = 1000
PASSAGES = 2
PASSAGE = 25
HASHES = 2**40

#: A word is in a language's lexicon if this many of its training passages have it.
LEXICON_PASSAGES = 3

#: Words labelled at a time, but for longer documents, and words whose scores a task remembers.
SLICE_WORDS = 300_000
MAX_WORDS = 500_000


def words_of(text: str) -> list[str]:
    """Runs of letters in lower case."""
    return WORD.findall(text.lower())


def features_of(word: str, lexicon: dict[str, list[int]]) -> list[int]:
    """Hashed affixes, three-letter runs and the word; then the languages whose lexicon has it."""
    edged = f"<{word}>"
    found = [zlib.crc32(edged.encode())]
    for n in AFFIXES[:len(word)]:
        found += zlib.crc32(word[:n].encode(), 1), zlib.crc32(word[-n:].encode(), 2)
    found += [zlib.crc32(edged[i:i + 3].encode(), 3) for i in range(len(edged) - 2)]
    return [f % BUCKETS for f in found] + [BUCKETS + k for k in lexicon.get(word, ())]


def _normal(x: np.ndarray, axes: tuple[int, ...] = (-1,)) -> np.ndarray:
    return x / x.sum(axis=axes, keepdims=True)


def forward_backward(emissions: np.ndarray, first: np.ndarray, start: np.ndarray,
                     change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward messages of texts that follow each other, up to a factor per word.

    ``emissions`` has a factor per word and label, ``first`` marks where a text starts, ``start`` and
    ``change`` have factors for the first label and for each label after another.

    All texts are one sequence, cut into rows of equal length that are worked on side by side: what a row
    does to any message that enters it is a small matrix, and these matrices, taken in turn, give the message at
    each row's edge.
    """
    size, k = emissions.shape
    width = max(1, int(np.ceil(np.sqrt(size))))
    rows = -(-size // width)
    pad = rows * width - size
    e = np.concatenate([emissions, np.ones((pad, k))]).reshape(rows, width, k)
    cut = np.concatenate([first, np.ones(pad, bool)]).reshape(rows, width, 1)

    def step(message: np.ndarray, at: int) -> np.ndarray:
        """Messages (rows, any, labels) before word ``at`` of each row, taken past it."""
        fresh = message.sum(-1, keepdims=True) * start
        return np.where(cut[:, at, None], fresh, message @ change) * e[:, at, None]

    through = np.broadcast_to(np.eye(k), (rows, k, k))
    for c in range(width):
        through = _normal(step(through, c), (-2, -1))
    enter, leave = np.ones((rows, 1, k)), np.ones((rows, k))
    for r in range(1, rows):
        enter[r] = _normal(enter[r - 1] @ through[r - 1])
        leave[-r - 1] = _normal(through[-r] @ leave[-r])

    forward, backward = np.empty_like(e), np.empty_like(e)
    for c in range(width):
        enter = _normal(step(enter, c))
        forward[:, c] = enter[:, 0]
    for c in range(width - 1, -1, -1):
        backward[:, c] = leave
        seen = leave * e[:, c]
        leave = _normal(np.where(cut[:, c], (seen * start).sum(-1, keepdims=True), seen @ change.T))
    return forward.reshape(-1, k)[:size], backward.reshape(-1, k)[:size]


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` per feature and label; ``start`` and ``change`` are factors of labels and of labels in turn."""

    labels: list[str]
    lexicon: dict[str, list[int]]
    weights: np.ndarray
    start: np.ndarray
    change: np.ndarray

    def emissions(self, words: list[str]) -> np.ndarray:
        """A factor per word and label; the best label of a word has 1."""
        found = [features_of(w, self.lexicon) for w in words]
        starts = np.cumsum([0, *map(len, found)])[:-1]
        scores = np.add.reduceat(self.weights[np.concatenate(found).astype(np.int64)], starts, axis=0)
        return np.exp(np.maximum(scores - scores.max(1, keepdims=True), -50))

    def probabilities(self, emissions: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Of each word and label, given all words of its text."""
        a, b = forward_backward(emissions, first, self.start, self.change)
        return _normal(a * b)


def fit(texts: list[list[tuple[list[str], int]]], labels: list[str], steps: int = 60, rate: float = 0.1,
        decay: float = 1e-3) -> LanguageModel:
    """Maximise the likelihood of labelled texts, each a list of (words, label), with Adam."""
    k = len(labels)
    passages = [p for t in texts for p in t]
    has = Counter((w, y) for words, y in passages for w in set(words))
    lexicon: dict[str, list[int]] = {}
    for (w, y), n in has.items():
        if n >= LEXICON_PASSAGES:
            lexicon.setdefault(w, []).append(y)
    number: dict[str, int] = {}
    word = np.array([number.setdefault(w, len(number)) for words, _ in passages for w in words])
    label = np.repeat([y for _, y in passages], [len(words) for words, _ in passages])
    first = np.zeros(len(word), bool)
    first[np.cumsum([0, *(sum(len(words) for words, _ in t) for t in texts)])[:-1]] = True
    found = [features_of(w, lexicon) for w in number]
    feature, owner = np.concatenate(found).astype(np.int64), np.repeat(np.arange(len(found)), list(map(len, found)))
    edges = np.cumsum([0, *map(len, found)])[:-1]

    truth, after = np.eye(k)[label], np.flatnonzero(~first)
    pairs = np.zeros((k, k))
    np.add.at(pairs, (label[after - 1], label[after]), 1)
    params = [np.zeros((BUCKETS + k, k)), np.zeros(k), np.zeros((k, k))]
    means, squares = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    for n in range(1, steps + 1):
        weights, start, change = params[0], np.exp(params[1]), np.exp(params[2])
        scores = np.add.reduceat(weights[feature], edges, axis=0)[word]
        e = np.exp(np.maximum(scores - scores.max(1, keepdims=True), -50))
        a, b = forward_backward(e, first, start, change)
        wrong = _normal(a * b) - truth
        both = _normal(a[after - 1, :, None] * change * (e[after] * b[after])[:, None], (-2, -1)).sum(0)
        each = np.stack([np.bincount(word, wrong[:, i], len(found)) for i in range(k)], 1)
        grads = [np.stack([np.bincount(feature, each[owner, i], BUCKETS + k) for i in range(k)], 1),
                 wrong[first].sum(0), both - pairs]
        for p, g, m, s in zip(params, grads, means, squares):
            g = g / len(texts) + decay * p
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            p -= rate * (m / (1 - 0.9**n)) / (np.sqrt(s / (1 - 0.99**n)) + 1e-8)
    return LanguageModel(labels, lexicon, params[0].astype(np.float32), np.exp(params[1]), np.exp(params[2]))


def _passages(chosen: DataFrame) -> DataFrame:
    """(label, hash, words): ``PASSAGES`` stretches of each text (label, text), spread by a hash of the text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for label, text in zip(*(c.to_pylist() for c in batch.columns)):
                words, h = words_of(text), zlib.crc32(text.encode())
                for i in range(PASSAGES if words else 0):
                    at = zlib.crc32(bytes([i]), h) % max(1, len(words) - PASSAGE + 1)
                    out.append((label, zlib.crc32(bytes([i]), h + 1), words[at:at + PASSAGE]))
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), (pa.string(), pa.int64(), pa.list_(pa.string())))],
                    names=["label", "hash", "words"])

    return chosen.mapInArrow(run, "label string, hash long, words array<string>")


def train(docs: DataFrame, key: str = "doc_id", text: str = "text", label: str = "lang",
          rows: int = TRAIN_ROWS) -> LanguageModel | None:
    """Learn from the documents with a key, a text and a label; None if there are none with letters."""
    ship(docs.sparkSession)
    known = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(label).cast("string").alias("label"))
    keys = known.select("label", "key").dropna()
    # A first choice by hash leaves about four times as many keys as needed, however many there are.
    share = F.ceil(4.0 * rows * HASHES / F.col("count"))
    near = keys.join(F.broadcast(keys.groupBy("label").count()), "label").where(F.pmod(F.xxhash64("key"), F.lit(HASHES)) < share)
    order = Window.partitionBy("label").orderBy(F.xxhash64("key"), "key")
    chosen = near.withColumn("n", F.row_number().over(order)).where(F.col("n") <= rows)
    sample = known.dropna().join(F.broadcast(chosen.select("label", "key").distinct()), ["label", "key"])
    passages = sorted(map(tuple, _passages(sample.select("label", "text")).collect()), key=lambda p: (p[1], p[0], p[2]))
    if not passages:
        return None
    labels = sorted({p[0] for p in passages})
    parts = [(words, labels.index(y)) for y, _, words in passages]
    joined = len(parts) // 4 * 2
    return fit([[*pair] for pair in zip(parts[:joined:2], parts[1:joined:2])] + [[p] for p in parts[joined:]], labels)


class Labeller:
    """Labels texts with a model; remembers the factors of words it has seen."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self._forget()

    def _forget(self) -> None:
        self.row: dict[str, int] = {}
        self.factors = np.zeros((0, len(self.model.labels)))

    def label(self, texts: list[list[str]]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Per text of at least one word: each label's expected share, and the starts and labels of runs of one label."""
        if len(self.row) > MAX_WORDS:
            self._forget()
        new = list(set().union(*texts).difference(self.row))
        if new:
            self.row.update(zip(new, range(len(self.row), len(self.row) + len(new))))
            self.factors = np.concatenate([self.factors, self.model.emissions(new)])
        starts = np.cumsum([0, *map(len, texts)])
        first = np.zeros(starts[-1], bool)
        first[starts[:-1]] = True
        p = self.model.probabilities(self.factors[[self.row[w] for t in texts for w in t]], first)
        best = p.argmax(1)
        shares = np.add.reduceat(p, starts[:-1], axis=0) / np.diff(starts)[:, None]
        out = []
        for i, (a, b) in enumerate(zip(starts, starts[1:])):
            runs = np.flatnonzero(np.diff(best[a:b], prepend=-1))
            out.append((shares[i], runs, best[a:b][runs]))
        return out


def identify(docs: DataFrame, model: LanguageModel | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, lang_pred, score, n_words, run_starts, run_langs) of every row.

    ``score`` is the share of words expected to have the language ``lang_pred``. ``run_langs`` are the languages of
    the text's stretches and ``run_starts`` the number of the word, from 0, that each begins with. A text that is NULL or
    has no letter, and every text without a model, is ``und`` with score 0 and no runs.
    """
    spark = docs.sparkSession
    ship(spark)
    rows = docs.select(F.col(key).alias("key"), whole_text(text).alias("text"))
    sent = spark.sparkContext.broadcast(model)
    schema = T.StructType([rows.schema["key"], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
                           T.StructField("n_words", T.LongType()), T.StructField("run_starts", T.ArrayType(T.LongType())),
                           T.StructField("run_langs", T.ArrayType(T.StringType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labeller = Labeller(sent.value) if sent.value else None

        def result(keys: pa.Array, texts: list[list[str]]) -> pa.RecordBatch:
            found = iter(labeller.label([t for t in texts if t]) if labeller and any(texts) else ())
            out = []
            for t in texts:
                if t and labeller:
                    shares, starts, langs = next(found)
                    names = labeller.model.labels
                    out.append((names[shares.argmax()], min(1.0, float(shares.max())), len(t), starts.tolist(),
                                [names[i] for i in langs]))
                else:
                    out.append((UNDETERMINED, 0.0, len(t), [], []))
            kinds = (pa.string(), pa.float64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.string()))
            return pa.RecordBatch.from_arrays([keys, *(pa.array(c, k) for c, k in zip(zip(*out), kinds))], names=schema.names)

        for batch in batches:
            at, texts, size = 0, [], 0
            for i, t in enumerate(batch.column(1)):
                texts.append(words_of(t.as_py()))
                size += len(texts[-1])
                if size >= SLICE_WORDS or i == batch.num_rows - 1:
                    yield result(batch.column(0).slice(at, len(texts)), texts)
                    at, texts, size = i + 1, [], 0

    return rows.mapInArrow(run, schema).withColumnRenamed("key", key)


def held_out(key: str = "doc_id") -> Column:
    """Whether a document's language is kept from training: one in four, by its id."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def query_identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from those that aren't held out."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    return identify(docs, train(docs.where(~held_out()))).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
