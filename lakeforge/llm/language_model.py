"""Scores texts with a bigram model smoothed by deleted interpolation.

The probability of a word is a mixture of three estimates: how often it followed the
word before it, how often it occurred at all, and one over the vocabulary. The mixture
depends on how often the word before was seen. The weights are learned by
expectation-maximisation on held-out counts: each training token is taken out of the
counts before they are asked about it.

How the counts travel: texts are packed into blocks. A block asks about each of its
distinct words and word pairs once, by 64-bit hash, and adds how often its own training
texts have them. The hashes are dealt to parts by value, summed there, and the totals
return to the block in the order of its question. So counts cover the whole corpus, no
vocabulary is broadcast, and a frequent word costs one entry per block.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeforge.llm.workers import ship, stored, whole_text

BLOCK_BYTES = 4_000_000
PART_BYTES = 12_000_000
WORDS, PAIRS = 0, 1
START, END = np.uint64(1), np.uint64(2)
MAX_WORDS = 500_000
LEVELS = 24  # of how often the word before was seen, by powers of two
STEPS = 96  # of a probability, by powers of the square root of two; 0 stands for none


class _Hashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > MAX_WORDS:
            self.clear()
        h = self[word] = xxhash.xxh3_64_intdigest(word)
        return h


def pack(a: np.ndarray) -> bytes:
    """Bytes of equal rank side by side, compressed."""
    planes = np.ascontiguousarray(a).view(np.uint8).reshape(len(a), a.itemsize).T.tobytes()
    return len(a).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpack(data: bytes, kind: type) -> np.ndarray:
    n, size = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data[8:], n * size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(size, n).T).reshape(-1).view(kind)


def pack_sorted(a: np.ndarray) -> bytes:
    return pack(np.diff(a, prepend=np.uint64(0)))


def unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data, np.uint64), dtype=np.uint64)


def pair_hashes(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash of each token and the one before it; ``starts`` are the first tokens of the texts."""
    before = np.concatenate([[START], words[:-1]]).astype(np.uint64)
    before[starts] = START
    h = (before ^ np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xBF58476D1CE4E5B9) + words
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(29))


_BLOCKS = T.StructType([
    T.StructField("block", T.StringType()), T.StructField("rows", T.ArrayType(T.LongType())),
    T.StructField("lengths", T.BinaryType()), T.StructField("train", T.BinaryType()),
    T.StructField("words", T.BinaryType()), T.StructField("tokens", T.BinaryType())])


def _blocks(docs: DataFrame) -> DataFrame:
    """Texts packed into blocks: ids, lengths in tokens, training flags, distinct words, token positions in them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _Hashes()
        ids, train, tokens, size = [], [], [], 0

        def block() -> pa.RecordBatch:
            lengths = np.array([len(t) for t in tokens], np.int32)
            words, at = np.unique(np.concatenate(tokens), return_inverse=True)
            packed = [pack(lengths), pack(np.array(train, np.uint8)), pack_sorted(words), pack(at.astype(np.int32))]
            return pa.RecordBatch.from_arrays(
                [pa.array([uuid.uuid4().hex]), pa.array([ids], pa.list_(pa.int64())), *(pa.array([p]) for p in packed)],
                names=_BLOCKS.names)

        for batch in batches:
            for i, t, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                data = text.as_py().encode()
                words = data.lower().split()
                h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
                ids.append(i)
                train.append(t)
                tokens.append(np.append(h, END))
                size += len(data)
                if size >= BLOCK_BYTES or len(ids) >= 50_000:
                    yield block()
                    ids, train, tokens, size = [], [], [], 0
        if ids:
            yield block()

    return docs.mapInArrow(run, _BLOCKS)


@dataclass
class _Block:
    ids: list
    lengths: np.ndarray
    words: np.ndarray
    at: np.ndarray
    training: np.ndarray  # per token

    @classmethod
    def of(cls, row: dict) -> "_Block":
        lengths = unpack(row["lengths"], np.int32)
        return cls(row["rows"], lengths, unpack_sorted(row["words"]), unpack(row["tokens"], np.int32),
                   np.repeat(unpack(row["train"], np.uint8), lengths).astype(bool))

    @property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.lengths) - self.lengths

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(pair_hashes(self.words[self.at], self.starts), return_inverse=True)


def _totals(blocks: DataFrame, parts: int) -> DataFrame:
    """(block, level, part, totals, tokens, types): corpus counts of what each block asked, in its order.

    ``tokens`` and ``types`` sum up a part's counts and stand in one row of each part.
    """
    question = "block string, level int, part int, hashes binary, counts binary"
    edges = np.array([(p << 64) // parts for p in range(1, parts)], np.uint64)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                b = _Block.of(row)
                pairs, at = b.pairs()
                for level, keys, where in ((WORDS, b.words, b.at), (PAIRS, pairs, at)):
                    counts = np.bincount(where[b.training], minlength=len(keys)).astype(np.uint32)
                    cuts = [0, *np.searchsorted(keys, edges).tolist(), len(keys)]
                    used = [(p, x, y) for p, (x, y) in enumerate(zip(cuts, cuts[1:])) if y > x]
                    yield pa.RecordBatch.from_arrays([
                        pa.array([row["block"]] * len(used)), pa.array([level] * len(used), pa.int32()),
                        pa.array([p for p, _, _ in used], pa.int32()),
                        pa.array([pack_sorted(keys[x:y]) for _, x, y in used], pa.binary()),
                        pa.array([pack(counts[x:y]) for _, x, y in used], pa.binary()),
                    ], names=["block", "level", "part", "hashes", "counts"])

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        asked = [unpack_sorted(h) for h in rows.hashes]
        keys, at = np.unique(np.concatenate(asked), return_inverse=True)
        counts = np.concatenate([unpack(c, np.uint32) for c in rows.counts])
        total = np.bincount(at, counts, minlength=len(keys)).astype(np.int64)
        out = rows[["block", "level", "part"]].copy()
        out["totals"] = [pack(total[a]) for a in np.split(at, np.cumsum([len(a) for a in asked])[:-1])]
        out["tokens"] = [int(total.sum())] + [0] * (len(rows) - 1)
        out["types"] = [int((total > 0).sum())] + [0] * (len(rows) - 1)
        return out

    return blocks.mapInArrow(ask, question).groupBy("level", "part").applyInPandas(
        add, "block string, level int, part int, totals binary, tokens long, types long")


@dataclass(frozen=True)
class Model:
    """Corpus totals and, per level of the word before, the weights of pair, word and vocabulary estimate."""

    tokens: int
    types: int
    texts: int
    weights: np.ndarray

    def estimates(self, pair: np.ndarray, before: np.ndarray, word: np.ndarray,
                  left_out: int = 0) -> tuple[np.ndarray, np.ndarray, float]:
        """The three estimates; ``left_out`` takes a token's own occurrence out of the counts."""
        return (np.maximum(pair - left_out, 0) / np.maximum(before - left_out, 1),
                np.maximum(word - left_out, 0) / max(self.tokens - left_out, 1), 1 / (self.types + 1))

    def log_probabilities(self, pair: np.ndarray, before: np.ndarray, word: np.ndarray) -> np.ndarray:
        w = self.weights[_level(before)]
        a, b, c = self.estimates(pair, before, word)
        return np.log10(w[:, 0] * a + w[:, 1] * b + w[:, 2] * c)


def _level(before: np.ndarray) -> np.ndarray:
    return np.minimum(np.ceil(np.log2(before + 1.0)), LEVELS - 1).astype(np.int64)


def learn_weights(cells: pd.DataFrame, floor: float, turns: int = 100) -> np.ndarray:
    """Expectation-maximisation over counted cells (level, pair step, word step, n)."""
    weights = np.full((LEVELS, 3), 1 / 3)
    if len(cells):
        level, n = cells.level.to_numpy(), cells.n.to_numpy(float)
        p = np.stack([np.where(s > 0, 2.0 ** (-(STEPS - s) / 2), 0) for s in (cells.pair, cells.word)]
                     + [np.full(len(cells), floor)], axis=1)
        for _ in range(turns):
            share = weights[level] * p
            share *= (n / share.sum(1))[:, None]
            new = np.stack([np.bincount(level, share[:, k], LEVELS) for k in range(3)], axis=1) + 1e-3
            weights = new / new.sum(1, keepdims=True)
    weights[0] = [0, *(weights[0, 1:] / weights[0, 1:].sum())]  # a word never seen before another says nothing
    return weights


def _step(p: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        return np.where(p > 0, np.clip(np.rint(STEPS + 2 * np.log2(p)), 1, STEPS), 0).astype(np.int64)


def _answered(blocks: DataFrame, totals: DataFrame) -> DataFrame:
    answers = totals.groupBy("block").agg(
        F.sort_array(F.collect_list(F.struct("level", "part", "totals"))).alias("answers"))
    return blocks.join(answers, "block")


def _counts(row: dict, texts: int) -> tuple[_Block, np.ndarray, np.ndarray, np.ndarray]:
    """A block with the corpus counts of each token's pair, of the word before it, and of the word."""
    b = _Block.of(row)
    words, pairs = (np.concatenate([unpack(a["totals"], np.int64) for a in row["answers"] if a["level"] == level])
                    for level in (WORDS, PAIRS))
    word = words[b.at]
    before = np.concatenate([[0], word[:-1]])
    before[b.starts] = texts
    return b, pairs[b.pairs()[1]], before, word


def score_documents(docs: DataFrame, train: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, train, n_tokens, n_known, train_tokens, base_score, score) of every row.

    Words are split at white space, with A-Z in lower case, and an end mark counts as a
    token, so a NULL or empty text has one. ``base_score`` is the log10 probability under word counts
    with half a count added, ``score`` that of the model. Without any training text both still
    exist. Keys are whole numbers or NULL; repeated rows are scored and counted each.
    """
    ship(docs.sparkSession)
    rows = docs.select(F.col(key).cast("long").alias("id"), F.coalesce(train, F.lit(False)).cast("int").alias("train"),
                       whole_text(text).alias("text"))
    blocks = stored(_blocks(rows), "blocks")
    size = blocks.agg(F.sum(F.length("tokens") + F.length("words"))).first()[0] or 0
    totals = stored(_totals(blocks, max(1, size // PART_BYTES)), "totals")
    n, v = (int(x or 0) for x in totals.where(F.col("level") == WORDS).agg(F.sum("tokens"), F.sum("types")).first())
    texts = rows.where("train = 1").count()
    counted = Model(n, v, texts, np.zeros((LEVELS, 3)))
    answered = _answered(blocks, totals)

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(LEVELS * (STEPS + 1) ** 2, np.int64)
        for batch in batches:
            for i in range(batch.num_rows):
                b, pair, before, word = _counts(batch.slice(i, 1).to_pylist()[0], texts)
                pair, before, word = (x[b.training] for x in (pair, before, word))
                p, q, _ = counted.estimates(pair, before, word, 1)
                np.add.at(cells, (_level(before - 1) * (STEPS + 1) + _step(p)) * (STEPS + 1) + _step(q), 1)
        used = np.flatnonzero(cells)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(cells[used])], names=["cell", "n"])

    cells = answered.mapInArrow(tally, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    side = STEPS + 1
    cells = cells.assign(level=cells.cell // side**2, pair=cells.cell // side % side, word=cells.cell % side)
    model = Model(n, v, texts, learn_weights(cells, 1 / (v + 1)))
    out = "id long, train boolean, n_tokens long, n_known long, base_score double, score double"

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                b, pair, before, word = _counts(batch.slice(i, 1).to_pylist()[0], texts)
                base = np.log10((word + 0.5) / (n + 0.5 * (v + 1)))
                sums = [np.add.reduceat(x, b.starts) for x in (
                    (word > 0).astype(np.int64), base, model.log_probabilities(pair, before, word))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(b.ids, pa.int64()), pa.array(b.training[b.starts]), pa.array(b.lengths.astype(np.int64)),
                     *map(pa.array, sums)], names=["id", "train", "n_tokens", "n_known", "base_score", "score"])

    return answered.mapInArrow(score, out).select(
        F.col("id").alias(key), "train", "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"),
        "base_score", "score")


def held_out(key: str = "doc_id") -> Column:
    """Whether a document is kept from training: one in five, by its id."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 1


def query_language_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a model of the documents that aren't held out."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    return score_documents(docs, ~held_out()).select(
        "doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
