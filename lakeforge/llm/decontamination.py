"""Benchmark decontamination: find benchmark passages in documents and take them out.

The benchmark's windows of 13 words are sent to every task as numbers: each
benchmark word has an id, and a document word outside that vocabulary can't be
part of a hit. A rolling hash over the ids of each window of a document is looked
up in the sorted hashes of the benchmark's windows; what is found is compared word
by word before it counts.

A benchmark larger than ``BLOCK_CHARS`` is sent in blocks of about that size, with
one pass over the documents each, so no broadcast grows with the benchmark.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeforge.llm.workers import ship, stored, whole_text

WINDOW = 13
BLOCK_CHARS = 16_000_000

#: Every byte that ends a word becomes a space; A-Z become a-z.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256)
)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str) -> list[bytes]:
    """Lower-cased words: runs of digits, letters a-z and characters beyond ASCII."""
    return text.encode().translate(WORD_BYTES).split()


def _window_hashes(ids: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit hash of each run of ``n`` ids."""
    x = (ids.astype(np.uint64) + np.uint64(1)) * _FACTOR
    x ^= x >> np.uint64(29)
    m = len(ids) - n + 1
    h = np.zeros(m, np.uint64)
    for i in range(n):
        h = h * np.uint64(0x100000001B3) + x[i:i + m]
    return h


class WindowSet:
    """The windows of some benchmark items, ready to be looked up in documents."""

    def __init__(self, items: list[tuple[str, str]], window: int = WINDOW):
        self.vocabulary: dict[bytes, int] = {}
        found: dict[int, dict[bytes, set[str]]] = {}
        for item, text in items:
            words = words_of(text)
            if not words:
                continue
            ids = np.array([self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words], np.int32)
            n = min(window, len(ids))
            windows = found.setdefault(n, {})
            for i in range(len(ids) - n + 1):
                windows.setdefault(ids[i:i + n].tobytes(), set()).add(item)
        self.windows = found
        self.hashes = {
            n: np.unique(np.concatenate([_window_hashes(np.frombuffer(k, np.int32), n) for k in windows]))
            for n, windows in found.items()
        }

    def find(self, words: list[bytes]) -> tuple[np.ndarray, set[str]]:
        """Which words lie in a benchmark window, and the items whose windows occur."""
        hit = np.zeros(len(words) + 1, np.int32)
        items: set[str] = set()
        get = self.vocabulary.get
        ids = np.array([get(w, -1) for w in words], np.int32)
        for n, hashes in self.hashes.items():
            if len(ids) < n:
                continue
            unknown = np.concatenate([[0], np.cumsum(ids < 0)])
            at = np.flatnonzero(unknown[n:] == unknown[:-n])
            if not len(at):
                continue
            h = _window_hashes(ids, n)[at]
            near = np.minimum(np.searchsorted(hashes, h), len(hashes) - 1)
            for i in at[hashes[near] == h].tolist():
                owners = self.windows[n].get(ids[i:i + n].tobytes())
                if owners:
                    items |= owners
                    hit[i] += 1
                    hit[i + n] -= 1
        return np.cumsum(hit[:-1]) > 0, items


def _spans(hit: np.ndarray) -> list[int]:
    """Starts and ends, in turn, of the runs of true values."""
    return np.flatnonzero(np.diff(np.concatenate([[0], hit.astype(np.int8), [0]]))).tolist()


_RESULT = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("spans", T.ArrayType(T.LongType())),
    T.StructField("items", T.ArrayType(T.StringType())),
])


def _one_pass(docs: DataFrame, items: list[tuple[str, str]], window: int, more: bool) -> DataFrame:
    """(key, n_words, spans, items) of rows (key, text), and the text if more passes follow.

    Goes on from the spans and items of an earlier pass if ``docs`` has them.
    """
    spark = docs.sparkSession
    carried = "spans" in docs.columns
    sent = spark.sparkContext.broadcast(items)
    rows = docs.select("key", "text", *(["spans", "items"] if carried else []))
    schema = T.StructType([rows.schema["key"], *_RESULT.fields, *([rows.schema["text"]] if more else [])])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = WindowSet(sent.value, window)
        for batch in batches:
            counts, spans, owners = [], [], []
            for i, t in enumerate(batch.column(1)):
                words = words_of(t.as_py())
                hit, found = windows.find(words)
                if carried:
                    old = batch.column(2)[i].as_py()
                    for a, b in zip(old[::2], old[1::2]):
                        hit[a:b] = True
                    found |= set(batch.column(3)[i].as_py())
                counts.append(len(words))
                spans.append(_spans(hit))
                owners.append(sorted(found))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(spans, pa.list_(pa.int64())),
                 pa.array(owners, pa.list_(pa.string())), *([batch.column(1)] if more else [])], names=schema.names)

    return rows.mapInArrow(run, schema)


def find_contamination(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                       window: int = WINDOW, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """(key, n_words, spans, items) per document.

    ``spans`` lists start and end (exclusive) word positions, in turn, of every
    stretch covered by benchmark windows; ``items`` the ids, as sorted text, of the
    items with a window in the document. An item shorter than ``window`` words is one
    window; items and documents without words (NULL, empty, punctuation only) never
    match. Several items may share an id, and keys may repeat.
    """
    ship(docs.sparkSession)
    bench = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text")).where(
        F.col("item").isNotNull() & F.col("text").isNotNull())
    chars = bench.agg(F.sum(F.length("text") + 50)).first()[0] or 0
    blocks = max(1, math.ceil(chars / block_chars))
    part = F.pmod(F.xxhash64("item", "text"), F.lit(blocks))
    out = docs.select(F.col(key).alias("key"), whole_text(text).alias("text"))
    for b in range(blocks):
        items = [tuple(r) for r in (bench if blocks == 1 else bench.where(part == b)).collect()]
        out = _one_pass(out, items, window, more=b < blocks - 1)
        if b < blocks - 1:
            out = stored(out, "decontamination")
    return out.withColumnRenamed("key", key)


def is_contaminated(share: int = 20) -> F.Column:
    """Whether at least one word in ``share`` lies in a benchmark passage."""
    return (F.col("n_hit") > 0) & (F.lit(share) * F.col("n_hit") >= F.col("n_words"))


def with_hits(found: DataFrame) -> DataFrame:
    """Adds ``n_hit``, the number of words inside the spans."""
    length = F.aggregate("spans", F.struct(F.lit(0).cast("long").alias("n"), F.lit(-1).cast("long").alias("sign")),
                         lambda a, x: F.struct((a["n"] + a["sign"] * x).alias("n"), (-a["sign"]).alias("sign")))
    return found.withColumn("n_hit", length["n"])


def remove_spans(text: str, spans: list[int]) -> str:
    """The text without the words of ``spans`` and what stands between them."""
    data = text.encode()
    plain = data.translate(WORD_BYTES)
    bounds, at = [], 0
    for w in plain.split():
        at = plain.index(w, at)
        bounds.append((at, at + len(w)))
        at += len(w)
    kept, last = [], 0
    for a, b in zip(spans[::2], spans[1::2]):
        kept.append(data[last:bounds[a][0]])
        last = bounds[b - 1][1]
    return b"".join([*kept, data[last:]]).decode()


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that aren't contaminated, with all their columns. Keys must be unique."""
    bad = with_hits(find_contamination(docs, benchmark, key, text)).where(is_contaminated()).select(key)
    return docs.join(bad, key, "left_anti").select(*docs.columns)


def query_contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: words inside benchmark passages, the items found, and the verdict."""
    d = tables_dir.rstrip("/")
    found = find_contamination(spark.read.parquet(f"{d}/documents.parquet"), spark.read.parquet(f"{d}/benchmark.parquet"))
    return with_hits(found).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), is_contaminated().alias("contaminated"))
