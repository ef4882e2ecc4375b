"""Passages that repeat across documents, found by content-defined chunks.

A gear rolling hash runs over the words of a text, and the word with the smallest hash
among ``NEAR`` neighbours ends a chunk. The cuts depend on the nearby words only, so an
insertion elsewhere doesn't shift them, and every passage of ``LEAST_WORDS`` words holds
a whole chunk. Chunks are matched by digest over all documents.

Chunks that several documents have only say where to look. Around them, every run of
``LEAST_WORDS`` words is matched as a whole over all documents, so a passage is found
whatever other documents share its parts, and its bounds are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeforge.llm.bpe import slices
from lakeforge.llm.decontamination import remove_spans, words_of
from lakeforge.llm.gear import gear_hashes
from lakeforge.llm.near_duplicates import WordHashes
from lakeforge.llm.workers import ship, stored, whole_text

LEAST_WORDS = 50
NEAR = 16
HASH_BYTES = 8
FOLLOWING = 3  # words after a chunk that its digest covers as well
#: The words of a run of ``LEAST_WORDS`` whose chunks lie in the run whatever stands around it: the hash of a
#: word looks at up to four words before it, the next cut is at most ``NEAR`` words away.
BEFORE, AFTER = NEAR + HASH_BYTES // 2, LEAST_WORDS - NEAR - FOLLOWING + 1
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def chunk_ends(words: list[bytes], near: int = NEAR) -> np.ndarray:
    """Positions after the words that end a chunk, without the end of the text."""
    if len(words) <= near:
        return np.zeros(0, np.int64)
    data = np.frombuffer(b" ".join(words), np.uint8)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    h = gear_hashes(data, HASH_BYTES)[np.cumsum(lengths + 1) - 2]
    windows = np.lib.stride_tricks.sliding_window_view(h, near)
    return np.unique(windows.argmin(1) + np.arange(len(windows))) + 1


def chunks_of(docs: DataFrame) -> DataFrame:
    """(digest, id, start, end): the chunks and their bounds in words."""
    kind = docs.schema["id"].dataType
    schema = T.StructType([T.StructField("digest", T.LongType()), T.StructField("id", kind),
                           *(T.StructField(c, T.IntegerType()) for c in ("start", "end"))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for first, last in slices(texts):
                digests, rows, bounds = [], [], []
                for row in range(first, last):
                    words = words_of(texts[row])
                    ends = chunk_ends(words).tolist()  # what stands before the first and after the last isn't a chunk
                    digests += [xxhash.xxh3_64_intdigest(b" ".join(words[a:b + FOLLOWING]))
                                for a, b in zip(ends, ends[1:])]
                    rows += [row] * (len(ends) - 1)
                    bounds += zip(ends, ends[1:])
                columns = np.array(bounds, np.int32).reshape(-1, 2).T
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.array(digests, np.uint64).view(np.int64)),
                     batch.column(0).take(pa.array(rows, pa.int64())), *map(pa.array, columns)], names=schema.names)

    return docs.mapInArrow(run, schema)


def _stretches(starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int]]:
    """Bounds of the runs of adjacent chunks."""
    order = np.argsort(starts)
    starts, ends = starts[order], ends[order]
    breaks = np.flatnonzero(starts[1:] != ends[:-1]) + 1
    return zip(starts[np.append(0, breaks)].tolist(), ends[np.append(breaks, len(ends)) - 1].tolist())


def _window_hashes(words: np.ndarray, n: int = LEAST_WORDS) -> np.ndarray:
    """A 64-bit hash of each run of ``n`` word hashes, made of runs of 1, 2, 4 ... words."""
    def joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        h = (a * _FACTOR ^ b) * _FACTOR
        return h ^ (h >> np.uint64(32))

    count, whole, done, part, size = len(words) - n + 1, None, 0, words, 1
    while size <= n:
        if n & size:
            piece = part[done:done + count]
            whole = piece if whole is None else joined(whole, piece)
            done += size
        part, size = joined(part[:-size], part[size:]), 2 * size
    return whole


def _windows(texts: DataFrame, repeated: DataFrame) -> DataFrame:
    """(hash, id, start): the runs of ``LEAST_WORDS`` words that may stand in another document.

    ``repeated`` has the bounds of each document's repeated chunks. Cuts, and so the chunks
    of the words ``BEFORE`` to ``AFTER`` of such a run, follow from its own words alone.
    """
    rows = repeated.groupBy("id").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends")).join(
        texts, "id").select("id", "starts", "ends", "text")
    schema = T.StructType([T.StructField("hash", T.LongType()), rows.schema["id"], T.StructField("start", T.IntegerType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            texts = batch.column(3).to_pylist()
            for first, last in slices(texts):
                found, rows, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
                for row in range(first, last):
                    bounds = (batch.column(c)[row].values.to_numpy() for c in (1, 2))
                    within = [(max(0, a - BEFORE), b - AFTER + 1) for a, b in _stretches(*bounds)]
                    within = [(a, b) for a, b in within if a < b]
                    words = hashes.of(texts[row]) if within else None
                    for a, b in within:
                        if len(part := words[a:b + LEAST_WORDS - 1]) >= LEAST_WORDS:
                            found.append(_window_hashes(part))
                            rows.append(np.full(len(found[-1]), row))
                            places.append(a + np.arange(len(found[-1])))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(found).view(np.int64)), batch.column(0).take(pa.array(np.concatenate(rows))),
                     pa.array(np.concatenate(places).astype(np.int32))], names=schema.names)

    return rows.mapInArrow(run, schema)


def _in_several(rows: DataFrame, value: str) -> DataFrame:
    """(value, first_id): the values that several documents have, with the smallest id."""
    return rows.groupBy(value).agg(F.min("id").alias("first_id"), F.max("id").alias("last_id")).where(
        "first_id != last_id").drop("last_id")


def _later(starts: np.ndarray, own: np.ndarray, opening: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    """Per passage, the bounds of what only runs that aren't the document's ``own`` cover.

    ``opening`` has the place of each passage's first run in ``starts``.
    """
    lengths = ends - starts[opening] + 1  # passages stand one word apart
    shift = np.cumsum(lengths, dtype=np.int64) - lengths - starts[opening]
    at = starts + np.repeat(shift, np.diff(np.append(opening, len(starts))))
    size = int(lengths.sum(dtype=np.int64)) + 1

    def covered(runs: np.ndarray) -> np.ndarray:
        return np.cumsum(np.bincount(runs, minlength=size) - np.bincount(runs + LEAST_WORDS, minlength=size)) > 0

    bounds = np.flatnonzero(np.diff(np.append(False, covered(at[~own]) & ~covered(at[own])).astype(np.int8)))
    passages = np.searchsorted(shift + starts[opening], bounds, "right") - 1
    offsets = np.append(0, np.cumsum(np.bincount(passages, minlength=len(opening))))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array((bounds - shift[passages]).astype(np.int32)))


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, start, end, first_id, later): passages of 50 words or more that another document has too.

    Passages that overlap or touch are one row. ``start`` and ``end`` count words (runs of digits, letters and characters beyond
    ASCII, in lower case) and ``first_id`` is the smallest key that has 50 words of the
    passage. ``later`` lists start and end, in turn, of the stretches in it that smaller keys have,
    without the runs of 50 words that no smaller key has. Documents without such a passage, NULL and empty ones among them, and rows with
    a NULL key have no row. Keys must be unique.
    """
    ship(docs.sparkSession)
    texts = docs.select(F.col(key).alias("id"), whole_text(text).alias("text")).where("id is not null")
    chunks = stored(chunks_of(texts), "chunks")
    windows = stored(_windows(texts, chunks.join(_in_several(chunks, "digest"), "digest")), "windows")
    found = windows.join(_in_several(windows, "hash"), "hash").groupBy("id").agg(
        F.collect_list("start").alias("starts"), F.collect_list("first_id").alias("firsts"),
        F.collect_list(F.col("first_id") == F.col("id")).alias("own"))
    kind = texts.schema["id"].dataType
    passage = T.StructType([T.StructField("id", kind), T.StructField("start", T.IntegerType()),
                            T.StructField("end", T.IntegerType()), T.StructField("first_id", kind),
                            T.StructField("later", T.ArrayType(T.IntegerType()))])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.repeat(np.arange(len(batch)), batch.column(1).value_lengths().to_numpy())
            starts = batch.column(1).flatten().to_numpy()
            order = np.lexsort((starts, rows))
            rows, starts, firsts = rows[order], starts[order], batch.column(2).flatten().take(pa.array(order))
            new = np.append(True, (rows[1:] != rows[:-1]) | (starts[1:] > starts[:-1] + LEAST_WORDS))[:len(rows)]
            opening = np.flatnonzero(new)
            closing = np.append(opening[1:], len(rows))[:len(opening)] - 1
            least = pa.table({"passage": np.cumsum(new), "first": firsts}).group_by("passage").aggregate(
                [("first", "min")]).sort_by("passage")["first_min"].combine_chunks()
            own = batch.column(3).flatten().to_numpy(zero_copy_only=False)[order]
            ends = starts[closing] + np.int32(LEAST_WORDS)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows[opening])), pa.array(starts[opening]), pa.array(ends), least,
                 _later(starts, own, opening, ends)], names=passage.names)

    return found.mapInArrow(merge, passage).withColumnRenamed("id", key)


def remove_repeats(docs: DataFrame, passages: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents, all columns kept, without what they repeat of smaller keys.

    Every run of 50 words stays whole in the document with the smallest key that has it.
    """
    spans = passages.where(F.size("later") > 0).groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct("start", "later"))).alias("_spans"))

    @F.udf(T.StringType())
    def cut(value, spans):
        return remove_spans(value, [bound for span in spans for bound in span["later"]]) if spans else value

    return docs.join(spans, key, "left").withColumn(text, cut(text, "_spans")).select(*docs.columns)


def query_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every passage of 50 words or more that several documents share, per document."""
    return repeated_passages(spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")).drop("later")
