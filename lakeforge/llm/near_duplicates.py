"""Near duplicates by consistent weighted sampling of TF-IDF shingles.

A text is the weighted set of its runs of five words. A shingle weighs as often as it
occurs times the mean inverse document frequency of its words, so shared stock phrases
count little and a changed word changes about as much weight as it replaces.

Improved consistent weighted sampling draws ``BANDS * ROWS`` samples per text; two texts
draw the same sample with a probability equal to their weighted Jaccard similarity.
Texts that agree on a whole band meet in a bucket, and every link is verified by the
exact weighted Jaccard similarity of the two whole texts.

A bucket never becomes all of its pairs. One member of each bucket is chosen, and each
text is compared with the chosen member it shares most buckets with. Where that leaves
several classes in a bucket, another member is chosen, as long as this finds many links.
What is still apart then is compared member by member, in blocks: samples first, then the
whole texts where the samples allow the similarity. A block returns only links that join
classes, so there are never more of them than members.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeforge.llm.decontamination import words_of
from lakeforge.llm.workers import ship, stored, whole_text
from lakeforge.operators.graph import connected_components

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 14, 4
SAMPLES = BANDS * ROWS
#: With a similarity of 0.8, fewer than 30 of 56 samples agree in about 3 of a million pairs.
LEAST_AGREEING = 30
#: Once a turn adds at most this share of the links known, the rest is compared in blocks.
FEW = 0.05
BLOCK = 2048
BLOCK_CHARS = 16_000_000
IDF_BUCKETS = 2**18
#: Words in fewer than one of this many documents are equally rare. So a cell that many rare words share weighs
#: as much as each of them, and weights don't depend on the size of the corpus.
RARE = 100
CELLS = 2**8
MATRIX = 2**15
MAX_WORDS = 200_000
_M = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hashes of words, each computed once."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > MAX_WORDS:
            self.clear()
        h = self[word] = xxhash.xxh3_64_intdigest(word)
        return h

    def of(self, text: str) -> np.ndarray:
        words = words_of(text)
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def _buckets(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(46)).astype(np.int64)


def word_frequencies(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Inverse document frequency per cell of hashed words, over all documents. Its size is fixed."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, found = WordHashes(), np.zeros(IDF_BUCKETS, np.int64)
        rows = 0
        for batch in batches:
            for t in batch.column(0):
                found[np.unique(_buckets(hashes.of(t.as_py())))] += 1
                rows += 1
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1)), pa.array(np.append(found[used], rows))],
                                         names=["bucket", "n"])

    counted = docs.select(whole_text(text).alias("text")).mapInArrow(run, "bucket long, n long")
    total = counted.groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    n = int(total.loc[total.bucket == -1, "n"].sum())
    df = np.zeros(IDF_BUCKETS)
    total = total[total.bucket >= 0]
    df[total.bucket] = total.n
    return (np.log(np.minimum((n + 1) / (df + 1), RARE)) + 1).astype(np.float32)


def shingles(words: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted shingle hashes and their weights. A text of fewer than five words is one shingle."""
    n = min(SHINGLE, len(words))
    m = len(words) - n + 1 if n else 0
    h, weight = np.zeros(m, np.uint64), np.zeros(m, np.float32)
    each = idf[_buckets(words)]
    for i in range(n):
        h = (h ^ words[i:i + m]) * _M
        h ^= h >> np.uint64(32)
        weight += each[i:i + m]
    h, first, times = np.unique(h, return_index=True, return_counts=True)
    return h, weight[first] / max(n, 1) * times


def weighted_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    both = float(np.minimum(a[1][i], b[1][j]).sum())
    return both / max(float(a[1].sum()) + float(b[1].sum()) - both, 1e-12)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _M
    return h ^ (h >> np.uint64(29))


class Sampler:
    """Improved consistent weighted sampling.

    The random numbers r, c and beta of a shingle for a sample come from a hash of both, so
    long texts have as many different ones as shingles. The first bits of the hash tell in
    which of ``CELLS`` ranges r and c lie. Most shingles can't win with any numbers from
    theirs; only for the others are the numbers worked out.
    """

    def __init__(self) -> None:
        self.odd = np.random.default_rng(11).integers(1, 2**63, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        # The gamma distribution of shape 2: values, and logarithms of the shares below and above them
        self.values = np.geomspace(1e-6, 60, 400)
        above = (1 + self.values) * np.exp(-self.values)
        self.log_below = np.log(-np.expm1(-self.values) - self.values * np.exp(-self.values))
        self.log_above = np.log(above)[::-1]
        self.log_values, self.falling = np.log(self.values), self.values[::-1]
        edges = np.log(np.arange(1, CELLS) / CELLS)
        most_r = np.append(np.inf, np.interp(edges, self.log_above, self.falling))
        least_c = np.append(-np.inf, np.interp(edges, self.log_below, self.log_values))
        self.least = (least_c - most_r[:, None] - 1e-3).astype(np.float32).ravel()  # the slack covers rounding

    def _draw(self, h: np.ndarray, log_w: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Draws and quantised weights; the shingle with the smallest draw is the sample."""
        cell, more = (h >> np.uint64(48)).astype(np.int64), _mixed(h)
        above = (cell // CELLS + ((more >> np.uint64(32)) + 0.5) / 2**32) / CELLS
        below = (cell % CELLS + ((more & np.uint64(2**32 - 1)) + 0.5) / 2**32) / CELLS
        r = np.interp(np.log(above), self.log_above, self.falling)
        log_c = np.interp(np.log(below), self.log_below, self.log_values)
        beta = (_mixed(more) >> np.uint64(11)) / 2**53
        t = np.floor(log_w / r + beta)
        return log_c - r * (t - beta + 1), t

    def samples(self, hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """One 64-bit value per sample, made of the winning shingle and its quantised weight."""
        log_w, n = np.log(weights.astype(np.float64)), len(hashes)
        winners, levels = np.empty(SAMPLES, np.int64), np.empty(SAMPLES, np.int64)
        # The smallest draw is below this in all but one of 400 samples; in that one, every shingle is drawn.
        bound = np.log(6 / weights.sum(dtype=np.float64))
        reach = (log_w + bound).astype(np.float32)
        at_once = max(1, min(SAMPLES, MATRIX // n))
        for k in range(0, SAMPLES, at_once):
            h = hashes * self.odd[k:k + at_once, None]
            likely = np.flatnonzero(self.least.take((h >> np.uint64(48)).view(np.int64), mode="clip") <= reach)
            row, col = np.divmod(likely, n)
            drawn, level = self._draw(h.ravel()[likely], log_w[col])
            lowest = np.full(len(h), np.inf)
            np.minimum.at(lowest, row, drawn)
            won = np.flatnonzero(drawn == lowest[row])
            winners[k + row[won]], levels[k + row[won]] = col[won], level[won]
            for i in np.flatnonzero(lowest > bound):
                drawn, level = self._draw(h[i], log_w)
                winners[k + i] = drawn.argmin()
                levels[k + i] = level[winners[k + i]]
        out = hashes[winners] * _M + levels.astype(np.uint64)
        return out ^ (out >> np.uint64(29))


def sketches(docs: DataFrame, idf: np.ndarray, key: str, text: str) -> DataFrame:
    """(id, words, samples, bands): digest of the words, 16 bits per sample, one number per band.

    Texts without words are left out.
    """
    sent = docs.sparkSession.sparkContext.broadcast(idf)
    rows = docs.select(F.col(key).alias("id"), whole_text(text).alias("text"))
    schema = T.StructType([rows.schema["id"], T.StructField("words", T.BinaryType()),
                           T.StructField("samples", T.BinaryType()), T.StructField("bands", T.ArrayType(T.LongType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, sampler = WordHashes(), Sampler()
        for batch in batches:
            ids, digests, samples, bands = [], [], [], []
            for i, t in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = hashes.of(t.as_py())
                if len(words):
                    s = sampler.samples(*shingles(words, sent.value))
                    ids.append(i)
                    digests.append(xxhash.xxh3_128_digest(words.tobytes()))
                    samples.append(s.astype("<u2").tobytes())
                    bands.append([hash((b, *r)) for b, r in enumerate(s.reshape(BANDS, ROWS).tolist())])
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, batch.schema.field(0).type), pa.array(digests, pa.binary()),
                 pa.array(samples, pa.binary()), pa.array(bands, pa.list_(pa.int64()))], names=schema.names)

    return rows.mapInArrow(run, schema)


def verified(pairs: DataFrame, texts: DataFrame, idf: np.ndarray, similarity: float = SIMILARITY) -> DataFrame:
    """The pairs (a, b) whose whole texts have at least the given weighted Jaccard similarity."""
    sent = pairs.sparkSession.sparkContext.broadcast(idf)
    left = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    rows = pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, last, known = WordHashes(), None, None
        for batch in batches:
            keep = []
            for b, x, y in zip(batch.column(1).to_pylist(), batch.column(2), batch.column(3)):
                if last != b:  # the rows of a bucket's chosen member follow each other
                    last, known = b, shingles(hashes.of(y.as_py()), sent.value)
                keep.append(weighted_jaccard(shingles(hashes.of(x.as_py()), sent.value), known) >= similarity)
            yield pa.RecordBatch.from_arrays([c.filter(pa.array(keep)) for c in batch.columns[:2]], names=["a", "b"])

    return rows.mapInArrow(run, T.StructType([rows.schema["a"], rows.schema["b"]]))


@F.pandas_udf(T.IntegerType())
def agreeing(a: pd.Series, b: pd.Series) -> pd.Series:
    """How many samples of two texts are equal."""
    x, y = (np.frombuffer(b"".join(c), "<u2").reshape(-1, SAMPLES) for c in (a, b))
    return pd.Series((x == y).sum(1))


def _with_one_member(members: DataFrame, samples: DataFrame, outside_lowest: bool) -> DataFrame:
    """Pairs of one member per bucket with the members of other classes, if their samples allow the similarity.

    The member taken is the smallest, or the smallest outside the bucket's lowest class.
    """
    inside = (F.col("class") == F.col("lowest")) if outside_lowest else F.lit(False)
    chosen = members.groupBy("bucket").agg(F.min(F.struct(inside.alias("inside"), "id", "class")).alias("one")).select(
        "bucket", F.col("one.id").alias("b"), F.col("one.class").alias("class_b"))
    met = members.join(chosen, "bucket").where("class != class_b").groupBy(F.col("id").alias("a"), "b").count()
    pairs = met.groupBy("a").agg(F.max_by("b", F.struct("count", "b")).alias("b"))
    return pairs.join(samples.toDF("a", "samples_a"), "a").join(samples.toDF("b", "samples_b"), "b").where(
        agreeing("samples_a", "samples_b") >= LEAST_AGREEING).select("a", "b")


def _links(rows: pd.DataFrame, hashes: WordHashes, idf: np.ndarray, similarity: float) -> list[tuple[int, int]]:
    """Positions of similar texts in one pair of blocks: just enough of them to join the classes they join.

    Every pair of different classes is looked at whose samples allow the similarity, in the bucket of the first
    band that both texts share. Pairs that links found before have joined are skipped.
    """
    block, band = rows["block"].to_numpy(), rows["band"].iloc[0]
    samples = np.frombuffer(b"".join(rows["samples"]), "<u2").reshape(-1, SAMPLES)
    x, y = np.flatnonzero(block == rows["low"].iloc[0]), np.flatnonzero(block == rows["high"].iloc[0])
    agree = np.zeros((len(x), len(y)), np.uint8)
    for p, q in zip(np.ascontiguousarray(samples[x].T), np.ascontiguousarray(samples[y].T)):
        agree += p[:, None] == q
    possible = agree >= LEAST_AGREEING
    joined = np.unique(rows["class"].to_numpy(), return_inverse=True)[1]
    texts: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    links = []
    for i, others in zip(x, possible):
        j = y[others]
        j = j[(joined[j] != joined[i]) & ((block[j] != block[i]) | (i < j))]
        same = (samples[j] == samples[i]).reshape(-1, BANDS, ROWS).all(2)
        j = j[same.argmax(1) == band]
        if not len(j):
            continue
        for t in {i, *j.tolist()} - texts.keys():
            texts[t] = shingles(hashes.of(rows["text"].iloc[t]), idf)
        h, w = texts[i]
        many, weight = (np.concatenate(c) for c in zip(*(texts[t] for t in j)))
        at = np.minimum(np.searchsorted(h, many), len(h) - 1)
        starts = np.cumsum([0, *(len(texts[t][0]) for t in j)])[:-1]
        both = np.add.reduceat(np.where(h[at] == many, np.minimum(w[at], weight), 0).astype(np.float64), starts)
        either = w.sum(dtype=np.float64) + np.add.reduceat(weight.astype(np.float64), starts) - both
        for t in j[both >= similarity * either]:
            if joined[t] != joined[i]:
                joined[joined == joined[t]] = joined[i]
                links.append((i, t))
    return links


def _in_blocks(members: DataFrame, idf: np.ndarray, similarity: float = SIMILARITY) -> DataFrame:
    """Links (a, b) between the classes of a bucket, from (band, bucket, id, class, samples, text).

    Buckets are cut into blocks of bounded rows and text, and each task compares two blocks at a time.
    """
    sent = members.sparkSession.sparkContext.broadcast(idf)
    parts = F.greatest(F.count("*") / BLOCK, F.sum(F.length("text")) / BLOCK_CHARS)
    sizes = members.groupBy("bucket").agg(F.ceil(parts).alias("blocks"))
    placed = members.join(sizes, "bucket").withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    dealt = placed.withColumn("other", other).select(
        "band", "bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        "block", "id", "class", "samples", "text")

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, rest = WordHashes(), None
        for frame in itertools.chain(frames, [None]):
            waiting = [f for f in (rest, frame) if f is not None and len(f)]
            if not waiting:
                continue
            rows = pd.concat(waiting)
            keys = rows[["bucket", "low", "high"]].to_numpy()
            starts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1).tolist()]
            ends = starts[1:] if frame is not None else [*starts[1:], len(rows)]  # the last group may go on
            rest = rows.iloc[starts[-1]:]
            for start, end in zip(starts, ends):
                group = rows.iloc[start:end]
                if links := _links(group, hashes, sent.value, similarity):
                    i, j = map(list, zip(*links))
                    yield pd.DataFrame({"a": group["id"].to_numpy()[i], "b": group["id"].to_numpy()[j]})

    kind, pair = members.schema["id"].dataType, ["bucket", "low", "high"]
    return dealt.repartition(*pair).sortWithinPartitions(*pair).mapInPandas(
        run, T.StructType([T.StructField("a", kind), T.StructField("b", kind)]))


def near_duplicate_classes(docs: DataFrame, key: str = "doc_id", text: str = "text",
                           similarity: float = SIMILARITY) -> DataFrame:
    """(key, class_id) of every row: the smallest key among the texts linked to it, directly or through others.

    Texts with the same words are one class. A text without words (NULL, empty,
    punctuation only) is a class of its own. Keys must be unique; a NULL key has a NULL class.
    """
    ship(docs.sparkSession)
    idf = word_frequencies(docs, text)
    all_sketches = stored(sketches(docs.where(F.col(key).isNotNull()), idf, key, text), "sketches")
    copies = all_sketches.groupBy("words").agg(F.min("id").alias("first"))
    members = all_sketches.select("id", "words").join(copies, "words").select("id", "first")
    distinct = all_sketches.join(copies.select(F.col("first").alias("id")), "id", "left_semi")
    placed = distinct.select("id", F.posexplode("bands").alias("band", "bucket"))
    shared = placed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    buckets = stored(placed.join(shared, "bucket"), "buckets")
    texts = docs.select(F.col(key).alias("id"), whole_text(text).alias("text"))
    samples = distinct.select("id", "samples")

    links, classes = None, buckets.select("id").distinct().withColumn("class", F.col("id"))
    in_blocks, known = False, 0
    while True:
        split = buckets.join(classes, "id")
        apart = split.groupBy("bucket").agg(F.min("class").alias("lowest"), F.max("class").alias("highest")).where(
            "lowest < highest").drop("highest")
        still = split.join(apart, "bucket")
        if in_blocks:
            found = _in_blocks(still.select("band", "bucket", "id", "class").join(samples, "id").join(texts, "id"),
                               idf, similarity)
        else:
            pairs = _with_one_member(still, samples, links is not None)
            found = verified(stored(pairs, "pairs"), texts, idf, similarity)
        found = stored(found, "links")
        new = found.count()
        if new:
            links = found if links is None else links.unionByName(found)
            linked = connected_components(links, "a", "b").select(F.col("node").alias("id"), "component")
            classes = stored(classes.select("id").join(linked, "id", "left").select(
                "id", F.coalesce("component", "id").alias("class")), "classes")
        if in_blocks:
            break
        in_blocks, known = new <= FEW * known, known + new
    found = members.join(classes.withColumnRenamed("id", "first"), "first", "left").select(
        "id", F.coalesce("class", "first").alias("class_id"))
    return docs.select(F.col(key).alias("id")).join(found, "id", "left").select(
        F.col("id").alias(key), F.coalesce("class_id", "id").alias("class_id"))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each class, the one with the smallest key, with all its columns."""
    gone = near_duplicate_classes(docs, key, text).where(F.col("class_id") != F.col(key)).select(key)
    return docs.join(gone, key, "left_anti").select(*docs.columns)


def query_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the class of near duplicates it belongs to."""
    return near_duplicate_classes(spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet"))
