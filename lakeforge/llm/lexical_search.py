"""Ranked search by words over an index of documents grouped by length.

A document's score for an item grows with how often it has the item's words, and how
rare these are, and falls with its length. Length enters through a whole number, the
normaliser. Documents are range-partitioned by it, so that a task holds few different
normalisers; those with the same one form a stratum.

Within a stratum a word counts the same wherever it occurs equally often, so this impact
is computed once per frequency. The highest impact of each word gives a bound on what a stratum can
score. Strata are visited from the highest bound down, and an item skips those whose
bound is below the worst of its best documents so far.

The index holds the words of the items only. Items are searched in blocks of
``BLOCK_CHARS``, with one pass over the documents each, so that no list sent to tasks
grows with the number of items.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeforge.llm.decontamination import words_of
from lakeforge.llm.workers import ship, stored, whole_text

TOP = 10
BLOCK_CHARS = 16_000_000

#: Items are scored together as long as they have at most this many different words.
GROUP_TERMS = 2048

#: Documents scored at a time.
SLICE = 2048

#: No impact reaches this number.
IMPACT = 1_000_000


def index_documents(docs: DataFrame, vocabulary: dict[bytes, int], key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n, terms, counts): number of words, and which of the vocabulary's words occur how often."""
    ship(docs.sparkSession)
    rows = docs.select(F.col(key).alias("key"), whole_text(text).alias("text"))
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)
    numbers = T.ArrayType(T.IntegerType())
    schema = T.StructType([rows.schema["key"], T.StructField("n", T.LongType()), T.StructField("terms", numbers),
                           T.StructField("counts", numbers)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = sent.value
        for batch in batches:
            lengths, terms, counts = [], [], []
            for t in batch.column(1):
                words = words_of(t.as_py())
                known = [(number[w], c) for w, c in Counter(words).items() if w in number]
                lengths.append(len(words))
                terms.append([i for i, _ in known])
                counts.append([c for _, c in known])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lengths, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                 pa.array(counts, pa.list_(pa.int32()))], names=schema.names)

    return rows.mapInArrow(run, schema)


class ItemGroup:
    """Items scored together, with their best documents so far."""

    def __init__(self, items: list[tuple[int, dict[int, int]]], n_terms: int, top: int):
        """``items`` has each item's number and the weight of its words."""
        self.numbers, self.top = [i for i, _ in items], top
        used = sorted({t for _, weights in items for t in weights})
        self.column = np.full(n_terms, -1)
        self.column[used] = np.arange(len(used))
        most = max(sum(weights.values()) for _, weights in items)
        self.weights = np.zeros((len(used), len(items)), np.float64 if most * IMPACT < 2**53 else np.int64)
        for i, (_, weights) in enumerate(items):
            for t, w in weights.items():
                self.weights[self.column[t], i] = w
        self.best: list[list[tuple]] = [[] for _ in items]  # (-score, key is NULL, key)
        self.least = np.ones(len(items))  # what a document must score to get among the best

    def search(self, keys: list, strata: np.ndarray, doc: np.ndarray, term: np.ndarray, impact: np.ndarray) -> None:
        """Visit documents whose postings are (doc, term, impact); ``strata`` holds where each stratum starts, and the end."""
        column = self.column[term]
        doc, column, impact = doc[column >= 0], column[column >= 0], impact[column >= 0]
        highest = np.zeros((len(strata) - 1, len(self.weights)), self.weights.dtype)
        np.maximum.at(highest, (np.searchsorted(strata, doc, "right") - 1, column), impact)
        bounds = highest @ self.weights
        starts = np.searchsorted(doc, strata)
        for s in np.argsort(-bounds.max(1), kind="stable"):
            live = np.flatnonzero(bounds[s] >= self.least)
            if not len(live):
                continue
            at = slice(starts[s], starts[s + 1])
            postings = np.zeros((strata[s + 1] - strata[s], len(self.weights)), self.weights.dtype)
            postings[doc[at] - strata[s], column[at]] = impact[at]
            scores = postings @ self.weights[:, live]
            good = scores >= self.least[live]
            for j in np.flatnonzero(good.any(0)):
                found = np.flatnonzero(good[:, j])
                found = found[np.argsort(-scores[found, j], kind="stable")[:self.top]]
                self._keep(live[j], [(-int(scores[d, j]), keys[strata[s] + d]) for d in found])

    def _keep(self, item: int, found: list[tuple]) -> None:
        new = [(score, k is None, k) for score, k in found]
        best = sorted([*self.best[item], *new], key=lambda x: x[:2] if x[1] else x)[:self.top]
        self.best[item] = best
        if len(best) == self.top:
            self.least[item] = -best[-1][0]


def _groups(items: list[dict[int, int]], n_terms: int, top: int) -> list[ItemGroup]:
    """Items in groups of at most ``GROUP_TERMS`` words, or one item with more."""
    groups, used = [], set()
    for i, weights in enumerate(items):
        if not weights:
            continue
        if not groups or len(used | weights.keys()) > GROUP_TERMS:
            groups.append([])
            used = set()
        groups[-1].append((i, weights))
        used |= weights.keys()
    return [ItemGroup(g, n_terms, top) for g in groups]


def _best_of_each_task(index: DataFrame, items: list[dict[int, int]], n_terms: int, top: int) -> DataFrame:
    """(item, key, score): the best rows of ``index``, sorted by normaliser and key, in every task."""
    sent = index.sparkSession.sparkContext.broadcast(items)
    schema = T.StructType([T.StructField("item", T.IntegerType()), index.schema["key"], T.StructField("score", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups, kind = _groups(sent.value, n_terms, top), None
        for whole in batches:
            kind = whole.column(0).type
            for at in range(0, whole.num_rows, SLICE):
                keys, m, terms, counts = whole.slice(at, SLICE).columns
                m = m.to_numpy()
                doc = np.repeat(np.arange(len(m)), np.diff(terms.offsets.to_numpy()))
                count = counts.flatten().to_numpy().astype(np.int64)
                pairs, which = np.unique(np.stack([m[doc], count]), axis=1, return_inverse=True)
                impact = (10**9 * pairs[1] // (1000 * pairs[1] + 8 * pairs[0]))[which.ravel()]
                strata = np.append(np.flatnonzero(np.diff(m, prepend=-1)), len(m))
                for g in groups:
                    g.search(keys.to_pylist(), strata, doc, terms.flatten().to_numpy(), impact)
        rows = [(i, k, -score) for g in groups for i, best in zip(g.numbers, g.best) for score, _, k in best]
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), kind, pa.int64()))], names=schema.names)

    return index.select("key", "m", "terms", "counts").mapInArrow(run, schema)


def _search_block(docs: DataFrame, items: DataFrame, key: str, text: str, top: int) -> DataFrame:
    """(item_id, rank, key, score) for a block of items (item_id, text) that fits on the driver."""
    spark = docs.sparkSession
    collected = items.collect()
    words = [Counter(words_of(r["text"])) for r in collected]
    vocabulary = {w: i for i, w in enumerate(sorted(set().union(*words)))}
    index = stored(index_documents(docs, vocabulary, key, text), "index")
    n_docs, n_words = index.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(1))).first()
    has = dict(index.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for t, df in has.items()}
    weights = [{vocabulary[w]: c * weight[vocabulary[w]] for w, c in ws.items() if weight.get(vocabulary[w])} for ws in words]

    whole = "cast({} as decimal(19,0))".format
    m = F.expr(f"25 + {whole('75 * n')} * {whole(n_docs)} div {whole(n_words)}")
    by_length = index.where(F.size("terms") > 0).withColumn("m", m).repartitionByRange("m", "key").sortWithinPartitions(
        "m", F.col("key").asc_nulls_last())
    found = _best_of_each_task(by_length, weights, len(vocabulary), top)
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.col("key").asc_nulls_last())
    ids = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(collected)],
                                T.StructType([T.StructField("item", T.IntegerType()), items.schema["item_id"]]))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).join(
        F.broadcast(ids), "item").select("item_id", "rank", F.col("key").alias(key), "score")


def search(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id",
           item_text: str = "text", top: int = TOP, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """(item_id, rank, key, score): the ``top`` best documents of every item, all documents considered.

    A word of an item counts as often as the item has it. Only documents that score above 0 are
    returned; equal scores rank by key, NULL last. NULL and empty texts match nothing but
    their rows are allowed, as are repeated keys, which rank one by one. Items of one id are one item
    with the words of its different texts.
    """
    texts = F.array_sort(F.collect_set(item_text))
    each = items.groupBy(F.col(item_key).alias("item_id")).agg(F.array_join(texts, " ").alias("text"))
    blocks = max(1, math.ceil((each.agg(F.sum(F.length("text") + 50)).first()[0] or 0) / block_chars))
    part = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    found = [_search_block(docs, each.where(part == b), key, text, top) for b in range(blocks)]
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def query_search_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents nearest to each benchmark item."""
    d = tables_dir.rstrip("/")
    return search(spark.read.parquet(f"{d}/documents.parquet"), spark.read.parquet(f"{d}/benchmark.parquet"))
