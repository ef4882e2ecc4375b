"""Exact duplicates with a cuckoo index of live text digests.

Texts are equal when they agree after each run of white space becomes one space.
Their SHA-256 digests are dealt to tasks by digest. Each task holds a cuckoo index:
buckets of four short fingerprints, and beside each the stored entry. A fingerprint
that matches is only a hint; the stored digest decides. Entries can be taken out
again, and an index that overflows is rebuilt larger from its stored digests.

Before rows meet, each task folds its own copies of a text into one entry, so a text
that fills a third of the corpus costs one row per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeforge.llm.workers import ship, stored, whole_text

STORED, WITHDRAWN, ADDED = 0, 1, 2


class CuckooIndex:
    """Digests of at least eight bytes with an entry each; every digest has two possible buckets."""

    SLOTS = 4
    MAX_MOVES = 200

    def __init__(self, buckets: int = 1024):
        self._clear(buckets)

    def _clear(self, buckets: int) -> None:
        self.mask = buckets - 1
        self.prints = [0] * (buckets * self.SLOTS)
        self.entries: list = [None] * (buckets * self.SLOTS)

    def _place(self, digest: bytes) -> tuple[int, int, int]:
        """Fingerprint (never 0) and the two buckets; either bucket leads to the other by the fingerprint."""
        h = int.from_bytes(digest[-8:], "little")
        f = (h & 0xFFFF) or 1
        a = (h >> 16) & self.mask
        return f, a, self._other(a, f)

    def _other(self, bucket: int, f: int) -> int:
        return bucket ^ ((f * 0x5BD1E995 >> 7) & self.mask)

    def _slot(self, digest: bytes) -> int:
        f, a, b = self._place(digest)
        for bucket in (a, b):
            for s in range(bucket * self.SLOTS, (bucket + 1) * self.SLOTS):
                if self.prints[s] == f and self.entries[s][0] == digest:
                    return s
        return -1

    def get(self, digest: bytes) -> list | None:
        """The live entry ``[digest, ...]``, checked against the stored digest."""
        s = self._slot(digest)
        return None if s < 0 else self.entries[s]

    def delete(self, digest: bytes) -> bool:
        s = self._slot(digest)
        if s >= 0:
            self.prints[s], self.entries[s] = 0, None
        return s >= 0

    def insert(self, entry: list) -> None:
        """Add an entry whose digest isn't live yet."""
        homeless = self._settle(entry)
        if homeless is None:
            return
        live, buckets = [*self, homeless], self.mask + 1
        while homeless is not None:
            buckets *= 2
            self._clear(buckets)
            homeless = next((e for e in live if self._settle(e) is not None), None)

    def _settle(self, entry: list) -> list | None:
        """Find a free slot, moving others to their second bucket; returns what found no place."""
        f, a, b = self._place(entry[0])
        bucket = a
        for move in range(self.MAX_MOVES):
            for bucket in (bucket, b) if move == 0 else (bucket,):
                for s in range(bucket * self.SLOTS, (bucket + 1) * self.SLOTS):
                    if not self.prints[s]:
                        self.prints[s], self.entries[s] = f, entry
                        return None
            s = bucket * self.SLOTS + move % self.SLOTS
            self.prints[s], f, self.entries[s], entry = f, self.prints[s], entry, self.entries[s]
            bucket = self._other(bucket, f)
        return entry

    def __iter__(self) -> Iterator[list]:
        return (e for e in self.entries if e is not None)


def text_digest(text: str = "text") -> Column:
    """SHA-256 of the text with each run of white space turned into one space."""
    return F.sha2(F.regexp_replace(whole_text(text), r"[\x20\x09-\x0D]+", " "), 256)


def _fold(rows: DataFrame) -> DataFrame:
    """Fold rows (action, digest, keep_id, group_size) into one live entry per digest, task by task.

    Stored entries come first, then withdrawals of the document that stands for a
    text, then additions.
    """
    schema = T.StructType([rows.schema[c] for c in ("digest", "keep_id", "group_size")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, kind = CuckooIndex(), None
        for batch in batches:
            kind = batch.column(2).type
            for action, digest, doc, size in zip(*(c.to_pylist() for c in batch.columns)):
                live = index.get(digest)
                if action == WITHDRAWN:
                    if live and live[1] == doc:
                        index.delete(digest)
                elif live is None:
                    index.insert([digest, doc, size])
                else:
                    live[1] = min((i for i in (live[1], doc) if i is not None), default=None)
                    live[2] += size
        entries = list(index)
        for at in range(0, len(entries), 10_000):
            columns = zip(*entries[at:at + 10_000])
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.binary(), kind, pa.int64()))], names=schema.names)

    return rows.select("action", "digest", "keep_id", "group_size").mapInArrow(run, schema)


def update_index(added: DataFrame, index: DataFrame | None = None, withdrawn: DataFrame | None = None) -> DataFrame:
    """The live index (digest, keep_id, group_size) after withdrawals, then additions.

    ``added`` and ``withdrawn`` have (doc_id, digest). A text whose standing document
    is withdrawn leaves the index; the next copy that arrives stands for it. A row given
    twice counts twice.
    """
    ship(added.sparkSession)
    one = F.lit(1).cast("long").alias("group_size")
    fresh = _fold(added.select(F.lit(ADDED).alias("action"), "digest", F.col("doc_id").alias("keep_id"), one))
    rows = fresh.select(F.lit(ADDED).alias("action"), "*")
    if index is not None:
        rows = rows.unionByName(index.select(F.lit(STORED).alias("action"), "digest", "keep_id", "group_size"))
    if withdrawn is not None:
        rows = rows.unionByName(
            withdrawn.select(F.lit(WITHDRAWN).alias("action"), "digest", F.col("doc_id").alias("keep_id"), one))
    dealt = rows.repartition("digest")
    if index is not None or withdrawn is not None:
        dealt = dealt.sortWithinPartitions("action")
    return _fold(dealt)


def duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, keep_id, group_size, kept, text_sha256) of every row.

    Of equal texts the smallest key stays. NULL and empty texts are one group, apart
    from texts of white space only. Keys must be unique; one that is NULL stands for a text
    only if no other does.
    """
    digests = stored(docs.select(F.col(key).alias("doc_id"), F.unhex(text_digest(text)).alias("digest")), "digests")
    return digests.join(update_index(digests), "digest").select(
        F.col("doc_id").alias(key), "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that stay, with all their columns."""
    gone = duplicate_groups(docs, key, text).where(~F.col("kept")).select(key)
    return docs.join(gone, key, "left_anti").select(*docs.columns)


def query_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the document that stands for its text."""
    return duplicate_groups(spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet"))
