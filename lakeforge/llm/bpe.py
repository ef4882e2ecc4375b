"""BPE encoding and decoding with content-defined chunk reuse.

A text is cut into chunks by a rolling hash, so a passage that many documents
share gives the same chunks in each. A chunk's inside, from its first to its last
run of white space, is encoded once per worker and reused. What lies across a
join of two chunks, usually one broken word, is put together and encoded anew.

The results are exact because the tokenizer starts afresh before white space. When
a tokenizer is loaded, :func:`restarts_at_space` tries this on samples; a tokenizer
that fails encodes whole texts instead.

The dictionaries stay in the worker process between tasks and are emptied when
they reach their bound; nothing is shuffled and a lost executor costs only its
own tasks.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeforge.llm.gear import cut_points
from lakeforge.llm.workers import ship, whole_text

WORD_TOKENIZER = "word_bpe_49k.json"
CHUNK_BITS = 9  # chunks of 512 bytes on average
MAX_PIECES = 400_000
MAX_CHUNK_BYTES = 16_000_000
SLICE_BYTES = 1_000_000

_INNER_PIECE = re.compile(rb"[ \t\n\r\x0b\f]+[^ \t\n\r\x0b\f]*")
_PROBES = ["The end of it's 12 days", "a  b\n\nc \t d", "é 's 'll x", "naïve ΟΔΟΣ ΟΔΟΣ. 東京 都", "!? -- <b> ...", " lead and trail "]

_encoders: dict[str, "ChunkEncoder"] = {}


def restarts_at_space(tokenizer) -> bool:
    """Whether cutting sample texts before each run of white space leaves the ids unchanged."""
    def ids(t):
        return tokenizer.encode(t, add_special_tokens=False).ids

    for text in _PROBES:
        parts = re.findall(r"[ \t\n\r\v\f]+[^ \t\n\r\v\f]*|^[^ \t\n\r\v\f]+", text)
        if [i for p in parts for i in ids(p)] != ids(text):
            return False
    return True


class ChunkEncoder:
    """Encodes texts to little-endian 32-bit ids, reusing chunks and words met before."""

    def __init__(self, path: str, chunk_bits: int = CHUNK_BITS):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.chunk_bits = chunk_bits
        self.by_piece = restarts_at_space(self.tokenizer)
        self.pieces: dict[bytes, bytes] = {b"": b""}
        self.chunks: dict[bytes, bytes] = {}
        self.chunk_bytes = 0

    def _library(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4").tobytes() for e in found]

    def _cut(self, data: bytes) -> Iterator[bytes]:
        at = 0
        for end in cut_points(np.frombuffer(data, np.uint8), self.chunk_bits).tolist():
            yield data[at:end]
            at = end
        yield data[at:]

    def encode(self, texts: list[str]) -> list[bytes]:
        if not self.by_piece:
            return self._library(texts)
        if len(self.pieces) > MAX_PIECES:
            self.pieces = {b"": b""}
        if self.chunk_bytes > MAX_CHUNK_BYTES:
            self.chunks, self.chunk_bytes = {}, 0
        known, chunks = self.pieces, self.chunks
        fresh: dict[bytes, list[bytes]] = {}
        missing: set[bytes] = set()
        plans = []
        for text in texts:
            joins, insides, pending = [], [], b""
            for chunk in self._cut(text.encode()):
                spaces = _INNER_PIECE.search(chunk)
                if spaces is None:
                    pending += chunk
                    continue
                first = spaces.start()
                body = chunk if chunk[-1:].isspace() else chunk[:-len(chunk.rsplit(None, 1)[-1])]
                last = len(body.rstrip())
                inside = chunk[first:last]
                if inside not in chunks and inside not in fresh:
                    fresh[inside] = split = _INNER_PIECE.findall(inside)
                    missing.update(split)
                joins.append(pending + chunk[:first])
                insides.append(inside)
                pending = chunk[last:]
            joins.append(pending)
            missing.update(joins)
            plans.append((joins, insides))
        todo = [p for p in missing if p not in known]
        for at in range(0, len(todo), 50_000):
            part = todo[at:at + 50_000]
            known.update(zip(part, self._library([p.decode() for p in part])))
        for inside, split in fresh.items():
            ids = chunks[inside] = b"".join(map(known.__getitem__, split))
            self.chunk_bytes += len(inside) + len(ids)
        return [b"".join([known[joins[0]], *(x for i, j in zip(insides, joins[1:]) for x in (chunks[i], known[j]))])
                for joins, insides in plans]

    def decode(self, ids: Iterable[bytes]) -> list[str]:
        return self.tokenizer.decode_batch([np.frombuffer(i, "<u4").tolist() for i in ids], skip_special_tokens=False)


def encoder(path: str) -> ChunkEncoder:
    """This worker's encoder for a tokenizer file."""
    if path not in _encoders:
        _encoders[path] = ChunkEncoder(path)
    return _encoders[path]


def slices(texts: list[str], most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts have about ``most`` characters together."""
    start = size = 0
    for i, t in enumerate(texts):
        size += len(t)
        if size >= most:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def encode_documents(docs: DataFrame, tokenizer_path: str, key: str = "doc_id", text: str = "text",
                     decode: bool = True) -> DataFrame:
    """(key, ids, decoded) of every whole text.

    ``ids`` holds the token ids as little-endian unsigned 32-bit integers and
    ``decoded`` what the ids decode to (NULL with ``decode=False``). A NULL or empty
    text has no ids and decodes to an empty string; repeated rows stay; other
    columns are ignored.
    """
    ship(docs.sparkSession)
    rows = docs.select(F.col(key).alias("key"), whole_text(text).alias("text"))
    key_type = rows.schema["key"].dataType
    schema = T.StructType([T.StructField("key", key_type), T.StructField("ids", T.BinaryType()),
                           T.StructField("decoded", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(tokenizer_path)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for a, b in slices(texts):
                ids = enc.encode(texts[a:b])
                back = enc.decode(ids) if decode else [None] * len(ids)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array(ids, pa.binary()), pa.array(back, pa.string())],
                    names=["key", "ids", "decoded"])

    return rows.mapInArrow(run, schema).withColumnRenamed("key", key)


def query_encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, per document."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    encoded = encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER))
    return encoded.select(
        "doc_id",
        F.floor(F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
