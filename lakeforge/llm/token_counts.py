"""Token counts under a unigram vocabulary, without encoding every text.

A text's tokens are those of its pre-tokens (runs without white space), so each
distinct pre-token is counted once per worker. New pre-tokens are walked as a trie, in
sorted order: the best score of each prefix is computed once and serves every pre-token
that starts with it. The count at a pre-token's end is kept for later texts.

The vocabulary file gives pieces in order of rank. A piece's log probability follows
from its rank by Zipf's law; nothing is trained. A character without a piece costs one
token per UTF-8 byte.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeforge.llm.bpe import slices
from lakeforge.llm.workers import ship, whole_text

VOCABULARY = "piece_bpe_32k.model"
WORD_START = "▁"
MAX_PRE_TOKENS = 1_000_000

_counters: dict[str, "TrieCounter"] = {}


def read_vocabulary(path: str) -> dict[str, float]:
    """Log probability of each piece, by its rank in a SentencePiece model file."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    total = math.log(sum(1 / (r + 1) for r in range(len(pieces))))
    return {p: -math.log(r + 1) - total for r, p in enumerate(pieces)}


class TrieCounter:
    """Token counts of pre-tokens under the best segmentation; ties go to fewer tokens."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        self.byte_score = min(scores.values(), default=0.0) - 1
        self.counts: dict[str, int] = {}

    def add(self, pre_tokens: Iterable[str]) -> None:
        """Count pre-tokens that aren't known yet."""
        path, best, tokens = "", [0.0], [0]
        get, longest = self.scores.get, self.longest
        for word in sorted(pre_tokens):
            text = WORD_START + word
            shared, most = 0, min(len(path), len(text))
            while shared < most and path[shared] == text[shared]:
                shared += 1
            del best[shared + 1:], tokens[shared + 1:]
            for end in range(shared + 1, len(text) + 1):
                n = len(text[end - 1].encode())
                top, count = best[end - 1] + n * self.byte_score, tokens[end - 1] + n
                for start in range(max(0, end - longest), end):
                    s = get(text[start:end])
                    if s is not None:
                        s += best[start]
                        if s > top or s == top and tokens[start] + 1 < count:
                            top, count = s, tokens[start] + 1
                best.append(top)
                tokens.append(count)
            self.counts[word] = tokens[-1]
            path = text

    def count(self, texts: list[str]) -> list[tuple[int, int]]:
        """(pre-tokens, tokens) of each text."""
        words = [t.split() for t in texts]
        if len(self.counts) > MAX_PRE_TOKENS:
            self.counts = {}
        self.add(set().union(*words) - self.counts.keys())
        return [(len(w), sum(map(self.counts.__getitem__, w))) for w in words]


def counter(path: str) -> TrieCounter:
    """This worker's counter for a vocabulary file."""
    if path not in _counters:
        _counters[path] = TrieCounter(read_vocabulary(path))
    return _counters[path]


def count_tokens(docs: DataFrame, vocabulary_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_pre_tokens, n_tokens) of every row. NULL, empty and blank texts have no tokens; repeated rows stay."""
    ship(docs.sparkSession)
    rows = docs.select(F.col(key).alias("key"), whole_text(text).alias("text"))
    schema = T.StructType([T.StructField("key", rows.schema["key"].dataType),
                           T.StructField("n_pre_tokens", T.LongType()), T.StructField("n_tokens", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = counter(vocabulary_path)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for a, b in slices(texts):
                pre, tokens = zip(*counts.count(texts[a:b]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array(pre, pa.int64()), pa.array(tokens, pa.int64())],
                    names=schema.names)

    return rows.mapInArrow(run, schema).withColumnRenamed("key", key)


def query_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pre-tokens and tokens of every document."""
    return count_tokens(spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet"),
                        os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
