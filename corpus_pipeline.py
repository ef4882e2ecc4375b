"""A text corpus made ready for training, stage by stage.

Toxic documents go, then exact copies, near copies and documents that hold benchmark
passages; what is left is encoded. Every stage reads what the one before it kept.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.lake import shared_work_dir
from lakeforge.llm import bpe, decontamination, exact_dedup, near_duplicates, toxicity


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents not predicted toxic by a model of the ``labels`` table."""
    return toxicity.drop_toxic(docs, _table(spark, tables_dir, "labels"))


def remove_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents of which less than a twentieth lies in passages of the ``benchmark`` table."""
    return decontamination.drop_contaminated(docs, _table(spark, tables_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """(doc_id, n_tokens, ids, decoded): token ids and the text they decode to."""
    encoded = bpe.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], bpe.WORD_TOKENIZER))
    return encoded.select("doc_id", F.floor(F.length("ids") / 4).cast("long").alias("n_tokens"), "ids", "decoded")


STAGES = [
    ("toxicity", remove_toxic),
    ("exact duplicates", remove_copies),
    ("near duplicates", remove_near_copies),
    ("decontamination", remove_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the stages to ``documents``; each result is written to the shared work folder and read again."""
    folder = f"{shared_work_dir(spark)}/lakeforge/corpus-{uuid.uuid4().hex[:12]}"
    docs = _table(spark, tables_dir, "documents")
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{n}")
        docs = spark.read.parquet(f"{folder}/{n}")
    return docs
