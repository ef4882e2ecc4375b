"""Shards by a hierarchical weighted hash tree.

Shards hang under racks and racks under regions; a node weighs as much as its
shards together. A row descends from the top: at each level every child draws a
number from a hash of the row's key and the child's name, scaled by the child's
weight, and the smallest draw wins. A draw depends on nothing but key, name and
weight, so rows move only into or out of subtrees whose weights change.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SHARDS = 16
SLOT_ROWS = 2_000
MAX_BUCKETS = 4_096


@dataclass(frozen=True)
class Shard:
    number: int
    region: str
    rack: str
    weight: float = 1.0


def layout(shards: int, planned: int = SHARDS) -> list[Shard]:
    """Equal shards: the planned ones four to a rack and two racks to a region.

    Each shard beyond the planned ones opens a region of its own. No other subtree
    changes weight then, so the new shard takes rows and no row moves elsewhere.
    """
    return [
        Shard(i, f"r{i // 8}", f"k{i // 4}") if i < planned else Shard(i, f"r+{i}", f"k+{i}") for i in range(shards)
    ]


def _draw(key: Column, name: str, weight: float) -> Column:
    """An exponential draw: the smallest of several wins in proportion to the weights."""
    bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11)
    return -F.log((bits.cast("double") + 0.5) / F.lit(float(2**53))) / F.lit(float(weight))


def _descend(key: Column, shards: list[Shard], levels: tuple[str, ...]) -> Column:
    if len(shards) == 1:
        return F.lit(shards[0].number)
    level, *rest = levels
    children: dict[str, list[Shard]] = {}
    for s in shards:
        if s.weight > 0:
            children.setdefault(str(getattr(s, level)), []).append(s)
    draws = [(_draw(key, f"{level}/{name}", sum(s.weight for s in under)), under) for name, under in children.items()]
    if len(draws) == 1:
        return _descend(key, draws[0][1], tuple(rest))
    least = F.array_min(F.array(*[F.struct(d.alias("d"), F.lit(i).alias("i")) for i, (d, _) in enumerate(draws)]))["i"]
    if not rest:
        return F.element_at(F.array(*[F.lit(under[0].number) for _, under in draws]), least + 1)
    return F.element_at(F.array(*[_descend(key, under, tuple(rest)) for _, under in draws]), least + 1)


def shard_of(key: Column, shards: list[Shard]) -> Column:
    """The shard of a key. Region and rack names and shard numbers must each be unique."""
    if not any(s.weight > 0 for s in shards):
        raise ValueError("no shard has a positive weight")
    return _descend(key, shards, ("region", "rack", "number"))


def with_slots(rows: DataFrame, key: str, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """Numbers the rows of each shard 0, 1, 2, ... without bringing a shard into one task.

    Rows are counted in small hash buckets; a row's slot is its place in its bucket
    plus the rows of the shard's earlier buckets.
    """
    total = rows.count()
    buckets = min(MAX_BUCKETS, max(1, total // SLOT_ROWS))
    marked = rows.withColumn("_bucket", F.pmod(F.xxhash64(F.col(key), F.lit("slot")), F.lit(buckets)))
    sizes = marked.groupBy(shard, "_bucket").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(shard).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(shard, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy(shard, "_bucket").orderBy(key)) - 1
    return marked.withColumn("_place", place).join(starts, [shard, "_bucket"]).withColumn(
        slot, (F.col("_start") + F.col("_place")).cast("long")).drop("_bucket", "_place", "_start")


def assign_shards(docs: DataFrame, shards: int = SHARDS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, size, text_crc32, shard, slot, grown_shard) of every row.

    ``size`` is the text's length in bytes plus one; a NULL text has size 1 and
    the checksum of an empty text. ``grown_shard`` is where the row would lie with
    one more shard. Key and number of shards alone decide; equal keys, NULL too,
    share a shard.
    """
    k = F.col(key)
    data = F.coalesce(F.col(text), F.lit("")).cast("binary")
    rows = docs.select(
        k, (F.length(data).cast("long") + 1).alias("size"), F.crc32(data).alias("text_crc32"),
        shard_of(k, layout(shards)).cast("int").alias("shard"),
        shard_of(k, layout(shards + 1)).cast("int").alias("grown_shard"))
    return with_slots(rows, key)


def query_shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard among 16, its slot there, and its shard among 17."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    return assign_shards(docs).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
