"""Whitened embeddings: principal components with equal variance and no correlation.

Entries are rounded down to steps of 1/256, so that equal vectors are found as whole
numbers. Each distinct vector is kept once with its number of copies; the covariance
of these vectors, weighted by one or by their copies, is a centred matrix product per
task, summed over tasks. A distinct vector is projected once and joined back to the rows that hold it.

Only sums over dimensions reach the driver: their size follows the width of a vector,
never the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.llm.workers import ship, stored

STEPS = 256
COMPONENTS = 4

#: A vector held by more than one row in SLICES is joined back in several slices.
SLICES = 2000

#: Components with less than this share of the variance are rounding noise.
LEAST_SHARE = 1e-12

MAX_DIGITS = 38


@dataclass(frozen=True)
class Whitening:
    """``n`` vectors with ``sums`` per dimension; ``axes[:, i]`` projects on component ``i + 1``."""

    n: int
    sums: list[int]
    means: np.ndarray
    axes: np.ndarray
    explained: list[float]


def stepped(vector: str) -> Column:
    """The vector in whole steps of 1/256; NULL if it or an entry is NULL, or an entry isn't finite."""
    v = F.col(vector)
    bad = F.exists(v, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return F.when(~bad, F.transform(v, lambda c: F.floor(c.cast("double") * STEPS)))


def _matrix(column: pa.ListArray, width: int, dtype: type) -> np.ndarray:
    """Vectors as rows; short ones end in zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width), dtype)
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _exact(x: np.ndarray, factor: float) -> np.ndarray:
    """``x``, as Python's integers if sums of ``x`` times ``factor`` could leave 64 bits."""
    return x if float(np.abs(x.astype(np.float64)).max(initial=0)) * factor < 2**62 else x.astype(object)


def _sums(vectors: DataFrame, width: int, weight: Column) -> tuple[int, list[int]]:
    """Total weight and exact weighted sums per dimension of whole-number vectors ``x``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros(width, object), 0
        for batch in batches:
            w = batch.column(1).to_numpy()
            x = _exact(_matrix(batch.column(0), width, np.int64), float(w.sum()))
            total += (x * w[:, None]).sum(0)
            count += int(w.sum())
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(-1, width), pa.int32()),
             pa.array([Decimal(int(v)) for v in (count, *total)], pa.decimal128(MAX_DIGITS))], names=["i", "s"])

    parts = vectors.select("x", weight.alias("w")).mapInArrow(run, "i int, s decimal(38,0)")
    found = {r["i"]: int(r["s"]) for r in parts.groupBy("i").agg(F.sum("s").alias("s")).collect()}
    return found.get(-1, 0), [found.get(i, 0) for i in range(width)]


def _covariance(vectors: DataFrame, column: str, means: np.ndarray, weight: Column, total: int) -> np.ndarray:
    """Weighted covariance of the vectors around ``means``: one centred matrix product per batch."""
    width = len(means)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = np.zeros((width, width))
        for batch in batches:
            x = _matrix(batch.column(0), width, np.float64) - means
            part += x.T @ (x * batch.column(1).to_numpy()[:, None])
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(width), pa.int32()), pa.array(list(part), pa.list_(pa.float64()))], names=["i", "v"])

    def add(table: pa.Table) -> pa.Table:
        v = np.stack(table["v"].to_numpy())
        return pa.table({"i": table["i"][:1], "v": pa.array([v.sum(0)], pa.list_(pa.float64()))})

    parts = vectors.select(column, weight.alias("w")).mapInArrow(run, "i int, v array<double>")
    out = np.zeros((width, width))
    for r in parts.groupBy("i").applyInArrow(add, "i int, v array<double>").collect():
        out[r["i"]] = r["v"]
    return out / total


def fit(vectors: DataFrame, by_copies: bool = False, components: int = COMPONENTS) -> Whitening:
    """Learn from distinct vectors (x, copies); ``by_copies`` weighs each by its rows instead of one.

    Components without variance are left out, so there may be fewer than asked for.
    """
    ship(vectors.sparkSession)
    weight = F.col("copies") if by_copies else F.lit(1).cast("long")
    width = vectors.agg(F.max(F.size("x"))).first()[0] or 0
    n, sums = _sums(vectors, width, weight)
    if not n or not width:
        return Whitening(n, sums, np.zeros(width), np.zeros((width, 0)), [])
    means = np.array([s / n for s in sums])
    values, axes = np.linalg.eigh(_covariance(vectors, "x", means, weight, n))
    trace = float(values.sum())
    top = [i for i in range(width)[::-1][:components] if values[i] > LEAST_SHARE * trace]
    return Whitening(n, sums, means, axes[:, top] / np.sqrt(values[top]), [float(values[i] / trace) for i in top])


def _project(vectors: DataFrame, model: Whitening) -> DataFrame:
    """(digest, copies, deviation, whitened) of distinct vectors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = model.n, np.array(model.sums, object)
        square = int((sums * sums).sum())
        most = float(max(map(abs, model.sums), default=0)) + 1
        for batch in batches:
            x = _matrix(batch.column(2), len(sums), np.int64)
            e = _exact(x, most * (len(sums) + 1))
            e = _exact(e, float(np.abs(x.astype(np.float64)).max(initial=0)) * (len(sums) + 1))
            own, cross = (e * e).sum(1), e @ sums.astype(e.dtype)
            deviations = [n * n * int(a) - 2 * n * int(b) + square for a, b in zip(own, cross)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1),
                 pa.array([Decimal(v) if v < 10**MAX_DIGITS else None for v in deviations], pa.decimal128(MAX_DIGITS)),
                 pa.array(list((x - model.means) @ model.axes), pa.list_(pa.float64()))],
                names=["digest", "copies", "deviation", "whitened"])

    return vectors.select("digest", "copies", "x").mapInArrow(
        run, "digest binary, copies long, deviation decimal(38,0), whitened array<double>")


def _identity_error(whitened: DataFrame, model: Whitening, by_copies: bool) -> float | None:
    """Largest difference between the covariance of the whitened vectors and the identity matrix."""
    k = len(model.explained)
    if not k:
        return None
    weight = F.col("copies") if by_copies else F.lit(1).cast("long")
    means = whitened.agg(*[F.sum(F.col("whitened")[i] * weight) / model.n for i in range(k)]).first()
    return float(np.abs(_covariance(whitened, "whitened", np.array(means), weight, model.n) - np.eye(k)).max())


def _join_back(rows: DataFrame, vectors: DataFrame, total: int) -> DataFrame:
    """Join rows (key, digest) to their distinct vectors.

    A vector with more than ``total / SLICES`` rows is repeated once per slice of that many
    rows. There are fewer than ``SLICES`` such vectors, so their list is small at any size.
    """
    slices = F.ceil(F.col("copies") * SLICES / F.lit(max(total, 1)))
    heavy = vectors.select("digest", slices.alias("slices")).where("slices > 1")
    dealt = rows.join(F.broadcast(heavy), "digest", "left").select(
        "key", "digest", F.coalesce(F.pmod(F.xxhash64("key"), "slices"), F.lit(0)).alias("slice"))
    spread = vectors.withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), slices - 1)))
    return dealt.join(spread, ["digest", "slice"])


def whiten(embeddings: DataFrame, key: str = "vec_id", vector: str = "embedding", by_copies: bool = False,
           components: int = COMPONENTS) -> DataFrame:
    """(key, n, deviation, whitened, explained, identity_error) of every row with a usable vector.

    ``n`` is the total weight of the fit; ``deviation`` the exact sum over dimensions of
    (n * x - sum of x) squared, for x in steps, NULL beyond 38 digits; ``whitened`` and ``explained`` have one entry per
    component, most variance first; ``identity_error`` says how far the covariance of the whitened vectors is from
    the identity matrix.

    Rows whose vector is NULL or has a NULL, NaN or infinite entry are left out. Keys may repeat
    or be NULL. A vector shorter than others counts as ending in zeros. Vectors that are all equal, or
    empty, have no component: their lists are empty and ``identity_error`` is NULL.
    """
    x = embeddings.select(F.col(key).alias("key"), stepped(vector).alias("x")).where("x is not null").withColumn(
        "digest", F.unhex(F.sha2(F.array_join(F.col("x").cast("array<string>"), ","), 256)))
    vectors = stored(x.groupBy("digest").agg(F.first("x").alias("x"), F.count("*").alias("copies")), "vectors")
    model = fit(vectors, by_copies, components)
    whitened = stored(_project(vectors, model), "whitened")
    total = vectors.agg(F.sum("copies")).first()[0] or 0
    error = _identity_error(whitened, model, by_copies)
    return _join_back(x.select("key", "digest"), whitened, total).select(
        F.col("key").alias(key), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.lit(model.explained).cast("array<double>").alias("explained"),
        F.lit(error).cast("double").alias("identity_error"))


def query_whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per embedding and component, each distinct vector weighing the same in the fit."""
    found = whiten(spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet"))
    each = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "c")
    return found.select("vec_id", "n", "deviation", "identity_error", each).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", F.col("deviation").try_cast("long").alias("deviation"),
        F.col("c.whitened").alias("whitened"), F.col("c.explained").alias("explained"), "identity_error")
