"""Reusable relational operators built from DataFrame primitives."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def rename(df: DataFrame, mapping: Sequence[tuple[str, str]]) -> DataFrame:
    """Select and rename by an explicit list of (source, target) pairs, in that order."""
    return df.select(*[F.col(f"`{src}`").alias(dst) for src, dst in mapping])


def role_suffix(df: DataFrame, key: str, role: str) -> DataFrame:
    """Name a dimension's columns after its role so they cannot collide in a wide join.

    ``id_<role>`` becomes ``<role>_id`` and every other column ``<column>_<role>``,
    unless it already ends with ``_<role>``; column order and values are kept.
    """
    suffix = f"_{role}"
    mapping = {
        c: (f"{role}_id" if c == key else c if c.endswith(suffix) else f"{c}{suffix}") for c in df.columns
    }
    return df.withColumnsRenamed(mapping)


def first_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[Column | str],
                  out: Mapping[str, str] | None = None) -> DataFrame:
    """One row per key: the row that sorts first by ``order`` (ascending, NULLs first).

    Planned as an aggregate of ``min(struct(...))``: each task keeps only its
    best row per key before the shuffle, so a key with many rows costs no more
    than one with few.
    """
    keys = [key] if isinstance(key, str) else list(key)
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    # NULL sorts first: a flag that is false for NULL precedes each sort column.
    parts = []
    for i, c in enumerate(order_cols):
        parts.append(c.isNotNull().alias(f"_n{i}"))
        parts.append(c.alias(f"_v{i}"))
    payload = [c for c in df.columns if c not in keys]
    parts += [F.col(f"`{c}`").alias(f"_p_{c}") for c in payload]
    best = df.groupBy(*keys).agg(F.min(F.struct(*parts)).alias("_best"))
    names = out or {}
    return best.select(*keys, *[F.col(f"_best._p_{c}").alias(names.get(c, c)) for c in payload])


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    position: str = "position") -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered 1..k.

    Spark plans this as a WindowGroupLimit, which keeps only k rows per group
    in each task before the shuffle.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(position, F.row_number().over(w)).filter(F.col(position) <= k)


def unseen_rows(new: DataFrame, stored: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct rows of ``new`` that ``stored`` lacks, compared on ``cols``, NULLs equal.

    Both meet in one aggregate. A join would collect the stored rows for a broadcast
    as long as their files are small, and compressed files say little of their rows.
    """
    both = new.select(*cols, F.lit(False).alias("_stored")).unionByName(stored.select(*cols, F.lit(True).alias("_stored")))
    return both.groupBy(*cols).agg(F.max("_stored").alias("_stored")).where(~F.col("_stored")).drop("_stored")
