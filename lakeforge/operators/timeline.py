"""Operators along time that split a key's history into slices, so that no key is one task's work.

A slice takes over what it needs of the time before it: the state at its start, or the last
rows before it. So each slice can be worked on alone, and a key that holds a large
share of all rows spreads over as many tasks as its history has slices.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY = 24 * 3600 * 10**6


def micros(time: str) -> Column:
    """Microseconds since 1970 of a timestamp without time zone."""
    return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', `{time}`)")


def as_of_join(events: DataFrame, versions: DataFrame, key: str, event_time: str, version_time: str,
               slice_days: int = 28) -> DataFrame:
    """The events, each with the struct ``version``: its key's latest version at or before the event.

    ``version`` is NULL where there is none yet, or where the event has no key or time. Versions have one row per key
    and time; events may repeat. Each event is compared with its place in time only, never with
    all versions of its key.
    """
    def placed(df: DataFrame, time: str, event: Column, version: Column) -> DataFrame:
        at = df.select(F.col(key).alias("key"), micros(time).alias("at"), event.alias("event"), version.alias("version"))
        return at.withColumn("slice", F.floor(F.col("at") / (slice_days * DAY)))

    kinds = {"event": events.select(F.struct("*").alias("s")).schema["s"].dataType,
             "version": versions.select(F.struct("*").alias("s")).schema["s"].dataType}
    happened = placed(events, event_time, F.struct("*"), F.lit(None).cast(kinds["version"]))
    known = placed(versions, version_time, F.lit(None).cast(kinds["event"]), F.struct("*")).where("key is not null and at is not null")

    latest = known.groupBy("key", "slice").agg(F.max_by("version", "at").alias("version"))
    used = happened.groupBy("key", "slice").agg(F.lit(None).cast(kinds["version"]).alias("version"), F.lit(True).alias("used"))
    before = Window.partitionBy("key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    states = latest.withColumn("used", F.lit(False)).unionByName(used).groupBy("key", "slice").agg(
        F.first("version", ignorenulls=True).alias("version"), F.max("used").alias("used"))
    entering = states.withColumn("version", F.last("version", ignorenulls=True).over(before)).where("used and version is not null")
    border = entering.select("key", F.lit(None).cast("long").alias("at"), F.lit(None).cast(kinds["event"]).alias("event"),
                             "version", "slice")

    so_far = Window.partitionBy("key", "slice").orderBy(
        F.col("at").asc_nulls_first(), F.col("event").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = happened.unionByName(known).unionByName(border).withColumn("version", F.last("version", ignorenulls=True).over(so_far))
    return found.where("event is not null").select("event.*", "version")


def trailing(events: DataFrame, key: str, time: str, days: int, aggregates: Mapping[str, Column]) -> DataFrame:
    """The events with aggregates over their key's events of the last ``days`` days, themselves and ties included.

    The span is counted in hours, 24 to a day, and includes an event exactly that long before. A slice is twice
    as long, and its second half also goes to the next slice as border rows.
    """
    span = days * DAY
    at = events.select(F.struct("*").alias("event"), F.col(key).alias("key"), micros(time).alias("at"))
    own = F.floor(F.col("at") / (2 * span))
    late = F.col("at") >= (own + 1) * 2 * span - span
    dealt = at.select("*", own.alias("own"), F.explode(F.array_compact(F.array(
        F.coalesce(own, F.lit(0)), F.when(late, own + 1)))).alias("slice"))
    window = Window.partitionBy("key", "slice").orderBy("at").rangeBetween(-span, 0)
    return dealt.select("event.*", "key", "at", "own", "slice").withColumns(
        {name: a.over(window) for name, a in aggregates.items()}).where(
        F.col("slice") == F.coalesce("own", F.lit(0))).drop("key", "at", "own", "slice")
