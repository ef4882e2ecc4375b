"""Table writes: staged overwrite, scoped replace and schema growth."""

from __future__ import annotations

import pathlib

import pytest
from pyspark.sql import functions as F

from lakeforge.lake import Lake
from lakeforge.sinks import storage
from lakeforge.sinks.tables import (
    RowsOutsidePredicate,
    SchemaConflict,
    append_rows,
    materialize_tagged,
    read_table,
    replace_where,
    save_table,
)


def test_overwrite_failure_keeps_previous_table(spark):
    lake = Lake.scratch(spark, "test-tables")
    path = lake.path("bronze", "t")
    first = spark.range(100).withColumn("v", F.col("id") * 2)
    save_table(first, "bronze.t", path)
    broken = spark.range(100).withColumn("v", F.when(F.col("id") == 50, F.raise_error(F.lit("boom"))).otherwise(1))
    with pytest.raises(Exception):
        save_table(broken, "bronze.t", path)
    assert read_table(spark, path).count() == 100
    assert spark.table("bronze.t").count() == 100
    assert read_table(spark, path).agg(F.sum("v")).first()[0] == 9900


def test_replace_where_rejects_outside_rows_and_keeps_null_predicates(spark):
    lake = Lake.scratch(spark, "test-tables")
    path = lake.path("silver", "r")
    start = spark.createDataFrame([(1, 10), (2, 20), (3, None)], "k int, g int")
    save_table(start, "silver.r", path)
    pred = F.col("g") == 10
    with pytest.raises(RowsOutsidePredicate):
        replace_where(spark.createDataFrame([(4, 11)], "k int, g int"), "silver.r", path, pred)
    assert sorted(map(tuple, read_table(spark, path).collect()), key=str) == [(1, 10), (2, 20), (3, None)]
    replace_where(spark.createDataFrame([], "k int, g int"), "silver.r", path, pred)
    assert sorted(map(tuple, read_table(spark, path).collect()), key=str) == [(2, 20), (3, None)]


def test_replace_where_creates_missing_target(spark):
    lake = Lake.scratch(spark, "test-tables")
    path = lake.path("silver", "new")
    replace_where(spark.createDataFrame([(1, 10)], "k int, g int"), "silver.new", path, F.col("g") == 10)
    assert read_table(spark, path).count() == 1


def test_append_rejects_type_change(spark):
    lake = Lake.scratch(spark, "test-tables")
    path = lake.path("silver", "a")
    save_table(spark.createDataFrame([(1, "x")], "k int, s string"), "silver.a", path)
    with pytest.raises(SchemaConflict):
        append_rows(spark.createDataFrame([("1", "y")], "k string, s string"), "silver.a", path)
    assert read_table(spark, path).count() == 1


def test_unknown_quality_tag_is_an_error(spark):
    lake = Lake.scratch(spark, "test-tables")
    with pytest.raises(ValueError):
        materialize_tagged(spark.range(1), "silver.x", lake.path("silver", "x"), "c", "platinum")


def test_appends_go_to_this_lake_when_names_are_shared(spark):
    first = Lake.scratch(spark, "test-tables")
    second = Lake.scratch(spark, "test-tables")
    df = spark.createDataFrame([(1, "x")], "k int, s string")
    save_table(df, "silver.shared", first.path("silver", "shared"))
    save_table(df, "silver.shared", second.path("silver", "shared"))
    append_rows(df, "silver.shared", first.path("silver", "shared"))
    assert read_table(spark, first.path("silver", "shared")).count() == 2
    assert read_table(spark, second.path("silver", "shared")).count() == 1


def test_half_done_swap_is_rolled_forward(spark):
    from lakeforge.sinks import storage
    from lakeforge.sinks.tables import _sibling, _write_meta, _write_staged

    lake = Lake.scratch(spark, "test-tables")
    path = lake.path("silver", "swap")
    save_table(spark.range(5), "silver.swap", path)
    # A second run staged its rows, moved the old table aside, then its driver was lost.
    stage = _sibling(path, "staging")
    _write_staged(spark.range(7), stage, [])
    _write_meta(spark, stage, spark.range(7).schema, [])
    storage.rename(spark, path, _sibling(path, "trash"))
    assert read_table(spark, path).count() == 7


def test_partitioned_write_spreads_many_small_partitions_over_all_tasks(spark):
    lake = Lake.scratch(spark, "test-tables")
    path = lake.path("silver", "many")
    save_table(spark.range(200).withColumn("p", F.col("id")), "silver.many", path, ["p"])
    assert spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled") == "true"
    files = read_table(spark, path).select(F.input_file_name().alias("f")).distinct()
    tasks = files.select(F.regexp_extract("f", r"part-(\d+)", 1).alias("task")).distinct().count()
    assert (files.count(), tasks) == (200, int(spark.conf.get("spark.sql.shuffle.partitions")))
    assert read_table(spark, path).agg(F.sum("id")).first()[0] == 19900


def test_partitioned_write_leaves_no_checksum_files(spark):
    lake = Lake.scratch(spark, "test-tables")
    path = lake.path("silver", "bare")
    save_table(spark.range(6).withColumn("p", F.col("id") % 3), "silver.bare", path, ["p"])
    names = [n for p in range(3) for n in storage.list_names(spark, f"{path}/p={p}")]
    raw = [f.name for f in pathlib.Path(path.removeprefix("file:")).glob("p=*/*")]
    assert sorted(raw) == sorted(names) and all(n.endswith(".parquet") for n in raw)
