"""Table writes with lake semantics on plain Parquet.

* :func:`save_table` -- replace rows and schema (optionally partitioned) and
  register ``<layer>.<table>`` at a fixed location. New data is written to a
  staging folder first and swapped in by rename, so a failed write leaves the
  old table readable.
* :func:`replace_partitions` -- replace the rows of the partitions a predicate
  on partition columns selects, clearing selected partitions that get no new
  rows and leaving every other partition untouched.
* :func:`replace_where` -- the same for a predicate on any columns; the kept
  rows and the new rows are staged and swapped in.
* :func:`append_rows` -- append, adding new columns as nullable; older rows read
  NULL in them, and a changed column type is rejected before anything is written.

A small JSON file inside the table folder (ignored by Spark readers because
it starts with an underscore) keeps the schema, column order and partition
columns, so that reading by location gives back exactly the written types:
a partition column discovered from folder names alone would lose them.

* :func:`compact_table` -- rewrite many small files into few large ones.

These writes assume one writer per table at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeforge.sinks import storage

META_FILE = "_lakeforge_table.json"
QUALITY_TAGS = ("bronze", "silver", "gold")


class SchemaConflict(ValueError):
    """An incoming column has another type than the stored one."""


class RowsOutsidePredicate(ValueError):
    """Rows offered for a scoped replace do not satisfy its predicate."""


# ---------------------------------------------------------------- metadata


def _sibling(path: str, kind: str) -> str:
    parent, _, leaf = path.rstrip("/").rpartition("/")
    return f"{parent}/_{kind}/{leaf}-{uuid.uuid4().hex[:12]}"


def _write_meta(spark: SparkSession, path: str, schema: T.StructType, partition_by: list[str]) -> None:
    meta = {"schema": schema.jsonValue(), "partition_by": list(partition_by)}
    storage.write_text(spark, f"{path}/{META_FILE}", json.dumps(meta))


def table_meta(spark: SparkSession, path: str) -> tuple[T.StructType, list[str]] | None:
    text = storage.read_text(spark, f"{path}/{META_FILE}")
    if text is None:
        return None
    meta = json.loads(text)
    return T.StructType.fromJson(meta["schema"]), list(meta["partition_by"])


def leftovers(spark: SparkSession, path: str) -> list[str]:
    """Folders that runs cut short left beside a table; they may hold rows the table no longer has."""
    parent, _, leaf = path.rstrip("/").rpartition("/")
    return [f"{parent}/_{kind}/{n}" for kind in ("trash", "staging", "incoming")
            for n in sorted(storage.list_names(spark, f"{parent}/_{kind}")) if n.startswith(f"{leaf}-")]


def _waiting(spark: SparkSession, path: str) -> str | None:
    """The newest complete staging folder of a table whose own folder is missing.

    A staging folder is complete once its metadata file is written, which
    happens after all its data.
    """
    if storage.exists(spark, path):
        return None
    parent, _, leaf = path.rstrip("/").rpartition("/")
    staging = f"{parent}/_staging"
    done = [(t, n) for n, t in storage.list_with_times(spark, staging)
            if n.startswith(f"{leaf}-") and storage.exists(spark, f"{staging}/{n}/{META_FILE}")]
    return f"{staging}/{max(done)[1]}" if done else None


def recover(spark: SparkSession, path: str) -> bool:
    """Finish a swap that a lost driver left half done; True if a table was restored. For writers only."""
    stage = _waiting(spark, path)
    if stage is not None:
        storage.rename(spark, stage, path)
    return stage is not None


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table by location with its saved schema, columns in written order.

    In the middle of a swap, the complete staged copy is read; a reader never moves it.
    """
    path = _waiting(spark, path) or path
    meta = table_meta(spark, path)
    if meta is None:
        return spark.read.parquet(path)
    schema, _ = meta
    return spark.read.schema(schema).parquet(path).select(*[F.col(f"`{f.name}`") for f in schema.fields])


def _ddl_columns(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _sql_text(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: T.StructType,
    partition_by: list[str] | tuple[str, ...] = (),
    comment: str | None = None,
    properties: dict[str, str] | None = None,
) -> None:
    """(Re)define ``<layer>.<table>`` as an external Parquet table at ``path``."""
    layer = name.split(".")[0]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}`")
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType == "MANAGED":
            raise ValueError(f"{name} is a managed table; refusing to redefine it over {path}")
        spark.sql(f"DROP TABLE {name}")
    parts = f"PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
    note = f"COMMENT {_sql_text(comment)}" if comment is not None else ""
    props = ""
    if properties:
        props = "TBLPROPERTIES (" + ", ".join(f"{_sql_text(k)} = {_sql_text(v)}" for k, v in properties.items()) + ")"
    spark.sql(
        f"CREATE TABLE {name} ({_ddl_columns(schema)}) USING parquet {parts} "
        f"LOCATION {_sql_text(storage.qualify(spark, path))} {note} {props}"
    )
    if partition_by:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")


def _location(spark: SparkSession, name: str) -> str | None:
    for row in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect():
        if row[0] == "Location":
            return row[1]
    return None


def ensure_registered(spark: SparkSession, name: str, path: str, schema: T.StructType,
                      partition_by: list[str] | tuple[str, ...] = ()) -> None:
    """Make sure ``name`` is registered at ``path`` (and not at some other location)."""
    if spark.catalog.tableExists(name) and _location(spark, name) == storage.qualify(spark, path):
        return
    register_table(spark, name, path, schema, partition_by)


# ---------------------------------------------------------------- full overwrite


@contextmanager
def _setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """A session setting held while one write runs."""
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


#: Where each partition value has its own small file, a checksum file beside each costs a third of
#: the write on local disks. Parquet pages carry checksums of their own.
NO_CHECKSUM_FILES = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}


def _write_staged(df: DataFrame, stage: str, partition_by: list[str]) -> None:
    if partition_by:
        # Cluster rows by partition value so each task writes few files; AQE
        # splits a partition value that holds a large share of the rows.
        # A task's time follows its folders more than its bytes, so AQE may not merge tasks by size.
        with _setting(df.sparkSession, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
            (df.hint("rebalance", *partition_by).write.mode("errorifexists").options(**NO_CHECKSUM_FILES)
             .partitionBy(*partition_by).parquet(stage))
    else:
        df.write.mode("errorifexists").parquet(stage)


def _swap_into_place(spark: SparkSession, stage: str, path: str) -> None:
    if storage.exists(spark, path):
        trash = _sibling(path, "trash")
        storage.rename(spark, path, trash)
        storage.rename(spark, stage, path)
        storage.delete_own(spark, trash)
    else:
        storage.rename(spark, stage, path)


def save_table(
    df: DataFrame,
    name: str,
    path: str,
    partition_by: list[str] | tuple[str, ...] = (),
    comment: str | None = None,
    properties: dict[str, str] | None = None,
) -> None:
    """Replace the rows and schema of ``name`` at ``path``; partitions absent from ``df`` disappear."""
    spark = df.sparkSession
    partition_by = list(partition_by)
    recover(spark, path)
    stage = _sibling(path, "staging")
    _write_staged(df, stage, partition_by)
    _write_meta(spark, stage, df.schema, partition_by)
    _swap_into_place(spark, stage, path)
    register_table(spark, name, path, df.schema, partition_by, comment, properties)
    spark.catalog.refreshByPath(storage.qualify(spark, path))


def materialize_tagged(df: DataFrame, name: str, path: str, comment: str, quality: str) -> None:
    """Store a result as a table carrying a comment and a ``quality`` property."""
    if quality not in QUALITY_TAGS:
        raise ValueError(f"quality must be one of {QUALITY_TAGS}, got {quality!r}")
    save_table(df, name, path, comment=comment, properties={"quality": quality})


def describe_tagged(spark: SparkSession, name: str) -> DataFrame:
    """Comment, quality tag and row count of a stored table, one row per property."""
    comment = spark.catalog.getTable(name).description
    props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    rows = spark.table(name).count()
    return spark.createDataFrame(
        [("comment", comment), ("quality", props.get("quality")), ("row_count", str(rows))],
        "property string, value string",
    )


# ---------------------------------------------------------------- schema growth


def merge_schema(old: T.StructType, new: T.StructType) -> tuple[T.StructType, list[T.StructField]]:
    """The stored schema plus columns only ``new`` has; a changed type is an error, whether NULLs may occur isn't."""
    old_fields = {f.name.lower(): f for f in old.fields}
    added = []
    for f in new.fields:
        o = old_fields.get(f.name.lower())
        if o is None:
            added.append(T.StructField(f.name, f.dataType, True))
        elif o.dataType.simpleString() != f.dataType.simpleString() and not isinstance(f.dataType, T.NullType):
            raise SchemaConflict(f"column {f.name}: stored {o.dataType.simpleString()}, got {f.dataType.simpleString()}")
    return T.StructType(list(old.fields) + added), added


def align(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns of ``schema`` in its order, matched by name; missing ones are typed NULLs."""
    have = {c.lower(): c for c in df.columns}
    cols = []
    for f in schema.fields:
        src = have.get(f.name.lower())
        cols.append((F.col(f"`{src}`") if src else F.lit(None)).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def _grow_table(spark: SparkSession, name: str, path: str, schema: T.StructType, added: list[T.StructField],
                partition_by: list[str]) -> None:
    if not added:
        return
    spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({_ddl_columns(T.StructType(added))})")
    _write_meta(spark, path, schema, partition_by)


def _catalog_order(spark: SparkSession, name: str) -> list[str]:
    return spark.table(name).columns


def append_rows(df: DataFrame, name: str, path: str, partition_by: list[str] | tuple[str, ...] = ()) -> None:
    """Append ``df``, matched by column name; new columns are added, older rows read NULL in them."""
    spark = df.sparkSession
    meta = table_meta(spark, path)
    if meta is None:
        save_table(df, name, path, partition_by)
        return
    old, parts = meta
    merged, added = merge_schema(old, df.schema)
    ensure_registered(spark, name, path, old, parts)
    _grow_table(spark, name, path, merged, added, parts)
    aligned = align(df, merged)
    if parts:
        aligned = aligned.hint("rebalance", *parts)  # few files per partition value
    aligned.select(*_catalog_order(spark, name)).write.insertInto(name)
    spark.catalog.refreshTable(name)


# ---------------------------------------------------------------- scoped replacement


def _check_inside(df: DataFrame, predicate: Column) -> None:
    outside = df.filter(~F.coalesce(predicate, F.lit(False))).limit(1).count()
    if outside:
        raise RowsOutsidePredicate("input rows fall outside the replace predicate; nothing was written")


@contextmanager
def _checked_rows(df: DataFrame, path: str, predicate: Column) -> Iterator[DataFrame]:
    """``df`` written once beside the table and checked, so that it is computed only once."""
    spark, incoming = df.sparkSession, _sibling(path, "incoming")
    try:
        df.write.parquet(incoming)
        rows = spark.read.schema(df.schema).parquet(incoming)
        _check_inside(rows, predicate)
        yield rows
    finally:
        storage.delete_own(spark, incoming)


def replace_where(df: DataFrame, name: str, path: str, predicate: Column,
                  partition_by: list[str] | tuple[str, ...] = ()) -> None:
    """Old rows where ``predicate`` is false or NULL, plus ``df``; the table is rewritten through staging."""
    spark = df.sparkSession
    recover(spark, path)
    meta = table_meta(spark, path)
    with _checked_rows(df, path, predicate) as rows:
        if meta is None:
            save_table(rows, name, path, partition_by)
            return
        old, parts = meta
        merged, _ = merge_schema(old, df.schema)
        kept = read_table(spark, path).filter(~F.coalesce(predicate, F.lit(False)))
        save_table(align(kept, merged).unionByName(align(rows, merged)), name, path, parts)


def _partition_literal(value) -> str:
    if value is None:
        return "NULL"
    return _sql_text(str(value))


def replace_partitions(df: DataFrame, name: str, path: str, predicate: Column,
                       partition_by: list[str] | tuple[str, ...]) -> None:
    """Replace the partitions ``predicate`` selects (it may use partition columns only).

    Partitions present in ``df`` are overwritten; selected partitions without new
    rows are cleared; all other partitions are untouched. Rows of ``df`` outside
    the predicate are an error raised before anything changes. Work follows the
    selected partitions, not the table size.
    """
    spark = df.sparkSession
    partition_by = list(partition_by)
    meta = table_meta(spark, path)
    if meta is None:
        with _checked_rows(df, path, predicate) as rows:
            save_table(rows, name, path, partition_by)
        return
    old, parts = meta
    if parts != partition_by:
        raise ValueError(f"{name} is partitioned by {parts}, not {partition_by}")
    merged, added = merge_schema(old, df.schema)

    # Stage the new rows once, so the input is read once and later steps never
    # read from the table they overwrite. (Kept apart from full-table staging,
    # which recovery may move into place.)
    stage = _sibling(path, "incoming")
    _write_staged(align(df, merged), stage, parts)
    _write_meta(spark, stage, merged, parts)
    staged = read_table(spark, stage)
    try:
        _check_inside(staged, predicate)
    except RowsOutsidePredicate:
        storage.delete_own(spark, stage)
        raise
    ensure_registered(spark, name, path, old, parts)

    part_cols = [F.col(f"`{c}`") for c in parts]
    existing = {tuple(r) for r in read_table(spark, path).filter(predicate).select(*part_cols).distinct().collect()}
    incoming = {tuple(r) for r in staged.select(*part_cols).distinct().collect()}

    _grow_table(spark, name, path, merged, added, parts)
    order = _catalog_order(spark, name)
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        if incoming:
            staged.select(*order).write.insertInto(name, overwrite=True)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)

    emptied = existing - incoming
    if emptied:
        data_cols = [c for c in order if c not in parts]
        view = f"lakeforge_empty_{uuid.uuid4().hex[:8]}"
        empty_schema = T.StructType([f for f in merged.fields if f.name in data_cols])
        spark.createDataFrame([], empty_schema).select(*data_cols).createOrReplaceTempView(view)
        try:
            for values in sorted(emptied, key=lambda v: tuple(str(x) for x in v)):
                spec = ", ".join(f"`{c}` = {_partition_literal(v)}" for c, v in zip(parts, values))
                spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({spec}) SELECT * FROM {view}")
        finally:
            spark.catalog.dropTempView(view)
    storage.delete_own(spark, stage)
    # The catalog already knows the written partitions (inserts register them,
    # static overwrites drop emptied ones), so no listing of the whole table.
    spark.catalog.refreshTable(name)


# ---------------------------------------------------------------- small files


def compact_table(spark: SparkSession, name: str, path: str, file_bytes: int = 64 * 2**20) -> bool:
    """Rewrite an unpartitioned table with at most one file per full ``file_bytes`` of data, plus one.

    Rows, name, location, comment and properties stay. The new files are staged and swapped in
    whole, so a run cut short loses and doubles nothing. False if the table was compact already.
    """
    recover(spark, path)
    schema, parts = table_meta(spark, path)
    if parts:
        raise ValueError(f"{name} is partitioned; its appends already write few files per partition")
    files, size = storage.data_files(spark, path)
    if files <= size // file_bytes + 1:
        return False
    rows = read_table(spark, path)
    while True:
        stage = _sibling(path, "staging")
        # Half as many files as allowed: large files compress better, so a full count would often be too many once written.
        rows.coalesce(size // (2 * file_bytes) + 1).write.parquet(stage)
        files, size = storage.data_files(spark, stage)
        if files <= size // file_bytes + 1:
            break
        storage.delete_own(spark, stage)  # the rows shrank to less than half
    _write_meta(spark, stage, schema, parts)
    _swap_into_place(spark, stage, path)
    spark.catalog.refreshTable(name)
    return True


def replace_lines(lines: DataFrame, path: str) -> None:
    """Replace a folder of text files, from which ``lines`` may be read, with these lines."""
    spark, stage = lines.sparkSession, _sibling(path, "staging")
    lines.write.text(stage)
    _write_meta(spark, stage, lines.schema, [])
    _swap_into_place(spark, stage, path)
    spark.catalog.refreshByPath(storage.qualify(spark, path))
