"""Reading landed files and stored tables."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lakeforge.sinks import storage


def read_json(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read one JSON Lines folder; without a schema the columns are inferred (alphabetical).

    Inference leaves date text as text and drops a field that is NULL in every
    record, because JSON writers omit NULL fields.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_json_glob(spark: SparkSession, dataset_dir: str, schema: T.StructType | str) -> DataFrame:
    """Read every dated landing folder of a dataset as one relation, repeats kept.

    Folder names are not ``key=value``, so the folder day never becomes a
    column; a field omitted from a record reads NULL.
    """
    return spark.read.schema(schema).json(f"{dataset_dir.rstrip('/')}/*")


def load_schema(spark: SparkSession, location: str) -> T.StructType | None:
    """A schema saved by :func:`save_schema`, or None when none was saved yet."""
    text = storage.read_text(spark, f"{location.rstrip('/')}/schema.json")
    return None if text is None else T.StructType.fromJson(json.loads(text))


def save_schema(spark: SparkSession, location: str, schema: T.StructType) -> None:
    storage.mkdirs(spark, location)
    storage.write_text(spark, f"{location.rstrip('/')}/schema.json", schema.json())


def pinned_json_schema(spark: SparkSession, files_glob: str, location: str) -> T.StructType:
    """The schema of landed JSON files, inferred on the first call and reused afterwards.

    The first call infers typed columns from every file present and saves the
    result at ``location``, which should lie outside the data folders. Later
    calls load it and never infer again, so a new field is ignored and a text
    value in a numeric field reads NULL.
    """
    saved = load_schema(spark, location)
    if saved is not None:
        return saved
    inferred = spark.read.json(files_glob).schema
    save_schema(spark, location, inferred)
    return inferred


def schema_rows(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """One row per column of a schema: position (1-based), name and Spark type name."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")
