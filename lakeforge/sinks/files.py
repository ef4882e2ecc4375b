"""Writing landing files: JSON Lines snapshots and dated append-only folders."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.sinks import storage


def write_json_snapshot(df: DataFrame, path: str, files: int | None = None) -> None:
    """Replace a landing folder with a JSON Lines snapshot of ``df``.

    Tasks write in parallel; ``files`` caps the number of files only when asked
    for (one file serialises the write into a single task).
    """
    if files is not None:
        df = df.coalesce(files)
    df.write.mode("overwrite").json(path)


def append_json_dated(df: DataFrame, dataset_dir: str, day: str, folder: str = "{dataset}_{day}") -> str:
    """Append ``df`` as JSON Lines to the folder of one landing day; returns that folder.

    A second run on the same day adds more files to the same folder.
    """
    dataset = dataset_dir.rstrip("/").rpartition("/")[2]
    target = f"{dataset_dir.rstrip('/')}/{folder.format(dataset=dataset, day=day)}"
    df.write.mode("append").json(target)
    return target


def append_json_by_day(df: DataFrame, dataset_dir: str, day_col: str, folder: str = "{dataset}_{day}") -> None:
    """Append each row to the landing folder of its day, for many days in one job.

    Rows are written once, partitioned by day, into a staging folder; each day's
    files are then moved into that day's folder. File names are unique, so the
    move never replaces files already landed.
    """
    spark = df.sparkSession
    base = dataset_dir.rstrip("/")
    dataset = base.rpartition("/")[2]
    stage = f"{base.rpartition('/')[0]}/_staging/{dataset}-{uuid.uuid4().hex[:12]}"
    day_part = "_landing_day"
    df.withColumn(day_part, F.col(day_col).cast("string")).drop(day_col).write.partitionBy(day_part).json(stage)
    for entry in storage.list_names(spark, stage):
        if not entry.startswith(f"{day_part}="):
            continue
        day = entry.split("=", 1)[1]
        target = f"{base}/{folder.format(dataset=dataset, day=day)}"
        storage.mkdirs(spark, target)
        for name in storage.list_names(spark, f"{stage}/{entry}"):
            if name.startswith("part-"):
                storage.rename(spark, f"{stage}/{entry}/{name}", f"{target}/{name}")
    storage.delete_own(spark, stage)
