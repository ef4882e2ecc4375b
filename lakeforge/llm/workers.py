"""What the operators of this package share on the driver and in Python workers."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import lakeforge
from lakeforge.lake import shared_work_dir

_shipped: set[str] = set()


def ship(spark: SparkSession) -> None:
    """Make this library importable in every executor's Python, once per application."""
    app = spark.sparkContext.applicationId
    if app in _shipped:
        return
    top = os.path.dirname(os.path.abspath(lakeforge.__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="lakeforge-"), "lakeforge.zip")
    with zipfile.ZipFile(archive, "w") as z:
        for folder, _, names in os.walk(top):
            for n in names:
                if n.endswith(".py"):
                    path = os.path.join(folder, n)
                    z.write(path, os.path.relpath(path, os.path.dirname(top)))
    spark.sparkContext.addPyFile(archive)
    _shipped.add(app)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a table in the shared work folder and read it back: cuts the lineage."""
    spark = df.sparkSession
    path = f"{shared_work_dir(spark)}/lakeforge/{label}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def whole_text(column: str = "text") -> Column:
    """The text; NULL counts as empty."""
    return F.coalesce(F.col(column), F.lit(""))
