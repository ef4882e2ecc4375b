"""Where a lake lives: one folder per layer under a root, one catalog database per layer.

A table ``<layer>.<table>`` is an external Parquet table at ``<root>/<layer>/<table>``.
The root is always given by the caller; :meth:`Lake.scratch` makes a fresh one
inside the session's shared work folder (``spark.checkpoint.dir``), which every
executor of a cluster can reach.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

LAYERS = ("landing", "bronze", "silver", "gold")


def shared_work_dir(spark: SparkSession) -> str:
    """The folder the cluster names for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``. Where a session leaves it unset, a
    folder under the session's warehouse directory (the catalog's shared
    table storage) is set as the checkpoint directory and used.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        spark.sparkContext.setCheckpointDir(f"{warehouse}/_lakeforge_work")
        d = spark.sparkContext.getCheckpointDir()
    return d.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write into the shared work folder."""
    d = shared_work_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(d)
    return d


@dataclass(frozen=True)
class Lake:
    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> "Lake":
        """A new, empty lake for one run, inside the shared work folder."""
        return cls(spark, f"{shared_work_dir(spark)}/lakeforge/{label}-{uuid.uuid4().hex[:12]}")

    def path(self, layer: str, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), layer, *parts])

    def name(self, layer: str, table: str) -> str:
        return f"{layer}.{table}"

    def read(self, layer: str, table: str) -> DataFrame:
        """Read a table of the lake by location, with its saved schema and column order."""
        from lakeforge.sinks.tables import read_table

        return read_table(self.spark, self.path(layer, table))
