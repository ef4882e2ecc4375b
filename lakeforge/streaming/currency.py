"""Streaming ingestion of feed downloads (``<landing>/circulacao/<download day>/``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from lakeforge.lake import Lake
from lakeforge.operators.relational import unseen_rows
from lakeforge.plans.currency import BRONZE, PARTITIONS, SERIES_COLUMNS, series_records
from lakeforge.sinks.tables import append_rows, table_meta
from lakeforge.streaming.files import drain_with, stream_json

FEED_SCHEMA = T.StructType([
    T.StructField("Categoria", T.StringType()),
    T.StructField("Data", T.StringType()),
    T.StructField("Denominacao", T.StringType()),
    T.StructField("Especie", T.StringType()),
    T.StructField("Quantidade", T.LongType()),
    T.StructField("Valor", T.DoubleType()),
])


def stream_feed_landings(lake: Lake, landing_root: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> int:
    """Add each newly landed download to bronze, skipping records bronze already holds.

    Every download repeats the whole history, so each micro-batch is reduced
    to the distinct records that bronze lacks (NULLs equal) before it is
    appended; a re-run batch therefore appends nothing twice. The checkpoint
    makes each landing folder processed once across restarts.
    """
    path = lake.path("bronze", "circulacao")
    stream = stream_json(lake.spark, f"{landing_root.rstrip('/')}/circulacao/*", FEED_SCHEMA, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        records = series_records(batch)
        if table_meta(spark, path) is not None:
            records = unseen_rows(records, lake.read("bronze", "circulacao"), SERIES_COLUMNS)
        append_rows(records, BRONZE, path, PARTITIONS)

    return drain_with(stream, handle, checkpoint)
