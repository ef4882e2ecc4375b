"""The order-line fact built from two streams: order headers and order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeforge.functions.columns import audit_timestamp
from lakeforge.lake import Lake
from lakeforge.operators.relational import rename
from lakeforge.plans.retail import DETAIL_COLUMNS, FACT_ORDER, HEADER_COLUMNS
from lakeforge.sinks import storage
from lakeforge.sinks.tables import register_table
from lakeforge.streaming.files import MAX_FILE_AGE, file_sink, run_available_now

STREAMED_FACT = "silver.fact_orders_stream"


def arrivals(spark: SparkSession, folder: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows of ``<folder>/day=YYYY-MM-DD/*.parquet`` as a stream; ``day`` is the day a row arrived."""
    reader = spark.readStream.schema(T.StructType([*schema.fields, T.StructField("day", T.DateType())]))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.option("maxFileAge", MAX_FILE_AGE).parquet(folder)


def match_lines(headers: DataFrame, lines: DataFrame, wait_days: int = 3) -> DataFrame:
    """Order lines with their header, whichever arrived first, if at most ``wait_days`` days lie between.

    Both inputs have the arrival ``day``. Rows wait in the state store until the slower of the two streams is
    more than ``wait_days`` days past them, so the state holds a few days of orders, not the history. Each
    stream has to arrive in day order; a day may still be spread over several files.
    """
    h = rename(headers, [*HEADER_COLUMNS, ("day", "header_day")]).withColumn(
        "header_day", F.col("header_day").cast("timestamp")).withWatermark("header_day", "1 day")
    d = rename(lines, [*DETAIL_COLUMNS, ("day", "line_day")]).withColumn(
        "line_day", F.col("line_day").cast("timestamp")).withWatermark("line_day", "1 day").withColumnRenamed(
        "id_sales_order", "line_order")
    wait = F.expr(f"INTERVAL {int(wait_days)} DAYS")
    near = F.col("line_day").between(F.col("header_day") - wait, F.col("header_day") + wait)
    return h.join(d, (F.col("id_sales_order") == F.col("line_order")) & near).select(
        *[audit_timestamp().alias(c) if c == "insert_date" else F.col(c) for c in FACT_ORDER])


def stream_fact_orders(lake: Lake, header_folder: str, line_folder: str, header_schema: T.StructType,
                       line_schema: T.StructType, checkpoint: str, wait_days: int = 3,
                       max_files_per_trigger: int | None = None) -> int:
    """Append the lines whose header is known by now to ``silver.fact_orders_stream``; returns the rows taken in.

    Takes what arrived since the last run and stops. Waiting rows and the files already read are kept in the
    checkpoint, and the sink's log names each batch's files, so a run that was cut short neither loses nor
    doubles a line. Lines without a header and headers without lines are let go.
    """
    spark, path = lake.spark, lake.path("silver", "fact_orders_stream")
    fact = match_lines(arrivals(spark, header_folder, header_schema, max_files_per_trigger),
                       arrivals(spark, line_folder, line_schema, max_files_per_trigger), wait_days)
    taken = run_available_now(file_sink(fact, path), checkpoint)
    if storage.exists(spark, path):
        register_table(spark, STREAMED_FACT, path, fact.schema)
        spark.catalog.refreshTable(STREAMED_FACT)
    return taken
