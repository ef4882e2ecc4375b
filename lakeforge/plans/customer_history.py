"""The customer dimension with its history: one row per customer and version.

Each load closes the versions of customers who changed or are gone and opens new
ones, so that an order can be read with the attributes its customer had on that day.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.lake import Lake
from lakeforge.sinks.tables import save_table, table_meta

HISTORY = "silver.customer_history"
KEY = "id_customer"
SPAN = ["valid_from", "valid_to", "is_current"]


def next_history(stored: DataFrame | None, customers: DataFrame, day: date | str) -> DataFrame:
    """The history after a load that saw ``customers`` (unique, non-NULL ``id_customer``) on ``day``.

    Attributes are compared exactly, NULLs as equal. Repeating a load changes nothing; a
    version opened earlier on the same day is replaced, so no version has an empty span.
    """
    day = F.lit(str(day)).cast("date")
    attributes = customers.columns
    opened = customers.select("*", day.alias("valid_from"), F.lit(None).cast("date").alias("valid_to"),
                              F.lit(True).alias("is_current"))
    if stored is None:
        return opened
    columns = [*attributes, *SPAN]
    now = customers.select(F.col(KEY), F.struct(*attributes).alias("now"))
    before = stored.where("is_current").select(
        F.col(KEY), F.struct(*attributes).alias("before"), F.col("valid_from").alias("since"))
    both = before.join(now, KEY, "full_outer")
    same = F.col("before").eqNullSafe(F.col("now"))
    kept = F.struct("before.*", F.col("since").alias("valid_from"), F.when(~same, day).alias("valid_to"), same.alias("is_current"))
    new = F.struct("now.*", day.alias("valid_from"), F.lit(None).cast("date").alias("valid_to"), F.lit(True).alias("is_current"))
    versions = both.select(F.explode(F.array_compact(F.array(
        F.when(F.col("before").isNotNull() & (same | (F.col("since") < day)), kept),
        F.when(F.col("now").isNotNull() & ~same, new)))).alias("v")).select("v.*")
    return stored.where("NOT is_current").select(*columns).unionByName(versions.select(*columns))


def load_history(lake: Lake, customers: DataFrame, day: date | str) -> None:
    """Bring ``silver.customer_history`` up to date with the customers as they are on ``day``."""
    path = lake.path("silver", "customer_history")
    stored = lake.read("silver", "customer_history") if table_meta(lake.spark, path) else None
    save_table(next_history(stored, customers, day), HISTORY, path)
