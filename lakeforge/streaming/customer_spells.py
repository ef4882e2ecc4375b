"""Buying spells of customers, kept up to date as sales files land.

A spell is a longest run of one customer's sale days with at most ``gap`` days from each to the next. Its row also
holds the totals of its days, so a late sale can extend a spell or join two without reading old sales again.

Each batch writes the spells of the customers it touches as a new version, in a partition of its own
(``batch``); a customer's newest version counts. Every ``FULL_EVERY``-th batch writes all customers, so readers
need the versions since then only. A batch reads versions older than itself: handed over twice, it counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakeforge.lake import Lake
from lakeforge.plans.sales import line_value, sale_date
from lakeforge.sinks.tables import replace_partitions, table_meta
from lakeforge.streaming.files import drain_with
from lakeforge.streaming.sales import sales_stream

SPELLS = "silver.customer_spells"
SPELL_COLUMNS = ["id_cliente", "spell_start", "spell_end", "n_days", "n_sales", "revenue"]
FULL_EVERY = 50


def customer_days(sales: DataFrame) -> DataFrame:
    """(id_cliente, day, n_sales, revenue); sales without a customer or a valid day are left out.

    Summed within each task first: a customer with a tenth of all sales comes to one row per day and task.
    """
    return sales.select("id_cliente", sale_date().alias("day"), line_value().alias("value")).where(
        F.col("id_cliente").isNotNull() & F.col("day").isNotNull()).groupBy("id_cliente", "day").agg(
        F.count(F.lit(1)).alias("n_sales"), F.coalesce(F.sum("value"), F.lit(0.0)).alias("revenue"))


def spells(days: DataFrame, gap: int = 7) -> DataFrame:
    """Spells of (id_cliente, day, n_sales, revenue) with one row per customer and day; ``days`` keeps those rows."""
    w = Window.partitionBy("id_cliente").orderBy("day")
    begins = F.coalesce(F.datediff("day", F.lag("day").over(w)) > gap, F.lit(True)).cast("int")
    numbered = days.withColumn("begins", begins).withColumn("spell", F.sum("begins").over(w))
    return numbered.groupBy("id_cliente", "spell").agg(
        F.min("day").alias("spell_start"), F.max("day").alias("spell_end"), F.count(F.lit(1)).alias("n_days"),
        F.sum("n_sales").alias("n_sales"), F.sum("revenue").alias("revenue"),
        F.collect_list(F.struct("day", "n_sales", "revenue")).alias("days")).drop("spell")


def _newest(lake: Lake, last: int) -> DataFrame:
    """Every customer's spells after batch ``last``."""
    versions = lake.read("silver", "customer_spells").where(F.col("batch").between(last // FULL_EVERY * FULL_EVERY, last))
    newest = F.max("batch").over(Window.partitionBy("id_cliente"))
    return versions.withColumn("newest", newest).where("batch = newest").drop("newest")


def current_spells(lake: Lake) -> DataFrame:
    """One row per customer and spell, over all batches so far."""
    last = lake.read("silver", "customer_spells").agg(F.max("batch")).first()[0]
    return _newest(lake, last or 0).select(*SPELL_COLUMNS)


def stream_customer_spells(lake: Lake, landing_root: str, schema_location: str, checkpoint: str, gap: int = 7,
                           max_files_per_trigger: int | None = None) -> int:
    """Bring ``silver.customer_spells`` up to date with the sales files that landed since the last run.

    ``gap`` must stay the same for as long as the table lives. Returns the sales taken in.
    """
    path = lake.path("silver", "customer_spells")

    def handle(batch: DataFrame, batch_id: int) -> None:
        days = customer_days(batch)
        if batch_id and table_meta(batch.sparkSession, path) is not None:
            stored = _newest(lake, batch_id - 1)
            if batch_id % FULL_EVERY:
                stored = stored.join(days.select("id_cliente").distinct(), "id_cliente", "left_semi")
            days = days.unionByName(stored.select("id_cliente", F.inline("days")))
        totals = days.groupBy("id_cliente", "day").agg(
            F.sum("n_sales").alias("n_sales"), F.sum("revenue").alias("revenue"))
        rows = spells(totals, gap).withColumn("batch", F.lit(batch_id).cast("long"))
        replace_partitions(rows, SPELLS, path, F.col("batch") == batch_id, ["batch"])

    return drain_with(sales_stream(lake, landing_root, schema_location, max_files_per_trigger), handle, checkpoint)
