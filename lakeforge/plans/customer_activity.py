"""Distinct customers of any period from stored daily summaries.

A summary is a HyperLogLog sketch of the customers of one sale day. Sketches of several days
can be merged without counting anyone twice, so a period is answered without reading sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.functions.columns import iso_date
from lakeforge.lake import Lake
from lakeforge.sinks.tables import save_table, table_meta

SUMMARIES = "silver.daily_customers"
PERIODS = (7, 28, 364)

#: Estimates have a standard error of 0.8 %.
LOG_REGISTERS = 14


def daily_summaries(sales: DataFrame) -> DataFrame:
    """(sale_date, customers): a sketch of the customers of each sale day; unusable dates and NULL ids are left out."""
    return sales.select(iso_date("data_venda").alias("sale_date"), "id_cliente").dropna().groupBy("sale_date").agg(
        F.hll_sketch_agg("id_cliente", LOG_REGISTERS).alias("customers"))


def add_sales(lake: Lake, sales: DataFrame) -> None:
    """Merge newly landed sales into the stored summaries. Sales given twice, or landed twice, change nothing."""
    path, fresh = lake.path("silver", "daily_customers"), daily_summaries(sales)
    if table_meta(lake.spark, path):
        fresh = fresh.unionByName(lake.read("silver", "daily_customers")).groupBy("sale_date").agg(
            F.hll_union_agg("customers").alias("customers"))
    save_table(fresh, SUMMARIES, path)


def _windows(parts: DataFrame, size: int, days: int) -> DataFrame:
    """(end, customers) of the ``days`` days up to each day, merged from windows of ``size`` days."""
    later = F.explode(F.sequence(F.lit(0), F.lit(days - size), F.lit(size))).alias("later")
    return parts.select("end", "customers", later).groupBy(F.date_add("end", F.col("later")).alias("end")).agg(
        F.hll_union_agg("customers").alias("customers"))


def active_customers(summaries: DataFrame, periods: tuple[int, ...] = PERIODS) -> DataFrame:
    """(sale_date, period_days, approx_customers): customers active in the days up to each sale day, that day included.

    A period is merged from the longest shorter one that fits into it: 364 days from 13 windows of 28.
    """
    if not periods or min(periods) < 1:
        raise ValueError("periods are whole numbers of days from 1 on")
    days = summaries.select("sale_date")
    windows = {1: summaries.select(F.col("sale_date").alias("end"), "customers")}
    out = None
    for period in sorted(set(periods)):
        if period not in windows:
            size = max(s for s in windows if period % s == 0)
            windows[period] = _windows(windows[size], size, period)
        found = windows[period].join(days, F.col("end") == F.col("sale_date")).select(
            "sale_date", F.lit(period).alias("period_days"), F.hll_sketch_estimate("customers").cast("double").alias("approx_customers"))
        out = found if out is None else out.unionByName(found)
    return out


def query_active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers active in the 7, 28 and 364 days up to each sale day, from summaries stored in a fresh lake."""
    lake = Lake.scratch(spark, "customer-activity")
    add_sales(lake, spark.read.parquet(f"{tables_dir.rstrip('/')}/vendas.parquet"))
    return active_customers(lake.read("silver", "daily_customers"))


#: The exact numbers that the estimates approach.
ACTIVE_CUSTOMERS_SQL = """
WITH s AS (SELECT DISTINCT try_strptime(data_venda, '%Y-%m-%d')::DATE AS d, id_cliente AS c FROM vendas
           WHERE regexp_full_match(data_venda, '\\d{4}-\\d{2}-\\d{2}') AND id_cliente IS NOT NULL),
days AS (SELECT DISTINCT d FROM s WHERE d IS NOT NULL)
SELECT days.d AS sale_date, p AS period_days, count(DISTINCT s.c)::DOUBLE AS customers
FROM days, (VALUES (7), (28), (364)) v(p) JOIN s ON s.d BETWEEN days.d - (p - 1)::INT AND days.d GROUP BY ALL
"""
