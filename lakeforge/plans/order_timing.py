"""Retail orders along time: past addresses, recent spending and the backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeforge.operators.timeline import DAY, as_of_join, micros, trailing
from lakeforge.plans.retail import source

RECENT_DAYS = 28
HOUR = DAY // 24


def addresses_over_time(bridge: DataFrame) -> DataFrame:
    """(CustomerID, since, AddressType, AddressID): a customer's main address from each change on.

    Of the bridge rows known by then, the one with the smallest type counts, NULL first, then the lowest id.
    """
    row = F.struct(F.col("AddressType").isNotNull().alias("typed"), "AddressType", "AddressID")
    changes = bridge.groupBy("CustomerID", F.col("ModifiedDate").alias("since")).agg(F.min(row).alias("main"))
    so_far = Window.partitionBy("CustomerID").orderBy("since").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return changes.withColumn("main", F.min("main").over(so_far)).select("CustomerID", "since", "main.AddressType", "main.AddressID")


def fact_orders_as_of(header: DataFrame, detail: DataFrame, bridge: DataFrame, address: DataFrame) -> DataFrame:
    """Order lines with the address their customer had when the order was placed."""
    orders = header.select("SalesOrderID", "CustomerID", "OrderDate")
    placed = as_of_join(orders, addresses_over_time(bridge), "CustomerID", "OrderDate", "since").select(
        "SalesOrderID", "CustomerID", "OrderDate", F.col("version.AddressID").alias("AddressID"),
        F.col("version.AddressType").alias("type_address"))
    found = placed.join(address.select("AddressID", "City", "StateProvince", "CountryRegion"), "AddressID", "left")
    return found.join(detail, "SalesOrderID").select(
        F.col("SalesOrderDetailID").alias("id_sales_order_detail"), F.col("SalesOrderID").alias("id_sales_order"),
        F.col("OrderDate").alias("order_date"), F.col("CustomerID").alias("id_customer"), F.col("AddressID").alias("id_address"),
        "type_address", F.col("City").alias("city"), F.col("StateProvince").alias("state_province"),
        F.col("CountryRegion").alias("country"), F.col("OrderQty").alias("qty_order"), F.col("LineTotal").alias("total"))


def recent_spending(header: DataFrame, days: int = RECENT_DAYS) -> DataFrame:
    """Every order with the number, sum and maximum of its customer's orders in the days up to it."""
    orders = header.select(F.col("SalesOrderID").alias("id_sales_order"), F.col("CustomerID").alias("id_customer"),
                           F.col("OrderDate").alias("order_date"), F.col("TotalDue").alias("total_due"))
    return trailing(orders, "id_customer", "order_date", days, {
        "recent_orders": F.count("*"), "recent_total_due": F.sum("total_due"), "recent_max_due": F.max("total_due")})


def order_backlog(header: DataFrame) -> DataFrame:
    """Per calendar day: orders placed and shipped, and how many were open, at the day's end and at most at once.

    An order is open from its order time to just before it ships. Opening and closing times are swept in
    order: changes of one moment count together, each hour sums its own, and only the hours, whose number
    follows the calendar, are summed up in one place.
    """
    spark = header.sparkSession
    first, last_order, last_ship = header.agg(
        *[F.floor(f(micros(c)) / DAY) for f, c in ((F.min, "OrderDate"), (F.max, "OrderDate"), (F.max, "ShipDate"))]).first()
    days = range(first, max(last_order, last_ship or last_order) + 1) if first is not None else range(0)
    opens = F.coalesce(F.col("ShipDate") > F.col("OrderDate"), F.lit(True)).cast("long")

    def event(time: str, sign: int):
        return F.struct(micros(time).alias("at"), (sign * opens).alias("change"), (sign * opens * F.col("TotalDue")).alias("amount"),
                        F.lit(int(sign > 0)).cast("long").alias("ordered"), F.lit(int(sign < 0)).cast("long").alias("shipped"))

    events = header.select(F.explode(F.array(event("OrderDate", 1), event("ShipDate", -1))).alias("e")).select("e.*")
    # A change of nothing at each midnight stands for what is carried over from the day before
    midnights = spark.range(days.start, days.stop).select(
        (F.col("id") * DAY).alias("at"), *[F.lit(0).cast(t).alias(c) for c, t in events.dtypes[1:]])
    moments = events.where(F.col("at") >= days.start * DAY).unionByName(midnights).groupBy("at").agg(
        *[F.sum(c).alias(c) for c in events.columns[1:]])
    in_hour = Window.partitionBy("hour").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hours = moments.withColumn("hour", F.floor(F.col("at") / HOUR)).withColumn("open", F.sum("change").over(in_hour)).groupBy(
        "hour").agg(F.max("open").alias("peak"), *[F.sum(c).alias(c) for c in events.columns[1:]])
    up_to = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = hours.withColumns({"open": F.sum("change").over(up_to), "value": F.sum("amount").over(up_to)})
    return total.groupBy(F.date_from_unix_date(F.floor(F.col("hour") / 24).cast("int")).alias("day")).agg(
        F.sum("ordered").alias("n_ordered"), F.sum("shipped").alias("n_shipped"), F.max_by("open", "hour").alias("open_end"),
        F.max_by("value", "hour").cast("decimal(29,4)").alias("amount_end"),
        F.max(F.col("open") - F.col("change") + F.col("peak")).alias("open_peak"))


def query_fact_orders_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines with the customer address valid when the order was placed."""
    return fact_orders_as_of(*[source(spark, tables_dir, t) for t in (
        "order_header", "order_detail", "retail_customer_address", "retail_address")])


def query_order_recent_spending(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order with what its customer ordered in the 28 days up to it."""
    return recent_spending(source(spark, tables_dir, "order_header"))


def query_order_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders waiting between order and shipping, per day."""
    return order_backlog(source(spark, tables_dir, "order_header"))


FACT_ORDERS_AS_OF_SQL = """
SELECT d.SalesOrderDetailID AS id_sales_order_detail, h.SalesOrderID AS id_sales_order, h.OrderDate AS order_date,
       h.CustomerID AS id_customer, b.AddressID AS id_address, b.AddressType AS type_address, a.City AS city,
       a.StateProvince AS state_province, a.CountryRegion AS country, d.OrderQty AS qty_order, d.LineTotal AS total
FROM order_header h JOIN order_detail d USING (SalesOrderID)
LEFT JOIN LATERAL (SELECT * FROM retail_customer_address b WHERE b.CustomerID = h.CustomerID AND b.ModifiedDate <= h.OrderDate
                   ORDER BY AddressType NULLS FIRST, AddressID LIMIT 1) b ON true
LEFT JOIN retail_address a ON a.AddressID = b.AddressID
"""

ORDER_RECENT_SPENDING_SQL = """
SELECT o.SalesOrderID AS id_sales_order, o.CustomerID AS id_customer, o.OrderDate AS order_date, o.TotalDue AS total_due,
       count(*) AS recent_orders, sum(r.TotalDue) AS recent_total_due, max(r.TotalDue) AS recent_max_due
FROM order_header o JOIN order_header r ON r.CustomerID = o.CustomerID
     AND r.OrderDate BETWEEN o.OrderDate - INTERVAL 672 HOURS AND o.OrderDate
GROUP BY ALL
"""

ORDER_BACKLOG_SQL = """
WITH o AS (SELECT OrderDate AS a, coalesce(ShipDate, TIMESTAMP '9999-01-01') AS b, ShipDate, TotalDue FROM order_header),
days AS (SELECT unnest(generate_series(min(a)::DATE::TIMESTAMP, greatest(max(a), max(ShipDate)), INTERVAL 1 DAY)) AS t FROM o),
moments AS (SELECT DISTINCT a AS t FROM o WHERE a < b UNION SELECT t FROM days),
open AS (SELECT m.t, count(o.a) AS n FROM moments m LEFT JOIN o ON o.a <= m.t AND m.t < o.b GROUP BY m.t)
SELECT t::DATE AS day, (SELECT count(*) FROM o WHERE a::DATE = t::DATE) AS n_ordered,
       (SELECT count(*) FROM o WHERE ShipDate::DATE = t::DATE) AS n_shipped,
       (SELECT count(*) FROM o WHERE a < b AND a < t + INTERVAL 1 DAY AND b >= t + INTERVAL 1 DAY) AS open_end,
       (SELECT coalesce(sum(TotalDue), 0) FROM o WHERE a < b AND a < t + INTERVAL 1 DAY AND b >= t + INTERVAL 1 DAY) AS amount_end,
       (SELECT max(n) FROM open WHERE open.t::DATE = days.t::DATE) AS open_peak
FROM days
"""
