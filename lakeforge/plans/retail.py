"""Retail subject: a relational database snapshot modelled into a star schema.

bronze (copies of the source tables) -> silver (dim_customer, dim_product,
fact_orders) -> gold (the same tables with a fresh audit time), plus reports
over the same tables.

Source tables, by the names they carry in a table folder:
``retail_customer``, ``retail_address``, ``retail_customer_address``,
``retail_product``, ``retail_product_category``, ``order_header``,
``order_detail``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.functions.columns import audit_timestamp, full_name, month_text
from lakeforge.lake import Lake
from lakeforge.operators.hierarchy import resolve_roots
from lakeforge.operators.relational import first_per_key, rename
from lakeforge.sinks import storage
from lakeforge.sinks.tables import read_table, replace_partitions, save_table, table_meta

#: Names that the source database gives the tables, and so their bronze copies.
DATABASE_NAMES = {
    "retail_customer": "customer",
    "retail_address": "address",
    "retail_customer_address": "customeraddress",
    "retail_product": "product",
    "retail_product_category": "productcategory",
    "order_header": "salesorderheader",
    "order_detail": "salesorderdetail",
}
PRODUCT_MODELS = "productmodel"

SOURCE_TABLES = (
    "retail_customer",
    "retail_address",
    "retail_customer_address",
    "retail_product",
    "retail_product_category",
    "order_header",
    "order_detail",
)


def source(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _reader(spark: SparkSession, tables_dir: str):
    def read(name: str) -> DataFrame:
        return source(spark, tables_dir, name)

    return read


def tables_reader(spark: SparkSession, tables):
    """A function from source table name to DataFrame.

    ``tables`` is a folder of ``<name>.parquet`` exports, or a :class:`Lake`
    whose bronze layer holds the copies made by :func:`snapshot_to_bronze`
    (read by location, under the database's names or those above), or already such a function.
    """
    if callable(tables):
        return tables
    if isinstance(tables, Lake):
        def read(name: str) -> DataFrame:
            copied = DATABASE_NAMES.get(name, name)
            return tables.read("bronze", copied if storage.exists(spark, tables.path("bronze", copied)) else name.lower())

        return read
    return _reader(spark, tables)


# ---------------------------------------------------------------- customer dimension

ADDRESS_COLUMNS = [
    ("AddressID", "id_address"),
    ("AddressLine1", "address_line_1"),
    ("AddressLine2", "address_line_2"),
    ("City", "city"),
    ("StateProvince", "state_province"),
    ("CountryRegion", "country"),
    ("PostalCode", "postal_code"),
]
DIM_CUSTOMER_ORDER = [
    "id_customer", "title", "name", "company_name", "email", "phone", "insert_date", "id_address",
    "type_address", "address_line_1", "address_line_2", "city", "state_province", "country", "postal_code",
]


def customer_names(customer: DataFrame) -> DataFrame:
    """id_customer and the full name built from first, middle and last name."""
    return customer.select(
        F.col("CustomerID").alias("id_customer"),
        full_name("FirstName", "MiddleName", "LastName").alias("name"),
    )


def primary_address(bridge: DataFrame) -> DataFrame:
    """One bridge row per customer: smallest address type (binary order, NULL first),
    then lowest address id."""
    picked = first_per_key(
        bridge.select("CustomerID", "AddressType", "AddressID"),
        "CustomerID",
        ["AddressType", "AddressID"],
    )
    return picked.select(
        F.col("CustomerID").alias("id_customer"),
        F.col("AddressID").alias("id_address"),
        F.col("AddressType").alias("type_address"),
    )


def dim_customer(customer: DataFrame, bridge: DataFrame, address: DataFrame,
                 now: datetime | None = None) -> DataFrame:
    """One row per customer with its full name and at most one address.

    The address id comes from the bridge, so it stays set when the address row
    itself is missing; the details are then NULL.
    """
    people = customer.select(
        F.col("CustomerID").alias("id_customer"),
        F.col("Title").alias("title"),
        full_name("FirstName", "MiddleName", "LastName").alias("name"),
        F.col("CompanyName").alias("company_name"),
        F.col("EmailAddress").alias("email"),
        F.col("Phone").alias("phone"),
    )
    with_pick = people.join(primary_address(bridge), "id_customer", "left")
    details = rename(address, ADDRESS_COLUMNS)
    joined = with_pick.join(details, "id_address", "left")
    return joined.select(*[audit_timestamp(now) if c == "insert_date" else F.col(c) for c in DIM_CUSTOMER_ORDER])


# ---------------------------------------------------------------- product dimension

PRODUCT_COLUMNS = [
    ("ProductID", "id_product"),
    ("Name", "product_name"),
    ("ProductNumber", "number_product"),
    ("Color", "color"),
    ("StandardCost", "standard_cost"),
    ("ListPrice", "list_price"),
    ("Size", "size"),
    ("Weight", "weight"),
    ("ProductCategoryID", "id_product_category"),
    ("ProductModelID", "id_product_model"),
    ("SellStartDate", "sell_start_date"),
    ("SellEndDate", "sell_end_date"),
    ("DiscontinuedDate", "discontinued_date"),
]


def dim_product(product: DataFrame, category: DataFrame, now: datetime | None = None,
                model: DataFrame | None = None) -> DataFrame:
    """Products with a known category, with the category name attached.

    Products whose category is NULL or unknown are dropped (inner join); see
    :func:`dropped_products` for the list. With a table of product models, the model must
    be known too and its name follows the category's.
    """
    names = category.select(
        F.col("ProductCategoryID").alias("id_product_category"), F.col("Name").alias("category_name")
    )
    products, added = rename(product, PRODUCT_COLUMNS).join(names, "id_product_category"), ["category_name"]
    if model is not None:
        models = model.select(F.col("ProductModelID").alias("id_product_model"), F.col("Name").alias("model_name"))
        products, added = products.join(models, "id_product_model"), [*added, "model_name"]
    return products.select(*[dst for _, dst in PRODUCT_COLUMNS], *added, audit_timestamp(now))


def dropped_products(product: DataFrame, category: DataFrame) -> DataFrame:
    """Products the product dimension drops, with the reason."""
    known = category.select(F.col("ProductCategoryID").alias("cat")).distinct()
    p = product.select(F.col("ProductID").alias("id_product"), F.col("ProductCategoryID").alias("id_product_category"))
    nulls = p.where(F.col("id_product_category").isNull()).withColumn("reason", F.lit("null_category"))
    unknown = p.join(known, p["id_product_category"] == known["cat"], "left_anti").where(
        F.col("id_product_category").isNotNull()
    ).withColumn("reason", F.lit("unknown_category"))
    return nulls.unionByName(unknown)


# ---------------------------------------------------------------- order-line fact

HEADER_COLUMNS = [
    ("SalesOrderID", "id_sales_order"),
    ("RevisionNumber", "revision_number"),
    ("OrderDate", "order_date"),
    ("DueDate", "due_date"),
    ("ShipDate", "ship_date"),
    ("Status", "status"),
    ("OnlineOrderFlag", "flag_online_order"),
    ("SalesOrderNumber", "number_sales_order"),
    ("PurchaseOrderNumber", "number_purchase_order"),
    ("AccountNumber", "number_account"),
    ("CustomerID", "id_customer"),
    ("ShipToAddressID", "id_ship_to_address"),
    ("BillToAddressID", "id_bill_to_address"),
    ("ShipMethod", "ship_method"),
    ("SubTotal", "sub_total"),
    ("TaxAmt", "tax_amt"),
    ("Freight", "freight"),
    ("TotalDue", "total_due"),
]
DETAIL_COLUMNS = [
    ("SalesOrderID", "id_sales_order"),
    ("SalesOrderDetailID", "id_sales_order_detail"),
    ("OrderQty", "qty_order"),
    ("ProductID", "id_product"),
    ("UnitPrice", "unit_price"),
    ("UnitPriceDiscount", "unit_price_discount"),
    ("LineTotal", "total"),
]
FACT_ORDER = [dst for _, dst in HEADER_COLUMNS] + [dst for _, dst in DETAIL_COLUMNS[1:]] + ["insert_date"]


def fact_orders(header: DataFrame, detail: DataFrame, now: datetime | None = None) -> DataFrame:
    """One row per order line that has a header; header amounts repeat on each line,
    so summing them over the fact counts an order once per line."""
    joined = rename(header, HEADER_COLUMNS).join(rename(detail, DETAIL_COLUMNS), "id_sales_order")
    return joined.select(*[audit_timestamp(now) if c == "insert_date" else F.col(c) for c in FACT_ORDER])


def with_order_day(fact: DataFrame) -> DataFrame:
    """The fact with the day of each order, a partition column whose values don't grow with the orders."""
    return fact.withColumn("order_day", F.to_date("order_date"))


def restamp(df: DataFrame, now: datetime | None = None) -> DataFrame:
    """Replace ``insert_date`` in place with a fresh audit time."""
    return df.withColumns({"insert_date": audit_timestamp(now)})


# ---------------------------------------------------------------- layer jobs


def snapshot_to_bronze(lake: Lake, url: str, schema: str, properties: dict[str, str] | None = None,
                       now: datetime | None = None, keys: dict[str, str] | None = None,
                       slices: int = 8) -> DataFrame:
    """Copy every base table of a source schema to ``bronze.<lower-cased name>``.

    Each copy keeps every source row and column and adds ``insert_date`` last;
    a rerun replaces each bronze table's rows and schema. A table named in
    ``keys`` (table name -> numeric key column) is read in ``slices`` parallel
    range queries between its smallest and largest key; others in one query.
    Returns one row per copied table with its name and the row count stored.
    """
    from lakeforge.sources.jdbc import key_bounds, list_base_tables, quoted_table, read_jdbc_table

    spark = lake.spark
    keys = {k.lower(): v for k, v in (keys or {}).items()}
    names = [r["table_name"] for r in list_base_tables(spark, url, schema, properties).collect()]
    counts = []
    for name in sorted(names):
        target = name.lower()
        table = quoted_table(url, schema, name)
        key = keys.get(target)
        if key:
            lo, hi = key_bounds(spark, url, table, key, properties)
            df = read_jdbc_table(spark, url, table, properties, column=key, lower=lo or 0, upper=hi or 0,
                                 slices=slices)
        else:
            df = read_jdbc_table(spark, url, table, properties)
        save_table(df.select("*", audit_timestamp(now)), f"bronze.{target}", lake.path("bronze", target))
        counts.append((target, read_table(spark, lake.path("bronze", target)).count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")



def build_silver_customer(lake: Lake, tables, now: datetime | None = None) -> None:
    """Build silver.dim_customer from ``tables`` (see :func:`tables_reader`)."""
    read = tables_reader(lake.spark, tables)
    customer = dim_customer(read("retail_customer"), read("retail_customer_address"), read("retail_address"), now)
    save_table(customer, "silver.dim_customer", lake.path("silver", "dim_customer"))


def build_silver_product(lake: Lake, tables, now: datetime | None = None) -> None:
    """Build silver.dim_product from ``tables``, with model names if these are a lake that has them."""
    read = tables_reader(lake.spark, tables)
    has_models = isinstance(tables, Lake) and storage.exists(lake.spark, tables.path("bronze", PRODUCT_MODELS))
    product = dim_product(read("retail_product"), read("retail_product_category"), now,
                          read(PRODUCT_MODELS) if has_models else None)
    save_table(product, "silver.dim_product", lake.path("silver", "dim_product"))


def build_silver_dimensions(lake: Lake, tables, now: datetime | None = None) -> None:
    """Build both silver dimensions from ``tables`` (see :func:`tables_reader`)."""
    build_silver_customer(lake, tables, now)
    build_silver_product(lake, tables, now)


def build_silver_fact(lake: Lake, tables, now: datetime | None = None,
                      partition_by: tuple[str, ...] = ("order_date",)) -> None:
    """Build silver.fact_orders from ``tables`` (see :func:`tables_reader`), partitioned as given.

    ``order_day`` adds that column. Prefer it where orders carry a time of day: ``order_date``
    then gives a folder for each distinct time.
    """
    read = tables_reader(lake.spark, tables)
    fact = fact_orders(read("order_header"), read("order_detail"), now)
    fact = with_order_day(fact) if "order_day" in partition_by else fact
    save_table(fact, "silver.fact_orders", lake.path("silver", "fact_orders"), partition_by)


def publish_gold(lake: Lake, table: str, now: datetime | None = None) -> None:
    """Copy a silver table to gold by location with a fresh audit time, keeping its partitioning."""
    path = lake.path("silver", table)
    _, parts = table_meta(lake.spark, path)
    save_table(restamp(read_table(lake.spark, path), now), f"gold.{table}", lake.path("gold", table), parts)


def refresh_layers(lake: Lake, now: datetime | None = None, gold_now: datetime | None = None) -> None:
    """Build the silver tables from bronze alone and publish them to gold, the fact partitioned by day."""
    build_silver_dimensions(lake, lake, now)
    build_silver_fact(lake, lake, now, ("order_day",))
    for table in ("dim_customer", "dim_product", "fact_orders"):
        publish_gold(lake, table, gold_now)


def gold_order_lines(lake: Lake) -> DataFrame:
    """The gold fact's lines with their product and customer attributes, NULL where a dimension lacks the id."""
    product = lake.read("gold", "dim_product").select("id_product", "product_name", "category_name", "model_name")
    customer = lake.read("gold", "dim_customer").select(
        "id_customer", F.col("name").alias("customer_name"), F.col("city").alias("customer_city"))
    return lake.read("gold", "fact_orders").join(product, "id_product", "left").join(customer, "id_customer", "left").select(
        "id_sales_order_detail", "id_sales_order", "order_date", "id_product", "product_name", "category_name", "model_name",
        "id_customer", "customer_name", "customer_city", "qty_order", "total", "insert_date")


def reload_fact_month(lake: Lake, header: DataFrame, detail: DataFrame, month: str,
                      now: datetime | None = None) -> None:
    """Rebuild one calendar month (``YYYY-MM``) of the partitioned fact.

    The month's partitions are replaced, partitions of the month that lost all
    their rows are cleared, and every other partition keeps its rows and
    audit time.
    """
    start = F.to_timestamp_ntz(F.lit(f"{month}-01 00:00:00"))
    end = F.to_timestamp_ntz(F.date_format(F.add_months(F.lit(f"{month}-01").cast("date"), 1), "yyyy-MM-dd HH:mm:ss"))
    in_month = (F.col("order_date") >= start) & (F.col("order_date") < end)
    rows = fact_orders(header.where((F.col("OrderDate") >= start) & (F.col("OrderDate") < end)), detail, now)
    path = lake.path("silver", "fact_orders")
    _, parts = table_meta(lake.spark, path)
    if parts == ["order_day"]:
        rows, in_month = with_order_day(rows), F.date_format("order_day", "yyyy-MM") == month
    replace_partitions(rows, "silver.fact_orders", path, in_month, parts)


# ---------------------------------------------------------------- reports


def customers_without_address(customer: DataFrame, bridge: DataFrame, address: DataFrame) -> DataFrame:
    """Customers whose dimension row lacks address details, and why."""
    ids = customer.select(F.col("CustomerID").alias("id_customer"))
    picked = primary_address(bridge)
    known = address.select(F.col("AddressID").alias("id_address")).distinct()
    no_bridge = ids.join(picked, "id_customer", "left_anti").select(
        "id_customer", F.lit("no_bridge").alias("reason"), F.lit(None).cast("bigint").alias("id_address")
    )
    missing = ids.join(picked, "id_customer").join(known, "id_address", "left_anti").select(
        "id_customer", F.lit("address_missing").alias("reason"), "id_address"
    )
    return no_bridge.unionByName(missing)


def customer_order_summary(customer: DataFrame, bridge: DataFrame, address: DataFrame,
                           header: DataFrame) -> DataFrame:
    """Per customer: order count, amount due, first and last order dates, and city.

    Orders are aggregated per customer before the join, so the customer that
    holds a large share of orders is reduced map-side.
    """
    per_customer = header.groupBy(F.col("CustomerID").alias("id_customer")).agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum("TotalDue").alias("total_due"),
        F.min("OrderDate").alias("first_order"),
        F.max("OrderDate").alias("last_order"),
    )
    city = primary_address(bridge).join(
        address.select(F.col("AddressID").alias("id_address"), F.col("City").alias("city")), "id_address"
    ).select("id_customer", "city")
    return (
        customer_names(customer)
        .join(city, "id_customer", "left")
        .join(per_customer, "id_customer", "left")
        .select(
            "id_customer", "name", "city",
            F.coalesce("n_orders", F.lit(0)).cast("bigint").alias("n_orders"),
            F.coalesce("total_due", F.lit(0).cast("decimal(29,4)")).cast("decimal(29,4)").alias("total_due"),
            "first_order", "last_order",
        )
    )


def orphan_order_lines(header: DataFrame, detail: DataFrame) -> DataFrame:
    """Lines without a header and headers without lines: both vanish from the fact."""
    h = header.select(F.col("SalesOrderID").alias("id_sales_order"))
    d = detail.select(F.col("SalesOrderID").alias("id_sales_order"), F.col("SalesOrderDetailID").alias("id_sales_order_detail"))
    lines = d.join(h, "id_sales_order", "left_anti").select(
        F.lit("line_without_header").alias("kind"), "id_sales_order", "id_sales_order_detail"
    )
    heads = h.join(d.select("id_sales_order").distinct(), "id_sales_order", "left_anti").select(
        F.lit("header_without_lines").alias("kind"), "id_sales_order", F.lit(None).cast("bigint").alias("id_sales_order_detail")
    )
    return lines.unionByName(heads)


def order_month_totals(header: DataFrame, detail: DataFrame) -> DataFrame:
    """Monthly order counts and amounts, header amounts counted once per order.

    Lines are reduced to one row per order before they meet the headers, so
    the join is one-to-one and the amounts are not repeated.
    """
    per_order = detail.groupBy("SalesOrderID").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("OrderQty").alias("units")
    )
    orders = header.select("SalesOrderID", month_text("OrderDate").alias("order_month"), "SubTotal", "TotalDue")
    return orders.join(per_order, "SalesOrderID", "left").groupBy("order_month").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum("SubTotal").cast("decimal(29,4)").alias("sub_total"),
        F.sum("TotalDue").cast("decimal(29,4)").alias("total_due"),
        F.coalesce(F.sum("n_lines"), F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"),
    )


def sales_by_category_month(header: DataFrame, detail: DataFrame, product: DataFrame,
                            category: DataFrame) -> DataFrame:
    """Units and line totals per product category and order month.

    Lines are first reduced per (month, product); only that much smaller
    result meets the product and category tables.
    """
    months = header.select("SalesOrderID", month_text("OrderDate").alias("order_month"))
    per_product = detail.join(months, "SalesOrderID").groupBy("order_month", "ProductID").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("OrderQty").alias("units"), F.sum("LineTotal").alias("line_total")
    )
    cats = product.select("ProductID", "ProductCategoryID").join(
        category.select("ProductCategoryID", F.col("Name").alias("category_name")), "ProductCategoryID"
    )
    return per_product.join(cats, "ProductID").groupBy("order_month", "category_name").agg(
        F.sum("n_lines").cast("bigint").alias("n_lines"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("line_total").cast("decimal(29,4)").alias("line_total"),
    )


def order_status_mix(header: DataFrame) -> DataFrame:
    """Orders and amount due per month and status, with each status' share of the month's orders."""
    from pyspark.sql.window import Window

    per_status = header.groupBy(month_text("OrderDate").alias("order_month"), F.col("Status").alias("status")).agg(
        F.count(F.lit(1)).alias("n_orders"), F.sum("TotalDue").cast("decimal(29,4)").alias("total_due")
    )
    month = Window.partitionBy("order_month")
    return per_status.withColumn("share", F.col("n_orders") / F.sum("n_orders").over(month))


def customer_cohorts(header: DataFrame) -> DataFrame:
    """Customers by month of first order, and how many of them order in each month since.

    Orders are first reduced to distinct (customer, month) pairs, so a customer
    with a large share of orders adds at most one row per month; the first
    month is a grouped ``min`` over those pairs.
    """
    active = header.select(F.col("CustomerID").alias("id_customer"), F.trunc("OrderDate", "MM").alias("m")).distinct()
    first = active.groupBy("id_customer").agg(F.min("m").alias("cohort"))
    return active.join(first, "id_customer").groupBy("cohort", "m").agg(
        F.count(F.lit(1)).alias("customers")
    ).select(
        F.date_format("cohort", "yyyy-MM").alias("cohort_month"),
        F.date_format("m", "yyyy-MM").alias("order_month"),
        F.months_between("m", "cohort").cast("int").alias("months_since"),
        "customers",
    )


def order_value_quantiles(header: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 99th percentile of order value (TotalDue) per month.

    ``percentile_approx`` merges per-task sketches, so each month costs one
    bounded sketch, not a sort of its orders. Returned values are actual order
    values whose rank is within ``1/accuracy`` of the exact one.
    """
    q = F.percentile_approx(F.col("TotalDue").cast("double"), [0.25, 0.5, 0.75, 0.99], accuracy)
    return header.groupBy(month_text("OrderDate").alias("order_month")).agg(q.alias("q")).select(
        "order_month", *[F.col("q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75", "p99"])]
    )


def category_rollup(category: DataFrame) -> DataFrame:
    """Each category's top-level ancestor, depth and root-to-category path."""
    r = resolve_roots(category, "ProductCategoryID", "ParentProductCategoryID", "Name")
    return r.select(
        F.col("node").cast("int").alias("id_product_category"),
        F.col("root_id").cast("int").alias("root_id"),
        "depth", "path",
    )


def category_margin(product: DataFrame, category: DataFrame) -> DataFrame:
    """List price, standard cost and margin of the products of each category, with its root.

    Products without a known category are left out, as in the product dimension.
    """
    roots = category_rollup(category).select("id_product_category", "root_id")
    names = category.select(F.col("ProductCategoryID").alias("id_product_category"), F.col("Name").alias("category_name"))
    root_names = category.select(F.col("ProductCategoryID").alias("root_id"), F.col("Name").alias("root_name"))
    per_category = product.groupBy(F.col("ProductCategoryID").alias("id_product_category")).agg(
        F.count(F.lit(1)).alias("n_products"),
        F.avg("ListPrice").cast("decimal(19,4)").alias("avg_list_price"),
        F.avg("StandardCost").cast("decimal(19,4)").alias("avg_standard_cost"),
        F.avg(F.col("ListPrice") - F.col("StandardCost")).cast("decimal(19,4)").alias("avg_margin"),
    )
    return (
        per_category.join(names, "id_product_category")
        .join(roots, "id_product_category", "left")
        .join(root_names, "root_id", "left")
        .select("id_product_category", "category_name", "root_id", "root_name", "n_products",
                "avg_list_price", "avg_standard_cost", "avg_margin")
    )


def fact_orders_enriched(fact: DataFrame, dim_prod: DataFrame, dim_cust: DataFrame) -> DataFrame:
    """Order lines with product and customer attributes for reporting; lines whose
    dimension rows are missing are kept with NULL attributes."""
    p = dim_prod.select("id_product", "product_name", "category_name")
    c = dim_cust.select("id_customer", F.col("name").alias("customer_name"), F.col("city").alias("customer_city"))
    return fact.join(p, "id_product", "left").join(c, "id_customer", "left").select(
        "id_sales_order_detail", "id_sales_order", "order_date", "id_product", "product_name", "category_name",
        "id_customer", "customer_name", "customer_city", "qty_order", "total",
    )


def products_bought_together(header: DataFrame, detail: DataFrame) -> DataFrame:
    """Pairs of products held by the same order, with both confidences and the lift over chance.

    An order counts once per product, and only with a header. Rows made follow the products
    of each single order, not how many orders a product is in.
    """
    held = detail.select(F.col("SalesOrderID").alias("id_order"), F.col("ProductID").alias("id_product")).join(
        header.select(F.col("SalesOrderID").alias("id_order")), "id_order", "left_semi").distinct()
    per_product = held.groupBy("id_product").agg(F.count(F.lit(1)).alias("n"))
    total = held.agg(F.countDistinct("id_order")).scalar()
    other = held.select("id_order", F.col("id_product").alias("id_product_b"))
    pairs = held.withColumnRenamed("id_product", "id_product_a").join(other, "id_order").where(
        "id_product_a < id_product_b").groupBy("id_product_a", "id_product_b").agg(F.count(F.lit(1)).alias("n_orders"))
    n, a, b = F.col("n_orders"), F.col("n_orders_a"), F.col("n_orders_b")
    return pairs.join(per_product.toDF("id_product_a", "n_orders_a"), "id_product_a").join(
        per_product.toDF("id_product_b", "n_orders_b"), "id_product_b").select(
        "id_product_a", "id_product_b", "n_orders", "n_orders_a", "n_orders_b", (n / a).alias("confidence_ab"),
        (n / b).alias("confidence_ba"), (n.cast("double") * total / (a.cast("double") * b)).alias("lift"))


# ---------------------------------------------------------------- queries over a table folder


def query_customer_full_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each retail customer's id and full name."""
    return customer_names(source(spark, tables_dir, "retail_customer"))


def query_customer_primary_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The address each customer's dimension row takes from the bridge."""
    return primary_address(source(spark, tables_dir, "retail_customer_address"))


def query_dim_customer(spark: SparkSession, tables_dir: str, now: datetime | None = None) -> DataFrame:
    """Build silver.dim_customer in a fresh lake and read it back."""
    lake = Lake.scratch(spark, "retail")
    build_silver_customer(lake, tables_dir, now)
    return lake.read("silver", "dim_customer")


def query_dim_product(spark: SparkSession, tables_dir: str, now: datetime | None = None) -> DataFrame:
    """Build silver.dim_product in a fresh lake and read it back."""
    lake = Lake.scratch(spark, "retail")
    product = dim_product(source(spark, tables_dir, "retail_product"),
                          source(spark, tables_dir, "retail_product_category"), now)
    save_table(product, "silver.dim_product", lake.path("silver", "dim_product"))
    return lake.read("silver", "dim_product")


def query_dropped_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products the product dimension drops, with the reason."""
    return dropped_products(source(spark, tables_dir, "retail_product"),
                            source(spark, tables_dir, "retail_product_category"))


def query_fact_orders(spark: SparkSession, tables_dir: str, now: datetime | None = None) -> DataFrame:
    """Build the order-date partitioned silver.fact_orders in a fresh lake and read it back."""
    lake = Lake.scratch(spark, "retail")
    build_silver_fact(lake, tables_dir, now)
    return lake.read("silver", "fact_orders").select(*FACT_ORDER)


def query_gold_dim_customer(spark: SparkSession, tables_dir: str, now: datetime | None = None,
                            gold_now: datetime | None = None) -> DataFrame:
    """Build silver.dim_customer, publish it to gold and read gold back."""
    lake = Lake.scratch(spark, "retail")
    build_silver_customer(lake, tables_dir, now)
    publish_gold(lake, "dim_customer", gold_now or now)
    return lake.read("gold", "dim_customer")


def query_gold_dim_product(spark: SparkSession, tables_dir: str, now: datetime | None = None,
                           gold_now: datetime | None = None) -> DataFrame:
    """Build silver.dim_product, publish it to gold and read gold back."""
    lake = Lake.scratch(spark, "retail")
    build_silver_product(lake, tables_dir, now)
    publish_gold(lake, "dim_product", gold_now or now)
    return lake.read("gold", "dim_product")


def query_gold_fact_orders(spark: SparkSession, tables_dir: str, now: datetime | None = None,
                           gold_now: datetime | None = None) -> DataFrame:
    """Build silver.fact_orders, publish it to gold with the same partitioning, read gold back."""
    lake = Lake.scratch(spark, "retail")
    build_silver_fact(lake, tables_dir, now)
    publish_gold(lake, "fact_orders", gold_now or now)
    return lake.read("gold", "fact_orders").select(*FACT_ORDER)


def query_fact_orders_month_reload(spark: SparkSession, tables_dir: str, month: str = "2024-01",
                                   now: datetime | None = None) -> DataFrame:
    """Write the fact, then reload one month of it; returns the whole table afterwards."""
    lake = Lake.scratch(spark, "retail")
    build_silver_fact(lake, tables_dir, None)
    reload_fact_month(lake, source(spark, tables_dir, "order_header"),
                      source(spark, tables_dir, "order_detail"), month, now)
    return lake.read("silver", "fact_orders").select(
        "id_sales_order", "order_date", "id_sales_order_detail", "qty_order", "id_product", "total",
        "total_due", "insert_date",
    )


def query_fact_orders_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines with product and customer attributes, lines without dimension rows kept."""
    s = _reader(spark, tables_dir)
    return fact_orders_enriched(
        fact_orders(s("order_header"), s("order_detail")),
        dim_product(s("retail_product"), s("retail_product_category")),
        dim_customer(s("retail_customer"), s("retail_customer_address"), s("retail_address")),
    )


def query_products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products bought in the same order, and how much more often than chance."""
    return products_bought_together(source(spark, tables_dir, "order_header"), source(spark, tables_dir, "order_detail"))


def query_orphan_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines without a header and headers without lines."""
    return orphan_order_lines(source(spark, tables_dir, "order_header"), source(spark, tables_dir, "order_detail"))


def query_customer_order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: orders, amount due, first and last order, city."""
    s = _reader(spark, tables_dir)
    return customer_order_summary(s("retail_customer"), s("retail_customer_address"), s("retail_address"),
                                  s("order_header"))


def query_customers_without_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers whose dimension row lacks address details, and why."""
    s = _reader(spark, tables_dir)
    return customers_without_address(s("retail_customer"), s("retail_customer_address"), s("retail_address"))


def query_order_month_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly order counts and amounts, header amounts counted once per order."""
    return order_month_totals(source(spark, tables_dir, "order_header"), source(spark, tables_dir, "order_detail"))


def query_sales_by_category_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units and line totals per product category and order month."""
    s = _reader(spark, tables_dir)
    return sales_by_category_month(s("order_header"), s("order_detail"), s("retail_product"),
                                   s("retail_product_category"))


def query_order_status_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and amount due per month and status, with each status' share."""
    return order_status_mix(source(spark, tables_dir, "order_header"))


def query_customer_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers per first-order month and how many order in each later month."""
    return customer_cohorts(source(spark, tables_dir, "order_header"))


def query_order_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles and 99th percentile of order value per month."""
    return order_value_quantiles(source(spark, tables_dir, "order_header"))


def query_category_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List price, cost and margin per product category, with the category's root."""
    return category_margin(source(spark, tables_dir, "retail_product"), source(spark, tables_dir, "retail_product_category"))


def query_category_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product category's root, depth and root-to-category path."""
    return category_rollup(source(spark, tables_dir, "retail_product_category"))


# ---------------------------------------------------------------- expected results in plain SQL
# Plain SQL over the source tables, registered as views under their own names,
# stating what the queries above return. Used by the tests with DuckDB.

CUSTOMER_FULL_NAME_SQL = """
SELECT CustomerID AS id_customer, concat_ws(' ', FirstName, MiddleName, LastName) AS name
FROM retail_customer
"""

PRIMARY_ADDRESS_SQL = """
SELECT CustomerID AS id_customer, AddressID AS id_address, AddressType AS type_address
FROM (SELECT *, row_number() OVER (PARTITION BY CustomerID
                                   ORDER BY AddressType ASC NULLS FIRST, AddressID ASC) AS rn
      FROM retail_customer_address) t
WHERE rn = 1
"""

DIM_CUSTOMER_WITHOUT_AUDIT_SQL = f"""
WITH pick AS ({PRIMARY_ADDRESS_SQL})
SELECT c.CustomerID AS id_customer, c.Title AS title,
       concat_ws(' ', c.FirstName, c.MiddleName, c.LastName) AS name,
       c.CompanyName AS company_name, c.EmailAddress AS email, c.Phone AS phone,
       p.id_address, p.type_address, a.AddressLine1 AS address_line_1, a.AddressLine2 AS address_line_2,
       a.City AS city, a.StateProvince AS state_province, a.CountryRegion AS country, a.PostalCode AS postal_code
FROM retail_customer c
LEFT JOIN pick p ON p.id_customer = c.CustomerID
LEFT JOIN retail_address a ON a.AddressID = p.id_address
"""

DIM_PRODUCT_WITHOUT_AUDIT_SQL = """
SELECT p.ProductID AS id_product, p.Name AS product_name, p.ProductNumber AS number_product, p.Color AS color,
       p.StandardCost AS standard_cost, p.ListPrice AS list_price, p.Size AS size, p.Weight AS weight,
       p.ProductCategoryID AS id_product_category, p.ProductModelID AS id_product_model,
       p.SellStartDate AS sell_start_date, p.SellEndDate AS sell_end_date,
       p.DiscontinuedDate AS discontinued_date, c.Name AS category_name
FROM retail_product p JOIN retail_product_category c ON c.ProductCategoryID = p.ProductCategoryID
"""

DROPPED_PRODUCTS_SQL = """
SELECT ProductID AS id_product, ProductCategoryID AS id_product_category,
       CASE WHEN ProductCategoryID IS NULL THEN 'null_category' ELSE 'unknown_category' END AS reason
FROM retail_product p
WHERE ProductCategoryID IS NULL
   OR NOT EXISTS (SELECT 1 FROM retail_product_category c WHERE c.ProductCategoryID = p.ProductCategoryID)
"""

FACT_ORDERS_WITHOUT_AUDIT_SQL = """
SELECT h.SalesOrderID AS id_sales_order, h.RevisionNumber AS revision_number, h.OrderDate AS order_date,
       h.DueDate AS due_date, h.ShipDate AS ship_date, h.Status AS status, h.OnlineOrderFlag AS flag_online_order,
       h.SalesOrderNumber AS number_sales_order, h.PurchaseOrderNumber AS number_purchase_order,
       h.AccountNumber AS number_account, h.CustomerID AS id_customer, h.ShipToAddressID AS id_ship_to_address,
       h.BillToAddressID AS id_bill_to_address, h.ShipMethod AS ship_method, h.SubTotal AS sub_total,
       h.TaxAmt AS tax_amt, h.Freight AS freight, h.TotalDue AS total_due,
       d.SalesOrderDetailID AS id_sales_order_detail, d.OrderQty AS qty_order, d.ProductID AS id_product,
       d.UnitPrice AS unit_price, d.UnitPriceDiscount AS unit_price_discount, d.LineTotal AS total
FROM order_header h JOIN order_detail d ON d.SalesOrderID = h.SalesOrderID
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT d.SalesOrderID AS o, d.ProductID AS p
              FROM order_detail d JOIN order_header h ON h.SalesOrderID = d.SalesOrderID),
     per AS (SELECT p, count(*) AS n FROM held GROUP BY p)
SELECT a.p, b.p, count(*), any_value(x.n), any_value(y.n), count(*) / any_value(x.n), count(*) / any_value(y.n),
       count(*)::DOUBLE * (SELECT count(DISTINCT o) FROM held) / (any_value(x.n)::DOUBLE * any_value(y.n))
FROM held a JOIN held b ON a.o = b.o AND a.p < b.p JOIN per x ON x.p = a.p JOIN per y ON y.p = b.p
GROUP BY a.p, b.p
"""

FACT_ORDERS_ENRICHED_SQL = f"""
WITH f AS ({FACT_ORDERS_WITHOUT_AUDIT_SQL}),
     p AS ({DIM_PRODUCT_WITHOUT_AUDIT_SQL}),
     c AS ({DIM_CUSTOMER_WITHOUT_AUDIT_SQL})
SELECT f.id_sales_order_detail, f.id_sales_order, f.order_date, f.id_product, p.product_name, p.category_name,
       f.id_customer, c.name AS customer_name, c.city AS customer_city, f.qty_order, f.total
FROM f LEFT JOIN p ON p.id_product = f.id_product LEFT JOIN c ON c.id_customer = f.id_customer
"""

ORPHAN_ORDER_LINES_SQL = """
SELECT 'line_without_header' AS kind, d.SalesOrderID AS id_sales_order, d.SalesOrderDetailID AS id_sales_order_detail
FROM order_detail d WHERE NOT EXISTS (SELECT 1 FROM order_header h WHERE h.SalesOrderID = d.SalesOrderID)
UNION ALL
SELECT 'header_without_lines', h.SalesOrderID, CAST(NULL AS BIGINT)
FROM order_header h WHERE NOT EXISTS (SELECT 1 FROM order_detail d WHERE d.SalesOrderID = h.SalesOrderID)
"""

CUSTOMERS_WITHOUT_ADDRESS_SQL = f"""
WITH pick AS ({PRIMARY_ADDRESS_SQL})
SELECT c.CustomerID AS id_customer,
       CASE WHEN p.id_customer IS NULL THEN 'no_bridge' ELSE 'address_missing' END AS reason,
       p.id_address
FROM retail_customer c LEFT JOIN pick p ON p.id_customer = c.CustomerID
WHERE p.id_customer IS NULL
   OR NOT EXISTS (SELECT 1 FROM retail_address a WHERE a.AddressID = p.id_address)
"""

CUSTOMER_ORDER_SUMMARY_SQL = f"""
WITH pick AS ({PRIMARY_ADDRESS_SQL}),
     o AS (SELECT CustomerID, count(*) AS n_orders, sum(TotalDue) AS total_due,
                  min(OrderDate) AS first_order, max(OrderDate) AS last_order
           FROM order_header GROUP BY CustomerID)
SELECT c.CustomerID AS id_customer, concat_ws(' ', c.FirstName, c.MiddleName, c.LastName) AS name,
       a.City AS city, coalesce(o.n_orders, 0) AS n_orders,
       CAST(coalesce(o.total_due, 0) AS DECIMAL(29,4)) AS total_due, o.first_order, o.last_order
FROM retail_customer c
LEFT JOIN pick p ON p.id_customer = c.CustomerID
LEFT JOIN retail_address a ON a.AddressID = p.id_address
LEFT JOIN o ON o.CustomerID = c.CustomerID
"""

ORDER_MONTH_TOTALS_SQL = """
WITH l AS (SELECT SalesOrderID, count(*) AS n_lines, sum(OrderQty) AS units FROM order_detail GROUP BY SalesOrderID)
SELECT strftime(h.OrderDate, '%Y-%m') AS order_month, count(*) AS n_orders,
       CAST(sum(h.SubTotal) AS DECIMAL(29,4)) AS sub_total, CAST(sum(h.TotalDue) AS DECIMAL(29,4)) AS total_due,
       coalesce(sum(l.n_lines), 0) AS n_lines, coalesce(sum(l.units), 0) AS units
FROM order_header h LEFT JOIN l ON l.SalesOrderID = h.SalesOrderID
GROUP BY 1
"""

SALES_BY_CATEGORY_MONTH_SQL = """
SELECT strftime(h.OrderDate, '%Y-%m') AS order_month, c.Name AS category_name, count(*) AS n_lines,
       sum(d.OrderQty) AS units, CAST(sum(d.LineTotal) AS DECIMAL(29,4)) AS line_total
FROM order_detail d
JOIN order_header h ON h.SalesOrderID = d.SalesOrderID
JOIN retail_product p ON p.ProductID = d.ProductID
JOIN retail_product_category c ON c.ProductCategoryID = p.ProductCategoryID
GROUP BY 1, 2
"""

CATEGORY_ROLLUP_SQL = """
WITH RECURSIVE walk(start_id, cur_id, parent_id, depth, path, visited) AS (
    SELECT ProductCategoryID, ProductCategoryID, ParentProductCategoryID, 0, Name, [ProductCategoryID]
    FROM retail_product_category
    UNION ALL
    SELECT w.start_id, c.ProductCategoryID, c.ParentProductCategoryID, w.depth + 1, c.Name || ' > ' || w.path,
           list_append(w.visited, c.ProductCategoryID)
    FROM walk w JOIN retail_product_category c ON c.ProductCategoryID = w.parent_id
    WHERE NOT list_contains(w.visited, c.ProductCategoryID)
)
SELECT c.ProductCategoryID AS id_product_category, r.cur_id AS root_id, CAST(r.depth AS INTEGER) AS depth, r.path
FROM retail_product_category c
LEFT JOIN walk r ON r.start_id = c.ProductCategoryID AND r.parent_id IS NULL
"""

ORDER_STATUS_MIX_SQL = """
WITH s AS (SELECT strftime(OrderDate, '%Y-%m') AS order_month, Status AS status, count(*) AS n_orders,
                  CAST(sum(TotalDue) AS DECIMAL(29,4)) AS total_due
           FROM order_header GROUP BY 1, 2)
SELECT *, n_orders / sum(n_orders) OVER (PARTITION BY order_month) AS share FROM s
"""

CATEGORY_MARGIN_SQL = f"""
WITH r AS ({CATEGORY_ROLLUP_SQL}),
     p AS (SELECT ProductCategoryID AS id_product_category, count(*) AS n_products,
                  CAST(avg(ListPrice) AS DECIMAL(19,4)) AS avg_list_price,
                  CAST(avg(StandardCost) AS DECIMAL(19,4)) AS avg_standard_cost,
                  CAST(avg(ListPrice - StandardCost) AS DECIMAL(19,4)) AS avg_margin
           FROM retail_product GROUP BY 1)
SELECT p.id_product_category, c.Name AS category_name, r.root_id, rc.Name AS root_name, p.n_products,
       p.avg_list_price, p.avg_standard_cost, p.avg_margin
FROM p JOIN retail_product_category c ON c.ProductCategoryID = p.id_product_category
LEFT JOIN r ON r.id_product_category = p.id_product_category
LEFT JOIN retail_product_category rc ON rc.ProductCategoryID = r.root_id
"""

CUSTOMER_COHORTS_SQL = """
WITH a AS (SELECT DISTINCT CustomerID AS c, date_trunc('month', OrderDate) AS m FROM order_header),
     f AS (SELECT c, min(m) AS cohort FROM a GROUP BY c)
SELECT strftime(f.cohort, '%Y-%m') AS cohort_month, strftime(a.m, '%Y-%m') AS order_month,
       CAST(datediff('month', f.cohort, a.m) AS INTEGER) AS months_since, count(*) AS customers
FROM a JOIN f ON f.c = a.c
GROUP BY f.cohort, a.m
"""
