"""Sales subject: landed sales records, their dimension snapshots and reports.

Source tables, by the names they carry in a table folder: ``vendas`` (one row
per landed sales record, with its landing file ``arquivo`` and landing time
``gravado_em``), ``clientes``, ``vendedores`` and ``produtos``.

The order number ``id_pedido`` is not a key: different records share it. A
sales *record* is the seven fields below; ``arquivo`` and ``gravado_em`` say
where and when it landed.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from lakeforge.functions.columns import ingestion_timestamp, iso_date, month_text
from lakeforge.lake import Lake, ensure_checkpoint_dir
from lakeforge.operators.graph import connected_components, star_edges
from lakeforge.operators.ranking import rank_desc
from lakeforge.operators.relational import role_suffix, top_k_per_group
from lakeforge.sinks.tables import save_table

RECORD = ["id_pedido", "id_cliente", "id_produto", "id_vendedor", "data_venda", "preco_unitario", "quantidade"]
RECORD_SCHEMA = T.StructType([
    T.StructField("id_pedido", T.LongType()),
    T.StructField("id_cliente", T.LongType()),
    T.StructField("id_produto", T.LongType()),
    T.StructField("id_vendedor", T.LongType()),
    T.StructField("data_venda", T.StringType()),
    T.StructField("preco_unitario", T.DoubleType()),
    T.StructField("quantidade", T.LongType()),
])
CUSTOMER_COLUMNS = ["id_cliente", "primeiro_nome", "ultimo_nome", "email", "endereco", "bairro", "cidade", "estado",
                    "pais", "cep", "numero_telefone"]
SELLER_COLUMNS = ["id_vendedor", "primeiro_nome", "ultimo_nome", "email", "endereco", "bairro", "cidade", "estado",
                  "pais", "numero_telefone", "data_admissao"]
PRODUCT_COLUMNS = ["id_produto", "nome_produto", "categoria_produto", "data_cadastro"]


def source(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def line_value() -> Column:
    """Unit price times quantity; NULL when either is NULL."""
    return F.col("preco_unitario") * F.col("quantidade")


def sale_date() -> Column:
    return iso_date("data_venda")


# ---------------------------------------------------------------- daily and per-customer totals


def daily_revenue(vendas: DataFrame) -> DataFrame:
    """Sales count, units and revenue per sale day; rows without a valid day are left out.

    Late rows count on their sale day, not their landing day.
    """
    return vendas.select(sale_date().alias("sale_date"), "quantidade", line_value().alias("v")).where(
        F.col("sale_date").isNotNull()
    ).groupBy("sale_date").agg(
        F.count(F.lit(1)).alias("n_sales"),
        F.sum("quantidade").alias("units"),
        F.coalesce(F.sum("v"), F.lit(0.0)).alias("revenue"),
    )


def customer_totals(vendas: DataFrame) -> DataFrame:
    """Per customer id: sales, units, revenue, first and last valid sale day.

    Customers missing from the snapshot are included; the aggregate is
    combined map-side, so a customer holding a large share of rows costs one
    partial row per task.
    """
    return vendas.where(F.col("id_cliente").isNotNull()).groupBy("id_cliente").agg(
        F.count(F.lit(1)).alias("n_sales"),
        F.sum("quantidade").alias("units"),
        F.sum(line_value()).alias("revenue"),
        F.min(sale_date()).alias("first_sale"),
        F.max(sale_date()).alias("last_sale"),
    )


def distinct_records(vendas: DataFrame) -> DataFrame:
    """One row per distinct record (NULLs equal) with its first landing time and copy count."""
    return vendas.groupBy(*RECORD).agg(
        F.min("gravado_em").alias("first_landed"), F.count(F.lit(1)).alias("n_copies")
    )


def repeated_order_numbers(vendas: DataFrame) -> DataFrame:
    """Order numbers carried by two or more distinct records."""
    per_record = vendas.groupBy(*RECORD).agg(F.count(F.lit(1)).alias("n"))
    return per_record.groupBy("id_pedido").agg(
        F.count(F.lit(1)).alias("n_records"), F.sum("n").alias("n_rows")
    ).where(F.col("n_records") >= 2)


def landing_day() -> Column:
    """The day in the ``vendas_YYYY-MM-DD`` folder part of ``arquivo``."""
    return F.try_to_date(F.regexp_extract("arquivo", r"vendas_([0-9]{4}-[0-9]{2}-[0-9]{2})", 1), "yyyy-MM-dd")


def late_arrivals(vendas: DataFrame) -> DataFrame:
    """Rows per landing day and days between sale and landing."""
    d = vendas.select(landing_day().alias("landing_day"), sale_date().alias("s")).where(F.col("s").isNotNull())
    return d.groupBy("landing_day", F.datediff("landing_day", "s").cast("int").alias("days_late")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )


def orphan_report(vendas: DataFrame, clientes: DataFrame, produtos: DataFrame, vendedores: DataFrame) -> DataFrame:
    """Ids on sales rows that match no row of their dimension snapshot.

    One scan of the sales: the three ids of each row are stacked into
    (dimension, id) pairs. They meet the dimensions' ids in one aggregate, so
    each task shuffles an id once, however many sales carry it.
    """
    sold = vendas.select(F.expr(
        "stack(3, 'cliente', id_cliente, 'produto', id_produto, 'vendedor', id_vendedor) AS (dimension, missing_id)"
    )).withColumn("sales", F.lit(1).cast("long"))
    pairs = sold
    for role, rows in (("cliente", clientes), ("produto", produtos), ("vendedor", vendedores)):
        pairs = pairs.unionByName(rows.select(
            F.lit(role).alias("dimension"), F.col(f"id_{role}").alias("missing_id"), F.lit(None).cast("long").alias("sales")))
    return pairs.where(F.col("missing_id").isNotNull()).groupBy("dimension", "missing_id").agg(
        F.count("sales").alias("n_sales"), F.count(F.lit(1)).alias("_rows")
    ).where(F.col("n_sales") == F.col("_rows")).drop("_rows")


# ---------------------------------------------------------------- validation

QUARANTINE_RULES = ("null_field", "bad_date", "bad_quantity", "bad_price")


def quarantine_reason() -> Column:
    """The first rule a record fails, or NULL for a good record."""
    any_null = F.lit(False)
    for c in RECORD:
        any_null = any_null | F.col(c).isNull()
    return (
        F.when(any_null, "null_field")
        .when(sale_date().isNull(), "bad_date")
        .when(F.col("quantidade") < 1, "bad_quantity")
        .when(~(F.col("preco_unitario") > 0), "bad_price")
    )


def split_quarantine(vendas: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with their reason); together they are every row."""
    tagged = vendas.withColumn("reason", quarantine_reason())
    clean = tagged.where(F.col("reason").isNull()).drop("reason")
    bad = tagged.where(F.col("reason").isNotNull()).select(*RECORD, "arquivo", "reason")
    return clean, bad


def quarantine_bad_rows(lake: Lake, vendas: DataFrame) -> None:
    """Write good records to ``bronze.vendas_clean`` and failed ones, with the reason,
    to ``bronze.vendas_quarantine``."""
    clean, bad = split_quarantine(vendas)
    save_table(clean, "bronze.vendas_clean", lake.path("bronze", "vendas_clean"))
    save_table(bad, "bronze.vendas_quarantine", lake.path("bronze", "vendas_quarantine"))


# ---------------------------------------------------------------- categories, rankings, top-k


def _outer_trim(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def product_categories(produtos: DataFrame) -> DataFrame:
    """One category per product id: trimmed, lower-cased, the smallest if rows disagree."""
    return produtos.groupBy("id_produto").agg(F.min(F.lower(_outer_trim(F.col("categoria_produto")))).alias("category"))


def revenue_by_category(vendas: DataFrame, produtos: DataFrame) -> DataFrame:
    """Rows, units and revenue per normalised product category (NULL is one group).

    Sales are reduced per product id before meeting the product table, so the
    join handles one row per product rather than one per sale.
    """
    per_product = vendas.groupBy("id_produto").agg(
        F.count(F.lit(1)).alias("n"), F.sum("quantidade").alias("u"), F.sum(line_value()).alias("r")
    )
    cats = product_categories(produtos)
    return per_product.join(cats, "id_produto", "left").groupBy("category").agg(
        F.sum("n").cast("bigint").alias("n_sales"),
        F.sum("u").cast("bigint").alias("units"),
        F.sum("r").alias("revenue"),
    )


def seller_monthly_ranking(vendas: DataFrame) -> DataFrame:
    """Sellers ranked by revenue within each month of sale (ties share a rank, gaps follow).

    The rank is computed by :func:`lakeforge.operators.ranking.rank_desc`, so a
    month with very many sellers is spread over many tasks.
    """
    rows = vendas.select(
        month_text(sale_date()).alias("month"), "id_vendedor", line_value().alias("v")
    ).where(F.col("month").isNotNull() & F.col("id_vendedor").isNotNull() & F.col("v").isNotNull())
    per_seller = rows.groupBy("month", "id_vendedor").agg(F.count(F.lit(1)).alias("n_sales"), F.sum("v").alias("revenue"))
    return rank_desc(per_seller, "month", "revenue").select("month", "id_vendedor", "n_sales", "revenue", "rank")


def seller_retention(vendas: DataFrame) -> DataFrame:
    """Per month of sale: active sellers, and how many of them sell again the next month.

    Active seller-months are reduced to distinct pairs first; retention is a
    join of each pair with the same seller's next month, so no group of sellers
    is gathered in one place. The latest month has no next month in the data
    and reports NULL retention.
    """
    active = vendas.select(
        F.trunc(sale_date(), "MM").alias("m"), "id_vendedor"
    ).where(F.col("m").isNotNull() & F.col("id_vendedor").isNotNull()).distinct()
    nxt = active.select(F.add_months("m", -1).alias("m"), "id_vendedor", F.lit(1).alias("again"))
    latest = active.agg(F.max("m")).first()[0]
    joined = active.join(nxt, ["m", "id_vendedor"], "left")
    return joined.groupBy("m").agg(
        F.count(F.lit(1)).alias("active_sellers"),
        F.count("again").alias("retained_sellers"),
    ).select(
        F.date_format("m", "yyyy-MM").alias("month"),
        "active_sellers",
        F.when(F.col("m") < F.lit(latest), F.col("retained_sellers")).cast("bigint").alias("retained_sellers"),
        F.when(F.col("m") < F.lit(latest), F.col("retained_sellers") / F.col("active_sellers")).alias("retention"),
    )


def top_products_per_day(vendas: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the most units on each sale day, ties by lower product id."""
    units = vendas.select(sale_date().alias("sale_date"), "id_produto", "quantidade").where(
        F.col("sale_date").isNotNull() & F.col("id_produto").isNotNull() & F.col("quantidade").isNotNull()
    ).groupBy("sale_date", "id_produto").agg(F.sum("quantidade").alias("units"))
    ranked = top_k_per_group(units, ["sale_date"], [F.col("units").desc(), F.col("id_produto").asc()], k)
    return ranked.select("sale_date", F.col("position").cast("int").alias("position"), "id_produto", "units")


# ---------------------------------------------------------------- approximate answers


def distinct_customers_approx(vendas: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per sale day (HyperLogLog++, relative error ~rsd)."""
    return vendas.select(sale_date().alias("sale_date"), "id_cliente").where(
        F.col("sale_date").isNotNull() & F.col("id_cliente").isNotNull()
    ).groupBy("sale_date").agg(F.approx_count_distinct("id_cliente", rsd).cast("double").alias("approx_customers"))


def line_value_quantiles_approx(vendas: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of line value per month of sale."""
    rows = vendas.select(month_text(sale_date()).alias("month"), line_value().alias("v")).where(
        F.col("month").isNotNull() & F.col("v").isNotNull()
    )
    q = F.percentile_approx("v", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("month").agg(q.alias("q")).select(
        "month", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def heavy_customers(vendas: DataFrame, share: float = 0.01) -> DataFrame:
    """Customer ids holding at least ``share`` of all sales rows, with their row counts.

    Counts are exact (a map-side combined aggregate), which is within any
    approximation allowance. The per-id counts are materialised once; the
    total is summed from them, so the sales are scanned once.
    """
    ensure_checkpoint_dir(vendas.sparkSession)
    counts = vendas.where(F.col("id_cliente").isNotNull()).groupBy("id_cliente").agg(
        F.count(F.lit(1)).cast("double").alias("approx_rows")
    ).checkpoint()
    total = counts.agg(F.sum("approx_rows")).first()[0] or 0.0
    return counts.where(F.col("approx_rows") >= F.lit(share * total))


def audit_sample(spark: SparkSession, path: str, fraction: float = 0.001, seed: int = 7) -> DataFrame:
    """A repeatable Bernoulli sample of the rows of a Parquet table.

    Each row is kept when a hash of (seed, row content, number of the copy) falls
    below ``fraction``. Copies of a row are numbered, so the sample depends on the
    rows alone, not on the files or tasks that hold them. They are numbered in sorted
    order, because few rows have copies: counting them first would hold a task's
    whole input in memory.
    """
    rows = spark.read.parquet(path)
    alike = Window.partitionBy(*rows.columns).orderBy(rows.columns[0])
    df = rows.withColumn("_copy", F.row_number().over(alike).cast("long"))
    h = F.xxhash64(F.lit(seed), *rows.columns, "_copy")
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
    return df.where(u < F.lit(fraction)).select(*rows.columns)


def customer_rfm(vendas: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Recency, frequency and monetary value per customer id, each scored 1-5.

    Recency is days from the customer's last sale to the latest sale day in
    the data (lower is better); frequency is the sales count; monetary the
    revenue. Scores are quintiles against cut points from ``percentile_approx``
    over all customers -- one small aggregate instead of a global sort.
    """
    ensure_checkpoint_dir(vendas.sparkSession)
    rows = vendas.select("id_cliente", sale_date().alias("d"), line_value().alias("v")).where(
        F.col("id_cliente").isNotNull() & F.col("d").isNotNull()
    )
    per_customer = rows.groupBy("id_cliente").agg(
        F.max("d").alias("last_sale"), F.count(F.lit(1)).alias("frequency"),
        F.coalesce(F.sum("v"), F.lit(0.0)).alias("monetary"),
    ).checkpoint()
    latest = per_customer.agg(F.max("last_sale")).first()[0]
    scored = per_customer.withColumn("recency", F.datediff(F.lit(latest).cast("date"), F.col("last_sale")))
    probs = [0.2, 0.4, 0.6, 0.8]
    cuts = scored.agg(*[F.percentile_approx(c, probs, accuracy).alias(c) for c in ("recency", "frequency", "monetary")]
                      ).first()

    def quintile(c: str, higher_is_better: bool) -> Column:
        bucket = F.lit(1)
        for cut in cuts[c] or []:
            bucket = bucket + F.when(F.col(c) > F.lit(cut), 1).otherwise(0)
        return (bucket if higher_is_better else F.lit(6) - bucket).cast("int")

    return scored.select(
        "id_cliente", "last_sale", "recency", "frequency", "monetary",
        quintile("recency", False).alias("r_score"),
        quintile("frequency", True).alias("f_score"),
        quintile("monetary", True).alias("m_score"),
    )


# ---------------------------------------------------------------- wide table and dimensions


def wide_sales(vendas: DataFrame, vendedores: DataFrame, produtos: DataFrame, clientes: DataFrame,
               now: datetime | None = None) -> DataFrame:
    """One row per sale with seller, product and customer attributes (31 columns).

    Left joins keep sales whose ids are NULL or unknown; a dimension id present
    k times repeats the sale k times. The join strategy is left to the planner:
    dimensions that turn out small at run time are broadcast by AQE, larger
    ones are shuffled, and a skewed customer id is split by AQE's skew handling.
    """
    return wide_from_views(
        vendas,
        role_suffix(vendedores.select(*SELLER_COLUMNS), "id_vendedor", "vendedor"),
        role_suffix(produtos.select(*PRODUCT_COLUMNS), "id_produto", "produto"),
        role_suffix(clientes.select(*CUSTOMER_COLUMNS), "id_cliente", "cliente"),
        now,
    )


def wide_from_views(vendas: DataFrame, seller: DataFrame, product: DataFrame, customer: DataFrame,
                    now: datetime | None = None) -> DataFrame:
    """The wide sales table from dimensions already renamed by :func:`role_suffix`.

    Customers, the dimension that outgrows a broadcast first, are joined first: the sales are then
    shuffled with their own few columns, before the attributes of sellers and products are attached.
    """
    sales = vendas.select(*RECORD, ingestion_timestamp(now).alias("dt_ingestion"))
    wide = (
        sales.join(customer, sales["id_cliente"] == customer["cliente_id"], "left")
        .join(product, sales["id_produto"] == product["produto_id"], "left")
        .join(seller, sales["id_vendedor"] == seller["vendedor_id"], "left")
    )
    keep = (
        RECORD + ["dt_ingestion"]
        + [c for c in seller.columns if c != "vendedor_id"]
        + [c for c in product.columns if c != "produto_id"]
        + [c for c in customer.columns if c != "cliente_id"]
    )
    return wide.select(*keep)


def nfc(c: str | Column) -> Column:
    """Unicode NFC form of each value (Arrow batches; Spark has no built-in for it).

    The function body imports what it needs, so executors run it without this
    package installed.
    """

    def compose(values):
        import unicodedata

        return values.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)

    return F.pandas_udf(compose, T.StringType())(c)


def _squeeze(c: Column) -> Column:
    return F.regexp_replace(_outer_trim(c), r"\s+", " ")


def normalize_contacts(clientes: DataFrame) -> DataFrame:
    """Composed, trimmed names and cities; trimmed lower-case emails; exact repeats removed.

    Applying it to its own output changes nothing.
    """
    cleaned = clientes.select(*CUSTOMER_COLUMNS).withColumns({
        "primeiro_nome": _squeeze(nfc("primeiro_nome")),
        "ultimo_nome": _squeeze(nfc("ultimo_nome")),
        "cidade": _squeeze(nfc("cidade")),
        "email": F.lower(_outer_trim(F.col("email"))),
    })
    return cleaned.distinct()


def duplicate_clusters(clientes: DataFrame) -> DataFrame:
    """Customer ids linked, directly or through chains, by a shared email or phone.

    Keys are the trimmed lower-case email and the digits of the phone; empty
    or NULL keys link nothing. Each key links its ids to the key's smallest id
    (a star, not all pairs), and connected components run as joins.
    """
    email = F.lower(_outer_trim(F.col("email")))
    phone = F.regexp_replace("numero_telefone", "[^0-9]", "")
    keys = clientes.select("id_cliente", F.concat(F.lit("e:"), email).alias("k")).where(email != "").unionByName(
        clientes.select("id_cliente", F.concat(F.lit("p:"), phone).alias("k")).where(phone != "")
    )
    comps = connected_components(star_edges(keys, "id_cliente", "k"))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comps.join(sizes, "component").where(F.col("cluster_size") >= 2).select(
        F.col("node").alias("id_cliente"), F.col("component").alias("cluster_id"), "cluster_size"
    )


def demand_forecast(vendas: DataFrame, produtos: DataFrame, history_days: int = 56, horizon_days: int = 7) -> DataFrame:
    """Next-week units per product from recent daily demand.

    The forecast is the mean daily units over the ``history_days`` days up to
    the latest sale day (days without sales count as zero) times
    ``horizon_days``. Products in the snapshot without recent sales forecast 0.
    """
    ensure_checkpoint_dir(vendas.sparkSession)
    daily = vendas.select(sale_date().alias("d"), "id_produto", "quantidade").where(
        F.col("d").isNotNull() & F.col("id_produto").isNotNull()
    ).groupBy("id_produto", "d").agg(F.sum("quantidade").alias("quantidade")).checkpoint()
    last_day = daily.agg(F.max("d")).first()[0]
    if last_day is None:
        return produtos.sparkSession.createDataFrame(
            [], "id_produto bigint, forecast_start date, forecast_end date, predicted_units double"
        )
    last = F.lit(last_day).cast("date")
    recent = daily.where(F.col("d") > F.date_sub(last, history_days))
    per_product = recent.groupBy("id_produto").agg(F.sum("quantidade").alias("units"))
    ids = produtos.select("id_produto").unionByName(per_product.select("id_produto")).distinct()
    return ids.join(per_product, "id_produto", "left").select(
        "id_produto",
        F.date_add(last, 1).alias("forecast_start"),
        F.date_add(last, horizon_days).alias("forecast_end"),
        (F.coalesce(F.col("units"), F.lit(0)) / F.lit(history_days) * horizon_days).alias("predicted_units"),
    )


# ---------------------------------------------------------------- queries over a table folder


def query_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales count, units and revenue per valid sale day."""
    return daily_revenue(source(spark, tables_dir, "vendas"))


def query_customer_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer id: sales, units, revenue, first and last sale day."""
    return customer_totals(source(spark, tables_dir, "vendas"))


def query_distinct_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct landed record with first landing time and copy count."""
    return distinct_records(source(spark, tables_dir, "vendas"))


def query_repeated_order_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order numbers shared by different records."""
    return repeated_order_numbers(source(spark, tables_dir, "vendas"))


def query_late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per landing day and days between sale and landing."""
    return late_arrivals(source(spark, tables_dir, "vendas"))


def query_orphan_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales ids without a row in their dimension snapshot, with row counts."""
    s = {n: source(spark, tables_dir, n) for n in ("vendas", "clientes", "produtos", "vendedores")}
    return orphan_report(s["vendas"], s["clientes"], s["produtos"], s["vendedores"])


def query_quarantine_bad_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the sales; write clean and quarantined rows; return the quarantined ones."""
    lake = Lake.scratch(spark, "sales")
    quarantine_bad_rows(lake, source(spark, tables_dir, "vendas"))
    return lake.read("bronze", "vendas_quarantine")


def query_revenue_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, units and revenue per normalised product category."""
    return revenue_by_category(source(spark, tables_dir, "vendas"), source(spark, tables_dir, "produtos"))


def query_seller_monthly_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sellers ranked by revenue within each month of sale."""
    return seller_monthly_ranking(source(spark, tables_dir, "vendas"))


def query_seller_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active sellers per month and the share of them selling again the next month."""
    return seller_retention(source(spark, tables_dir, "vendas"))


def query_top_products_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best-selling products by units on each sale day."""
    return top_products_per_day(source(spark, tables_dir, "vendas"))


def query_distinct_customers_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct customers per sale day."""
    return distinct_customers_approx(source(spark, tables_dir, "vendas"))


def query_line_value_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 of line value per month."""
    return line_value_quantiles_approx(source(spark, tables_dir, "vendas"))


def query_heavy_customers_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer ids holding at least one percent of all sales rows."""
    return heavy_customers(source(spark, tables_dir, "vendas"))


def query_audit_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A repeatable 0.1% Bernoulli sample of the landed sales rows."""
    return audit_sample(spark, f"{tables_dir.rstrip('/')}/vendas.parquet")


def query_customer_rfm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per customer with quintile scores."""
    return customer_rfm(source(spark, tables_dir, "vendas"))


def query_wide(spark: SparkSession, tables_dir: str, now: datetime | None = None) -> DataFrame:
    """The 31-column wide sales table."""
    s = {n: source(spark, tables_dir, n) for n in ("vendas", "vendedores", "produtos", "clientes")}
    return wide_sales(s["vendas"], s["vendedores"], s["produtos"], s["clientes"], now)


def query_role_suffix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer snapshot with role-suffixed column names."""
    return role_suffix(source(spark, tables_dir, "clientes").select(*CUSTOMER_COLUMNS), "id_cliente", "cliente")


def query_contact_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer snapshot with cleaned names, cities and emails, repeats removed."""
    return normalize_contacts(source(spark, tables_dir, "clientes"))


def query_duplicate_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer ids linked through shared emails or phones, with cluster id and size."""
    return duplicate_clusters(source(spark, tables_dir, "clientes"))


def query_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-week units forecast per product."""
    return demand_forecast(source(spark, tables_dir, "vendas"), source(spark, tables_dir, "produtos"))


# ---------------------------------------------------------------- expected results in plain SQL
# Plain SQL over the source tables, registered as views under their own names,
# stating what the queries above return. Used by the tests with DuckDB.

SALE_DATE_SQL = ("CASE WHEN regexp_full_match(data_venda, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
                 "THEN CAST(try_strptime(data_venda, '%Y-%m-%d') AS DATE) END")

DAILY_REVENUE_SQL = f"""
SELECT {SALE_DATE_SQL} AS sale_date, count(*) AS n_sales, sum(quantidade) AS units,
       coalesce(sum(preco_unitario * quantidade), 0) AS revenue
FROM vendas WHERE {SALE_DATE_SQL} IS NOT NULL GROUP BY 1
"""

CUSTOMER_TOTALS_SQL = f"""
SELECT id_cliente, count(*) AS n_sales, sum(quantidade) AS units, sum(preco_unitario * quantidade) AS revenue,
       min({SALE_DATE_SQL}) AS first_sale, max({SALE_DATE_SQL}) AS last_sale
FROM vendas WHERE id_cliente IS NOT NULL GROUP BY id_cliente
"""

DISTINCT_RECORDS_SQL = """
SELECT id_pedido, id_cliente, id_produto, id_vendedor, data_venda, preco_unitario, quantidade,
       min(gravado_em) AS first_landed, count(*) AS n_copies
FROM vendas GROUP BY ALL
"""

REPEATED_ORDER_NUMBERS_SQL = """
WITH r AS (SELECT id_pedido, id_cliente, id_produto, id_vendedor, data_venda, preco_unitario, quantidade,
                  count(*) AS n FROM vendas GROUP BY ALL)
SELECT id_pedido, count(*) AS n_records, sum(n) AS n_rows FROM r GROUP BY id_pedido HAVING count(*) >= 2
"""

LATE_ARRIVALS_SQL = f"""
SELECT CAST(regexp_extract(arquivo, 'vendas_([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1) AS DATE) AS landing_day,
       CAST(datediff('day', {SALE_DATE_SQL},
                     CAST(regexp_extract(arquivo, 'vendas_([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1) AS DATE)) AS INTEGER)
           AS days_late,
       count(*) AS n_rows
FROM vendas WHERE {SALE_DATE_SQL} IS NOT NULL GROUP BY 1, 2
"""

ORPHAN_REPORT_SQL = """
SELECT 'cliente' AS dimension, id_cliente AS missing_id, count(*) AS n_sales FROM vendas v
WHERE id_cliente IS NOT NULL AND NOT EXISTS (SELECT 1 FROM clientes c WHERE c.id_cliente = v.id_cliente) GROUP BY 2
UNION ALL
SELECT 'produto', id_produto, count(*) FROM vendas v
WHERE id_produto IS NOT NULL AND NOT EXISTS (SELECT 1 FROM produtos p WHERE p.id_produto = v.id_produto) GROUP BY 2
UNION ALL
SELECT 'vendedor', id_vendedor, count(*) FROM vendas v
WHERE id_vendedor IS NOT NULL AND NOT EXISTS (SELECT 1 FROM vendedores s WHERE s.id_vendedor = v.id_vendedor)
GROUP BY 2
"""

QUARANTINE_SQL = f"""
SELECT * FROM (
  SELECT id_pedido, id_cliente, id_produto, id_vendedor, data_venda, preco_unitario, quantidade, arquivo,
         CASE WHEN id_pedido IS NULL OR id_cliente IS NULL OR id_produto IS NULL OR id_vendedor IS NULL
                   OR data_venda IS NULL OR preco_unitario IS NULL OR quantidade IS NULL THEN 'null_field'
              WHEN {SALE_DATE_SQL} IS NULL THEN 'bad_date'
              WHEN quantidade < 1 THEN 'bad_quantity'
              WHEN NOT (preco_unitario > 0) THEN 'bad_price' END AS reason
  FROM vendas) t
WHERE reason IS NOT NULL
"""

REVENUE_BY_CATEGORY_SQL = r"""
WITH cat AS (SELECT id_produto, min(lower(regexp_replace(categoria_produto, '^\s+|\s+$', '', 'g'))) AS category
             FROM produtos GROUP BY id_produto)
SELECT c.category, count(*) AS n_sales, sum(v.quantidade) AS units, sum(v.preco_unitario * v.quantidade) AS revenue
FROM vendas v LEFT JOIN cat c ON c.id_produto = v.id_produto
GROUP BY c.category
"""

SELLER_MONTHLY_RANKING_SQL = f"""
WITH s AS (SELECT strftime({SALE_DATE_SQL}, '%Y-%m') AS month, id_vendedor, count(*) AS n_sales,
                  sum(preco_unitario * quantidade) AS revenue
           FROM vendas
           WHERE {SALE_DATE_SQL} IS NOT NULL AND id_vendedor IS NOT NULL AND preco_unitario IS NOT NULL
             AND quantidade IS NOT NULL
           GROUP BY 1, 2)
SELECT month, id_vendedor, n_sales, revenue,
       CAST(rank() OVER (PARTITION BY month ORDER BY revenue DESC) AS INTEGER) AS rank
FROM s
"""

TOP_PRODUCTS_PER_DAY_SQL = f"""
WITH u AS (SELECT {SALE_DATE_SQL} AS sale_date, id_produto, sum(quantidade) AS units FROM vendas
           WHERE {SALE_DATE_SQL} IS NOT NULL AND id_produto IS NOT NULL AND quantidade IS NOT NULL GROUP BY 1, 2),
     r AS (SELECT *, row_number() OVER (PARTITION BY sale_date ORDER BY units DESC, id_produto ASC) AS position FROM u)
SELECT sale_date, CAST(position AS INTEGER) AS position, id_produto, units FROM r WHERE position <= 10
"""

ROLE_SUFFIX_SQL = """
SELECT id_cliente AS cliente_id, primeiro_nome AS primeiro_nome_cliente, ultimo_nome AS ultimo_nome_cliente,
       email AS email_cliente, endereco AS endereco_cliente, bairro AS bairro_cliente, cidade AS cidade_cliente,
       estado AS estado_cliente, pais AS pais_cliente, cep AS cep_cliente, numero_telefone AS numero_telefone_cliente
FROM clientes
"""

WIDE_WITHOUT_INGESTION_SQL = """
SELECT v.id_pedido, v.id_cliente, v.id_produto, v.id_vendedor, v.data_venda, v.preco_unitario, v.quantidade,
       s.primeiro_nome AS primeiro_nome_vendedor, s.ultimo_nome AS ultimo_nome_vendedor, s.email AS email_vendedor,
       s.endereco AS endereco_vendedor, s.bairro AS bairro_vendedor, s.cidade AS cidade_vendedor,
       s.estado AS estado_vendedor, s.pais AS pais_vendedor, s.numero_telefone AS numero_telefone_vendedor,
       s.data_admissao AS data_admissao_vendedor,
       p.nome_produto, p.categoria_produto, p.data_cadastro AS data_cadastro_produto,
       c.primeiro_nome AS primeiro_nome_cliente, c.ultimo_nome AS ultimo_nome_cliente, c.email AS email_cliente,
       c.endereco AS endereco_cliente, c.bairro AS bairro_cliente, c.cidade AS cidade_cliente,
       c.estado AS estado_cliente, c.pais AS pais_cliente, c.cep AS cep_cliente,
       c.numero_telefone AS numero_telefone_cliente
FROM vendas v
LEFT JOIN vendedores s ON s.id_vendedor = v.id_vendedor
LEFT JOIN produtos p ON p.id_produto = v.id_produto
LEFT JOIN clientes c ON c.id_cliente = v.id_cliente
"""

CONTACT_NORMALIZE_SQL = r"""
SELECT DISTINCT id_cliente,
       regexp_replace(regexp_replace(nfc_normalize(primeiro_nome), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')
           AS primeiro_nome,
       regexp_replace(regexp_replace(nfc_normalize(ultimo_nome), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')
           AS ultimo_nome,
       lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email,
       endereco, bairro,
       regexp_replace(regexp_replace(nfc_normalize(cidade), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS cidade,
       estado, pais, cep, numero_telefone
FROM clientes
"""

DUPLICATE_CLUSTERS_SQL = r"""
WITH RECURSIVE keys AS (
    SELECT id_cliente AS id, 'e:' || lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS k FROM clientes
    WHERE lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) <> ''
    UNION
    SELECT id_cliente, 'p:' || regexp_replace(numero_telefone, '[^0-9]', '', 'g') FROM clientes
    WHERE regexp_replace(numero_telefone, '[^0-9]', '', 'g') <> ''),
  edges AS (SELECT DISTINCT a.id AS src, b.id AS dst FROM keys a JOIN keys b ON a.k = b.k AND a.id <> b.id),
  reach(id, other) AS (
    SELECT DISTINCT src, src FROM edges
    UNION
    SELECT r.id, e.dst FROM reach r JOIN edges e ON e.src = r.other),
  comp AS (SELECT id, min(other) AS cluster_id, count(DISTINCT other) AS cluster_size FROM reach GROUP BY id)
SELECT id AS id_cliente, cluster_id, cluster_size FROM comp WHERE cluster_size >= 2
"""

HEAVY_CUSTOMERS_SQL = """
WITH c AS (SELECT id_cliente, count(*) AS n FROM vendas WHERE id_cliente IS NOT NULL GROUP BY 1)
SELECT id_cliente, CAST(n AS DOUBLE) AS approx_rows FROM c WHERE n >= 0.01 * (SELECT sum(n) FROM c)
"""

SELLER_RETENTION_SQL = f"""
WITH a AS (SELECT DISTINCT date_trunc('month', {SALE_DATE_SQL}) AS m, id_vendedor FROM vendas
           WHERE {SALE_DATE_SQL} IS NOT NULL AND id_vendedor IS NOT NULL),
     latest AS (SELECT max(m) AS lm FROM a),
     r AS (SELECT a.m, count(*) AS active_sellers,
                  count(n.id_vendedor) AS retained FROM a
           LEFT JOIN a n ON n.id_vendedor = a.id_vendedor AND n.m = a.m + INTERVAL 1 MONTH
           GROUP BY a.m)
SELECT strftime(r.m, '%Y-%m') AS month, active_sellers,
       CASE WHEN r.m < (SELECT lm FROM latest) THEN retained END AS retained_sellers,
       CASE WHEN r.m < (SELECT lm FROM latest) THEN retained / active_sellers END AS retention
FROM r
"""
