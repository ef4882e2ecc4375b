"""Command line for the layer jobs: ``python -m lakeforge <job> [options]``.

The Spark session comes from the environment (``spark-submit`` or
``SparkSession.builder`` defaults), so cluster settings such as
``spark.checkpoint.dir`` are configured there, not here. Examples::

    python -m lakeforge retail-bronze --lake s3a://b/lake --jdbc-url jdbc:sqlserver://h;database=d \\
        --schema SalesLT --property user=svc --property password=... --key salesorderdetail=SalesOrderDetailID
    python -m lakeforge retail-silver --lake s3a://b/lake --tables s3a://b/exports/retail
    python -m lakeforge retail-gold --lake s3a://b/lake
    python -m lakeforge currency-land --url 'https://host/feed?$skip={skip}&$top={top}' \\
        --landing s3a://b/lake/landing/circulacao --day 2025-01-02
    python -m lakeforge currency-bronze --lake s3a://b/lake --landing s3a://b/lake/landing/circulacao
    python -m lakeforge currency-gold --lake s3a://b/lake --is-batch-append true
    python -m lakeforge sales-ingest --lake s3a://b/lake --landing s3a://b/lake/landing
    python -m lakeforge sales-refresh --lake s3a://b/lake --landing s3a://b/lake/landing
"""

from __future__ import annotations

import argparse
from datetime import date

from pyspark.sql import SparkSession

from lakeforge.lake import Lake


def _pairs(values: list[str]) -> dict[str, str]:
    out = {}
    for v in values or []:
        k, _, val = v.partition("=")
        out[k] = val
    return out


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="python -m lakeforge")
    sub = p.add_subparsers(dest="job", required=True)

    def job(name: str, help_text: str):
        s = sub.add_parser(name, help=help_text)
        s.add_argument("--lake", required=True, help="lake root folder")
        return s

    s = job("retail-bronze", "copy every base table of a source schema to bronze")
    s.add_argument("--jdbc-url", required=True)
    s.add_argument("--schema", required=True)
    s.add_argument("--property", action="append", help="connection option key=value (user, password, driver)")
    s.add_argument("--key", action="append", help="table=numeric key column, to read that table in slices")
    s.add_argument("--slices", type=int, default=8)
    s = job("retail-silver", "build dim_customer, dim_product and fact_orders")
    s.add_argument("--tables", help="folder of source table exports; without it, the lake's bronze copies")
    s.add_argument("--partition-by", default="order_date")
    job("retail-gold", "publish the silver dimensions and fact to gold")
    s = job("retail-reload-month", "rebuild one month (YYYY-MM) of the partitioned fact")
    s.add_argument("--tables", required=True)
    s.add_argument("--month", required=True)
    s = job("currency-land", "download the feed into the landing folder of a day")
    s.add_argument("--url", required=True)
    s.add_argument("--landing", required=True, help="dataset landing folder")
    s.add_argument("--day", default=date.today().isoformat())
    s.add_argument("--readers", type=int, default=4)
    s = job("currency-bronze", "refresh the bronze series from every landing")
    s.add_argument("--landing", required=True, help="dataset landing folder")
    s.add_argument("--as-of", default=date.today().isoformat())
    s.add_argument("--full", action="store_true", help="load the whole history instead of the window")
    s = job("currency-gold", "refresh or rebuild the gold series")
    s.add_argument("--is-batch-append", required=True, help="true/yes: window refresh; false/no: full rebuild")
    s.add_argument("--as-of", default=date.today().isoformat())
    s = job("sales-ingest", "stream newly landed sales files into bronze.vendas")
    s.add_argument("--landing", required=True, help="landing root holding vendas/")
    s = job("sales-dimensions", "load the landed dimension snapshots into bronze")
    s.add_argument("--landing", required=True)
    job("sales-gold", "copy the four bronze sales tables to gold")
    s = job("sales-refresh", "batch refresh from landing to a tagged wide gold table")
    s.add_argument("--landing", required=True)
    s = job("sales-land", "generate dimension snapshots and one day of sales into landing")
    s.add_argument("--day", default=date.today().isoformat())
    s.add_argument("--sales", type=int, default=20000)
    s.add_argument("--seed", type=int, default=1)

    args = p.parse_args(argv)
    spark = SparkSession.builder.appName(f"lakeforge {args.job}").getOrCreate()
    lake = Lake(spark, args.lake)

    from lakeforge.plans import currency, retail, sales_landing, sales_layers
    from lakeforge.streaming import sales as sales_stream

    if args.job == "retail-bronze":
        retail.snapshot_to_bronze(lake, args.jdbc_url, args.schema, _pairs(args.property), keys=_pairs(args.key),
                                  slices=args.slices).show(truncate=False)
    elif args.job == "retail-silver":
        tables = args.tables or lake
        retail.build_silver_dimensions(lake, tables)
        retail.build_silver_fact(lake, tables, partition_by=tuple(args.partition_by.split(",")))
    elif args.job == "retail-gold":
        for table in ("dim_customer", "dim_product", "fact_orders"):
            retail.publish_gold(lake, table)
    elif args.job == "retail-reload-month":
        retail.reload_fact_month(lake, retail.source(spark, args.tables, "order_header"),
                                 retail.source(spark, args.tables, "order_detail"), args.month)
    elif args.job == "currency-land":
        print(currency.land_feed(spark, args.url, args.landing, args.day, readers=args.readers))
    elif args.job == "currency-bronze":
        raw = spark.read.schema(currency.FEED_DDL).json(f"{args.landing.rstrip('/')}/*")
        if args.full:
            currency.rebuild_bronze(lake, raw)
        else:
            currency.refresh_bronze(lake, raw, args.as_of)
    elif args.job == "currency-gold":
        currency.load_gold(lake, args.is_batch_append, args.as_of)
    elif args.job == "sales-ingest":
        added = sales_stream.ingest_sales(lake, args.landing, lake.path("_meta", "vendas_schema"),
                                          lake.path("_checkpoints", "bronze_vendas"))
        print(f"{added} records appended to bronze.vendas")
    elif args.job == "sales-dimensions":
        sales_layers.load_bronze_dimensions(lake, args.landing).show(truncate=False)
    elif args.job == "sales-gold":
        sales_layers.publish_gold_tables(lake).show(truncate=False)
    elif args.job == "sales-refresh":
        sales_layers.layered_refresh(lake, args.landing)
    elif args.job == "sales-land":
        sizes = {"clientes": 70, "vendedores": 40, "produtos": 100}
        sales_landing.land_dimensions(lake, sizes, args.seed).show(truncate=False)
        print(sales_landing.land_day(lake, args.day, args.sales, args.seed))


if __name__ == "__main__":
    main()
