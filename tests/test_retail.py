"""Retail star schema and reports against plain SQL over the same tables."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from lakeforge.plans import retail as R
from tests.conftest import assert_same_rows, duck, tables

NOW = datetime(2025, 1, 2, 12, 0, 0, 500000)
STAMP = datetime(2025, 1, 2, 9, 0, 0)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tdir(request):
    return tables(request.param)


def test_full_name(spark, tdir):
    assert_same_rows(R.query_customer_full_name(spark, tdir), duck(tdir, R.CUSTOMER_FULL_NAME_SQL))


def test_primary_address(spark, tdir):
    assert_same_rows(R.query_customer_primary_address(spark, tdir), duck(tdir, R.PRIMARY_ADDRESS_SQL))


def test_dim_customer_written_and_stamped(spark, tdir):
    df = R.query_dim_customer(spark, tdir, now=NOW)
    assert df.columns == R.DIM_CUSTOMER_ORDER
    assert {r[0] for r in df.select("insert_date").distinct().collect()} == {STAMP}
    assert_same_rows(df.drop("insert_date"), duck(tdir, R.DIM_CUSTOMER_WITHOUT_AUDIT_SQL))
    assert spark.table("silver.dim_customer").count() == df.count()


def test_dim_product_and_dropped_cover_all(spark, tdir):
    dim = R.query_dim_product(spark, tdir, now=NOW)
    assert_same_rows(dim.drop("insert_date"), duck(tdir, R.DIM_PRODUCT_WITHOUT_AUDIT_SQL))
    dropped = R.query_dropped_products(spark, tdir)
    assert_same_rows(dropped, duck(tdir, R.DROPPED_PRODUCTS_SQL))
    n = spark.read.parquet(f"{tdir}/retail_product.parquet").count()
    assert dim.count() + dropped.count() == n


def test_fact_orders_partitioned(spark, tdir):
    df = R.query_fact_orders(spark, tdir, now=NOW)
    assert df.columns == R.FACT_ORDER
    assert dict(df.dtypes)["order_date"] == "timestamp_ntz"
    assert_same_rows(df.drop("insert_date"), duck(tdir, R.FACT_ORDERS_WITHOUT_AUDIT_SQL))
    assert spark.table("silver.fact_orders").count() == df.count()


def test_gold_copies_restamp_only(spark, tdir):
    later = NOW + timedelta(hours=1)
    stamps = {STAMP + timedelta(hours=1)}
    gold = R.query_gold_dim_product(spark, tdir, now=NOW, gold_now=later)
    assert {r[0] for r in gold.select("insert_date").distinct().collect()} == stamps
    assert_same_rows(gold.drop("insert_date"), duck(tdir, R.DIM_PRODUCT_WITHOUT_AUDIT_SQL))
    gold = R.query_gold_dim_customer(spark, tdir, now=NOW, gold_now=later)
    assert {r[0] for r in gold.select("insert_date").distinct().collect()} == stamps
    assert gold.columns == R.DIM_CUSTOMER_ORDER
    assert_same_rows(gold.drop("insert_date"), duck(tdir, R.DIM_CUSTOMER_WITHOUT_AUDIT_SQL))
    fact = R.query_gold_fact_orders(spark, tdir, now=NOW, gold_now=later)
    assert {r[0] for r in fact.select("insert_date").distinct().collect()} == stamps
    assert_same_rows(fact.drop("insert_date"), duck(tdir, R.FACT_ORDERS_WITHOUT_AUDIT_SQL))


def test_month_reload_touches_only_that_month(spark):
    tdir = tables("sf0.01")
    df = R.query_fact_orders_month_reload(spark, tdir, month="2024-01", now=NOW)
    in_month = (F.col("order_date") >= "2024-01-01") & (F.col("order_date") < "2024-02-01")
    stamps_in = {r[0] for r in df.where(in_month).select("insert_date").distinct().collect()}
    stamps_out = {r[0] for r in df.where(~in_month).select("insert_date").distinct().collect()}
    assert stamps_in == {STAMP}
    assert STAMP not in stamps_out
    expected = duck(tdir, "SELECT id_sales_order, order_date, id_sales_order_detail, qty_order, id_product, total,"
                    f" total_due FROM ({R.FACT_ORDERS_WITHOUT_AUDIT_SQL})")
    assert_same_rows(df.drop("insert_date"), expected)


@pytest.mark.parametrize(
    "query, sql",
    [
        ("query_fact_orders_enriched", "FACT_ORDERS_ENRICHED_SQL"),
        ("query_products_bought_together", "PRODUCTS_BOUGHT_TOGETHER_SQL"),
        ("query_orphan_order_lines", "ORPHAN_ORDER_LINES_SQL"),
        ("query_customers_without_address", "CUSTOMERS_WITHOUT_ADDRESS_SQL"),
        ("query_customer_order_summary", "CUSTOMER_ORDER_SUMMARY_SQL"),
        ("query_order_month_totals", "ORDER_MONTH_TOTALS_SQL"),
        ("query_sales_by_category_month", "SALES_BY_CATEGORY_MONTH_SQL"),
        ("query_category_rollup", "CATEGORY_ROLLUP_SQL"),
        ("query_order_status_mix", "ORDER_STATUS_MIX_SQL"),
        ("query_category_margin", "CATEGORY_MARGIN_SQL"),
        ("query_customer_cohorts", "CUSTOMER_COHORTS_SQL"),
    ],
)
def test_reports(spark, tdir, query, sql):
    assert_same_rows(getattr(R, query)(spark, tdir), duck(tdir, getattr(R, sql)))


def test_order_value_quantiles_within_rank_error(spark, tdir):
    got = {r["order_month"]: r for r in R.query_order_value_quantiles(spark, tdir).collect()}
    values = duck(tdir, "SELECT strftime(OrderDate, '%Y-%m'), CAST(TotalDue AS DOUBLE) FROM order_header")
    by_month: dict[str, list[float]] = {}
    for m, v in values:
        by_month.setdefault(m, []).append(v)
    assert set(got) == set(by_month)
    for m, vs in by_month.items():
        vs.sort()
        n = len(vs)
        for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")]:
            v = got[m][name]
            assert v in vs
            lo = vs.index(v) + 1
            hi = n - vs[::-1].index(v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_category_rollup_handles_long_chains_cycles_and_missing_parents(spark):
    rows = [(1, None, "a"), (2, 1, "b"), (3, 2, "c"), (4, 3, "d"), (5, 4, "e"), (6, 5, "f"),
            (7, 8, "x"), (8, 7, "y"), (9, 99, "orphan"), (10, 9, "child of orphan")]
    cats = spark.createDataFrame(rows, "ProductCategoryID int, ParentProductCategoryID int, Name string")
    got = {r[0]: tuple(r[1:]) for r in R.category_rollup(cats).collect()}
    assert got[1] == (1, 0, "a")
    assert got[6] == (1, 5, "a > b > c > d > e > f")
    assert got[7] == (None, None, None) and got[8] == (None, None, None)
    assert got[9] == (None, None, None) and got[10] == (None, None, None)


def test_primary_address_ties_and_null_types(spark):
    bridge = spark.createDataFrame(
        [(1, 10, "b"), (1, 11, None), (1, 9, "a"), (2, 20, "a"), (2, 19, "a"), (3, 30, "B"), (3, 31, "a")],
        "CustomerID bigint, AddressID bigint, AddressType string",
    )
    got = {r[0]: (r[1], r[2]) for r in R.primary_address(bridge).collect()}
    assert got == {1: (11, None), 2: (19, "a"), 3: (30, "B")}
