"""Column functions and join edge cases on small hand-written rows."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from lakeforge.functions.columns import audit_timestamp, full_name, iso_date, year_month_parts
from lakeforge.plans import retail as R
from lakeforge.plans import sales as S


def test_full_name_skips_nulls_not_empty_strings(spark):
    df = spark.createDataFrame([("a", None, "b"), ("a", "", "b"), (None, None, None)], "f string, m string, l string")
    assert [r[0] for r in df.select(full_name("f", "m", "l")).collect()] == ["a b", "a  b", ""]


def test_audit_timestamp_shifts_three_hours_and_cuts_seconds(spark):
    got = spark.range(1).select(audit_timestamp(datetime(2024, 1, 1, 1, 2, 3, 900000))).first()[0]
    assert got == datetime(2023, 12, 31, 22, 2, 3)


@pytest.mark.parametrize("text, expected", [
    ("2024-02-29", date(2024, 2, 29)), ("2023-02-29", None), ("29/02/2024", None), ("", None),
    ("2024-01-01 10:00:00", None), ("2024-1-5", None), (None, None),
])
def test_iso_date_is_strict_and_never_raises(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    row = df.select(iso_date("t"), *year_month_parts("t")).first()
    assert row[0] == expected
    assert (row[1], row[2]) == ((expected.year, expected.month) if expected else (None, None))


def test_dimension_joins_drop_and_keep_as_documented(spark):
    product = spark.createDataFrame(
        [(1, "p1", 10), (2, "p2", None), (3, "p3", 99)],
        "ProductID bigint, Name string, ProductCategoryID int",
    ).withColumns({c: F.lit(None).cast(t) for c, t in [
        ("ProductNumber", "string"), ("Color", "string"), ("StandardCost", "decimal(19,4)"),
        ("ListPrice", "decimal(19,4)"), ("Size", "string"), ("Weight", "decimal(8,2)"), ("ProductModelID", "int"),
        ("SellStartDate", "timestamp_ntz"), ("SellEndDate", "timestamp_ntz"), ("DiscontinuedDate", "timestamp_ntz")]})
    category = spark.createDataFrame([(10, "c10")], "ProductCategoryID int, Name string")
    assert [r["id_product"] for r in R.dim_product(product, category).collect()] == [1]
    header = spark.createDataFrame([(1,), (2,)], "SalesOrderID bigint")
    detail = spark.createDataFrame([(1, 11), (3, 31)], "SalesOrderID bigint, SalesOrderDetailID bigint")
    kinds = {(r[0], r[1]) for r in R.orphan_order_lines(header, detail).collect()}
    assert kinds == {("line_without_header", 3), ("header_without_lines", 2)}


def test_wide_sales_keeps_unknown_ids_and_repeats_duplicate_keys(spark):
    cols = ", ".join(f"{c} {'bigint' if c.startswith('id_') or c == 'quantidade' else 'double' if c == 'preco_unitario' else 'string'}"
                     for c in S.RECORD)
    vendas = spark.createDataFrame([(1, 7, 1, 1, "2024-01-01", 1.0, 1), (2, None, 1, 1, "2024-01-01", 1.0, 1)], cols)
    clientes = spark.createDataFrame([(9,) + (None,) * 10], ", ".join(
        f"{c} {'bigint' if c == 'id_cliente' else 'string'}" for c in S.CUSTOMER_COLUMNS))
    vendedores = spark.createDataFrame([(1,) + ("x",) * 10, (1,) + ("y",) * 10], ", ".join(
        f"{c} {'bigint' if c == 'id_vendedor' else 'string'}" for c in S.SELLER_COLUMNS))
    produtos = spark.createDataFrame([(1, "n", "c", "2020-01-01")], ", ".join(
        f"{c} {'bigint' if c == 'id_produto' else 'string'}" for c in S.PRODUCT_COLUMNS))
    wide = S.wide_sales(vendas, vendedores, produtos, clientes)
    assert wide.count() == 4
    assert wide.where(F.col("primeiro_nome_cliente").isNotNull()).count() == 0
