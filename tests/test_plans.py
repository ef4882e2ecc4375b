"""Physical plans: pruning, pushdown, partial aggregation, no Python in the hot paths."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from lakeforge.lake import Lake
from lakeforge.operators.relational import unseen_rows
from lakeforge.plans import currency as C
from lakeforge.plans import retail as R
from lakeforge.plans import sales as S
from tests.conftest import tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_window_refresh_prunes_partitions(spark):
    lake = Lake.scratch(spark, "test-plans")
    C.rebuild_bronze(lake, C.source(spark, tables("sf0.01")))
    p = plan(lake.read("bronze", "circulacao").where(C.window_filter("2025-01-02")))
    assert "PartitionFilters" in p and "ano" in p.split("PartitionFilters")[1].splitlines()[0]


def test_reports_read_only_needed_columns_and_push_filters(spark):
    p = plan(S.query_top_products_per_day(spark, tables("sf0.01")))
    read_schema = [line for line in p.splitlines() if line.startswith("ReadSchema")][0]
    assert "id_cliente" not in read_schema and "arquivo" not in read_schema
    assert "PushedFilters: [IsNotNull(id_produto), IsNotNull(quantidade)]" in p
    assert "WindowGroupLimit" in p


def test_aggregates_combine_before_the_shuffle(spark):
    p = plan(R.query_customer_primary_address(spark, tables("sf0.01")))
    exchange = p.index("Exchange")
    assert "SortAggregate" in p[:exchange] or "HashAggregate" in p[:exchange]
    p = plan(S.query_customer_totals(spark, tables("sf0.01")))
    assert p.index("HashAggregate") < p.index("Exchange")


def test_no_python_in_hot_paths(spark):
    d = tables("sf0.01")
    for df in (S.query_daily_revenue(spark, d), S.query_wide(spark, d), C.query_daily_totals(spark, d),
               R.fact_orders(R.source(spark, d, "order_header"), R.source(spark, d, "order_detail"))):
        p = plan(df)
        assert not any(node in p for node in PYTHON_NODES)


def test_no_join_is_forced_to_broadcast(spark):
    d = tables("sf0.01")
    for df in (S.query_wide(spark, d), R.query_fact_orders_enriched(spark, d)):
        assert "broadcast" not in str(df._jdf.queryExecution().logical()).lower()


def test_wide_sales_meet_customers_before_they_widen(spark):
    def rows(columns):
        return spark.range(3).select(*[F.col("id").alias(c) for c in columns])

    wide = S.wide_sales(rows(S.RECORD), rows(S.SELLER_COLUMNS), rows(S.PRODUCT_COLUMNS), rows(S.CUSTOMER_COLUMNS))
    joins = [line for line in wide._jdf.queryExecution().analyzed().toString().splitlines() if "Join LeftOuter" in line]
    assert len(joins) == 3 and "cliente_id" in joins[-1]  # the innermost join stands last
    assert wide.where("primeiro_nome_cliente = id_cliente AND nome_produto = id_produto").count() == 3


def test_orphans_are_counted_before_the_shuffle(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        p = plan(S.query_orphan_report(spark, tables("sf0.01")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "Join" not in p and p.index("HashAggregate") < p.index("Exchange")


def test_audit_sample_holds_no_rows_to_count_copies(spark):
    assert "Aggregate" not in plan(S.query_audit_sample(spark, tables("sf0.01")))


def test_stored_rows_are_not_broadcast_to_find_unseen_ones(spark):
    new = spark.createDataFrame([(1, None), (1, None), (2, "b"), (3, None), (3, None), (None, None)], "k int, t string")
    stored = spark.createDataFrame([(1, None), (2, "a"), (4, "d"), (4, "d")], "k int, t string")
    unseen = unseen_rows(new, stored, ["k", "t"])
    assert "Join" not in plan(unseen)
    assert {tuple(r) for r in unseen.collect()} == {(2, "b"), (3, None), (None, None)} and unseen.count() == 3
