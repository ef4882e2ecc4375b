"""Jobs that build on what an earlier run stored: history, changed orders, compaction, swaps cut short."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from lakeforge.lake import Lake
from lakeforge.plans import currency
from lakeforge.plans.customer_history import load_history
from lakeforge.plans.order_changes import refresh_fact
from lakeforge.plans.retail import reload_fact_month, source
from lakeforge.sinks import storage
from lakeforge.sinks import tables as sinks
from lakeforge.sinks.tables import append_rows, compact_table, read_table, save_table
from tests.conftest import assert_same_rows, duck, tables


def test_history_closes_and_opens_versions(spark):
    lake = Lake.scratch(spark, "test-history")

    def load(rows, day):
        load_history(lake, spark.createDataFrame(rows, "id_customer long, name string"), day)
        return sorted(map(tuple, lake.read("silver", "customer_history").collect()), key=str)

    load([(1, "Ana"), (2, None), (3, "Caio")], "2024-01-01")
    second = load([(1, "Ana B"), (2, None), (4, "Davi")], "2024-02-01")
    jan, feb = date(2024, 1, 1), date(2024, 2, 1)
    assert second == sorted([(1, "Ana", jan, feb, False), (1, "Ana B", feb, None, True), (2, None, jan, None, True),
                             (3, "Caio", jan, feb, False), (4, "Davi", feb, None, True)], key=str)
    assert load([(1, "Ana B"), (2, None), (4, "Davi")], "2024-02-01") == second
    corrected = load([(1, "Ana C"), (2, None), (4, "Davi")], "2024-02-01")
    assert {r for r in corrected if r[0] == 1} == {(1, "Ana", jan, feb, False), (1, "Ana C", feb, None, True)}
    assert not any(r[4] for r in load([], "2024-03-01"))


def test_fact_refresh_loads_only_changes(spark):
    tdir = tables("sf0.001")
    header, detail = source(spark, tdir, "order_header"), source(spark, tdir, "order_detail")
    lake = Lake.scratch(spark, "test-merge")
    refresh_fact(lake, header, detail, "2100-01-01 00:00:00", datetime(2024, 1, 1, 3))
    before = {r["id_sales_order_detail"]: r for r in lake.read("silver", "fact_orders").collect()}
    moved = before[min(before)]["id_sales_order"]
    changed = F.col("SalesOrderID") == moved
    header = header.withColumns({
        "ModifiedDate": F.when(changed, F.lit("2100-01-02").cast("timestamp_ntz")).otherwise(F.col("ModifiedDate")),
        "OrderDate": F.when(changed, F.lit("2099-12-31 10:00:00").cast("timestamp_ntz")).otherwise(F.col("OrderDate"))})
    refresh_fact(lake, header, detail, "2100-01-03 00:00:00", datetime(2024, 1, 2, 3))
    after = {r["id_sales_order_detail"]: r for r in lake.read("silver", "fact_orders").collect()}
    assert after.keys() == before.keys() and lake.read("silver", "fact_orders").count() == len(before)
    for line, row in after.items():
        if row["id_sales_order"] == moved:
            assert row["order_day"] == date(2099, 12, 31) and row["insert_date"] != before[line]["insert_date"]
        else:
            assert row == before[line]
    reload_fact_month(lake, header, detail, "2099-12")
    assert lake.read("silver", "fact_orders").count() == len(before)


def test_compaction_keeps_rows_and_later_appends(spark):
    lake = Lake.scratch(spark, "test-compact")
    path = lake.path("bronze", "small")
    save_table(spark.range(100).repartition(20), "bronze.small", path, comment="Numbers")
    assert compact_table(spark, "bronze.small", path)
    assert storage.data_files(spark, path)[0] == 1
    assert not compact_table(spark, "bronze.small", path)
    append_rows(spark.range(5), "bronze.small", path)
    assert spark.table("bronze.small").agg(F.count("*"), F.sum("id")).first() == (105, 4960)
    assert spark.catalog.getTable("bronze.small").description == "Numbers"


def test_reader_leaves_a_waiting_swap_to_the_writer(spark):
    lake = Lake.scratch(spark, "test-swap")
    path = lake.path("bronze", "t")
    save_table(spark.range(3), "bronze.t", path)
    waiting = lake.path("bronze", "_staging", "t-1")
    storage.rename(spark, path, waiting)
    assert read_table(spark, path).count() == 3
    assert storage.exists(spark, waiting) and not storage.exists(spark, path)
    save_table(spark.range(4), "bronze.t", path)
    assert read_table(spark, path).count() == 4


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_revisions_by_download(spark, scale):
    tdir = tables(scale)
    assert_same_rows(currency.query_revisions_by_download(spark, tdir), duck(tdir, currency.REVISIONS_BY_DOWNLOAD_SQL))


def test_compaction_writes_once_though_large_files_compress_better(spark, monkeypatch):
    path = Lake.scratch(spark, "test-compact-once").path("bronze", "alike")
    # Every small file holds the same thousand texts in one column, which a large file stores once.
    def text(c):
        return F.sha2(c.cast("string"), 256)

    rows = spark.range(24_000, numPartitions=24).select(text(F.col("id") % 1000).alias("a"), text(F.col("id")).alias("b"), text(-F.col("id")).alias("c"))
    save_table(rows, "bronze.alike", path)
    _, size = storage.data_files(spark, path)
    staged = []
    monkeypatch.setattr(sinks, "_sibling", lambda p, kind, made=sinks._sibling: staged.append(kind) or made(p, kind))
    assert compact_table(spark, "bronze.alike", path, file_bytes=size // 4)
    assert staged.count("staging") == 1 and read_table(spark, path).count() == 24_000
