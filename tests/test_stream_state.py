"""Streams that keep state: order lines waiting for headers, and spells that late sales extend or join."""

from __future__ import annotations

import json
import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from lakeforge.lake import Lake
from lakeforge.plans.retail import DETAIL_COLUMNS, HEADER_COLUMNS
from lakeforge.streaming.customer_spells import current_spells, stream_customer_spells
from lakeforge.streaming.retail import STREAMED_FACT, stream_fact_orders


def _arrive(spark, folder, columns, rows):
    """Made-up rows of (day, key, line): all other columns are NULL."""
    given = spark.createDataFrame(rows, "day string, SalesOrderID int, SalesOrderDetailID int")
    typed = given.select(*[F.col(c) if c in given.columns else F.lit(None).cast("int").alias(c) for c, _ in columns],
                         F.col("day").cast("date").alias("day"))
    typed.coalesce(1).write.mode("append").partitionBy("day").parquet(folder)
    return typed.drop("day").schema


def test_lines_meet_headers_in_either_order_across_runs(spark):
    lake = Lake.scratch(spark, "test-order-streams")
    headers, lines = lake.path("landing", "headers"), lake.path("landing", "lines")

    def run(header_rows, line_rows):
        h = _arrive(spark, headers, HEADER_COLUMNS, header_rows)
        d = _arrive(spark, lines, DETAIL_COLUMNS, line_rows)
        stream_fact_orders(lake, headers, lines, h, d, lake.path("_checkpoints", "fact"))
        return sorted(r[0] for r in spark.table(STREAMED_FACT).select("id_sales_order_detail").collect())

    # Order 1 waits for its lines, line 21 waits for order 2, line 91 has no order, order 5 has no line.
    assert run([("2024-01-04", 1, None), ("2024-01-04", 5, None)],
               [("2024-01-01", 1, 11), ("2024-01-04", 2, 21), ("2024-01-04", 9, 91), ("2024-01-04", None, 92)]) == [11]
    assert run([("2024-01-07", 2, None)], [("2024-01-07", 1, 12), ("2024-01-07", 2, 22)]) == [11, 12, 21, 22]
    assert run([("2024-02-01", 3, None)], [("2024-02-01", 3, 31)]) == [11, 12, 21, 22, 31]


def test_late_sales_join_spells_and_a_repeated_batch_counts_once(spark):
    lake = Lake.scratch(spark, "test-spells")
    landing, schema, checkpoint = lake.path("landing"), lake.path("_meta", "s"), lake.path("_checkpoints", "s")
    folder = os.path.join(landing.removeprefix("file:"), "vendas", "vendas_2024-03-01")
    os.makedirs(folder)

    def run(name, *sales):
        with open(os.path.join(folder, name), "w", encoding="utf-8") as out:  # made-up sales
            out.writelines(json.dumps({"id_cliente": c, "data_venda": d, "preco_unitario": 2.0, "quantidade": q}) + "\n"
                           for c, d, q in sales)
        stream_customer_spells(lake, landing, schema, checkpoint)
        return sorted(tuple(r) for r in current_spells(lake).collect())

    two = (2, date(2024, 1, 1), date(2024, 1, 1), 1, 1, 0.0)
    first = run("a.json", (1, "2024-01-01", 1), (1, "2024-01-15", 1), (1, "2024-01-15", 1), (2, "2024-01-01", None),
                (None, "2024-01-01", 1), (1, "2024-1-02", 1), (1, "2024-02-30", 1), (1, None, 1))
    assert first == [(1, date(2024, 1, 1), date(2024, 1, 1), 1, 1, 2.0), (1, date(2024, 1, 15), date(2024, 1, 15), 1, 2, 4.0), two]
    joined = [(1, date(2024, 1, 1), date(2024, 1, 15), 3, 4, 8.0), two]
    assert run("b.json", (1, "2024-01-08", 1)) == joined
    # As if the run was lost after storing its batch: without its commit, the batch is handed over again.
    for commit in ("1", ".1.crc"):
        os.remove(os.path.join(checkpoint.removeprefix("file:"), "commits", commit))
    stream_customer_spells(lake, landing, schema, checkpoint)
    assert sorted(tuple(r) for r in current_spells(lake).collect()) == joined
    assert run("c.json", (None, "2024-01-08", 1)) == joined
