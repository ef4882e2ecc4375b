"""Estimates of active customers against exact numbers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakeforge.lake import Lake
from lakeforge.plans import customer_activity as C
from tests.conftest import duck, tables


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_estimates_are_close(spark, sf):
    got = {(r.sale_date, r.period_days): r.approx_customers for r in C.query_active_customers(spark, tables(sf)).collect()}
    want = {(d, p): n for d, p, n in duck(tables(sf), C.ACTIVE_CUSTOMERS_SQL)}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - n) <= 0.05 * n for k, n in want.items())


def test_late_and_repeated_sales(spark):
    """Summaries built in three runs, some sales in two of them, answer any period like one run does."""
    sales = spark.read.parquet(f"{tables('sf0.001')}/vendas.parquet")
    parts = [F.col("id_pedido") % 3 != 0, F.col("id_pedido") % 3 != 1, F.col("gravado_em") > "2024-10-01"]
    lake = Lake.scratch(spark, "test-activity")
    for part in parts:
        C.add_sales(lake, sales.where(part))
    stored = lake.read("silver", "daily_customers")
    got, want = (C.active_customers(s, (5, 1, 10)).collect() for s in (stored, C.daily_summaries(sales)))
    exact = {(r[0], r[1]): r[2] for r in want}
    assert len(got) == len(exact)
    assert all(abs(r[2] - exact[r[0], r[1]]) <= 0.01 * r[2] for r in got)
    assert C.active_customers(C.daily_summaries(sales.limit(0))).count() == 0
    with pytest.raises(ValueError):
        C.active_customers(stored, (0,))
