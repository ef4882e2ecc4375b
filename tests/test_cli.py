"""The command line runs the layer jobs end to end."""

from __future__ import annotations

from lakeforge.__main__ import main
from lakeforge.lake import Lake
from tests.conftest import tables


def test_retail_and_sales_jobs(spark):
    lake = Lake.scratch(spark, "test-cli")
    tdir = tables("sf0.001")
    main(["retail-silver", "--lake", lake.root, "--tables", tdir])
    main(["retail-gold", "--lake", lake.root])
    n = spark.read.parquet(f"{tdir}/retail_customer.parquet").count()
    assert lake.read("gold", "dim_customer").count() == n
    main(["sales-land", "--lake", lake.root, "--day", "2024-05-01", "--sales", "300"])
    main(["sales-ingest", "--lake", lake.root, "--landing", lake.path("landing")])
    main(["sales-ingest", "--lake", lake.root, "--landing", lake.path("landing")])
    assert lake.read("bronze", "vendas").count() == 300
    main(["sales-refresh", "--lake", lake.root, "--landing", lake.path("landing")])
    assert lake.read("gold", "gold_vendas").count() == 300
