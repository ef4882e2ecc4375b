"""lakeforge: layered data-lake jobs on Spark.

Data moves through four layers -- landing (raw files), bronze (raw tables),
silver (modelled tables) and gold (published tables) -- in three subject
areas:

* retail: a relational database snapshot modelled into a star schema
  (customer and product dimensions, an order-line fact);
* currency: a paged money-in-circulation feed kept as a deduplicated daily
  series, refreshed over a rolling two-month window;
* sales: landed JSON sales files ingested incrementally, with dimension
  snapshots and a wide sales table.

Every job is a DataFrame/SQL plan; writes go through
:mod:`lakeforge.sinks.tables`, which gives Parquet tables staged overwrites,
partition-scoped replacement and schema growth.
"""

from lakeforge.lake import Lake

__all__ = ["Lake"]
