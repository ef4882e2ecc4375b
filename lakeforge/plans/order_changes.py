"""Keep the order-line fact up to date from the orders and lines that changed in the source."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.lake import Lake, ensure_checkpoint_dir
from lakeforge.plans.retail import build_silver_fact, fact_orders, with_order_day
from lakeforge.sinks import storage
from lakeforge.sinks.tables import read_table, replace_partitions, table_meta

LINE = "id_sales_order_detail"


def changed_lines(header: DataFrame, detail: DataFrame, since: str, now: datetime | None = None) -> DataFrame:
    """Fact rows whose line or order was modified at or after ``since``."""
    recent = F.col("ModifiedDate") >= F.lit(since).cast("timestamp_ntz")
    of_lines = fact_orders(header, detail.where(recent), now)
    of_orders = fact_orders(header.where(recent), detail.where(~F.coalesce(recent, F.lit(False))), now)
    return of_lines.unionByName(of_orders)


def merge_changes(lake: Lake, header: DataFrame, detail: DataFrame, since: str, now: datetime | None = None) -> None:
    """Update or add the changed lines in ``silver.fact_orders``, which is partitioned by ``order_day``.

    Only the days that hold a changed line, before or after the change, are written again;
    their other lines keep every value.
    """
    ensure_checkpoint_dir(lake.spark)
    path = lake.path("silver", "fact_orders")
    changed = with_order_day(changed_lines(header, detail, since, now)).checkpoint()
    stored = read_table(lake.spark, path)
    touched = changed.select("order_day").union(stored.join(changed.select(LINE), LINE, "left_semi").select("order_day"))
    days = [r[0] for r in touched.distinct().collect()]
    if days:
        chosen = F.col("order_day").isin(days)
        rows = stored.where(chosen).join(changed.select(LINE), LINE, "left_anti").select(*stored.columns).unionByName(changed)
        replace_partitions(rows, "silver.fact_orders", path, chosen, ["order_day"])


def refresh_fact(lake: Lake, header: DataFrame, detail: DataFrame, until: str, now: datetime | None = None) -> None:
    """Load the changes since the last refresh, or everything the first time.

    ``until`` is the moment up to which the source's changes are complete. It is remembered
    beside the table once they are stored; a run cut short before that loads them again.
    """
    mark = lake.path("silver", "_loaded_until", "fact_orders.txt")
    since = storage.read_text(lake.spark, mark)
    if since is None or table_meta(lake.spark, lake.path("silver", "fact_orders")) is None:
        build_silver_fact(lake, {"order_header": header, "order_detail": detail}.__getitem__, now, ("order_day",))
    else:
        merge_changes(lake, header, detail, since, now)
    storage.write_text(lake.spark, mark, until)
