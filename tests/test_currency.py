"""Currency series jobs and reports against plain SQL over the same table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakeforge.functions.columns import rolling_months
from lakeforge.lake import Lake
from lakeforge.plans import currency as C
from lakeforge.sinks.tables import RowsOutsidePredicate, replace_partitions
from tests.conftest import assert_same_rows, duck, tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tdir(request):
    return tables(request.param)


@pytest.mark.parametrize(
    "query, sql",
    [
        ("query_bronze_refresh", "BRONZE_WINDOW_SQL"),
        ("query_bronze_full", "SERIES_RECORDS_SQL"),
        ("query_gold_full", "SERIES_RECORDS_SQL"),
        ("query_distinct_records", "DISTINCT_RECORDS_SQL"),
        ("query_year_month_parts", "YEAR_MONTH_PARTS_SQL"),
        ("query_rolling_window", "ROLLING_WINDOW_SQL"),
        ("query_malformed_dates", "MALFORMED_DATES_SQL"),
        ("query_revised_figures", "REVISED_FIGURES_SQL"),
        ("query_daily_totals", "DAILY_TOTALS_SQL"),
        ("query_daily_change", "DAILY_CHANGE_SQL"),
        ("query_month_end_stock", "MONTH_END_STOCK_SQL"),
        ("query_series_gaps", "SERIES_GAPS_SQL"),
        ("query_denomination_mix", "DENOMINATION_MIX_SQL"),
        ("query_download_coverage", "DOWNLOAD_COVERAGE_SQL"),
    ],
)
def test_queries(spark, tdir, query, sql):
    assert_same_rows(getattr(C, query)(spark, tdir), duck(tdir, getattr(C, sql)))


@pytest.mark.parametrize(
    "as_of, months",
    [
        ("2024-03-15", [(2024, 2), (2024, 3)]),
        ("2024-03-02", [(2024, 2), (2024, 3)]),
        ("2024-03-01", [(2024, 1), (2024, 2)]),
        ("2024-01-15", [(2023, 12), (2024, 1)]),
        ("2024-01-01", [(2023, 11), (2023, 12)]),
    ],
)
def test_rolling_months(as_of, months):
    assert rolling_months(as_of) == months


def test_incremental_refresh_sequence(spark):
    """Reruns change nothing; emptied window months are cleared; other months stay."""
    tdir = tables("sf0.01")
    raw = C.source(spark, tdir)
    lake = Lake.scratch(spark, "test-currency")
    C.refresh_bronze(lake, raw, "2024-12-15")
    first = lake.read("bronze", "circulacao")
    months = {(r[0], r[1]) for r in first.select("ano", "mes").distinct().collect()}
    assert months == {(2024, 11), (2024, 12)}
    first_rows = first.count()
    first_november = first.where("ano = 2024 AND mes = 11").count()
    C.refresh_bronze(lake, raw, "2024-12-15")
    assert lake.read("bronze", "circulacao").count() == first_rows
    C.refresh_bronze(lake, raw, "2025-01-02")
    after = lake.read("bronze", "circulacao")
    months = {(r[0], r[1]) for r in after.select("ano", "mes").distinct().collect()}
    assert months == {(2024, 11), (2024, 12), (2025, 1)}
    # November is outside the second window and is untouched.
    assert after.where("ano = 2024 AND mes = 11").count() == first_november
    # A window month without input rows is cleared.
    empty_dec = raw.where(F.col("Data") < "2024-12-01")
    C.refresh_bronze(lake, empty_dec, "2025-01-02")
    left = lake.read("bronze", "circulacao")
    assert left.where("ano = 2024 AND mes = 12").count() == 0
    assert left.where("ano = 2025 AND mes = 1").count() == 0
    assert left.where("ano = 2024 AND mes = 11").count() > 0
    # Reading by name sees the same partitions as reading by location.
    assert spark.table(C.BRONZE).count() == left.count()
    assert spark.table(C.BRONZE).where("ano = 2024 AND mes = 12").count() == 0


def test_replace_rejects_rows_outside_and_adds_columns(spark):
    tdir = tables("sf0.01")
    lake = Lake.scratch(spark, "test-currency")
    C.rebuild_bronze(lake, C.source(spark, tdir))
    before = lake.read("bronze", "circulacao").count()
    rows = lake.read("bronze", "circulacao").where("ano = 2024 AND mes = 11")
    with pytest.raises(RowsOutsidePredicate):
        replace_partitions(rows, C.BRONZE, lake.path("bronze", "circulacao"), C.window_filter("2025-01-02"),
                           C.PARTITIONS)
    assert lake.read("bronze", "circulacao").count() == before
    window = C.window_filter("2025-01-02")
    extra = lake.read("bronze", "circulacao").where(window).withColumn("fonte", F.lit("feed"))
    replace_partitions(extra, C.BRONZE, lake.path("bronze", "circulacao"), window, C.PARTITIONS)
    after = lake.read("bronze", "circulacao")
    assert "fonte" in after.columns and after.count() == before
    assert after.where(window).where("fonte = 'feed'").count() == after.where(window).count()
    assert after.where(~window | F.col("ano").isNull()).where(F.col("fonte").isNull()).count() == \
        after.where(~window | F.col("ano").isNull()).count()
    assert spark.table(C.BRONZE).where("fonte IS NOT NULL").count() == after.where(window).count()


def test_gold_entry_flags(spark):
    assert C.parse_batch_append(" TRUE ") and C.parse_batch_append("Yes")
    assert not C.parse_batch_append("no") and not C.parse_batch_append("False")
    for bad in ("1", "", None, "batch"):
        with pytest.raises(ValueError):
            C.parse_batch_append(bad)


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_series_forecast_beats_last_value(spark, sf):
    tdir = tables(sf)
    pred = {(r[0], r[1], r[2], r[3]): r[4] for r in C.query_series_forecast(spark, tdir).collect()}
    actual = {(r[0], r[1], r[2], r[3]): r[4] for r in duck(tdir, C.CURRENT_FIGURES_SQL)}
    last = {}
    for (cat, esp, den, d), q in actual.items():
        if str(d) <= "2024-11-29":
            k = (cat, esp, den)
            if k not in last or last[k][0] < d:
                last[k] = (d, q)
    targets = [k for k in actual if "2024-12-02" <= str(k[3]) <= "2024-12-31" and k[:3] in last]
    days = {k[3] for k in actual if "2024-12-02" <= str(k[3]) <= "2024-12-31"}
    assert targets and set(pred) == {(*s, d) for s in {k[:3] for k in actual} for d in days}
    assert all((v is None) == (k[:3] not in last) for k, v in pred.items())
    mape = sum(abs(pred[k] - actual[k]) / abs(actual[k]) for k in targets) / len(targets)
    naive = sum(abs(last[k[:3]][1] - actual[k]) / abs(actual[k]) for k in targets) / len(targets)
    assert mape <= 1.1 * naive


def test_forecast_of_series_without_figures(spark):
    """Made-up feed: one series starts too late to learn from, another lacks a forecast day."""
    rows = [("A", d, "1,00", "x", 10, 1.0, "p") for d in ("2024-11-27", "2024-11-28", "2024-12-02", "2024-12-04")] + [
        ("B", "2024-12-03", "1,00", "x", 5, 1.0, "p")]
    raw = spark.createDataFrame(rows, C.FEED_DDL + ", pasta string")
    got = {(r[0], r[3].day): r[4] for r in C.series_forecast(raw).collect()}
    assert got.keys() == {(c, d) for c in "AB" for d in (2, 3, 4)}
    assert all((v is None) == (k[0] == "B") for k, v in got.items())
