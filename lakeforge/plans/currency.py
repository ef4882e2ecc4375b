"""Currency subject: the money-in-circulation feed as a daily series.

Every download of the feed repeats its whole history, so the landing area
holds many copies of each record. Bronze keeps one row per distinct record
(a figure revised between downloads stays as two rows), with integer year
and month; gold publishes bronze. Both are partitioned by ``ano`` and ``mes``
and are refreshed over a rolling two-month window, or rebuilt in full.

Source table, by the name it carries in a table folder: ``circulacao``, one
row per record of one download, with the download's landing folder ``pasta``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakeforge.functions.columns import in_months, iso_date, rolling_months, window_bounds, year_month_parts
from lakeforge.lake import Lake
from lakeforge.sinks.files import append_json_dated
from lakeforge.sinks.tables import replace_partitions, save_table, table_meta
from lakeforge.sources.files import read_json_glob
from lakeforge.sources.paged_feed import read_paged_feed

FEED_FIELDS = ["Categoria", "Data", "Denominacao", "Especie", "Quantidade", "Valor"]
SERIES_COLUMNS = ["categoria", "data", "denominacao", "especie", "qtd", "vlr", "ano", "mes"]
SERIES_KEY = ["Categoria", "Especie", "Denominacao"]
PARTITIONS = ["ano", "mes"]
DEFAULT_AS_OF = "2025-01-02"
BRONZE = "bronze.circulacao"
GOLD = "gold.circulacao"


def source(spark: SparkSession, tables_dir: str, name: str = "circulacao") -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


# ---------------------------------------------------------------- records


def series_records(raw: DataFrame) -> DataFrame:
    """Renamed records with year and month, one row per distinct record (NULLs equal).

    The landing folder is not part of the record, so repeated downloads
    collapse; a revised figure is a different record and stays.
    """
    ano, mes = year_month_parts("Data")
    return raw.select(
        F.col("Categoria").alias("categoria"),
        F.col("Data").alias("data"),
        F.col("Denominacao").alias("denominacao"),
        F.col("Especie").alias("especie"),
        F.col("Quantidade").alias("qtd"),
        F.col("Valor").alias("vlr"),
        ano.alias("ano"),
        mes.alias("mes"),
    ).dropDuplicates()


def distinct_feed_records(raw: DataFrame) -> DataFrame:
    """One row per distinct six-field feed record, text compared exactly."""
    return raw.select(*FEED_FIELDS).dropDuplicates()


def year_month_of_dates(raw: DataFrame) -> DataFrame:
    """Each distinct date text with its integer year and month (NULL when not ISO)."""
    ano, mes = year_month_parts("data")
    return raw.select(F.col("Data").alias("data")).distinct().select("data", ano.alias("ano"), mes.alias("mes"))


def rolling_windows(raw: DataFrame) -> DataFrame:
    """For every valid feed date taken as a run date, the two months a refresh replaces."""
    days = raw.select(iso_date("Data").alias("as_of")).where(F.col("as_of").isNotNull()).distinct()
    m, start, end = window_bounds("as_of")
    return days.select(
        "as_of",
        start.alias("window_start"),
        end.alias("window_end"),
        F.year(start).cast("int").alias("ano0"),
        F.month(start).cast("int").alias("mes0"),
        F.year(m).cast("int").alias("ano1"),
        F.month(m).cast("int").alias("mes1"),
    )


def malformed_dates(raw: DataFrame) -> DataFrame:
    """Rows whose date text is not an ISO date naming a real day; repeats kept."""
    return raw.where(iso_date("Data").isNull()).select(*FEED_FIELDS, "pasta")


def revised_figures(raw: DataFrame) -> DataFrame:
    """Series-days carrying two or more distinct (Quantidade, Valor) figures."""
    return raw.groupBy(*SERIES_KEY, "Data").agg(
        F.count_distinct(F.struct("Quantidade", "Valor")).alias("n_versions"),
        F.count_distinct("pasta").alias("n_downloads"),
        F.min("Quantidade").alias("min_qtd"),
        F.max("Quantidade").alias("max_qtd"),
    ).where(F.col("n_versions") >= 2).select(
        F.col("Categoria").alias("categoria"), F.col("Especie").alias("especie"),
        F.col("Denominacao").alias("denominacao"), F.col("Data").alias("data"),
        "n_versions", "n_downloads", "min_qtd", "max_qtd",
    )


def current_figures(raw: DataFrame) -> DataFrame:
    """The current figure of each series-day with a valid date.

    The row from the latest download wins (landing folder names sort in time
    order); within it, the largest Quantidade, then the largest Valor. This is
    a grouped ``max`` of a struct, combined map-side before the shuffle.
    """
    valid = raw.select(*SERIES_KEY, iso_date("Data").alias("data"), "pasta", "Quantidade", "Valor").where(
        F.col("data").isNotNull()
    )
    best = valid.groupBy(*SERIES_KEY, "data").agg(F.max(F.struct("pasta", "Quantidade", "Valor")).alias("b"))
    return best.select(
        F.col("Categoria").alias("categoria"), F.col("Especie").alias("especie"),
        F.col("Denominacao").alias("denominacao"), "data",
        F.col("b.Quantidade").alias("qtd"), F.col("b.Valor").alias("vlr"),
    )


def daily_totals(raw: DataFrame) -> DataFrame:
    """Money in circulation per day and category from the current figures."""
    return current_figures(raw).groupBy("data", "categoria").agg(
        F.count(F.lit(1)).alias("n_series"), F.sum("qtd").alias("qtd"), F.sum("vlr").alias("vlr")
    )


def daily_change(raw: DataFrame) -> DataFrame:
    """Day-over-day change of every series; gaps such as weekends are skipped."""
    w = Window.partitionBy("categoria", "especie", "denominacao").orderBy("data")
    cur = current_figures(raw)
    return cur.select(
        "categoria", "especie", "denominacao", "data", "qtd", "vlr",
        F.lag("data").over(w).alias("prev_data"),
        (F.col("qtd") - F.lag("qtd").over(w)).alias("qtd_change"),
        (F.col("vlr") - F.lag("vlr").over(w)).alias("vlr_change"),
    )


def month_end_stock(raw: DataFrame) -> DataFrame:
    """Per month and category: every series at its last reported day of the month, summed."""
    cur = current_figures(raw).withColumns({"ano": F.year("data").cast("int"), "mes": F.month("data").cast("int")})
    last = cur.groupBy("categoria", "especie", "denominacao", "ano", "mes").agg(
        F.max(F.struct("data", "qtd", "vlr")).alias("l")
    )
    return last.groupBy("ano", "mes", "categoria").agg(
        F.count(F.lit(1)).alias("n_series"),
        F.max("l.data").alias("last_day"),
        F.sum("l.qtd").alias("qtd"),
        F.sum("l.vlr").alias("vlr"),
    )


def denomination_mix(raw: DataFrame) -> DataFrame:
    """Each denomination's share of the money in circulation per month and category.

    Every series counts at its last reported day of the month (as in
    :func:`month_end_stock`); series of the same denomination are summed.
    """
    from pyspark.sql.window import Window

    cur = current_figures(raw).withColumns({"ano": F.year("data").cast("int"), "mes": F.month("data").cast("int")})
    last = cur.groupBy("categoria", "especie", "denominacao", "ano", "mes").agg(
        F.max(F.struct("data", "qtd", "vlr")).alias("l")
    )
    per_denomination = last.groupBy("ano", "mes", "categoria", "denominacao").agg(
        F.sum("l.qtd").alias("qtd"), F.sum("l.vlr").alias("vlr")
    )
    month = Window.partitionBy("ano", "mes", "categoria")
    return per_denomination.withColumn("share", F.try_divide("vlr", F.sum("vlr").over(month)))


def download_coverage(raw: DataFrame) -> DataFrame:
    """Per feed download: rows, series, first and last valid day, and records it brings first.

    A record is new in the download where it first appears: each distinct
    record's first download is a grouped ``min`` over its copies, so no
    download is compared row by row with the earlier ones.
    """
    per_download = raw.groupBy("pasta").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(*SERIES_KEY).alias("n_series"),
        F.min(iso_date("Data")).alias("first_day"),
        F.max(iso_date("Data")).alias("last_day"),
    )
    first_seen = raw.groupBy(*FEED_FIELDS).agg(F.min("pasta").alias("pasta")).groupBy("pasta").agg(
        F.count(F.lit(1)).alias("new_records")
    )
    return per_download.join(first_seen, "pasta", "left").select(
        "pasta", "n_rows", "n_series", "first_day", "last_day",
        F.coalesce("new_records", F.lit(0)).cast("bigint").alias("new_records"),
    )


def series_forecast(raw: DataFrame, train_end: str = "2024-11-29", start: str = "2024-12-02",
                    end: str = "2024-12-31", lookback: int = 60, damping: float = 0.5) -> DataFrame:
    """Forecast pieces in circulation of every series for the days in [start, end].

    A damped linear drift: the last training value plus ``damping`` times the
    average daily change over the last ``lookback`` observations, scaled by
    the calendar days to the target. Only days up to ``train_end`` are used to
    fit. Every series gets a row for each day of the range on which any series has a figure;
    the forecast is NULL for a series without days to fit.
    """
    cur = current_figures(raw)
    series = ["categoria", "especie", "denominacao"]
    train = cur.where(F.col("data") <= F.lit(train_end).cast("date"))
    w = Window.partitionBy(*series).orderBy(F.col("data").desc())
    ranked = train.withColumn("rn", F.row_number().over(w)).where(F.col("rn").isin(1, lookback + 1))
    fit = ranked.groupBy(*series).agg(
        F.max(F.when(F.col("rn") == 1, F.col("data"))).alias("d1"),
        F.max(F.when(F.col("rn") == 1, F.col("qtd"))).alias("q1"),
        F.max(F.when(F.col("rn") == lookback + 1, F.col("data"))).alias("d0"),
        F.max(F.when(F.col("rn") == lookback + 1, F.col("qtd"))).alias("q0"),
    )
    slope = F.when(F.col("d0").isNotNull(), (F.col("q1") - F.col("q0")) / F.datediff("d1", "d0")).otherwise(0.0)
    first, last = F.lit(start).cast("date"), F.lit(end).cast("date")
    reported = cur.where(F.col("data").between(first, last)).select("data").distinct()
    targets = cur.select(*series).distinct().withColumn("data", F.explode(F.sequence(first, last))).join(
        reported, "data", "left_semi")
    return targets.join(fit, series, "left").select(
        *series, "data",
        (F.col("q1") + F.lit(damping) * slope * F.datediff("data", "d1")).cast("double").alias("predicted_qtd"),
    )


def series_gaps(raw: DataFrame) -> DataFrame:
    """Weekdays between a series' first and last reported day that have no figure.

    Each series' calendar is generated from its own first and last day (a
    sequence per series, so work follows the series' length) and anti-joined
    with the days present. Weekends are not gaps; holidays show up as gaps on
    every series at once, feed losses on one.
    """
    series = ["categoria", "especie", "denominacao"]
    days = current_figures(raw).select(*series, "data")
    bounds = days.groupBy(*series).agg(F.min("data").alias("first_day"), F.max("data").alias("last_day"))
    calendar = bounds.select(*series, F.explode(F.sequence("first_day", "last_day")).alias("data")).where(
        F.dayofweek("data").between(2, 6)
    )
    return calendar.join(days, [*series, "data"], "left_anti").withColumnRenamed("data", "missing_day")


def revisions_by_download(raw: DataFrame) -> DataFrame:
    """Days of a series whose figure differs from the previous download, with the size of the change.

    Of several rows of a day in one download, the largest quantity, then the largest value counts.
    """
    day = [*SERIES_KEY, "Data"]
    figures = raw.groupBy("pasta", *day).agg(F.max(F.struct("Quantidade", "Valor")).alias("figure"))
    downloads = raw.select("pasta").distinct()  # one row per download day
    before = downloads.select("pasta", F.lag("pasta").over(Window.orderBy("pasta")).alias("prev_pasta"))
    earlier = Window.partitionBy(*day).orderBy("pasta")
    both = figures.select("*", F.lag(F.struct("pasta", "figure")).over(earlier).alias("prev")).join(before, "pasta").where(
        (F.col("prev.pasta") == F.col("prev_pasta")) & ~F.col("figure").eqNullSafe(F.col("prev.figure")))
    qtd, vlr = F.col("figure.Quantidade"), F.col("figure.Valor")
    prev_qtd, prev_vlr = F.col("prev.figure.Quantidade"), F.col("prev.figure.Valor")
    return both.select(
        "pasta", "prev_pasta", *[F.col(c).alias(c.lower()) for c in day], prev_qtd.alias("prev_qtd"), qtd.alias("qtd"),
        (qtd - prev_qtd).alias("qtd_change"), prev_vlr.alias("prev_vlr"), vlr.alias("vlr"), (vlr - prev_vlr).alias("vlr_change"))


# ---------------------------------------------------------------- layer jobs

FEED_DDL = "Categoria string, Data string, Denominacao string, Especie string, Quantidade bigint, Valor double"


def land_feed(spark: SparkSession, url: str, dataset_dir: str, day: str, page_size: int = 10000,
              readers: int = 4, retries: int = 3) -> str:
    """Download the feed's full history and append it as JSON Lines to ``<dataset>/<day>``.

    Pages are fetched in parallel on executors (see
    :mod:`lakeforge.sources.paged_feed`). If a page keeps failing the write job
    fails and its uncommitted files are discarded, so nothing new is landed; a
    second run on the same day appends the records again. Returns the folder.
    """
    feed = read_paged_feed(spark, url, FEED_DDL, page_size, readers, retries)
    return append_json_dated(feed, dataset_dir, day, folder="{day}")



def window_filter(as_of: date | str):
    return in_months("ano", "mes", rolling_months(as_of))


def refresh_bronze(lake: Lake, raw: DataFrame, as_of: date | str = DEFAULT_AS_OF) -> None:
    """Replace bronze's rolling two-month window with the distinct records of that window.

    Window months without records are cleared; other months and rows with
    NULL year and month are untouched. New columns are added to the table.
    """
    window = window_filter(as_of)
    rows = series_records(raw).where(window)
    replace_partitions(rows, BRONZE, lake.path("bronze", "circulacao"), window, PARTITIONS)


def rebuild_bronze(lake: Lake, raw: DataFrame) -> None:
    """Load every distinct record into bronze, replacing it, partitioned by year and month."""
    save_table(series_records(raw), BRONZE, lake.path("bronze", "circulacao"), PARTITIONS)


def refresh_gold(lake: Lake, as_of: date | str = DEFAULT_AS_OF) -> None:
    """Replace gold's rolling window partitions with bronze's rows of that window."""
    window = window_filter(as_of)
    rows = lake.read("bronze", "circulacao").where(window)
    replace_partitions(rows, GOLD, lake.path("gold", "circulacao"), window, PARTITIONS)


def rebuild_gold(lake: Lake) -> None:
    """Replace gold with all of bronze, partitioned by year and month."""
    save_table(lake.read("bronze", "circulacao"), GOLD, lake.path("gold", "circulacao"), PARTITIONS)


def parse_batch_append(flag: str | None) -> bool:
    """``true``/``yes`` select the window refresh, ``false``/``no`` the full rebuild.

    Letter case and surrounding spaces are ignored; anything else is an error.
    """
    value = (flag or "").strip().lower()
    if value in ("true", "yes"):
        return True
    if value in ("false", "no"):
        return False
    raise ValueError(f"is_batch_append must be true, yes, false or no; got {flag!r}")


def load_gold(lake: Lake, is_batch_append: str | None, as_of: date | str = DEFAULT_AS_OF) -> None:
    """Gold load entry point: the flag picks the window refresh or the full rebuild."""
    if parse_batch_append(is_batch_append):
        refresh_gold(lake, as_of)
    else:
        rebuild_gold(lake)


def refresh_after_download(lake: Lake, landing_root: str, as_of: date | str) -> None:
    """Bring bronze and gold up to date with all downloads landed so far.

    The first time both are built in full; later only their rolling window up to ``as_of`` is replaced.
    """
    raw = read_json_glob(lake.spark, f"{landing_root.rstrip('/')}/circulacao", FEED_DDL)
    if table_meta(lake.spark, lake.path("gold", "circulacao")) is None:
        rebuild_bronze(lake, raw)
        rebuild_gold(lake)
    else:
        refresh_bronze(lake, raw, as_of)
        refresh_gold(lake, as_of)


def quarantine_malformed_dates(lake: Lake, raw: DataFrame) -> None:
    """Keep records with unusable dates in a table of their own, apart from bronze."""
    save_table(malformed_dates(raw), "bronze.circulacao_quarantine", lake.path("bronze", "circulacao_quarantine"))


# ---------------------------------------------------------------- queries over a table folder


def query_bronze_refresh(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Refresh the rolling window of an empty bronze series and read it back."""
    lake = Lake.scratch(spark, "currency")
    refresh_bronze(lake, source(spark, tables_dir), as_of)
    return lake.read("bronze", "circulacao")


def query_bronze_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the whole deduplicated history into bronze and read it back."""
    lake = Lake.scratch(spark, "currency")
    rebuild_bronze(lake, source(spark, tables_dir))
    return lake.read("bronze", "circulacao")


def query_gold_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild gold from all of bronze and read it back."""
    lake = Lake.scratch(spark, "currency")
    rebuild_bronze(lake, source(spark, tables_dir))
    rebuild_gold(lake)
    return lake.read("gold", "circulacao")


def query_distinct_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct six-field feed record; revised figures stay separate rows."""
    return distinct_feed_records(source(spark, tables_dir))


def query_rolling_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every valid feed date as a run date, the two months a refresh replaces."""
    return rolling_windows(source(spark, tables_dir))


def query_year_month_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct date text with its year and month (NULL when not ISO)."""
    return year_month_of_dates(source(spark, tables_dir))


def query_malformed_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine feed records with unusable dates and return them."""
    lake = Lake.scratch(spark, "currency")
    quarantine_malformed_dates(lake, source(spark, tables_dir))
    return lake.read("bronze", "circulacao_quarantine")


def query_revised_figures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series-days whose figures changed between downloads."""
    return revised_figures(source(spark, tables_dir))


def query_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money in circulation per day and category from the current figures."""
    return daily_totals(source(spark, tables_dir))


def query_daily_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-over-day change of every series."""
    return daily_change(source(spark, tables_dir))


def query_month_end_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money in circulation at each month's end per category."""
    return month_end_stock(source(spark, tables_dir))


def query_denomination_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each denomination's share of the money in circulation per month and category."""
    return denomination_mix(source(spark, tables_dir))


def query_download_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed download: rows, series, day range and records seen there first."""
    return download_coverage(source(spark, tables_dir))


def query_series_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekdays missing inside each series."""
    return series_gaps(source(spark, tables_dir))


def query_series_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """December 2024 forecast of pieces in circulation per series and day."""
    return series_forecast(source(spark, tables_dir))


# ---------------------------------------------------------------- expected results in plain SQL
# Plain SQL over the source table, registered as a view under its own name,
# stating what the queries above return. Used by the tests with DuckDB.

ISO_DATA_SQL = ("CASE WHEN regexp_full_match(Data, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
                "THEN CAST(try_strptime(Data, '%Y-%m-%d') AS DATE) END")

SERIES_RECORDS_SQL = f"""
SELECT DISTINCT Categoria AS categoria, Data AS data, Denominacao AS denominacao, Especie AS especie,
       Quantidade AS qtd, Valor AS vlr, CAST(year({ISO_DATA_SQL}) AS INTEGER) AS ano,
       CAST(month({ISO_DATA_SQL}) AS INTEGER) AS mes
FROM circulacao
"""

BRONZE_WINDOW_SQL = f"""
SELECT * FROM ({SERIES_RECORDS_SQL}) r WHERE (ano = 2024 AND mes = 12) OR (ano = 2025 AND mes = 1)
"""

DISTINCT_RECORDS_SQL = "SELECT DISTINCT Categoria, Data, Denominacao, Especie, Quantidade, Valor FROM circulacao"

YEAR_MONTH_PARTS_SQL = f"""
SELECT DISTINCT Data AS data, CAST(year({ISO_DATA_SQL}) AS INTEGER) AS ano,
       CAST(month({ISO_DATA_SQL}) AS INTEGER) AS mes
FROM circulacao
"""

ROLLING_WINDOW_SQL = f"""
WITH d AS (SELECT DISTINCT {ISO_DATA_SQL} AS as_of FROM circulacao WHERE {ISO_DATA_SQL} IS NOT NULL),
     m AS (SELECT as_of, date_trunc('month', as_of - INTERVAL 1 DAY)::DATE AS m FROM d)
SELECT as_of, (m - INTERVAL 1 MONTH)::DATE AS window_start, (m + INTERVAL 1 MONTH)::DATE AS window_end,
       CAST(year(m - INTERVAL 1 MONTH) AS INTEGER) AS ano0, CAST(month(m - INTERVAL 1 MONTH) AS INTEGER) AS mes0,
       CAST(year(m) AS INTEGER) AS ano1, CAST(month(m) AS INTEGER) AS mes1
FROM m
"""

MALFORMED_DATES_SQL = f"SELECT * FROM circulacao WHERE {ISO_DATA_SQL} IS NULL"

REVISED_FIGURES_SQL = """
SELECT Categoria AS categoria, Especie AS especie, Denominacao AS denominacao, Data AS data,
       count(DISTINCT (Quantidade, Valor)) AS n_versions, count(DISTINCT pasta) AS n_downloads,
       min(Quantidade) AS min_qtd, max(Quantidade) AS max_qtd
FROM circulacao GROUP BY 1, 2, 3, 4 HAVING count(DISTINCT (Quantidade, Valor)) >= 2
"""

CURRENT_FIGURES_SQL = f"""
SELECT Categoria AS categoria, Especie AS especie, Denominacao AS denominacao, iso_day AS data, Quantidade AS qtd,
       Valor AS vlr
FROM (SELECT *, {ISO_DATA_SQL} AS iso_day,
             row_number() OVER (PARTITION BY Categoria, Especie, Denominacao, {ISO_DATA_SQL}
                                ORDER BY pasta DESC, Quantidade DESC, Valor DESC NULLS LAST) AS rn
      FROM circulacao WHERE {ISO_DATA_SQL} IS NOT NULL) t
WHERE rn = 1
"""

DAILY_TOTALS_SQL = f"""
SELECT data, categoria, count(*) AS n_series, sum(qtd) AS qtd, sum(vlr) AS vlr
FROM ({CURRENT_FIGURES_SQL}) c GROUP BY 1, 2
"""

DAILY_CHANGE_SQL = f"""
SELECT categoria, especie, denominacao, data, qtd, vlr,
       lag(data) OVER w AS prev_data, qtd - lag(qtd) OVER w AS qtd_change, vlr - lag(vlr) OVER w AS vlr_change
FROM ({CURRENT_FIGURES_SQL}) c
WINDOW w AS (PARTITION BY categoria, especie, denominacao ORDER BY data)
"""

MONTH_END_STOCK_SQL = f"""
WITH c AS (SELECT *, CAST(year(data) AS INTEGER) AS ano, CAST(month(data) AS INTEGER) AS mes
           FROM ({CURRENT_FIGURES_SQL}) x),
     l AS (SELECT *, row_number() OVER (PARTITION BY categoria, especie, denominacao, ano, mes
                                        ORDER BY data DESC) AS rn FROM c)
SELECT ano, mes, categoria, count(*) AS n_series, max(data) AS last_day, sum(qtd) AS qtd, sum(vlr) AS vlr
FROM l WHERE rn = 1 GROUP BY 1, 2, 3
"""

SERIES_GAPS_SQL = f"""
WITH c AS ({CURRENT_FIGURES_SQL}),
     b AS (SELECT categoria, especie, denominacao, min(data) AS f, max(data) AS l FROM c GROUP BY 1, 2, 3),
     cal AS (SELECT categoria, especie, denominacao, CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS d
             FROM b)
SELECT categoria, especie, denominacao, d AS missing_day FROM cal
WHERE isodow(d) < 6
  AND NOT EXISTS (SELECT 1 FROM c WHERE c.categoria = cal.categoria AND c.especie = cal.especie
                  AND c.denominacao = cal.denominacao AND c.data = cal.d)
"""

DENOMINATION_MIX_SQL = f"""
WITH c AS (SELECT *, CAST(year(data) AS INTEGER) AS ano, CAST(month(data) AS INTEGER) AS mes
           FROM ({CURRENT_FIGURES_SQL}) x),
     l AS (SELECT *, row_number() OVER (PARTITION BY categoria, especie, denominacao, ano, mes
                                        ORDER BY data DESC) AS rn FROM c),
     d AS (SELECT ano, mes, categoria, denominacao, sum(qtd) AS qtd, sum(vlr) AS vlr FROM l WHERE rn = 1
           GROUP BY 1, 2, 3, 4)
SELECT *, vlr / sum(vlr) OVER (PARTITION BY ano, mes, categoria) AS share FROM d
"""

DOWNLOAD_COVERAGE_SQL = f"""
WITH d AS (SELECT pasta, count(*) AS n_rows, count(DISTINCT (Categoria, Especie, Denominacao)) AS n_series,
                  min({ISO_DATA_SQL}) AS first_day, max({ISO_DATA_SQL}) AS last_day
           FROM circulacao GROUP BY pasta),
     f AS (SELECT min(pasta) AS pasta FROM circulacao
           GROUP BY Categoria, Data, Denominacao, Especie, Quantidade, Valor),
     n AS (SELECT pasta, count(*) AS new_records FROM f GROUP BY pasta)
SELECT d.pasta, d.n_rows, d.n_series, d.first_day, d.last_day, coalesce(n.new_records, 0) AS new_records
FROM d LEFT JOIN n ON n.pasta = d.pasta
"""

REVISIONS_BY_DOWNLOAD_SQL = """
WITH figures AS (
    SELECT * FROM circulacao
    QUALIFY row_number() OVER (PARTITION BY pasta, Categoria, Especie, Denominacao, Data
                               ORDER BY Quantidade DESC, Valor DESC NULLS LAST) = 1),
downloads AS (SELECT pasta, lag(pasta) OVER (ORDER BY pasta) AS prev_pasta FROM (SELECT DISTINCT pasta FROM circulacao))
SELECT n.pasta, prev_pasta, n.Categoria, n.Especie, n.Denominacao, n.Data, p.Quantidade, n.Quantidade,
       n.Quantidade - p.Quantidade, p.Valor, n.Valor, n.Valor - p.Valor
FROM figures n JOIN downloads d ON d.pasta = n.pasta
JOIN figures p ON p.pasta = d.prev_pasta AND p.Categoria = n.Categoria AND p.Especie = n.Especie
              AND p.Denominacao = n.Denominacao AND p.Data = n.Data
WHERE p.Quantidade IS DISTINCT FROM n.Quantidade OR p.Valor IS DISTINCT FROM n.Valor
"""


def query_revisions_by_download(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Figures that a download of the feed changed against the one before it."""
    return revisions_by_download(source(spark, tables_dir))
