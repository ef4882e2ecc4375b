"""Sales reports against plain SQL over the same tables, plus property checks
for the approximate and sampled answers."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from lakeforge.plans import sales as S
from tests.conftest import assert_same_rows, duck, tables

NOW = datetime(2025, 1, 2, 12, 0, 0, 500000)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tdir(request):
    return tables(request.param)


@pytest.mark.parametrize(
    "query, sql",
    [
        ("query_daily_revenue", "DAILY_REVENUE_SQL"),
        ("query_customer_totals", "CUSTOMER_TOTALS_SQL"),
        ("query_distinct_records", "DISTINCT_RECORDS_SQL"),
        ("query_repeated_order_numbers", "REPEATED_ORDER_NUMBERS_SQL"),
        ("query_late_arrivals", "LATE_ARRIVALS_SQL"),
        ("query_orphan_report", "ORPHAN_REPORT_SQL"),
        ("query_quarantine_bad_rows", "QUARANTINE_SQL"),
        ("query_revenue_by_category", "REVENUE_BY_CATEGORY_SQL"),
        ("query_seller_monthly_ranking", "SELLER_MONTHLY_RANKING_SQL"),
        ("query_top_products_per_day", "TOP_PRODUCTS_PER_DAY_SQL"),
        ("query_role_suffix", "ROLE_SUFFIX_SQL"),
        ("query_contact_normalize", "CONTACT_NORMALIZE_SQL"),
        ("query_duplicate_clusters", "DUPLICATE_CLUSTERS_SQL"),
        ("query_seller_retention", "SELLER_RETENTION_SQL"),
    ],
)
def test_reports(spark, tdir, query, sql):
    assert_same_rows(getattr(S, query)(spark, tdir), duck(tdir, getattr(S, sql)))


def test_wide_keeps_orphans_and_multiplies_duplicates(spark, tdir):
    df = S.query_wide(spark, tdir, now=NOW)
    assert len(df.columns) == 31
    assert {r[0] for r in df.select("dt_ingestion").distinct().collect()} == {NOW}
    assert_same_rows(df.drop("dt_ingestion"), duck(tdir, S.WIDE_WITHOUT_INGESTION_SQL))


def test_quarantine_and_clean_cover_every_row(spark):
    tdir = tables("odd")
    vendas = spark.read.parquet(f"{tdir}/vendas.parquet")
    clean, bad = S.split_quarantine(vendas)
    assert clean.count() + bad.count() == vendas.count()
    assert set(r[0] for r in bad.select("reason").distinct().collect()) <= set(S.QUARANTINE_RULES)


def test_distinct_customers_within_five_percent(spark, tdir):
    got = {r[0]: r[1] for r in S.query_distinct_customers_approx(spark, tdir).collect()}
    exact = dict(duck(tdir, f"SELECT {S.SALE_DATE_SQL}, count(DISTINCT id_cliente) FROM vendas "
                            f"WHERE {S.SALE_DATE_SQL} IS NOT NULL AND id_cliente IS NOT NULL GROUP BY 1"))
    assert set(got) == set(exact)
    for d, n in exact.items():
        assert abs(got[d] - n) <= 0.05 * n


def test_line_value_quantiles_are_actual_values_near_rank(spark, tdir):
    got = {r["month"]: r for r in S.query_line_value_quantiles_approx(spark, tdir).collect()}
    rows = duck(tdir, f"SELECT strftime({S.SALE_DATE_SQL}, '%Y-%m'), preco_unitario * quantidade FROM vendas "
                      f"WHERE {S.SALE_DATE_SQL} IS NOT NULL AND preco_unitario IS NOT NULL AND quantidade IS NOT NULL")
    by_month: dict[str, list[float]] = {}
    for m, v in rows:
        by_month.setdefault(m, []).append(v)
    assert set(got) == set(by_month)
    for m, vs in by_month.items():
        vs.sort()
        n = len(vs)
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = got[m][name]
            assert any(math.isclose(v, x, rel_tol=1e-12) for x in vs)
            lo = min(i for i, x in enumerate(vs) if math.isclose(v, x, rel_tol=1e-12)) + 1
            hi = max(i for i, x in enumerate(vs) if math.isclose(v, x, rel_tol=1e-12)) + 1
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_heavy_customers_thresholds(spark, tdir):
    got = {r[0]: r[1] for r in S.query_heavy_customers_approx(spark, tdir).collect()}
    counts = dict(duck(tdir, "SELECT id_cliente, count(*) FROM vendas WHERE id_cliente IS NOT NULL GROUP BY 1"))
    n = sum(counts.values())
    for cid, c in counts.items():
        if c >= 0.01 * n:
            assert cid in got
        if c < 0.009 * n:
            assert cid not in got
    for cid, v in got.items():
        assert abs(v - counts[cid]) <= 0.001 * n


def test_audit_sample_repeatable_and_within_bounds(spark):
    tdir = tables("sf0.01")
    path = f"{tdir}/vendas.parquet"
    a = S.audit_sample(spark, path, fraction=0.05, seed=11)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        b = S.audit_sample(spark, path, fraction=0.05, seed=11)
        assert Counter(map(tuple, a.collect())) == Counter(map(tuple, b.collect()))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    f = 0.05
    per_day = Counter(r[0] for r in a.select(S.landing_day()).collect())
    totals = dict(duck(tdir, "SELECT CAST(regexp_extract(arquivo, 'vendas_([0-9-]{10})', 1) AS DATE), count(*) "
                             "FROM vendas GROUP BY 1"))
    for d, n in totals.items():
        assert abs(per_day.get(d, 0) - f * n) <= 4 * math.sqrt(f * n * (1 - f)) + 1


def test_audit_sample_draws_copies_one_by_one(spark, tmp_path):
    path = str(tmp_path / "copies")
    spark.createDataFrame([(1, "a")] * 400 + [(2, None)] * 400, "id int, t string").write.parquet(path)
    assert S.audit_sample(spark, path, fraction=1.0).count() == 800
    drawn = Counter(r[0] for r in S.audit_sample(spark, path, fraction=0.5).collect())
    assert all(120 < drawn[i] < 280 for i in (1, 2))


def test_contact_normalize_is_idempotent_and_composes(spark):
    # Made-up rows: one name in decomposed and composed Unicode form, padded text.
    rows = [
        (1, "José  ", " Sá  Silva", "  A@X.COM ", "r", "b", "  São   Paulo ", "SP", "Brasil", "1", "2"),
        (1, "José", "Sá Silva", "a@x.com", "r", "b", "São Paulo", "SP", "Brasil", "1", "2"),
        (2, None, None, None, None, None, None, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, ", ".join(f"{c} {'bigint' if c == 'id_cliente' else 'string'}"
                                               for c in S.CUSTOMER_COLUMNS))
    once = S.normalize_contacts(df)
    assert once.count() == 2
    twice = S.normalize_contacts(once)
    assert Counter(map(tuple, once.collect())) == Counter(map(tuple, twice.collect()))


def test_duplicate_clusters_follow_long_chains(spark):
    # Made-up contacts: ids 1..6 chained alternately through email and phone.
    rows = [(1, "a@x", "100"), (2, " A@X ", "200"), (3, "b@x", "(20) 0"), (4, "b@x", "300"), (5, "c@x", "3-0-0"),
            (6, "c@x", None), (7, "", ""), (8, None, "999"), (9, "z@x", None)]
    df = spark.createDataFrame(rows, "id_cliente bigint, email string, numero_telefone string")
    got = {r[0]: (r[1], r[2]) for r in S.duplicate_clusters(df).collect()}
    assert got == {i: (1, 6) for i in range(1, 7)}


def test_demand_forecast_covers_every_product(spark, tdir):
    df = S.query_demand_forecast(spark, tdir)
    ids = {r[0] for r in spark.read.parquet(f"{tdir}/produtos.parquet").select("id_produto").distinct().collect()}
    got = {r[0] for r in df.select("id_produto").collect()}
    assert ids <= got
    assert df.where(F.col("predicted_units") < 0).count() == 0


def test_customer_rfm_scores(spark, tdir):
    df = S.query_customer_rfm(spark, tdir)
    exact = {r[0]: r[1:] for r in duck(tdir, f"""
        SELECT id_cliente, count(*), coalesce(sum(preco_unitario * quantidade), 0) FROM vendas
        WHERE id_cliente IS NOT NULL AND {S.SALE_DATE_SQL} IS NOT NULL GROUP BY 1""")}
    got = {r["id_cliente"]: r for r in df.collect()}
    assert set(got) == set(exact)
    for cid, (freq, money) in exact.items():
        r = got[cid]
        assert r["frequency"] == freq and abs(r["monetary"] - money) < 1e-6 * max(1.0, abs(money))
        assert all(1 <= r[c] <= 5 for c in ("r_score", "f_score", "m_score"))
    rows = list(got.values())
    for a in rows[:50]:
        for b in rows[:50]:
            if a["frequency"] > b["frequency"]:
                assert a["f_score"] >= b["f_score"]
            if a["recency"] < b["recency"]:
                assert a["r_score"] >= b["r_score"]


def test_demand_forecast_beats_previous_week_on_held_out_week(spark):
    from datetime import timedelta

    v = spark.read.parquet(f"{tables('sf0.01')}/vendas.parquet")
    p = spark.read.parquet(f"{tables('sf0.01')}/produtos.parquet")
    day = S.sale_date()
    last = v.select(day.alias("d")).agg(F.max("d")).first()[0]
    cut = last - timedelta(days=7)
    known = v.where(F.col("id_produto").isNotNull())

    def units(lo, hi, name):
        return known.where((day > F.lit(lo)) & (day <= F.lit(hi))).groupBy("id_produto").agg(
            F.sum("quantidade").alias(name))

    held_out = units(cut, last, "actual")
    naive = units(cut - timedelta(days=7), cut, "naive")
    fc = S.demand_forecast(v.where(day <= F.lit(cut)), p)
    j = fc.join(held_out, "id_produto", "left").join(naive, "id_produto", "left").fillna(0, ["actual", "naive"])
    r = j.agg(F.avg(F.abs(F.col("predicted_units") - F.col("actual"))).alias("mae"),
              F.avg(F.abs(F.col("naive") - F.col("actual"))).alias("naive_mae")).first()
    assert r["mae"] <= r["naive_mae"]
