"""Orders along time against plain SQL, and the operators below them against brute force."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakeforge.operators.timeline import as_of_join, trailing
from lakeforge.plans import order_timing as O
from tests.conftest import assert_same_rows, duck, tables

START = datetime(2024, 1, 1)
#: (key, hours since START): few keys and times, so that ties, repeats and slice edges are common.
MOMENTS = st.lists(st.tuples(st.sampled_from([1, 1, 1, 2, None]), st.none() | st.integers(-60, 60).map(lambda d: 12 * d)), max_size=25)
QUICK = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("query, sql", [(O.query_fact_orders_as_of, O.FACT_ORDERS_AS_OF_SQL),
                                        (O.query_order_recent_spending, O.ORDER_RECENT_SPENDING_SQL),
                                        (O.query_order_backlog, O.ORDER_BACKLOG_SQL)])
def test_queries(spark, sf, query, sql):
    assert_same_rows(query(spark, tables(sf)), duck(tables(sf), sql))


def table(spark, rows, names):
    at = [(k, None if h is None else START + timedelta(hours=h), i) for i, (k, h) in enumerate(rows)]
    return spark.createDataFrame(at, f"k int, {names[0]} timestamp_ntz, {names[1]} int")


@QUICK
@given(MOMENTS, MOMENTS)
def test_as_of_join(spark, events, versions):
    versions = list(dict.fromkeys(versions))
    got = as_of_join(table(spark, events, ("t", "version")), table(spark, versions, ("since", "v")), "k", "t", "since", slice_days=3)
    found = {r[2]: r[3] and r[3].v for r in got.collect()}
    assert len(found) == len(events)
    for i, (k, h) in enumerate(events):
        known = [(s, v) for v, (other, s) in enumerate(versions) if k is not None and other == k and None not in (s, h) and s <= h]
        assert found[i] == (max(known)[1] if known else None)


@QUICK
@given(MOMENTS)
def test_trailing(spark, events):
    got = trailing(table(spark, events, ("t", "number")), "k", "t", 2, {"n": F.count("*"), "low": F.min("number")})
    rows = [r for r in got.collect() if r.t is not None]
    assert got.columns == ["k", "t", "number", "n", "low"] and len(rows) == sum(h is not None for _, h in events)
    for r in rows:
        h = events[r.number][1]
        recent = [i for i, (k, x) in enumerate(events) if k == r.k and x is not None and h - 48 <= x <= h]
        assert (r.n, r.low) == (len(recent), min(recent))
