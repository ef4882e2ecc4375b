"""Property tests of the core operators against brute-force Python on small generated inputs."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakeforge.lake import Lake
from lakeforge.operators.graph import connected_components
from lakeforge.operators.relational import first_per_key
from lakeforge.sinks.tables import read_table, replace_where, save_table

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

keys = st.integers(min_value=0, max_value=4)
types = st.one_of(st.none(), st.sampled_from(["A", "a", "b", "B ", "ab"]))
bridge_rows = st.lists(st.tuples(keys, st.integers(min_value=0, max_value=30), types), max_size=25)


@SETTINGS
@given(bridge_rows)
def test_first_per_key_is_the_smallest_row(spark, rows):
    df = spark.createDataFrame(rows, "k int, id int, t string")
    got = {r["k"]: (r["t"], r["id"]) for r in first_per_key(df, "k", ["t", "id"]).collect()}
    want = {}
    for k, i, t in rows:
        cand = (t is not None, t or "", i)
        if k not in want or cand < want[k][0]:
            want[k] = (cand, (t, i))
    assert got == {k: v for k, (_, v) in want.items()}


table_rows = st.lists(st.tuples(st.integers(0, 50), st.one_of(st.none(), st.integers(0, 5))), max_size=20)


@SETTINGS
@given(table_rows, table_rows)
def test_replace_where_keeps_rows_outside_and_adds_new(spark, old, new):
    lake = Lake.scratch(spark, "test-props")
    path = lake.path("silver", "p")
    save_table(spark.createDataFrame(old, "k int, g int"), "silver.p", path)
    inside = [(k, 2) for k, _ in new]
    replace_where(spark.createDataFrame(inside, "k int, g int"), "silver.p", path, F.col("g") == 2)
    got = Counter(map(tuple, read_table(spark, path).collect()))
    assert got == Counter([r for r in old if r[1] != 2] + inside)


scores = st.lists(st.tuples(st.sampled_from(["x", "y"]), st.integers(0, 6)), min_size=1, max_size=40)


edges = st.lists(st.tuples(st.integers(0, 15), st.integers(0, 15)), min_size=1, max_size=25)


@SETTINGS
@given(edges)
def test_components_match_union_find(spark, pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        if a != b:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for a, b in pairs if a != b for n in (a, b)}
    want = {n: min(m for m in nodes if find(m) == find(n)) for n in nodes}
    df = spark.createDataFrame(pairs, "src int, dst int")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    assert got == want
