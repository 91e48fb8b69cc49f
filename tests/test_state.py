"""Snapshot merges, connected components and the entity job."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

from bankfeeds.operators.graph import connected_components
from bankfeeds.operators.latest import merge_snapshot


def test_merge_snapshot_updates_inserts_and_is_idempotent(spark):
    def t(h):
        return dt.datetime(2024, 1, 1, h)

    table = tempfile.mkdtemp() + "/snap"
    schema = "k string, v string, at timestamp, run string"
    first = spark.createDataFrame([("a", "a1", t(1), "r1"), ("b", "b1", t(5), "r1")], schema)
    merge_snapshot(spark, table, first, ["k"], ["at", "run"])
    late = spark.createDataFrame([("a", "a2", t(3), "r2"), ("b", "b0", t(2), "r0"),
                                  ("c", "c1", t(1), "r2"), ("a", "a3", t(3), "r3")], schema)
    # A merge returns a view of the table, so rows are collected before the next one.
    merged = sorted(merge_snapshot(spark, table, late, ["k"], ["at", "run"]).collect())
    assert {r.k: r.v for r in merged} == {"a": "a3", "b": "b1", "c": "c1"}
    again = sorted(merge_snapshot(spark, table, late, ["k"], ["at", "run"]).collect())
    assert again == merged
    other = spark.createDataFrame([("zz", "z1", t(1), "r9")], schema)
    after = {r.k: r.v for r in merge_snapshot(spark, table, other, ["k"], ["at", "run"],
                                              buckets=4, full_every=2).collect()}
    assert after == {"a": "a3", "b": "b1", "c": "c1", "zz": "z1"}
    for i in range(3):
        extra = spark.createDataFrame([(f"n{i}", "x", t(1), "r1")], schema)
        rows = merge_snapshot(spark, table, extra, ["k"], ["at", "run"], buckets=4, full_every=2)
    assert {r.k for r in rows.collect()} == {"a", "b", "c", "zz", "n0", "n1", "n2"}


def test_connected_components_match_union_find(spark):
    rnd = random.Random(11)
    nodes = [f"n{i:03d}" for i in range(120)]
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(90)]
    # A long chain, which label propagation alone would walk slowly.
    edges += [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(60)]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        parent[find(a)] = find(b)
    every = set(nodes) | {x for e in edges for x in e}
    groups = {}
    for n in every:
        groups.setdefault(find(n), []).append(n)
    want = {n: min(g) for g in groups.values() for n in g}
    got = connected_components(spark.createDataFrame([(n,) for n in nodes], "node string"),
                               spark.createDataFrame(edges, "src string, dst string"))
    assert {r.node: r.component for r in got.collect()} == want
