"""Chunked ordering helpers against direct computation, with tiny chunks."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from bankfeeds.operators.ordering import exclusive_prefix_sum, rank_in_group, value_before
from bankfeeds.operators.statements import batch_accounts, number_batches


def sample_rows(seed=3):
    rnd = random.Random(seed)
    rows = []
    for g in ["a", "b", "c", "hot"]:
        n = 900 if g == "hot" else rnd.randint(0, 40)
        pos = sorted(rnd.sample(range(5000), n))
        for p in pos:
            v = None if rnd.random() < 0.3 else rnd.randint(-50, 50)
            rows.append((g, p, v))
    return rows


def test_rank_and_value_before(spark):
    rows = sample_rows()
    df = spark.createDataFrame(rows, "g string, p long, v long")
    ranked = {(r.g, r.p): r._rank for r in rank_in_group(df, ["g"], "p", chunk=64).collect()}
    last = {(r.g, r.p): r.prev for r in value_before(df, ["g"], "p", "v", "prev", "last", 64).collect()}
    top = {(r.g, r.p): r.top for r in value_before(df, ["g"], "p", "v", "top", "max", 64).collect()}
    by_group = {}
    for g, p, v in rows:
        by_group.setdefault(g, []).append((p, v))
    for g, items in by_group.items():
        seen_last, seen_max = None, None
        for i, (p, v) in enumerate(sorted(items)):
            assert ranked[(g, p)] == i
            assert last[(g, p)] == seen_last
            assert top[(g, p)] == seen_max
            if v is not None:
                seen_last = v
                seen_max = v if seen_max is None else max(seen_max, v)


def test_prefix_sum(spark):
    rnd = random.Random(5)
    rows = [(f"k{i:04d}", rnd.randint(0, 9)) for i in rnd.sample(range(3000), 500)]
    df = spark.createDataFrame(rows, "k string, v long")
    got = {r.k: r.s for r in exclusive_prefix_sum(df, ["k"], "v", "s").collect()}
    total = 0
    for k, v in sorted(rows):
        assert got[k] == total
        total += v


def test_batches(spark):
    # Statements of 0..401 lines: 200, 201 and 401 lines give 1, 2 and 3 batches.
    sizes = {"s1": 200, "s2": 201, "s3": 401, "s4": 1}
    rows = [(s, p * 3) for s, n in sizes.items() for p in range(n)]
    df = spark.createDataFrame(rows, "statement_id string, row_pos long")
    out = number_batches(df, 200).collect()
    per = {}
    for r in out:
        per.setdefault(r.statement_id, set()).add((r.batch_no, r.user_id))
    assert per == {"s1": {(1, 1)}, "s2": {(1, 2), (2, 3)}, "s3": {(1, 4), (2, 5), (3, 6)},
                   "s4": {(1, 7)}}
    accounts = {(r.statement_id, r.batch_no, r.user_id) for r in batch_accounts(df, 200).collect()}
    assert accounts == {(s, b, u) for s, v in per.items() for b, u in v}
    assert spark.createDataFrame(out).groupBy("user_id").count().filter(F.col("count") > 200).count() == 0


def test_nest_by_key_law(spark):
    import os
    from bankfeeds.plans.statements import nest_by_key
    d = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    lines = spark.read.parquet(f"{d}/statement_lines.parquet")
    nested = nest_by_key(spark, d)
    flat = nested.select("statement_id", F.explode("Transactions").alias("t")).select(
        "statement_id", "t.*")
    assert flat.count() == lines.count()
    assert flat.exceptAll(lines.select(*flat.columns)).count() == 0
    for r in nested.collect():
        pos = [t.row_pos for t in r.Transactions]
        assert pos == sorted(pos) and len(pos) <= 200
    again = nest_by_key(spark, d)
    assert sorted(map(str, again.repartition(3).collect())) == sorted(map(str, nested.collect()))


def test_page_walk_across_chunks(spark):
    from bankfeeds.operators.pages import mark_kept_pages
    # Fetch sizes from the page-walk rule: (100, 100, 30) keeps 230 records,
    # (100, 0) 100, (100, 30, 100) 130, (100, failed, 100) 100, (100, missing, 100) 100.
    fetches = {"a": [(0, "ok", 100), (100, "ok", 100), (200, "ok", 30)],
               "b": [(0, "ok", 100), (100, "ok", 0)],
               "c": [(0, "ok", 100), (100, "ok", 30), (200, "ok", 100)],
               "d": [(0, "ok", 100), (100, "error", None), (200, "ok", 100)],
               "e": [(0, "ok", 100), (200, "ok", 100)],
               "f": [(100, "ok", 100)],
               "long": [(i * 100, "ok", 100) for i in range(50)] + [(5000, "ok", 7), (5100, "ok", 100)]}
    rows = [("r", s, off, route, n) for s, pages in fetches.items() for off, route, n in pages]
    df = spark.createDataFrame(rows, "run_id string, source_id string, page_offset long, "
                                     "route string, n_records long")
    for chunk in (1, 3, 4096):
        got = {}
        for r in mark_kept_pages(df, 100, chunk_pages=chunk).collect():
            if r.kept:
                got[r.source_id] = got.get(r.source_id, 0) + (r.n_records or 0)
        assert got == {"a": 230, "b": 100, "c": 130, "d": 100, "e": 100, "long": 5007}, chunk
