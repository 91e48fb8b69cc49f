"""Changes between fetches, against plain Python and by applying them again."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from bankfeeds.plans.changes import COMPARED, apply_changes, transaction_changes
from tests.conftest import assert_same, data_dir


def two_years_before(moment):
    day = moment.date()
    return day.replace(year=day.year - 2, day=28) if (day.month, day.day) == (2, 29) else day.replace(year=day.year - 2)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_changes(spark, tables):
    rows = spark.read.parquet(f"{data_dir(tables)}/account_transactions.parquet")
    fetches = defaultdict(dict)
    for r in rows.collect():
        fetches[r.account_id, r.fetched_at][r.transaction_id] = tuple(r[c] for c in COMPARED)
    want, before, latest = [], {}, {}
    for (account, at), now in sorted(fetches.items()):
        old = before.get(account, {})
        found = [(t, "modified" if t in old else "added", v) for t, v in now.items() if old.get(t) != v]
        found += [(t, "removed", v) for t, v in old.items() if t not in now and not (v[0] and v[0] < two_years_before(at))]
        want += [{"account_id": account, "fetched_at": at, "transaction_id": t, "change": c, "date": v[0], "amount": v[1]} for t, c, v in found]
        before[account] = now
        latest[account] = at
    got = transaction_changes(spark, data_dir(tables)).cache()
    assert {r["change"] for r in want} >= {"added", "modified"}
    assert_same(got, want)

    current = rows.join(rows.groupBy("account_id").agg(F.max("fetched_at").alias("fetched_at")), ["account_id", "fetched_at"])
    after = apply_changes(got)
    columns = after.columns
    assert current.select(columns).distinct().exceptAll(after).count() == 0
    ends = {(r.account_id, r.transaction_id) for r in current.collect()}
    for r in after.collect():
        assert (r.account_id, r.transaction_id) in ends or r.date < two_years_before(latest[r.account_id])
