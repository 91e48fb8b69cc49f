"""Coverage from stored summaries against exact counts."""

from __future__ import annotations

import tempfile
from collections import defaultdict

from pyspark.sql import functions as F

from bankfeeds.functions.dates import utc_date
from bankfeeds.functions.text import fold_key
from bankfeeds.plans.coverage import add_runs, coverage_growth, coverage_report
from bankfeeds.plans.exports import flat_plaid_transactions
from bankfeeds.plans.feeds import envelopes, institutions
from tests.conftest import assert_same, data_dir


def test_estimates_after_every_day(spark):
    d = data_dir("odd")
    fetched, _ = flat_plaid_transactions(envelopes(spark, d), institutions(spark, d))
    fetched = fetched.select("institution_id", "run_id", "account_id", "merchant_name", "fetched_at").cache()
    rows = fetched.select("institution_id", utc_date(F.col("fetched_at")).alias("day"), "account_id", fold_key(F.col("merchant_name"))).collect()
    got = {(r.institution_id, r.fetched_on): r for r in coverage_growth(spark, d).collect()}
    by_institution = defaultdict(list)
    for r in rows:
        by_institution[r[0]].append(tuple(r)[1:])
    assert set(got) == {(i, r[0]) for i, group in by_institution.items() for r in group}
    for (institution, day), r in got.items():
        group = [x for x in by_institution[institution] if x[0] <= day]
        accounts, merchants = len({x[1] for x in group} - {None}), len({x[2] for x in group} - {None, ""})
        assert r.n_rows == len(group)
        assert abs(r.accounts - accounts) <= max(1, 0.05 * accounts) and abs(r.merchants - merchants) <= max(1, 0.05 * merchants)

    path = tempfile.mkdtemp() + "/summaries"
    runs = sorted(r[0] for r in fetched.select("run_id").distinct().collect())
    for part in (runs[::2], runs[1::2], runs[:1]):  # the last run is already there
        add_runs(fetched.filter(F.col("run_id").isin(part)), path)
    assert_same(coverage_report(spark, path), list(got.values()))
