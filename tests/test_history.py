"""Account states on each transaction's day, against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from bankfeeds.plans.history import transaction_account_state
from tests.conftest import assert_same, data_dir


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_states(spark, tables):
    rows = {tuple(r) for r in spark.read.parquet(f"{data_dir(tables)}/account_transactions.parquet").select(
        "account_id", "fetched_at", "transaction_id", "date", "amount", "pending", "merchant_name", "name", "pending_transaction_id").collect()}
    balance, latest = defaultdict(int), {}
    for account, at, transaction, date, amount, pending, *_ in rows:
        balance[account, at] -= 0 if pending or amount is None else amount
        latest[transaction] = max(latest.get(transaction, (dt.datetime.min, 0, None)), (at, account, date), key=lambda x: x[0])
    by_account = defaultdict(dict)
    for (account, at), value in sorted(balance.items()):
        by_account[account][at.date()] = value
    states = {}
    for account, days in by_account.items():
        kept = []
        for day, value in sorted(days.items()):
            if not kept or kept[-1][1] != value:
                kept.append((day, value))
        ends = [day - dt.timedelta(1) for day, _ in kept[1:]] + [None]
        states[account] = [(value, day, end) for (day, value), end in zip(kept, ends, strict=True)]
    want = []
    for transaction, (_, account, date) in latest.items():
        held = [s for s in states[account] if date and s[1] <= date]
        want.append(dict(zip(["transaction_id", "account_id", "date", "balance", "valid_from", "valid_to"],
                             (transaction, account, date, *(held[-1] if held else (None,) * 3)), strict=True)))
    assert_same(transaction_account_state(spark, data_dir(tables)), want, list(want[0]))
