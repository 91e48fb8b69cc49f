"""Stored current tables: no JSON and no shuffle when they are read, lasting updates."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict
from decimal import Decimal

import pytest

from bankfeeds.functions.dates import utc_date
from bankfeeds.plans import accounts, current
from bankfeeds.plans.feeds import envelopes, institutions
from tests.conftest import assert_same, data_dir


@pytest.fixture(scope="module")
def tables():
    return data_dir("sf0.001")


def plan_of(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_analytics_read_columns_not_json(spark, tables):
    current.current_transactions(spark, tables)
    for job in (accounts.merchant_monthly_spend, accounts.category_spend):
        plan = plan_of(job(spark, tables))
        assert "from_json" not in plan and "body" not in plan
        assert "payment_channel" not in plan


def test_accounts_join_without_shuffle(spark, tables):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = plan_of(current.account_ledger(spark, tables))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_ledger_leads_to_the_current_balance(spark, tables):
    inst = institutions(spark, tables)
    now = {(r.source_id, r.account_id): r for r in current.latest_accounts(envelopes(spark, tables), inst)
           .withColumn("as_of", utc_date("fetched_at")).collect()}
    rows = current.latest_transactions(envelopes(spark, tables), inst).filter("not pending").collect()
    by_account = defaultdict(list)
    for r in rows:
        by_account[r.institution_id, r.account_id].append(r)
    want = []
    for key, group in by_account.items():
        account = now.get(key)
        group.sort(key=lambda r: (r.date is not None, r.date or dt.date.min, r.transaction_id), reverse=True)
        balance = account and account.balance
        for r in group:
            counts = account is not None and r.date is not None and r.amount is not None and r.date <= account.as_of
            want.append({"institution_id": key[0], "account_id": key[1], "transaction_id": r.transaction_id,
                         "balance_after": balance if counts else None})
            if counts and balance is not None:
                balance += -r.amount if account.type in ("credit", "loan") else r.amount
    assert_same(current.account_ledger(spark, tables), want, list(want[0]))


def response(run: str, day: int, transactions: list[dict]) -> tuple:
    body = json.dumps({"transactions": transactions, "total_transactions": len(transactions)})
    return run, "bank", "plaid_transactions", 0, None, body, dt.datetime(2024, 1, day, 12)


def test_later_responses_update_and_insert(spark):
    """Responses made up for the test."""
    inst = spark.createDataFrame([("bank", "plaid", "Bank", "IE", ["transactions"], True)],
                                 "source_id string, provider string, display_name string, country_code string, products array<string>, enabled boolean")
    schema = "run_id string, source_id string, kind string, page_offset long, error_code string, body string, fetched_at timestamp"

    def tx(name: str, amount: float) -> dict:
        return {"account_id": "a", "transaction_id": name, "amount": amount, "date": "2024-01-01", "pending": False}

    first = spark.createDataFrame([response("r1", 2, [tx("t1", 5.0), tx("t2", 7.0)])], schema)
    second = spark.createDataFrame([response("r2", 3, [tx("t2", 8.0), tx("t3", 1.0)])], schema)
    old = current.merge_transactions("ledger_under_test", first, inst)
    for _ in range(2):  # the same responses again change nothing
        got = current.merge_transactions("ledger_under_test", second, inst)
        assert {r.transaction_id: r.amount for r in got.collect()} == {"t1": Decimal(5), "t2": Decimal(8), "t3": Decimal(1)}
    assert {r.transaction_id for r in current.merge_transactions("ledger_under_test", first, inst).collect()} == {"t1", "t2", "t3"}
    assert old.count() == 2
