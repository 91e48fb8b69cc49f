"""Open-ended insight jobs on small series built here, plus the category model."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F
from bankfeeds.plans.insights import (
    current_transactions, find_recurring, match_transfers, monthly_net_worth, net_worth_history, score_spending, spend_rows)
from bankfeeds.runtime import load_table
from tests.conftest import assert_same, data_dir

TX = ("transaction_id long, fetched_at timestamp, account_id long, date date, amount decimal(28,6), "
      "merchant_name string, name string, pending boolean, pending_transaction_id long")
ACCOUNTS = "account_id long, user_id long, type string, currency string, balance decimal(28,6), balance_date date"
FETCHED = dt.datetime(2025, 1, 1)


def tx_rows(spark, rows, fetched=FETCHED):
    """Made-up posted transactions: (id, account, date, amount, merchant)."""
    return spark.createDataFrame([(i, fetched, acct, day, Decimal(str(amt)), desc, desc, False, None)
                                  for i, acct, day, amt, desc in rows], TX)


def test_current_transactions_keep_latest_fetch_and_drop_replaced_pending(spark):
    day = dt.date(2024, 1, 3)
    first = tx_rows(spark, [(1, 1, day, 5, "a"), (2, 1, day, 7, "b")]).withColumn("pending", F.col("transaction_id") == 2)
    later = tx_rows(spark, [(1, 1, day, 6, "a"), (3, 1, day, 8, "b")], FETCHED + dt.timedelta(days=9)).withColumn(
        "pending_transaction_id", F.when(F.col("transaction_id") == 3, F.lit(2).cast("long")))
    got = current_transactions(first.union(later).union(later)).collect()
    assert sorted((r.transaction_id, int(r.amount)) for r in got) == [(1, 6), (3, 8)]


def test_recurring_finds_steady_series_only(spark):
    start = dt.date(2024, 1, 3)
    rows = []
    # Made-up series: a monthly subscription, a weekly class, and noise.
    for i in range(6):
        rows.append((i, 1, start + dt.timedelta(days=30 * i + (i % 2)), 9.99, " StreamCo "))
        rows.append((10 + i, 1, start + dt.timedelta(days=7 * i), 12.0, "Yoga"))
        rows.append((20 + i, 1, start + dt.timedelta(days=[0, 3, 40, 41, 90, 200][i]), 5 + 17 * i, "Corner Shop"))
    rows.append((30, 2, start, 9.99, "StreamCo"))
    tx = tx_rows(spark, rows)
    again = tx_rows(spark, rows, FETCHED + dt.timedelta(days=30))
    for fetched in (tx, tx.union(again)):
        got = find_recurring(spend_rows(current_transactions(fetched))).collect()
        assert sorted((r.account_id, r.merchant, r.period, r.n) for r in got) == [
            (1, "streamco", "monthly", 6), (1, "yoga", "weekly", 6)]


def test_anomaly_scores_flag_outlier(spark):
    day = dt.date(2024, 3, 1)
    rows = [(i, 1, day, a, "Shop") for i, a in enumerate([10, 11, 9, 10.5, 9.5, 10, 250])]
    rows += [(99, 2, day, 5, "Shop")]
    got = {r.transaction_id: r for r in score_spending(spend_rows(tx_rows(spark, rows))).collect()}
    assert got[6].anomalous and not got[0].anomalous
    assert got[99].score is None


def test_transfers_pair_nearest_days_and_every_equal_amount(spark):
    d, later = dt.date(2024, 5, 10), lambda n: dt.date(2024, 5, 10) + dt.timedelta(days=n)
    rows = [(1, 1, d, 100, "Transfer"), (2, 2, later(1), -100, "Transfer"), (3, 2, later(3), -100, "Transfer"),
            (4, 1, d, 55, "Transfer"), (5, 3, d, -55, "another user"), (6, 1, d, 70, "x"), (7, 2, later(9), -70, "too late"),
            (8, 1, d, 80, "paid"), (9, 1, d, -80, "refund to the same account")]
    rows += [(1000 + i, 1, later(i % 2), 25, "out") for i in range(300)]
    rows += [(2000 + i, 2, later(i % 3), -25, "in") for i in range(300)]
    accounts = spark.createDataFrame([(1, 1, "depository", "USD", None, None), (2, 1, "depository", "USD", None, None),
                                      (3, 2, "depository", "USD", None, None)], ACCOUNTS)
    got = match_transfers(tx_rows(spark, rows), accounts).collect()
    assert [(r.out_transaction_id, r.in_transaction_id, r.days_apart) for r in got if r.amount != 25] == [(1, 2, 1)]
    many = [r for r in got if r.amount == 25]
    assert len({r.out_transaction_id for r in many}) == len({r.in_transaction_id for r in many}) == len(many) == 300


def test_net_worth_of_small_case(spark):
    accounts = spark.createDataFrame(
        [(1, 1, "depository", "USD", Decimal(100), dt.date(2024, 4, 10)), (2, 1, "credit", "USD", Decimal(30), dt.date(2024, 3, 5)),
         (3, 1, None, None, Decimal(30), dt.date(2024, 3, 5))], ACCOUNTS)
    tx = tx_rows(spark, [(1, 1, dt.date(2024, 1, 20), 10, "a"), (2, 1, dt.date(2024, 3, 2), 5, "b"),
                         (3, 1, dt.date(2024, 4, 11), 99, "after the balance")])
    got = monthly_net_worth(tx, accounts).orderBy("month").collect()
    assert [(r.month.month, r.accounts, int(r.net_worth)) for r in got] == [(1, 1, 105), (2, 1, 105), (3, 2, 70), (4, 2, 70)]


def test_net_worth_matches_brute_force(spark):
    d = data_dir("odd")
    tx = [r for r in current_transactions(load_table(spark, d, "account_transactions")).collect()
          if not r.pending and r.date and r.amount is not None]
    accounts = [a for a in load_table(spark, d, "linked_accounts").collect()
                if a.balance is not None and a.balance_date and a.currency]
    by_account, months = {}, {}
    for t in tx:
        by_account.setdefault(t.account_id, []).append(t)
    number = lambda day: day.year * 12 + day.month - 1
    for a in accounts:
        own = [t for t in by_account.get(a.account_id, []) if t.date <= a.balance_date]
        first = min((number(t.date) for t in own), default=number(a.balance_date))
        months.setdefault((a.user_id, a.currency), []).append((a, own, first))
    want = []
    for (user, currency), owned in months.items():
        for m in range(min(f for _, _, f in owned), max(number(a.balance_date) for a, _, _ in owned) + 1):
            counted = [(a, own) for a, own, first in owned if first <= m]
            worth = sum((-a.balance if a.type in ("credit", "loan") else a.balance)
                        + sum(t.amount for t in own if number(t.date) > m) for a, own in counted)
            want.append({"user_id": user, "currency": currency, "month": dt.date(m // 12, m % 12 + 1, 1),
                         "accounts": len(counted), "net_worth": Decimal(worth)})
    assert_same(net_worth_history(spark, d), want)


def test_category_model_quality(spark):
    from bankfeeds.plans.current import latest_transactions
    from bankfeeds.plans.feeds import envelopes, institutions
    from bankfeeds.plans.models import transaction_category_model
    d = data_dir("sf0.01")
    pred = transaction_category_model(spark, d)
    tx = (latest_transactions(envelopes(spark, d), institutions(spark, d))
          .filter(F.coalesce("category", F.lit("")) != "")
          .withColumn("label", F.substring_index("category", "|", 1)))
    held = tx.filter(F.col("transaction_id").rlike("[0-9]$"))
    joined = held.join(pred, ["institution_id", "transaction_id"])
    assert joined.count() == held.count() == pred.count()
    accuracy = joined.select(F.avg((F.col("predicted") == F.col("label")).cast("double"))).first()[0]
    top = (tx.filter(~F.col("transaction_id").rlike("[0-9]$")).groupBy("label").count()
           .orderBy(F.desc("count")).first()["label"])
    majority = held.select(F.avg((F.col("label") == top).cast("double"))).first()[0]
    assert accuracy >= 0.6 and accuracy >= majority + 0.2
    scores = pred.select(F.min("score"), F.max("score")).first()
    assert 0 <= scores[0] <= scores[1] <= 1


def test_as_many_transfers_as_possible():
    """Counts made up for the test; single rows are matched by exchanging partners until nothing improves."""
    from bankfeeds.plans.insights import _match_days
    rng = random.Random(5)
    cases = [[dict(day=1, account_id=a, n_out=o, n_in=i) for a, o, i in [(1, 1, 0), (2, 0, 1), (3, 1, 1)]]]
    cases += [[dict(day=day, account_id=a, n_out=rng.choice([0, 0, 1, 2]), n_in=rng.choice([0, 0, 1, 2]))
               for day in range(rng.randint(1, 8)) for a in range(rng.randint(1, 4))] for _ in range(200)]
    for days in cases:
        sent = [(d["account_id"], d["day"], n) for d in days for n in range(1, d["n_out"] + 1)]
        received = [(d["account_id"], d["day"], n) for d in days for n in range(1, d["n_in"] + 1)]
        partner = {}

        def place(a, seen):
            for b in received:
                if b not in seen and a[0] != b[0] and abs(a[1] - b[1]) <= 3:
                    seen.add(b)
                    if b not in partner or place(partner[b], seen):
                        partner[b] = a
                        return True
            return False

        most = sum(place(a, set()) for a in sent)
        pairs = [((oa, od, of + k), (ia, idy, first + k)) for oa, od, of, ia, idy, first, n in _match_days(days, 3) for k in range(n)]
        assert len(pairs) == most
        assert len({a for a, _ in pairs}) == len({b for _, b in pairs}) == most
        assert all(a in sent and b in received and a[0] != b[0] and abs(a[1] - b[1]) <= 3 for a, b in pairs)
