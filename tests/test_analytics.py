"""Analytics over current-state tables against brute-force Python versions."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest

from bankfeeds.plans import accounts
from tests import brute_force as ref
from tests.conftest import assert_same, data_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    d = data_dir(request.param)
    envs, inst = ref.rows(d, "api_responses"), ref.rows(d, "institutions")
    return d, envs, inst


def current(envs, inst):
    return ref.latest(ref.plaid_transactions(envs, inst), ("institution_id", "transaction_id"),
                      ("fetched_at", "run_id", "row_pos"))


def spend(envs, inst):
    out = []
    for t in current(envs, inst):
        if t["pending"] is False and t["date"] is not None and t["amount"] is not None \
                and t["amount"] > 0:
            out.append({**t, "merchant": ref.fold(t["merchant_name"])})
    return out


def test_unified_and_activity(spark, tables):
    d, envs, inst = tables
    u = ref.unified(envs, inst)
    assert_same(accounts.unified_transactions(spark, d), u)
    groups = defaultdict(list)
    for t in u:
        if t["account_id"] is not None:
            groups[(t["provider"], t["source_id"], t["account_id"])].append(t)
    expected = []
    for (p, s, a), ts in groups.items():
        dates = [t["date"] for t in ts if t["date"] is not None]
        amts = [t["amount"] for t in ts if t["amount"] is not None]
        expected.append({"provider": p, "source_id": s, "account_id": a, "n": len(ts),
                         "n_pending": sum(1 for t in ts if t["pending"]),
                         "first_date": min(dates) if dates else None,
                         "last_date": max(dates) if dates else None,
                         "money_in": sum((x for x in amts if x > 0), Decimal(0)),
                         "money_out": sum((x for x in amts if x < 0), Decimal(0))})
    assert_same(accounts.account_activity_summary(spark, d), expected)


def test_merchant_category_and_top(spark, tables):
    d, envs, inst = tables
    rows = spend(envs, inst)
    mm = defaultdict(lambda: [Decimal(0), 0])
    cat = defaultdict(lambda: [Decimal(0), 0])
    tot = defaultdict(Decimal)
    for t in rows:
        month = t["date"].replace(day=1)
        top = (t["category"] or "").split("|", 1)[0] or "Uncategorized"
        c = cat[(t["institution_id"], t["account_id"], top, month)]
        c[0] += t["amount"]
        c[1] += 1
        if t["merchant"]:
            m = mm[(t["institution_id"], t["merchant"], month)]
            m[0] += t["amount"]
            m[1] += 1
            tot[(t["institution_id"], t["account_id"], t["merchant"])] += t["amount"]
    assert_same(accounts.merchant_monthly_spend(spark, d),
                [{"institution_id": k[0], "merchant": k[1], "month": k[2], "spend": v[0], "n": v[1]}
                 for k, v in mm.items()])
    assert_same(accounts.category_spend(spark, d),
                [{"institution_id": k[0], "account_id": k[1], "category_top": k[2], "month": k[3],
                  "spend": v[0], "n": v[1]} for k, v in cat.items()])
    per_acct = defaultdict(list)
    for (i, a, m), v in tot.items():
        per_acct[(i, a)].append((m, v))
    top5 = []
    for (i, a), ms in per_acct.items():
        ms.sort(key=lambda x: (-x[1], x[0].encode("utf-8")))
        top5 += [{"institution_id": i, "account_id": a, "rank": r + 1, "merchant": m, "spend": v}
                 for r, (m, v) in enumerate(ms[:5])]
    assert_same(accounts.top_merchants_per_account(spark, d), top5)


def test_approximate_jobs_within_bounds(spark, tables):
    d, envs, inst = tables
    rows = [t for t in spend(envs, inst) if t["merchant"]]
    by_inst = defaultdict(list)
    for t in rows:
        by_inst[t["institution_id"]].append(t["merchant"])
    distinct = {r.institution_id: r for r in accounts.approx_distinct_merchants(spark, d).collect()}
    assert set(distinct) == set(by_inst)
    for i, ms in by_inst.items():
        exact = len(set(ms))
        assert abs(distinct[i].merchants - exact) <= 0.05 * exact
        assert distinct[i].n_rows == len(ms)
    top = {(r.institution_id, r.merchant): r.share for r in accounts.approx_top_merchants(spark, d).collect()}
    for i, ms in by_inst.items():
        n = len(ms)
        counts = defaultdict(int)
        for m in ms:
            counts[m] += 1
        for m, c in counts.items():
            if c >= 0.01 * n:
                assert abs(top[(i, m)] - c / n) <= 0.005
            if c < 0.005 * n:
                assert (i, m) not in top
    u = [t for t in ref.unified(envs, inst) if t["amount"] is not None and t["amount"] < 0]
    groups = defaultdict(list)
    for t in u:
        groups[(t["provider"], t["currency"])].append(-t["amount"])
    got = {(r.provider, r.currency): r for r in accounts.approx_spend_quantiles(spark, d).collect()}
    assert set(got) == set(groups)
    for k, vals in groups.items():
        vals.sort()
        n = len(vals)
        assert got[k].n == n
        for q, v in ((0.5, got[k].p50), (0.9, got[k].p90), (0.99, got[k].p99)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_snapshot_views(spark, tables):
    d, envs, inst = tables
    snap = ref.latest(ref.account_states(envs, inst), ("source_id", "account_id"),
                      ("fetched_at", "run_id"))
    totals = defaultdict(lambda: [0, 0, None, 0])
    for a in snap:
        t = totals[(a["provider"], a["currency"])]
        t[0] += 1
        if a["balance"] is not None:
            t[1] += 1
            t[2] = a["balance"] if t[2] is None else t[2] + a["balance"]
            t[3] += a["balance"] < 0
    assert_same(accounts.currency_balance_totals(spark, d),
                [{"provider": k[0], "currency": k[1], "n_accounts": v[0], "n_with_balance": v[1],
                  "total": v[2], "negative": v[3]} for k, v in totals.items()])
    over = [a for a in snap if a["balance"] is not None and a["balance"] < 0
            and not (a["provider"] == "plaid" and a["type"] in ("credit", "loan"))]
    assert_same(accounts.overdraft_accounts(spark, d), over,
                ["provider", "source_id", "account_id", "type", "balance", "currency"])
    last = defaultdict(lambda: None)
    for t in ref.unified(envs, inst):
        k = (t["source_id"], t["account_id"])
        if t["date"] is not None and (last[k] is None or t["date"] > last[k]):
            last[k] = t["date"]
    dormant = []
    for a in snap:
        as_of = a["fetched_at"].date()
        ld = last[(a["source_id"], a["account_id"])]
        if ld is None or ld < as_of - dt.timedelta(days=90):
            dormant.append({**a, "as_of": as_of, "last_date": ld})
    assert_same(accounts.dormant_accounts(spark, d), dormant,
                ["provider", "source_id", "account_id", "as_of", "last_date"])


def test_pending_and_duplicates(spark, tables):
    d, envs, inst = tables
    tx = current(envs, inst)
    replaced = {(t["institution_id"], t["pending_transaction_id"]) for t in tx
                if t["pending"] is False and t["pending_transaction_id"]}
    ids = {(t["institution_id"], t["transaction_id"]) for t in tx}
    expected = []
    for t in tx:
        if t["pending"] is True and (t["institution_id"], t["transaction_id"]) in replaced:
            continue
        named = bool(t["pending_transaction_id"]) and (t["institution_id"], t["pending_transaction_id"]) in ids
        expected.append({**t, "replaced_pending": named})
    assert_same(accounts.pending_resolution(spark, d), expected,
                ["institution_id", "transaction_id", "account_id", "amount", "date", "pending",
                 "replaced_pending"])
    u = ref.unified(envs, inst)
    top_run = defaultdict(str)
    for t in u:
        if t["provider"] == "tink":
            k = (t["source_id"], t["transaction_id"])
            top_run[k] = max(top_run[k], t["run_id"])
    groups = defaultdict(set)
    for t in u:
        if t["provider"] == "tink" and t["run_id"] != top_run[(t["source_id"], t["transaction_id"])]:
            continue
        key = (t["provider"], t["source_id"], t["account_id"], t["date"], t["amount"],
               ref.fold(t["description"]))
        if any(v is None for v in key) or t["transaction_id"] is None:
            continue
        groups[key].add(t["transaction_id"])
    dups = [{"provider": k[0], "source_id": k[1], "account_id": k[2], "date": k[3], "amount": k[4],
             "description_key": k[5], "n": len(v), "ids": sorted(v)}
            for k, v in groups.items() if len(v) >= 2]
    assert_same(accounts.duplicate_transaction_candidates(spark, d), dups)


def test_dashboard_and_iban(spark, tables):
    d, envs, inst = tables
    rows = []
    for e in ref.usable(envs, "plaid_accounts", inst):
        for a in ref.records(e):
            b = a.get("balances") or {}
            cur = b.get("current")
            rows.append({"institution_id": e["source_id"], "account_id": a.get("account_id"),
                         "name": a.get("name"), "type": a.get("type"), "subtype": a.get("subtype"),
                         "current_balance": None if cur is None else Decimal(str(cur)).quantize(ref.SIX),
                         "currency": b.get("iso_currency_code"), "as_of": e["fetched_at"],
                         "fetched_at": e["fetched_at"], "run_id": e["run_id"]})
    latest = ref.latest(rows, ("institution_id", "account_id"), ("fetched_at", "run_id"))
    assert_same(accounts.dashboard_account_summary(spark, d), latest,
                ["institution_id", "account_id", "name", "type", "subtype", "current_balance",
                 "currency", "as_of"])
    ibans = set()
    for e in ref.usable(envs, "tink_accounts", inst):
        for a in ref.records(e):
            iban = ((a.get("identifiers") or {}).get("iban") or {}).get("iban")
            if iban is not None:
                ibans.add((e["source_id"], a.get("id"), iban))
    expected = []
    for s, i, iban in ibans:
        n = "".join(ch for ch in iban if not ch.isspace()).upper()
        ok = (15 <= len(n) <= 34 and n[:2].isalpha() and n[:2].isascii() and n[2:4].isdigit()
              and all(ch.isascii() and ch.isalnum() for ch in n))
        if ok:
            r = n[4:] + n[:4]
            ok = int("".join(str(int(ch, 36)) for ch in r)) % 97 == 1
        expected.append({"source_id": s, "id": i, "iban": iban, "normalized": n, "valid": ok})
    assert_same(accounts.iban_check(spark, d), expected)
