"""Envelope jobs against brute-force Python versions on the test tables."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from bankfeeds.plans import accounts, current, exports, feeds
from tests import brute_force as ref
from tests.conftest import assert_same, data_dir

SCALES = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def tables(request):
    d = data_dir(request.param)
    return d, ref.rows(d, "api_responses"), ref.rows(d, "institutions")


def test_route_responses(spark, tables):
    d, envs, _ = tables
    expected = []
    for e in envs:
        r, n, _ = ref.route(e)
        expected.append({**e, "route": r, "n_records": n})
    assert_same(feeds.route_responses(spark, d), expected,
                ["run_id", "source_id", "kind", "page_offset", "fetched_at", "route", "n_records"])


def test_read_responses(spark, tables):
    d, envs, _ = tables
    expected = []
    for e in envs:
        doc = ref.parse(e["body"])
        n = len(ref.records(e)) if isinstance(doc, dict) else None
        expected.append({**e, "corrupt": doc == "corrupt", "n_records": n})
    assert_same(feeds.read_responses(spark, d), expected,
                ["run_id", "source_id", "kind", "page_offset", "error_code", "corrupt", "n_records"])


def test_select_sources_and_dedupe(spark, tables):
    d, envs, inst = tables
    cols = ["run_id", "source_id", "kind", "page_offset", "error_code", "body", "fetched_at"]
    assert_same(feeds.select_sources(spark, d), ref.select(envs, inst), cols)
    copies = Counter(tuple(e[c] for c in ref.KEY) for e in envs)
    expected = [{**e, "copies": copies[tuple(e[c] for c in ref.KEY)]} for e in ref.dedupe(envs)]
    assert_same(feeds.dedupe_responses(spark, d), expected, [*cols, "copies"])


def _reason(e):
    r, _, corrupt = ref.route(e)
    if r == "unsupported":
        return "unsupported"
    if corrupt:
        return "corrupt"
    if e["body"] is None:
        return "no_body"
    return e["error_code"]


def test_quarantine_and_error_summary(spark, tables):
    d, envs, inst = tables
    bad = [e for e in ref.dedupe(ref.select(envs, inst)) if ref.route(e)[0] != "ok"]
    expected = [{**e, "reason": _reason(e)} for e in bad]
    assert_same(feeds.response_quarantine(spark, d), expected,
                ["run_id", "source_id", "kind", "page_offset", "fetched_at", "reason"])
    groups = defaultdict(list)
    for e in ref.dedupe(envs):
        if ref.route(e)[0] != "ok":
            groups[(e["source_id"], e["kind"], _reason(e))].append(e)
    summary = [{"source_id": k[0], "kind": k[1], "reason": k[2], "n": len(v),
                "runs": len({e["run_id"] for e in v}),
                "first_at": min(e["fetched_at"] for e in v),
                "last_at": max(e["fetched_at"] for e in v)} for k, v in groups.items()]
    assert_same(feeds.response_error_summary(spark, d), summary)


def test_ingest_counts(spark, tables):
    d, envs, _ = tables
    acc = defaultdict(lambda: [0, 0, 0])
    for e in ref.dedupe(envs):
        r, n, _ = ref.route(e)
        n = n if r == "ok" else 0
        k, s, p = e["kind"], e["source_id"], e["page_offset"]
        for level, key in ((0, (k, s, p)), (1, (k, s, None)), (2, (k, None, None)),
                           (3, (None, None, None))):
            a = acc[(level, *key)]
            a[0] += 1
            a[1] += r != "ok"
            a[2] += n
    expected = [{"level": k[0], "kind": k[1], "source_id": k[2], "page_offset": k[3],
                 "responses": v[0], "failed": v[1], "records": v[2]} for k, v in acc.items()]
    assert_same(feeds.ingest_counts(spark, d), expected)


def test_pages_and_gap_report(spark, tables):
    d, envs, _ = tables
    pages = ref.kept_pages(envs)
    kept = [{"run_id": k[0], "source_id": k[1], "page_offset": off, "n_records": n}
            for k, (ks, _) in pages.items() for off, n in ks]
    assert_same(feeds.assemble_pages(spark, d), kept)
    report = []
    for (run, src), (ks, all_pages) in pages.items():
        total = sum(n for _, n in ks)
        offsets = {p[0]: p for p in all_pages}
        if not ks:
            ended = "no_start"
        elif ks[-1][1] < 100:
            ended = "short"
        elif total in offsets:
            ended = "failed"
        else:
            ended = "missing"
        report.append({"run_id": run, "source_id": src, "pages": len(all_pages),
                       "kept_pages": len(ks), "kept_records": total,
                       "dropped_pages": len(all_pages) - len(ks), "ended": ended})
    assert_same(feeds.page_gap_report(spark, d), report)


def test_trailing_window(spark, tables):
    d, envs, _ = tables
    expected = []
    for e in ref.usable(envs, "plaid_transactions"):
        as_of = e["fetched_at"].date()
        for pos, t in enumerate(ref.records(e)):
            day = ref.iso_date(t.get("date"))
            if day is not None and ref.minus_months(as_of, 24) <= day <= as_of:
                expected.append({"run_id": e["run_id"], "source_id": e["source_id"],
                                 "page_offset": e["page_offset"], "pos": pos,
                                 "transaction_id": t.get("transaction_id"), "date": day,
                                 "as_of": as_of})
    assert_same(feeds.trailing_window(spark, d), expected)


def test_plaid_transactions_export(spark, tables):
    d, envs, inst = tables
    assert_same(exports.plaid_transactions_export(spark, d), ref.plaid_transactions(envs, inst),
                exports.PLAID_TRANSACTION_COLUMNS)


def test_plaid_accounts_export(spark, tables):
    d, envs, inst = tables
    expected = []
    for e in ref.usable(envs, "plaid_accounts", inst):
        for a in ref.records(e):
            b = a.get("balances") or {}

            def dec(v):
                return None if v is None else ref.Decimal(str(v)).quantize(ref.SIX)
            expected.append({"run_id": e["run_id"], "institution_id": e["source_id"],
                             "account_id": a.get("account_id"), "name": a.get("name"),
                             "official_name": a.get("official_name"), "subtype": a.get("subtype"),
                             "type": a.get("type"), "mask": a.get("mask"),
                             "balances_current": dec(b.get("current")),
                             "balances_available": dec(b.get("available")),
                             "balances_limit": dec(b.get("limit")),
                             "iso_currency_code": b.get("iso_currency_code")})
    assert_same(exports.plaid_accounts_export(spark, d), expected, exports.PLAID_ACCOUNT_COLUMNS)


def test_plaid_identity_export(spark, tables):
    import json
    d, envs, inst = tables
    expected = []
    for e in ref.usable(envs, "plaid_identity", inst):
        for a in ref.records(e):
            owners = a.get("owners") or []
            expected.append({
                "run_id": e["run_id"], "institution_id": e["source_id"],
                "account_id": a.get("account_id"), "owners": json.dumps(owners, default=str),
                "names": [n for o in owners for n in ((o or {}).get("names") or [])],
                "emails": [(x or {}).get("data") for o in owners for x in ((o or {}).get("emails") or [])],
                "phones": [(x or {}).get("data") for o in owners
                           for x in ((o or {}).get("phone_numbers") or [])]})
    got = exports.plaid_identity_export(spark, d).collect()
    got = [{**r.asDict(), "owners": json.loads(r.owners, parse_float=ref.Decimal),
            "names": json.loads(r.names), "emails": json.loads(r.emails),
            "phones": json.loads(r.phones)} for r in got]
    want = [{**r, "owners": json.loads(r["owners"], parse_float=ref.Decimal)} for r in expected]
    cols = exports.PLAID_IDENTITY_COLUMNS
    from tests.conftest import as_rows
    assert as_rows(got, cols) == as_rows(want, cols)


def test_tink_exports_and_decode(spark, tables):
    d, envs, inst = tables
    assert_same(exports.tink_transactions_export(spark, d), ref.tink_transactions(envs, inst),
                exports.TINK_TRANSACTION_COLUMNS)
    decoded = []
    for kind in ("tink_accounts", "tink_transactions"):
        for e in ref.usable(envs, kind):
            for pos, r in enumerate(ref.records(e)):
                amt = (((r.get("balances") or {}).get("available") or {}).get("amount")
                       if kind == "tink_accounts" else r.get("amount")) or {}
                decoded.append({"run_id": e["run_id"], "source_id": e["source_id"], "kind": kind,
                                "page_offset": e["page_offset"], "pos": pos,
                                "record_id": r.get("id"), "value": ref.decode(amt.get("value")),
                                "currency": amt.get("currencyCode")})
    assert_same(exports.decode_scaled_amounts(spark, d), decoded)


def test_latest_state_tables(spark, tables):
    d, envs, inst = tables
    snap = ref.latest(ref.account_states(envs, inst), ("source_id", "account_id"),
                      ("fetched_at", "run_id"))
    assert_same(accounts.accounts_latest_snapshot(spark, d), snap, current.SNAPSHOT_COLUMNS)
    tx = ref.latest(ref.plaid_transactions(envs, inst), ("institution_id", "transaction_id"),
                    ("fetched_at", "run_id", "row_pos"))
    assert_same(accounts.transactions_upsert(spark, d), tx, accounts.TRANSACTION_COLUMNS)


def test_parse_kind_views(spark, tables):
    from bankfeeds.sources.responses import parse_kind
    d, envs, inst = tables
    env = spark.read.parquet(f"{d}/api_responses.parquet")
    for kind in ref.RECORDS:
        parsed = parse_kind(env, kind)
        mine = ref.dedupe([e for e in envs if e["kind"] == kind])
        corrupt = [e for e in mine if ref.route(e)[2]]
        assert_same(parsed.rejected, corrupt, ["run_id", "source_id", "kind", "page_offset", "body"])
        pages = [{**e, "route": ref.route(e)[0], "n_records": ref.route(e)[1]} for e in mine]
        assert_same(parsed.pages, pages, ["run_id", "source_id", "page_offset", "route", "n_records"])
        count = sum(len(ref.records(e)) for e in mine if ref.route(e)[0] == "ok")
        assert parsed.records.count() == count


def test_body_check_costs_one_value_not_the_body(spark):
    """Made-up bodies: a wrong number, text after the object, a cut object, two objects."""
    import datetime

    from bankfeeds.sources.responses import parse_kind, usable_records, with_route

    good = '{"accounts": [{"account_id": "a", "name": "One"}, {"account_id": "b", "name": "Two"}]}'
    bodies = {
        "good": good,
        "bad number": good.replace('"name": "One"', '"name": "One", "balances": {"current": "n/a"}'),
        "stray text": good + " trailing",
        "cut": good[:-5],
        "two": good + "," + good,
        "none": None,
    }
    at = datetime.datetime(2024, 1, 1)
    rows = [(run, "s", "plaid_accounts", 0, None, body, at) for run, body in bodies.items()]
    envelopes = spark.createDataFrame(
        rows, "run_id string, source_id string, kind string, page_offset long, error_code string, body string, "
              "fetched_at timestamp")
    corrupt = {r.run_id: r.corrupt for r in with_route(envelopes).collect()}
    assert corrupt == {"good": False, "bad number": False, "stray text": True, "cut": True, "two": True, "none": False}
    records, rejected = usable_records(envelopes, "plaid_accounts")
    expected = {("good", "a"), ("good", "b"), ("bad number", "a"), ("bad number", "b")}
    assert {(r.run_id, r.rec.account_id) for r in records.collect()} == expected
    assert {r.run_id for r in rejected.collect()} == {"stray text", "cut", "two"}
    parsed = parse_kind(envelopes, "plaid_accounts")
    assert {(r.run_id, r.rec.account_id) for r in parsed.records.collect()} == expected


def _shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("hashpartitioning")


def test_plaid_records_stay_where_they_were_parsed(spark, tables):
    d, _, _ = tables
    flat, _ = exports.flat_plaid_transactions(feeds.envelopes(spark, d), feeds.institutions(spark, d))
    assert flat.count() > 0 and _shuffles(flat) == 0


def test_tink_records_stay_where_they_were_parsed(spark, tables):
    d, _, _ = tables
    flat, _ = exports.flat_tink_transactions(feeds.envelopes(spark, d), feeds.institutions(spark, d), once=True)
    assert flat.count() > 0 and _shuffles(flat) == 0
