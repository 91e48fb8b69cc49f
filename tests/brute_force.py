"""Brute-force Python versions of the envelope jobs, for comparison.

Written independently of the Spark code: plain ``json`` parsing and loops
over the rows of small tables.  Only suitable for test-sized inputs.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq

KEY = ("run_id", "source_id", "kind", "page_offset")
RECORDS = {"plaid_accounts": "accounts", "plaid_auth": "accounts", "plaid_identity": "accounts",
           "plaid_transactions": "transactions", "tink_accounts": "accounts",
           "tink_transactions": "transactions"}
SIX = Decimal("0.000001")


def rows(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def parse(body):
    """Parsed body, or the string 'corrupt', or None for no body."""
    if body is None:
        return None
    try:
        doc = json.loads(body, parse_float=Decimal)
    except ValueError:
        return "corrupt"
    return doc if isinstance(doc, dict) else "corrupt"


def records(env: dict) -> list:
    doc = parse(env["body"])
    if not isinstance(doc, dict):
        return []
    arr = doc.get(RECORDS[env["kind"]])
    return arr if isinstance(arr, list) else []


def route(env: dict) -> tuple[str, int | None, bool]:
    doc = parse(env["body"])
    corrupt = doc == "corrupt"
    if env["kind"] == "plaid_auth" and env["error_code"] == "PRODUCT_NOT_SUPPORTED":
        r = "unsupported"
    elif env["error_code"] is not None or env["body"] is None or corrupt:
        r = "error"
    else:
        r = "ok"
    n = len(records(env)) if r == "ok" else None
    return r, n, corrupt


def dedupe(envs: list[dict]) -> list[dict]:
    seen, out = set(), []
    for e in envs:
        k = tuple(e[c] for c in KEY)
        if k not in seen:
            seen.add(k)
            out.append(e)
    return out


def select(envs: list[dict], institutions: list[dict]) -> list[dict]:
    allowed = set()
    for i in institutions:
        if i["enabled"]:
            allowed.add((i["source_id"], "accounts"))
            for p in i["products"] or []:
                allowed.add((i["source_id"], p))
    return [e for e in envs if (e["source_id"], e["kind"].split("_", 1)[1]) in allowed]


def usable(envs: list[dict], kind: str, institutions=None) -> list[dict]:
    out = [e for e in envs if e["kind"] == kind]
    if institutions is not None:
        out = select(out, institutions)
    return [e for e in dedupe(out) if route(e)[0] == "ok"]


def decode(value) -> Decimal:
    value = value if isinstance(value, dict) else {}
    u, s = value.get("unscaledValue"), value.get("scale")
    try:
        u = Decimal(str(u)) if u is not None else Decimal(0)
        s = int(str(s)) if s is not None else 0
    except (InvalidOperation, ValueError):
        return Decimal(0).quantize(SIX)
    return (u.scaleb(-s)).quantize(SIX, rounding=ROUND_HALF_UP)


def iso_date(text):
    if not isinstance(text, str) or len(text) != 10:
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def minus_months(d: dt.date, months: int) -> dt.date:
    y, m = divmod(d.year * 12 + d.month - 1 - months, 12)
    m += 1
    for day in (d.day, 30, 29, 28):
        try:
            return dt.date(y, m, min(d.day, day))
        except ValueError:
            continue
    raise ValueError(d)


def kept_pages(envs: list[dict], page_size: int = 100) -> dict:
    """(run, source) -> list of kept (offset, n)."""
    pages: dict = {}
    for e in dedupe([e for e in envs if e["kind"] == "plaid_transactions"]):
        r, n, _ = route(e)
        pages.setdefault((e["run_id"], e["source_id"]), []).append((e["page_offset"], r, n))
    out = {}
    for key, ps in pages.items():
        ps.sort()
        kept, total, short = [], 0, False
        for off, r, n in ps:
            if r != "ok" or off != total or short:
                break
            kept.append((off, n))
            total += n
            short = n < page_size
        out[key] = (kept, ps)
    return out


def plaid_transactions(envs, institutions, years=2):
    sel = select([e for e in envs if e["kind"] == "plaid_transactions"], institutions)
    pages = kept_pages(sel)
    keep = {(k[0], k[1], off) for k, (kept, _) in pages.items() for off, _ in kept}
    out = []
    for e in dedupe(sel):
        if (e["run_id"], e["source_id"], e["page_offset"]) not in keep:
            continue
        as_of = e["fetched_at"].date()
        for pos, t in enumerate(records(e)):
            d = iso_date(t.get("date"))
            if d is None or not (minus_months(as_of, 12 * years) <= d <= as_of):
                continue
            cat = t.get("category")
            out.append({
                "run_id": e["run_id"], "row_pos": e["page_offset"] + pos,
                "institution_id": e["source_id"], "account_id": t.get("account_id"),
                "transaction_id": t.get("transaction_id"),
                "amount": None if t.get("amount") is None else Decimal(str(t["amount"])).quantize(SIX),
                "date": d, "pending": t.get("pending"), "merchant_name": t.get("merchant_name"),
                "name": t.get("name"),
                "category": "" if cat is None else "|".join("" if c is None else c for c in cat),
                "transaction_type": t.get("transaction_type"),
                "payment_channel": t.get("payment_channel"),
                "pending_transaction_id": t.get("pending_transaction_id") or "",
                "iso_currency_code": t.get("iso_currency_code"), "fetched_at": e["fetched_at"]})
    return out


def latest(rows_: list[dict], key: tuple, order: tuple) -> list[dict]:
    best: dict = {}
    for r in rows_:
        k = tuple(r[c] for c in key)
        o = tuple(r[c] for c in order)
        if k not in best or o > best[k][0]:
            best[k] = (o, r)
    return [r for _, r in best.values()]


def tink_transactions(envs, institutions):
    out = []
    for e in usable(envs, "tink_transactions", institutions):
        for pos, t in enumerate(records(e)):
            amount = t.get("amount") or {}
            out.append({
                "run_id": e["run_id"], "source_id": e["source_id"], "page_offset": e["page_offset"],
                "pos": pos, "id": t.get("id"), "accountId": t.get("accountId"),
                "date": iso_date((t.get("dates") or {}).get("booked")),
                "description": (t.get("descriptions") or {}).get("display"),
                "amount": decode(amount.get("value")), "currency": amount.get("currencyCode"),
                "status": t.get("status"), "type": (t.get("types") or {}).get("type"),
                "providerTransactionId": (t.get("identifiers") or {}).get("providerTransactionId")})
    return out


def account_states(envs, institutions):
    out = []
    for e in usable(envs, "plaid_accounts", institutions):
        for a in records(e):
            b = a.get("balances") or {}
            cur = b.get("current")
            out.append({"provider": "plaid", "source_id": e["source_id"],
                        "account_id": a.get("account_id"), "name": a.get("name"),
                        "type": a.get("type"),
                        "balance": None if cur is None else Decimal(str(cur)).quantize(SIX),
                        "currency": b.get("iso_currency_code"), "run_id": e["run_id"],
                        "fetched_at": e["fetched_at"]})
    for e in usable(envs, "tink_accounts", institutions):
        for a in records(e):
            amt = ((a.get("balances") or {}).get("available") or {}).get("amount") or {}
            out.append({"provider": "tink", "source_id": e["source_id"], "account_id": a.get("id"),
                        "name": a.get("name"), "type": a.get("type"),
                        "balance": decode(amt.get("value")), "currency": amt.get("currencyCode"),
                        "run_id": e["run_id"], "fetched_at": e["fetched_at"]})
    return out


def unified(envs, institutions):
    tx = latest(plaid_transactions(envs, institutions), ("institution_id", "transaction_id"),
                ("fetched_at", "run_id", "row_pos"))
    out = [{"provider": "plaid", "source_id": t["institution_id"], "run_id": t["run_id"],
            "account_id": t["account_id"], "transaction_id": t["transaction_id"], "date": t["date"],
            "amount": None if t["amount"] is None else -t["amount"],
            "currency": t["iso_currency_code"], "description": t["name"], "pending": t["pending"]}
           for t in tx]
    for t in tink_transactions(envs, institutions):
        out.append({"provider": "tink", "source_id": t["source_id"], "run_id": t["run_id"],
                    "account_id": t["accountId"], "transaction_id": t["id"], "date": t["date"],
                    "amount": t["amount"], "currency": t["currency"],
                    "description": t["description"],
                    "pending": None if t["status"] is None else t["status"] == "PENDING"})
    return out


def fold(text):
    """Stripped (Unicode whitespace) and lower-cased, as the matching key."""
    return None if text is None else text.strip(WHITESPACE).lower()


WHITESPACE = ("\t\n\x0b\x0c\r \x85\xa0 " + "".join(chr(c) for c in range(0x2000, 0x200b))
              + "    　")
