"""Edge cases of the column functions, on small rows built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from bankfeeds.functions.accounts import (
    account_mask, account_number, iban_normalized, iban_valid, pseudonym_columns)
from bankfeeds.functions.amounts import decode_scaled, parse_amount, signed_amount
from bankfeeds.functions.dates import parse_statement_date
from bankfeeds.functions.text import merge_parts, normalize_phone


def one_col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_parse_amount(spark):
    cases = {" 1,234.50 ": (Decimal("1234.5"), False), "1e3": (Decimal(1000), False),
             "1.234,56": (Decimal("1.23456"), False), "  \t": (Decimal(0), False),
             "(12.00)": (Decimal(0), True), "€5": (Decimal(0), True), "1_000": (Decimal(0), True),
             "inf": (Decimal(0), True), "12.00 CR": (Decimal(0), True), "N/A": (None, False),
             "": (None, False), "nan": (None, False), "-7.5": (Decimal("-7.5"), False),
             " 12 ": (Decimal(12), False)}
    df = one_col(spark, list(cases) + [None])
    value, invalid = parse_amount(F.col("v"))
    got = {r.v: (r.value, r.invalid) for r in df.select("v", value.alias("value"),
                                                       invalid.alias("invalid")).collect()}
    for text, (want, flag) in cases.items():
        assert got[text][1] == flag, text
        assert (got[text][0] is None) == (want is None), text
        if want is not None:
            assert got[text][0] == want, text
    assert got[None] == (None, False)
    absent = df.select(parse_amount(F.col("v"), F.lit(False))[0].alias("x")).distinct().collect()
    assert [r.x for r in absent] == [Decimal(0)]


def test_signed_amount(spark):
    rows = [(10, None, -10), (None, 7, 7), (10, 7, -10), (-10, 0, 0), (0, -7, 7), (None, None, None),
            (0, 2.675, 2.68), (0, 2.665, 2.66)]
    df = spark.createDataFrame([(None if d is None else Decimal(str(d)),
                                 None if c is None else Decimal(str(c))) for d, c, _ in rows],
                               "d decimal(28,6), c decimal(28,6)")
    got = [r.a for r in df.select(signed_amount(F.col("d"), F.col("c")).alias("a")).collect()]
    assert got == [None if w is None else Decimal(str(w)).quantize(Decimal("0.01")) for *_, w in rows]


def test_statement_dates(spark):
    cases = {"2024-1-5": dt.date(2024, 1, 5), "03/04/2024": dt.date(2024, 4, 3),
             "04/13/2024": dt.date(2024, 4, 13), "13-04-2024": dt.date(2024, 4, 13),
             "04-13-2024": dt.date(2024, 4, 13), "03/04/24": dt.date(2024, 3, 4),
             "5 Jan 2024": dt.date(2024, 1, 5), "5 JAN 2024": dt.date(2024, 1, 5),
             "Jan 5, 2024": dt.date(2024, 1, 5), "20240105": dt.date(2024, 1, 5),
             "2024/01/05": dt.date(2024, 1, 5), "2023-07-06T00:00:00": dt.date(2023, 7, 6),
             " 2024-01-05\t": dt.date(2024, 1, 5), "31/02/2024": None, "nan": None, "": None,
             "2024-01-05 junk": None, "13/13/2024": None}
    df = one_col(spark, list(cases))
    got = {r.v: r.d for r in df.select("v", parse_statement_date(F.col("v")).alias("d")).collect()}
    assert got == cases


def test_merge_parts(spark):
    df = spark.createDataFrame([(" a ", "NaN", "b"), (None, "None", ""), ("Nancy", "\tx ", "NULL")],
                               "a string, b string, c string")
    got = [r.m for r in df.select(merge_parts([F.col("a"), F.col("b"), F.col("c")]).alias("m")).collect()]
    assert got == ["a: b", "", "Nancy: x"]


def test_decode_scaled(spark):
    rows = [("-1799", "2", "-17.99"), ("13", "-3", "13000"), ("5", None, "5"), (None, None, "0"),
            ("123456789", "8", "1.234568"), ("7", "0", "7")]
    df = spark.createDataFrame([(u, s) for u, s, _ in rows], "u string, s string")
    got = [r.x for r in df.select(decode_scaled(F.col("u"), F.col("s")).alias("x")).collect()]
    assert got == [Decimal(w) for *_, w in rows]


def test_account_numbers_and_pseudonyms(spark):
    df = spark.createDataFrame([(7,), (123456789,)], "k long")
    n = account_number(F.col("k"))
    assert [(r.n, r.m) for r in df.select(n.alias("n"), account_mask(n).alias("m")).collect()] == [
        ("00000007", "0007"), ("123456789", "6789")]
    keys = spark.range(1, 400).withColumnRenamed("id", "k")
    cols = pseudonym_columns(F.col("k"), 42)
    a = keys.select("k", *[c.alias(x) for x, c in cols.items()])
    b = keys.repartition(7).select("k", *[c.alias(x) for x, c in cols.items()])
    assert sorted(a.collect()) == sorted(b.collect())
    for r in a.collect():
        assert 830000000 <= int(r.phone[4:]) <= 899999999 and r.phone.startswith("+353")
        assert r.email == r.name.lower().replace(" ", ".") + "@example.com"
        assert r.country == "US" and r.street and r.city and r.region and r.postal_code
    other = keys.select("k", pseudonym_columns(F.col("k"), 7)["name"].alias("name"))
    assert sorted(other.collect()) != sorted(a.select("k", "name").collect())


def test_iban(spark):
    # Examples in the public IBAN format; the last ones are deliberately broken.
    cases = {"GB82 WEST 1234 5698 7654 32": True, "DE89370400440532013000": True,
             "de89 3704 0044 0532 0130 00": True, "GB82WEST12345698765433": False,
             "GB82": False, "1234WEST12345698765432": False, "GB82-WEST-1234": False}
    df = one_col(spark, list(cases))
    got = {r.v: r.ok for r in df.select("v", iban_valid(iban_normalized(F.col("v"))).alias("ok")).collect()}
    assert got == cases


def test_normalize_phone(spark):
    df = one_col(spark, ["+1 (555) 000-0042", " 555.123 ", "abc", None])
    got = [r.p for r in df.select(normalize_phone(F.col("v")).alias("p")).collect()]
    assert got == ["+15550000042", "555123", None, None]


def test_utc_helpers_ignore_session_zone(spark):
    from bankfeeds.functions.dates import parse_utc_timestamp, utc_date
    df = spark.createDataFrame([("2024-03-01T23:30:00Z",), ("2024-03-01T23:30:00",),
                                ("2024-03-02T01:00:00+02:00",), ("junk",)], "v string")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = [r.d for r in df.select(utc_date(parse_utc_timestamp(F.col("v"))).alias("d")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == [dt.date(2024, 3, 1), dt.date(2024, 3, 1), dt.date(2024, 3, 1), None]
