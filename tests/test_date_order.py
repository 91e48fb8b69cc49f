"""Dates read in the order of their statement, against plain Python, on lines made up for the test."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

import pytest

from bankfeeds.operators.statements import with_posted_date
from bankfeeds.plans.statements import in_statement_order
from tests.conftest import assert_same, data_dir


def reading(text: str | None, day_first: bool) -> dt.date | None:
    m = re.fullmatch(r"(\d{1,2})([/-])(\d{1,2})\2(\d{4}|\d{2})", (text or "").strip())
    if not m or len(m[4]) == 2 and m[2] == "-":
        return None
    day, month = (int(m[1]), int(m[3])) if day_first else (int(m[3]), int(m[1]))
    try:
        return dt.date(int(m[4]) + (2000 if len(m[4]) == 2 else 0), month, day)
    except ValueError:
        return None


def expected(rows: list) -> list[dict]:
    votes = Counter()
    for r in rows:
        day, month = reading(r.posted_transactions_date, True), reading(r.posted_transactions_date, False)
        votes[r.statement_id] += (month is None) - (day is None)
    out = []
    for r in rows:
        v = votes[r.statement_id]
        settled = reading(r.posted_transactions_date, v > 0) if v else None
        out.append({"statement_id": r.statement_id, "row_pos": r.row_pos, "posted_date": settled or r.posted_date,
                    "date_order": "day_first" if v > 0 else "month_first" if v < 0 else None})
    return out


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_statements(spark, tables):
    lines = spark.read.parquet(f"{data_dir(tables)}/statement_lines.parquet").select("statement_id", "row_pos", "posted_transactions_date")
    want = expected(with_posted_date(lines).collect())
    assert_same(in_statement_order(lines), want, list(want[0]))


def test_examples(spark):
    texts = {"us": ["04/13/2024", "03/04/2024", " 3-4-2024 ", "2024-05-06", None], "short": ["13/04/24", "03/04/24", "99/99/24"],
             "even": ["13/04/2024", "04/13/2024", "03/04/2024"], "none": ["03/04/2024", "nan", ""]}
    lines = spark.createDataFrame([(s, i, t) for s, group in texts.items() for i, t in enumerate(group)],
                                  "statement_id string, row_pos long, posted_transactions_date string")
    got = {(r.statement_id, r.row_pos): r.posted_date for r in in_statement_order(lines).collect()}
    assert got["us", 1] == got["us", 2] == dt.date(2024, 3, 4)
    assert got["short", 1] == got["even", 2] == got["none", 0] == dt.date(2024, 4, 3)
    assert got["us", 4] is got["short", 2] is None
    assert_same(in_statement_order(lines), expected(with_posted_date(lines).collect()), ["statement_id", "row_pos", "posted_date", "date_order"])
