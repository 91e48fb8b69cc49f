"""Booking order from balances, against a search over all pairs of lines."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from bankfeeds.operators import chains
from bankfeeds.plans.line_order import order_lines, statement_line_order, unsettled_statements
from bankfeeds.plans.statements import clean_amounts, sign_amounts
from bankfeeds.runtime import cut_lineage
from bankfeeds.schemas import STATEMENT_COLUMNS
from tests.conftest import data_dir

LINES = "statement_id string, row_pos long, " + ", ".join(f"{c} string" for c in STATEMENT_COLUMNS)


def links(usable):
    """``{line: line before}`` from ``{line: (amount, balance)}``, without closed circles."""
    after, before = defaultdict(list), defaultdict(list)
    for a, (_, left) in usable.items():
        for b, (amount, balance) in usable.items():
            if a != b and left + amount == balance:
                after[a].append(b)
                before[b].append(a)
    found = {b: a[0] for b, a in before.items() if len(a) == 1 and len(after[a[0]]) == 1}

    def circular(b):
        at = found[b]
        while at in found and at != b:
            at = found[at]
        return at == b

    return {b: a for b, a in found.items() if not circular(b)}


def check_positions(rows):
    by_statement = defaultdict(dict)
    for r in rows:
        by_statement[r.statement_id][r.row_pos] = r.position
    for places in by_statement.values():
        assert sorted(places.values()) == list(range(len(places)))
    for r in rows:
        if r.follows is not None:
            assert by_statement[r.statement_id][r.follows] == r.position - 1


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_tables(spark, tables):
    folder = data_dir(tables)
    headers = {r.statement_id: r.header for r in spark.read.parquet(f"{folder}/statement_files.parquet").collect()}
    amounts = {(r.statement_id, r.row_pos): r.amount for r in sign_amounts(spark, folder).collect()}
    usable = defaultdict(dict)
    for r in clean_amounts(spark, folder).collect():
        amount = amounts[r.statement_id, r.row_pos]
        bad = r.debit_invalid or r.credit_invalid or r.balance_invalid
        if not bad and amount is not None and r.balance is not None and "balance" in headers[r.statement_id]:
            usable[r.statement_id][r.row_pos] = (amount, round(r.balance, 2))
    want = {(s, b): a for s, lines in usable.items() for b, a in links(lines).items()}
    rows = statement_line_order(spark, folder).collect()
    assert len(rows) == len(amounts)
    assert {(r.statement_id, r.row_pos): r.follows for r in rows if r.follows is not None} == want
    check_positions(rows)


def statement(name, amounts, order, opening=100):
    """Lines of an invented statement, booked in the order of ``amounts`` and listed in ``order``."""
    balances = [opening + sum(amounts[:i + 1]) for i in range(len(amounts))]
    return [(name, pos, "2024-01-02", "x", None, None, str(max(-amounts[i], 0)), str(max(amounts[i], 0)), str(balances[i]))
            for pos, i in enumerate(order)]


def test_shuffled_reversed_and_circular_statements(spark):
    n = 9000  # more than two chunks of neighbours
    shuffled = random.Random(3).sample(range(300), 300)
    rows = (statement("newest first", [i + 1 for i in range(n)], range(n - 1, -1, -1)) + statement("shuffled", [i + 1 for i in range(300)], shuffled)
            + statement("circle", [5, 7, -12], [0, 1, 2]) + statement("no amount", [0, 6], [1, 0]) + statement("single", [5], [0]))
    files = spark.createDataFrame([(s, s + ".csv", STATEMENT_COLUMNS) for s in sorted({r[0] for r in rows})],
                                  "statement_id string, file_name string, header array<string>")
    ordered = order_lines(spark.createDataFrame(rows, LINES), files).cache()
    got = ordered.collect()
    check_positions(got)
    place = {(r.statement_id, r.row_pos): r.position for r in got}
    assert all(place["newest first", i] == n - 1 - i for i in range(n))
    assert all(place["shuffled", pos] == i for pos, i in enumerate(shuffled))
    assert [place["no amount", pos] for pos in range(2)] == [1, 0]
    assert all(r.follows is None for r in got if r.statement_id == "circle")
    assert {tuple(r) for r in unsettled_statements(ordered).collect()} == {("circle", 3, 3)}


def test_dates_and_chains_share_a_shuffle(spark, monkeypatch):
    plans = []

    def noted(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return cut_lineage(df)

    monkeypatch.setattr(chains, "cut_lineage", noted)
    files = spark.createDataFrame([("s", "s.csv", STATEMENT_COLUMNS)], "statement_id string, file_name string, header array<string>")
    order_lines(spark.createDataFrame(statement("s", [1, 2, 3], [2, 1, 0]), LINES), files)
    # By chunk: the lines, and the last date of each chunk before and after these are put in order.
    assert plans[0].count("hashpartitioning(statement_id") == 4


def test_repeated_lines_and_lines_without_values(spark):
    rows = statement("s", [1, 2, 3, 4], [0, 1, 3, 2])
    rows += [rows[1], ("s", 9, *[None] * 7), ("other", 0, *[None] * 7)]
    files = spark.createDataFrame([(s, s + ".csv", STATEMENT_COLUMNS) for s in ("s", "other")], "statement_id string, file_name string, header array<string>")
    got = sorted(tuple(r) for r in order_lines(spark.createDataFrame(rows, LINES), files).collect())
    assert [(s, pos, follows) for s, pos, _, follows in got] == [
        ("other", 0, None), ("s", 0, None), ("s", 1, None), ("s", 1, None), ("s", 2, 3), ("s", 3, None), ("s", 9, None)]


def test_no_lines(spark):
    files = spark.createDataFrame([], "statement_id string, file_name string, header array<string>")
    assert order_lines(spark.createDataFrame([], LINES), files).collect() == []
