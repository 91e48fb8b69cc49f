"""Filter losses against applying the filters one after the other, on rows made up for the test."""

from __future__ import annotations

import random
from itertools import permutations

import numpy as np

from bankfeeds.llm import filter_audit

FILTERS = ["short", "repetitive", "capitalised", "symbolic", "copy"]


def made_up() -> list[tuple]:
    """Texts of every kind, copies, repeated rows, nulls and a very long text."""
    rng = random.Random(4)
    base = [" ".join(rng.choice(["ab", "Cd", "e#", "fgh", "ij", "klm", str(rng.random())]) for _ in range(rng.choice([3, 49, 50, 80])))
            for _ in range(40)]
    texts = [rng.choice(base) for _ in range(150)] + [None, "", "", "É" * 60, "a b " * 50, " ".join(map(str, range(90_000)))]
    rows = [(i, t, rng.choice(["x", "y", None, ""]), "extra") for i, t in enumerate(texts)]
    return [*rows, rows[0], rows[7], (None, base[0], "x", None), (None, "seen nowhere else", "x", None), (None, "seen nowhere else", "x", None)]


def faults_of(row: tuple, rows: list[tuple]) -> str:
    """Letters of the filters that a row fails."""
    text = row[1] or ""
    words = text.encode().split()
    earlier = any((other[1] or "") == text and other[0] is not None and (row[0] is None or other[0] < row[0]) for other in rows)
    return "".join(letter for letter, fails in [
        ("A", len(words) < 50), ("B", 100 * len(set(words)) < 65 * len(words)),
        ("C", 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text)), ("D", any(c in "#$%&*|" for c in text)), ("E", earlier)] if fails)


def test_losses_in_every_order(spark):
    rows = made_up()
    good, toxic = set(range(0, 200, 3)), set(range(0, 200, 7))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, part string").repartition(4)
    faults = filter_audit.document_faults(docs)
    labels = spark.createDataFrame([(i, i in good, i in toxic) for i in range(200)], "id long, good boolean, toxic boolean")
    counts = filter_audit.survivors(faults.join(labels, "id", "left"), FILTERS, ["good", "toxic"])
    got = filter_audit.interactions(counts, "ABCDE", {"good": "good_lost", "toxic": "toxic_lost"}).collect()

    want, known = [], [(row, faults_of(row, rows)) for row in rows]
    for part in {row[2] or "" for row in rows}:
        own = [(row[0], failed) for row, failed in known if (row[2] or "") == part]
        steps = []
        for order in permutations("ABCDE"):
            left = own
            for step, letter in enumerate(order, 1):
                removed = [i for i, failed in left if letter in failed]
                left = [(i, failed) for i, failed in left if letter not in failed]
                steps.append((part, "".join(order), step, len(left), len(removed), sum(letter in f for _, f in own) - len(removed),
                              sum(f == letter for _, f in own), len([i for i in removed if i in good]), len([i for i in removed if i in toxic])))
        want += [(*s, sum(t[4] for t in steps if t[1][t[2] - 1] == s[1][s[2] - 1])) for s in steps]
    assert sorted(map(tuple, got)) == sorted(want)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    counts = filter_audit.survivors(filter_audit.document_faults(docs), FILTERS, [])
    assert filter_audit.interactions(counts, "ABCDE", {}).count() == 0


def test_bits_counted_by_position():
    rng = np.random.default_rng(2)
    for n in (0, 1, 2, 3, 4, 100, 4097):
        words = rng.integers(0, 2**32, n, dtype=np.uint32)
        assert filter_audit.positional_counts(words).tolist() == [int((words >> b & 1).sum()) for b in range(32)]
