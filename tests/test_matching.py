"""Matching of statement lines with transactions: as many pairs as a search over all pairings finds."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal

from bankfeeds.plans.matching import match_lines

LINES = "account_id long, amount decimal(28,6), line_id long, line_date date"
FEED = "account_id long, amount decimal(28,6), transaction_id long, transaction_date date"


def most_pairs(lines, feed):
    """Size of the largest pairing, by augmenting paths."""
    partner = {}

    def place(line, tried):
        for t in feed:
            if t[:2] == line[:2] and None not in (line[1], line[3], t[3]) and 0 <= (line[3] - t[3]).days <= 3 and t[2] not in tried:
                tried.add(t[2])
                if t[2] not in partner or place(partner[t[2]], tried):
                    partner[t[2]] = line
                    return True
        return False

    return sum(place(line, set()) for line in lines)


def test_as_many_pairs_as_possible(spark):
    draw = random.Random(5)

    def side(n, start):  # invented rows: few accounts, amounts and days, so that many could pair
        return [(draw.randrange(8), draw.choice([None, Decimal(5), Decimal(5), Decimal(7)]), start + i,
                 draw.choice([None] + [dt.date(2024, 2, 20) + dt.timedelta(draw.randrange(25))] * 20)) for i in range(n)]

    lines, feed = side(260, 0), side(240, 1000)
    rows = match_lines(spark.createDataFrame(lines, LINES), spark.createDataFrame(feed, FEED)).collect()
    assert Counter(r.line_id for r in rows if r.line_id is not None) == Counter(x[2] for x in lines)
    assert Counter(r.transaction_id for r in rows if r.transaction_id is not None) == Counter(x[2] for x in feed)
    by_line, by_transaction = {x[2]: x for x in lines}, {x[2]: x for x in feed}
    pairs = defaultdict(int)
    for r in rows:
        if r.line_id is not None and r.transaction_id is not None:
            assert by_line[r.line_id][:2] == by_transaction[r.transaction_id][:2] == (r.account_id, r.amount)
            assert 0 <= (r.line_date - r.transaction_date).days <= 3
            pairs[r.account_id] += 1
    assert sum(pairs.values()) == most_pairs(lines, feed)


def test_no_rows(spark):
    feed = spark.createDataFrame([(1, None, 1, None)], FEED)
    assert [r.transaction_id for r in match_lines(spark.createDataFrame([], LINES), feed).collect()] == [1]
