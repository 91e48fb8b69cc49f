"""Cheapest repairs against an exhaustive search, on turns made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from bankfeeds.llm import conversation_repair as cr

GOOD = re.compile("(s?(ua)+)?")
COST = {"D": 4, "I": 3, "R": 3, "K": 0}


def exhaustive(turns: list[tuple[str, str]]) -> tuple[int, str, list[str]]:
    """Least (cost, audit) and transcript over all edits, for turns given as (role, fault)."""
    # Speakers so far and every audit that leads there at least cost, one turn after the other.
    ways = {(0, "", ()): 0}
    limit = 4 * len(turns)
    queue = list(ways)
    done = []
    while queue:
        at, audit, out = queue.pop()
        cost = ways[at, audit, out]
        initials = "".join(role[:1] or "?" for role, _ in out)
        if cost > limit or not any(GOOD.fullmatch(initials + rest) for rest in ("", "a", "ua")):
            continue
        if at == len(turns) and GOOD.fullmatch(initials):
            done.append((cost, audit, [f"{role}:{text}" for role, text in out]))
        steps = [("I", 0, (role, "")) for role in ("user", "assistant")]
        if at < len(turns):
            (role, text), fault = turns[at]
            steps.append(("D", 1, None))
            if fault in ("", "truncated"):
                steps += [("K", 1, (role, text)), ("R", 1, ("user", text)), ("R", 1, ("assistant", text))]
        for letter, moved, new in steps:
            extra = 3 if letter in "KR" and turns[at][1] == "truncated" else 0
            node = at + moved, audit + letter, (*out, new) if new else out
            ways[node] = cost + COST[letter] + extra
            queue.append(node)
    return min(done)


def faults(rows: list[tuple]) -> list[tuple[tuple[str, str], str]]:
    seen, out = set(), []
    for _, role, text in rows:
        spoken = text.encode().strip()
        fault = "blank" if not spoken else "duplicate" if (role, text) in seen else "" if spoken[-1:] in (b".", b"!", b"?") else "truncated"
        seen.add((role, text))
        out.append(((role, text), fault))
    return out


def made_up(seed: int, n: int) -> list[tuple]:
    rng = random.Random(seed)
    rows = []
    for turn in range(n):
        role = rng.choice(["system", "user", "user", "assistant", "assistant", "tool", ""])
        text = rng.choice(["Yes.", "No!", "", " \t", "cut", f"Turn {turn}.", f"Turn {turn} \n", "end ?\r\n", "odd. "])
        rows.append((turn * rng.choice([1, 1, 2]) if rng.random() > 0.1 else None, role, text))
    return rows


def ordered(rows: list[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.sha256(r[2].encode()).hexdigest()))


def test_plans_and_transcripts(spark):
    groups = {i: made_up(i, i % 5) for i in range(120)}
    rows = [(i, *row, "x") for i, group in groups.items() for row in group]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string").repartition(5)
    got = {r.conv_id: r for r in cr.repair_report(turns, spark.createDataFrame([(i,) for i in groups], "conv_id long")).collect()}
    assert len(got) == len(groups)
    for i, group in groups.items():
        listed = faults(ordered(group))
        cost, audit, lines = exhaustive(listed)
        assert (got[i].cost, got[i].audit) == (cost, audit), group
        assert got[i].repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        kinds = [fault for _, fault in listed]
        assert [got[i].blank, got[i].duplicate, got[i].truncated] == [kinds.count(k) for k in ("blank", "duplicate", "truncated")]
        numbers = {row[0] for row in group} - {None}
        assert got[i].gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        initials = [role[:1] for (role, _), _ in listed]
        assert got[i].illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def test_nulls_repeated_rows_and_no_turns(spark):
    rows = [(None, 1, "user", "Hello."), (None, 1, "user", "Hello."), (None, None, None, None), (7, 1, None, "Left."), (8, 1, "user", "x " * 50_000 + ".")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in cr.plan_repairs(turns).collect()}
    assert (got[None].blank, got[None].duplicate, got[None].cost, got[None].audit) == (1, 1, 11, "DKDI")
    assert got[7].audit == "D" and got[8].audit == "KI"
    assert cr.plan_repairs(turns.limit(0)).count() == 0
    assert cr.repair_report(turns.limit(0), turns).count() == 3


@pytest.mark.parametrize("block", [1, 3])
def test_blocks_join_to_the_same_repair(monkeypatch, block):
    rng = random.Random(6)
    conversations = [bytes(rng.randrange(12) for _ in range(rng.randrange(40))) for _ in range(150)]
    whole = [cr.cheapest_repair(turns) for turns in conversations]
    monkeypatch.setattr(cr, "BLOCK", block)
    assert [cr.cheapest_repair(turns) for turns in conversations] == whole
    long = bytes([1, 4, 7] * 2000)
    assert len(cr.cheapest_repair(long)[1].replace("I", "")) == 6000
