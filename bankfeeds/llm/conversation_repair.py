"""Repair chat transcripts with the cheapest edits that make speakers alternate.

A repaired conversation is empty, or a system turn at most, then user and
assistant turns in pairs.  Keeping, deleting, relabelling and inserting turns are
steps through a lattice of turns passed and speaker reached.  Dijkstra searches
from both ends meet in it and finish every crossing of least cost, among which
the audit, the initials of the edits, that sorts first is taken.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import groupby, product

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from bankfeeds.llm.tables import save

RELABEL, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
SPOKEN, BLANK = "[^\\x20\\x09-\\x0D]", "[\\x20\\x09-\\x0D]"
LEGAL_PAIRS = {"su", "ua", "au"}
ROLES = {"u": "user", "a": "assistant"}
#: Speaker reached: nobody yet, the system, the user, the assistant; and who may follow.
STATES = range(4)
FOLLOWS = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
COMPLETE = (0, 3)
#: State of a turn: fine, cut off at the end, to be deleted.
FINE, CUT_OFF, GONE = range(3)
#: Turns searched at once; longer conversations are joined from such blocks.
BLOCK = 256


def _steps(initial: str, fault: int) -> list[tuple[int, str, int, int]]:
    """Edits of one turn: state before, initial, cost, state after."""
    steps = [(state, "D", DELETE, state) for state in STATES]
    if fault != GONE:
        extra = TRUNCATED if fault == CUT_OFF else 0
        for (state, follower), after in FOLLOWS.items():
            if follower == initial:
                steps.append((state, "K", extra, after))
            if follower in ROLES:
                steps.append((state, "R", RELABEL + extra, after))
    return steps


#: A turn's kind is its place in this list.
KINDS = list(product(("s", "u", "a", ""), (FINE, CUT_OFF, GONE)))
KIND_OF = {kind: i for i, kind in enumerate(KINDS)}
TURN_STEPS = [_steps(*kind) for kind in KINDS]
INSERTIONS = [(state, "I", INSERT, after) for (state, follower), after in FOLLOWS.items() if follower in ROLES]


class Search:
    """Dijkstra's search from one end of the lattice; labels are the least (cost, audit) of a node."""

    def __init__(self, turns: bytes, states: Iterable[int], forward: bool):
        self.turns, self.forward = turns, forward
        self.labels = {(0 if forward else len(turns), state): (0, "") for state in states}
        # Free steps always pass a turn, so among equal costs the nodes near this end come first.
        self.heap = [(0, 0, "", node) for node in self.labels]

    def settle(self) -> list[tuple[int, int]]:
        """Take the next node and return those whose label it improved."""
        cost, passed, audit, (at, state) = heappop(self.heap)
        if self.labels[at, state] != (cost, audit):
            return []
        improved = []
        end = len(self.turns) if self.forward else 0
        here = [] if at == end else TURN_STEPS[self.turns[at if self.forward else at - 1]]
        for steps, moved in ((here, 1), (INSERTIONS, 0)):
            for before, letter, price, after in steps:
                if state != (before if self.forward else after):
                    continue
                node = (at + moved, after) if self.forward else (at - moved, before)
                label = cost + price, audit + letter if self.forward else letter + audit
                if node not in self.labels or label < self.labels[node]:
                    self.labels[node] = label
                    heappush(self.heap, (label[0], passed + moved, label[1], node))
                    improved.append(node)
        return improved


@lru_cache(maxsize=1 << 16)
def cheapest(turns: bytes, start: int, ends: tuple[int, ...]) -> tuple[int, str] | None:
    """Least cost and, of its audits, the one that sorts first, from a state to any of some states."""
    there, back = Search(turns, [start], True), Search(turns, ends, False)
    best = min((0 for node in there.labels if node in back.labels), default=None)
    while there.heap and back.heap and (best is None or there.heap[0][0] + back.heap[0][0] <= best):
        one, other = (there, back) if there.heap[0][0] <= back.heap[0][0] else (back, there)
        for node in one.settle():
            if node in other.labels:
                total = one.labels[node][0] + other.labels[node][0]
                best = total if best is None else min(best, total)
    met = ((cost + back.labels[node][0], audit + back.labels[node][1])
           for node, (cost, audit) in there.labels.items() if node in back.labels)
    return min(met, default=None)


def cheapest_repair(turns: bytes) -> tuple[int, str]:
    """Cost and audit of the repair of a whole conversation, given as the kinds of its turns.

    Audits of equal cost that pass the same turns never begin with one another,
    so the first of them stays first whatever follows, and blocks can be joined.
    """
    reached = {0: (0, "")}
    cuts = range(0, max(len(turns), 1), BLOCK)
    for cut in cuts:
        block, found = turns[cut:cut + BLOCK], {}
        goals = [COMPLETE] if cut == cuts[-1] else [(state,) for state in STATES]
        for (state, (cost, audit)), goal in product(reached.items(), goals):
            more = cheapest(block, state, goal)
            if more:
                label = cost + more[0], audit + more[1]
                found[goal[0]] = min(found.get(goal[0], label), label)
        reached = found
    return reached[COMPLETE[0]]


def _in_order(turns: DataFrame, conv_col: str) -> tuple[DataFrame, list[Column]]:
    """Rows with a digest of their text, and the order of turns within a conversation."""
    rows = turns.select(F.col(conv_col).alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    return rows.withColumn("digest", F.sha2("text", 256)), [F.asc_nulls_first("turn"), F.col("role"), F.col("digest")]


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[dict]]]:
    """Sorted rows as (conversation, its rows); rows are read as they are used."""
    rows = (row for batch in batches for part in range(0, batch.num_rows, 1024) for row in batch.slice(part, 1024).to_pylist())
    return groupby(rows, key=lambda row: row["conv_id"])


COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def plan_repairs(turns: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """One row per conversation with its faults, and the cost and audit of its repair.

    ``turns`` has the columns ``turn``, ``role`` and ``text``; others are ignored.
    Turns are taken by number, nulls first, those of equal number by role and digest
    of the text.  A null role or text is empty, a null conversation is one of its own.
    Each turn counts for its first fault: ``blank``, ``duplicate`` (role and text
    came before) or ``truncated`` (no full stop, exclamation or question mark at the end).
    ``gaps`` are numbers missing between the first and last turn, ``illegal``
    neighbours whose speakers may not follow each other.

    Texts are reduced to flags and digests before they are shuffled.  One task
    reads the turns of a conversation as a stream and keeps one byte of each.
    """
    rows, order = _in_order(turns, conv_col)
    said = F.regexp_replace("text", f"{BLANK}+$", "")
    narrow = rows.select("conv_id", "turn", "role", "digest", (said == "").alias("blank"),
                         (~said.rlike("[.!?]$")).alias("cut_off")).repartition("conv_id")
    copies = Window.partitionBy("conv_id", "role", "digest").orderBy(F.asc_nulls_first("turn"))
    marked = (narrow.withColumn("copy", F.row_number().over(copies))
              .sortWithinPartitions("conv_id", *order, "copy").select("conv_id", "turn", "role", "blank", "cut_off", "copy"))

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for conversation, group in _conversations(batches):
            counts, kinds = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0), bytearray()
            first = last = before = None
            distinct = 0
            for row in group:
                fault = "blank" if row["blank"] else "duplicate" if row["copy"] > 1 else "truncated" if row["cut_off"] else None
                if fault:
                    counts[fault] += 1
                initial = row["role"][:1]
                counts["illegal"] += before is not None and before + initial not in LEGAL_PAIRS
                before = initial
                kinds.append(KIND_OF[initial if initial in ("s", "u", "a") else "",
                                     FINE if fault is None else CUT_OFF if fault == "truncated" else GONE])
                if row["turn"] is not None:
                    first = row["turn"] if first is None else first
                    distinct += row["turn"] != last
                    last = row["turn"]
            cost, audit = cheapest_repair(bytes(kinds))
            gaps = 0 if first is None else last - first + 1 - distinct
            found.append({"conv_id": conversation, "gaps": gaps, **counts, "cost": cost, "audit": audit})
            if len(found) == 1000:
                yield pa.RecordBatch.from_pylist(found, schema)
                found = []
        yield pa.RecordBatch.from_pylist(found, schema)

    kind = narrow.schema["conv_id"].dataType
    schema = pa.schema([("conv_id", to_arrow_type(kind)), *((c, pa.int64()) for c in COUNTS), ("audit", pa.string())])
    return marked.mapInArrow(plan, ", ".join([f"conv_id {kind.simpleString()}", *(f"{c} long" for c in COUNTS), "audit string"]))


def apply_repairs(turns: DataFrame, plans: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """The repaired conversations: ``conv_id, place, role, text``, inserted turns with an empty text.

    ``plans`` is the result of ``plan_repairs`` for the same turns.  Every audit is
    sorted before its conversation's turns, which then pass one by one.
    """
    rows, order = _in_order(turns, conv_col)
    both = plans.select("conv_id", "audit").unionByName(rows, allowMissingColumns=True)
    listed = both.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_last("audit"), *order)

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conversation, group in _conversations(batches):
            letters, state, place, done = iter(next(group)["audit"]), 0, 0, []
            row = next(group, None)
            for letter in letters:
                if letter != "D":
                    role, text = (row["role"], row["text"]) if letter in "KR" else (None, "")
                    follower = role[0] if letter == "K" else "a" if state == 2 else "u"
                    done.append((conversation, place, role if letter == "K" else ROLES[follower], text))
                    state, place = FOLLOWS[state, follower], place + 1
                if letter != "I":
                    row = next(group, None)
                if len(done) == 1000:
                    yield batch_of(done)
                    done = []
            yield batch_of(done)

    kind = rows.schema["conv_id"].dataType
    types = [to_arrow_type(kind), pa.int64(), pa.string(), pa.string()]

    def batch_of(done: list[tuple]) -> pa.RecordBatch:
        columns = zip(*done, strict=True) if done else [()] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                          ["conv_id", "place", "role", "text"])

    return listed.mapInArrow(edit, f"conv_id {kind.simpleString()}, place long, role string, text string")


def transcript_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of every conversation written as lines of role, colon and text."""
    listed = (repaired.select("conv_id", "place", F.concat_ws(":", "role", "text").alias("line"))
              .repartition("conv_id").sortWithinPartitions("conv_id", "place"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conversation, group in _conversations(batches):
            total = hashlib.sha256()
            for row in group:
                total.update((("\n" if row["place"] else "") + row["line"]).encode())
            yield pa.RecordBatch.from_arrays([pa.array([conversation], arrow), pa.array([total.hexdigest()])], ["conv_id", "sha256"])

    kind = repaired.schema["conv_id"].dataType
    arrow = to_arrow_type(kind)
    return listed.mapInArrow(digest, f"conv_id {kind.simpleString()}, sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """For every distinct ``conv_id`` of ``conversations``: its plan and the digest of its repaired transcript.

    A conversation without turns has no faults, no cost and an empty transcript.
    """
    plans = save(plan_repairs(turns))
    digests = transcript_digests(apply_repairs(turns, plans)).withColumnsRenamed({"conv_id": "own", "sha256": "repaired_sha256"})
    listed = conversations.select(F.col("conv_id").alias("listed")).distinct()
    found = listed.join(plans, F.col("listed").eqNullSafe(F.col("conv_id")), "left").join(
        digests, F.col("listed").eqNullSafe(F.col("own")), "left")
    none = {"audit": "", "repaired_sha256": hashlib.sha256(b"").hexdigest()}
    return found.select(F.col("listed").alias("conv_id"),
                        *[F.coalesce(c, F.lit(none.get(c, 0))).alias(c) for c in [*COUNTS, "audit", "repaired_sha256"]])
