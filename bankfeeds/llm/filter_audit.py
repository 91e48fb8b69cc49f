"""What each of several filters removes, alone and after any of the others.

A document becomes one word with a bit for every set of filters, set where the
document survives that set: five filters make a 32-bit word.  Bit-sliced adders
count the words of a part position by position, which gives the survivors of
every set of filters, and from those follow the losses of every filter in every
order without looking at a document again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankfeeds.llm.tables import save

#: Most filters whose sets fit the bits of a word.
MOST_FILTERS = 5
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
SYMBOLS = b"#$%&*|"
SHORT, REPETITIVE, CAPITALISED, SYMBOLIC = 1, 2, 4, 8


def text_faults(text: str | None) -> int:
    """Bits for a text under 50 words, with under 65 % distinct words, over 5 % capitals, or a symbol of markup.

    Words lie between ASCII white space and differ by case; a null text is empty.
    """
    data = (text or "").encode()
    words = data.split()
    letters = len(text or "")
    return ((len(words) < 50) * SHORT + (100 * len(set(words)) < 65 * len(words)) * REPETITIVE
            + (100 * (len(data) - len(data.translate(None, CAPITALS))) > 5 * letters) * CAPITALISED
            + (len(data) > len(data.translate(None, SYMBOLS))) * SYMBOLIC)


def document_faults(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """``id, part, short, repetitive, capitalised, symbolic, copy`` for every row.

    ``copy`` marks a text that a row with a smaller id has too.  Rows with a null
    id come after all others and are no copies of each other.  A null part is the empty string.
    """
    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() for t in batch.column(2)]
            digests = [hashlib.sha256((t or "").encode()).digest() for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(map(text_faults, texts), pa.int32()), pa.array(digests, pa.binary())],
                ["id", "part", "faults", "digest"])

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
                       F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    seen = save(rows.mapInArrow(look, f"id {kind}, part string, faults int, digest binary"))
    # The first row of every text, found by its id: a text with many copies stays spread over all tasks.
    firsts = seen.groupBy("digest").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    marks = {"short": SHORT, "repetitive": REPETITIVE, "capitalised": CAPITALISED, "symbolic": SYMBOLIC}
    nobody_before = F.col("first").isNotNull()
    known = seen.filter("id is not null").join(firsts, ["id", "digest"], "left").withColumn("copy", ~nobody_before)
    unnamed = (seen.filter("id is null").join(firsts.filter("id is not null").select("digest", "first"), "digest", "left")
               .withColumn("copy", nobody_before))
    return known.unionByName(unnamed).select(
        "id", "part", *[F.col("faults").bitwiseAND(bit).cast("boolean").alias(name) for name, bit in marks.items()], "copy")


def positional_counts(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit words have each bit set.

    Full adders turn three words of one weight into a word of that weight and a
    carry of twice the weight, for all 32 positions at once.
    """
    counts = np.zeros(32, dtype=np.int64)
    weight, level = 1, words.astype(np.uint32)
    while len(level):
        carries = []
        while len(level) > 2:
            third = len(level) // 3
            a, b, c, rest = level[:third], level[third:2 * third], level[2 * third:3 * third], level[3 * third:]
            either = a ^ b
            carries.append((a & b) | (either & c))
            level = np.concatenate([either ^ c, rest])
        counts += weight * ((level[:, None] >> np.arange(32, dtype=np.uint32)) & 1).sum(axis=0, dtype=np.int64)
        weight, level = 2 * weight, np.concatenate([*carries, level[:0]])
    return counts


def surviving_sets(n_filters: int) -> np.ndarray:
    """For every combination of failed filters, the word of the filter sets that let it pass."""
    sets = np.arange(2**n_filters)
    return np.array([sum(1 << int(s) for s in sets[sets & failed == 0]) for failed in sets], dtype=np.uint32)


def survivors(faults: DataFrame, filters: list[str], groups: list[str]) -> DataFrame:
    """``part`` and, for all rows and those with each boolean column of ``groups``, the survivors of every set of filters.

    Counts are arrays: element s counts rows that fail none of the filters whose
    bits are set in s.  A null flag counts as false.  Batches are counted where
    they are read, so a part of any size only adds small partial counts.
    """
    if not 0 < len(filters) <= MOST_FILTERS:
        raise ValueError(f"give one to {MOST_FILTERS} filters")
    table, columns = surviving_sets(len(filters)), ["all", *groups]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch.column(0).dictionary_encode()
            code = parts.indices.to_numpy()
            order = np.argsort(code, kind="stable")
            words = table[batch.column(1).to_numpy()[order]]
            flags = [np.ones(len(words), dtype=bool)] + [c.to_numpy(zero_copy_only=False)[order] for c in batch.columns[2:]]
            ends = np.cumsum(np.bincount(code, minlength=len(parts.dictionary)))
            spans = [slice(a, b) for a, b in zip([0, *ends[:-1]], ends, strict=True)]
            found = [[positional_counts(words[s][flag[s]])[:len(table)].tolist() for s in spans] for flag in flags]
            yield pa.RecordBatch.from_arrays(
                [parts.dictionary, *(pa.array(f, pa.list_(pa.int64())) for f in found)], ["part", *columns])

    failed = sum(F.coalesce(F.col(name), F.lit(False)).cast("int") * (1 << bit) for bit, name in enumerate(filters))
    counted = faults.select("part", failed.alias("failed"), *[F.coalesce(g, F.lit(False)).alias(g) for g in groups]).mapInArrow(
        count, ", ".join(["part string", *[f"`{c}` array<long>" for c in columns]]))
    return counted.groupBy("part").agg(*[
        F.array(*[F.sum(F.col(c)[s]) for s in range(len(table))]).alias(c) for c in columns])


def interactions(counts: DataFrame, letters: str, lost: dict[str, str]) -> DataFrame:
    """One row for each part, order of the filters and step, from the result of ``survivors``.

    ``letters`` names the filters in order, ``lost`` maps a group to the column
    that counts its rows removed at the step.  ``shapley`` sums a filter's
    removals over all orders.  An empty table gives an empty one.
    """
    n, bits = len(letters), {letter: 1 << i for i, letter in enumerate(letters)}
    orders = ["".join(p) for p in permutations(letters)]
    steps = [(order, k + 1, bits[order[k]], sum(bits[x] for x in order[:k])) for order in orders for k in range(n)]
    names, numbers, own, before = (np.array(column) for column in zip(*steps, strict=True))
    every = 2**n - 1

    def expand(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sets = np.arange(2**n)
        for frame in frames:
            for row in frame.to_dict("records"):
                left = np.array(row["all"])
                removed = left[before] - left[before | own]
                total = {}
                for bit in bits.values():
                    rest = sets[sets & bit == 0]
                    orders_with = [factorial(int(s).bit_count()) * factorial(n - 1 - int(s).bit_count()) for s in rest]
                    total[bit] = int((left[rest] - left[rest | bit]) @ np.array(orders_with))
                columns = {
                    "part": row["part"], "filter_order": names, "step": numbers, "kept": left[before | own], "removed": removed,
                    "redundant": left[0] - left[own] - removed, "unique_fails": left[every ^ own] - left[every]}
                for group, column in lost.items():
                    there = np.array(row[group])
                    columns[column] = there[before] - there[before | own]
                yield pd.DataFrame(columns | {"shapley": [total[bit] for bit in own.tolist()]})

    longs = ["kept", "removed", "redundant", "unique_fails", *lost.values(), "shapley"]
    return counts.mapInPandas(expand, ", ".join(["part string, filter_order string, step int", *[f"{c} long" for c in longs]]))
