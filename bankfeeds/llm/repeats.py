"""Find hashes that occur more than once among the positions of all documents.

Hashes are dealt to buckets by value.  A task packs those of a million
positions at a time into one row per bucket: sorted, as differences, their
bytes transposed so that the shuffle's compression removes the empty ones.  A
hash that repeats within a task's million positions is known to repeat and goes
to its bucket only once, so a passage that a third of all documents share
reaches its bucket a few times per task, not once per document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankfeeds.llm.tables import broadcast_if_small

#: Positions packed at once.
CHUNK = 1_000_000
#: Bits of a hash that are compared when looking for candidates.
CANDIDATE_BITS = np.uint64(48)

REFERENCE, REPEATED, CARRIED = 1, 2, 4
PACKED = "bucket int, hashes binary, marks binary, positions binary, owners binary, documents binary"

Hashes = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def pack(numbers: np.ndarray) -> bytes:
    """Bytes of the numbers, all first bytes first."""
    return np.ascontiguousarray(numbers.view(np.uint8).reshape(len(numbers), numbers.itemsize).T).tobytes()


def unpack(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def _rows(hashes: np.ndarray, marks: np.ndarray, positions: np.ndarray, documents: np.ndarray, buckets: int
          ) -> pa.RecordBatch:
    """One row per bucket; a hash met before in this chunk is only carried along with its position."""
    order = np.argsort(hashes, kind="stable")
    hashes, marks, positions, documents = hashes[order], marks[order], positions[order], documents[order]
    first = np.ones(len(hashes), dtype=bool)
    first[1:] = hashes[1:] != hashes[:-1]
    begin = np.flatnonzero(first)
    size = np.diff(np.append(begin, len(hashes)))
    merged = np.bitwise_or.reduceat(marks, begin) if len(begin) else marks
    marks = np.where(first, np.repeat(merged, size), CARRIED).astype(np.uint8)
    marks[np.repeat(size > 1, size)] |= REPEATED
    # Carried positions need no common place; their document spreads them.
    spread = np.where(first, hashes >> np.uint64(7), documents.astype(np.uint64) >> np.uint64(3))
    bucket = (spread % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
    columns: list[list] = [[], [], [], [], [], []]
    for b in np.flatnonzero(np.diff(ends)):
        rows = order[ends[b]:ends[b + 1]]
        own, place = np.unique(documents[rows], return_inverse=True)
        for column, value in zip(columns, (
                int(b), pack(np.diff(hashes[rows], prepend=np.uint64(0))), marks[rows].tobytes(),
                pack(positions[rows].astype(np.uint32)), pack(place.astype(np.uint32)), pack(own)), strict=True):
            column.append(value)
    kinds = [pa.int32(), *[pa.binary()] * 5]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                      ["bucket", "hashes", "marks", "positions", "owners", "documents"])


def _repeated(group: pd.DataFrame, need_reference: bool, shards: int) -> pd.DataFrame:
    """Positions in one bucket whose hash occurs again, packed into one row per shard of documents."""
    hashes = np.concatenate([np.cumsum(unpack(x, np.uint64), dtype=np.uint64) for x in group["hashes"]])
    marks = np.concatenate([np.frombuffer(x, np.uint8) for x in group["marks"]])
    positions = np.concatenate([unpack(x, np.uint32) for x in group["positions"]])
    documents = np.concatenate([unpack(d, np.int64)[unpack(o, np.uint32)]
                                for d, o in zip(group["documents"], group["owners"], strict=True)])
    found = marks & REPEATED > 0
    compared = np.flatnonzero(marks & CARRIED == 0)
    if len(compared):
        order = compared[np.argsort(hashes[compared], kind="stable")]
        value = hashes[order]
        begin = np.flatnonzero(np.append(True, value[1:] != value[:-1]))
        size = np.diff(np.append(begin, len(value)))
        hit = size > 1
        if need_reference:
            hit &= np.bitwise_or.reduceat(marks[order], begin) & REFERENCE > 0
        found[order] |= np.repeat(hit, size)
    at = np.flatnonzero(found)
    shard = ((documents[at].astype(np.uint64) >> np.uint64(5)) % np.uint64(shards)).astype(np.int32)
    at = at[np.lexsort((documents[at], shard))]
    shard = np.sort(shard)
    begin = np.flatnonzero(np.append(True, shard[1:] != shard[:-1])) if len(at) else at
    ends = np.append(begin[1:], len(at))
    return pd.DataFrame({
        "shard": shard[begin], "documents": [pack(np.diff(documents[at[a:b]], prepend=0)) for a, b in zip(begin, ends, strict=False)],
        "positions": [pack(positions[at[a:b]]) for a, b in zip(begin, ends, strict=False)]})


def _gather(group: pd.DataFrame) -> pd.DataFrame:
    """The positions found in each document of a shard."""
    documents = np.concatenate([np.cumsum(unpack(d, np.int64)) for d in group["documents"]])
    positions = np.concatenate([unpack(p, np.uint32) for p in group["positions"]])
    order = np.lexsort((positions, documents))
    documents, positions = documents[order], positions[order]
    begin = np.flatnonzero(np.append(True, documents[1:] != documents[:-1]))
    return pd.DataFrame({"key": documents[begin], "found": [p.astype("<u4").tobytes() for p in np.split(positions, begin[1:])]})


def repeated_positions(rows: DataFrame, hash_batch: Callable[[pa.RecordBatch], Iterator[Hashes]],
                       need_reference: bool = False) -> DataFrame:
    """``key, found``: positions (an array of little-endian 32-bit integers) whose hash occurs at another position too.

    ``hash_batch`` gives hashes, marks, positions and document keys for the
    rows of a batch.  With ``need_reference`` a hash counts only if one of its
    positions is marked as a reference, unless it repeats within one chunk.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # What is found is far less than what is compared, so its shards can be fewer.
    buckets, shards = 2 * partitions, max(1, partitions // 2)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[Hashes] = []
        size = 0
        for batch in batches:
            for part in hash_batch(batch):
                held.append(part)
                size += len(part[0])
                if size >= CHUNK:
                    yield _rows(*map(np.concatenate, zip(*held, strict=True)), buckets)
                    held, size = [], 0
        if size:
            yield _rows(*map(np.concatenate, zip(*held, strict=True)), buckets)

    def repeated(group: pd.DataFrame) -> pd.DataFrame:
        return _repeated(group, need_reference, shards)

    found = rows.mapInArrow(packed, PACKED).groupBy("bucket").applyInPandas(
        repeated, "shard int, documents binary, positions binary")
    return found.groupBy("shard").applyInPandas(_gather, "key long, found binary")


def keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc_id, key, text``: rows with equal id and text share a key, and so a result."""
    return docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(id_col, text_col).alias("key"),
                       F.col(text_col).alias("text"))


def join_found(rows: DataFrame, found: DataFrame, others: bool = True) -> DataFrame:
    """``rows`` with the saved table ``found`` joined by key.

    Texts of documents in which nothing was found aren't shuffled if the keys
    of the rest fit a checked broadcast.  They are left out unless ``others``.
    """
    keys, small = broadcast_if_small(found.select("key"))
    if not small:
        return rows.join(found, "key", "left" if others else "inner")
    hit = rows.join(keys, "key", "left_semi").join(found, "key")
    return hit.unionByName(rows.join(keys, "key", "left_anti"), allowMissingColumns=True) if others else hit


def positions(found: bytes | None) -> np.ndarray:
    return np.frombuffer(found or b"", dtype="<u4").astype(np.int64)
