"""Remove byte strings that repeat, with a logarithmic family of sparse suffix arrays.

Only some suffixes are kept: in each window of ``width`` bytes, the one whose
head (the first half of the window's length) has the smallest hash.  Equal
windows choose the same suffix, so a repeated window always shows as a repeated
head, at about a hundredth of the positions.  Suffixes are ordered by the hash
of their head, which puts equal heads side by side as an order by letters would.

New batches are merge-scanned against the existing levels for heads they share,
then become a level; levels of equal size merge, so a suffix is rewritten as
often as the number of batches doubles.  Around shared heads, windows are
compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankfeeds.llm.kernels import blocks, byte_values, span_hashes
from bankfeeds.llm.repeats import join_found, keyed, positions, repeated_positions
from bankfeeds.llm.tables import broadcast_if_small, save


def sampled_suffixes(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Runs of windows that choose the same suffix.

    Returns each run's hash of the suffix's head, hash of all bytes its windows
    cover, first window and number of windows.  Windows lie within a document.
    """
    head = width // 2
    span, last = width - head + 1, len(data) - width
    if last < 0:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2
    values = byte_values(data)
    at = np.arange(len(data) - head + 1)
    heads = span_hashes(values, at, at + head)
    place = np.uint64((1 << max(20, len(data).bit_length())) - 1)
    coded = np.full(-(-len(heads) // span) * span, ~np.uint64(0))
    coded[:len(heads)] = heads & ~place | at.astype(np.uint64)
    # Smallest value of every stretch: from the left and from the right within fixed pieces.
    pieces = coded.reshape(-1, span)
    left = np.minimum.accumulate(pieces, axis=1).ravel()
    right = np.minimum.accumulate(pieces[:, ::-1], axis=1)[:, ::-1].ravel()
    room = np.repeat(offsets[1:], np.diff(offsets))[:last + 1] - at[:last + 1]
    window = np.flatnonzero(room >= width)
    if not len(window):
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2
    chosen = (np.minimum(right[window], left[window + span - 1]) & place).astype(np.int64)
    begin = np.flatnonzero(np.append(True, (chosen[1:] != chosen[:-1]) | (np.diff(window) > 1)))
    size = np.diff(np.append(begin, len(window)))
    first = window[begin]
    return heads[chosen[begin]], span_hashes(values, first, first + size - 1 + width), first, size


class SuffixLevels:
    """Heads of the suffixes seen so far, in levels that double in size."""

    def __init__(self) -> None:
        self.levels: list[tuple[int, DataFrame]] = []
        self.shared: list[DataFrame] = []

    def add(self, suffixes: DataFrame) -> None:
        """Scan a batch against every level, note the heads it shares, and take it in."""
        batch = save(suffixes.groupBy("head").agg((F.count(F.lit(1)) > 1).alias("again")).sortWithinPartitions("head"))
        heads = batch.select("head")
        self.shared.append(batch.filter("again").select("head"))
        self.shared += [heads.join(level, "head", "left_semi") for _, level in self.levels]
        size = 1
        while self.levels and self.levels[-1][0] == size:
            heads = heads.union(self.levels.pop()[1]).distinct()
            size *= 2
        self.levels.append((size, save(heads.sortWithinPartitions("head")) if size > 1 else heads))

    def repeated(self) -> DataFrame:
        """All heads that occur more than once in what was added."""
        out = self.shared[0]
        for more in self.shared[1:]:
            out = out.union(more)
        return out.distinct()


def remove_repeated_bytes(docs: DataFrame, width: int = 400, batches: int = 4, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """``doc_id, kept, n_bytes, n_removed, n_spans``: texts without repeated strings of ``width`` bytes.

    A byte of the UTF-8 text goes if a string of ``width`` bytes that covers it
    also starts elsewhere, in any document; all occurrences go.  ``kept`` is
    binary, since a cut may fall within a character.  ``n_spans`` counts the
    longest removed runs.  Null texts are empty; a row given twice repeats all
    its strings.  The documents enter the index in ``batches`` parts, dealt by
    hash; the result does not depend on their number.
    """
    rows = keyed(docs, id_col, text_col)

    def sample(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts:
            keys = batch.column(1).to_numpy(zero_copy_only=False)
            for first, _, data, offsets in blocks(batch.column(2)):
                heads, contents, at, size = sampled_suffixes(data, offsets, width)
                owner = np.searchsorted(offsets, at, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(heads.view(np.int64)), pa.array(contents.view(np.int64)), pa.array(keys[first + owner]),
                     pa.array((at - offsets[owner]).astype(np.int32)), pa.array(size.astype(np.int32))],
                    ["head", "content", "key", "start", "size"])

    suffixes = save(rows.mapInArrow(sample, "head long, content long, key long, start int, size int"))
    index = SuffixLevels()
    for k in range(batches):
        index.add(suffixes.filter(F.pmod(F.xxhash64("key"), F.lit(batches)) == k))
    # Runs whose covered bytes repeat as a whole are settled; of each, one stands for all in what follows.
    heads, _ = broadcast_if_small(save(index.repeated()))
    near = save(suffixes.join(heads, "head", "left_semi"))
    contents = save(near.groupBy("head", "content").agg(
        F.count(F.lit(1)).alias("times"), F.min(F.struct("key", "start", "size")).alias("one")))
    whole, _ = broadcast_if_small(save(contents.filter("times > 1").select("head", "content")))
    settled = near.join(whole, ["head", "content"], "left_semi")
    several = contents.groupBy("head").count().filter("count > 1").select("head")
    unsettled = contents.join(several, "head", "left_semi").select("one.*")

    def spans(runs: DataFrame, name: str) -> DataFrame:
        return runs.groupBy("key").agg(F.collect_list(F.struct("start", "size")).alias(name))

    def compare(batch: pa.RecordBatch):
        keys, runs = batch.column("key").to_numpy(zero_copy_only=False), batch.column("runs").to_pylist()
        for first, end, data, offsets in blocks(batch.column("text")):
            at = [offsets[i - first] + np.arange(r["start"], r["start"] + r["size"]) for i in range(first, end) for r in runs[i]]
            at = np.concatenate(at) if at else np.zeros(0, np.int64)
            owner = np.searchsorted(offsets, at, "right") - 1
            yield (span_hashes(byte_values(data), at, at + width), np.zeros(len(at), np.uint8), at - offsets[owner],
                   keys[first + owner])

    compared = join_found(rows, save(spans(unsettled, "runs")), others=False)
    matched = repeated_positions(compared, compare)
    repeats = save(spans(settled, "runs").join(matched, "key", "full_outer"))

    def remove(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts:
            out: list[list] = [[], [], [], []]
            for text, runs, found in zip(*(batch.column(c) for c in ("text", "runs", "found")), strict=True):
                data = (text.as_py() or "").encode()
                kept, removed, count = data, 0, 0
                at, runs = positions(found.as_py()), runs.as_py() or []
                if len(at) or runs:
                    edges = np.zeros(len(data) + 1, dtype=np.int64)
                    np.add.at(edges, at, 1)
                    np.add.at(edges, at + width, -1)
                    for r in runs:
                        edges[r["start"]] += 1
                        edges[r["start"] + r["size"] - 1 + width] -= 1
                    gone = np.cumsum(edges[:-1]) > 0
                    kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
                    removed, count = int(gone.sum()), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                for column, value in zip(out, (kept, len(data), removed, count), strict=True):
                    column.append(value)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(out[0], pa.binary()), *[pa.array(c, pa.int64()) for c in out[1:]]],
                ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return join_found(rows, repeats).mapInArrow(
        remove, f"doc_id {kind}, kept binary, n_bytes long, n_removed long, n_spans long")
