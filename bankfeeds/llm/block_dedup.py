"""Remove passages that repeat, found by fixed blocks of words.

Each document is cut into blocks of ``(width + 1) // 2`` words that don't
overlap; any run of ``width`` words holds one of them whole.  The blocks are the
reference, and every run of as many words in every document is looked up among
them.  Around each hit, all runs of ``width`` words that hold it are compared
exactly, so hits grow to the whole repeat and accidental ones go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from bankfeeds.llm.kernels import blocks, byte_values, span_hashes, windows, word_spans
from bankfeeds.llm.repeats import CANDIDATE_BITS, REFERENCE, join_found, keyed, positions, repeated_positions
from bankfeeds.llm.tables import save


def _word_hashes(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for first, _, data, offsets in blocks(column):
        starts, ends, firsts = word_spans(data, offsets)
        yield first, span_hashes(byte_values(data), starts, ends), firsts


def _within(firsts: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Document number and position within it of the words at ``at``."""
    owner = np.searchsorted(firsts, at, "right") - 1
    return owner, at - firsts[owner]


def remove_repeated_passages(docs: DataFrame, width: int = 35, id_col: str = "doc_id", text_col: str = "text"
                             ) -> DataFrame:
    """``doc_id, text, n_words, n_removed``: texts without repeated runs of ``width`` words.

    A word goes if a run of ``width`` words that covers it also starts
    elsewhere, in any document.  Words lie between ASCII white space and are
    compared unchanged; those that stay are joined by one space.  All
    occurrences go, also the first.  Null texts have no words; a row given
    twice repeats all of its runs.  Other columns are ignored.
    """
    rows, block = keyed(docs, id_col, text_col), (width + 1) // 2

    def candidates(batch: pa.RecordBatch):
        keys = batch.column(1).to_numpy(zero_copy_only=False)
        for first, words, firsts in _word_hashes(batch.column(2)):
            at, hashes = windows(words, firsts, block)
            owner, place = _within(firsts, at)
            marks = np.where(place % block == 0, REFERENCE, 0).astype(np.uint8)
            yield hashes >> (np.uint64(64) - CANDIDATE_BITS), marks, place, keys[first + owner]

    hits = save(repeated_positions(rows, candidates, need_reference=True))

    def around_hits(batch: pa.RecordBatch):
        keys, found = batch.column("key").to_numpy(zero_copy_only=False), batch.column("found")
        for first, words, firsts in _word_hashes(batch.column("text")):
            edges = np.zeros(len(words) + 2, dtype=np.int64)
            for i in range(len(firsts) - 1):
                hit = positions(found[first + i].as_py())
                np.add.at(edges, firsts[i] + np.maximum(hit - (width - block), 0), 1)
                np.add.at(edges, firsts[i] + hit + 1, -1)
            at, hashes = windows(words, firsts, width)
            near = np.cumsum(edges)[at] > 0
            owner, place = _within(firsts, at[near])
            yield hashes[near], np.zeros(len(place), np.uint8), place, keys[first + owner]

    repeats = save(repeated_positions(join_found(rows, hits, others=False), around_hits))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, totals, gone = [], [], []
            for text, found in zip(batch.column("text"), batch.column("found"), strict=True):
                words = (text.as_py() or "").encode().split()
                at = positions(found.as_py())
                if len(at):
                    covered = np.zeros(len(words) + 1, dtype=np.int64)
                    np.add.at(covered, at, 1)
                    np.add.at(covered, at + width, -1)
                    kept = [words[i] for i in np.flatnonzero(np.cumsum(covered[:-1]) == 0)]
                else:
                    kept = words
                texts.append(b" ".join(kept))
                totals.append(len(words))
                gone.append(len(words) - len(kept))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(totals, pa.int64()),
                 pa.array(gone, pa.int64())], ["doc_id", "text", "n_words", "n_removed"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return join_found(rows, repeats).mapInArrow(remove, f"doc_id {kind}, text string, n_words long, n_removed long")
