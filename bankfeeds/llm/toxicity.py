"""Toxicity by a chain of linear classifiers.

Categories are predicted one after the other.  Each model is a logistic
regression over the words of a text and their first letters, and over the
probabilities that the models before it give for earlier categories.  Those
come from models trained without the row's own fold, so a later model learns
how far they can be trusted on new text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from bankfeeds.llm.kernels import LOWER, blocks, byte_values, span_hashes, word_spans

CELLS = 1 << 18
STEM_BYTES = 5
FOLDS = 3

#: Words are runs of ASCII letters, digits and bytes of other alphabets.
BREAKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def word_features(column: pa.Array) -> Iterator[np.ndarray]:
    """Distinct cells of each text's words and of their first letters."""
    for _, _, data, offsets in blocks(column):
        starts, ends, firsts = word_spans(data, offsets, BREAKS)
        values = byte_values(LOWER[data])
        whole = span_hashes(values, starts, ends) % np.uint64(CELLS // 2)
        stems = span_hashes(values, starts, np.minimum(ends, starts + STEM_BYTES)) % np.uint64(CELLS // 2)
        for a, b in zip(firsts[:-1], firsts[1:], strict=True):
            yield np.unique(np.concatenate((whole[a:b], stems[a:b] + np.uint64(CELLS // 2)))).astype(np.int32)


@dataclass
class Linear:
    """Weights of word cells and of earlier categories' log odds."""

    words: np.ndarray
    earlier: np.ndarray
    bias: float

    def odds(self, cells: np.ndarray, earlier: np.ndarray) -> float:
        return float(self.words[cells].sum() + earlier @ self.earlier + self.bias)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(np.minimum(-x, 30)))


def fit_linear(rows: list[np.ndarray], earlier: np.ndarray, labels: np.ndarray, penalty: float = 0.8,
               rounds: int = 40) -> Linear:
    """Logistic regression with an L1 penalty, by coordinate descent.

    The penalty, shared by all rows, leaves most words without weight, so long texts don't add up noise.
    It alone decides about common words: copies of one text may be a large part of the rows.
    Each round takes in the words whose weight would lower the loss most.
    """
    n, extra = len(rows), earlier.shape[1]
    cells, sizes = np.concatenate(rows), [len(r) for r in rows]
    count, owner = np.bincount(cells, minlength=CELLS), np.repeat(np.arange(n), sizes)
    holders, begin = owner[np.argsort(cells, kind="stable")], np.concatenate(([0], np.cumsum(count)))
    prior = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    words, others = np.zeros(CELLS), np.append(np.zeros(extra), np.log(prior / (1 - prior)))
    dense = np.column_stack((earlier, np.ones(n)))
    bend = np.maximum(0.25 * (dense**2).sum(axis=0), 1e-9)
    z = dense @ others
    error, loss = _sigmoid(z) - labels, np.inf
    for _ in range(rounds):
        slope = np.abs(np.bincount(cells, error[owner], minlength=CELLS))
        gain = np.where((count >= 4) & (words == 0), slope - penalty, 0)
        used = np.flatnonzero(words)
        new = np.argsort(-gain, kind="stable")[:max(50, len(used))]
        used = np.concatenate((used, new[gain[new] > 0]))
        for _ in range(10):
            for j in used:
                at = holders[begin[j]:begin[j + 1]]
                # The loss never bends more than this, so no step raises it.
                most = 0.25 * len(at)
                w = words[j] - error[at].sum() / most
                w = max(w - penalty / most, 0.0) + min(w + penalty / most, 0.0)
                if w != words[j]:
                    z[at] += w - words[j]
                    error[at] = _sigmoid(z[at]) - labels[at]
                    words[j] = w
            for k in range(extra + 1):
                move = -(error @ dense[:, k]) / bend[k]
                others[k] += move
                z += move * dense[:, k]
                error = _sigmoid(z) - labels
        before, loss = loss, (np.logaddexp(0, z) - labels * z).sum() + penalty * np.abs(words).sum()
        if before - loss < 0.002 * loss:
            break
    return Linear(words.astype(np.float32), others[:-1], float(others[-1]))


def _odds(model: Linear, rows: list[np.ndarray], earlier: np.ndarray) -> np.ndarray:
    return np.array([model.odds(cells, e) for cells, e in zip(rows, earlier, strict=True)])


def fit_chain(docs: DataFrame, labels: DataFrame, categories: list[str], sample_rows: int = 8_000,
              id_col: str = "doc_id", text_col: str = "text") -> list[Linear]:
    """One model per category, in order; empty if no labelled text is there.

    ``labels`` has the id and a 0/1 column for each category; rows with a null
    label are left out.  At most about ``sample_rows`` labelled texts, chosen
    by a hash of the id, are learned from.  A repeated id counts once.
    """
    known = labels.select(F.col(id_col).alias("id"), *[F.col(c).cast("int").alias(f"c{i}") for i, c in enumerate(categories)]
                          ).dropna().dropDuplicates(["id"])
    share = sample_rows / max(1, known.count())
    known = known.filter(F.pmod(F.xxhash64(F.lit("labels"), "id"), F.lit(1_000_003)) < share * 1_000_003)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # The sample is bounded by sample_rows, whatever the tables' size.
    joined = texts.join(F.broadcast(known), "id").select("id", "text", F.array(*[f"c{i}" for i in range(len(categories))]).alias("labels"))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [cells.tobytes() for cells in word_features(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary()), batch.column(2)],
                                             ["id", "cells", "labels"])

    kind = joined.schema["id"].dataType.simpleString()
    sample = joined.mapInArrow(features, f"id {kind}, cells binary, labels array<int>").collect()
    if not sample:
        return []
    sample.sort(key=lambda r: (r["id"], r["cells"]))
    rows = [np.frombuffer(r["cells"], dtype=np.int32) for r in sample]
    answers = np.array([r["labels"] for r in sample], dtype=float)
    fold = np.arange(len(rows)) % FOLDS
    earlier, chain = np.zeros((len(rows), 0)), []
    for k in range(len(categories)):
        chain.append(fit_linear(rows, earlier, answers[:, k]))
        if k + 1 < len(categories):
            held_out = np.zeros(len(rows))
            for f in range(FOLDS):
                train, rest = np.flatnonzero(fold != f), np.flatnonzero(fold == f)
                if len(train):
                    model = fit_linear([rows[i] for i in train], earlier[train], answers[train, k])
                    held_out[rest] = _odds(model, [rows[i] for i in rest], earlier[rest])
            earlier = np.column_stack((earlier, _sigmoid(held_out)))
    return chain


def _probabilities(chain: list[Linear], texts: pa.Array) -> np.ndarray:
    """A row for each text and a column for each model; 0 for texts without words."""
    found = np.zeros((len(texts), len(chain)))
    for i, cells in enumerate(word_features(texts)):
        if len(cells):
            for k, model in enumerate(chain):
                found[i, k] = _sigmoid(model.odds(cells, found[i, :k]))
    return found


def score(docs: DataFrame, chain: list[Linear], categories: list[str], text_col: str = "text") -> DataFrame:
    """``docs`` with a probability (double) for each category, under the category's name.

    Null and empty texts have probability 0, as has every text without a
    model.  Every word of a text counts.  Input columns named like a category
    are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(chain)
    kept = [c for c in docs.columns if c not in categories]
    at = kept.index(text_col)
    names = [*kept, *categories]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            found = _probabilities(own, batch.column(at)) if own else np.zeros((batch.num_rows, len(categories)))
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, found.T)], names)

    rows = docs.select(*kept)
    schema = StructType([*rows.schema.fields, *[StructField(c, DoubleType()) for c in categories]])
    return rows.mapInArrow(predict, schema)


def drop_toxic(docs: DataFrame, chain: list[Linear], categories: list[str], category: str = "toxic",
               threshold: float = 0.3) -> DataFrame:
    """``docs`` without the rows whose ``category`` has probability ``threshold`` or more, columns unchanged."""
    if not chain:
        return docs
    shared, wanted = docs.sparkSession.sparkContext.broadcast(chain), categories.index(category)

    def probability(texts: pa.Array) -> pa.Array:
        return pa.array(_probabilities(shared.value, texts)[:, wanted])

    # Only the text goes to the Python workers, and one number comes back.
    return docs.filter(F.arrow_udf(probability, "double")(F.coalesce("text", F.lit(""))) < threshold)
