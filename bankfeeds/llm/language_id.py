"""Language identification by the nearest of several centroids per language.

A text is a vector of hashed byte trigrams, weighted by TF-IDF and normalised.
Each language has several centroids, found by spherical k-means, so that
different kinds of text of one language need not share one mean.  A text gets
the language of the centroid with the largest cosine; it is rejected when that
cosine is below what nearly all training texts of the language reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankfeeds.llm.kernels import LOWER, blocks

UNKNOWN = "und"
CELLS = 4096


def trigram_counts(column: pa.Array) -> Iterator[np.ndarray]:
    """Counts of hashed trigrams for each text, A-Z in lower case."""
    for _, _, data, offsets in blocks(column):
        low = LOWER[data].astype(np.uint32)
        code = np.zeros(len(low), dtype=np.uint32)
        code[:-2] = low[:-2] << 16 | low[1:-1] << 8 | low[2:]
        cell = (code * np.uint32(2654435761)) >> np.uint32(20)
        for start, end in zip(offsets[:-1], offsets[1:], strict=True):
            yield np.bincount(cell[start:max(start, end - 2)], minlength=CELLS)


@dataclass
class Centroids:
    idf: np.ndarray
    means: np.ndarray
    languages: list[str]
    least: np.ndarray

    def weigh(self, counts: np.ndarray) -> np.ndarray:
        rows = np.log1p(counts) * self.idf
        return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-12)


def _cluster(rows: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means; starts from rows far from the chosen ones."""
    chosen = [int(np.argmax(rows @ rows.mean(axis=0)))]
    nearest = rows @ rows[chosen[0]]
    while len(chosen) < min(k, len(rows)):
        chosen.append(int(np.argsort(nearest)[len(nearest) // 20]))  # not the farthest: that is often junk
        nearest = np.maximum(nearest, rows @ rows[chosen[-1]])
    means = rows[chosen]
    for _ in range(rounds):
        own = np.argmax(rows @ means.T, axis=1)
        means = np.array([rows[own == j].mean(axis=0) if (own == j).any() else means[j] for j in range(len(means))])
        means /= np.maximum(np.linalg.norm(means, axis=1, keepdims=True), 1e-12)
    return means


def fit(docs: DataFrame, centroids: int = 4, sample_rows: int = 4000, reject_share: float = 0.002,
        id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> Centroids | None:
    """Learn centroids from the rows with a language and a text; None if there are none.

    Document frequencies cover every such row.  The clusters are fitted on a
    sample of about ``sample_rows`` texts, shared evenly by the languages and
    chosen by a hash of the id.  ``reject_share`` is the share of a language's
    sampled texts that its rejection threshold would turn away.
    """
    known = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")
                        ).filter(F.col("lang").isNotNull() & (F.length("text") > 2))
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return None

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, rows = np.zeros(CELLS, dtype=np.int64), 0
        for batch in batches:
            for counts in trigram_counts(batch.column(0)):
                seen += counts > 0
                rows += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(CELLS + 1), pa.int32()), pa.array([*seen, rows], pa.int64())],
                                         ["cell", "rows"])

    idf = np.zeros(CELLS + 1)
    for r in known.select("text").mapInArrow(frequencies, "cell int, rows long").groupBy("cell").sum("rows").collect():
        idf[r[0]] = r[1]
    idf = np.log((1 + idf[-1]) / (1 + idf[:-1])) + 0.1

    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, sample_rows / len(sizes) / n)])
    draw = F.pmod(F.xxhash64(F.lit("sample"), "id"), F.lit(1_000_003)) / 1_000_003

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [c.astype(np.uint16 if c.max() < 65536 else np.float32).astype(np.float32).tobytes()
                    for c in trigram_counts(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], ["lang", "counts"])

    drawn = known.filter(draw < F.element_at(share, F.col("lang"))).select("lang", "text")
    sample = drawn.mapInArrow(vectors, "lang string, counts binary").collect()
    model = Centroids(idf, np.zeros((0, CELLS)), [], np.zeros(0))
    means, least = [], []
    for lang in sorted({r["lang"] for r in sample}):
        counts = np.stack([np.frombuffer(r["counts"], dtype=np.float32) for r in sample if r["lang"] == lang])
        rows = model.weigh(counts)
        own = _cluster(rows, centroids)
        means.append(own)
        model.languages += [lang] * len(own)
        least += [np.quantile((rows @ own.T).max(axis=1), reject_share)] * len(own)
    if not means:
        return None
    model.means, model.least = np.concatenate(means), np.array(least)
    return model


def identify(docs: DataFrame, model: Centroids | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score, accepted`` for every row.

    ``score`` is the cosine to the nearest centroid (0 to 1) and ``lang_pred``
    its language, also for rejected texts, which have ``accepted`` false.
    Texts that are null or hold no letter are ``und`` with score 0, as is every
    text without a model.  Only the text is looked at; repeated rows get equal
    results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            langs, scores, near = [], [], []
            for letters, counts in zip(batch.column(2).to_pylist(), trigram_counts(batch.column(1)), strict=True):
                if own is None or not letters:
                    found = (UNKNOWN, 0.0, False)
                else:
                    cosines = own.means @ own.weigh(counts)
                    best = int(np.argmax(cosines))
                    found = (own.languages[best], float(np.clip(cosines[best], 0, 1)), bool(cosines[best] >= own.least[best]))
                langs.append(found[0])
                scores.append(found[1])
                near.append(found[2])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(near, pa.bool_())],
                ["doc_id", "lang_pred", "score", "accepted"])

    letters: Column = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), letters.alias("letters"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double, accepted boolean")
