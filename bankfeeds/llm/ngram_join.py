"""Near duplicates by an exact Jaccard join over word n-grams, with grouped prefixes.

Each document is a set of hashed n-grams in one global order: n-grams that are
frequent everywhere last.  Two sets that overlap enough share an n-gram among
the first few of that order, their prefixes.  Documents with the same prefix,
size and set are one group; only groups are joined.  Group pairs that share a
prefix n-gram are filtered by its place in both sets, since two sets have nothing
in common before the first n-gram they share.  Then come parity sketches, whose
differing bits never exceed the sets' difference: first short ones of equal length,
then sketches that grow with the set.  What is left is verified on the full sets.

Links matter only as far as they connect documents.  So each group first meets
the nearest candidate before it; once those links are verified, only pairs
between different components are looked at, all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankfeeds.llm.components import components
from bankfeeds.llm.kernels import LOWER, blocks, byte_values, mix, span_hashes, windows, word_spans
from bankfeeds.llm.repeats import keyed, positions, repeated_positions
from bankfeeds.llm.tables import broadcast_if_small, save

#: Share of a batch's documents from which an n-gram counts as frequent, and how many such n-grams are kept.
#: Both change only the order of n-grams, never the result.
FREQUENT = 0.0005
FREQUENT_GRAMS = 1 << 17
SKETCH_BITS = 512
#: Documents whose n-grams are sorted at once, and n-grams counted beyond which those met once are forgotten.
COUNTED_ROWS = 512
COUNTED_GRAMS = 1 << 20
#: Members of an n-gram's list that meet in one task; longer lists are cut into blocks that meet pairwise.
LIST_BLOCK = 4096


def gram_sets(column: pa.Array, n: int) -> Iterator[np.ndarray]:
    """Sorted distinct n-gram hashes of each text, A-Z in lower case.

    A text with fewer words has its whole sequence as the only element; one without words has none.
    """
    for _, _, data, offsets in blocks(column):
        starts, ends, firsts = word_spans(data, offsets)
        words = span_hashes(byte_values(LOWER[data]), starts, ends)
        at, grams = windows(words, firsts, n)
        cuts = np.searchsorted(at, firsts)
        short = np.diff(firsts)
        whole = span_hashes(words, firsts[:-1], firsts[1:]) if len(words) else np.zeros(len(short), np.uint64)
        for i, size in enumerate(short):
            if size >= n:
                yield np.unique(grams[cuts[i]:cuts[i + 1]])
            else:
                yield whole[i:i + 1] if size else whole[:0]


def _sketch(grams: np.ndarray) -> np.ndarray:
    """For each bit, whether an odd number of n-grams falls on it; at least one bit for every n-gram."""
    width = max(SKETCH_BITS, 1 << len(grams).bit_length())
    bits = np.bincount((mix(grams) % np.uint64(width)).astype(np.int64), minlength=width) & 1
    return np.packbits(bits.astype(np.uint8))


def _fold(sketch: np.ndarray, size: int) -> np.ndarray:
    """The sketch that has only ``size`` bytes."""
    return np.bitwise_xor.reduce(sketch.reshape(-1, size), axis=0)


def _may_link(a: np.ndarray, b: np.ndarray, total: int, percent: int) -> bool:
    """Whether two sets with ``total`` elements together may be alike enough, by their sketches."""
    size = min(len(a), len(b))
    differing = int(np.bitwise_count(_fold(a, size) ^ _fold(b, size)).sum())
    return differing * (100 + percent) <= total * (100 - percent)


def _batch_counts(column: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """N-grams and how many of the column's texts hold each; some of those met once may be missing."""
    grams, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for first in range(0, len(column), COUNTED_ROWS):
        sets = list(gram_sets(column.slice(first, COUNTED_ROWS), n))
        found, place = np.unique(np.concatenate([grams, *sets]), return_inverse=True)
        weights = np.ones(len(place))
        weights[:len(counts)] = counts
        grams, counts = found, np.bincount(place, weights, len(found)).astype(np.int64)
        if len(grams) > COUNTED_GRAMS:
            grams, counts = grams[counts > 1], counts[counts > 1]
    return grams, counts


def frequent_grams(docs: DataFrame, n: int) -> np.ndarray:
    """N-grams that are frequent within some batch of documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams, counts = _batch_counts(batch.column(0), n)
            often = counts >= max(4, FREQUENT * batch.num_rows)
            yield pa.RecordBatch.from_arrays([pa.array(grams[often].view(np.int64)), pa.array(counts[often])], ["gram", "documents"])

    counted = docs.select("text").mapInArrow(count, "gram long, documents long").groupBy("gram").agg(F.sum("documents").alias("documents"))
    top = counted.orderBy(F.desc("documents"), "gram").limit(FREQUENT_GRAMS).select("gram").collect()
    return np.sort(np.array([r[0] for r in top], dtype=np.int64).view(np.uint64))


def _popcounts(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Differing bits of every row of ``a`` and every row of ``b``."""
    out = np.zeros((len(a), len(b)), dtype=np.uint16)
    for k in range(a.shape[1]):
        out += np.bitwise_count(a[:, k, None] ^ b[None, :, k])
    return out


def _list_pairs(group: pd.DataFrame, percent: int, nearest: bool) -> pd.DataFrame:
    """Candidate pairs within the n-gram lists of one bucket.

    ``nearest``: for each member only the most similar one with a smaller id;
    else all pairs of different components.  A pair need not come from every list:
    that of the first n-gram it shares is enough, from which on both sets must have
    room for all they need in common.
    """
    group = group.sort_values(["gram", "left", "right", "id"], kind="stable")
    grams = group[["gram", "left", "right"]].to_numpy()
    begin = np.flatnonzero(np.append(True, (grams[1:] != grams[:-1]).any(axis=1))) if len(grams) else np.zeros(0, int)
    ids, sizes, labels = (group[c].to_numpy() for c in ("id", "size", "label"))
    room = sizes - group["place"].to_numpy()
    side = group["block"].to_numpy()
    sketches = np.frombuffer(b"".join(group["sketch"]), dtype=np.uint64).reshape(len(group), -1)
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for a, b in zip(begin, np.append(begin[1:], len(group)), strict=True):
        if b - a < 2:
            continue
        left, right = grams[a, 1], grams[a, 2]
        for x in range(a, b, 512):  # bounds the memory of one comparison
            rows = slice(x, min(x + 512, b))
            bits = _popcounts(sketches[rows], sketches[a:b])
            total = sizes[rows, None] + sizes[None, a:b]
            fits = bits * (100 + percent) <= total * (100 - percent)
            fits &= np.minimum(room[rows, None], room[None, a:b]) * (100 + percent) >= percent * total
            fits &= ids[rows, None] > ids[None, a:b]
            fits &= labels[rows, None] != labels[None, a:b]
            if left != right:
                fits &= side[rows, None] != side[None, a:b]
            if nearest:
                some = np.flatnonzero(fits.any(axis=1))
                best = np.where(fits[some], bits[some], np.uint16(65535)).argmin(axis=1)
                out.append((ids[rows][some], ids[a:b][best], bits[some, best]))
            else:
                i, j = np.nonzero(fits)
                out.append((ids[rows][i], ids[a:b][j], bits[i, j]))
    columns = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [np.zeros(0, np.int64)] * 3
    pairs = pd.DataFrame({"a": columns[0], "b": columns[1], "bits": columns[2].astype(np.int32)})
    return pairs.drop_duplicates(["a", "b"])


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
                    ) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row.

    Two documents link when 100 * (common n-grams) >= ``percent`` * (n-grams of
    either).  ``component_id`` is the smallest id reachable by links, the own
    one included.  Texts without words (or null) link with nothing, not even
    each other.  Rows with equal texts are linked; null ids never name a
    component that has another id.
    """
    return _classes(docs, n, percent, id_col, text_col).drop("key")


def drop_near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` (with ``doc_id`` and ``text``) with one document of each component, columns unchanged.

    The document with the smallest id stays, once if its row is repeated.
    """
    classes = save(_classes(docs, n, percent, "doc_id", "text"))
    gone, _ = broadcast_if_small(save(classes.filter(~F.col("doc_id").eqNullSafe(F.col("component_id")))
                                      .select(F.col("key").alias("_gone")).distinct()))
    left = docs.join(gone, F.xxhash64("doc_id", "text") == F.col("_gone"), "left_anti")
    # Rows given more than once: only these are shuffled.
    again, _ = broadcast_if_small(save(classes.groupBy(F.col("key").alias("_again")).count().filter("count > 1").select("_again")))
    repeated = F.xxhash64("doc_id", "text") == F.col("_again")
    return left.join(again, repeated, "left_anti").unionByName(left.join(again, repeated, "left_semi").dropDuplicates(["doc_id", "text"]))


def _classes(docs: DataFrame, n: int, percent: int, id_col: str, text_col: str) -> DataFrame:
    """The result of ``near_duplicates`` with each row's ``key``, a hash of id and text."""
    rows = keyed(docs, id_col, text_col)
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_grams(rows, n))

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = frequent.value
        for batch in batches:
            ids, sizes, prefixes, sketches, wide = [], [], [], [], []
            for grams in gram_sets(batch.column(2), n):
                size = len(grams)
                sizes.append(size)
                ids.append(int(mix(np.add.reduce(mix(grams), keepdims=True)).view(np.int64)[0]) if size else None)
                # Both are sorted: a search costs far less than np.isin, which sorts all frequent n-grams for every text.
                late = last.take(np.searchsorted(last, grams), mode="clip") == grams if len(last) else np.zeros(size, bool)
                order = np.concatenate((grams[~late], grams[late]))
                prefixes.append(order[:size - -(-percent * size // 100) + 1].tobytes() if size else None)
                sketch = _sketch(grams)
                sketches.append(_fold(sketch, SKETCH_BITS // 8).tobytes() if size else None)
                wide.append(sketch.tobytes() if size else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(prefixes, pa.binary()),
                 pa.array(sketches, pa.binary()), pa.array(wide, pa.binary())],
                ["doc_id", "key", "id", "size", "prefix", "sketch", "wide"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    profiles = save(rows.mapInArrow(profile, f"doc_id {kind}, key long, id long, size long, prefix binary, sketch binary, wide binary"))
    groups = save(profiles.filter("size > 0").groupBy("id", "size").agg(
        F.min("doc_id").alias("doc_id"), F.min("key").alias("key"), F.first("prefix").alias("prefix"), F.first("sketch").alias("sketch"),
        F.first("wide").alias("wide")))

    def prefix_grams(batch: pa.RecordBatch):
        each = [np.frombuffer(p.as_py(), np.uint64) for p in batch.column("prefix")]
        length = [len(p) for p in each]
        if each:
            yield (np.concatenate(each), np.zeros(sum(length), np.uint8), np.concatenate([np.arange(k) for k in length]),
                   np.repeat(batch.column("id").to_numpy(), length))

    shared = repeated_positions(groups.select("id", "prefix"), prefix_grams).withColumnRenamed("key", "id")

    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = [np.unique(positions(f.as_py())) for f in batch.column("found")]
            grams = [np.frombuffer(p.as_py(), np.int64)[at] for p, at in zip(batch.column("prefix"), places, strict=True)]
            take = pa.array(np.repeat(np.arange(len(grams)), [len(g) for g in grams]), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*[pa.array(np.concatenate(each) if each else np.zeros(0, np.int64)) for each in (grams, places)],
                 *[batch.column(c).take(take) for c in ("id", "size", "sketch")]], ["gram", "place", "id", "size", "sketch"])

    met = save(groups.join(shared, "id").select("id", "size", "prefix", "sketch", "found")
               .mapInArrow(lists, "gram long, place long, id long, size long, sketch binary"))
    long_lists, _ = broadcast_if_small(save(
        met.groupBy("gram").count().filter(F.col("count") > LIST_BLOCK)
        .select("gram", F.ceil(F.col("count") / LIST_BLOCK).cast("int").alias("blocks"))))
    buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def candidates(members: DataFrame, nearest: bool) -> DataFrame:
        """Pairs of groups that share a prefix n-gram and pass the filters."""
        blocks_of = (members.join(long_lists, "gram", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
                     .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
                     .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                     .withColumn("left", F.least("block", "other")).withColumn("right", F.greatest("block", "other")))
        dealt = blocks_of.select("gram", "left", "right", "block", "place", "id", "size", "sketch", "label",
                                 F.pmod(F.xxhash64("gram", "left", "right"), F.lit(buckets)).alias("bucket"))
        found = dealt.groupBy("bucket").applyInPandas(lambda g: _list_pairs(g, percent, nearest), "a long, b long, bits int")
        if nearest:
            return found.groupBy("a").agg(F.min(F.struct("bits", "b")).alias("best")).select("a", "best.b")
        return found.select("a", "b").distinct()

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sketches = ([np.frombuffer(x.as_py(), np.uint8) for x in batch.column(c)] for c in ("wide_a", "wide_b"))
            keep = [_may_link(x, y, total, percent) for x, y, total in zip(*sketches, batch.column("total").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    def verified(pairs: DataFrame) -> DataFrame:
        """The pairs whose full sets overlap enough; texts travel only for pairs with similar long sketches."""
        long_sketches = groups.select("id", "size", "wide")
        pairs = (pairs.join(long_sketches.toDF("a", "size_a", "wide_a"), "a").join(long_sketches.toDF("b", "size_b", "wide_b"), "b")
                 .select("a", "b", "wide_a", "wide_b", (F.col("size_a") + F.col("size_b")).alias("total")))
        pairs = save(pairs.mapInArrow(likely, "a long, b long"))
        wanted = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
        owners, _ = broadcast_if_small(save(groups.select("id", "key").join(wanted, "id", "left_semi")))
        texts = save(rows.join(owners, "key").select("id", "text").dropDuplicates(["id"]))
        both = (pairs.join(texts.withColumnsRenamed({"id": "a", "text": "text_a"}), "a")
                .join(texts.withColumnsRenamed({"id": "b", "text": "text_b"}), "b"))

        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                links = []
                for x, y in zip(gram_sets(batch.column("text_a"), n), gram_sets(batch.column("text_b"), n), strict=True):
                    common = len(np.intersect1d(x, y, assume_unique=True))
                    links.append(100 * common >= percent * (len(x) + len(y) - common))
                yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["src", "dst"]).filter(pa.array(links, pa.bool_()))

        return save(both.select("a", "b", "text_a", "text_b").mapInArrow(compare, "src long, dst long"))

    links = verified(candidates(met.withColumn("label", F.col("id")), nearest=True))
    parts = components(links).select(F.col("node").alias("id"), F.col("component").alias("label"))
    labelled = met.join(parts, "id", "left").withColumn("label", F.coalesce("label", "id"))
    links = links.union(verified(candidates(labelled, nearest=False)))
    parts = components(links)
    named = (groups.join(parts.withColumnRenamed("node", "id"), "id")
             .groupBy("component").agg(F.min("doc_id").alias("linked_id")).join(parts, "component")
             .select(F.col("node").alias("id"), "linked_id"))
    names = save(groups.select("id", F.col("doc_id").alias("group_id")).join(named, "id", "left")
                 .select("id", F.coalesce("linked_id", "group_id").alias("component_id")))
    with_words = profiles.filter("size > 0").select("doc_id", "key", "id", F.col("size").alias("n_shingles")).join(names, "id").drop("id")
    without = profiles.filter("size = 0").select("doc_id", "key", F.col("size").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    return with_words.unionByName(without)
