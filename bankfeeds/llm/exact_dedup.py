"""Exact duplicates by progressive refinement, with DataFrame operations only.

Texts are grouped by byte length, then by the hash of a prefix, then by the
SHA-256 of the whole text.  Each level looks only at rows whose group at the
level before had company, so the full content of a text is hashed only where
length and prefix already agree with another text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankfeeds.llm.tables import broadcast_if_small, save

#: Characters hashed at the second level.
PREFIX_CHARS = 256


def _shared(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys).count().filter("count > 1").drop("count")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     columns: list[str] | None = None) -> DataFrame:
    """All rows of ``docs`` with ``keep_id``, ``group_size`` and ``kept``.

    ``columns`` names the input columns to return (all of them by default);
    leave the text out if only the decisions are wanted.

    Texts are equal when identical byte for byte; a null text counts as empty.
    Of equal texts the row with the largest id stays (``keep_id``); null ids
    come last.  Rows that repeat both id and text are counted in
    ``group_size`` and one of them stays.  Input columns named like a result
    column are replaced.  An empty input gives an empty result.

    Groups are counted with partial sums before any shuffle and rows meet
    their group in a join, so a group of any size is never gathered.  Rows
    without a duplicate are not shuffled at all as long as the keys that have
    duplicates fit a checked broadcast.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    results = {"keep_id", "group_size", "kept"}
    rows = docs.select(
        F.struct(*[F.col(c) for c in columns or docs.columns if c not in results]).alias("row"),
        F.col(id_col).alias("id"), text.alias("body"), F.octet_length(text).alias("size"))
    lengths, _ = broadcast_if_small(save(_shared(rows, ["size"])))
    head = F.xxhash64(F.substring("body", 1, PREFIX_CHARS))
    hashed = rows.withColumn("head", head)
    narrow = hashed.select("size", "head")
    heads, small = broadcast_if_small(save(_shared(narrow.join(lengths, "size", "left_semi"), ["size", "head"])))

    keys = ["size", "head"]
    digest: Column = F.sha2("body", 256)
    if small:
        likely = hashed.join(heads, keys, "left_semi").withColumn("digest", digest)
        single = hashed.join(heads, keys, "left_anti")
    else:
        # Too many keys to send around: hash while scanning, which is cheaper than moving whole texts twice.
        summed = hashed.withColumn("digest", digest)
        likely = summed.join(heads, keys, "left_semi")
        single = summed.join(heads, keys, "left_anti")
    # Saved, so that the join below reads plain rows on both sides and can be split where a group is large.
    groups, _ = broadcast_if_small(save(likely.groupBy("digest").agg(
        F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))))
    # One combined key: partitioned by digest alone, a large group would be one task.
    same = F.concat("digest", F.coalesce(F.col("id").cast("string"), F.lit("")))
    copy = F.row_number().over(Window.partitionBy(same).orderBy("size"))
    grouped = (likely.select("row", "id", "digest", "size").join(groups, "digest")
               .withColumn("copy", copy)
               .select("row.*", "keep_id", "group_size",
                       (F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept")))
    alone = single.select("row.*", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
                          F.lit(True).alias("kept"))
    return grouped.unionByName(alone)


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each distinct text, the columns unchanged."""
    taken = [c for c in ("keep_id", "group_size", "kept") if c in docs.columns]
    if taken:
        renamed = docs.withColumnsRenamed({c: f"{c} (input)" for c in taken})
        out = exact_duplicates(renamed, id_col, text_col).filter("kept").drop("keep_id", "group_size", "kept")
        return out.withColumnsRenamed({f"{c} (input)": c for c in taken}).select(*docs.columns)
    return exact_duplicates(docs, id_col, text_col).filter("kept").select(*docs.columns)
