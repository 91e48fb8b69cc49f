"""Positions in chains of rows that name the row before them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankfeeds.operators.ordering import add_chunk
from bankfeeds.runtime import cut_lineage


def chain_positions(rows: DataFrame, group: str, node: str, previous: str, order: str) -> DataFrame:
    """Add ``_head``, the first row of a row's chain, and ``_steps`` from there; both null in a closed circle.

    Every row names at most one ``previous`` row of its group and is named by
    at most one.  Rows that follow their neighbour by ``order`` are first drawn
    together in chunks; rows already dealt by ``_chunk`` (see ``add_chunk``) are
    not shuffled again for that.  What is left, one row per run, finds its head by steps
    that double in length, so a chain of n runs takes log2(n) joins.
    """
    columns = [c for c in rows.columns if c != "_chunk"]
    run = Window.partitionBy(group, "_chunk").orderBy(order)
    before = F.lag(node).over(run)
    chunked = rows if "_chunk" in rows.columns else add_chunk(rows, order)
    marked = chunked.select("*", (F.col(previous).isNull() | ~F.col(previous).eqNullSafe(before)).alias("_begins"),
                            F.row_number().over(run).alias("_row"))
    start = F.last(F.when(F.col("_begins"), F.struct(F.col(node).alias("run"), F.col("_row").alias("row"))), ignorenulls=True).over(run)
    in_runs = cut_lineage(marked.withColumns({"_start": start, "_ends": F.lead("_begins", 1, True).over(run)}).select(
        *columns, F.col("_start.run").alias("_run"), (F.col("_row") - F.col("_start.row")).cast("bigint").alias("_offset"), "_ends"))

    # Inside a run every row is named by its neighbour, so other runs can only follow the last one.
    targets = in_runs.filter("_ends").select(group, F.col(node).alias(previous), F.col("_run").alias("_at"), (F.col("_offset") + 1).alias("_far"))
    jumps = cut_lineage(in_runs.filter((F.col("_offset") == 0) & F.col(previous).isNotNull())
                        .join(targets, [group, previous]).select(group, "_run", "_at", "_far", F.lit(False).alias("_done")))
    longest = jumps.groupBy(group).count().agg(F.max("count")).first()[0] or 0
    for _ in range(longest.bit_length() + 1):
        onward = jumps.select(group, F.col("_run").alias("_at"), F.col("_at").alias("_next"), F.col("_far").alias("_more"))
        jumps = cut_lineage(jumps.filter("not _done").join(onward, [group, "_at"], "left").select(
            group, "_run", F.coalesce("_next", "_at").alias("_at"), (F.col("_far") + F.coalesce("_more", F.lit(0))).alias("_far"),
            F.col("_next").isNull().alias("_done")).unionByName(jumps.filter("_done")))
        if jumps.filter("not _done").isEmpty():
            break
    joined = in_runs.join(jumps, [group, "_run"], "left")
    closed = ~F.coalesce("_done", F.lit(True))
    return joined.select(*columns, F.when(~closed, F.coalesce("_at", "_run")).alias("_head"),
                         F.when(~closed, F.col("_offset") + F.coalesce("_far", F.lit(0))).alias("_steps"))
