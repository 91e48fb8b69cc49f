"""Order-dependent computations that stay distributed under skew.

A window partitioned by statement would put a whole statement in one task,
and one statement may hold a large share of all lines.  These helpers split
each group into fixed-width chunks of its ordering column, work inside the
chunks, and carry per-chunk summaries forward through a much smaller table.
No task ever holds more than one chunk of a group (plus one summary row per
chunk of that group).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankfeeds.runtime import cut_lineage

# Width of an ordering chunk, in units of the ordering column.
DEFAULT_CHUNK = 4096

_UNBOUNDED = Window.unboundedPreceding


def add_chunk(df: DataFrame, order: str, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    return df.withColumn("_chunk", F.floor(F.col(order) / F.lit(chunk)))


def chunk_counts(chunked: DataFrame, group: list[str]) -> DataFrame:
    """Rows per (group, chunk), rows before the chunk, and rows in the group."""
    counts = chunked.groupBy(*group, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_chunk").rowsBetween(_UNBOUNDED, -1)
    return (counts
            .withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
            .withColumn("_group_n", F.sum("_n").over(Window.partitionBy(*group))))


def rank_in_group(df: DataFrame, group: list[str], order: str,
                  chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Add ``_rank`` (0-based position by ``order``) and ``_group_n`` per group.

    ``order`` must be a numeric column, unique within each group.
    """
    chunked = add_chunk(df, order, chunk)
    counts = chunk_counts(chunked, group).select(*group, "_chunk", "_before", "_group_n")
    within = Window.partitionBy(*group, "_chunk").orderBy(order)
    return (chunked.join(counts, [*group, "_chunk"])
            .withColumn("_rank", F.col("_before") + F.row_number().over(within) - 1)
            .drop("_before"))


def _summary_parts(how: str, v, order: str, inside, chunks_before, summary_col: str):
    """(chunk summary, carry over earlier chunks, value over earlier rows, combine)."""
    c = F.col(summary_col)
    if how == "last":
        return (F.max_by(v, F.when(v.isNotNull(), F.col(order))),
                F.last(c, ignorenulls=True).over(chunks_before),
                F.last(v, ignorenulls=True).over(inside), F.coalesce)
    if how == "max":
        return F.max(v), F.max(c).over(chunks_before), F.max(v).over(inside), F.greatest
    if how == "min":
        return F.min(v), F.min(c).over(chunks_before), F.min(v).over(inside), F.least
    if how == "sum":
        def add(a, b):
            return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
        return F.sum(v), F.sum(c).over(chunks_before), F.sum(v).over(inside), add
    raise ValueError(f"unknown summary {how!r}")


def values_before(df: DataFrame, group: list[str], order: str,
                  specs: list[tuple[str, str, str]], chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Several ``value_before`` summaries computed in one chunked pass.

    ``specs`` lists ``(value, out, how)`` triples; all share the chunking, the
    chunk table and its join, so adding a summary adds no shuffle.
    """
    chunked = add_chunk(df, order, chunk)
    inside = Window.partitionBy(*group, "_chunk").orderBy(order).rowsBetween(_UNBOUNDED, -1)
    chunks_before = Window.partitionBy(*group).orderBy("_chunk").rowsBetween(_UNBOUNDED, -1)
    parts = [_summary_parts(how, F.col(value), order, inside, chunks_before, f"_s{i}")
             for i, (value, _, how) in enumerate(specs)]
    summaries = chunked.groupBy(*group, "_chunk").agg(
        *[summary.alias(f"_s{i}") for i, (summary, _, _, _) in enumerate(parts)])
    summaries = summaries.select(*group, "_chunk", *[
        carry.alias(f"_c{i}") for i, (_, carry, _, _) in enumerate(parts)])
    joined = chunked.join(summaries, [*group, "_chunk"])
    outs = [combine(local, F.col(f"_c{i}")).alias(out)
            for i, ((_, _, local, combine), (_, out, _)) in enumerate(zip(parts, specs))]
    return joined.select(*df.columns, *outs)


def value_before(df: DataFrame, group: list[str], order: str, value: str, out: str,
                 how: str = "last", chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """For each row, summarise ``value`` over the earlier rows of its group.

    ``how="last"`` gives the nearest earlier non-null value; ``how="max"`` and
    ``how="min"`` the greatest and smallest earlier value (null when there is
    none); ``how="sum"`` the sum of earlier values (0 when there is none).
    """
    return values_before(df, group, order, [(value, out, how)], chunk)


def exclusive_prefix_sum(df: DataFrame, order: list[str], value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over all rows before each row.

    Rows are ordered globally by ``order`` (unique).  The table is range
    partitioned, each range is summed locally, and range totals (one row per
    partition, a proven small bound) are broadcast back.  The partitioned
    table is checkpointed so that partition numbers stay fixed on retries.
    """
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut_lineage(df.repartitionByRange(n, *order)
                         .withColumn("_pid", F.spark_partition_id()))
    local = Window.partitionBy("_pid").orderBy(*order).rowsBetween(_UNBOUNDED, -1)
    totals = ranged.groupBy("_pid").agg(F.sum(value).alias("_t"))
    offsets = totals.withColumn(
        "_off", F.coalesce(F.sum("_t").over(Window.orderBy("_pid").rowsBetween(_UNBOUNDED, -1)),
                           F.lit(0))).select("_pid", "_off")
    return (ranged.join(F.broadcast(offsets), "_pid")
            .withColumn(out, F.col("_off") + F.coalesce(F.sum(value).over(local), F.lit(0)))
            .drop("_pid", "_off"))


def first_n_per_group(df: DataFrame, group: list[str], order: list[Column | str], n: int) -> DataFrame:
    """Keep each group's first ``n`` rows by ``order``.

    Planned as a ``WindowGroupLimit``: every map task keeps at most ``n`` rows
    per group before the shuffle, so a hot group moves little data.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n).drop("_rn")
