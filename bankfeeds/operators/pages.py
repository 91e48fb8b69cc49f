"""Paged fetches: which pages of a paged transaction fetch can be trusted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankfeeds.operators.ordering import value_before, values_before

PAGE_SIZE = 100


def mark_kept_pages(pages: DataFrame, page_size: int = PAGE_SIZE,
                    chunk_pages: int = 4096) -> DataFrame:
    """Add ``kept`` to one row per page of each ``(run_id, source_id)`` fetch.

    Pages are walked by ascending ``page_offset`` from 0.  A page is kept when
    it is ``ok``, its offset equals the records of the kept pages before it,
    and none of those was short; the walk stops at the first page that fails.
    Works on page metadata only, and carries the running sums and minima
    across chunks of ``chunk_pages`` pages, so even a fetch with a very large
    number of pages is never gathered in one task.
    """
    group = ["run_id", "source_id"]
    width = page_size * chunk_pages
    meta = pages.withColumn("_n", F.coalesce(F.col("n_records"), F.lit(0)))
    meta = values_before(meta, group, "page_offset",
                         [("_n", "_sum_before", "sum"), ("_n", "_min_before", "min")], width)
    step = ((F.col("route") == "ok") & (F.col("page_offset") == F.col("_sum_before"))
            & F.coalesce(F.col("_min_before") >= page_size, F.lit(True)))
    meta = meta.withColumn("_step", step.cast("int"))
    meta = value_before(meta, group, "page_offset", "_step", "_step_before", "min", width)
    kept = F.least(F.col("_step"), F.coalesce(F.col("_step_before"), F.lit(1))) == 1
    return (meta.withColumn("kept", kept)
            .drop("_n", "_sum_before", "_min_before", "_step", "_step_before"))


def fetch_endings(marked: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """How each paged fetch ended, from pages marked by ``mark_kept_pages``."""
    kept = F.col("kept")
    n = F.coalesce(F.col("n_records"), F.lit(0))
    summary = marked.groupBy("run_id", "source_id").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(kept).alias("kept_pages"),
        F.coalesce(F.sum(F.when(kept, n)), F.lit(0)).cast("bigint").alias("kept_records"),
        F.max_by(n, F.when(kept, F.col("page_offset"))).alias("_last_n"),
        F.min(F.when(~kept, F.col("page_offset"))).alias("_first_dropped"))
    ended = (F.when(F.col("kept_pages") == 0, "no_start")
             .when(F.col("_last_n") < page_size, "short")
             .when(F.col("_first_dropped") == F.col("kept_records"), "failed")
             .otherwise("missing"))
    return summary.select("run_id", "source_id", "pages", "kept_pages", "kept_records",
                          (F.col("pages") - F.col("kept_pages")).alias("dropped_pages"),
                          ended.alias("ended"))
