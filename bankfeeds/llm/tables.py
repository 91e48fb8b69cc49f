"""Materialised intermediate tables and size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankfeeds.runtime import work_path

#: Most rows of a key table that is sent to every executor (a few dozen MB).
BROADCAST_ROWS = 1_000_000


def save(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under the shared root and read it back.

    Cuts lineage: what follows reads files that every executor sees, so a lost
    executor costs no recomputation of ``df``.
    """
    path = work_path(df.sparkSession, "llm")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> tuple[DataFrame, bool]:
    """Mark a saved table of narrow keys for broadcast if it has at most ``rows`` rows."""
    small = df.count() <= rows
    return (F.broadcast(df) if small else df), small
