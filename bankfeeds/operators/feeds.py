"""Combining feeds from several institutions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_feeds(feeds: dict[str, DataFrame], tag: str = "institution_id") -> DataFrame:
    """Append same-shaped tables, tagging each row with the name of its feed.

    Columns are matched by name; duplicates are kept (a union, not a set
    union).  For many files of one shape a single multi-path scan is cheaper
    than a union of scans; this is for tables that already exist apart.
    """
    if not feeds:
        raise ValueError("no feeds to combine")
    tagged = [df.select(F.lit(name).alias(tag), *[F.col(c) for c in df.columns if c != tag])
              for name, df in feeds.items()]
    return reduce(lambda a, b: a.unionByName(b), tagged)
