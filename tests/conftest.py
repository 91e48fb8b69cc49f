"""Shared fixtures: one local Spark session and the test table folders.

The folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` comes from
the environment variable ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="bankfeeds-tests-")
    session = (SparkSession.builder.master("local[4]").appName("bankfeeds-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.checkpoint.dir", scratch)
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def norm(v):
    """Comparable form of a value from Spark, DuckDB or Python."""
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return norm(v.asDict(recursive=True))
    return v


def as_rows(records, columns: list[str]) -> list[tuple]:
    out = []
    for r in records:
        d = r.asDict(recursive=True) if hasattr(r, "asDict") else r
        out.append(tuple(norm(d[c]) for c in columns))
    return sorted(out, key=repr)


def assert_same(df, expected: list, columns: list[str] | None = None) -> None:
    columns = columns or df.columns
    got = as_rows(df.collect(), columns)
    want = as_rows(expected, columns)
    if got != want:
        only_got = sorted(set(got) - set(want), key=repr)[:5]
        only_want = sorted(set(want) - set(got), key=repr)[:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected\nonly in result: {only_got}\n"
            f"only expected: {only_want}")
