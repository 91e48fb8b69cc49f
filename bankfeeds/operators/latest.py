"""Latest-state tables: pick the newest row per key and merge snapshots.

A snapshot table is a folder of numbered versions, each holding some buckets
of the key space (a bucket is a hash of the key).  A merge reads the current
rows of the buckets its incoming keys fall in, keeps the newest row per key,
and writes those buckets as a new version; other buckets are not touched.
Readers take, for every bucket, its newest complete version.  Every few
merges a full version with all buckets is written so readers never look far
back.  Nothing is ever overwritten or deleted, a failed merge leaves only an
incomplete folder that readers skip, and merging the same input again yields
the same rows.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankfeeds.runtime import cut_lineage

BUCKET = "_bucket"
DEFAULT_BUCKETS = 64
FULL_EVERY = 16
_VERSION = re.compile(r"^v(\d{8})-[0-9a-f]{32}$")
_BUCKET_DIR = re.compile(r"^_bucket=(\d+)$")


def latest_per_key(df: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple.

    Runs as a grouped ``max_by`` so that map tasks combine partially before
    the shuffle; a key's rows are never gathered in one place.
    """
    values = [c for c in df.columns if c not in key]
    best = F.max_by(F.struct(*[F.col(c) for c in values]),
                    F.struct(*[F.col(c) for c in order])).alias("_best")
    return df.groupBy(*key).agg(best).select(*key, *[F.col(f"_best.{c}").alias(c) for c in values])


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def bucket_of(key: list[str], buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(*[F.col(k) for k in key]), F.lit(buckets)).cast("int")


def _versions(spark: SparkSession, table_path: str) -> list[tuple[int, str, bool, bool]]:
    """(number, path, complete, full) of every version folder, newest first."""
    fs, hpath, jvm = _fs(spark, table_path)
    if not fs.exists(hpath):
        return []
    found = []
    for st in fs.listStatus(hpath):
        m = _VERSION.match(st.getPath().getName())
        if m:
            done = fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))
            full = fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_FULL"))
            found.append((int(m.group(1)), st.getPath().toString(), done, full))
    return sorted(found, reverse=True)


def _current_buckets(spark: SparkSession, table_path: str) -> tuple[dict[int, str], int]:
    """Newest complete folder of every bucket, and merges since the last full version."""
    fs, _, jvm = _fs(spark, table_path)
    chosen: dict[int, str] = {}
    since_full = 0
    for _, path, done, full in _versions(spark, table_path):
        if not done:
            continue
        for st in fs.listStatus(jvm.org.apache.hadoop.fs.Path(path)):
            m = _BUCKET_DIR.match(st.getPath().getName())
            if m:
                chosen.setdefault(int(m.group(1)), st.getPath().toString())
        if full:
            break
        since_full += 1
    return chosen, since_full


def read_snapshot(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The current rows of a snapshot table, or None when it has none."""
    chosen, _ = _current_buckets(spark, table_path)
    if not chosen:
        return None
    return spark.read.parquet(*chosen.values())


def merge_snapshot(spark: SparkSession, table_path: str, incoming: DataFrame, key: list[str],
                   order: list[str], buckets: int = DEFAULT_BUCKETS,
                   full_every: int = FULL_EVERY) -> DataFrame:
    """Merge ``incoming`` into the snapshot table and return the current rows.

    A row replaces the stored row of its key only when its ``order`` tuple is
    greater; new keys are inserted and no key is deleted.  Only the buckets
    that incoming keys hash to are read and written (their list has at most
    ``buckets`` entries); every ``full_every`` merges all buckets are written.
    """
    columns = incoming.columns
    inc = incoming.withColumn(BUCKET, bucket_of(key, buckets)).select(*columns, BUCKET)
    chosen, since_full = _current_buckets(spark, table_path)
    full = not chosen or since_full + 1 >= full_every
    if chosen:
        wanted = list(chosen) if full else [r[0] for r in inc.select(BUCKET).distinct().collect()]
        paths = [chosen[b] for b in wanted if b in chosen]
        if paths:
            stored = (spark.read.parquet(*paths).withColumn(
                BUCKET, bucket_of(key, buckets)).select(*columns, BUCKET))
            inc = stored.unionByName(inc)
    merged = cut_lineage(latest_per_key(inc, [BUCKET, *key], order))
    existing = _versions(spark, table_path)
    number = (existing[0][0] + 1) if existing else 1
    out = f"{table_path.rstrip('/')}/v{number:08d}-{uuid.uuid4().hex}"
    merged.hint("rebalance", BUCKET).write.partitionBy(BUCKET).parquet(out)
    if full:
        fs, _, jvm = _fs(spark, out)
        fs.create(jvm.org.apache.hadoop.fs.Path(out, "_FULL")).close()
    return read_snapshot(spark, table_path).select(*columns)
