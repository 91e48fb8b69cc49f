"""Stored current tables, bucketed so that later joins need no shuffle.

A stored table is a name in the session's catalog that points to its newest
version, a bucketed and sorted Parquet table under the shared root.  An upsert
writes the next version and moves the name; readers of the old one finish
undisturbed, and a failed write leaves the name where it was.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from bankfeeds.operators.latest import latest_per_key
from bankfeeds.runtime import work_path


def store(name: str, rows: DataFrame, bucket_by: list[str], sort_by: list[str], buckets: int | None = None) -> DataFrame:
    """Write ``rows`` as the newest version of table ``name`` and return the table.

    Rows are shuffled once, to one file for each bucket.  Tables join without a
    shuffle only if they have equally many buckets, by default as many as the
    session has shuffle partitions.
    """
    spark, version = rows.sparkSession, f"{name}_{uuid.uuid4().hex}"
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (rows.repartition(buckets, *bucket_by).write.format("parquet").bucketBy(buckets, *bucket_by).sortBy(*sort_by)
     .option("path", work_path(spark, name)).saveAsTable(version))
    spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS SELECT * FROM `{version}`")
    return spark.table(name)


def upsert(name: str, incoming: DataFrame, key: list[str], order: list[str], bucket_by: list[str],
           sort_by: list[str], buckets: int | None = None) -> DataFrame:
    """Merge ``incoming`` into table ``name``, made if it isn't there, and return the table.

    Of all rows with a key, stored and new, the one with the greatest ``order``
    stays.  No key is deleted, and the same input again changes nothing.
    """
    spark = incoming.sparkSession
    if spark.catalog.tableExists(name):
        incoming = spark.table(name).select(*incoming.columns).unionByName(incoming)
    return store(name, latest_per_key(incoming, key, order), bucket_by, sort_by, buckets)


def input_mark(spark: SparkSession, tables_dir: str, tables: list[str]) -> str:
    """A short text that changes when one of the tables in the folder does."""
    seen = []
    for table in tables:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{tables_dir.rstrip('/')}/{table}.parquet")
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        seen.append((fs.makeQualified(path).toString(), fs.getFileStatus(path).getModificationTime(),
                     fs.getContentSummary(path).getLength()))
    return hashlib.sha256(repr(seen).encode()).hexdigest()[:16]
