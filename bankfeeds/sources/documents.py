"""Keyed nested documents written as JSON Lines.

One compact JSON object per key and line, null fields written as ``null``
rather than left out.  With ``per_key`` every key gets its own folder
(``document=_<key>``).  The key also stays in the document, so that null and
empty keys come back as they were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_documents(df: DataFrame, path: str, key: str, per_key: bool = False) -> None:
    """Write one JSON document per row; ``per_key`` gives each key a folder."""
    # The mark in front tells the folder of an empty key from that of a null one.
    source = df.withColumn("document", F.concat(F.lit("_"), F.col(key))).repartition(key) if per_key else df
    writer = (source.write.mode("errorifexists")
              .option("ignoreNullFields", "false").option("encoding", "UTF-8"))
    if per_key:
        writer = writer.partitionBy("document")
    writer.json(path)


def read_documents(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read documents back with their declared schema (key included)."""
    return (spark.read.schema(schema).option("mode", "FAILFAST")
            .option("recursiveFileLookup", "true").json(path))
