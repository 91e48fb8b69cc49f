"""Headed CSV tables that read back exactly.

Writing keeps every value intact: no trimming, RFC 4180 quoting (a quote is
doubled), nulls as empty fields and empty texts as ``""``.  Spark's reader
returns both of those as null, so reading marks a quoted empty field with a
sentinel and turns it back into an empty text afterwards.  A line with nothing
on it is skipped by readers, so a table of one column writes nulls as a marker.
Texts hold no NUL characters, of which sentinel and marker are made.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from bankfeeds.operators.feeds import union_feeds

_QUOTED_EMPTY = "\u0000"
_LONE_NULL = "\u0000null\u0000"

_COMMON = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
}


def _null_value(schema: StructType) -> str:
    return _LONE_NULL if len(schema.fields) == 1 else ""


def write_table_csv(df: DataFrame, path: str, columns: list[str] | None = None,
                    skip_empty: bool = False) -> bool:
    """Write ``df`` as headed CSV under ``path`` in the given column order.

    With no rows the folder holds a header only, or nothing at all when
    ``skip_empty`` is true.  Returns whether anything was written.
    """
    out = df.select(*(columns or df.columns))
    if skip_empty and out.isEmpty():
        return False
    (out.write.mode("errorifexists").options(**_COMMON)
     .option("nullValue", _null_value(out.schema)).option("emptyValue", '""').option("quoteAll", "false")
     .csv(path))
    return True


def read_table_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a folder written by ``write_table_csv`` with a declared schema."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    raw = (spark.read.options(**_COMMON).option("multiLine", "true")
           .option("nullValue", _null_value(fields)).option("emptyValue", _QUOTED_EMPTY)
           .option("mode", "FAILFAST").schema(schema).csv(path))
    restored = [
        F.when(F.col(f.name) == _QUOTED_EMPTY, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in raw.schema.fields
    ]
    return raw.select(*restored)


def export_csv(df: DataFrame, path: str, columns: list[str], skip_empty: bool) -> DataFrame:
    """Write an export and return it as read back from the files."""
    spark = df.sparkSession
    schema = df.select(*columns).schema
    if not write_table_csv(df, path, columns, skip_empty):
        return spark.createDataFrame([], schema)
    return read_table_csv(spark, path, schema)


def read_feeds(spark: SparkSession, feeds: dict[str, str], columns: dict[str, str],
               tag: str = "institution_id") -> DataFrame:
    """Headed CSV feeds of many institutions as one table, ``tag`` naming each row's feed.

    ``feeds`` gives the folder of each institution, ``columns`` the type of each
    column.  Columns are matched by name, so feeds may order them differently,
    and equal lines all stay.  Only the first line of a feed is read ahead.
    """
    tables = {}
    for name, path in feeds.items():
        header = spark.read.options(**_COMMON).csv(path).columns
        tables[name] = read_table_csv(spark, path, ", ".join(f"`{c}` {columns[c]}" for c in header))
    return union_feeds(tables, tag)
