"""File round trips: flat tables as headed CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bankfeeds.runtime import load_table, work_path
from bankfeeds.schemas import STATEMENT_LINES
from bankfeeds.sources.csv_tables import read_table_csv, write_table_csv


def write_table_csv_job(spark: SparkSession, tables_dir: str, columns: list[str] | None = None,
                        skip_empty: bool = False) -> DataFrame:
    """Write statement lines as headed CSV and read them back unchanged."""
    lines = load_table(spark, tables_dir, "statement_lines")
    cols = columns or lines.columns
    out = work_path(spark, "write_table_csv")
    if not write_table_csv(lines, out, cols, skip_empty):
        return spark.createDataFrame([], lines.select(*cols).schema)
    types = dict(f.split(" ", 1) for f in STATEMENT_LINES.split(", "))
    schema = ", ".join(f"{c} {types[c]}" for c in cols)
    return read_table_csv(spark, out, schema)
