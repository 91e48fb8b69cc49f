"""Workbooks as a Spark source: every sheet of every ``.xlsx`` file under a folder.

    spark.dataSource.register(WorkbookSource)
    spark.read.format("workbook").load("/shared/uploads")
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from bankfeeds.runtime import work_path
from bankfeeds.sources.statement_files import open_folder, sheet_rows, with_layout

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Bytes of compressed workbooks that one task reads, unless a single file is larger.
TASK_BYTES = 16 << 20


class WorkbookFiles(InputPartition):
    """Files that one task reads, as paths below the folder."""

    def __init__(self, names: list[str]):
        super().__init__(names)


class WorkbookSource(DataSource):
    """Rows of all sheets as text cells; ``row_pos`` is -1 for a sheet's first row, its header.

    The folder may be any that Arrow can open by its path or address.  A file that
    can't be read gives one more row with the ``problem``; the others are read.
    """

    @classmethod
    def name(cls) -> str:
        return "workbook"

    def schema(self) -> str:
        return "file_name string, sheet_no bigint, sheet string, row_pos bigint, cells array<string>, problem string"

    def reader(self, schema) -> DataSourceReader:
        return WorkbookReader(self.options["path"])


class WorkbookReader(DataSourceReader):
    def __init__(self, folder: str):
        self.folder = folder

    def partitions(self) -> list[InputPartition]:
        """Files in the order of their names, as many to a task as ``TASK_BYTES`` allow."""
        system, root = open_folder(self.folder)
        tasks, size = [[]], 0
        for info in sorted(system.get_file_info(fs.FileSelector(root, recursive=True)), key=lambda i: i.path):
            if info.type == fs.FileType.File and info.path.endswith(".xlsx"):
                if tasks[-1] and size + info.size > TASK_BYTES:
                    tasks.append([])
                    size = 0
                tasks[-1].append(info.path[len(root):].lstrip("/"))
                size += info.size
        return [WorkbookFiles(names) for names in tasks]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        system, root = open_folder(self.folder)
        for name in partition.value:
            try:
                file = system.open_input_file(f"{root}/{name}")
            except FileNotFoundError as error:
                yield name, None, None, None, None, f"missing workbook: {error}"
                continue
            sheet, first = 0, 0
            try:
                with file:
                    for n, (number, title, _, cells) in enumerate(sheet_rows(file)):
                        if number != sheet:
                            sheet, first = number, n
                        yield name, number, title, n - first - 1, cells, None
            except Exception as error:  # whatever a damaged file causes concerns that file alone
                yield name, None, None, None, None, f"unreadable workbook: {type(error).__name__}: {error}"


def read_sheets(spark: SparkSession, root: str, manifest: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Statement lines of all sheets of the ``.xlsx`` uploads under ``root``; returns ``(lines, rejected)``.

    Every sheet has a header of its own, which decides where its cells belong; a
    sheet without a fitting one is rejected, as is a whole file that can't be
    read.  Lines carry ``sheet_no``, ``sheet`` and their ``row_pos`` in the sheet.
    """
    spark.dataSource.register(WorkbookSource)
    stored = work_path(spark, "sheets")
    spark.read.format("workbook").load(root).write.parquet(stored)
    rows = spark.read.parquet(stored)
    broken = rows.filter("problem is not null").select("file_name", "problem")
    sheets = rows.join(broken.select("file_name"), "file_name", "left_anti").withColumn("_file", F.struct("file_name", "sheet_no"))
    headers = sheets.filter("row_pos = -1").select("_file", F.col("file_name").alias("_rel"), F.col("cells").alias("header"), F.lit(0).alias("width"))
    cells = sheets.filter("row_pos >= 0").select("_file", "sheet_no", "sheet", "row_pos", F.col("cells").alias("values"))
    lines, bad = with_layout(manifest, cells, headers, ("sheet_no", "sheet", "row_pos"))
    unreadable = manifest.join(broken, "file_name").select("statement_id", "file_name", F.col("problem").alias("reason"))
    return lines, bad.unionByName(unreadable)
