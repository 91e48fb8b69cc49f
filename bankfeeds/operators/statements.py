"""Statement-line operators: cleansing, batching, balances and nesting."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankfeeds.functions.amounts import amount_stages, round_cents, signed_amount
from bankfeeds.functions.dates import parse_statement_date
from bankfeeds.functions.text import merge_stripped, strip_unicode
from bankfeeds.operators.ordering import (
    add_chunk, chunk_counts, exclusive_prefix_sum, first_n_per_group)
from bankfeeds.schemas import STATEMENT_COLUMNS

AMOUNT_COLUMNS = {"debit_amount": "debit", "credit_amount": "credit", "balance": "balance"}

# File extensions the statement loader accepts (case-sensitive).
SUPPORTED_SUFFIXES = (".csv", ".xlsx")


def is_supported(file_name) -> F.Column:
    return F.col(file_name).endswith(".csv") | F.col(file_name).endswith(".xlsx")


def file_info(files: DataFrame) -> DataFrame:
    """One row per statement: which statement columns its file carried."""
    cols = [F.col("statement_id"), F.col("file_name"),
            is_supported("file_name").alias("supported")]
    cols += [F.array_contains("header", c).alias(f"has_{c}") for c in STATEMENT_COLUMNS]
    return files.select(*cols)


def clean_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Parse debit, credit and balance of every line (see ``parse_amount``).

    A column missing from the file's header gives 0.  Adds ``debit``,
    ``credit``, ``balance`` (raw text stays in ``balance_text``) and the three
    ``*_invalid`` flags.  The file table has one row per statement; the join
    is left to the planner, which broadcasts it when its measured size allows
    and otherwise splits skewed statements adaptively.
    """
    info = file_info(files).select(
        "statement_id", "file_name", "supported",
        *[f"has_{c}" for c in AMOUNT_COLUMNS])
    joined = lines.withColumnRenamed("balance", "balance_text").join(info, "statement_id", "left")
    sources = {("balance_text" if c == "balance" else c): name for c, name in AMOUNT_COLUMNS.items()}
    present = {("balance_text" if c == "balance" else c): F.coalesce(F.col(f"has_{c}"), F.lit(True))
               for c in AMOUNT_COLUMNS}
    return amount_stages(joined, sources, present).drop(*[f"has_{c}" for c in AMOUNT_COLUMNS])


DESCRIPTION_COLUMNS = ["description1", "description2", "description3"]


def with_description(df: DataFrame) -> DataFrame:
    """Add the merged ``description``; each part is stripped once."""
    staged = df.select("*", *[strip_unicode(F.col(c)).alias(f"_d_{c}") for c in DESCRIPTION_COLUMNS])
    return staged.select("*", merge_stripped(
        [F.col(f"_d_{c}") for c in DESCRIPTION_COLUMNS]).alias("description")).drop(
        *[f"_d_{c}" for c in DESCRIPTION_COLUMNS])


def normalize_lines(cleaned: DataFrame, currency: str = "USD") -> DataFrame:
    """Add the normalised transaction fields to cleaned lines."""
    return with_description(with_posted_date(cleaned)).select(
        "*", signed_amount(F.col("debit"), F.col("credit")).alias("amount"),
        F.lit(currency).alias("currency"))


def with_posted_date(df: DataFrame) -> DataFrame:
    """Add ``posted_date``; the date text is stripped once, then read."""
    stripped = df.select("*", strip_unicode(F.col("posted_transactions_date")).alias("_date_text"))
    return stripped.select("*", parse_statement_date(F.col("_date_text"), stripped=True)
                           .alias("posted_date")).drop("_date_text")


def statement_batches(lines: DataFrame, size: int = 200) -> tuple[DataFrame, DataFrame]:
    """Per-chunk counts and per-statement batch numbering for ``number_batches``.

    Returns ``(chunked_lines, chunk_table)``; the chunk table carries the
    lines before each chunk (``_before``) and the number of batches of all
    earlier statements (``_batch_base``).
    """
    chunked = add_chunk(lines, "row_pos")
    counts = chunk_counts(chunked, ["statement_id"])
    per_statement = (counts.groupBy("statement_id").agg(F.sum("_n").alias("_lines"))
                     .withColumn("_batches", F.ceil(F.col("_lines") / F.lit(size))))
    bases = exclusive_prefix_sum(per_statement, ["statement_id"], "_batches", "_batch_base")
    chunk_table = counts.join(bases.select("statement_id", "_batch_base"), "statement_id")
    return chunked, chunk_table


def batch_accounts(lines: DataFrame, size: int = 200) -> DataFrame:
    """One row per batch account: ``statement_id``, ``batch_no``, ``user_id``.

    Derived from line counts alone, without numbering individual lines.
    """
    counts = (lines.groupBy("statement_id").agg(F.count(F.lit(1)).alias("_lines"))
              .withColumn("_batches", F.ceil(F.col("_lines") / F.lit(size))))
    bases = exclusive_prefix_sum(counts, ["statement_id"], "_batches", "_batch_base")
    return (bases
            .withColumn("batch_no", F.explode(F.sequence(F.lit(1).cast("bigint"),
                                                         F.col("_batches").cast("bigint"))))
            .withColumn("user_id", (F.col("_batch_base") + F.col("batch_no")).cast("bigint"))
            .select("statement_id", "batch_no", "user_id"))


def number_batches(lines: DataFrame, size: int = 200) -> DataFrame:
    """Cut every statement, in ``row_pos`` order, into batches of ``size`` lines.

    Adds ``batch_no`` (from 1 within the statement), ``user_id`` (from 1
    across all statements, by ``statement_id`` then ``batch_no``) and
    ``batch_pos`` (0-based position inside the batch).  Ranks come from
    chunked counting, statement offsets from a distributed prefix sum over one
    row per statement, so neither a large statement nor a large number of
    statements lands in a single task.
    """
    chunked, chunk_table = statement_batches(lines, size)
    within = Window.partitionBy("statement_id", "_chunk").orderBy("row_pos")
    rank = F.col("_before") + F.row_number().over(within) - 1
    return (chunked.join(chunk_table.select("statement_id", "_chunk", "_before", "_batch_base"),
                         ["statement_id", "_chunk"])
            .withColumn("_rank", rank)
            .withColumn("batch_no", (F.floor(F.col("_rank") / F.lit(size)) + 1).cast("bigint"))
            .withColumn("user_id", (F.col("_batch_base") + F.col("batch_no")).cast("bigint"))
            .withColumn("batch_pos", (F.col("_rank") % F.lit(size)).cast("bigint"))
            .drop("_chunk", "_before", "_batch_base", "_rank"))


def batch_balances(batched: DataFrame) -> DataFrame:
    """Per batch: last line, line count and the last line's balance in cents.

    ``batched`` needs ``user_id``, ``statement_id``, ``row_pos`` and the
    cleaned ``balance``.  The last line wins even when its balance is null.
    """
    return (batched.groupBy("user_id", "statement_id")
            .agg(F.max("row_pos").alias("last_row_pos"),
                 F.count(F.lit(1)).alias("n_lines"),
                 F.max_by("balance", "row_pos").alias("_last_balance"))
            .withColumn("starting_balance", round_cents(F.col("_last_balance")))
            .drop("_last_balance"))


def nest_rows(df: DataFrame, key: list[str], order: str, fields: list[str],
              into: str = "Transactions", keep_order_field: bool = True) -> DataFrame:
    """One row per key holding the other columns as an array in ``order``.

    Null keys are dropped.  Sorting happens inside each group's array, so the
    result does not depend on partitioning.  The array of a key is one value,
    so a key's rows must fit in one task; callers bound the group size.
    """
    record = F.struct(*[F.col(c) for c in [order, *fields]])
    not_null = F.lit(True)
    for k in key:
        not_null = not_null & F.col(k).isNotNull()
    nested = (df.filter(not_null)
              .groupBy(*key).agg(F.array_sort(F.collect_list(record)).alias(into)))
    if not keep_order_field:
        nested = nested.withColumn(
            into, F.transform(into, lambda r: F.struct(*[r[c].alias(c) for c in fields])))
    return nested


def cap_lines(lines: DataFrame, n: int = 200) -> DataFrame:
    """Keep the first ``n`` lines of every statement by ``row_pos``."""
    return first_n_per_group(lines, ["statement_id"], ["row_pos"], n)
