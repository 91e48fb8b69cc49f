"""The booking order of statement lines, recovered from their running balances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankfeeds.functions.amounts import round_cents, signed_amount
from bankfeeds.operators.chains import chain_positions
from bankfeeds.operators.ordering import add_chunk, exclusive_prefix_sum, value_before
from bankfeeds.operators.statements import clean_lines
from bankfeeds.plans.statements import in_statement_order
from bankfeeds.runtime import cut_lineage, load_table, work_path, written

STATEMENT = "statement_id"


def balance_links(lines: DataFrame, files: DataFrame) -> DataFrame:
    """``statement_id, row_pos, follows``: lines whose balance only one other line's balance leads to.

    Lines meet at the balance between them, which one leaves and the other
    starts from.  A link holds when a single line leaves a balance and a single other
    one starts there; a line that moves no money does both, but can't follow itself.
    Only counts and the outer positions of a balance are kept, so a balance that
    very many lines share is no larger than others.
    """
    with_balance = files.filter(F.array_contains("header", "balance")).select(STATEMENT)
    usable = (clean_lines(lines, files).join(with_balance, STATEMENT, "left_semi")
              .filter("not (debit_invalid or credit_invalid or balance_invalid)")
              .select(STATEMENT, "row_pos", round_cents(F.col("balance")).alias("_after"),
                      signed_amount(F.col("debit"), F.col("credit")).alias("_amount"))
              .dropna(subset=["_after", "_amount"]))
    ends = usable.select(STATEMENT, "row_pos", F.explode(F.array(
        F.struct(F.col("_after").cast("decimal(38,2)").alias("at"), F.lit(True).alias("leaves")),
        F.struct((F.col("_after") - F.col("_amount")).cast("decimal(38,2)").alias("at"), F.lit(False).alias("leaves")))).alias("_end"))
    left, starts = F.when(F.col("_end.leaves"), F.col("row_pos")), F.when(~F.col("_end.leaves"), F.col("row_pos"))
    met = ends.groupBy(STATEMENT, "_end.at").agg(
        F.count(left).alias("a"), F.min(left).alias("a1"), F.max(left).alias("a2"),
        F.count(starts).alias("b"), F.min(starts).alias("b1"), F.max(starts).alias("b2"))
    return met.select(STATEMENT, F.expr("""CASE
        WHEN a = 1 AND b = 1 AND a1 != b1 THEN struct(b1 AS row_pos, a1 AS follows)
        WHEN a = 1 AND b = 2 AND a1 IN (b1, b2) THEN struct(b1 + b2 - a1 AS row_pos, a1 AS follows)
        WHEN a = 2 AND b = 1 AND b1 IN (a1, a2) THEN struct(b1 AS row_pos, a1 + a2 - b1 AS follows)
        END""").alias("_link")).filter("_link is not null").select(STATEMENT, "_link.*")


def order_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """``statement_id, row_pos, position, follows``: every line's place, oldest first.

    A line stands directly after the one it ``follows``.  Chains of such lines are
    put in order by their first date, then as the file has them, which is
    backwards where most lines follow the one below.
    """
    dated = in_statement_order(lines).select(STATEMENT, "row_pos", "posted_date")
    linked = cut_lineage(dated.join(balance_links(lines, files), [STATEMENT, "row_pos"], "left"))
    backwards = written(linked.groupBy(STATEMENT).agg(
        (F.coalesce(F.sum(F.signum(F.col("row_pos") - F.col("follows"))), F.lit(0)) < 0).alias("_back")), "line_directions")
    ordered = linked.join(backwards, STATEMENT).withColumn("_order", F.when(F.col("_back"), -F.col("row_pos")).otherwise(F.col("row_pos"))).drop("_back")
    # Chunks are kept, so that one shuffle serves both the dates and the chains.
    rows = value_before(add_chunk(ordered, "_order"), [STATEMENT], "_order", "posted_date", "_date_before")
    dated_rows = rows.withColumn("_date", F.coalesce("posted_date", "_date_before")).drop("posted_date", "_date_before")
    placed = chain_positions(dated_rows, STATEMENT, "row_pos", "follows", "_order")
    # Lines in a closed circle follow none, so each is a chain of its own.
    placed = cut_lineage(placed.select(
        STATEMENT, "row_pos", "_order", "_date", F.when(F.col("_head").isNotNull(), F.col("follows")).alias("follows"),
        F.coalesce("_head", "row_pos").alias("_head"), F.coalesce("_steps", F.lit(0)).alias("_steps")))
    chains = placed.groupBy(STATEMENT, "_head").agg(F.count(F.lit(1)).alias("_n"), F.min_by(F.struct("_date", "_order"), "_steps").alias("_first"))
    before = exclusive_prefix_sum(chains.select(STATEMENT, "_head", "_n", "_first.*"), [STATEMENT, "_date", "_order"], "_n", "_before")
    bases = before.groupBy(STATEMENT).agg(F.min("_before").alias("_base"))
    starts = before.join(bases, STATEMENT).select(STATEMENT, "_head", (F.col("_before") - F.col("_base")).alias("_start"))
    return placed.join(starts, [STATEMENT, "_head"]).select(
        STATEMENT, "row_pos", (F.col("_start") + F.col("_steps")).cast("bigint").alias("position"), "follows")


def unsettled_statements(ordered: DataFrame) -> DataFrame:
    """Statements whose balances leave the order open: their lines, and the chains these fall into."""
    return ordered.groupBy(STATEMENT).agg(F.count(F.lit(1)).alias("lines"), F.count(F.when(F.col("follows").isNull(), 1)).alias("chains")).filter("chains > 1")


def statement_line_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order every statement's lines and write a report of those that balances don't settle."""
    path = work_path(spark, "statement_line_order", "lines")
    order_lines(load_table(spark, tables_dir, "statement_lines"), load_table(spark, tables_dir, "statement_files")).write.parquet(path)
    ordered = spark.read.parquet(path)
    unsettled_statements(ordered).write.parquet(work_path(spark, "statement_line_order", "unsettled"))
    return ordered
