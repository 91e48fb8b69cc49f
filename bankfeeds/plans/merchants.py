"""Spending by merchant over statements and all provider feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankfeeds.functions.text import NULL_WORDS, fold_key
from bankfeeds.operators.latest import latest_per_key
from bankfeeds.operators.merchants import resolve_merchants
from bankfeeds.plans.current import current_transactions, tink_transactions
from bankfeeds.plans.statements import signed_lines
from bankfeeds.runtime import cut_lineage, load_table


def merchant_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line and transaction as ``feed, text, named, amount``, spending positive."""
    statements = signed_lines(spark, tables_dir).select(
        F.lit("statements").alias("feed"), F.col("description1").alias("text"), F.lit(False).alias("named"),
        (-F.col("amount")).cast("decimal(28,6)").alias("amount"))
    linked = latest_per_key(load_table(spark, tables_dir, "account_transactions").select(
        "transaction_id", "fetched_at", "merchant_name", "name", "amount"), ["transaction_id"], ["fetched_at"])
    providers = [current_transactions(spark, tables_dir).withColumn("feed", F.lit("plaid")), linked.withColumn("feed", F.lit("linked accounts"))]
    feeds = [p.select("feed", F.coalesce("merchant_name", "name").alias("text"), F.col("merchant_name").isNotNull().alias("named"),
                      F.col("amount").cast("decimal(28,6)").alias("amount")) for p in providers]
    tink = tink_transactions(spark, tables_dir).select(
        F.lit("tink").alias("feed"), F.col("description").alias("text"), F.lit(False).alias("named"),
        (-F.col("amount")).cast("decimal(28,6)").alias("amount"))
    rows = statements.unionByName(feeds[0]).unionByName(feeds[1]).unionByName(tink)
    return rows.filter(F.col("text").isNotNull() & ~fold_key(F.col("text")).isin("", *NULL_WORDS))


def merchant_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every spelling of a merchant in each feed, with the merchant, its rows and the money spent."""
    spellings = cut_lineage(merchant_texts(spark, tables_dir).groupBy("feed", "text").agg(
        F.max("named").alias("named"), F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(F.when(F.col("amount") > 0, F.col("amount"))), F.lit(0)).cast("decimal(38,6)").alias("spent")))
    return spellings.join(resolve_merchants(spellings), "text").select(
        "merchant", "feed", F.col("text").alias("spelling"), "n", "spent")
