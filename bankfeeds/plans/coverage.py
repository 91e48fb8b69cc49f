"""How many accounts and merchants the data covers, day by day.

Distinct counts of separate runs don't add up, but their sketches merge.  Each
run is summed up once, in one small row per institution and day; every report
after that reads these summaries alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bankfeeds.functions.dates import utc_date
from bankfeeds.functions.text import fold_key
from bankfeeds.plans.exports import flat_plaid_transactions
from bankfeeds.plans.feeds import envelopes, institutions
from bankfeeds.runtime import work_path

#: Sketches of 2 to this power registers estimate within about 1 %, with two errors in three below.
SKETCH_SIZE = 14
SUMMARY_KEY = ["institution_id", "run_id", "fetched_on"]


def summarize_runs(transactions: DataFrame) -> DataFrame:
    """Rows and sketches of accounts and merchants per institution, run and day of fetching.

    Null accounts, and null and blank merchants, don't count.
    """
    merchant = fold_key(F.col("merchant_name"))
    return (transactions.withColumn("fetched_on", utc_date(F.col("fetched_at")))
            .withColumn("merchant", F.when(merchant != "", merchant)).groupBy(*SUMMARY_KEY).agg(
                F.hll_sketch_agg("account_id", SKETCH_SIZE).alias("accounts"),
                F.hll_sketch_agg("merchant", SKETCH_SIZE).alias("merchants"), F.count(F.lit(1)).alias("n_rows")))


def add_runs(transactions: DataFrame, path: str) -> None:
    """Append the summaries of new runs to those stored at ``path``; a run added twice counts once."""
    summarize_runs(transactions).write.mode("append").parquet(path)


def coverage_report(spark: SparkSession, path: str) -> DataFrame:
    """Estimated distinct accounts and merchants, and rows, up to each day, from stored summaries."""
    stored = spark.read.parquet(path).dropDuplicates(SUMMARY_KEY)
    merged = {c: F.hll_union_agg(c) for c in ("accounts", "merchants")}
    days = stored.groupBy("institution_id", "fetched_on").agg(*[m.alias(c) for c, m in merged.items()], F.sum("n_rows").alias("n_rows"))
    so_far = Window.partitionBy("institution_id").orderBy("fetched_on").rowsBetween(Window.unboundedPreceding, 0)
    return days.select("institution_id", "fetched_on", *[F.hll_sketch_estimate(m.over(so_far)).cast("double").alias(c) for c, m in merged.items()],
                       F.sum("n_rows").over(so_far).alias("n_rows"))


def coverage_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum up all saved Plaid fetches and report what they cover after every day."""
    fetched, _ = flat_plaid_transactions(envelopes(spark, tables_dir), institutions(spark, tables_dir))
    path = work_path(spark, "coverage_growth")
    add_runs(fetched, path)
    return coverage_report(spark, path)
