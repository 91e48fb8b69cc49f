"""The history of account balances, and the balance that held when a transaction was made."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bankfeeds.functions.dates import utc_date
from bankfeeds.operators.latest import latest_per_key
from bankfeeds.runtime import load_table, work_path


def account_history(fetched: DataFrame) -> DataFrame:
    """``account_id, balance, valid_from, valid_to``: the balance that each fetch shows, with its days.

    The balance is what all settled transactions of a fetch add up to, spending
    taken off.  Of several fetches on a day the latest counts, and days with an
    unchanged balance are one state.  ``valid_to`` is null for the last one.
    Copies of a row count once; amounts are added up before accounts are ordered.
    """
    settled = F.when(~F.col("pending"), F.col("amount"))
    states = (fetched.distinct().groupBy("account_id", "fetched_at")
              .agg((-F.coalesce(F.sum(settled), F.lit(0))).cast("decimal(38,6)").alias("balance"))
              .withColumn("valid_from", utc_date(F.col("fetched_at"))))
    daily = latest_per_key(states, ["account_id", "valid_from"], ["fetched_at"])
    days = Window.partitionBy("account_id").orderBy("valid_from")
    changed = daily.withColumn("_before", F.lag("balance").over(days)).filter("not balance <=> _before")
    return changed.select("account_id", "balance", "valid_from", F.date_sub(F.lead("valid_from").over(days), 1).alias("valid_to"))


def with_account_state(transactions: DataFrame, history: DataFrame) -> DataFrame:
    """``transactions`` with the state of their account that held on their date, null where none did.

    An account's states come as one short array, in order, so a transaction
    meets its account once however many states there are.
    """
    arrays = history.groupBy("account_id").agg(F.sort_array(F.collect_list(F.struct("valid_from", "valid_to", "balance"))).alias("_states"))
    held = F.try_element_at(F.filter("_states", lambda s: s["valid_from"] <= F.col("date")), F.lit(-1))
    return (transactions.join(arrays, "account_id", "left").withColumn("_state", held)
            .select(*transactions.columns, "_state.balance", "_state.valid_from", "_state.valid_to"))


def transaction_account_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the history of every linked account and look up the state on each transaction's day."""
    fetched = load_table(spark, tables_dir, "account_transactions")
    path = work_path(spark, "account_history")
    account_history(fetched).write.parquet(path)
    latest = latest_per_key(fetched.select("transaction_id", "account_id", "date", "fetched_at"), ["transaction_id"], ["fetched_at"])
    return with_account_state(latest.select("transaction_id", "account_id", "date"), spark.read.parquet(path))
