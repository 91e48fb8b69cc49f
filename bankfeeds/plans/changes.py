"""What each new fetch of an account changed, so that later jobs need not read whole fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bankfeeds.functions.dates import utc_date
from bankfeeds.operators.latest import latest_per_key
from bankfeeds.runtime import load_table

COMPARED = ["date", "amount", "merchant_name", "name", "pending", "pending_transaction_id"]


def fetch_changes(fetched: DataFrame, years: int = 2) -> DataFrame:
    """Transactions that a fetch added, modified or removed against the account's previous fetch.

    A transaction that is gone and older than ``years`` at the new fetch has only
    left the window that fetches cover, and gives no row.  Copies count once.
    Rows are shuffled by account and transaction, so an account with very many
    transactions is spread; only its fetch times meet in one place.
    """
    times = Window.partitionBy("account_id").orderBy("fetched_at")
    fetches = fetched.select("account_id", "fetched_at").distinct().select(
        "*", F.lag("fetched_at").over(times).alias("_previous"), F.lead("fetched_at").over(times).alias("_next"))
    seen = Window.partitionBy("account_id", "transaction_id").orderBy("fetched_at")
    once = (fetched.select("account_id", "transaction_id", "fetched_at", *COMPARED)
            .withColumn("_copy", F.lag("fetched_at").over(seen)).filter("not _copy <=> fetched_at")
            .join(fetches, ["account_id", "fetched_at"]))
    old = F.lag(F.struct("fetched_at", *COMPARED)).over(seen)
    states = once.select("*", old.alias("_old"), F.lead("fetched_at").over(seen).alias("_seen_next"))
    same = F.lit(True)
    for c in COMPARED:
        same = same & F.col(c).eqNullSafe(F.col(f"_old.{c}"))
    stayed = F.coalesce(F.col("_old.fetched_at") == F.col("_previous"), F.lit(False))
    came = F.when(~stayed, F.lit("added")).when(~same, F.lit("modified"))
    expired = F.coalesce(F.col("date") < F.add_months(utc_date(F.col("_next")), -12 * years), F.lit(False))
    gone = F.when(F.col("_next").isNotNull() & ~F.col("_seen_next").eqNullSafe(F.col("_next")) & ~expired, F.lit("removed"))
    events = F.array(F.struct("fetched_at", came.alias("change")), F.struct(F.col("_next").alias("fetched_at"), gone.alias("change")))
    return (states.select("account_id", "transaction_id", "date", "amount", F.explode(events).alias("_event"))
            .filter("_event.change is not null")
            .select("account_id", "_event.fetched_at", "transaction_id", "_event.change", "date", "amount"))


def apply_changes(changes: DataFrame) -> DataFrame:
    """Each account's transactions after all ``changes``, including those that have left the window."""
    return latest_per_key(changes, ["account_id", "transaction_id"], ["fetched_at"]).filter("change != 'removed'").select(
        "account_id", "transaction_id", "date", "amount")


def transaction_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes of every fetch of every linked account."""
    return fetch_changes(load_table(spark, tables_dir, "account_transactions"))
