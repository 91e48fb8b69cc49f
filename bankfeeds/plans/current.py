"""The providers' current transactions and accounts, stored once for all analytics.

Provider responses are wide JSON.  They are parsed when new ones arrive; every
analysis then reads the few columns it needs from tables bucketed by account.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bankfeeds.functions.dates import utc_date
from bankfeeds.operators.latest import latest_per_key
from bankfeeds.operators.stored import input_mark, store, upsert
from bankfeeds.plans.exports import flat_plaid_accounts, flat_plaid_transactions, flat_tink_accounts, flat_tink_transactions
from bankfeeds.plans.feeds import envelopes, institutions

SNAPSHOT_COLUMNS = ["provider", "source_id", "account_id", "name", "type", "balance", "currency",
                    "run_id", "fetched_at"]

TRANSACTION_COLUMNS = ["institution_id", "transaction_id", "account_id", "amount", "date",
                       "pending", "merchant_name", "name", "category", "transaction_type",
                       "payment_channel", "pending_transaction_id", "run_id", "fetched_at"]

TRANSACTION_KEY, TRANSACTION_ORDER = ["institution_id", "transaction_id"], ["fetched_at", "run_id", "row_pos"]
ACCOUNT_KEY, ACCOUNT_ORDER = ["source_id", "account_id"], ["fetched_at", "run_id"]


def fetched_transactions(env: DataFrame, inst: DataFrame) -> DataFrame:
    """Every row of the Plaid export with its fetch; keeps the currency code, which the CSV export leaves out."""
    flat, _ = flat_plaid_transactions(env, inst)
    return flat.select(*TRANSACTION_COLUMNS, "row_pos", "iso_currency_code")


def latest_transactions(env: DataFrame, inst: DataFrame) -> DataFrame:
    """Newest row per (institution_id, transaction_id) of the Plaid export."""
    return latest_per_key(fetched_transactions(env, inst), TRANSACTION_KEY, TRANSACTION_ORDER)


def account_states(env: DataFrame, inst: DataFrame) -> DataFrame:
    """Every fetched account state of both providers, one row per record."""
    plaid, _ = flat_plaid_accounts(env, inst)
    tink, _ = flat_tink_accounts(env, inst)
    p = plaid.select(F.lit("plaid").alias("provider"), F.col("institution_id").alias("source_id"),
                     "account_id", "name", "type", F.col("balances_current").alias("balance"),
                     F.col("iso_currency_code").alias("currency"), "run_id", "fetched_at")
    t = tink.select(F.lit("tink").alias("provider"), "source_id", F.col("id").alias("account_id"),
                    "name", "type", "balance", "currency", "run_id", "fetched_at")
    return p.unionByName(t)


def latest_accounts(env: DataFrame, inst: DataFrame) -> DataFrame:
    """Newest state per (source_id, account_id); ties go to the greater run."""
    return latest_per_key(account_states(env, inst), ACCOUNT_KEY, ACCOUNT_ORDER).select(*SNAPSHOT_COLUMNS)


def merge_transactions(name: str, env: DataFrame, inst: DataFrame) -> DataFrame:
    """Update the stored transactions ``name`` with newly fetched responses, the only ones parsed.

    Give whole fetches: a page counts only together with the pages before it.
    """
    return upsert(name, fetched_transactions(env, inst), TRANSACTION_KEY, TRANSACTION_ORDER,
                  ["institution_id", "account_id"], ["institution_id", "account_id", "date"])


def merge_accounts(name: str, env: DataFrame, inst: DataFrame) -> DataFrame:
    """Update the stored accounts ``name`` with newly fetched responses, the only ones parsed."""
    return upsert(name, account_states(env, inst), ACCOUNT_KEY, ACCOUNT_ORDER, ACCOUNT_KEY, ACCOUNT_KEY)


def _stored(spark: SparkSession, tables_dir: str, name: str, make: Callable[[str, DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """The stored table for the responses in a folder, made anew only when they have changed."""
    name = f"{name}_{input_mark(spark, tables_dir, ['api_responses', 'institutions'])}"
    if spark.catalog.tableExists(name):
        return spark.table(name)
    return make(name, envelopes(spark, tables_dir), institutions(spark, tables_dir))


def current_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest state of every Plaid transaction, bucketed by account."""
    return _stored(spark, tables_dir, "current_transactions", merge_transactions)


def current_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest state of every account of both providers, bucketed by account."""
    return _stored(spark, tables_dir, "current_accounts", merge_accounts)


def tink_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All fetched Tink transactions, bucketed by account."""
    def make(name: str, env: DataFrame, inst: DataFrame) -> DataFrame:
        flat, _ = flat_tink_transactions(env, inst, once=True)
        rows = flat.select("source_id", "run_id", F.col("accountId").alias("account_id"), F.col("id").alias("transaction_id"),
                           "date", "amount", "currency", "description", (F.col("status") == "PENDING").alias("pending"))
        return store(name, rows, ACCOUNT_KEY, [*ACCOUNT_KEY, "date"])

    return _stored(spark, tables_dir, "tink_transactions", make)


def account_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every settled Plaid transaction with the account's balance after it, worked back from the current one.

    Balances of credit and loan accounts are money owed, which spending raises.
    Transactions after the day on which the balance was fetched, or without a
    date or amount, have no balance; nor have those of accounts without one.
    Both tables are bucketed by account, so neither is shuffled.
    """
    accounts = current_accounts(spark, tables_dir).filter("provider = 'plaid'").select(
        F.col("source_id").alias("institution_id"), "account_id", "type", F.col("balance").alias("_now"),
        utc_date(F.col("fetched_at")).alias("_as_of"))
    settled = current_transactions(spark, tables_dir).filter("not pending").select(
        "institution_id", "account_id", "transaction_id", "date", "amount", "name")
    joined = settled.join(accounts, ["institution_id", "account_id"], "left")
    counted = F.when(F.col("date") <= F.col("_as_of"), F.col("amount"))
    later = Window.partitionBy("institution_id", "account_id").orderBy(F.desc("date"), F.desc("transaction_id"))
    since = F.sum(counted).over(later.rowsBetween(Window.unboundedPreceding, -1))
    owed = F.coalesce(F.col("type").isin("credit", "loan"), F.lit(False))
    moved = F.coalesce(since, F.lit(0).cast("decimal(38,6)"))
    balance = F.when(counted.isNotNull(), F.col("_now") + F.when(owed, -moved).otherwise(moved))
    return joined.select("institution_id", "account_id", "transaction_id", "date", "amount", "name",
                         balance.cast("decimal(38,6)").alias("balance_after"))
