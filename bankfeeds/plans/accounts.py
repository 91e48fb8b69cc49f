"""Current-state tables and analytics over flattened provider data.

Snapshots keep the newest fetched state of every account and transaction
across runs; the analytics read those snapshots and the cross-provider
transaction table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bankfeeds.functions.accounts import iban_normalized, iban_valid
from bankfeeds.functions.dates import month_start, utc_date
from bankfeeds.functions.text import fold_key
from bankfeeds.operators.latest import latest_per_key, merge_snapshot
from bankfeeds.plans.current import (
    TRANSACTION_COLUMNS, current_accounts, current_transactions, latest_accounts, latest_transactions,
    tink_transactions)
from bankfeeds.plans.exports import flat_plaid_accounts, flat_tink_accounts
from bankfeeds.plans.feeds import envelopes, institutions
from bankfeeds.runtime import work_path

def accounts_latest_snapshot(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Merge the newest state of every account into the snapshot table at path ``table`` (a new one by default)."""
    incoming = latest_accounts(envelopes(spark, tables_dir), institutions(spark, tables_dir))
    table = table or work_path(spark, "accounts_latest_snapshot")
    return merge_snapshot(spark, table, incoming, ["source_id", "account_id"],
                          ["fetched_at", "run_id"])


def transactions_upsert(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Merge the newest fetch of every Plaid transaction into the table at path ``table`` (a new one by default)."""
    incoming = latest_transactions(envelopes(spark, tables_dir), institutions(spark, tables_dir))
    table = table or work_path(spark, "transactions_upsert")
    merged = merge_snapshot(spark, table, incoming, ["institution_id", "transaction_id"],
                            ["fetched_at", "run_id", "row_pos"])
    return merged.select(*TRANSACTION_COLUMNS)


def dashboard_account_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard's account list: newest state of every Plaid account."""
    flat, _ = flat_plaid_accounts(envelopes(spark, tables_dir), institutions(spark, tables_dir))
    latest = latest_per_key(
        flat.select("institution_id", "account_id", "name", "type", "subtype",
                    "balances_current", "iso_currency_code", "run_id", "fetched_at"),
        ["institution_id", "account_id"], ["fetched_at", "run_id"])
    return latest.select("institution_id", "account_id", "name", "type", "subtype",
                         F.col("balances_current").alias("current_balance"),
                         F.col("iso_currency_code").alias("currency"),
                         F.col("fetched_at").alias("as_of"))


def unified(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plaid and Tink transactions in one table, spending negative."""
    plaid = current_transactions(spark, tables_dir).select(
        F.lit("plaid").alias("provider"), F.col("institution_id").alias("source_id"), "run_id",
        "account_id", "transaction_id", "date", (-F.col("amount")).alias("amount"),
        F.col("iso_currency_code").alias("currency"), F.col("name").alias("description"),
        "pending")
    tink = tink_transactions(spark, tables_dir).withColumn("provider", F.lit("tink"))
    return plaid.unionByName(tink)


def unified_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One transaction table across providers with a common sign convention."""
    return unified(spark, tables_dir)


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return envelopes(spark, tables_dir), institutions(spark, tables_dir)


def account_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account: count, first and last date, money in and out, pending."""
    tx = unified(spark, tables_dir).filter(F.col("account_id").isNotNull())
    a = F.col("amount")
    zero = F.lit(0).cast("decimal(38,6)")
    return tx.groupBy("provider", "source_id", "account_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("pending")).alias("n_pending"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.coalesce(F.sum(F.when(a > 0, a)), zero).cast("decimal(38,6)").alias("money_in"),
        F.coalesce(F.sum(F.when(a < 0, a)), zero).cast("decimal(38,6)").alias("money_out"))


def currency_balance_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts and summed current balance per provider and currency."""
    b = F.col("balance")
    return current_accounts(spark, tables_dir).groupBy("provider", "currency").agg(
        F.count(F.lit(1)).alias("n_accounts"), F.count(b).alias("n_with_balance"),
        F.sum(b).cast("decimal(38,6)").alias("total"), F.count_if(b < 0).alias("negative"))


def overdraft_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts whose newest balance is below zero (not credit or loan debt)."""
    snap = current_accounts(spark, tables_dir)
    owed = (F.col("provider") == "plaid") & F.col("type").isin("credit", "loan")
    return (snap.filter(F.col("balance").isNotNull() & (F.col("balance") < 0)
                        & ~F.coalesce(owed, F.lit(False)))
            .select("provider", "source_id", "account_id", "type", "balance", "currency"))


def dormant_accounts(spark: SparkSession, tables_dir: str, days: int = 90) -> DataFrame:
    """Accounts with no transaction in the ``days`` before their newest fetch."""
    snap = current_accounts(spark, tables_dir)
    last = unified(spark, tables_dir).groupBy("source_id", "account_id").agg(
        F.max("date").alias("last_date"))
    joined = snap.join(last, ["source_id", "account_id"], "left").withColumn(
        "as_of", utc_date(F.col("fetched_at")))
    quiet = F.col("last_date").isNull() | (F.col("last_date") < F.date_sub("as_of", days))
    return joined.filter(quiet).select("provider", "source_id", "account_id", "as_of", "last_date")


def spending(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settled Plaid spending rows of the current table, with merchant key."""
    tx = current_transactions(spark, tables_dir)
    return (tx.filter((F.col("pending") == F.lit(False)) & F.col("date").isNotNull()
                      & (F.col("amount") > 0))
            .withColumn("merchant", fold_key(F.col("merchant_name"))))


def _merchant_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spending(spark, tables_dir).filter(
        F.col("merchant").isNotNull() & (F.col("merchant") != ""))


def merchant_monthly_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plaid spending per institution, merchant and month."""
    rows = _merchant_rows(spark, tables_dir)
    return rows.groupBy("institution_id", "merchant", month_start(F.col("date")).alias("month")).agg(
        F.sum("amount").cast("decimal(38,6)").alias("spend"), F.count(F.lit(1)).alias("n"))


def top_merchants_per_account(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Each account's ``k`` merchants with the highest total spend."""
    totals = _merchant_rows(spark, tables_dir).groupBy(
        "institution_id", "account_id", "merchant").agg(
        F.sum("amount").cast("decimal(38,6)").alias("spend"))
    w = Window.partitionBy("institution_id", "account_id").orderBy(F.desc("spend"), "merchant")
    return (totals.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= k)
            .select("institution_id", "account_id", "rank", "merchant", "spend"))


def category_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plaid spending per account, top-level category and month."""
    rows = spending(spark, tables_dir)
    top = F.substring_index(F.col("category"), "|", 1)
    top = F.when(F.coalesce(top, F.lit("")) == "", "Uncategorized").otherwise(top)
    return rows.groupBy("institution_id", "account_id", top.alias("category_top"),
                        month_start(F.col("date")).alias("month")).agg(
        F.sum("amount").cast("decimal(38,6)").alias("spend"), F.count(F.lit(1)).alias("n"))


def pending_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The settled view: pending rows replaced by a posted row are dropped."""
    tx = current_transactions(spark, tables_dir)
    replacements = (tx.filter((F.col("pending") == F.lit(False))
                              & (F.col("pending_transaction_id") != ""))
                    .select("institution_id",
                            F.col("pending_transaction_id").alias("transaction_id"))
                    .distinct())
    ids = tx.select("institution_id", F.col("transaction_id").alias("_named")).distinct()
    superseded = tx.filter(F.col("pending") == F.lit(True)).join(
        replacements, ["institution_id", "transaction_id"], "left_semi").select(
        "institution_id", "transaction_id")
    kept = tx.join(superseded, ["institution_id", "transaction_id"], "left_anti")
    named = kept.join(ids, (kept.institution_id == ids.institution_id)
                      & (kept.pending_transaction_id == ids._named), "left").select(
        kept["*"], ids._named.isNotNull().alias("_exists"))
    return named.select("institution_id", "transaction_id", "account_id", "amount", "date",
                        "pending", ((F.col("pending_transaction_id") != "")
                                    & F.col("_exists")).alias("replaced_pending"))


def duplicate_transaction_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of distinct transactions that look alike, for review."""
    tx = unified(spark, tables_dir)
    tink_latest = Window.partitionBy("source_id", "transaction_id")
    tx = (tx.withColumn("_max_run", F.when(F.col("provider") == "tink",
                                           F.max("run_id").over(tink_latest)))
          .filter((F.col("provider") != "tink") | (F.col("run_id") == F.col("_max_run"))))
    keyed = tx.withColumn("description_key", fold_key(F.col("description")))
    match = ["provider", "source_id", "account_id", "date", "amount", "description_key"]
    complete = F.lit(True)
    for c in match:
        complete = complete & F.col(c).isNotNull()
    groups = keyed.filter(complete).groupBy(*match).agg(
        F.array_sort(F.collect_set("transaction_id")).alias("ids"))
    return (groups.withColumn("n", F.size("ids").cast("bigint")).filter(F.col("n") >= 2)
            .select(*match, "n", "ids"))


def iban_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shape, length and mod-97 validation of every Tink account IBAN."""
    flat, _ = flat_tink_accounts(*_inputs(spark, tables_dir))
    ibans = flat.filter(F.col("iban").isNotNull()).select("source_id", "id", "iban").distinct()
    norm = iban_normalized(F.col("iban"))
    return ibans.select("source_id", "id", "iban", norm.alias("normalized"),
                        iban_valid(norm).alias("valid"))


def approx_distinct_merchants(spark: SparkSession, tables_dir: str,
                              rsd: float = 0.01) -> DataFrame:
    """Estimated distinct merchants per institution (HyperLogLog++)."""
    rows = _merchant_rows(spark, tables_dir)
    return rows.groupBy("institution_id").agg(
        F.approx_count_distinct("merchant", rsd).cast("double").alias("merchants"),
        F.count(F.lit(1)).alias("n_rows"))


def approx_spend_quantiles(spark: SparkSession, tables_dir: str,
                           accuracy: int = 10000) -> DataFrame:
    """Estimated median, 90th and 99th percentile of spend per provider and currency."""
    tx = unified(spark, tables_dir).filter(F.col("amount") < 0).withColumn(
        "spend", -F.col("amount"))
    q = F.percentile_approx("spend", [0.5, 0.9, 0.99], accuracy)
    return (tx.groupBy("provider", "currency").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("provider", "currency", "n",
                    *[F.col("_q")[i].cast("decimal(28,6)").alias(name)
                      for i, name in enumerate(["p50", "p90", "p99"])]))


def approx_top_merchants(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Merchants that take at least ``share`` of an institution's spending rows.

    Counted exactly with a two-level aggregation (merchant counts are
    combined map-side), which is within any approximate bound.
    """
    rows = _merchant_rows(spark, tables_dir)
    per_merchant = rows.groupBy("institution_id", "merchant").agg(F.count(F.lit(1)).alias("_c"))
    totals = per_merchant.join(rows.groupBy("institution_id").agg(F.count(F.lit(1)).alias("_n")), "institution_id")
    return (totals.withColumn("share", F.col("_c") / F.col("_n"))
            .filter(F.col("_c") >= F.lit(share) * F.col("_n"))
            .select("institution_id", "merchant", "share"))


