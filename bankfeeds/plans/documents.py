"""Account documents: each statement batch as one nested account record.

A document holds a single depository checking account with its starting
balance, currency, masked number, routing number, ordered transactions and a
stand-in owner whose one phone, email and address are marked primary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bankfeeds.functions.accounts import account_mask, pseudonym_columns
from bankfeeds.plans.accounts import unified
from bankfeeds.plans.statements import batch_transactions
from bankfeeds.runtime import load_table, work_path
from bankfeeds.sources.documents import read_documents, write_documents

# Transactions that one document of a provider's account holds at most.
DOCUMENT_SIZE = 10_000

# Label used for both the account's name and official name.
ACCOUNT_LABEL = "Statement Checking Account"
# Routing number written into every document unless another one is given.
DEFAULT_ROUTING = "110000000"


def _iso(d: Column) -> Column:
    return F.coalesce(F.date_format(d, "yyyy-MM-dd"), F.lit(""))


def account_documents(lines: DataFrame, files: DataFrame, size: int = 200,
                      currency: str = "USD", seed: int = 42,
                      routing: str = DEFAULT_ROUTING, id_offset: int = 0) -> DataFrame:
    """One document row per batch account: ``user_id``, ``statement_id`` and
    ``override_accounts``.  Transactions keep file order; a batch holds at
    most ``size`` lines, so every document is bounded."""
    tx = batch_transactions(lines, files, size, currency, id_offset)
    record = F.struct(F.col("row_pos"),
                      _iso(F.col("date_transacted")).alias("date_transacted"),
                      _iso(F.col("date_posted")).alias("date_posted"),
                      F.col("amount"), F.col("description"), F.col("currency"))
    grouped = tx.groupBy("user_id", "statement_id", "account_number", "starting_balance").agg(
        F.array_sort(F.collect_list(record)).alias("_tx"))
    owner = pseudonym_columns(F.col("user_id"), seed)
    transactions = F.transform("_tx", lambda r: F.struct(
        r.date_transacted.alias("date_transacted"), r.date_posted.alias("date_posted"),
        r.amount.alias("amount"), r.description.alias("description"),
        r.currency.alias("currency")))
    identity = F.struct(
        F.array(owner["name"]).alias("names"),
        F.array(F.struct(owner["phone"].alias("data"), F.lit(True).alias("primary"),
                         F.lit("mobile").alias("type"))).alias("phone_numbers"),
        F.array(F.struct(owner["email"].alias("data"), F.lit(True).alias("primary"),
                         F.lit("primary").alias("type"))).alias("emails"),
        F.array(F.struct(F.struct(owner["city"].alias("city"), owner["region"].alias("region"),
                                  owner["street"].alias("street"),
                                  owner["postal_code"].alias("postal_code"),
                                  owner["country"].alias("country")).alias("data"),
                         F.lit(True).alias("primary"))).alias("addresses"))
    account = F.struct(
        F.lit("depository").alias("type"), F.lit("checking").alias("subtype"),
        F.col("starting_balance"), F.lit(currency).alias("currency"),
        F.struct(F.lit(ACCOUNT_LABEL).alias("name"), F.lit(ACCOUNT_LABEL).alias("official_name"),
                 account_mask(F.col("account_number")).alias("mask")).alias("meta"),
        F.struct(F.col("account_number").alias("account"),
                 F.lit(routing).alias("ach_routing")).alias("numbers"),
        transactions.alias("transactions"), identity.alias("identity"))
    return grouped.select("user_id", "statement_id",
                          F.array(account).alias("override_accounts"))


def document_summary(docs: DataFrame) -> DataFrame:
    """Flat columns of account documents plus the document as JSON text."""
    acct = F.col("override_accounts")[0]
    return docs.select(
        "user_id", "statement_id", acct.numbers.account.alias("account_number"),
        acct.starting_balance.alias("starting_balance"),
        F.size(acct.transactions).cast("bigint").alias("n_transactions"),
        acct.identity.names[0].alias("owner_name"),
        F.to_json(F.struct("override_accounts"), {"ignoreNullFields": "false"}).alias("document"))


def statement_account_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build every batch account's document, write them as JSON Lines, summarise."""
    docs = account_documents(load_table(spark, tables_dir, "statement_lines"),
                             load_table(spark, tables_dir, "statement_files"))
    out = work_path(spark, "statement_account_documents")
    docs.write.option("ignoreNullFields", "false").json(out)
    return document_summary(spark.read.schema(docs.schema).json(out))


def provider_documents(transactions: DataFrame, size: int = DOCUMENT_SIZE) -> DataFrame:
    """One document per account, its transactions nested by date; ``part`` counts up where there are over ``size``.

    Transactions without an account are left out.  Exploding the documents gives
    all others back.
    """
    account = ["provider", "source_id", "account_id"]
    fields = ["date", "transaction_id", "run_id", "amount", "currency", "description", "pending"]
    by_date = Window.partitionBy(*account).orderBy("date", "transaction_id", "run_id")
    numbered = transactions.filter("account_id is not null").withColumn("part", F.floor((F.row_number().over(by_date) - 1) / F.lit(size)) + 1)
    return (numbered.groupBy(*account, "part").agg(F.array_sort(F.collect_list(F.struct(*fields))).alias("transactions"))
            .withColumn("document_id", F.concat_ws(":", *account, "part")))


def provider_account_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the current transactions of both providers as JSON documents by account."""
    docs = provider_documents(unified(spark, tables_dir))
    out = work_path(spark, "provider_account_documents")
    write_documents(docs, out, "document_id")
    return read_documents(spark, out, docs.schema)
