"""Provider exports: flatten usable responses into account, transaction and
identity tables, and write them as headed CSV.

The ``flat_*`` functions return the flattened rows (with envelope fields such
as ``fetched_at`` kept for later merges); the export jobs write the
documented column set and return it as read back from the CSV files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankfeeds.functions.amounts import decode_scaled
from bankfeeds.functions.dates import parse_iso_date, parse_utc_timestamp, utc_date
from bankfeeds.operators.pages import PAGE_SIZE, mark_kept_pages
from bankfeeds.plans.feeds import envelopes, in_trailing_window, institutions
from bankfeeds.runtime import work_path, written
from bankfeeds.schemas import OWNERS
from bankfeeds.sources.csv_tables import export_csv
from bankfeeds.sources.responses import parse_kind, usable_records

PLAID_ACCOUNT_COLUMNS = [
    "run_id", "institution_id", "account_id", "name", "official_name", "subtype", "type", "mask",
    "balances_current", "balances_available", "balances_limit", "iso_currency_code"]

PLAID_TRANSACTION_COLUMNS = [
    "run_id", "row_pos", "institution_id", "account_id", "transaction_id", "amount", "date",
    "pending", "merchant_name", "name", "category", "transaction_type", "payment_channel",
    "pending_transaction_id"]

PLAID_IDENTITY_COLUMNS = ["run_id", "institution_id", "account_id", "owners", "names", "emails",
                          "phones"]

TINK_ACCOUNT_COLUMNS = ["run_id", "source_id", "id", "name", "type", "balance", "currency", "iban",
                        "lastRefreshed"]

TINK_TRANSACTION_COLUMNS = [
    "run_id", "source_id", "page_offset", "pos", "id", "accountId", "date", "description", "amount",
    "currency", "status", "type", "providerTransactionId"]


def _write_rejected(rejected: DataFrame, name: str) -> None:
    """Keep corrupt envelopes of an export in their own table."""
    spark = rejected.sparkSession
    rejected.write.parquet(work_path(spark, name, "rejected"))


def _records(env: DataFrame, kind: str, inst: DataFrame | None, once: bool
             ) -> tuple[DataFrame, DataFrame]:
    """Usable records and corrupt envelopes of a kind.

    With ``once`` the bodies are parsed a single time into a materialised
    table (worth it when both outputs are used); otherwise each output is a
    lazy plan of its own.
    """
    if once:
        parsed = parse_kind(env, kind, institutions=inst)
        return parsed.records, parsed.rejected
    return usable_records(env, kind, institutions=inst)


def flat_plaid_accounts(env: DataFrame, inst: DataFrame, once: bool = False
                        ) -> tuple[DataFrame, DataFrame]:
    records, rejected = _records(env, "plaid_accounts", inst, once)
    r = F.col("rec")
    flat = records.select(
        "run_id", F.col("source_id").alias("institution_id"), r.account_id.alias("account_id"),
        r["name"].alias("name"), r.official_name.alias("official_name"),
        r.subtype.alias("subtype"), r["type"].alias("type"), r.mask.alias("mask"),
        r.balances.current.alias("balances_current"),
        r.balances.available.alias("balances_available"),
        r.balances["limit"].alias("balances_limit"),
        r.balances.iso_currency_code.alias("iso_currency_code"), "fetched_at")
    return flat, rejected


def flat_tink_accounts(env: DataFrame, inst: DataFrame, once: bool = False
                       ) -> tuple[DataFrame, DataFrame]:
    records, rejected = _records(env, "tink_accounts", inst, once)
    r = F.col("rec")
    amount = r.balances.available.amount
    flat = records.select(
        "run_id", "source_id", r.id.alias("id"), r["name"].alias("name"), r["type"].alias("type"),
        decode_scaled(amount.value.unscaledValue, amount.value.scale).alias("balance"),
        amount.currencyCode.alias("currency"), r.identifiers.iban.iban.alias("iban"),
        parse_utc_timestamp(r.dates.lastRefreshed).alias("lastRefreshed"), "fetched_at")
    return flat, rejected


def tink_transaction_columns(records: DataFrame) -> DataFrame:
    """Tink transaction rows from records of usable envelopes."""
    r = F.col("rec")
    return records.select(
        "run_id", "source_id", "page_offset", "pos", r.id.alias("id"),
        r.accountId.alias("accountId"), parse_iso_date(r.dates.booked).alias("date"),
        r.descriptions.display.alias("description"),
        decode_scaled(r.amount.value.unscaledValue, r.amount.value.scale).alias("amount"),
        r.amount.currencyCode.alias("currency"), r.status.alias("status"),
        r.types["type"].alias("type"),
        r.identifiers.providerTransactionId.alias("providerTransactionId"), "fetched_at")


def flat_tink_transactions(env: DataFrame, inst: DataFrame | None, once: bool = False
                           ) -> tuple[DataFrame, DataFrame]:
    records, rejected = _records(env, "tink_transactions", inst, once)
    return tink_transaction_columns(records), rejected


def plaid_transaction_columns(records: DataFrame, years: int = 2) -> DataFrame:
    """Plaid records as transactions, those dated within ``years`` before their fetch."""
    r = F.col("rec")
    return (records
            .select("run_id", (F.col("page_offset") + F.col("pos")).alias("row_pos"),
                    F.col("source_id").alias("institution_id"), r.account_id.alias("account_id"),
                    r.transaction_id.alias("transaction_id"), r.amount.alias("amount"),
                    parse_iso_date(r.date).alias("date"), r.pending.alias("pending"),
                    r.merchant_name.alias("merchant_name"), r["name"].alias("name"),
                    F.coalesce(F.array_join(r.category, "|", ""), F.lit("")).alias("category"),
                    r.transaction_type.alias("transaction_type"),
                    r.payment_channel.alias("payment_channel"),
                    F.coalesce(r.pending_transaction_id, F.lit("")).alias("pending_transaction_id"),
                    r.iso_currency_code.alias("iso_currency_code"), "fetched_at",
                    utc_date(F.col("fetched_at")).alias("_as_of"))
            .filter(in_trailing_window("date", "_as_of", years))
            .drop("_as_of"))


def flat_plaid_transactions(env: DataFrame, inst: DataFrame, years: int = 2,
                            page_size: int = PAGE_SIZE) -> tuple[DataFrame, DataFrame]:
    """Transactions of the kept pages, inside the trailing window.

    Bodies are parsed once (``parse_kind``); pages are assembled from the
    page metadata of that parse, and records of pages after a gap, a failure
    or a short page are dropped before any date filtering.  The kept pages of a
    fetch are its first ones, so one row tells where they end.
    """
    parsed = parse_kind(env, "plaid_transactions", institutions=inst)
    ends = written(mark_kept_pages(parsed.pages, page_size).filter("kept")
                   .groupBy("run_id", "source_id").agg(F.max("page_offset").alias("_last")), "fetch_ends")
    flat = plaid_transaction_columns(
        parsed.records.join(ends, ["run_id", "source_id"]).filter("page_offset <= _last"), years)
    return flat, parsed.rejected


def identity_accounts(env: DataFrame, inst: DataFrame, once: bool = False
                      ) -> tuple[DataFrame, DataFrame]:
    """Usable identity records: one row per account with its owners parsed."""
    records, rejected = _records(env, "plaid_identity", inst, once)
    flat = records.select(
        "run_id", F.col("source_id").alias("institution_id"),
        F.col("rec.account_id").alias("account_id"),
        F.col("rec.owners").alias("owners_json"),
        F.from_json(F.col("rec.owners"), OWNERS).alias("owners"), "fetched_at")
    return flat, rejected


def flat_plaid_identity(env: DataFrame, inst: DataFrame, once: bool = False
                        ) -> tuple[DataFrame, DataFrame]:
    accounts, rejected = identity_accounts(env, inst, once)
    o = F.coalesce(F.col("owners"), F.array())

    def flat_json(pick) -> F.Column:
        return F.to_json(F.flatten(F.transform(o, lambda x: F.coalesce(pick(x), F.array()))))

    flat = accounts.select(
        "run_id", "institution_id", "account_id",
        F.coalesce(F.col("owners_json"), F.lit("[]")).alias("owners"),
        flat_json(lambda x: x.names).alias("names"),
        flat_json(lambda x: F.transform(x.emails, lambda e: e.data)).alias("emails"),
        flat_json(lambda x: F.transform(x.phone_numbers, lambda p: p.data)).alias("phones"),
        "fetched_at")
    return flat, rejected


def _export(spark: SparkSession, name: str, flat: DataFrame, rejected: DataFrame,
            columns: list[str], skip_empty: bool) -> DataFrame:
    _write_rejected(rejected, name)
    return export_csv(flat, work_path(spark, name, "csv"), columns, skip_empty)


def plaid_accounts_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plaid accounts of enabled institutions, written as headed CSV."""
    flat, rejected = flat_plaid_accounts(envelopes(spark, tables_dir), institutions(spark, tables_dir),
                          once=True)
    return _export(spark, "plaid_accounts_export", flat, rejected, PLAID_ACCOUNT_COLUMNS, True)


def plaid_transactions_export(spark: SparkSession, tables_dir: str, years: int = 2) -> DataFrame:
    """Assembled, windowed Plaid transactions, written as headed CSV."""
    flat, rejected = flat_plaid_transactions(envelopes(spark, tables_dir),
                                             institutions(spark, tables_dir), years)
    return _export(spark, "plaid_transactions_export", flat, rejected,
                   PLAID_TRANSACTION_COLUMNS, True)


def plaid_identity_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per identity account with owners and contacts as JSON text."""
    flat, rejected = flat_plaid_identity(envelopes(spark, tables_dir), institutions(spark, tables_dir),
                          once=True)
    return _export(spark, "plaid_identity_export", flat, rejected, PLAID_IDENTITY_COLUMNS, False)


def tink_accounts_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tink accounts with exact available balances, written as headed CSV."""
    flat, rejected = flat_tink_accounts(envelopes(spark, tables_dir), institutions(spark, tables_dir),
                          once=True)
    return _export(spark, "tink_accounts_export", flat, rejected, TINK_ACCOUNT_COLUMNS, False)


def tink_transactions_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tink transactions with exact amounts, pending ones kept, as headed CSV."""
    flat, rejected = flat_tink_transactions(envelopes(spark, tables_dir),
                                            institutions(spark, tables_dir), once=True)
    return _export(spark, "tink_transactions_export", flat, rejected,
                   TINK_TRANSACTION_COLUMNS, False)


def decode_scaled_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact decimal of every Tink balance and transaction amount."""
    env = envelopes(spark, tables_dir)
    parts = []
    for kind, amount_of in (("tink_accounts", lambda r: r.balances.available.amount),
                            ("tink_transactions", lambda r: r.amount)):
        records, _ = usable_records(env, kind)
        amount = amount_of(F.col("rec"))
        parts.append(records.select(
            "run_id", "source_id", "kind", "page_offset", "pos", F.col("rec.id").alias("record_id"),
            decode_scaled(amount.value.unscaledValue, amount.value.scale).alias("value"),
            amount.currencyCode.alias("currency")))
    return parts[0].unionByName(parts[1])


def _owners(spark: SparkSession, tables_dir: str) -> DataFrame:
    accounts, _ = identity_accounts(envelopes(spark, tables_dir), institutions(spark, tables_dir))
    return accounts.select("run_id", "institution_id", "account_id",
                           F.posexplode("owners").alias("owner_pos", "owner"))


def owner_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per account owner: names, emails and phones joined by ', '."""
    o = F.col("owner")

    def joined(arr) -> F.Column:
        return F.coalesce(F.array_join(arr, ", ", ""), F.lit(""))

    return _owners(spark, tables_dir).select(
        "run_id", "institution_id", "account_id", F.col("owner_pos").cast("int"),
        joined(o.names).alias("full_name"),
        joined(F.transform(o.emails, lambda e: e.data)).alias("emails"),
        joined(F.transform(o.phone_numbers, lambda p: p.data)).alias("phones"))


def owner_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per owner address: a 'street city region' line and postal code."""
    owners = _owners(spark, tables_dir)
    addresses = owners.select("run_id", "institution_id", "account_id", "owner_pos",
                              F.posexplode("owner.addresses").alias("address_pos", "address"))
    data = F.col("address.data")
    line = F.concat_ws(" ", *[F.coalesce(data[p], F.lit("")) for p in ("street", "city", "region")])
    return addresses.select("run_id", "institution_id", "account_id",
                            F.col("owner_pos").cast("int"), F.col("address_pos").cast("int"),
                            line.alias("line"), data.postal_code.alias("postal_code"))
