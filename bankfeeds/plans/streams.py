"""Streaming jobs run over the saved envelope table.

Each job streams ``api_responses`` from the tables folder, processes
everything available and returns the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankfeeds.plans.current import SNAPSHOT_COLUMNS
from bankfeeds.plans.documents import document_summary
from bankfeeds.plans.exports import PLAID_TRANSACTION_COLUMNS, TINK_TRANSACTION_COLUMNS
from bankfeeds.plans.feeds import institutions
from bankfeeds.runtime import load_table, work_path
from bankfeeds.streaming import envelopes as st
from bankfeeds.streaming import pages
from bankfeeds.streaming import statements as sst


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.envelope_stream(spark, *st.files_of(spark, f"{tables_dir.rstrip('/')}/api_responses.parquet"))


def ingest_new_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream envelopes, flatten Tink transactions, append to a table."""
    root = work_path(spark, "ingest_new_responses")
    inst = institutions(spark, tables_dir)
    st.run_available(st.ingest_new_responses(_responses(spark, tables_dir), inst,
                                           f"{root}/table", f"{root}/rejected",
                                           f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/table").select(*TINK_TRANSACTION_COLUMNS)


def stream_plaid_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream pages of Plaid transactions, in any order, into one table."""
    root = work_path(spark, "stream_plaid_transactions")
    # Waiting pages are kept in RocksDB; only this session's streams are set up for it.
    session = spark.newSession()
    session.conf.set(pages.STATE_STORE, pages.ROCKSDB)
    pages.append_transactions(_responses(session, tables_dir), institutions(session, tables_dir),
                              f"{root}/table", f"{root}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{root}/table").select(*PLAID_TRANSACTION_COLUMNS)


def stream_response_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream envelopes and keep one copy of every request."""
    root = work_path(spark, "stream_response_dedup")
    st.run_available(st.stream_response_dedup(_responses(spark, tables_dir),
                                            f"{root}/table", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/table")


def stream_ingest_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running per-kind, per-source counts of streamed envelopes."""
    root = work_path(spark, "stream_ingest_counts")
    st.run_available(st.stream_ingest_counts(_responses(spark, tables_dir),
                                           f"{root}/table", f"{root}/checkpoint"))
    return st.read_counts(spark, f"{root}/table").select(
        "kind", "source_id", "responses", "failed", "records")


def stream_accounts_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream account responses into the latest-state snapshot table."""
    root = work_path(spark, "stream_accounts_upsert")
    inst = institutions(spark, tables_dir)
    st.run_available(st.stream_accounts_upsert(_responses(spark, tables_dir), inst,
                                             f"{root}/table", f"{root}/checkpoint"))
    snap = st.current_snapshot(spark, f"{root}/table")
    if snap is None:
        return spark.createDataFrame([], "provider string, source_id string, account_id string, "
                                     "name string, type string, balance decimal(28,6), "
                                     "currency string, run_id string, fetched_at timestamp")
    return snap.select(*SNAPSHOT_COLUMNS).withColumn("fetched_at", F.col("fetched_at"))


def stream_statement_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream uploaded statement lines into account documents."""
    root = work_path(spark, "stream_statement_documents")
    files = load_table(spark, tables_dir, "statement_files")
    st.run_available(sst.stream_statement_documents(
        sst.statement_stream(spark, *st.files_of(spark, f"{tables_dir.rstrip('/')}/statement_lines.parquet")), files,
        f"{root}/documents", f"{root}/checkpoint"))
    return document_summary(sst.read_documents(spark, f"{root}/documents"))
