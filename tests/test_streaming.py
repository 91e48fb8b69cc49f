"""Streaming jobs: arrival in several files, copies across batches, restarts."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from bankfeeds.operators.latest import latest_per_key
from bankfeeds.plans.current import SNAPSHOT_COLUMNS, account_states
from bankfeeds.plans import streams
from bankfeeds.plans.exports import (
    PLAID_TRANSACTION_COLUMNS, TINK_TRANSACTION_COLUMNS, flat_plaid_transactions, flat_tink_transactions)
from bankfeeds.schemas import ENVELOPE_KEY
from bankfeeds.streaming import envelopes as st
from bankfeeds.streaming import pages
from tests.conftest import assert_same, data_dir


def land_in_waves(spark, d, landing, waves=3):
    """Split the envelope table into arrival files; copies may land in different waves.

    Waves are ordered by a hash, not by fetch time, so older responses can
    arrive after newer ones.
    """
    env = spark.read.parquet(f"{d}/api_responses.parquet").withColumn(
        "_wave", F.pmod(F.xxhash64("run_id", "source_id", "kind", "page_offset", "fetched_at",
                                   F.monotonically_increasing_id()), F.lit(waves)))
    for w in range(waves):
        env.filter(F.col("_wave") == w).drop("_wave").coalesce(1).write.parquet(
            f"{landing}/wave{w}")
    return [f"{landing}/wave{w}" for w in range(waves)]


def feed(spark, waves, landing):
    """Expose waves one at a time in the folder the stream reads."""
    os.makedirs(landing, exist_ok=True)
    for i, src in enumerate(waves):
        for name in os.listdir(src):
            if name.endswith(".parquet"):
                os.link(os.path.join(src, name), os.path.join(landing, f"w{i}-{name}"))
        yield i


def test_ingest_dedup_counts_and_upsert_survive_restarts(spark):
    d = data_dir("odd")
    root = tempfile.mkdtemp()
    waves = land_in_waves(spark, d, f"{root}/waves")
    inst = spark.read.parquet(f"{d}/institutions.parquet")
    landing = f"{root}/landing"
    for _ in feed(spark, waves, landing):
        # Each arrival is processed by a fresh start of every query (a restart).
        def stream():
            return st.envelope_stream(spark, landing)
        st.run_available(st.ingest_new_responses(stream(), inst, f"{root}/tink", f"{root}/rej",
                                                 f"{root}/ck1"))
        st.run_available(st.stream_response_dedup(stream(), f"{root}/dedup", f"{root}/ck2"))
        st.run_available(st.stream_ingest_counts(stream(), f"{root}/counts", f"{root}/ck3"))
        st.run_available(st.stream_accounts_upsert(stream(), inst, f"{root}/snap", f"{root}/ck4"))
    # A run with nothing new adds nothing.
    st.run_available(st.ingest_new_responses(st.envelope_stream(spark, landing), inst,
                                             f"{root}/tink", f"{root}/rej", f"{root}/ck1"))
    env = spark.read.parquet(f"{d}/api_responses.parquet")
    whole, _ = flat_tink_transactions(env, inst)
    assert_same(spark.read.parquet(f"{root}/tink").select(*TINK_TRANSACTION_COLUMNS),
                whole.select(*TINK_TRANSACTION_COLUMNS).collect())
    once = env.dropDuplicates(ENVELOPE_KEY)
    assert_same(spark.read.parquet(f"{root}/dedup"), once.collect(),
                [*ENVELOPE_KEY, "error_code", "body", "fetched_at"])
    from bankfeeds.plans import feeds
    level1 = feeds.ingest_counts(spark, d).filter("level = 1").drop("level", "page_offset")
    assert_same(st.read_counts(spark, f"{root}/counts"), level1.collect())
    snap = latest_per_key(account_states(env, inst), ["source_id", "account_id"],
                          ["fetched_at", "run_id"]).select(*SNAPSHOT_COLUMNS)
    assert_same(st.current_snapshot(spark, f"{root}/snap").select(*SNAPSHOT_COLUMNS), snap.collect())


def test_pages_in_any_order_give_the_export(spark):
    d, root = data_dir("odd"), tempfile.mkdtemp()
    inst = spark.read.parquet(f"{d}/institutions.parquet")
    session = spark.newSession()
    session.conf.set(pages.STATE_STORE, pages.ROCKSDB)
    whole, _ = flat_plaid_transactions(spark.read.parquet(f"{d}/api_responses.parquet"), inst)
    want = whole.select(*PLAID_TRANSACTION_COLUMNS).collect()
    waves, counts = land_in_waves(spark, d, f"{root}/waves"), []
    landing = f"{root}/landing"

    def restart() -> None:
        pages.append_transactions(st.envelope_stream(session, landing), session.read.parquet(f"{d}/institutions.parquet"),
                                  f"{root}/table", f"{root}/checkpoint").awaitTermination()
        counts.append(spark.read.parquet(f"{root}/table").count())

    for _ in feed(spark, waves, landing):
        restart()
    restart()  # nothing new adds nothing
    assert 0 < counts[0] < counts[1] < counts[2] == counts[3]
    assert_same(spark.read.parquet(f"{root}/table"), want, PLAID_TRANSACTION_COLUMNS)


def test_tables_of_part_files_are_streamed(spark):
    d, root = data_dir("odd"), tempfile.mkdtemp()
    for name in ("api_responses", "institutions"):
        spark.read.parquet(f"{d}/{name}.parquet").repartition(3).write.parquet(f"{root}/{name}.parquet")
    assert_same(streams.stream_response_dedup(spark, root), streams.stream_response_dedup(spark, d).collect())


def test_statement_documents_arrive_in_waves(spark):
    from bankfeeds.plans.documents import account_documents
    from bankfeeds.streaming import statements as sst
    d = data_dir("sf0.001")
    root = tempfile.mkdtemp()
    lines = spark.read.parquet(f"{d}/statement_lines.parquet")
    files = spark.read.parquet(f"{d}/statement_files.parquet")
    ids = sorted(r.statement_id for r in lines.select("statement_id").distinct().collect())
    first, second = ids[: len(ids) // 2], ids[len(ids) // 2:]
    lines.filter(F.col("statement_id").isin(first)).write.parquet(f"{root}/w0")
    lines.filter(F.col("statement_id").isin(second)).write.parquet(f"{root}/w1")
    landing = f"{root}/landing"
    for _ in feed(spark, [f"{root}/w0", f"{root}/w1"], landing):
        st.run_available(sst.stream_statement_documents(
            sst.statement_stream(spark, landing), files, f"{root}/docs", f"{root}/ck"))
    got = sst.read_documents(spark, f"{root}/docs")
    want = account_documents(lines, files)
    # Statements arrive in id order here, so ids match the batch numbering.
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
