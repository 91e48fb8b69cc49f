"""Streaming ingestion of response envelopes.

Envelopes arrive as Parquet files in a landing folder.  Every job reads them
as a file stream with the declared envelope schema, keeps its progress (and
any state) in a checkpoint folder, and never overwrites or deletes output:
append-only sinks are exactly-once through the checkpoint, and foreachBatch
writers put each attempt in a new folder whose readers ignore replays.
``run_available`` processes everything that has arrived and stops, which is
how a scheduled job runs; the same queries also run continuously.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankfeeds.operators.latest import _fs, latest_per_key, merge_snapshot, read_snapshot
from bankfeeds.plans.current import SNAPSHOT_COLUMNS, account_states
from bankfeeds.plans.exports import TINK_TRANSACTION_COLUMNS, tink_transaction_columns
from bankfeeds.schemas import ENVELOPE, ENVELOPE_KEY
from bankfeeds.sources.responses import usable_records, with_route


def attempt_folder(root: str, batch_id: int) -> str:
    """A new folder for one write attempt of micro-batch ``batch_id``."""
    return f"{root.rstrip('/')}/batch-{batch_id:010d}-{uuid.uuid4().hex}"


def complete_attempts(spark: SparkSession, root: str, before: int | None = None) -> list[str]:
    """Folders of finished attempts under ``root`` (optionally of earlier batches)."""
    fs, hpath, jvm = _fs(spark, root)
    if not fs.exists(hpath):
        return []
    out = []
    for st in fs.listStatus(hpath):
        name = st.getPath().getName()
        if not name.startswith("batch-"):
            continue
        if before is not None and int(name.split("-")[1]) >= before:
            continue
        if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(st.getPath().toString())
    return sorted(out)


def files_of(spark: SparkSession, table: str) -> tuple[str, str]:
    """The folder and file pattern with which a stream reads a table of one file or of many."""
    fs, path, _ = _fs(spark, table)
    return (table, "*.parquet") if fs.getFileStatus(path).isDirectory() else (str(path.getParent()), path.getName())


def envelope_stream(spark: SparkSession, landing: str, glob: str = "*.parquet",
                    max_files: int | None = None) -> DataFrame:
    """Envelopes as a stream of Parquet files under ``landing``."""
    reader = spark.readStream.schema(ENVELOPE).option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing)


def run_available(queries) -> None:
    """Wait for ``availableNow`` queries and surface any failure."""
    for query in queries if isinstance(queries, list) else [queries]:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()


def ingest_new_responses(stream: DataFrame, institutions: DataFrame, out: str, rejected: str,
                         checkpoint: str) -> list:
    """Append flattened Tink transactions of newly arrived envelopes.

    Copies of a request are dropped against every such request seen before (the
    seen keys are streaming state; other kinds of responses leave none).  Two queries share the source: one
    appends transaction rows to ``out``, the other appends corrupt envelopes
    to ``rejected``; both use the exactly-once Parquet sink, so restarts
    never duplicate or lose rows.  Returns the started queries.
    """
    fresh = stream.filter("kind = 'tink_transactions'").dropDuplicates(ENVELOPE_KEY)
    records, bad = usable_records(fresh, "tink_transactions", institutions=institutions,
                                  dedupe=False)
    rows = tink_transaction_columns(records).select(*TINK_TRANSACTION_COLUMNS)
    return [
        rows.writeStream.format("parquet").option("path", out)
        .option("checkpointLocation", f"{checkpoint}/rows").trigger(availableNow=True).start(),
        bad.writeStream.format("parquet").option("path", rejected)
        .option("checkpointLocation", f"{checkpoint}/rejected").trigger(availableNow=True).start(),
    ]


def stream_response_dedup(stream: DataFrame, out: str, checkpoint: str):
    """Append one copy of every request to a Parquet table (exactly once)."""
    return (stream.dropDuplicates(ENVELOPE_KEY)
            .select(*ENVELOPE_KEY, "error_code", "body", "fetched_at")
            .writeStream.format("parquet").option("path", out)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def stream_ingest_counts(stream: DataFrame, out: str, checkpoint: str):
    """Running per (kind, source) counts of requests, failures and records.

    Each micro-batch appends the groups it changed, tagged with its batch id;
    ``read_counts`` keeps the newest row of every group.
    """
    routed = with_route(stream.dropDuplicates(ENVELOPE_KEY))
    ok = F.col("route") == "ok"
    counts = routed.groupBy("kind", "source_id").agg(
        F.count(F.lit(1)).alias("responses"), F.count_if(~ok).alias("failed"),
        F.coalesce(F.sum(F.when(ok, F.col("n_records"))), F.lit(0)).cast("bigint").alias("records"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.parquet(attempt_folder(out, batch_id))

    return (counts.writeStream.outputMode("update").foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_counts(spark: SparkSession, out: str) -> DataFrame | None:
    """Current counts: the newest appended row of every (kind, source) group."""
    folders = complete_attempts(spark, out)
    if not folders:
        return None
    rows = spark.read.parquet(*folders)
    return latest_per_key(rows, ["kind", "source_id"], ["batch_id"]).drop("batch_id")


def stream_accounts_upsert(stream: DataFrame, institutions: DataFrame, table: str,
                           checkpoint: str):
    """Merge the newest state of arriving accounts into the snapshot table.

    Each micro-batch rewrites only the key buckets its accounts fall in.  A
    state replaces the stored one only when it was fetched later (ties:
    greater run), so late arrivals never overwrite newer states, and a
    replayed batch changes nothing.
    """
    accounts = stream.filter(F.col("kind").isin("plaid_accounts", "tink_accounts"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        incoming = latest_per_key(account_states(batch, institutions),
                                  ["source_id", "account_id"], ["fetched_at", "run_id"])
        merge_snapshot(batch.sparkSession, table, incoming.select(*SNAPSHOT_COLUMNS),
                       ["source_id", "account_id"], ["fetched_at", "run_id"])

    return (accounts.writeStream.foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def current_snapshot(spark: SparkSession, table: str) -> DataFrame | None:
    return read_snapshot(spark, table)
