"""Streaming account documents for newly uploaded statements.

Uploaded statements land as Parquet files of raw lines, each file holding
whole statements; the upload manifest (``statement_files``) is read as a
table.  Every micro-batch turns its statements into account documents whose
ids continue after the largest id written by earlier batches.  Batch ``n``
writes a new attempt folder and only looks at batches below ``n``, so a
replayed batch writes the same documents again; ``read_documents`` keeps one
copy of each.  Nothing is overwritten or deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankfeeds.plans.documents import DEFAULT_ROUTING, account_documents
from bankfeeds.schemas import STATEMENT_LINES
from bankfeeds.streaming.envelopes import attempt_folder, complete_attempts


def statement_stream(spark: SparkSession, landing: str, glob: str = "*.parquet") -> DataFrame:
    return spark.readStream.schema(STATEMENT_LINES).option("pathGlobFilter", glob).parquet(landing)


def _largest_id_before(spark: SparkSession, out: str, batch_id: int) -> int:
    done = complete_attempts(spark, out, before=batch_id)
    if not done:
        return 0
    top = spark.read.parquet(*done).agg(F.max("user_id")).first()[0]
    return int(top or 0)


def read_documents(spark: SparkSession, out: str) -> DataFrame | None:
    """Every document written so far, one copy each."""
    done = complete_attempts(spark, out)
    if not done:
        return None
    return spark.read.parquet(*done).dropDuplicates(["user_id"])


def stream_statement_documents(stream: DataFrame, files: DataFrame, out: str, checkpoint: str,
                               size: int = 200, currency: str = "USD", seed: int = 42,
                               routing: str = DEFAULT_ROUTING):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        offset = _largest_id_before(spark, out, batch_id)
        docs = account_documents(batch, files, size, currency, seed, routing, id_offset=offset)
        docs.write.parquet(attempt_folder(out, batch_id))

    return (stream.writeStream.foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
