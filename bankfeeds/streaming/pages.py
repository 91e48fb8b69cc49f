"""Paged fetches put in order while their pages arrive.

A page may count only after all pages before it.  Each fetch keeps, as
streaming state, the offset it waits for and the pages that came too early;
when the missing page arrives, it and those behind it go on together.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from bankfeeds.operators.pages import PAGE_SIZE
from bankfeeds.plans.exports import PLAID_TRANSACTION_COLUMNS, plaid_transaction_columns
from bankfeeds.sources.responses import select_sources, usable_records, with_route

# The processor runs in Python workers.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: The session setting that names the state store, and the value that ``pages_in_order`` needs.
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

#: Offset of a fetch that has ended: no further page counts.
ENDED = -1
PAGE = "n_records long, body string, fetched_at timestamp"


class InOrder(StatefulProcessor):
    """Pass on the pages of one fetch in order of their offsets, up to the first short or failed one."""

    def __init__(self, page_size: int):
        self.page_size = page_size

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.awaited = handle.getValueState("awaited", "page_offset long")
        self.early = handle.getMapState("early", "page_offset long", PAGE)

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        awaited = self.awaited.get()[0] if self.awaited.exists() else 0
        for row in rows:
            if awaited == ENDED or row.page_offset < awaited:
                continue  # a copy, or a page behind the end
            self.early.updateValue((row.page_offset,), (row.n_records, row.body, row.fetched_at))
            while awaited != ENDED and self.early.containsKey((awaited,)):
                n_records, body, fetched_at = self.early.getValue((awaited,))
                self.early.removeKey((awaited,))
                if n_records is not None:
                    yield Row(run_id=key[0], source_id=key[1], page_offset=awaited, body=body, fetched_at=fetched_at)
                awaited = awaited + n_records if (n_records or 0) >= self.page_size else ENDED
        if awaited == ENDED:
            self.early.clear()
        self.awaited.update((awaited,))

    def close(self) -> None:
        pass


def pages_in_order(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Pages that count, as soon as all pages before them have arrived.

    ``pages`` is a stream of ``run_id, source_id, page_offset, n_records, body,
    fetched_at``, with null ``n_records`` for failed pages.  Each page of a fetch
    must start where the one before it ends.  Copies count once.  The state of a
    fetch is one number and the pages that wait, each an entry of its own.
    """
    return pages.groupBy("run_id", "source_id").transformWithState(
        InOrder(page_size), "run_id string, source_id string, page_offset long, body string, fetched_at timestamp", "Append", "None")


def append_transactions(stream: DataFrame, institutions: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Append the transactions of arriving Plaid pages to a Parquet table, each exactly once.

    Pages may arrive in any order and in any run of the query; the table becomes
    the one that a batch export of all pages gives.  Needs the RocksDB state store.
    """
    chosen = select_sources(stream.filter("kind = 'plaid_transactions'"), institutions)
    pages = with_route(chosen).select("run_id", "source_id", "page_offset", "n_records", F.when(F.col("route") == "ok", F.col("body")).alias("body"),
                                      "fetched_at")
    whole = pages_in_order(pages).withColumns({"kind": F.lit("plaid_transactions"), "error_code": F.lit(None).cast("string")})
    records, _ = usable_records(whole, "plaid_transactions", dedupe=False)
    return (plaid_transaction_columns(records).select(*PLAID_TRANSACTION_COLUMNS)
            .writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())
