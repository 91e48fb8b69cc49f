"""Envelope jobs over saved API responses: routing, selection, pages, counts.

``api_responses`` holds one envelope per request; ``institutions`` lists the
institutions and the products enabled for each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankfeeds.functions.dates import parse_iso_date, utc_date
from bankfeeds.operators.pages import PAGE_SIZE, fetch_endings, mark_kept_pages
from bankfeeds.runtime import load_table, work_path
from bankfeeds.sources.responses import (
    dedupe_envelopes, quarantine_reason, select_sources as keep_enabled, usable_pages,
    usable_records, with_route)
from bankfeeds.schemas import ENVELOPE_KEY

ENVELOPE_COLUMNS = [*ENVELOPE_KEY, "error_code", "body", "fetched_at"]


def envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "api_responses")


def institutions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "institutions")


def select_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Envelopes of enabled institutions and products, copies kept."""
    return keep_enabled(envelopes(spark, tables_dir), institutions(spark, tables_dir)).select(
        "run_id", "source_id", "kind", "page_offset", "error_code", "body", "fetched_at")


SELECT_SOURCES_SQL = """
SELECT e.run_id, e.source_id, e.kind, e.page_offset, e.error_code, e.body, e.fetched_at
FROM api_responses e JOIN institutions i ON e.source_id = i.source_id
WHERE i.enabled AND (regexp_extract(e.kind, '^[^_]*_(.*)$', 1) = 'accounts'
  OR coalesce(list_contains(i.products, regexp_extract(e.kind, '^[^_]*_(.*)$', 1)), false))
"""


def dedupe_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One envelope per request, with the number of copies delivered."""
    env = envelopes(spark, tables_dir)
    return env.groupBy(*ENVELOPE_KEY).agg(
        F.any_value("error_code").alias("error_code"), F.any_value("body").alias("body"),
        F.any_value("fetched_at").alias("fetched_at"), F.count(F.lit(1)).alias("copies"))


DEDUPE_RESPONSES_SQL = """
SELECT run_id, source_id, kind, page_offset, any_value(error_code) AS error_code,
       any_value(body) AS body, any_value(fetched_at) AS fetched_at, count(*) AS copies
FROM api_responses GROUP BY ALL
"""


def route_envelopes(env: DataFrame, out_path: str | None = None) -> DataFrame:
    """Label every envelope; optionally write ok and rejected ones apart.

    With ``out_path`` the labelled envelopes are written once, as two tables
    ``side=ok`` and ``side=rejected`` under that folder, and read back.
    """
    routed = with_route(env)
    if out_path is None:
        return routed
    side = F.when(F.col("route") == "ok", "ok").otherwise("rejected")
    (routed.select(*ENVELOPE_COLUMNS, "route", "n_records", "corrupt")
     .withColumn("side", side).write.partitionBy("side").parquet(out_path))
    return env.sparkSession.read.parquet(out_path)


def route_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every envelope labelled ok, unsupported or error; the two sides written apart."""
    routed = route_envelopes(envelopes(spark, tables_dir), work_path(spark, "route_responses"))
    return routed.select("run_id", "source_id", "kind", "page_offset", "fetched_at", "route",
                         "n_records")


def read_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every envelope with its record count and whether its body is corrupt."""
    routed = with_route(envelopes(spark, tables_dir))
    n = F.when(F.col("body").isNotNull() & ~F.col("corrupt"), F.col("n_parsed"))
    return routed.select("run_id", "source_id", "kind", "page_offset", "fetched_at",
                         "error_code", "corrupt", n.alias("n_records"))


def _routed_requests(env: DataFrame) -> DataFrame:
    """Route every envelope, then keep one row per request (narrow rows only)."""
    routed = with_route(env).withColumn("reason", quarantine_reason())
    return dedupe_envelopes(routed.select(*ENVELOPE_KEY, "fetched_at", "route", "n_records",
                                          "reason"))


def response_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unusable envelopes of enabled sources, with the reason; written with bodies."""
    env = keep_enabled(envelopes(spark, tables_dir), institutions(spark, tables_dir))
    routed = with_route(env).withColumn("reason", quarantine_reason())
    bad = dedupe_envelopes(routed.filter(F.col("route") != "ok")
                           .select(*ENVELOPE_COLUMNS, "reason"))
    out = work_path(spark, "response_quarantine")
    bad.write.parquet(out)
    return spark.read.parquet(out).select("run_id", "source_id", "kind", "page_offset",
                                          "fetched_at", "reason")


def response_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed, unsupported and corrupt requests per source, kind and reason."""
    req = _routed_requests(envelopes(spark, tables_dir)).filter(F.col("route") != "ok")
    return req.groupBy("source_id", "kind", "reason").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("run_id").alias("runs"),
        F.min("fetched_at").alias("first_at"), F.max("fetched_at").alias("last_at"))


def ingest_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, failures and records per kind, source and page, with subtotals."""
    req = _routed_requests(envelopes(spark, tables_dir))
    n = F.when(F.col("route") == "ok", F.col("n_records")).otherwise(F.lit(0))
    counts = (req.withColumn("_n", n)
              .rollup("kind", "source_id", "page_offset")
              .agg(F.count(F.lit(1)).alias("responses"),
                   F.count_if(F.col("route") != "ok").alias("failed"),
                   F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("records"),
                   F.grouping_id().alias("_gid")))
    level = F.bit_count("_gid").cast("int")
    return counts.select(level.alias("level"), "kind", "source_id", "page_offset",
                         "responses", "failed", "records")


def assemble_pages(spark: SparkSession, tables_dir: str, page_size: int = PAGE_SIZE) -> DataFrame:
    """Kept pages of every paged Plaid transaction fetch."""
    pages = usable_pages(envelopes(spark, tables_dir), "plaid_transactions")
    kept = mark_kept_pages(pages, page_size).filter("kept")
    return kept.select("run_id", "source_id", "page_offset",
                       F.coalesce("n_records", F.lit(0)).cast("bigint").alias("n_records"))


def page_gap_report(spark: SparkSession, tables_dir: str, page_size: int = PAGE_SIZE) -> DataFrame:
    """How each paged fetch ended and how many records its kept pages hold."""
    pages = usable_pages(envelopes(spark, tables_dir), "plaid_transactions")
    return fetch_endings(mark_kept_pages(pages, page_size), page_size)


def in_trailing_window(date_col: str, as_of_col: str, years: int) -> F.Column:
    d, a = F.col(date_col), F.col(as_of_col)
    return d.isNotNull() & (d >= F.add_months(a, -12 * years)) & (d <= a)


def trailing_window(spark: SparkSession, tables_dir: str, years: int = 2) -> DataFrame:
    """Plaid transaction records dated within ``years`` before their fetch."""
    records, _ = usable_records(envelopes(spark, tables_dir), "plaid_transactions")
    dated = records.select(
        "run_id", "source_id", "page_offset", "pos",
        F.col("rec.transaction_id").alias("transaction_id"),
        parse_iso_date(F.col("rec.date")).alias("date"),
        utc_date(F.col("fetched_at")).alias("as_of"))
    return dated.filter(in_trailing_window("date", "as_of", years))


# DuckDB statements for the envelope jobs.  A body is corrupt when it is not a
# complete JSON object; the record array is ``transactions`` for transaction
# kinds and ``accounts`` for the others.
_ROUTED_SQL = """
WITH p AS (
  SELECT *, body IS NOT NULL AND NOT coalesce(
           json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', false) AS corrupt
  FROM api_responses),
r AS (
  SELECT *, CASE WHEN kind = 'plaid_auth' AND error_code = 'PRODUCT_NOT_SUPPORTED' THEN 'unsupported'
                 WHEN error_code IS NOT NULL OR body IS NULL OR corrupt THEN 'error' ELSE 'ok' END AS route,
         CASE WHEN body IS NOT NULL AND NOT corrupt THEN coalesce(
              CASE WHEN kind IN ('plaid_transactions', 'tink_transactions')
                   THEN json_array_length(CASE WHEN NOT corrupt THEN body END, '$.transactions')
                   ELSE json_array_length(CASE WHEN NOT corrupt THEN body END, '$.accounts') END, 0)
              END AS n_parsed
  FROM p)
SELECT *, CASE WHEN route = 'ok' THEN n_parsed END AS n_records,
       CASE WHEN route = 'unsupported' THEN 'unsupported' WHEN corrupt THEN 'corrupt'
            WHEN body IS NULL THEN 'no_body' ELSE error_code END AS reason
FROM r
"""

ROUTE_RESPONSES_SQL = f"""
SELECT run_id, source_id, kind, page_offset, fetched_at, route, n_records FROM ({_ROUTED_SQL})
"""

READ_RESPONSES_SQL = f"""
SELECT run_id, source_id, kind, page_offset, fetched_at, error_code, corrupt,
       n_parsed AS n_records FROM ({_ROUTED_SQL})
"""

RESPONSE_ERROR_SUMMARY_SQL = f"""
SELECT source_id, kind, reason, count(*) AS n, count(DISTINCT run_id) AS runs,
       min(fetched_at) AS first_at, max(fetched_at) AS last_at
FROM (SELECT DISTINCT ON (run_id, source_id, kind, page_offset) * FROM ({_ROUTED_SQL}))
WHERE route <> 'ok' GROUP BY source_id, kind, reason
"""

RESPONSE_QUARANTINE_SQL = f"""
SELECT DISTINCT r.run_id, r.source_id, r.kind, r.page_offset, r.fetched_at, r.reason
FROM ({_ROUTED_SQL}) r JOIN institutions i ON r.source_id = i.source_id
WHERE r.route <> 'ok' AND i.enabled
  AND (regexp_extract(r.kind, '^[^_]*_(.*)$', 1) = 'accounts'
       OR coalesce(list_contains(i.products, regexp_extract(r.kind, '^[^_]*_(.*)$', 1)), false))
"""

INGEST_COUNTS_SQL = f"""
SELECT CAST(CASE WHEN GROUPING(kind) = 1 THEN 3 WHEN GROUPING(source_id) = 1 THEN 2
                 WHEN GROUPING(page_offset) = 1 THEN 1 ELSE 0 END AS INTEGER) AS level,
       kind, source_id, page_offset, count(*) AS responses,
       count(*) FILTER (WHERE route <> 'ok') AS failed,
       coalesce(sum(CASE WHEN route = 'ok' THEN n_records ELSE 0 END), 0)::BIGINT AS records
FROM (SELECT DISTINCT ON (run_id, source_id, kind, page_offset) * FROM ({_ROUTED_SQL}))
GROUP BY ROLLUP (kind, source_id, page_offset)
"""
