"""Statement and purchase jobs against their DuckDB statements."""

from __future__ import annotations

import duckdb
import pytest

from bankfeeds.plans import feeds, purchases, statements
from tests.conftest import assert_same, data_dir

TABLES = ["statement_lines", "statement_files", "api_responses", "institutions", "purchases"]

JOBS = [
    (statements.clean_amounts, statements.CLEAN_AMOUNTS_SQL),
    (statements.sign_amounts, statements.SIGN_AMOUNTS_SQL),
    (statements.normalize_dates, statements.NORMALIZE_DATES_SQL),
    (statements.merge_descriptions, statements.MERGE_DESCRIPTIONS_SQL),
    (statements.normalize_statement, statements.NORMALIZE_STATEMENT_SQL),
    (statements.assign_batches, statements.ASSIGN_BATCHES_SQL),
    (statements.batch_balances, statements.BATCH_BALANCES_SQL),
    (statements.assign_account_numbers, statements.ASSIGN_ACCOUNT_NUMBERS_SQL),
    (statements.cap_per_group, statements.CAP_PER_GROUP_SQL),
    (statements.statement_batch_transactions, statements.STATEMENT_BATCH_TRANSACTIONS_SQL),
    (statements.monthly_cashflow, statements.MONTHLY_CASHFLOW_SQL),
    (statements.running_balance_check, statements.RUNNING_BALANCE_CHECK_SQL),
    (statements.statement_quality_report, statements.STATEMENT_QUALITY_REPORT_SQL),
    (statements.statement_quarantine, statements.STATEMENT_QUARANTINE_SQL),
    (statements.statement_file_validation, statements.STATEMENT_FILE_VALIDATION_SQL),
    (feeds.select_sources, feeds.SELECT_SOURCES_SQL),
    (feeds.dedupe_responses, feeds.DEDUPE_RESPONSES_SQL),
    (feeds.route_responses, feeds.ROUTE_RESPONSES_SQL),
    (feeds.read_responses, feeds.READ_RESPONSES_SQL),
    (feeds.response_error_summary, feeds.RESPONSE_ERROR_SUMMARY_SQL),
    (feeds.response_quarantine, feeds.RESPONSE_QUARANTINE_SQL),
    (feeds.ingest_counts, feeds.INGEST_COUNTS_SQL),
    (purchases.customer_category_spend, purchases.CUSTOMER_CATEGORY_SPEND_SQL),
    (purchases.purchase_total_mismatch, purchases.PURCHASE_TOTAL_MISMATCH_SQL),
]


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_sql(spark, scale, job, sql):
    d = data_dir(scale)
    rel = duck(d).execute(sql)
    cols = [c[0] for c in rel.description]
    expected = [dict(zip(cols, r)) for r in rel.fetchall()]
    result = job(spark, d)
    assert result.columns == cols
    assert_same(result, expected, cols)
