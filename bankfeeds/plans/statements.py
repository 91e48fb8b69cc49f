"""Statement jobs: cleansing, batching into accounts, checks and reports.

Uploaded statements arrive as raw text lines (``statement_lines``) with one
manifest row per file (``statement_files``).  These jobs clean amounts, dates
and descriptions, cut statements into 200-line batch accounts, and report on
statement quality.  SQL constants next to a job state the same result for
DuckDB over the same tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bankfeeds.functions.accounts import account_mask, account_number, pseudonym_columns
from bankfeeds.functions.amounts import CENTS, round_cents
from bankfeeds.functions.dates import month_start, parse_open_date
from bankfeeds.operators.ordering import value_before
from bankfeeds.operators.statements import (
    batch_accounts, batch_balances as summarize_batches, cap_lines, clean_lines, file_info,
    nest_rows, normalize_lines, number_batches, with_description, with_posted_date)
from bankfeeds.runtime import load_table, work_path
from bankfeeds.schemas import STATEMENT_COLUMNS

KEY = ["statement_id", "row_pos"]


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "statement_lines")


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "statement_files")


def _cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_lines(_lines(spark, tables_dir), _files(spark, tables_dir))


# Shared DuckDB building blocks for the SQL statements below.  Unicode
# whitespace is matched with RE2 classes; missing markers and the number
# pattern are the same as in ``bankfeeds.functions.amounts``.
_WS = r"[\s\x0B\x85\p{Z}]"
_STRIP = "regexp_replace({c}, '^" + _WS.replace("{", "{{").replace("}", "}}") + "+|" + _WS.replace("{", "{{").replace("}", "}}") + "+$', '', 'g')"
_MARKERS = "('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '<NA>', '#N/A')"
_NUM = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _sql_amount(col: str, has: str) -> str:
    s = _STRIP.format(c=col)
    nc = f"replace({s}, ',', '')"
    return (f"CASE WHEN NOT coalesce({has}, true) THEN 0::DECIMAL(28,6) "
            f"WHEN {col} IS NULL OR {col} IN {_MARKERS} THEN NULL "
            f"WHEN {s} = '' THEN 0::DECIMAL(28,6) "
            f"WHEN regexp_matches({nc}, '{_NUM}') THEN coalesce(TRY_CAST(TRY_CAST({nc} AS DOUBLE) AS DECIMAL(28,6)), 0) "
            f"ELSE 0::DECIMAL(28,6) END")


def _sql_invalid(col: str, has: str) -> str:
    s = _STRIP.format(c=col)
    nc = f"replace({s}, ',', '')"
    return (f"coalesce(coalesce({has}, true) AND NOT ({col} IS NULL OR {col} IN {_MARKERS}) "
            f"AND {s} <> '' AND NOT regexp_matches({nc}, '{_NUM}'), false)")


CLEANED_LINES_SQL = f"""
SELECT l.*,
  {_sql_amount('l.debit_amount', "list_contains(f.header, 'debit_amount')")} AS debit,
  {_sql_amount('l.credit_amount', "list_contains(f.header, 'credit_amount')")} AS credit,
  {_sql_amount('l.balance', "list_contains(f.header, 'balance')")} AS balance_clean,
  {_sql_invalid('l.debit_amount', "list_contains(f.header, 'debit_amount')")} AS debit_invalid,
  {_sql_invalid('l.credit_amount', "list_contains(f.header, 'credit_amount')")} AS credit_invalid,
  {_sql_invalid('l.balance', "list_contains(f.header, 'balance')")} AS balance_invalid,
  f.header AS header, f.file_name AS file_name
FROM statement_lines l LEFT JOIN statement_files f USING (statement_id)
"""


def clean_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact debit, credit and balance of every statement line, with parse flags."""
    return _cleaned(spark, tables_dir).select(
        *KEY, "debit", "credit", "balance", "debit_invalid", "credit_invalid", "balance_invalid")


CLEAN_AMOUNTS_SQL = f"""
SELECT statement_id, row_pos, debit, credit, balance_clean AS balance,
       debit_invalid, credit_invalid, balance_invalid
FROM ({CLEANED_LINES_SQL})
"""


def signed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned lines with their signed ``amount``."""
    return _cleaned(spark, tables_dir).withColumn("amount", round_cents(
        F.when(F.col("debit") > 0, -F.col("debit")).otherwise(F.abs("credit"))))


def sign_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One signed amount in cents per line: debits negative, credits positive."""
    return signed_lines(spark, tables_dir).select(*KEY, "amount")


_SQL_SIGNED = ("CAST(round_even(CASE WHEN debit > 0 THEN -debit ELSE abs(credit) END, 2) "
               "AS DECIMAL(25,2))")

SIGN_AMOUNTS_SQL = f"""
SELECT statement_id, row_pos, {_SQL_SIGNED} AS amount FROM ({CLEANED_LINES_SQL})
"""


def normalize_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar posting date of every line; unreadable text gives null."""
    return with_posted_date(_lines(spark, tables_dir)).select(*KEY, "posted_date")


def _sql_date(col: str) -> str:
    t = _STRIP.format(c=col)
    readings = [
        (r"^\d{4}-\d{1,2}-\d{1,2}$", "%Y-%m-%d"),
        (r"^\d{1,2}/\d{1,2}/\d{4}$", "%d/%m/%Y"),
        (r"^\d{1,2}/\d{1,2}/\d{4}$", "%m/%d/%Y"),
        (r"^\d{1,2}-\d{1,2}-\d{4}$", "%d-%m-%Y"),
        (r"^\d{1,2}-\d{1,2}-\d{4}$", "%m-%d-%Y"),
        (r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$", "iso"),
        (r"^\d{4}/\d{1,2}/\d{1,2}$", "%Y/%m/%d"),
        (r"^\d{8}$", "%Y%m%d"),
        (r"^\d{1,2} [A-Za-z]{3} \d{4}$", "%d %b %Y"),
        (r"^[A-Za-z]{3} \d{1,2}, \d{4}$", "%b %d, %Y"),
        (r"^\d{1,2}/\d{1,2}/\d{2}$", "%m/%d/%y"),
        (r"^\d{1,2}/\d{1,2}/\d{2}$", "%d/%m/%y"),
    ]
    parts = []
    for guard, fmt in readings:
        if fmt == "iso":
            parse = f"try_strptime(substr({t}, 1, 10), '%Y-%m-%d')::DATE"
        elif fmt.startswith("%d %b") or fmt.startswith("%b"):
            parse = (f"try_strptime(upper(substr({t}, 1, 1)) || lower(substr({t}, 2)), "
                     f"'{fmt}')::DATE")
            if fmt.startswith("%d %b"):
                parse = (f"try_strptime(regexp_replace({t}, '[A-Za-z]{{3}}', "
                         f"upper(substr(regexp_extract({t}, '[A-Za-z]{{3}}'), 1, 1)) || "
                         f"lower(substr(regexp_extract({t}, '[A-Za-z]{{3}}'), 2))), '{fmt}')::DATE")
        elif fmt.endswith("%y"):
            parse = f"try_strptime({t}, '{fmt}')::DATE"
        else:
            parse = f"try_strptime({t}, '{fmt}')::DATE"
        parts.append(f"CASE WHEN regexp_matches({t}, '{guard}') THEN {parse} END")
    return "coalesce(" + ", ".join(parts) + ")"


NORMALIZE_DATES_SQL = f"""
SELECT statement_id, row_pos, {_sql_date('posted_transactions_date')} AS posted_date
FROM statement_lines
"""


def statement_date_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posting dates read with the day or the month first, as the whole statement does."""
    return in_statement_order(_lines(spark, tables_dir)).select(*KEY, "posted_date", "date_order")


def in_statement_order(lines: DataFrame) -> DataFrame:
    """Lines with ``posted_date`` and ``date_order``, which is null where a statement doesn't settle it.

    A date such as 04/13/2024 can only be read one way and votes for it; the
    order with more votes decides how 03/04/2024 is read on all lines of the
    statement.  Votes are summed before they are shuffled, whatever a
    statement's size.
    """
    text = F.col("posted_transactions_date")
    read = with_posted_date(lines).withColumns({"_day": parse_open_date(text, True), "_month": parse_open_date(text, False)})
    vote = F.when(F.col("_month").isNull(), 1).otherwise(0) - F.when(F.col("_day").isNull(), 1).otherwise(0)
    votes = read.groupBy("statement_id").agg(F.sum(vote).alias("_votes"))
    order = F.when(F.col("_votes") > 0, "day_first").when(F.col("_votes") < 0, "month_first")
    settled = F.when(F.col("date_order") == "day_first", F.col("_day")).when(F.col("date_order") == "month_first", F.col("_month"))
    return (read.join(votes, "statement_id").withColumn("date_order", order)
            .withColumn("posted_date", F.coalesce(settled, "posted_date")).drop("_day", "_month", "_votes"))


def merge_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One description per line from its three parts, null-like parts dropped."""
    return with_description(_lines(spark, tables_dir)).select(*KEY, "description")


def _sql_part(col: str) -> str:
    return f"coalesce({_STRIP.format(c=col)}, '')"


_SQL_DESCRIPTION = (
    "array_to_string(list_filter([" + ", ".join(_sql_part(c) for c in
                                                ["description1", "description2", "description3"])
    + "], lambda x: x <> '' AND lower(x) NOT IN ('nan', 'none', 'null')), ': ')")

MERGE_DESCRIPTIONS_SQL = f"""
SELECT statement_id, row_pos, {_SQL_DESCRIPTION} AS description FROM statement_lines
"""


def normalize_statement(spark: SparkSession, tables_dir: str, currency: str = "USD") -> DataFrame:
    """Every line as a transaction: signed amount, date, description, balance."""
    return normalized(_lines(spark, tables_dir), _files(spark, tables_dir), currency)


def normalized(lines: DataFrame, files: DataFrame, currency: str = "USD") -> DataFrame:
    """Raw statement lines, from a table or from uploaded files, as transactions."""
    norm = normalize_lines(clean_lines(lines, files), currency)
    return norm.select(*KEY, F.col("posted_date").alias("date_transacted"),
                       F.col("posted_date").alias("date_posted"), "amount", "description",
                       "currency", "balance")


NORMALIZE_STATEMENT_SQL = f"""
SELECT statement_id, row_pos, {_sql_date('posted_transactions_date')} AS date_transacted,
       {_sql_date('posted_transactions_date')} AS date_posted, {_SQL_SIGNED} AS amount,
       {_SQL_DESCRIPTION} AS description, 'USD' AS currency, balance_clean AS balance
FROM ({CLEANED_LINES_SQL})
"""


def assign_batches(spark: SparkSession, tables_dir: str, size: int = 200) -> DataFrame:
    """Batch number and account id of every statement line."""
    lines = _lines(spark, tables_dir).select(*KEY)
    return number_batches(lines, size).select(*KEY, "batch_no", "user_id")


_SQL_BATCHED = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY statement_id ORDER BY row_pos) - 1 AS rnk,
         count(*) OVER (PARTITION BY statement_id) AS n_st
  FROM {src}),
st AS (
  SELECT statement_id, ceil(max(n_st) / {size})::BIGINT AS nb FROM ranked GROUP BY statement_id),
base AS (
  SELECT statement_id, coalesce(sum(nb) OVER (ORDER BY statement_id
         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS b FROM st)
SELECT ranked.*, (rnk // {size} + 1)::BIGINT AS batch_no, (b + rnk // {size} + 1)::BIGINT AS user_id,
       (rnk % {size})::BIGINT AS batch_pos
FROM ranked JOIN base USING (statement_id)
"""

ASSIGN_BATCHES_SQL = ("SELECT statement_id, row_pos, batch_no, user_id FROM ("
                      + _SQL_BATCHED.format(src="statement_lines", size=200) + ")")


def batch_balances(spark: SparkSession, tables_dir: str, size: int = 200) -> DataFrame:
    """Starting balance of every batch account: its last line's balance."""
    cleaned = _cleaned(spark, tables_dir).select(*KEY, "balance")
    return summarize_batches(number_batches(cleaned, size)).select(
        "user_id", "statement_id", "last_row_pos", "n_lines", "starting_balance")


BATCH_BALANCES_SQL = (
    "SELECT user_id, any_value(statement_id) AS statement_id, max(row_pos) AS last_row_pos, "
    "count(*) AS n_lines, CAST(round_even(arg_max_null(balance_clean, row_pos), 2) AS DECIMAL(25,2)) "
    "AS starting_balance FROM ("
    + _SQL_BATCHED.format(src=f"({CLEANED_LINES_SQL})", size=200) + ") GROUP BY user_id")


def assign_account_numbers(spark: SparkSession, tables_dir: str, size: int = 200) -> DataFrame:
    """Account number (zero-padded id) and four-digit mask of every batch account."""
    accounts = batch_accounts(_lines(spark, tables_dir).select(*KEY), size)
    number = account_number(F.col("user_id"))
    return accounts.select("user_id", number.alias("account_number"),
                           account_mask(number).alias("mask"))


ASSIGN_ACCOUNT_NUMBERS_SQL = """
SELECT DISTINCT user_id, lpad(user_id::VARCHAR, greatest(8, length(user_id::VARCHAR))::INTEGER, '0') AS account_number,
       right(lpad(user_id::VARCHAR, greatest(8, length(user_id::VARCHAR))::INTEGER, '0'), 4) AS mask
FROM (""" + ASSIGN_BATCHES_SQL + ")"


def attach_pseudonyms(spark: SparkSession, tables_dir: str, size: int = 200,
                      seed: int = 42) -> DataFrame:
    """A reproducible stand-in owner for every batch account."""
    accounts = batch_accounts(_lines(spark, tables_dir).select(*KEY), size)
    fields = pseudonym_columns(F.col("user_id"), seed)
    return accounts.select("user_id", *[c.alias(n) for n, c in fields.items()])


def nest_by_key(spark: SparkSession, tables_dir: str, size: int = 200,
                into: str = "Transactions") -> DataFrame:
    """Statement lines regrouped into one ordered array per batch account."""
    batched = number_batches(_lines(spark, tables_dir), size)
    return nest_rows(batched, ["user_id", "statement_id"], "row_pos", STATEMENT_COLUMNS, into)


def cap_per_group(spark: SparkSession, tables_dir: str, n: int = 200) -> DataFrame:
    """The first ``n`` lines of every statement, unchanged."""
    return cap_lines(_lines(spark, tables_dir), n)


CAP_PER_GROUP_SQL = """
SELECT statement_id, row_pos, posted_transactions_date, description1, description2, description3,
       debit_amount, credit_amount, balance
FROM statement_lines
QUALIFY row_number() OVER (PARTITION BY statement_id ORDER BY row_pos) <= 200
"""


def batch_transactions(lines: DataFrame, files: DataFrame, size: int = 200,
                       currency: str = "USD", id_offset: int = 0) -> DataFrame:
    """The statement job's flat output over lines of supported files.

    Each cleaned transaction with its batch account, account number, 0-based
    position in the batch and the batch's starting balance (its last line's
    balance).  Lines past the first ``size`` of a batch cannot occur, since a
    batch holds at most ``size`` lines.  ``id_offset`` shifts account ids, for
    statements processed after others that already hold the lower ids.
    """
    supported = file_info(files).filter("supported").select("statement_id")
    kept = lines.join(supported, "statement_id", "left_semi")
    norm = normalize_lines(clean_lines(kept, files), currency)
    batched = (number_batches(norm, size).filter(F.col("batch_pos") < size)
               .withColumn("user_id", F.col("user_id") + F.lit(id_offset)))
    per_batch = Window.partitionBy("user_id")
    number = account_number(F.col("user_id"))
    return batched.select(
        *KEY, "user_id", F.col("batch_pos").alias("pos"), number.alias("account_number"),
        round_cents(F.max_by("balance", "row_pos").over(per_batch)).alias("starting_balance"),
        F.col("posted_date").alias("date_transacted"), F.col("posted_date").alias("date_posted"),
        "amount", "description", "currency")


def statement_batch_transactions(spark: SparkSession, tables_dir: str, size: int = 200,
                                 currency: str = "USD") -> DataFrame:
    """Flat view of the statement job over CSV and workbook uploads."""
    return batch_transactions(_lines(spark, tables_dir), _files(spark, tables_dir), size, currency)


STATEMENT_BATCH_TRANSACTIONS_SQL = (
    "SELECT statement_id, row_pos, user_id, batch_pos AS pos, "
    "lpad(user_id::VARCHAR, greatest(8, length(user_id::VARCHAR))::INTEGER, '0') AS account_number, "
    "CAST(round_even(arg_max_null(balance_clean, row_pos) OVER (PARTITION BY user_id), 2) AS DECIMAL(25,2)) "
    "AS starting_balance, "
    f"{_sql_date('posted_transactions_date')} AS date_transacted, "
    f"{_sql_date('posted_transactions_date')} AS date_posted, {_SQL_SIGNED} AS amount, "
    f"{_SQL_DESCRIPTION} AS description, 'USD' AS currency FROM ("
    + _SQL_BATCHED.format(
        src=f"(SELECT * FROM ({CLEANED_LINES_SQL}) WHERE suffix(file_name, '.csv') OR suffix(file_name, '.xlsx'))",
        size=200) + ")")


def monthly_cashflow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money in, money out, net and line count per batch account and month."""
    tx = statement_batch_transactions(spark, tables_dir).filter(
        F.col("date_posted").isNotNull() & F.col("amount").isNotNull())
    a = F.col("amount")
    zero = F.lit(0).cast("decimal(38,2)")
    return (tx.groupBy("user_id", month_start(F.col("date_posted")).alias("month"))
            .agg(F.coalesce(F.sum(F.when(a > 0, a)), zero).cast("decimal(38,2)").alias("inflow"),
                 F.coalesce(F.sum(F.when(a < 0, a)), zero).cast("decimal(38,2)").alias("outflow"),
                 F.count(F.lit(1)).alias("n"))
            .withColumn("net", (F.col("inflow") + F.col("outflow")).cast("decimal(38,2)"))
            .select("user_id", "month", "inflow", "outflow", "net", "n"))


MONTHLY_CASHFLOW_SQL = f"""
SELECT user_id, date_trunc('month', date_posted)::DATE AS month,
  CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS DECIMAL(38,2)) AS inflow,
  CAST(coalesce(sum(amount) FILTER (WHERE amount < 0), 0) AS DECIMAL(38,2)) AS outflow,
  CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0) + coalesce(sum(amount) FILTER (WHERE amount < 0), 0) AS DECIMAL(38,2)) AS net,
  count(*) AS n
FROM ({STATEMENT_BATCH_TRANSACTIONS_SQL}) WHERE date_posted IS NOT NULL AND amount IS NOT NULL
GROUP BY 1, 2
"""


def running_balance_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose balance is not the previous balance plus the line's amount."""
    files = _files(spark, tables_dir)
    with_balance = file_info(files).filter("has_balance").select("statement_id")
    lines = _lines(spark, tables_dir).join(with_balance, "statement_id", "left_semi")
    norm = normalize_lines(clean_lines(lines, files))
    rounded = norm.select(*KEY, "amount", round_cents(F.col("balance")).alias("balance"))
    prev = value_before(rounded, ["statement_id"], "row_pos", "balance", "prev_balance", "last")
    expected = F.col("prev_balance") + F.col("amount")
    return (prev.filter(F.col("balance").isNotNull() & F.col("amount").isNotNull()
                        & F.col("prev_balance").isNotNull() & (F.col("balance") != expected))
            .select(*KEY, F.col("prev_balance").cast(CENTS), F.col("amount"), F.col("balance"),
                    (F.col("balance") - expected).cast("decimal(26,2)").alias("difference")))


RUNNING_BALANCE_CHECK_SQL = f"""
WITH c AS (
  SELECT statement_id, row_pos, {_SQL_SIGNED} AS amount,
         CAST(round_even(balance_clean, 2) AS DECIMAL(25,2)) AS bal
  FROM ({CLEANED_LINES_SQL}) WHERE list_contains(header, 'balance')),
p AS (
  SELECT *, last_value(bal IGNORE NULLS) OVER (PARTITION BY statement_id ORDER BY row_pos
         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_balance FROM c)
SELECT statement_id, row_pos, prev_balance, amount, bal AS balance,
       CAST(bal - (prev_balance + amount) AS DECIMAL(26,2)) AS difference
FROM p WHERE bal IS NOT NULL AND amount IS NOT NULL AND prev_balance IS NOT NULL
  AND bal <> prev_balance + amount
"""


def _line_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_posted_date(_cleaned(spark, tables_dir))


def statement_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per statement: lines, unreadable dates, bad amounts, null balances, order."""
    checks = _line_checks(spark, tables_dir).select(
        *KEY, "posted_date", "balance",
        (F.col("debit_invalid") | F.col("credit_invalid") | F.col("balance_invalid")).alias("bad"))
    ordered = value_before(checks, ["statement_id"], "row_pos", "posted_date", "_latest_before", "max")
    d = F.col("posted_date")
    return (ordered.groupBy("statement_id")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.count_if(d.isNull()).alias("no_date"),
                 F.count_if(F.col("bad")).alias("bad_amount"),
                 F.count_if(F.col("balance").isNull()).alias("null_balance"),
                 F.min(d).alias("first_date"), F.max(d).alias("last_date"),
                 F.count_if(d < F.col("_latest_before")).alias("out_of_order")))


STATEMENT_QUALITY_REPORT_SQL = f"""
WITH c AS (
  SELECT statement_id, row_pos, {_sql_date('posted_transactions_date')} AS d, balance_clean,
         debit_invalid OR credit_invalid OR balance_invalid AS bad
  FROM ({CLEANED_LINES_SQL})),
o AS (
  SELECT *, max(d) OVER (PARTITION BY statement_id ORDER BY row_pos
         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max FROM c)
SELECT statement_id, count(*) AS n_lines, count(*) FILTER (WHERE d IS NULL) AS no_date,
       count(*) FILTER (WHERE bad) AS bad_amount,
       count(*) FILTER (WHERE balance_clean IS NULL) AS null_balance,
       min(d) AS first_date, max(d) AS last_date,
       count(*) FILTER (WHERE d < prev_max) AS out_of_order
FROM o GROUP BY statement_id
"""


def quarantine_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Statement lines with at least one problem, raw values and reasons."""
    checks = with_posted_date(clean_lines(lines, files))
    reasons = F.filter(F.array(
        F.when(F.col("debit_invalid") | F.col("credit_invalid") | F.col("balance_invalid"),
               F.lit("bad_amount")),
        F.when(F.col("posted_date").isNull(), F.lit("no_date")),
        F.when(F.col("debit").isNull() & F.col("credit").isNull(), F.lit("no_amount"))),
        lambda r: r.isNotNull())
    return (checks.withColumn("reasons", reasons).filter(F.size("reasons") > 0)
            .withColumnRenamed("balance", "balance_clean")
            .withColumnRenamed("balance_text", "balance")
            .select(*KEY, *STATEMENT_COLUMNS, "reasons"))


def statement_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set aside unreadable lines; writes them, raw values included, to a table."""
    out = work_path(spark, "statement_quarantine")
    quarantine_lines(_lines(spark, tables_dir), _files(spark, tables_dir)).write.parquet(out)
    return spark.read.parquet(out).select(*KEY, "reasons")


STATEMENT_QUARANTINE_SQL = f"""
SELECT statement_id, row_pos, reasons FROM (
  SELECT statement_id, row_pos, list_filter([
    CASE WHEN debit_invalid OR credit_invalid OR balance_invalid THEN 'bad_amount' END,
    CASE WHEN {_sql_date('posted_transactions_date')} IS NULL THEN 'no_date' END,
    CASE WHEN debit IS NULL AND credit IS NULL THEN 'no_amount' END], lambda x: x IS NOT NULL) AS reasons
  FROM ({CLEANED_LINES_SQL})) WHERE len(reasons) > 0
"""


def statement_file_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check each uploaded file: supported type, missing columns, lines present."""
    files = _files(spark, tables_dir)
    counts = _lines(spark, tables_dir).groupBy("statement_id").agg(
        F.count(F.lit(1)).alias("n_lines"))
    expected = F.array(*[F.lit(c) for c in STATEMENT_COLUMNS])
    missing = F.filter(expected, lambda c: ~F.array_contains(F.col("header"), c))
    n = F.coalesce(F.col("n_lines"), F.lit(0)).cast("bigint")
    supported = F.col("file_name").endswith(".csv") | F.col("file_name").endswith(".xlsx")
    return (files.join(counts, "statement_id", "left")
            .select("statement_id", "file_name", supported.alias("supported"),
                    missing.alias("missing_columns"), n.alias("n_lines"))
            .withColumn("status", F.when(~F.col("supported"), "rejected")
                        .when(F.col("n_lines") == 0, "empty").otherwise("accepted")))


STATEMENT_FILE_VALIDATION_SQL = """
SELECT f.statement_id, f.file_name,
  suffix(f.file_name, '.csv') OR suffix(f.file_name, '.xlsx') AS supported,
  list_filter(['posted_transactions_date', 'description1', 'description2', 'description3',
    'debit_amount', 'credit_amount', 'balance'], lambda c: NOT list_contains(f.header, c)) AS missing_columns,
  coalesce(n.n, 0) AS n_lines,
  CASE WHEN NOT (suffix(f.file_name, '.csv') OR suffix(f.file_name, '.xlsx')) THEN 'rejected'
       WHEN coalesce(n.n, 0) = 0 THEN 'empty' ELSE 'accepted' END AS status
FROM statement_files f LEFT JOIN (SELECT statement_id, count(*) AS n FROM statement_lines GROUP BY 1) n
USING (statement_id)
"""
