"""Customer purchase jobs over the flat purchase export (``purchases``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankfeeds.functions.dates import parse_day_first
from bankfeeds.operators.statements import nest_rows
from bankfeeds.runtime import load_table, work_path
from bankfeeds.schemas import PURCHASE_DOCUMENT
from bankfeeds.sources.documents import read_documents, write_documents

PURCHASE_FIELDS = ["category", "item", "quantity", "price_per_unit", "total_spent",
                   "payment_method", "location", "transaction_date"]


def purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "purchases")


def purchase_documents(rows: DataFrame) -> DataFrame:
    """One document per customer with every purchase line in ``line_no`` order.

    A customer's document is a single value by definition, so one customer's
    lines are gathered in one task; everything else stays distributed.
    """
    return nest_rows(rows, ["customer_id"], "line_no", PURCHASE_FIELDS, "Transactions",
                     keep_order_field=False)


def customer_purchase_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase documents per customer, written as one JSON document each."""
    docs = purchase_documents(purchases(spark, tables_dir))
    out = work_path(spark, "customer_purchase_documents")
    write_documents(docs, out, "customer_id")
    return read_documents(spark, out, PURCHASE_DOCUMENT)


def write_documents_job(spark: SparkSession, tables_dir: str, per_key: bool = False) -> DataFrame:
    """Write the purchase documents (optionally one folder per customer) and read them back."""
    docs = purchase_documents(purchases(spark, tables_dir))
    out = work_path(spark, "write_documents")
    write_documents(docs, out, "customer_id", per_key)
    return read_documents(spark, out, PURCHASE_DOCUMENT).select("customer_id", "Transactions")


def customer_category_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, items and recorded spend per customer and category."""
    rows = purchases(spark, tables_dir).filter(F.col("customer_id").isNotNull())
    d = parse_day_first(F.col("transaction_date"))
    return rows.groupBy("customer_id", "category").agg(
        F.count(F.lit(1)).alias("n"), F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("total_spent").cast("decimal(38,6)").alias("spent"),
        F.min(d).alias("first_date"), F.max(d).alias("last_date"))


CUSTOMER_CATEGORY_SPEND_SQL = r"""
SELECT customer_id, category, count(*) AS n, sum(quantity)::BIGINT AS quantity,
  CAST(sum(total_spent) AS DECIMAL(38,6)) AS spent,
  min(d) AS first_date, max(d) AS last_date
FROM (SELECT *, coalesce(
    CASE WHEN regexp_matches(trim(transaction_date), '^\d{1,2}/\d{1,2}/\d{4}$')
         THEN try_strptime(trim(transaction_date), '%d/%m/%Y')::DATE END,
    CASE WHEN regexp_matches(trim(transaction_date), '^\d{4}-\d{1,2}-\d{1,2}$')
         THEN try_strptime(trim(transaction_date), '%Y-%m-%d')::DATE END) AS d
  FROM purchases WHERE customer_id IS NOT NULL)
GROUP BY customer_id, category
"""


def purchase_total_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase lines whose recorded total is off from quantity x price by > 0.02."""
    rows = purchases(spark, tables_dir).filter(
        F.col("quantity").isNotNull() & F.col("price_per_unit").isNotNull()
        & F.col("total_spent").isNotNull())
    expected = (F.col("quantity").cast("decimal(20,0)") * F.col("price_per_unit")).cast(
        "decimal(38,6)")
    out = rows.withColumn("expected", expected).withColumn(
        "difference", (F.col("total_spent") - F.col("expected")).cast("decimal(38,6)"))
    return (out.filter(F.abs("difference") > F.lit(0.02).cast("decimal(3,2)"))
            .select("line_no", "customer_id", "quantity", "price_per_unit", "total_spent",
                    "expected", "difference"))


PURCHASE_TOTAL_MISMATCH_SQL = """
SELECT line_no, customer_id, quantity, price_per_unit, total_spent,
  CAST(quantity * price_per_unit AS DECIMAL(38,6)) AS expected,
  CAST(total_spent - quantity * price_per_unit AS DECIMAL(38,6)) AS difference
FROM purchases
WHERE quantity IS NOT NULL AND price_per_unit IS NOT NULL AND total_spent IS NOT NULL
  AND abs(total_spent - quantity * price_per_unit) > 0.02
"""
