"""bankfeeds: bank-data ingestion and normalisation on Apache Spark.

The library turns uploaded bank statements, saved open-banking API responses
(Plaid and Tink) and flat purchase exports into clean, typed tables and nested
per-account documents.  Every operator is a plain function over Spark
DataFrames, so jobs compose with ``DataFrame.transform`` and run unchanged from
a laptop session to a large cluster.

Sub-packages
------------
``sources``    readers and writers: statement files, workbooks, API envelopes,
               CSV tables and JSON documents.
``functions``  column-level cleansing: amounts, dates, descriptions, account
               numbers, stand-in owners, IBAN checks.
``operators``  table-level building blocks: ordered batching, latest-state
               merges, page assembly, connected components.
``plans``      the named jobs, each a function of ``(spark, tables_dir)``.
``streaming``  Structured Streaming versions of the ingestion jobs.
"""

__version__ = "0.1.0"
