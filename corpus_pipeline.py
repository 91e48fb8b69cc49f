"""From raw documents to token ids of a training corpus, in five stages.

Each stage is a function of (spark, docs, tables_dir) that works on all
documents its predecessor kept.  ``run`` writes every stage's result as Parquet
in the shared folder and reads it back, so a lost executor costs one stage at
most.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankfeeds.llm import byte_bpe, exact_dedup, mixing, ngram_join, queries, tables, toxicity
from bankfeeds.runtime import load_table


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that a classifier trained on the labelled ones finds toxic."""
    labelled = load_table(spark, tables_dir, "documents")
    chain = toxicity.fit_chain(labelled, queries.toxicity_labels(spark, tables_dir), queries.TOXICITY_CATEGORIES)
    return toxicity.drop_toxic(docs, chain, queries.TOXICITY_CATEGORIES, threshold=queries.TOXIC_FROM)


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each distinct text."""
    return exact_dedup.drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its runs of five words."""
    return ngram_join.drop_near_duplicates(docs, n=5, percent=80)


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents so that sources share the corpus by weight; some are taken more than once."""
    return mixing.take_mix(docs, mixing.by_rank(queries.SOURCE_WEIGHTS))


def tokenized(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, as little-endian 32-bit integers, and the text decoded from them."""
    ranks = queries.tokenizer_file("byte_bpe_50k.tiktoken")
    decoded = byte_bpe.encode_and_decode(docs, ranks)
    return decoded.withColumn("n_tokens", F.expr("octet_length(tokens) div 4"))


STAGES = [
    ("toxicity", without_toxic),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("source mix", mixed),
    ("token ids", tokenized),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = load_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = tables.save(stage(spark, docs, tables_dir))
    return docs
