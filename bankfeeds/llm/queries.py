"""The corpus operators applied to the tables of one folder.

Each job reads ``documents`` (or ``embeddings``) whole and returns one row per
document, mostly with digests of the texts an operator leaves or makes.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankfeeds.llm import (
    block_dedup, byte_bpe, embedding_dedup, exact_dedup, filter_audit, language_id, mixing, ngram_join, piece_bpe,
    suffix_dedup, token_counts, toxicity)
from bankfeeds.runtime import load_table

#: Source weights, repeating over the sources in order.
SOURCE_WEIGHTS = (5, 2, 1)
#: Label columns in the order in which the toxicity chain predicts them.
TOXICITY_CATEGORIES = ["low_quality", "toxic"]
TOXIC_FROM = 0.3
TOKEN_BUDGET = 1024


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of them, by id, is held out of the training."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = language_id.fit(docs.filter(~held_out))
    found = language_id.identify(docs, model)
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score", "accepted")


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which of the documents with the same text stays."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text")
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return exact_dedup.exact_duplicates(docs.withColumn("text_sha256", digest), columns=["doc_id", "text_sha256"]
                                        ).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from every document."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    mixed = mixing.mix_sources(docs, mixing.by_rank(SOURCE_WEIGHTS))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                        "copies", "source")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    docs, ranks = load_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken")
    decoded = byte_bpe.encode_and_decode(docs, ranks)
    return decoded.select("doc_id", F.expr("octet_length(tokens) div 4").alias("n_tokens"),
                          F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def toxicity_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "labels").select(
        "doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each document is toxic, with the probabilities of all categories."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text")
    chain = toxicity.fit_chain(docs, toxicity_labels(spark, tables_dir), TOXICITY_CATEGORIES)
    scored = toxicity.score(docs, chain, TOXICITY_CATEGORIES)
    return scored.select("doc_id", (F.col("toxic") >= TOXIC_FROM).alias("toxic"), F.col("toxic").alias("score"),
                         F.col("low_quality").alias("low_quality_score"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, and where to cut it for the token budget."""
    docs = load_table(spark, tables_dir, "documents")
    counted = token_counts.count_tokens(docs, tokenizer_file("byte_bpe_50k.json"), TOKEN_BUDGET)
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_BUDGET)


def passage_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without runs of 35 words that occur elsewhere."""
    left = block_dedup.remove_repeated_passages(load_table(spark, tables_dir, "documents"), width=35)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def byte_repeat_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur elsewhere."""
    left = suffix_dedup.remove_repeated_bytes(load_table(spark, tables_dir, "documents"), width=400)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and class of every embedding among those of its label with cosine 0.98 or more."""
    return embedding_dedup.near_duplicates(load_table(spark, tables_dir, "embeddings"), least=0.98)


def shingle_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of every document among those that share 85 % of their runs of four words."""
    return ngram_join.near_duplicates(load_table(spark, tables_dir, "documents"), n=4, percent=85)


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text decoded from them."""
    docs, model = load_table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model")
    decoded = piece_bpe.decode_documents(piece_bpe.encode_documents(docs, model), model)
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(listed, 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five quality filters remove from every source, in each order, and the good documents lost."""
    faults = filter_audit.document_faults(load_table(spark, tables_dir, "documents"))
    labels = load_table(spark, tables_dir, "labels").groupBy(F.col("doc_id").alias("id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    counts = filter_audit.survivors(faults.join(labels, "id", "left"),
                                    ["short", "repetitive", "capitalised", "symbolic", "copy"], ["good", "toxic"])
    return filter_audit.interactions(counts, "ABCDE", {"good": "good_lost", "toxic": "toxic_lost"})
