"""Learned jobs: top-level category prediction for Plaid transactions."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    HashingTF, IDF, IndexToString, RegexTokenizer, StringIndexer, StringIndexerModel)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankfeeds.plans.current import current_transactions
from bankfeeds.runtime import cut_lineage


def category_features(tx: DataFrame) -> DataFrame:
    """Model text: name and merchant words plus amount-sign and channel tokens.

    Category and transaction id are never part of the features.
    """
    sign = F.when(F.col("amount") > 0, "zzsignout").when(F.col("amount") < 0, "zzsignin").otherwise(
        "zzsignzero")
    channel = F.concat(F.lit("zzchannel"), F.coalesce(F.col("payment_channel"), F.lit("none")))
    text = F.concat_ws(" ", F.coalesce("name", F.lit("")), F.coalesce("merchant_name", F.lit("")),
                       sign, channel)
    return tx.withColumn("text", F.lower(text))


def category_pipeline(smoothing: float = 0.5) -> Pipeline:
    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}]+",
                       minTokenLength=2),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=1 << 18),
        IDF(inputCol="tf", outputCol="features"),
        StringIndexer(inputCol="label", outputCol="label_idx"),
        NaiveBayes(featuresCol="features", labelCol="label_idx", smoothing=smoothing,
                   modelType="multinomial"),
    ])


def transaction_category_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on labelled transactions, predict held-out ones (ids ending in a digit)."""
    tx = current_transactions(spark, tables_dir)
    labelled = (tx.filter(F.coalesce(F.col("category"), F.lit("")) != "")
                .withColumn("label", F.substring_index("category", "|", 1)))
    # Fitting passes over the data once per stage; materialise it once.
    data = cut_lineage(category_features(labelled).select(
        "institution_id", "transaction_id", "label", "text"))
    held = F.col("transaction_id").rlike(r"[0-9]$")
    model = category_pipeline().fit(data.filter(~held))
    labels = model.stages[3].labels
    # Only training needs label numbers; held-out rows may have labels never seen there.
    scoring = PipelineModel([stage for stage in model.stages if not isinstance(stage, StringIndexerModel)])
    scored = scoring.transform(data.filter(held))
    decode = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels)
    return decode.transform(scored).select(
        "institution_id", "transaction_id", "predicted",
        F.array_max(vector_to_array("probability")).alias("score"))
