"""Classify a security's instrument type from its description and terms.

Naive Bayes is fitted from integer counts in one pass, so the result is independent of
partitioning. Feature hashing keeps the model size fixed regardless of vocabulary size.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_union,
    coalesce,
    col,
    concat_ws,
    datediff,
    get,
    lit,
    log10,
    log2,
    regexp_extract_all,
)

from tieout.functions.text import fold_name
from tieout.ledgers import Ledgers
from tieout.rules import DEFAULT_RULES

NUM_HASH_FEATURES = 2**14
SMOOTHING = 0.01
HOLDOUT_MODULUS = 5


def tokenize_security() -> Column:
    """Return the description's words plus tokens for its first word, price bin and term bin."""
    words = regexp_extract_all(
        coalesce(fold_name("description"), lit("")), lit("([A-Z]+)")
    )
    price_bin = F.round(log10("unit_price") * 4)
    term_bin = F.round(log2(datediff("maturity_date", "issue_date")) * 2)
    derived_tokens = array(
        concat_ws(":", lit("first"), get(words, 0)),
        concat_ws(":", lit("price"), price_bin.cast("string")),
        concat_ws(":", lit("term"), term_bin.cast("string")),
    )
    return array_union(words, derived_tokens)


def fit_type_model(training: DataFrame) -> PipelineModel:
    """Fit a classifier of ``known_type`` from ``tokens``.

    The returned model adds ``predicted_type`` and ``probability`` columns.
    """
    indexer, hasher, classifier = (
        Pipeline(
            stages=[
                StringIndexer(inputCol="known_type", outputCol="label"),
                HashingTF(
                    inputCol="tokens",
                    outputCol="features",
                    numFeatures=NUM_HASH_FEATURES,
                ),
                NaiveBayes(smoothing=SMOOTHING),
            ]
        )
        .fit(training)
        .stages
    )
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_type", labels=indexer.labels
    )
    return PipelineModel([hasher, classifier, label_decoder])


def classify_instrument_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each security's type, for imputing missing types and flagging suspect ones.

    Security ids divisible by ``HOLDOUT_MODULUS`` are ``held_out`` of training to measure accuracy.
    """
    securities = Ledgers.open(spark, data_dir, DEFAULT_RULES).master.select(
        "security_id",
        col("instrument_type").alias("known_type"),
        (col("security_id") % HOLDOUT_MODULUS == 0).alias("held_out"),
        tokenize_security().alias("tokens"),
    )
    training = securities.filter("known_type IS NOT NULL AND NOT held_out")
    if training.isEmpty():
        predictions = securities.selectExpr(
            "*", "string(NULL) AS predicted_type", "0D AS confidence"
        )
    else:
        scored = fit_type_model(training).transform(securities)
        predictions = scored.withColumn(
            "confidence", array_max(vector_to_array("probability"))
        )
    return predictions.select(
        "security_id", "known_type", "held_out", "predicted_type", "confidence"
    )
