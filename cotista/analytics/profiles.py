"""Investor profile classification from customer transactions.

A customer's profile is reflected in the probability of choosing each fund type. This matches the
generative model of multinomial naive Bayes, which is fitted in a single pass over the customers.
"""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotista.settings import FUND_TYPES, INVESTOR_PROFILES

_HOLDOUT_MODULUS = 5


def build_customer_features(
    fact: DataFrame, customers: DataFrame, funds: DataFrame
) -> DataFrame:
    """Return each customer's ``known_profile``, ``split`` and ``choices`` (counts per fund type)."""
    count_exprs = [
        F.count_if(F.col("fund_type") == fund_type) for fund_type in FUND_TYPES
    ]
    fund_type_counts = (
        fact.join(funds.select("fund_key", "fund_type"), "fund_key")
        .groupBy("customer_id")
        .agg(F.array(*count_exprs).cast("array<double>").alias("choices"))
    )
    known_profile = F.when(
        F.col("investor_profile").isin(*INVESTOR_PROFILES), F.col("investor_profile")
    )
    split = (
        F.when(known_profile.isNull(), "unlabelled")
        .when(F.col("customer_id") % _HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )
    return customers.join(fund_type_counts, "customer_id", "left").select(
        "customer_id",
        split.alias("split"),
        known_profile.alias("known_profile"),
        F.coalesce("choices", F.lit([0.0] * len(FUND_TYPES))).alias("choices"),
    )


def train_profile_model(features: DataFrame, model_dir: str) -> None:
    """Train on the ``train`` split and save to ``model_dir``, which must not exist.

    Transaction counts are normalized per customer, so a distributor that accounts for much of the
    ledger has the same weight as any other customer.
    """
    label = F.array_position(F.lit(list(INVESTOR_PROFILES)), F.col("known_profile")) - 1
    total_count = F.greatest(
        sum(F.col("choices")[i] for i in range(len(FUND_TYPES))), F.lit(1)
    )
    proportions = F.transform("choices", lambda count: count / total_count).alias(
        "choices"
    )
    examples = features.filter(F.col("split") == "train").select(
        label.alias("label"), proportions
    )
    # Add one all-zero example per profile so that the model includes classes absent from the data.
    zero_examples = features.sparkSession.range(
        len(INVESTOR_PROFILES), numPartitions=1
    ).select("id", F.lit([0.0] * len(FUND_TYPES)))
    training = examples.union(zero_examples).withColumn(
        "features", array_to_vector("choices")
    )
    NaiveBayes(modelType="multinomial").fit(training).save(model_dir)


def predict_profiles(features: DataFrame, model_dir: str) -> DataFrame:
    """Return each customer's ``predicted_profile`` from a saved model."""
    model = NaiveBayesModel.load(model_dir)
    scored = model.transform(
        features.withColumn("features", array_to_vector("choices"))
    )
    predicted = F.lit(list(INVESTOR_PROFILES))[F.col("prediction").cast("int")]
    return scored.select(
        "customer_id", "split", "known_profile", predicted.alias("predicted_profile")
    )


def evaluate_holdout_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with model accuracy and the majority-class baseline on the ``test`` split."""
    is_correct = F.col("predicted_profile") == F.col("known_profile")
    return (
        predictions.filter(F.col("split") == "test")
        .groupBy("known_profile")
        .agg(F.count("*").alias("customers"), F.count_if(is_correct).alias("hits"))
        .agg(
            F.coalesce(F.sum("customers"), F.lit(0)).alias("test_customers"),
            (F.sum("hits") / F.sum("customers")).alias("accuracy"),
            (F.max("customers") / F.sum("customers")).alias("baseline_accuracy"),
        )
    )
