"""Forecast each public fund's net flow for the next month, as a fraction of its net worth.

Flows are autocorrelated, so they are predicted by a linear regression on the fund's recent flow
rates and its latest return.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cotista.functions.dates import month_index
from cotista.operators.series import previous_month_value

# Rates are asinh-transformed, which is linear up to about this scale and logarithmic beyond it.
# Outliers (launches, mergers, erroneous prices) therefore contribute without dominating the fit.
_FLOW_RATE_SCALE = 0.02
_NUM_FEATURES = 4


def build_flow_features(fund_fact: DataFrame) -> DataFrame:
    """Build point-in-time features for the month following each fund month.

    ``history`` is the feature array. ``flow_rate`` is the target observed in ``month_start``; it is
    null if the fund hasn't reported that month or had no positive opening net worth.
    """
    fund_window = Window.partitionBy("fund_cnpj").orderBy("month_no")
    opening_worth = previous_month_value("net_worth", "fund_cnpj").cast("double")
    fund_months = fund_fact.withColumns(
        {
            "month_no": month_index("month_start"),
            "rate": F.when(
                opening_worth > 0,
                F.col("monthly_net_flow").cast("double") / opening_worth,
            ),
        }
    )
    scaled_rate = _asinh_transform(F.col("rate"))
    feature_exprs = [
        scaled_rate,
        F.avg(scaled_rate).over(fund_window.rangeBetween(-1, -1)),
        F.avg(scaled_rate).over(fund_window.rangeBetween(-11, 0)),
        _asinh_transform(F.col("monthly_return")),
    ]
    return fund_months.select(
        "fund_cnpj",
        F.add_months("month_start", 1).alias("month_start"),
        F.max("rate").over(fund_window.rangeBetween(1, 1)).alias("flow_rate"),
        F.array(*(F.coalesce(feature, F.lit(0.0)) for feature in feature_exprs)).alias(
            "history"
        ),
    )


def train_flow_model(features: DataFrame, cutoff_date: date, model_dir: str) -> None:
    """Train on months before ``cutoff_date`` and save to ``model_dir``, which must not exist."""
    examples = features.filter(
        (F.col("month_start") < cutoff_date) & F.col("flow_rate").isNotNull()
    )
    # Add an all-zero example so that a model can be fitted even if the training set is empty.
    zero_example = features.sparkSession.range(1).select(
        F.lit(0.0), F.lit([0.0] * _NUM_FEATURES)
    )
    label = _asinh_transform(F.col("flow_rate")).alias("label")
    training = examples.select(label, "history").union(zero_example)
    regression = LinearRegression(solver="normal", regParam=1e-6)
    regression.fit(training.withColumn("features", array_to_vector("history"))).save(
        model_dir
    )


def forecast_flows(features: DataFrame, model_dir: str) -> DataFrame:
    """Return each fund month's actual rate and ``predicted_flow_rate`` from a saved model."""
    model = LinearRegressionModel.load(model_dir)
    scored = model.transform(
        features.withColumn("features", array_to_vector("history"))
    )
    rate = F.sinh("prediction") * _FLOW_RATE_SCALE
    return scored.withColumn("predicted_flow_rate", rate).drop(
        "features", "history", "prediction"
    )


def evaluate_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return one row with the mean absolute error of the forecasts and of a zero baseline."""
    return forecasts.agg(
        F.count("flow_rate").alias("forecasts"),
        F.avg(F.abs(F.col("predicted_flow_rate") - F.col("flow_rate"))).alias(
            "mean_error"
        ),
        F.avg(F.abs("flow_rate")).alias("baseline_error"),
    )


def _asinh_transform(rate: Column) -> Column:
    return F.asinh(rate / _FLOW_RATE_SCALE)
