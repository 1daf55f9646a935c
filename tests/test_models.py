from __future__ import annotations

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from cotista.analytics import forecast, profiles, queries
from cotista.cross_check import prepend_ctes
from cotista.plans.tables import Tables
from cotista.runtime import materialize
from cotista.settings import INVESTOR_PROFILES
from tests.support import (
    CUSTOMER,
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    write_raw_tables,
)

OBSERVED_FLOW_RATES_SQL = """
    SELECT now.fund_cnpj, now.month_start, now.monthly_net_flow / before.net_worth AS flow_rate
    FROM fact_public_fund_monthly AS now
    JOIN fact_public_fund_monthly AS before
        ON before.fund_cnpj = now.fund_cnpj
        AND before.month_start = now.month_start - INTERVAL 1 MONTH
    WHERE before.net_worth > 0 AND now.month_start >= DATE '2026-01-01'
"""


@pytest.mark.parametrize("data", ["small_dir", "medium_dir"])
def test_profile_model_beats_majority_class_baseline_on_holdout(
    spark, request, lake, data
):
    raw_dir = request.getfixturevalue(data)
    customers = queries.investor_profile_model(spark, raw_dir, lake.path).collect()
    assert len(customers) == Tables(spark, raw_dir)["dim_customer"].count()
    assert {row.predicted_profile for row in customers} == set(INVESTOR_PROFILES)
    holdout = [row for row in customers if row.split == "test"]
    assert holdout == [
        row for row in customers if row.known_profile and row.customer_id % 5 == 0
    ]
    accuracy = sum(row.predicted_profile == row.known_profile for row in holdout) / len(
        holdout
    )
    baseline_accuracy = max(
        Counter(row.known_profile for row in holdout).values()
    ) / len(holdout)
    assert accuracy >= baseline_accuracy + 0.25
    metrics = lake.quality.read("investor_profile_scores").first()
    assert (metrics.accuracy, metrics.baseline_accuracy) == pytest.approx(
        (accuracy, baseline_accuracy)
    )


def test_holdout_labels_do_not_leak_into_predictions(spark, small_dir, tmp_path):
    tables = Tables(spark, small_dir)
    altered_label = F.when(F.col("customer_id") % 5 == 0, "Arrojado").otherwise(
        F.col("investor_profile")
    )
    predictions = []
    for customers_df in (
        tables["dim_customer"],
        tables["dim_customer"].withColumn("investor_profile", altered_label),
    ):
        features_df = profiles.build_customer_features(
            tables["fact_transactions"], customers_df, tables["dim_fund"]
        )
        model_dir = str(tmp_path / f"model{len(predictions)}")
        profiles.train_profile_model(features_df, model_dir)
        scored_df = profiles.predict_profiles(features_df, model_dir)
        predictions.append(
            collect_sorted_rows(scored_df, "customer_id", "predicted_profile")
        )
    assert predictions[0] == predictions[1]


def test_profile_model_trains_on_single_class(spark, tmp_path):
    customers = [
        CUSTOMER | {"investor_profile": "Arrojado"},
        {"customer_id": 2, "investor_profile": "?"},
    ]
    raw_dir = write_raw_tables(spark, tmp_path, internal_customers=customers)
    assert collect_sorted_rows(queries.investor_profile_model(spark, raw_dir)) == [
        (1, "train", "Arrojado", "Arrojado"),
        (2, "unlabelled", None, "Arrojado"),
    ]


@pytest.mark.parametrize("data", ["small_dir", "medium_dir"])
def test_flow_forecast_beats_zero_baseline(spark, request, lake, data):
    raw_dir = request.getfixturevalue(data)
    rows = queries.fund_flow_forecast(spark, raw_dir, lake.path).collect()
    mae = sum(abs(row.predicted_flow_rate - row.flow_rate) for row in rows) / len(rows)
    baseline_mae = sum(abs(row.flow_rate) for row in rows) / len(rows)
    assert mae <= 0.85 * baseline_mae
    metrics = lake.quality.read("fund_flow_scores").first()
    assert (metrics.mean_error, metrics.baseline_error) == pytest.approx(
        (mae, baseline_mae)
    )


@pytest.mark.parametrize("data", ["small_dir", "messy_dir"])
def test_every_observed_month_has_bounded_forecast(spark, request, data):
    raw_dir = request.getfixturevalue(data)
    forecasts_df = queries.fund_flow_forecast(spark, raw_dir)
    observed_df = forecasts_df.drop("predicted_flow_rate")
    assert_matches_sql(observed_df, prepend_ctes(OBSERVED_FLOW_RATES_SQL), raw_dir)
    assert all(abs(row.predicted_flow_rate) < 1 for row in forecasts_df.collect())


def test_forecast_has_no_leakage_from_target_month_or_later(spark, small_dir, tmp_path):
    fact_df = materialize(Tables(spark, small_dir)["fact_public_fund_monthly"])
    june = date(2026, 6, 1)
    results = []
    for history_df in (fact_df, fact_df.filter(F.col("month_start") < june)):
        features_df = forecast.build_flow_features(history_df)
        model_dir = str(tmp_path / f"model{len(results)}")
        forecast.train_flow_model(features_df, queries.FORECAST_START_DATE, model_dir)
        scored_df = forecast.forecast_flows(
            features_df.filter(F.col("month_start") == june), model_dir
        )
        results.append(scored_df.select("fund_cnpj", "predicted_flow_rate").collect())
    assert results[0]
    assert_same_rows(*results)
