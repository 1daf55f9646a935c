from __future__ import annotations

import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cotista.functions import aggregates, dates, formatting, names, parsing


def apply(spark, func, data_type: str, values) -> list:
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(func(F.col("value"))).collect()]


def assert_function_results(spark, func, data_type: str, cases: dict) -> None:
    assert dict(zip(cases, apply(spark, func, data_type, cases), strict=True)) == cases


def format_brazilian_number(value: float | Decimal) -> str:
    return f"{value:,.2f}".translate(str.maketrans(",.", ".,"))


def test_parse_date_accepts_only_valid_iso_dates(spark):
    invalid = [None, "", "2023-02-29", "0000-01-01"]
    invalid += ["2024-2-9", "2024", "2024-02-29\n", "29/02/2024"]
    valid = dict.fromkeys(["2024-02-29", "  2024-02-29 "], date(2024, 2, 29))
    assert_function_results(
        spark, parsing.parse_date, "string", valid | dict.fromkeys(invalid)
    )


def test_parse_day_first_date(spark):
    invalid = dict.fromkeys(["2024-02-01", "1/2/2024", "30/02/2024", None])
    valid = {" 01/02/2024": date(2024, 2, 1)}
    assert_function_results(
        spark, parsing.parse_day_first_date, "string", valid | invalid
    )


def test_parse_local_day_ignores_utc_offset(spark):
    cases = {"2024-01-31T23:30:00-03:00": date(2024, 1, 31), " 2024-01-31": None}
    assert_function_results(spark, parsing.parse_local_day, "string", cases)


def test_parse_number_accepts_comma_or_dot_decimal_separator(spark):
    invalid = dict.fromkeys(
        ["NaN", "inf", "12d", "1e3", "1.234,56", ".5", "5.", "", "9" * 400]
    )
    assert_function_results(
        spark,
        parsing.parse_number,
        "string",
        {"1,5": 1.5, " -2.5 ": -2.5, "+7": 7.0} | invalid,
    )


def test_parse_money_rounds_half_up_and_returns_null_on_overflow(spark):
    cases = {
        "2200.005": Decimal("2200.01"),
        "-0,005": Decimal("-0.01"),
        "0." + "4" * 60: Decimal("0.44"),
        "0" * 60 + "1": Decimal("1.00"),
        "999999999999999999.99": Decimal("999999999999999999.99"),
        "999999999999999999.995": None,
        "R$ 250,00": None,
    }
    assert_function_results(spark, parsing.parse_money, "string", cases)


def test_parse_count_accepts_only_integers_in_long_range(spark):
    cases = {"4": 4, "4.0": 4, " -4,00": -4, "7.5": None}
    cases |= {str(2**63 - 1): 2**63 - 1, str(2**63): None}
    assert_function_results(spark, parsing.parse_count, "string", cases)


def test_date_key_round_trip(spark):
    key_by_date = {
        date(1, 1, 1): 10101,
        date(2024, 2, 29): 20240229,
        date(9999, 12, 31): 99991231,
    }
    assert_function_results(spark, dates.date_key, "date", key_by_date)
    assert_function_results(
        spark,
        dates.date_from_key,
        "int",
        {key: day for day, key in key_by_date.items()},
    )


def test_format_brl(spark):
    cases = {
        Decimal("-1234567.89"): "R$ -1.234.567,89",
        Decimal("999999999999999999.99"): "R$ 999.999.999.999.999.999,99",
        None: "R$ 0,00",
    }
    assert_function_results(spark, formatting.format_brl, "decimal(20,2)", cases)


def test_format_brl_compact_selects_unit_before_rounding(spark):
    cases = {
        Decimal("999.99"): "R$ 999,99",
        Decimal("1000"): "R$ 1,00 mil",
        Decimal("999999"): "R$ 1.000,00 mil",
        Decimal("-1125000"): "R$ -1,12 mi",
        Decimal("2500000000"): "R$ 2,50 bi",
        Decimal("1234000000000000"): "R$ 1.234,00 tri",
        None: "R$ 0,00",
    }
    assert_function_results(
        spark, formatting.format_brl_compact, "decimal(20,2)", cases
    )


def test_format_pct(spark):
    cases = {12.345: "1234,50%", -1e-9: "-0,00%", 0.0: "0,00%", None: "0,00%"}
    assert_function_results(spark, formatting.format_pct, "double", cases)


def test_format_brl_rounds_doubles_by_exact_binary_value(spark):
    rng = random.Random(1)
    near_ties = [n / 1000 for n in range(-2005, 2005, 10)]
    values = near_ties + [rng.uniform(-1e9, 1e9) for _ in range(500)]
    assert apply(spark, formatting.format_brl, "double", values) == [
        f"R$ {format_brazilian_number(value)}" for value in values
    ]


def test_invalid_name_reason(spark):
    cases = {
        None: "no_name",
        "": "no_name",
        "\t\u00a0\u3000": "no_name",
        "ID-7\n": "name_is_id",
        " 12.345.678/0001-90 ": "name_is_id",
        "12.345.678/0001-90 FI": None,
        " Alfa ": None,
    }
    assert_function_results(
        spark,
        lambda name: names.invalid_name_reason(name, F.lit(" ID-7")),
        "string",
        cases,
    )


def test_aggregates_over_all_null_values(spark):
    df = spark.createDataFrame([(None, 1), (None, 2)], "value double, time int")
    value_col = F.col("value")
    result_df = df.agg(
        aggregates.money_sum(value_col.cast("decimal(20,2)")),
        aggregates.last_non_null("value", "time"),
        aggregates.compound_return(value_col),
        aggregates.sample_stddev(value_col),
    )
    assert tuple(result_df.first()) == (0, None, None, None)


def test_constant_series_has_zero_variance_across_partitions(spark):
    df = spark.range(1000, numPartitions=7).select(
        F.lit(0.1).alias("x"), F.col("id") * 1.0
    )
    x, y = (F.col(f"`{name}`") for name in df.columns)
    result_df = df.agg(
        aggregates.sample_stddev(x),
        aggregates.correlation(x, y),
        aggregates.regression_slope(y, x),
    )
    assert tuple(result_df.first()) == (0.0, None, None)


def test_compound_return_handles_losses_over_100_percent(spark):
    rates_df = spark.createDataFrame([(0.1,), (None,), (-1.5,)], "rate double")
    assert rates_df.agg(aggregates.compound_return(F.col("rate"))).first()[
        0
    ] == pytest.approx(-1.55)
