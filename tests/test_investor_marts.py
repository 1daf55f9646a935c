"""Test that the profile and city marts share one transaction scan when published together."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter

from cotista.jobs import queries as jobs
from cotista.plans.publish import publish_tables
from cotista.plans.tables import Tables
from tests.support import (
    CUSTOMER,
    PRODUCT,
    make_transaction,
    collect_sorted_rows,
    write_raw_tables,
)

PROFILES = "gold_investor_profile_fund_type"
CITIES = "gold_city_investment"

# Synthetic products, customers and transactions.
PRODUCTS = [
    PRODUCT,
    {**PRODUCT, "fund_key": "RF2"},
    {**PRODUCT, "fund_key": "AC", "fund_type": "Acoes"},
    {**PRODUCT, "fund_key": "UNTYPED", "fund_type": None},
    {**PRODUCT, "fund_key": None},
]
CUSTOMERS = [
    CUSTOMER,
    {**CUSTOMER, "customer_id": 2},
    {**CUSTOMER, "customer_id": 3, "investor_profile": None},
    {**CUSTOMER, "customer_id": 4, "city": None},
    {**CUSTOMER, "customer_id": 5},
    {**CUSTOMER, "customer_id": None},
]
HOLDINGS = [
    *((1, fund) for fund in ("RF", "RF", "RF2", "AC", "UNTYPED", "UNKNOWN", None)),
    (2, "UNKNOWN"),
    *((customer, "RF") for customer in (3, 4, 99, None)),
]
TRANSACTIONS = [
    make_transaction(1, customer_id=customer, fund_key=fund)
    for customer, fund in HOLDINGS
] + [
    make_transaction(2, amount="3", transaction_type="Resgate"),
    make_transaction(3, amount=None, transaction_type=None),
]
EDGE_CASE_TABLES = {
    "internal_funds": PRODUCTS,
    "internal_customers": CUSTOMERS,
    "internal_transactions": TRANSACTIONS,
}
VARIANTS = {
    "null labels and keys": {},
    "repeated products": {
        "internal_funds": [*PRODUCTS, PRODUCT, {**PRODUCT, "fund_type": "ETF"}]
    },
    "repeated customers": {
        "internal_customers": [*CUSTOMERS * 2, {**CUSTOMER, "city": "Olinda"}]
    },
    "no products": {"internal_funds": []},
    "no movements": {"internal_transactions": []},
}


def test_full_refresh_joins_transactions_to_customers_once(
    spark, lake, tmp_path, monkeypatch
):
    write_inputs = []
    original_init = DataFrameWriter.__init__

    def spy_init(writer, df):
        write_inputs.append(" ".join(df.inputFiles()))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", spy_init)
    jobs.full_refresh(
        spark, write_raw_tables(spark, tmp_path / "raw", **EDGE_CASE_TABLES), lake.path
    )

    metric_columns = "investor_count", "transaction_count", "net_flow_amount"
    assert collect_sorted_rows(lake.gold.read(CITIES), "city", *metric_columns) == [
        ("Recife", 3, 10, 77)
    ]
    assert collect_sorted_rows(
        lake.gold.read(PROFILES), "fund_type", *metric_columns
    ) == [
        ("Acoes", 1, 1, 10),
        ("Renda Fixa", 2, 6, 37),
    ]
    assert (
        sum(
            "/fact_transactions/" in paths and "/dim_customer/" in paths
            for paths in write_inputs
        )
        == 1
    )


@pytest.mark.parametrize("variant", VARIANTS)
def test_marts_published_together_match_marts_built_separately(
    spark, lake, tmp_path, variant
):
    raw_dir = write_raw_tables(
        spark, tmp_path / "raw", **EDGE_CASE_TABLES | VARIANTS[variant]
    )
    published = publish_tables(lake, [PROFILES, CITIES], raw_dir)
    for table in (PROFILES, CITIES):
        assert collect_sorted_rows(published[table]) == collect_sorted_rows(
            Tables(spark, raw_dir)[table]
        )
