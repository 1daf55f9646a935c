"""Customer positions, flows and suitability analytics."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cotista.functions.aggregates import money_sum
from cotista.functions.dates import date_from_key, month_start, year_from_key
from cotista.operators.columns import union_by_name
from cotista.operators.dedupe import keep_latest_row
from cotista.operators.flows import aggregate_flows, roll_up_flows
from cotista.operators.joins import as_of_join, lookup_join
from cotista.runtime import get_core_count, materialize
from cotista.schemas import MONEY
from cotista.settings import RISK_BUCKETS, SUBSCRIPTION

# Default suitability policy: the risk buckets allowed for each investor profile.
ALLOWED_RISK_BUCKETS = {
    "Conservador": RISK_BUCKETS[:1],
    "Moderado": RISK_BUCKETS[:3],
    "Arrojado": RISK_BUCKETS,
}

# The bit that each cube dimension sets in the ``rolled_up`` grouping id when it is aggregated over.
CUBE_DIMENSION_BITS = {"year": 8, "fund_type": 4, "investor_profile": 2, "channel": 1}
# Target number of customer totals per task. Each expands to up to 8 cube cells in memory.
_CUBE_ROWS_PER_TASK = 100_000


def customer_positions(fact: DataFrame) -> DataFrame:
    """Compute monthly net flow per customer and product, with per-product and overall running totals.

    Transactions are pre-aggregated, so even the most active customer's window partition has at most
    products x months rows.
    """
    month = month_start(date_from_key(F.col("date_key"))).alias("month_start")
    monthly_flows = (
        fact.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "fund_key", month)
        .agg(money_sum("net_flow_amount").alias("net_flow_amount"))
    )
    customer_window = Window.partitionBy("customer_id").orderBy("month_start")
    product_window = Window.partitionBy("customer_id", "fund_key").orderBy(
        "month_start"
    )
    total = F.sum("net_flow_amount")
    # Apply the coarser window first so that both windows share one shuffle by customer.
    with_customer_total = monthly_flows.withColumn(
        "customer_net_invested", total.over(customer_window).cast(MONEY)
    )
    return with_customer_total.select(
        *monthly_flows.columns,
        total.over(product_window).cast(MONEY).alias("net_invested"),
        "customer_net_invested",
    )


def flow_cube(
    fact: DataFrame, customers: DataFrame, accounts: DataFrame, funds: DataFrame
) -> DataFrame:
    """Compute flows and exact investor counts for all 16 grouping sets of :data:`CUBE_DIMENSION_BITS`.

    A plain ``cube`` with a distinct count would shuffle every customer's totals 16 times. Flows are
    additive, so they are rolled up from the finest grain. Distinct counts are not, but each
    investor has exactly one profile: investors are deduplicated for 8 grouping sets within their
    customer partition, and the counts are then summed across profiles. Spark would size those
    partitions from the data before it is exploded, so the partition count is set explicitly.
    """
    with_fund_type = fact.join(
        funds.select("fund_key", "fund_type"), "fund_key", "left"
    )
    year = year_from_key(F.col("date_key")).alias("year")
    totals = materialize(
        aggregate_flows(with_fund_type, "customer_id", "account_id", year, "fund_type")
    )
    enriched = lookup_join(
        totals,
        {
            "account_id": accounts.select("account_id", "channel"),
            "customer_id": customers.select("customer_id", "investor_profile"),
        },
    ).withColumn("rolled_up", F.lit(0))
    cube_keys = ["rolled_up", *CUBE_DIMENSION_BITS]

    flows = _expand_grouping_sets(
        roll_up_flows(enriched, *cube_keys), list(CUBE_DIMENSION_BITS)
    )
    activity = enriched.filter(F.col("customer_id").isNotNull()).select(
        "customer_id", *cube_keys
    )
    num_partitions = max(
        get_core_count(fact.sparkSession),
        math.ceil(totals.count() / _CUBE_ROWS_PER_TASK),
    )
    by_customer = activity.distinct().repartition(num_partitions, "customer_id")
    investor_counts = (
        _expand_grouping_sets(by_customer, ["year", "fund_type", "channel"])
        .distinct()
        .groupBy(*cube_keys)
        .agg(F.count("*").alias("investors"))
    )
    cells = union_by_name(
        [flows, _expand_grouping_sets(investor_counts, ["investor_profile"])]
    )
    cube = roll_up_flows(
        cells, *cube_keys, investor_count=F.coalesce(F.sum("investors"), F.lit(0))
    )
    measures = ["applications", "redemptions", "investor_count", "transaction_count"]
    return cube.select(*cube_keys, *measures)


def listed_product_units(
    fact: DataFrame, products: DataFrame, prices: DataFrame, last_price_date: date
) -> DataFrame:
    """Compute the units bought or sold in each listed-product transaction at the as-of close."""
    listed_products = products.select("fund_key", "ticker").dropna()
    quotes = prices.filter(F.col("close") > 0).join(
        listed_products, "ticker", "left_semi"
    )
    closes = keep_latest_row(
        quotes, ["ticker", "date"], ["quote_id", "position"]
    ).select("ticker", F.col("date").alias("price_date"), "close")
    transactions = fact.join(listed_products, "fund_key").select(
        "transaction_id",
        "customer_id",
        "ticker",
        date_from_key(F.col("date_key")).alias("transaction_date"),
        "net_flow_amount",
    )
    priced = as_of_join(
        transactions,
        closes,
        "ticker",
        "transaction_date",
        "price_date",
        horizon=last_price_date,
    )
    units = (F.col("net_flow_amount") / F.col("close")).alias("units")
    return priced.select(*transactions.columns, "price_date", "close", units)


def compute_suitability_exposure(
    fact: DataFrame,
    customers: DataFrame,
    funds: DataFrame,
    policy: Mapping[str, Sequence[str]] = ALLOWED_RISK_BUCKETS,
) -> DataFrame:
    """Aggregate subscriptions to products riskier than the profile allows, per profile and year.

    Only customers with a known profile and products with a known risk bucket are included.
    """
    rated_funds = funds.filter(F.col("risk_bucket").isin(*RISK_BUCKETS)).select(
        "fund_key", "risk_bucket"
    )
    profile = F.col("investor_profile")
    allowed_buckets = F.coalesce(
        *(
            F.when(profile == name, F.lit(list(buckets)))
            for name, buckets in policy.items()
        )
    )
    is_unsuitable = ~F.array_contains(allowed_buckets, F.col("risk_bucket"))
    per_investor = (
        fact.filter(F.col("transaction_type") == SUBSCRIPTION)
        .join(rated_funds, "fund_key")
        .groupBy(
            "customer_id", year_from_key(F.col("date_key")).alias("year"), "risk_bucket"
        )
        .agg(F.sum("amount").alias("amount"))
        .join(customers.filter(profile.isin(*policy)), "customer_id")
        .groupBy("investor_profile", "year", "customer_id")
        .agg(
            F.sum("amount").alias("total"),
            F.sum(F.when(is_unsuitable, F.col("amount"))).alias("excess"),
        )
    )
    return per_investor.groupBy("investor_profile", "year").agg(
        F.count("*").alias("investor_count"),
        F.count("excess").alias("exposed_investors"),
        money_sum("total").alias("applications"),
        money_sum("excess").alias("unsuitable_applications"),
    )


def _expand_grouping_sets(rows: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Replicate each row for every subset of ``dimensions``, setting those dimensions to null."""
    full_mask = sum(CUBE_DIMENSION_BITS[dim] for dim in dimensions)
    subsets = [
        subset for subset in range(full_mask + 1) if subset & full_mask == subset
    ]
    subset = F.col("subset")
    masked_dimensions = {
        dim: F.when(subset.bitwiseAND(CUBE_DIMENSION_BITS[dim]) == 0, F.col(dim))
        for dim in dimensions
    }
    exploded = rows.withColumn("subset", F.explode(F.lit(subsets)))
    return exploded.withColumns(
        {**masked_dimensions, "rolled_up": F.col("rolled_up") + subset}
    ).drop("subset")
