"""Fund peer groups, based on return correlation or on risk-return clustering."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotista.functions.aggregates import has_multiple_values
from cotista.functions.dates import month_index
from cotista.operators.components import contract_edges, connected_components
from cotista.operators.correlation_join import find_correlated_pairs
from cotista.operators.joins import lookup_join
from cotista.operators.ranking import top_k
from cotista.runtime import run_concurrently, materialize

_SCORE_SOURCE_COLUMNS = {
    "return_score": "avg_monthly_return",
    "risk_score": "avg_daily_volatility",
}
_KMEANS_RESTARTS = 4


def group_correlated_funds(
    fund_fact: DataFrame,
    registry: DataFrame,
    threshold: float = 0.99,
    min_months: int = 12,
) -> DataFrame:
    """Return each fund's degree and connected component in the return correlation graph.

    Two funds in the same asset class share an edge if their return correlation is at least
    ``threshold`` over ``min_months`` or more overlapping months. Funds with identical returns are
    deduplicated into one weighted series, so their edges are counted without being enumerated.
    """
    is_eligible = (
        F.col("group").isNotNull()
        & (F.size("periods") >= min_months)
        & (F.array_min("values") < F.array_max("values"))
    )
    signature = F.when(
        is_eligible, F.sha2(F.to_json(F.struct("group", "periods", "values")), 256)
    )
    funds = materialize(
        _return_series(fund_fact, registry).withColumn("signature", signature)
    )
    unique_series = materialize(
        funds.filter(F.col("signature").isNotNull())
        .groupBy("signature", "group", "periods", "values")
        .agg(F.min("fund_cnpj").alias("id"), F.count("*").alias("copies"))
    )
    edges = materialize(
        contract_edges(
            find_correlated_pairs(unique_series, threshold, min_months, ["copies"])
        )
    )
    degrees = edges.groupBy("id").agg(F.sum("partners").alias("partners"))
    components = connected_components(edges, "id", "root").withColumnRenamed(
        "node", "id"
    )
    members = materialize(
        unique_series.join(degrees, "id", "left")
        .join(components, "id", "left")
        .select(
            "signature",
            "copies",
            (F.coalesce("partners", F.lit(0)) + F.col("copies") - 1).alias(
                "link_count"
            ),
            F.coalesce("component", "id").alias("group_id"),
        )
    )
    group_sizes = members.groupBy("group_id").agg(F.sum("copies").alias("group_size"))
    members_with_size = lookup_join(members, {"group_id": group_sizes})
    return lookup_join(
        funds.select("fund_cnpj", "signature"), {"signature": members_with_size}
    ).select(
        "fund_cnpj",
        F.coalesce("link_count", F.lit(0)).alias("link_count"),
        F.coalesce("group_id", "fund_cnpj").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def cluster_funds_by_risk(risk_return: DataFrame, k: int = 5) -> DataFrame:
    """Standardize each fund's mean return and volatility, and assign a k-means ``cluster``."""
    funds = materialize(
        risk_return.select("fund_cnpj", *_SCORE_SOURCE_COLUMNS.values()).dropna()
    )
    moments = funds.agg(
        *(
            F.array(
                F.avg(measure),
                F.when(has_multiple_values(F.col(measure)), F.stddev_pop(measure)),
            )
            for measure in _SCORE_SOURCE_COLUMNS.values()
        )
    ).first()
    standardized = funds.select(
        "fund_cnpj",
        *(
            ((F.col(measure) - mean) / stddev if stddev else F.lit(0.0)).alias(score)
            for (score, measure), (mean, stddev) in zip(
                _SCORE_SOURCE_COLUMNS.items(), moments, strict=True
            )
        ),
    )
    points = standardized.select(*_SCORE_SOURCE_COLUMNS).distinct()
    if points.count() <= k:
        cluster = (F.col("position") - 1).cast("int")
        point_clusters = top_k(points, list(_SCORE_SOURCE_COLUMNS), k).withColumn(
            "cluster", cluster
        )
        return standardized.join(point_clusters, list(_SCORE_SOURCE_COLUMNS)).select(
            *standardized.columns, "cluster"
        )
    features = standardized.withColumn(
        "features", array_to_vector(F.array(*_SCORE_SOURCE_COLUMNS))
    )
    return _fit_best_kmeans(features, k).transform(features).drop("features")


def _fit_best_kmeans(points: DataFrame, k: int) -> KMeansModel:
    """Fit k-means with several seeds, since each run only finds a local optimum.

    Returns the model with the fewest empty clusters, breaking ties by lowest training cost.
    """

    def fit(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=k, seed=seed, tol=1e-6, maxIter=100, initSteps=3, predictionCol="cluster"
        )
        return kmeans.fit(points)

    models = run_concurrently(points.sparkSession, fit, range(_KMEANS_RESTARTS))
    return min(
        models, key=lambda m: (m.summary.clusterSizes.count(0), m.summary.trainingCost)
    )


def _return_series(fund_fact: DataFrame, registry: DataFrame) -> DataFrame:
    """Return one row per fund with its asset class and its returns sorted by month."""
    observation = F.when(
        F.col("monthly_return").isNotNull(),
        F.struct(month_index("month_start").alias("period"), "monthly_return"),
    )
    histories = fund_fact.groupBy("fund_cnpj").agg(
        F.sort_array(F.collect_list(observation)).alias("history")
    )
    return histories.join(registry, "fund_cnpj", "left").select(
        "fund_cnpj",
        F.col("public_fund_class").alias("group"),
        F.col("history.period").alias("periods"),
        F.col("history.monthly_return").alias("values"),
    )
