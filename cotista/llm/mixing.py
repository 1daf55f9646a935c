"""Mix sources to target weights by hash-threshold sampling, using only DataFrame operations.

Each document gets a deterministic pseudo-random hash, its ``draw``. A source is repeated for as
many full epochs as fit in its target, and documents whose draw is below a threshold are included
once more. The threshold comes from a histogram of token counts by the draw's leading bits, refining
only the bucket that contains the budget boundary. Documents are never sorted. Draws don't depend on
the budget, so the mix for a smaller budget is a subset of the mix for a larger one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cotista.llm.words import word_count
from cotista.runtime import materialize

Weights = Mapping[str | None, float] | Sequence[float]

_DRAW_BITS = 60


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan that determines how many times each document appears in the mix."""

    sizes: DataFrame
    """One row per document: ``doc_id``, ``source``, ``size`` and ``draw``."""
    plan: DataFrame
    """One row per ``source``: ``source_size``, ``target``, full ``epochs``, draw ``threshold``."""
    seed: int

    def decisions(self) -> DataFrame:
        """Return each document's ``size`` and ``repeats``, with its source's size and target."""
        with_plan = _with_source_columns(self.sizes, self.plan)
        repeats = _repeat_count(with_plan, F.col("draw")).alias("repeats")
        return with_plan.select(
            "doc_id", "source", "size", "source_size", "target", repeats
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Repeat or drop each row of the planned corpus according to the plan, keeping all columns."""
        rows = docs.select(
            F.struct("*").alias("row"), "source", _hash_draw(self.seed).alias("draw")
        )
        with_plan = _with_source_columns(rows, self.plan)
        repeat_array = F.array_repeat(
            F.lit(0), _repeat_count(with_plan, F.col("draw")).cast("int")
        )
        return with_plan.select("row", F.explode(repeat_array)).select("row.*")


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_repeats: int = 1,
    size: Column | None = None,
    seed: int = 0,
    bucket_bits: int = 12,
) -> MixPlan:
    """Build a sampling plan for a mix of ``budget_share`` times the size of the corpus.

    ``docs`` requires ``doc_id``, ``text`` and ``source``; other columns may have any name.
    ``weights`` maps sources to weights, and omitted sources get zero weight. A sequence is instead
    cycled over the sources in code point order, nulls last. No document appears more than
    ``max_repeats`` times; a source's shortfall is redistributed among the others by weight.
    ``size`` defaults to the word count, and each histogram has ``2 ** bucket_bits`` buckets per
    source.

    Documents are never truncated, so a source may miss its target by up to half of one document.
    Rows with the same id and text get the same draw and count as one document in that bound. Null
    sources and ids are treated as ordinary values, and a null or empty text has size 0. Sources
    without any words are excluded, and empty input produces an empty mix.
    """
    if budget_share < 0 or max_repeats < 0 or not 0 < bucket_bits <= _DRAW_BITS:
        raise ValueError(
            "The budget and the repeats can't be negative, and buckets need 1-60 bits"
        )
    size = (
        word_count("text") if size is None else F.coalesce(size.cast("long"), F.lit(0))
    )
    columns = "doc_id", "source", size.alias("size"), _hash_draw(seed).alias("draw")
    doc_sizes = materialize(docs.select(*columns))
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted_sources = source_sizes.withColumn("weight", _source_weight(weights))
    targets = materialize(_capped_targets(weighted_sources, budget_share, max_repeats))

    rounded_target = "CAST(round(target) AS BIGINT)"
    budgets = targets.selectExpr(
        "source", f"try_mod({rounded_target}, source_size) AS budget"
    )
    thresholds = _sampling_thresholds(
        doc_sizes, budgets.filter("budget > 0"), bucket_bits
    )
    plan = _with_source_columns(targets, thresholds, "left").selectExpr(
        "source",
        "source_size",
        "target",
        f"coalesce({rounded_target} DIV nullif(source_size, 0), 0) AS epochs",
        "coalesce(threshold, 0) AS threshold",
    )
    return MixPlan(doc_sizes, materialize(plan), seed)


def _hash_draw(seed: int) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - _DRAW_BITS
    )


def _repeat_count(with_plan: DataFrame, draw: Column) -> Column:
    return with_plan["epochs"] + (draw < with_plan["threshold"]).cast("long")


def _source_weight(weights: Weights) -> Column:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("Give at least one weight, and no negative one")
    if isinstance(weights, Mapping):
        named_weights = {
            name: value for name, value in weights.items() if name is not None
        }
        weight_map = F.map_from_arrays(
            F.lit(list(named_weights)).cast("array<string>"),
            F.lit([*map(float, named_weights.values())]),
        )
        fallback_weight = F.when(
            F.col("source").isNull(), weights.get(None, 0.0)
        ).otherwise(0.0)
        return F.coalesce(F.try_element_at(weight_map, "source"), fallback_weight)
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return F.get(F.lit([*map(float, values)]), source_index % len(values))


def _capped_targets(
    sources: DataFrame, budget_share: float, max_repeats: int
) -> DataFrame:
    """Allocate the budget by weight, redistributing any excess over a source's cap (water-filling).

    Sources reach their caps in ascending order of cap / weight. Capping any prefix of that order
    gives a candidate budget per unit of weight for the remaining sources, and the largest candidate
    is the solution.
    """
    cap = F.col("source_size") * max_repeats
    global_window = Window.partitionBy()
    cap_window = Window.orderBy(F.try_divide(cap, "weight").asc_nulls_last(), "source")
    preceding_caps = (
        F.sum(cap).over(cap_window.rowsBetween(Window.unboundedPreceding, 0)) - cap
    )
    remaining_weight = F.sum("weight").over(
        cap_window.rowsBetween(0, Window.unboundedFollowing)
    )
    budget = F.sum("source_size").over(global_window) * float(budget_share)
    levels = sources.withColumn(
        "level", F.try_divide(budget - preceding_caps, remaining_weight)
    )
    allocation = F.coalesce(F.max("level").over(global_window), F.lit(0.0)) * F.col(
        "weight"
    )
    return levels.select(
        "source", "source_size", F.least(allocation, cap).alias("target")
    )


def _sampling_thresholds(
    doc_sizes: DataFrame, budgets: DataFrame, bucket_bits: int
) -> DataFrame:
    """Find each source's draw threshold that brings the sampled size closest to its ``budget``."""
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("source").orderBy("low")
    ) - F.col("tokens")
    candidates, shift = doc_sizes, _DRAW_BITS
    while True:
        shift = max(0, shift - bucket_bits)
        histogram = candidates.groupBy("source", F.shiftright("draw", shift)).agg(
            F.sum("size").alias("tokens"),
            F.min("draw").alias("low"),
            F.max("draw").alias("high"),
        )
        remaining_budgets = _with_source_columns(histogram, budgets).select(
            "source",
            "low",
            "high",
            "tokens",
            (F.col("budget") - preceding_tokens).alias("budget"),
        )
        boundary_buckets = materialize(
            remaining_budgets.filter("budget >= 0 AND budget < tokens")
        )
        if boundary_buckets.filter("low < high").isEmpty():
            threshold_expr = "IF(2 * budget >= tokens, high + 1, low) AS threshold"
            return boundary_buckets.selectExpr("source", threshold_expr)
        budgets = boundary_buckets.select("source", "budget")
        with_bounds = _with_source_columns(
            doc_sizes, boundary_buckets.select("source", "low", "high")
        )
        candidates = with_bounds.filter("draw BETWEEN low AND high")


def _with_source_columns(
    df: DataFrame, per_source: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join a materialized per-source table on ``source``, using null-safe equality.

    Spark broadcasts the table when its files are small enough.
    """
    lookup = per_source.withColumnRenamed("source", "same_source")
    return df.join(lookup, F.expr("source <=> same_source"), how).drop("same_source")
