"""Exact similarity join that finds all pairs of series whose Pearson correlation meets a threshold.

After centring and scaling to unit length, two series have correlation ``t`` when their squared
distance is ``2 * (1 - t)``, so this is a fixed-radius neighbour search:

1. Centring depends on the periods that two series share. Series are grouped by *calendar*, the
   periods in which they have values, and each is standardized once per overlapping calendar.
2. Each series is reduced to a *sketch* of 16 scaled sums over disjoint sets of periods. This is an
   orthogonal projection, so the sketch distance is a lower bound on the series distance.
3. The sign bits of a sketch determine its *cell*. Series of the more common calendar are indexed
   in their own cell, and those of the rarer one probe every cell within ``reach``, the maximum
   squared distance. Calendars with more series use more cells.
4. Pairs that share a cell and have close sketches are candidates, and are verified against the
   full series.

No step produces false negatives. The cost grows with series x calendars x probed cells, and with
the number of pairs found.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotista.operators.joins import lookup_join
from cotista.operators.ranking import number_rows
from cotista.runtime import get_core_count, materialize, register_pickle_by_value

register_pickle_by_value(__name__)

_SIDES = ("left", "right")
_SKETCH_SIZE = 16
# Sketches are shuffled as 32-bit floats; this tolerance is well above their rounding error.
_ROUNDING_TOLERANCE = 1e-5
# A unit of work pairs a lane (a hash bucket of one calendar's series) with a pack (a batch of
# other calendars). These are their approximate sizes.
_SERIES_PER_LANE = 32
_CALENDARS_PER_PACK = 256
# The cost of a cell is quadratic in its series count, so cells above this size are salted.
_HOT_CELL_THRESHOLD = 500


def find_correlated_pairs(
    series: DataFrame,
    threshold: float,
    min_shared: int,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Return ``left_id`` and ``right_id`` for each distinct correlated pair within a group.

    Args:
        series: A materialized table with one row per series: ``group``, a unique ``id``, its
            ascending integer ``periods`` and their ``values``.
        threshold: The minimum correlation, computed over all shared periods. A series that is
            constant over those periods never matches.
        min_shared: The minimum number of shared periods, at least 2.
        extra_columns: Additional columns of ``series`` to return for both sides, prefixed like
            the ids.
    """
    reach = 2 * (1 - threshold) + _ROUNDING_TOLERANCE
    series = series.where(F.size("periods") >= min_shared).withColumn(
        "calendar_key", F.sha2(F.to_json(F.struct("group", "periods")), 256)
    )
    calendars = _build_calendars(series)
    calendar_series = lookup_join(
        series, {"calendar_key": calendars.select("calendar_key", "calendar")}
    )
    overlaps = materialize(_find_calendar_overlaps(calendars, min_shared))
    probe_cells = _assign_cells(
        calendar_series, overlaps, "rarer", "commoner", min_shared, reach
    )
    index_cells = _assign_cells(
        calendar_series, overlaps, "commoner", "rarer", min_shared, None
    )
    candidates = _candidates(probe_cells, index_cells, reach)

    full_series = series.select(
        "id", *extra_columns, F.struct("periods", "values").alias("series")
    )
    left, right = (
        full_series.toDF(*(f"{side}_{name}" for name in full_series.columns))
        for side in _SIDES
    )
    return (
        candidates.repartition(get_core_count(series.sparkSession), "left_id")
        .join(left, "left_id")
        .join(right, "right_id")
        .where(
            F.arrow_udf(_compute_correlations, "double")("left_series", "right_series")
            >= threshold
        )
        .select(
            *(f"{side}_{name}" for name in ("id", *extra_columns) for side in _SIDES)
        )
    )


def _build_calendars(series: DataFrame) -> DataFrame:
    """Return each calendar's series count, number, start period and 0/1 period bitmap."""
    sizes = series.groupBy("calendar_key", "group", "periods").agg(
        F.count("*").alias("size")
    )
    start = F.array_min("periods")
    flags = F.transform(
        F.sequence(start, F.array_max("periods")),
        lambda period: F.when(F.array_contains("periods", period), "1").otherwise("0"),
    )
    bitmap = F.array_join(flags, "").alias("has")
    calendar = F.struct("size", "number", start.alias("start"), bitmap)
    return number_rows(sizes, ["group", "calendar_key"], "number").withColumn(
        "calendar", calendar
    )


def _find_calendar_overlaps(calendars: DataFrame, min_shared: int) -> DataFrame:
    """Return the ``rarer`` and ``commoner`` calendar of each pair in a group with enough overlap.

    This is an interval join: two calendars match only on the start period of the later one. Each
    period's calendars are joined in blocks, so no task holds all calendars with the same start.
    """
    start = F.col("calendar.start")
    active = calendars.select(
        "group",
        F.col("calendar").alias("earlier"),
        F.explode(F.sequence(start, F.element_at("periods", -min_shared))).alias(
            "period"
        ),
    )
    starting = calendars.select(
        "group", F.col("calendar").alias("later"), start.alias("period")
    )
    active, starting = (
        df.withColumn(
            f"{side}_pack", F.floor(F.col(f"{side}.number") / _CALENDARS_PER_PACK)
        )
        for df, side in ((active, "earlier"), (starting, "later"))
    )
    join_keys = ["group", "period"]
    block_keys = [*join_keys, "earlier_pack", "later_pack"]

    def replicate_to_blocks(
        df: DataFrame, other_df: DataFrame, other_pack_col: str
    ) -> DataFrame:
        replicated = df.join(
            other_df.select(*join_keys, other_pack_col).distinct(), join_keys
        )
        return replicated.repartition(
            get_core_count(calendars.sparkSession), *block_keys
        )

    return (
        replicate_to_blocks(active, starting, "later_pack")
        .join(replicate_to_blocks(starting, active, "earlier_pack"), block_keys)
        .where("earlier.start < later.start OR earlier.number <= later.number")
        .selectExpr(
            "least(earlier, later) AS rarer", "greatest(earlier, later) AS commoner"
        )
    )


def _assign_cells(
    calendar_series: DataFrame,
    overlaps: DataFrame,
    side: str,
    other_side: str,
    min_shared: int,
    reach: float | None,
) -> DataFrame:
    """Assign each series on one ``side`` of an overlap to its cell and any within ``reach``."""
    num_lanes = F.ceil(F.col("calendar.size") / _SERIES_PER_LANE)
    num_sign_bits = F.least(F.ceil(F.log2("commoner.size")), F.lit(_SKETCH_SIZE)).alias(
        "signs"
    )
    partner = F.struct(
        f"{other_side}.number",
        f"{other_side}.start",
        f"{other_side}.has",
        num_sign_bits,
    )
    pack_id = F.floor(F.col(f"{other_side}.number") / _CALENDARS_PER_PACK)
    packs = (
        overlaps.groupBy(F.col(side).alias("calendar"), pack_id)
        .agg(F.collect_list(partner).alias("partners"))
        .select(
            "calendar.number",
            "partners",
            F.explode(F.sequence(F.lit(1), num_lanes)).alias("lane"),
        )
    )
    lane_id = (F.pmod(F.xxhash64("id"), num_lanes) + 1).alias("lane")
    series_with_partners = (
        calendar_series.select("calendar.number", lane_id, "id", "periods", "values")
        .repartition(get_core_count(calendar_series.sparkSession), "number", "lane")
        .join(packs.hint("merge"), ["number", "lane"])
    )
    id_type = dict(calendar_series.dtypes)["id"]
    schema_fields = [
        f"id {id_type}",
        f"{side} bigint",
        f"{other_side} bigint",
        "cell bigint",
    ]
    schema_fields += [f"sum_{i} float" for i in range(_SKETCH_SIZE)]
    names = [field.split()[0] for field in schema_fields]
    return series_with_partners.mapInArrow(
        partial(_assign_partition_cells, names, min_shared, reach),
        ", ".join(schema_fields),
    )


def _candidates(
    probe_cells: DataFrame, index_cells: DataFrame, reach: float
) -> DataFrame:
    """Return the id pairs of series that share a cell and whose sketches are within ``reach``."""
    cell_keys = ("rarer", "commoner", "cell")

    def prepare_join_side(df: DataFrame, side: str) -> DataFrame:
        prefixed_columns = [F.col(name).alias(f"{side}_{name}") for name in df.columns]
        return df.select(F.xxhash64(*cell_keys).alias("place"), *prefixed_columns)

    joined = lookup_join(
        materialize(prepare_join_side(index_cells, "right")),
        {"place": prepare_join_side(probe_cells, "left").hint("merge")},
        hot_rows=_HOT_CELL_THRESHOLD,
    )
    for name in cell_keys:
        joined = joined.where(F.col(f"left_{name}") == F.col(f"right_{name}"))
    diffs = [
        F.col(f"left_sum_{i}") - F.col(f"right_sum_{i}") for i in range(_SKETCH_SIZE)
    ]
    return (
        joined.where("left_rarer != left_commoner OR left_id < right_id")
        .where(sum(diff * diff for diff in diffs) <= reach)
        .select("left_id", "right_id")
    )


def _assign_partition_cells(
    names: list[str],
    min_shared: int,
    reach: float | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index in range(batch.num_rows):
            periods, values = (
                batch[name][row_index].values.to_numpy()
                for name in ("periods", "values")
            )
            calendar_ids, starts, bitmaps, num_sign_bits = batch["partners"][
                row_index
            ].values.flatten()
            shared_mask = _shared_period_mask(
                periods, starts.to_numpy(), bitmaps.to_pylist()
            )
            valid_indices, sketches = _compute_sketches(
                periods, values, shared_mask, min_shared
            )
            sketch_indices, cells = _find_candidate_cells(
                sketches, num_sign_bits.to_numpy()[valid_indices], reach
            )
            series_keys = batch.select(["id", "number"]).take(
                np.full(len(sketch_indices), row_index)
            )
            sketch_columns = np.nan_to_num(sketches[sketch_indices].T).astype(
                np.float32, order="C"
            )
            partner_ids = calendar_ids.take(valid_indices[sketch_indices])
            yield pa.record_batch(
                [*series_keys.columns, partner_ids, cells, *sketch_columns], names
            )


def _shared_period_mask(
    periods: np.ndarray, starts: np.ndarray, bitmaps: list[str]
) -> np.ndarray:
    """Return a boolean mask of the ``periods`` present in each partner calendar."""
    width = max(map(len, bitmaps)) + 1
    padded = np.array(bitmaps, dtype=f"S{width}").view(np.uint8).reshape(-1, width)
    offsets = np.clip(periods - starts[:, None], -1, width - 1)
    return np.take_along_axis(padded, offsets, axis=1) == ord("1")


def _compute_sketches(
    periods: np.ndarray, values: np.ndarray, shared_mask: np.ndarray, min_shared: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of valid partner calendars and the series' sketch for each.

    A partner is valid if it shares at least ``min_shared`` periods and the series varies over
    them. A component with no shared periods is NaN for both series of a pair, so it carries no
    information.
    """
    has_variance = np.where(shared_mask, values, np.inf).min(1) < np.where(
        shared_mask, values, -np.inf
    ).max(1)
    valid_indices = np.flatnonzero(has_variance & (shared_mask.sum(1) >= min_shared))
    shared_mask = shared_mask[valid_indices]
    means = np.where(shared_mask, values, 0).sum(1) / shared_mask.sum(1)
    centred = np.where(shared_mask, values - means[:, None], 0)
    bin_indices = (
        np.arange(len(valid_indices))[:, None] * _SKETCH_SIZE + periods % _SKETCH_SIZE
    ).ravel()

    def sum_by_bin(weights: np.ndarray) -> np.ndarray:
        sums = np.bincount(
            bin_indices, weights.ravel(), minlength=len(valid_indices) * _SKETCH_SIZE
        )
        return sums.reshape(-1, _SKETCH_SIZE)

    with np.errstate(invalid="ignore", divide="ignore"):
        scales = np.sqrt(sum_by_bin(shared_mask) * (centred**2).sum(1, keepdims=True))
        return valid_indices, sum_by_bin(centred) / scales


def _find_candidate_cells(
    sketches: np.ndarray, num_sign_bits: np.ndarray, reach: float | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and cells: each sketch's own, plus any within squared distance ``reach``.

    The signs of a sketch's first ``num_sign_bits`` components determine its cell. Flipping a sign
    adds at least that component's square to the squared distance.
    """
    bits = np.arange(_SKETCH_SIZE)
    components = np.where(bits < num_sign_bits[:, None], sketches, np.nan)
    rows = np.arange(len(components))
    cells = ((components > 0) << bits).sum(1)
    sq_distances = np.zeros(len(components))
    for bit in bits[: 0 if reach is None else num_sign_bits.max(initial=0)]:
        flipped_sq_distances = sq_distances + components[rows, bit] ** 2
        in_range = flipped_sq_distances <= reach
        rows = np.concatenate([rows, rows[in_range]])
        cells = np.concatenate([cells, cells[in_range] ^ (1 << bit)])
        sq_distances = np.concatenate([sq_distances, flipped_sq_distances[in_range]])
    return rows, cells


def _compute_correlations(left: pa.Array, right: pa.Array) -> pa.Array:
    """Compute the Pearson correlation of each pair of series over their shared periods."""

    def encode_keys(side: pa.Array) -> np.ndarray:
        periods = side.field("periods")
        row_indices = np.repeat(
            np.arange(len(side)), periods.value_lengths().to_numpy()
        )
        return (row_indices << 32) + periods.flatten().to_numpy().astype(np.uint32)

    shared_keys, *match_indices = np.intersect1d(
        encode_keys(left), encode_keys(right), assume_unique=True, return_indices=True
    )
    pair_indices = shared_keys >> 32
    sum_by_pair = partial(np.bincount, pair_indices, minlength=len(left))
    x, y = (
        side.field("values").flatten().to_numpy()[indices]
        for side, indices in zip((left, right), match_indices, strict=True)
    )
    x, y = (
        values - (sum_by_pair(values) / sum_by_pair())[pair_indices]
        for values in (x, y)
    )
    return pa.array(
        sum_by_pair(x * y) / np.sqrt(sum_by_pair(x * x) * sum_by_pair(y * y)),
        from_pandas=True,
    )
