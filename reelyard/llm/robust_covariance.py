"""Minimum covariance determinant (MCD) estimation for many groups of any size in parallel.

A concentration step (C-step; Rousseeuw and Van Driessen, 1999) replaces an estimate with the mean and covariance
of its nearest points, which lowers the determinant. Each step is one pass over blocks of points: every block sums
its moments by distance bucket ("ring"), Spark aggregates the rings, and the innermost rings give the next estimate.
The ring at the subset boundary is weighted proportionally. All points are used, and no task has to load a whole group.

Every covariance is regularised by adding the identity (as in Boudt et al., 2020), so a coordinate on which most
points are equal cannot make it singular. Scale each coordinate so that a difference of 1 is negligible.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelyard.functions.sql import sql_call, aliased_columns
from reelyard.llm import gaussian
from reelyard.llm.workers import make_arrow_udf
from reelyard.operators.columns import with_columns
from reelyard.operators.dedup import dedup_keep_first
from reelyard.operators.joins import skew_aware_join
from reelyard.workspace import materialize_to_parquet

BLOCK_POINTS = 4_000
RINGS_PER_DOUBLING = 32

_ESTIMATE_SCHEMA = (
    "centre array<double>, whitening array<array<double>>, log_det double"
)
_RINGS_SCHEMA = (
    "group_key string, start int, last_log_det double, ring int, moments array<double>"
)
_TRIAL_KEYS = ["group_key", "start", "last_log_det"]


def minimum_covariance_determinant(
    points: DataFrame,
    dimensions: int,
    support_fraction: float = 0.75,
    tolerance: float = 0.01,
    max_steps: int = 30,
) -> DataFrame:
    """Estimate ``centre``, ``whitening`` and ``log_det`` from the most concentrated ``support_fraction`` of each group.

    ``points`` has a string ``group_key`` and a ``vector``. Vectors are deduplicated within each group so that
    duplicates cannot bias the estimate. Two trials are run, initialised with the empirical covariance and with the
    identity around the mean. Each stops when a step lowers its log-determinant by less than ``tolerance``.
    """
    blocks = materialize_to_parquet(_group_into_blocks(points))
    # Consistency factor that corrects a normal sample's covariance for its trimmed tails.
    consistency_factor = support_fraction / gaussian.chi_square_cdf(
        gaussian.chi_square_quantile(support_fraction, dimensions), dimensions + 2
    )

    zero_centres = with_columns(
        blocks.select("group_key").distinct(), centre=f"array_repeat(0D, {dimensions})"
    )
    empirical = materialize_to_parquet(
        _concentration_step(
            blocks, _with_identity_covariance(zero_centres), dimensions, 1.0, 1.0
        )
    )
    initial_estimates = with_columns(
        empirical, start="0", log_det="double('inf')"
    ).unionByName(_with_identity_covariance(empirical))

    trials = initial_estimates
    is_improving = f"log_det = double('inf') OR last_log_det - log_det >= {tolerance}"
    for _ in range(max_steps):
        updated = _concentration_step(
            blocks,
            trials.filter(is_improving),
            dimensions,
            support_fraction,
            consistency_factor,
        )
        trials = materialize_to_parquet(
            trials.filter(f"NOT ({is_improving})").unionByName(updated)
        )
        if trials.filter(is_improving).isEmpty():
            break
    best = dedup_keep_first(trials, ["group_key"], ["log_det", "start"])
    return materialize_to_parquet(
        best.select("group_key", "centre", "whitening", "log_det")
    )


def _group_into_blocks(points: DataFrame) -> DataFrame:
    with_group_size = skew_aware_join(
        points,
        points.groupBy("group_key").agg(*aliased_columns(n="count(*)")),
        ["group_key"],
    )
    bucketed = with_columns(
        with_group_size, block=f"pmod(xxhash64(vector), ceil(n / {BLOCK_POINTS}))"
    )
    return bucketed.groupBy("group_key", "block").agg(
        *aliased_columns(points="flatten(sort_array(collect_set(vector)))")
    )


def _with_identity_covariance(estimates: DataFrame) -> DataFrame:
    identity = (
        "transform(centre, (a, i) -> transform(centre, (b, j) -> if(i = j, 1D, 0D)))"
    )
    return with_columns(
        estimates, start="1", whitening=identity, log_det="double('inf')"
    )


def _concentration_step(
    blocks: DataFrame,
    trials: DataFrame,
    dimensions: int,
    support_fraction: float,
    scale: float,
) -> DataFrame:
    def estimate_from_moments(moments: pa.Array) -> pa.Array:
        centre, covariance = gaussian.mean_and_covariance(np.array(moments.to_pylist()))
        whitening, log_det = gaussian.factorise(scale * covariance + np.eye(dimensions))
        columns = {"centre": centre, "whitening": whitening, "log_det": log_det}
        return pa.StructArray.from_arrays(
            [pa.array(column.tolist()) for column in columns.values()], list(columns)
        )

    def sum_moments(weight: str) -> list:
        term_indices = range(len(gaussian.moment_terms("vector", dimensions)))
        return aliased_columns(
            moments=sql_call(
                "array", (f"sum({weight} * moments[{i}])" for i in term_indices)
            )
        )

    estimate_udf = make_arrow_udf(
        blocks.sparkSession, estimate_from_moments, _ESTIMATE_SCHEMA
    )
    current = trials.selectExpr(
        "group_key", "start", "log_det AS last_log_det", "centre", "whitening"
    )
    partial_moments = skew_aware_join(blocks, current, ["group_key"]).mapInArrow(
        _moments_by_ring, _RINGS_SCHEMA
    )
    rings = with_columns(
        partial_moments.groupBy(*_TRIAL_KEYS, "ring").agg(*sum_moments("1")),
        n="moments[0]",
    )

    trial_window = Window.partitionBy(*_TRIAL_KEYS)
    cumulative = rings.withColumns(
        {
            "total": F.sum("n").over(trial_window),
            "within": F.sum("n").over(trial_window.orderBy("ring")),
        }
    )
    inner_rings = with_columns(
        cumulative, share=f"least(1, ({support_fraction} * total - (within - n)) / n)"
    ).filter("share > 0")
    subset_moments = inner_rings.groupBy(*_TRIAL_KEYS).agg(*sum_moments("share"))
    return subset_moments.select(
        *_TRIAL_KEYS, estimate_udf("moments").alias("fit")
    ).select(*_TRIAL_KEYS, "fit.*")


def _moments_by_ring(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_indices, ring_ids, moment_sums = [], [], []
        for row in range(batch.num_rows):
            centre, whitening = (
                np.array(batch[name][row].as_py()) for name in ("centre", "whitening")
            )
            points = batch["points"][row].values.to_numpy().reshape(-1, len(centre))
            squared_distances = np.square((points - centre) @ whitening.T).sum(axis=1)
            order = np.argsort(squared_distances)
            point_rings = (
                RINGS_PER_DOUBLING * np.log2(squared_distances[order] + 1e-3)
            ).astype(np.int32)
            rings, ring_offsets = np.unique(point_rings, return_index=True)
            row_indices += [row] * len(rings)
            ring_ids.extend(rings)
            moment_sums.extend(
                np.add.reduceat(gaussian.point_moments(points[order]), ring_offsets)
            )
        keys = batch.select(_TRIAL_KEYS).take(row_indices)
        yield keys.append_column("ring", pa.array(ring_ids, pa.int32())).append_column(
            "moments", pa.array(moment_sums)
        )
