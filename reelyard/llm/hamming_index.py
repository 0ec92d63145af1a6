"""Connect all 64-bit codes within a Hamming distance using multi-index hashing (Norouzi et al., CVPR 2012).

Codes are split into segments. If two codes are close, at least one pair of corresponding segments is within a
small Hamming radius, so probing every bucket in each segment's Hamming ball finds every neighbour.

Probes are batched by block. Skewed buckets are split into multiple blocks, and the block pairs are distributed
across tasks. Each task verifies the full distances and emits only a spanning forest of its matches, so a large
cluster of near-duplicates never produces all of its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelyard.functions.sql import sql_call, aliased_columns
from reelyard.llm.arrays import (
    enumerate_runs,
    flatten_list_array,
    lengths_to_offsets,
    slice_by_budget,
)
from reelyard.llm.workers import ship_library
from reelyard.operators.columns import with_columns
from reelyard.operators.joins import skew_aware_join
from reelyard.workspace import materialize_to_parquet

BITS = 64
BLOCK_CODES = 1024
COMPARISON_BATCH_SIZE = 1 << 20
GRID_COMPARISON_THRESHOLD = 4096
# Shuffling one probe takes about as long as this many comparisons.
PROBE_COST = 30

_BUCKET_KEYS = ["segment", "bucket"]


@dataclass(frozen=True)
class Segment:
    """A range of ``width`` bits starting at bit ``shift``, searched within Hamming distance ``radius``."""

    shift: int
    width: int
    radius: int

    def ball(self) -> list[int]:
        """Return all XOR masks that flip at most ``radius`` bits of the segment."""
        flips = (
            bits
            for count in range(self.radius + 1)
            for bits in combinations(range(self.width), count)
        )
        return [sum(1 << bit for bit in bits) for bits in flips]

    def cost(self, n_codes: int) -> float:
        """Estimate the cost of probing one code against ``n_codes`` random codes."""
        n_probes = sum(math.comb(self.width, count) for count in range(self.radius + 1))
        return n_probes * (PROBE_COST + n_codes / 2**self.width)


def build_segments(n_segments: int, max_distance: int) -> list[Segment]:
    """Build up to ``n_segments`` segments whose Hamming balls together cover all codes within ``max_distance``."""
    bounds = [-(-BITS * i // n_segments) for i in range(n_segments + 1)]
    radii = [(max_distance - i) // n_segments for i in range(n_segments)]
    return [
        Segment(low, high - low, radius)
        for (low, high), radius in zip(pairwise(bounds), radii)
        if radius >= 0
    ]


def plan_segments(n_codes: int, max_distance: int) -> list[Segment]:
    """Choose the lowest-cost segmentation for ``n_codes`` codes.

    Larger inputs favour wider segments. Every segmentation finds the same matches.
    """
    plans = [
        build_segments(n_segments, max_distance)
        for n_segments in range(2, max(2, max_distance // 2 + 1) + 1)
    ]
    return min(
        plans, key=lambda segments: sum(segment.cost(n_codes) for segment in segments)
    )


def find_spanning_edges(
    codes: DataFrame,
    max_distance: int,
    segments: Sequence[Segment] | None = None,
    block_size: int = BLOCK_CODES,
) -> DataFrame:
    """Return edges (``a``, ``b``) spanning the connected components of codes within ``max_distance``.

    Values in the ``code`` column must be distinct.
    """
    ship_library(codes.sparkSession)
    segments = segments or plan_segments(codes.count(), max_distance)
    buckets_sql = sql_call(
        "array",
        (f"shiftright(code, {seg.shift}) & {2**seg.width - 1}L" for seg in segments),
    )
    entries = codes.selectExpr(
        "code", f"posexplode({buckets_sql}) AS (segment, bucket)"
    )
    block_counts = entries.groupBy(*_BUCKET_KEYS).agg(
        *aliased_columns(blocks=f"int(ceil(count(*) / {block_size}))")
    )
    skewed_buckets = materialize_to_parquet(block_counts.filter("blocks > 1"))

    def with_block_count(df: DataFrame) -> DataFrame:
        return with_columns(
            skew_aware_join(df, skewed_buckets, _BUCKET_KEYS, "left"),
            blocks="nvl(blocks, 1)",
        )

    index = with_columns(
        with_block_count(entries), block="pmod(hash(code), blocks)"
    ).groupBy(*_BUCKET_KEYS, "block", "blocks")
    index = materialize_to_parquet(
        index.agg(
            *aliased_columns(
                codes="collect_list(code)", ones="bit_and(code)", zeros="~bit_or(code)"
            )
        )
    )

    # Probe only from the lower bucket (or block within a bucket) to the higher, to avoid comparing pairs twice.
    masks_sql = sql_call(
        "array",
        (sql_call("array", (f"{mask}L" for mask in seg.ball())) for seg in segments),
    )
    probes = index.selectExpr(
        "segment",
        "bucket AS home",
        "block AS home_block",
        "codes AS probes",
        "ones AS probe_ones",
        "zeros AS probe_zeros",
        f"explode({masks_sql}[segment]) AS flips",
    )
    probes = with_block_count(
        with_columns(probes, bucket="home ^ flips").filter("bucket >= home")
    )
    probes = with_columns(
        probes,
        lane="home_block % blocks",
        block="explode(sequence(if(flips = 0, home_block, 0), blocks - 1))",
    )
    salted_index = with_columns(index, lane="explode(sequence(0, blocks - 1))")
    block_pairs = probes.drop("blocks", "home").join(
        salted_index.drop("blocks"), [*_BUCKET_KEYS, "block", "lane"]
    )

    # Bits that are constant within each block but differ between the two give a lower bound on the distance.
    within_bound = (
        f"bit_count((probe_ones & zeros) | (probe_zeros & ones)) <= {max_distance}"
    )
    is_self_match = "flips = 0 AND home_block = block AND size(codes) = 1"
    candidates = block_pairs.filter(f"{within_bound} AND NOT ({is_self_match})").select(
        "probes", "codes"
    )
    return candidates.mapInArrow(
        lambda batches: _verify_candidates(batches, max_distance), "a long, b long"
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        (probes, n_probes), (codes, n_codes) = flatten_list_array(
            batch["probes"]
        ), flatten_list_array(batch["codes"])
        nodes, node_ids = np.unique(np.append(probes, codes), return_inverse=True)
        parent = np.arange(len(nodes))
        for probe_idx, code_idx in _iter_candidate_pairs(n_probes, n_codes):
            is_match = (
                np.bitwise_count((probes[probe_idx] ^ codes[code_idx]).view(np.uint64))
                <= max_distance
            )
            endpoints = np.broadcast_arrays(
                node_ids[probe_idx], node_ids[len(probes) + code_idx]
            )
            _union(parent, *(endpoint[is_match] for endpoint in endpoints))
        roots = nodes[_find(parent, np.arange(len(nodes)))]
        yield pa.record_batch({"a": nodes[nodes != roots], "b": roots[nodes != roots]})


def _iter_candidate_pairs(
    n_probes: np.ndarray, n_codes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield indices for each row's probe-code cross product, as a grid for large rows and batched for small ones."""
    probe_offsets = lengths_to_offsets(n_probes)
    code_offsets = lengths_to_offsets(n_codes)
    n_comparisons = n_probes * n_codes
    for row in np.flatnonzero(n_comparisons >= GRID_COMPARISON_THRESHOLD):
        n_comparisons[row] = 0
        yield np.ogrid[
            probe_offsets[row] : probe_offsets[row + 1],
            code_offsets[row] : code_offsets[row + 1],
        ]
    for row_slice in slice_by_budget(n_comparisons, COMPARISON_BATCH_SIZE):
        row, pair_idx = enumerate_runs(n_comparisons[row_slice])
        probe_idx, code_idx = np.divmod(pair_idx, n_codes[row_slice][row])
        yield probe_offsets[row_slice][row] + probe_idx, code_offsets[row_slice][
            row
        ] + code_idx


def _find(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return the union-find root of each node, applying path halving in place."""
    while (parent[nodes] != nodes).any():
        parent[nodes] = parent[parent[nodes]]
        nodes = parent[nodes]
    return nodes


def _union(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    while len(a):
        a, b = _find(parent, a), _find(parent, b)
        a, b = a[a != b], b[a != b]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
