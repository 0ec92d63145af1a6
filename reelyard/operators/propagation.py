"""Iterative message passing over a bipartite graph, such as viewers and films.

The edges are shuffled once, into blocks. The side with more nodes (*resident*) is partitioned: each node is
co-located with all its edges in one block, so its values are never shuffled. The other side (*visitor*) is
replicated: each node's values are sent once to every block in which it has an edge, and are updated from partial
aggregates that span several blocks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from math import ceil
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from reelyard.functions.sql import (
    literals,
    aliased_columns,
    quote_identifier,
    quote_identifiers,
)
from reelyard.operators.columns import with_columns
from reelyard.workspace import run_concurrently, materialize_to_parquet

CHECKPOINT_INTERVAL = 10
MIN_EDGES_PER_TASK = 20_000
MAX_NODES_PER_TASK = 3_000_000
MAX_STRIPES = 4

# The edges are partitioned once, evenly, and every step has the same plan shape, so re-optimizing or explaining each
# step gains nothing. Using the same generated class name lets the steps reuse compiled code.
_LOOP_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    # Blocks are sorted by resident node, so a sort aggregate can stream through any number of nodes.
    "spark.sql.execution.replaceHashWithSortAgg": "true",
}


class PropagationStep(NamedTuple):
    """A step that computes new columns for each node on one ``side`` by aggregating its edge and neighbour columns.

    An aggregate may reference earlier ones. Names starting with an underscore are intermediate and are dropped.
    """

    side: str
    aggregates: Mapping[str, str]

    def apply(self, edges: DataFrame, *within: str) -> DataFrame:
        """Aggregate edges, already joined with neighbour columns, by this side's node and the ``within`` columns."""
        nodes = edges.groupBy(*quote_identifiers([self.side, *within])).agg(
            *aliased_columns(**self.aggregates)
        )
        temp_columns = [name for name in self.aggregates if name.startswith("_")]
        return nodes.drop(*temp_columns) if temp_columns else nodes


def propagate(edges: DataFrame, steps: Sequence[PropagationStep]) -> DataFrame:
    """Run steps that alternate between the two node columns of ``edges``, and return the final step's result.

    The first step can only reference edge columns. Edges must be unique and have non-null endpoints.

    Lineage is truncated by writing tables to the shared directory, from which a lost executor's partitions are rebuilt.
    """
    return propagate_with_history(edges, steps, last=1)[0]


def propagate_with_history(
    edges: DataFrame, steps: Sequence[PropagationStep], last: int
) -> list[DataFrame]:
    """Like ``propagate``, but return the results of the final ``last`` steps. Two steps cover both sides."""
    spark = edges.sparkSession
    loop_session = _create_loop_session(spark)
    layout = _EdgeLayout(
        materialize_to_parquet(edges, loop_session), steps[0].side, steps[1].side
    )
    try:
        results, visitor_nodes, resident_nodes, steps_since_checkpoint = (
            [],
            None,
            None,
            0,
        )
        for step_number, step in enumerate(steps, start=1):
            steps_since_checkpoint += 1
            if step.side == layout.resident:
                resident_nodes = layout.to_residents(step, visitor_nodes)
                nodes = resident_nodes.together()
            else:
                nodes = visitor_nodes = layout.to_visitors(step, resident_nodes)
                if step_number < len(steps) and (
                    layout.branches or steps_since_checkpoint >= CHECKPOINT_INTERVAL
                ):
                    nodes = visitor_nodes = materialize_to_parquet(visitor_nodes)
                    steps_since_checkpoint = 0
            if step_number > len(steps) - last:
                results.append(materialize_to_parquet(nodes, spark))
        return results
    finally:
        layout.release()


class _PartitionedNodes(NamedTuple):
    """Resident nodes, split into block-partitioned nodes and any hot nodes with too many edges for one block."""

    blocked: DataFrame
    hot: DataFrame | None

    def together(self) -> DataFrame:
        """Return the union of the block-partitioned and hot nodes."""
        non_hot_nodes = self.blocked.drop("_block")
        return (
            non_hot_nodes if self.hot is None else non_hot_nodes.unionByName(self.hot)
        )


class _EdgeLayout:
    """Edges partitioned into blocks by resident node, or by visitor if the resident exceeds the average block size."""

    def __init__(self, edges: DataFrame, *sides: str):
        spark, n_edges = edges.sparkSession, edges.count()
        n_tasks = max(
            2, min(spark.sparkContext.defaultParallelism, n_edges // MIN_EDGES_PER_TASK)
        )
        spark.conf.set(
            "spark.sql.shuffle.partitions",
            max(n_tasks, ceil(n_edges / MAX_NODES_PER_TASK)),
        )
        histograms = dict(
            zip(
                sides,
                run_concurrently(
                    spark, *(partial(_degree_histogram, edges, side) for side in sides)
                ),
            )
        )
        self.visitor, self.resident = sorted(
            sides, key=lambda side: sum(histograms[side].values())
        )
        visitor_column = quote_identifier(self.visitor)
        resident_column = quote_identifier(self.resident)

        # Each extra block increases visitor replication, so use as few blocks as cores and memory allow.
        self._blocks = _estimate_partition_count(
            histograms[self.visitor], n_tasks, MAX_NODES_PER_TASK
        )
        self._stripes = max(
            1, min(MAX_STRIPES, n_tasks // 2, n_edges // (n_tasks * MIN_EDGES_PER_TASK))
        )
        self._stripe_tasks = _estimate_partition_count(
            histograms[self.visitor],
            n_tasks // self._stripes,
            MAX_NODES_PER_TASK * self._stripes,
        )
        spark.conf.set("spark.sql.shuffle.partitions", self._blocks)

        self._cached: dict[str, DataFrame] = {}
        self._hot_edges = None
        edges_per_block = ceil(n_edges / self._blocks)
        if max(histograms[self.resident], default=0) > edges_per_block:
            # There are always fewer hot nodes than blocks, so they are safe to collect.
            hot_nodes = dict(
                edges.groupBy(resident_column)
                .count()
                .filter(f"count > {edges_per_block}")
                .collect()
            )
            is_hot = f"{resident_column} IN ({literals(hot_nodes)})"
            self._hot_edges = self._cache(
                "hot edges",
                edges.filter(is_hot).repartition(self._blocks, visitor_column),
            )
            edges = edges.filter(f"NOT {is_hot}")
        partitioned_edges = self._into_blocks(
            with_columns(edges, _block=f"pmod(hash({resident_column}), {self._blocks})")
        )
        self._edges = self._cache(
            "edges", partitioned_edges.sortWithinPartitions(resident_column, "_block")
        )
        routing_table = self._edges.select("_block", visitor_column).distinct()
        self._routes = self._cache(
            "routes", routing_table.repartition(self._blocks, visitor_column)
        )

    @property
    def branches(self) -> bool:
        """Whether a step reads its input more than once, so the plan grows exponentially without checkpoints."""
        return self._stripes > 1 or self._hot_edges is not None

    def to_residents(
        self, step: PropagationStep, visitor_nodes: DataFrame | None
    ) -> _PartitionedNodes:
        """Run a resident-side step. ``visitor_nodes`` is the previous result, or None for the first step."""
        edges, hot_edges = self._edges, self._hot_edges
        if visitor_nodes is not None:
            visitor_nodes = visitor_nodes.hint("shuffle_hash")
            replicas = self._into_blocks(self._routes.join(visitor_nodes, self.visitor))
            edges = edges.join(replicas.hint("shuffle_hash"), [self.visitor, "_block"])
            hot_edges = (
                None
                if hot_edges is None
                else hot_edges.join(visitor_nodes, self.visitor)
            )
        return _PartitionedNodes(
            step.apply(edges, "_block"),
            None if hot_edges is None else step.apply(hot_edges),
        )

    def to_visitors(
        self, step: PropagationStep, resident_nodes: _PartitionedNodes | None
    ) -> DataFrame:
        """Run a visitor-side step. ``resident_nodes`` is the previous result, or None for the first step.

        Each task aggregates one stripe (hash bucket) of visitor nodes across several blocks. This shuffles far
        fewer partial aggregates than having each task aggregate all visitor nodes of one block.
        """
        edges, hot_edges = self._edges, self._hot_edges
        if resident_nodes is not None:
            if self._stripes > 1:
                self._cache("residents", resident_nodes.blocked).count()
            edges = edges.join(
                resident_nodes.blocked.hint("merge"), [self.resident, "_block"]
            )
            hot_edges = (
                None
                if hot_edges is None
                else hot_edges.join(resident_nodes.hot.hint("broadcast"), self.resident)
            )
        if self._stripes > 1:
            stripe_expr = (
                f"pmod(xxhash64({quote_identifier(self.visitor)}), {self._stripes})"
            )
            stripes = (
                edges.filter(f"{stripe_expr} = {n}").coalesce(self._stripe_tasks)
                for n in range(self._stripes)
            )
            edges = reduce(DataFrame.unionByName, stripes)
        return step.apply(
            edges if hot_edges is None else edges.drop("_block").unionByName(hot_edges)
        )

    def release(self) -> None:
        """Unpersist all cached DataFrames."""
        for df in reversed(self._cached.values()):
            df.unpersist()

    def _into_blocks(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(self._blocks, "_block")

    def _cache(self, cache_key: str, df: DataFrame) -> DataFrame:
        """Persist ``df``, replacing the key's previous entry. Reads are sequential, so use disk and save memory for joins."""
        if cache_key in self._cached:
            self._cached[cache_key].unpersist()
        self._cached[cache_key] = df.persist(StorageLevel.DISK_ONLY)
        return df


def _degree_histogram(edges: DataFrame, side: str) -> dict[int, int]:
    """Count the nodes of each degree. With n edges, there are fewer than sqrt(2n) distinct degrees."""
    return dict(
        edges.groupBy(quote_identifier(side))
        .agg(*aliased_columns(_degree="count(*)"))
        .groupBy("_degree")
        .count()
        .collect()
    )


def _estimate_partition_count(
    histogram: Mapping[int, int], min_partitions: int, max_nodes: int
) -> int:
    """Estimate from a degree histogram how many edge partitions keep each within about ``max_nodes`` distinct nodes."""
    n_partitions = min_partitions
    while (
        sum(
            n_nodes * (1 - (1 - 1 / n_partitions) ** degree)
            for degree, n_nodes in histogram.items()
        )
        > max_nodes
    ):
        n_partitions += min_partitions
    return n_partitions


def _create_loop_session(spark: SparkSession) -> SparkSession:
    """Copy the caller's config into a new session, so the loop settings do not affect the caller's other queries."""
    session = spark.newSession()
    runtime_overrides = dict(spark.conf.getAll.items() - session.conf.getAll.items())
    for name, value in {**runtime_overrides, **_LOOP_SETTINGS}.items():
        session.conf.set(name, value)
    return session
