"""Mix sources to target weights using Pareto order sampling (Rosén, 1997), in pure Spark SQL.

Each source is assigned a target size and replicated in full as many times as fit. The remainder is filled by a
fixed-size sample without replacement, where a document's inclusion probability is proportional to its priority,
capped at 1. Documents are ranked by random odds divided by inclusion odds, and the lowest values are selected.

The ranking is reduced to one threshold per source, so the texts themselves are never sorted.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelyard.functions.sql import bind, literal, literals, aliased_columns
from reelyard.llm.corpus import TEXT, WORD_COUNT, pack_rows, unpack_rows
from reelyard.operators.columns import with_columns
from reelyard.operators.joins import skew_aware_join
from reelyard.operators.ordering import (
    assign_range_partitions,
    rank_rows,
    running_aggregate,
    running_aggregates,
)
from reelyard.workspace import materialize_to_parquet


def _log_odds(probability: str) -> str:
    return bind(
        "p", f"least(greatest({probability}, 1e-15), 1 - 1e-15)", "ln(p / (1 - p))"
    )


_RANK = f"{_log_odds('draw')} - {_log_odds('scale * priority')}"


@dataclass(frozen=True)
class MixConfig:
    """Output size and sampling priority settings for source mixing.

    The output is ``budget`` times the corpus size, with at most ``max_copies`` copies of any document.
    ``size`` and ``priority`` are SQL expressions over the document columns; null and negative values count as 0.
    ``size`` defaults to the word count. Set it to ``1`` to sample a fixed number of documents instead. The
    default priority slightly favours longer texts.
    """

    budget: float = 1.0
    max_copies: int = 3
    size: str = WORD_COUNT
    priority: str = f"ln(2 + octet_length({TEXT}))"
    seed: int = 0

    def columns(self) -> list[str]:
        """Return SQL expressions for the per-document columns required for sampling."""
        return [
            "source",
            f"greatest(bigint({self.size}), 0) AS size",
            f"greatest(double({self.priority}), 0) AS priority",
            f"(shiftrightunsigned(xxhash64({self.seed}, doc_id, {TEXT}), 12) + 0.5D) / pow(2, 52) AS draw",
        ]


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, ordering sources by code point with nulls last."""
    sources = rank_rows(
        docs.select("source").distinct(), [], [F.asc_nulls_last("source")], "place"
    )
    return sources.selectExpr(
        "source",
        f"array({literals(weights)})[int((place - 1) % {len(weights)})] AS weight",
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return each document's ``size`` and number of ``copies``, with its source's ``source_size`` and ``target``.

    ``weights`` has ``source`` and ``weight`` columns; sources missing from it are not sampled. Each target is
    capped at ``max_copies`` times the source size, and the excess is redistributed to other sources by weight.
    A source's sampled size is within half a document of its target. Documents of size 0 are never selected.
    The random draw depends only on ids, texts and the seed, so reruns are deterministic and duplicate rows are
    sampled together as one document.
    """
    doc_stats = materialize_to_parquet(docs.selectExpr("doc_id", *config.columns()))
    plan = _with_copies(doc_stats, _compute_quotas(doc_stats, weights, config))
    return plan.select("doc_id", "source", "size", "source_size", "target", "copies")


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return each row unchanged, repeated as many times as ``plan_mix`` specifies."""
    quotas = _compute_quotas(
        materialize_to_parquet(docs.selectExpr(*config.columns())), weights, config
    )
    plan = _with_copies(pack_rows(docs, *config.columns()), quotas)
    return unpack_rows(plan.selectExpr("row", "explode(array_repeat(0, copies))"))


def _with_target_sizes(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``target`` by water-filling: each source's weight times a common fill level, up to its cap.

    Sources reach their caps in order of size per weight. Each prefix of that order, assumed to be the capped set,
    gives a candidate level. A wrong prefix underestimates the level, so the true level is the maximum.
    """
    order = ["size_per_weight", "source"]
    partitioned = assign_range_partitions(
        with_columns(
            sources.filter("weight > 0"), size_per_weight="source_size / weight"
        ),
        [],
        order,
    )
    partitioned = running_aggregate(
        partitioned, [], order, "source_size", "size_before"
    )
    partitioned = running_aggregate(
        partitioned, [], order, "weight", "weight_before", "all_weight"
    )
    total_budget = config.budget * (sources.agg(F.sum("source_size")).first()[0] or 0)
    remaining_budget = (
        f"{literal(float(total_budget))} - {config.max_copies} * nvl(size_before, 0)"
    )
    remaining_weight = "greatest(all_weight - nvl(weight_before, 0), weight)"
    level = partitioned.selectExpr(
        f"nvl(max(({remaining_budget}) / {remaining_weight}), 0)"
    ).first()[0]
    return with_columns(
        sources,
        target=f"least({literal(level)} * nvl(weight, 0), {config.max_copies} * source_size)",
    )


def _compute_sampling_scales(candidates: DataFrame) -> DataFrame:
    """Compute the per-source ``scale`` from priorities to inclusion probabilities that fills the ``remainder``.

    The highest priorities saturate at probability 1 first, and the others share the remaining size. As with
    target sizes, the true scale is the maximum over all candidate saturation points.
    """
    keys, order = ["source"], [F.desc("priority")]
    tiers = candidates.groupBy("source", "remainder", "priority").agg(
        *aliased_columns(size="sum(size)")
    )
    # Sum as decimals so that the result does not depend on row order.
    sums = {
        "size_before": "size",
        "mass_before": "CAST(priority * size AS decimal(38, 9))",
    }
    cumulative = running_aggregates(
        assign_range_partitions(tiers, keys, order),
        keys,
        order,
        sums,
        {"mass": "mass_before"},
    )
    candidate_scale = "try_divide(remainder - nvl(size_before, 0), double(mass - nvl(mass_before, 0)))"
    return cumulative.groupBy("source").agg(
        *aliased_columns(scale=f"max({candidate_scale})")
    )


def _select_candidates(doc_stats: DataFrame, quotas: DataFrame) -> DataFrame:
    return skew_aware_join(
        doc_stats.filter("size > 0"), quotas.filter("remainder > 0"), ["source"]
    )


def _compute_quotas(
    doc_stats: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each source's number of full copies (``whole``) and the rank threshold (``cut``) for one extra copy."""
    sources = doc_stats.groupBy("source").agg(*aliased_columns(source_size="sum(size)"))
    weights = weights.groupBy("source").agg(
        *aliased_columns(weight="greatest(double(max(weight)), 0)")
    )
    targets = _with_target_sizes(
        materialize_to_parquet(skew_aware_join(sources, weights, ["source"], "left")),
        config,
    )
    quotas = with_columns(
        targets, whole="int(nvl(floor(try_divide(target, source_size)), 0))"
    )
    quotas = with_columns(quotas, remainder="target - whole * source_size")
    quotas = materialize_to_parquet(
        skew_aware_join(
            quotas,
            _compute_sampling_scales(_select_candidates(doc_stats, quotas)),
            ["source"],
            "left",
        )
    )

    ranked = with_columns(_select_candidates(doc_stats, quotas), rank=_RANK)
    rank_sizes = ranked.groupBy("source", "remainder", "rank").agg(
        *aliased_columns(size="sum(size)")
    )
    cumulative = running_aggregate(
        assign_range_partitions(rank_sizes, ["source"], ["rank"]),
        ["source"],
        ["rank"],
        "size",
        "ahead",
    )
    thresholds = (
        cumulative.filter("nvl(ahead, 0) + size / 2 < remainder")
        .groupBy("source")
        .agg(*aliased_columns(cut="max(rank)"))
    )
    return materialize_to_parquet(
        skew_aware_join(quotas, thresholds, ["source"], "left")
    )


def _with_copies(doc_stats: DataFrame, quotas: DataFrame) -> DataFrame:
    copies_sql = f"if(size = 0, 0, whole + if({_RANK} <= cut, 1, 0))"
    return with_columns(
        skew_aware_join(doc_stats, quotas, ["source"]), copies=copies_sql
    )
