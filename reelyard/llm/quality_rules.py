"""Filter out documents that are too short, too repetitive, or outliers for their language and source.

Fixed thresholds do not generalise across sources: forums are full of exclamation marks, and manuals of symbols.
Each language and source therefore gets a baseline, a robust mean and covariance of its document statistics.
A document is rejected as an outlier if its Mahalanobis distance from that baseline is improbably large.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from reelyard.functions.sql import sql_call, aliased_columns
from reelyard.llm import gaussian
from reelyard.llm.corpus import pack_rows, unpack_rows
from reelyard.llm.robust_covariance import minimum_covariance_determinant
from reelyard.llm.text_statistics import COUNT_COLUMNS, STATISTICS, compute_text_counts
from reelyard.operators.columns import with_columns
from reelyard.operators.dedup import dedup_keep_first
from reelyard.operators.joins import skew_aware_join
from reelyard.workspace import materialize_to_parquet

# Features used for outlier detection. Each scale is a difference small enough to be negligible.
FEATURE_SCALES = {
    "word_length": 0.1,
    "diversity": 0.04,
    "symbols": 0.04,
    "capitals": 0.08,
    "digits": 0.12,
    "stops": 0.05,
    "exclamations": 0.05,
    "stutters": 0.1,
}
_VECTOR = sql_call(
    "array", (f"{STATISTICS[name]} / {scale}" for name, scale in FEATURE_SCALES.items())
)
# A document's group keys, from most to least specific: language and source, language, whole corpus.
_GROUPS = "array(to_json(array(string(lang), string(source))), to_json(array(string(lang))), '[]')"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting a document.

    ``support`` is the fraction of a group assumed to be inliers. ``confidence`` is the fraction of normally
    distributed documents that would be kept. A language and source with fewer than ``min_peers`` distinct
    documents falls back to the baseline for its language, and then to the baseline for the whole corpus.
    """

    min_words: int = 20
    max_repeated_percent: int = 30
    support: float = 0.75
    confidence: float = 0.9999
    min_peers: int = 50

    @property
    def base_failed(self) -> str:
        """SQL predicate that is true if a document fails any fixed rule."""
        return f"n_words < {self.min_words} OR 100 * n_repeat_words > {self.max_repeated_percent} * n_words"


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each document's ``doc_id``, counts, ``base_failed``, Mahalanobis ``distance`` and ``kept`` flag.

    Documents that fail the fixed rules, including empty and null texts, are rejected and excluded from the baselines.
    If all fail, the distance is null. A null language or source forms its own group. Duplicates count once in the
    baselines and get the same result within a group.
    """
    counts_df = materialize_to_parquet(
        compute_text_counts(docs, "doc_id", "lang", "source")
    )
    results_df = _apply_quality_rules(
        counts_df, _fit_group_baselines(counts_df, rules), rules
    )
    return results_df.select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "distance", "kept"
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` keeps, unchanged. Counts are computed twice to avoid shuffling text."""
    baselines_df = _fit_group_baselines(
        materialize_to_parquet(compute_text_counts(docs, "lang", "source")), rules
    )
    counts_df = compute_text_counts(
        pack_rows(docs, "text", "lang", "source"), "row", "lang", "source"
    )
    return unpack_rows(
        _apply_quality_rules(counts_df, baselines_df, rules).filter("kept")
    )


def _fit_group_baselines(counts_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Fit a baseline for each ``lang`` and ``source``, using the most specific group that is large enough."""
    features_df = counts_df.selectExpr(
        "lang", "source", f"if({rules.base_failed}, NULL, {_VECTOR}) AS vector"
    )
    members_df = materialize_to_parquet(features_df.distinct()).selectExpr(
        "*", f"posexplode({_GROUPS}) AS (level, group_key)"
    )
    candidates_df = members_df.groupBy("lang", "source", "level", "group_key").agg(
        *aliased_columns(n="count(vector)")
    )
    group_sizes_df = candidates_df.groupBy("group_key").agg(
        *aliased_columns(peers="sum(n)")
    )
    eligible_df = skew_aware_join(candidates_df, group_sizes_df, ["group_key"]).filter(
        f"peers >= {rules.min_peers} OR level = 2"
    )
    assignments_df = dedup_keep_first(eligible_df, ["lang", "source"], ["level"])
    assignments_df = materialize_to_parquet(
        assignments_df.select("lang", "source", "group_key")
    )

    training_df = skew_aware_join(
        members_df.filter("vector IS NOT NULL"),
        assignments_df.select("group_key"),
        ["group_key"],
        "left_semi",
    )
    estimates_df = minimum_covariance_determinant(
        training_df, len(FEATURE_SCALES), rules.support
    )
    return materialize_to_parquet(
        skew_aware_join(assignments_df, estimates_df, ["group_key"])
    )


def _apply_quality_rules(
    counts_df: DataFrame, baselines_df: DataFrame, rules: QualityRules
) -> DataFrame:
    max_distance = (
        gaussian.chi_square_quantile(rules.confidence, len(FEATURE_SCALES)) ** 0.5
    )
    scored_df = with_columns(
        skew_aware_join(counts_df, baselines_df, ["lang", "source"], "left"),
        base_failed=rules.base_failed,
        distance=f"sqrt({gaussian.squared_distance(_VECTOR, 'centre', 'whitening')})",
    )
    return with_columns(
        scored_df, kept=f"NOT base_failed AND distance <= {max_distance}"
    )
