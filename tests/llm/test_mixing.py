"""Tests that source mixing meets its size targets with the expected inclusion probabilities."""

from collections import Counter, defaultdict
from itertools import cycle

import pytest

from reelyard.llm.mixing import MixConfig, mix_sources, plan_mix
from reelyard.llm.queries import source_mix
from tests.llm.support import read_rows, split_words
from tests.support import assert_same_rows, create_df, collect_rows


def compute_redistributed_targets(sizes):
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([1, 2, 3])
        )
    )
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        remaining_budget = sum(sizes.values()) - sum(capped_targets.values())
        shares = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: 3.0 * sizes[source]
            for source in uncapped_weights
            if shares[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped_targets | shares
        capped_targets |= newly_capped


def numbered(spark, n_docs, source_expr="'web'"):
    return spark.range(n_docs).selectExpr(
        "id AS doc_id",
        "repeat('word ', int(1 + id % 7)) AS text",
        f"{source_expr} AS source",
    )


def create_weights_df(spark, **weights_by_source):
    return create_df(spark, "source string, weight double", weights_by_source.items())


def test_each_source_is_within_half_a_document_of_target_size(spark, corpus):
    docs = read_rows(corpus, "documents")
    sizes = Counter()
    for _, text, _, source in docs:
        sizes[source] += len(split_words(text))
    targets = compute_redistributed_targets(sizes)
    mix_rows = collect_rows(source_mix(spark, corpus))
    expected = [
        (doc_id, len(split_words(text)), sizes[source], targets[source])
        for doc_id, text, _, source in docs
    ]
    assert_same_rows([row[:4] for row in mix_rows], expected)

    sampled_sizes = Counter()
    doc_sizes_by_source = defaultdict(Counter)
    for doc_id, size, _, _, n_words, copies, source in mix_rows:
        assert n_words == copies * size and 0 <= copies <= 3
        sampled_sizes[source] += n_words
        doc_sizes_by_source[source][doc_id] += size
    assert all(
        abs(sampled_sizes[source] - targets[source])
        <= max(doc_sizes_by_source[source].values()) / 2
        for source in sizes
    )


def test_sample_has_fixed_size_and_is_proportional_to_priority(spark):
    config = MixConfig(budget=1.25, size="1", priority="1 + doc_id % 4")
    plan_df = plan_mix(numbered(spark, 20_000), create_weights_df(spark, web=1), config)
    extra_copies = dict(
        collect_rows(
            plan_df.selectExpr("doc_id % 4 AS kind", "copies - 1 AS extra")
            .groupBy("kind")
            .sum("extra")
        )
    )
    assert sum(extra_copies.values()) == 5000
    assert extra_copies == pytest.approx({0: 500, 1: 1000, 2: 1500, 3: 2000}, abs=100)


def test_remaining_sample_stays_proportional_when_inclusion_probability_is_capped(
    spark,
):
    config = MixConfig(
        budget=0.5, size="1", priority="array(1000, 1, 4, 0)[int(doc_id % 4)]"
    )
    plan_df = plan_mix(numbered(spark, 40_000), create_weights_df(spark, web=1), config)
    sampled_counts = dict(
        collect_rows(
            plan_df.selectExpr("doc_id % 4 AS kind", "copies")
            .groupBy("kind")
            .sum("copies")
        )
    )
    assert (
        sampled_counts[0],
        sampled_counts[1] + sampled_counts[2],
        sampled_counts[3],
    ) == (10_000, 10_000, 0)
    assert sampled_counts[1] == pytest.approx(2000, abs=100)


def test_mix_replicates_rows_as_planned_regardless_of_partitioning(spark):
    docs_df = numbered(
        spark,
        600,
        "CASE WHEN id < 20 THEN 'rare' WHEN id < 100 THEN 'unlisted' ELSE 'web' END",
    )
    weights_df = create_weights_df(spark, rare=5, web=1, absent=9)
    planned_copies = dict(
        collect_rows(plan_mix(docs_df, weights_df).select("doc_id", "copies"))
    )
    assert {planned_copies[doc_id] for doc_id in range(20)} == {3} and {
        planned_copies[doc_id] for doc_id in range(20, 100)
    } == {0}
    assert Counter(
        row[0] for row in collect_rows(mix_sources(docs_df.repartition(5), weights_df))
    ) == Counter(planned_copies)
