"""Tests that SimHash near-duplicate clusters match those from a brute-force pairwise comparison."""

import random

import numpy as np
import pytest
import xxhash

from reelyard.llm.hamming_index import (
    build_segments,
    plan_segments,
    find_spanning_edges,
)
from reelyard.llm.queries import near_duplicates
from reelyard.llm.simhash import drop_near_duplicates
from tests.llm.support import read_rows, split_words
from tests.support import assert_same_rows, create_df, collect_rows


def reference_fingerprint(text):
    words = split_words(text)
    shingles = (
        [words[start : start + 4] for start in range(max(1, len(words) - 3))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64(" ".join(shingle), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def group_by_hamming_distance(codes, max_distance):
    return find_connected_components(
        codes,
        (
            (a, b)
            for a in codes
            for b in codes
            if ((a ^ b) % 2**64).bit_count() <= max_distance
        ),
    )


def test_near_duplicates_match_pairwise_comparison(spark, corpus):
    docs = [
        (doc_id, reference_fingerprint(text))
        for doc_id, text, *_ in read_rows(corpus, "documents")
    ]
    cluster_ids = group_by_hamming_distance({code for _, code in docs}, 4)
    representative_ids = {
        cluster_ids[code]: doc_id
        for doc_id, code in sorted(
            (doc for doc in docs if doc[0] is not None), reverse=True
        )
    }
    expected = [
        (doc_id, f"{code:016x}", representative_ids.get(cluster_ids[code]))
        for doc_id, code in docs
    ]
    assert_same_rows(collect_rows(near_duplicates(spark, corpus)), expected)


@pytest.mark.parametrize(
    "max_distance, segments, block_codes",
    [(4, 3, 16), (4, 2, 1000), (7, 4, 5), (0, 2, 16)],
)
def test_chains_and_dense_clusters_match_brute_force_for_each_segmentation(
    spark, max_distance, segments, block_codes
):
    rng = random.Random(segments)
    codes = {0, 2**64 - 1}

    def flip_random_bits(code, n_bits):
        return code ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    for _ in range(12):
        code = rng.getrandbits(64)
        codes.update(
            code := flip_random_bits(code, rng.randint(1, max_distance + 2))
            for _ in range(25)
        )
    codes.update(flip_random_bits(code, rng.randint(1, 6)) for _ in range(400))
    signed_codes = {code - 2**63 for code in codes}
    codes_df = create_df(spark, "code long", [(code,) for code in signed_codes])
    edges = collect_rows(
        find_spanning_edges(
            codes_df, max_distance, build_segments(segments, max_distance), block_codes
        )
    )
    assert find_connected_components(signed_codes, edges) == group_by_hamming_distance(
        signed_codes, max_distance
    )
    assert len(edges) <= 8 * len(signed_codes)


def test_larger_corpora_get_wider_segments():
    assert [
        (segment.width, segment.radius) for segment in plan_segments(10**6, 4)
    ] == [(22, 1), (21, 1), (21, 0)]
    assert [
        (segment.width, segment.radius) for segment in plan_segments(10**10, 4)
    ] == [(32, 2), (32, 1)]


def test_deduplication_keeps_one_row_per_cluster(spark, odd_corpus):
    docs = read_rows(odd_corpus, "documents")
    codes = {text: reference_fingerprint(text) for _, text, *_ in docs}
    cluster_ids = group_by_hamming_distance(set(codes.values()), 4)
    docs_by_id_desc = sorted(
        docs, key=lambda row: (row[0] is None, row[0]), reverse=True
    )
    deduplicated_df = drop_near_duplicates(
        spark.read.parquet(f"{odd_corpus}/documents.parquet")
    )
    assert_same_rows(
        [row[:4] for row in collect_rows(deduplicated_df)],
        {cluster_ids[codes[row[1]]]: row for row in docs_by_id_desc}.values(),
    )
