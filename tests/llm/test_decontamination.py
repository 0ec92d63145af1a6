"""Tests that the q-gram filter finds every match that full alignment finds. All typos are synthetic."""

import random
import tracemalloc

import numpy as np
import pytest

from reelyard.llm import qgram_filter
from reelyard.llm.corpus import read_table
from reelyard.llm.decontamination import drop_contaminated, find_leaks
from reelyard.llm.qgram_filter import QGramIndex, MatchTolerance
from reelyard.llm.queries import benchmark_leaks
from tests.llm.support import create_documents_df, generate_text, read_rows
from tests.support import assert_same_rows, get_final_plan, create_df, collect_rows


def min_edit_distance(window, text):
    chars = np.array(list(text))
    positions = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for char in window:
        costs = np.append(
            costs[0] + 1, np.minimum(costs[:-1] + (chars != char), costs[1:] + 1)
        )
        costs = np.minimum.accumulate(costs - positions) + positions
    return int(costs.min())


def add_typos(rng, text, count, alphabet):
    for _ in range(count):
        position = rng.randrange(len(text))
        text = (
            text[:position]
            + rng.choice(["", *alphabet])
            + text[position + rng.randint(0, 1) :]
        )
    return text


def create_benchmark_df(spark, items):
    return create_df(spark, "item_id long, text string", enumerate(items))


@pytest.mark.parametrize(
    "signs, hits_at_once", [("ab", 10**6), ("abcé", 40), ("abcdefghijk", 10**6)]
)
def test_search_matches_brute_force_alignment(monkeypatch, signs, hits_at_once):
    monkeypatch.setattr(qgram_filter, "HITS_AT_ONCE", hits_at_once)
    rng = random.Random(signs)
    tolerance = MatchTolerance(window=24, max_edits=3, stride=5, min_chars=10, q=5)

    def random_string(length):
        return "".join(rng.choices(signs, k=length))

    items = [random_string(length) for length in (9, 10, 17, 24, 25, 41, 60)]
    variants = (
        add_typos(rng, rng.choice(items)[rng.choice([0, 0, 3]) :], i % 7, signs)
        for i in range(80)
    )
    texts = [
        random_string(rng.choice([0, 30]))
        + variant
        + random_string(rng.choice([0, 30]))
        for variant in variants
    ]
    expected = {}
    for item_id, item in enumerate(items[1:], start=1):
        width = min(len(item), 24)
        windows = [
            item[start : start + width]
            for start in {*range(0, len(item) - width, 5), len(item) - width}
        ]
        for text_index, text in enumerate(texts):
            edits = min(min_edit_distance(window, text) for window in windows)
            if edits <= min(width * 3 // 24, width // 5 - 1):
                expected[text_index, item_id] = edits

    matches_by_edits_desc = sorted(
        QGramIndex(items, tolerance).search(texts).tolist(), key=lambda row: -row[4]
    )
    assert {
        (text_index, item_id): edits
        for text_index, item_id, _, _, edits in matches_by_edits_desc
    } == expected
    assert len(set(expected.values())) == 4


def test_search_memory_is_bounded_for_book_length_item():
    book = generate_text("book", 20_000)
    index = QGramIndex([book], MatchTolerance())
    texts = [
        *(generate_text(seed, 2000) for seed in range(10)),
        book[5000:5300],
        book[-90:],
    ]
    tracemalloc.start()
    matches = index.search(texts)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert set(matches[:, 0]) == {10, 11} and peak_bytes < 64 * 1024**2


def test_flags_only_documents_containing_benchmark_items(spark, corpus):
    items = [
        text.upper()
        for _, text in read_rows(corpus, "benchmark")
        if len(text or "") >= 30
    ]
    docs = read_rows(corpus, "documents")
    expected = [
        (doc_id, any(item in (text or "").upper() for item in items))
        for doc_id, text, *_ in docs
    ]
    assert_same_rows(
        collect_rows(benchmark_leaks(spark, corpus).select("doc_id", "contaminated")),
        expected,
    )


def test_locates_reformatted_misspelled_and_partial_quotes(spark):
    item = generate_text("item", 50)
    prefix = "🎬  İ -- " + generate_text(1, 30) + " "
    quotes = [
        item,
        item.upper().replace(" ", " ,\n"),
        add_typos(random.Random(0), item, 12, "xyz"),
        item[50:180],
    ]
    texts = [
        *(prefix + quote + " " + generate_text(2, 30) for quote in quotes),
        prefix + item[:60],
    ]
    leaks_df = find_leaks(
        create_documents_df(spark, texts),
        create_benchmark_df(spark, [generate_text(9, 40), item]),
    )
    leaks = [row[1] for row in sorted(collect_rows(leaks_df))]
    assert leaks[0] == [
        {"item_id": 1, "start": len(prefix), "end": len(prefix + item) - 1, "edits": 0}
    ]
    assert [[leak["item_id"] for leak in doc_leaks] for doc_leaks in leaks] == [
        [1],
        [1],
        [1],
        [1],
        [],
    ]
    assert "Exchange" not in get_final_plan(leaks_df)


def test_benchmark_too_large_to_broadcast_is_searched_in_blocks(spark):
    items = [generate_text(seed, 30) for seed in range(6)]
    docs_df = create_documents_df(spark, [*items, " ".join(items), None])
    benchmark_df = create_benchmark_df(spark, items)
    expected = collect_rows(find_leaks(docs_df, benchmark_df))
    assert sum(len(leaks) for _, leaks in expected) == 12
    assert_same_rows(
        collect_rows(find_leaks(docs_df, benchmark_df, block_bytes=500)), expected
    )


def test_block_search_matches_broadcast_on_edge_cases_without_persisting_text(
    spark, odd_corpus, shared_dir
):
    docs_df, benchmark_df = (
        read_table(spark, odd_corpus, name) for name in ("documents", "benchmark")
    )
    existing_files = set(shared_dir.glob("reelyard/work-*/*.parquet"))
    for operator in (find_leaks, drop_contaminated):
        assert_same_rows(
            collect_rows(operator(docs_df, benchmark_df, block_bytes=100)),
            collect_rows(operator(docs_df, benchmark_df)),
        )
    new_files = set(shared_dir.glob("reelyard/work-*/*.parquet")) - existing_files
    assert max(file.stat().st_size for file in new_files) < 10_000


def test_rejects_tolerance_not_guaranteed_by_qgram_lemma():
    with pytest.raises(ValueError):
        MatchTolerance(window=40, max_edits=4, q=10)
