"""Tests that Bloom filter model scores approximate exact-count scores and that baseline scores are exact."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from reelyard.llm import count_filter, language_model, varints
from reelyard.llm.arrays import lengths_to_offsets
from reelyard.llm.ngrams import KeySpace, NGrams
from reelyard.llm.queries import language_model_scores
from tests.llm.support import create_documents_df, generate_text, read_rows, split_words
from tests.support import assert_same_rows, collect_rows


def tokenize(text):
    return [*split_words(text), None]


def is_held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2


def extract_ngrams(text, order):
    padded_tokens = (None, *tokenize(text))
    return [
        [padded_tokens[end - n : end] for n in range(1, min(order, end) + 1)]
        for end in range(2, len(padded_tokens) + 1)
    ]


def test_baseline_scores_match_exact_counts(spark, corpus):
    docs = read_rows(corpus, "documents")
    counts = Counter(
        token
        for doc_id, text, *_ in docs
        if not is_held_out(doc_id)
        for token in tokenize(text)
    )
    total, expected = counts.total(), []
    for doc_id, text, *_ in docs:
        token_counts = [counts[token] for token in tokenize(text)]
        score = math.fsum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        expected.append(
            (
                doc_id,
                is_held_out(doc_id),
                len(token_counts),
                sum(map(bool, token_counts)),
                total,
                score,
            )
        )
    scored_rows = collect_rows(language_model_scores(spark, corpus))
    assert_same_rows([row[:-1] for row in scored_rows], expected)
    assert all(-math.inf < row[-1] < 0 for row in scored_rows)


def test_count_filter_never_underestimates_and_rarely_overestimates_levels():
    rng = np.random.default_rng(0)
    keys = rng.integers(0, 2**64, 60_000, np.uint64)
    counts = np.append(rng.zipf(2, 30_000), [0] * 30_000)
    shard = count_filter.build_shard(keys[:30_000], counts[:30_000])
    levels = count_filter.probe_levels(
        keys, shard, np.zeros(len(keys), int), np.full(len(keys), len(shard))
    )
    true_levels = np.array([int(count).bit_length() for count in counts])
    assert (levels >= true_levels).all() and (levels > true_levels).mean() < 0.02


@pytest.mark.parametrize(
    "lists",
    [
        [],
        [[]],
        [[0], [], [127, 128, 2**64 - 1]],
        [[2**bits + delta for delta in (-1, 0)] for bits in range(64)],
    ],
)
def test_varints_round_trip(lists):
    values = [value for sublist in lists for value in sublist]
    lengths = [len(sublist) for sublist in lists]
    packed = varints.pack(np.array(values, np.uint64), lengths_to_offsets(lengths))
    assert [part.tolist() for part in varints.unpack(packed)] == [values, lengths]


@pytest.mark.parametrize("text_bytes", [0, 10**9, 10**14, 10**17])
def test_packed_keys_round_trip_at_any_corpus_size(text_bytes):
    key_space = KeySpace.sized_for(text_bytes, 3)
    blocks = [
        np.unique(NGrams([generate_text(seed, 3000).encode(), b""], key_space).keys)
        for seed in range(3)
    ]
    batch = pa.concat_batches([key_space.pack(keys) for keys in blocks])
    keys, lengths = key_space.unpack(batch)
    assert keys.tolist() == np.concatenate(blocks).tolist()
    assert (
        count_filter.get_shard_ids(keys, key_space.n_shards).tolist()
        == np.repeat(batch["shard"].to_numpy(), lengths).tolist()
    )


def test_short_keys_pack_compactly_with_low_collision_rate():
    text = generate_text("keys", 200_000)
    key_space = KeySpace.sized_for(len(text.encode()), 2)
    padded_tokens = (None, *tokenize(text))
    bigram_keys = np.unique(NGrams([text.encode()], key_space).keys[1])
    assert len(bigram_keys) == pytest.approx(
        len(set(zip(padded_tokens, padded_tokens[1:]))), rel=0.001
    )
    assert key_space.pack(bigram_keys).nbytes < 3.2 * len(bigram_keys)


@pytest.mark.parametrize("order", [1, 3])
def test_scores_match_quantized_count_reference(spark, order):
    training_texts = [generate_text(seed % 40, 300) for seed in range(60)]
    texts = [generate_text(3, 300), generate_text("new", 300), "", "a b"]
    counts = Counter(
        ngram
        for text in training_texts
        for ngrams in extract_ngrams(text, order)
        for ngram in ngrams
    )
    upper_bounds = {ngram: 2 ** count.bit_length() for ngram, count in counts.items()}
    quantized_counts = Counter(
        {
            ngram: math.sqrt(bound / 2 * (bound - 1))
            for ngram, bound in upper_bounds.items()
        }
    )
    unigram_total = (
        sum(count + 1 for ngram, count in quantized_counts.items() if len(ngram) == 1)
        + 1
    )

    def log_probability(ngrams):
        probability = (quantized_counts[ngrams[0]] + 1) / unigram_total
        for ngram in ngrams[1:]:
            probability = (quantized_counts[ngram] + 5 * probability) / (
                quantized_counts[ngram[:-1]] + 5
            )
        return math.log10(probability)

    model = language_model.train_language_model(
        create_documents_df(spark, training_texts), order
    )
    scored_rows = sorted(
        collect_rows(
            language_model.score_texts(
                create_documents_df(spark, texts), model, prior_strength=5
            )
        )
    )
    expected = [
        sum(map(log_probability, extract_ngrams(text, order))) for text in texts
    ]
    assert [row[-1] for row in scored_rows] == pytest.approx(expected, rel=0.01)


def test_ngram_model_outperforms_baseline_on_held_out_texts(spark, sample_dir):
    held_out_df = language_model_scores(spark, sample_dir).filter("held_out")
    [(model_score, baseline_score)] = collect_rows(
        held_out_df.selectExpr("sum(score)", "sum(base_score)")
    )
    assert model_score > baseline_score


@pytest.mark.parametrize("training", ["doc_id < 2", "true"])
def test_sharded_scoring_matches_multipart_broadcast_scoring(
    spark, odd_corpus, monkeypatch, training
):
    docs_df = spark.read.parquet(f"{odd_corpus}/documents.parquet").repartition(3)
    model = language_model.train_language_model(docs_df.filter(training))
    monkeypatch.setattr(language_model, "PART_BYTES", model.summary.n_bytes // 3)
    sharded_scores = collect_rows(
        language_model.score_texts(docs_df, model, broadcast_bytes=0)
    )
    assert_same_rows(
        sharded_scores, collect_rows(language_model.score_texts(docs_df, model))
    )


def test_sharded_scoring_returns_no_rows_for_empty_input(spark):
    model = language_model.train_language_model(create_documents_df(spark, ["a b"]))
    assert (
        collect_rows(
            language_model.score_texts(
                create_documents_df(spark, []), model, broadcast_bytes=0
            )
        )
        == []
    )
