"""Score texts with an n-gram model whose counts are stored in a log-frequency Bloom filter.

All training n-grams are counted with per-task pre-aggregation, and the filter is sharded by hash range, so
frequent words cause no skew. A model within the size threshold is broadcast and scores texts without a shuffle.
For a larger model, the distinct n-grams of each block of texts are shuffled to their shards instead. Both
strategies produce the same scores. Shuffled n-grams are sorted and packed into a few bytes each.

Each shard also stores exact token counts for a unigram baseline. Tokens are identified by 63-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from reelyard.llm import count_filter, varints
from reelyard.llm.arrays import lengths_to_offsets, slice_by_bytes
from reelyard.llm.corpus import TEXT, TEXT_BYTES
from reelyard.llm.ngrams import KeySpace, NGrams, is_token
from reelyard.llm.workers import batches_of, ship_library
from reelyard.operators.columns import with_columns
from reelyard.workspace import checkpoint, materialize_to_parquet

BROADCAST_BYTES = 256 * 1024**2
PART_BYTES = 16 * 1024**2
COUNT_BYTES = 8 * 1024**2
SCORE_BYTES = 1024**2

_NUM_LEVELS = count_filter.MAX_LEVEL + 1
_KEYS_SCHEMA = "shard int, gaps binary, tails binary"
_SHARD_SCHEMA = (
    "shard int, words binary, tokens binary, counts binary, n_tokens long, mass double"
)
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)

Lookup = Callable[[np.ndarray], tuple[np.ndarray, ...]]
"""From sorted, distinct keys to their levels and exact counts."""


@dataclass(frozen=True)
class ModelSummary:
    """Model metadata required for scoring. ``mass`` is the sum of the quantised token counts."""

    space: KeySpace
    train_tokens: int
    vocabulary: int
    mass: float
    filter_words: int

    @property
    def n_bytes(self) -> int:
        """Total size of all shards in bytes."""
        return 8 * self.filter_words + 16 * self.vocabulary


@dataclass(frozen=True)
class LanguageModel:
    """A trained n-gram model: a DataFrame with one row per shard, plus summary metadata."""

    shards: DataFrame
    summary: ModelSummary


@dataclass(frozen=True)
class _ShardCounts:
    """In-memory counts for consecutive shards starting at ``first``. ``counts`` indexes into ``distinct_counts``."""

    n_shards: int
    first: int
    sizes: np.ndarray
    words: np.ndarray
    tokens: np.ndarray
    distinct_counts: np.ndarray
    counts: np.ndarray

    @classmethod
    def load(
        cls, shards: pa.Table | pa.RecordBatch, shard_ids: range, n_shards: int
    ) -> _ShardCounts:
        """Load rows sorted by shard. Any of the ``shard_ids`` without a row is treated as an empty shard."""
        sizes = np.zeros(len(shard_ids), np.int64)
        sizes[shards["shard"].to_numpy() - shard_ids.start] = (
            pc.binary_length(shards["words"]).to_numpy() // 8
        )
        buffers = (
            b"".join(shards[name].to_pylist()) for name in ("words", "tokens", "counts")
        )
        words, tokens, counts = (np.frombuffer(buffer, np.uint64) for buffer in buffers)
        distinct_counts, inverse = np.unique(counts, return_inverse=True)
        count_indices = inverse.astype(np.min_scalar_type(len(distinct_counts)))
        return cls(
            n_shards,
            shard_ids.start,
            sizes,
            words,
            tokens,
            distinct_counts,
            count_indices,
        )

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the level of each key, and its exact count if it is a token."""
        shard = count_filter.get_shard_ids(keys, self.n_shards) - self.first
        levels = count_filter.probe_levels(
            keys, self.words, lengths_to_offsets(self.sizes)[shard], self.sizes[shard]
        )
        exact_counts = np.zeros(len(keys), np.int64)
        if len(self.tokens):
            key_idx = np.flatnonzero(is_token(keys))
            pos = np.minimum(
                np.searchsorted(self.tokens, keys[key_idx]), len(self.tokens) - 1
            )
            exact_counts[key_idx] = self.distinct_counts[self.counts[pos]] * (
                self.tokens[pos] == keys[key_idx]
            )
        return levels, exact_counts


def train_language_model(docs: DataFrame, order: int = 2) -> LanguageModel:
    """Train a model by counting all n-grams of up to ``order`` tokens.

    A null text contributes only an end-of-text marker. Duplicate rows are all counted.
    """
    ship_library(docs.sparkSession)
    text_bytes = docs.selectExpr(f"nvl(sum(octet_length({TEXT})), 0)").first()[0]
    key_space = KeySpace.sized_for(text_bytes, order)
    partial_counts = docs.selectExpr(f"{TEXT_BYTES} AS text").mapInArrow(
        lambda batches: _count(batches, key_space), f"{_KEYS_SCHEMA}, counts binary"
    )

    def build_shard(
        shard: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield _build_model_shard(shard[0], batches, key_space)

    shards = materialize_to_parquet(
        partial_counts.groupBy("shard").applyInArrow(build_shard, _SHARD_SCHEMA)
    )
    n_tokens, vocab_size, mass, n_words = shards.selectExpr(
        "sum(n_tokens)",
        "sum(length(tokens) div 8)",
        "sum(CAST(mass AS decimal(38, 6)))",
        "sum(length(words) div 8)",
    ).first()
    return LanguageModel(
        shards,
        ModelSummary(
            key_space, n_tokens or 0, vocab_size or 0, float(mass or 0), n_words or 0
        ),
    )


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    prior_strength: float = 500.0,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` and two log10 probabilities for each document.

    ``score`` comes from the n-gram model, and ``base_score`` from exact unigram counts with add-one smoothing.
    ``n_known`` counts the tokens seen in training. A null or empty text is scored as just the end-of-text marker.
    A model trained on empty input contains only the unknown token, so it scores every text 0.
    """
    summary = model.summary
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", f"{TEXT_BYTES} AS text")
    if summary.n_bytes > broadcast_bytes:
        return _score_with_shuffle(texts, model, prior_strength)
    broadcasts = list(_broadcast_in_chunks(model))

    def look_up(keys: np.ndarray) -> tuple[np.ndarray, ...]:
        shard_ids = count_filter.get_shard_ids(keys, summary.space.n_shards)
        boundaries = np.searchsorted(
            shard_ids, [chunk.value.first for chunk in broadcasts[1:]]
        )
        results = (
            chunk.value.look_up(chunk_keys)
            for chunk, chunk_keys in zip(broadcasts, np.split(keys, boundaries))
        )
        return tuple(map(np.concatenate, zip(*results)))

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, SCORE_BYTES):
            yield _score_batch(
                block["doc_id"], block["text"], look_up, summary, prior_strength
            )

    # The model takes up most of a worker's memory, so use small batches and materialize the scores immediately.
    with batches_of(docs.sparkSession, 4 * SCORE_BYTES):
        scores = materialize_to_parquet(
            texts.mapInArrow(score_partition, _SCORES_SCHEMA)
        )
    for chunk in broadcasts:
        chunk.destroy()
    return scores


def _blocks(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"], max_bytes)
    )


def _count(
    batches: Iterator[pa.RecordBatch], key_space: KeySpace
) -> Iterator[pa.RecordBatch]:
    for block in _blocks(batches, COUNT_BYTES):
        ngrams = NGrams(block["text"].to_pylist(), key_space)
        keys, counts = np.unique(ngrams.keys[ngrams.valid], return_counts=True)
        yield key_space.pack(keys, counts=counts)


def _build_model_shard(
    shard: pa.Scalar, batches: Iterator[pa.RecordBatch], key_space: KeySpace
) -> pa.RecordBatch:
    keys = np.empty(0, np.uint64)
    counts = np.empty(0, np.int64)
    for batch in batches:
        keys, inverse = np.unique(
            np.append(keys, key_space.unpack(batch)[0]), return_inverse=True
        )
        counts = np.bincount(
            inverse, np.append(counts, varints.unpack(batch["counts"])[0])
        ).astype(np.int64)
    token_counts = counts[is_token(keys)]
    return pa.record_batch(
        {
            "shard": pa.array([shard]),
            "words": [count_filter.build_shard(keys, counts).tobytes()],
            "tokens": [keys[is_token(keys)].tobytes()],
            "counts": [token_counts.tobytes()],
            "n_tokens": [token_counts.sum()],
            "mass": [count_filter.expected_counts(np.frexp(token_counts)[1]).sum()],
        }
    )


def _broadcast_in_chunks(model: LanguageModel) -> Iterator[Broadcast]:
    """Broadcast a few shards at a time so that the driver never holds the whole model in memory."""
    n_shards = model.summary.space.n_shards
    shards_per_chunk = max(1, n_shards * PART_BYTES // (model.summary.n_bytes + 1))
    for start in range(0, n_shards, shards_per_chunk):
        shard_ids = range(start, min(start + shards_per_chunk, n_shards))
        shards = (
            model.shards.filter(f"shard BETWEEN {start} AND {shard_ids[-1]}")
            .toArrow()
            .sort_by("shard")
        )
        yield model.shards.sparkSession.sparkContext.broadcast(
            _ShardCounts.load(shards, shard_ids, n_shards)
        )


def _score_batch(
    ids: pa.Array,
    texts: pa.Array,
    look_up: Lookup,
    summary: ModelSummary,
    prior_strength: float,
) -> pa.RecordBatch:
    ngrams = NGrams(texts.to_pylist(), summary.space)
    distinct_keys, inverse = np.unique(ngrams.keys, return_inverse=True)
    inverse = inverse.reshape(ngrams.keys.shape)
    levels, exact_counts = look_up(distinct_keys)
    unigram_counts = exact_counts[inverse[0]]
    vocab_size = summary.vocabulary + 1
    return pa.record_batch(
        {
            "doc_id": ids,
            "n_tokens": ngrams.n_tokens,
            "n_known": ngrams.per_text(np.sign(unigram_counts)),
            "base_score": ngrams.per_text(
                np.log10((unigram_counts + 1) / (summary.train_tokens + vocab_size))
            ),
            "score": ngrams.per_text(
                np.log10(
                    ngrams.probabilities(
                        levels[inverse], summary.mass + vocab_size, prior_strength
                    )
                )
            ),
        }
    )


def _score_with_shuffle(
    texts: DataFrame, model: LanguageModel, prior_strength: float
) -> DataFrame:
    summary = model.summary
    key_space = model.summary.space

    def compress_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"content": [_compress_batch(block)]})
            for block in _blocks(batches, COUNT_BYTES)
        )

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, content in zip(batch["block"], batch["content"]):
                keys = np.sort(
                    NGrams(
                        _decompress_batch(content)["text"].to_pylist(), key_space
                    ).keys,
                    axis=None,
                )
                requests = key_space.pack(keys[np.append(True, keys[1:] != keys[:-1])])
                yield requests.append_column(
                    "block", pa.repeat(block_id, requests.num_rows)
                )

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        # Sorting by shard aligns the responses with the block's sorted keys.
        packed_counts = varints.unpack(responses.sort_by("shard")["found"])[0].view(
            np.int64
        )
        counts = (packed_counts % _NUM_LEVELS).astype(
            np.uint8
        ), packed_counts // _NUM_LEVELS
        rows = _decompress_batch(block["content"][0])
        return pa.table(
            _score_batch(
                rows["doc_id"],
                rows["text"],
                lambda keys: counts,
                summary,
                prior_strength,
            )
        )

    blocks = checkpoint(
        with_columns(
            texts.mapInArrow(compress_blocks, "content binary"),
            block="monotonically_increasing_id()",
        )
    )
    requests = blocks.mapInArrow(build_requests, f"{_KEYS_SCHEMA}, block long")
    # Shard rows have a null block id, so each sorts immediately before its lookup requests.
    colocated = requests.unionByName(
        model.shards, allowMissingColumns=True
    ).repartition("shard")
    responses = colocated.sortWithinPartitions("shard", "block").mapInArrow(
        lambda batches: _lookup_shard_keys(batches, key_space),
        "block long, shard int, found binary",
    )
    with batches_of(texts.sparkSession, 4 * SCORE_BYTES):
        return materialize_to_parquet(
            blocks.groupBy("block")
            .cogroup(responses.groupBy("block"))
            .applyInArrow(score_block, _SCORES_SCHEMA)
        )


def _compress_batch(block: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, block.schema, options=options) as writer:
        writer.write_batch(block)
    return sink.getvalue().to_pybytes()


def _decompress_batch(content: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(
        content.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()


def _lookup_shard_keys(
    batches: Iterator[pa.RecordBatch], key_space: KeySpace
) -> Iterator[pa.RecordBatch]:
    """Look up each requested key in its shard, packing its exact count and level into one integer in ``found``."""
    shard_counts = None
    for batch in batches:
        shard_ids, start_indices = np.unique(
            batch["shard"].to_numpy(), return_index=True
        )
        for shard_id, (start, stop) in zip(
            shard_ids.tolist(), pairwise([*start_indices, batch.num_rows])
        ):
            if shard_counts is None or shard_counts.first != shard_id:
                shard_row = (
                    batch[start : start + 1]
                    .drop_columns(["block", "gaps", "tails"])
                    .drop_null()
                )
                shard_counts = _ShardCounts.load(
                    shard_row, range(shard_id, shard_id + 1), key_space.n_shards
                )
            requests = (
                batch[start:stop]
                .select(["block", "shard", "gaps", "tails"])
                .drop_null()
            )
            keys, lengths = key_space.unpack(requests)
            levels, exact_counts = shard_counts.look_up(keys)
            packed_counts = varints.pack(
                exact_counts * _NUM_LEVELS + levels, lengths_to_offsets(lengths)
            )
            yield requests.select(["block", "shard"]).append_column(
                "found", packed_counts
            )
