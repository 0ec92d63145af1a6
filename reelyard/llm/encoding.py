"""Encode texts as token ids using a tokenizer from the ``tokenizers`` library.

A byte-level BPE tokenizer never merges across a space that is followed by a visible character. Texts are
therefore split at those spaces and only uncached pieces are tokenized, which produces the same ids several times
faster. All other tokenizer types encode each text in full.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from reelyard.llm.arrays import list_array, lengths_to_offsets

PIECES_PER_CALL = 256
MEMO_BYTES = 32 * 1024**2
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_WIDE_SPACE_LEADS = (0xC2, 0xE1, 0xE2, 0xE3)


class Encoder:
    """Tokenizer built from a JSON definition, with truncation, padding and special token insertion disabled."""

    def __init__(self, definition: str):
        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        vocabulary = self._tokenizer.get_vocab()
        self.n_ids = max(vocabulary.values()) + 1
        self._by_pieces = _is_plain_byte_level(config) and vocabulary.keys() >= set(
            ByteLevel.alphabet()
        )

        added_tokens = {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        self._token_bytes = np.zeros(self.n_ids, np.int32)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._token_bytes[list(added_tokens)] = [
            len(content) for content in added_tokens.values()
        ]
        self._opens_word = np.arange(256) > ord(" ")
        self._opens_word[
            [*_WIDE_SPACE_LEADS, *(content[0] for content in added_tokens.values())]
        ] = False
        self._known = pa.array([], pa.large_binary())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of UTF-8 texts and their offsets, including the final end offset."""
        if not self._by_pieces:
            encoded = [self._ids(text.as_py()) for text in texts]
            return np.concatenate(encoded), lengths_to_offsets(
                [len(ids) for ids in encoded]
            )

        content, text_offsets = _get_bytes_and_offsets(texts)
        boundaries = self._word_starts(content)
        boundaries[text_offsets] = True
        boundaries = np.flatnonzero(boundaries)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(content)]
        encoded = self._recall(
            pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)
        )
        return (
            encoded.values.to_numpy(),
            encoded.offsets.to_numpy()[np.searchsorted(boundaries, text_offsets)],
        )

    def _recall(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids of each piece, encoding only cache misses.

        New pieces are cached until the cache is full. No eviction is needed, as frequent pieces appear early.
        """
        dict_array = pieces.dictionary_encode()
        # Build the hash table from the input pieces rather than the cache to keep it small.
        match_indices = pc.index_in(self._known, dict_array.dictionary)
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(dict_array.dictionary)), hit_indices)
        new_pieces = dict_array.dictionary.take(miss_indices)
        new_ids = self._encode_pieces(new_pieces)
        ids = pa.concat_arrays(
            [self._known_ids.filter(match_indices.is_valid()), new_ids]
        )
        if (
            self._known.nbytes
            + self._known_ids.nbytes
            + new_pieces.nbytes
            + new_ids.nbytes
            <= MEMO_BYTES
        ):
            self._known = pa.concat_arrays([self._known, new_pieces])
            self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
        return ids.take(np.argsort(np.append(hit_indices, miss_indices))).take(
            dict_array.indices
        )

    def _ids(self, text: bytes) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast(
                [text.decode()], add_special_tokens=False
            )[0].ids,
            np.uint32,
        )

    def _word_starts(self, content: np.ndarray) -> np.ndarray:
        """Return a mask over all offsets, including the end, of where a token starts regardless of preceding text."""
        is_word_start = np.zeros(len(content) + 1, bool)
        space_offsets = np.flatnonzero(content[:-1] == ord(" "))
        is_word_start[space_offsets] = self._opens_word[content[space_offsets + 1]]
        return is_word_start

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode pieces, batching those that start a word, and split the ids per piece by token byte length."""
        content, offsets = _get_bytes_and_offsets(pieces)
        is_batch_start = ~self._word_starts(content)[offsets]
        is_batch_start[:-1] |= np.diff(offsets) < 2
        is_batch_start[::PIECES_PER_CALL] = True
        id_batches = [
            self._ids(content[start:end].tobytes())
            for start, end in pairwise(offsets[is_batch_start])
        ]
        ids = np.concatenate([np.empty(0, np.uint32), *id_batches])
        return list_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )


@lru_cache(maxsize=2)
def load_encoder(definition: str) -> Encoder:
    """Return the encoder for a definition, cached across tasks on the same worker."""
    return Encoder(definition)


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and not any(
            " " in token["content"]
            or token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            for token in config["added_tokens"]
        )
    )


def _get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and value offsets of a binary array, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, content = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
