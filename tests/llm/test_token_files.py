"""Tests that token files store the tokenizer's exact token IDs in order and support random access."""

import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelyard.errors import LoadError
from reelyard.llm import encoding, token_files
from reelyard.llm.queries import token_export
from reelyard.llm.token_files import TokenLayout, TokenSequences
from tests.llm.support import create_documents_df, generate_text, read_rows
from tests.support import assert_same_rows, collect_rows, settings

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\u2003",
    "\x85",
    "\x1c",
    "a",
    "é",
    "'s",
    "'",
    "1",
    "<",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(token_files.default_tokenizer())


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def both_ways(request):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], request.param).read_text(
        encoding="utf-8"
    )
    return encoding.load_encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def encode_token_ids(tokenizer, text, end_id=0):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]


@examples(max_examples=400, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=25).map(
            "".join
        ),
        min_size=1,
    )
)
def test_chunked_encoding_matches_full_text_encoding(both_ways, texts):
    encoder, tokenizer = both_ways
    ids, offsets = encoder.encode(pa.array(["skipped", *texts]).cast(pa.binary())[1:])
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        encode_token_ids(tokenizer, text)[:-1] for text in texts
    ]


def test_full_cache_does_not_change_token_ids(tokenizer, monkeypatch):
    monkeypatch.setattr(encoding, "MEMO_BYTES", 20_000)
    encoder = encoding.Encoder(tokenizer.to_str())
    for text in (generate_text(seed, 500) for seed in range(6)):
        assert (
            encoder.encode(pa.array([text.encode()]))[0].tolist()
            == encode_token_ids(tokenizer, text)[:-1]
        )


def test_documents_round_trip_in_doc_id_order(spark, corpus, tokenizer):
    exported_rows = sorted(
        collect_rows(token_export(spark, corpus).drop("file")), key=lambda row: row[1]
    )
    encoded_docs = [
        (row[0], np.array(encode_token_ids(tokenizer, row[1]), "<u4"))
        for row in read_rows(corpus, "documents")
    ]
    assert_same_rows(
        [(row[0], *row[2:]) for row in exported_rows],
        [(doc_id, len(ids), zlib.crc32(ids)) for doc_id, ids in encoded_docs],
    )
    assert [row[1] for row in exported_rows] == np.cumsum(
        [0, *(row[2] for row in exported_rows)]
    )[:-1].tolist()
    assert exported_rows == sorted(
        exported_rows, key=lambda row: (row[0] is not None, row[0] or 0)
    )


def test_sequences_are_fixed_length_masked_and_zero_copy(spark, tmp_path, tokenizer):
    texts = [generate_text(seed, 20 * seed) for seed in range(30)]
    output_dir = str(tmp_path / "token files")
    docs_df = create_documents_df(spark, texts).repartition(4)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        token_files.write_token_files(
            docs_df,
            output_dir,
            token_files.default_tokenizer(),
            TokenLayout(100, end_id=70_000),
        )
    Path(output_dir, "tokens-000001-from-a-lost-task.arrow").write_bytes(b"cut off")

    sequences = TokenSequences(output_dir)
    allocated_before = pa.total_allocated_bytes()
    rows = list(sequences)
    assert pa.total_allocated_bytes() <= allocated_before
    assert {len(part) for row in rows for part in row} == {100} and sum(
        mask.false_count > 0 for _, mask in rows
    ) > 4
    unpadded = [token for ids, mask in rows for token in ids.filter(mask).to_pylist()]
    assert unpadded == [
        token for text in texts for token in encode_token_ids(tokenizer, text, 70_000)
    ]
    assert token_files.read_documents(spark, output_dir).count() == len(texts)
    with pytest.raises(LoadError):
        token_files.write_token_files(
            docs_df, output_dir, token_files.default_tokenizer()
        )


def test_document_can_fill_one_batch_exactly_or_span_multiple_batches(
    spark, tmp_path, tokenizer
):
    lengths = [token_files.BATCH_TOKENS, 1, 2 * token_files.BATCH_TOKENS + 5, 3]
    docs_df = create_documents_df(spark, [" a" * (length - 1) for length in lengths])
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        token_files.write_token_files(
            docs_df, str(tmp_path), token_files.default_tokenizer()
        )
    exported_rows = sorted(
        collect_rows(
            token_files.read_documents(spark, str(tmp_path)).select("start", "ids")
        )
    )
    word_bytes, end_bytes = (
        np.array(token, "<u4").tobytes() for token in encode_token_ids(tokenizer, " a")
    )
    assert exported_rows == [
        (sum(lengths[:index]), word_bytes * (length - 1) + end_bytes)
        for index, length in enumerate(lengths)
    ]
