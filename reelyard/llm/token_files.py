"""Store token ids as fixed-length sequences in Arrow IPC files that a trainer can memory-map.

Documents are concatenated in id order, each followed by an end-of-sequence (EOS) token, and split into sequences.
Files use the uncompressed Arrow IPC file format, whose footer allows random access, with one row per sequence:

- ``input_ids``: a fixed-size list of 16-bit token ids, or 32-bit ids for a larger vocabulary.
- ``attention_mask``: a fixed-size list of Booleans, false for the padding at the end of a file.
- ``doc_ids`` and ``doc_ends``: the documents that end in the sequence, and the offsets just after their EOS tokens.

Each task writes one uniquely named file. The ``manifest`` table is written last and lists only the files of
successful attempts, so failed or retried tasks never affect the result.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from reelyard.errors import LoadError
from reelyard.filesystem import FileSystem
from reelyard.llm.arrays import (
    flatten_list_array,
    list_array,
    lengths_to_offsets,
    slice_by_bytes,
)
from reelyard.llm.corpus import TEXT, TEXT_KEY
from reelyard.llm.encoding import Encoder, load_encoder
from reelyard.llm.storage import resolve_filesystem
from reelyard.llm.workers import ship_library
from reelyard.operators.columns import with_columns

ENCODE_BYTES = 4 * 1024**2
BATCH_TOKENS = 1 << 20
DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_MANIFEST_SCHEMA = "shard long, file string, n_sequences long, n_tokens long"


@dataclass(frozen=True)
class TokenLayout:
    """Sequence layout of the token files. ``end_id`` is both the EOS token and the padding token."""

    sequence_length: int = 2048
    end_id: int = 0

    @property
    def batch_tokens(self) -> int:
        """The number of tokens in every record batch except a file's last."""
        return max(1, BATCH_TOKENS // self.sequence_length) * self.sequence_length


def default_tokenizer() -> str:
    """Return the path of the byte-level BPE file in the folder set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    layout: TokenLayout = TokenLayout(),
) -> None:
    """Tokenize every text and write to a new ``folder``, which must be accessible to both Spark and PyArrow.

    A null or empty text produces only an EOS token. Duplicate rows are preserved. Null ids sort first, and rows
    with the same id are ordered by a hash of their text. An empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    fs = FileSystem(spark, folder)
    if fs.exists(f"{folder}/manifest"):
        raise LoadError(f"{folder} already holds token files")
    fs.make_folder(folder)
    ship_library(spark)
    folder_uri = fs.uri(folder)
    tokenizer_broadcast = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = _pack_sequences(
            batches, load_encoder(tokenizer_broadcast.value), layout
        )
        yield from _write_file(sequences, folder_uri, TaskContext.get().partitionId())
        # Workers are reused, so release memory to keep later jobs from inheriting this job's peak usage.
        pa.default_memory_pool().release_unused()

    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id",
        f"{TEXT_KEY} AS text_key",
        f"binary(make_valid_utf8({TEXT})) AS text",
    )
    sorted_texts = texts.repartitionByRange("doc_id", "text_key").sortWithinPartitions(
        "doc_id", "text_key"
    )
    # The unpartitioned window is safe here because there is only one row per file.
    manifest = with_columns(
        sorted_texts.mapInArrow(write_partition, _MANIFEST_SCHEMA),
        start="sum(n_tokens) OVER (ORDER BY shard) - n_tokens",
    )
    manifest.write.parquet(f"{folder}/manifest")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read each stored document's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (both including EOS), and ``file``.

    ``start`` is the document's global token offset. ``ids`` is binary: little-endian unsigned 32-bit integers.
    """
    ship_library(spark)
    folder_uri = FileSystem(spark, folder).uri(folder)
    manifest = spark.read.schema(f"{_MANIFEST_SCHEMA}, start long").parquet(
        f"{folder}/manifest"
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with _open_token_file(folder_uri, entry["file"]) as source:
                for doc_batch in _unpack_documents(
                    pa.ipc.open_file(source), entry["start"]
                ):
                    yield doc_batch.append_column(
                        "file",
                        pa.repeat(f"{folder_uri}/{entry['file']}", doc_batch.num_rows),
                    )

    files = manifest.repartition(max(1, manifest.count()))
    return files.mapInArrow(
        read_partition,
        "doc_id long, start long, n_tokens long, ids binary, file string",
    )


class TokenSequences:
    """Random access to the sequences in a folder, without Spark. Local files are memory-mapped."""

    def __init__(self, folder: str):
        self._folder = folder
        fs, path = resolve_filesystem(folder)
        manifest = pq.read_table(f"{path}/manifest", filesystem=fs).sort_by("shard")
        self._files = manifest["file"].to_pylist()
        self._firsts = lengths_to_offsets(manifest["n_sequences"].to_numpy())
        self._readers: dict[int, tuple[pa.ipc.RecordBatchFileReader, int]] = {}

    def __len__(self) -> int:
        return int(self._firsts[-1])

    def __getitem__(self, index: int) -> tuple[pa.Array, pa.Array]:
        """Return a sequence's token ids and attention mask as Arrow arrays backed by the file's buffers."""
        if not 0 <= index < len(self):
            raise IndexError(index)
        file_index = int(np.searchsorted(self._firsts, index, "right")) - 1
        if file_index not in self._readers:
            reader = pa.ipc.open_file(
                _open_token_file(self._folder, self._files[file_index])
            )
            self._readers[file_index] = reader, reader.get_batch(0).num_rows
        reader, rows_per_batch = self._readers[file_index]
        batch_index, row = divmod(index - int(self._firsts[file_index]), rows_per_batch)
        batch = reader.get_batch(batch_index)
        return batch["input_ids"][row].values, batch["attention_mask"][row].values


def _open_token_file(folder: str, name: str) -> pa.NativeFile:
    fs, path = resolve_filesystem(folder)
    is_local = isinstance(fs, pyarrow.fs.LocalFileSystem)
    return (
        pa.memory_map(f"{path}/{name}")
        if is_local
        else fs.open_input_file(f"{path}/{name}")
    )


def _pack_sequences(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, layout: TokenLayout
) -> Iterator[pa.RecordBatch]:
    token_dtype = (
        np.uint16 if max(encoder.n_ids - 1, layout.end_id) < 2**16 else np.uint32
    )
    token_ids = np.empty(0, token_dtype)
    doc_ends = np.empty(0, np.int64)
    doc_ids = pa.array([], pa.int64())
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"], ENCODE_BYTES)
    ):
        encoded, offsets = encoder.encode(chunk["text"])
        doc_ends = np.append(
            doc_ends, len(token_ids) + offsets[1:] + np.arange(1, len(offsets))
        )
        token_ids = np.append(
            token_ids,
            np.insert(encoded.astype(token_dtype), offsets[1:], layout.end_id),
        )
        doc_ids = pa.concat_arrays([doc_ids, chunk["doc_id"]])
        while len(token_ids) >= layout.batch_tokens:
            n_docs = np.searchsorted(doc_ends, layout.batch_tokens, "right")
            yield _build_sequence_batch(
                token_ids[: layout.batch_tokens],
                doc_ids[:n_docs],
                doc_ends[:n_docs],
                layout,
            )
            token_ids = token_ids[layout.batch_tokens :]
            doc_ids = doc_ids[n_docs:]
            doc_ends = doc_ends[n_docs:] - layout.batch_tokens
    if len(token_ids):
        yield _build_sequence_batch(token_ids, doc_ids, doc_ends, layout)


def _build_sequence_batch(
    token_ids: np.ndarray, doc_ids: pa.Array, doc_ends: np.ndarray, layout: TokenLayout
) -> pa.RecordBatch:
    length = layout.sequence_length
    padded = np.pad(
        token_ids, (0, -len(token_ids) % length), constant_values=layout.end_id
    )
    list_offsets = np.searchsorted(
        doc_ends, np.arange(0, len(padded) + 1, length), "right"
    )
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(pa.array(padded), length),
            "attention_mask": pa.FixedSizeListArray.from_arrays(
                pa.array(np.arange(len(padded)) < len(token_ids)), length
            ),
            "doc_ids": list_array(doc_ids, list_offsets),
            "doc_ends": list_array(
                ((doc_ends - 1) % length + 1).astype(np.int32), list_offsets
            ),
        }
    )


def _write_file(
    sequences: Iterator[pa.RecordBatch], folder: str, shard: int
) -> Iterator[pa.RecordBatch]:
    first_batch = next(sequences, None)
    if first_batch is None:
        return
    fs, path = resolve_filesystem(folder)
    entry = {
        "shard": shard,
        "file": f"tokens-{shard:06}-{uuid4().hex}.arrow",
        "n_sequences": 0,
        "n_tokens": 0,
    }
    with fs.open_output_stream(f"{path}/{entry['file']}") as sink, pa.ipc.new_file(
        sink, first_batch.schema
    ) as writer:
        for batch in chain([first_batch], sequences):
            writer.write_batch(batch)
            entry["n_sequences"] += batch.num_rows
            entry["n_tokens"] += batch["attention_mask"].values.true_count
    yield pa.RecordBatch.from_pylist([entry])


def _unpack_documents(
    reader: pa.ipc.RecordBatchFileReader, start: int
) -> Iterator[pa.RecordBatch]:
    remainder = np.empty(0, "<u4")
    for batch in map(reader.get_batch, range(reader.num_record_batches)):
        doc_ends, docs_per_sequence = flatten_list_array(batch["doc_ends"])
        sequence_starts = (
            len(remainder)
            + np.arange(batch.num_rows) * batch["input_ids"].type.list_size
        )
        offsets = np.append(0, np.repeat(sequence_starts, docs_per_sequence) + doc_ends)
        token_ids = np.concatenate(
            [remainder, batch["input_ids"].values.to_numpy()], dtype="<u4"
        )
        buffers = [
            None,
            pa.py_buffer((4 * offsets).astype(np.int32)),
            pa.py_buffer(token_ids),
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_ids"].flatten(),
                "start": start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": pa.Array.from_buffers(pa.binary(), len(doc_ends), buffers),
            }
        )
        start = start + offsets[-1]
        remainder = token_ids[offsets[-1] :]
