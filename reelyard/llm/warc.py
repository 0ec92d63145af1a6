"""Read and parse WARC records (ISO 28500) and the HTTP responses they contain."""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator
from itertools import chain, takewhile

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from reelyard.functions.sql import bind, literal
from reelyard.llm.storage import resolve_filesystem
from reelyard.llm.workers import ship_library
from reelyard.operators.columns import with_columns

BATCH_BYTES = 16 * 1024**2
READ_BYTES = 1024**2

_CONTENT_LENGTH = re.compile(rb"(?im)^Content-Length:[ \t]*([0-9]+)")


def read_warc(spark: SparkSession, location: str) -> DataFrame:
    """Read a WARC file, or a folder of them, into one ``record`` per row. ``.gz`` files are decompressed.

    Each file is streamed by one task. A record truncated by the end of the file is returned partially, even in a
    compressed file; any other gzip corruption raises an error. Lines between records are skipped, and bare LF
    line endings in the WARC header are normalised to CRLF.
    """
    ship_library(spark)
    files = spark.read.load(location, format="binaryFile", recursiveFileLookup=True)
    return files.select("_metadata.file_path").mapInArrow(_read_files, "record binary")


def header(header_block: str, name: str) -> str:
    """Return SQL for the first value of header ``name`` (case-insensitive), which is null if missing or empty."""
    pattern = rf"(?i)\n{name}:[ \t]*([^\r\n]*[^\r\n \t])"
    return bind(
        "value",
        f"regexp_extract({header_block}, {literal(pattern)}, 1)",
        "nullif(value, '')",
    )


def parse_headers(header_block: str) -> str:
    """Return SQL that parses the headers after the first line, in order, into structs of ``name`` and ``value``."""
    lines = (
        f"regexp_extract_all({header_block}, {literal(r'\n([^\r\n:]+:[^\r\n]*)')}, 1)"
    )
    value = f"btrim(substr(line, instr(line, ':') + 1), {literal(' \t')})"
    return f"transform({lines}, line -> named_struct('name', trim(substring_index(line, ':', 1)), 'value', {value}))"


def parse_records(records: DataFrame) -> DataFrame:
    """Parse the binary column ``record``, which holds one uncompressed WARC record per row.

    The result has ``record_id``, ``warc_type``, ``url``, ``captured_at``, ``profile``, a ``complete`` flag,
    and the HTTP ``status``, ``http_head`` and ``payload``. The payload is not decoded.
    ``record_key`` is a hash of the whole record. Missing or malformed fields are null.
    """

    def substring_before(content: str, delimiter: str) -> str:
        return f"substring_index({content}, {literal(delimiter)}, 1)"

    def unfold_headers(header_block: str) -> str:
        return f"regexp_replace(make_valid_utf8({header_block}), {literal(r'\r?\n[ \t]+')}, ' ')"

    parsed = records.selectExpr(
        "record", f"{substring_before('string(record)', '\r\n\r\n')} AS raw_head"
    )
    parsed = with_columns(parsed, head=unfold_headers("raw_head"))
    parsed = with_columns(
        parsed, declared=f"try_cast({header('head', 'Content-Length')} AS int)"
    )
    parsed = with_columns(
        parsed, block="substr(record, octet_length(raw_head) + 5, declared)"
    )
    # Some servers use bare LF line endings instead of CRLF.
    parsed = with_columns(
        parsed,
        raw_http=substring_before(substring_before("string(block)", "\n\r\n"), "\n\n"),
    )
    separator_length = "if(substr(block, octet_length(raw_http) + 2, 1) = X'0D', 3, 2)"
    return parsed.selectExpr(
        "xxhash64(record) AS record_key",
        f"{header('head', 'WARC-Record-ID')} AS record_id",
        f"lower({header('head', 'WARC-Type')}) AS warc_type",
        f"{header('head', 'WARC-Target-URI')} AS url",
        f"try_cast({header('head', 'WARC-Date')} AS timestamp) AS captured_at",
        f"{header('head', 'WARC-Profile')} AS profile",
        f"nvl(length(block) = declared, false) AND {header('head', 'WARC-Truncated')} IS NULL AS complete",
        f"try_cast(regexp_extract(raw_http, {literal(r'^HTTP/[0-9.]+ +([0-9]{3})')}, 1) AS int) AS status",
        f"{unfold_headers('raw_http')} AS http_head",
        f"substr(block, octet_length(raw_http) + 1 + {separator_length}) AS payload",
    )


class _TolerantGzipReader(io.RawIOBase):
    """Gzip reader that tolerates a file truncated mid-member, for example because the crawler was killed."""

    def __init__(self, source: pa.NativeFile):
        self._members = gzip.GzipFile(fileobj=source, mode="rb")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        try:
            return self._members.readinto1(buffer)
        except EOFError:
            return 0


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for uri in (uri for batch in batches for uri in batch["file_path"].to_pylist()):
        fs, path = resolve_filesystem(uri)
        with fs.open_input_stream(
            path, compression=None, buffer_size=READ_BYTES
        ) as source:
            stream = io.BufferedReader(
                _TolerantGzipReader(source) if path.endswith(".gz") else source
            )
            while stream.peek(1):
                records, total_bytes = [], 0
                while total_bytes < BATCH_BYTES and (
                    record := _read_next_record(stream)
                ):
                    records.append(record)
                    total_bytes += len(record)
                yield pa.record_batch({"record": pa.array(records, pa.binary())})


def _read_next_record(stream: io.BufferedReader) -> bytes:
    version_line = next((line for line in stream if line.startswith(b"WARC/")), None)
    if version_line is None:
        return b""
    header_lines = takewhile(
        bool, (line.rstrip(b"\r\n") for line in chain([version_line], stream))
    )
    parts = [b"\r\n".join([*header_lines, b"", b""])]
    length_match = _CONTENT_LENGTH.search(parts[0])
    # Read in chunks so that memory use depends on the actual data, not on a corrupt Content-Length.
    remaining_bytes = int(length_match[1]) if length_match else 0
    while remaining_bytes and (chunk := stream.read(min(remaining_bytes, READ_BYTES))):
        parts.append(chunk)
        remaining_bytes -= len(chunk)
    return b"".join(parts)
