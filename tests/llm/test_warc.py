"""Tests for reading corrupt WARC files, using synthetic records and corruption."""

import gzip
import random

import pytest

from reelyard.llm.warc import parse_records, read_warc
from tests.support import collect_rows

PAYLOAD = random.Random(0).randbytes(3 * 1024**2)
HTTP_RESPONSE_BLOCK = b"HTTP/1.1 200 OK\r\n\r\n" + PAYLOAD


def record(record_id, length=len(HTTP_RESPONSE_BLOCK), line_end="\r\n"):
    header = line_end.join(
        [
            "WARC/1.1",
            f"WARC-Record-ID: {record_id}",
            f"Content-Length: {length}",
            "",
            "",
        ]
    )
    return header.encode() + HTTP_RESPONSE_BLOCK + 2 * line_end.encode()


def round_trip_warc(spark, path, content):
    path.write_bytes(content)
    return collect_rows(
        parse_records(read_warc(spark, str(path))).select(
            "record_id", "complete", "payload"
        )
    )


def test_truncated_gzip_returns_partial_record(spark, tmp_path):
    content = gzip.compress(record("whole")) + gzip.compress(record("cut"))[:-900]
    complete, truncated = round_trip_warc(spark, tmp_path / "a.warc.gz", content)
    assert complete == ("whole", True, PAYLOAD)
    assert (
        truncated[:2] == ("cut", False)
        and PAYLOAD.startswith(truncated[2])
        and len(truncated[2]) > len(PAYLOAD) - 1000
    )


def test_checksum_mismatch_raises(spark, tmp_path):
    with pytest.raises(Exception, match="CRC check failed"):
        round_trip_warc(
            spark,
            tmp_path / "a.warc.gz",
            gzip.compress(record("damaged"))[:-8] + bytes(8),
        )


def test_oversized_content_length_reads_to_eof(spark, tmp_path):
    rows = round_trip_warc(
        spark, tmp_path / "a.warc", record("whole") + record("absurd", length=10**14)
    )
    assert [row[:2] for row in rows] == [("whole", True), ("absurd", False)]


def test_lf_only_header_does_not_consume_next_record(spark, tmp_path):
    rows = round_trip_warc(
        spark, tmp_path / "a.warc", record("bare", line_end="\n") + record("next")
    )
    assert rows == [("bare", True, PAYLOAD), ("next", True, PAYLOAD)]
