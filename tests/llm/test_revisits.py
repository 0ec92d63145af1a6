"""Tests for resolving server-not-modified WARC revisit records. All WARC records are synthetic."""

import gzip
import random
from urllib.parse import quote_from_bytes

from reelyard.llm.revisits import resolve_revisits
from reelyard.llm.urls import canonical_url
from reelyard.llm.warc import read_warc
from reelyard.operators.columns import with_columns
from tests.support import assert_same_rows, create_df, collect_rows, settings

PROFILES = "http://netpreserve.org/warc/1.1/revisit"


def record(kind, name, url, second, http_lines, body=b"", extra=(), line_end="\r\n"):
    block = line_end.join([*http_lines, "", ""]).encode() + body
    date = (
        "unknown"
        if second is None
        else f"2024-01-01T00:{second // 60:02}:{second % 60:02}Z"
    )
    fields = [
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: {name}",
        f"warc-date: {date}",
        f"WARC-Target-URI: {url}",
        *extra,
    ]
    return (
        "\r\n".join(
            ["WARC/1.1", *fields, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
        + b"\r\n\r\n"
    )


def response(name, url, second, *headers, status=200, **options):
    options.setdefault("body", name.encode())
    return record(
        "response",
        name,
        url,
        second,
        [f"HTTP/1.1 {status} Reason", *headers],
        **options,
    )


def revisit(name, url, second, *headers, profile="server-not-modified"):
    extra = [f"WARC-Profile: {PROFILES}/{profile}"] if profile else []
    return record(
        "revisit",
        name,
        url,
        second,
        ["HTTP/1.1 304 Not Modified", *headers],
        extra=extra,
    )


def collect_resolved_revisits(spark, records, *columns):
    records_df = with_columns(
        create_df(spark, "record binary", [(content,) for content in records]),
        url="1",
        outcome="2",
        head="3",
    )
    return collect_rows(resolve_revisits(records_df).select(*columns))


def test_urls_are_canonicalized(spark):
    cases = {
        "HTTPS://user:pw@WWW.Example.ORG.:443?b=2&utm_source=x&a=1#top": "http://example.org/?a=1&b=2",
        " <http://example.org:80/Path/> ": "http://example.org/Path/",
        "http://example.org:443/a@b?gclid=1": "http://example.org:443/a@b",
        "ftp://[::1]/%zz": "ftp://[::1]/%zz",
        "http://a.test/x/./y/../../../z//.hidden/...": "http://a.test/z//.hidden/...",
        "http://a.test/x/y/%2e%2E": "http://a.test/x/",
        "http://a.test/%7eann/%41%2f%c3%a9%2541%4?%62=%26&%75tm_id=1&a": "http://a.test/~ann/A%2F%C3%A9%2541%4?a&b=%26",
        "dns:example.org": None,
        "http:///path": None,
        "": None,
        None: None,
    }
    canonical_df = create_df(spark, "url string", [(url,) for url in cases]).selectExpr(
        "url", f"{canonical_url('url')} AS plain"
    )
    assert dict(collect_rows(canonical_df)) == cases


def test_only_unreserved_characters_are_percent_decoded(spark):
    encoded_df = create_df(
        spark, "url string", [(f"http://a.test/x%{byte:02x}",) for byte in range(256)]
    )
    expected = [
        (f"http://a.test/x{quote_from_bytes(bytes([byte]), safe='')}",)
        for byte in range(256)
    ]
    assert_same_rows(
        collect_rows(encoded_df.selectExpr(f"{canonical_url('url')} AS plain")),
        expected,
    )


def test_assigns_expected_resolution_outcomes(spark):
    a = "http://a.test/"
    b = "http://b.test/"
    c = "http://c.test/"
    last_modified = "Last-Modified: Mon, 01 Jan 2024 00:00:00 GMT"
    records = [
        response("old", a, 1, 'ETag: "0"'),
        *[response("a1", a, 2, 'ETag: "1"', last_modified)] * 2,
        response("error", a, 3, 'ETag: "1"', status=500),
        response("cut", a, 3, extra=["WARC-Truncated: time"]),
        response("short", a, 3, body=b"x" * 50)[:-20],
        response("later", a, 9, 'ETag: "1"'),
        response("undated", b, None, 'ETag: "1"'),
        response("b1", b, 5, 'ETag: "1"'),
        response("b2", b, 5, 'ETag: "1"'),
        response("c1", c, 1, last_modified),
        response("nowhere", "junk", 1, 'ETag: "1"'),
        *[revisit("twice", "https://www.A.test#x", 4, 'etag: W/"1"')] * 2,
        revisit("by date", a, 4, last_modified, profile=None),
        revisit("stale", a, 4, 'ETag: "0"', last_modified),
        revisit("same time", b, 5, 'ETag: "1"'),
        revisit("tie", b, 6, 'ETag: "1"'),
        revisit("unchecked", c, 2, 'ETag: "1"'),
        revisit("no date", a, None, last_modified),
        revisit("no url", "", 4, 'ETag: "1"'),
        revisit("other", a, 4, last_modified, profile="identical-payload-digest"),
        record("request", "request", a, 3, ["GET / HTTP/1.1"]),
        None,
        b"",
        b"\xff\xfe\r\n\r\n\x00",
    ]
    expected = [
        *[("twice", "resolved", "a1", b"a1")] * 2,
        ("by date", "resolved", "a1", b"a1"),
        ("stale", "validator_mismatch", "a1", None),
        ("tie", "resolved", "b2", b"b2"),
        ("unchecked", "no_validator", "c1", None),
        *(
            (record_id, "no_original", None, None)
            for record_id in ("same time", "no date", "no url")
        ),
    ]
    assert_same_rows(
        collect_resolved_revisits(
            spark, records, "record_id", "outcome", "original_id", "payload"
        ),
        expected,
    )


def test_merges_only_allowed_headers_and_preserves_payload(spark):
    payload = b"\r\n\r\n\xff\n\n" + bytes(range(256)) * 8000
    original_headers = [
        "Content-Type: a/é",
        "Vary: a",
        "vary: b",
        "Expires: 0",
        "Link: one",
        "Link: 2,\r\n\t3",
        'ETag: "1"',
    ]
    revisit_headers = [
        'ETag: "1"',
        "VARY: c",
        "Content-Type: x/y",
        "Set-Cookie: k=v",
        "Expires: 9",
        "Connection: te, Expires",
    ]
    records = [
        response("stored", "http://a.test", 1, *original_headers, body=payload),
        revisit("one", "http://a.test", 2, *revisit_headers),
        response("bare", "http://b.test", 1, 'ETag: "1"', body=b"", line_end="\n"),
        revisit("two", "http://b.test", 2, 'ETag: "1"'),
    ]
    first_row, second_row = sorted(
        collect_resolved_revisits(spark, records, "record_id", "payload", "headers")
    )
    assert (first_row[1], second_row[1]) == (payload, b"")
    assert [f"{header['name']}: {header['value']}" for header in first_row[2]] == [
        "Content-Type: a/é",
        "Expires: 0",
        "Link: one",
        "Link: 2, 3",
        'ETag: "1"',
        "VARY: c",
    ]


def test_skewed_url_is_joined_across_partitions(spark):
    rng = random.Random(0)
    visits = [
        (rng.randrange(900), f"r{i}", f"http://{rng.choice('aaaab')}.test", i % 40 == 0)
        for i in range(1500)
    ]
    records = [
        (response if is_response else revisit)(record_id, url, second, 'ETag: "1"')
        for second, record_id, url, is_response in visits
    ]
    responses = [visit for visit in visits if visit[3]]
    expected = [
        (
            record_id,
            max(
                (
                    candidate
                    for candidate in responses
                    if candidate[2] == url and candidate[0] < second
                ),
                default=(0, None),
            )[1],
        )
        for second, record_id, url, is_response in visits
        if not is_response
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_same_rows(
            collect_resolved_revisits(spark, records, "record_id", "original_id"),
            expected,
        )


def test_empty_archive_has_no_revisits(spark):
    assert collect_resolved_revisits(spark, [], "record_id", "payload") == []


def test_resolves_revisits_across_plain_and_compressed_files(spark, tmp_path):
    url = "http://a.test"
    etag = 'ETag: "1"'
    payload = b"\r\n\r\nWARC/1.1\r\n" * 5000
    first_crawl = [
        response("whole", url, 1, etag, body=payload),
        response("cut", url, 2, etag, body=payload)[:-99],
    ]
    (tmp_path / "first crawl.warc.gz").write_bytes(
        b"".join(map(gzip.compress, first_crawl))
    )
    (tmp_path / "second.warc").write_bytes(
        b"junk\n" + revisit("again", url, 3, etag) + b"WARC/1.1\r\nWARC-Ty"
    )
    resolved_df = resolve_revisits(read_warc(spark, str(tmp_path))).select(
        "record_id", "original_id", "payload"
    )
    assert collect_rows(resolved_df) == [("again", "whole", payload)]
