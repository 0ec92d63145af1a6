"""Resolve "304 Not Modified" revisit records in a web archive to their original content.

Each revisit is as-of joined to the latest earlier full response for its canonical URL. If their cache validators
match, the revisit gets that response's payload and headers, with updates from the 304 applied (RFC 9111).

The as-of join runs on narrow rows, range-partitioned by URL and time, so a hot URL is spread over many tasks.
Payloads are joined afterwards, and only the required ones are shuffled a second time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelyard.functions.sql import bind, literal, literals
from reelyard.llm.urls import canonical_url
from reelyard.llm.warc import header, parse_headers, parse_records
from reelyard.operators.columns import with_columns
from reelyard.operators.dedup import dedup_keep_first
from reelyard.operators.joins import skew_aware_join
from reelyard.operators.ordering import assign_range_partitions, running_aggregate
from reelyard.workspace import materialize_to_parquet

# Headers that a 304 may update. Excludes hop-by-hop headers and those that describe the stored payload.
REFRESHED_HEADERS = (
    "age",
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
)

_IS_FULL_RESPONSE = "warc_type = 'response' AND status = 200 AND complete"
_IS_NOT_MODIFIED = "warc_type = 'revisit' AND nvl(contains(profile, '/server-not-modified'), status = 304)"
_OUTCOME = """CASE
    WHEN original IS NULL THEN 'no_original'
    WHEN nvl(etag = original.etag, modified = original.modified) IS NULL THEN 'no_validator'
    WHEN nvl(etag = original.etag, modified = original.modified) THEN 'resolved'
    ELSE 'validator_mismatch' END"""


def resolve_revisits(
    records: DataFrame, updatable_headers: Sequence[str] = REFRESHED_HEADERS
) -> DataFrame:
    """Return one row per not-modified revisit among the WARC records in the binary column ``record``.

    Each row has the revisit's ``record_id``, ``url``, ``canonical_url`` and ``captured_at``, the ``original_id`` and
    ``original_at`` of the matched response, and an ``outcome``:

    - ``resolved``: the ETags match under weak comparison or, if either is missing, the Last-Modified dates match.
      ``headers`` and ``payload`` are populated only for this outcome.
    - ``validator_mismatch``: the validators differ, so the archive lacks the version the server referred to.
    - ``no_validator``: the revisit and the response have no validator type in common.
    - ``no_original``: no complete 200 response is strictly earlier, or the revisit has no usable URL or date.

    Timestamp ties between responses are broken by the greatest record id. Duplicate responses are deduplicated,
    while duplicate revisits each produce a row. Null records, malformed records and other record types are skipped.
    """
    captures_df = parse_records(records)
    revisits_df = materialize_to_parquet(
        with_columns(_with_original(captures_df), outcome=_OUTCOME)
    )
    join_keys = ["original_key", "original_at"]
    revisits_df = with_columns(
        revisits_df,
        original_key="original.record_key",
        original_at="original.captured_at",
    )
    resolved_df = revisits_df.filter("outcome = 'resolved'")

    responses_df = captures_df.selectExpr(
        "record_key AS original_key",
        "captured_at AS original_at",
        "http_head AS stored_head",
        "payload",
    )
    required_keys_df = resolved_df.select(*join_keys).distinct()
    originals_df = dedup_keep_first(responses_df, join_keys, ["stored_head"]).join(
        required_keys_df, join_keys
    )
    enriched_df = with_columns(
        skew_aware_join(resolved_df, originals_df, join_keys),
        headers=_merge_headers("stored_head", "head", updatable_headers),
    )
    return enriched_df.unionByName(
        revisits_df.filter("outcome != 'resolved'"), allowMissingColumns=True
    ).selectExpr(
        "record_id",
        "url",
        "canonical_url",
        "captured_at",
        "outcome",
        "original.record_id AS original_id",
        "original_at",
        "headers",
        "payload",
    )


def _with_original(captures_df: DataFrame) -> DataFrame:
    """Return each revisit with its latest earlier full response in the ``original`` struct column."""
    is_revisit = f"CASE WHEN {_IS_NOT_MODIFIED} THEN true WHEN {_IS_FULL_RESPONSE} THEN false END"
    events_df = with_columns(captures_df, is_revisit=is_revisit).selectExpr(
        "record_key",
        "record_id",
        "captured_at",
        "is_revisit",
        "if(is_revisit, url, NULL) AS url",
        f"{canonical_url('url')} AS canonical_url",
        "if(is_revisit, http_head, NULL) AS head",
        f"regexp_replace({header('http_head', 'ETag')}, '^W/', '') AS etag",
        f"{header('http_head', 'Last-Modified')} AS modified",
    )
    events_df = materialize_to_parquet(events_df).filter("is_revisit IS NOT NULL")

    # Sort revisits first on timestamp ties so that they only match strictly earlier responses.
    keys = ["canonical_url"]
    order_by = ["captured_at", F.desc("is_revisit"), "record_key"]
    is_candidate = (
        "NOT is_revisit AND canonical_url IS NOT NULL AND captured_at IS NOT NULL"
    )
    candidate_expr = f"if({is_candidate}, struct(captured_at, record_id, record_key, etag, modified), NULL)"
    joined_df = running_aggregate(
        assign_range_partitions(events_df, keys, order_by),
        keys,
        order_by,
        candidate_expr,
        "original",
        aggregate=F.max,
    )
    return joined_df.filter("is_revisit")


def _merge_headers(
    stored_head: str, revisit_head: str, updatable_headers: Sequence[str]
) -> str:
    """Build SQL for the stored headers that are not overridden, followed by the revisit's allowed updates."""
    hop_by_hop = f"split(lower(nvl({header(revisit_head, 'Connection')}, '')), {literal(r'\s*,\s*')})"
    allowed_names = f"array_except(array({literals(name.lower() for name in updatable_headers)}), {hop_by_hop})"
    updated_headers = f"filter({parse_headers(revisit_head)}, entry -> array_contains(permitted, lower(entry.name)))"
    unchanged_headers = f"filter({parse_headers(stored_head)}, old -> NOT exists(fresh, entry -> lower(entry.name) = lower(old.name)))"
    return bind(
        "fresh",
        bind("permitted", allowed_names, updated_headers),
        f"concat({unchanged_headers}, fresh)",
    )
