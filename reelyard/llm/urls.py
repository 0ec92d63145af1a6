"""URL canonicalisation, so that URLs for the same resource compare equal."""

from __future__ import annotations

from reelyard.functions.sql import bind, literal

# Query parameters used only for referral tracking.
TRACKING_PARAMETER = r"(?i)^(utm_[a-z_]*|gclid|fbclid|msclkid)(=|$)"

_URL_PATTERN = r"(?s)^\s*<?(?:([A-Za-z][A-Za-z0-9+.-]*)://(?:[^/?#]*@)?([^/?#>\s]*))?([^?#>]*)(?:\?([^#>]*))?"
_PERCENT_ESCAPE = "%[0-9A-Fa-f]{2}"
# Percent-encoded unreserved characters (letters, digits and "-._~"), which are safe to decode (RFC 3986).
_UNRESERVED_ESCAPE = "(?i)^%(2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)"


def canonical_url(url: str) -> str:
    """Return SQL for the canonical form of a URL, which is null if the scheme or host is missing.

    As in web archives, ``https`` is treated as ``http`` and ``www.`` is removed. Credentials, the scheme's default
    port, the fragment and tracking parameters are also removed. The host is lower-cased and the remaining
    parameters are sorted. The path keeps its case, has its ``.`` and ``..`` segments resolved, and defaults to
    ``/``. Percent escapes of unreserved characters are decoded, and all others are upper-cased.
    """
    scheme, host, path, query = (
        f"regexp_extract(address, {literal(_URL_PATTERN)}, {group})"
        for group in range(1, 5)
    )
    default_port = "CASE scheme WHEN 'http' THEN ':(80)?$' WHEN 'https' THEN ':(443)?$' ELSE ':$' END"
    canonical_host = f"regexp_replace(regexp_replace(lower({host}), {default_port}, ''), '^www[.]|[.]$', '')"
    params = f"split({_normalise_percent_encoding(f'trim({query})')}, '&')"
    filtered_params = f"filter({params}, part -> part != '' AND NOT part RLIKE {literal(TRACKING_PARAMETER)})"
    canonical_path = _remove_dot_segments(_normalise_percent_encoding(f"trim({path})"))
    path_and_query = f"concat_ws('?', {canonical_path}, nullif(array_join(sort_array({filtered_params}), '&'), ''))"
    full_url = f"if(scheme = 'https', 'http', scheme) || '://' || nullif({canonical_host}, '') || {path_and_query}"
    return bind("address", url, bind("scheme", f"lower({scheme})", full_url))


def _normalise_percent_encoding(text: str) -> str:
    normalised_part = f"""CASE
        WHEN piece RLIKE '{_UNRESERVED_ESCAPE}' THEN string(unhex(substr(piece, 2, 2))) || substr(piece, 4)
        WHEN piece RLIKE '^{_PERCENT_ESCAPE}' THEN upper(left(piece, 3)) || substr(piece, 4)
        ELSE piece END"""
    parts = f"transform(split(escaped, '(?={_PERCENT_ESCAPE})'), piece -> {normalised_part})"
    return bind(
        "escaped", text, f"if(contains(escaped, '%'), array_join({parts}, ''), escaped)"
    )


def _remove_dot_segments(path: str) -> str:
    # A path ending in a dot segment refers to a directory, so add a trailing slash.
    segments = "split(substr(regexp_replace(route, '(/[.][.]?)$', '$1/'), 2), '/')"
    merge_segment = """CASE segment
        WHEN '.' THEN walked
        WHEN '..' THEN slice(walked, 1, greatest(size(walked) - 1, 0))
        ELSE concat(walked, array(segment)) END"""
    resolved_segments = f"aggregate({segments}, CAST(array() AS array<string>), (walked, segment) -> {merge_segment})"
    return bind(
        "route",
        path,
        f"if(route = '' OR contains(route, '/.'), '/' || array_join({resolved_segments}, '/'), route)",
    )
