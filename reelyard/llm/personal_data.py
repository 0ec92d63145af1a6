"""Detect and redact personal data (PII) in pure Spark SQL, without a shuffle.

For each PII type, a regex finds leftmost, non-overlapping candidate spans. A validator, a checksum where possible,
filters the candidates, and keywords in the surrounding context raise or lower their scores.

The patterns use possessive quantifiers and only match from the start of a run of their characters. This does not
change the matches, but avoids quadratic time and stack overflows on long runs of digits or letters.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from reelyard.functions.sql import bind, sql_call, literal
from reelyard.llm.corpus import TEXT
from reelyard.operators.columns import with_columns

CONTEXT_CHARS = 40
CONTEXT_WEIGHT = 0.35
MIN_SCORE = 0.5
_SUM_BLOCK = 64


def _digit_validator(min_digits: int, max_digits: int, condition: str = "true") -> str:
    is_valid_expr = (
        f"if(length(digits) BETWEEN {min_digits} AND {max_digits}, {condition}, false)"
    )
    return bind("digits", "regexp_replace(found, '[^0-9]', '')", is_valid_expr)


def _digit_sum(digits: str, term: str) -> str:
    return f"aggregate(transform(split({digits}, ''), (digit, place) -> {term}), 0, (total, term) -> total + term)"


# SQL predicates on the matched text, which is bound to `found`.
_LUHN_DOUBLED_DIGIT = "array(0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(digit)]"
LUHN_CHECKSUM = _digit_validator(
    12,
    19,
    _digit_sum(
        "reverse(digits)", f"if(place % 2 = 1, {_LUHN_DOUBLED_DIGIT}, int(digit))"
    )
    + " % 10 = 0",
)
ROUTING_CHECKSUM = _digit_validator(
    9, 9, _digit_sum("digits", "array(3, 7, 1)[place % 3] * int(digit)") + " % 10 = 0"
)
IBAN_CHECKSUM = bind(
    "account",
    "replace(found, ' ', '')",
    """length(account) BETWEEN 15 AND 34 AND 1 = aggregate(
        transform(split(substr(account, 5) || left(account, 4), ''), sign -> int(conv(sign, 36, 10))),
        0, (rest, number) -> (rest * if(number < 10, 10, 100) + number) % 97)""",
)
HAS_VALID_OCTETS = (
    "forall(split(found, '[.]'), part -> nvl(try_cast(part AS int) <= 255, false))"
)
IS_VALID_SSN = "NOT found RLIKE '^(000|666|9)|-00-|-0000$'"

# Country codes by IBAN length (ISO 13616).
IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


def _iban_pattern() -> str:
    """Build an IBAN regex that stops at each country's length, so a trailing code or year cannot break the checksum."""
    country_patterns = (
        rf"(?:{'|'.join(countries.split())})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}"
        for length, countries in IBAN_COUNTRIES_BY_LENGTH.items()
    )
    fallback_pattern = (
        r"[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[0-9]{1,3}|[A-Z0-9]{1,3})?"
    )
    return rf"(?=[A-Z]{{2}}[0-9]{{2}})\b(?:{'|'.join([*country_patterns, fallback_pattern])})\b"


@dataclass(frozen=True)
class Recogniser:
    """Detection rule for one type of personal data.

    A valid match starts at ``score``; nearby keywords in ``cues`` raise the score and those in ``doubts`` lower it.
    If ``base`` is set, spans are reported regardless of score. Texts that fail the ``hint`` prefilter regex are skipped.
    """

    kind: str
    pattern: str
    validator: str
    score: float
    cues: tuple[str, ...] = ()
    doubts: tuple[str, ...] = ()
    base: bool = False
    hint: str = "[0-9]"


_PHONE_KEYWORDS = (
    "phone",
    "tel",
    "telephone",
    "telefon",
    "téléphone",
    "teléfono",
    "mobile",
    "call",
    "fax",
)
_ITEM_NUMBER_KEYWORDS = ("order", "invoice", "serial", "tracking", "isbn", "sku")
RECOGNISERS = (
    Recogniser(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
        0.8,
        ("email", "e-mail", "contact", "courriel", "correo"),
        base=True,
        hint="@",
    ),
    Recogniser(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        HAS_VALID_OCTETS,
        0.6,
        ("ip", "host", "server", "client", "login"),
        ("version", "release", "section"),
        base=True,
    ),
    Recogniser(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        LUHN_CHECKSUM,
        0.6,
        ("card", "visa", "mastercard", "amex", "credit", "karte", "carte", "tarjeta"),
        _ITEM_NUMBER_KEYWORDS,
        base=True,
    ),
    Recogniser(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        _digit_validator(9, 15),
        0.6,
        _PHONE_KEYWORDS,
        base=True,
    ),
    Recogniser(
        "iban",
        _iban_pattern(),
        IBAN_CHECKSUM,
        0.8,
        ("iban", "account", "bank", "konto", "compte", "cuenta"),
        _ITEM_NUMBER_KEYWORDS,
    ),
    Recogniser(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        IS_VALID_SSN,
        0.4,
        ("ssn", "social security"),
        _ITEM_NUMBER_KEYWORDS,
    ),
    Recogniser(
        "routing",
        r"\b[0-9]{9}\b",
        ROUTING_CHECKSUM,
        0.3,
        ("routing", "aba", "bank"),
        _ITEM_NUMBER_KEYWORDS,
    ),
    Recogniser(
        "local_phone",
        r"(?<![\w+.-]|[0-9]\x20)(?:\([2-9][0-9]{2}\)\x20?|[2-9][0-9]{2}[.-])[0-9]{3}[.-][0-9]{4}\b",
        "true",
        0.4,
        _PHONE_KEYWORDS,
        _ITEM_NUMBER_KEYWORDS,
    ),
)


def find_personal_data(
    docs: DataFrame,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return each document's ``doc_id``, detected ``spans`` and ``redacted`` text.

    A span has ``start`` and exclusive ``end`` offsets in code points, plus ``kind``, ``score`` and ``base``. Spans
    are sorted by start, then by recogniser order. Spans of different kinds may overlap; redaction merges them into
    one ``[kind]`` placeholder named after the first. A null text yields no spans and an empty redacted text.
    """
    exprs_by_hint: dict[str, list[str]] = {}
    for rank, recogniser in enumerate(recognisers):
        exprs_by_hint.setdefault(recogniser.hint, []).append(
            _spans_expr(recogniser, rank)
        )
    search_exprs = (
        f"if(text RLIKE {literal(hint)}, {sql_call('concat', exprs)}, array())"
        for hint, exprs in exprs_by_hint.items()
    )
    filtered_spans = f"filter({sql_call('concat', search_exprs)}, span -> span.base OR span.score >= {min_score})"
    spans_df = with_columns(
        docs.selectExpr("doc_id", f"{TEXT} AS text"),
        spans=f"sort_array({filtered_spans})",
    )
    return spans_df.selectExpr(
        "doc_id", "spans", f"if(size(spans) = 0, text, {_redaction_expr()}) AS redacted"
    )


def _spans_expr(recogniser: Recogniser, rank: int) -> str:
    """Build SQL for one recogniser's spans, with a null for each match that fails validation.

    Spark does not return match offsets, so they are computed as a running sum of match and gap lengths.
    """
    pattern = literal(recogniser.pattern)
    context_adjustment = f"{_context_match_expr(recogniser.cues)} - {_context_match_expr(recogniser.doubts)}"
    score = bind(
        "context",
        f"right(gaps[i], {CONTEXT_CHARS}) || ' ' || left(gaps[i + 1], {CONTEXT_CHARS})",
        f"double(least(greatest({recogniser.score} + {CONTEXT_WEIGHT} * ({context_adjustment}), 0), 1))",
    )
    span = f"""named_struct(
        'start', ends[i] - length(found), 'rank', {rank}, 'end', ends[i], 'kind', {literal(recogniser.kind)},
        'score', {score}, 'base', {recogniser.base})"""
    spans = f"transform(matches, (found, i) -> if(valid[i], {span}, NULL))"
    offset_deltas = "transform(matches, (found, i) -> length(gaps[i]) + length(found))"
    spans_with_offsets = bind(
        "gaps",
        f"split(text, {pattern}, -1)",
        bind("ends", _prefix_scan_expr(offset_deltas, "{} + {}"), spans),
    )
    valid_flags = f"transform(matches, found -> {recogniser.validator})"
    validated_spans = bind(
        "valid",
        valid_flags,
        f"if(array_contains(valid, true), {spans_with_offsets}, array())",
    )
    return bind("matches", f"regexp_extract_all(text, {pattern}, 0)", validated_spans)


def _context_match_expr(keywords: Sequence[str]) -> str:
    pattern = rf"(?iU)\b(?:{'|'.join(map(re.escape, keywords))})\b"
    return f"int(context RLIKE {literal(pattern)})" if keywords else "0"


def _prefix_scan_expr(values: str, combine_template: str) -> str:
    """Build SQL for the running sum or maximum of a non-empty array of non-negative integers.

    Appending to an array copies it, so long arrays are scanned in blocks.
    """

    def scan_expr(array: str, initial: str) -> str:
        next_value = combine_template.format("element_at(so_far, -1)", "item")
        return f"aggregate({array}, array({initial}), (so_far, item) -> concat(so_far, array({next_value})))"

    block = f"slice(items, first, {_SUM_BLOCK})"
    blocks = bind(
        "items",
        values,
        f"transform(sequence(1, size(items), {_SUM_BLOCK}), first -> {block})",
    )
    block_totals = f"transform(blocks, block -> aggregate(block, 0, (a, b) -> {combine_template.format('a', 'b')}))"
    running_values = f"flatten(transform(blocks, (block, b) -> slice({scan_expr('block', 'openings[b]')}, 2, {_SUM_BLOCK})))"
    return bind(
        "blocks", blocks, bind("openings", scan_expr(block_totals, "0"), running_values)
    )


def _redaction_expr() -> str:
    def substring_expr(start: str, end: str) -> str:
        return f"array_join(slice(characters, {start} + 1, {end} - {start}), '')"

    segment = f"if(span.start < reach[i], '', {substring_expr('reach[i]', 'span.start')} || '[' || span.kind || ']')"
    suffix = substring_expr("element_at(reach, -1)", "size(characters)")
    redacted_text = (
        f"array_join(transform(spans, (span, i) -> {segment}), '') || {suffix}"
    )
    running_max_end = (
        f"concat(array(0), {_prefix_scan_expr('spans.end', 'greatest({}, {})')})"
    )
    return bind(
        "characters", "split(text, '')", bind("reach", running_max_end, redacted_text)
    )
