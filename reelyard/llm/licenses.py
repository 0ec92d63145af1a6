"""Detect license text by diagonal voting, in pure Spark SQL.

Every word trigram in a text is hashed and joined to its positions in the templates. Each hit votes for a
diagonal, defined as its text position minus its template position. An exact match puts all its votes on one
diagonal, and each inserted or deleted word shifts later hits by one, so neighbouring diagonals are merged.
The resulting span is then verified by its word-level edit distance from the template.

Only hits are shuffled. Each includes the next few words, which are used to reconstruct the span.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelyard.functions.sql import bind, sql_call, literal, literals, aliased_columns
from reelyard.llm.corpus import TEXT, TEXT_KEY
from reelyard.llm.license_templates import TEMPLATES, LicenseTemplate
from reelyard.operators.columns import with_columns

GRAM_WORDS = 3
CARRIED_WORDS = 8
PAGE_WORDS = 512
MAX_TEMPLATE_WORDS = 500_000

# All non-alphanumeric ASCII characters. Java matches a character class much faster if it has no ranges.
_SEPARATOR = (
    "["
    + "".join(rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum())
    + "]"
)
_WORDS_SQL_TEMPLATE = f"array_remove(split({{}}, {literal(_SEPARATOR)}), '')"
WORD_COUNT = f"bigint(size({_WORDS_SQL_TEMPLATE.format(TEXT)}))"

_DOCUMENT_KEYS = ["doc_id", "text_key"]
_LOWER_CASE = (string.ascii_uppercase, string.ascii_lowercase)
_FIRST_SYMBOL_CODE_POINT = 0x10000


def find_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Return one row per span: ``doc_id``, ``text_key``, ``template``, ``label``, ``start``, ``end`` and ``score``.

    ``template`` is an index into ``templates``. Word offsets are zero-based and ``end`` is exclusive. The score is
    1 minus the edits per template word. Matching is case-insensitive for ASCII letters. Null, empty and two-word
    texts have no spans, and spans from duplicate rows are deduplicated. Ties between neighbouring diagonals go
    to the lowest one.
    """
    templates_df = _build_template_table(docs.sparkSession, templates)
    positions = templates_df.selectExpr(
        "template", "max_edits", "least_votes", "words", f"{_ngram_starts()} AS place"
    )
    index = positions.selectExpr(
        "template",
        "max_edits",
        "least_votes",
        "place",
        f"{_ngram_hash_at('place')} AS gram",
    )

    hits = (
        _extract_ngrams(docs)
        .join(F.broadcast(index), "gram")
        .selectExpr(
            *_DOCUMENT_KEYS,
            "template",
            "max_edits",
            "least_votes",
            "position - place AS diagonal",
            f"struct(position, place, slice(words, offset + 1, {CARRIED_WORDS}) AS words) AS hit",
        )
    )
    diagonals = hits.groupBy(
        *_DOCUMENT_KEYS, "template", "max_edits", "least_votes", "diagonal"
    )
    band_radius = max(_max_edits(template) for template in templates)
    candidates = _merge_nearby_diagonals(
        diagonals.agg(*aliased_columns(hits="collect_set(hit)")), band_radius
    )
    return _verify_candidates(candidates.join(F.broadcast(templates_df), "template"))


def _tokenize_template(template: LicenseTemplate) -> list[str]:
    return list(
        filter(
            None,
            re.split(_SEPARATOR, template.text.translate(str.maketrans(*_LOWER_CASE))),
        )
    )


def _max_edits(template: LicenseTemplate) -> int:
    return int((1 - template.min_score) * len(_tokenize_template(template)) + 1e-9)


def _build_template_table(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    """Build one row per template. ``signs`` maps each word to one character, so ``levenshtein`` counts word edits."""
    lengths = [len(_tokenize_template(template)) for template in templates]
    if min(lengths, default=0) < GRAM_WORDS or sum(lengths) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"templates need {GRAM_WORDS} words each, and at most {MAX_TEMPLATE_WORDS} in one scan"
        )
    rows = []
    for template_id, template in enumerate(templates):
        words, max_edits = _tokenize_template(template), _max_edits(template)
        symbols = {
            word: chr(_FIRST_SYMBOL_CODE_POINT + i) for i, word in enumerate(words)
        }
        # Each edit invalidates at most GRAM_WORDS n-grams.
        min_votes = max(1, len(words) + 1 - GRAM_WORDS * (max_edits + 1))
        scalars_sql = literals(
            [
                template_id,
                template.label,
                max_edits,
                min_votes,
                "".join(map(symbols.get, words)),
            ]
        )
        rows.append(
            f"({scalars_sql}, array({literals(words)}), {sql_call('map', map(literals, symbols.items()))})"
        )
    columns = "template, label, max_edits, least_votes, spelling, words, signs"
    return spark.sql(f"SELECT * FROM VALUES {', '.join(rows)} AS templates({columns})")


def _ngram_starts(limit: str = "size(words)") -> str:
    last_start = f"least(size(words) - {GRAM_WORDS}, {limit} - 1)"
    return (
        f"explode(if(size(words) < {GRAM_WORDS}, array(), sequence(0, {last_start})))"
    )


def _ngram_hash_at(position: str) -> str:
    return sql_call("xxhash64", (f"words[{position} + {i}]" for i in range(GRAM_WORDS)))


def _extract_ngrams(docs: DataFrame) -> DataFrame:
    """Return each n-gram hash (``gram``) with its ``position``, its page of ``words`` and its ``offset`` in the page.

    Texts are split into overlapping pages to bound the row size regardless of text length.
    """
    words_sql = _WORDS_SQL_TEMPLATE.format(
        f"translate({TEXT}, {literals(_LOWER_CASE)})"
    )
    page_sql = f"slice(every_word, first + 1, {PAGE_WORDS + CARRIED_WORDS})"
    pages_sql = bind(
        "every_word",
        words_sql,
        f"transform(sequence(0, size(every_word), {PAGE_WORDS}), first -> {page_sql})",
    )
    keyed_docs = docs.selectExpr("doc_id", f"{TEXT_KEY} AS text_key", "text")
    pages = keyed_docs.selectExpr(
        *_DOCUMENT_KEYS, f"posexplode({pages_sql}) AS (page, words)"
    )
    ngram_offsets = with_columns(pages, offset=_ngram_starts(str(PAGE_WORDS)))
    return with_columns(
        ngram_offsets,
        position=f"page * {PAGE_WORDS} + offset",
        gram=_ngram_hash_at("offset"),
    )


def _merge_nearby_diagonals(diagonals: DataFrame, band_radius: int) -> DataFrame:
    """Keep each diagonal with the most votes within its template's ``max_edits``, merging the ``hits`` in that band."""
    window = (
        Window.partitionBy(*_DOCUMENT_KEYS, "template")
        .orderBy("diagonal")
        .rangeBetween(-band_radius, band_radius)
    )
    entry = F.expr("struct(-size(hits) AS standing, diagonal, hits)")
    with_neighbours = diagonals.withColumn("band", F.collect_list(entry).over(window))
    bands = with_columns(
        with_neighbours,
        band="filter(band, other -> abs(other.diagonal - diagonal) <= max_edits)",
    )
    merged = with_columns(
        bands.filter("array_min(band).diagonal = diagonal"),
        band="sort_array(band).hits",
    )

    # Chain diagonals by descending vote count. Add a hit only if it is in the same order in the text and the
    # template relative to every hit already chained, which excludes repeats.
    def collinear_sql(hit: str, other: str) -> str:
        return f"sign({hit}.position - {other}.position) * sign({hit}.place - {other}.place) > 0"

    collinear_hits_sql = (
        f"filter(weaker, hit -> forall(chain, link -> {collinear_sql('hit', 'link')}))"
    )
    chain_sql = f"aggregate(slice(band, 2, size(band)), band[0], (chain, weaker) -> concat(chain, {collinear_hits_sql}))"
    candidates = merged.filter("size(flatten(band)) >= least_votes")
    return candidates.selectExpr(
        *_DOCUMENT_KEYS, "template", f"sort_array({chain_sql}) AS hits"
    )


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    stride_sql = f"nvl(get(hits, i + 1).position - hit.position, {GRAM_WORDS})"
    symbols_sql = "array_join(transform(hit.words, word -> nvl(try_element_at(signs, word), '?')), '')"
    span_sql = f"array_join(transform(hits, (hit, i) -> rpad({symbols_sql}, {stride_sql}, '?')), '')"
    verified = with_columns(
        candidates, edits=f"levenshtein({span_sql}, spelling)"
    ).filter("edits <= max_edits")
    return verified.selectExpr(
        *_DOCUMENT_KEYS,
        "template",
        "label",
        "bigint(hits[0].position) AS start",
        f"bigint(element_at(hits, -1).position + {GRAM_WORDS}) AS end",
        "1 - edits / size(words) AS score",
    )
