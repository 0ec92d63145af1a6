"""Tests that exact and fuzzy license text matches are found at the correct offsets."""

import re

import pytest

from reelyard.llm.license_templates import NOTICES, LicenseTemplate
from reelyard.llm.licenses import PAGE_WORDS, find_licenses
from reelyard.llm.queries import license_scan
from tests import brute_force
from tests.llm.support import ascii_lower, create_documents_df, read_rows, write_corpus
from tests.support import assert_same_rows, get_final_plan, collect_rows

LICENSE_PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}


def reference_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def assert_base_columns(spark, corpus_dir):
    expected = []
    for doc_id, text, *_ in read_rows(corpus_dir, "documents"):
        words = reference_words(text)
        label_by_offset = {
            start: label
            for label, phrase in (
                (label, phrase.split()) for label, phrase in LICENSE_PHRASES.items()
            )
            for start in range(len(words))
            if words[start : start + len(phrase)] == phrase
        }
        offset_bounds = min(label_by_offset, default=None), max(
            label_by_offset, default=None
        )
        expected.append(
            (
                doc_id,
                len(words),
                len(label_by_offset),
                *offset_bounds,
                ",".join(sorted(set(label_by_offset.values()))),
            )
        )
    actual = collect_rows(license_scan(spark, corpus_dir))
    assert_same_rows([row[:6] for row in actual], expected)
    for *_, base_labels, labels, score in actual:
        assert (
            set(base_labels.split(",")) <= {"", *labels.split(",")} and 0 <= score <= 1
        )


def test_license_scan_matches_brute_force_search(spark, corpus):
    assert_base_columns(spark, corpus)


def test_handles_repeated_truncated_and_page_spanning_phrases(spark, tmp_path):
    texts = [
        "CC BY-NC " * 700,
        "cc by",
        "under the mit, the mit license",
        "Apache License Version 20",
        "Kcc by nc é",
        "under_the[MIT]license/apache license version 2.0",
        *("x " * (PAGE_WORDS - shift) + "under the MIT license" for shift in range(6)),
    ]
    rows = [(doc_id, text, None, None) for doc_id, text in enumerate(texts)]
    assert_base_columns(spark, write_corpus(tmp_path, documents=rows))


def test_modified_notice_yields_one_span_scored_by_edit_distance(spark):
    notice = reference_words(NOTICES[0].text)
    variants = [
        notice,
        [*notice[:8], "kindly", *notice[8:]],
        [*notice[:6], *notice[8:15], "and", "all", *notice[15:]],
        [*notice[:10], "human", *notice[11:]],
        notice[:12],
        [*notice[14:], *notice[:14]],
    ]
    expected = [
        (
            doc_id,
            "mit",
            2,
            2 + len(words),
            1 - brute_force.edit_distance(words, notice) / len(notice),
        )
        for doc_id, words in enumerate(variants[:4])
    ]
    spans_df = find_licenses(
        create_documents_df(
            spark, [" ".join(["some", "words", *words, "more"]) for words in variants]
        )
    )
    assert_same_rows(
        collect_rows(spans_df.select("doc_id", "label", "start", "end", "score")),
        expected,
    )
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", get_final_plan(spans_df))


def test_every_notice_template_matches_its_own_text(spark):
    spans_df = find_licenses(
        create_documents_df(spark, [f"{notice.text} " * 2 for notice in NOTICES]),
        NOTICES,
    )
    expected = [(index, index, 1.0) for index in range(len(NOTICES))]
    assert_same_rows(
        collect_rows(spans_df.select("doc_id", "template", "score")), expected * 2
    )


def test_rejects_template_shorter_than_ngram_size(spark):
    with pytest.raises(ValueError):
        find_licenses(
            create_documents_df(spark, []), [LicenseTemplate("mit", "MIT License")]
        )
