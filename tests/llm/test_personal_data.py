"""Tests for personal data (PII) detection. All addresses and numbers are synthetic or published example values."""

import hashlib
import random
import re

from reelyard.llm.personal_data import find_personal_data
from reelyard.llm.queries import personal_data_spans
from tests.llm.support import create_documents_df, read_rows
from tests.support import assert_same_rows, get_final_plan, collect_rows


def extract_digits(text):
    return [int(char) for char in text if char in "0123456789"]


def passes_luhn(text):
    return (
        sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(extract_digits(text)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda match: 12 <= len(extract_digits(match)) <= 19 and passes_luhn(match),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def find_base_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        if text and (kind != "email" or "@" in text)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_personal_data(spark, texts):
    return [
        row[1:]
        for row in sorted(
            collect_rows(find_personal_data(create_documents_df(spark, texts)))
        )
    ]


def test_report_matches_reference_regexes(spark, corpus):
    expected = []
    for doc_id, text, *_ in read_rows(corpus, "documents"):
        spans = find_base_spans(text)
        digest = hashlib.sha256(
            ",".join(":".join(map(str, span)) for span in spans).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                *(sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES),
                digest,
            )
        )
    assert_same_rows(
        collect_rows(personal_data_spans(spark, corpus).drop("spans")), expected
    )


def test_dense_and_adjacent_spans_match_reference_offsets(spark):
    rng = random.Random(0)
    fragments = [
        "a@b.c",
        "_",
        "@",
        ".",
        "-",
        " ",
        "+",
        "1",
        "256",
        "007",
        "1.2.3.4",
        "4111 1111 1111 1111",
        "🎬",
        "(5)",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.choice([5, 30, 3000]))) for _ in range(60)
    ]
    texts += [
        "a@b.c_d@e.f",
        "1" * 3000 + ".1.1.1",
        "1 " * 100_000,
        "a@b" + ".c" * 50_000,
        "0" * 30 + ".0.0.1",
    ]
    for text, (spans, _) in zip(texts, collect_personal_data(spark, texts)):
        assert [
            (span["kind"], span["start"], span["end"]) for span in spans if span["base"]
        ] == find_base_spans(text)


def test_additional_pii_types_are_validated_by_checksum_and_context(spark):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 now": "pay [iban] now",
        "pay GB82WEST12345698765433 now": "pay GB82WEST12345698765433 now",
        "SSN: 078-05-1120.": "SSN: [ssn].",
        "part 078-05-1120": "part 078-05-1120",
        "SSN: 666-05-1120": "SSN: 666-05-1120",
        "110000000 is the routing number": "[routing] is the routing number",
        "110000001 is the routing number": "110000001 is the routing number",
        "Téléphone (202) 555-0100": "Téléphone [local_phone]",
        "call +1 (202) 555-0100, é a@b.org": "call [phone], é [email]",
        "a@192.0.2.1 b": "[email] b",
        None: "",
    }
    assert [
        redacted for _, redacted in collect_personal_data(spark, list(cases))
    ] == list(cases.values())


def test_context_adjusts_score_without_dropping_base_span(spark):
    texts = [f"{word} 4111-1111-1111-1111" for word in ("invoice", "discard", "Visa")]
    assert [spans[0]["score"] for spans, _ in collect_personal_data(spark, texts)] == [
        0.25,
        0.6,
        0.95,
    ]


def test_plan_has_no_python_udf_or_shuffle(spark, sample_dir):
    assert not re.search(
        "Python|Arrow|Exchange", get_final_plan(personal_data_spans(spark, sample_dir))
    )


def test_iban_span_excludes_trailing_text(spark):
    # Synthetic IBANs with valid check digits. ZZ is not assigned to any country.
    def make_iban(country, bban):
        numeric_iban = int(
            "".join(
                str(int(char, 36)) for char in f"{bban.replace(' ', '')}{country}00"
            )
        )
        return f"{country}{98 - numeric_iban % 97:02} {bban}"

    cases = [
        (make_iban("BE", "0000 1111 2222"), " BIC ABCDBEBB"),
        (make_iban("BE", "0000 1111 2222"), " ABCDBEBB"),
        (make_iban("ES", "0000 1111 2222 3333 4444"), " 2024"),
        (make_iban("AT", "0000 1111 2222 3333"), " 50 EUR"),
        (make_iban("MT", "TEST 0000 0111 1222 ABCD EFG3 33H"), "."),
        (make_iban("ZZ", "0000 1111 2222 33"), " today"),
    ]
    result_df = find_personal_data(
        create_documents_df(spark, [f"Pay {iban}{suffix}" for iban, suffix in cases])
    )
    spans_df = (
        result_df.selectExpr("doc_id", "inline(spans)")
        .filter("kind = 'iban'")
        .select("doc_id", "start", "end")
    )
    assert sorted(collect_rows(spans_df)) == [
        (doc_id, 4, 4 + len(iban)) for doc_id, (iban, _) in enumerate(cases)
    ]
