"""Per-document text counts, and transforms that make them approximately normally distributed across documents."""

from __future__ import annotations

import operator
import string
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelyard.llm.corpus import TEXT_BYTES
from reelyard.llm.workers import make_arrow_udf

REPEAT_WINDOW = 8
_ROLLING_HASH_WEIGHTS = 31 ** np.arange(REPEAT_WINDOW)

# The UTF-8 bytes in each character class. Continuation bytes (0x80 to 0xBF) are excluded.
_CHARACTER_CLASSES = {
    "word_chars": bytes(
        {*range(0x80), *range(0xC0, 0x100)} - set(string.whitespace.encode())
    ),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_stops": b".,;:",
    "n_exclamations": b"!?",
}
_CLASS_OF_BYTE = np.array(
    [
        [byte in members for members in _CHARACTER_CLASSES.values()]
        for byte in range(256)
    ],
    int,
)
COUNT_COLUMNS = (
    *_CHARACTER_CLASSES,
    "n_words",
    "n_distinct_words",
    "n_stutters",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
)


def _arcsine_ratio(count: str, total: str) -> str:
    # The arcsine transform stabilises variance: a proportion's sampling noise no longer depends on its value.
    return f"asin(sqrt({count} / ({total} + 1)))"


# SQL expressions over the count columns. All are finite for any text, including an empty one.
STATISTICS = {
    "length": "ln(n_words + 1)",
    "word_length": "ln((word_chars + 1) / (n_words + 1))",
    "line_length": "ln((n_words + 1) / (n_lines + 1))",
    "diversity": "ln(n_distinct_words + 2) / ln(n_words + 2)",
    "symbols": _arcsine_ratio("n_symbols", "word_chars"),
    "capitals": _arcsine_ratio("n_capitals", "word_chars"),
    "digits": _arcsine_ratio("n_digits", "word_chars"),
    "stops": _arcsine_ratio("n_stops", "word_chars"),
    "exclamations": _arcsine_ratio("n_exclamations", "word_chars"),
    "stutters": _arcsine_ratio("n_stutters", "n_words"),
    "repeated_words": _arcsine_ratio("n_repeat_words", "n_words"),
    "repeated_lines": _arcsine_ratio("n_dup_lines", "n_lines"),
}


def compute_text_counts(docs: DataFrame, *keep_columns: str) -> DataFrame:
    """Return ``keep_columns`` and the ``COUNT_COLUMNS`` of each text. Words are split on ASCII whitespace.

    ``word_chars`` counts the code points in words, ``n_stutters`` the words equal to the previous word, and
    ``n_repeat_words`` the words inside any 8-word window that occurs more than once. ``n_lines`` counts the
    non-blank lines, and ``n_dup_lines`` those that duplicate an earlier line.
    """
    count_udf = make_arrow_udf(
        docs.sparkSession,
        _count_batch,
        ", ".join(f"{name} long" for name in COUNT_COLUMNS),
    )
    return docs.select(
        *keep_columns, count_udf(F.expr(TEXT_BYTES)).alias("counts")
    ).select(*keep_columns, "counts.*")


def _count_batch(texts: pa.Array) -> pa.Array:
    counts = np.array([_count(text.as_py()) for text in texts], np.int64).reshape(
        -1, len(COUNT_COLUMNS)
    )
    return pa.StructArray.from_arrays(
        [pa.array(column) for column in counts.T], COUNT_COLUMNS
    )


def _count(text: bytes) -> tuple[int, ...]:
    char_counts = (
        np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _CLASS_OF_BYTE
    )
    words = text.split()
    n_consecutive_repeats = sum(map(operator.eq, words, islice(words, 1, None)))
    lines = list(filter(bytes.strip, text.split(b"\n")))
    n_dup_lines = len(lines) - len(set(lines))
    return (
        *char_counts,
        len(words),
        len(set(words)),
        n_consecutive_repeats,
        _count_repeated_words(words),
        len(lines),
        n_dup_lines,
    )


def _count_repeated_words(words: list[bytes]) -> int:
    """Count the words covered by repeated n-grams. Only n-grams with a duplicate rolling hash are compared exactly."""
    if len(words) <= REPEAT_WINDOW:
        return 0
    hashes = np.correlate(
        np.fromiter(map(hash, words), np.int64, len(words)), _ROLLING_HASH_WEIGHTS
    )
    sorted_hashes = np.sort(hashes)
    duplicate_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if not len(duplicate_hashes):
        return 0
    first_seen: dict[bytes, int] = {}
    covered = np.zeros(len(words), bool)
    for start in np.flatnonzero(np.isin(hashes, duplicate_hashes)).tolist():
        first_start = first_seen.setdefault(
            b" ".join(words[start : start + REPEAT_WINDOW]), start
        )
        if first_start != start:
            covered[first_start : first_start + REPEAT_WINDOW] = covered[
                start : start + REPEAT_WINDOW
            ] = True
    return int(covered.sum())
