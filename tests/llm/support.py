"""Helpers for building small test corpora. All text, addresses and numbers are synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
        }
    ),
    "labels": pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "kept",
    "size",
    "copies",
    "code",
    "fingerprint",
    "leaks",
    "spans",
    "score",
    "counts",
    "vector",
    "words",
    "n_words",
    "text_key",
    "weight",
    "label",
    "start",
    "_place",
    "_key_0",
    "a.b",
)
_SYLLABLES = ("ka", "lo", "mi", "ne", "ru", "sa", "ti", "vo", "we", "zé", "ber", "dun")


def generate_text(seed, n_words):
    """Generate sentences of synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    sentences = (
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    )
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()


def split_words(text):
    """Split text on ASCII whitespace, lowercasing ASCII letters."""
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def ascii_lower(text):
    """Lowercase only ASCII letters, treating None as an empty string."""
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def create_documents_df(spark, texts):
    """Create a documents DataFrame with a single language and source, and IDs starting at 0."""
    return create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)],
    )


def read_rows(folder, name):
    """Read a table's rows as tuples, excluding columns that are not in its declared schema."""
    table = pq.read_table(f"{folder}/{name}.parquet", columns=SCHEMAS[name].names)
    return [tuple(row.values()) for row in table.to_pylist()]


def write_corpus(folder, **tables):
    """Write the corpus tables to ``folder`` with ``CONFLICTING_COLUMNS`` added. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in tables.get(name, [])], schema
        )
        for column in CONFLICTING_COLUMNS:
            table = table.append_column(
                column, pa.array([column] * len(table), pa.string())
            )
        pq.write_table(table, f"{folder}/{name}.parquet")
    return str(folder)


def make_edge_case_tables():
    """Build tables that mix ordinary documents with nulls, empty and long texts, and duplicate texts, rows and IDs."""
    benchmark_text = generate_text("item", 30)
    texts = [
        None,
        "",
        " \t\n",
        "one",
        "two Words",
        "İ ẞ Σ\xa0K 🎬\x00 x\x1cy \u2003 z\x0bw",
        "x" * 70_000,
        "buy now " * 3000,
        generate_text("long", 30_000) + f" {benchmark_text} CC BY-NC ann@example.org",
        generate_text(1, 400),
        generate_text(1, 400) + " more",
        f"{generate_text(2, 60)} {benchmark_text.upper()}",
        " ".join(f"{word}$$$" for word in generate_text(3, 80).split()),
        f"{generate_text(4, 40)}\nReleased under the MIT License.\n+1 (202) 555-0100 or 192.0.2.1 <|endoftext|>\n\nend\nend",
        *(generate_text(seed, 40 + 3 * seed) for seed in range(10, 70)),
    ]
    langs = ("en", "de", None)
    sources = ("b", "B", "é", None, "a")
    rows = [
        (index - 3, text, langs[index % 3], sources[index % 5])
        for index, text in enumerate(texts)
    ]
    rows += [
        rows[20],
        rows[20],
        rows[13],
        (2**40, *rows[21][1:]),
        (rows[22][0], generate_text(5, 50), "en", "a"),
    ]
    rows += [
        (None, generate_text(6, 50), None, None),
        (None, rows[23][1], "en", "a"),
        (None, None, None, None),
    ]
    labels = [(doc_id, int(doc_id > 5 and doc_id != 9)) for doc_id in range(-3, 60)]
    return {
        "documents": rows,
        "labels": [*labels, labels[0], (61, None), (None, 1), (999, 0)],
        "benchmark": [
            (1, benchmark_text),
            (1, benchmark_text),
            (2, None),
            (3, ""),
            (None, generate_text("other", 20)),
            (4, "one"),
        ],
    }
