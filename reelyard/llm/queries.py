"""Report queries that run the corpus operators on a data directory and return one row per row of ``documents``.

The directory contains the tables ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality) and
``benchmark`` (item_id, text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelyard.functions.sql import literal, aliased_columns
from reelyard.llm import licenses, token_files
from reelyard.llm.corpus import TEXT_KEY, in_fold, read_table
from reelyard.llm.decontamination import find_leaks
from reelyard.llm.language_model import score_texts, train_language_model
from reelyard.llm.license_templates import BASE_PHRASES
from reelyard.llm.mixing import assign_cyclic_weights, plan_mix
from reelyard.llm.personal_data import RECOGNISERS, find_personal_data
from reelyard.llm.quality_classifier import score_quality
from reelyard.llm.quality_rules import evaluate_quality
from reelyard.llm.simhash import near_duplicate_groups
from reelyard.operators.columns import with_columns
from reelyard.operators.joins import skew_aware_join
from reelyard.workspace import new_temp_path

SOURCE_WEIGHTS = (1, 2, 3)
QUALITY_THRESHOLD = 0.3


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's email addresses, IP addresses, card and phone numbers, and list all its PII spans.

    Spans are formatted as ``kind:start:end``. ``base_sha256`` is a hash of the spans of the four counted kinds.
    """

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    spans_df = find_personal_data(read_table(spark, sf_dir, "documents"))
    count_exprs = (
        f"bigint(size(filter(spans, span -> span.kind = {literal(recogniser.kind)}))) AS n_{recogniser.kind}"
        for recogniser in RECOGNISERS
        if recogniser.base
    )
    digest_expr = f"sha2({format_spans('filter(spans, span -> span.base)')}, 256)"
    return spans_df.selectExpr(
        "doc_id",
        *count_exprs,
        f"{digest_expr} AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words ``taken`` from each document for a corpus-sized mix with source weights 1, 2, 3."""
    docs = read_table(spark, sf_dir, "documents")
    return plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "copies",
        "source",
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex SimHash of 4-word shingles and the minimum id in its connected component.

    Documents are connected if their fingerprints are within a Hamming distance of 4.
    """
    groups_df = near_duplicate_groups(read_table(spark, sf_dir, "documents"))
    return with_columns(groups_df, fingerprint="lower(lpad(hex(fingerprint), 16, '0'))")


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on the corpus with one seventh ``held_out``."""
    docs = read_table(spark, sf_dir, "documents")
    is_held_out = in_fold(2, 7)
    model = train_language_model(docs.filter(f"NOT {is_held_out}"))
    return score_texts(docs, model).selectExpr(
        "doc_id",
        f"{is_held_out} AS held_out",
        "n_tokens",
        "n_known",
        f"{model.summary.train_tokens}L AS train_tokens",
        "base_score",
        "score",
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents contaminated with benchmark text and list the matching passages."""
    leaks_df = find_leaks(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    return leaks_df.selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "bigint(size(leaks)) AS n_leaks",
        "leaks",
    )


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the licenses each document names or quotes, and its highest span score, or 0 if there are no matches.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` cover only the three most common phrases.
    """

    def concat_distinct(label_expr: str) -> str:
        return f"array_join(sort_array(collect_set({label_expr})), ',')"

    docs = read_table(spark, sf_dir, "documents")
    is_base = f"template < {len(BASE_PHRASES)}"
    matches_df = (
        licenses.find_licenses(docs)
        .groupBy("doc_id", "text_key")
        .agg(
            *aliased_columns(
                n_base=f"count_if({is_base})",
                first_word=f"min(if({is_base}, start, NULL))",
                last_word=f"max(if({is_base}, start, NULL))",
                base_labels=concat_distinct(f"if({is_base}, label, NULL)"),
                labels=concat_distinct("label"),
                score="max(score)",
            )
        )
    )
    word_counts_df = docs.selectExpr(
        "doc_id", f"{TEXT_KEY} AS text_key", f"{licenses.WORD_COUNT} AS n_words"
    )
    return skew_aware_join(
        word_counts_df, matches_df, ["doc_id", "text_key"], "left"
    ).selectExpr(
        "doc_id",
        "n_words",
        "nvl(n_base, 0) AS n_base",
        "first_word",
        "last_word",
        "nvl(base_labels, '') AS base_labels",
        "nvl(labels, '') AS labels",
        "nvl(score, 0) AS score",
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training on the labels that are not ``held_out``."""
    is_held_out = in_fold(0, 5)
    labels = read_table(spark, sf_dir, "labels").filter(f"NOT {is_held_out}")
    return score_quality(read_table(spark, sf_dir, "documents"), labels).selectExpr(
        "doc_id",
        f"{is_held_out} AS held_out",
        "score",
        f"int(score >= {QUALITY_THRESHOLD}D) AS predicted",
    )


def export_tokens(
    docs: DataFrame, output_dir: str | None = None, tokenizer_file: str | None = None
) -> DataFrame:
    """Write token files, then read back each document's location and the CRC-32 of its token ids."""
    export_dir = output_dir or new_temp_path(docs.sparkSession, "tokens")
    token_files.write_token_files(
        docs, export_dir, tokenizer_file or token_files.default_tokenizer()
    )
    exported_df = token_files.read_documents(docs.sparkSession, export_dir)
    return exported_df.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32", "file"
    )


def token_export(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run ``export_tokens`` on the ``documents`` table."""
    return export_tokens(read_table(spark, sf_dir, "documents"), output_dir)


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each document passes the fixed rules and is ``kept`` as an inlier for its language and source."""
    return evaluate_quality(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "distance",
    )
