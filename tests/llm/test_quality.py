"""Tests for the quality rules and the quality classifier. All low-quality text is synthetic."""

import re
import zlib
from collections import Counter

import numpy as np
import pytest

from reelyard.llm import gaussian, robust_covariance
from reelyard.llm.quality_classifier import fit_discriminant, score_quality
from reelyard.llm.quality_rules import drop_low_quality
from reelyard.llm.queries import quality_scores, quality_verdicts
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    create_documents_df,
    make_edge_case_tables,
    generate_text,
    read_rows,
    write_corpus,
)
from tests.support import assert_same_rows, create_df, collect_rows


def reference_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    fails_rules = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        fails_rules,
    )


def is_held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_rules_match_reference_counts_and_keep_high_quality_documents(
    spark, corpus, sample_dir
):
    verdicts = collect_rows(quality_verdicts(spark, corpus))
    expected = [
        (doc_id, *reference_counts(text or ""))
        for doc_id, text, *_ in read_rows(corpus, "documents")
    ]
    assert_same_rows([row[:7] for row in verdicts], expected)
    assert all(row[7] is False if row[6] else row[7] is not None for row in verdicts)
    if corpus == sample_dir:
        labels = dict(read_rows(corpus, "labels"))
        low_quality_verdicts, high_quality_verdicts = (
            [row[7] for row in verdicts if labels.get(row[0]) == label and not row[6]]
            for label in (0, 1)
        )
        assert (
            np.mean(high_quality_verdicts) > 0.99
            and np.mean(low_quality_verdicts) < 0.05
        )


def test_outlier_detection_is_per_source_and_robust_to_duplicates(spark):
    def generate_tabular_text(seed):
        return generate_text(seed, 100).replace(" ", " | ")

    inliers = [(seed, generate_text(seed, 100), "en", "news") for seed in range(60)]
    inliers += [
        (seed, generate_tabular_text(seed), "en", "tables") for seed in range(60, 120)
    ]
    inliers += [(200, generate_text(200, 100), "en", "tiny")]
    outliers = [
        (300, generate_text(300, 100), "en", "tables"),
        *((400 + i, generate_tabular_text(400), "en", "news") for i in range(200)),
    ]
    assert_same_rows(
        collect_rows(
            drop_low_quality(create_df(spark, DOCUMENTS_SCHEMA, inliers + outliers))
        ),
        inliers,
    )


def test_robust_covariance_matches_exact_concentration_steps(spark, monkeypatch):
    monkeypatch.setattr(robust_covariance, "BLOCK_POINTS", 700)
    rng = np.random.default_rng(0)
    covariance = np.array([[400, 240, 0], [240, 400, 0], [0, 0, 100]])
    inliers = rng.multivariate_normal([5, -5, 0], covariance, 4000)
    groups = {
        "clean": inliers,
        "tainted": np.vstack([inliers, rng.normal([90, -90, 0], 5, (900, 3))]),
    }
    rows = [
        (name, point) for name, points in groups.items() for point in points.tolist()
    ]
    vectors_df = create_df(
        spark,
        "group_key string, vector array<double>",
        [*rows, ("single", [1.0, 2.0, 3.0])],
    )
    fits = {
        name: fit
        for name, *fit in collect_rows(
            robust_covariance.minimum_covariance_determinant(vectors_df, 3)
        )
    }

    consistency_factor = 0.75 / gaussian.chi_square_cdf(
        gaussian.chi_square_quantile(0.75, 3), 5
    )
    for name, points in groups.items():
        subset = inliers
        for _ in range(30):
            deviations = points - subset.mean(axis=0)
            distances = (deviations @ np.linalg.inv(np.cov(subset.T)) * deviations).sum(
                axis=1
            )
            subset = points[np.argsort(distances)[: len(points) * 3 // 4]]
        location, _, log_det = fits[name]
        assert location == pytest.approx(subset.mean(axis=0), abs=0.5)
        assert log_det == pytest.approx(
            np.linalg.slogdet(consistency_factor * np.cov(subset.T) + np.eye(3))[1],
            abs=0.02,
        )
    whitening = np.array(fits["clean"][1])
    assert whitening @ covariance @ whitening.T == pytest.approx(np.eye(3), abs=0.12)
    assert fits["single"][0] == pytest.approx([1, 2, 3])


@pytest.mark.parametrize(
    "degrees, tabulated", [(1, 3.841), (2, 5.991), (5, 11.070), (8, 15.507)]
)
def test_chi_square_quantiles(degrees, tabulated):
    assert gaussian.chi_square_quantile(0.95, degrees) == pytest.approx(
        tabulated, abs=1e-3
    )


def test_classifier_scores_all_documents_and_is_accurate_on_held_out_set(
    spark, corpus, sample_dir
):
    scored_rows = collect_rows(quality_scores(spark, corpus))
    assert_same_rows(
        [row[:2] for row in scored_rows],
        [
            (doc_id, is_held_out(doc_id))
            for doc_id, *_ in read_rows(corpus, "documents")
        ],
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3)
        for _, _, score, predicted in scored_rows
    )
    if corpus == sample_dir:
        labels = dict(read_rows(corpus, "labels"))
        for label in (0, 1):
            assert (
                np.mean(
                    [
                        row[3] == label
                        for row in scored_rows
                        if row[1] and labels.get(row[0]) == label
                    ]
                )
                > 0.9
            )


def test_scores_are_independent_of_language_source_and_held_out_labels(
    spark, odd_corpus, tmp_path
):
    tables = make_edge_case_tables()
    labels = [
        (doc_id, int(not label) if is_held_out(doc_id) else label)
        for doc_id, label in tables["labels"]
    ]
    modified_corpus = write_corpus(
        tmp_path,
        documents=[(*row[:2], "xx", "yy") for row in tables["documents"]],
        labels=labels,
    )
    assert_same_rows(
        *(
            collect_rows(quality_scores(spark, corpus_dir))
            for corpus_dir in (odd_corpus, modified_corpus)
        )
    )


def test_discriminant_matches_gaussian_density_ratio_with_shrinkage(spark):
    rng = np.random.default_rng(1)
    class_points = [
        rng.normal(0, 4, (60, 2)) @ [[1, 0.5], [0, 1]],
        rng.normal(0, 1, (140, 2)),
    ]
    rows = [
        (point, label)
        for label, points in enumerate(class_points)
        for point in points.tolist()
    ]
    training_df = create_df(
        spark,
        "vector array<double>, label int",
        [*rows, ([9.0, 9.0], None), ([9.0, 9.0], 7)],
    )
    model = fit_discriminant(training_df, 2, pooling=0.2, shrinkage=0.1)

    all_points = np.vstack(class_points)
    covariances = [np.cov(points.T, bias=True) for points in class_points]
    weighted_densities = []
    for points, class_cov in zip(class_points, covariances):
        shrunk_cov = 0.9 * (
            0.8 * class_cov + 0.2 * (0.3 * covariances[0] + 0.7 * covariances[1])
        )
        shrunk_cov += 0.1 * np.diag(all_points.var(axis=0) + 1e-4)
        deviations = all_points - points.mean(axis=0)
        distances = (deviations @ np.linalg.inv(shrunk_cov) * deviations).sum(axis=1)
        weighted_densities.append(
            (len(points) + 1)
            * np.exp(-distances / 2)
            / np.sqrt(np.linalg.det(shrunk_cov))
        )
    scores = [
        score
        for (score,) in collect_rows(
            training_df.selectExpr(model.probability("vector"))
        )
    ]
    assert scores[:200] == pytest.approx(
        weighted_densities[1] / sum(weighted_densities)
    )


def test_single_class_scores_equal_smoothed_prior(spark):
    labels_df = create_df(spark, "doc_id long, quality int", [(0, 1), (1, 1), (1, 1)])
    scores_df = score_quality(create_documents_df(spark, ["a", None, "b"]), labels_df)
    assert [score for _, score in collect_rows(scores_df)] == pytest.approx([0.75] * 3)
