"""Tests that pipeline stages pass rows through unmodified and that the final output reflects their selections."""

from collections import Counter

import pytest

import corpus_pipeline
from reelyard.errors import ConfigurationError, LoadError
from reelyard.llm.corpus import read_table
from tests.llm.support import read_rows
from tests.support import assert_same_rows, collect_rows


@pytest.mark.parametrize("folder", ["odd_corpus", "empty_corpus"])
@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_stage_preserves_schema_and_row_values(request, spark, folder, name):
    folder = request.getfixturevalue(folder)
    docs_df = read_table(spark, folder, "documents")
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, folder)
    input_counts = Counter(collect_rows(docs_df))
    output_counts = Counter(collect_rows(result_df))
    assert result_df.dtypes == docs_df.dtypes
    assert all(
        copies <= input_counts[row] * (3 if name == "mixing" else 1)
        for row, copies in output_counts.items()
    )
    assert not input_counts or (output_counts and output_counts != input_counts)


def test_token_files_contain_only_clean_deduplicated_documents(spark, corpus):
    output_rows = collect_rows(corpus_pipeline.run(spark, corpus))
    docs = read_rows(corpus, "documents")
    copies_by_id = Counter(row[0] for row in output_rows if row[0] is not None)
    texts = {doc_id: text for doc_id, text, *_ in docs if doc_id in copies_by_id}
    benchmark_items = [
        text for _, text in read_rows(corpus, "benchmark") if len(text or "") >= 30
    ]

    assert len(copies_by_id) >= len(docs) / 2 and len(set(texts.values())) == len(texts)
    assert not copies_by_id.keys() & {
        doc_id for doc_id, label in read_rows(corpus, "labels") if label == 0
    }
    assert not any(item in text for item in benchmark_items for text in texts.values())
    assert max(
        Counter((row[0], row[3]) for row in output_rows).values(), default=2
    ) in (2, 3)
    assert max((start + size for _, start, size, *_ in output_rows), default=0) == sum(
        row[2] for row in output_rows
    )


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, odd_corpus, empty_corpus, tmp_path, monkeypatch
):
    def run_filters(corpus_dir, **predicates):
        stages = [
            (name, lambda _, df, __, predicate=predicate: df.filter(predicate))
            for name, predicate in predicates.items()
        ]
        monkeypatch.setattr(
            corpus_pipeline, "STAGES", [*stages, corpus_pipeline.STAGES[-1]]
        )
        return collect_rows(
            corpus_pipeline.run(spark, corpus_dir, work_dir=str(tmp_path)).select(
                "doc_id"
            )
        )

    failing_predicate = "assert_true(doc_id < 2, 'stopped on purpose') IS NULL"
    with pytest.raises(Exception, match="stopped on purpose"):
        run_filters(odd_corpus, first="doc_id > 0", second=failing_predicate)
    assert_same_rows(
        run_filters(odd_corpus, first=failing_predicate, second="doc_id < 3"),
        [(1,), (2,)],
    )
    with pytest.raises(LoadError, match="another work folder"):
        run_filters(empty_corpus, first="true")


def test_missing_tokenizer_fails_fast(spark, odd_corpus, tmp_path, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    with pytest.raises(ConfigurationError, match="no tokenizer"):
        corpus_pipeline.run(spark, odd_corpus, work_dir=str(tmp_path))
    assert not list(tmp_path.iterdir())
