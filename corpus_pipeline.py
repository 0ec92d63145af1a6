"""From raw documents to token files for training: filter, de-duplicate, decontaminate, mix and encode.

Each stage takes a SparkSession, the previous stage's output, and the data directory. Every stage except the last
returns input rows unmodified, including any extra columns. Empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR TOKEN_DIR [--work-dir WORK_DIR]
"""

from __future__ import annotations

import argparse
import os
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelyard.errors import ConfigurationError
from reelyard.filesystem import require_unused_paths
from reelyard.llm.corpus import read_table
from reelyard.llm.decontamination import drop_contaminated
from reelyard.llm.mixing import assign_cyclic_weights, mix_sources
from reelyard.llm.quality_rules import drop_low_quality
from reelyard.llm.queries import SOURCE_WEIGHTS, export_tokens
from reelyard.llm.simhash import drop_near_duplicates
from reelyard.llm.stage_results import load_or_compute
from reelyard.llm.token_files import default_tokenizer
from reelyard.session import build_session
from reelyard.workspace import materialize_to_parquet


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, too short, too repetitive, or an outlier for its language and source."""
    return drop_low_quality(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact duplicates, near duplicates and repeated rows, keeping the lowest-id row in each cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the ``benchmark`` table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to three times so each source's word share matches its weight. Null counts as a source."""
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def token_output(
    spark: SparkSession, docs: DataFrame, sf_dir: str, token_dir: str | None = None
) -> DataFrame:
    """Write all rows, including duplicates, to token files and return each row's location.

    Files are written to the shared directory by default.
    """
    return export_tokens(docs, token_dir)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("token_output", token_output),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    token_dir: str | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output to Parquet.

    If ``work_dir`` is set, intermediate outputs are persisted there, and a rerun on the same data resumes
    after the last completed stage. Token files are always regenerated.
    """
    _validate_prerequisites(spark, sf_dir, token_dir)
    *preprocessing_stages, (_, output_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in preprocessing_stages:
        compute = partial(stage, spark, docs, sf_dir)
        docs = (
            load_or_compute(spark, f"{work_dir}/{name}", sf_dir, compute)
            if work_dir
            else materialize_to_parquet(compute())
        )
    return materialize_to_parquet(output_stage(spark, docs, sf_dir, token_dir))


def _validate_prerequisites(
    spark: SparkSession, sf_dir: str, token_dir: str | None
) -> None:
    """Fail fast if the benchmark table, tokenizer or output path would cause a later stage to fail."""
    read_table(spark, sf_dir, "benchmark").select("item_id", "text")
    if not os.path.isfile(default_tokenizer()):
        raise ConfigurationError(f"there is no tokenizer at {default_tokenizer()}")
    if token_dir is not None:
        require_unused_paths(spark, f"{token_dir}/manifest")


def main() -> None:
    """Run the pipeline and write its result as the ``documents`` table alongside the token files."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("token_dir", help="new folder for the token files")
    parser.add_argument(
        "--work-dir",
        help="folder that keeps each stage's result; name it again to resume",
    )
    args = parser.parse_args()
    run(build_session(), args.data_dir, args.token_dir, args.work_dir).write.parquet(
        f"{args.token_dir}/documents"
    )


if __name__ == "__main__":
    main()
