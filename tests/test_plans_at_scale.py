"""Tests for the physical plan properties that determine whether jobs scale on a cluster."""

import re
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrameWriter

from reelyard.errors import ConfigurationError
from reelyard.operators.dedup import dedup_keep_first
from reelyard.operators.joins import skew_aware_join
from reelyard.queries import index
from reelyard.workspace import checkpoint, get_checkpoint_dir, materialize_to_parquet
from tests.support import get_final_plan, settings

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SKEW_JOIN_CONF = {
    **NO_BROADCAST_CONF,
    "spark.sql.shuffle.partitions": "40",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


def capture_job_plans(spark, job_name, data_dir):
    """Return the physical plans of a job's result and of every DataFrame it checkpoints or writes."""
    dfs, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    original_parquet = DataFrameWriter.parquet
    conf = {**NO_BROADCAST_CONF, "spark.sql.maxMetadataStringLength": "1000"}
    with settings(spark, conf), pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            df_class, "checkpoint", lambda df: dfs.append(df) or original_checkpoint(df)
        )
        patch.setattr(
            DataFrameWriter,
            "parquet",
            lambda writer, path: dfs.append(writer._df)
            or original_parquet(writer, path),
        )
        dfs.append(index.get_jobs()[job_name](spark, data_dir))
        return "\n".join(
            df._jdf.queryExecution().executedPlan().toString() for df in dfs
        )


@pytest.mark.parametrize(
    "name",
    [
        "movies_with_ratings",
        "credit_track_records",
        "early_rating_momentum",
        "orphan_ratings",
        "rematch_by_title",
    ],
)
def test_joins_avoid_python_udfs_cartesian_products_broadcasts_and_single_partitions(
    spark, sample_dir, name
):
    assert not re.search(
        "Python|Pandas|CartesianProduct|Broadcast|SinglePartition",
        capture_job_plans(spark, name, sample_dir),
    )


def test_title_mismatches_pushes_down_filters_and_prunes_columns(spark, sample_dir):
    plan = capture_job_plans(spark, "title_mismatches", sample_dir)
    assert "EqualTo(adult,False)" in plan
    assert "overview" not in plan and "Starring" not in plan and "Budget" not in plan


def test_cleaning_extracts_fields_without_json_serialization(spark, sample_dir):
    assert not re.search(
        "json_tuple|to_json|StructsToJson",
        capture_job_plans(spark, "clean_infobox_films", sample_dir),
    )


def test_partial_deduplication_runs_before_shuffle(spark, sample_dir):
    pre_shuffle_plan = capture_job_plans(spark, "parse_budget", sample_dir).split(
        "Exchange hashpartitioning(imdb_id"
    )[1]
    assert re.search("WindowGroupLimit .* Partial", pre_shuffle_plan)


def test_rating_pivot_shuffles_partial_counts_once(spark, sample_dir):
    plan = capture_job_plans(spark, "rating_counts", sample_dir)
    assert (
        plan.count("Exchange") == 1
        and "partial_sum" in plan
        and "epoch_seconds" not in plan
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_splits_hot_key_between_dedup_and_aggregation_on_same_key(spark, how):
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, NULL, id) AS k", "md5(string(id)) AS v"
    )
    deduped_df = dedup_keep_first(skewed_df.selectExpr("k", "v AS w"), ["k"], ["w"])
    with settings(spark, SKEW_JOIN_CONF):
        joined_df = skew_aware_join(
            skewed_df, deduped_df.where("k IS NULL OR k > 9"), ["k"], how
        )
        assert "skew=true" in get_final_plan(
            joined_df.groupBy("k").agg(dict.fromkeys(joined_df.columns[1:], "max"))
        )


def test_intermediate_data_is_written_to_configured_directory(spark, shared_dir):
    checkpoint_path = (
        checkpoint(spark.range(3))
        ._jdf.queryExecution()
        .logical()
        .rdd()
        .getCheckpointFile()
        .get()
    )
    for path in [checkpoint_path, *materialize_to_parquet(spark.range(3)).inputFiles()]:
        assert urlparse(path).path.startswith(str(shared_dir))


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
