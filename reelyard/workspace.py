"""Helpers for intermediate storage that survives executor loss, and for running Spark actions concurrently."""

from __future__ import annotations

import tempfile
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from reelyard.errors import ConfigurationError
from reelyard.filesystem import FileSystem

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 8


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise ConfigurationError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="reelyard-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/reelyard/{prefix}-{uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df``, truncating its lineage so downstream branches don't recompute it."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(
    df: DataFrame, target_session: SparkSession | None = None
) -> DataFrame:
    """Truncate the lineage of ``df`` by writing it to Parquet and reading it back, optionally in another session.

    Unlike a checkpoint, this gives the optimizer an accurate size and supports column pruning. The files are
    deleted when the application exits.
    """
    path = new_temp_path(df.sparkSession, "work")
    df.write.parquet(path)
    FileSystem(df.sparkSession, path).remove_at_exit(path)
    return (target_session or df.sparkSession).read.schema(df.schema).parquet(path)


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
