"""Batch and streaming Parquet readers that use explicit schemas to avoid a schema inference job."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from reelyard.filesystem import FileSystem

REPARTITION_BYTES_PER_TASK = 128 * 1024
SPLIT_BYTES = 128 * 1024**2
MICRO_BATCH_BYTES = 256 * 1024**3


@dataclass(frozen=True)
class Arrivals:
    """A streaming file source, passed in place of a SparkSession to read files in micro-batches.

    An interruption loses at most one micro-batch of work. Each is limited to about ``lot_bytes``, or to
    ``lot_files`` files if that is set.
    """

    spark: SparkSession
    lot_bytes: int = MICRO_BATCH_BYTES
    lot_files: int | None = None

    @property
    def read(self) -> DataStreamReader:
        """A stream reader configured with the per-trigger file or byte limit."""
        # By default Spark silently skips a new file that is a week older than the newest one it has seen.
        reader = self.spark.readStream.option("maxFileAge", "36500d")
        if self.lot_files is not None:
            return reader.option("maxFilesPerTrigger", self.lot_files)
        return reader.option("maxBytesPerTrigger", self.lot_bytes)


Source = SparkSession | Arrivals


def path_to_glob(path: str) -> str:
    """Return a glob that matches only this path. Spark requires a glob to stream a single file."""
    parent, slash, name = path.rstrip("/").rpartition("/")
    return f"{parent}{slash}{{{name}}}"


def read_parquet(source: Source, path: str, schema: str) -> DataFrame:
    """Read a Parquet file or directory with the given schema."""
    return source.read.schema(schema).parquet(
        path_to_glob(path) if isinstance(source, Arrivals) else path
    )


def read_for_parsing(
    source: Source, path: str, schema: str, partition_key: str
) -> DataFrame:
    """Read a table that is expensive to parse, repartitioning by a unique key if it has too few input splits.

    A table large enough to keep half the cores busy is read without a shuffle.
    """
    df = read_parquet(source, path, schema)
    spark = df.sparkSession
    size_bytes = FileSystem(spark, path).size(path)
    num_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // REPARTITION_BYTES_PER_TASK
    )
    return (
        df.repartition(num_partitions, partition_key)
        if num_partitions > 2 * (size_bytes // SPLIT_BYTES + 1)
        else df
    )
