"""Quarantine storage for rejected records, so that they can be inspected and repaired rather than lost."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reelyard.filesystem import FileSystem
from reelyard.operators.columns import with_columns
from reelyard.workspace import new_temp_path

_DIGEST = "sha2(to_json(struct(*)), 256)"


@dataclass(frozen=True)
class Quarantine:
    """A folder with one Parquet table per type of rejected record."""

    folder: str

    @classmethod
    def under(cls, spark: SparkSession, output_dir: str | None) -> Quarantine:
        """Return the quarantine under ``output_dir``, or a new one in the shared temp folder if none is given."""
        return cls(
            f"{output_dir}/quarantine"
            if output_dir
            else new_temp_path(spark, "quarantine")
        )

    def put(self, name: str, rejected_df: DataFrame) -> None:
        """Append the rows not already in the named table, so that rerunning or resuming a job is idempotent.

        Each row must include lineage columns, such as its source file and record number.
        """
        spark = rejected_df.sparkSession
        path = f"{self.folder}/{name}"
        if FileSystem(spark, path).exists(path):
            existing_df = (
                spark.read.schema(rejected_df.schema)
                .parquet(path)
                .selectExpr(f"{_DIGEST} AS _digest")
            )
            rejected_df = (
                with_columns(rejected_df, _digest=_DIGEST)
                .join(existing_df, "_digest", "left_anti")
                .drop("_digest")
            )
        rejected_df.write.mode("append").parquet(path)
