"""Persist the results of completed stages so that an interrupted job can resume."""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from reelyard.errors import LoadError
from reelyard.filesystem import FileSystem


def load_or_compute(
    spark: SparkSession, folder: str, source: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Load the result stored in ``folder`` for ``source``, computing and writing it first if there is none.

    Each attempt writes a separate table. The commit marker ``finished.json`` is written last and records the committed
    table and its row count. A result for another source raises ``LoadError``; changes within a source are not detected.
    """
    fs = FileSystem(spark, folder)
    marker_path = f"{folder}/finished.json"
    source = FileSystem(spark, source).uri(source)
    if not fs.exists(marker_path):
        table = f"attempt-{uuid4().hex}"
        compute().write.parquet(f"{folder}/{table}")
        row_count = spark.read.parquet(f"{folder}/{table}").count()
        fs.create_json(
            marker_path, {"source": source, "table": table, "rows": row_count}
        )
    marker = fs.read_json(marker_path)
    if marker["source"] != source:
        raise LoadError(
            f"{folder} holds a result for {marker['source']}; choose another work folder"
        )
    return spark.read.parquet(f"{folder}/{marker['table']}")
