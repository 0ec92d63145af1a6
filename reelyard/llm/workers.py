"""Ship this library to the executors' Python workers and limit the size of the Arrow batches they receive."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from importlib.resources import files
from importlib.resources.abc import Traversable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from reelyard.filesystem import FileSystem
from reelyard.workspace import new_temp_path

ARCHIVE = "reelyard-workers.zip"

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ship_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Send the library's source to the executors, once per application, so that it need not be installed there."""
    sc = spark.sparkContext
    with _ship_lock:
        if any(name.endswith(ARCHIVE) for name in sc.listFiles):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for name, source in _iter_source_files(files("reelyard"), "reelyard"):
                archive.writestr(name, source)
        folder = new_temp_path(spark, "code")
        fs = FileSystem(spark, folder)
        fs.create(f"{folder}/{ARCHIVE}", buffer.getvalue())
        fs.remove_at_exit(folder)
        sc.addPyFile(fs.uri(f"{folder}/{ARCHIVE}"))


def make_arrow_udf(
    spark: SparkSession, function: Callable, return_type: str
) -> Callable[..., Column]:
    """Wrap a function over Arrow arrays as a Spark UDF, and ship the library to the executors.

    The UDF is marked non-deterministic only to stop Spark from inlining it into a filter and evaluating it twice.
    """
    ship_library(spark)
    return F.arrow_udf(function, return_type).asNondeterministic()


@contextmanager
def batches_of(spark: SparkSession, max_bytes: int) -> Iterator[None]:
    """Temporarily limit Arrow batches to about ``max_bytes``, unless the session already configures a limit."""
    was_unset = spark.conf.get(_BATCH_BYTES_SETTING, None) is None
    if was_unset:
        spark.conf.set(_BATCH_BYTES_SETTING, max_bytes)
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(_BATCH_BYTES_SETTING)


def _iter_source_files(folder: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
