"""File system helpers for committing output to any storage supported by Spark."""

from __future__ import annotations

import json
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from reelyard.errors import LoadError


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``path`` of each input file from Spark's existing file listing, including zero-byte files."""
    spark = df.sparkSession
    paths = spark._jvm.scala.Predef.genericWrapArray(df._jdf.inputFiles()).toSeq()
    paths_ds = spark._jsparkSession.createDataset(
        paths, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(paths_ds.toDF(), spark).toDF("path")


def require_unused_paths(spark: SparkSession, *paths: str) -> None:
    """Fail fast with ``LoadError`` if any output path already exists."""
    for path in paths:
        if FileSystem(spark, path).exists(path):
            raise LoadError(
                f"{path} holds the results of an earlier run; choose another output folder"
            )


class FileSystem:
    """Wrapper around the Hadoop file system for a location, such as a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self, path: str) -> str:
        """Return the fully qualified URI, so every process resolves the path to the same location."""
        return self._fs.makeQualified(self._path(path)).toUri().toASCIIString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._fs.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        """Return whether the path is a directory."""
        return self._fs.isDirectory(self._path(path))

    def folder_depth(self, location: str) -> int:
        """Return a directory's depth from the root. For a file or glob, use the enclosing directory."""
        path = self._fs.makeQualified(self._path(location))
        while not self._fs.isDirectory(path):
            path = path.getParent()
        return path.depth()

    def names_in(self, directory: str) -> list[str]:
        """Return the sorted names of the entries in a directory."""
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(directory))
        )

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._fs.mkdirs(self._path(path))

    def last_match(self, pattern: str) -> str | None:
        """Return the last path in sort order that matches a glob pattern, or None if there is no match."""
        statuses = self._fs.globStatus(self._path(pattern))
        return statuses[len(statuses) - 1].getPath().toString() if statuses else None

    def move(self, source: str, destination: str) -> None:
        """Move a file with a single rename. Raise ``LoadError`` if the destination exists or the rename fails."""
        if self.exists(destination) or not self._fs.rename(
            self._path(source), self._path(destination)
        ):
            raise LoadError(
                f"could not move {source} to {destination}; is another job writing there?"
            )

    def remove(self, path: str) -> None:
        """Recursively delete a directory that the caller created during this run."""
        self._fs.delete(self._path(path), True)

    def remove_at_exit(self, path: str) -> None:
        """Mark a directory that the caller created during this run for deletion on application exit."""
        self._fs.deleteOnExit(self._path(path))

    def read_json(self, path: str) -> Any:
        """Read and parse a small JSON file."""
        stream = self._fs.open(self._path(path))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, path: str, content: Any) -> None:
        """Atomically create a small JSON file."""
        self.create(path, json.dumps(content).encode())

    def create(self, path: str, content: bytes) -> None:
        """Atomically create a small file by writing to a temporary path and renaming it."""
        temp_path = f"{path.rpartition('/')[0]}/.{uuid4().hex}"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_path, path)
