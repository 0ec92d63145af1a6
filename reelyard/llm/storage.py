"""File access from within tasks, where Spark's Hadoop file systems are unavailable."""

from __future__ import annotations

import os
import re

import pyarrow.fs


def resolve_filesystem(location: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a local path or Hadoop-style URI to a PyArrow file system and path."""
    uri = (
        re.sub("^s3a:", "s3:", location)
        if ":/" in location
        else os.path.abspath(location)
    )
    return pyarrow.fs.FileSystem.from_uri(uri)
