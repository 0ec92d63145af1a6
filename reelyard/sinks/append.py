"""Batched table appends with exactly-once semantics.

A load first stages its rows as Parquet files of at most ``batch_rows`` rows, in one parallel pass
without a shuffle, and lists them in a manifest. The target then commits each batch atomically and
tracks which ones are committed. A load restarted with the same id reads the manifest and resumes from
the first uncommitted batch. If that batch's staged file is missing, the load fails.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple, Protocol
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from reelyard.errors import LoadError
from reelyard.filesystem import FileSystem
from reelyard.functions.sql import literal, aliased_columns, quote_identifier

log = logging.getLogger(__name__)

BATCH_ROWS = 1_000_000


class Batch(NamedTuple):
    """A staged file with its total row count and its count of rows with a non-null key."""

    path: str
    rows: int
    keyed_rows: int

    @property
    def name(self) -> str:
        """The file name, unique across all batches and loads."""
        return self.path.rpartition("/")[2]


class LoadReport(NamedTuple):
    """Running totals for a load. ``reported_rows`` excludes rows with a null key."""

    table: str
    batches: int = 0
    stored_rows: int = 0
    reported_rows: int = 0

    def plus(self, batch: Batch) -> LoadReport:
        """Return a new report that includes the counts of ``batch``."""
        return LoadReport(
            self.table,
            self.batches + 1,
            self.stored_rows + batch.rows,
            self.reported_rows + batch.keyed_rows,
        )


ProgressCallback = Callable[[LoadReport], None]


class Target(Protocol):
    """A set of append-only tables: a folder or a SQL database."""

    staging_folder: str

    def publish(
        self, table: str, schema: StructType, batches: Sequence[Batch]
    ) -> Iterator[Batch]:
        """Create the table if needed, append any missing batches, and yield each batch once it is committed."""

    def read(self, table: str, schema: StructType) -> DataFrame:
        """Read the table as a DataFrame."""

    def totals(
        self, table: str, schema: StructType, key: str, amount_col: str
    ) -> DataFrame:
        """Return one row with the row count, the distinct non-null ``key`` count and the sum of ``amount_col``."""


def require_staged(fs: FileSystem, batch: Batch) -> str:
    """Return an uncommitted batch's path. Raise ``LoadError`` if the file is missing, as its rows would be lost."""
    if not fs.exists(batch.path):
        raise LoadError(
            f"{batch.rows} rows are neither stored nor staged: {batch.path} is gone"
        )
    return batch.path


def log_progress(report: LoadReport) -> None:
    """Log the running totals of a load."""
    log.info(
        "%s: %d rows loaded in %d batches",
        report.table,
        report.reported_rows,
        report.batches,
    )


def append_table(
    rows: DataFrame,
    target: Target,
    table: str,
    *,
    key: str | None = None,
    load_id: str | None = None,
    batch_rows: int = BATCH_ROWS,
    on_progress: ProgressCallback = log_progress,
    after: LoadReport | None = None,
) -> LoadReport:
    """Append rows to a table, creating it if needed, and report the running totals after each batch.

    Reusing a ``load_id`` resumes that load, or writes nothing if it completed. Omitting it starts a new load.
    If this load is part of a larger one, pass the previous report as ``after`` to continue its totals.
    """
    if batch_rows < 1:
        raise ValueError("batch_rows must be at least 1")
    fs = FileSystem(rows.sparkSession, target.staging_folder)
    load_dir = f"{target.staging_folder}/{table}/{load_id or uuid4().hex}"
    manifest_path = f"{load_dir}/manifest.json"
    success_marker = f"{load_dir}/published.json"
    attempt_id = None
    if not fs.exists(manifest_path):
        attempt_id = uuid4().hex
        fs.create_json(
            manifest_path,
            {
                "attempt": attempt_id,
                "files": _stage_batches(
                    rows, f"{load_dir}/{attempt_id}", key, batch_rows
                ),
            },
        )
    manifest = fs.read_json(manifest_path)
    batches = [
        Batch(f"{load_dir}/{manifest['attempt']}/{name}", *counts)
        for name, *counts in manifest["files"]
    ]

    # The success marker lets a completed load skip checking its batches, which may have been compacted since.
    report = after or LoadReport(table)
    is_complete = fs.exists(success_marker)
    for batch in (
        batches if is_complete else target.publish(table, rows.schema, batches)
    ):
        report = report.plus(batch)
        on_progress(report)
    if not is_complete:
        fs.create_json(success_marker, report._asdict())
    if attempt_id is not None:
        fs.remove(f"{load_dir}/{attempt_id}")
    return report


def audit_load(
    target: Target, schema: StructType, report: LoadReport, key: str, amount_col: str
) -> DataFrame:
    """Return a reconciliation row with the load's reported count and the target table's control totals.

    The control totals are the row count, the distinct non-null ``key`` count and the sum of ``amount_col``.
    """
    return (
        target.totals(report.table, schema, key, amount_col)
        .toDF("stored", "different", "summed")
        .select(
            *aliased_columns(
                table_name=literal(report.table),
                stored_rows="nvl(bigint(stored), 0)",
                reported_rows=f"bigint({report.reported_rows})",
                distinct_keys="bigint(different)",
                total="nvl(double(summed), 0)",
            )
        )
    )


def _stage_batches(
    rows: DataFrame, folder: str, key: str | None, batch_rows: int
) -> list[tuple[str, int, int]]:
    """Write the batch files and return each file's name, row count and non-null key count."""
    rows.write.option("maxRecordsPerFile", batch_rows).parquet(folder)
    staged_df = rows.sparkSession.read.schema(rows.schema).parquet(folder)
    count_exprs = aliased_columns(
        rows="count(*)", keyed_rows=f"count({quote_identifier(key) if key else '*'})"
    )
    file_counts_df = staged_df.groupBy("_metadata.file_name").agg(*count_exprs)
    return sorted(map(tuple, file_counts_df.collect()))
