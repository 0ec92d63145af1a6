"""Streaming file ingestion. The checkpoint tracks processed files, and each micro-batch is appended exactly once."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from reelyard.filesystem import FileSystem
from reelyard.functions.sql import (
    literal,
    aliased_columns,
    quote_identifier,
    quote_identifiers,
)
from reelyard.plans.deliveries import MALFORMED_RATINGS
from reelyard.sinks.append import (
    BATCH_ROWS,
    LoadReport,
    ProgressCallback,
    Target,
    append_table,
    log_progress,
)
from reelyard.sinks.folder import FolderTarget
from reelyard.sinks.quarantine import Quarantine
from reelyard.sources.csv_typed import CsvLayout, split_typed_lines, parse_typed_lines
from reelyard.sources.deliveries import list_empty_files, read_file_lines, is_archive
from reelyard.sources.parquet import Arrivals
from reelyard.sources.tables import RATINGS_LAYOUT
from reelyard.streaming.runner import MicroBatch, start_stream
from reelyard.workspace import run_concurrently


@dataclass(frozen=True)
class CsvFeed:
    """Configuration of a numeric CSV feed: its layout, malformed-line table and optional load log table.

    ``totals`` maps each additional log column to the field it sums, giving per-file control totals.
    """

    layout: CsvLayout
    rejects: str
    log: str | None = None
    totals: Mapping[str, str] = field(default_factory=dict)


RATING_FILES = CsvFeed(
    RATINGS_LAYOUT, MALFORMED_RATINGS, "rating_loads", {"rating_sum": "rating"}
)


@dataclass(frozen=True)
class BulkLoad:
    """A resumable load into one table that splits each micro-batch into write batches.

    When restarted with the same ``checkpoint``, it skips completed micro-batches and any committed write batches
    of the interrupted one, and resumes its cumulative count.
    """

    spark: SparkSession
    target: Target
    table: str
    checkpoint: str
    batch_rows: int = BATCH_ROWS
    on_progress: ProgressCallback = log_progress

    def append(self, df: DataFrame, micro_batch: MicroBatch) -> None:
        """Append one micro-batch and record the cumulative count."""
        fs = FileSystem(self.spark, self.checkpoint)
        previous_path = self._count_path(micro_batch.number - 1)
        path = self._count_path(micro_batch.number)
        if not fs.exists(path):
            previous_report = (
                LoadReport(*fs.read_json(previous_path))
                if fs.exists(previous_path)
                else None
            )
            options = {
                "load_id": micro_batch.load_id,
                "batch_rows": self.batch_rows,
                "on_progress": self.on_progress,
            }
            fs.create_json(
                path,
                append_table(
                    df, self.target, self.table, after=previous_report, **options
                ),
            )

    def report(self) -> LoadReport:
        """Return the cumulative report for all completed micro-batches, including those of earlier runs."""
        fs = FileSystem(self.spark, self.checkpoint)
        latest_path = fs.last_match(f"{self.checkpoint}/counts/[0-9]*.json")
        return (
            LoadReport(*fs.read_json(latest_path))
            if latest_path
            else LoadReport(self.table)
        )

    def _count_path(self, batch_id: int) -> str:
        return f"{self.checkpoint}/counts/{batch_id:012d}.json"


def bulk_load(stream_df: DataFrame, load: BulkLoad) -> LoadReport:
    """Append all available data from a file stream, blocking until the load finishes."""
    start_stream(stream_df, load.append, load.checkpoint).awaitTermination()
    return load.report()


def bulk_load_csv(
    stream_source: Arrivals,
    location: str,
    feed: CsvFeed,
    load: BulkLoad,
    quarantine: Quarantine,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append each new CSV file exactly once, quarantine its malformed lines, and log it after it is written."""
    spark = stream_source.spark

    def process_batch(typed_df: DataFrame, micro_batch: MicroBatch) -> None:
        append = partial(append_table, load_id=micro_batch.load_id)
        valid_df, rejected_df = split_typed_lines(typed_df.persist(), feed.layout)
        try:
            run_concurrently(
                spark,
                lambda: load.append(
                    valid_df.select(*quote_identifiers(feed.layout.types)), micro_batch
                ),
                lambda: append(
                    rejected_df, FolderTarget(spark, quarantine.folder), feed.rejects
                ),
            )
            if feed.log:
                append(_build_log_entries(typed_df, feed), load.target, feed.log)
        finally:
            typed_df.unpersist()
        if feed.log and not is_archive(location):
            unlogged_files = list_empty_files(spark, location).join(
                read_load_log(load.target, feed), "file_id", "left_anti"
            )
            zero_totals = aliased_columns(
                loaded_rows="0L",
                rejected_lines="0L",
                **dict.fromkeys(feed.totals, "0D"),
            )
            log_entries = unlogged_files.select("file_id", "file_name", *zero_totals)
            append_table(
                log_entries,
                load.target,
                feed.log,
                load_id=f"{micro_batch.load_id}-empty",
            )

    lines = read_file_lines(stream_source, location, feed.layout.header)
    return start_stream(
        parse_typed_lines(lines, feed.layout),
        process_batch,
        load.checkpoint,
        trigger_interval,
    )


def follow_rating_files(
    stream_source: Arrivals,
    location: str,
    target: Target,
    work_dir: str,
    trigger_interval: str | None = None,
    batch_rows: int = BATCH_ROWS,
) -> StreamingQuery:
    """Load rating files into ``ratings`` as they arrive. The checkpoint and the quarantine are kept in ``work_dir``."""
    load = BulkLoad(
        stream_source.spark,
        target,
        "ratings",
        f"{work_dir}/_checkpoints/{RATING_FILES.log}",
        batch_rows,
    )
    return bulk_load_csv(
        stream_source,
        location,
        RATING_FILES,
        load,
        Quarantine.under(stream_source.spark, work_dir),
        trigger_interval,
    )


def read_load_log(target: Target, feed: CsvFeed) -> DataFrame:
    """Return one row per loaded file with its ``loaded_rows``, ``rejected_lines`` and control totals."""
    schema = StructType.fromDDL(
        "file_id bigint, file_name string, loaded_rows bigint, rejected_lines bigint"
    )
    for name in feed.totals:
        schema.add(name, "double")
    return target.read(feed.log, schema)


def _build_log_entries(typed_df: DataFrame, feed: CsvFeed) -> DataFrame:
    has_header = f"any(line <=> {literal(feed.layout.header)})"
    totals = {
        name: f"nvl(sum(double(typed.{quote_identifier(column)})), 0)"
        for name, column in feed.totals.items()
    }
    return typed_df.groupBy("file_id", "file_name").agg(
        *aliased_columns(
            loaded_rows="count(typed)",
            rejected_lines=f"count_if(line != '') - int({has_header})",
            **totals,
        )
    )
