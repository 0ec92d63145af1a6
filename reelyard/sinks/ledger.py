"""A ledger of the files a table has ingested, so that no file is parsed or counted twice.

The commit that writes a delivery's rows also references the ledger listing its files, keeping the two consistent.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame

from reelyard.operators.columns import with_columns
from reelyard.operators.dedup import dedup_keep_first
from reelyard.operators.joins import skew_aware_join
from reelyard.sinks.keyed_table import KeyedTable
from reelyard.sources.deliveries import FILE_VERSION, FileSelection, list_files


class PendingFiles(NamedTuple):
    """The files to ingest and the metadata to commit together with their rows."""

    files: FileSelection
    notes: dict[str, str]


def find_new_files(
    table: KeyedTable, location: str, dedup_keys: Sequence[str] = FILE_VERSION
) -> PendingFiles:
    """Find the files at ``location`` that the table has not ingested, keeping the first arrival per ``dedup_keys``.

    A file that was empty when it was listed is treated as new again once it has content.
    """
    dedup_keys = [*dedup_keys, "is_empty"]
    files_df = with_columns(
        list_files(table.spark, location), is_empty="arrival IS NULL"
    )
    files_df = dedup_keep_first(files_df, dedup_keys, ["arrival"])

    def read_ledger(name: str) -> DataFrame:
        return table.spark.read.schema(entries_df.schema).parquet(table.data_path(name))

    entries_df = files_df.selectExpr("*", "true AS is_new")
    if "ledger" in table.notes:
        ingested_df = read_ledger(table.notes["ledger"]).selectExpr(
            *files_df.columns, "false AS is_new"
        )
        entries_df = skew_aware_join(
            entries_df, ingested_df.select(*dedup_keys), dedup_keys, "left_anti"
        ).unionByName(ingested_df)
    name = uuid4().hex
    entries_df.write.parquet(table.data_path(name))
    return PendingFiles(
        FileSelection(location, read_ledger(name).filter("is_new")), {"ledger": name}
    )
