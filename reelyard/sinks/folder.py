"""Append-only tables as plain Parquet folders, which any tool can read."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelyard.filesystem import FileSystem
from reelyard.functions.sql import aliased_columns, quote_identifier
from reelyard.sinks.append import Batch, require_staged


class FolderTarget:
    """A folder with one subfolder per table. A staged batch is moved into place, so rows are written once.

    Up to ``movers`` batches are moved concurrently, since on an object store every move is a copy.
    """

    def __init__(self, spark: SparkSession, folder: str, movers: int = 32):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.staging_folder = f"{self.folder}/_loads"
        self.movers = movers
        self._files = FileSystem(spark, self.folder)

    def publish(
        self, table: str, schema: StructType, batches: Sequence[Batch]
    ) -> Iterator[Batch]:
        """Create the table if needed, append any missing batches, and yield each batch once it is committed."""
        self._files.make_folder(f"{self.folder}/{table}")
        with ThreadPoolExecutor(self.movers) as pool:
            for group in batched(batches, self.movers):
                yield from list(pool.map(partial(self._store, table), group))

    def read(self, table: str, schema: StructType) -> DataFrame:
        """Read the table as a DataFrame."""
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{table}")

    def totals(
        self, table: str, schema: StructType, key: str, amount_col: str
    ) -> DataFrame:
        """Return one row with the row count, the distinct non-null ``key`` count and the sum of ``amount_col``."""
        aggregates = aliased_columns(
            _rows="count(*)", _amount=f"sum({quote_identifier(amount_col)})"
        )
        key_totals_df = (
            self.read(table, schema).groupBy(quote_identifier(key)).agg(*aggregates)
        )
        return key_totals_df.selectExpr(
            "sum(_rows)", f"count({quote_identifier(key)})", "sum(_amount)"
        )

    def _store(self, table: str, batch: Batch) -> Batch:
        destination = f"{self.folder}/{table}/{batch.name}"
        if not self._files.exists(destination):
            self._files.move(require_staged(self._files, batch), destination)
        return batch
