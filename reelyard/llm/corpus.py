"""Shared SQL expressions and helpers for document DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelyard.functions.sql import sql_call, literal, quote_identifiers
from reelyard.sources.tables import Tables

TEXT = "nvl(string(text), '')"
TEXT_BYTES = f"binary({TEXT})"
# Content hash that distinguishes rows with a duplicate or null doc_id.
TEXT_KEY = f"xxhash64({TEXT})"
WORD = r"[^\x20\x09-\x0D]+"
WORD_COUNT = f"bigint(regexp_count({TEXT}, {literal(WORD)}))"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory without enforcing a schema."""
    return spark.read.parquet(Tables(spark, data_dir).path(table_name))


def in_fold(fold: int, num_folds: int) -> str:
    """Check whether the CRC-32 of the ``doc_id`` string modulo ``num_folds`` is ``fold``. Null ids never match."""
    return f"nvl(crc32(binary(string(doc_id))) % {num_folds} = {fold}, false)"


def pack_rows(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` alongside the original row, nested in a ``row`` struct to avoid name collisions."""
    return docs.selectExpr(
        f"{sql_call('struct', quote_identifiers(docs.columns))} AS row", *columns
    )


def unpack_rows(packed_df: DataFrame) -> DataFrame:
    """Restore the original columns from the ``row`` struct created by ``pack_rows``."""
    return packed_df.select("row.*")
