"""Append-only tables in a SQL database."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    IntegralType,
    MapType,
    StructField,
    StructType,
    VariantType,
)

from reelyard.errors import LoadError
from reelyard.filesystem import FileSystem
from reelyard.functions.sql import quote_identifier
from reelyard.sinks.append import Batch, require_staged

LEDGER_TABLE = "loaded_batches"
LEDGER_SCHEMA = "table_name string, batch string"
LEDGER_TYPES = "table_name VARCHAR(255), batch VARCHAR(255)"
INSERT_BATCH_SIZE = 10_000
MAX_WRITE_ATTEMPTS = 3


class JdbcTarget:
    """A database accessed through JDBC. Arrays, maps and structs are stored as JSON strings.

    Spark's JDBC writer duplicates rows when a task is retried after committing. Executors therefore write
    batches in parallel to a staging table. Only if its row count matches does a single transaction copy them
    into the target table and record them in the ``loaded_batches`` ledger.

    ``staging_folder`` must be shared by the executors and must not change when a load is resumed.
    ``properties`` are JDBC connection properties such as ``user``; ``connections`` limits parallel tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        staging_folder: str,
        properties: Mapping[str, str] | None = None,
        connections: int = 8,
    ):
        self.spark = spark
        self.url = url
        self.staging_folder = staging_folder.rstrip("/")
        self.properties = dict(properties or {})
        self.connections = connections
        self._creating = Lock()

    def publish(
        self, table: str, schema: StructType, batches: Sequence[Batch]
    ) -> Iterator[Batch]:
        """Create the table if needed, append any missing batches, and yield each batch once it is committed."""
        # Loads of different tables run concurrently and must not race to create the ledger.
        with self._creating:
            self._write(self.spark.createDataFrame([], schema), table)
            self._write(
                self.spark.createDataFrame([], LEDGER_SCHEMA),
                LEDGER_TABLE,
                createTableColumnTypes=LEDGER_TYPES,
            )
        for start in range(0, len(batches), self.connections):
            group = batches[start : start + self.connections]
            ledger_df = self._table(LEDGER_TABLE).filter(
                F.col("batch").isin([batch.name for batch in group])
            )
            committed_names = {row.batch for row in ledger_df.collect()}
            pending_batches = [
                batch for batch in group if batch.name not in committed_names
            ]
            if pending_batches:
                self._store(table, schema, pending_batches)
            yield from group

    def read(self, table: str, schema: StructType) -> DataFrame:
        """Read the table, partitioning on its first integer column and parsing nested columns from JSON."""
        columns = (
            (
                F.from_json(quote_identifier(field.name), field.dataType).alias(
                    field.name
                )
                if _is_nested(field)
                else quote_identifier(field.name)
            )
            for field in schema
        )
        return self._table(table, self._shares(schema)).select(*columns)

    def totals(
        self, table: str, schema: StructType, key: str, amount_col: str
    ) -> DataFrame:
        """Return one row with the row count, the distinct non-null ``key`` count and the sum of ``amount_col``.

        The aggregation is pushed down to the database to avoid transferring rows.
        """
        aggregates = f"COUNT(*) AS n, COUNT(DISTINCT {self._column(key)}) AS k, SUM({self._column(amount_col)}) AS s"
        return self._table(f"(SELECT {aggregates} FROM {table}) totals")

    def _shares(self, schema: StructType) -> list[str]:
        """Build one partition predicate per connection, such that every row matches exactly one."""
        integer_cols = [
            self._column(field.name)
            for field in schema
            if isinstance(field.dataType, IntegralType)
        ]
        if not integer_cols:
            raise LoadError(
                "a database table needs an integer column to be read in parallel"
            )
        partition_expr = f"COALESCE(ABS(MOD({integer_cols[0]}, {self.connections})), 0)"
        return [
            f"{partition_expr} = {partition_id}"
            for partition_id in range(self.connections)
        ]

    def _column(self, name: str) -> str:
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.url
        ).quoteIdentifier(name)

    def _store(self, table: str, schema: StructType, batches: Sequence[Batch]) -> None:
        fs = FileSystem(self.spark, self.staging_folder)
        staged_df = self.spark.read.schema(schema).parquet(
            *(require_staged(fs, batch) for batch in batches)
        )
        columns = ", ".join(map(self._column, schema.names))
        for _ in range(MAX_WRITE_ATTEMPTS):
            staging_table = f"load_{uuid4().hex[:24]}"
            self._write(staged_df.limit(0), staging_table)
            try:
                self._write(staged_df, staging_table)
                if self._count(staging_table) == sum(batch.rows for batch in batches):
                    self._transaction(
                        (
                            f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging_table}",
                        ),
                        *(
                            (
                                f"INSERT INTO {LEDGER_TABLE} VALUES (?, ?)",
                                table,
                                batch.name,
                            )
                            for batch in batches
                        ),
                    )
                    return
            finally:
                self._transaction((f"DROP TABLE {staging_table}",))
        raise LoadError(
            f"retried tasks kept repeating rows for {table}; start the load again to resume it"
        )

    def _write(self, df: DataFrame, table: str, **options: str) -> None:
        columns = (
            (
                F.to_json(quote_identifier(field.name)).alias(field.name)
                if _is_nested(field)
                else quote_identifier(field.name)
            )
            for field in df.schema
        )
        writer = df.select(*columns).write.options(
            numPartitions=self.connections, batchsize=INSERT_BATCH_SIZE, **options
        )
        writer.jdbc(self.url, table, mode="append", properties=self.properties)

    def _table(self, table: str, predicates: list[str] | None = None) -> DataFrame:
        reader = self.spark.read.option("fetchsize", INSERT_BATCH_SIZE)
        return reader.jdbc(
            self.url, table, predicates=predicates, properties=self.properties
        )

    def _count(self, table: str) -> int:
        return self._table(
            f"(SELECT COUNT(*) AS row_count FROM {table}) counted"
        ).first()[0]

    def _transaction(self, *statements: tuple[str, ...]) -> None:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                for sql, *parameters in statements:
                    with closing(connection.prepareStatement(sql)) as statement:
                        for index, value in enumerate(parameters, start=1):
                            statement.setString(index, value)
                        statement.executeUpdate()
                connection.commit()
            except BaseException:
                connection.rollback()
                raise


def _is_nested(field: StructField) -> bool:
    return isinstance(field.dataType, (ArrayType, MapType, StructType, VariantType))
