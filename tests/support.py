"""Test helpers for building small inputs and comparing results."""

import json
import math
import os
from contextlib import contextmanager

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelyard.queries.index import duckdb_sql
from reelyard.sources.json_records import parse_records
from reelyard.sources.tables import METADATA_COLUMNS

ARCHIVE_FIELDS = [
    ("file_id", pa.int64()),
    ("file_name", pa.string()),
    ("exported_at", pa.timestamp("us")),
    ("file_text", pa.string()),
]
SCHEMAS = {
    "infobox_records": [("row_id", pa.int64()), ("attrs_json", pa.string())],
    "movie_metadata": [
        ("row_id", pa.int64()),
        *((name, pa.string()) for name in METADATA_COLUMNS),
    ],
    "movie_ratings": [
        ("user_id", pa.int64()),
        ("movie_id", pa.int64()),
        ("rating", pa.float64()),
        ("epoch_seconds", pa.int64()),
    ],
    "language_names": [("language_code", pa.string()), ("language_name", pa.string())],
    "infobox_files": ARCHIVE_FIELDS,
    "metadata_files": ARCHIVE_FIELDS,
    "rating_files": ARCHIVE_FIELDS,
}
SPARK_TYPES = {
    "integer": "int",
    "varchar": "string",
    "varchar[]": "array<string>",
    "timestamp": "timestamp_ntz",
}


class Stop(Exception):
    """Raised to simulate a killed job."""


def create_arrow_table(table_name, rows):
    """Create an Arrow table from tuples using the named source table's schema."""
    schema = pa.schema(SCHEMAS[table_name])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_tables(folder, **tables):
    """Write all source tables to ``folder`` as Parquet. Omitted tables are written empty."""
    os.makedirs(folder, exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            create_arrow_table(table_name, tables.get(table_name, [])),
            f"{folder}/{table_name}.parquet",
        )
    return str(folder)


def read_table_rows(folder, table_name):
    """Read a source table's rows as tuples."""
    return [
        tuple(row.values())
        for row in pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()
    ]


def write_files(folder, archive_rows):
    """Write archive rows as files, with modification times ordered by ``file_id``."""
    for file_id, file_name, _, text in archive_rows:
        path = folder / str(file_id) / file_name
        path.parent.mkdir(parents=True)
        path.write_bytes(text.encode())
        os.utime(path, (file_id, file_id))
    return str(folder)


def write_files_with_same_mtime(folder, contents_by_path):
    """Write files with identical modification times, as can happen when extracting an archive."""
    for path, text in contents_by_path.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(text.encode())
        os.utime(folder / path, (1_700_000_000, 1_700_000_000))
    return str(folder)


def create_df(spark, schema_ddl, rows):
    """Create a DataFrame from tuples, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


def create_records_df(spark, *records):
    """Create a DataFrame of parsed records from dictionaries, with ``row_id`` starting at 0."""
    return parse_records(
        create_df(
            spark, "row_id long, json string", enumerate(map(json.dumps, records))
        ),
        "json",
    )


def collect_rows(df):
    """Collect a DataFrame's rows as tuples."""
    return [tuple(row.values()) for row in df.toArrow().to_pylist()]


def run_duckdb_query(folder, sql):
    """Query the tables in ``folder`` with DuckDB and return the schema (with Spark type names) and rows."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM '{folder}/{table_name}.parquet'"
            )
        result = connection.execute(sql)
        column_types = {
            name: str(dtype).lower() for name, dtype, *_ in result.description
        }
        return {
            name: SPARK_TYPES.get(dtype, dtype) for name, dtype in column_types.items()
        }, result.fetchall()


def run_reference_query(folder, query_name):
    """Run the named reference query in DuckDB and return its rows as dictionaries."""
    columns, rows = run_duckdb_query(folder, duckdb_sql(query_name))
    return [dict(zip(columns, row)) for row in rows]


def assert_same_rows(actual, expected):
    """Assert that the rows match, including duplicate counts, ignoring order and float rounding errors."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def get_final_plan(df):
    """Execute the query and return the final physical plan chosen by adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark, values):
    """Temporarily override the Spark session configuration."""
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def _values_match(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def _sort_key(row):
    non_float_key = [
        repr(value) if not isinstance(value, float) else "" for value in row
    ]
    return non_float_key, [
        f"{value + 0.0:.8e}" for value in row if isinstance(value, float)
    ]
