"""A merge-on-read Parquet table with one row per key and atomic inserts, updates and deletes.

Parquet files are immutable, and rewriting a large table for every small delivery would cause heavy write
amplification. A merge therefore writes only the changed rows, followed by a small commit file listing the
parts that make up the table. Until that file exists, readers see the previous snapshot. Rows are bucketed
by a hash of their key, and a delivery reads and compacts only the affected buckets. A table supports
only one writer at a time.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Mapping, Sequence
from itertools import groupby
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelyard.errors import LoadError
from reelyard.filesystem import FileSystem
from reelyard.functions.sql import sql_call, quote_identifier, quote_identifiers
from reelyard.operators.columns import with_columns
from reelyard.operators.dedup import dedup_keep_first
from reelyard.operators.joins import skew_aware_join
from reelyard.workspace import new_temp_path

MERGES_PER_COMPACTION = 16


class _Part(NamedTuple):
    """The output of one write to one bucket. None of its rows is newer than ``version``."""

    bucket: int
    version: int
    folder: str
    rows: int


class _Commit(NamedTuple):
    version: int
    schema: dict[str, Any]
    buckets: int
    parts: list[_Part]
    notes: dict[str, Any]


class KeyedTable:
    """A stored table with unique ``keys``, compared using null-safe equality.

    The bucket count is fixed at creation to the session's number of shuffle partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        compact_after: int = MERGES_PER_COMPACTION,
    ):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.keys = list(keys)
        self._compact_after = compact_after
        self._files = FileSystem(spark, self.folder)
        self._known = _Commit(
            0, {}, int(spark.conf.get("spark.sql.shuffle.partitions")), [], {}
        )
        self._written: set[str] = set()
        self._incoming: list[str] = []

    @property
    def version(self) -> int:
        """The number of commits so far; 0 if the table does not exist."""
        return self._latest().version

    @property
    def notes(self) -> dict[str, Any]:
        """The metadata that writers committed together with their rows."""
        return self._latest().notes

    def create(self, df: DataFrame, notes: Mapping[str, Any] | None = None) -> None:
        """Create the table from ``df`` if it does not exist."""
        if self.version == 0:
            self.merge(df, notes=notes)

    def merge(
        self,
        changes_df: DataFrame,
        delete_where: str = "false",
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Upsert one row per key, or delete the key if its row matches the SQL predicate ``delete_where``.

        The first merge fixes the schema; later merges may include extra columns for use in the predicate.
        """
        previous = self._latest()
        schema = previous.schema or changes_df.schema.jsonValue()
        commit = previous._replace(
            version=previous.version + 1,
            schema=schema,
            notes={**previous.notes, **(notes or {})},
        )
        fields = quote_identifiers(StructType.fromJson(schema).names)
        versioned_df = changes_df.selectExpr(
            *fields,
            f"{commit.version}L AS _version",
            f"({delete_where}) IS TRUE AS _deleted",
        )
        self._commit(commit, versioned_df, replaced=[])
        while self._incoming:
            path = self._incoming.pop()
            FileSystem(self.spark, path).remove(path)
        self._compact(self._latest())

    def read(self, since: int = 0, until: int | None = None) -> DataFrame:
        """Read the current rows, optionally only those last written after version ``since`` and up to ``until``."""
        commit = self._latest()
        buckets = _group_by_bucket(
            part for part in commit.parts if part.version > since
        )
        df = self._scan(commit, [parts[0] for parts in buckets])
        if delta_parts := [part for parts in buckets for part in parts[1:]]:
            changes_df = self._scan(commit, delta_parts)
            unchanged_df = skew_aware_join(
                df,
                changes_df.select(*quote_identifiers(self.keys)),
                self.keys,
                "left_anti",
            )
            df = unchanged_df.unionByName(
                self._newest(changes_df) if max(map(len, buckets)) > 2 else changes_df
            )
        version_filter = f"_version > {since} AND _version <= {commit.version if until is None else until}"
        return _drop_tombstones(df.filter(version_filter))

    def look_up(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the given keys, scanning only their buckets. ``keys_df`` is evaluated twice."""
        commit, keys_df = self._latest(), keys_df.select(*quote_identifiers(self.keys))
        bucket_ids = {
            bucket
            for (bucket,) in keys_df.selectExpr(self._bucket(commit))
            .distinct()
            .collect()
        }
        versioned_df = self._scan(
            commit, [part for part in commit.parts if part.bucket in bucket_ids]
        )
        return _drop_tombstones(
            self._newest(skew_aware_join(versioned_df, keys_df, self.keys, "left_semi"))
        )

    def with_stored(self, incoming_df: DataFrame) -> DataFrame:
        """Add a ``stored`` struct to each incoming row: the table's row for that key, or null if there is none.

        The incoming rows are materialized first so that Spark knows their size and, for small inputs, can
        filter the buckets by key during the scan without a shuffle. The result is valid until the next merge.
        """
        self._incoming.append(new_temp_path(self.spark, "incoming"))
        incoming_df.write.parquet(self._incoming[-1])
        incoming_df = self.spark.read.schema(incoming_df.schema).parquet(
            self._incoming[-1]
        )
        stored_df = self.look_up(incoming_df).selectExpr(
            *quote_identifiers(self.keys), "struct(*) AS stored"
        )
        return skew_aware_join(incoming_df, stored_df, self.keys, "left")

    def unused_folders(self) -> list[str]:
        """List unreferenced data folders, which are safe to delete while no job is using the table.

        A job removes only folders it wrote itself, so the caller must clean up after earlier or interrupted runs.
        """
        commit = self._latest()
        referenced = {*(part.folder for part in commit.parts), *commit.notes.values()}
        return [
            self.data_path(name)
            for name in self._files.names_in(self.data_path(""))
            if name not in referenced
        ]

    def data_path(self, name: str) -> str:
        """Return the path of a data folder. A writer can retain its own folder there by naming it in ``notes``."""
        return f"{self.folder}/data/{name}"

    def _bucket(self, commit: _Commit) -> str:
        types = {
            field.name: field.dataType.simpleString() for field in self._schema(commit)
        }
        key_exprs = (
            f"CAST({quote_identifier(key)} AS {types[key]})" for key in self.keys
        )
        return f"pmod({sql_call('hash', key_exprs)}, {commit.buckets})"

    def _schema(self, commit: _Commit) -> StructType:
        if commit.version == 0:
            raise LoadError(f"no table has been stored at {self.folder}")
        return (
            StructType.fromJson(commit.schema)
            .add("_version", "long")
            .add("_deleted", "boolean")
        )

    def _scan(self, commit: _Commit, parts: Sequence[_Part]) -> DataFrame:
        paths = (
            f"{self.data_path(part.folder)}/_bucket={part.bucket}" for part in parts
        )
        return self.spark.read.schema(self._schema(commit)).parquet(*paths)

    def _newest(self, versioned_df: DataFrame) -> DataFrame:
        return dedup_keep_first(versioned_df, self.keys, [F.desc("_version")])

    def _compact(self, commit: _Commit) -> None:
        """Compact buckets with too many delta parts. A base part with over twice its deltas' rows is not rewritten."""
        parts_to_compact, rewritten_buckets = [], []
        for base_part, *delta_parts in _group_by_bucket(commit.parts):
            if len(delta_parts) >= self._compact_after:
                parts_to_compact += delta_parts
                if 2 * sum(part.rows for part in delta_parts) >= base_part.rows:
                    parts_to_compact.append(base_part)
                    rewritten_buckets.append(base_part.bucket)
        if not parts_to_compact:
            return
        # Readers may still be scanning the parts about to be replaced, so delete only the previous generation.
        for name in self._written - {part.folder for part in commit.parts}:
            self._files.remove(self.data_path(name))
            self._written.remove(name)
        # A tombstone must be retained as long as an older part may contain its key.
        is_obsolete_tombstone = F.col("_deleted") & F.expr(self._bucket(commit)).isin(
            rewritten_buckets
        )
        compacted_df = self._newest(self._scan(commit, parts_to_compact)).filter(
            ~is_obsolete_tombstone
        )
        self._commit(
            commit._replace(version=commit.version + 1), compacted_df, parts_to_compact
        )

    def _commit(
        self, commit: _Commit, df: DataFrame, replaced: Sequence[_Part]
    ) -> None:
        name = uuid4().hex
        bucketed_df = with_columns(df, _bucket=self._bucket(commit))
        # Buckets match Spark's hash partitioning, so rows that were just grouped by key are not shuffled again.
        keys = quote_identifiers(self.keys)
        sorted_df = bucketed_df.repartition(commit.buckets, *keys).sortWithinPartitions(
            "_bucket", *keys
        )
        sorted_df.write.partitionBy("_bucket").parquet(self.data_path(name))
        self._written.add(name)
        written_df = self.spark.read.schema(bucketed_df.schema).parquet(
            self.data_path(name)
        )
        bucket_counts = written_df.groupBy("_bucket").count().collect()
        parts = {
            *commit.parts,
            *(
                _Part(bucket, commit.version, name, count)
                for bucket, count in bucket_counts
            ),
        } - {*replaced}
        self._files.create_json(
            self._commit_path(commit.version),
            commit._replace(parts=sorted(parts))._asdict(),
        )

    def _latest(self) -> _Commit:
        """Return the latest commit. Versions are contiguous, so an exponential search avoids listing them all."""
        commit = self._known

        def is_missing(offset: int) -> bool:
            return not self._files.exists(self._commit_path(commit.version + offset))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        if upper_bound > 1:
            version = commit.version + bisect_left(
                range(1, upper_bound), True, key=is_missing
            )
            content = self._files.read_json(self._commit_path(version))
            commit = self._known = _Commit(**content)._replace(
                parts=[_Part(*part) for part in content["parts"]]
            )
        return commit

    def _commit_path(self, version: int) -> str:
        return f"{self.folder}/commits/{version:012d}.json"


def _group_by_bucket(parts: Iterable[_Part]) -> list[list[_Part]]:
    """Group parts by bucket, oldest first within each bucket."""
    return [
        list(bucket_parts)
        for _, bucket_parts in groupby(sorted(parts), lambda part: part.bucket)
    ]


def _drop_tombstones(versioned_df: DataFrame) -> DataFrame:
    return versioned_df.filter("NOT _deleted").drop("_version", "_deleted")
