"""Parquet tables in the Spark catalog with atomic writes.

Plain Parquet has no transactions, and Spark cannot overwrite a table while reading it. Files are
therefore immutable: each write goes to a new directory, which is registered in the catalog once
it is complete. A table can be recovered from its directory alone, even with an empty catalog.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from fairlake.functions.ranges import range_start
from fairlake.operators.bounded import create_local_dataframe
from fairlake.operators.cleaning import recode_where
from fairlake.operators.merging import MergeRule, keep_latest_rule
from fairlake.schema import LONG, conform_to_schema, build_schema
from fairlake.session import with_session_conf
from fairlake.sources.catalog import (
    PartitionedExternalTable,
    register_external_table,
    register_view,
)
from fairlake.sources.folders import (
    VersionedDirectories,
    size_in_bytes,
    read_source_fingerprint,
    list_partition_dirs,
)

# Compact once pending changes exceed both this fraction of the table and this size in bytes,
# or once they reach this many writes. Compaction does not change query results.
COMPACT_AT_SHARE = 0.25
COMPACT_AT_BYTES = 128 * 2**20
COMPACT_AT_WRITES = 500

RANGE, WRITE = "range_start", "write_no"
LOWEST_KEY = -(2**63)

# Each task writes to only a few range partitions, so keep one writer open per partition. Otherwise
# Spark first sorts the task's rows by range, and a task can hold many millions of narrow rows.
UNSORTED_WRITES = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


class Storage(NamedTuple):
    """Table retention and partitioning settings.

    A run deletes a version it wrote after writing ``versions_kept`` newer ones; None retains all
    versions. Range-partitioned tables hold about ``rows_per_range`` rows per partition.
    """

    versions_kept: int | None = None
    rows_per_range: int = 20_000_000


class TableVersion(NamedTuple):
    """A table snapshot. If range-partitioned, ``ranges`` maps each range start to its directory."""

    folder: str
    schema: StructType
    ranges: Mapping[int, str]


class Table:
    """A versioned table that supports full overwrites and, if range-partitioned, partial ones."""

    def __init__(
        self, spark: SparkSession, name: str, folder: str, storage: Storage = Storage()
    ):
        if storage.versions_kept is not None and storage.versions_kept < 1:
            raise ValueError("at least one version has to be kept")
        self.name = name
        self._spark, self._storage = spark, storage
        self._versions = VersionedDirectories(spark, folder, "version")
        self._ranges = PartitionedExternalTable(spark, f"{name}_ranges", RANGE)
        self._published: TableVersion | None = None

    def exists(self) -> bool:
        return bool(self._versions.complete())

    def is_from(self, source: str) -> bool:
        """Return whether the table exists and was last replaced with fingerprint ``source``."""
        return (
            self.exists()
            and read_source_fingerprint(self._spark, self.location()) == source
        )

    def location(self) -> str:
        """Return the directory of the latest full overwrite."""
        versions = self._versions.complete()
        if not versions:
            raise FileNotFoundError(
                f"{self.name} has not been written to {self._versions.parent}"
            )
        return self._versions.path(versions[-1])

    def register(self) -> TableVersion:
        """Return the current version, registering it in the session's catalog if needed."""
        return self._register(None)

    def read(self) -> DataFrame:
        """Read the current version. The DataFrame stays pinned to it for as long as it is retained."""
        version = self.register()
        return self._scan(
            version.schema, list(version.ranges.values()) or [version.folder]
        )

    def read_around(self, keys: DataFrame) -> DataFrame:
        """Read only the range partitions that cover ``keys``, a single-column DataFrame."""
        version = self.register()
        return self._scan(
            version.schema,
            [version.ranges[start] for start in _find_affected_ranges(version, keys)],
        )

    def replace(
        self, df: DataFrame, key: str | None = None, source: str | None = None
    ) -> None:
        """Overwrite the table with ``df``, which may itself read from this table.

        An integer ``key`` column enables range partitioning. ``source`` is the input's fingerprint.
        """
        if key is None:
            self._versions.write(df, source)
        else:
            range_starts = {LOWEST_KEY, *self._cuts(df, key, df.count())}
            _write_ranges(self._versions, df, key, sorted(range_starts), source)
        self._register(df.schema)
        if self._storage.versions_kept:
            self._versions.prune(self._storage.versions_kept)

    def replace_as(self, query: str) -> None:
        """``CREATE OR REPLACE TABLE ... AS query``."""
        self.replace(self._spark.sql(query))

    def update(self, values: Mapping[str, object], where: Column) -> None:
        """``UPDATE ... SET values WHERE where``. If no row matches, nothing is written."""
        df = self.read()
        if not df.filter(where).isEmpty():
            self.replace(recode_where(df, where, values))

    def rewrite(
        self, keys: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the partitions that cover ``keys`` with ``transform``. No other files change."""
        version, (key,) = self.register(), keys.columns
        if range_starts := _find_affected_ranges(version, keys):
            df = self._scan(
                version.schema, [version.ranges[start] for start in range_starts]
            )
            if (row_count := df.count()) > 2 * len(
                range_starts
            ) * self._storage.rows_per_range:
                range_starts = sorted({*range_starts, *self._cuts(df, key, row_count)})
            _write_ranges(self._rewrites(), transform(df), key, range_starts)
            self._register(version.schema)

    def _register(self, schema: StructType | None) -> TableVersion:
        write_dirs = [self.location(), *self._rewrites().folders().values()]
        if self._published is None or self._published.folder != write_dirs[-1]:
            partitions = (
                item
                for path in write_dirs
                for item in list_partition_dirs(self._spark, path, RANGE).items()
            )
            ranges = {int(start): folder for start, folder in partitions}
            reader = self._spark.read.option("recursiveFileLookup", True)
            version = TableVersion(
                write_dirs[-1], schema or reader.parquet(write_dirs[0]).schema, ranges
            )
            self._publish(version)
            self._published = version
        return self._published

    def _publish(self, version: TableVersion) -> None:
        if version.ranges:
            self._ranges.publish(self.location(), version.schema, version.ranges)
            register_view(self._spark, self.name, self._current_rows(version))
        else:
            register_external_table(
                self._spark, self.name, version.folder, version.schema
            )

    def _current_rows(self, version: TableVersion) -> str:
        return self._ranges.rows

    def _rewrites(self) -> VersionedDirectories:
        return VersionedDirectories(self._spark, f"{self.location()}/_rewrites", WRITE)

    def _scan(self, schema: StructType, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_local_dataframe(self._spark, [], schema)
        return self._spark.read.schema(schema).parquet(*folders)

    def _cuts(self, rows: DataFrame, key: str, count: int) -> list[int]:
        """Sample keys by hash as range boundaries, about one per ``rows_per_range`` rows."""
        if count <= self._storage.rows_per_range:
            return []
        sampled_df = rows.filter(
            pmod(xxhash64(key), lit(self._storage.rows_per_range)) == 0
        )
        return [
            row[key] for row in sampled_df.select(key).dropna().distinct().collect()
        ]


def _find_affected_ranges(version: TableVersion, keys: DataFrame) -> list[int]:
    if not version.ranges:
        raise ValueError(f"{version.folder} is not stored by key")
    range_starts_df = keys.select(
        range_start(keys[0], sorted(version.ranges))
    ).distinct()
    return sorted(start for (start,) in range_starts_df.collect())


def _write_ranges(
    versions: VersionedDirectories,
    df: DataFrame,
    key: str,
    range_starts: list[int],
    source: str | None = None,
) -> None:
    partitioned_df = df.withColumn(RANGE, range_start(col(key), range_starts)).hint(
        "rebalance", RANGE
    )
    versions.write(
        with_session_conf(partitioned_df, UNSORTED_WRITES),
        source,
        partitions=(RANGE, range_starts),
    )


class MergeTable(Table):
    """A range-partitioned table for frequent upserts, where a merge writes only the changes.

    Changes are stored as delta files and merged at read time, both by :meth:`read` and by the
    catalog view. Once enough have accumulated, compaction rewrites the affected key ranges.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        folder: str,
        storage: Storage,
        rule: MergeRule,
    ):
        super().__init__(spark, name, folder, storage)
        self._rule = rule
        self._changes = PartitionedExternalTable(spark, f"{name}_pending", WRITE)
        self._version_bytes: dict[str, int] = {}

    def replace(
        self, df: DataFrame, key: str | None = None, source: str | None = None
    ) -> None:
        super().replace(df, self._rule.key, source)

    def read(self) -> DataFrame:
        base_df = super().read()
        return (
            self._rule.apply(base_df, self._pending_rows())
            if self._pending().complete()
            else base_df
        )

    def read_around(self, keys: DataFrame) -> DataFrame:
        self.compact()
        return super().read_around(keys)

    def merge(self, changes: DataFrame) -> None:
        """Atomically upsert ``changes``, which must have the table's columns."""
        version = self.register()
        pending = self._pending()
        write_count = pending.write(
            conform_to_schema(changes, version.schema, "the changes")
        )
        self._publish(version)
        pending_bytes = size_in_bytes(self._spark, pending.parent)
        if write_count >= COMPACT_AT_WRITES or self._outgrow(version, pending_bytes):
            self.compact()

    def compact(self) -> None:
        """Rewrite the affected range partitions with any pending changes applied."""
        changes = self._pending_rows()
        self.rewrite(
            changes.select(self._rule.key),
            lambda base_df: self._rule.apply(base_df, changes),
        )

    def _current_rows(self, version: TableVersion) -> str:
        pending = self._pending(version)
        self._changes.publish(pending.parent, version.schema, pending.folders())
        return self._rule.query(
            version.schema.names, self._ranges.rows, self._changes.rows
        )

    def _outgrow(self, version: TableVersion, pending_bytes: int) -> bool:
        """Return whether pending changes exceed both size thresholds. Caches the version's size."""
        if pending_bytes <= COMPACT_AT_BYTES:
            return False
        if version.folder not in self._version_bytes:
            sizes = (
                size_in_bytes(self._spark, folder) for folder in version.ranges.values()
            )
            self._version_bytes = {version.folder: sum(sizes)}
        return pending_bytes > COMPACT_AT_SHARE * self._version_bytes[version.folder]

    def _pending(self, version: TableVersion | None = None) -> VersionedDirectories:
        # Spark ignores underscore-prefixed paths when it reads the version's own files.
        folder = (version or self.register()).folder
        return VersionedDirectories(self._spark, f"{folder}/_changes", WRITE)

    def _pending_rows(self) -> DataFrame:
        return self._scan(
            self.register().schema, list(self._pending().folders().values())
        )


class AppendOnlyTable:
    """An append-only table in which each append atomically adds one partition.

    If ``key`` is set, a row supersedes rows with the same key from earlier appends.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        folder: str,
        schema: StructType,
        key: str | None,
    ):
        self.name = name
        self.schema = schema
        self._spark, self._key = spark, key
        self._writes = VersionedDirectories(spark, folder, WRITE)
        self._partitions = PartitionedExternalTable(
            spark, f"{name}_history" if key else name, WRITE
        )
        self._publish()
        if key:
            register_view(spark, name, self._latest(self._partitions.name))

    def read(self) -> DataFrame:
        """Read a snapshot of the table. The DataFrame does not reflect later appends."""
        folders = self._writes.folders().values()
        if not folders:
            return create_local_dataframe(self._spark, [], self.schema)
        read_schema = StructType([*self.schema, *build_schema(write_no=LONG)])
        rows = self._spark.read.schema(read_schema).option(
            "basePath", self._writes.parent
        )
        rows = rows.parquet(*folders)
        return (
            self._spark.sql(self._latest("{rows}"), rows=rows)
            if self._key
            else rows.drop(WRITE)
        )

    def append(self, df: DataFrame) -> None:
        self._writes.write(conform_to_schema(df, self.schema, "the new rows"))
        self._publish()

    def append_new(self, df: DataFrame) -> None:
        """Append only new or changed rows."""
        self.append(
            conform_to_schema(df, self.schema, "the new rows").subtract(self.read())
        )

    def _latest(self, history_table: str) -> str:
        return keep_latest_rule(self._key, [WRITE]).reduction(
            self.schema.names, history_table
        )

    def _publish(self) -> None:
        self._partitions.publish(
            self._writes.parent, self.schema, self._writes.folders()
        )


class StreamTable:
    """A table written by Spark's file sink, which commits each micro-batch exactly once."""

    def __init__(self, spark: SparkSession, name: str, folder: str):
        self.name = name
        self._spark = spark
        self._folder = folder

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Return a writer that appends ``stream`` to the table once started."""
        register_external_table(self._spark, self.name, self._folder, stream.schema)
        return stream.writeStream.format("parquet").option("path", self._folder)

    def read(self) -> DataFrame:
        """Read all committed batches. SQL readers need ``REFRESH TABLE`` to see new ones."""
        return self._spark.read.parquet(self._folder)
